"""Marketplace analytics on Spark: metrics, demand forecasts, text briefs and recommendations."""

from feirascope.analysis import Analysis
from feirascope.holdout import Holdout
from feirascope.session import build_session
from feirascope.sources.csv_folder import BrokenCsvError
from feirascope.sources.marketplace import Marketplace, MissingTableError
from feirascope.sources.outputs import Outputs

__all__ = [
    "Analysis",
    "BrokenCsvError",
    "Holdout",
    "Marketplace",
    "MissingTableError",
    "Outputs",
    "build_session",
]
