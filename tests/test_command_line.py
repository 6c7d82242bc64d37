"""Tests for the `python -m feirascope` CLI."""

from datetime import date

import pytest

from feirascope import Outputs
from feirascope.__main__ import main
from tests.compare import assert_rows


def test_job_applies_options_and_writes_result(spark, typical_dir, tmp_path, capsys):
    main(
        [
            "demand_forecast",
            typical_dir,
            "--output",
            str(tmp_path),
            "--cutoff",
            "2018-01-31",
            "--horizon",
            "2",
        ]
    )

    result_df = Outputs(spark, tmp_path).read("results/demand_forecast")
    assert_rows(result_df.select("month"), [(date(2018, 2, 1),), (date(2018, 3, 1),)])
    assert "predicted_order_count" in capsys.readouterr().out


def test_auto_cutoff_is_inferred_from_data(spark, typical_dir, tmp_path):
    main(
        [
            "demand_forecast",
            typical_dir,
            "--output",
            str(tmp_path),
            "--cutoff",
            "auto",
            "--horizon",
            "2",
        ]
    )

    result_df = Outputs(spark, tmp_path).read("results/demand_forecast")
    assert_rows(result_df.select("month"), [(date(2018, 7, 1),), (date(2018, 8, 1),)])


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_job", "data"], "invalid choice"),
        (["payment_mix", "data", "--horizon", "2"], "neither a cutoff nor a horizon"),
        (["hosted_model_recommendations", "data"], "service"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(
    capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        main(arguments)

    assert complaint in capsys.readouterr().err


def test_help_describes_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])

    assert "The payment methods through which most is paid." in capsys.readouterr().out
