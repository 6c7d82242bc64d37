"""Four-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

The cheap per-document filter runs first to reduce the input to later stages. Each stage is
materialized as Parquet in the checkpoint directory before the next one reads it, so losing an
executor recomputes at most part of one stage.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from feirascope import Outputs, build_session
from feirascope.llm import jobs
from feirascope.llm.frames import settle
from feirascope.llm.importance_resampling import filter_resampled
from feirascope.llm.packing import assemble_sequences
from feirascope.llm.quality_rules import filter_by_quality_rules
from feirascope.llm.simhash import drop_near_duplicates


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a text quality rule, including null and empty texts. Duplicate rows are kept."""
    return filter_by_quality_rules(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents by importance resampling towards those labelled high quality.

    All documents are kept if there are no low-quality labels. The model is fitted on the
    unfiltered corpus, because the quality rules leave too few negative examples to train on.
    """
    return filter_resampled(docs, jobs.fit_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id from each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    A document without text is encoded as a single end-of-document token.
    """
    return jobs.build_packing_layout(docs, keep_ids=True)


# Every stage accepts empty input, null ids and extra columns. The first three preserve the input columns.
STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory."""
    docs = jobs.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    session = build_session()
    Outputs(session, output_dir).table(
        "sequences", assemble_sequences(run(session, data_dir), jobs.SEQUENCE_LIMITS)
    )
