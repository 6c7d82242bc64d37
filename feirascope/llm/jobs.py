"""Corpus processing jobs over the `documents`, `labels`, `embeddings` and `files` tables in a directory.

Jobs that tokenise text load public vocabulary files from `tokenizer_dir`, which defaults to the
TOKENIZER_DIR environment variable. When an operator returns token ids, its job outputs their
checksums so that results can be compared across runs or systems.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, expr, lower, lpad, sha2, size

from feirascope.llm.byte_bpe import encode_documents
from feirascope.llm.collisions import LshSearchConfig
from feirascope.llm.deleted_interpolation import fit_interpolated_model
from feirascope.llm.embedding_dedup import find_near_duplicate_vectors
from feirascope.llm.importance_resampling import (
    ImportanceModel,
    fit_importance_model,
    resample,
)
from feirascope.llm.licenses import scan_licenses
from feirascope.llm.packing import (
    SequenceLimits,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from feirascope.llm.quality_rules import RATIOS, assess_documents
from feirascope.llm.simhash import cluster_near_duplicates
from feirascope.llm.token_counts import count_tokens
from feirascope.llm.token_store import read_token_store, write_token_store
from feirascope.sources.outputs import Outputs

TRAINING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LIMITS = SequenceLimits(tokens=4096, segments=128, loss_tokens=4096)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of each labelled document with a boolean `good` quality flag."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", (col("quality") == 1).alias("good")
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> ImportanceModel:
    """Fit an importance model that distinguishes good documents from the unfiltered corpus."""
    return fit_importance_model(
        read_table(spark, data_dir), read_quality_labels(spark, data_dir)
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return Path(directory, filename)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an interpolated trigram model, fitted with a 20% held-out split."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return fit_interpolated_model(read_table(spark, data_dir), is_held_out).scores()


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the prose quality rules to every document. `base_failed` flags those too short or too repetitive."""
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return assess_documents(read_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (col("passed") & ~base_failed).alias("kept"),
        array_join("broken_rules", ",").alias("broken_rules"),
        *RATIOS,
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document by its similarity to those labelled good, and flag the sampled ones."""
    return resample(
        read_table(spark, data_dir), fit_quality_model(spark, data_dir)
    ).drop("text_hash")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level BPE vocabulary."""
    ranks_path = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return encode_documents(
        read_table(spark, data_dir), ranks_path, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints of three-word shingles are within Hamming distance 2."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each chunk."""
    return build_packing_layout(read_table(spark, data_dir), tokenizer_dir)


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = False
) -> DataFrame:
    """Return the position and token id checksum of each chunk of `docs`, plus the ids if `keep_ids` is set."""
    chunks = tokenize_and_chunk(
        docs,
        resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir),
        EOS_TOKEN_ID,
        SEQUENCE_LIMITS,
    )
    metadata_cols = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    token_cols = ("loss_tokens", "ids") if keep_ids else ("loss_tokens",)
    packed = assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).select(
            *metadata_cols, *token_cols
        ),
        SEQUENCE_LIMITS,
    )
    return packed.select(*metadata_cols, "sequence_id", "offset", *token_cols)


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), LshSearchConfig(threshold=0.93)
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count byte-level BPE tokens per document and flag documents that exceed the context length `limit`."""
    counts = count_tokens(
        read_table(spark, data_dir),
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence of every row in the `files` table, which holds documents with a path."""
    return scan_licenses(read_table(spark, data_dir, "files"))


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the corpus as the `token_ids` token store, then read it back and return one row per document."""
    docs = read_table(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    outputs = Outputs(spark, output_dir)
    store_path = outputs.publish(
        "token_ids",
        lambda directory: write_token_store(
            docs, directory, tokenizer_path, EOS_TOKEN_ID
        ),
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
