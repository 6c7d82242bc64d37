"""Tests for sequence packing: all tokens are preserved, limits are respected, and padding stays low."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from feirascope.llm import jobs
from feirascope.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    tokenize_and_chunk,
    pack_pool,
    assign_chunks_to_sequences,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_stored_rows


def sequence_count_lower_bound(lengths, loss_tokens, limits):
    return max(
        sum(lengths) / limits.tokens,
        len(lengths) / limits.segments,
        sum(loss_tokens) / limits.loss_tokens,
    )


def count_valid_sequences(assignments, limits):
    """Validate (sequence ID, offset, length, loss tokens) rows and return the number of sequences."""
    sequences = defaultdict(list)
    for sequence_id, *chunk in sorted(assignments):
        sequences[sequence_id].append(chunk)
    for offsets, lengths, loss_tokens in (
        np.array(chunks).T for chunks in sequences.values()
    ):
        assert (
            offsets.tolist() == (np.cumsum(lengths) - lengths).tolist()
            and lengths.min() > 0
        )
        assert sequence_count_lower_bound(lengths, loss_tokens, limits) <= 1
    return len(sequences)


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(2048, 64, 2048),
        SequenceLimits(2048, 6, 2048),
        SequenceLimits(2048, 64, 700),
        SequenceLimits(2048, 10, 1024),
    ],
)
def test_sequence_count_is_near_lower_bound_under_each_limit(limits):
    rng = np.random.default_rng(0)
    lengths = np.clip(rng.lognormal(5, 0.8, 3000), 1, 700).astype(int)
    loss_tokens = (lengths * rng.random(3000)).astype(int)

    n_sequences = count_valid_sequences(
        zip(
            *pack_pool(lengths, loss_tokens, limits), lengths, loss_tokens, strict=True
        ),
        limits,
    )

    assert n_sequences <= 1.08 * sequence_count_lower_bound(
        lengths, loss_tokens, limits
    )


def test_equal_size_chunks_are_packed_in_order():
    sequence_ids, offsets = pack_pool(
        np.full(5, 4), np.full(5, 1), SequenceLimits(8, 8, 8)
    )

    assert (sequence_ids.tolist(), offsets.tolist()) == (
        [0, 0, 1, 1, 2],
        [0, 4, 0, 4, 0],
    )


def test_rejects_invalid_limits_and_oversized_chunks():
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(segments=0)
    with pytest.raises(ValueError, match="exceeds the limits"):
        pack_pool(np.array([9]), np.array([0]), SequenceLimits(8, 8, 8))


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_packing_edge_case_rows_preserves_token_ids_and_loss_mask(
    spark, word_tokenizer_file, library_ids, rows
):
    limits = SequenceLimits(tokens=256, segments=3, loss_tokens=200)
    # Synthetic prompts cover three cases: missing, short, and longer than a sequence.
    prompts = {1: "Summarise this.", 5: "Count to one, please. " * 60}
    prompt = when(col("doc_id") == 1, prompts[1]).when(col("doc_id") == 5, prompts[5])

    chunks_df = tokenize_and_chunk(
        documents(spark, rows), word_tokenizer_file, 2, limits, prompt
    )
    conflicting_df = chunks_df.withColumns(
        {name: lit(name) for name in ("pool", "piece", "number", "offset")}
    )
    sequences = assemble_sequences(
        assign_chunks_to_sequences(conflicting_df, limits, pool_size=100),
        limits,
        pad_id=7,
    ).collect()

    actual, assignments = [], []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [7] * (256 - sequence.n_tokens)
        for offset, length, loss_tokens, doc_id, start in sequence.segments:
            assignments.append((sequence.sequence_id, offset, length, loss_tokens))
            actual += [
                (str(doc_id), start + i, ids[offset + i], i >= length - loss_tokens)
                for i in range(length)
            ]
    expected = []
    for doc_id, text in rows:
        prompt_ids = library_ids(prompts.get(doc_id))
        expected += [
            (str(doc_id), i, token, i >= len(prompt_ids))
            for i, token in enumerate([*prompt_ids, *library_ids(text), 2])
        ]
    assert sorted(actual) == sorted(expected)
    assert count_valid_sequences(assignments, limits) == len(sequences)


def test_stored_conversations_pack_tightly_under_all_three_limits(
    spark, large_dir, word_tokenizer_file
):
    turns = jobs.read_table(spark, large_dir, "conversations")
    questions = turns.selectExpr("conv_id", "turn + 1 AS turn", "text AS question")
    examples = turns.filter("role = 'assistant'").join(
        questions, ["conv_id", "turn"], "left"
    )
    limits = SequenceLimits(tokens=4096, segments=10, loss_tokens=3072)

    chunks_df = tokenize_and_chunk(
        examples.withColumnRenamed("conv_id", "doc_id"),
        word_tokenizer_file,
        2,
        limits,
        "question",
    )
    assignments = (
        assign_chunks_to_sequences(chunks_df, limits)
        .select("sequence_id", "offset", "length", "loss_tokens")
        .collect()
    )

    assert count_valid_sequences(
        assignments, limits
    ) <= 1.1 * sequence_count_lower_bound(*np.array(assignments).T[2:], limits)


def test_job_covers_every_document_with_little_padding(spark, typical_dir, library_ids):
    ids_by_doc = {
        doc_id: np.array([*library_ids(text), 2], "<u4")
        for doc_id, text in read_stored_rows(typical_dir)
    }

    chunks = sorted(jobs.packed_pieces(spark, typical_dir).collect())

    token_counts = defaultdict(int)
    for chunk in chunks:
        assert (chunk.start, chunk.doc_tokens) == (
            token_counts[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assignments = [
        (chunk.sequence_id, chunk.offset, chunk.length, chunk.loss_tokens)
        for chunk in chunks
    ]
    assert sum(token_counts.values()) > 0.99 * 4096 * count_valid_sequences(
        assignments, jobs.SEQUENCE_LIMITS
    )
