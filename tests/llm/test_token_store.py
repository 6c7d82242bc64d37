"""Tests for token store round trips, the batch tokenizer and the plane codec."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feirascope.llm import jobs
from feirascope.llm.arrays import to_list_array
from feirascope.llm.planes import PlaneCodec
from feirascope.llm.token_ids import BatchTokenizer
from feirascope.llm.token_store import read_ids, read_token_store, write_token_store
from tests.compare import assert_rows
from tests.compare import settings as spark_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TRICKY_TEXTS,
    documents,
    make_prose,
    read_stored_rows,
)

MANY_SMALL_TASKS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
}


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_tokenizers(request):
    tokenizer_json = jobs.resolve_tokenizer_path(request.param).read_text(
        encoding="utf-8"
    )
    return BatchTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(TRICKY_TEXTS, min_size=1, max_size=6))
def test_batch_tokenizer_matches_reference_tokenizer(both_tokenizers, texts):
    batch_tokenizer, reference_tokenizer = both_tokenizers

    actual = to_list_array(*batch_tokenizer.encode(pa.array(texts))).to_pylist()

    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize(
    ("id_bits", "count"), [(1, 0), (9, 1), (16, 1001), (17, 64), (32, 77)]
)
def test_planes_round_trip(plane_bits, id_bits, count):
    codec = PlaneCodec(id_bits, plane_bits)
    ids = np.random.default_rng(0).integers(0, 1 << id_bits, count, dtype=np.uint32)

    assert codec.decompress(codec.compress(ids), count).tolist() == ids.tolist()


def test_codec_writes_one_frame_per_plane_and_rejects_out_of_range_ids():
    ids = np.array([0x0102, 0x0304, 0x0501], np.uint32)

    assert list(map(zstandard.decompress, PlaneCodec(16).compress(ids))) == [
        b"\2\4\1",
        b"\1\3\5",
    ]
    assert list(map(zstandard.decompress, PlaneCodec(16, 1).compress(ids)))[:3] == [
        b"\4",
        b"\1",
        b"\2",
    ]
    with pytest.raises(ValueError, match="fit in 10 bits"):
        PlaneCodec(10).compress(ids)


@pytest.mark.parametrize(
    ("rows", "plane_bits"), [([], 8), (EDGE_CASE_ROWS, 8), (EDGE_CASE_ROWS, 1)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, word_tokenizer_file, library_ids, rows, plane_bits
):
    folder = str(tmp_path / "token store")
    with spark_settings(spark, MANY_SMALL_TASKS):
        write_token_store(
            documents(spark, rows),
            folder,
            word_tokenizer_file,
            2,
            plane_bits,
            100,
            shard_ids=300,
        )

    actual = read_token_store(spark, folder).orderBy("start").collect()

    expected = [(str(doc_id), [*library_ids(text), 2]) for doc_id, text in rows]
    assert sorted(
        (str(row.doc_id), np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == sorted(expected)
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda i: (i is not None, i or 0)
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual), initial=0)
    )[:-1]


def test_range_read_skips_other_chunks_and_corruption_is_detected(
    spark, tmp_path, word_tokenizer_file, library_ids
):
    folder = tmp_path / "store"
    docs = documents(spark, [(doc_id, make_prose(doc_id)) for doc_id in range(40)])
    write_token_store(docs, str(folder), word_tokenizer_file, 2, chunk_ids=128)
    shard = min(
        pq.read_table(folder / "index").to_pylist(), key=lambda row: row["start"]
    )
    # Corrupt the first chunk, and add an orphan file to simulate a failed task attempt.
    shard_path = folder / "shards" / shard["file"]
    shard_path.write_bytes(
        shard_path.read_bytes()[:30] + b"\0" * 8 + shard_path.read_bytes()[38:]
    )
    (folder / "shards" / "abandoned.planes").write_bytes(b"half a file")

    result_df = read_token_store(spark, str(folder), range(2, 5)).select(
        "doc_id", "ids"
    )

    assert_rows(
        result_df,
        [
            (i, np.array([*library_ids(make_prose(i)), 2], "<u4").tobytes())
            for i in range(2, 5)
        ],
    )
    with pa.OSFile(str(shard_path)) as shard_file, pytest.raises(zstandard.ZstdError):
        read_ids(shard_file, shard, 0, 10)
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(folder), word_tokenizer_file, 2)


def test_job_publishes_store_under_two_bytes_per_token(
    spark, tmp_path, typical_dir, library_ids
):
    expected, start = [], 0
    for doc_id, text in sorted(read_stored_rows(typical_dir)):
        ids = np.array([*library_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)

    assert_rows(
        jobs.stored_token_ids(spark, typical_dir, output_dir=str(tmp_path)), expected
    )
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.planes"))
        < 1.5 * start
    )
