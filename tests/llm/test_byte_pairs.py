"""Test pre-tokenisation, byte-level BPE and token counts against `tiktoken` and `tokenizers`."""

import base64
import sys
from itertools import accumulate

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from feirascope.llm import jobs
from feirascope.llm.arrays import VectorizedCache
from feirascope.llm.byte_bpe import ByteBpe, decode_documents, encode_documents
from feirascope.llm.pair_merging import merge_pairs
from feirascope.llm.pretokenizer import Pretokenizer
from feirascope.llm.token_counts import TokenCounter, count_tokens, read_merges
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TRICKY_TEXTS,
    documents,
    plan_of,
    sha256,
    read_stored_rows,
)

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BATCHES = st.lists(TRICKY_TEXTS, min_size=1, max_size=6)


def matches(text):
    return [
        piece.encode()
        for piece, _ in pre_tokenizers.Split(
            Regex(PRETOKENIZE_PATTERN), "isolated"
        ).pre_tokenize_str(text)
    ]


@pytest.fixture(scope="module")
def rank_file():
    return jobs.resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def merges_file():
    return jobs.resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoding(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library_count(merges_file):
    tokenizer = Tokenizer.from_file(str(merges_file))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


@pytest.fixture(scope="module")
def vocabulary(rank_file):
    return ByteBpe(rank_file.read_bytes())


@pytest.fixture(scope="module")
def counter(merges_file):
    return TokenCounter(*read_merges(merges_file))


@settings(max_examples=500, deadline=None, database=None)
@given(BATCHES)
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    pieces, offsets = pretokenizer.split(pa.array(["skipped", *texts])[1:])

    assert pa.ListArray.from_arrays(offsets, pieces).to_pylist() == list(
        map(matches, texts)
    )


def test_pretokenizer_matches_reference_regex_for_all_code_points(pretokenizer):
    text = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )

    assert pretokenizer.split(pa.array([text]))[0].to_pylist() == matches(text)


@settings(max_examples=200, deadline=None, database=None)
@given(BATCHES)
def test_token_ids_and_counts_match_reference_libraries(
    vocabulary, encoding, counter, library_count, texts
):
    ids = vocabulary.encode(pa.array(texts))

    assert ids.to_pylist() == list(map(encoding.encode_ordinary, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]
    assert counter.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_merge_pairs_prefers_lowest_rank_then_leftmost():
    assert merge_pairs(b"abc", {(b"a", b"b"): 1, (b"b", b"c"): 0}) == (
        [b"a", b"bc", None, None],
        1,
    )
    assert merge_pairs(b"aaa", {(b"a", b"a"): 0}) == ([b"aa", None, b"a", None], 1)


def test_cache_reuses_results_and_stays_correct_when_full():
    computed_keys = []

    def compute_lengths(keys):
        computed_keys.extend(keys.to_pylist())
        return pa.array(map(len, keys.to_pylist()), pa.int32())

    cache = VectorizedCache(compute_lengths, capacity=40)
    for keys in (["a", "bb", "a"], ["bb", "ccc"], ["x" * 50, "a"], ["x" * 50, "a"], []):
        assert cache(pa.array(keys, pa.string())).to_pylist() == list(map(len, keys))
    assert computed_keys == [b"a", b"bb", b"ccc", b"x" * 50, b"x" * 50]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_edge_case_rows_round_trip_with_correct_offsets(
    spark, rank_file, encoding, rows
):
    encoded = encode_documents(documents(spark, rows), rank_file)

    def reference_encode(text):
        ids = encoding.encode_ordinary(text or "")
        return (
            ids,
            list(accumulate(map(len, encoding.decode_tokens_bytes(ids)), initial=0))[
                :-1
            ],
        )

    assert_rows(encoded, [(doc_id, *reference_encode(text)) for doc_id, text in rows])
    assert_rows(
        decode_documents(encoded, rank_file).drop("decoded"),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_invalid_ids_decode_to_replacement_characters(spark, rank_file, encoding):
    letter_id = encoding.encode_single_token(b"a")
    lead_byte_id = encoding.encode_single_token(b"\xc3")
    rows = [
        (1, None),
        (2, [letter_id, None, -3, 10**6]),
        (3, [letter_id, lead_byte_id]),
    ]

    decoded = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<long>"), rank_file
    )

    assert_rows(decoded.select("doc_id", "text"), [(1, ""), (2, "a���"), (3, "a�")])


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_count_tokens_handles_edge_case_rows(spark, merges_file, library_count, rows):
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]

    assert_rows(count_tokens(documents(spark, rows), merges_file), expected)


def test_read_merges_rejects_unsupported_tokenizer(word_tokenizer_file):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_merges(word_tokenizer_file)


def test_jobs_match_reference_libraries_without_shuffle(
    spark, typical_dir, encoding, library_count
):
    rows = [
        (doc_id, text, encoding.encode_ordinary(text))
        for doc_id, text in read_stored_rows(typical_dir)
    ]
    expected_counts = [
        (doc_id, len(text.encode()), library_count(text)) for doc_id, text, _ in rows
    ]

    encoded = jobs.byte_bpe_round_trip(spark, typical_dir)
    token_counts = jobs.document_token_counts(spark, typical_dir)

    expected_digests = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in rows
    ]
    assert_rows(encoded, expected_digests)
    assert_rows(token_counts, [(*row, row[2] > 1024) for row in expected_counts])
    assert "Exchange" not in plan_of(encoded) + plan_of(token_counts)
