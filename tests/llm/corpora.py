"""Small test corpora and helpers. All text is synthetic."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st

_FUNCTION_WORDS = "the of and to in is that it for was".split()
_SYLLABLES = "ka lo mi ren tas vo nel dur pi sha".split()

# Column names that the operators use internally, included to catch name collisions.
CONFLICTING_COLUMNS = "key row text_hash fold block verdict good prompt fingerprint root node ids start kept rank file".split()

# Text built from fragments that exercise every kind of token boundary.
TRICKY_TEXTS = st.lists(
    st.sampled_from(
        [
            *"'''   stmdrevl\n\t\r\x0b\x0c\x1c\x85\xa0　\x00.,~!A7½éΣİ日🙂́",
            "'re",
            "'ll",
            "<|endoftext|>",
            " the",
        ]
    )
    | st.characters(codec="utf-8"),
    max_size=24,
).map("".join)


def make_prose(seed, num_words=120):
    """Generate sentences of synthetic words mixed with function words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


EDGE_CASE_ROWS = [
    (1, make_prose(1)),
    (2, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c "),
    (5, "One"),
    (6, "two WORDS"),
    (
        7,
        "  Ünïcödé ÉCOLE joined 日本語 🙂 é it's we'll <|endoftext|> 12.5%\x00 \n\n end  ",
    ),
    (8, make_prose(8, 30_000)),
    (9, "ab" * 20_000),
    (10, make_prose(1)),
    (11, make_prose(11)),
    (11, make_prose(11)),
    (11, make_prose(12)),
    (None, make_prose(13)),
    (None, None),
    (-5, "again and again " * 40),
    (2**62, "a b c d e f\na b c d e f\n \n \nx # y | z\na b c d e f"),
]


def documents(spark, rows, extra_columns=CONFLICTING_COLUMNS):
    """Create a three-partition DataFrame of (doc_id, text) rows, plus the given extra columns."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string()) for name in extra_columns
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def read_stored_rows(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def split_words(text, lower=False):
    """Split text on ASCII whitespace. If `lower` is set, lowercase A-Z only."""
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if lower else data).split()]


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component using depth-first search."""
    neighbours = {node: [] for node in nodes}
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plan_of(table):
    return table._jdf.queryExecution().executedPlan().toString()
