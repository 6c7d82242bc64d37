"""End-to-end tests for the corpus pipeline."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_prose


def write_data_folder(spark, folder, rows, labels):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path, library_ids):
    clean = {
        doc_id: make_prose(doc_id, 4000 if doc_id < 40 else 150)
        for doc_id in range(120)
    }
    # Deliberately low quality: all-caps text fails a rule, while spam only differs statistically from clean text.
    all_caps = {doc_id: make_prose(doc_id).upper() for doc_id in range(200, 210)} | {
        210: None
    }
    spam = {
        doc_id: make_prose(doc_id).replace("a ", "a cheap pills ")
        for doc_id in range(300, 340)
    }
    duplicates = {400: clean[5], 401: clean[5].lower(), 402: clean[0] + " more"}
    labels = [
        (doc_id, int(doc_id in clean)) for doc_id in [*clean, *spam] if doc_id % 2
    ]
    folder = write_data_folder(
        spark, tmp_path, list((clean | all_caps | spam | duplicates).items()), labels
    )

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected_by_stage = (clean | spam | duplicates, clean | duplicates, clean)
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        output_df = spark.read.parquet(f"{folder}/{name}")
        assert output_df.schema == docs.schema
        assert sorted(map(tuple, output_df.select("doc_id", "text").collect())) == list(
            expected.items()
        )
        docs = output_df

    packed_ids = {doc_id: [] for doc_id in clean}
    for chunk in sorted(corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()):
        packed_ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert packed_ids == {
        doc_id: [*library_ids(text), 2] for doc_id, text in clean.items()
    }


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), (EDGE_CASE_ROWS, [None, 1, 8, 11, 11])]
)
def test_pipeline_handles_edge_case_rows(spark, tmp_path, rows, expected):
    chunks_df = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, rows, [(1, 1), (8, None), (None, 0)])
    )

    assert [
        chunk.doc_id
        for chunk in chunks_df.filter("start = 0").orderBy("doc_id").collect()
    ] == expected
