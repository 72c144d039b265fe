"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from tastetrail.workspace import materialize_as_parquet
from tests.faults import Stopped, simulate_executor_loss, stopping
from tests.llm.corpus import (
    make_dataframe,
    make_corrupted_text,
    make_prose,
    write_tables,
)


def test_stages_handle_edge_case_rows_and_executor_loss(spark, tmp_path):
    languages = ("aa", "bb")
    sources = ("hot", "hot", "hot", "other", None)
    clean = [
        (n, make_prose(n, 90, languages[n % 2]), languages[n % 2], sources[n % 5])
        for n in range(300)
    ]
    clean += [
        (None, make_prose(400), None, None),
        (401, make_prose(401, 20_000), "aa", "other"),
    ]
    unreadable = [(500, None, "aa"), (501, ""), (502, "123 456"), (503, "ภาษา ไทย")]
    spam = [(n, make_corrupted_text(n), "aa", "hot") for n in range(600, 660)]
    duplicates = [
        clean[0],
        (700, *clean[1][1:]),
        (701, clean[2][1] + " Ow.", "aa", "other"),
    ]
    data_dir = write_tables(tmp_path, labels=[(n, 1) for n in range(200)])

    docs_df = input_df = make_dataframe(
        spark, "documents", clean + unreadable + spam + duplicates
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        result_df = stage(spark, docs_df, data_dir)
        simulate_executor_loss(spark)
        docs_df = materialize_as_parquet(result_df)
        stage_outputs.append(docs_df.collect())

    for rows, expected in zip(
        stage_outputs, (clean + spam + duplicates, clean + duplicates, clean)
    ):
        assert Counter(row.doc_id for row in rows) == Counter(
            row[0] for row in expected
        )
    n_words = sum(len(row[1].split()) for row in clean)
    for source, weight, max_doc_words in (
        ("hot", 5, 90),
        ("other", 2, 20_000),
        (None, 1, 90),
    ):
        sampled_words = sum(
            len(row.text.split()) for row in stage_outputs[3] if row.source == source
        )
        assert -1 < sampled_words - n_words * weight / 8 < max_doc_words
    assert Counter(
        piece.doc_id for piece in stage_outputs[4] if piece.start == 0
    ) == Counter(row.doc_id for row in stage_outputs[3])


def test_resumes_interrupted_run_and_restarts_when_input_changes(
    spark, tmp_path, monkeypatch
):
    executed_stages = []

    def make_filter_stage(doc_id):
        return f"without_{doc_id}", lambda _, docs_df, __: executed_stages.append(
            doc_id
        ) or docs_df.filter(f"doc_id != {doc_id}")

    def run_pipeline():
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage(0), make_filter_stage(1), make_filter_stage(2)],
    )
    data_dir = write_tables(tmp_path / "store", documents=[(n,) for n in range(4)])
    with stopping(after_commits=1), pytest.raises(Stopped):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == [3] and executed_stages == [0, 1, 1, 2]
    write_tables(tmp_path / "store", documents=[(n,) for n in range(6)])
    assert run_pipeline() == [3, 4, 5] and executed_stages[4:] == [0, 1, 2]


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
