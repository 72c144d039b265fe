"""Tests for language identification: Viterbi optimality, mixed-language texts, edge cases and held-out accuracy."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastetrail.llm import language, queries
from tastetrail.llm.tables import read_corpus_table
from tests.llm.corpus import SYLLABLES, make_dataframe, make_prose, write_tables


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_prose(n, 120 - 10 * rank, lang), lang)
        for rank, lang in enumerate(SYLLABLES)
        for n in range(10)
    ]
    edge_cases = [
        (None, None, "dd"),
        (1, "12 34", "ee"),
        (2, make_prose(1), None),
        rows[0],
    ]
    return language.fit_language_model(
        make_dataframe(spark, "documents", rows + edge_cases)
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 6), min_size=1, max_size=4).filter(any),
    st.integers(0, 10**6),
    st.integers(0, 5),
)
def test_viterbi_finds_an_optimal_path(lengths, seed, penalty):
    scores = (
        np.random.default_rng(seed)
        .integers(-5, 1, (3, sum(lengths)))
        .astype(np.float32)
    )
    span_starts, languages = language.decode_language_spans(
        scores, np.array(lengths), penalty
    )
    labels = np.repeat(languages, np.diff([*span_starts, sum(lengths)]))

    def score_path(path, start):
        return scores[
            path, range(start, start + len(path))
        ].sum() - penalty * np.count_nonzero(np.diff(path))

    for start, end in pairwise(np.unique(np.cumsum([0, *lengths]))):
        best_score = max(
            score_path(list(path), start)
            for path in product(range(3), repeat=end - start)
        )
        assert (
            start in span_starts and score_path(labels[start:end], start) == best_score
        )


@pytest.mark.parametrize("evidence", [0.01, 1, 10])
def test_spans_are_independent_of_chunk_count(evidence):
    lengths = np.array([700, 0, 1, 299])
    scores = np.random.default_rng(0).normal(0, evidence, (3, 1000)).astype(np.float32)
    assert np.array_equal(
        language.decode_language_spans(scores, lengths, 5, 3),
        language.decode_language_spans(scores, lengths, 5, 1000),
    )


def test_fit_ignores_rows_without_a_label_or_letters(model):
    assert sorted(model.languages) == ["aa", "bb", "cc"]
    assert model.writes.sum(axis=1).tolist() == [1, 1, 1]


def test_spans_split_on_passages_and_scripts_but_not_single_loanwords(spark, model):
    passages = [
        make_prose(50, 40),
        make_prose(51, 20, "bb"),
        make_prose(52, 1, "cc"),
        make_prose(53, 30),
    ]
    texts = [
        "😀 " + " ".join(passages),
        f"{make_prose(54, 20)} verzukeit {make_prose(55, 20)}",
    ]
    mixed, with_loanword = sorted(
        language.identify_languages(
            make_dataframe(spark, "documents", enumerate(texts)), model
        ).collect()
    )
    assert [span.lang for span in mixed.spans] == ["aa", "bb", "cc", "aa"]
    assert [texts[0][span.start : span.end] + "." for span in mixed.spans] == passages
    assert mixed.lang == "aa" and 0.6 < mixed.score < 0.85
    assert [span.lang for span in with_loanword.spans] == ["aa"]


def test_handles_edge_case_documents(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ́ 3"),
        (4, "ภาษา"),
        (5, make_prose(0, 200_000, "bb")),
    ]
    docs = make_dataframe(spark, "documents", [*rows, *[(None, make_prose(60))] * 2])
    actual = language.identify_languages(docs, model).collect()
    expected = [(n, "und", 0.0) for n in (1, 2, 3)] + [
        (4, model.languages[0], 0.0),
        (5, "bb", 1.0),
    ]
    assert [
        (row.doc_id, row.lang, round(row.score, 6)) for row in actual
    ] == expected + [(None, "aa", 1.0)] * 2
    assert (
        language.filter_by_language_score(docs, model).collect() == docs.collect()[4:]
    )
    assert (
        language.filter_by_language_score(
            docs, language.fit_language_model(docs)
        ).collect()
        == docs.collect()[3:]
    )


def test_training_excludes_held_out_rows_and_handles_empty_input(spark, tmp_path):
    held_out_id = next(n for n in range(99) if zlib.crc32(str(n).encode()) % 3 == 1)
    store = write_tables(
        tmp_path / "one", documents=[(held_out_id, make_prose(0), "aa")]
    )
    assert queries.document_languages(spark, store).collect() == [
        (held_out_id, True, "und", 0.0, 0)
    ]
    assert (
        queries.document_languages(spark, write_tables(tmp_path / "none")).collect()
        == []
    )


def test_held_out_accuracy(spark, data_root):
    store = str(data_root / "sf0.01")
    predictions = queries.document_languages(spark, store).join(
        read_corpus_table(spark, store, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
