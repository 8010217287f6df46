"""Test language identification on hand-computed cases and held-out documents."""

import math

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from rollbook.llm import queries
from rollbook.llm.language_id import (
    identify_languages,
    filter_by_language_confidence,
    fit_language_profiles,
)
from tests.llm.corpus import make_edge_case_rows, make_documents_df, to_sorted_tuples
from tests.support import get_sample_dir


@pytest.fixture(scope="module")
def profiles(spark):
    # Two synthetic languages.
    rows = [
        (1, "Kalamo, kalamo kalamo; tu", "aa"),
        (2, "tu zrrz", "bb"),
        (3, "qq", None),
        (None, None, "bb"),
    ]
    return fit_language_profiles(make_documents_df(spark, rows, ", lang string"))


def test_scores_known_words_directly_and_backs_off_to_longest_known_ngrams(profiles):
    scores, known = profiles.word_scores(
        pa.array(["tu", "kalamo", "kalax", "xrrx", "xrx", "xx"])
    )
    (
        shared_word,
        exclusive_word,
        fivegram_backoff,
        bigram_backoff,
        unigram_backoff,
        unknown,
    ) = scores
    assert list(known) == [True] * 5 + [False] and not unknown.any()
    assert list(shared_word) == pytest.approx([math.log(1 / 4), math.log(1 / 2)])
    assert list(exclusive_word) == pytest.approx([math.log(3 / 4), math.log(1 / 40)])
    # " kala" is 3 of the first language's 12 five-grams; "rr" is 1 of the second's 8 bigrams.
    assert list(fivegram_backoff) == pytest.approx(
        [math.log(3 / 12), math.log(3 / 120)]
    )
    assert list(bigram_backoff) == pytest.approx([math.log(1 / 240), math.log(1 / 8)])
    # "r" is 2 of the second language's 6 letters, and the rarest letter is 1 of the first's 20.
    assert list(unigram_backoff) == pytest.approx([math.log(1 / 200), math.log(2 / 6)])


def test_prediction_uses_entire_document(spark, profiles):
    rows = [
        (1, "kalamo " * 20_000 + "zrrz " * 40_000),
        (2, "KALAMOS!"),
        (3, "12 + 3 ́"),
    ]
    predictions_df = identify_languages(make_documents_df(spark, rows), profiles)
    assert to_sorted_tuples(predictions_df.select("doc_id", "lang_pred")) == [
        (1, "bb"),
        (2, "aa"),
        (3, "und"),
    ]


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(spark, profiles):
    rows = make_edge_case_rows()
    results = identify_languages(
        make_documents_df(spark, rows), profiles, ["text", "score", "a.b"]
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert (
            (row.lang_pred != "und")
            == any(map(str.isalpha, row.text or ""))
            == (0.5 <= row.score <= 1)
        )


def test_filters_out_documents_mostly_in_unseen_scripts(spark, profiles):
    docs_df = make_documents_df(
        spark,
        [(1, "kalamo tu kalamo λόγος"), (2, "kalamo λόγος слово 汉字"), (3, "汉字")],
    )
    known_share_df = identify_languages(docs_df, profiles).select(
        "doc_id", "known_share"
    )
    assert to_sorted_tuples(known_share_df) == [(1, 0.75), (2, 0.25), (3, 0.0)]
    assert to_sorted_tuples(
        filter_by_language_confidence(docs_df, profiles).select("doc_id")
    ) == [(1,)]


def test_tie_resolves_to_first_language_with_low_confidence(spark):
    docs_df = make_documents_df(
        spark,
        [(n, "tu", language) for n, language in enumerate("cab")],
        ", lang string",
    )
    tied_profiles = fit_language_profiles(docs_df)
    assert (
        to_sorted_tuples(identify_languages(docs_df, tied_profiles, []))
        == [("a", pytest.approx(1 / 3), 1.0)] * 3
    )
    assert filter_by_language_confidence(docs_df, tied_profiles).isEmpty()


def test_handles_empty_input_and_empty_profiles(spark, profiles):
    assert identify_languages(make_documents_df(spark, []), profiles).isEmpty()
    docs_df = make_documents_df(spark, [(1, "tu"), (2, "?")])
    empty_profiles = fit_language_profiles(
        make_documents_df(spark, [], ", lang string")
    )
    assert to_sorted_tuples(identify_languages(docs_df, empty_profiles)) == [
        (1, "und", 0.0, 0.0),
        (2, "und", 0.0, 0.0),
    ]
    assert to_sorted_tuples(
        filter_by_language_confidence(docs_df, empty_profiles).select("doc_id")
    ) == [(1,)]


def test_held_out_accuracy(spark):
    sample_dir = get_sample_dir("sf0.01")
    labelled_df = queries.read_corpus_table(spark, sample_dir, "documents")
    predictions_df = queries.language_predictions(spark, sample_dir).join(
        labelled_df, "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg(expr("int(lang = lang_pred)")))
        .first()[0]
        > 0.97
    )
