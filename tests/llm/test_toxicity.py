"""Test RNN gradients against finite differences, and the toxicity classifier on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from rollbook.llm import queries
from rollbook.llm.recurrent import ForwardPass, init_weights
from rollbook.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    train_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
    split_words,
)
from tests.support import get_sample_dir

# Synthetic toxic words with a common stem.
TOXIC_WORDS = ["grubwuzzle", "grubwuzzy", "grubwuzzer", "grubwuzzo"]


def labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def make_labelled_corpus(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, n % 50)} {rng.choice(TOXIC_WORDS) * (n % 4 == 0)} {generate_text(rng, 30)}"
        for n in range(400)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return make_documents_df(spark, list(enumerate(texts))), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(*make_labelled_corpus(spark))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    weight_grads, input_grads = ForwardPass(weights, inputs, mask).gradients(
        logit_grads
    )
    for values, grads in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs, mask).logits @ logit_grads
            values[index] += 1e-7
            numerical_grad = (
                ForwardPass(weights, inputs, mask).logits @ logit_grads - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert grads[index] == pytest.approx(numerical_grad, abs=1e-5)


def test_detects_unseen_toxic_word_anywhere_in_long_text(model):
    words = generate_text(random.Random(2), 5000).split()
    positions = [0, 23, 24, 31, 32, 2500, 5000]
    texts = [
        " ".join([*words[:pos], "GRUBWUZZERS!", *words[pos:]]) for pos in positions
    ]
    *toxic_scores, clean_score = model.scores(pa.array([*texts, " ".join(words)]))
    assert min(toxic_scores) > 0.5 > clean_score


def test_edge_case_rows_are_scored_and_pass_filter(spark, model):
    rows = make_edge_case_rows()
    for row in score_toxicity(
        make_documents_df(spark, rows), model, ["text", "score"]
    ).collect():
        assert 0 <= row.score < 0.5 and (row.score > 0) == bool(split_words(row.text))
    filtered_df = drop_toxic(
        make_documents_df(spark, [*rows, (99, TOXIC_WORDS[0])]), model
    )
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        make_documents_df(spark, rows)
    )
    assert drop_toxic(make_documents_df(spark, []), model).isEmpty()


def test_training_on_capped_sample_is_independent_of_partitioning(spark):
    docs_df, labels_df = make_labelled_corpus(spark)
    settings = ToxicitySettings(sample_documents=30, sample_bytes=5000, steps=5)
    first, second = (
        train_toxicity_model(df, labels_df, settings)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert list(first.scores(pa.array(TOXIC_WORDS))) == list(
        second.scores(pa.array(TOXIC_WORDS))
    )


@pytest.mark.parametrize(
    ("verdicts", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_handles_empty_or_single_class_labels(spark, verdicts, score):
    docs_df = make_documents_df(spark, [(1, "some words")])
    assert to_sorted_tuples(
        score_toxicity(docs_df, train_toxicity_model(docs_df, labels(spark, verdicts)))
    ) == [(1, score)]


def test_held_out_accuracy(spark):
    sample_dir = get_sample_dir("sf0.1")
    predictions_df = queries.toxicity_scores(spark, sample_dir).join(
        queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        predictions_df.filter("held_out")
        .groupBy("toxic")
        .agg(avg("predicted"))
        .collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.02
