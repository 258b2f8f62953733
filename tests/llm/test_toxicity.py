"""Tests for the factorization machine: predictions, gradients, feature interactions and held-out accuracy.

The insults and groups in these texts are synthetic test data.
"""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    write_corpus,
)
from tests.support import make_df, rows_of, get_sample_dir
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_table
from tillhouse.llm.toxicity.classifier import drop_toxic, score_toxicity, train_toxicity
from tillhouse.llm.toxicity.machine import FactorizationMachine, TrainingConfig, fit
from tillhouse.llm.words import sizes_to_bounds


def labels(spark, rows):
    return make_df(spark, {"doc_id": "bigint", "toxic": "int"}, rows)


def test_predictions_match_pairwise_sum_and_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    rows = [[0, 2, 3], [], [1], [0, 1]]
    targets = np.array([1, 0, 0, 1])
    model = FactorizationMachine(
        rng.random(4), rng.normal(size=1), rng.normal(size=4), rng.normal(size=(2, 4))
    )
    features = np.array([0, 2, 3, 1, 0, 1]), np.array([0, 3, 3, 4, 6])
    linear = model.weights * model.values
    scaled = (model.factors * model.values).T
    logits = [
        model.bias[0]
        + linear[row].sum()
        + sum(a @ b for a, b in combinations(scaled[row], 2))
        for row in rows
    ]
    assert model.predict(*features) == pytest.approx(
        1 / (1 + np.exp(-np.array(logits)))
    )

    def log_loss():
        return -np.log(np.abs(1 - targets - model.predict(*features))).mean()

    for params, gradient in zip(
        (model.bias, model.weights, model.factors), model.gradients(*features, targets)
    ):
        for index in np.ndindex(params.shape):
            loss_before = log_loss()
            params[index] += 1e-7
            assert (log_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


@pytest.mark.parametrize(
    "rank, accuracies",
    [(4, (0.97, 1)), (0, (0, 0.8))],
    ids=["with factors", "weights only"],
)
def test_learning_toxic_word_pairs_requires_latent_factors(spark, rank, accuracies):
    rng = random.Random(2)
    pair_labels = {
        "vermin zorbs": 1,
        "vermin garden": 0,
        "visit zorbs": 0,
        "visit garden": 1,
    }
    pairs = rng.choices(list(pair_labels), k=1200)
    docs = make_documents_df(
        spark, [" ".join([*random_words(rng, 15), pair]) for pair in pairs]
    )
    train_labels = labels(
        spark, [(n, pair_labels[pair]) for n, pair in enumerate(pairs[:900])]
    )
    model = train_toxicity(docs, train_labels, training=TrainingConfig(rank=rank))
    held_out = rows_of(
        score_toxicity(docs, model).filter("doc_id >= 900"), "doc_id", "predicted"
    )
    assert (
        accuracies[0]
        <= np.mean([predicted == pair_labels[pairs[n]] for n, predicted in held_out])
        <= accuracies[1]
    )


@pytest.mark.parametrize(
    "training, convicts", [(TrainingConfig(), True), (TrainingConfig(dropout=0), False)]
)
def test_dropout_lets_model_flag_co_occurring_insults_in_isolation(training, convicts):
    rows = [[0, 1, 2, 3]] * 30 + [[0]] * 70 + [[0, 4]] * 100
    is_toxic = np.array([1 in row for row in rows])
    model = fit(
        np.concatenate(rows),
        sizes_to_bounds([len(row) for row in rows]),
        is_toxic,
        np.ones(5),
        training,
    )
    clean_score, insult_score = model.predict(
        np.array([0, 4, 0, 3]), np.array([0, 2, 4])
    )
    assert clean_score < 0.5 and (insult_score >= 0.5) == convicts


def test_held_out_recall_is_high_and_false_positive_rate_is_low(spark):
    scored = jobs.document_toxicity(spark, get_sample_dir("sf0.1")).filter("held_out")
    rates = (
        scored.join(read_table(spark, get_sample_dir("sf0.1"), "labels"), "doc_id")
        .groupBy("toxic")
        .avg("predicted")
    )
    positive_rate_by_label = dict(rates.collect())
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    docs = [
        (n, "you numbskull" if n % 2 else "you friend", "en", "web", 0)
        for n in range(40)
    ]
    scores = []
    for flip in (0, 1):
        label_rows = [
            (n, 1, n % 2 ^ (flip and zlib.crc32(str(n).encode()) % 5 == 0))
            for n in range(40)
        ]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=label_rows
        )
        scores.append(rows_of(jobs.document_toxicity(spark, data_dir)))
    assert scores[0] == scores[1]


def test_handles_edge_case_documents_and_labels(spark):
    train_docs = make_documents_df(
        spark,
        [
            *["you numbskull", "you friend", "you there"] * 20,
            (0, "you numbskull"),
            (60, None),
        ],
    )
    label_rows = [(n, int(n % 3 == 0)) for n in range(60)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (60, 0),
        (999, 1),
    ]
    model = train_toxicity(train_docs, labels(spark, label_rows))
    docs = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, *[(None, "calm " * 500_000 + "NUMBSKULLS!")] * 2]
    )
    assert rows_of(score_toxicity(docs, model), "doc_id", "predicted") == [
        (None, 1)
    ] * 2 + [(n, 0) for n in range(len(EDGE_CASE_TEXTS))]
    assert rows_of(drop_toxic(docs, model)) == rows_of(docs.dropna(subset="doc_id"))
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = make_documents_df(spark, ["anything"])
    assert rows_of(score_toxicity(docs, train_toxicity(docs, labels(spark, [])))) == [
        (0, pytest.approx(0.25), 0)
    ]
