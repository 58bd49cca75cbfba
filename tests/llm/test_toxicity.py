"""Tests for the toxicity model. All insults and group names in the test data are fictional."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from cityflow.llm import queries
from cityflow.llm.factorization import FactorizationMachine, SparseRows
from cityflow.llm.terms import TermHasher
from cityflow.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan


def create_labels_df(spark, labels):
    return create_df(spark, "doc_id bigint, toxic int", list(enumerate(labels)))


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    labels = [i % 4 == 0 for i in range(200)]
    texts = [
        generate_random_text(rng, 60) + " you blorfhead, zibbling twerp" * is_toxic
        for is_toxic in labels
    ]
    return documents(spark, texts), create_labels_df(spark, map(int, labels))


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradients():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(size=shape) for shape in (1, 5, (5, 3))]
    fm = FactorizationMachine(*parameters)
    x = rng.random(5)
    rows = SparseRows.of(
        [(np.arange(0), x[:0]), (np.arange(5), x), (np.arange(0), x[:0])]
    )
    interaction_sum = np.triu(fm.factors @ fm.factors.T * np.outer(x, x), 1).sum()
    logits = fm.bias + np.array([0, fm.weights @ x + interaction_sum, 0])
    assert fm.probabilities(rows) == pytest.approx(1 / (1 + np.exp(-logits)))

    for parameter, gradient in zip(parameters, fm.gradients(rows, np.ones(3))):
        base_loss = -np.log(fm.probabilities(rows)).mean()
        parameter.flat[-1] += 1e-7
        numerical_gradient = (-np.log(fm.probabilities(rows)).mean() - base_loss) / 1e-7
        assert gradient.flat[-1] == pytest.approx(numerical_gradient, abs=1e-5)


def test_term_hashes_are_independent_of_position():
    hasher = TermHasher()
    word_hashes, _ = hasher.rates("Éclairage")
    assert len(word_hashes) > 1
    assert set(word_hashes) < set(hasher.rates("x " * 99_998 + "(éclairage!)")[0])
    assert (
        0 < len(set(word_hashes) & set(hasher.rates("éclaircir")[0])) < len(word_hashes)
    )


def test_learns_interactions_that_a_linear_model_cannot(spark):
    rng = random.Random(2)
    pairs = [(i % 2, i // 2 % 2) for i in range(600)]
    slurs, groups = ["grub", "muck"], ["vexi", "orli"]
    docs_df = documents(
        spark,
        [f"{slurs[a]} {generate_random_text(rng, 20)} {groups[b]}" for a, b in pairs],
    )
    y_true = np.array([int(a == b) for a, b in pairs])

    def compute_holdout_accuracy(rank: int) -> float:
        fitted_model = fit_toxicity(
            docs_df, create_labels_df(spark, y_true[:400].tolist()), rank=rank
        )
        return (
            collect_sorted_by_id(score_toxicity(docs_df, fitted_model), "predicted")
            == y_true
        )[400:].mean()

    assert compute_holdout_accuracy(rank=4) > 0.95
    assert compute_holdout_accuracy(rank=0) < 0.7


def test_learns_interactions_of_rare_terms_with_no_marginal_signal(spark):
    rng = random.Random(4)
    common_terms = [f"c{i}" for i in range(250)]
    slurs, groups = ["grub", "muck"], ["vexi", "orli"]
    pairs = [(i % 2, i // 2 % 2) for i in range(4_000)]
    y_true = np.array([int(a == b) for a, b in pairs])
    has_pair = np.arange(4_000) // 4 % 5 == 0
    texts = []
    for (a, b), is_paired in zip(pairs, has_pair):
        signal_text = (
            f"{slurs[a]} {groups[b]}"
            if is_paired
            else "blorfhead" if a == b else "welcome"
        )
        texts.append(
            " ".join(
                [
                    signal_text,
                    *rng.sample(common_terms, 40),
                    generate_random_text(rng, 20),
                ]
            )
        )
    docs_df = documents(spark, texts)
    fitted_model = fit_toxicity(
        docs_df, create_labels_df(spark, y_true[:3_000].tolist())
    )
    assert not np.isin(
        TermHasher().rates(" ".join(slurs + groups))[0], fitted_model.terms
    ).any()
    scores = np.array(
        collect_sorted_by_id(score_toxicity(docs_df, fitted_model), "score")
    )[3_000:]
    clean_scores, toxic_scores = (
        scores[(has_pair & (y_true == label))[3_000:]] for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9


def test_scores_null_blank_and_long_texts_without_truncation(spark, model):
    clean_text = generate_random_text(random.Random(3), 100_000)
    texts = [
        None,
        "",
        " \n",
        clean_text,
        clean_text + " you blorfhead, zibbling twerp" * 1500,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "score", "Predicted")
    scored_df = score_toxicity(docs_df.union(docs_df), model)
    scores = collect_sorted_by_id(scored_df, "score")
    assert len(set(scores[:6])) == 1 and all(0 < score < 1 for score in scores)
    assert collect_sorted_by_id(scored_df, "predicted") == [0] * 8 + [1] * 2
    assert "Exchange" not in get_physical_plan(scored_df)
    assert collect_sorted_by_id(drop_toxic(docs_df, model), "doc_id") == [0, 1, 2, 3]
    assert_preserves_conflicting_columns(drop_toxic(docs_df, model))
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_fit_ignores_partitioning_duplicates_and_invalid_labels(spark, examples, model):
    docs_df, labels_df = examples
    invalid_df = create_df(
        spark, "doc_id bigint, toxic int", [(None, 1), (1, None), (2, 7), (999, 1)]
    )
    refitted_model = fit_toxicity(
        docs_df.union(docs_df).repartition(5),
        labels_df.union(labels_df).union(invalid_df),
    )
    assert (refitted_model.terms == model.terms).all()
    assert (refitted_model.machine.factors == model.machine.factors).all()


def test_scores_are_neutral_unless_trained_on_both_classes(spark):
    docs_df = documents(spark, ["one", None])
    for labels in ([], [0, 0]):
        fitted_model = fit_toxicity(docs_df, create_labels_df(spark, labels))
        assert collect_sorted_by_id(score_toxicity(docs_df, fitted_model), "score") == [
            0.5,
            0.5,
        ]


def test_sample_holdout_has_high_recall_and_low_false_positive_rate(spark, data_root):
    data_dir = data_root / "sf0.1"
    scored_by_id = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, str(data_dir)).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scored_by_id.items()
    )
    labels = [
        row
        for row in read_sample_rows(data_dir, "labels")
        if scored_by_id[row["doc_id"]].held_out
    ]
    y_true, y_pred = np.array(
        [(r["toxic"], scored_by_id[r["doc_id"]].predicted) for r in labels]
    ).T
    assert y_pred[y_true == 1].mean() > 0.85
    assert y_pred[y_true == 0].mean() < 0.005
