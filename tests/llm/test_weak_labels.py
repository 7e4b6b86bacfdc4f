import numpy as np
import pytest

from daybrief.llm.weak_labels import LabelerPrior, LabelModel, generate_weak_labels
from tests.llm.corpora import create_df

EXPECTED = LabelerPrior((0.5, 0.3, 0.2), (0.2, 0.3, 0.5), silence_tells=False)


def test_recovers_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.7, 0.6, 0.55, 0.55])
    true_labels = np.where(rng.random(50_000) < 0.3, 1, -1)
    accuracy_draws, coverage_draws = rng.random((2, len(true_labels), len(accuracies)))
    votes = (
        true_labels[:, None]
        * np.where(accuracy_draws < accuracies, 1, -1)
        * (coverage_draws < 0.8)
    )

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True), EXPECTED)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.04)
    assert model.positive_share == pytest.approx(0.3, abs=0.03)
    model_predictions = model.posterior(votes) > 0.5
    majority_predictions = votes.sum(axis=1) > 0
    assert (model_predictions == (true_labels > 0)).mean() > (
        majority_predictions == (true_labels > 0)
    ).mean() + 0.05


def test_sample_is_bounded_and_keeps_rare_vote_patterns(spark):
    rng = np.random.default_rng(1)
    rows = [
        ("a", [1, 1] if n < 5 else [-1, 0], draw)
        for n, draw in enumerate(rng.random(3000))
    ]
    votes_df = create_df(
        spark,
        [*rows, *[("b", [1, 0], 0.0)] * 500],
        "kind string, votes array<tinyint>, draw double",
    )
    models, sample_df = generate_weak_labels(votes_df, EXPECTED, sample_rows=100)
    sampled_rows = sample_df.collect()
    assert set(models) == {"a", "b"}
    assert 30 < len(sampled_rows) <= 100
    assert sum(row.votes == [1, 1] for row in sampled_rows) == 5
    assert sum(row.kind == "b" for row in sampled_rows) == 1
    assert {row.label for row in sampled_rows if row.votes == [-1, 0]} == {0}
