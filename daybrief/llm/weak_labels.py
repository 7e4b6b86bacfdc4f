"""Weak supervision: derive training labels from the votes of noisy labelers, without ground truth.

Each labeler votes positive, votes negative or abstains on a row. Expectation-maximisation estimates each labeler's
class-conditional vote rates from the agreement between labelers (Dawid and Skene, 1979). It only needs the row count
per vote pattern, which Spark aggregates over the full dataset. With n labelers there are at most 3^n patterns,
regardless of corpus size.
"""

from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

AGAINST, ABSTAIN, FOR = -1, 0, 1

# The prior's total pseudo-count is PRIOR_POSITIVE_RATE times the row count, plus PRIOR_ROWS. Without a prior, a
# corpus containing only one class would still be split into two.
PRIOR_POSITIVE_RATE = 0.05
PRIOR_ROWS = 10
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


class LabelerPrior(NamedTuple):
    """Prior probabilities that a labeler votes negative, abstains or votes positive, given the true class.

    Set ``silence_tells`` if abstention is informative, i.e. labelers vote only when they detect something. Leave it
    false if they abstain for unrelated reasons, such as a text being too short, so those rows do not form a class.
    """

    on_negative: tuple[float, float, float]
    on_positive: tuple[float, float, float]
    silence_tells: bool


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene model: the positive class share, and vote ``rates`` indexed by class, labeler and vote."""

    positive_share: float
    rates: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray, prior: LabelerPrior) -> Self:
        """Fit the model with EM, given the patterns in ``votes`` and their row ``counts``."""
        prior_rates = np.array([prior.on_negative, prior.on_positive])[
            :, None, :
        ].repeat(votes.shape[1], axis=1)
        one_hot = votes[:, :, None] == (AGAINST, ABSTAIN, FOR)
        pseudo_count = (PRIOR_POSITIVE_RATE * counts.sum() + PRIOR_ROWS) / 2
        model = cls(0.5, prior_rates)
        for _ in range(_MAX_ITERATIONS):
            p_positive = model.posterior(votes)
            weights = np.stack([1 - p_positive, p_positive]) * counts
            class_counts = weights.sum(axis=1) + pseudo_count
            rates = (
                np.einsum("cp,plv->clv", weights, one_hot) + pseudo_count * prior_rates
            ) / class_counts[:, None, None]
            if not prior.silence_tells:
                rates = _equalize_abstain_rates(rates, class_counts)
            delta = np.abs(rates - model.rates).max()
            model = cls(class_counts[1] / class_counts.sum(), rates)
            if delta < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each vote pattern, or zero if it has no positive vote."""
        log_ratio = np.log(self.rates[1] / self.rates[0])[
            np.arange(votes.shape[1]), votes - AGAINST
        ].sum(axis=1)
        odds = np.exp(log_ratio) * self.positive_share / (1 - self.positive_share)
        return np.where((votes == FOR).any(axis=1), odds / (1 + odds), 0)

    def accuracies(self) -> np.ndarray:
        """Return each labeler's estimated accuracy, excluding abstentions."""
        negative = self.rates[0] * (1 - self.positive_share)
        positive = self.rates[1] * self.positive_share
        correct = negative[:, 0] + positive[:, 2]
        incorrect = negative[:, 2] + positive[:, 0]
        return correct / (correct + incorrect)


class WeakLabels(NamedTuple):
    """The label model for each ``kind``, and a bounded sample of rows with their posterior as ``label``."""

    models: dict[str, LabelModel]
    sample: DataFrame


def generate_weak_labels(
    votes_df: DataFrame, prior: LabelerPrior, sample_rows: int
) -> WeakLabels:
    """Fit a label model per ``kind`` on the ``votes`` arrays of all rows, and label up to ``sample_rows`` rows.

    Sampling uses ``draw``, a uniform value shared only by duplicate rows. The sample is stratified by vote pattern,
    taking the same number of rows from each where available, so that rare patterns are represented.
    """
    patterns = sorted(votes_df.groupBy("kind", "votes").count().collect())
    models, labels = {}, []
    for kind, rows in groupby(patterns, lambda row: row["kind"]):
        _, votes, counts = map(np.array, zip(*rows, strict=True))
        models[kind] = LabelModel.fit(votes, counts, prior)
        labels += models[kind].posterior(votes).tolist()

    cap = _compute_pattern_cap([row["count"] for row in patterns], sample_rows)
    schema = {
        "kind": pa.string(),
        "votes": pa.list_(pa.int8()),
        "count": pa.int64(),
        "label": pa.float64(),
    }
    label_rows = [
        {**row.asDict(), "label": label}
        for row, label in zip(patterns, labels, strict=True)
    ]
    labels_df = votes_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(label_rows, pa.schema(schema))
    )
    rank = col("draw") * col("count")
    sample_df = (
        votes_df.join(broadcast(labels_df), ["kind", "votes"])
        .filter(rank < cap)
        .dropDuplicates(["draw"])
    )
    return WeakLabels(models, sample_df.orderBy(rank).limit(sample_rows).drop("count"))


def _equalize_abstain_rates(rates: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Rescale the rates so that each labeler has the same abstain rate in both classes."""
    abstain_rates = np.average(rates[:, :, 1], axis=0, weights=class_counts)
    tied_rates = rates * ((1 - abstain_rates) / (1 - rates[:, :, 1]))[:, :, None]
    tied_rates[:, :, 1] = abstain_rates
    return tied_rates


def _compute_pattern_cap(counts: list[int], row_budget: int) -> float:
    """Return the per-pattern row cap that keeps the total sample size within ``row_budget``."""
    for i, count in enumerate(sorted(counts)):
        if count * (len(counts) - i) > row_budget:
            return row_budget / (len(counts) - i)
        row_budget -= count
    return float(max(counts, default=0))
