"""Logistic regression on hashed features, trained on soft (probabilistic) labels."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

FEATURE_COUNT = 1 << 18
EPOCHS = 8
LEARNING_RATE = 0.5

FEATURES_SCHEMA = "slots array<int>, values array<float>"


class Features(NamedTuple):
    """A sparse vector of distinct indices (``slots``) and their ``values``."""

    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def hashed(cls, names: Iterable[bytes], values: np.ndarray | None = None) -> Self:
        """Hash feature names to slots and sum the values in each slot. Values default to 1."""
        slots, inverse = np.unique(
            np.fromiter(map(crc32, names), np.int64) % FEATURE_COUNT,
            return_inverse=True,
        )
        return cls(
            slots.astype(np.int32), np.bincount(inverse, values).astype(np.float32)
        )


@dataclass(frozen=True)
class LinearScorer:
    """A logistic regression model with one weight per slot (1 MiB in total)."""

    weights: np.ndarray

    @classmethod
    def fit(cls, sample: DataFrame) -> Self:
        """Train with AdaGrad on a bounded ``sample`` of features and ``label``, ordered by ``draw``."""
        table = (
            sample.select("slots", "values", "label", "draw").toArrow().sort_by("draw")
        )
        rows = [
            (Features(slots.values.to_numpy(), values.values.to_numpy()), label.as_py())
            for slots, values, label in zip(
                table["slots"], table["values"], table["label"], strict=True
            )
        ]
        scorer = cls(np.zeros(FEATURE_COUNT, np.float32))
        sum_sq_grad = np.full(FEATURE_COUNT, 0.1)
        for features, label in rows * EPOCHS:
            gradient = (label - scorer.chance(features)) * features.values
            sum_sq_grad[features.slots] += gradient**2
            scorer.weights[features.slots] += (
                LEARNING_RATE * gradient / np.sqrt(sum_sq_grad[features.slots])
            )
        return scorer

    def chance(self, features: Features) -> float:
        """Return the probability of the positive class, or 0.5 if the features have no learned weights."""
        return (
            float(
                1
                + np.tanh(
                    np.float64(self.weights[features.slots] @ features.values) / 2
                )
            )
            / 2
        )
