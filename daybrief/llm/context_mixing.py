"""A bit-level language model based on logistic context mixing.

Each bit is predicted from several contexts: the earlier bits of its byte plus 0 to ``order`` preceding bytes.

1. Each *predictor* looks up the zero and one counts for its context (see ``context_counts``) and outputs log odds.
2. The *mixer* computes a weighted sum of these log odds. A gate selects the weights from the bit's position in its
   byte, the byte's position in its word, and the frequency of the longest context.
3. The *refiner*, an adaptive probability map, calibrates the mixed log odds using past errors at similar odds.

The mixer and refiner are trained online in a single pass (Mahoney, "Adaptive weighing of
context models for lossless data compression", 2005). A byte's cost depends only on its *window*: the byte and its
context, packed into an integer. The corpus is therefore first aggregated into distinct windows with counts, so
training covers every byte and does not depend on how the corpus is partitioned.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from daybrief.llm.batches import Columns, map_batches, lengths_to_offsets
from daybrief.llm.context_counts import EMPTY, count_bits, count_follower_bits
from daybrief.operators.skew import SkewProfile
from daybrief.storage.scratch import durable_table

# Text is modelled in lowercase, so uppercase letters are free to serve as start and end markers.
START, END = b"S", b"E"

LEARNING_RATE = 0.1
# Windows per gradient step, and approximate windows per learner. The learners' parameters are averaged afterwards.
STEP_WINDOWS = 256
LEARNER_WINDOWS = 200_000
# Maximum number of training rows that a frequent window is split into.
_MAX_PIECES = 4096

_PRIOR_COUNT = 0.2
_CONFIDENCE_LEVELS = 8
# The refiner interpolates between corrections at integer log odds up to this magnitude.
_MAX_ODDS = 16
_KNOTS = 2 * _MAX_ODDS + 2
_MIN_TABLE_BITS = 14
_CACHE_BITS = 21
# Windows per prediction batch; the intermediate arrays should fit in the CPU cache.
_PREDICTED_WINDOWS = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BIT_POSITIONS = np.arange(8)


@dataclass(frozen=True)
class MixerConfig:
    """The maximum context length in bytes, and the broadcast size limit: ``1 << table_bits`` slots of 12 bytes.

    Counts beyond the limit are joined instead, so it affects the execution strategy but not the result.
    """

    order: int = 5
    table_bits: int = 23

    def __post_init__(self) -> None:
        if not (1 <= self.order <= 7 and _MIN_TABLE_BITS <= self.table_bits <= 27):
            raise ValueError(
                f"The order must lie from 1 to 7, and the table's bits from {_MIN_TABLE_BITS} to 27"
            )

    def windows(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the window for every byte of the texts, in order. A window's highest byte is the one to predict."""
        padded = b"".join(START * 8 + text for text in texts)
        sliding_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        in_text = np.ones(len(padded), bool)
        in_text[
            lengths_to_offsets([8 + len(text) for text in texts])[:-1, None]
            + _BIT_POSITIONS
        ] = False
        return sliding_windows[in_text[7:]] >> 8 * (7 - self.order)

    def next_bytes(self, windows: np.ndarray) -> np.ndarray:
        return (windows >> 8 * self.order).astype(np.int64)

    def contexts(self, windows: np.ndarray) -> np.ndarray:
        """Return the context key for each window and predictor: the context bytes prefixed with a 1 bit."""
        lengths = np.arange(self.order + 1, dtype=np.uint64)
        contexts = (windows[:, None] & (1 << 8 * self.order) - 1) >> 8 * (
            self.order - lengths
        )
        return (1 << 8 * lengths | contexts).view(np.int64)

    def places_in_word(self, windows: np.ndarray) -> np.ndarray:
        """Return the number of bytes of the current word in each window's context."""
        positions = np.full(len(windows), self.order)
        for byte_index in range(self.order):
            positions[windows >> 8 * byte_index & 255 == ord(" ")] = (
                self.order - 1 - byte_index
            )
        return positions


class _Prediction(NamedTuple):
    """Per-bit results of the forward pass over a batch of windows, kept for computing the gradient."""

    bits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    past_knot: np.ndarray
    refined: np.ndarray


@dataclass(frozen=True)
class ContextMixer:
    """A model with broadcast ``counts``, refiner and mixer ``parameters``, and non-broadcast ``rare`` contexts."""

    shape: MixerConfig
    counts: Broadcast
    parameters: np.ndarray
    rare: DataFrame | None = None

    @classmethod
    def untrained(cls, config: MixerConfig, counts: Broadcast) -> "ContextMixer":
        """Create a model with uniform mixer weights and zero refiner corrections."""
        num_predictors = config.order + 1
        num_gates = 8 * (config.order + 1) * _CONFIDENCE_LEVELS
        parameters = np.concatenate(
            [
                np.zeros(256 * _KNOTS),
                np.full(num_gates * num_predictors, 1 / num_predictors),
            ]
        )
        return cls(config, counts, parameters.astype(np.float32))

    @property
    def corrections(self) -> np.ndarray:
        return self.parameters[: 256 * _KNOTS]

    @property
    def weights(self) -> np.ndarray:
        return self.parameters[256 * _KNOTS :].reshape(-1, self.shape.order + 1)

    def for_tasks(self) -> "ContextMixer":
        """Return a copy without the DataFrame of rare contexts, which cannot be serialized to executors."""
        return replace(self, rare=None)

    def costs(
        self, windows: np.ndarray, rare_counts: pa.ListArray | None = None
    ) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each window.

        Without ``rare_counts``, windows that may have a rare context get NaN; see :meth:`join_costs`.
        """
        costs = np.empty(len(windows), np.float32)
        for start in range(0, len(windows), _PREDICTED_WINDOWS):
            batch = slice(start, start + _PREDICTED_WINDOWS)
            prediction = self._predict(
                windows[batch], rare_counts and rare_counts[batch], counted=False
            )
            error_log_odds = np.where(
                prediction.bits, -prediction.refined, prediction.refined
            )
            costs[batch] = np.logaddexp(0, error_log_odds).sum(axis=1) / math.log(2)
        if rare_counts is None and not self.counts.value.whole:
            # A shorter context is at least as frequent as the longest, so it is broadcast whenever the longest is.
            costs[
                self.counts.value.roots(self.shape.contexts(windows)[:, -1]) == EMPTY
            ] = np.nan
        return costs

    def join_costs(self, df: DataFrame) -> DataFrame:
        """Add each ``window``'s ``cost`` to a materialized table by joining distinct windows to ``rare`` contexts."""
        model = self.for_tasks()

        def score(batch: pa.RecordBatch) -> Columns:
            return {
                "window": batch["window"],
                "cost": model.costs(_windows_to_numpy(batch), batch["joined"]),
            }

        windows = self._join_counts(durable_table(df.select("window").distinct()))
        costs = durable_table(
            map_batches(
                windows,
                lambda batches: map(score, batches),
                "window bigint, cost float",
            )
        )
        return SkewProfile.measure(df, "window").join(df, costs)

    def learn(
        self,
        windows: np.ndarray,
        frequencies: np.ndarray,
        rare_counts: pa.ListArray | None = None,
    ) -> None:
        """Train on a stream of windows with mini-batch AdaGrad, updating the parameters in place."""
        sum_sq_grad = np.ones(len(self.parameters))
        sample_weights = frequencies / frequencies.mean()
        for start in range(0, len(windows), STEP_WINDOWS):
            batch = slice(start, start + STEP_WINDOWS)
            prediction = self._predict(
                windows[batch], rare_counts and rare_counts[batch], counted=True
            )
            gradient = self._gradient(prediction, sample_weights[batch, None])
            sum_sq_grad += gradient**2
            self.parameters[:] += LEARNING_RATE * gradient / np.sqrt(sum_sq_grad)

    def _join_counts(self, windows: DataFrame) -> DataFrame:
        """Add rare-context bit counts to materialized, distinct windows as ``joined`` (null if there are none)."""
        config, counts = self.shape, self.counts

        def get_keys(batch: pa.RecordBatch) -> Columns:
            contexts = config.contexts(_windows_to_numpy(batch))
            rows, lengths = np.nonzero(counts.value.roots(contexts) == EMPTY)
            return {
                "window": batch["window"].take(rows),
                "length": lengths,
                "context": contexts[rows, lengths],
            }

        def get_counts(batch: pa.RecordBatch) -> Columns:
            bit_counts = count_follower_bits(
                batch["followers"],
                _bit_paths(config.next_bytes(_windows_to_numpy(batch)))[1],
            )
            count_lists = pa.ListArray.from_arrays(
                16 * np.arange(len(bit_counts) + 1), bit_counts.ravel()
            )
            return {
                "window": batch["window"],
                "length": batch["length"],
                "seen": count_lists,
            }

        keys = map_batches(
            windows,
            lambda batches: map(get_keys, batches),
            "window bigint, length int, context bigint",
        )
        matched = SkewProfile.measure(keys, "context").join(
            keys, self.rare.hint("merge")
        )
        rare_counts = (
            map_batches(
                matched,
                lambda batches: map(get_counts, batches),
                "window bigint, length int, seen array<float>",
            )
            .groupBy("window")
            .agg(collect_list(struct("length", "seen")).alias("joined"))
        )
        return windows.join(rare_counts.hint("merge"), "window", "left")

    def _predict(
        self, windows: np.ndarray, rare_counts: pa.ListArray | None, counted: bool
    ) -> _Prediction:
        """Run the forward pass. If ``counted``, leave each bit out of its counts to avoid overfitting rare contexts."""
        nodes, bits = _bit_paths(self.shape.next_bytes(windows))
        bit_counts = self.counts.value.seen(
            self.counts.value.roots(self.shape.contexts(windows)), bits
        )
        if rare_counts is not None:
            rows = np.arange(len(windows)).repeat(
                rare_counts.value_lengths().fill_null(0).to_numpy()
            )
            lengths, counts = rare_counts.flatten().flatten()
            bit_counts[rows, :, lengths.to_numpy()] = (
                counts.flatten().to_numpy().reshape(-1, 8, 2)
            )
        zeros = bit_counts[..., 0]
        ones = bit_counts[..., 1]
        if counted:
            zeros = zeros - (1 - bits[..., None])
            ones = ones - bits[..., None]
        inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))

        confidence = np.minimum(
            (np.frexp(zeros[..., -1] + ones[..., -1])[1] + 1) // 2,
            _CONFIDENCE_LEVELS - 1,
        )
        gates = (
            self.shape.places_in_word(windows)[:, None] * 8 + _BIT_POSITIONS
        ) * _CONFIDENCE_LEVELS + confidence
        mixed = np.einsum("wbp,wbp->wb", inputs, self.weights.take(gates, axis=0)).clip(
            -_MAX_ODDS, _MAX_ODDS
        )

        floored = np.floor(mixed)
        knots = nodes * _KNOTS + floored.astype(np.int64) + _MAX_ODDS
        fraction = mixed - floored
        refined = (
            mixed
            + self.corrections[knots] * (1 - fraction)
            + self.corrections[knots + 1] * fraction
        )
        return _Prediction(bits, inputs, gates, mixed, knots, fraction, refined)

    def _gradient(
        self, prediction: _Prediction, sample_weights: np.ndarray
    ) -> np.ndarray:
        mixer_error = sample_weights * (
            prediction.bits - 1 / (1 + np.exp(-prediction.mixed))
        )
        refiner_error = sample_weights * (
            prediction.bits - 1 / (1 + np.exp(-prediction.refined))
        )
        num_predictors = self.shape.order + 1
        weight_indices = (
            len(self.corrections)
            + prediction.gates[..., None] * num_predictors
            + np.arange(num_predictors)
        )
        indices = (weight_indices, prediction.knots, prediction.knots + 1)
        upper_knot_grad = refiner_error * prediction.past_knot
        grads = (
            mixer_error[..., None] * prediction.inputs,
            refiner_error - upper_knot_grad,
            upper_knot_grad,
        )
        return np.bincount(
            np.concatenate(indices, axis=None),
            np.concatenate(grads, axis=None),
            len(self.parameters),
        )


class CodeLengthScorer:
    """Computes text code lengths within one task. Most windows recur, so their costs are kept in a fixed-size cache."""

    def __init__(self, model: ContextMixer) -> None:
        self.model = model
        self._windows = np.zeros(1 << _CACHE_BITS, np.uint64)
        self._costs = np.full(1 << _CACHE_BITS, model.costs(self._windows[:1])[0])

    def total_bits(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's code length in bits. Texts must be non-empty and must not need a rare context."""
        bits, unscored = self.partial_bits(texts)
        if len(unscored.values):
            raise ValueError(
                "These texts need counts that are not broadcast; use partial_bits and join_costs"
            )
        return bits

    def partial_bits(self, texts: Sequence[bytes]) -> tuple[np.ndarray, pa.ListArray]:
        """Return each non-empty text's partial code length from the broadcast counts, and its unscored windows."""
        windows = self.model.shape.windows(texts)
        slots = _hash(windows, _CACHE_BITS)
        costs = self._costs.take(slots)
        cache_misses = np.flatnonzero(self._windows.take(slots) != windows)

        new_windows, inverse = np.unique(windows[cache_misses], return_inverse=True)
        new_costs = self.model.costs(new_windows)
        costs[cache_misses] = new_costs[inverse]
        new_slots, first_indices = np.unique(
            _hash(new_windows, _CACHE_BITS), return_index=True
        )
        self._windows[new_slots], self._costs[new_slots] = (
            new_windows[first_indices],
            new_costs[first_indices],
        )

        offsets = lengths_to_offsets([len(text) for text in texts])
        unscored = np.flatnonzero(np.isnan(costs))
        costs[unscored] = 0
        bits = np.add.reduceat(costs, offsets[:-1], dtype=np.float64)
        return bits, pa.ListArray.from_arrays(
            np.searchsorted(unscored, offsets), windows[unscored].view(np.int64)
        )


def fit_context_mixer(windows: DataFrame, config: MixerConfig) -> ContextMixer:
    """Train a model on a materialized table of each distinct ``window`` and its ``count``."""
    frequent, rare = count_bits(
        _build_context_events(windows, config), 1 << config.table_bits
    )
    counts = windows.sparkSession.sparkContext.broadcast(frequent)
    model = replace(ContextMixer.untrained(config, counts), rare=rare)

    def train_learner(stream: pa.Table) -> pa.Table:
        stream = stream.sort_by("turn")
        rare_counts = None if counts.value.whole else stream["joined"].combine_chunks()
        learner = ContextMixer.untrained(config, counts)
        learner.learn(
            _windows_to_numpy(stream), stream["repeats"].to_numpy(), rare_counts
        )
        return pa.table(
            {"index": np.arange(len(learner.parameters)), "value": learner.parameters}
        )

    streams = _assign_windows_to_learners(
        windows if frequent.whole else durable_table(model._join_counts(windows))
    )
    learner_params = streams.groupBy("learner").applyInArrow(
        train_learner, "index bigint, value float"
    )
    mean_params = (
        learner_params.groupBy("index").agg(avg("value").alias("value")).toArrow()
    )
    model.parameters[mean_params["index"].to_numpy()] = mean_params["value"].to_numpy()
    return model


def _build_context_events(windows: DataFrame, config: MixerConfig) -> DataFrame:
    """Expand each window into one row per context, with the window's last byte and count."""

    def expand(batch: pa.RecordBatch) -> Columns:
        packed = _windows_to_numpy(batch)
        num_predictors = config.order + 1
        return {
            "context": config.contexts(packed).ravel(),
            "byte": config.next_bytes(packed).repeat(num_predictors),
            "count": batch["count"].to_numpy().repeat(num_predictors),
        }

    return map_batches(
        windows,
        lambda batches: map(expand, batches),
        "context bigint, byte int, count bigint",
    )


def _assign_windows_to_learners(windows: DataFrame) -> DataFrame:
    """Assign windows to learners in pseudorandom order, splitting frequent ones so none dominates a gradient step."""
    num_windows, mean_count = windows.agg(count("*"), avg("count")).first()
    num_splits = least(ceil(col("count") / (mean_count or 1)), lit(_MAX_PIECES))
    shuffle_key = xxhash64("window", "piece")
    return windows.withColumn("piece", explode(sequence(lit(1), num_splits))).select(
        pmod(shuffle_key, 2 * num_windows // LEARNER_WINDOWS + 1).alias("learner"),
        shuffle_key.alias("turn"),
        *windows.drop("count").columns,
        (col("count") / num_splits).alias("repeats"),
    )


def _windows_to_numpy(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["window"].to_numpy().view(np.uint64)


def _bit_paths(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix (with a leading 1) and value of each bit of each byte, most significant bit first."""
    return (values[:, None] | 256) >> 8 - _BIT_POSITIONS, values[
        :, None
    ] >> 7 - _BIT_POSITIONS & 1


def _hash(values: np.ndarray, bits: int) -> np.ndarray:
    return (values * _HASH_MULTIPLIER >> 64 - bits).view(np.int64)
