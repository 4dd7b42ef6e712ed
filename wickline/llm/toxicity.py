"""Toxicity grading by cumulative-link ordinal regression (McCullagh, 1980) on sparse text features.

A single score, the weighted sum of a text's features, is compared with ordered thresholds:
``P(grade <= j) = sigmoid(threshold[j] - score)``. Features are length-normalized word and stem
frequencies (rates), so one incidental occurrence does not flag a long text. Weights are
non-negative, so benign words cannot cancel out toxic ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    make_valid_utf8,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from wickline.llm import arrays
from wickline.llm.rows import pack_rows, unpack_rows, use_small_batches
from wickline.session import staging
from wickline.sources.files import ensure_min_partitions

_IS_WORD_BYTE = np.array([code >= 128 or chr(code).isalnum() for code in range(256)])
_STEM_BYTES = (4, 5, 6, 7, 8)
# Rates are per this many words. It is also added to each word count to smooth short texts' rates.
_RATE_NORMALIZATION_WORDS = 100
_TEXT_BATCH_BYTES = 1 << 19
_COUNT_BATCH_BYTES = 1 << 22
_PREFILTER_BITS = 18
_MAX_SWEEPS = 1000
_SWEEPS_PER_SEARCH = 20
_MAX_STEP_SIZE = 1.0
_L2_RATIO = 0.1


class _SparseMatrix(NamedTuple):
    """A text-by-feature matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SeverityModel:
    """Sorted feature hashes, their weights, and the thresholds between adjacent grades."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def at_most(self, texts: pa.Array) -> np.ndarray:
        """Return the cumulative probability ``P(grade <= j)`` for each text and grade ``j``."""
        rows, columns, rates = _compute_feature_rates(texts, self.features)
        scores = np.bincount(rows, rates * self.weights[columns], len(texts))
        return _sigmoid(np.append(self.thresholds, np.inf) - scores[:, None])


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    max_rows: int = 50_000,
    max_features: int = 1000,
    penalty: float = 0.02,
) -> SeverityModel:
    """Fit a model on at most ``max_rows`` labelled documents, sampled by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and an integer ``grade_column``: 0 is harmless, higher is more severe.
    Spark ranks all features in the sample by their correlation with ``grade > 0``, and weights for
    the top ``max_features`` are fitted with an elastic-net ``penalty``.

    Rows with a null id, grade or text are ignored. A document with several labels counts once, with
    its highest grade. With fewer than two distinct grades, the model always predicts the observed
    grade, or 0 if there is none.
    """
    use_small_batches(documents.sparkSession)
    with staging(documents.sparkSession) as stage:
        sampled_labels = (
            labels.groupBy("doc_id")
            .agg(F.max(grade_column).cast("int").alias("grade"))
            .dropna()
            .join(documents.select("doc_id"), "doc_id", "left_semi")
            .orderBy(xxhash64("doc_id"))
            .limit(max_rows)
        )
        sample = stage(
            documents.select("doc_id", "text")
            .dropna()
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "grade")
            .agg(make_valid_utf8(F.max("text")).alias("text"))
        )
        features = _select_top_features(sample, max_features)

        @arrow_udf("array<struct<column: long, rate: double>>")
        def vectorize(texts: pa.Array) -> pa.Array:
            rows, columns, rates = _compute_feature_rates(texts, features)
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
            entries = pa.StructArray.from_arrays([columns, rates], ["column", "rate"])
            return pa.ListArray.from_arrays(offsets, entries)

        training_data = sample.select(
            "doc_id", "grade", vectorize("text").alias("entries")
        ).toArrow()
    training_data = training_data.sort_by("doc_id")
    grades, ranks = np.unique(training_data["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return SeverityModel(
            features[:0], np.empty(0), np.array([grades.sum()]), np.empty(0)
        )
    entries, offsets = arrays.flatten_lists(training_data["entries"].combine_chunks())
    rows = np.repeat(np.arange(len(training_data)), np.diff(offsets))
    matrix = _SparseMatrix(rows, *(field.to_numpy() for field in entries.flatten()))
    weights, thresholds = _CoordinateDescent(
        matrix, len(features), ranks, penalty
    ).run()
    return SeverityModel(
        features[weights > 0], weights[weights > 0], grades, thresholds
    )


def score_severity(
    documents: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add the expected ``severity``, the median ``grade``, and ``toxic`` (``severity >= cutoff``).

    Each row is scored only on its full ``text``. Null text is treated as empty and gets the minimum
    score. Duplicate rows are retained, and empty input gives empty output. Other columns are
    preserved unless they share a name with a result column.
    """

    @arrow_udf("severity double, grade int")
    def predict(texts: pa.Array) -> pa.Array:
        cumulative_probs = model.at_most(texts)
        severity = np.diff(cumulative_probs, prepend=0.0) @ model.grades
        median = model.grades[(cumulative_probs < 0.5).sum(axis=1)].astype(np.int32)
        return pa.StructArray.from_arrays([severity, median], ["severity", "grade"])

    use_small_batches(documents.sparkSession)
    # Mark as nondeterministic so a filter on the result does not evaluate the UDF twice.
    predicted = predict.asNondeterministic()(make_valid_utf8("text"))
    rows = pack_rows(ensure_min_partitions(documents), predicted=predicted)
    severity = col("predicted.severity")
    grade = col("predicted.grade")
    return unpack_rows(rows, severity=severity, grade=grade, toxic=severity >= cutoff)


def drop_toxic(
    documents: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Filter out rows that ``score_severity`` flags as toxic, preserving the input columns."""
    scored = score_severity(
        documents.select(struct("*").alias("whole"), "text"), model, cutoff
    )
    return scored.where(~col("toxic")).select("whole.*")


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text index, hash and rate of every feature occurrence, in batches."""
    for chunk in arrays.chunk_texts(texts, _TEXT_BATCH_BYTES):
        data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts[chunk]))
        starts, lengths, counts = arrays.find_words(_IS_WORD_BYTE[data], offsets)
        text_indices = np.repeat(np.arange(chunk.start, chunk.stop), counts)
        rates = np.repeat(
            _RATE_NORMALIZATION_WORDS / (counts + _RATE_NORMALIZATION_WORDS), counts
        )
        yield text_indices, arrays.hash_bytes(data, starts, lengths), rates
        prefixes = arrays.sliding_uint64_view(data)[starts]
        for size in _STEM_BYTES:
            eligible = np.flatnonzero(lengths >= size)
            yield text_indices[eligible], arrays.mix64(
                prefixes[eligible] << 64 - 8 * size
            ), rates[eligible]


def _compute_feature_rates(texts: pa.Array, features: np.ndarray) -> _SparseMatrix:
    """Compute the rate of each feature in each text. ``features`` must be sorted."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[features >> 64 - _PREFILTER_BITS] = True
    cell_keys = [np.empty(0, np.int64)]
    values = [np.empty(0)]
    for text_indices, hashes, rates in _extract_features(texts):
        candidates = np.flatnonzero(
            prefilter[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
        )
        found, feature_indices = arrays.find_in_sorted(hashes[candidates], features)
        cell_keys.append(text_indices[candidates[found]] << 32 | feature_indices)
        values.append(rates[candidates[found]])
    cell_keys, codes = np.unique(np.concatenate(cell_keys), return_inverse=True)
    totals = np.bincount(codes, np.concatenate(values)).astype(float)
    return _SparseMatrix(*np.divmod(cell_keys, 1 << 32), totals)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the texts, and of the harmful texts, that contain each feature."""
    for batch in batches:
        for chunk in arrays.chunk_texts(batch["text"], _COUNT_BATCH_BYTES):
            text_indices, hashes, _ = map(
                np.concatenate, zip(*_extract_features(batch["text"][chunk]))
            )
            order = np.argsort(hashes, kind="stable")
            order = order[arrays.mark_run_starts(hashes[order], text_indices[order])]
            features, codes = np.unique(
                hashes[order].view(np.int64), return_inverse=True
            )
            harmful_counts = np.bincount(
                codes, batch["harmful"][chunk].to_numpy()[text_indices[order]]
            )
            columns = [features, np.bincount(codes), harmful_counts.astype(np.int64)]
            yield pa.record_batch(columns, ["feature", "texts", "harmful"])


def _select_top_features(sample: DataFrame, max_features: int) -> np.ndarray:
    sample = sample.select("text", (col("grade") > 0).cast("int").alias("harmful"))
    num_rows, base_rate = sample.agg(
        count("*"), coalesce(avg("harmful"), lit(0.0))
    ).first()
    support = F.sum("texts")
    correlation = try_divide(
        F.sum("harmful") - support * base_rate, sqrt(support * (num_rows - support))
    )
    top_features = (
        sample.mapInArrow(_count_features, "feature long, texts long, harmful long")
        .groupBy("feature")
        .agg(support.alias("support"), correlation.alias("correlation"))
        .where((col("support") > 1) & (col("correlation") > 0))
        .orderBy(desc("correlation"), "feature")
        .limit(max_features)
    )
    return np.sort(
        np.array([row.feature for row in top_features.collect()], np.int64).view(
            np.uint64
        )
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _CoordinateDescent:
    """Maximises the penalised likelihood by Newton steps in one weight or threshold at a time."""

    def __init__(
        self,
        matrix: _SparseMatrix,
        num_features: int,
        ranks: np.ndarray,
        penalty: float,
    ):
        order = np.argsort(matrix.columns, kind="stable")
        ends = np.cumsum(np.bincount(matrix.columns, minlength=num_features))
        self.columns = [
            (matrix.rows[indices], matrix.values[indices])
            for indices in np.split(order, ends)
        ]
        self.ranks, self.penalty = ranks, penalty
        self.rows_by_rank = [
            np.flatnonzero(ranks == rank) for rank in range(ranks.max() + 1)
        ]
        cumulative_probs = np.cumsum(np.bincount(ranks)[:-1]) / len(ranks)
        self.cuts = np.concatenate(
            [[-np.inf], np.log(cumulative_probs / (1 - cumulative_probs)), [np.inf]]
        )
        self.weights = np.zeros(num_features)
        self.scores = np.zeros(len(ranks))

    def run(self, tolerance: float = 0.005) -> tuple[np.ndarray, np.ndarray]:
        """Return fitted weights and thresholds, iterating on the active set between full sweeps."""
        sweep_all = True
        for sweep in range(1, _MAX_SWEEPS):
            features = np.flatnonzero(sweep_all | (self.weights > 0))
            threshold_indices = range(1, len(self.cuts) - 1)
            max_change = max(
                [
                    *map(self._move_weight, features),
                    *map(self._move_cut, threshold_indices),
                ]
            )
            if max_change < tolerance and sweep_all:
                break
            sweep_all = max_change < tolerance or sweep % _SWEEPS_PER_SEARCH == 0
        return self.weights, self.cuts[1:-1]

    def _move_weight(self, feature: int) -> float:
        (rows, values), weight = self.columns[feature], self.weights[feature]
        p_above = _sigmoid(self.scores[rows] - self.cuts[self.ranks[rows] + 1])
        p_below = _sigmoid(self.cuts[self.ranks[rows]] - self.scores[rows])
        gradient = values @ (p_above - p_below) + self.penalty * (
            1 + _L2_RATIO * weight
        )
        hessian = values**2 @ (p_above * (1 - p_above) + p_below * (1 - p_below))
        step = max(_newton_step(gradient, hessian + self.penalty * _L2_RATIO), -weight)
        self.weights[feature] += step
        self.scores[rows] += step * values
        return abs(step)

    def _move_cut(self, rank: int) -> float:
        lower_rows = self.rows_by_rank[rank - 1]
        upper_rows = self.rows_by_rank[rank]
        p_below = _sigmoid(self.cuts[rank] - self.scores[upper_rows])
        p_above = _sigmoid(self.scores[lower_rows] - self.cuts[rank])
        # Each row's likelihood also has a barrier term that keeps its grade's two thresholds apart.
        gaps = np.diff(self.cuts[rank - 1 : rank + 2])
        odds = 1 / np.expm1(gaps)
        gap_gradients = odds * [len(lower_rows), len(upper_rows)]
        gradient = p_below.sum() - p_above.sum() + gap_gradients[1] - gap_gradients[0]
        hessian = (
            p_below @ (1 - p_below)
            + p_above @ (1 - p_above)
            + gap_gradients @ (1 + odds)
        )
        step = min(max(_newton_step(gradient, hessian), -gaps[0] / 2), gaps[1] / 2)
        self.cuts[rank] += step
        return abs(step)


def _newton_step(gradient: float, hessian: float) -> float:
    """Return a Newton step, damped to limit overshoot when the curvature is near zero."""
    return -gradient / (hessian + abs(gradient) / _MAX_STEP_SIZE + 1e-12)
