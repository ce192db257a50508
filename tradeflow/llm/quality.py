"""Grade text quality using ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed terms scores each text, and ordered thresholds map scores to
grades: ``P(grade > j) = sigmoid(score - threshold[j])``. Since all grades share the weights, rare
grades benefit from the other grades' examples and tail probabilities are always monotonic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.batches import is_group_start, rebatch_by_text_size
from tradeflow.llm.fitting import (
    SparseTermCounts,
    sample_labelled_docs,
    minimise,
    sigmoid,
)
from tradeflow.llm.texts import CodePoints, select_id_and_text, is_letter, mix_hashes

_SPACE, _LETTER, _DIGIT, _SYMBOL, _LINE_BREAK = range(5)
_MAX_SHAPE_LENGTH = 15
_PHRASE_TOKENS = 4
# Ids hashed into the repetition and length terms, chosen above the range of the token shape ids.
_REPEAT_TERM, _FIRST_LENGTH_TERM = 1000, 1001


@dataclass(frozen=True)
class OrdinalModel:
    """Weights per hash bucket, grades in ascending order and thresholds between adjacent grades."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: SparseTermCounts) -> np.ndarray:
        """Return ``P(grade >= g)`` for each text and each grade ``g``."""
        term_scores = self.weights[
            features.terms % len(self.weights)
        ] * _normalise_term_frequencies(features)
        scores = np.bincount(features.rows, term_scores, features.size)
        return sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    buckets: int = 1 << 18,
    l2_penalty: float = 0.01,
    max_examples: int = 10_000,
) -> OrdinalModel:
    """Fit the quality model on at most ``max_examples`` rated documents.

    Args:
        docs: ``doc_id`` and ``text``.
        ratings: ``doc_id`` and an integer ``grade``; higher is better. Null grades are ignored,
            and each document's highest grade is used. With only one distinct grade, the model
            always predicts it; with none, it always predicts 0.
        buckets: The number of feature hashing buckets.
        l2_penalty: The L2 regularisation strength, relative to the summed log loss.
    """
    labels = ratings.select("doc_id", F.col("grade").alias("label"))
    features, targets = sample_labelled_docs(docs, labels, style_terms, max_examples)
    grades, levels = np.unique(targets, return_inverse=True)
    weights = np.zeros(buckets)
    if len(grades) < 2:
        return OrdinalModel(
            weights, grades if len(grades) else np.zeros(1, int), np.zeros(0)
        )
    weights, thresholds = _fit_cumulative_logit(features, levels, buckets, l2_penalty)
    return OrdinalModel(weights.astype(np.float32), grades, thresholds)


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    *,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Grade the full text of each document without a shuffle.

    Returns one row per input row: ``doc_id``, ``expected_grade``, ``tail_probability`` (of
    ``min_grade`` or better) and ``keep`` (whether that is at least ``min_probability``). Null texts
    are treated as empty, null ids are preserved, and identical texts get identical grades. Other
    columns are ignored.
    """

    def grade_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches):
            tail_probs = model.tails(style_terms(chunk["text"]))
            expected_grades = (tail_probs * np.diff(model.grades, prepend=0)).sum(
                axis=1
            )
            min_grade_probs = tail_probs[:, model.grades >= min_grade].max(
                axis=1, initial=0.0
            )
            columns = {
                "expected_grade": expected_grades,
                "tail_probability": min_grade_probs,
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    return (
        select_id_and_text(docs)
        .mapInArrow(
            grade_batches, "doc_id long, expected_grade double, tail_probability double"
        )
        .withColumn("keep", F.col("tail_probability") >= min_probability)
    )


def style_terms(texts: pa.Array) -> SparseTermCounts:
    """Extract hashed content and style features from each text.

    A token is a run of letters, digits, symbols or line breaks. Each contributes a term for its
    lower-cased text and one for its shape (character class, capitalisation, length). One more term
    counts repeated phrases, and another encodes the token count on a log scale.
    """
    code_points = CodePoints(texts)
    char_classes = code_points.mapped(_classify_character, np.uint8)
    boundaries = np.flatnonzero(is_group_start(char_classes))
    is_token = char_classes[boundaries[:-1]] != _SPACE
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    rows = code_points.text_numbers(starts)
    hash_spans = code_points.span_hasher()

    is_upper = code_points.mapped(str.isupper, np.uint8)
    class_and_case = (
        char_classes[starts] * 4 + is_upper[starts] * 2 + is_upper[ends - 1]
    )
    shapes = class_and_case.astype(int) * (_MAX_SHAPE_LENGTH + 1) + np.minimum(
        ends - starts, _MAX_SHAPE_LENGTH
    )

    end_offset = _PHRASE_TOKENS - 1
    phrase_starts = np.flatnonzero(rows[:-end_offset] == rows[end_offset:])
    phrases = SparseTermCounts.of(
        len(texts),
        (
            rows[phrase_starts],
            hash_spans(starts[phrase_starts], ends[phrase_starts + end_offset]),
        ),
    )
    repeat_rows = np.repeat(phrases.rows, phrases.counts - 1)
    length_buckets = np.log2(1 + np.bincount(rows, minlength=len(texts))).astype(
        np.uint64
    )
    return SparseTermCounts.of(
        len(texts),
        (rows, hash_spans(starts, ends)),
        (rows, mix_hashes(shapes.astype(np.uint64))),
        (repeat_rows, mix_hashes(np.full(len(repeat_rows), _REPEAT_TERM, np.uint64))),
        (np.arange(len(texts)), mix_hashes(length_buckets + _FIRST_LENGTH_TERM)),
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    if character.isdigit():
        return _DIGIT
    return _LETTER if is_letter(character) else _SYMBOL


def _normalise_term_frequencies(features: SparseTermCounts) -> np.ndarray:
    """Return the square root of each relative term frequency, giving every text unit L2 norm."""
    return np.sqrt(
        features.counts
        / np.bincount(features.rows, features.counts, features.size)[features.rows]
    )


def _fit_cumulative_logit(
    features: SparseTermCounts, levels: np.ndarray, buckets: int, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the penalised likelihood.

    Thresholds are parameterised as the first threshold and the log of each gap to keep them ordered.
    """
    columns = (features.terms % buckets).astype(np.intp)
    values = _normalise_term_frequencies(features)
    row_sizes = np.bincount(features.rows)
    row_starts = np.cumsum(row_sizes) - row_sizes
    num_levels = levels.max() + 1

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(params[buckets], np.exp(params[buckets + 1 :])))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:buckets]
        thresholds = unpack_thresholds(params)
        scores = np.add.reduceat(weights[columns] * values, row_starts)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper_margin = cutpoints[levels + 1] - scores
        lower_margin = scores - cutpoints[levels]
        # Factor the likelihood sigmoid(upper_margin) - sigmoid(-lower_margin) into a product to
        # avoid catastrophic cancellation.
        gap_factor = -np.expm1(-upper_margin - lower_margin)
        loss = (
            np.logaddexp(0, -upper_margin)
            + np.logaddexp(0, -lower_margin)
            - np.log(gap_factor)
        ).sum()
        grad_upper, grad_lower = (
            1 - 1 / gap_factor - sigmoid(-margin)
            for margin in (upper_margin, lower_margin)
        )
        grad_terms = np.repeat(grad_lower - grad_upper, row_sizes) * values
        grad_thresholds = (
            np.bincount(levels, grad_upper, num_levels)[:-1]
            - np.bincount(levels, grad_lower, num_levels)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        grad_weights = np.bincount(columns, grad_terms, buckets) + l2_penalty * weights
        return loss + l2_penalty / 2 * (weights @ weights), np.append(
            grad_weights, grad_gaps
        )

    best_params = minimise(
        objective, np.zeros(buckets + num_levels - 1), tolerance=1e-5
    )
    return best_params[:buckets], unpack_thresholds(best_params)
