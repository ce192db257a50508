"""Shared text classifier utilities: hashed term counts, bounded sampling and an optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.batches import is_group_start, rebatch_by_text_size
from tradeflow.llm.texts import select_id_and_text
from tradeflow.session import stage_as_parquet

MAX_SAMPLE_TERMS = 10_000_000

_REMEMBERED_STEPS = 8


@dataclass(frozen=True)
class SparseTermCounts:
    """Sparse counts of 32-bit term hashes for ``size`` texts, sorted by row index."""

    size: int
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, size: int, *occurrences: tuple[np.ndarray, np.ndarray]
    ) -> SparseTermCounts:
        """Count term occurrences given as (row indices, 64-bit term hashes) array pairs."""
        keys = np.concatenate(
            [
                (rows.astype(np.uint64) << 32) | (hashes >> 32)
                for rows, hashes in occurrences
            ]
        )
        keys.sort()
        group_starts = np.flatnonzero(is_group_start(keys))
        counts = np.diff(group_starts, append=len(keys)).astype(np.int32)
        keys = keys[group_starts]
        return cls(size, (keys >> 32).astype(np.int32), keys.astype(np.int32), counts)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Flag the deterministic 25% holdout set, used for evaluation and never for training."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    vectorise: Callable[[pa.Array], SparseTermCounts],
    max_examples: int,
) -> tuple[SparseTermCounts, np.ndarray]:
    """Return term counts and labels for up to ``max_examples`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and an integer ``label``. Null labels are ignored, and a document with
    multiple labels appears once, with the highest. Only the sampled documents' terms are collected,
    and the sample is truncated after the document that brings the total to `MAX_SAMPLE_TERMS`.
    """
    sampled_labels = (
        labels.filter(F.col("label").isNotNull())
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").cast("long").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches):
            features = vectorise(chunk["text"])
            offsets = np.searchsorted(features.rows, np.arange(features.size + 1))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (features.terms, features.counts)
            ]
            columns = [chunk["doc_id"], chunk["label"], *list_arrays]
            yield pa.record_batch(columns, ["doc_id", "label", "terms", "counts"])

    doc_terms = stage_as_parquet(
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .mapInArrow(
            count_terms, "doc_id long, label long, terms array<int>, counts array<int>"
        )
        .groupBy("doc_id", "label")
        .agg(F.max(F.struct("terms", "counts")).alias("bag"))
        .select("doc_id", F.xxhash64("doc_id").alias("draw"), "label", "bag.*")
    )
    sizes = (
        doc_terms.select("draw", F.size("terms").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    cutoff = np.searchsorted(np.cumsum(sizes["size"].to_numpy()), MAX_SAMPLE_TERMS) + 1
    if cutoff < len(sizes):
        doc_terms = doc_terms.filter(F.col("draw") < sizes["draw"][cutoff].as_py())
    examples = doc_terms.toArrow().sort_by("doc_id")
    terms, counts = (examples[name].combine_chunks() for name in ("terms", "counts"))
    rows = np.repeat(
        np.arange(len(terms), dtype=np.int32), terms.value_lengths().to_numpy()
    )
    features = SparseTermCounts(
        len(terms), rows, terms.flatten().to_numpy(), counts.flatten().to_numpy()
    )
    return features, examples["label"].to_numpy()


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a non-negative loss by L-BFGS until relative improvement is within ``tolerance``."""
    params = start
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_REMEMBERED_STEPS)
    while True:
        step = -_compute_lbfgs_direction(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while not new_loss <= loss + 1e-4 * (gradient @ step) and step.any():
            step /= 4
            new_loss, new_gradient = objective(params + step)
        if not loss - new_loss > tolerance * max(loss, 1.0):
            return params + step
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        else:
            history.clear()
        params = params + step
        loss = new_loss
        gradient = new_gradient


def _compute_lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1e-12)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
