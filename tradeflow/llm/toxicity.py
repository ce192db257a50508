"""Toxicity scores from a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a short vector of latent factors. A text's log odds are the sum of its
terms' weights plus the dot product of the factors of every pair of its terms. This captures
interactions that a linear model cannot, such as an insult and a group name that are toxic together
but harmless separately.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.batches import slice_by_size, find_true_runs
from tradeflow.llm.fitting import (
    SparseTermCounts,
    sample_labelled_docs,
    minimise,
    sigmoid,
)
from tradeflow.llm.texts import (
    CodePoints,
    select_id_and_text,
    is_letter,
    mix_hashes,
    apply_text_udf,
)

_STEM_CHARACTERS = 4
_REPEATS = (2, 3)
_SHARED_HASH_BUCKETS = 1 << 15
# A term that is uninformative alone may still be predictive in a pairwise interaction.
_MIN_FEATURE_VALUE = 0.1
_TERMS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class FactorizationMachine:
    """The fitted parameters of each feature, and the value that the feature takes when present.

    The first features correspond to ``terms``. All other terms are hashed into the remaining ones.
    """

    terms: np.ndarray
    values: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def present(self, term_counts: SparseTermCounts) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and feature index of every term in every text."""
        hashed_indices = len(self.terms) + term_counts.terms % (
            len(self.values) - len(self.terms)
        )
        vocab_indices = pc.index_in(term_counts.terms, pa.array(self.terms))
        return (
            term_counts.rows,
            pc.coalesce(vocab_indices, pa.array(hashed_indices)).to_numpy(),
        )

    def log_odds(
        self, num_texts: int, rows: np.ndarray, feature_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log odds and the factor sums used for its pairwise interactions."""
        scaled_factors = self.factors * self.values
        linear_terms = self.weights * self.values - (scaled_factors**2).sum(axis=0) / 2
        sums = _sum_by_group(
            np.vstack([linear_terms, scaled_factors]), feature_indices, rows, num_texts
        )
        return self.bias + sums[0] + (sums[1:] ** 2).sum(axis=0) / 2, sums[1:]

    def scores(self, texts: pa.Array) -> pa.Array:
        term_counts = word_terms(texts)
        return pa.array(
            sigmoid(self.log_odds(term_counts.size, *self.present(term_counts))[0])
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rank: int = 4,
    max_terms: int = 4096,
    weight_penalty: float = 0.01,
    factor_penalty: float = 0.1,
    max_examples: int = 16_000,
) -> FactorizationMachine:
    """Fit the model on at most ``max_examples`` labelled documents.

    Args:
        docs: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, and a document is toxic
            if any of its labels is 1. Every text scores 0 if no example is toxic, and 1 if all
            examples are toxic.
        rank: The number of latent factors per term. A rank of 0 gives a linear model.
        max_terms: How many of the most discriminative terms get dedicated parameters. All others
            are hashed into a table of shared weights and factors.
        weight_penalty: The L2 penalty on the weights, relative to the summed log loss.
        factor_penalty: The L2 penalty on the factors, on the same scale.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    term_counts, targets = sample_labelled_docs(docs, labels, word_terms, max_examples)
    return _fit_factorization_machine(
        term_counts, targets > 0, rank, max_terms, weight_penalty, factor_penalty
    )


def predict_toxicity(model: FactorizationMachine, text_column: str = "text") -> Column:
    """Return the probability that the text is toxic. Null and empty texts get the base rate."""
    return apply_text_udf(model.scores, "double", text_column)


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, *, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row.

    Null ids are preserved and identical texts get identical scores. Other columns are ignored.
    """
    scored = select_id_and_text(docs).select(
        "doc_id", predict_toxicity(model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def word_terms(texts: pa.Array) -> SparseTermCounts:
    """Extract hashed lower-case words, plus their stems so that unseen inflections still match.

    The model only uses term presence. The second and third occurrences of a word or stem are
    emitted as separate terms, so that repeated use can weigh more than a single mention.
    """
    code_points = CodePoints(texts)
    starts, ends = find_true_runs(
        code_points.mapped(lambda c: is_letter(c) or c.isdigit(), np.bool_)
    )
    rows = code_points.text_numbers(starts)
    hash_spans = code_points.span_hasher()
    is_long = ends - starts > _STEM_CHARACTERS
    stems = mix_hashes(hash_spans(starts[is_long], starts[is_long] + _STEM_CHARACTERS))
    term_counts = SparseTermCounts.of(
        len(texts), (rows, hash_spans(starts, ends)), (rows[is_long], stems)
    )
    hashes = term_counts.terms.astype(np.uint64) << 32
    repeat_terms = (
        (
            term_counts.rows[term_counts.counts >= n],
            mix_hashes(hashes[term_counts.counts >= n] + n),
        )
        for n in _REPEATS
    )
    return SparseTermCounts.of(len(texts), (term_counts.rows, hashes), *repeat_terms)


def _sum_by_group(
    table: np.ndarray, indices: np.ndarray, groups: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum ``table[:, indices]`` by ``groups``, which must be sorted and below ``num_groups``."""
    offsets = np.searchsorted(groups, np.arange(num_groups + 1, dtype=groups.dtype))
    nonempty_groups = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(table), num_groups))
    # Processing chunks that fit in the CPU cache is several times faster than a single pass.
    for chunk in slice_by_size(np.diff(offsets)[nonempty_groups], _TERMS_PER_CHUNK):
        chunk_groups = nonempty_groups[chunk]
        chunk_indices = indices[
            offsets[chunk_groups[0]] : offsets[chunk_groups[-1] + 1]
        ].astype(np.intp)
        starts = offsets[chunk_groups] - offsets[chunk_groups[0]]
        sums[:, chunk_groups] = [
            np.add.reduceat(row.take(chunk_indices, mode="clip"), starts)
            for row in table
        ]
    return sums


def _select_discriminative_terms(
    term_counts: SparseTermCounts, is_toxic: np.ndarray, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top terms by likelihood-ratio statistic, each with a feature value from 0 to 1.

    In a large vocabulary some terms look significant by chance. Low feature values cause those to
    be regularised more strongly.
    """
    terms, doc_freq = np.unique(term_counts.terms, return_counts=True)
    toxic_term_indices = np.searchsorted(
        terms, np.sort(term_counts.terms[is_toxic[term_counts.rows]])
    )
    toxic_doc_freq = np.bincount(toxic_term_indices, minlength=len(terms))

    def log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        rates = (
            np.maximum(n, 1) / np.maximum(trials, 1)
            for n in (successes, trials - successes)
        )
        return sum(
            n * np.log(rate) for n, rate in zip((successes, trials - successes), rates)
        )

    statistic = 2 * (
        log_likelihood(toxic_doc_freq, doc_freq)
        + log_likelihood(is_toxic.sum() - toxic_doc_freq, term_counts.size - doc_freq)
        - log_likelihood(is_toxic.sum(), term_counts.size)
    )
    top_indices = np.argsort(-statistic, kind="stable")[:max_terms]
    noise_level = 2 * np.log(len(terms) + 1)
    return terms[top_indices], statistic[top_indices] ** 2 / (
        statistic[top_indices] ** 2 + noise_level**2
    )


def _fit_factorization_machine(
    term_counts: SparseTermCounts,
    is_toxic: np.ndarray,
    rank: int,
    max_terms: int,
    weight_penalty: float,
    factor_penalty: float,
) -> FactorizationMachine:
    if is_toxic.all() or not is_toxic.any():
        zeros = np.zeros(1)
        bias = np.inf if is_toxic.any() else -np.inf
        return FactorizationMachine(
            term_counts.terms[:0], zeros, bias, zeros, np.zeros((rank, 1))
        )
    terms, values = _select_discriminative_terms(term_counts, is_toxic, max_terms)
    values = np.maximum(
        np.append(values, np.zeros(_SHARED_HASH_BUCKETS)), _MIN_FEATURE_VALUE
    )
    num_features = len(values)

    def build_model(params: np.ndarray) -> FactorizationMachine:
        weights = params[1 : num_features + 1]
        factors = params[num_features + 1 :].reshape(rank, num_features)
        return FactorizationMachine(terms, values, params[0], weights, factors)

    initial_params = np.append(
        np.zeros(num_features + 1),
        np.random.default_rng(0).normal(0, 0.1, rank * num_features),
    )
    penalties = np.repeat(
        [0, weight_penalty, factor_penalty], [1, num_features, rank * num_features]
    )
    rows, feature_indices = build_model(initial_params).present(term_counts)
    # Parameters of features absent from the training data are initialised to 0 and never change.
    feature_counts = np.bincount(feature_indices, minlength=num_features)
    initial_params[num_features + 1 :] *= np.tile(values * (feature_counts > 0), rank)
    rows_by_feature = rows[
        np.argsort(
            feature_indices.astype(np.min_scalar_type(num_features)), kind="stable"
        )
    ]
    sorted_features = np.repeat(np.arange(num_features, dtype=np.int32), feature_counts)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        log_odds, factor_sums = model.log_odds(term_counts.size, rows, feature_indices)
        loss = np.logaddexp(0, np.where(is_toxic, -log_odds, log_odds)).sum()
        errors = sigmoid(log_odds) - is_toxic
        error_sums = _sum_by_group(
            np.vstack([errors, errors * factor_sums]),
            rows_by_feature,
            sorted_features,
            num_features,
        )
        factor_gradient = (
            error_sums[1:] - error_sums[0] * values * model.factors
        ) * values
        gradient = np.concatenate(
            [[errors.sum()], error_sums[0] * values, factor_gradient.ravel()]
        )
        return loss + penalties @ params**2 / 2, gradient + penalties * params

    return build_model(minimise(objective, initial_params, tolerance=1e-5))
