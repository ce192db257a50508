"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split into the longest phrases that occur in a language's reference text. Its cross
entropy is estimated as phrase count * log(reference length) / text length. The language with the
lowest cross entropy is predicted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.batches import concat_ranges
from tradeflow.llm.suffix_automaton import SuffixAutomaton
from tradeflow.llm.texts import (
    CodePoints,
    select_id_and_text,
    is_letter,
    sanitise_text,
    apply_text_udf,
)
from tradeflow.session import stage_as_parquet

UNDETERMINED = "und"
# Capped because each task holds the automata for all languages in memory.
MAX_LANGUAGES = 1000

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, bits_per_char double, is_familiar boolean"
)
_GAP, _UNKNOWN_LETTER, _FIRST_LETTER = range(3)
_MAX_LETTERS = 252
# Phrases never cross a segment boundary, so parsing can be vectorised over a long text's segments.
_SEGMENT_LENGTH = 128
# A text is out of distribution if it needs this many times the bits of its language's training text.
_FOREIGN_RATIO = 1.5
# Shorter texts may be just a name or a loan word, which has high cross entropy in any language.
_MIN_SYMBOLS_TO_REJECT = 32


class LanguageModel:
    """One suffix automaton per language, over lower-case letters and word separators."""

    def __init__(self, references: Mapping[str, str]) -> None:
        self.languages = sorted(references)
        counts = Counter(
            filter(is_letter, "".join(map(references.get, self.languages)).lower())
        )
        # In very large alphabets rare letters share symbols with frequent ones.
        self._letters = {
            letter: _FIRST_LETTER + rank % _MAX_LETTERS
            for rank, (letter, _) in enumerate(counts.most_common())
        }
        self._padding = _FIRST_LETTER + min(len(counts), _MAX_LETTERS)
        texts = [
            self._symbols(CodePoints(pa.array([references[lang]])))[0]
            for lang in self.languages
        ]
        self._automata = [
            SuffixAutomaton(text.tolist(), self._padding) for text in texts
        ]
        self._bits_per_phrase = np.log2([len(text) + 1 for text in texts])
        self._ceilings = np.array([self._ceiling(text) for text in texts])

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's language, confidence, cross entropy and in-distribution flag."""
        characters = CodePoints(texts)
        is_alpha = characters.mapped(str.isalpha, np.bool_)
        is_scorable = np.logical_or.reduceat(is_alpha, characters.bounds[:-1]) & bool(
            self.languages
        )
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        entropies = np.zeros(len(texts))
        is_familiar = is_scorable.copy()
        if is_scorable.any():
            symbols, lengths = self._symbols(characters)
            bits, excess_bits = self._bits(symbols, lengths)
            is_familiar &= (excess_bits <= 0) | (lengths < _MIN_SYMBOLS_TO_REJECT)
            bits = bits[is_scorable]
            # Each extra phrase relative to the best match makes a language e times less likely.
            extra_phrases = (
                bits - bits.min(axis=1, keepdims=True)
            ) / self._bits_per_phrase.max()
            lang_indices[is_scorable], scores[is_scorable] = bits.argmin(
                axis=1
            ), 1 / np.exp(-extra_phrases).sum(1)
            entropies[is_scorable] = bits.min(axis=1) / lengths[is_scorable]
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        columns = [labels, pa.array(scores), pa.array(entropies, mask=~is_scorable)]
        fields = ["lang_pred", "score", "bits_per_char", "is_familiar"]
        return pa.StructArray.from_arrays([*columns, pa.array(is_familiar)], fields)

    def _symbol(self, character: str) -> int:
        if not is_letter(character):
            return _GAP
        return self._letters.get(character.lower()[0], _UNKNOWN_LETTER)

    def _symbols(self, characters: CodePoints) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts with one separator after each word; return symbols and per-text lengths."""
        symbols = characters.mapped(self._symbol, np.uint8)
        keep_mask = (symbols != _GAP) | np.append(False, symbols[:-1] != _GAP)
        return symbols[keep_mask], np.add.reduceat(
            keep_mask, characters.bounds[:-1], dtype=int
        )

    def _stretches(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split texts into padded segments, one per column, with their text indices and lengths."""
        counts = -(-lengths // _SEGMENT_LENGTH)
        padded = np.full(counts.sum() * _SEGMENT_LENGTH, self._padding, np.uint8)
        padded[
            concat_ranges((np.cumsum(counts) - counts) * _SEGMENT_LENGTH, lengths)
        ] = symbols
        segments = np.ascontiguousarray(padded.reshape(-1, _SEGMENT_LENGTH).T)
        text_indices = np.repeat(np.arange(len(lengths)), counts)
        return segments, text_indices, (segments != self._padding).sum(axis=0)

    def _bits(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cost in bits per language and its excess over the entropy thresholds.

        Each segment uses the threshold of its best-matching language, so a text may mix languages.
        """
        segments, text_indices, sizes = self._stretches(symbols, lengths)
        totals = []
        min_bits = np.full(len(text_indices), np.inf)
        excess_bits = np.zeros(len(text_indices))
        for automaton, cost, threshold in zip(
            self._automata, self._bits_per_phrase, self._ceilings
        ):
            phrase_counts = automaton.count_phrases(segments)
            totals.append(np.bincount(text_indices, phrase_counts, len(lengths)) * cost)
            bits = phrase_counts * cost
            excess_bits = np.where(
                bits < min_bits, bits - threshold * sizes, excess_bits
            )
            min_bits = np.minimum(min_bits, bits)
        return np.column_stack(totals), np.bincount(
            text_indices, excess_bits, len(lengths)
        )

    def _ceiling(self, reference: np.ndarray) -> float:
        """Estimate the rejection threshold, in bits per symbol, for the language of ``reference``.

        The last quarter is held out and parsed against the rest. The baseline is the upper quartile
        over the held-out segments, since duplicated passages would bias a mean downwards.
        """
        train, holdout = np.split(reference, [len(reference) * 3 // 4])
        if not len(train):
            return np.inf
        segments, _, sizes = self._stretches(holdout, np.array([len(holdout)]))
        phrase_counts = SuffixAutomaton(train.tolist(), self._padding).count_phrases(
            segments
        )
        baseline = np.quantile(phrase_counts / sizes, 0.75)
        # The upper bound is one phrase per symbol, and large alphabets come close to it.
        return min(_FOREIGN_RATIO * baseline, (baseline + 1) / 2) * np.log2(
            len(train) + 1
        )


def fit_language_model(
    docs: DataFrame, *, reference_chars: int = 32_000, docs_per_language: int = 400
) -> LanguageModel:
    """Fit a model on a bounded sample of ``text`` for each non-null ``lang`` in ``docs``.

    Each reference text has up to about ``reference_chars`` characters: equal-length passages taken
    at random offsets from at most ``docs_per_language`` distinct random texts containing a letter.
    """
    candidates = docs.select(
        F.col("lang").cast("string"), sanitise_text("text").alias("text")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    candidates = candidates.withColumn("draw", F.xxhash64("text"))
    # Sampling the minimum hash per bucket allows map-side aggregation before any text is shuffled.
    passage_length = F.ceil(
        reference_chars / F.count("*").over(Window.partitionBy("lang"))
    ).cast("int")
    sample_keys = stage_as_parquet(
        candidates.groupBy("lang", F.pmod("draw", F.lit(docs_per_language)))
        .agg(F.min("draw").alias("draw"))
        .select("lang", "draw", passage_length.alias("share"))
    )
    if sample_keys.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, too many to be language labels"
        )
    num_offsets = F.greatest(F.length("text") - F.col("share") + 1, F.lit(1))
    passage = F.substring(
        "text", 1 + F.pmod("draw", num_offsets).cast("int"), F.col("share")
    )
    passages = candidates.join(F.broadcast(sample_keys), ["lang", "draw"]).select(
        "lang", "draw", passage
    )
    references: dict[str, str] = {}
    for lang, _, passage in sorted(passages.distinct().collect()):
        references[lang] = f"{references.get(lang, '')}{passage} "
    return LanguageModel(references)


def predict_language(model: LanguageModel, text_col: str = "text") -> Column:
    """Return a struct of ``lang_pred``, a confidence ``score`` in [0, 1] and ``bits_per_char``.

    The score is relative to the trained languages only. A fourth field, ``is_familiar``, is false
    for ``und`` and for texts of more than a few words that are out of distribution for all of them.

    A text that is null or has no letters is ``und`` with score 0, as is every text if the model has
    no languages. Ties are broken alphabetically.
    """
    return apply_text_udf(model.identify, _PREDICTION_SCHEMA, text_col)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` (nullable) and the first three `predict_language` fields for each row.

    Other columns are ignored.
    """
    predictions = select_id_and_text(docs).select(
        "doc_id", predict_language(model).alias("language")
    )
    return predictions.select("doc_id", "language.*").drop("is_familiar")
