"""Find substrings shared across texts using a suffix array of their concatenation."""

from __future__ import annotations

import numpy as np

from tradeflow.llm.batches import is_group_start, concat_ranges


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling.

    ``tokens`` must be non-negative. Returns the suffix start positions in sorted order and a mask
    of the suffixes that share a prefix of fewer than ``depth`` tokens with their predecessor.
    """
    ranks, prefix_length = tokens.astype(np.int64), 1
    while True:
        shift = min(prefix_length, depth - prefix_length)
        keys = ranks * (ranks.max(initial=0) + 2)
        keys[: max(len(keys) - shift, 0)] += ranks[shift:] + 1
        order = np.argsort(keys)
        is_new_prefix = is_group_start(keys[order])
        prefix_length += shift
        if prefix_length >= depth or is_new_prefix.all():
            return order, is_new_prefix
        ranks[order] = np.cumsum(is_new_prefix)


def max_over_covering_windows(
    values_by_start: np.ndarray, window_size: int
) -> np.ndarray:
    """For each token, return the maximum value over all windows that contain it."""
    max_values = values_by_start.copy()
    for lag in range(1, window_size):
        np.maximum(max_values[lag:], values_by_start[:-lag], out=max_values[lag:])
    return max_values


class RepeatedSubstrings:
    """An index of repeated substrings that are at least ``min_tokens`` long.

    ``tokens`` is the concatenation of texts with the given ``lengths``. Every longer repeat
    consists of repeats of exactly ``min_tokens`` that occur in at least as many texts, so suffixes
    only need to be sorted to that depth.
    """

    def __init__(
        self, tokens: np.ndarray, lengths: np.ndarray, min_tokens: int
    ) -> None:
        self._size = len(tokens)
        self._texts = len(lengths)
        self._min_tokens = min_tokens
        self._lengths = lengths
        # End each text with a unique sentinel token so that repeats cannot cross text boundaries.
        text_indices = np.arange(self._texts)
        delimited_tokens = np.insert(
            tokens + self._texts, np.cumsum(lengths), text_indices
        )
        order, is_new_prefix = build_suffix_array(delimited_tokens, min_tokens)
        is_repeat = ~(is_new_prefix & np.append(is_new_prefix[1:], True))
        self._substrings = np.cumsum(is_new_prefix[is_repeat])
        self._owners = np.repeat(text_indices, lengths + 1)[order[is_repeat]]
        self._starts = order[is_repeat] - self._owners

    def sharing_texts(self, labels: np.ndarray | None = None) -> np.ndarray:
        """For each token, return the highest document frequency of any substring covering it.

        If non-negative token ``labels`` are given, occurrences must also start with the same label.
        """
        substring_ids, doc_freqs = self._counted_kinds(labels)
        freqs_by_start = np.ones(self._size, np.int32)
        freqs_by_start[self._starts] = doc_freqs[substring_ids]
        return max_over_covering_windows(freqs_by_start, self._min_tokens)

    def tally(self, labels: np.ndarray | None = None) -> np.ndarray:
        """Return the document frequency of each substring of length ``min_tokens``.

        Each count is stored at the start of one occurrence; all other positions are 0. If
        non-negative ``labels`` are given, substrings are counted separately per starting label.
        """
        substring_ids, doc_freqs = self._counted_kinds(labels)
        window_counts = np.maximum(self._lengths - self._min_tokens + 1, 0)
        counts = np.zeros(self._size, np.int32)
        counts[
            concat_ranges(np.cumsum(self._lengths) - self._lengths, window_counts)
        ] = 1
        counts[self._starts] = 0
        distinct_ids, first_indices = np.unique(substring_ids, return_index=True)
        counts[self._starts[first_indices]] = doc_freqs[distinct_ids]
        return counts

    def _counted_kinds(
        self, labels: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the substring id of each repeat occurrence and each id's document frequency."""
        substring_ids = self._substrings
        if labels is not None:
            _, substring_ids = np.unique(
                labels[self._starts] * len(substring_ids) + substring_ids,
                return_inverse=True,
            )
        occurrence_keys = np.sort(substring_ids * self._texts + self._owners)
        return substring_ids, np.bincount(
            occurrence_keys[is_group_start(occurrence_keys)] // self._texts
        )
