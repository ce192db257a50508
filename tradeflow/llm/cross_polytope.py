"""Multiprobe cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular
Distance", 2015).

Each pseudo-random rotation applies three rounds of random sign flips and a fast Hadamard transform.
A unit vector hashes to the nearest signed axis after rotation, and each table concatenates several
such hashes. Nearby vectors tend to hash to the same axis, or at least rank the same few highest.
"""

from __future__ import annotations

import numpy as np

_ROUNDS_PER_ROTATION = 3


class CrossPolytopeLSH:
    """LSH with ``tables`` hash tables of ``2 ** bits`` buckets each, fitted to ``sample``.

    The hash depends only on direction. To account for magnitude, vectors are centred on the sample
    median and mapped onto a sphere in one extra dimension by inverse stereographic projection.
    """

    def __init__(
        self, sample: np.ndarray, tables: int, bits: int, seed: int = 0
    ) -> None:
        self.tables = tables
        self.buckets = 2**bits
        self.width = sample.shape[1]
        self._centre = np.median(sample, axis=0)
        self._radius = np.median(np.hypot.reduce(sample - self._centre, axis=1)) or 1.0
        self._padded_width = 2 ** self.width.bit_length()
        n_full_hashes, remaining_bits = divmod(bits, self._padded_width.bit_length())
        # The last polytope uses only as many axes as the remaining bits can encode.
        self._axes = [self._padded_width] * n_full_hashes + [
            2 ** (remaining_bits - 1)
        ] * (remaining_bits > 0)
        shape = (tables, len(self._axes), _ROUNDS_PER_ROTATION, self._padded_width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the top ``n_probes`` buckets per vector and table, with the vector's own first.

        Bucket ids are unique across tables.
        """
        columns = self._on_sphere(vectors)
        tables = range(self.tables)
        return np.stack(
            [self._probes_in(table, columns, n_probes) for table in tables], axis=1
        )

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors onto the unit sphere, returning one column per vector."""
        scaled = np.clip((vectors - self._centre) / self._radius, -1e100, 1e100).T
        squared_norms = (scaled**2).sum(axis=0)
        columns = np.zeros((self._padded_width, len(vectors)), np.float32)
        columns[: self.width + 1] = np.vstack([2 * scaled, squared_norms - 1]) / (
            squared_norms + 1
        )
        return columns

    def _probes_in(self, table: int, columns: np.ndarray, n_probes: int) -> np.ndarray:
        n_vectors = columns.shape[1]
        buckets = np.full((n_vectors, 1), table)
        costs = np.zeros((n_vectors, 1), np.float32)
        for rotation_signs, n_axes in zip(self._signs[table], self._axes):
            rotated = columns
            for signs in rotation_signs:
                rotated = hadamard_transform(rotated * signs)
            similarities = np.vstack([rotated[:n_axes], -rotated[:n_axes]]).T
            axis_costs = (similarities.max(axis=1, keepdims=True) - similarities) ** 2
            costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(n_vectors, -1)
            if n_probes == 1:
                best_indices = costs.argmin(axis=1, keepdims=True)
            else:
                best_indices = np.argsort(costs, axis=1, kind="stable")[:, :n_probes]
            prefix_indices, axis_indices = np.divmod(best_indices, 2 * n_axes)
            buckets = (
                np.take_along_axis(buckets, prefix_indices, 1) * 2 * n_axes
                + axis_indices
            )
            costs = np.take_along_axis(costs, best_indices, 1)
        return buckets


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column (of power-of-two length)."""
    length, n_columns = columns.shape
    for level in range(length.bit_length() - 1):
        upper, lower = columns.reshape(2**level, 2, -1).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(length, n_columns) * length**-0.5
