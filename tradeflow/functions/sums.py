"""Reproducible sums of doubles, independent of the order or grouping of their terms.

Rankings treat metrics within 1e-9 as tied, far less than the rounding error of an ordinary sum at
market scale. With plain sums the same trades could rank differently after a retry, a repartition
or a change in micro-batch boundaries, and offsetting buys and sells would leave a residual.

Each term is therefore split at fixed bit positions into four limbs, which are summed separately.
Each limb has enough headroom to sum exactly (the pre-rounding technique of Demmel and Nguyen, "Fast
Reproducible Floating-Point Summation", 2013). This holds for totals below 9e15 and at least 67
million terms of 1e-9 or more, or thousands of terms as small as 1e-14; beyond that the result is
still no less accurate than a plain sum. Aggregation uses only the built-in ``sum``, so it supports
code generation, map-side combining and streaming state.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_LIMBS = ("whole", "coarse", "fine", "rest")
_LIMB_SCALE = 2.0**28

LIMBS_TYPE = f"struct<{', '.join(f'{limb} double' for limb in _LIMBS)}>"


def to_limbs(value: Column) -> Column:
    """Split a double into limbs that sum exactly to the original value."""
    whole = F.rint(value)
    fraction = F.nanvl(value - whole, F.lit(0.0))
    coarse = F.rint(fraction * _LIMB_SCALE) * _LIMB_SCALE**-1
    fine_rounded = F.rint(fraction * _LIMB_SCALE**2) * _LIMB_SCALE**-2
    return _build_limbs_struct(
        [whole, coarse, fine_rounded - coarse, fraction - fine_rounded]
    )


def sum_limbs(limbs: Column, frame: WindowSpec | None = None) -> Column:
    """Sum each limb, as an aggregate or over window ``frame``. The result can be reaggregated."""
    sums = [F.sum(limbs[limb]) for limb in _LIMBS]
    return _build_limbs_struct(
        sums if frame is None else [total.over(frame) for total in sums]
    )


def from_limbs(limbs: Column) -> Column:
    """Combine limbs into a single rounded double."""
    whole, coarse, fine, rest = (limbs[limb] for limb in _LIMBS)
    return (whole + coarse) + (fine + rest)


def stable_sum(value: Column) -> Column:
    """Compute a bitwise-reproducible sum. A drop-in replacement for the ``sum`` aggregate."""
    return from_limbs(sum_limbs(to_limbs(value)))


def _build_limbs_struct(values: list[Column]) -> Column:
    return F.struct(
        *(value.alias(limb) for limb, value in zip(_LIMBS, values, strict=True))
    )
