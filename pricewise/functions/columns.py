"""Scalar column expressions: level text, fills, hash split, Box-Cox."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewise.schema import UNKNOWN_LEVEL

# Largest finite double; infinities are clamped to it (with their sign).
MAX_DOUBLE = 1.7976931348623157e308
INF = float("inf")


def level_text(c: Column | str, token: str | None = UNKNOWN_LEVEL) -> Column:
    """Category level as exact text; integers print without a decimal point,
    and a missing value becomes its own level (NULL without a token)."""
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    return text if token is None else F.coalesce(text, F.lit(token))


def zero_filled(c: Column | str) -> Column:
    """The value as double with NULL and NaN replaced by 0 (infinity kept)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(F.coalesce(col.cast("double"), F.lit(0.0)), F.lit(0.0))


def finite_or_zero(c: Column | str) -> Column:
    """The value as double with NULL, NaN and +/-Infinity replaced by 0."""
    v = zero_filled(c)
    return F.when(F.abs(v) == F.lit(INF), F.lit(0.0)).otherwise(v)


def clamp_nonfinite(c: Column | str) -> Column:
    """NULL and NaN to 0, infinities to the largest finite double of their sign."""
    v = zero_filled(c)
    return (
        F.when(v == F.lit(INF), F.lit(MAX_DOUBLE))
        .when(v == F.lit(-INF), F.lit(-MAX_DOUBLE))
        .otherwise(v)
    )


def is_finite(c: Column | str) -> Column:
    """True for a non-NULL, non-NaN, finite double."""
    col = (F.col(c) if isinstance(c, str) else c).cast("double")
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(INF))


def seeded_hash(key: Column, prefix: str = "42:") -> Column:
    """First 15 hex digits of md5(prefix || key) as a bigint.

    Depends only on the key, so the split is stable under any partitioning.
    """
    digest = F.md5(F.concat(F.lit(prefix), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def is_test_row(key: Column, seed: int = 42, test_per_10000: int = 2000) -> Column:
    return (seeded_hash(key, f"{seed}:") % 10000) < test_per_10000


def fold_of(key: Column, seed: int = 42, k: int = 3) -> Column:
    return (seeded_hash(key, f"{seed}:fold:") % k).cast("int")


def box_cox(v: Column, lam: Column) -> Column:
    """Box-Cox transform of a positive value: (v^lam - 1)/lam, or ln v at lam = 0."""
    return F.when(lam == 0, F.log(v)).otherwise((F.pow(v, lam) - 1.0) / lam)
