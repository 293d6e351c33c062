"""Category vocabularies, one-hot slots and min-max statistics.

Fitted statistics are small by construction (levels are capped per column;
min / max are two numbers per column), so they are collected once and used as
literals: encoding a row is then a projection, with no join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise import schema as S
from pricewise.functions.columns import finite_or_zero, level_text
from pricewise.operators.reshape import melt

# Most levels a categorical column may have before encoding refuses it.
DEFAULT_LEVEL_CAP = 10_000


class TooManyLevels(ValueError):
    pass


def fit_vocabulary(df: DataFrame, columns: list[str] | None = None, cap: int = DEFAULT_LEVEL_CAP,
                   missing: str | None = S.UNKNOWN_LEVEL) -> dict[str, list[tuple[str, int]]]:
    """Levels per categorical column in code-point order, with row counts.  A missing value
    is the level ``missing``, or none at all.

    Counts per (column, level) combine map-side; the per-column level count is
    checked against ``cap`` before any level is collected."""
    columns = columns or S.CATEGORICAL
    counts = melt(df.select(*columns), [], {c: level_text(c, missing) for c in columns}, value="level") \
        .where("level is not null").groupBy("column_name", "level").agg(F.count("*").alias("n")).cache()
    sizes = {r[0]: r[1] for r in counts.groupBy("column_name").count().collect()}
    over = {c: n for c, n in sizes.items() if n > cap}
    if over:
        counts.unpersist()
        raise TooManyLevels(f"columns with more than {cap} levels: {over}")
    vocab: dict[str, list[tuple[str, int]]] = {c: [] for c in columns}
    for r in counts.collect():
        vocab[r["column_name"]].append((r["level"], int(r["n"])))
    counts.unpersist()
    for c in vocab:
        vocab[c].sort(key=lambda t: t[0].encode("utf-8"))
    return vocab


def level_index(c: str, levels: list[str]) -> Column:
    """Index of the row's level in ``levels`` (0-based), NULL when unseen."""
    if not levels:
        return F.lit(None).cast("int")
    m = F.create_map(*[x for i, lv in enumerate(levels) for x in (F.lit(lv), F.lit(i))])
    return m[level_text(c)]


def slot_rows(vocab: dict[str, list[tuple[str, int]]], n_rows: int | None = None) -> list[tuple]:
    """(slot, source, level, feature, clean_name, n): numerics first, then one
    slot per (categorical column, level) in design order."""
    rows = [(i, c, None, c, clean_name(c), n_rows) for i, c in enumerate(S.NUMERIC)]
    slot = len(S.NUMERIC)
    for c in S.CATEGORICAL:
        for lv, n in vocab.get(c, []):
            feature = f"{c}_{lv}"
            rows.append((slot, c, lv, feature, clean_name(feature), n))
            slot += 1
    return rows


def clean_name(name: str) -> str:
    """Feature name safe for tools that reject some characters: ',' becomes
    'comma' and each of '(', ')', '[', ']' becomes '_'."""
    return (name.replace(",", "comma").replace("(", "_").replace(")", "_")
            .replace("[", "_").replace("]", "_"))


def slot_offsets(vocab: dict[str, list]) -> dict[str, int]:
    """First slot of each categorical column."""
    out, slot = {}, len(S.NUMERIC)
    for c in S.CATEGORICAL:
        out[c] = slot
        slot += len(vocab.get(c, []))
    return out


def fit_min_max(df: DataFrame, columns: list[str] | None = None) -> dict[str, tuple[float, float]]:
    """Min and max of each numeric column after the zero fill (NULL, NaN and
    infinities as 0), in one aggregate."""
    columns = columns or S.NUMERIC
    row = df.agg(*[F.min(finite_or_zero(c)).alias(f"a{i}") for i, c in enumerate(columns)],
                 *[F.max(finite_or_zero(c)).alias(f"b{i}") for i, c in enumerate(columns)]).first()
    return {c: (row[f"a{i}"], row[f"b{i}"]) for i, c in enumerate(columns)}


def min_max_column(c: str, lo: float | None, hi: float | None) -> Column:
    """(x - min) / (max - min) of the zero-filled value; 0 when max = min."""
    x = finite_or_zero(c)
    if lo is None or hi is None or hi == lo:
        return F.lit(0.0)
    return (x - F.lit(lo)) / F.lit(hi - lo)
