"""A filter of fixed size for rows whose 64-bit hash is in a large set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the filter (256 kB).
WORDS = 1 << 15


def maybe_in(hashes: DataFrame, column: str) -> Column:
    """A test on ``column`` that holds for all hashes in the only column of ``hashes``,
    and for few others.  If the set fills the filter up, more rows pass: a join must
    decide, and the filter only keeps most rows out of its shuffle."""

    def place(name: str) -> tuple[Column, Column]:
        return F.pmod(name, F.lit(WORDS)).cast("int"), F.expr(f"shiftleft(1L, cast(pmod(`{name}` div {WORDS}, 64) as int))")

    word, bit = place(hashes.columns[0])
    table = [0] * WORDS
    for k, bits in hashes.where(F.col(hashes.columns[0]).isNotNull()).groupBy(word.alias("word")).agg(F.bit_or(bit)).collect():
        table[k] = bits
    word, bit = place(column)
    return F.get(F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>"), word).bitwiseAND(bit) != 0
