"""Wide-to-long reshaping of feature columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: list, values: dict[str, Column], name: str = "column_name",
         value: str = "value", position: bool = False) -> DataFrame:
    """One output row per input row and entry of ``values`` (name -> expression).

    A generator over a literal array of structs: a projection, no shuffle."""
    structs = []
    for i, (col_name, expr) in enumerate(values.items(), start=1):
        fields = [F.lit(col_name).alias(name), expr.alias(value)]
        if position:
            fields.insert(0, F.lit(i).alias("position"))
        structs.append(F.struct(*fields))
    return df.select(*ids, F.inline(F.array(*structs)))
