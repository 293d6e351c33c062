"""A dictionary of category levels for columns with any number of them.

Levels are counted, sorted and numbered by Spark, and rows find their number by a join,
which Spark turns into a broadcast while the dictionary is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.session import new_output_dir


def number_levels(rows: DataFrame, keys: list[str], folder: str, within: str | None = None) -> DataFrame:
    """The distinct ``keys`` of the rows with ``number``, their place in code-point order from 0,
    and ``n``, how many rows have them.  With ``within``, one of the keys, each of its values has
    numbers of its own.  The table is written to ``folder``.

    Each range of keys is numbered by itself, on top of the sizes of the ranges before it."""
    spark = rows.sparkSession
    order = [k for k in keys if k == within] + [k for k in keys if k != within]
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    ranged = new_output_dir(spark, "level_ranges")
    counts.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(ranged)
    counts = spark.read.parquet(ranged)
    groups = [within] if within else []
    before = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy(*groups, "part").agg(F.count("*").alias("size"))
    starts = sizes.select(*groups, "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(*groups, "part").orderBy(*order)) - 1
    numbered = counts.withColumn("place", place).join(starts, [*groups, "part"])
    numbered.select(*keys, (F.col("start") + F.col("place")).alias("number"), "n").write.parquet(folder)
    return spark.read.parquet(folder)


def with_numbers(rows: DataFrame, dictionary: DataFrame, keys: list[str], name: str, kind: str = "bigint") -> DataFrame:
    """The rows whose keys are in the dictionary, with their number as ``name``."""
    number: Column = F.col("number").cast(kind).alias(name)
    return rows.join(dictionary.select(*keys, "number"), keys).select(*rows.columns, number)
