"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.session import new_output_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes other
    than roots.  ``edges`` has two columns of one ordered type.

    Large-star and small-star steps (Kiveris and others 2014) move every edge towards
    the smallest node known, so that even long chains end after few rounds.  Each round
    is written, which keeps the plan short; smallest neighbours are found by
    aggregation, so a node with many edges does not meet them all in one task."""
    spark = edges.sparkSession
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct()
    state = None
    while True:
        folder = new_output_dir(spark, "components")
        edges.write.parquet(folder)
        edges = spark.read.parquet(folder)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges
        state = now
        both = edges.unionAll(edges.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), "root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        edges = small.select("node", F.col("least").alias("root")).unionAll(small.where("root != least").select("root", "least")).distinct()
