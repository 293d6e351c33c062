"""Zero-based sparse labelled text ("label index:value ...") parsed with
built-in string functions, one projection per line: no Python in the scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_WIDTH = 320


def parse_svmlight(lines: DataFrame, width: int = DEFAULT_WIDTH, keys=("svm_file", "line_no"),
                   text: str = "line") -> DataFrame:
    """Parse each line; returns keys, label, indices, values and ``reason``
    (NULL for a good line).  Comment-only and blank lines are dropped."""
    body = F.regexp_replace(F.regexp_replace(F.col(text), "#.*$", ""), r"^\s+|\s+$", "")
    tokens = F.split(body, " +")
    out = lines.select(*keys, F.col(text).alias("line"), body.alias("_body"), tokens.alias("_tok"))
    out = out.where(F.col("_body") != "")
    out = out.withColumn("_pairs", F.slice("_tok", 2, F.greatest(F.size("_tok") - 1, F.lit(0))))
    out = out.withColumn("label", F.expr("try_cast(_tok[0] AS DOUBLE)"))
    out = out.withColumn("_idx", F.expr("transform(_pairs, p -> try_cast(substring_index(p, ':', 1) AS INT))"))
    out = out.withColumn("_val", F.expr("transform(_pairs, p -> try_cast(substring_index(p, ':', -1) AS DOUBLE))"))
    out = out.withColumn("_shape", F.expr("forall(_pairs, p -> p rlike '^[^:]+:[^:]+$')"))
    reason = (
        F.when(F.col("label").isNull() | F.isnan("label"), F.lit("bad_label"))
        .when(~F.col("_shape") | F.exists("_idx", lambda i: i.isNull()) | F.exists("_val", lambda v: v.isNull()),
              F.lit("bad_pair"))
        .when(F.exists("_idx", lambda i: (i < 0) | (i >= width)), F.lit("index_out_of_range"))
        .when(F.col("_idx") != F.array_sort(F.array_distinct("_idx")), F.lit("indices_not_ascending"))
    )
    return out.select(*keys, "line", "label", F.col("_idx").alias("indices"), F.col("_val").alias("values"),
                      reason.alias("reason"))


def dense_features(indices: Column, values: Column, width: int) -> list[Column]:
    """Columns x0 .. x{width-1}; an absent index reads as 0."""
    m = F.map_from_arrays(indices, values)
    return [F.coalesce(m[F.lit(i)], F.lit(0.0)) for i in range(width)]
