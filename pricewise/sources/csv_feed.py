"""Headed CSV sale files held as raw lines (file, line number, text), parsed
with built-in string functions: quote-aware split, unquoting, NA / empty as
missing, typed casts by the file's own header.  No Python touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise import schema as S

# A comma and the field after it, whose quoted parts may hold commas.  Possessive, so
# that each character is read once.
_FIELD = ',([^,"]*+(?:"[^"]*+(?:"|$)[^,"]*+)*+)'
# Tokens that stand for a missing value.
MISSING_TOKENS = ["NA", ""]


def column_types() -> dict[str, str]:
    """Spark type of every sales column a feed line carries (all but recorded_at)."""
    out = {}
    for c in S.SALES_LAYOUT:
        if c == S.SALE_TIME:
            continue
        if c == S.ID:
            out[c] = "bigint"
        elif c in S.SALES_DOUBLES:
            out[c] = "double"
        elif c in S.CATEGORICAL_TEXT:
            out[c] = "string"
        else:
            out[c] = "int"
    return out


def clean_text(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def split_fields(text: Column) -> Column:
    """Fields between the commas that are outside double quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """A quoted field loses its quotes, and doubled quotes become one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def file_headers(lines: DataFrame) -> DataFrame:
    """(feed_file, header): each file's first line, without its carriage return."""
    return lines.groupBy("feed_file").agg(F.min_by(clean_text(F.col("line")), F.col("line_no")).alias("header"))


def parse_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse feed lines against their file's header.

    Returns feed_file, line_no, line, every sales column (typed), n_missing and
    ``reason`` (NULL for a good line).  Blank lines and header repeats are dropped."""
    types = column_types()
    names = list(types)
    # each header is split once, on the (small) header side of the join; of columns
    # with one name the first counts
    hdr = headers.select("feed_file", "header", split_fields(F.col("header")).alias("_hdr"))
    places = F.array(*[F.array_position("_hdr", c).cast("int") - 1 for c in names])
    hdr = hdr.select("feed_file", "header", F.size("_hdr").alias("_nh"), places.alias("_at"))
    t = lines.select("feed_file", "line_no", "line", clean_text(F.col("line")).alias("_text")).join(
        hdr, "feed_file")
    t = t.where((F.trim(F.col("_text")) != "") & (F.col("_text") != F.col("header")))
    t = t.withColumn("_raw", split_fields(F.col("_text")))
    t = t.withColumn("_tok", F.transform("_raw", lambda f: F.when(
        unquote(f).isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(unquote(f))))
    # a line with another field count than the header is quarantined and gets no tokens
    t = t.select("feed_file", "line_no", "line", F.size("_raw").alias("_nf"), "_nh", "_at",
                 F.when(F.size("_raw") == F.col("_nh"), F.col("_tok")).alias("_tok"))
    cols, bad = [], []
    for i, c in enumerate(names):
        tok = F.get("_tok", F.get("_at", F.lit(i)))
        val = tok if types[c] == "string" else tok.try_cast(types[c])
        cols.append(val.alias(c))
        bad.append(F.when(tok.isNotNull() & val.isNull(), F.lit(c)))
    typed = t.select("feed_file", "line_no", "line", "_nf", "_nh", *cols,
                     F.array(*bad).alias("_bad"))
    first_bad = F.element_at(F.filter("_bad", lambda b: b.isNotNull()), 1)
    reason = F.when(F.col("_nf") != F.col("_nh"), F.lit("field_count")).when(
        F.size(F.filter("_bad", lambda b: b.isNotNull())) > 0, F.concat(F.lit("bad_value:"), first_bad))
    n_missing = F.size(F.filter(F.array(*[F.col(c).isNull() for c in names]), lambda x: x)).cast("int")
    parsed = typed.select("feed_file", "line_no", "line", *names, reason.alias("reason"))
    return parsed.withColumn("n_missing", n_missing)
