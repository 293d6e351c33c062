"""Scan of texts for credentials, alone or in several parts.

Some strings are secrets on their face: values assigned to a password, access keys,
long hexadecimal strings.  Others, such as a login name, a service address or an
opaque string of letters and digits, mean little alone and much together.  These
are reported only where the parts that they need lie near them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Spans that count by themselves, with the least length of what must be long enough.
ASSIGNED = "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
BASE = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]{32,}"}
#: Spans that count only next to their counterparts.
WEAK = {
    "login": "(?i)\\b(?:user(?:name)?|login|client_?id|account)[\"']?\\x20*[:=]\\x20*[\"']?[A-Za-z0-9+/_.@-]{3,}",
    "endpoint": "\\b[a-z][a-z0-9+.-]{1,20}://[^\\s\"'<>]{4,}",
    "opaque": "(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{24,}={0,2}",
}
#: Which parts each kind is: who logs in, with what, and where.
PARTS = {"identifier": ["access", "login"], "secret": ["assign", "hex", "opaque"], "endpoint": ["endpoint"]}
#: Characters between the starts of parts that belong together.
SCOPE = 300


def _matches(kind: str, pattern: str) -> Column:
    """Matches of the pattern, and the lengths of the texts before each of them."""
    found = F.regexp_extract_all(F.col("text"), F.lit(pattern), F.lit(0))
    between = F.transform(F.split(F.col("text"), pattern), F.length)
    zipped = F.when(F.col("text").rlike(pattern), F.arrays_zip(between.alias("gap"), found.alias("match")))
    return F.transform(zipped, lambda x, k: F.struct(F.lit(kind).alias("kind"), k.alias("number"), x["gap"].alias("gap"), x["match"].alias("match")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Secrets of each document, as an array ``secrets`` of kind, start and end.

    Positions count characters, ends are exclusive, and the array is in order of
    start and kind.  ``assign``, ``access`` and ``hex`` spans always count.  An
    ``opaque`` string counts with an identifier or an endpoint within ``scope``
    characters, a ``login`` with a secret, and an ``endpoint`` with both.

    Every row gives a row.  Null and empty texts have no secrets; repeated rows and
    null ids are judged one by one."""
    kinds = list(BASE) + list(WEAK)
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )
    lists = [F.coalesce(_matches(k, p), F.array()) for k, p in (BASE | WEAK).items()]
    found = texts.select("row", "id", F.explode_outer(F.concat(*lists)).alias("m")).select("row", "id", "m.*")

    # Where a match ends: everything before it, matched or not.
    so_far = Window.partitionBy("row", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far).cast("int")
    spans = found.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))
    long_enough = (
        F.when(F.col("kind") == "assign", F.length(F.regexp_extract("match", ASSIGNED, 2)) >= 8)
        .when(F.col("kind") == "access", F.length("match") >= 16)
        .otherwise(F.lit(True))
    )
    # The text after the last match has none of its own.
    spans = spans.withColumn("kind", F.when(long_enough & F.col("match").isNotNull(), F.col("kind")))

    # An interval join of the parts of a text, done as one pass over them in order.
    near = Window.partitionBy("row").orderBy("start").rangeBetween(-scope, scope)
    has = {part: F.max(F.col("kind").isin(of)).over(near) for part, of in PARTS.items()}
    spans = spans.select("row", "id", "kind", "start", "end", *(c.alias(p) for p, c in has.items()))
    linked = (
        F.when(F.col("kind") == "opaque", F.col("identifier") | F.col("endpoint"))
        .when(F.col("kind") == "login", F.col("secret"))
        .when(F.col("kind") == "endpoint", F.col("identifier") & F.col("secret"))
        .otherwise(F.col("kind").isNotNull())
    )
    order = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")).cast("int")
    span = F.when(linked, F.struct("start", order.alias("order"), "kind", "end"))
    spans = spans.groupBy("row", "id").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    secrets = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return spans.select(F.col("id").alias(id_col), secrets.alias("secrets"))
