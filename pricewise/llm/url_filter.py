"""Allow or block web pages by rules on host and path, and by a list of URLs.

A list can hold far more URLs than fit in a task.  A Bloom filter of bounded size
sorts out most pages that aren't listed; only possible hits go on to a join with
the list, which removes the false ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.text_arrays import MULTIPLIERS
from pricewise.session import ship_package

#: Each block has 8 words of 32 bits; a URL sets one bit in each word of one block.
WORDS = 8
URLS_IN_BLOCK = 16
#: 4 MB at most.  A longer list only lets more pages through to the join.
MAX_BLOCKS = 1 << 17


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


def canonical_url(url: Column) -> Column:
    """Host without ``www.`` or ``m.``, and path without a last slash or ``.html``:
    one form for the addresses under which a page is linked."""
    host, path = host_and_path(url)
    return F.concat(F.regexp_replace(host, "^(www|m)\\.", ""), F.regexp_replace(path, "(\\.html?|/)$", ""))


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """High half of the hashes for the block, and a mask for each word from the low half."""
    hashes = hashes.astype(np.int64).view(np.uint64)
    low = hashes & np.uint64(0xFFFFFFFF)
    places = (low[:, None] * (MULTIPLIERS[:WORDS] & np.uint64(0xFFFFFFFF)) >> np.uint64(27)) & np.uint64(31)
    return hashes >> np.uint64(32), (np.uint64(1) << places).astype(np.int64)


def _bloom_filter(listed: DataFrame) -> np.ndarray:
    """Blocks of the URLs in ``listed`` (one string column), joined from all tasks."""
    urls = listed.select(F.xxhash64(listed.columns[0]).alias("hash"))
    blocks = min(MAX_BLOCKS, max(1, urls.count() // URLS_IN_BLOCK))
    names = [f"w{k}" for k in range(WORDS)]

    def masks(frames):
        for frame in frames:
            high, bits = _bits(frame["hash"].to_numpy())
            yield pd.DataFrame(bits, columns=names).assign(block=(high % np.uint64(blocks)).astype(np.int64))

    rows = urls.mapInPandas(masks, ", ".join(f"{n} long" for n in names) + ", block long")
    joined = rows.groupBy("block").agg(*(F.bit_or(n).alias(n) for n in names)).toPandas()
    table = np.zeros((blocks, WORDS), np.uint32)
    table[joined["block"].to_numpy()] = joined[names].to_numpy()
    return table


def judge_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: dict[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
    listed_col: str = "url",
    listed_verdict: str = "block",
) -> DataFrame:
    """A verdict for each page: that of the longest rule that fits its URL; without
    one, ``listed_verdict`` for listed URLs and the opposite for others.

    ``rules`` maps texts like ``example.org/en/`` to ``allow`` or ``block``: a host,
    which also stands for its subdomains, and the start of a path.  ``listed`` holds
    blocked (or allowed) URLs; both sides are compared in canonical form.

    Returns the id, ``host``, ``path``, ``rule`` (or null), ``verdict`` and ``listed``.
    A null URL or one without ``://`` has an empty host and path, which no rule fits
    and no list holds.  Repeated pages each get a row; null and repeated listed URLs
    change nothing."""
    spark = pages.sparkSession
    ship_package(spark)
    others = {"block": "allow", "allow": "block"}[listed_verdict]
    host, path = host_and_path(F.col(url_col))
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda x: (len(x), x)):
        name, _, start = text.partition("/")
        fits = (F.col("host") == name) | F.col("host").endswith("." + name)
        fits &= F.col("path").startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)

    urls = listed.select(canonical_url(F.col(listed_col)).alias("listed url")).where("`listed url` != ''").distinct()
    table = spark.sparkContext.broadcast(_bloom_filter(urls))

    @F.pandas_udf("boolean")
    def possible(hashes: pd.Series) -> pd.Series:
        high, bits = _bits(hashes.to_numpy())
        found = table.value[(high % np.uint64(len(table.value))).astype(np.int64)]
        return pd.Series(((found & bits) == bits).all(axis=1))

    judged = (
        pages.select(F.col(id_col), host.alias("host"), path.alias("path"), canonical_url(F.col(url_col)).alias("canonical"))
        .withColumns({"rule": rule, "ruled": verdict})
        .withColumn("possible", possible(F.xxhash64("canonical")))
    )
    hits = judged.where("possible").join(urls, F.col("canonical") == F.col("listed url"), "left")
    hits = hits.withColumn("listed", F.col("listed url").isNotNull()).drop("listed url")
    rows = hits.unionByName(judged.where("not possible").withColumn("listed", F.lit(False)))
    verdict = F.coalesce("ruled", F.when(F.col("listed"), listed_verdict).otherwise(others))
    return rows.select(id_col, "host", "path", "rule", verdict.alias("verdict"), "listed")
