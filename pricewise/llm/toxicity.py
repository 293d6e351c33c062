"""Toxicity of texts, by a linear classifier over character n-grams.

How much more often an n-gram occurs in toxic than in other labelled texts gives
it a log-count ratio, as in naive Bayes.  The classifier is a logistic regression
on the presence of n-grams, each scaled by its ratio (Wang and Manning 2012).
Evidence is gathered and texts are scored by Spark tasks; only the small table of
telling n-grams is fitted in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.text_arrays import MULTIPLIERS, blocks, mix, utf8_bytes
from pricewise.session import ship_package

LENGTHS = (3, 4, 5)
BUCKETS = 1 << 20
#: Labelled texts that the classifier is fitted on, at most.
TRAINING_ROWS = 12_000
#: n-grams with the most telling counts, which the regression chooses from.
FEATURES = 4096
#: Standard deviations from the common share that still count as chance.
CHANCE = 4.0
PENALTY = 1e-3
STEPS = 400


def ngram_buckets(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) pairs of the n-grams whose bucket is ``wanted``."""
    lower = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    lower[(lower >= 9) & (lower <= 13)] = 32
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    chars = np.frombuffer(lower.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = points[offsets]
    gram, found = chars, []
    for n in range(2, max(LENGTHS) + 1):
        gram = gram[:-1] * MULTIPLIERS[n] + chars[n - 1 :] if len(gram) > 1 else gram[:0]
        if n in LENGTHS and len(gram):
            bucket = (mix(gram) >> np.uint64(44)).astype(np.int64)
            at = np.flatnonzero(wanted[bucket])
            text = np.searchsorted(ends, at, side="right") - 1
            whole = at + n <= ends[text + 1]
            found.append(text[whole] * BUCKETS + bucket[at[whole]])
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs // BUCKETS, pairs % BUCKETS


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each label, in how many texts of this task each n-gram occurs."""
    counts = np.zeros((2, BUCKETS), np.int64)
    everything = np.ones(BUCKETS, bool)
    for batch in batches:
        data, offsets = utf8_bytes(batch.column("text"))
        label = batch.column("label").to_numpy()
        for i, j in blocks(offsets):
            text, bucket = ngram_buckets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], everything)
            for k in (0, 1):
                counts[k] += np.bincount(bucket[label[i:j][text] == k], minlength=BUCKETS)
    # An n-gram of a single text says nothing about others, but its count adds up.
    seen = np.flatnonzero(counts.any(axis=0))
    for part in np.array_split(seen, len(seen) // 100_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[0][part]), pa.array(counts[1][part])], names=["bucket", "clean", "toxic"])


class ToxicityModel:
    """Weight of each telling n-gram bucket, and the score without any of them."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, base: float):
        self.buckets, self.weights, self.base = buckets, weights, base

    def score(self, data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
        text, bucket = ngram_buckets(data, offsets, table != 0)
        total = self.base + np.bincount(text, table[bucket], minlength=len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def table(self) -> np.ndarray:
        table = np.zeros(BUCKETS)
        table[self.buckets] = self.weights
        return table


def _regression(text: np.ndarray, column: np.ndarray, ratio: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on the given non-zero cells, by accelerated gradient steps."""
    values = ratio[column]
    width, rows = len(ratio), max(len(label), 1)
    weights = ahead = np.zeros(width + 1)
    squares = np.bincount(text, values**2, minlength=rows) + 1
    rate = 4 / max(np.percentile(squares, 99), 1.0)
    for k in range(STEPS):
        total = ahead[-1] + np.bincount(text, values * ahead[column], minlength=rows)
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - label
        slope = np.append(np.bincount(column, values * error[text], minlength=width), error.sum()) / rows
        slope[:-1] += PENALTY * ahead[:-1]
        new = ahead - rate * slope
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return weights[:-1] * ratio, float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on up to ``TRAINING_ROWS`` of the labelled texts, those with the lowest hash
    of their id.  ``labels`` has the id column and ``label`` (1 for toxic, 0 for not)."""
    ship_package(docs.sparkSession)
    sample = (
        labels.select(F.col(id_col).alias("label id"), F.col("label").cast("int").alias("label"))
        .where("label in (0, 1)")
        .dropna()
        .dropDuplicates(["label id"])
        .orderBy(F.xxhash64("label id"), "label id")
        .limit(TRAINING_ROWS)
    )
    texts = docs.select(F.col(id_col).alias("label id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.join(F.broadcast(sample), "label id").select("text", "label")
    sizes = dict(sample.groupBy("label").count().collect())
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    prior = np.log((toxic + 1) / (clean + 1))
    share = toxic / max(clean + toxic, 1)
    counts = texts.mapInArrow(_count_ngrams, "bucket long, clean long, toxic long")
    counts = counts.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    distance = F.abs(F.col("toxic") - share * (F.col("clean") + F.col("toxic"))) / F.sqrt(share * (F.col("clean") + F.col("toxic")) + 1)
    found = counts.where(distance > CHANCE).orderBy(distance.desc(), "bucket").limit(FEATURES).toPandas()
    if not len(found) or not clean or not toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(prior))
    ratio = np.log((found["toxic"] + 1) / (toxic + 2)) - np.log((found["clean"] + 1) / (clean + 2))
    place = np.full(BUCKETS, -1)
    place[found["bucket"]] = np.arange(len(found))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column("text"))
            for i, j in blocks(offsets):
                text, bucket = ngram_buckets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], place >= 0)
                size = np.bincount(text, minlength=j - i)
                starts = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(starts), pa.array(place[bucket].astype(np.int16)))
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(i, j - i), lists], names=["label", "cells"])

    table = texts.mapInArrow(cells, "label int, cells array<smallint>").toArrow()
    lists = table.column("cells").combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    text = np.repeat(np.arange(len(lists)), size)
    weights, base = _regression(text, lists.flatten().to_numpy().astype(np.int64), ratio.to_numpy(), table.column("label").to_numpy())
    return ToxicityModel(found["bucket"].to_numpy(), weights, base)


def score_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``score`` (0 to 1, higher for toxic) of each document.

    The classifier is fitted on ``labels`` first (see ``fit_toxicity``); nothing but
    the text enters a score.  Null, empty and very short texts get the score of a text
    without telling n-grams.  Repeated rows and null ids each keep their row.  Without
    labels of both kinds all texts get one score, the share of toxic labels."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels, id_col, text_col))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        table = model.table()
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(1))
            scores = [model.score(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], table) for i, j in blocks(offsets)]
            if scores:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))], names=[id_col, "score"])

    given = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("scored text"))
    return given.mapInArrow(score, f"`{id_col}` {given.schema[0].dataType.simpleString()}, score double")
