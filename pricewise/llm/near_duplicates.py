"""Groups of documents that share most of their word n-grams.

The join follows chosen paths (Christiani, Pagh and Sivertsen 2018).  Each set of
n-grams is embedded as a list of tokens, its min-hashes, on which two sets agree as
often as they overlap.  Starting from one bucket, a run splits sets by sampled
tokens, so that sets which share them stay together.  Small buckets are compared set
by set, large ones are split further, and several runs make up for sets that one of
them parts.  Documents found together are then compared exactly.

Documents with equal sets count as one until the end.  In a large bucket each set is
first compared with one member: sets near to it form one group through it, and since
Jaccard distance obeys the triangle inequality, only the others need to go on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.components import connected_components
from pricewise.llm.hash_filter import maybe_in
from pricewise.llm.text_arrays import MULTIPLIERS, Words, blocks, mix, utf8_bytes
from pricewise.session import new_output_dir, ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TOKENS = 40
#: Share of similar pairs to find; a run finds one with a chance of a half at least.
RECALL = 0.98
#: Sets that are compared all with all in one bucket, and in one exact comparison.
BUCKET = 24
CHUNK = 256
#: Estimated similarity from which two sets are looked at exactly.
ALIKE = 0.6
#: In large buckets: similarity to the first member from which a set joins its group, and
#: from which all partners of the set do, too (with room for errors).
LINK, SETTLED = 0.45, 0.75


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in order, and the offsets between texts.  A text
    with fewer words is one shingle."""
    words = Words(data, offsets)
    count = np.bincount(words.text, minlength=len(offsets) - 1)
    value = np.concatenate((words.value, np.zeros(SHINGLE_WORDS, np.uint64)))
    text = np.concatenate((words.text, np.full(SHINGLE_WORDS, -1)))
    gram = np.zeros(len(words.text), np.uint64)
    for k in range(SHINGLE_WORDS):
        same = text[k : k + len(gram)] == words.text
        gram = gram * MULTIPLIERS[3] + np.where(same, value[k : k + len(gram)], 0)
    first = np.concatenate(([True], words.text[1:] != words.text[:-1])) if len(gram) else np.zeros(0, bool)
    whole = text[SHINGLE_WORDS - 1 : SHINGLE_WORDS - 1 + len(gram)] == words.text
    keep = whole | (first & (count[words.text] < SHINGLE_WORDS))
    owner, gram = words.text[keep], mix(gram[keep])
    order = np.lexsort((gram, owner))
    owner, gram = owner[order], gram[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])
    owner, gram = owner[new], gram[new]
    return gram, np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(offsets) - 1))))


def _each_block(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    data, offsets = utf8_bytes(batch.column("text"))
    for i, j in blocks(offsets):
        yield batch.slice(i, j - i), *_shingles(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])


def _set_keys(gram: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One hash for each set, from the sums of two hashes of its members."""
    sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(gram * m)))) for m in MULTIPLIERS[4:6]]
    one, two = (s[at[1:]] - s[at[:-1]] for s in sums)
    return mix(mix(one) + two * MULTIPLIERS[6]).view(np.int64)


def _embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key and tokens of each document's set; both null for a text without words."""
    seeds = MULTIPLIERS[0] * (2 * np.arange(TOKENS, dtype=np.uint64) + 1)
    for batch in batches:
        for rows, gram, at in _each_block(batch):
            full = np.flatnonzero(np.diff(at))
            tokens = np.zeros((rows.num_rows, TOKENS), np.uint32)
            for k, seed in enumerate(seeds):
                if len(full):
                    hashes = (gram * seed) ^ (gram >> np.uint64(32))
                    tokens[full, k] = np.minimum.reduceat(hashes * seed >> np.uint64(32), at[full])
            empty = np.diff(at) == 0
            packed = pa.array([None if e else t.tobytes() for e, t in zip(empty, tokens, strict=True)], pa.binary())
            keys = pa.array(_set_keys(gram, at), mask=empty)
            yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("tie"), keys, packed], names=["id", "tie", "key", "tokens"])


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, TOKENS)


def _split(runs: int | None):
    """Put each set into the buckets of the tokens that its bucket samples: one, or two
    for a quarter of the buckets, so that similar sets meet in one on average."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens, rows = _unpacked(batch.column("tokens")), np.arange(batch.num_rows)
            if runs:
                bucket = np.repeat(mix(np.arange(1, runs + 1, dtype=np.uint64) * MULTIPLIERS[1]), len(rows))
                rows = np.tile(rows, runs)
            else:
                bucket = batch.column("bucket").to_numpy().view(np.uint64)
            for turn in (0, 1):
                draw = mix(bucket * MULTIPLIERS[2] + np.uint64(turn))
                taken = np.flatnonzero(draw % np.uint64(4) == 0) if turn else np.arange(len(rows))
                which = (draw[taken] >> np.uint64(8)) % np.uint64(TOKENS)
                token = tokens[rows[taken], which.astype(np.int64)].astype(np.uint64)
                inner = mix(bucket[taken] + mix(token * np.uint64(TOKENS) + which) * MULTIPLIERS[3] + np.uint64(turn))
                given = batch.select(["key", "tokens"]).take(pa.array(rows[taken]))
                yield pa.RecordBatch.from_arrays([pa.array(inner.view(np.int64)), *given.columns], names=["bucket", "key", "tokens"])

    return split


def _forest(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each set to the least set that the given links lead to: they connect the
    same sets, with one link for each."""
    keys, at = np.unique(np.concatenate((one, two)), return_inverse=True)
    a, b = at[: len(one)], at[len(one) :]
    root = np.arange(len(keys))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
    linked = root != np.arange(len(keys))
    return keys[linked], keys[root[linked]]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between sets of one bucket, from rows in order of bucket and key.

    Each set is compared with the first of its bucket in this task, and with those that
    follow it closely, which covers small buckets.  Rows with ``tokens`` go on: sets of
    large buckets that aren't settled, and the first and last bucket's first member, as
    other tasks may hold more of these buckets."""
    rest = first_key = first_tokens = bucket = None
    place, opened = 0, False

    def go_on(bucket, key, tokens, edge):
        packed = pa.array([t.tobytes() for t in tokens], pa.binary())
        none = pa.nulls(len(key), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(key), none, pa.array(bucket), packed, pa.array(np.full(len(key), edge))], names=names)

    names = ["one", "two", "bucket", "tokens", "edge"]
    for batch in batches:
        if not batch.num_rows:
            continue
        buckets, keys, tokens = batch.column("bucket").to_numpy(), batch.column("key").to_numpy(), _unpacked(batch.column("tokens"))
        new = np.ones(len(buckets), bool)
        new[1:] = buckets[1:] != buckets[:-1]
        new[0] = not opened or buckets[0] != bucket
        if not opened:
            yield go_on(buckets[:1], keys[:1], tokens[:1], True)
        starts = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        pivot_keys, pivot_tokens = keys[starts], tokens[starts]
        if not new[0]:  # the bucket began in an earlier batch
            group += 1
            starts = np.concatenate(([-place], starts))
            pivot_keys, pivot_tokens = np.concatenate(([first_key], pivot_keys)), np.concatenate((first_tokens[None], pivot_tokens))
        places = np.arange(len(keys)) - starts[group]
        near = (tokens == pivot_tokens[group]).mean(axis=1)
        # a bucket turns out to be large at its row number BUCKET; the rows before have met each other
        last_place = places[np.append(np.flatnonzero(group[1:] != group[:-1]), len(group) - 1)]
        large = last_place[group] >= BUCKET
        linked = near >= np.where(large, LINK, ALIKE)
        found = [(keys, pivot_keys[group], linked)]
        # the last rows of the batch before are compared with these, too
        rest = rest or (buckets[:0], keys[:0], tokens[:0], near[:0], linked[:0])
        if not new[0] and place <= BUCKET <= last_place[0]:
            late = rest[0] == buckets[0]
            found.append((rest[1][late], np.full(late.sum(), first_key), rest[3][late] >= LINK))
            late &= rest[3] < SETTLED
            yield go_on(rest[0][late], rest[1][late], rest[2][late], False)
        before = len(rest[1])
        buckets_all, keys_all, tokens_all, near_all, linked_all = (
            np.concatenate(x) for x in zip(rest, (buckets, keys, tokens, near, linked), strict=True)
        )
        for by in range(1, BUCKET):
            left = np.arange(max(0, before - by), len(keys_all) - by)
            if not len(left):
                break
            same = buckets_all[left] == buckets_all[left + by]
            if not same.any():
                break
            left = left[same]
            left = left[~linked_all[left] | ~linked_all[left + by]]
            alike = (tokens_all[left] == tokens_all[left + by]).mean(axis=1) >= ALIKE
            found.append((keys_all[left + by], keys_all[left], alike))
        one, two = (np.concatenate([f[k][f[2]] for f in found]) for k in (0, 1))
        one, two = _forest(one, two)
        n = len(one)
        nothing = [pa.nulls(n, t) for t in (pa.int64(), pa.binary())]
        yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two), *nothing, pa.array(np.zeros(n, bool))], names=names)
        unsettled = (near < SETTLED) & large
        yield go_on(buckets[unsettled], keys[unsettled], tokens[unsettled], False)
        rest = tuple(x[-(BUCKET - 1) :] for x in (buckets_all, keys_all, tokens_all, near_all, linked_all))
        first_key, first_tokens, bucket, place, opened = pivot_keys[-1], pivot_tokens[-1], buckets[-1], int(places[-1]) + 1, True
    if opened:
        yield go_on(np.array([bucket]), np.array([first_key]), first_tokens[None], True)


LINKS = "one long, two long, bucket long, tokens binary, edge boolean"


def _one_link_each(links: DataFrame) -> DataFrame:
    """Links that connect the same sets, with fewer rows.

    A set has a link from each run and level, to the first members of its buckets.  It keeps
    the link to the least of them, which the others are linked to instead.  As many sets have
    the same first members, little more than one link for each set is left."""
    links = links.groupBy("one").agg(F.collect_set("two").alias("firsts"))
    links = links.withColumn("least", F.array_min("firsts"))
    ends = F.concat(F.array("one"), F.array_remove("firsts", F.col("least")))
    return links.select(F.explode(ends).alias("one"), F.col("least").alias("two")).distinct()


def _candidates(sets: DataFrame, runs: int) -> DataFrame:
    """Links (``one``, ``two``) that connect all sets which may be similar."""
    spark = sets.sparkSession
    kind = "bucket long, key long, tokens binary"
    order = ["bucket", "key"]
    front, folders = sets.mapInArrow(_split(runs), kind), []
    while True:
        folders.append(new_output_dir(spark, "set_links"))
        front.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare, LINKS).write.parquet(folders[-1])
        found = spark.read.parquet(folders[-1])
        front = found.where("tokens is not null and not edge").select("bucket", F.col("one").alias("key"), "tokens")
        if front.isEmpty():
            break
        front = front.mapInArrow(_split(None), kind)
    found = spark.read.parquet(*folders)
    # two rows for each task at most: buckets that went over the edge of a task
    edges = found.where("edge").select("bucket", F.col("one").alias("key"), "tokens").distinct()
    again = edges.repartition("bucket").sortWithinPartitions(*order).mapInArrow(_compare, LINKS)
    return _one_link_each(found.unionAll(again).where("two is not null").select("one", "two"))


def _linked(similarity: float):
    """Exact links inside a group, or between two chunks of a large one."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        sides = frame["chunk"].to_numpy()
        one_side = frame["low"].iloc[0] == frame["high"].iloc[0]
        size = frame["shingles"].map(len).to_numpy()
        _, column = np.unique(np.concatenate(frame["shingles"].to_numpy()), return_inverse=True)
        row = np.repeat(np.arange(len(frame)), size)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(frame), len(frame)), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, (start, start + 4096))
            part = np.zeros((len(frame), 4096), np.float32)
            part[row[a:b], column[a:b] - start] = 1
            common += part @ part.T
        similar = common >= similarity * (size[:, None] + size[None] - common) - 1e-3
        np.fill_diagonal(similar, False)
        if not one_side:
            similar &= sides[:, None] != sides[None]
        root = np.arange(len(frame))
        while True:  # smallest member that can be reached
            lowest = np.minimum(root, np.where(similar, root[None], len(frame)).min(axis=1))
            lowest = lowest[lowest]
            if (lowest == root).all():
                break
            root = lowest
        keys = frame["key"].to_numpy()
        return pd.DataFrame({"key": keys, "links": similar @ frame["copies"].to_numpy(), "root": keys[root]})

    return compare


def _classes(docs: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    """Each document's ``id`` and ``tie`` (a hash of its text), the ``first`` document of
    its group, ``copies`` and ``links``."""
    spark = docs.sparkSession
    ship_package(spark)
    text = F.col(text_col).cast("string")
    given = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("tie"), text.alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    folder = new_output_dir(spark, "document_sets")
    given.mapInArrow(_embed, f"id {kind}, tie long, key long, tokens binary").write.parquet(folder)
    embedded = spark.read.parquet(folder)
    classes = embedded.where("key is not null").groupBy("key").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "tie")).alias("first"), F.count("*").alias("copies"))
    tokens = embedded.where("key is not null").select("key", "tokens").dropDuplicates(["key"])
    runs = math.ceil(math.log(1 - RECALL) / math.log(0.5))
    groups = connected_components(_candidates(tokens, runs))

    # Exact comparison inside each group, whose sets are read again from their texts.
    members = groups.unionAll(groups.select("root", "root").distinct().toDF("node", "root")).toDF("key", "group")
    chunks = members.groupBy("group").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    members = members.join(classes, "key").join(chunks, "group").withColumn("id hash", F.xxhash64("first.id"))
    folder = new_output_dir(spark, "group_members")
    members.write.parquet(folder)
    members = spark.read.parquet(folder)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, gram, at in _each_block(batch):
                lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(gram.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(_set_keys(gram, at)), lists], names=["key", "shingles"])

    needed = given.withColumn("id hash", F.xxhash64("id")).where(maybe_in(members.select("id hash"), "id hash"))
    shingles = needed.select("text").mapInArrow(sets, "key long, shingles array<long>").dropDuplicates(["key"])
    chunk = F.pmod("key", F.col("chunks")).cast("int")
    placed = members.join(shingles, "key").select("group", "key", "copies", "shingles", "chunks", chunk.alias("chunk"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    placed = placed.withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}).drop("other", "chunks")
    folder = new_output_dir(spark, "exact_links")
    linked = placed.groupBy("group", "low", "high").applyInPandas(_linked(similarity), "key long, links long, root long")
    linked.write.parquet(folder)
    linked = spark.read.parquet(folder)

    roots = connected_components(linked.select("key", "root")).toDF("key", "root")
    links = linked.groupBy("key").agg(F.sum("links").alias("links"))
    classes = classes.join(links, "key", "left").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    names = classes.groupBy("root").agg(F.min("first").alias("group first"))
    classes = classes.join(names, "root").select("key", "group first", "copies", "links")
    own = F.struct(F.col("id").isNull().alias("unnamed"), "id", "tie")
    return embedded.join(classes, "key", "left").select(
        "id",
        "tie",
        F.coalesce("group first", own).alias("first"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The group of near-duplicates of each document, and how many it is similar to.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least ``similarity``; groups are what links connect.  Returns a row
    for each document: id, ``class_id`` (smallest id of the group), ``n_links`` (other
    documents linked to it) and ``copies`` (documents with the same set, itself included).

    Texts under five words are one shingle.  Null and empty texts, and texts of white
    space, are linked to nothing and have the document's own id as class.  Rows with
    equal ids are separate documents of one class if their texts are similar.  A null id
    is a document like others, but never gives the class its name if another can."""
    return _classes(docs, id_col, text_col, similarity).select(
        F.col("id").alias(id_col),
        F.col("first.id").alias("class_id"),
        (F.col("links") + F.col("copies") - 1).alias("n_links"),
        "copies",
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id, with all
    columns.  Of rows that repeat its id and text one stays.  Texts without words stay."""
    classes = _classes(docs, id_col, text_col, similarity)
    first = classes.select("first.id", "first.tie").distinct().toDF("kept id", "kept tie")
    own = F.xxhash64(docs[text_col].cast("string"))
    kept = docs.join(first, docs[id_col].eqNullSafe(F.col("kept id")) & (own == F.col("kept tie")), "left_semi")
    again = classes.groupBy("id", "tie").count().where("count > 1")
    return kept if again.isEmpty() else kept.dropDuplicates([id_col, text_col])
