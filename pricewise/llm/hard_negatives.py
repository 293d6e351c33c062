"""Hard negatives for contrastive training: rows of another label that score almost as
high against an anchor as one of its positives.

The score is an inner product.  One more component, chosen so that all candidates get
the same norm, makes the highest scores the shortest distances, and a cover tree can
search them: each node holds points that are far apart, and each point covers the rest
of the node within a radius.  Distance and radius bound the scores below a point.  A
search takes the most promising node first and skips those whose scores all lie outside
the wanted range or below what it has.  What is left is scored exactly.

Candidates are dealt over blocks of bounded size with a tree each, and every anchor
visits every block, in batches.  Only the best few of each block are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.session import new_output_dir, ship_package

#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: Candidates in a block, about.
BLOCK = 4096
#: A node's points are at least its own radius, divided by this, apart.
SHRINK = 1.5
#: A point that covers fewer others gets no node for them: they are scored with it.
LEAF = 64
#: Queries that search a tree together.
TOGETHER = 128
NOTHING = np.iinfo(np.int64).min

QUERY = "anchor_id long, positive_id long, high long"


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows, filled up with zeros to the same width."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = max(width, sizes.max(initial=0))
    found = np.zeros((len(sizes), width))
    found[np.arange(width) < sizes[:, None]] = values
    return found


class _Node:
    """``points``, and for each of ``covers`` (places in ``points``) a child and its radius."""

    def __init__(self, points: np.ndarray):
        self.points, self.covers, self.children, self.radii = points, np.zeros(0, np.int64), [], np.zeros(0)


class CoverTree:
    """Candidates by id, so that a lower row wins a tie."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        squares = (self.vectors**2).sum(axis=1)
        self.square = squares.max(initial=0.0)
        self.lifted = np.column_stack([self.vectors, np.sqrt(self.square - squares)])
        self.bits = max(1, int(len(ids)).bit_length())
        everything = np.arange(len(ids))
        self.root = self._node(everything, self._distances(everything, everything[:1]).max(initial=0.0))

    def _distances(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * (self.square - self.lifted[rows] @ self.lifted[others].T), 0))

    def _node(self, rows: np.ndarray, radius: float) -> _Node:
        """Choose points more than the next radius apart; each covers the rows closest to it.
        Vectors of whole numbers that differ are at least 1 apart."""
        if len(rows) <= LEAF or radius < 0.5:
            return _Node(rows)
        reach, left = radius / SHRINK, rows
        points, groups = [], []
        while len(left):
            near = self._distances(left[:TOGETHER], left[:TOGETHER]) <= reach
            free, chosen = np.ones(len(near), bool), []
            for i in range(len(near)):
                if free[i]:
                    chosen.append(i)
                    free &= ~near[i]
                    free[i] = False
            apart = self._distances(left, left[chosen])
            nearest = apart.argmin(axis=1)
            nearest[chosen] = np.arange(len(chosen))
            distance = apart[np.arange(len(left)), nearest]
            covered = distance <= reach
            covered[chosen] = False
            sizes = np.bincount(nearest[covered], minlength=len(chosen))
            for k in np.flatnonzero(sizes >= LEAF):
                inside = covered & (nearest == k)
                groups.append((len(points) + k, left[inside], distance[inside].max()))
            points.extend(left[chosen])
            points.extend(left[covered & (sizes[nearest] < LEAF)])
            covered[chosen] = True
            left = left[~covered]
        node = _Node(np.array(points))
        node.covers = np.array([k for k, _, _ in groups], np.int64)
        node.radii = np.array([r for _, _, r in groups])
        # Two rows of a group are no further apart than twice its radius.
        node.children = [self._node(inside, r) for _, inside, r in groups]
        return node

    def search(self, queries: np.ndarray, own: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, most: int):
        """Up to ``most`` candidates for each query, of its label or (without ``same``) of
        another, that score from ``low`` to ``high``: (query, id, score) of each."""
        norms = np.sqrt((queries**2).sum(axis=1))
        best = np.full((len(queries), most), NOTHING)
        heap = [(-np.inf, 0, self.root, np.arange(len(queries)), np.full(len(queries), np.inf))]
        pushed = 0
        while heap:
            _, _, node, who, above = heapq.heappop(heap)
            who = who[above >= best[who, 0] >> self.bits]
            if not len(who):
                continue
            products = queries[who] @ self.vectors[node.points].T
            scores = np.rint(products).astype(np.int64)
            fits = (scores >= low[who, None]) & (scores <= high[who, None]) & (scores >= best[who, :1] >> self.bits)
            q, p = np.nonzero(fits)
            point = node.points[p]
            right = ((self.labels[point] == labels[who[q]]) == same) & (self.ids[point] != own[who[q]])
            q, point, score = q[right], point[right], scores[q[right], p[right]]
            self._keep(best, who[q], (score << self.bits) + len(self.ids) - 1 - point)
            if len(node.covers):
                centre, r = products[:, node.covers], node.radii
                apart = np.sqrt(np.maximum(norms[who, None] ** 2 + self.square - 2 * centre, 0))
                reach = norms[who, None] * r
                upper = centre + np.where(apart > r, np.minimum(reach, apart * r - r * r / 2), reach)
                lower = centre - np.minimum(reach, apart * r + r * r / 2)
                slack = 0.5 + 1e-9 * np.abs(centre)
                wanted = (upper + slack >= low[who, None]) & (lower - slack <= high[who, None])
                for k, child in enumerate(node.children):
                    inside = np.flatnonzero(wanted[:, k])
                    if len(inside):
                        pushed += 1
                        up = np.minimum(upper[inside, k] + slack[inside, k], high[who[inside]])
                        heapq.heappush(heap, (-up.max(), pushed, child, who[inside], up))
        q, k = np.nonzero(best != NOTHING)
        found = best[q, k]
        return q, self.ids[len(self.ids) - 1 - (found & ((1 << self.bits) - 1))], found >> self.bits

    @staticmethod
    def _keep(best: np.ndarray, who: np.ndarray, keys: np.ndarray) -> None:
        """Merge new keys into the best ones, which are in ascending order."""
        most = best.shape[1]
        rows = np.unique(who)
        who = np.concatenate([who, np.repeat(rows, most)])
        keys = np.concatenate([keys, best[rows].ravel()])
        order = np.lexsort((~keys, who))
        who, keys = who[order], keys[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        kept = place < most
        best[who[kept], most - 1 - place[kept]] = keys[kept]


def _search_blocks(same: bool, most: int):
    """Rows come sorted by block, and within it candidates before queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, tree = None, [], None
        for batch in batches:
            place = batch.column("block").to_numpy() * 2 + batch.column("query").to_numpy(zero_copy_only=False)
            edges = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1, [len(place)]])
            for start, end in zip(edges[:-1], edges[1:]):
                if start == end:
                    continue
                rows = batch.slice(start, end - start)
                if place[start] // 2 != block:
                    block, parts, tree = place[start] // 2, [], None
                if place[start] % 2 == 0:
                    parts.append(rows)
                    continue
                if tree is None and parts:
                    whole = pa.Table.from_batches(parts).combine_chunks()
                    vectors = _matrix(whole.column("vector").combine_chunks())
                    tree, parts = CoverTree(whole.column("id").to_numpy(), whole.column("label").to_numpy(), vectors), []
                for first in range(0, rows.num_rows if tree else 0, TOGETHER):
                    some = rows.slice(first, TOGETHER)
                    width = tree.vectors.shape[1]
                    ids, labels, low, high = (some.column(c).to_numpy() for c in ("id", "label", "low", "high"))
                    q, found, score = tree.search(_matrix(some.column("vector"), width)[:, :width], ids, labels, low, high, same, most)
                    yield pa.RecordBatch.from_arrays(
                        [some.column("id").take(pa.array(q)), some.column("positive_id").take(pa.array(q)), pa.array(high[q]), pa.array(found), pa.array(score)],
                        names=["anchor_id", "positive_id", "high", "found_id", "score"],
                    )

    return search


def _best(items: DataFrame, blocks: int, queries: DataFrame, same: bool, most: int) -> DataFrame:
    """The ``most`` best candidates of each query over all blocks, with their rank.
    ``queries`` has id, positive_id, label, vector, low and high."""
    nothing = F.lit(None).cast("long")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    candidates = items.select(
        block.alias("block"), F.lit(0).alias("query"), "id", nothing.alias("positive_id"), "label", "vector", nothing.alias("low"), nothing.alias("high")
    )
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    queries = queries.select(everywhere.alias("block"), F.lit(1).alias("query"), "id", "positive_id", "label", "vector", "low", "high")
    rows = candidates.unionByName(queries).repartition(min(blocks, 10_000), "block").sortWithinPartitions("block", "query")
    found = rows.mapInArrow(_search_blocks(same, most), f"{QUERY}, found_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    items: DataFrame,
    anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    lowest_percent: int = 80,
) -> DataFrame:
    """Negatives for each of the best ``positives`` of each anchor.

    Anchors are the rows for which ``anchor`` is true.  An anchor's positives are the other
    rows of its label with the highest scores.  For each of them, the result has the first
    ``negatives`` rows of other labels that score at most as high as the positive and at least
    ``lowest_percent`` of that: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.  Equal scores go by id.

    Ids and labels are whole numbers.  Rows with a null id, label or vector, or with a
    component that is null or not finite, take no part; of rows that share an id, the one with
    the lowest label and vector does.  A shorter vector counts as filled up with zeros.
    Scores are exact below 2 ** 48."""
    spark = items.sparkSession
    ship_package(spark)
    folder = new_output_dir(spark, "hard_negatives")
    vector = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * SCALE).cast("double"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = items.where(finite & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"), anchor.alias("anchor"))
    first = F.min(F.struct("label", "vector", "anchor")).alias("first")
    rows.groupBy("id").agg(first).select("id", "first.*").write.parquet(f"{folder}/items")
    known = spark.read.parquet(f"{folder}/items")
    blocks = max(1, -(-known.count() // BLOCK))

    anchors = known.where("anchor")
    most = F.lit(2**48)
    queries = anchors.select("id", F.lit(None).cast("long").alias("positive_id"), "label", "vector", (-most).alias("low"), most.alias("high"))
    _best(known, blocks, queries, True, positives).select(
        F.col("anchor_id").alias("id"), F.col("found_id").alias("positive_id"), F.col("score").alias("high")
    ).write.parquet(f"{folder}/positives")
    queries = spark.read.parquet(f"{folder}/positives").where("high >= 0").join(anchors, "id")
    # The lowest whole score that is not below the given share.
    queries = queries.withColumn("low", F.expr(f"({lowest_percent} * high + 99) div 100"))
    return _best(known, blocks, queries, False, negatives).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        F.col("high").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
