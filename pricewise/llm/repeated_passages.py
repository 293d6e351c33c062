"""Removal of passages that occur earlier in the corpus.

Every position of every text is the start of a suffix.  Two suffixes that agree
on their first ``window`` bytes mark a repeated passage, so suffixes need to be
ordered only that far.  The order is built by most-significant-digit passes, and
each pass keeps only suffixes that are still undecided:

1. Neighbouring suffixes share a digit: the 24-byte string with the smallest hash
   in their first ``window`` bytes.  A run of suffixes with the same such string
   is one row of the first pass (one row for about 40 bytes of text).
2. Runs whose digit is repeated, but whose whole text is not, are cut into pieces
   of eight suffixes.
3. What is still undecided is compared suffix by suffix.

A pass is a distributed sort (range partitions over digit, text, document and
position), in which equal groups lie side by side.  A group of any size is spread
over as many tasks as it fills, and a task keeps one row in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.text_arrays import MULTIPLIERS, doubled_hashes, mix, size_values, utf8_bytes
from pricewise.session import new_output_dir, ship_package

GRAM = 24
BLOCK = 1 << 20
#: Runs handled at once when they are cut into pieces.
RUNS = 4096


def _pack(tie, start, anchor, n):
    """Where a run of n suffixes lies: 16 bits that tell texts with one id apart,
    31 bits for its first byte, 8 for the digit's distance from it, 8 for n."""
    return (tie << 47) | (start << 16) | (anchor << 8) | n


def _unpack(at: np.ndarray):
    return at >> 47, (at >> 16) & 0x7FFFFFFF, (at >> 8) & 0xFF, at & 0xFF


def _span_hash(hashes: dict[int, np.ndarray], start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hash of the strings of ``size`` bytes at ``start``, from the longest strings hashed."""
    piece = max(hashes)
    found = size_values(size)
    for k in range(4):
        found = found * MULTIPLIERS[7] + hashes[piece][start + np.minimum(k * piece, size - piece)]
    return mix(found)


def _rows(core, span, ids, at) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(core.view(np.int64)), pa.array(span.view(np.int64)), ids, pa.array(at)],
        names=["core", "span", "id", "at"],
    )


def _suffix_runs(window: int):
    """Rows of the first pass for all suffixes of at least ``window`` bytes."""
    grams = window - GRAM + 1
    low = np.uint64((1 << 24) - 1)
    longest = 1 << ((window - 8).bit_length() - 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column("text"))
            if len(data) < window:
                continue
            tie = batch.column("tie").to_numpy().astype(np.int64)
            whole = np.ones(len(data), bool)
            cut = (offsets[1:, None] - np.arange(1, window)).ravel()
            whole[cut[cut >= 0]] = False
            for first in range(0, len(data) - window + 1, BLOCK):
                part = data[first : first + BLOCK + window - 1]
                inside = whole[first : first + len(part) - window + 1]
                hashes = doubled_hashes(part, longest)
                n = len(part) - GRAM + 1
                gram = hashes[16][:n] * MULTIPLIERS[8] + hashes[8][16 : 16 + n]
                least = (gram & ~low) | np.arange(n, dtype=np.uint64)
                width = 1
                while 2 * width <= grams:
                    least = np.minimum(least[:-width], least[width:])
                    width *= 2
                rest = grams - width
                least = np.minimum(least[: len(least) - rest], least[rest:])
                changed = least[1:] != least[:-1]
                opens, closes = inside.copy(), inside.copy()
                opens[1:] &= ~inside[:-1] | changed
                closes[:-1] &= ~inside[1:] | changed
                start = np.flatnonzero(opens)
                if not len(start):
                    continue
                count = np.flatnonzero(closes) - start + 1
                anchor = (least[start] & low).astype(np.int64)
                text = np.searchsorted(offsets, first + start, side="right") - 1
                at = _pack(tie[text], first + start - offsets[text], anchor - start, count)
                span = _span_hash(hashes, start, count + window - 1)
                yield _rows(mix(gram[anchor]), span, batch.column("id").take(pa.array(text)), at)

    return scan


def _smaller_runs(window: int, step: int):
    """Cut undecided runs into pieces of up to ``step`` suffixes, aligned to the
    digit that they share, so that equal suffixes fall into equal pieces."""
    longest = 1 << ((window - 8).bit_length() - 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column("text"))
            lists = batch.column("runs")
            runs = lists.flatten().to_numpy()
            owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            for k in range(0, len(runs), RUNS):
                tie, start, anchor, count = _unpack(runs[k : k + RUNS])
                text = owner[k : k + RUNS]
                size = count + window - 1
                moved = np.concatenate(([0], np.cumsum(size)[:-1]))
                part = data[np.arange(size.sum()) + np.repeat(offsets[text] + start - moved, size)]
                run = np.repeat(np.arange(len(count)), count)
                within = np.arange(count.sum()) - np.repeat(np.concatenate(([0], np.cumsum(count)[:-1])), count)
                piece = (anchor[run] - within) // step
                new = np.ones(len(run), bool)
                new[1:] = (run[1:] != run[:-1]) | (piece[1:] != piece[:-1])
                head = np.flatnonzero(new)
                n = np.diff(np.append(head, len(run)))
                run, within, piece = run[head], within[head], piece[head]
                hashes = {longest: doubled_hashes(part, longest)[longest]}
                at_part = moved[run] + within
                span = _span_hash(hashes, at_part, n + window - 1)
                shared = moved[run] + anchor[run] - piece * step
                core = _span_hash(hashes, shared, np.full(len(n), window - step + 1))
                at = _pack(tie[run], start[run] + within, anchor[run] - within, n)
                yield _rows(core, span, batch.column("id").take(pa.array(text[run])), at)

    return cut


def _mark_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted rows and tell repeats (``repeated``) from runs to look at more
    closely.  Rows that are neither are dropped.

    A run repeats if the row before it has the same text.  The first run of each
    text goes on if its digit has several texts.  So do the first and the last
    such run of a task, whose group may go on in the next task."""
    core = span = held = None

    def pick(batch, rows, repeated):
        taken = batch.select(["core", "id", "at"]).take(pa.array(rows))
        return pa.RecordBatch.from_arrays([*taken.columns, pa.array(np.full(len(rows), repeated))], names=["core", "id", "at", "repeated"])

    for batch in batches:
        if not batch.num_rows:
            continue
        cores, spans = batch.column("core").to_numpy(), batch.column("span").to_numpy()
        same_core = np.concatenate(([core == cores[0]], cores[1:] == cores[:-1]))
        same = same_core & np.concatenate(([span == spans[0]], spans[1:] == spans[:-1]))
        group = np.cumsum(~same_core)
        several = np.bincount(group, same_core & ~same) > 0
        yield pick(batch, np.flatnonzero(same), True)
        further = ~same & several[group]
        if core is None:
            further[0] = True
        yield pick(batch, np.flatnonzero(further), False)
        if held is not None and several[0]:
            yield held
            held = None
        if group[-1]:
            last = int(np.searchsorted(group, group[-1]))
            held = None if further[last] else pick(batch, [last], False)
        core, span = cores[-1], spans[-1]
    if held is not None:
        yield held


def _sorted_pass(runs: DataFrame) -> DataFrame:
    order = ["core", "span", "id", "at"]
    kind = runs.schema["id"].dataType.simpleString()
    return (
        runs.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_mark_repeats, f"core long, id {kind}, at long, repeated boolean")
    )


def _by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("id", F.shiftright("at", 47).cast("int").alias("tie")).agg(F.collect_list("at").alias("runs"))


def _remove(window: int):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column("text"))
            lists = batch.column("runs")
            counts = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, np.int64)
            text = np.repeat(np.arange(len(lists)), counts)
            _, start, _, n = _unpack(lists.flatten().to_numpy())
            first = offsets[text] + start
            depth = np.bincount(first, minlength=len(data) + 1) - np.bincount(first + n + window - 1, minlength=len(data) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            edge = np.zeros(len(data) + 1, bool)
            edge[offsets] = True
            before = np.concatenate(([False], gone[:-1])) if len(gone) else gone
            after = np.concatenate((gone[1:], [False])) if len(gone) else gone
            opens = np.flatnonzero(gone & (~before | edge[:-1]))
            closes = np.flatnonzero(gone & (~after | edge[1:])) + 1
            spans = np.searchsorted(opens, offsets)
            owner = np.searchsorted(offsets, opens, side="right") - 1
            left = np.concatenate(([0], np.cumsum(~gone)))[offsets]
            if left[-1] > np.iinfo(np.int32).max:
                raise ValueError("one Arrow batch holds over 2 GB of text; lower spark.sql.execution.arrow.maxRecordsPerBatch")
            removed = pa.ListArray.from_arrays(
                pa.array(spans.astype(np.int32)),
                pa.StructArray.from_arrays(
                    [pa.array((x - offsets[owner]).astype(np.int32)) for x in (opens, closes)], names=["start", "end"]
                ),
            )
            kept = pa.Array.from_buffers(
                pa.binary(), len(lists), [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[~gone])]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(offsets)), removed, kept], names=["id", "n_bytes", "removed", "kept"]
            )

    return apply


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 100) -> DataFrame:
    """Take out every byte that lies in a ``window``-byte string which also starts
    earlier: in a document with a smaller id, or further up in the same document.
    Strings are judged on the texts as they came, and never cross documents.

    Returns a row for each document: its id (named as in the input), ``n_bytes``,
    ``removed`` (array of start and end of the maximal removed runs, in bytes) and
    ``kept`` (binary: the remaining bytes; a cut may fall inside a character).

    A null text counts as empty; a null id comes before all others.  Rows that
    repeat an id and its text count as one document, and each gets its result.
    Different texts under one id are separate documents, in the order of a hash.
    Other columns are not read."""
    if not 2 * GRAM <= window <= 128:
        raise ValueError(f"window must be from {2 * GRAM} to 128 bytes")
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.shiftrightunsigned(F.xxhash64(text), 48).cast("int").alias("tie"))
    kind = texts.schema["id"].dataType.simpleString()
    rows = f"core long, span long, id {kind}, at long"

    def with_text(runs: DataFrame, how: str) -> DataFrame:
        lists = _by_document(runs).withColumnsRenamed({"id": "run_id", "tie": "run_tie"})
        on = texts["id"].eqNullSafe(lists["run_id"]) & (texts["tie"] == lists["run_tie"])
        found = F.coalesce("runs", F.array().cast("array<long>")).alias("runs")
        return texts.join(lists.hint("merge"), on, how).select("id", "text", found)

    # Later passes read the first one several times, so it is written, not repeated.
    folder = new_output_dir(docs.sparkSession, "repeated_passages")
    _sorted_pass(texts.mapInArrow(_suffix_runs(window), rows)).select("id", "at", "repeated").write.parquet(folder)
    marked = docs.sparkSession.read.parquet(folder)
    repeated = None
    for step in (8, 1, 0):
        found = marked.where("repeated").select("id", "at")
        repeated = found if repeated is None else repeated.unionAll(found)
        if step:
            undecided = with_text(marked.where("not repeated"), "inner")
            marked = _sorted_pass(undecided.mapInArrow(_smaller_runs(window, step), rows))
        else:  # single suffixes at the edges of tasks, two for each task at most
            earlier = F.row_number().over(Window.partitionBy("core").orderBy("id", "at")) > 1
            edges = marked.where("not repeated").select("id", "at", earlier.alias("again"))
            repeated = repeated.unionAll(edges.where("again").select("id", "at"))
    return (
        with_text(repeated, "left")
        .mapInArrow(_remove(window), f"id {kind}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
        .withColumnRenamed("id", id_col)
    )
