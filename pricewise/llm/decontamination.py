"""Search for benchmark items inside documents, with a budget of edits.

An item that occurs in a text with at most ``e`` edits, cut into ``e + 1``
pieces, has a piece that occurs unchanged.  One automaton finds all pieces of all
items while it reads a text once.  Pieces are short, so most hits are chance: around
a hit, Myers' bit-parallel algorithm compares ever longer parts of the item, each with
its share of the edits, and the whole item last (Navarro and Baeza-Yates 1999).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pricewise.session import ship_package

#: Characters of benchmark items that one automaton holds (a few hundred bytes each
#: with its pieces).  A larger benchmark is searched in several blocks.
BLOCK_CHARS = 2_000_000
#: Enough for a few replaced words in an item of common length.
EDIT_SHARE = 0.12

_BREAKS = str.maketrans("\t\n\r\x0b\x0c", "     ")


def plain(text: str) -> str:
    """Lower case, with line breaks and tabs as spaces; keeps every position."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return lower.translate(_BREAKS) if not lower.isprintable() else lower


@lru_cache(maxsize=1 << 16)
def _places(item: str) -> dict[str, int]:
    """For each character, the bits of its places in ``item``."""
    places: dict[str, int] = {}
    for k, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << k
    return places


def edit_search(item: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some part of ``text``, and where the
    first such part ends (Myers 1999, one bit of an integer for each character)."""
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places = _places(item)
    plus, minus, distance = full, 0, len(item)
    best = distance, 0
    for k, c in enumerate(text):
        same = places.get(c, 0)
        zero = (((same & plus) + plus) ^ plus) | same | minus
        up = minus | (full & ~(zero | plus))
        down = plus & zero
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
            if distance < best[0]:
                best = distance, k + 1
        up = up << 1
        plus = full & ((down << 1) | ~(zero | up))
        minus = full & up & zero
    return best


def within(item: str, text: str, edits: int) -> bool:
    """Whether some part of ``text`` is at most ``edits`` edits from ``item``."""
    full, top, places = (1 << len(item)) - 1, 1 << (len(item) - 1), _places(item)
    plus, minus, distance = full, 0, len(item)
    for left, c in enumerate(text, 1 - len(text)):
        same = places.get(c, 0)
        zero = (((same & plus) + plus) ^ plus) | same | minus
        up = minus | (full & ~(zero | plus))
        down = plus & zero
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
            if distance <= edits:
                return True
        if distance + left > edits:  # each character left lowers it by one at most
            return False
        up = up << 1
        plus = full & ((down << 1) | ~(zero | up))
        minus = full & up & zero
    return distance <= edits


def cut(start: int, end: int, edits: int, around: tuple = ()) -> Iterator[tuple[int, int, tuple]]:
    """Pieces (start, end) of a part of an item, one more than ``edits``, each with the
    parts around it from the smallest on: (start, end, edits).

    A part with at most ``a + b + 1`` edits has at most ``a`` in its first half or ``b``
    in its second, so an occurrence has a piece without edits all of whose parts keep
    to theirs."""
    if not edits:
        yield start, end, around
        return
    first = (edits - 1) // 2
    middle = start + (end - start) * (first + 1) // (edits + 1)
    around = ((start, end, edits), *around)
    yield from cut(start, middle, first, around)
    yield from cut(middle, end, edits - 1 - first, around)


def beside(item: str, start: int, end: int, around: tuple) -> tuple[int, int, str, str]:
    """What must stand next to the piece if one edit is left for it and its neighbour: one
    half of the neighbour, in the given range."""
    if not around or around[0][2] != 1:
        return 0, 0, "", ""
    a, b = (end, around[0][1]) if around[0][0] == start else (around[0][0], start)
    return a - 1, b + 1, item[a : (a + b) // 2], item[(a + b) // 2 : b]


class ItemSearch:
    """Finds (number of the item, edits, start, end) of all items in a text."""

    def __init__(self, items: list[str], edit_share: float):
        self.items = [plain(x or "").strip() for x in items]
        self.budget = [int(edit_share * len(x)) for x in self.items]
        pieces: dict[str, list[tuple[int, int, tuple, tuple]]] = {}
        for number, (item, edits) in enumerate(zip(self.items, self.budget, strict=True)):
            for a, b, around in cut(0, len(item), edits):
                if a < b:
                    pieces.setdefault(item[a:b], []).append((number, a, beside(item, a, b, around), around[:-1]))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()
        self.any = bool(pieces)

    def __call__(self, text: str | None) -> list[tuple[int, int, int, int]]:
        if not text or not self.any:
            return []
        text = plain(text)
        found: dict[int, tuple[int, int, int, int]] = {}
        done: dict[int, int] = {}  # by item: windows were searched up to here
        for last, (size, places) in self.automaton.iter(text):
            for number, offset, (a, b, one, other), parts in places:
                begin = last + 1 - size - offset
                near = text[max(0, begin + a) : max(0, begin + b)]
                if one not in near and other not in near:
                    continue
                edits, item = self.budget[number], self.items[number]
                # hits of one occurrence begin within the budget of each other
                if number in done and begin <= done[number]:
                    continue
                if not all(within(item[a:b], text[max(0, begin + a - k) : begin + b + k], k) for a, b, k in parts):
                    continue
                low, high = max(0, begin - edits), begin + len(item) + 2 * edits
                distance, end = edit_search(item, text[low:high])
                if distance > edits:
                    continue
                done[number] = begin + edits
                if number not in found or distance < found[number][1]:
                    back, length = edit_search(item[::-1], text[low : low + end][::-1])
                    found[number] = number, distance, low + end - length, low + end
        return list(found.values())


def _item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the items, in blocks whose size has an upper bound."""
    chars = items.agg(F.sum(F.length(text_col))).first()[0] or 0
    count = -(-chars // BLOCK_CHARS) or 1
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64(text_col), F.lit(count)) == k).select(id_col, text_col).collect()
        yield [r[0] for r in rows], [r[1] for r in rows]


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    edit_share: float = EDIT_SHARE,
) -> DataFrame:
    """Where documents hold an item with edits in at most ``edit_share`` of its length.

    Returns a row for each document and item found in it: both ids, ``edits`` and
    the ``start`` and ``end`` (characters) of its closest occurrence, the first
    among equals.  Documents without an item give no row.  Letter case and the kind
    of white space don't count.  Null and empty texts hold nothing, and null and
    empty items are never found.  Repeated documents and items each give rows."""
    ship_package(docs.sparkSession)
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    item_kind = items.schema[item_id_col].dataType

    def search(ids: list, texts: list[str]) -> Callable:
        shared = docs.sparkSession.sparkContext.broadcast((ids, texts))

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            item_ids, item_texts = shared.value
            finder = ItemSearch(item_texts, edit_share)
            for batch in batches:
                hits = [(k, *hit) for k, x in enumerate(batch.column("text")) for hit in finder(x.as_py())]
                row, number, edits, start, end = zip(*hits, strict=True) if hits else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(row, pa.int64())),
                        pa.array([item_ids[n] for n in number], to_arrow_type(item_kind)),
                        *(pa.array(x, pa.int32()) for x in (edits, start, end)),
                    ],
                    names=["id", "item", "edits", "start", "end"],
                )

        return apply

    schema = f"id {kind}, item {item_kind.simpleString()}, edits int, start int, end int"
    found = None
    for block in _item_blocks(items, item_id_col, item_text_col):
        part = given.mapInArrow(search(*block), schema)
        found = part if found is None else found.unionAll(part)
    return found.withColumnsRenamed({"id": id_col, "item": item_id_col})


def drop_leaking_documents(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    edit_share: float = EDIT_SHARE,
) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    ship_package(docs.sparkSession)
    for _, texts in _item_blocks(items, item_id_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(texts)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = ItemSearch(shared.value, edit_share)
            for batch in batches:
                keep = np.array([not finder(x.as_py()) for x in batch.column(text_col)], bool)
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
