"""Quality rules on repetition inside a document.

A text that keeps saying the same thing teaches a model little.  The rules
measure which share of its characters lies in word n-grams and in lines that the
text had before, for several n, and reject it when one share is too high.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.text_arrays import MULTIPLIERS, Words, blocks, mix, span_values, utf8_bytes
from pricewise.session import ship_package

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
#: Highest share of word characters in n-grams seen before, by n.
NGRAM_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Highest share of characters in lines seen before.
LINE_SHARE = 0.20
MIN_WORDS = 50

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_share double, dup_ngram_share double, base_failed boolean, kept boolean"
)


def _repeats(keys: np.ndarray, first_too: bool) -> np.ndarray:
    """Which keys occur earlier (or, with ``first_too``, more than once)."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:]] = same
    if first_too:
        found[order[:-1]] |= same
    return found


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in an n-gram that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=size + n + 1) - np.bincount(starts + n, minlength=size + n + 1)
    return np.cumsum(change)[:size] > 0


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The measures and verdicts of all texts in a block, one value for each."""
    texts = len(offsets) - 1
    words = Words(data, offsets)
    total = lambda values, of: np.bincount(of, values, minlength=texts)
    n_words = np.bincount(words.text, minlength=texts)
    word_chars = total(words.chars, words.text)
    owner = np.searchsorted(offsets, np.flatnonzero(SYMBOLS[data]), side="right") - 1

    breaks = np.flatnonzero(data == 10)
    first = np.sort(np.concatenate((offsets[:-1][np.diff(offsets) > 0], breaks + 1)))
    first = first[first < len(data)]
    first = first[np.concatenate(([True], first[1:] != first[:-1]))] if len(first) else first
    next_break = np.concatenate((breaks, [len(data)]))[np.searchsorted(breaks, first)]
    line_text = np.searchsorted(offsets, first, side="right") - 1
    last = np.minimum(next_break, offsets[line_text + 1])
    spoken = np.searchsorted(words.start, last) > np.searchsorted(words.start, first)
    first, last, line_text = first[spoken], last[spoken], line_text[spoken]
    lines = mix(span_values(data, first, last) + line_text.astype(np.uint64) * MULTIPLIERS[9])
    again = _repeats(lines, first_too=False)
    line_chars = words.points[last] - words.points[first]
    line_share = total(line_chars * again, line_text) / np.maximum(total(line_chars, line_text), 1)

    keys = mix(words.value + words.text.astype(np.uint64) * MULTIPLIERS[9])
    gram, at, n = keys, np.arange(len(keys)), 1
    repeated_words = np.zeros(texts)
    over = np.zeros(texts, bool)
    highest = np.zeros(texts)
    while n < max(NGRAM_SHARES):
        # an n-gram can only be repeated if the shorter one at its start is
        n += 1
        whole = at + n <= len(keys)
        at, gram = at[whole], gram[whole]
        whole = words.text[at] == words.text[at + n - 1]
        at, gram = at[whole], gram[whole]
        gram = mix(gram * MULTIPLIERS[10] + keys[at + n - 1])
        twice = _repeats(gram, first_too=True)
        if n == 3:
            repeated_words = total(_covered(at[twice], n, len(keys)), words.text)
        if n in NGRAM_SHARES:
            inside = _covered(at[_repeats(gram, first_too=False)], n, len(keys))
            share = total(words.chars * inside, words.text) / np.maximum(word_chars, 1)
            highest = np.maximum(highest, share)
            over |= share > NGRAM_SHARES[n]
        at, gram = at[twice], gram[twice]

    failed = (n_words < MIN_WORDS) | (100 * repeated_words > 50 * n_words)
    return {
        "n_words": n_words,
        "word_chars": word_chars.astype(np.int64),
        "n_symbols": np.bincount(owner, minlength=texts),
        "n_dup_lines": total(again, line_text).astype(np.int64),
        "n_repeat_words": repeated_words.astype(np.int64),
        "dup_line_share": line_share,
        "dup_ngram_share": highest,
        "base_failed": failed,
        "kept": ~(failed | over | (line_share > LINE_SHARE)),
    }


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8_bytes(batch.column(batch.num_columns - 1))
        for first, last in blocks(offsets):
            part = measure(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            kept = batch.slice(first, last - first)
            columns = [*kept.columns[:-1], *map(pa.array, part.values())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept.schema.names[:-1], *part])


def repetition_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict for each document, in one pass without a shuffle.

    Returns the id and ``n_words``, ``word_chars`` (their characters),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word, equal to
    an earlier line), ``n_repeat_words`` (words in a three-word window that the
    text has at least twice), the highest shares of repeated lines and n-grams,
    ``base_failed`` (under 50 words, or over half of them in repeated windows) and
    ``kept``.  Null and empty texts have no words and fail.  Repeated rows and
    null ids each keep their row."""
    ship_package(docs.sparkSession)
    given = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("measured text"))
    kind = given.schema[0].dataType.simpleString()
    return given.mapInArrow(_measured, f"`{id_col}` {kind}, {RESULT}")


def keep_good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    ship_package(docs.sparkSession)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(text_col))
            kept = [
                measure(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])["kept"] for i, j in blocks(offsets)
            ]
            yield batch.filter(pa.array(np.concatenate(kept))) if kept else batch

    return docs.mapInArrow(passing, docs.schema)
