"""Languages of words and texts, by a linear-chain conditional random field.

Texts may switch between languages, so each word gets its own label.  A word speaks for
a language by its beginnings, endings and other short byte strings, and by itself if the
lexicon has it; learned transitions carry the evidence over to its neighbours.  The
forward-backward algorithm gives each word a probability for each language (Lafferty,
McCallum and Pereira 2001), and a text has the language of most of its words.

Texts carry one label each.  To learn transitions as well, training joins passages from
different texts.  Spark tasks cut and sample the passages and label all texts; only the
small weight tables are fitted in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.text_arrays import BYTE_VALUES, MULTIPLIERS, mix, utf8_bytes
from pricewise.session import ship_package

#: Lengths of byte strings, which may include one end of the word on either side.
LENGTHS = (2, 3, 4)
BUCKETS = 1 << 17
#: Words in a chain; longer texts have several.
CHAIN = 64
#: Languages to learn at most, the most frequent ones.
LANGUAGES = 50
#: Documents to learn from, for each language, and passages taken from each of them.
TRAINING_DOCUMENTS = 500
PASSAGES = 8
PASSAGE_WORDS = 16
PASSES = 5
TOGETHER = 600
RATE = 0.3
PENALTY = 1e-6
#: Bytes to handle at a time.
STEP = 1 << 20
UNKNOWN = "und"

_POWERS = np.multiply.accumulate(np.concatenate([[1], np.full(2 * STEP, MULTIPLIERS[3])]).astype(np.uint64))
_INVERSE = np.multiply.accumulate(np.concatenate([[1], np.full(2 * STEP, pow(int(MULTIPLIERS[3]), -1, 1 << 64))]).astype(np.uint64))


def _letters(data: np.ndarray) -> np.ndarray:
    """Letters in lower case (A-Z and Latin-1), and 0 for ASCII bytes that are none."""
    low = data | np.uint8(32)
    found = np.where((low >= 97) & (low <= 122), low, np.where(data >= 128, data, 0)).astype(np.uint8)
    capital = np.zeros(len(data), bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] <= 0x9E)
    found[capital] |= 0x20
    return found


class Words:
    """Words of texts that each end with a line break: ``start`` and ``end``, and in
    ``buckets`` the features at each byte, which count for the word that they lie in.
    ``lexicon`` has a bucket for each whole word."""

    def __init__(self, data: np.ndarray):
        letters = _letters(data)
        inside = np.concatenate([[False], letters > 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        # One more byte on either side of a word, for its ends.
        values = BYTE_VALUES[np.concatenate([[0], letters, np.zeros(max(LENGTHS), np.uint8)]).astype(np.uint8)]
        size = self.end - self.start + 2
        self.opens = np.cumsum(size) - size
        within = np.arange(size.sum()) - np.repeat(self.opens, size)
        at, left = np.repeat(self.start, size) + within, np.repeat(size, size) - within
        gram, self.buckets = values[at], []
        for n in range(2, max(LENGTHS) + 1):
            gram = gram * MULTIPLIERS[n] + values[at + n - 1]
            if n in LENGTHS:
                bucket = (mix(gram) >> np.uint64(47)).astype(np.int64)
                self.buckets.append(np.where(left >= n, bucket, BUCKETS))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[letters] * _POWERS[: len(data)], out=sums[1:])
        whole = (sums[self.end] - sums[self.start]) * _INVERSE[self.start]
        self.lexicon = BUCKETS + 1 + (mix(whole) >> np.uint64(47)).astype(np.int64)

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each word's features, for each language."""
        found = np.empty((len(self.start), weights.shape[0]))
        for k, table in enumerate(weights):
            total = table[self.buckets[0]]
            for bucket in self.buckets[1:]:
                total = total + table[bucket]
            found[:, k] = np.add.reduceat(total, self.opens) if len(self.opens) else 0
            found[:, k] += table[self.lexicon]
        return found


def _marginals(evidence: np.ndarray, sizes: np.ndarray, moves: np.ndarray, count_moves: bool = False):
    """Probability of each label at each place of the chains (chain, place, label), and with
    ``count_moves`` the expected number of each transition."""
    chains, places, labels = evidence.shape
    local = np.exp(evidence - evidence.max(axis=2, keepdims=True))
    move = np.exp(moves - moves.max())
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, places):
        step = (forward[:, t - 1] @ move) * local[:, t]
        forward[:, t] = step / step.sum(axis=1, keepdims=True)
    for t in range(places - 2, -1, -1):
        step = (local[:, t + 1] * backward[:, t + 1]) @ move.T
        more = (t + 1 < sizes)[:, None]
        backward[:, t] = np.where(more, step / step.sum(axis=1, keepdims=True), 1.0)
    found = forward * backward
    found /= found.sum(axis=2, keepdims=True)
    if not count_moves:
        return found
    after = local[:, 1:] * backward[:, 1:]
    total = np.einsum("cti,ij,ctj->ct", forward[:, :-1], move, after)
    total = np.where(np.arange(1, places) < sizes[:, None], 1 / np.maximum(total, 1e-300), 0)
    return found, np.einsum("cti,ctj->ij", forward[:, :-1] * total[:, :, None], after) * move


def _chains(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chain and place in it of each word, and the sizes of chains, given the words' texts."""
    place = (np.arange(len(text)) - np.searchsorted(text, text)) % CHAIN
    chain = np.cumsum(place == 0) - 1
    return chain, place, np.bincount(chain)


class LanguageModel:
    """``weights`` of features (language, bucket) and of ``moves`` between languages."""

    def __init__(self, languages: list[str], weights: np.ndarray, moves: np.ndarray):
        self.languages, self.weights, self.moves = languages, weights, moves

    def probabilities(self, words: Words, text: np.ndarray) -> np.ndarray:
        """Of each language for each word; ``text`` has the number of each word's text."""
        if not len(text):
            return np.zeros((0, len(self.languages)))
        chain, place, sizes = _chains(text)
        evidence = np.zeros((len(sizes), min(CHAIN, sizes.max()), len(self.languages)))
        evidence[chain, place] = words.evidence(self.weights)
        return _marginals(evidence, sizes, self.moves)[chain, place]


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of equal length, from all over each text."""
    for batch in batches:
        rows = []
        for text, language, order in zip(*(batch.column(c).to_pylist() for c in ("text", "language", "order"))):
            words = (text or "").split()
            starts = np.unique(np.linspace(0, max(0, len(words) - PASSAGE_WORDS), PASSAGES).astype(int))
            rows += [(" ".join(words[s : s + PASSAGE_WORDS]), language, order * 31 % 1_000_003 + 7919 * k) for k, s in enumerate(starts)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["text", "language", "order"])


def fit_languages(docs: DataFrame, text_col: str = "text", language_col: str = "lang") -> LanguageModel:
    """Fit on passages from about ``TRAINING_DOCUMENTS`` documents of each language, chosen
    by a hash of their text.  Rows with a null language are left out."""
    ship_package(docs.sparkSession)
    known = docs.select(F.col(text_col).cast("string").alias("text"), F.col(language_col).cast("string").alias("language"))
    known = known.where("text is not null and language is not null")
    counts = known.groupBy("language").count().orderBy(F.desc("count"), "language").limit(LANGUAGES).collect()
    languages = sorted(row["language"] for row in counts)
    if not languages:
        return LanguageModel([], np.zeros((0, 2 * BUCKETS + 1)), np.zeros((0, 0)))
    share = F.create_map(*(F.lit(x) for row in counts for x in (row["language"], TRAINING_DOCUMENTS / row["count"])))
    order = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    chosen = known.withColumn("order", order).where(F.col("order") < share[F.col("language")] * 1_000_003)
    # Copies would crowd out other texts.
    chosen = chosen.dropDuplicates(["order", "language"]).limit(2 * TRAINING_DOCUMENTS * len(languages))
    table = chosen.mapInArrow(_passages, "text string, language string, order long").toPandas()
    table = table.sort_values(["order", "text", "language"], ignore_index=True)

    weights, moves = np.zeros((len(languages), 2 * BUCKETS + 1)), np.zeros((len(languages),) * 2)
    squares, move_squares = np.full(weights.shape, 1e-3), np.full(moves.shape, 1e-3)
    batches = []
    for first in range(0, len(table), TOGETHER):
        part = table[first : first + TOGETHER]
        data, offsets = utf8_bytes(pa.array(part["text"] + "\n"))
        words = Words(data)
        passage = np.searchsorted(offsets, words.start, side="right") - 1
        label = part["language"].map({x: k for k, x in enumerate(languages)}).to_numpy()[passage]
        if len(label):
            # Three passages in a row make a chain, so that languages change within it.
            batches.append((words, passage // 3, label))
    for _ in range(PASSES):
        for words, text, label in batches:
            chain, place, sizes = _chains(text)
            evidence = np.zeros((len(sizes), sizes.max(), len(languages)))
            evidence[chain, place] = words.evidence(weights)
            found, expected = _marginals(evidence, sizes, moves, count_moves=True)
            error = found[chain, place]
            error[np.arange(len(label)), label] -= 1
            next_to = np.flatnonzero(place[1:] > 0)
            np.add.at(expected, (label[next_to], label[next_to + 1]), -1)
            spread = np.diff(np.append(words.opens, len(words.buckets[0])))
            slope = PENALTY * len(label) * weights
            for k in range(len(languages)):
                each = np.repeat(error[:, k], spread)
                for bucket in words.buckets:
                    slope[k] += np.bincount(bucket, each, minlength=weights.shape[1])
                slope[k] += np.bincount(words.lexicon, error[:, k], minlength=weights.shape[1])
            slope[:, BUCKETS] = 0
            for values, change, seen in ((weights, slope, squares), (moves, expected, move_squares)):
                seen += change**2
                values -= RATE * change / np.sqrt(seen)
    return LanguageModel(languages, weights.astype(np.float32), moves)


def _steps(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``STEP`` bytes that end between words, or in a run of letters that is
    itself longer than a step."""
    first = 0
    while first < len(data):
        last = min(first + STEP, len(data))
        if last < len(data):
            gaps = np.flatnonzero(data[first:last] <= 32)
            last = first + int(gaps[-1]) + 1 if len(gaps) else last
        yield first, last
        first = last


def _label(column: pa.Array, model: LanguageModel) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Language, score and parts of each text."""
    rows, count = len(column), len(model.languages)
    texts = pc.binary_join_element_wise(pc.fill_null(column, ""), "", "\n")
    data, offsets = utf8_bytes(texts)
    totals = np.zeros((rows, count))
    latin = np.zeros(rows, bool)
    opened, seen, found = np.zeros(rows + 1, np.int64), 0, []
    for first, last in _steps(data):
        part = data[first:last]
        points = seen + np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
        seen = points[-1]
        here = np.arange(np.searchsorted(offsets, first), np.searchsorted(offsets, last))
        opened[here] = points[offsets[here] - first]
        words = Words(part)
        text = np.searchsorted(offsets, words.start + first, side="right") - 1
        if not len(text):
            continue
        chances = model.probabilities(words, text)
        for k in range(count):
            totals[:, k] += np.bincount(text, chances[:, k], minlength=rows)
        latin[text[part[words.start] < 128]] = True
        latin[text[part[words.end - 1] < 128]] = True
        best = chances.argmax(axis=1)
        change = np.flatnonzero(np.concatenate([[True], (np.diff(best) != 0) | (np.diff(text) != 0)]))
        ends = np.append(change[1:], len(text)) - 1
        found.append((text[change], best[change], points[words.start[change]] - opened[text[change]], points[words.end[ends]] - opened[text[change]]))
    text, best, start, end = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4
    # A part may go on in the next step.
    new = np.flatnonzero(np.concatenate([[True], (np.diff(best) != 0) | (np.diff(text) != 0)])) if len(text) else text
    text, best, start, end = text[new], best[new], start[new], end[np.append(new[1:], len(end)) - 1] if len(new) else end
    size = totals.sum(axis=1)
    spoken = latin.copy()
    for row in np.flatnonzero((size > 0) & ~latin):
        spoken[row] = any(c.isalpha() for c in column[row].as_py())
    spoken &= size > 0
    names = np.array([*model.languages, UNKNOWN], object)
    language = np.where(spoken, totals.argmax(axis=1), count)
    score = np.where(spoken, totals.max(axis=1) / np.maximum(size, 1e-9), 0.0)
    kept = spoken[text]
    text, best, start, end = text[kept], best[kept], start[kept], end[kept]
    parts = pa.StructArray.from_arrays([pa.array(names[best], "string"), pa.array(start), pa.array(end)], names=["language", "start", "end"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(rows + 1)).astype(np.int32)), parts)
    return pa.array(names[language], "string"), pa.array(np.minimum(score, 1.0)), lists


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of each text and of its parts.

    Returns the id, ``language`` (that of most words), ``score`` (its share of them, 0 to 1)
    and ``parts``: runs of words in one language, with their start and end in code points.
    Texts that are null or have no letter get the language ``und``, score 0 and no parts, and
    so does every text if the model has no language.  Repeated rows and null ids keep their
    row."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not shared.value.languages:
                nothing = pa.array([[]] * len(batch), pa.list_(pa.struct([("language", "string"), ("start", "int64"), ("end", "int64")])))
                found = pa.array([UNKNOWN] * len(batch), "string"), pa.array(np.zeros(len(batch))), nothing
            else:
                found = _label(batch.column(1), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], names=[id_col, "language", "score", "parts"])

    given = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("labelled text"))
    kind = given.schema[0].dataType.simpleString()
    return given.mapInArrow(label, f"`{id_col}` {kind}, language string, score double, parts array<struct<language: string, start: long, end: long>>")
