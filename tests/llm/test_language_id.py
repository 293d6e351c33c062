"""Languages of words and texts, on small texts in made-up and real words."""

import itertools
import random

import numpy as np

from pricewise.llm.language_id import _marginals, fit_languages, identify_languages

WORDS = {
    "en": "the house with a small garden was sold last year and they have never been back there since then".split(),
    "de": "das Haus mit dem kleinen Garten wurde voriges Jahr verkauft und sie sind seitdem nie mehr dorthin gekommen".split(),
    "es": "la casa con el pequeño jardín fue vendida hace un año y desde entonces nunca han vuelto por allí".split(),
}
SCHEMA = "doc_id long, text string, lang string"


def _speak(rng, language, n):
    return " ".join(rng.choice(WORDS[language]) for _ in range(n))


def _labelled(rng):
    return [(i, _speak(rng, language, 40), language) for i, language in enumerate(list(WORDS) * 20)]


def test_probabilities_match_enumeration():
    rng = np.random.default_rng(2)
    evidence, moves, sizes = rng.normal(size=(2, 4, 3)), rng.normal(size=(3, 3)), np.array([4, 2])
    found, expected = _marginals(evidence, sizes, moves, count_moves=True)
    counts = np.zeros((3, 3))
    for chain, size in enumerate(sizes):
        places, total, pairs = np.zeros((size, 3)), 0.0, np.zeros((3, 3))
        for path in itertools.product(range(3), repeat=int(size)):
            steps = list(zip(path, path[1:]))
            weight = np.exp(sum(evidence[chain, t, k] for t, k in enumerate(path)) + sum(moves[i, j] for i, j in steps))
            total += weight
            for t, k in enumerate(path):
                places[t, k] += weight
            for i, j in steps:
                pairs[i, j] += weight
        assert np.allclose(found[chain, :size], places / total)
        counts += pairs / total
    assert np.allclose(expected, counts)


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(4)
    model = fit_languages(spark.createDataFrame(_labelled(rng), SCHEMA))
    new = [(i, _speak(rng, language, rng.randint(5, 30)), language) for i, language in enumerate(list(WORDS) * 30)]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(new, SCHEMA), model).collect()}
    assert sum(found[i].language == language for i, _, language in new) >= 0.97 * len(new)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_parts_of_a_text_that_switches(spark):
    rng = random.Random(5)
    model = fit_languages(spark.createDataFrame(_labelled(rng), SCHEMA))
    first, second = " ".join(WORDS["es"]), " ".join(WORDS["de"])
    row = identify_languages(spark.createDataFrame([(1, f"¡{first}! {second}.", None)], SCHEMA), model).first()
    assert [p.language for p in row.parts] == ["es", "de"]
    assert row.parts[1].start == len(first) + 3 and row.parts[1].end == len(first) + 3 + len(second)


def test_odd_rows_and_long_texts(spark):
    rng = random.Random(6)
    model = fit_languages(spark.createDataFrame(_labelled(rng), SCHEMA))
    long = " ".join(WORDS["en"] * 20_000)
    rows = [(1, None, None), (2, "", None), (3, "12 + 3 = — ✓", None), (None, long, None), (5, "x" * 3_000_000, None), (5, "the house", None)]
    found = identify_languages(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert [(r.doc_id, r.language) for r in found[:4]] == [(1, "und"), (2, "und"), (3, "und"), (None, "en")]
    assert len(found[3].parts) == 1 and found[3].parts[0].end == len(long)
    assert len(found) == 6 and found[5].language == "en"


def test_empty_tables_and_no_labels(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = fit_languages(empty)
    assert identify_languages(empty, model).count() == 0
    row = identify_languages(spark.createDataFrame([(1, "the house", None)], SCHEMA), model).first()
    assert (row.language, row.score, row.parts) == ("und", 0.0, [])
