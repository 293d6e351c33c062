"""Sampling rates that bring a corpus to target token shares of its domains.

Few documents carry a domain label, so a classifier fitted on the labelled ones
gives every document a probability for each domain.  A document then counts
towards a domain with that share of its tokens.  Rates (how often to use a
document) start at 1 and move by projected gradient steps on the squared distance
between expected and wanted token totals, never below 0.  All work on documents is
done by DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.session import new_output_dir

#: Words and word endings that the classifier knows, at most.
VOCABULARY = 20_000
#: Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 20_000
#: Bounds to choose from for the evidence of all words of a text: words of one text
#: depend on each other, so their sum says less the larger it gets.
BOUNDS = (0.5, 1.0, 1.5, 2.0, 3.0, 4.0, 6.0, 8.0)
#: Weight of staying near rate 1, against the relative error of the totals.
STAY = 1e-3
#: Standard deviations from the common share that still count as chance.
CHANCE = 4
#: Steps end when no total misses its target by more than this share of its first value.
TOLERANCE = 1e-3
#: They also end when so many steps in a row took less than a hundredth off the largest miss.
PATIENCE = 10


def _words(text: Column) -> Column:
    """One row for each word, and one with an empty word where there is none."""
    return F.explode(F.split(F.trim(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[ \\t-\\r]+", " ")), " "))


def _terms() -> list[Column]:
    """What stands for a word: its own hash, and that of its last two characters."""
    return [F.xxhash64("word"), F.xxhash64(F.right("word", F.lit(2)), F.lit("ending"))]


class DomainModel:
    """Naive Bayes: log priors, and a small table ``terms`` of the telling words, with
    their hash ``term`` and a log likelihood ``w0``, ``w1`` ... for each domain."""

    def __init__(self, domains: list, priors: list[float], terms: DataFrame, bound: float = 4.0):
        self.domains, self.priors, self.terms, self.bound = domains, priors, terms, bound

    def evidence(self, docs: DataFrame, text: Column, keys: list[str]) -> DataFrame:
        """The keys, ``tokens`` and the summed log likelihoods ``e0``, ``e1`` ... of
        each row.  Words are added up before rows meet, so the shuffle is narrow."""
        rows = docs.select(F.monotonically_increasing_id().alias("row"), *keys, text.alias("text"))
        words = rows.select("row", *keys, _words(F.col("text")).alias("word"))
        features = [term.alias(name) for term, name in zip(_terms(), ("by word", "by ending"), strict=True)]
        words = words.select("row", *keys, (F.col("word") != "").cast("int").alias("token"), *features)
        sums = []
        for feature in ("by word", "by ending"):
            named = {f"w{k}": f"{feature} {k}" for k in range(len(self.domains))}
            words = words.join(F.broadcast(self.terms.withColumnsRenamed({"term": feature} | named)), feature, "left")
        for k in range(len(self.domains)):
            weight = sum((F.coalesce(f"{f} {k}", F.lit(0.0)) for f in ("by word", "by ending")), F.lit(0.0))
            sums.append(F.sum(weight).alias(f"e{k}"))
        return words.groupBy("row", *keys).agg(F.sum("token").alias("tokens"), *sums).drop("row")

    def posterior(self, bound: float) -> list[Column]:
        held = [F.greatest(F.lit(-bound), F.least(F.lit(bound), F.col(f"e{k}"))) for k in range(len(self.domains))]
        scores = [e + prior for e, prior in zip(held, self.priors, strict=True)]
        return [1 / sum((F.exp(other - own) for other in scores), F.lit(0.0)) for own in scores]


def _telling_terms(words: DataFrame, domains: list, sizes: dict) -> DataFrame:
    """Log likelihoods of the words that tell most.  A word whose count of documents in a
    domain is within chance of the common share, or within half of it, weighs nothing
    there: texts repeat such words, which would add up."""
    terms = words.select("label id", "domain", F.explode(F.array(*_terms())).alias("term")).distinct()
    counts = terms.groupBy("term").agg(*(F.count(F.when(F.col("domain") == d, 1)).alias(f"n{k}") for k, d in enumerate(domains)))
    everywhere = sum((F.col(f"n{k}") for k in range(len(domains))), F.lit(0))
    weights, distances = [], []
    for k, d in enumerate(domains):
        n, expected = F.col(f"n{k}"), everywhere * (sizes[d] / sum(sizes.values()))
        distance = F.abs(n - expected) / F.sqrt(expected + 1)
        telling = (distance > CHANCE) & (F.abs(n - expected) > expected / 2)
        weights.append(F.when(telling, F.log((n + 1) / (expected + 1))).otherwise(F.lit(0.0)).alias(f"w{k}"))
        distances.append(F.when(telling, distance).otherwise(F.lit(0.0)))
    found = counts.select("term", *weights, F.greatest(F.lit(0.0), *distances).alias("distance")).where("distance > 0")
    folder = new_output_dir(words.sparkSession, "domain_terms")
    found.orderBy(F.desc("distance"), "term").limit(VOCABULARY).drop("distance").write.parquet(folder)
    return words.sparkSession.read.parquet(folder)


def fit_domains(docs: DataFrame, labelled: DataFrame, id_col: str, text_col: str, expected: list) -> DomainModel:
    """Fit on up to ``TRAINING_ROWS`` labelled documents, those with the lowest hash
    of their id; a fifth of them only serves to choose the bound.  Without any documents,
    the ``expected`` domains count as equally frequent."""
    sample = (
        labelled.select(F.col(id_col).alias("label id"), F.col("domain"))
        .dropna()
        .dropDuplicates(["label id"])
        .orderBy(F.xxhash64("label id"), "label id")
        .limit(TRAINING_ROWS)
    )
    texts = docs.select(F.col(id_col).alias("label id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "label id")
    tried = F.pmod(F.xxhash64("label id", F.lit("tried")), F.lit(5)) == 0
    sizes = dict(sample.where(~tried).groupBy("domain").count().collect())
    if not sizes and docs.isEmpty():
        sizes = dict.fromkeys(expected, 1)
    if not sizes:
        raise ValueError("no document has a domain label")
    domains = sorted(sizes)
    words = texts.where(~tried).select("label id", "domain", _words(F.col("text")).alias("word")).where("word != ''")
    priors = [math.log(sizes[d] / sum(sizes.values())) for d in domains]
    model = DomainModel(domains, priors, _telling_terms(words, domains, sizes))

    losses = []
    for bound in BOUNDS:
        chance = F.lit(0.0)
        for domain, p in zip(domains, model.posterior(bound), strict=True):
            chance = F.when(F.col("domain") == domain, p).otherwise(chance)
        losses.append(F.avg(-F.log(F.greatest(chance, F.lit(1e-12)))))
    found = model.evidence(texts.where(tried), F.col("text"), ["domain"]).agg(*losses).first()
    if found[0] is not None:
        model.bound = min(zip(found, BOUNDS, strict=True))[1]
    return model


def _rate(steps: list[list[float]], posterior: list[Column]) -> Column:
    """``rate`` after the given gradient steps, from 1 on, and ``ahead``, where the next
    step starts: further on in the direction of the last one, so that fewer steps are
    needed (Nesterov 1983).  A step holds the errors and how far to go on."""
    start = F.struct(F.lit(1.0).alias("rate"), F.lit(1.0).alias("ahead"))
    if not steps:
        return start
    past = F.transform(F.split(F.lit(";".join(",".join(map(repr, s)) for s in steps)), ";"), lambda s: F.split(s, ",").cast("array<double>"))

    def step(at: Column, errors: Column) -> Column:
        pull = sum((F.get(errors, F.lit(k)) * p for k, p in enumerate(posterior)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), at["ahead"] - (pull + STAY * (at["ahead"] - 1)) / (1 + STAY))
        return F.struct(rate.alias("rate"), (rate + F.get(errors, F.lit(len(posterior))) * (rate - at["rate"])).alias("ahead"))

    return F.aggregate(past, start, step)


def mix_to_targets(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often to use each document, for token shares of the domains like ``targets``.

    ``labelled`` has the id column and ``domain``; ``targets`` gives each domain its
    share of the tokens (they are scaled to sum 1; a domain left out gets 0).  The
    total stays that of the input.

    Returns a row for each document: id, source, ``tokens`` (words), ``posterior``
    (map from domain to probability, in hundredths), ``rate``, ``copies``, a whole
    number that is the rate on average, drawn from a hash of the id, and ``reached``,
    the same in all rows: the token share of each domain under these rates.  Null and empty
    texts have no tokens and the posterior of the labels.  Rows with equal or null
    ids each get a rate.  A domain without any expected tokens cannot be filled; the
    others then come as near to their targets as they can.  An empty table gives an empty
    result; documents of which none has a label are an error."""
    spark = docs.sparkSession
    model = fit_domains(docs, labelled, id_col, text_col, list(targets))
    n = len(model.domains)
    shares = [float(targets.get(d, 0)) for d in model.domains]
    if min(shares) < 0 or not sum(shares):
        raise ValueError("targets must hold a positive share of a domain that has labels")

    given = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    scored = model.evidence(given, F.col("text"), ["id", "source"])
    folder = new_output_dir(spark, "domain_posteriors")
    chances = [F.round(p, 2).alias(f"p{k}") for k, p in enumerate(model.posterior(model.bound))]
    scored.select("id", "source", "tokens", *chances).write.parquet(folder)
    table = spark.read.parquet(folder)

    # Documents with one posterior get one rate, so totals by posterior are enough.
    chances = [F.col(f"p{k}") for k in range(n)]
    folder = new_output_dir(spark, "posterior_totals")
    table.groupBy(*chances).agg(F.sum("tokens").alias("tokens")).write.parquet(folder)
    cells = spark.read.parquet(folder).coalesce(1)  # one row for each posterior in hundredths
    steps: list[list[float]] = []
    start, misses = None, []
    while True:
        moved = cells.select("*", _rate(steps, chances).alias("at"))
        sums = moved.agg(F.sum("tokens"), *(F.sum(F.col("tokens") * F.col(f"at.{x}") * p) for x in ("rate", "ahead") for p in chances)).first()
        total, reached, ahead = sums[0] or 0, [x or 0.0 for x in sums[1 : n + 1]], [x or 0.0 for x in sums[n + 1 :]]
        start = start or [max(x, 1.0) for x in reached]
        wanted = [total * share / sum(shares) for share in shares]
        misses.append(max(abs(x - w) / first for x, w, first in zip(reached, wanted, start, strict=True)))
        stuck = len(misses) > PATIENCE and min(misses[-PATIENCE:]) > 0.99 * min(misses[:-PATIENCE])
        if misses[-1] < TOLERANCE or stuck or not total:
            break
        errors = [(x - w) / first for x, w, first in zip(ahead, wanted, start, strict=True)]
        steps.append([*errors, len(steps) / (len(steps) + 3)])
    rate = _rate(steps, chances)["rate"]
    drawn = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1_000_003)) / 1_000_003.0
    pairs = [x for d, p in zip(model.domains, chances, strict=True) for x in (F.lit(d), p)]
    used = sum(reached) or 1.0
    shares = [x for d, r in zip(model.domains, reached, strict=True) for x in (F.lit(d), F.lit(r / used))]
    return table.select(
        F.col("id").alias(id_col),
        F.col("source").alias(source_col),
        "tokens",
        F.create_map(*pairs).alias("posterior"),
        rate.alias("rate"),
        F.floor(rate + drawn).cast("long").alias("copies"),
        F.create_map(*shares).alias("reached"),
    )
