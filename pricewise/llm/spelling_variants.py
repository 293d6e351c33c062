"""Group words that differ by one letter, and lead rare spellings to common ones.

A permuterm index keeps every rotation of a word with a mark at its end.  Words that
differ in one letter share a rotation up to that letter: with ``|`` as the mark,
``color`` and ``colon`` both have ``|colo``.  A word without the letter has this prefix
as a whole rotation.  Rotations are sorted by prefix in Spark, and one pass over each
group finds the neighbours of its words.  A group holds at most one word for each letter
of the alphabet, and one more, whatever the size of the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.session import ensure_checkpoint_dir, new_output_dir

#: Shorter words have too many neighbours that are other words.
LEAST_LETTERS = 6
#: Words seen less often are left out.
LEAST_COUNT = 5
#: A form must be this many times as common as its variant.
RATIO = 5
#: Ends a word.  No word may contain it.
END = "\n"


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """The id and ``word`` for each run of Latin letters in the whole texts, A-Z in lower
    case, that has ``least_letters`` or more.  Null and empty texts have no words."""
    runs = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(f"[A-Za-zÀ-ÿ]{{{least_letters},}}"), 0)
    words = docs.select(F.col(id_col), F.explode(runs).alias("word"))
    return words.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _rotations() -> Column:
    """All (prefix, whole, first) of a word: its whole rotations, and those that skip their
    last letter.  Skipping any of several equal letters in a row leaves the same word, so
    only the ``first`` of them meets it."""
    word, size = F.col("word"), F.length("word")

    def skipped(i: Column) -> Column:
        first = (i == 1) | (F.substring(word, i, F.lit(1)) != F.substring(word, i - 1, F.lit(1)))
        prefix = F.concat(F.substring(word, i + 1, size), F.lit(END), F.substring(word, F.lit(1), i - 1))
        return F.struct(prefix.alias("prefix"), F.lit(False).alias("whole"), first.alias("first"))

    def whole(i: Column) -> Column:
        prefix = F.concat(F.substring(word, i, size), F.lit(END), F.substring(word, F.lit(1), i - 1))
        return F.struct(prefix.alias("prefix"), F.lit(True).alias("whole"), F.lit(False).alias("first"))

    return F.concat(F.transform(F.sequence(F.lit(1), size), skipped), F.transform(F.sequence(F.lit(1), size + 1), whole))


def _neighbours(words: DataFrame) -> DataFrame:
    """For each word with neighbours, how many there are, and ``best``, the most common of
    them (ties: first in code-point order) as (-n, word)."""
    rows = words.select("word", (-F.col("n")).alias("less"), F.inline(_rotations()))
    rows = rows.withColumn("me", F.struct("less", "word"))
    group = Window.partitionBy("prefix").orderBy("less", "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    skips, firsts = F.when(~F.col("whole"), F.col("me")), F.when(F.col("first"), F.col("me"))
    rows = rows.select(
        "word",
        "whole",
        "first",
        F.count(skips).over(group).alias("n_skips"),
        F.count(firsts).over(group).alias("n_firsts"),
        F.first(skips, ignorenulls=True).over(group).alias("best_skip"),
        F.nth_value(skips, 2, ignoreNulls=True).over(group).alias("next_skip"),
        F.first(firsts, ignorenulls=True).over(group).alias("best_first"),
        F.max(F.when(F.col("whole"), F.col("me"))).over(group).alias("shorter"),
    )
    replaced = F.when(F.col("best_skip.word") == F.col("word"), F.col("next_skip")).otherwise(F.col("best_skip"))
    shorter = F.when(F.col("first"), F.col("shorter"))
    n_skipping = F.col("n_skips") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0)
    found = rows.select(
        "word",
        F.when(F.col("whole"), F.col("n_firsts")).otherwise(n_skipping).alias("n_near"),
        F.when(F.col("whole"), F.col("best_first")).otherwise(F.least(replaced, shorter)).alias("best"),
    )
    return found.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one.  Each pass doubles the steps behind a root; a form is
    ``RATIO`` times as common as its variant, so a few passes reach every end."""
    roots, moved = forms.select("word", F.col("form").alias("root")), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = roots.join(further, "root", "left")
        joined = joined.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        roots, moved = joined.drop("moved"), bool(joined.where("moved").take(1))
    return roots


def spelling_variants(
    words: DataFrame, word_col: str = "word", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = RATIO
) -> DataFrame:
    """Neighbours and form of each word that is long and common enough.

    ``words`` has a row for each occurrence.  Two words are near if one inserted, deleted or
    replaced code point turns one into the other.  Returns ``word``, its count ``n``, the
    number of near words ``n_near``, ``form`` (the most common near word, if it is ``ratio``
    times as common, which must be above 1; ties go to the first in code-point order) with its
    count ``form_n``, and ``root`` (the last form when forms are followed; the word itself
    without any).  Null words, and all others that are short or rare, get no row."""
    if ratio <= 1:
        raise ValueError("a form must be more common than its variant")
    spark = words.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_output_dir(spark, "spelling_variants")
    counts = words.select(F.col(word_col).alias("word")).where(F.length("word") >= least_letters)
    counts.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count).write.parquet(f"{folder}/words")
    known = spark.read.parquet(f"{folder}/words")
    best = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best"))
    known.join(_neighbours(known), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        best["word"].alias("form"),
        (-best["less"]).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    return forms.join(_roots(forms.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
