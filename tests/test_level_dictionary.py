"""Numbers for more levels than fit in literals."""

from pyspark.sql import functions as F

from pricewise.operators.level_dictionary import number_levels, with_numbers


def test_fifty_thousand_levels(spark, scratch):
    names = F.concat(F.lit("é"), (F.col("id") % 50_000).cast("string"))
    rows = spark.range(60_000).select(names.alias("level"), (F.col("id") % 2).cast("string").alias("side"))
    known = number_levels(rows, ["level"], f"{scratch}/one")
    found = {r.level: (r.number, r.n) for r in known.collect()}
    assert [found[x][0] for x in sorted(found)] == list(range(50_000))
    assert found["é7"][1] == 2 and found["é30000"][1] == 1
    assert with_numbers(rows, known, ["level"], "place").count() == 60_000

    sides = number_levels(rows, ["level", "side"], f"{scratch}/two", within="side").collect()
    for side in "01":
        mine = sorted((r.level, r.number) for r in sides if r.side == side)
        assert [number for _, number in mine] == list(range(25_000))


def test_no_rows(spark, scratch):
    assert number_levels(spark.createDataFrame([], "level string"), ["level"], f"{scratch}/none").count() == 0
