"""CSV feed lines: quoting, missing tokens, types and quarantine reasons."""

from pyspark.sql import functions as F

from pricewise import schema as S
from pricewise.sources.csv_feed import column_types, file_headers, parse_lines

HEADER = ",".join(c for c in S.SALES_LAYOUT if c != "recorded_at")


def _row(**over):
    vals = {c: ("1" if t != "string" else "x") for c, t in column_types().items()}
    vals.update(over)
    return ",".join(vals[c] for c in column_types())


def test_feed_lines_parse_and_quarantine(spark):
    # made-up feed lines exercising each parsing rule
    lines = [
        HEADER + "\r",
        _row(id="10", neighborhood='"Board, vinyl [old]"', sale_price="100.5") + "\r",
        _row(id="11", alley="NA", fence="", mas_vnr_type="None", lot_frontage="nan", mas_vnr_area="inf"),
        _row(id="12", misc_feature='"he said ""hi"""'),
        "",
        HEADER,
        _row(id="13", lot_area="big"),
        ",".join(_row(id="14").split(",")[:-3]),
        _row(id="15", sale_price=""),
    ]
    df = spark.createDataFrame([("f1.csv", i + 1, t) for i, t in enumerate(lines)],
                               "feed_file string, line_no bigint, line string")
    rows = {r["line_no"]: r for r in parse_lines(df, file_headers(df)).collect()}
    assert set(rows) == {2, 3, 4, 7, 8, 9}
    assert rows[2]["reason"] is None and rows[2]["neighborhood"] == "Board, vinyl [old]"
    assert rows[2]["sale_price"] == 100.5 and rows[2]["id"] == 10
    r3 = rows[3]
    assert r3["alley"] is None and r3["fence"] is None and r3["mas_vnr_type"] == "None"
    assert r3["lot_frontage"] != r3["lot_frontage"] and r3["mas_vnr_area"] == float("inf")
    assert r3["n_missing"] == 2
    assert rows[4]["misc_feature"] == 'he said "hi"'
    assert rows[7]["reason"] == "bad_value:lot_area"
    assert rows[8]["reason"] == "field_count"
    assert rows[9]["reason"] is None and rows[9]["sale_price"] is None


def test_header_decides_positions(spark):
    cols = list(column_types())
    swapped = [cols[1], cols[0]] + cols[2:]
    values = {c: ("1" if t != "string" else "x") for c, t in column_types().items()}
    values["id"], values["ms_sub_class"] = "77", "60"
    lines = [",".join(swapped), ",".join(values[c] for c in swapped)]
    df = spark.createDataFrame([("g.csv", i + 1, t) for i, t in enumerate(lines)],
                               "feed_file string, line_no bigint, line string")
    row = parse_lines(df, file_headers(df)).first()
    assert row["id"] == 77 and row["ms_sub_class"] == 60 and row["reason"] is None


def test_repeated_header_name_and_quoted_missing(spark):
    cols = list(column_types())
    values = _row(id="5", fence='"NA"', alley='""').split(",")
    lines = [",".join([*cols, "id"]), ",".join([*values, "6"])]
    df = spark.createDataFrame([("h.csv", i + 1, t) for i, t in enumerate(lines)],
                               "feed_file string, line_no bigint, line string")
    row = parse_lines(df, file_headers(df)).first()
    assert row["id"] == 5 and row["reason"] is None
    assert row["fence"] is None and row["alley"] is None and row["n_missing"] == 2
