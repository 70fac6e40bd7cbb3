"""Hand-sized cases for the column functions: sale dates, ids and keyed noise."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandtree.functions.dates import parse_sale_day
from demandtree.functions.ids import label_value, labelled_id, positional_id, unescape_part
from demandtree.functions.noise import keyed_standard_normal, simulate


def test_sale_day_formats(spark):
    cases = [
        ("3/2/2022", dt.date(2022, 2, 3)),          # ambiguous slash date reads day first
        ("13-02-2022", dt.date(2022, 2, 13)),
        ("1/13/2022", dt.date(2022, 1, 13)),        # only month first fits
        ("2022-02-03", dt.date(2022, 2, 3)),
        ("2022-02-03 10:11:12", dt.date(2022, 2, 3)),
        ("  2022-02-03 ", dt.date(2022, 2, 3)),     # outer spaces removed
        ("13/04/2022", dt.date(2022, 4, 13)),
        ("31/02/2022", None),                       # impossible date
        ("2024-13-05", None),
        ("003/02/2022", None),                      # three-digit day
        ("3/2/22", None),
        ("N/A", None), ("", None), (None, None),
        ("29/02/2024", dt.date(2024, 2, 29)), ("29/02/2023", None),
    ]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_sale_day("s")).collect()]
    assert got == [d for _, d in cases]


def test_ids_escape_slash_and_percent(spark):
    df = spark.createDataFrame([("West", "Bolt", "C/K", "50%")], "r string, c string, m string, k string")
    row = df.select(positional_id(["r", "c", "m", "k"]).alias("p"),
                    labelled_id([("Region", "r"), ("Model", "m")]).alias("l")).first()
    assert row.p == "West/Bolt/C%2FK/50%25"
    assert row.l == "Region/West/Model/C%2FK"
    back = df.select(unescape_part(F.lit("C%2FK")).alias("a"), unescape_part(F.lit("50%25")).alias("b")).first()
    assert (back.a, back.b) == ("C/K", "50%")


def test_label_value_cases(spark):
    df = spark.createDataFrame([("Region/East/Company",), ("Company/Acme",), ("Region/East/Company/Acme",)], "id string")
    rows = df.select(label_value("id", "Region").alias("r"), label_value("id", "Company").alias("c"),
                     label_value("id", "Color").alias("k")).collect()
    assert [tuple(r) for r in rows] == [("East", None, None), (None, "Acme", None), ("East", "Acme", None)]


def test_keyed_noise_matches_worked_example(spark):
    df = spark.createDataFrame([("East", dt.date(2027, 1, 1), 100.0)], "unique_id string, ds date, v double")
    row = df.select(keyed_standard_normal(42, "unique_id", "ds").alias("z"),
                    simulate("v", 15, 3, keyed_standard_normal(42, "unique_id", "ds")).alias("s"),
                    simulate("v", 15, 0, keyed_standard_normal(42, "unique_id", "ds")).alias("g"),
                    simulate("v", 0, 0, keyed_standard_normal(42, "unique_id", "ds")).alias("zero")).first()
    assert row.z == pytest.approx(-0.204289, abs=1e-6)
    assert row.s == pytest.approx(114.2952, abs=1e-4)
    assert row.g == pytest.approx(115.0)
    assert row.zero == pytest.approx(100.0)


def _python_sale_day(text):
    """Brute-force restatement of the sale date rule with the standard library."""
    import re
    if text is None:
        return None
    t = text.strip(" ")
    tries = [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
             (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"), (r"\d{1,2}-\d{1,2}-\d{4}", "%d-%m-%Y"),
             (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y")]
    for shape, fmt in tries:
        if re.fullmatch(shape, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                continue
    return None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sale_day_matches_brute_force_on_every_stored_text(spark, scale):
    from tests.conftest import table_folder
    sales = spark.read.parquet(f"{table_folder(scale)}/vehicle_sales.parquet")
    rows = sales.select("sale_date", parse_sale_day("sale_date").alias("d")).distinct().collect()
    assert rows
    for r in rows:
        assert r.d == _python_sale_day(r.sale_date), r.sale_date


def test_normalize_columns_and_collisions(spark):
    from demandtree.sources.csv_files import normalize_columns
    df = spark.createDataFrame([(1, 2)], "`Price ($)` int, `Body Style` int")
    assert normalize_columns(df).columns == ["price_", "body_style"]
    clash = spark.createDataFrame([(1, 2)], "`A B` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_columns(clash)
