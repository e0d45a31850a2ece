"""Market bands, display formats and spreads on hand-made values."""

from __future__ import annotations

from pyspark.sql import functions as F

from fondolake.operators import markets as m


def test_large_number_display(spark):
    values = [2.5e9, -5000.0, 0.0, None, 1.234e12, 999.0, 1500.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(m.large_number_display(F.col("x"))).collect()]
    assert got == ["$2.50B", "$-5000.00", "N/A", "N/A", "$1.23T", "$999.00", "$1.50K"]


def test_beta_band_edges(spark):
    df = spark.createDataFrame([(v,) for v in [None, 0.0, 0.49, 0.5, 1.0, 1.5, 2.0]], "x double")
    got = [r[0] for r in df.select(m.beta_band(F.col("x"))).collect()]
    assert got == ["No disponible", "No disponible", "Muy Baja Volatilidad", "Baja Volatilidad",
                   "Volatilidad Moderada", "Alta Volatilidad", "Muy Alta Volatilidad"]


def test_fx_spread_example_and_missing_sides(spark):
    quotes = spark.createDataFrame(
        [("A/B", "A", "B", 1.0, 799.0, 800.0, None), ("C/D", "C", "D", 1.0, None, 800.0, None),
         ("E/F", "E", "F", 1.0, 0.0, 1.0, None)],
        "pair string, from_code string, to_code string, rate double, bid double, ask double, refreshed timestamp_ntz")
    got = {r.pair: (r.spread, r.spread_pct) for r in m.fx_spread(quotes).collect()}
    assert got == {"A/B": (1.0, 0.125), "C/D": (None, None), "E/F": (None, None)}
