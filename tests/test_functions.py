"""Hand-computed cases for the shared expressions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatcast.functions import (days_in_month, energy_label, month_label, pad_code, round_half_even,
                                round_half_up, round_to_long)
from heatcast.functions.fits import fit_aggregates, finish_fit


def one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_pad_code_never_truncates(spark):
    got = one(spark, pad_code("c"), [("1",), ("01",), ("2A",), ("971",), (None,)], "c string")
    assert got == ["01", "01", "2A", "971", None]


def test_rounding_rules(spark):
    rows = [(0.125,), (0.135,), (2.5,), (-2.5,), (-0.004,), (1234.5,)]
    even2 = one(spark, round_half_even("x", 2), rows, "x double")
    up2 = one(spark, round_half_up("x", 2), rows, "x double")
    assert even2[:2] == [0.12, 0.14]
    assert up2[:2] == [0.13, 0.14]
    assert one(spark, round_to_long("x"), rows, "x double")[2:4] == [2, -2]
    assert one(spark, round_half_up("x", 0), rows, "x double")[2:4] == [3.0, -3.0]
    negative_zero = even2[4]
    assert negative_zero == 0.0 and math.copysign(1.0, negative_zero) == 1.0
    assert one(spark, round_to_long("x"), rows, "x double")[5] == 1234


def test_days_in_month_and_labels(spark):
    rows = [(2024, 2), (2026, 2), (2026, 12), (2026, 4)]
    assert one(spark, days_in_month("y", "m"), rows, "y int, m int") == [29, 28, 31, 30]
    assert one(spark, month_label(F.col("m")), rows, "y int, m int") == ["Feb", "Feb", "Dec", "Apr"]


@pytest.mark.parametrize("value,label", [
    (1_250_000.0, "1.25 TWh"), (999_600.0, "1000 GWh"), (1_500.0, "2 GWh"), (2_500.0, "2 GWh"),
    (999.0, "999 MWh"), (-1_234.0, "-1 234 MWh"), (-0.4, "0 MWh"), (None, "Données manquantes"),
])
def test_energy_label(spark, value, label):
    assert one(spark, energy_label(F.col("v")), [(value,)], "v double") == [label]


def test_fit_matches_numpy_and_guards(spark):
    # Made-up yearly values for the test: a noisy line, a constant measure,
    # a single distinct year, a null measure and a lone row.
    rows = ([("a", 2011 + i, 3.0 * i + 10 + (0.5 if i % 2 else -0.5)) for i in range(8)]
            + [("flat", 2011 + i, 7.0) for i in range(4)]
            + [("one_year", 2015, 1.0), ("one_year", 2015, 2.0)]
            + [("lone", 2015, 1.0), ("lone", 2016, None)])
    df = spark.createDataFrame(rows, "k string, x int, y double")
    fits = (df.groupBy("k").agg(*fit_aggregates("y", "CAST(x AS DOUBLE)", "f"))
            .select("k", *finish_fit("f")))
    got = {r.k: r for r in fits.collect()}
    xs = np.array([r[1] for r in rows if r[0] == "a"], float)
    ys = np.array([r[2] for r in rows if r[0] == "a"], float)
    slope, intercept = np.polyfit(xs, ys, 1)
    r2 = np.corrcoef(xs, ys)[0, 1] ** 2
    assert got["a"].slope == pytest.approx(slope, rel=1e-9)
    assert got["a"].intercept == pytest.approx(intercept, rel=1e-9)
    assert got["a"].r2 == pytest.approx(r2, rel=1e-9)
    assert got["a"].n == 8
    assert got["flat"].slope == pytest.approx(0.0, abs=1e-12) and got["flat"].r2 == 0.0
    assert got["one_year"].slope is None and got["one_year"].r2 is None
    assert got["lone"].slope is None and got["lone"].n == 1


def test_period_filter_and_sorted_series(spark):
    from heatcast.operators.weather import filter_period, sorted_series
    df = spark.createDataFrame([(2020, 1, 3.0), (2020, 2, None), (2021, 1, 1.0), (2020, 1, 5.0)],
                               "annee int, mois int, v double")
    assert filter_period(df, 2020, 1).count() == 2 and filter_period(df, 2020).count() == 3
    assert [r.v for r in sorted_series(df, ["annee", "mois"], descending=["v"]).collect()] == [5.0, 3.0, 1.0, None]


def _label(v):
    """The label rule written directly in Python with exact decimals."""
    from decimal import ROUND_HALF_EVEN, Decimal
    if v is None:
        return "Données manquantes"
    d = Decimal(repr(v))
    if v >= 1e6:
        return f"{(d / Decimal(1_000_000)).quantize(Decimal('0.01'), ROUND_HALF_EVEN)} TWh"
    if v >= 1e3:
        return f"{(d / Decimal(1_000)).quantize(Decimal('1'), ROUND_HALF_EVEN)} GWh"
    whole = int(d)  # truncates toward zero
    return f"{whole:,}".replace(",", " ") + " MWh"


def test_energy_label_against_python_rule(spark):
    import random
    rng = random.Random(5)
    values = [float(rng.randint(-50_000, 5_000_000)) for _ in range(400)]
    values += [999.0, 1000.0, 999_499.0, 999_500.0, 1_000_000.0, 1_005_000.0, 1_015_000.0, 2_500.0, 3_500.0,
               -999.0, -1000.0, -1_234_567.0, 0.0, 999.9, -0.5]
    got = one(spark, energy_label(F.col("v")), [(v,) for v in values], "v double")
    assert got == [_label(v) for v in values]


def test_exact_mean_rounds_ties_away_from_zero(spark):
    from pyspark.sql import functions as F

    from heatcast.functions import mean_half_up
    rows = [("a", 1.00), ("a", 1.01), ("b", -1.00), ("b", -1.01), ("c", None), ("d", 1.00), ("d", 1.01), ("d", 1.00)]
    df = spark.createDataFrame(rows, "k string, x double")
    for order in (df, df.orderBy(F.desc("x"))):
        got = {r.k: r.m for r in order.groupBy("k").agg(mean_half_up("x").alias("m")).collect()}
        assert got == {"a": 1.01, "b": -1.01, "c": None, "d": 1.0}
