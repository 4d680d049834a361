"""Monthly means against a brute-force computation in Python decimals.

The answers are random and made up for the test: one-decimal temperatures
and two-decimal sunshine with gaps, a few months built to fall exactly
half-way between two hundredths.
"""

from __future__ import annotations

import datetime
import random
from decimal import ROUND_HALF_EVEN, Decimal

from heatcast.operators.responses import station_monthly
from heatcast.schemas import RESPONSE_SCHEMA
from heatcast.streaming.responses import DAYS_SQL, monthly_means


def expected_mean(values):
    present = [Decimal(repr(v)) for v in values if v is not None]
    if not present:
        return None
    mean = sum(present) / Decimal(len(present))
    return float(mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


def make_answers(n=150, seed=7):
    rng = random.Random(seed)
    rows, want = [], {}
    for i in range(n):
        year = rng.choice([2021, 2022, 2023, 2024])
        start = datetime.date(year, 1, 1)
        days = [start + datetime.timedelta(days=k) for k in range((datetime.date(year + 1, 1, 1) - start).days)]
        temps, suns = [], []
        for d in days:
            if i % 10 == 0 and d.month == 2:
                temps.append(0.1 if d.day <= 7 else 0.0)  # 0.7 / 28 = 0.025 exactly (in 2021-2023)
            else:
                temps.append(None if rng.random() < 0.1 else round(rng.uniform(-15, 35), 1))
            suns.append(None if rng.random() < 0.05 else round(rng.uniform(0, 50000), 2))
        code = f"S{i:04d}"
        body = {"latitude": 45.0, "longitude": 3.0, "timezone": "Europe/Paris",
                "daily": {"time": [d.isoformat() for d in days], "temperature_2m_mean": temps,
                          "sunshine_duration": suns}}
        rows.append((i, "59", code, year, 1, datetime.datetime(2025, 1, 1), 200, None, body))
        for m in range(1, 13):
            idx = [k for k, d in enumerate(days) if d.month == m]
            want[(code, m)] = (expected_mean([temps[k] for k in idx]), expected_mean([suns[k] for k in idx]))
    return rows, want


def test_batch_monthly_means_are_exact(spark):
    rows, want = make_answers()
    answers = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    got = {(r.code_insee, r.date.month): (r.temperature, r.ensoleillement)
           for r in station_monthly(answers).collect()}
    assert got == want


def test_stream_monthly_expression_is_exact(spark):
    from pyspark.sql import functions as F
    rows, want = make_answers(n=40, seed=13)
    answers = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    months = (answers.select("code_insee", F.col("body.daily.time").alias("d"),
                             F.col("body.daily.temperature_2m_mean").alias("t"),
                             F.col("body.daily.sunshine_duration").alias("s"))
              .select("code_insee", F.expr(DAYS_SQL).alias("j"))
              .select("code_insee", F.inline(monthly_means("j"))))
    got = {(r.code_insee, r.date.month): (r.temperature, r.ensoleillement) for r in months.collect()}
    assert got == want
