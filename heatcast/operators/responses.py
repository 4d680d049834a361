"""Landed weather-archive answers: validation, the counted answer per
station-year, daily rows and monthly means.

An answer is usable when it has a body with ``daily`` arrays, a non-empty
temperature array with some value, and time, temperature and sunshine arrays
of one length.  Per station and year only the usable answer fetched last
counts (ties go to the larger ``fetch_id``); rows landed twice are copies of
one attempt and count once.

Monthly means are exact: daily values are summed as whole micro-units
(BIGINT), the mean is taken in decimal and rounded half to even at 2
decimals, so a mean that falls exactly half-way (which happens: temperatures
have one decimal) rounds the same on every engine and partitioning.

Scale: the daily arrays are the bulk of the table.  Monthly means explode
each answer's days and aggregate them per answer and month; the partial
aggregation folds an answer's ~365 days into 12 rows before any shuffle, so
only small monthly rows move.  Each answer's months are then gathered in one
row, and the counted answer of a station-year is picked among these rows with
``max_by``, so the table is scanned and expanded once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

REASONS = ["no_body", "no_daily", "no_temperature", "all_null_temperature", "unequal_lengths"]
KEYS = ["fetch_id", "departement", "code_insee", "annee", "fetched_at"]
# Daily values are summed as micro-units; NaN and infinities count as missing.
MICRO = "1000000D"


def micro_units(value: str) -> str:
    """SQL for a daily value as a whole number of millionths (exact for up to 6 decimals)."""
    return f"try_cast(rint({value} * {MICRO}) AS BIGINT)"


def mean_from_micro(total: str, count: str) -> str:
    """SQL for the exact mean of micro-unit sums, rounded half to even at 2 decimals, as DOUBLE."""
    return (f"CASE WHEN {count} > 0 THEN CAST(bround(CAST({total} AS DECIMAL(20,0)) / {count}, -4) "
            f"AS DOUBLE) / {MICRO} END")


def reject_reason(body: str = "body") -> Column:
    """First reason an answer is unusable, or null when it is usable."""
    d = f"{body}.daily"
    return F.expr(f"""CASE
        WHEN {body} IS NULL THEN 'no_body'
        WHEN {d} IS NULL THEN 'no_daily'
        WHEN {d}.temperature_2m_mean IS NULL OR size({d}.temperature_2m_mean) = 0 THEN 'no_temperature'
        WHEN array_max({d}.temperature_2m_mean) IS NULL THEN 'all_null_temperature'
        WHEN {d}.time IS NULL OR {d}.sunshine_duration IS NULL
             OR size({d}.time) != size({d}.temperature_2m_mean)
             OR size({d}.sunshine_duration) != size({d}.temperature_2m_mean) THEN 'unequal_lengths'
    END""")


def validation_report(responses: DataFrame) -> DataFrame:
    """One row per attempt (distinct fetch_id) with its verdict and first reason."""
    checked = responses.select("fetch_id", "departement", "code_insee", "annee",
                               reject_reason().alias("reason"))
    return (checked.dropDuplicates(["fetch_id"])
            .select("fetch_id", "departement", "code_insee", "annee",
                    F.col("reason").isNull().alias("valid"), "reason"))


def rejected(responses: DataFrame) -> DataFrame:
    """Unusable attempts with their reason, kept apart from loaded data."""
    return validation_report(responses).filter(~F.col("valid")).drop("valid")


def usable(responses: DataFrame) -> DataFrame:
    """Usable answers with their daily arrays as top-level columns."""
    daily = F.col("body.daily")
    return responses.filter(reject_reason().isNull()).select(
        *KEYS, daily.getField("time").alias("time"), daily.getField("temperature_2m_mean").alias("temperature"),
        daily.getField("sunshine_duration").alias("ensoleillement"))


def _latest_first() -> Column:
    return F.struct(F.col("fetched_at"), F.col("fetch_id"))


def counted_answers(responses: DataFrame) -> DataFrame:
    """One row per station-year: the counted answer's department and daily arrays (``r``).

    Chosen with ``max_by``, which keeps one answer per key on each
    partition before the shuffle.
    """
    return (usable(responses)
            .groupBy("code_insee", "annee")
            .agg(F.max_by(F.struct("departement", "time", "temperature", "ensoleillement"),
                          _latest_first()).alias("r")))


def station_year_completeness(responses: DataFrame) -> DataFrame:
    """Per station-year counted answer: days, days with a temperature, longest run of days without.

    The run is measured in date order inside the row, so no daily rows are
    produced or shuffled.
    """
    picked = counted_answers(responses)
    longest_gap = F.expr("""aggregate(
        array_sort(arrays_zip(r.time, r.temperature)),
        named_struct('cur', 0L, 'best', 0L),
        (acc, x) -> IF(x.temperature IS NULL,
                       named_struct('cur', acc.cur + 1, 'best', greatest(acc.best, acc.cur + 1)),
                       named_struct('cur', 0L, 'best', acc.best)),
        acc -> acc.best)""")
    return picked.select(
        F.col("r.departement").alias("departement"), "code_insee", "annee",
        F.size("r.time").cast("bigint").alias("jours"),
        F.expr("size(filter(r.temperature, t -> t IS NOT NULL))").cast("bigint").alias("jours_temperature"),
        longest_gap.alias("plus_longue_lacune"))


def counted_daily(responses: DataFrame) -> DataFrame:
    """One row per day of each station-year's counted answer."""
    picked = counted_answers(responses)
    days = picked.select("code_insee", F.col("r.departement").alias("departement"),
                         F.inline(F.arrays_zip(F.col("r.time").alias("jour"),
                                               F.col("r.temperature").alias("temperature"),
                                               F.col("r.ensoleillement").alias("ensoleillement"))))
    return days.select("departement", "code_insee", F.col("jour").try_cast("date").alias("date"),
                       F.col("temperature"), F.col("ensoleillement"))


def _answer_months(answers: DataFrame) -> DataFrame:
    """Exact monthly micro-unit sums and counts per answer and month; days without a readable date have a null month."""
    days = answers.select(*KEYS, F.inline(F.arrays_zip(F.col("time").alias("jour"),
                                                       F.col("temperature").alias("t"),
                                                       F.col("ensoleillement").alias("s"))))
    days = days.selectExpr(*KEYS, "trunc(try_cast(jour AS DATE), 'MM') AS date",
                           f"{micro_units('t')} AS t", f"{micro_units('s')} AS s")
    return (days.groupBy(*KEYS, "date")
            .agg(F.sum("t").alias("t_sum"), F.count("t").alias("t_n"),
                 F.sum("s").alias("s_sum"), F.count("s").alias("s_n")))


def station_monthly(responses: DataFrame, keep_exact: bool = False) -> DataFrame:
    """Monthly mean temperature and sunshine per station from its counted answer.

    Columns: departement, code_insee, annee, date (first of month),
    temperature, ensoleillement; with ``keep_exact`` also the unrounded
    decimal means ``temperature_exacte`` and ``ensoleillement_exact``.
    A month whose days all lack temperature keeps its row with a null.
    """
    month = F.struct("date", "t_sum", "t_n", "s_sum", "s_n")
    answers = _answer_months(usable(responses)).groupBy(*KEYS).agg(F.collect_list(month).alias("months"))
    counted = (answers.groupBy("code_insee", "annee")
               .agg(F.max_by(F.struct("departement", "months"), _latest_first()).alias("r"))
               .select("code_insee", "annee", "r.departement", F.inline("r.months")).filter("date IS NOT NULL"))
    cols = ["departement", "code_insee", "annee", "date",
            f"{mean_from_micro('t_sum', 't_n')} AS temperature",
            f"{mean_from_micro('s_sum', 's_n')} AS ensoleillement"]
    if keep_exact:
        cols += ["CASE WHEN t_n > 0 THEN CAST(t_sum AS DOUBLE) / t_n END AS temperature_exacte",
                 "CASE WHEN s_n > 0 THEN CAST(s_sum AS DOUBLE) / s_n END AS ensoleillement_exact"]
    return counted.selectExpr(*cols)


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Per station-year: attempts, usable answers, first and last usable time, last error.

    Copies are folded per attempt first; both steps aggregate map-side.
    """
    attempts = (responses.select("code_insee", "annee", "fetch_id", "departement", "fetched_at", "error",
                                 reject_reason().isNull().alias("valid"))
                .groupBy("code_insee", "annee", "fetch_id")
                .agg(F.max("departement").alias("departement"), F.max("fetched_at").alias("fetched_at"),
                     F.max("error").alias("error"), F.max("valid").alias("valid")))
    valid_at = F.when(F.col("valid"), F.col("fetched_at"))
    return (attempts.groupBy("code_insee", "annee")
            .agg(F.max("departement").alias("departement"),
                 F.count("*").alias("attempts"),
                 F.count(F.when(F.col("valid"), 1)).alias("valid_responses"),
                 F.min(valid_at).alias("first_valid_at"), F.max(valid_at).alias("last_valid_at"),
                 F.max_by("error", _latest_first()).alias("last_error"))
            .select("departement", "code_insee", "annee", "attempts", "valid_responses",
                    (F.col("valid_responses") > 0).alias("ok"), "first_valid_at", "last_valid_at",
                    "last_error"))


def approx_distinct_counts(df: DataFrame, columns: list[str], lg_k: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values per column, in one pass.

    Each column's sketch has 2^lg_k buckets, a relative standard error of
    about 1.04 / sqrt(2^lg_k): 1.6% for the default 12, so an estimate is
    within 5% of the truth in more than 99% of runs.  Sketches merge
    map-side, so the shuffle carries one small sketch per partition.
    """
    est = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), lg_k))
                   .cast("double").alias(c) for c in columns])
    return est.unpivot([], columns, "colonne", "estimation")
