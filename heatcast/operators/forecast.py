"""Heating-degree-day forecast of household consumption.

For department d, year Y, calendar month m and temperature offset D:

    sensitivity = max(0, a_s * Y + b_s)                      kWh per degree-day
    dju         = max(0, threshold[d] - (normal[d, m] + D)) * days(Y, m)
    heating     = sensitivity * dju / 1000                   MWh (0 when normal is null)
    base        = (a_b * Y + b_b) / 12                       MWh, never clamped
    annual[d]   = round_half_even(sum over m = 1..12 of heating + base)

``normal[d, m]`` is the mean stored temperature of that department and
calendar month over all years.  Degree-days come from the monthly normal, so
there is no daily detail and no cooling term.

Scale: the only work proportional to the data is one partial aggregation of
the stored weather into at most (departments x 12) normals.  Everything after
it runs on tables of a few thousand rows, and forecast settings are expanded
with a generator on those rows rather than joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from heatcast.functions import days_in_month, pad_code, round_half_even, mean_half_up, round_to_long
from heatcast.operators.weather import monthly_climatology
from heatcast.schemas import DEFAULT_THRESHOLD

DASHBOARD_YEARS = list(range(2020, 2031))
DASHBOARD_OFFSETS = [i * 0.5 for i in range(-10, 11)]


# ---------------------------------------------------------------- inputs
def monthly_normals(weather: DataFrame) -> DataFrame:
    """(departement, mois, normal, nb_dates) for every department-month with stored rows."""
    return monthly_climatology(weather).select(
        "departement", "mois", F.col("temperature_normale").alias("normal"), "nb_dates")


def department_thresholds(thresholds: DataFrame) -> DataFrame:
    """(departement, seuil) with padded codes."""
    return thresholds.select(pad_code("departement").alias("departement"), F.col("seuil").cast("double"))


def unique_models(models: DataFrame) -> DataFrame:
    """The models, failing the query if a department has more than one.

    A duplicated department would be counted twice in every total.  The
    check is part of the plan (no separate job); the models table has one
    row per department, so its window is small.
    """
    counted = models.withColumn("_n", F.count("*").over(Window.partitionBy("code_departement")))
    ok = F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit("more than one model for department "),
                                                        F.col("code_departement")))).otherwise(F.lit(True))
    return counted.filter(ok).drop("_n")


def _with_threshold(df: DataFrame, thresholds: DataFrame, key: str = "departement") -> DataFrame:
    t = department_thresholds(thresholds).withColumnRenamed("departement", key)
    return (df.join(t, key, "left")
            .withColumn("seuil", F.coalesce(F.col("seuil"), F.lit(DEFAULT_THRESHOLD))))


# ---------------------------------------------------------------- formulas
# Each formula is SQL text over its inputs, so the monthly operators and the
# annual aggregate (a higher-order function) use the very same expression.
def sensitivity_sql(year: str) -> str:
    """Projected sensitivity, floored at zero."""
    return f"greatest(0.0D, a_slope_thermosensibility * {year} + b_intercept_thermosensibility)"


def base_load_sql(year: str) -> str:
    """Projected monthly base load, not clamped."""
    return f"((a_slope_non_thermosensible * {year} + b_intercept_non_thermosensible) / 12.0D)"


def degree_days_sql(seuil: str, normal: str, offset: str, days: str) -> str:
    """max(0, seuil - (normal + offset)) * days; 0 when the normal is null."""
    return f"(coalesce(greatest(0.0D, {seuil} - ({normal} + {offset})), 0.0D) * {days})"


def heating_sql(sens: str, seuil: str, normal: str, offset: str, days: str) -> str:
    """Heating consumption of one month in MWh."""
    return f"({sens} * {degree_days_sql(seuil, normal, offset, days)} / 1000.0D)"


def days_sql(year: str, month: str) -> str:
    """Calendar days of a month."""
    return f"day(last_day(make_date({year}, {month}, 1)))"


def num(value: float) -> str:
    """A Python number as a DOUBLE SQL literal."""
    return f"CAST({float(value)!r} AS DOUBLE)"


# ---------------------------------------------------------------- operators
def project_sensitivity(models: DataFrame, year: int) -> DataFrame:
    """Projected sensitivity per modelled department with its r2."""
    return models.select("code_departement",
                         F.expr(sensitivity_sql(num(year))).alias("sensibilite_kWh_DJU"),
                         "r2_thermosensibility")


def heating_degree_days(normals: DataFrame, thresholds: DataFrame, year: int, offset: float) -> DataFrame:
    """Monthly degree-days per department for a year under an offset."""
    n = _with_threshold(normals, thresholds)
    tc = F.col("normal") + F.lit(offset)
    dju = degree_days_sql("seuil", "normal", num(offset), days_sql(str(int(year)), "mois"))
    return n.select("departement", F.col("mois").cast("int"), "seuil",
                    tc.alias("temperature_corrigee"), F.expr(dju).alias("dju"))


def _model_months(models: DataFrame, normals: DataFrame, thresholds: DataFrame) -> DataFrame:
    n = normals.withColumnRenamed("departement", "code_departement")
    return _with_threshold(unique_models(models).join(n, "code_departement", "inner"), thresholds,
                           "code_departement")


def monthly_estimate(models: DataFrame, normals: DataFrame, thresholds: DataFrame, year: int,
                     offset: float, days: str = "calendar") -> DataFrame:
    """Heating, base and total per modelled department and month with stored weather.

    ``days='calendar'`` uses the calendar days of the month in ``year``;
    ``days='observed'`` uses the number of distinct stored dates of that
    department-month, as the department page does (``jours`` column).
    Returns the unrounded total and the rounded parts.
    """
    mm = _model_months(models, normals, thresholds)
    y = num(year)
    d_sql = days_sql(str(int(year)), "mois") if days == "calendar" else "nb_dates"
    d = F.expr(d_sql)
    h = F.expr(heating_sql(sensitivity_sql(y), "seuil", "normal", num(offset), d_sql))
    b = F.expr(base_load_sql(y))
    return mm.select(
        "code_departement", F.col("mois").cast("int"), d.cast("bigint").alias("jours"),
        h.alias("heating"), b.alias("base"), (h + b).alias("total_brut"),
        round_to_long(h).alias("conso_thermo"), round_to_long(b).alias("conso_non_thermo"),
        round_to_long(h + b).alias("total"),
        round_half_even(F.col("normal") + F.lit(offset), 1).alias("temp_corrigee"), "seuil",
    )


def normals_by_department(normals: DataFrame) -> DataFrame:
    """One row per department with its monthly normals as a month-ordered array.

    The array holds at most 12 entries, one per calendar month.
    """
    return (normals.groupBy(F.col("departement").alias("code_departement"))
            .agg(F.array_sort(F.collect_list(F.struct(F.col("mois").cast("int").alias("mois"),
                                                      F.col("normal")))).alias("mois_normaux")))


def settings_array(settings: list[tuple[int, float]]) -> Column:
    """Forecast settings as an array literal of (annee, decalage) structs."""
    items = ", ".join(f"named_struct('annee', {int(y)}, 'decalage', CAST({float(o)!r} AS DOUBLE))"
                      for y, o in settings)
    return F.expr(f"array({items})")


def annual_forecast(models: DataFrame, normals: DataFrame, thresholds: DataFrame,
                    settings: list[tuple[int, float]], on_missing: str = "skip") -> DataFrame:
    """Annual total per department and setting: (code_departement, annee, decalage, conso_totale_MWh).

    Only departments with stored weather in all 12 months get a total; with
    ``on_missing="raise"`` a modelled department lacking a month fails the
    query instead of being left out.  The 12 monthly figures are summed
    unrounded in month order, then rounded half to even.  Settings are
    expanded per department row, so many years and offsets cost one pass.
    """
    if on_missing not in ("skip", "raise"):
        raise ValueError("on_missing must be 'skip' or 'raise'")
    complete = _complete_departments(models, normals, thresholds, strict=on_missing == "raise")
    expanded = complete.select("*", F.inline(settings_array(settings)))
    return expanded.select("code_departement", F.col("annee").cast("int"), F.col("decalage").cast("double"),
                           round_half_even(annual_total(), 0).alias("conso_totale_MWh"))


def _complete_departments(models: DataFrame, normals: DataFrame, thresholds: DataFrame,
                          strict: bool = False) -> DataFrame:
    """Modelled departments with stored weather in all 12 months, with normals and threshold.

    With ``strict`` a modelled department with fewer months fails the query.
    """
    per_dep = _with_threshold(unique_models(models).join(normals_by_department(normals), "code_departement",
                                                         "left"),
                              thresholds, "code_departement")
    months = F.coalesce(F.size("mois_normaux"), F.lit(0))
    if strict:
        missing = F.raise_error(F.concat(F.lit("no stored weather for some month of department "),
                                         F.col("code_departement")))
        return per_dep.filter(F.when(months < 12, missing).otherwise(F.lit(True)))
    return per_dep.filter(months == 12)


def annual_total() -> Column:
    """Unrounded sum over the 12 months (in month order) of heating + base, for columns annee and decalage."""
    month_total = (heating_sql(sensitivity_sql("annee"), "seuil", "m.normal", "decalage",
                               days_sql("annee", "m.mois"))
                   + " + " + base_load_sql("annee"))
    return F.expr(f"aggregate(mois_normaux, 0.0D, (acc, m) -> acc + ({month_total}))")


def forecast_backtest(models: DataFrame, normals: DataFrame, thresholds: DataFrame,
                      clean: DataFrame) -> DataFrame:
    """Annual forecast at normal temperatures beside observed consumption, per department and year.

    Years are those with observed heating and base consumption in the clean
    rows (summed over a department-year's rows); the forecast uses the same
    models and normals as the annual forecast, offset 0.  The relative
    error is null when the observed total is 0.
    """
    total = F.col("conso_usages_thermosensibles_MWh") + F.col("conso_usages_non_thermosensibles_MWh")
    observed = (clean.filter(total.isNotNull()).groupBy("code_departement", "annee")
                .agg(F.sum(total).alias("observe_MWh")))
    rows = (_complete_departments(models, normals, thresholds).join(observed, "code_departement", "inner")
            .withColumn("decalage", F.lit(0.0)))
    predicted = round_half_even(annual_total(), 0)
    return rows.select("code_departement", F.col("annee").cast("int"), predicted.alias("prevu_MWh"),
                       "observe_MWh", (predicted - F.col("observe_MWh")).alias("ecart_MWh"),
                       F.try_divide(predicted - F.col("observe_MWh"), F.col("observe_MWh")).alias("ecart_relatif"))


def national_forecast(forecast: DataFrame, settings: list[tuple[int, float]] | None = None) -> DataFrame:
    """National TWh per setting: sum of rounded department totals / 1e6; 0 when none.

    With ``settings`` given, every setting gets a row even when no department
    has a total.
    """
    totals = forecast.groupBy("annee", "decalage").agg(
        (F.sum("conso_totale_MWh") / F.lit(1e6)).alias("conso_totale_TWh"))
    if settings is None:
        return totals
    spark = forecast.sparkSession
    grid = spark.range(1).select(F.inline(settings_array(settings)))
    return (grid.join(totals, ["annee", "decalage"], "left")
            .select(F.col("annee").cast("int"), F.col("decalage").cast("double"),
                    F.coalesce(F.col("conso_totale_TWh"), F.lit(0.0)).alias("conso_totale_TWh")))


def dashboard_settings(years=None, offsets=None) -> list[tuple[int, float]]:
    """Every (year, offset) pair the dashboard offers: 2020..2030 x -5..+5 by 0.5."""
    years = DASHBOARD_YEARS if years is None else years
    offsets = DASHBOARD_OFFSETS if offsets is None else offsets
    return [(y, o) for y in years for o in offsets]


def forecast_coverage(models: DataFrame, normals: DataFrame, departments: DataFrame) -> DataFrame:
    """Why each department does or does not get an annual forecast.

    One row per code in the department table or the models: whether a model
    exists, how many calendar months have stored weather, and a status of
    'no_model', 'missing_weather' or 'ok'.
    """
    months = (normals.groupBy(F.col("departement").alias("code_departement"))
              .agg(F.count_distinct("mois").cast("int").alias("months_with_weather")))
    codes = (departments.select(F.col("code").alias("code_departement"))
             .unionByName(models.select("code_departement")).distinct())
    flagged = (codes.join(models.select("code_departement", F.lit(True).alias("has_model")),
                          "code_departement", "left")
               .join(months, "code_departement", "left"))
    has_model = F.coalesce(F.col("has_model"), F.lit(False))
    mw = F.coalesce(F.col("months_with_weather"), F.lit(0))
    return flagged.select(
        "code_departement", has_model.alias("has_model"), mw.alias("months_with_weather"),
        F.when(~has_model, F.lit("no_model")).when(mw < 12, F.lit("missing_weather"))
        .otherwise(F.lit("ok")).alias("statut"))


def forecast_gaps(models: DataFrame, normals: DataFrame) -> DataFrame:
    """(code_departement, mois) for every modelled department and calendar month without stored weather.

    Months are generated per model row (12 each) and anti-joined with the
    department-months that have stored rows.
    """
    months = models.select("code_departement", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("mois"))
    have = normals.select(F.col("departement").alias("code_departement"), F.col("mois").cast("int"))
    return months.join(have, ["code_departement", "mois"], "left_anti")


def monthly_estimate_mean_base(trends: DataFrame, base: DataFrame, normals: DataFrame, year: int,
                               offset: float = 0.0, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Variant: one threshold, unclamped sensitivity, base load = historical monthly mean."""
    sens = (trends.filter(F.col("mesure") == "thermosensibilite_totale_kWh_DJU")
            .select("code_departement",
                    (F.col("a_slope") * F.lit(float(year)) + F.col("b_intercept")).alias("sens")))
    n = normals.withColumnRenamed("departement", "code_departement")
    rows = sens.join(base, "code_departement", "inner").join(n, "code_departement", "inner")
    h = F.expr(heating_sql("sens", num(threshold), "normal", num(offset), days_sql(str(int(year)), "mois")))
    return rows.select("code_departement", F.col("mois").cast("int"), h.alias("conso_thermo"),
                       F.col("base_mensuelle_MWh").alias("conso_non_thermo"),
                       (h + F.col("base_mensuelle_MWh")).alias("total"))


def monthly_estimate_prorated(clean: DataFrame, weather: DataFrame,
                              threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Variant from observed figures: each year's sensitivity and base load
    applied to that year's monthly temperatures, base pro rata of days."""
    s = weather.select(F.year("date").alias("annee"), F.month("date").alias("mois"),
                       pad_code("departement").alias("code_departement"), "temperature")
    monthly = (s.groupBy("annee", "mois", "code_departement")
               .agg(mean_half_up("temperature").alias("temperature"))
               .filter(F.col("temperature").isNotNull()))
    rows = clean.join(monthly, ["annee", "code_departement"], "inner")
    days = days_in_month(F.col("annee"), F.col("mois"))
    thermo = (F.col("thermosensibilite_totale_kWh_DJU")
              * (F.greatest(F.lit(0.0), F.lit(threshold) - F.col("temperature")) * days) / F.lit(1000.0))
    base = F.col("conso_usages_non_thermosensibles_MWh") / F.lit(365.0) * days
    return rows.select("annee", "code_departement", F.col("mois").cast("int"),
                       thermo.alias("conso_thermo"), base.alias("conso_non_thermo"),
                       (thermo + base).alias("total"))


def drilldown_long(estimate: DataFrame, department: str) -> DataFrame:
    """One department's monthly estimate in long form (mois, Type, MWh)."""
    one = estimate.filter(F.col("code_departement") == department).select(
        "mois",
        F.col("total").cast("double").alias("Conso totale"),
        F.col("conso_thermo").cast("double").alias("Thermosensible"),
        F.col("conso_non_thermo").cast("double").alias("Non thermosensible"))
    return one.unpivot("mois", ["Conso totale", "Thermosensible", "Non thermosensible"], "Type", "MWh")
