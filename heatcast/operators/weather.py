"""Roll-ups of the stored monthly weather table.

Every stored row counts, repeats and corrections included, and stations are
not weighted: these are the figures the dashboards show.  Means ignore nulls.
Department codes are padded before grouping because some loads wrote them
without the leading zero.  Each roll-up is a single ``groupBy`` whose partial
aggregation runs before the shuffle, so a department holding a large share
of the rows adds no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from heatcast.functions import pad_code, mean_half_up, month_label, month_start
from heatcast.functions.codes import is_department


def stored_weather(weather: DataFrame) -> DataFrame:
    """Stored rows with padded department, year and month columns."""
    return weather.select(
        "date", pad_code("departement").alias("departement"), "code_insee",
        "temperature", "ensoleillement",
        F.year("date").alias("annee"), F.month("date").alias("mois"),
    )


def month_window(weather: DataFrame, start: tuple[int, int], end: tuple[int, int],
                 prune_ym: bool = False) -> DataFrame:
    """Rows from the first day of ``start`` to the last day of ``end`` (year, month).

    With ``prune_ym`` the matching ``ym`` range is added, so a store
    partitioned by ``ym`` skips the other partitions.  Use it only on a
    store whose ``ym`` is derived from ``date`` (as the loads here write it):
    landed rows may carry a ``ym`` that disagrees with their date.
    """
    cond = F.col("date").between(F.make_date(F.lit(start[0]), F.lit(start[1]), F.lit(1)),
                                 F.last_day(F.make_date(F.lit(end[0]), F.lit(end[1]), F.lit(1))))
    if prune_ym:
        cond = cond & F.col("ym").between(f"{start[0]:04d}{start[1]:02d}", f"{end[0]:04d}{end[1]:02d}")
    return weather.filter(cond)


def in_years(years: list[int]) -> F.Column:
    """``date`` within the given calendar years, as date ranges the Parquet reader can use."""
    cond = F.lit(False)
    for y in sorted(set(years)):
        cond = cond | F.col("date").between(F.lit(f"{y:04d}-01-01").cast("date"),
                                            F.lit(f"{y:04d}-12-31").cast("date"))
    return cond


def filter_period(df: DataFrame, year: int, month: int | None = None, year_col: str = "annee",
                  month_col: str = "mois") -> DataFrame:
    """Rows of one year, or of one year and month."""
    cond = F.col(year_col) == year
    if month is not None:
        cond = cond & (F.col(month_col) == month)
    return df.filter(cond)


def sorted_series(df: DataFrame, keys: list[str], descending: list[str] | None = None) -> DataFrame:
    """Sort ascending on ``keys`` (nulls last), after any ``descending`` measures (nulls last).

    A global sort is a range-partitioned shuffle; use it for outputs read in
    order, not between stages.
    """
    order = [F.col(c).desc_nulls_last() for c in (descending or [])]
    order += [F.col(c).asc_nulls_last() for c in keys]
    return df.orderBy(*order)


def weather_by_month_department(weather: DataFrame) -> DataFrame:
    """Mean temperature and sunshine per (annee, mois, departement), 2 decimals."""
    s = stored_weather(weather)
    return s.groupBy("annee", "mois", "departement").agg(
        mean_half_up("temperature").alias("temperature_moyenne"),
        mean_half_up("ensoleillement").alias("ensoleillement_moyen"),
    )


def national_monthly_temperature(weather: DataFrame) -> DataFrame:
    """Mean temperature per (annee, mois) over all stored rows, 2 decimals."""
    s = weather.select(F.year("date").alias("annee"), F.month("date").alias("mois"), "temperature")
    return s.groupBy("annee", "mois").agg(mean_half_up("temperature").alias("temperature_moyenne"))


def weather_by_date_department(weather: DataFrame) -> DataFrame:
    """Mean temperature and sunshine per (date, departement), 2 decimals."""
    s = stored_weather(weather)
    return (s.groupBy("date", "departement")
            .agg(mean_half_up("temperature").alias("temperature_moyenne"),
                 mean_half_up("ensoleillement").alias("ensoleillement_moyen"))
            .withColumn("annee", F.year("date"))
            .withColumn("mois", F.month("date")))


def department_vs_national(weather: DataFrame, department: str, start: tuple[int, int],
                           end: tuple[int, int], metric: str = "temperature") -> DataFrame:
    """One department's monthly series beside the mean of all departments' values.

    Department values are rounded means per (date, departement); the national
    figure is the unrounded mean of those values per date.  Both sides are
    taken from the same groups, so the stored weather is read once.
    """
    s = stored_weather(month_window(weather, start, end))
    per_dep = s.groupBy("date", "departement").agg(mean_half_up(metric).alias("valeur"))
    here = F.col("departement") == department
    return (per_dep.groupBy("date")
            .agg(F.max(F.when(here, F.col("valeur"))).alias("valeur_departement"),
                 F.avg("valeur").alias("moyenne_nationale"), F.max(here).alias("present"))
            .where("present").select("date", "valeur_departement", "moyenne_nationale"))


def national_annual_temperature(weather: DataFrame) -> DataFrame:
    """Mean over departments of each department's annual mean temperature."""
    s = stored_weather(weather)
    per_dep = s.groupBy("annee", "departement").agg(F.avg("temperature").alias("t"))
    return per_dep.groupBy("annee").agg(F.avg("t").alias("temperature_moyenne"))


def annual_weather_by_department(weather: DataFrame) -> DataFrame:
    """Per (annee, departement): unrounded means of the rounded monthly values."""
    monthly = weather_by_month_department(weather)
    return monthly.groupBy("annee", "departement").agg(
        F.avg("temperature_moyenne").alias("temperature_moyenne"),
        F.avg("ensoleillement_moyen").alias("ensoleillement_moyen"),
    )


def monthly_climatology(weather: DataFrame) -> DataFrame:
    """Normal temperature per department and calendar month over all years.

    ``nb_dates`` counts distinct stored dates, whether or not the temperature
    is null: with one date per month this is the number of years loaded.
    """
    s = stored_weather(weather)
    return s.groupBy("departement", "mois").agg(
        F.avg("temperature").alias("temperature_normale"),
        F.count_distinct("date").alias("nb_dates"),
    )


def year_comparison(weather: DataFrame, years: list[int]) -> DataFrame:
    """National monthly temperatures of the chosen years with month labels."""
    picked = weather.filter(in_years(list(years)))
    national = national_monthly_temperature(picked)
    return (national.select("annee", "mois", month_label(F.col("mois")).alias("mois_label"),
                            "temperature_moyenne")
            .orderBy("annee", "mois"))


def weather_map_by_month(weather: DataFrame, departments: DataFrame,
                         measure: str = "temperature_moyenne") -> DataFrame:
    """Monthly department temperature with names and colour bounds over all periods.

    ``measure`` may also be ``ensoleillement_moyen``, for a map of sunshine.

    The bounds are one scalar subquery over the monthly values (taken before
    the join): computed once, then read as a constant on every row.
    """
    monthly = weather_by_month_department(weather).select(
        "annee", "mois", "departement", F.col(measure).alias("valeur"))
    bounds = monthly.agg(F.struct(F.min("valeur").alias("lo"), F.max("valeur").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    names = departments.select(F.col("code").alias("departement"), "nom")
    return (monthly.join(names, "departement", "inner")
            .select("annee", "mois", "departement", "nom", "valeur",
                    lo.alias("valeur_min"), hi.alias("valeur_max")))


def weather_with_department_names(weather: DataFrame, departments: DataFrame) -> DataFrame:
    """Stored rows with the department name; unknown codes get null."""
    names = departments.select(F.col("code").alias("departement"), "nom")
    s = weather.select("date", pad_code("departement").alias("departement"), "code_insee",
                       "temperature", "ensoleillement")
    return s.join(names, "departement", "left").select(
        "date", "departement", "code_insee", "temperature", "ensoleillement", "nom")


def stored_weather_conflicts(weather: DataFrame) -> DataFrame:
    """Station-months stored more than once with different values (later corrections).

    Per (code_insee, date): rows stored, distinct (temperature, sunshine)
    values, the temperature range, and the value and time of the latest
    load.  A narrow first pass (counts and ranges, aggregated map-side)
    finds the candidates, station-months whose values are not all equal;
    only their rows are read again for the full report.
    """
    s = weather.select(pad_code("departement").alias("departement"), "code_insee", "date",
                       "temperature", "ensoleillement", "loaded_at")
    n = F.col("n")
    ranges = (s.groupBy("code_insee", "date")
              .agg(F.count("*").alias("n"),
                   F.min("temperature").alias("t_lo"), F.max("temperature").alias("t_hi"),
                   F.min("ensoleillement").alias("s_lo"), F.max("ensoleillement").alias("s_hi"),
                   F.count("temperature").alias("t_n"), F.count("ensoleillement").alias("s_n")))
    candidates = ranges.filter((n > 1) & ((F.col("t_lo") < F.col("t_hi")) | (F.col("s_lo") < F.col("s_hi"))
                                          | ((F.col("t_n") > 0) & (F.col("t_n") < n))
                                          | ((F.col("s_n") > 0) & (F.col("s_n") < n))))
    rows = s.join(candidates.select("code_insee", "date"), ["code_insee", "date"], "left_semi")
    latest = F.struct(F.col("last"), F.col("temperature"), F.col("ensoleillement"))
    values = (rows.groupBy("code_insee", "date", "temperature", "ensoleillement")
              .agg(F.count("*").alias("n"), F.max("loaded_at").alias("last"),
                   F.max("departement").alias("departement")))
    return (values.groupBy("code_insee", "date").agg(
                F.max("departement").alias("departement"),
                F.sum("n").alias("nb_lignes"), F.count("*").alias("nb_valeurs"),
                F.min("temperature").alias("temperature_min"), F.max("temperature").alias("temperature_max"),
                F.max_by("temperature", latest).alias("temperature_derniere"),
                F.max("last").alias("dernier_chargement"))
            .select("departement", "code_insee", "date", "nb_lignes", "nb_valeurs", "temperature_min",
                    "temperature_max", "temperature_derniere", "dernier_chargement"))


def series_files(values: DataFrame) -> DataFrame:
    """The text (fichier, ordre, value) of one CSV file per department and measure, its dates ascending.

    ``values`` has one row per departement, indicateur and date; a missing value is an empty field.
    """
    text = F.when(F.col("valeur").isNull(), "").otherwise(F.format_string("%.2f", "valeur"))
    line = F.concat(F.date_format("date", "yyyy-MM-dd"), F.lit(","), text)
    header = F.concat(F.lit("date,"), "indicateur")
    files = values.groupBy("departement", "indicateur").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    return files.select(F.concat("departement", F.lit("_"), "indicateur", F.lit(".csv")).alias("fichier"),
                        F.lit(0).alias("ordre"), F.concat_ws("\n", header, "lines").alias("value"))


def repaired_weather(weather: DataFrame) -> DataFrame:
    """The stored weather with one row per station and month, dated the month's first day.

    All values of a row come from the load that was latest.  Of rows loaded at the same time the one with the larger
    temperature counts, then the larger sunshine, then the larger department code; a missing value is the smallest.
    ``ym`` is the month of the date, whatever was stored.  Repairing the result again changes nothing.
    """
    latest = F.max(F.struct("loaded_at", "temperature", "ensoleillement",
                            pad_code("departement").alias("departement")))
    months = weather.groupBy("code_insee", F.trunc("date", "month").alias("date")).agg(latest.alias("r"))
    return months.select("date", "r.departement", "code_insee", "r.temperature", "r.ensoleillement",
                         F.date_format("date", "yyyyMM").alias("ym"), "r.loaded_at")


def department_weather_window(weather: DataFrame, department: str, start: tuple[int, int],
                              end: tuple[int, int]) -> DataFrame:
    """One department's stored rows in a month range, in date order."""
    rows = month_window(weather, start, end).filter(is_department(department))
    return (rows.select("date", "code_insee", "temperature", "ensoleillement")
            .orderBy("date", "code_insee"))


__all__ = [
    "stored_weather", "month_window", "weather_by_month_department", "national_monthly_temperature",
    "weather_by_date_department", "department_vs_national", "national_annual_temperature",
    "annual_weather_by_department", "monthly_climatology", "year_comparison",
    "weather_map_by_month", "weather_with_department_names", "department_weather_window",
    "month_start", "filter_period", "sorted_series",
]
