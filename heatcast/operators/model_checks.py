"""Checks of what the forecast takes for granted: normal weather, monthly means and fixed heating thresholds.

Weather is folded to one sum and count per department, year and month first, map-side.  Everything after that runs on
tables of departments x years x months, whatever the number of stored rows or stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from heatcast.functions import round_half_even, round_to_long
from heatcast.operators import forecast as fc
from heatcast.operators.responses import counted_answers
from heatcast.operators.weather import stored_weather

CANDIDATE_THRESHOLDS = [10.0 + i * 0.5 for i in range(31)]
TIE = 1e-9


def _month_sums(weather: DataFrame) -> DataFrame:
    """(departement, annee, mois, somme, n): sum and number of the temperatures stored for each month."""
    return (stored_weather(weather).filter("date IS NOT NULL").groupBy("departement", "annee", "mois")
            .agg(F.sum("temperature").alias("somme"), F.count("temperature").alias("n")))


def _full_years(months: DataFrame, *columns: str) -> DataFrame:
    """(code_departement, annee, mois_connus): the months in order, for years that have all 12."""
    return (months.groupBy(F.col("departement").alias("code_departement"), "annee")
            .agg(F.array_sort(F.collect_list(F.struct("mois", *columns))).alias("mois_connus"))
            .filter(F.size("mois_connus") == 12))


def weather_effect_by_year(models: DataFrame, weather: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each year's estimate at its own temperatures and at normal ones, per modelled department, and the difference.

    A year that lacks the temperature of a month is left out: a filled gap would pass for normal weather.
    """
    every_year = Window.partitionBy("departement", "mois")
    months = (_month_sums(weather)
              .withColumn("normal", F.try_divide(F.sum("somme").over(every_year), F.sum("n").over(every_year)))
              .filter("n > 0").withColumn("reel", F.col("somme") / F.col("n")))
    years = fc._with_threshold(fc.unique_models(models).join(_full_years(months, "reel", "normal"), "code_departement"),
                               thresholds, "code_departement")

    def total(temperature: str):
        month = fc.heating_sql(fc.sensitivity_sql("annee"), "seuil", f"m.{temperature}", "0.0D", fc.days_sql("annee", "m.mois"))
        return round_half_even(F.expr(f"aggregate(mois_connus, 0.0D, (acc, m) -> acc + ({month} + {fc.base_load_sql('annee')}))"))

    return (years.select("code_departement", "annee", total("reel").alias("conso_meteo_reelle_MWh"),
                         total("normal").alias("conso_meteo_normale_MWh"))
            .withColumn("effet_meteo_MWh", F.col("conso_meteo_reelle_MWh") - F.col("conso_meteo_normale_MWh")))


def normals_by_period(models: DataFrame, weather: DataFrame, thresholds: DataFrame, first: int, last: int,
                      year: int) -> DataFrame:
    """Normal temperature per department and month over the years ``first`` to ``last`` beside that of all years.

    ``effet_MWh`` is what the choice of normals adds to the month's heating in ``year``; null without a model.
    """
    inside = F.col("annee").between(first, last)
    normals = (_month_sums(weather).groupBy("departement", "mois")
               .agg(F.count(F.when(inside, 1)).alias("annees"),
                    F.try_divide(F.sum(F.when(inside, F.col("somme"))), F.sum(F.when(inside, F.col("n")))).alias("normale_periode"),
                    F.try_divide(F.sum("somme"), F.sum("n")).alias("normale_totale"),
                    F.count(F.when(inside & (F.col("n") > 0), 1)).alias("nb_annees"))
               .filter("annees > 0"))
    rows = fc._with_threshold(normals.join(fc.unique_models(models).withColumnRenamed("code_departement", "departement"),
                                           "departement", "left"), thresholds)
    heating = [F.expr(fc.heating_sql(fc.sensitivity_sql(fc.num(year)), "seuil", normal, "0.0D", fc.days_sql(str(int(year)), "mois")))
               for normal in ("normale_periode", "normale_totale")]
    known = F.col("normale_periode").isNotNull() & F.col("a_slope_thermosensibility").isNotNull()
    return rows.select("departement", "mois", "normale_periode", "normale_totale", "nb_annees",
                       F.when(known, round_to_long(heating[0] - heating[1])).alias("effet_MWh"))


def degree_day_check(answers: DataFrame, stations: DataFrame, models: DataFrame, clean: DataFrame,
                     thresholds: DataFrame) -> DataFrame:
    """Yearly degree-days from monthly means, from daily temperatures, and as published, per department.

    A month whose mean is above the threshold may still have cold days; ``ecart_MWh`` is the heating that monthly means
    miss.  Years without a temperature in some month are left out.
    """
    wanted = fc._with_threshold(stations.select("departement", "code_insee"), thresholds)
    picked = counted_answers(answers.join(wanted.select("code_insee"), "code_insee", "left_semi"))
    days = (picked.select("code_insee", "annee", F.inline(F.arrays_zip(F.col("r.time").alias("jour"), F.col("r.temperature").alias("t"))))
            .withColumn("jour", F.col("jour").try_cast("date"))
            .filter("t IS NOT NULL AND year(jour) = annee").join(wanted, "code_insee"))
    months = (days.groupBy("departement", "annee", F.month("jour").alias("mois"), "seuil")
              .agg(F.avg("t").alias("moyenne"), F.avg(F.greatest(F.lit(0.0), F.col("seuil") - F.col("t"))).alias("manque")))
    length = F.expr(fc.days_sql("annee", "mois"))
    monthly = F.greatest(F.lit(0.0), F.col("seuil") - F.col("moyenne"))
    # The daily figure can't be below the monthly one; the greater of both removes what rounding may take off it.
    years = (months.select("departement", "annee", (monthly * length).alias("m"), (F.greatest("manque", monthly) * length).alias("q"))
             .groupBy("departement", "annee")
             .agg(F.count("*").alias("mois"), F.sum("m").alias("dju_mensuel"), F.sum("q").alias("dju_quotidien")).filter("mois = 12"))
    published = (clean.groupBy(F.col("code_departement").alias("departement"), "annee").agg(F.avg("dju_a_tr").alias("dju_publie")))
    missed = F.expr(fc.sensitivity_sql("annee")) * (F.col("dju_quotidien") - F.col("dju_mensuel")) / 1000
    return (years.join(published, ["departement", "annee"], "left")
            .join(fc.unique_models(models).withColumnRenamed("code_departement", "departement"), "departement", "left")
            .select("departement", "annee", "dju_mensuel", "dju_quotidien", "dju_publie",
                    F.when(F.col("a_slope_thermosensibility").isNotNull(), round_to_long(missed)).alias("ecart_MWh")))


def heating_threshold_calibration(clean: DataFrame, weather: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The threshold that explains each department's observed heating best, beside the one in use, with both errors.

    A row's heating is its own sensitivity times the degree-days of its year.  The error of a threshold is the root
    mean square over the department's rows.  Thresholds with equal errors are settled for the one in use, then for
    the lowest.
    """
    months = _month_sums(weather).filter("n > 0").withColumn("t", F.col("somme") / F.col("n"))
    candidates = "array(" + ", ".join(map(fc.num, CANDIDATE_THRESHOLDS)) + ")"
    degree_days = ("aggregate(mois_connus, 0.0D, (acc, m) -> acc + greatest(0.0D, s - m.t) * "
                   + fc.days_sql("annee", "m.mois") + ")")
    years = (fc._with_threshold(_full_years(months, "t"), thresholds, "code_departement")
             .select("code_departement", "annee", F.col("seuil").alias("seuil_actuel"),
                     F.expr(f"transform(array_union({candidates}, array(seuil)), s -> struct(s AS seuil, {degree_days} AS dju))").alias("essais")))
    observed = clean.select("code_departement", "annee", F.col("thermosensibilite_totale_kWh_DJU").alias("sensibilite"),
                            F.col("conso_usages_thermosensibles_MWh").alias("chauffage")).dropna()
    gap = F.col("sensibilite") * F.col("dju") / 1000 - F.col("chauffage")
    errors = (observed.join(years, ["code_departement", "annee"])
              .select("code_departement", "seuil_actuel", "sensibilite", "chauffage", F.inline("essais"))
              .groupBy("code_departement", "seuil_actuel", "seuil")
              .agg(F.count("*").alias("nb_lignes"), F.sqrt(F.avg(gap * gap)).alias("erreur")))
    tried = (errors.groupBy("code_departement", "seuil_actuel", "nb_lignes")
             .agg(F.array_sort(F.collect_list(F.struct("seuil", "erreur"))).alias("essais"),
                  F.max(F.when(F.col("seuil") == F.col("seuil_actuel"), F.col("erreur"))).alias("erreur_actuelle_MWh"))
             .withColumn("essais", F.expr(f"filter(essais, e -> array_contains({candidates}, e.seuil))"))
             .withColumn("moindre", F.expr("array_min(essais.erreur)"))
             .withColumn("essais", F.expr(f"filter(essais, e -> e.erreur <= moindre + {TIE!r}D)")))
    chosen = F.expr("coalesce(get(filter(essais, e -> e.seuil = seuil_actuel), 0), essais[0])")
    return (tried.withColumn("choix", chosen)
            .select("code_departement", "nb_lignes", "seuil_actuel", F.col("choix.seuil").alias("seuil_estime"),
                    "erreur_actuelle_MWh", F.col("choix.erreur").alias("erreur_estimee_MWh")))
