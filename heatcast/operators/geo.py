"""Department map features joined to results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from heatcast.functions import energy_label


def forecast_by_feature(departments: DataFrame, totals: DataFrame) -> DataFrame:
    """Every department feature with its total and readable label.

    The department table has one row per feature, so the left join keeps
    the map whole; features without a total get the missing-data label.
    """
    t = totals.select(F.col("code_departement").alias("code"), "conso_totale_MWh")
    return (departments.select("code", "nom").join(t, "code", "left")
            .select("code", "nom", "conso_totale_MWh",
                    energy_label(F.col("conso_totale_MWh")).alias("libelle")))


def weather_properties(shapes: DataFrame, monthly: DataFrame, year: int, month: int) -> DataFrame:
    """Every shape with one month's temperature and sunshine and the range of each over all months and departments.

    ``monthly`` has one row per year, month and department.  The ranges are the map's colour scales, so they are the
    same on every row, and they include departments that are not on the map.
    """
    values = ("temperature_moyenne", "ensoleillement_moyen")
    ends = {"temperature_min": F.min(values[0]), "temperature_max": F.max(values[0]),
            "ensoleillement_min": F.min(values[1]), "ensoleillement_max": F.max(values[1])}
    scale = monthly.agg(F.struct(*[end.alias(name) for name, end in ends.items()])).scalar()
    chosen = (monthly.where((F.col("annee") == year) & (F.col("mois") == month))
              .select(F.col("departement").alias("code"), *values))
    return (shapes.join(chosen, "code", "left")
            .select("code", "nom", *values, *[scale.getField(name).alias(name) for name in ends], "geometry"))


def feature_collection(features: DataFrame, order: str) -> DataFrame:
    """Lines (ordre, value) of one GeoJSON document: a feature per row, its geometry text as it is, the rest properties.

    Properties without a value are written as null.  Features come in the order of the column ``order``.  They share
    one window, whose task also writes the document: a map has some hundred shapes.
    """
    number = F.row_number().over(Window.orderBy(order))
    properties = F.to_json(F.struct(*[c for c in features.columns if c != "geometry"]), {"ignoreNullFields": "false"})
    text = F.concat(F.when(F.col("ordre") > 1, ",").otherwise(""), F.lit('{"type": "Feature", "properties": '),
                    properties, F.lit(', "geometry": '), F.coalesce("geometry", F.lit("null")), F.lit("}"))
    lines = features.withColumn("ordre", number.cast("long")).select("ordre", text.alias("value"))
    edge = features.sparkSession.range(1)
    first = edge.select(F.lit(0).cast("long").alias("ordre"), F.lit('{"type": "FeatureCollection", "features": [').alias("value"))
    last = edge.select(F.lit(2**62).alias("ordre"), F.lit("]}").alias("value"))
    return first.unionByName(lines).unionByName(last)
