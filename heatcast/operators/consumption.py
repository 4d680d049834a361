"""Cleaning and simple roll-ups of the yearly consumption export.

The export lands as text.  Cleaning chooses its seven columns by name, casts
them (text that is not a number becomes null), keeps the rows that carry a
heating share, which are the residential rows, and pads department codes.
Repeated rows are kept: nothing shows the export is unique per department and
year, so no row is dropped or summed away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from heatcast.functions.codes import pad_code_sql
from heatcast.schemas import CLEAN_FROM_RAW, CLEAN_SCHEMA, CLEAN_COLUMNS


def typed_consumption(raw: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """The seven clean columns, bound by name and cast; no row filter yet."""
    mapping = mapping or CLEAN_FROM_RAW
    cols = []
    for field in CLEAN_SCHEMA.fields:
        source = f"`{mapping[field.name]}`"
        if field.name == "code_departement":
            cols.append(f"{pad_code_sql(source)} AS {field.name}")
        else:
            cols.append(f"try_cast({source} AS {field.dataType.simpleString()}) AS {field.name}")
    return raw.selectExpr(*cols)


def clean_consumption(raw: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Residential rows: typed, codes padded, heating share present."""
    return typed_consumption(raw, mapping).filter(F.col("part_thermosensible").isNotNull())


def row_totals(clean: DataFrame) -> DataFrame:
    """Heating plus base consumption per row; null when either part is null."""
    return clean.select(
        "annee", "code_departement",
        (F.col("conso_usages_thermosensibles_MWh") + F.col("conso_usages_non_thermosensibles_MWh"))
        .alias("conso_totale_MWh"),
    )


def annual_consumption_twh(clean: DataFrame) -> DataFrame:
    """Residential consumption per year in TWh, newest first.

    Rows missing either part are skipped; a year with none sums to 0.
    """
    total = F.col("conso_usages_thermosensibles_MWh") + F.col("conso_usages_non_thermosensibles_MWh")
    return (clean.groupBy("annee")
            .agg((F.coalesce(F.sum(total), F.lit(0.0)) / F.lit(1e6)).alias("conso_totale_TWh"))
            .orderBy(F.col("annee").desc()))


def department_history(clean: DataFrame, department: str) -> DataFrame:
    """One department's rows in long form: (annee, Type, MWh), nulls kept."""
    one = clean.filter(F.col("code_departement") == department)
    wide = one.select(
        "annee",
        (F.col("conso_usages_thermosensibles_MWh") + F.col("conso_usages_non_thermosensibles_MWh"))
        .alias("Conso totale"),
        F.col("conso_usages_thermosensibles_MWh").alias("Thermosensible"),
        F.col("conso_usages_non_thermosensibles_MWh").alias("Non thermosensible"),
    )
    return wide.unpivot("annee", ["Conso totale", "Thermosensible", "Non thermosensible"], "Type", "MWh")


def mean_base_load(clean: DataFrame) -> DataFrame:
    """Mean monthly base load per department: mean of yearly values / 12."""
    return (clean.filter(F.col("conso_usages_non_thermosensibles_MWh").isNotNull())
            .groupBy("code_departement")
            .agg((F.avg("conso_usages_non_thermosensibles_MWh") / F.lit(12.0)).alias("base_mensuelle_MWh")))


def mean_heating_share(raw: DataFrame, column: str = "part_thermosensible") -> DataFrame:
    """Mean of the heating share over every row where it is a number."""
    return raw.agg(F.avg(F.col(column).try_cast("double")).alias("part_moyenne"))


def metric_bounds(clean: DataFrame, column: str = "thermosensibilite_totale_kWh_DJU",
                  margin: float = 0.05) -> DataFrame:
    """Global min and max of a measure, and the same widened by a share of the range."""
    b = clean.agg(F.min(column).alias("borne_min"), F.max(column).alias("borne_max"))
    width = F.col("borne_max") - F.col("borne_min")
    return b.select(
        "borne_min", "borne_max",
        (F.col("borne_min") - F.lit(margin) * width).alias("borne_min_large"),
        (F.col("borne_max") + F.lit(margin) * width).alias("borne_max_large"),
    )


def preview_rows(clean: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` clean rows in a stable order (key, then measures, nulls first).

    ``orderBy().limit()`` runs as a per-partition top-n and one small merge.
    """
    order = [F.col(c).asc_nulls_first() for c in CLEAN_COLUMNS]
    return clean.orderBy(*order).limit(n)
