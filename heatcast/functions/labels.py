"""Readable energy labels for map tooltips."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MISSING_LABEL = "Données manquantes"


def energy_label(v: Column) -> Column:
    """'1.25 TWh' from 1e6 MWh up, '1000 GWh' from 1e3 MWh up, else '-1 234 MWh'.

    TWh keep two decimals and GWh none, both rounded half to even before
    formatting (a formatter would round half up); MWh are truncated toward
    zero and grouped by thousands with spaces.  Null gives the missing label.
    """
    twh = F.format_string("%.2f TWh", F.rint(v / F.lit(1e4)) / F.lit(100.0))
    gwh = F.format_string("%.0f GWh", F.rint(v / F.lit(1e3)))
    mwh = F.concat(F.translate(F.format_number(v.cast("bigint"), 0), ",", " "), F.lit(" MWh"))
    return (F.when(v.isNull(), F.lit(MISSING_LABEL))
            .when(v >= 1e6, twh)
            .when(v >= 1e3, gwh)
            .otherwise(mwh))
