"""Monthly weather files: one CSV per month, named ``YYYY-MM-<anything>.csv``
or written by this package as ``ym=yyyyMM`` folders.

A file is loaded only if it exists and its header has a ``date`` column;
rows are dated by the month in the file name, not by their own date field.
Headers may differ between files, so files are grouped by header and each
group is read with one CSV scan.  One job finds the headers of all files of the
year, so the number of jobs does not grow with the number of files.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from heatcast.sources.csv_files import by_header, csv_paths, headers

# A file named YYYY-MM-*.csv, or a part file inside a folder so named (as
# Spark writes a "file").
NAME_MONTH = r"/(\d{4})-(\d{2})[^/]*\.csv(?:/[^/]+)?$"
FOLDER_MONTH = r"ym=(\d{4})(\d{2})/"
VALUE_TYPES = {"departement": T.StringType(), "code_insee": T.StringType(),
               "temperature": T.DoubleType(), "ensoleillement": T.DoubleType()}


@dataclass
class MonthlyFiles:
    """Rows loaded, and the months skipped with the reason."""
    rows: DataFrame
    skipped: DataFrame


def _month_of(path: str) -> tuple[int, int] | None:
    for pattern in (FOLDER_MONTH, NAME_MONTH):
        m = re.search(pattern, path)
        if m:
            return int(m.group(1)), int(m.group(2))
    return None


def scan_monthly_files(spark: SparkSession, folder: str, year: int) -> MonthlyFiles:
    """Load the monthly files of ``year`` found in ``folder``.

    Months without a file and files without a ``date`` column are reported
    in ``skipped`` (annee, mois, raison) and give no rows.  Output columns:
    date (first of the file's month), departement, code_insee, temperature,
    ensoleillement, ym.
    """
    by_month: dict[int, list[str]] = {}
    for path in csv_paths(spark, folder):
        ym = _month_of(path)
        if ym and ym[0] == year:
            by_month.setdefault(ym[1], []).append(path)
    names = headers(spark, [p for m in sorted(by_month) for p in by_month[m]])
    skipped = [(year, m, "absent") for m in range(1, 13) if m not in by_month]
    skipped += [(year, m, "no_date_column") for m, paths in sorted(by_month.items())
                for p in paths if "date" not in names[p]]
    parts = []
    for raw in by_header(spark, {p: header for p, header in names.items() if "date" in header}):
        name = F.col("_metadata.file_path")
        in_folder = F.regexp_extract(name, FOLDER_MONTH, 1) != ""
        y = F.when(in_folder, F.regexp_extract(name, FOLDER_MONTH, 1)).otherwise(
            F.regexp_extract(name, NAME_MONTH, 1))
        m = F.when(in_folder, F.regexp_extract(name, FOLDER_MONTH, 2)).otherwise(
            F.regexp_extract(name, NAME_MONTH, 2))
        values = [(F.col(c).try_cast(t) if c in raw.columns else F.lit(None).cast(t)).alias(c)
                  for c, t in VALUE_TYPES.items()]
        parts.append(raw.select(F.make_date(y.cast("int"), m.cast("int"), F.lit(1)).alias("date"),
                                *values, F.concat(y, m).alias("ym")))
    schema = T.StructType([T.StructField("date", T.DateType())]
                          + [T.StructField(c, t) for c, t in VALUE_TYPES.items()]
                          + [T.StructField("ym", T.StringType())])
    rows = spark.createDataFrame([], schema)
    for part in parts:
        rows = rows.unionByName(part)
    for y, m, reason in skipped:
        logging.getLogger(__name__).warning("monthly file %04d-%02d skipped: %s", y, m, reason)
    report = spark.createDataFrame(skipped, "annee int, mois int, raison string")
    return MonthlyFiles(rows, report)
