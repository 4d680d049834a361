"""Jobs over the consumption export: cleaning, trends, models and roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from heatcast.operators import consumption as ops
from heatcast.operators import trends as tr
from heatcast.schemas import CLEAN_SCHEMA, MODELS_SCHEMA
from heatcast.session import run_dir
from heatcast.sinks import publish, published, store_of, write_csv
from heatcast.sources.consumption import read_landed_consumption


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential rows of the landed export, typed and with padded codes."""
    return ops.clean_consumption(read_landed_consumption(spark, data_dir))


def models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-department models fitted from the landed export (both fits required)."""
    return tr.fit_models(clean_rows(spark, data_dir))


def consumption_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the export and publish it as the consumption table, replacing the former one."""
    return publish(clean_rows(spark, data_dir), f"{out_dir or store_of(spark, data_dir)}/consommation")


def publish_consumption(raw: DataFrame, store: str) -> tuple[DataFrame, DataFrame]:
    """Publish the cleaned rows of a raw export and the models fitted from them; return both tables.

    The models table is replaced only when at least one department has a
    sensitivity fit and at least one has a base-load fit; otherwise the
    previous models stay and are returned (empty if there were none).  The
    fits read the published table back, which also cuts the lineage.
    """
    clean = publish(ops.clean_consumption(raw), f"{store}/consommation")
    counts = tr.fit_counts(clean).first()
    if counts["thermosensibility"] > 0 and counts["non_thermosensible"] > 0:
        return clean, publish(tr.fit_models(clean), f"{store}/modeles")
    return clean, published(raw.sparkSession, f"{store}/modeles", MODELS_SCHEMA)


def consumption_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and publish the consumption table, then fit and publish the models.

    An export that cannot be fitted leaves the previous models in place.
    """
    return publish_consumption(read_landed_consumption(spark, data_dir), out_dir or store_of(spark, data_dir))[1]


def consumption_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean rows as ';'-separated UTF-8 text with a header, and read them back."""
    out_dir = out_dir or run_dir(spark, "consumption_csv_export")
    path = f"{out_dir}/consommation_csv"
    write_csv(clean_rows(spark, data_dir), path, sep=";")
    back = spark.read.option("header", True).option("sep", ";").option("encoding", "UTF-8").csv(path)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_SCHEMA.fields])


def department_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly trend of sensitivity and base load per department (long form)."""
    return tr.department_trends(clean_rows(spark, data_dir))


def trends_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments ranked by sensitivity trend, steepest rise first."""
    return tr.trends_ranked(tr.department_trends(clean_rows(spark, data_dir)))


def extreme_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two steepest rising and two steepest falling sensitivity trends."""
    return tr.extreme_trends(tr.department_trends(clean_rows(spark, data_dir)))


def trend_line_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted beside observed values per department, measure and chart year."""
    clean = clean_rows(spark, data_dir)
    return tr.trend_line_series(clean, tr.department_trends(clean))


def annual_consumption_twh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential consumption per year in TWh, newest year first."""
    return ops.annual_consumption_twh(clean_rows(spark, data_dir))


def consumption_row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row with heating plus base consumption."""
    return ops.row_totals(clean_rows(spark, data_dir))


def department_history(spark: SparkSession, data_dir: str, department: str = "59") -> DataFrame:
    """One department's yearly consumption in long form."""
    return ops.department_history(clean_rows(spark, data_dir), department)


def mean_base_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical mean monthly base load per department."""
    return ops.mean_base_load(clean_rows(spark, data_dir))


def mean_heating_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall mean weather-dependent share."""
    return ops.mean_heating_share(read_landed_consumption(spark, data_dir))


def metric_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global bounds of heating sensitivity, plain and widened by 5%."""
    return ops.metric_bounds(clean_rows(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First clean rows in a stable order."""
    return ops.preview_rows(clean_rows(spark, data_dir), n)
