"""Streams over landed weather answers.

``reject_counts`` counts unusable answers per department and reason; an
attempt seen again (a copy) is not counted again.  ``station_monthly_state``
keeps, per station and year, the usable answer fetched last as 12 monthly
means: the state holds one small row per station-year, never the daily
arrays, and a late re-fetch replaces an earlier answer only when it was
fetched later.  Both use update mode into the change-log sink, with a
checkpoint so a restart resumes without losing or doubling answers.

No watermark is used: answers arrive in any order and a late re-fetch must
still count, so state is kept per key (RocksDB keeps it on disk).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from heatcast.operators.responses import mean_from_micro, micro_units, reject_reason
from heatcast.schemas import RESPONSE_SCHEMA
from heatcast.streaming.changelog import batch_writer, latest_rows

MONTHLY_SCHEMA = ("code_insee string, annee int, departement string, date date, "
                  "temperature double, ensoleillement double")


def read_response_stream(spark: SparkSession, folder: str, pattern: str = "meteo_reponses*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Answers landing in ``folder`` as Parquet files, or folders of part files, whose name matches ``pattern``."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{pattern}")


def reject_counts(stream: DataFrame) -> DataFrame:
    """Running count of distinct rejected attempts per (departement, reason)."""
    rejects = (stream.select("fetch_id", "departement", reject_reason().alias("reason"))
               .filter(F.col("reason").isNotNull())
               .dropDuplicates(["fetch_id"]))
    return rejects.groupBy("departement", "reason").agg(F.count("*").alias("rejets"))


# Each day once: its month and its values as micro-units.
DAYS_SQL = f"""transform(arrays_zip(d, t, s), x -> named_struct(
    'm', trunc(try_cast(x.d AS DATE), 'MM'),
    't', {micro_units('x.t')},
    's', {micro_units('x.s')}))"""

# Then per month present: exact sums and counts, and the rounded means.
# ``{days}`` is the column holding the array built by DAYS_SQL.
MONTHLY_MEANS_SQL = f"""transform(
    filter(array_distinct(transform({{days}}, x -> x.m)), m -> m IS NOT NULL),
    m -> aggregate(
        filter({{days}}, x -> x.m = m),
        named_struct('ts', 0L, 'tn', 0L, 'ss', 0L, 'sn', 0L),
        (acc, x) -> named_struct(
            'ts', acc.ts + coalesce(x.t, 0L), 'tn', acc.tn + IF(x.t IS NULL, 0L, 1L),
            'ss', acc.ss + coalesce(x.s, 0L), 'sn', acc.sn + IF(x.s IS NULL, 0L, 1L)),
        acc -> named_struct(
            'date', m,
            'temperature', {mean_from_micro('acc.ts', 'acc.tn')},
            'ensoleillement', {mean_from_micro('acc.ss', 'acc.sn')})))"""


def monthly_means(days: str = "j") -> Column:
    """Per-answer monthly means from the array column ``days`` built by ``DAYS_SQL``.

    Works inside one row (no shuffle), with the same exact sums and rounding
    as the batch computation, so both give the same values.
    """
    return F.expr(MONTHLY_MEANS_SQL.format(days=days))


def station_monthly_state(stream: DataFrame) -> DataFrame:
    """Per (code_insee, annee): the latest usable answer's monthly means."""
    usable = (stream.filter(reject_reason().isNull())
              .select("code_insee", "annee", "departement", "fetched_at", "fetch_id",
                      F.col("body.daily.time").alias("d"), F.col("body.daily.temperature_2m_mean").alias("t"),
                      F.col("body.daily.sunshine_duration").alias("s"))
              .select("code_insee", "annee", "departement", "fetched_at", "fetch_id",
                      F.expr(DAYS_SQL).alias("j"))
              .select("code_insee", "annee", "departement", "fetched_at", "fetch_id",
                      monthly_means("j").alias("mois")))
    return (usable.groupBy("code_insee", "annee")
            .agg(F.max_by(F.struct("departement", "mois"), F.struct("fetched_at", "fetch_id")).alias("r"))
            .select("code_insee", "annee", F.col("r.departement").alias("departement"),
                    F.col("r.mois").alias("mois")))


def start(df: DataFrame, out_dir: str, name: str, available_now: bool = True):
    """Run an update-mode aggregation into the change log ``out_dir/<name>``."""
    writer = (df.writeStream.outputMode("update")
              .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
              .foreachBatch(batch_writer(f"{out_dir}/{name}")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_reject_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Reject counts as of the last committed micro-batch."""
    return latest_rows(spark, f"{out_dir}/rejets", ["departement", "reason"],
                       "departement string, reason string, rejets bigint")


def current_station_monthly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Station monthly weather as of the last committed micro-batch."""
    state = latest_rows(spark, f"{out_dir}/mensuel", ["code_insee", "annee"],
                        "code_insee string, annee int, departement string, "
                        "mois array<struct<date:date,temperature:double,ensoleillement:double>>")
    return state.select("departement", "code_insee", F.inline("mois")).select(
        "departement", "code_insee", "date", "temperature", "ensoleillement")


def run_reject_counts(spark: SparkSession, folder: str, out_dir: str, **read_options) -> DataFrame:
    """Process every answer landed in ``folder`` and return the reject counts."""
    q = start(reject_counts(read_response_stream(spark, folder, **read_options)), out_dir, "rejets")
    q.awaitTermination()
    return current_reject_counts(spark, out_dir)


def run_station_monthly(spark: SparkSession, folder: str, out_dir: str, **read_options) -> DataFrame:
    """Process every answer landed in ``folder`` and return station monthly weather."""
    q = start(station_monthly_state(read_response_stream(spark, folder, **read_options)), out_dir, "mensuel")
    q.awaitTermination()
    return current_station_monthly(spark, out_dir)
