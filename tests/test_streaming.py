"""Streams over answers arriving in several files and batches equal the batch results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from heatcast.operators import responses as rs
from heatcast.sources.tables import read_table
from heatcast.streaming import responses as srs
from tests.conftest import compare_rows, rows_of


def land_in_parts(spark, data_dir, folder, parts, seed):
    """Land the answers as ``parts`` single files in a shuffled order, every row of part 0 twice."""
    answers = read_table(spark, data_dir, "meteo_reponses").withColumn("_p", (F.rand(seed) * parts).cast("int"))
    scratch = tempfile.mkdtemp(prefix="heatcast-parts-")
    names = []
    for p in range(parts):
        chunk = answers.filter(F.col("_p") == p).drop("_p")
        if p == 0:
            chunk = chunk.unionByName(chunk)
        written = os.path.join(scratch, str(p))
        chunk.coalesce(1).write.parquet(written)
        part = next(n for n in os.listdir(written) if n.endswith(".parquet"))
        name = f"meteo_reponses_{(p * 7919) % 1000:03d}_{p}.parquet"
        os.rename(os.path.join(written, part), os.path.join(folder, name))
        names.append(name)
    return names


def test_station_monthly_stream_equals_batch(spark, odd):
    folder = tempfile.mkdtemp(prefix="heatcast-stream-")
    out = tempfile.mkdtemp(prefix="heatcast-stream-out-")
    land_in_parts(spark, odd, folder, 4, seed=3)
    got = srs.run_station_monthly(spark, folder, out, pattern="*.parquet", max_files_per_trigger=1)
    want = rs.station_monthly(read_table(spark, odd, "meteo_reponses")).select(
        "departement", "code_insee", "date", "temperature", "ensoleillement")
    assert not compare_rows(rows_of(got.toPandas()), rows_of(want.toPandas()))


def test_stream_restart_neither_loses_nor_doubles(spark, sf001):
    landing = tempfile.mkdtemp(prefix="heatcast-landing-")
    staging = tempfile.mkdtemp(prefix="heatcast-staging-")
    out = tempfile.mkdtemp(prefix="heatcast-restart-")
    land_in_parts(spark, sf001, staging, 4, seed=11)
    parts = sorted(os.listdir(staging))
    for name in parts[:2]:
        os.rename(os.path.join(staging, name), os.path.join(landing, name))
    srs.run_reject_counts(spark, landing, out, pattern="*.parquet")
    srs.run_station_monthly(spark, landing, out, pattern="*.parquet")
    for name in parts[2:]:
        os.rename(os.path.join(staging, name), os.path.join(landing, name))
    rejects = srs.run_reject_counts(spark, landing, out, pattern="*.parquet")
    monthly = srs.run_station_monthly(spark, landing, out, pattern="*.parquet")
    answers = read_table(spark, sf001, "meteo_reponses")
    want_rejects = (rs.rejected(answers).groupBy("departement", "reason")
                    .agg(F.count("*").alias("rejets")))
    assert not compare_rows(rows_of(rejects.toPandas()), rows_of(want_rejects.toPandas()))
    want_monthly = rs.station_monthly(answers).select("departement", "code_insee", "date", "temperature",
                                                      "ensoleillement")
    assert not compare_rows(rows_of(monthly.toPandas()), rows_of(want_monthly.toPandas()))


def test_registered_streams_read_a_folder_of_part_files(spark, odd, tmp_path):
    from heatcast.plans import streaming_jobs
    read_table(spark, odd, "meteo_reponses").repartition(3).write.parquet(str(tmp_path / "meteo_reponses.parquet"))
    for job in (streaming_jobs.payload_reject_stream, streaming_jobs.weather_payload_stream):
        problems = compare_rows(rows_of(job(spark, str(tmp_path)).toPandas()), rows_of(job(spark, odd).toPandas()))
        assert not problems, problems
