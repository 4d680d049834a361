"""Fetching daily weather from the weather-archive service on executors.

Each request row (one station and year) is fetched up to ``max_attempts``
times until a usable answer arrives; every attempt is landed, failures
included, so nothing is lost and a failed station never fails the run.  The
request table is spread over ``partitions`` tasks, which bounds how many
requests run at once; within a task calls are paced by ``pause_s``.

Answers are returned as JSON text and parsed in the JVM with the declared
body schema; the text is kept (``raw_body``) only for answers that fail to
parse, so a malformed answer is never lost.  Attempt ids are a hash of (run, station, year, attempt), so a
task re-run after a lost executor produces the same ids; landing through
Spark's writer commits one attempt's output per task.

The transport is any picklable callable ``transport(params) -> (status,
text, error)``; the default performs an HTTP GET.  Tests pass a stand-in.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from heatcast.schemas import BODY_SCHEMA

ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"
LANDED_SCHEMA = ("fetch_id bigint, departement string, code_insee string, annee int, attempt int, "
                 "fetched_at timestamp, http_status bigint, error string, body_json string")

Transport = Callable[[dict], tuple]


def http_transport(url: str = ARCHIVE_URL, timeout_s: float = 60.0) -> Transport:
    """A transport performing ``GET url?params`` with a timeout."""
    def get(params: dict):
        full = f"{url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(full, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, f"{exc.code} {exc.reason}: {exc.read().decode('utf-8', 'replace')}"
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"
    return get


def answer_is_usable(text: str | None) -> bool:
    """Whether an answer passes validation: daily arrays of one length, with some temperature (else retry)."""
    try:
        answer = json.loads(text or "null")
    except ValueError:
        return False
    daily = answer.get("daily") if isinstance(answer, dict) else None
    if not isinstance(daily, dict):
        return False
    series = [daily.get(name) for name in ("time", "temperature_2m_mean", "sunshine_duration")]
    return (all(isinstance(values, list) for values in series) and len({len(values) for values in series}) == 1
            and any(t is not None for t in series[1]))


def _attempt_id(run_id: str, code: str, year: int, attempt: int) -> int:
    import xxhash
    return xxhash.xxh64_intdigest(f"{run_id}|{code}|{year}|{attempt}") & 0x7FFFFFFFFFFFFFFF


def _fetch_partition(transport: Transport, run_id: str, max_attempts: int, pause_s: float,
                     retry_pause_s: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for req in batch.itertuples(index=False):
                out = []
                year = int(str(req.start_date)[:4])
                params = {"latitude": req.latitude, "longitude": req.longitude,
                          "start_date": req.start_date, "end_date": req.end_date,
                          "daily": req.daily, "timezone": req.timezone}
                for attempt in range(1, max_attempts + 1):
                    status, text, error = transport(params)
                    ok = status == 200 and answer_is_usable(text)
                    if status == 200 and not ok and error is None:
                        error = "unusable answer"
                    out.append({"fetch_id": _attempt_id(run_id, req.code_insee, year, attempt),
                                "departement": req.departement, "code_insee": req.code_insee,
                                "annee": year, "attempt": attempt,
                                "fetched_at": pd.Timestamp.now(tz="UTC"),
                                "http_status": status, "error": error,
                                "body_json": text if status == 200 else None})
                    if ok:
                        break
                    if attempt < max_attempts and retry_pause_s:
                        time.sleep(retry_pause_s)
                yield pd.DataFrame(out, columns=[f.split()[0] for f in LANDED_SCHEMA.split(", ")]).astype(
                    {"http_status": "Int64", "attempt": "int32", "annee": "int32"})
                if pause_s:
                    time.sleep(pause_s)
    return run


def fetch_with_retry(requests: DataFrame, transport: Transport | None = None, run_id: str | None = None,
                     max_attempts: int = 3, pause_s: float = 3.0, retry_pause_s: float = 5.0,
                     partitions: int = 4) -> DataFrame:
    """Fetch every request row and return one landed row per attempt.

    ``requests`` has departement, code_insee, latitude, longitude,
    start_date, end_date, daily and timezone.  The result has the landed
    answers' schema (body parsed into a struct) plus ``raw_body``.
    """
    transport = transport or http_transport()
    run_id = run_id or time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    raw = requests.repartition(partitions).mapInPandas(
        _fetch_partition(transport, run_id, max_attempts, pause_s, retry_pause_s), LANDED_SCHEMA)
    with_corrupt = T.StructType(BODY_SCHEMA.fields + [T.StructField("_corrupt", T.StringType())])
    parsed = raw.withColumn("p", F.from_json("body_json", with_corrupt,
                                             {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}))
    ok = F.col("p").isNotNull() & F.col("p._corrupt").isNull()
    body = F.when(ok, F.struct(*[F.col(f"p.{f.name}").alias(f.name) for f in BODY_SCHEMA.fields]))
    return parsed.select("fetch_id", "departement", "code_insee", "annee", "attempt", "fetched_at",
                         "http_status", "error", body.alias("body"),
                         F.when(F.col("body_json").isNotNull() & ~ok, F.col("body_json")).alias("raw_body"))


def land(answers: DataFrame, path: str) -> None:
    """Append landed attempts to the Parquet table at ``path``."""
    answers.write.mode("append").parquet(path)
