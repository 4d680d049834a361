"""Each job against an independent DuckDB statement of its result.

Runs on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest
from pyspark.sql.types import _parse_datatype_string

from heatcast.plans import sql_names, sql_text
from heatcast.plans.catalog import JOBS
from tests.conftest import compare_rows, duck, rows_of

NAMES = [n for n in sql_names() if n in JOBS]
# Jobs whose rows come in a promised order: (sort columns, descending).
ORDERED = {
    "annual_consumption_twh": (["annee"], True),
    "year_comparison": (["annee", "mois"], False),
    "department_weather_window": (["date", "code_insee"], False),
}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder, sf001, odd):
    data_dir = sf001 if folder == "sf0.01" else odd
    job, schema = JOBS[name]
    df = job(spark, data_dir)
    assert df.schema.simpleString() == _parse_datatype_string(schema).simpleString()
    pdf = df.toPandas()
    got = rows_of(pdf)
    want = rows_of(duck(data_dir).execute(sql_text(name)).df())
    problems = compare_rows(got, want)
    assert not problems, "\n".join(problems)
    if name in ORDERED:
        cols, descending = ORDERED[name]
        keys = list(pdf[cols].itertuples(index=False, name=None))
        assert keys == sorted(keys, reverse=descending)
