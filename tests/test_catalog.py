"""Every catalogued job is documented and declares a parseable output schema."""

from __future__ import annotations

from pyspark.sql.types import _parse_datatype_string

from heatcast.plans.catalog import JOBS


def test_jobs_are_documented(spark):
    for name, (job, schema) in JOBS.items():
        assert job.__doc__ and job.__doc__.strip(), name
        assert _parse_datatype_string(schema).fields, name
