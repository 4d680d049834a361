"""Vector search and revisit resolution on small made-up rows."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import functions as F

from heatcast.llm.revisits import resolve_revisits
from heatcast.llm.vector_search import search


def test_search_finds_most_true_neighbours(spark):
    points = np.random.default_rng(1).normal(size=(1500, 12)).astype(np.float32).tolist()
    points[7] = points[8] = points[100]
    odd = [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] * 12), (5003, [None] * 12), (None, points[0])]
    df = spark.createDataFrame([*enumerate(points), *odd], "vec_id long, embedding array<float>")
    found = search(df, F.col("vec_id") % 100 == 0).collect()
    data, hits = np.array(points, np.float64), 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        true = np.lexsort((np.arange(1500), distance))[:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert len(own) == 10 and np.allclose([distance[r.vec_id] for r in own], [r.score for r in own], atol=1e-12)
        hits += len({r.vec_id for r in own} & set(true.tolist()))
    assert hits / 150 >= 0.9
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 100), key=lambda r: r["rank"])[:2]] == [7, 8]
    assert search(df.where("false"), F.lit(True)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda minutes: datetime.datetime(2024, 1, 1) + datetime.timedelta(minutes=minutes)
    page, other = "http://Site.example:80/a#x", "http://site.example/a"
    rows = [(1, "response", page, at(0), {"ETag": '"a"', "Content-Type": "text/html", "Age": "1"}, "old"),
            (2, "response", other, at(90), {"ETag": '"b"', "Content-Type": "text/html"}, "new"),
            (3, "revisit", other, at(60), {"etag": 'W/"a"', "age": "2", "content-type": "text/plain"}, None),
            (4, "revisit", page, at(95), {"ETag": '"b"'}, None), (5, "revisit", page, at(200), {"ETag": '"a"'}, None),
            (6, "revisit", other, at(0), {}, None), (7, "revisit", None, at(5), {}, None), (8, "revisit", other, at(99), None, None)]
    df = spark.createDataFrame(rows, "record_id long, record_type string, url string, fetched_at timestamp, "
                                     "headers map<string,string>, body string")
    got = {r.record_id: (r.outcome, r.response_id, r.body) for r in resolve_revisits(df).collect()}
    assert got == {3: ("resolved", 1, "old"), 4: ("resolved", 2, "new"), 5: ("changed", 2, None), 6: ("missing", None, None),
                   8: ("changed", 2, None)}
    twice = resolve_revisits(df.union(df.where("record_type = 'response'"))).collect()
    assert sorted(r.record_id for r in twice) == sorted(got)
    headers = resolve_revisits(df).where("record_id = 3").first().headers
    assert headers == {"etag": 'W/"a"', "age": "2", "content-type": "text/html"}
