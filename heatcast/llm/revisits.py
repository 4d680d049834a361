"""Resolution of not-modified revisits in web archives.

A crawler that is told "304 Not Modified" stores a revisit record without a body.  Each revisit takes the body of the
latest earlier full response to the same canonical URL, provided that its validators agree: an entity tag where both
records have one, else the date of last modification.  Headers of the revisit update those of the response, except
those that describe the stored body.

The as-of join sorts by URL and hour: the last response of each hour is carried to later hours, so a URL that fills
much of the archive is spread over its hours.

Records without URL, time or type stay out.  A revisit without an earlier response is ``missing``; one whose validators
differ, or that shares none with the response, is ``changed``; neither gets a body.  A response at the same moment does
not count as earlier.  Of responses at one moment the one with the largest id counts.  A response that stands twice counts once; repeated revisits are resolved
one by one.  Extra columns are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body or one connection; a revisit never replaces them.
KEPT_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """URL with lower-case scheme and host, and without default port, fragment or an empty path."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    given = F.regexp_extract(plain, "^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1)
    front = F.regexp_replace(F.regexp_replace(F.lower(given), "^(http://.*):80$", "$1"), "^(https://.*):443$", "$1")
    path = F.substr(plain, F.length(given) + 1)
    return F.concat(front, F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)))


def lower_names(headers: Column) -> Column:
    """Headers under lower-case names; of names that differ only in case the last counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    value = lambda name: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == name), -1)["value"]
    return F.map_from_arrays(names, F.transform(names, value))


def validators_agree(old: Column, new: Column) -> Column:
    """Whether a response and a revisit speak of the same content; null when they have no validator in common."""
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    return F.coalesce(tag(old) == tag(new), old["last-modified"] == new["last-modified"])


def merged_headers(old: Column, new: Column) -> Column:
    """The response's headers, updated by those of the revisit that may change."""
    update = F.map_filter(new, lambda name, _: ~name.isin(KEPT_HEADERS))
    return F.map_concat(F.map_filter(old, lambda name, _: ~F.map_contains_key(update, name)), update)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit as (record_id, url, fetched_at, outcome, response_id, headers, body).

    ``records`` has record_id, record_type (``response`` or ``revisit``), url, fetched_at, headers and body.
    """
    usable = (records.where("url is not null and fetched_at is not null and record_type in ('response', 'revisit')")
              .select("record_id", "record_type", "url", "fetched_at", canonical_url(F.col("url")).alias("site"),
                      lower_names(F.col("headers")).alias("headers"), F.date_trunc("hour", "fetched_at").alias("hour")))
    # The latest response is the largest by time and id; its headers and body come by id.
    key = F.when(F.col("record_type") == "response", F.struct("fetched_at", "record_id"))
    hours = usable.groupBy("site", "hour").agg(F.max(key).alias("latest"))
    earlier = Window.partitionBy("site").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("site", "hour", F.max("latest").over(earlier).alias("carried"))
    seconds = Window.partitionBy("site", "hour").orderBy(F.unix_micros("fetched_at")).rangeBetween(Window.unboundedPreceding, -1)
    revisits = (usable.withColumn("inside", F.max(key).over(seconds)).where("record_type = 'revisit'")
                .join(carried, ["site", "hour"], "left")
                .select("record_id", "url", "fetched_at", "headers", F.coalesce("inside", "carried")["record_id"].alias("response_id")))
    responses = (records.where("record_type = 'response'")
                 .select(F.col("record_id").alias("response_id"), lower_names(F.col("headers")).alias("old"), "body")
                 .groupBy("response_id").agg(F.first("old").alias("old"), F.first("body").alias("body")))
    agree = F.coalesce(validators_agree(F.col("old"), F.col("headers")), F.lit(False))
    outcome = F.when(F.col("response_id").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    return (revisits.join(responses, "response_id", "left").withColumn("outcome", outcome)
            .select("record_id", "url", "fetched_at", "outcome", "response_id",
                    F.when(agree, merged_headers(F.col("old"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
                    F.when(agree, F.col("body")).alias("body")))
