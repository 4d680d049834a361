"""Raw service formats: commune lists, weather-archive answers and department GeoJSON.

Landed tables are normally Parquet; these readers turn the services' JSON
into the same shapes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from heatcast.schemas import BODY_SCHEMA

COMMUNE_LIST_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("nom", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("centre", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
]))

# The department code in a commune list's path: communes-2A.json, or any file in a folder departement=2A.
DEPARTMENT_IN_NAME = r"(?:departement=([0-9AB]{2,3})/[^/]*|([0-9AB]{2,3})\.json)$"

# An attempt as landed from the weather archive: whom it was for, when it was answered, and the answer's text.
LANDED_ANSWER_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("departement", T.StringType()),
    T.StructField("code_insee", T.StringType()),
    T.StructField("annee", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reponse", T.StringType()),
    T.StructField("_ligne", T.StringType()),
])


def read_commune_lists(spark: SparkSession, path: str) -> DataFrame:
    """Commune lists, one JSON array per department file, in the service's order.

    Each file is one department's answer; ``pos`` is a commune's position in
    it and the department comes from the file's name or folder.  Text that is no such list gives no communes.
    """
    name = F.col("_metadata.file_path")
    files = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(path).select(
        F.concat(F.regexp_extract(name, DEPARTMENT_IN_NAME, 1),
                 F.regexp_extract(name, DEPARTMENT_IN_NAME, 2)).alias("departement"),
        F.from_json("value", COMMUNE_LIST_SCHEMA).alias("communes"))
    rows = files.select("departement", F.posexplode("communes").alias("pos", "c"))
    return rows.select(F.col("c.code").alias("code"), F.col("c.nom").alias("nom"), "departement",
                       F.col("pos").cast("bigint").alias("pos"), F.col("c.population").alias("population"),
                       F.col("c.centre").alias("centre"))


def read_weather_answers(spark: SparkSession, path: str) -> DataFrame:
    """Weather-archive answer bodies, one JSON document per line, with the declared body schema."""
    return spark.read.schema(BODY_SCHEMA).json(path)


def parsed_answer(text: str) -> Column:
    """The answer body in a text column, or null where the text is not one JSON object."""
    checked = T.StructType([*BODY_SCHEMA.fields, T.StructField("_unread", T.StringType())])
    body = F.from_json(text, checked, {"columnNameOfCorruptRecord": "_unread"})
    fields = [body.getField(f.name).alias(f.name) for f in BODY_SCHEMA.fields]
    # A body with a field of another type is still an object; only text that fails to parse at all is not.
    whole = body.getField("_unread").isNull() | F.coalesce(
        F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT"), F.lit(False))
    return F.when((F.trim(text) != "") & whole, F.struct(*fields))


def read_landed_answers(spark: SparkSession, path: str) -> DataFrame:
    """Landed weather answers from JSON lines, one attempt each, in the shape of the landed answers' table.

    A line has fetch_id, departement, code_insee, annee, fetched_at and ``reponse``, the answer's text as it came.
    Text that is not a JSON object (an error page, a list, nothing at all) leaves ``body`` null and is kept in
    ``error``, so one broken answer never stops a load and can be looked at later.  So is a line that cannot be read.
    """
    lines = spark.read.schema(LANDED_ANSWER_SCHEMA).json(path, columnNameOfCorruptRecord="_ligne")
    landed = lines.withColumn("body", parsed_answer("reponse"))
    return landed.select("fetch_id", "departement", "code_insee", "annee", "fetched_at",
                         F.when(F.col("body").isNull(), F.coalesce("reponse", "_ligne")).alias("error"), "body")


def read_features(spark: SparkSession, path: str, properties: T.StructType) -> DataFrame:
    """One row per feature of GeoJSON FeatureCollections: the given properties, and the geometry's own text."""
    feature = T.StructType([T.StructField("properties", properties), T.StructField("geometry", T.StringType())])
    document = T.StructType([T.StructField("features", T.ArrayType(feature))])
    features = spark.read.option("multiLine", True).schema(document).json(path).select(F.inline("features"))
    return features.select("properties.*", "geometry")


def read_department_geojson(spark: SparkSession, path: str) -> DataFrame:
    """(code, nom, geometry) of every department shape."""
    return read_features(spark, path, T.StructType([T.StructField("code", T.StringType()),
                                                    T.StructField("nom", T.StringType())]))
