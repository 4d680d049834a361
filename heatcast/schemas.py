"""Declared schemas and column names shared by sources, operators and sinks."""

from __future__ import annotations

from pyspark.sql import types as T

# Clean consumption columns and the export fields they come from.  The clean
# names are what every downstream table uses; the raw names are the landed
# export's fields.
CLEAN_FROM_RAW = {
    "annee": "annee",
    "code_departement": "code_departement",
    "part_thermosensible": "part_thermosensible",
    "thermosensibilite_totale_kWh_DJU": "thermosensibilite_totale",
    "conso_usages_thermosensibles_MWh": "conso_thermosensible",
    "conso_usages_non_thermosensibles_MWh": "conso_non_thermosensible",
    "dju_a_tr": "dju_a_tr",
}

CLEAN_SCHEMA = T.StructType([
    T.StructField("annee", T.IntegerType()),
    T.StructField("code_departement", T.StringType()),
    T.StructField("part_thermosensible", T.DoubleType()),
    T.StructField("thermosensibilite_totale_kWh_DJU", T.DoubleType()),
    T.StructField("conso_usages_thermosensibles_MWh", T.DoubleType()),
    T.StructField("conso_usages_non_thermosensibles_MWh", T.DoubleType()),
    T.StructField("dju_a_tr", T.DoubleType()),
])

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]
CLEAN_MEASURES = CLEAN_COLUMNS[2:]

# Headers of the published semicolon-separated export, mapped to the landed
# field names.  Two spaces before "usages" are part of the published headers.
EXPORT_HEADERS = {
    "Année": "annee",
    "Nom Département": "nom_departement",
    "Code Département": "code_departement",
    "CODE GRAND SECTEUR": "grand_secteur",
    "CODE CATEGORIE CONSOMMATION": "categorie_consommation",
    "Conso totale (MWh)": "conso_totale",
    "Part thermosensible (%)": "part_thermosensible",
    "Thermosensibilité totale (kWh/DJU)": "thermosensibilite_totale",
    "Nombre d'habitants": "nombre_habitants",
    "Conso totale  usages thermosensibles (MWh)": "conso_thermosensible",
    "Conso totale  usages non thermosensibles (MWh)": "conso_non_thermosensible",
    "Thermosensibilité moyenne (kWh/DJU)": "thermosensibilite_moyenne",
    "Taux de chauffage électrique": "taux_chauffage_electrique",
    "DJU à TR": "dju_a_tr",
    "Conso totale corrigée de l'aléa climatique  usages thermosensibles (MWh)":
        "conso_thermosensible_corrigee",
}

# The two yearly trends fitted per department: measure name -> suffix used
# in the wide models table.
SENSITIVITY = "thermosensibilite_totale_kWh_DJU"
BASE_LOAD = "conso_usages_non_thermosensibles_MWh"
MODEL_SUFFIX = {SENSITIVITY: "thermosensibility", BASE_LOAD: "non_thermosensible"}

MODELS_SCHEMA = T.StructType(
    [T.StructField("code_departement", T.StringType())]
    + [T.StructField(f"{stat}_{suffix}", T.LongType() if stat == "n" else T.DoubleType())
       for suffix in ("thermosensibility", "non_thermosensible")
       for stat in ("a_slope", "b_intercept", "r2", "n")]
)

DAILY_SCHEMA = T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("temperature_2m_mean", T.ArrayType(T.DoubleType())),
    T.StructField("sunshine_duration", T.ArrayType(T.DoubleType())),
])

# A weather-archive answer as parsed from its JSON body.
BODY_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("daily", DAILY_SCHEMA),
])

# One landed request attempt.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("departement", T.StringType()),
    T.StructField("code_insee", T.StringType()),
    T.StructField("annee", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", BODY_SCHEMA),
])

# Stored monthly weather, partitioned by ym = yyyyMM.
WEATHER_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("departement", T.StringType()),
    T.StructField("code_insee", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("ensoleillement", T.DoubleType()),
    T.StructField("ym", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

WEATHER_COLUMNS = ["date", "departement", "code_insee", "temperature", "ensoleillement", "ym"]

COMMUNES_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("nom", T.StringType()),
    T.StructField("departement", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("population", T.LongType()),
    T.StructField("centre", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
    T.StructField("fetched_at", T.TimestampType()),
])

# The landed export keeps every field as text, in the export's order.
CONSUMPTION_RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in EXPORT_HEADERS.values()])

DEPARTMENTS_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("nom", T.StringType()),
    T.StructField("geometry", T.StringType()),
])

THRESHOLDS_SCHEMA = T.StructType([
    T.StructField("departement", T.StringType()),
    T.StructField("seuil", T.DoubleType()),
])

# Declared schema of each landed table, by table name.
LANDED_SCHEMAS = {
    "communes": COMMUNES_SCHEMA,
    "meteo_reponses": RESPONSE_SCHEMA,
    "meteo_mensuelle": WEATHER_SCHEMA,
    "conso_departements": CONSUMPTION_RAW_SCHEMA,
    "departements": DEPARTMENTS_SCHEMA,
    "seuils_chauffage": THRESHOLDS_SCHEMA,
}

# Heating threshold used for a department the threshold table does not list.
DEFAULT_THRESHOLD = 16.0
