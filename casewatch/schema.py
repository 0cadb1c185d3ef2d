"""Column names, types and fixed vocabularies of the case-surveillance data model.

The feed arrives as text with Spanish header names; the case table is typed and
uses English names. Everything downstream (marts, rankings, checks) reads the
case table, so this module is the single place that defines both shapes.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header names of a delivered feed file, in the order the sender normally writes them.
RAW_COLUMNS = (
    "departamento",
    "provincia",
    "distrito",
    "localidad",
    "enfermedad",
    "ano",
    "semana",
    "diagnostic",
    "diresa",
    "ubigeo",
    "localcod",
    "edad",
    "tipo_edad",
    "sexo",
)

# Feed header name -> case table name; `ubigeo` keeps its name.
RAW_TO_CLEAN = {
    "departamento": "department",
    "provincia": "province",
    "distrito": "district",
    "localidad": "locality",
    "enfermedad": "disease",
    "ano": "year",
    "semana": "epidemiological_week",
    "diagnostic": "diagnosis_code",
    "diresa": "diresa_code",
    "localcod": "locality_code",
    "edad": "age_value",
    "tipo_edad": "age_unit",
    "sexo": "sex",
}

# The fourteen source fields every delivered file must carry, by their clean name.
REQUIRED_CLEAN_COLUMNS = tuple(RAW_TO_CLEAN.get(c, c) for c in RAW_COLUMNS)

# Text fields that are stripped and nulled; the first six of CLEAN order are upper-cased.
TEXT_COLUMNS = (
    "department",
    "province",
    "district",
    "locality",
    "disease",
    "diagnosis_code",
    "diresa_code",
    "ubigeo",
    "locality_code",
    "age_unit",
    "sex",
)
UPPER_COLUMNS = ("department", "province", "district", "disease", "age_unit", "sex")

# Rows missing any of these are not cases and are dropped during cleaning.
COMPLETE_KEYS = ("department", "disease", "year", "epidemiological_week")

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

CASE_SCHEMA = T.StructType(
    [
        T.StructField("department", T.StringType(), True),
        T.StructField("province", T.StringType(), True),
        T.StructField("district", T.StringType(), True),
        T.StructField("locality", T.StringType(), True),
        T.StructField("disease", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("epidemiological_week", T.IntegerType(), True),
        T.StructField("diagnosis_code", T.StringType(), True),
        T.StructField("diresa_code", T.StringType(), True),
        T.StructField("ubigeo", T.StringType(), True),
        T.StructField("locality_code", T.StringType(), True),
        T.StructField("age_value", T.DecimalType(10, 2), True),
        T.StructField("age_unit", T.StringType(), True),
        T.StructField("age_years", T.DoubleType(), True),
        T.StructField("age_group", T.StringType(), True),
        T.StructField("sex", T.StringType(), True),
        T.StructField("severity_level", T.StringType(), True),
        T.StructField("case_count", T.IntegerType(), True),
    ]
)
CASE_COLUMNS = tuple(f.name for f in CASE_SCHEMA.fields)

# Clinical class (after cleaning) -> severity level; anything else is 'other'.
SEVERITY_BY_DISEASE = {
    "DENGUE SIN SIGNOS DE ALARMA": "mild",
    "DENGUE CON SIGNOS DE ALARMA": "alert",
    "DENGUE GRAVE": "severe",
}
SEVERITY_LEVELS = ("mild", "alert", "severe")

# Upper bounds of the age bands in years (exclusive) and their labels; the last band is open.
AGE_BANDS = ((5, "0-4"), (18, "5-17"), (30, "18-29"), (45, "30-44"), (60, "45-59"))
OPEN_AGE_BAND = "60+"

# Divisors turning an age in the given unit into years: A years, M months, D days.
AGE_UNIT_DIVISORS = {"A": 1, "M": 12, "D": 365}

# Width limits of the case table's text columns, in characters.
TEXT_WIDTHS = {
    "department": 120,
    "province": 120,
    "district": 120,
    "locality": 200,
    "disease": 120,
    "diagnosis_code": 20,
    "diresa_code": 20,
    "ubigeo": 20,
    "locality_code": 50,
    "age_unit": 10,
    "age_group": 20,
    "sex": 5,
    "severity_level": 20,
}
# Columns of the case table that may never be null.
NOT_NULL_COLUMNS = (
    "department",
    "disease",
    "year",
    "epidemiological_week",
    "severity_level",
    "case_count",
)
# age_value is DECIMAL(10,2): its absolute value must stay below 10**8.
AGE_VALUE_LIMIT = 100_000_000

WEEKLY_MEASURES = (
    "total_cases",
    "mild_cases",
    "alert_cases",
    "severe_cases",
    "avg_age_years",
    "male_cases",
    "female_cases",
)
