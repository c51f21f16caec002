"""Column sets and table layouts of the survey warehouse.

Every job in the package refers to columns through these names, so a change
of layout happens in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Lineage columns carried by raw deliveries; never compared as answers.
LINEAGE_COLUMNS = ["source_file", "line_no", "received_at"]

# The 14 answer columns of a raw delivery, in canonical file order.
RAW_ANSWER_COLUMNS = [
    "income",
    "employment",
    "hrs_work",
    "race",
    "age",
    "gender",
    "citizen",
    "time_to_work",
    "lang",
    "married",
    "edu",
    "disability",
    "birth_qrtr",
    "interview_note",
]

# The 13 survey columns (every answer column but the free-text note).
SURVEY_COLUMNS = RAW_ANSWER_COLUMNS[:-1]

MEASURE_COLUMNS = ["income", "hrs_work", "time_to_work"]
TEXT_CATEGORY_COLUMNS = ["employment", "race", "gender", "lang", "edu"]
FLAG_COLUMNS = ["citizen", "married", "disability"]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("income", T.DoubleType()),
        T.StructField("employment", T.StringType()),
        T.StructField("hrs_work", T.DoubleType()),
        T.StructField("race", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("citizen", T.BooleanType()),
        T.StructField("time_to_work", T.DoubleType()),
        T.StructField("lang", T.StringType()),
        T.StructField("married", T.BooleanType()),
        T.StructField("edu", T.StringType()),
        T.StructField("disability", T.BooleanType()),
        T.StructField("birth_qrtr", T.StringType()),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Category columns that feed the star schema's dimensions: (dimension, column).
DIMENSIONS = [
    ("employment", "employment"),
    ("race", "race"),
    ("gender", "gender"),
    ("lang", "lang"),
    ("education", "edu"),
    ("birth_qrtr", "birth_qrtr"),
]

# A cohort of the marts.
COHORT = ["gender", "edu", "race", "age_group"]

ENRICHED_COLUMNS = [
    "employment",
    "income",
    "hrs_work",
    "age",
    "time_to_work",
    "citizen",
    "married",
    "disability",
    "gender",
    "race",
    "lang",
    "edu",
    "birth_qrtr",
    "age_group",
    "paid_worker",
    "income_category",
    "hrs_work_percentile",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("employment_id", T.IntegerType()),
        T.StructField("race_id", T.IntegerType()),
        T.StructField("gender_id", T.IntegerType()),
        T.StructField("lang_id", T.IntegerType()),
        T.StructField("education_id", T.IntegerType()),
        T.StructField("birth_qrtr_id", T.IntegerType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("hrs_work", T.DoubleType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("time_to_work", T.DoubleType()),
        T.StructField("citizen", T.BooleanType()),
        T.StructField("married", T.BooleanType()),
        T.StructField("disability", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)


def dimension_table(dimension: str) -> str:
    """Name of the table holding one dimension, e.g. ``dim_race``."""
    return f"dim_{dimension}"


def dimension_text_column(dimension: str) -> str:
    """Name of a dimension table's text column, e.g. ``race_text``."""
    return f"{dimension}_text"


def fact_key_column(dimension: str) -> str:
    """Name of the fact's foreign key into a dimension, e.g. ``race_id``."""
    return f"{dimension}_id"


# Published table names of the marts and the enriched table.
ENRICHED_TABLE = "int_population_enriched"
MART_TABLES = {
    "income": "dmart_income_avg",
    "hours": "dmart_hrs_work_avg",
    "commute_stress": "dmart_commute_stress_score_avg",
    "employment_stress": "dmart_employment_stress_score_avg",
    "children": "dmart_children_pct_by_race",
}
FACT_TABLE = "fact_population"
QUARANTINE_TABLE = "quarantine"
CLEAN_VIEW = "survey_cleaned"

# Declared schema of raw survey rows, used when they are read as a stream.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_ANSWER_COLUMNS]
)

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)
