"""Ingest jobs: raw survey rows to typed, cleaned, deduplicated respondents.

``ingest`` is the full load with its side outputs: bronze CSV landing, a
quarantine table of rows breaking the type rules, silver Parquet staging, a
deduplication audit and the published clean view. The single-rule functions
below expose each step on its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortline.operators import cleaning
from cohortline.operators import dedup as dedup_ops
from cohortline.plans.common import (
    CLEANED_ROWS_CTE,
    cleaned_rows,
    clean_rows,
    survey_rows,
    valid_rows,
)
from cohortline.schema import (
    CLEAN_COLUMNS,
    CLEAN_VIEW,
    QUARANTINE_TABLE,
    RAW_ANSWER_COLUMNS,
)
from cohortline.session import published_folder, run_folder
from cohortline.sources.csv import read_landed_csv, write_capped_csv
from cohortline.sources.staging import read_staging, write_staging
from cohortline.sources.tables import Warehouse
from cohortline.sources.views import publish_view

DEDUP_COMPARE = CLEAN_COLUMNS + ["interview_note"]


@dataclass
class IngestResult:
    clean: DataFrame
    counts: dict = field(default_factory=dict)
    bronze_path: str = ""
    silver_path: str = ""


def staged_lines(raw: DataFrame) -> DataFrame:
    """Every raw row cleaned, with the type rules it breaks and a ``status``: ``valid`` or ``quarantined``."""
    checked = cleaning.clean_chain(raw.withColumn("_broken", cleaning.broken_rules()))
    return checked.select(
        "source_file", "line_no", "received_at", *CLEAN_COLUMNS, "interview_note", "_broken",
        F.when(F.size("_broken") > 0, F.lit("quarantined")).otherwise(F.lit("valid")).alias("status"),
    )


def quarantined_values(lines: DataFrame) -> DataFrame:
    """One row per quarantined line and rule it breaks, with the offending text."""
    broken = lines.where(F.col("status") == "quarantined")
    return broken.select("source_file", "line_no", "received_at", F.inline("_broken"))


def ingest(
    raw: DataFrame,
    folder: str,
    warehouse: Warehouse,
    bronze_cap: int | None = None,
    run_time=None,
    view_name: str | None = CLEAN_VIEW,
) -> IngestResult:
    """Load raw rows into the clean respondent table, with every side output.

    1. Land the raw rows as headed CSV files (of at most ``bronze_cap`` rows
       if given; by default one file per task, which suits large loads).
    2. In one pass over the raw rows, check the type rules and clean every
       row, and stage the result as Parquet with its ``status``: valid rows
       with their types and source file, quarantined rows with the rules
       they break and the offending texts. Files split by ``status`` would
       have every task sort all its rows first, in memory.
    3. Write the quarantine table from the (small) quarantined part.
    4. Deduplicate the employed from the valid part, write the clean table
       and a one-row audit (rows before, removed, remaining).
    5. Publish the clean table as a view for SQL users. It reads the written
       files; a copy in memory would take longer to fill than it saves here.

    The raw rows are read twice (landing, staging); each step is one
    distributed job writing durable files, and nothing passes through the
    driver but row counts, which are observed during the writes.
    """
    bronze = f"{folder}/bronze"
    silver = f"{folder}/silver"
    clean_path = f"{folder}/clean"
    write_capped_csv(raw.select("source_file", "line_no", *RAW_ANSWER_COLUMNS), bronze, bronze_cap)

    spark = raw.sparkSession
    staged_rows = staged_lines(raw)
    staged = Observation("staged")
    observed = staged_rows.observe(staged, F.count_if(F.col("status") == "valid").alias("valid"))
    write_staging(observed, silver, run_time)
    counts = {"rows_before_dedup": int(staged.get["valid"])}

    stage = read_staging(spark, silver, staged_rows.schema)
    counts[QUARANTINE_TABLE] = warehouse.write(quarantined_values(stage), QUARANTINE_TABLE)

    kept = Observation("kept")
    valid = stage.where(F.col("status") == "valid").drop("_broken", "status")
    deduped = dedup_ops.dedup_employed(valid, DEDUP_COMPARE).select(*CLEAN_COLUMNS)
    deduped.observe(kept, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(clean_path)
    counts["rows_remaining"] = int(kept.get["rows"])
    counts["rows_removed"] = counts["rows_before_dedup"] - counts["rows_remaining"]
    audit = spark.createDataFrame(
        [(counts["rows_before_dedup"], counts["rows_removed"], counts["rows_remaining"])],
        "rows_before bigint, rows_removed bigint, rows_remaining bigint",
    )
    warehouse.write(audit, "dedup_audit")

    clean = spark.read.parquet(clean_path)
    if view_name:
        clean = publish_view(clean, view_name, persist=False)
    return IngestResult(clean=clean, counts=counts, bronze_path=bronze, silver_path=silver)


def ingest_to_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated clean respondent table, built with the full load's side outputs."""
    folder = published_folder(spark, data_dir)
    result = ingest(survey_rows(spark, data_dir), folder, Warehouse(root=folder))
    return result.clean


def _valid_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_rows(survey_rows(spark, data_dir))


def standardize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid raw rows with measures as double, age as bigint and categories as text."""
    typed = cleaning.standardize_types(_valid_typed(spark, data_dir))
    return typed.select(
        "source_file", "line_no", "income", "hrs_work", "time_to_work", "age",
        "employment", "race", "gender", "lang", "edu",
    )


def yes_no_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's three yes/no answers as booleans (only exact 'no' is false)."""
    flagged = cleaning.yes_no_flags(survey_rows(spark, data_dir))
    return flagged.select("source_file", "line_no", "citizen", "married", "disability")


def reclassify_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid raw rows with employment set to 'employed' wherever hours are positive."""
    df = cleaning.standardize_types(_valid_typed(spark, data_dir)).transform(cleaning.reclassify_employment)
    return df.select("source_file", "line_no", "hrs_work", "employment")


def recode_birth_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's birth quarter as q1..q4, or null."""
    df = cleaning.recode_birth_quarter(survey_rows(spark, data_dir))
    return df.select("source_file", "line_no", "birth_qrtr")


def impute_commute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid raw rows with a missing commute set to 0 for the (reclassified) employed."""
    df = (
        cleaning.standardize_types(_valid_typed(spark, data_dir))
        .transform(cleaning.reclassify_employment)
        .transform(cleaning.impute_commute)
    )
    return df.select("source_file", "line_no", "employment", "time_to_work")


def zero_income_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid raw rows with an income of exactly zero turned into null."""
    df = cleaning.standardize_types(_valid_typed(spark, data_dir)).transform(cleaning.zero_income_to_null)
    return df.select("source_file", "line_no", "income")


def clean_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid raw rows through every cleaning rule, in order, without deduplication."""
    return cleaned_rows(survey_rows(spark, data_dir))


def dedup_employed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with repeated employed respondents kept once."""
    return clean_rows(survey_rows(spark, data_dir))


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before deduplication, rows removed and rows remaining."""
    raw = survey_rows(spark, data_dir)
    return dedup_ops.dedup_counts(cleaned_rows(raw), clean_rows(raw))


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw row and broken type rule, with the offending text; also written aside."""
    violations = cleaning.type_rule_violations(survey_rows(spark, data_dir))
    warehouse = Warehouse(root=published_folder(spark, data_dir))
    warehouse.write(violations, QUARANTINE_TABLE)
    return warehouse.read(spark, QUARANTINE_TABLE)


def bronze_landing(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    """Raw rows landed as headed CSV files of at most ``cap`` rows, read back."""
    path = f"{published_folder(spark, data_dir)}/bronze"
    write_capped_csv(survey_rows(spark, data_dir).select(*RAW_ANSWER_COLUMNS), path, cap)
    return read_landed_csv(spark, path, RAW_ANSWER_COLUMNS)


def silver_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, not yet deduplicated rows written to Parquet with their source file, read back."""
    path = f"{published_folder(spark, data_dir)}/silver"
    rows = cleaned_rows(survey_rows(spark, data_dir)).drop("line_no")
    write_staging(rows, path)
    return read_staging(spark, path)


def clean_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table published and persisted as view ``survey_cleaned``, selected back by SQL."""
    folder = run_folder(spark, "clean")
    clean_rows(survey_rows(spark, data_dir)).write.parquet(f"{folder}/clean")
    publish_view(spark.read.parquet(f"{folder}/clean"), CLEAN_VIEW)
    return spark.sql(f"SELECT * FROM {CLEAN_VIEW}")


# Reference SQL (DuckDB) for the ingest steps.
_S13 = ", ".join(CLEAN_COLUMNS)
INGEST_TO_CLEAN_SQL = CLEANED_ROWS_CTE + f"SELECT {_S13} FROM clean"
DEDUP_EMPLOYED_SQL = INGEST_TO_CLEAN_SQL
CLEAN_VIEW_SQL = INGEST_TO_CLEAN_SQL
CLEAN_CHAIN_SQL = CLEANED_ROWS_CTE + f"SELECT source_file, line_no, {_S13}, interview_note FROM chain"
SILVER_STAGING_SQL = CLEANED_ROWS_CTE + f"SELECT source_file, {_S13}, interview_note FROM chain"
DEDUP_AUDIT_SQL = CLEANED_ROWS_CTE + """
SELECT b AS rows_before, b - a AS rows_removed, a AS rows_remaining
FROM (SELECT (SELECT count(*) FROM chain) AS b, (SELECT count(*) FROM clean) AS a)
"""
_VALID = "WHERE NOT (missing_age OR bad_age OR bad_income OR bad_hrs_work OR bad_time_to_work)"
STANDARDIZE_TYPES_SQL = CLEANED_ROWS_CTE + f"""
SELECT source_file, line_no, income_d AS income, hrs_d AS hrs_work, time_d AS time_to_work, age_l AS age,
  employment, race, gender, lang, edu
FROM typed {_VALID}
"""
YES_NO_FLAGS_SQL = """
SELECT source_file, line_no, (citizen IS DISTINCT FROM 'no') AS citizen,
  (married IS DISTINCT FROM 'no') AS married, (disability IS DISTINCT FROM 'no') AS disability
FROM survey_rows
"""
RECLASSIFY_EMPLOYMENT_SQL = CLEANED_ROWS_CTE + f"""
SELECT source_file, line_no, hrs_d AS hrs_work, CASE WHEN hrs_d > 0 THEN 'employed' ELSE employment END AS employment
FROM typed {_VALID}
"""
RECODE_BIRTH_QUARTER_SQL = """
SELECT source_file, line_no,
  CASE birth_qrtr WHEN 'jan thru mar' THEN 'q1' WHEN 'apr thru jun' THEN 'q2'
                  WHEN 'jul thru sep' THEN 'q3' WHEN 'oct thru dec' THEN 'q4' END AS birth_qrtr
FROM survey_rows
"""
IMPUTE_COMMUTE_SQL = CLEANED_ROWS_CTE + "SELECT source_file, line_no, employment, time_to_work FROM chain"
ZERO_INCOME_TO_NULL_SQL = CLEANED_ROWS_CTE + f"""
SELECT source_file, line_no, CASE WHEN income_d = 0 THEN NULL ELSE income_d END AS income FROM typed {_VALID}
"""
VALIDATE_AND_QUARANTINE_SQL = CLEANED_ROWS_CTE + """
SELECT source_file, line_no, received_at, rule, value FROM (
  SELECT source_file, line_no, received_at, 'missing_age' AS rule, CAST(NULL AS VARCHAR) AS value FROM typed WHERE missing_age
  UNION ALL SELECT source_file, line_no, received_at, 'bad_age', age FROM typed WHERE bad_age
  UNION ALL SELECT source_file, line_no, received_at, 'bad_income', income FROM typed WHERE bad_income
  UNION ALL SELECT source_file, line_no, received_at, 'bad_hrs_work', hrs_work FROM typed WHERE bad_hrs_work
  UNION ALL SELECT source_file, line_no, received_at, 'bad_time_to_work', time_to_work FROM typed WHERE bad_time_to_work
)
"""
_ANSWERS = ", ".join(RAW_ANSWER_COLUMNS)
BRONZE_LANDING_SQL = CLEANED_ROWS_CTE + f"SELECT {_ANSWERS} FROM src"
