"""Reading the delivered tables and deriving the clean respondent rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators.cleaning import clean_chain, passes_type_rules
from cohortline.operators.dedup import dedup_employed
from cohortline.schema import CLEAN_COLUMNS, LINEAGE_COLUMNS, RAW_ANSWER_COLUMNS


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One delivered table, stored as ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def survey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw survey rows with the lineage columns and the 14 answer columns as text."""
    raw = load(spark, data_dir, "survey_rows")
    return raw.select(*[c for c in LINEAGE_COLUMNS + RAW_ANSWER_COLUMNS if c in raw.columns] +
                      [F.lit(None).cast("string").alias(c) for c in RAW_ANSWER_COLUMNS if c not in raw.columns])


def valid_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that break no type rule."""
    return raw.where(passes_type_rules())


def cleaned_rows(raw: DataFrame) -> DataFrame:
    """Valid raw rows through the cleaning chain, before deduplication, with lineage."""
    return clean_chain(valid_rows(raw)).select("source_file", "line_no", *CLEAN_COLUMNS, "interview_note")


def clean_rows(raw: DataFrame) -> DataFrame:
    """The deduplicated clean respondent table (13 columns)."""
    return dedup_employed(cleaned_rows(raw), CLEAN_COLUMNS + ["interview_note"]).select(*CLEAN_COLUMNS)


def clean_table(spark: SparkSession, data_dir: str, durable: bool = False) -> DataFrame:
    """The clean respondent table derived from the raw rows.

    With ``durable`` the table is written once under the checkpoint folder
    and read from there, for jobs that read it more than once (a rank table
    and its join, dimension values and lookups); otherwise it stays a lazy
    plan that Spark fuses into the job.
    """
    clean = clean_rows(survey_rows(spark, data_dir))
    if durable:
        from cohortline.operators.joins import materialize

        clean = materialize(clean)
    return clean


def now() -> datetime:
    """Run time of a load, to the microsecond, without time zone."""
    return datetime.now().replace(tzinfo=None)


# Reference SQL (DuckDB dialect) for the clean rows, used by the tests to check
# the Spark jobs. ``CLEANED_ROWS_CTE`` defines the views ``typed`` (every raw
# row with parsed measures and rule flags), ``chain`` (valid rows after the
# cleaning chain, before deduplication) and ``clean`` (after deduplication).
def _sql_tokens() -> str:
    from cohortline.functions.missing import MISSING_TOKENS

    return ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


_NUM = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({_sql_tokens()}) THEN NULL ELSE {c} END"


def _number(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_NUM}') THEN TRY_CAST(trim({c}, ' \t\n\r\f') AS DOUBLE) END"


def _bad(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT regexp_full_match({c}, '{_NUM}'))"


_SURVEY_13 = (
    "income, employment, hrs_work, race, age, gender, citizen, time_to_work, lang, married, edu, disability, birth_qrtr"
)

CLEANED_ROWS_CTE = f"""
WITH src AS (
  SELECT source_file, line_no, received_at,
    {", ".join(f"{_nulled(c)} AS {c}" for c in RAW_ANSWER_COLUMNS)},
    citizen AS citizen_raw, married AS married_raw, disability AS disability_raw, birth_qrtr AS birth_raw
  FROM survey_rows
),
typed AS (
  SELECT *,
    {_number("income")} AS income_d,
    {_number("hrs_work")} AS hrs_d,
    {_number("time_to_work")} AS time_d,
    CAST(trunc({_number("age")}) AS BIGINT) AS age_l,
    (age IS NULL) AS missing_age,
    {_bad("age")} AS bad_age,
    {_bad("income")} AS bad_income,
    {_bad("hrs_work")} AS bad_hrs_work,
    {_bad("time_to_work")} AS bad_time_to_work
  FROM src
),
chain AS (
  SELECT source_file, line_no,
    income_d AS income,
    CASE WHEN hrs_d > 0 THEN 'employed' ELSE employment END AS employment,
    hrs_d AS hrs_work, race, age_l AS age, gender,
    (citizen_raw IS DISTINCT FROM 'no') AS citizen,
    CASE WHEN time_d IS NULL AND (CASE WHEN hrs_d > 0 THEN 'employed' ELSE employment END) = 'employed'
         THEN 0.0 ELSE time_d END AS time_to_work,
    lang, (married_raw IS DISTINCT FROM 'no') AS married, edu,
    (disability_raw IS DISTINCT FROM 'no') AS disability,
    CASE birth_raw WHEN 'jan thru mar' THEN 'q1' WHEN 'apr thru jun' THEN 'q2'
                   WHEN 'jul thru sep' THEN 'q3' WHEN 'oct thru dec' THEN 'q4' END AS birth_qrtr,
    interview_note
  FROM typed
  WHERE NOT (missing_age OR bad_age OR bad_income OR bad_hrs_work OR bad_time_to_work)
),
clean AS (
  SELECT {_SURVEY_13} FROM (
    SELECT DISTINCT {_SURVEY_13}, interview_note FROM chain WHERE employment IS NOT DISTINCT FROM 'employed'
  )
  UNION ALL
  SELECT {_SURVEY_13} FROM chain WHERE employment IS DISTINCT FROM 'employed'
)
"""

CLEAN_TABLE_SQL = CLEANED_ROWS_CTE + f"SELECT {_SURVEY_13} FROM clean"
