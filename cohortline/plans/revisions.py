"""Jobs that put the published income mart into perspective: how it grew, and how precise it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators.cleaning import clean_chain
from cohortline.operators.enrich import population_banded
from cohortline.operators.marts import paid_workers
from cohortline.operators.revisions import mean_history, mean_margins, week_end
from cohortline.plans.common import CLEANED_ROWS_CTE, survey_rows, valid_rows
from cohortline.plans.ingest import DEDUP_COMPARE
from cohortline.plans.reports import ANNOUNCED_CTE, with_announcement
from cohortline.schema import COHORT


def delivered_workers(raw: DataFrame) -> DataFrame:
    """Paid workers as delivered, repeats included, with the columns that ``raw`` has beside the answers."""
    return paid_workers(population_banded(clean_chain(valid_rows(raw))))


def income_mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The income mart as it stood at the end of each week, for the cohorts that grew in that week.

    A respondent delivered several times counts from the earliest arrival.
    """
    workers = delivered_workers(survey_rows(spark, data_dir))
    first = workers.groupBy(*DEDUP_COMPARE, "age_group").agg(week_end(F.min("received_at")).alias("as_of"))
    return mean_history(first, COHORT, "income", "as_of", "paid_workers", "average_income")


def income_margin_of_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """The income mart with 90 percent margins of error, as answers from one field office may be alike.

    Files that nobody announced count as one office. A respondent delivered by
    two offices stays when one of them is left out.
    """
    raw = with_announcement(spark, data_dir, survey_rows(spark, data_dir), "origin")
    files = survey_rows(spark, data_dir).select("source_file").distinct()
    offices = with_announcement(spark, data_dir, files, "origin").select("origin").distinct().count()
    # In a struct, the missing name of the unannounced files' office is a value like any other.
    office = F.struct("origin")
    held = delivered_workers(raw).groupBy(*DEDUP_COMPARE, "age_group").agg(
        F.min(office).alias("first"), F.max(office).alias("last")
    )
    only = held.withColumn("only_in", F.when(F.col("first") == F.col("last"), F.col("first")))
    return mean_margins(only, COHORT, "income", "only_in", offices, "paid_workers", "average_income")


# Reference SQL (DuckDB). Both work the figures out anew for every week, or for every office left out.
_WORKERS_CTE = CLEANED_ROWS_CTE.replace(
    "  SELECT source_file, line_no,\n    income_d AS income,", "  SELECT source_file, line_no, received_at,\n    income_d AS income,"
) + ANNOUNCED_CTE + """,
workers AS (
  SELECT chain.* EXCLUDE (source_file, line_no, received_at), received_at, origin,
    CASE WHEN age < 16 THEN 'child' WHEN age < 18 THEN 'adolescent' WHEN age < 30 THEN 'young_adult'
         WHEN age < 65 THEN 'adult' ELSE 'senior' END AS age_group
  FROM chain LEFT JOIN announced ON source_file = file_name
  WHERE employment = 'employed' AND hrs_work > 0 AND income > 0
)"""
INCOME_MART_HISTORY_SQL = _WORKERS_CTE + """,
weeks AS (SELECT DISTINCT date_trunc('week', received_at) + INTERVAL 7 DAY AS as_of FROM survey_rows),
held AS (SELECT DISTINCT as_of, workers.* EXCLUDE (received_at, origin) FROM workers JOIN weeks ON received_at < as_of)
SELECT as_of, gender, edu, race, age_group, count(*) AS paid_workers,
  CAST(round(CAST(avg(income) AS DECIMAL(38,9)), 0) AS DOUBLE) AS average_income
FROM held GROUP BY as_of, gender, edu, race, age_group
QUALIFY paid_workers > coalesce(lag(paid_workers) OVER (PARTITION BY gender, edu, race, age_group ORDER BY as_of), 0)
"""
INCOME_MARGIN_OF_ERROR_SQL = _WORKERS_CTE + """,
offices AS (SELECT DISTINCT origin FROM survey_rows LEFT JOIN announced ON source_file = file_name),
every AS (SELECT DISTINCT workers.* EXCLUDE (received_at, origin) FROM workers),
means AS (
  SELECT gender, edu, race, age_group, count(*) AS paid_workers, avg(income) AS mean
  FROM every GROUP BY gender, edu, race, age_group
),
kept AS (
  SELECT DISTINCT o.origin AS without, w.* EXCLUDE (received_at, origin)
  FROM offices o JOIN workers w ON w.origin IS DISTINCT FROM o.origin
),
others AS (
  SELECT without, gender, edu, race, age_group, avg(income) AS mean FROM kept GROUP BY without, gender, edu, race, age_group
)
SELECT m.gender, m.edu, m.race, m.age_group, any_value(paid_workers) AS paid_workers,
  CAST(round(CAST(any_value(m.mean) AS DECIMAL(38,9)), 0) AS DOUBLE) AS average_income,
  CASE WHEN count(o.mean) = (SELECT count(*) FROM offices) THEN CAST(round(CAST(
    1.645 * sqrt(sum((m.mean - o.mean) ** 2) * ((SELECT count(*) FROM offices) - 1) / (SELECT count(*) FROM offices))
    AS DECIMAL(38,9)), 2) AS DOUBLE) END AS margin_of_error
FROM means m LEFT JOIN others o ON m.gender IS NOT DISTINCT FROM o.gender AND m.edu IS NOT DISTINCT FROM o.edu
  AND m.race IS NOT DISTINCT FROM o.race AND m.age_group = o.age_group
GROUP BY m.gender, m.edu, m.race, m.age_group
"""
