"""Jobs adding derived columns to the clean respondent table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortline.functions.scores import register_score_functions
from cohortline.operators import enrich, marts
from cohortline.plans.common import CLEANED_ROWS_CTE, clean_table
from cohortline.schema import CLEAN_COLUMNS, ENRICHED_TABLE
from cohortline.session import run_folder
from cohortline.sources.tables import Warehouse


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean respondent with an age band: child, adolescent, young_adult, adult, senior."""
    return enrich.add_age_group(clean_table(spark, data_dir))


def paid_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean respondent flagged as employed with positive hours and income."""
    return enrich.add_paid_worker(clean_table(spark, data_dir))


def income_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean respondent with one of five income bands."""
    return enrich.add_income_category(clean_table(spark, data_dir))


def hrs_work_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent rank of weekly hours within (gender, employment), 2 decimals."""
    return enrich.percent_rank_by_histogram(
        clean_table(spark, data_dir, durable=True), ["gender", "employment"], "hrs_work", "hrs_work_percentile"
    )


def commute_time_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent rank of commute time within (gender, employment), 2 decimals."""
    return enrich.percent_rank_by_histogram(
        clean_table(spark, data_dir, durable=True), ["gender", "employment"], "time_to_work",
        "commute_time_percentile",
    )


def approx_hrs_work_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours percentile from per-partition quantile sketches, within about 0.005 of exact.

    The side table holds one sketch per (gender, employment), so neither a
    hot partition key nor an explosion of distinct hour values makes any
    task or broadcast grow with the data.
    """
    return enrich.percent_rank_by_sketch(
        clean_table(spark, data_dir, durable=True), ["gender", "employment"], "hrs_work", "hrs_work_percentile"
    )


def population_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table with age group, paid-worker flag, income band and hours percentile.

    Written as table ``int_population_enriched`` (replacing it) and read back.
    """
    warehouse = Warehouse(root=run_folder(spark, "enriched"))
    warehouse.write(enrich.population_enriched(clean_table(spark, data_dir, durable=True)), ENRICHED_TABLE)
    return warehouse.read(spark, ENRICHED_TABLE)


def filter_paid_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows of paid workers (percentiles computed before filtering)."""
    return marts.paid_workers(population_enriched(spark, data_dir))


def filter_paid_commuters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows of paid workers with a positive commute."""
    return marts.paid_commuters(population_enriched(spark, data_dir))


def commute_stress_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commute stress of every enriched row (not rounded)."""
    scored = marts.add_commute_stress(enrich.population_banded(clean_table(spark, data_dir)))
    return scored.select("time_to_work", "hrs_work", "age_group", "commute_stress")


def employment_stress_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment stress of every enriched row (not rounded)."""
    scored = marts.add_employment_stress(enrich.population_banded(clean_table(spark, data_dir)))
    return scored.select("income", "hrs_work", "age_group", "employment_stress")


def sql_score_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both scores called by name from SQL over the enriched table."""
    register_score_functions(spark)
    enrich.population_banded(clean_table(spark, data_dir)).createOrReplaceTempView("population_enriched")
    return spark.sql(
        "SELECT income, hrs_work, time_to_work, age_group, "
        "commute_stress_score(time_to_work, hrs_work, age_group) AS commute_stress, "
        "employment_stress_score(income, hrs_work, age_group) AS employment_stress "
        "FROM population_enriched"
    )


# Reference SQL (DuckDB) for the enriched table.
_COLS = ", ".join(CLEAN_COLUMNS)
ENRICHED_CTE = CLEANED_ROWS_CTE + f""",
enriched AS (
  SELECT employment, income, hrs_work, age, time_to_work, citizen, married, disability,
    gender, race, lang, edu, birth_qrtr,
    CASE WHEN age < 16 THEN 'child' WHEN age < 18 THEN 'adolescent' WHEN age < 30 THEN 'young_adult'
         WHEN age < 65 THEN 'adult' WHEN age IS NOT NULL THEN 'senior' END AS age_group,
    COALESCE(employment = 'employed' AND hrs_work > 0 AND income > 0, false) AS paid_worker,
    CASE WHEN income < 30000 THEN 'very low' WHEN income < 50000 THEN 'low' WHEN income < 100000 THEN 'mid'
         WHEN income < 200000 THEN 'high' WHEN income >= 200000 THEN 'very high' END AS income_category,
    CAST(round(CAST(percent_rank() OVER (PARTITION BY gender, employment ORDER BY hrs_work NULLS FIRST)
         AS DECIMAL(38,9)), 2) AS DOUBLE) AS hrs_work_percentile
  FROM clean
)
"""

POPULATION_ENRICHED_SQL = ENRICHED_CTE + "SELECT * FROM enriched"

HRS_WORK_PERCENTILE_SQL = CLEANED_ROWS_CTE + f"""
SELECT {_COLS},
  CAST(round(CAST(percent_rank() OVER (PARTITION BY gender, employment ORDER BY hrs_work NULLS FIRST)
       AS DECIMAL(38,9)), 2) AS DOUBLE) AS hrs_work_percentile
FROM clean
"""

COMMUTE_TIME_PERCENTILE_SQL = CLEANED_ROWS_CTE + f"""
SELECT {_COLS},
  CAST(round(CAST(percent_rank() OVER (PARTITION BY gender, employment ORDER BY time_to_work NULLS FIRST)
       AS DECIMAL(38,9)), 2) AS DOUBLE) AS commute_time_percentile
FROM clean
"""

AGE_GROUP_SQL = CLEANED_ROWS_CTE + f"""
SELECT {_COLS},
  CASE WHEN age < 16 THEN 'child' WHEN age < 18 THEN 'adolescent' WHEN age < 30 THEN 'young_adult'
       WHEN age < 65 THEN 'adult' WHEN age IS NOT NULL THEN 'senior' END AS age_group
FROM clean
"""

PAID_WORKER_SQL = CLEANED_ROWS_CTE + f"""
SELECT {_COLS}, COALESCE(employment = 'employed' AND hrs_work > 0 AND income > 0, false) AS paid_worker
FROM clean
"""

INCOME_CATEGORY_SQL = CLEANED_ROWS_CTE + f"""
SELECT {_COLS},
  CASE WHEN income < 30000 THEN 'very low' WHEN income < 50000 THEN 'low' WHEN income < 100000 THEN 'mid'
       WHEN income < 200000 THEN 'high' WHEN income >= 200000 THEN 'very high' END AS income_category
FROM clean
"""

FILTER_PAID_WORKERS_SQL = ENRICHED_CTE + "SELECT * FROM enriched WHERE paid_worker"
FILTER_PAID_COMMUTERS_SQL = ENRICHED_CTE + "SELECT * FROM enriched WHERE paid_worker AND time_to_work > 0"

COMMUTE_STRESS_SQL_EXPR = (
    "CASE WHEN time_to_work IS NULL OR hrs_work IS NULL THEN NULL ELSE "
    "(pow(least(time_to_work / 60.0, 1.0), 2) * 50.0) * (least(hrs_work / 60.0, 1.0) * 0.5) * "
    "(CASE WHEN age_group IS NOT DISTINCT FROM 'senior' THEN 1.5 ELSE 1.0 END) END"
)
EMPLOYMENT_STRESS_SQL_EXPR = (
    "CASE WHEN income IS NULL OR hrs_work IS NULL THEN NULL ELSE "
    "(least(hrs_work / 60.0, 1.0) * 40.0 + CASE WHEN income <= 0 THEN 40.0 WHEN income < 20000 THEN 30.0 "
    "WHEN income < 50000 THEN 20.0 WHEN income < 100000 THEN 10.0 ELSE 5.0 END) * "
    "(CASE WHEN age_group IS NOT DISTINCT FROM 'senior' THEN 1.3 ELSE 1.0 END) END"
)

COMMUTE_STRESS_SCORE_SQL = ENRICHED_CTE + (
    f"SELECT time_to_work, hrs_work, age_group, CAST({COMMUTE_STRESS_SQL_EXPR} AS DOUBLE) AS commute_stress FROM enriched"
)
EMPLOYMENT_STRESS_SCORE_SQL = ENRICHED_CTE + (
    f"SELECT income, hrs_work, age_group, CAST({EMPLOYMENT_STRESS_SQL_EXPR} AS DOUBLE) AS employment_stress FROM enriched"
)
SQL_SCORE_FUNCTIONS_SQL = ENRICHED_CTE + (
    f"SELECT income, hrs_work, time_to_work, age_group, CAST({COMMUTE_STRESS_SQL_EXPR} AS DOUBLE) AS commute_stress, "
    f"CAST({EMPLOYMENT_STRESS_SQL_EXPR} AS DOUBLE) AS employment_stress FROM enriched"
)
