"""Data-quality and delivery reports over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.missing import is_missing
from cohortline.functions.rounding import round_half_up
from cohortline.operators import cleaning, profiling
from cohortline.operators.dedup import dedup_employed
from cohortline.operators.enrich import population_banded
from cohortline.operators.joins import join_small, materialize
from cohortline.operators.marts import paid_workers
from cohortline.plans.common import CLEANED_ROWS_CTE, clean_rows, load, survey_rows
from cohortline.schema import CLEAN_COLUMNS, COHORT, FLAG_COLUMNS, RAW_ANSWER_COLUMNS, SURVEY_COLUMNS

CATEGORY_COLUMNS = ["employment", "race", "gender", "lang", "edu", "birth_qrtr", "citizen", "married", "disability"]


def earliest_announcements(manifest: DataFrame) -> DataFrame:
    """One manifest row per file: the earliest ``landed_at``, then the smallest batch and origin."""
    first = F.min(F.struct("landed_at", "batch_id", "origin", "header"))
    return manifest.groupBy("file_name").agg(first.alias("_m")).select("file_name", "_m.*")


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row, without a join."""
    columns = [c for f in frames for c in f.columns]
    parts = [f.select(*[F.col(c) if c in f.columns else F.lit(None).cast("bigint").alias(c) for c in columns])
             for f in frames]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each cleaning rule changed in one load, as one row of counts.

    The rule counts come from one pass over the raw rows, tracking each
    column before and after its rule; the deduplication count is a grouped
    pass over the cleaned employed rows.
    """
    raw = survey_rows(spark, data_dir).withColumn("_valid", cleaning.passes_type_rules())
    flow = (
        cleaning.standardize_types(raw)
        .withColumn("_before", F.col("employment"))
        .transform(cleaning.reclassify_employment)
        .withColumn("_raw_bq", F.col("birth_qrtr"))
        .transform(cleaning.recode_birth_quarter)
        .withColumn("_raw_t", F.col("time_to_work"))
        .transform(cleaning.impute_commute)
    )
    v = F.col("_valid")
    defaulted = sum(
        (F.when(F.col(c).isin("yes", "no"), 0).otherwise(1) for c in FLAG_COLUMNS), F.lit(0)
    )
    stats = flow.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~v).alias("quarantined_rows"),
        F.count_if(v & ~F.col("_before").eqNullSafe("employed") & (F.col("hrs_work") > 0)).alias("reclassified_rows"),
        F.count_if(v & ~is_missing(F.col("_raw_bq")) & F.col("birth_qrtr").isNull()).alias("birth_qrtr_dropped"),
        F.count_if(v & F.col("_raw_t").isNull() & F.col("time_to_work").isNotNull()).alias("commute_imputed"),
        F.coalesce(F.sum(F.when(v, defaulted)), F.lit(0)).cast("bigint").alias("flags_defaulted"),
    )
    employed = cleaning.clean_chain(raw.where(v)).where(F.col("employment").eqNullSafe("employed"))
    removed = (
        employed.groupBy(*SURVEY_COLUMNS, "interview_note")
        .agg((F.count(F.lit(1)) - 1).alias("_extra"))
        .agg(F.coalesce(F.sum("_extra"), F.lit(0)).cast("bigint").alias("rows_removed_by_dedup"))
    )
    return _one_row(stats, removed)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls versus missing tokens for every raw answer column."""
    return profiling.missing_value_profile(survey_rows(spark, data_dir), RAW_ANSWER_COLUMNS)


def source_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows received, quarantined, clean, and the arrival span."""
    raw = survey_rows(spark, data_dir)
    valid = cleaning.passes_type_rules()
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~valid).alias("quarantined_rows"),
        F.count_if(valid).alias("clean_rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def late_rows_report(spark: SparkSession, data_dir: str, lateness_hours: int = 24) -> DataFrame:
    """Raw rows received more than ``lateness_hours`` after their file landed."""
    raw = survey_rows(spark, data_dir).select("source_file", "line_no", "received_at")
    files = earliest_announcements(load(spark, data_dir, "source_manifest")).select(
        F.col("file_name").alias("source_file"), "batch_id", "landed_at"
    )
    joined = join_small(raw, materialize(files), "source_file", "inner")
    late = joined.where(F.col("received_at") > F.col("landed_at") + F.make_dt_interval(F.lit(0), F.lit(lateness_hours)))
    delay = (F.col("received_at") - F.col("landed_at")).cast("interval minute").cast("bigint")
    return late.select("source_file", "line_no", "batch_id", "landed_at", "received_at", delay.alias("delay_minutes"))


def exact_repeat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows delivered more than once, identical in every column."""
    return profiling.exact_repeat_rows(load(spark, data_dir, "survey_rows"))


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category spellings differing only in case or surrounding spaces."""
    return profiling.category_variants(survey_rows(spark, data_dir), CATEGORY_COLUMNS)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined values per source file and rule, with the smallest offending text."""
    violations = cleaning.type_rule_violations(survey_rows(spark, data_dir))
    return violations.groupBy("source_file", "rule").agg(
        F.count(F.lit(1)).alias("rows"), F.min("value").alias("example")
    )


def with_announcement(spark: SparkSession, data_dir: str, rows: DataFrame, column: str) -> DataFrame:
    """Rows with one column of their source file's earliest announcement; null if it has none."""
    files = earliest_announcements(load(spark, data_dir, "source_manifest"))
    return join_small(rows, materialize(files.select(F.col("file_name").alias("source_file"), column)), "source_file")


def quarantine_reasons_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined values per delivering office and rule; unannounced files have a null office."""
    violations = cleaning.type_rule_violations(survey_rows(spark, data_dir))
    # Counted per file first, so that only those few rows are joined with the offices.
    per_file = violations.groupBy("source_file", "rule").agg(F.count(F.lit(1)).alias("rows"))
    return with_announcement(spark, data_dir, per_file, "origin").groupBy("origin", "rule").agg(F.sum("rows").alias("rows"))


def cohort_income_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean income of paid workers per delivery batch and cohort, each batch deduplicated on its own.

    Rows of unannounced files form a batch of their own with a null ``batch_id``.
    """
    tagged = with_announcement(spark, data_dir, survey_rows(spark, data_dir), "batch_id")
    compared = ["batch_id", *CLEAN_COLUMNS, "interview_note"]
    cleaned = cleaning.clean_chain(tagged.where(cleaning.passes_type_rules())).select(*compared)
    workers = paid_workers(population_banded(dedup_employed(cleaned, compared)))
    return workers.groupBy("batch_id", *COHORT).agg(
        F.count(F.lit(1)).alias("paid_workers"), round_half_up(F.avg("income"), 0).alias("average_income")
    )


def source_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file of either table: announced?, its batch, rows, missing and extra header columns."""
    manifest = earliest_announcements(load(spark, data_dir, "source_manifest"))
    rows = survey_rows(spark, data_dir).groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    expected = F.array(*[F.lit(c) for c in SURVEY_COLUMNS])
    joined = manifest.join(rows, "file_name", "full_outer")
    announced = F.col("batch_id").isNotNull()
    missing = F.when(announced, F.array_sort(F.array_except(expected, F.col("header")))).otherwise(
        F.array().cast("array<string>")
    )
    extra = F.when(announced, F.array_sort(F.array_distinct(F.array_except(F.col("header"), expected)))).otherwise(
        F.array().cast("array<string>")
    )
    return joined.select(
        "file_name",
        "batch_id",
        announced.alias("announced"),
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        (announced & (F.size(missing) == 0)).alias("header_ok"),
    )


def approx_distinct_profiles_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows and an estimate (within a few percent) of distinct answer profiles."""
    return profiling.approx_distinct_profiles(survey_rows(spark, data_dir), "source_file", RAW_ANSWER_COLUMNS)


def approx_income_quantiles_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort of paid workers: count, approximate median and 90th-percentile income."""
    workers = paid_workers(population_banded(clean_rows(survey_rows(spark, data_dir))))
    out = profiling.approx_quantiles(workers, COHORT, "income", [0.5, 0.9], ["median_income", "p90_income"])
    return out.withColumnRenamed("_n", "paid_workers")


# Reference SQL (DuckDB).
def _missing_profile_sql() -> str:
    from cohortline.functions.missing import MISSING_TOKENS

    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    parts = [
        f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows,
  count(*) FILTER (WHERE {c} IN ({tokens})) AS token_rows,
  count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({tokens})) AS missing_rows,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({tokens})) AS present_rows FROM survey_rows"""
        for c in RAW_ANSWER_COLUMNS
    ]
    return " UNION ALL ".join(parts)


MISSING_VALUE_PROFILE_SQL = _missing_profile_sql()
SOURCE_FILE_SUMMARY_SQL = CLEANED_ROWS_CTE + """
SELECT source_file, count(*) AS raw_rows,
  count(*) FILTER (WHERE missing_age OR bad_age OR bad_income OR bad_hrs_work OR bad_time_to_work) AS quarantined_rows,
  count(*) FILTER (WHERE NOT (missing_age OR bad_age OR bad_income OR bad_hrs_work OR bad_time_to_work)) AS clean_rows,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM typed GROUP BY source_file
"""
LATE_ROWS_REPORT_SQL = """
WITH m AS (SELECT file_name, arg_min(batch_id, landed_at) AS batch_id, min(landed_at) AS landed_at
           FROM source_manifest GROUP BY file_name)
SELECT r.source_file, r.line_no, m.batch_id, m.landed_at, r.received_at,
  CAST(floor((epoch_us(r.received_at) - epoch_us(m.landed_at)) / 60000000.0) AS BIGINT) AS delay_minutes
FROM survey_rows r JOIN m ON r.source_file = m.file_name
WHERE r.received_at > m.landed_at + INTERVAL 24 HOUR
"""
EXACT_REPEAT_ROWS_SQL = """
SELECT source_file, line_no, received_at, count(*) AS copies FROM survey_rows
GROUP BY ALL HAVING count(*) > 1
""".replace("GROUP BY ALL", "GROUP BY source_file, line_no, received_at, " + ", ".join(RAW_ANSWER_COLUMNS))
QUARANTINE_SUMMARY_SQL = CLEANED_ROWS_CTE + """
SELECT source_file, rule, count(*) AS "rows", min(value) AS example FROM (
  SELECT source_file, 'missing_age' AS rule, CAST(NULL AS VARCHAR) AS value FROM typed WHERE missing_age
  UNION ALL SELECT source_file, 'bad_age', age FROM typed WHERE bad_age
  UNION ALL SELECT source_file, 'bad_income', income FROM typed WHERE bad_income
  UNION ALL SELECT source_file, 'bad_hrs_work', hrs_work FROM typed WHERE bad_hrs_work
  UNION ALL SELECT source_file, 'bad_time_to_work', time_to_work FROM typed WHERE bad_time_to_work
) GROUP BY source_file, rule
"""

ANNOUNCED_CTE = """,
announced AS (
  SELECT file_name, batch_id, origin FROM source_manifest
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at, batch_id, origin) = 1
)
"""
QUARANTINE_REASONS_BY_OFFICE_SQL = CLEANED_ROWS_CTE + ANNOUNCED_CTE + """
SELECT origin, rule, count(*) AS "rows" FROM (
  SELECT source_file, unnest([
    CASE WHEN missing_age THEN 'missing_age' END, CASE WHEN bad_age THEN 'bad_age' END,
    CASE WHEN bad_income THEN 'bad_income' END, CASE WHEN bad_hrs_work THEN 'bad_hrs_work' END,
    CASE WHEN bad_time_to_work THEN 'bad_time_to_work' END]) AS rule
  FROM typed
) LEFT JOIN announced ON source_file = file_name
WHERE rule IS NOT NULL GROUP BY origin, rule
"""
COHORT_INCOME_BY_BATCH_SQL = CLEANED_ROWS_CTE + ANNOUNCED_CTE + """
SELECT batch_id, gender, edu, race,
  CASE WHEN age < 16 THEN 'child' WHEN age < 18 THEN 'adolescent' WHEN age < 30 THEN 'young_adult'
       WHEN age < 65 THEN 'adult' ELSE 'senior' END AS age_group,
  count(*) AS paid_workers, CAST(round(CAST(avg(income) AS DECIMAL(38,9)), 0) AS DOUBLE) AS average_income
FROM (
  SELECT DISTINCT batch_id, chain.* EXCLUDE (source_file, line_no)
  FROM chain LEFT JOIN announced ON source_file = file_name
  WHERE employment = 'employed' AND hrs_work > 0 AND income > 0
)
GROUP BY ALL
"""

CLEANING_AUDIT_SQL = CLEANED_ROWS_CTE + """,
v AS (SELECT * FROM typed WHERE NOT (missing_age OR bad_age OR bad_income OR bad_hrs_work OR bad_time_to_work))
SELECT
  (SELECT count(*) FROM typed) AS raw_rows,
  (SELECT count(*) FROM typed WHERE missing_age OR bad_age OR bad_income OR bad_hrs_work OR bad_time_to_work)
    AS quarantined_rows,
  (SELECT count(*) FROM v WHERE employment IS DISTINCT FROM 'employed' AND hrs_d > 0) AS reclassified_rows,
  (SELECT count(*) FROM v WHERE birth_qrtr IS NOT NULL
     AND birth_raw NOT IN ('jan thru mar', 'apr thru jun', 'jul thru sep', 'oct thru dec')) AS birth_qrtr_dropped,
  (SELECT count(*) FROM v WHERE time_d IS NULL
     AND (CASE WHEN hrs_d > 0 THEN 'employed' ELSE employment END) = 'employed') AS commute_imputed,
  (SELECT sum(CASE WHEN citizen_raw IN ('yes', 'no') THEN 0 ELSE 1 END
            + CASE WHEN married_raw IN ('yes', 'no') THEN 0 ELSE 1 END
            + CASE WHEN disability_raw IN ('yes', 'no') THEN 0 ELSE 1 END) FROM v)::BIGINT AS flags_defaulted,
  (SELECT count(*) FROM chain) - (SELECT count(*) FROM clean) AS rows_removed_by_dedup
"""

_VARIANT_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value_text FROM src WHERE {c} IS NOT NULL" for c in CATEGORY_COLUMNS
)
CATEGORY_VARIANTS_SQL = CLEANED_ROWS_CTE + f""",
counts AS (
  SELECT column_name, value_text, lower(regexp_replace(value_text, '^\\s+|\\s+$', '', 'g')) AS folded,
         count(*) AS "rows"
  FROM ({_VARIANT_UNION}) GROUP BY column_name, value_text
)
SELECT column_name, value_text, folded, "rows" FROM counts c
WHERE (SELECT count(*) FROM counts d WHERE d.column_name = c.column_name AND d.folded = c.folded) > 1
"""

SOURCE_MANIFEST_CHECK_SQL = """
WITH m AS (
  SELECT file_name, arg_min(batch_id, landed_at) AS batch_id, arg_min(header, landed_at) AS header
  FROM source_manifest GROUP BY file_name
),
r AS (SELECT source_file AS file_name, count(*) AS raw_rows FROM survey_rows GROUP BY source_file),
j AS (SELECT coalesce(m.file_name, r.file_name) AS file_name, m.batch_id, m.header, r.raw_rows
      FROM m FULL OUTER JOIN r ON m.file_name = r.file_name),
e AS (SELECT ['income', 'employment', 'hrs_work', 'race', 'age', 'gender', 'citizen', 'time_to_work', 'lang',
              'married', 'edu', 'disability', 'birth_qrtr'] AS expected)
SELECT file_name, batch_id, batch_id IS NOT NULL AS announced, coalesce(raw_rows, 0) AS raw_rows,
  CASE WHEN batch_id IS NULL THEN CAST([] AS VARCHAR[])
       ELSE coalesce(list_sort(list_filter(expected, lambda x: NOT list_contains(header, x))), CAST([] AS VARCHAR[]))
  END AS missing_columns,
  CASE WHEN batch_id IS NULL THEN CAST([] AS VARCHAR[])
       ELSE coalesce(list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains(expected, x)))),
                     CAST([] AS VARCHAR[]))
  END AS extra_columns,
  batch_id IS NOT NULL AND len(list_filter(expected, lambda x: NOT list_contains(header, x))) = 0 AS header_ok
FROM j, e
"""


def office_quality_report(spark: SparkSession, data_dir: str, lateness_hours: int = 24) -> DataFrame:
    """Per delivering office: files, rows, and the share of rows quarantined, late or repeated.

    Offices come from the manifest (earliest announcement per file); rows of
    unannounced files are reported under a null office. A row is late when it
    arrived more than ``lateness_hours`` after its file landed, and repeated
    when an identical copy of it (all columns) was delivered too. Rows meet
    their file's manifest entry through a size-checked broadcast and are
    counted per file in one pass; repeats come from a second, digest-keyed
    pass. Shares are percentages rounded half up to 2 decimals.
    """
    raw = survey_rows(spark, data_dir)
    files = materialize(
        earliest_announcements(load(spark, data_dir, "source_manifest")).select(
            F.col("file_name").alias("source_file"), "origin", "landed_at"
        )
    )
    repeats = materialize(
        profiling.exact_repeat_rows(load(spark, data_dir, "survey_rows"))
        .groupBy("source_file")
        .agg(F.sum(F.col("copies") - 1).alias("_repeated"))
    )
    late = F.col("received_at") > F.col("landed_at") + F.make_dt_interval(F.lit(0), F.lit(lateness_hours))
    per_file = (
        join_small(raw, files, "source_file", "left")
        .groupBy("source_file", "origin")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(~cleaning.passes_type_rules()).alias("_quarantined"),
            F.count_if(late).alias("_late"),
        )
    )
    joined = join_small(per_file, repeats, "source_file", "left")

    def share(col: str):
        return round_half_up(F.lit(100.0) * F.sum(F.coalesce(F.col(col), F.lit(0))) / F.sum("_rows"), 2)

    return joined.groupBy("origin").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("_rows").cast("bigint").alias("raw_rows"),
        share("_quarantined").alias("quarantined_pct"),
        share("_late").alias("late_pct"),
        share("_repeated").alias("repeated_pct"),
    )


OFFICE_QUALITY_REPORT_SQL = CLEANED_ROWS_CTE + """,
m AS (SELECT file_name, arg_min(origin, landed_at) AS origin, min(landed_at) AS landed_at
      FROM source_manifest GROUP BY file_name),
f AS (
  SELECT t.source_file, count(*) AS n,
    count(*) FILTER (WHERE missing_age OR bad_age OR bad_income OR bad_hrs_work OR bad_time_to_work) AS q
  FROM typed t GROUP BY t.source_file
),
l AS (
  SELECT r.source_file, count(*) AS late FROM survey_rows r JOIN m ON r.source_file = m.file_name
  WHERE r.received_at > m.landed_at + INTERVAL 24 HOUR GROUP BY r.source_file
),
d AS (
  SELECT source_file, sum(c - 1) AS rep FROM (
    SELECT source_file, count(*) AS c FROM survey_rows
    GROUP BY source_file, line_no, received_at, income, employment, hrs_work, race, age, gender, citizen,
      time_to_work, lang, married, edu, disability, birth_qrtr, interview_note
    HAVING count(*) > 1
  ) GROUP BY source_file
)
SELECT m.origin, count(*) AS files, CAST(sum(f.n) AS BIGINT) AS raw_rows,
  CAST(round(CAST(100.0 * sum(f.q) / sum(f.n) AS DECIMAL(38,9)), 2) AS DOUBLE) AS quarantined_pct,
  CAST(round(CAST(100.0 * sum(coalesce(l.late, 0)) / sum(f.n) AS DECIMAL(38,9)), 2) AS DOUBLE) AS late_pct,
  CAST(round(CAST(100.0 * sum(coalesce(d.rep, 0)) / sum(f.n) AS DECIMAL(38,9)), 2) AS DOUBLE) AS repeated_pct
FROM f LEFT JOIN m ON f.source_file = m.file_name
  LEFT JOIN l ON f.source_file = l.source_file LEFT JOIN d ON f.source_file = d.source_file
GROUP BY m.origin
"""
