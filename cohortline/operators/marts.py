"""Cohort marts: grouped means and shares over the enriched table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.folding import folded
from cohortline.functions.rounding import round_half_up
from cohortline.functions.scores import commute_stress, employment_stress
from cohortline.schema import COHORT


def paid_workers(enriched: DataFrame) -> DataFrame:
    """Rows flagged as paid workers; input of the income and hours marts."""
    return enriched.where(F.col("paid_worker"))


def paid_commuters(enriched: DataFrame) -> DataFrame:
    """Paid workers with a positive commute; input of both stress marts."""
    return enriched.where(F.col("paid_worker") & (F.col("time_to_work") > 0))


def add_commute_stress(df: DataFrame, out: str = "commute_stress") -> DataFrame:
    return df.withColumn(out, commute_stress(F.col("time_to_work"), F.col("hrs_work"), F.col("age_group")))


def add_employment_stress(df: DataFrame, out: str = "employment_stress") -> DataFrame:
    return df.withColumn(out, employment_stress(F.col("income"), F.col("hrs_work"), F.col("age_group")))


def grouped_mean(
    df: DataFrame, value: str, out: str, places: int, keys: Sequence[str] = COHORT
) -> DataFrame:
    """Mean of ``value`` per group, rounded half up; null is its own group.

    A hash aggregate with map-side partial sums: a cohort holding a third of
    all rows sends one partial row per task through the shuffle.
    """
    return df.groupBy(*keys).agg(round_half_up(F.avg(value), places).alias(out))


def grouped_share(
    df: DataFrame, key: str, condition, out: str, places: int = 2
) -> DataFrame:
    """Percentage of a group's rows meeting ``condition``, rounded half up."""
    share = F.lit(100.0) * F.count_if(condition) / F.count(F.lit(1))
    return df.groupBy(key).agg(round_half_up(share, places).alias(out))


def mart_income_avg(enriched: DataFrame) -> DataFrame:
    return grouped_mean(paid_workers(enriched), "income", "average_income", 0)


def mart_hrs_work_avg(enriched: DataFrame) -> DataFrame:
    return grouped_mean(paid_workers(enriched), "hrs_work", "average_hours", 1)


def mart_commute_stress_avg(enriched: DataFrame) -> DataFrame:
    scored = add_commute_stress(paid_commuters(enriched))
    return grouped_mean(scored, "commute_stress", "average_commute_stress", 2)


def mart_employment_stress_avg(enriched: DataFrame) -> DataFrame:
    scored = add_employment_stress(paid_commuters(enriched))
    return grouped_mean(scored, "employment_stress", "average_employment_stress", 2)


def mart_children_pct_by_race(enriched: DataFrame) -> DataFrame:
    return grouped_share(enriched, "race", F.col("age_group") == "child", "child_percentage")


def comparable_pay_gap(enriched: DataFrame) -> DataFrame:
    """Per education level, by how many percent paid women earn less than men, overall and than comparable men.

    A man is comparable to a woman if education, race, age group and hours are
    equal. Rows are added up per such cell in one grouped pass; a woman's
    comparable men then stand beside her as their cell's mean, so nobody is
    joined with anybody. Spellings of 'female' and 'male' that differ in case
    or surrounding space count; other genders do not take part.
    """
    gender = folded(F.col("gender"))
    workers = paid_workers(enriched).withColumn("_woman", gender == "female").where(gender.isin("female", "male"))
    sums = []
    for name, test in (("women", F.col("_woman")), ("men", ~F.col("_woman"))):
        sums += [F.count_if(test).alias(name), F.sum(F.when(test, F.col("income"))).alias(f"{name}_income")]
    cells = workers.groupBy("edu", "race", "age_group", "hrs_work").agg(*sums)
    matched = (F.col("women") > 0) & (F.col("men") > 0)
    totals = cells.groupBy("edu").agg(
        F.sum("women").alias("women"),
        F.sum("men").alias("men"),
        F.coalesce(F.sum(F.when(matched, F.col("women"))), F.lit(0)).alias("matched_women"),
        F.sum("women_income").alias("_women_income"),
        F.sum("men_income").alias("_men_income"),
        F.sum(F.when(matched, F.col("women_income"))).alias("_matched_income"),
        F.sum(F.when(matched, F.col("women") * F.try_divide("men_income", "men"))).alias("_comparable_income"),
    )
    women, men = F.try_divide("_women_income", "women"), F.try_divide("_men_income", "men")
    return totals.select(
        "edu", "women", "men", "matched_women",
        round_half_up(100 * (men - women) / men, 2).alias("raw_gap"),
        # Both means are over the matched women, whose number cancels out.
        round_half_up(100 * (F.col("_comparable_income") - F.col("_matched_income")) / F.col("_comparable_income"), 2).alias(
            "comparable_gap"
        ),
    )


# Published order of each mart: (metric column, ascending?).
MART_ORDER = {
    "dmart_income_avg": ("average_income", True),
    "dmart_hrs_work_avg": ("average_hours", False),
    "dmart_commute_stress_score_avg": ("average_commute_stress", False),
    "dmart_employment_stress_score_avg": ("average_employment_stress", False),
    "dmart_children_pct_by_race": ("child_percentage", False),
}


def sort_by_income(enriched: DataFrame) -> DataFrame:
    """Order rows by income, highest first, nulls last, as the enriched table is published.

    A global sort range-partitions on its keys, and a range cannot split
    equal keys: if a third of the rows share one income (null, say), one
    task would sort them all. A row hash as a second key lets the sampled
    range bounds cut through such a run. Inside a range only the income is
    sorted by, which spares comparing whole rows wherever incomes are equal.
    """
    income = F.desc_nulls_last("income")
    return enriched.repartitionByRange(income, F.xxhash64(*enriched.columns)).sortWithinPartitions(income)


def published_order(mart: DataFrame, table: str) -> list[Column]:
    """A mart is published in the order of its metric; group keys break ties."""
    metric, ascending = MART_ORDER[table]
    keys = [c for c in mart.columns if c != metric]
    first = F.asc_nulls_first(metric) if ascending else F.desc_nulls_last(metric)
    return [first, *[F.asc_nulls_first(k) for k in keys]]


def sort_mart(mart: DataFrame, table: str) -> DataFrame:
    """Order a mart as it is published."""
    return mart.orderBy(*published_order(mart, table))


def cohort_marts(enriched: DataFrame) -> dict[str, DataFrame]:
    """The five marts by published table name, unordered."""
    return {
        "dmart_income_avg": mart_income_avg(enriched),
        "dmart_hrs_work_avg": mart_hrs_work_avg(enriched),
        "dmart_commute_stress_score_avg": mart_commute_stress_avg(enriched),
        "dmart_employment_stress_score_avg": mart_employment_stress_avg(enriched),
        "dmart_children_pct_by_race": mart_children_pct_by_race(enriched),
    }


def marts_listing(marts: dict[str, DataFrame]) -> DataFrame:
    """All marts as one ordered listing: mart, cohort keys, metric."""
    parts = []
    for table, mart in marts.items():
        metric, ascending = MART_ORDER[table]
        cols = [F.lit(table).alias("mart")]
        for k in COHORT:
            cols.append((F.col(k) if k in mart.columns else F.lit(None).cast("string")).alias(k))
        cols.append(F.col(metric).cast("double").alias("metric"))
        cols.append(F.when(F.lit(ascending), F.col(metric)).otherwise(-F.col(metric)).alias("_order"))
        parts.append(mart.select(*cols))
    listing = parts[0]
    for p in parts[1:]:
        listing = listing.unionByName(p)
    return listing.orderBy("mart", F.asc_nulls_first("_order"), *COHORT).drop("_order")


def cohort_profile(enriched: DataFrame) -> DataFrame:
    """Per cohort: respondents, paid workers, paid commuters and the four means.

    One grouped pass over the enriched table with conditional aggregates; a
    mean is null where the cohort has no row in that mart.
    """
    pw = F.col("paid_worker")
    pc = pw & (F.col("time_to_work") > 0)
    cs = commute_stress(F.col("time_to_work"), F.col("hrs_work"), F.col("age_group"))
    es = employment_stress(F.col("income"), F.col("hrs_work"), F.col("age_group"))
    return enriched.groupBy(*COHORT).agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count_if(pw).alias("paid_workers"),
        F.count_if(pc).alias("paid_commuters"),
        round_half_up(F.avg(F.when(pw, F.col("income"))), 0).alias("average_income"),
        round_half_up(F.avg(F.when(pw, F.col("hrs_work"))), 1).alias("average_hours"),
        round_half_up(F.avg(F.when(pc, cs)), 2).alias("average_commute_stress"),
        round_half_up(F.avg(F.when(pc, es)), 2).alias("average_employment_stress"),
    )
