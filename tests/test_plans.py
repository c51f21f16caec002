"""Physical plans have the shape the design relies on."""

import contextlib
import io
import os

import pytest

from cohortline.functions.scores import register_score_functions
from cohortline.operators import enrich, marts, star
from cohortline.operators.joins import materialize
from cohortline.operators.profiling import exact_repeat_rows
from cohortline.plans.common import clean_table, survey_rows
from cohortline.plans.ingest import ingest, staged_lines
from cohortline.sources.tables import Warehouse


def plan(df, extended: bool = False) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(extended=extended)
    return out.getvalue()


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    return clean_table(spark, small_dir)


def test_marts_run_without_python_or_window(clean):
    banded = enrich.population_banded(clean)
    for mart in marts.cohort_marts(banded).values():
        text = plan(mart)
        assert "Python" not in text and "ArrowEval" not in text
        assert "Window" not in text


def test_sql_score_functions_are_inlined(spark, clean):
    register_score_functions(spark)
    enrich.population_banded(clean).createOrReplaceTempView("banded_for_plan")
    text = plan(spark.sql(
        "SELECT commute_stress_score(time_to_work, hrs_work, age_group), "
        "employment_stress_score(income, hrs_work, age_group) FROM banded_for_plan"
    ))
    assert "Python" not in text


def test_six_broadcast_lookups(clean):
    keys = materialize(star.dimension_keys(star.dimension_values(clean)))
    text = plan(star.lookup_dimension_keys(clean, keys))
    assert text.count("BroadcastHashJoin") == 6
    assert "SortMergeJoin" not in text


def test_no_broadcast_is_forced_over_the_bound(clean):
    keys = materialize(star.dimension_keys(star.dimension_values(clean)))
    assert "strategy=broadcast" in plan(star.lookup_dimension_keys(clean, keys), extended=True)
    # Over the bound the join is left to Spark's own size-based choice.
    text = plan(star.lookup_dimension_keys(clean, keys, max_broadcast_rows=0), extended=True)
    assert "strategy=broadcast" not in text


def test_histogram_rank_windows_only_the_rank_table(clean):
    ranked = enrich.percent_rank_by_histogram(clean, ["gender", "employment"], "hrs_work", "p")
    text = plan(ranked)
    # The window ran on the checkpointed rank table, not on the rows.
    assert "Window" not in text
    assert "BroadcastHashJoin" in text


def test_published_sort_has_a_spreading_second_key(clean):
    text = plan(marts.sort_by_income(enrich.population_banded(clean)))
    assert "xxhash64" in text and "rangepartitioning" in text


def test_published_sort_compares_only_incomes_inside_a_range(clean):
    sorts = [line for line in plan(marts.sort_by_income(enrich.population_banded(clean))).splitlines() if "Sort [" in line]
    assert sorts and all("xxhash64" not in line and line.count("NULLS") == 1 for line in sorts)


def test_type_rules_run_in_generated_code(spark, small_dir):
    assert "lambda" not in plan(staged_lines(survey_rows(spark, small_dir)))


def test_staged_rows_are_not_split_by_status(spark, small_dir, scratch):
    """A split would sort all rows of a task in memory."""
    ingest(survey_rows(spark, small_dir), scratch, Warehouse(root=scratch), view_name=None)
    assert not [name for name in os.listdir(f"{scratch}/silver") if "=" in name]


def test_repeated_rows_are_grouped_by_a_binary_digest(spark, small_dir):
    """As text the digest would take twice the memory."""
    assert "unhex(sha2" in plan(exact_repeat_rows(survey_rows(spark, small_dir)))
