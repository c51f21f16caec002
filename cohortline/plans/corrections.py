"""Replacing faulty survey lines by the corrected ones an office sends back.

The published lines are never rewritten: corrections are stored beside them and
laid over them when they are read. The clean table is carried over except for
the respondents that a replaced line or its correction holds. Those are worked
out again from all lines, which settles whether a repeated respondent has lost
the last line holding it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.operators.dedup import dedup_employed
from cohortline.operators.enrich import population_enriched
from cohortline.operators.joins import join_small, match_small, materialize
from cohortline.plans.ingest import DEDUP_COMPARE, ingest, quarantined_values, staged_lines
from cohortline.plans.marts import publish_marts
from cohortline.schema import CLEAN_COLUMNS, QUARANTINE_TABLE
from cohortline.sources.releases import Releases
from cohortline.sources.tables import Warehouse

LINE = ["source_file", "line_no"]
CORRECTED_LINES = "corrected_lines"


def release_survey(raw: DataFrame, releases: Releases) -> None:
    """Load raw rows and release their lines, quarantine, clean table, enriched table and marts."""
    folder = releases.new_folder()
    warehouse = Warehouse(root=folder)
    clean = ingest(raw, folder, warehouse, view_name=None).clean
    counts = publish_marts(population_enriched(clean), warehouse)
    releases.publish({name: f"{folder}/{name}" for name in ["silver", "clean", QUARANTINE_TABLE, *counts]})


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """One raw row per corrected line: the one received last, ties settled by the answers."""
    answers = [c for c in corrections.columns if c not in LINE and c != "received_at"]
    return corrections.groupBy(*LINE).agg(F.max(F.struct("received_at", *answers)).alias("row")).select(*LINE, "row.*")


def corrected_over(lines: DataFrame, corrected: DataFrame) -> DataFrame:
    """``lines`` with every corrected line, and all its copies, replaced by one row."""
    return join_small(lines, corrected.select(*LINE), LINE, "left_anti").unionByName(corrected)


def clean_table_after(clean: DataFrame, lines: DataFrame, changed: DataFrame) -> DataFrame:
    """The clean table once ``changed`` lines have left or joined ``lines``, which holds what there is now.

    Rows that equal no changed line in the clean columns stay as they are.
    Equal rows are always handled together, so the rest can be deduplicated on
    its own.
    """
    valid = F.col("status") == "valid"
    touched = materialize(changed.where(valid).select(*CLEAN_COLUMNS).distinct())
    untouched = match_small(clean, touched, CLEAN_COLUMNS, "left_anti")
    again = dedup_employed(match_small(lines.where(valid), touched, CLEAN_COLUMNS, "left_semi"), DEDUP_COMPARE)
    return untouched.unionByName(again.select(*CLEAN_COLUMNS))


def apply_corrections(corrections: DataFrame, releases: Releases) -> DataFrame:
    """Replace lines by their corrections and release the clean table and marts anew; the clean table.

    ``corrections`` are raw survey rows; ``source_file`` and ``line_no`` name
    the line each one replaces, together with all copies of that line. Of
    several corrections of a line the latest received counts. One for a line
    that was never delivered is ignored, and one that breaks a type rule puts
    its line into quarantine. Applying the same corrections again changes
    nothing.
    """
    spark = releases.spark
    new = materialize(staged_lines(latest_corrections(corrections)))
    delivered = releases.read("silver", new.schema)
    if CORRECTED_LINES in releases.tables():
        earlier = releases.read(CORRECTED_LINES)
    else:
        earlier = spark.createDataFrame([], new.schema)
    replaced = materialize(join_small(corrected_over(delivered, earlier), new.select(*LINE), LINE, "left_semi"))
    new = new.join(replaced.select(*LINE), LINE, "left_semi")

    folder = releases.new_folder()
    warehouse = Warehouse(root=folder)
    warehouse.write(corrected_over(earlier, new), CORRECTED_LINES)
    lines = corrected_over(delivered, warehouse.read(spark, CORRECTED_LINES))
    warehouse.write(quarantined_values(lines), QUARANTINE_TABLE)
    warehouse.write(clean_table_after(releases.read("clean"), lines, replaced.unionByName(new)), "clean")
    counts = publish_marts(population_enriched(warehouse.read(spark, "clean")), warehouse)
    written = [CORRECTED_LINES, QUARANTINE_TABLE, "clean", *counts]
    releases.publish({name: f"{folder}/{name}" for name in written}, keep_others=True)
    return releases.read("clean")
