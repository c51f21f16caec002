"""Dimension keys, sequential fact ids, round trip and integrity checks."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortline.operators import star
from cohortline.operators.keys import with_sequential_ids
from cohortline.plans.common import clean_rows, clean_table
from cohortline.plans.star import IntegrityError, build_star, load_star, read_dimensions
from cohortline.sources.tables import Warehouse
from survey_frames import raw_frame

RUN_TIME = datetime(2031, 4, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    return clean_table(spark, small_dir).cache()


def test_keys_follow_code_point_order(spark):
    values = spark.createDataFrame(
        [("race", "asian "), ("race", "asian"), ("race", "Other"), ("race", "ñ"), ("lang", "z")],
        "dimension string, value_text string",
    )
    keys = star.dimension_keys(values).where(F.col("dimension") == "race").orderBy("id").collect()
    assert [(r.id, r.value_text) for r in keys] == [(1, "Other"), (2, "asian"), (3, "asian "), (4, "ñ")]


def test_sequential_ids_are_one_to_n_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") % 13).alias("v"))
    ids = [r.id for r in with_sequential_ids(df).collect()]
    assert sorted(ids) == list(range(1, 5001))


def test_star_round_trip_restores_clean_rows(spark, clean, scratch):
    warehouse = Warehouse(root=scratch)
    result = build_star(clean, warehouse, RUN_TIME)
    fact = warehouse.read(spark, "fact_population")
    assert fact.count() == clean.count()
    assert sorted(r.id for r in fact.select("id").collect()) == list(range(1, clean.count() + 1))
    assert {r[0] for r in fact.select(F.col("created_at").cast("string")).distinct().collect()} == {"2031-04-01 12:00:00"}
    restored = star.restore_from_star(fact, read_dimensions(spark, warehouse))
    assert restored.exceptAll(clean).count() == 0 and clean.exceptAll(restored).count() == 0
    assert result.counts["fact_population"] == clean.count()


def test_planted_violations_are_reported(spark):
    registry = spark.createDataFrame(
        [("race", 1, "white"), ("race", 1, "black"), ("race", 2, "white"), ("race", None, "other"),
         ("gender", 1, "male")],
        "dimension string, id bigint, value_text string",
    )
    got = {(r.dimension, r.kind, r.item, r.occurrences) for r in star.check_unique_keys(registry).collect()}
    assert got == {("race", "null_id", None, 1), ("race", "repeated_id", "1", 2),
                   ("race", "repeated_value", "white", 2)}
    clean = spark.createDataFrame(
        [("white", "male"), ("asian", None), ("asian", "male")], "race string, gender string"
    )
    orphans = star.check_foreign_keys(clean, registry, [("race", "race"), ("gender", "gender")]).collect()
    assert [(r.dimension, r.value_text, r.rows) for r in orphans] == [("race", "asian", 2)]


def test_star_build_refuses_repeated_keys(spark, monkeypatch, clean):
    original = star.dimension_keys

    def doubled(values):
        keys = original(values)
        return keys.unionByName(keys.limit(1))

    monkeypatch.setattr(star, "dimension_keys", doubled)
    with pytest.raises(IntegrityError):
        build_star(clean, None, RUN_TIME)


def test_upsert_keeps_registry_and_adds_new_values(spark):
    registry = spark.createDataFrame(
        [("race", 3, "white", datetime(2030, 1, 1)), ("race", 7, "black", datetime(2030, 1, 2))],
        "dimension string, id bigint, value_text string, created_at timestamp_ntz",
    )
    values = spark.createDataFrame(
        [("race", "white"), ("race", "asian "), ("race", "asian"), ("lang", "english")],
        "dimension string, value_text string",
    )
    merged = {(r.dimension, r.id, r.value_text) for r in star.dimension_upsert(registry, values, RUN_TIME).collect()}
    assert merged == {("race", 3, "white"), ("race", 7, "black"), ("race", 8, "asian"), ("race", 9, "asian "),
                      ("lang", 1, "english")}


def test_appending_twice_doubles_rows_with_distinct_keys(spark, clean, scratch):
    keys = star.dimension_keys(star.dimension_values(clean))
    facts = star.fact_rows(clean, keys)
    warehouse = Warehouse(root=scratch)
    n = warehouse.append_keyed(facts, "fact_population")
    warehouse.append_keyed(facts, "fact_population")
    table = warehouse.read(spark, "fact_population")
    assert table.count() == 2 * n == 2 * clean.count()
    assert table.select("id").distinct().count() == 2 * n
    assert table.where(F.col("created_at").isNull() | F.col("id").isNull()).count() == 0
    assert table.drop("id", "created_at").exceptAll(facts.unionAll(facts)).count() == 0


def test_spellings_of_one_value_are_merged(spark):
    entries = [("race", 5, "White "), ("race", 2, "white"), ("race", 7, "WHITE"), ("race", 3, "black"), ("lang", 5, "white"),
               ("lang", 1, "español"), ("lang", 2, "espanol"), ("lang", 3, "ESPAÑOL "), ("race", 7, "WHITE")]
    registry = spark.createDataFrame(entries, "dimension string, id bigint, value_text string")
    retired = star.retired_keys(registry)
    assert sorted(tuple(r) for r in retired.collect()) == [
        ("lang", 3, "ESPAÑOL ", 1), ("race", 5, "White ", 2), ("race", 7, "WHITE", 2)]
    kept = star.without_retired(registry, retired)
    assert {(r.dimension, r.id) for r in kept.collect()} == {("race", 2), ("race", 3), ("lang", 5), ("lang", 1), ("lang", 2)}
    assert star.retired_keys(kept).isEmpty()
    facts = spark.createDataFrame([(7, 3), (3, 5), (None, 2)], "race_id int, lang_id bigint")
    moved = star.point_to_survivors(facts, retired, [("race", "race"), ("lang", "lang")])
    assert moved.schema == facts.schema
    assert Counter(map(tuple, moved.collect())) == Counter([(2, 1), (3, 5), (None, 2)])
    # A later load still finds the retired spellings.
    keys = {(r.dimension, r.value_text): r.id for r in star.text_keys(kept, retired).collect()}
    assert keys["race", "WHITE"] == 2 and keys["lang", "ESPAÑOL "] == 1 and keys["race", "black"] == 3


def test_facts_use_the_keys_that_the_store_chose(spark, clean, scratch):
    class Backwards(Warehouse):
        """Gives ids that fall from 9000 in steps of 3."""

        def append_keyed(self, df, name):
            used = self.read(spark, name).count() if self.exists(spark, name) else 0
            ids = with_sequential_ids(df).withColumn("id", 9000 - 3 * (F.col("id") + used))
            return self.write(ids, name, mode="append")

    store = Backwards(root=scratch)
    for loads in (1, 2):
        keys = load_star(clean, store)
        restored = star.restore_from_star(store.read(spark, "fact_population"), keys)
        expected = clean if loads == 1 else clean.unionAll(clean)
        assert restored.exceptAll(expected).isEmpty() and expected.exceptAll(restored).isEmpty()
        texts = store.read(spark, "dim_race")
        assert texts.count() == clean.select("race").dropna().distinct().count() and texts.agg(F.max("id")).first()[0] == 8997


def test_an_age_beyond_the_fact_table_is_no_reason_for_quarantine(spark):
    ages = ["3000000000", "1e30", "40"]
    clean = clean_rows(raw_frame(spark, [(a, "white") for a in ages], ["age", "race"]))
    assert sorted(r.age for r in clean.collect()) == [40, 3_000_000_000]
    keys = star.dimension_keys(star.dimension_values(clean))
    assert {r.age for r in star.fact_rows(clean, keys).collect()} == {40, None}
