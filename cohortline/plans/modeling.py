"""Learned jobs: respondent segments and income imputation.

Segments come from Spark ML's distributed k-means (k-means|| seeding) on
standardized measures. Missing incomes are filled by cell-median
imputation, the survey practice of taking the median income of similar
reporting respondents, backing off to coarser cells where a cell is thin;
incomes are heavy-tailed and often zero, which this handles better than a
mean-fitting regression. Rows never leave the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators.joins import join_small, materialize
from cohortline.operators.running import totals_before
from cohortline.plans.common import clean_table
from cohortline.schema import CLEAN_COLUMNS

SEGMENT_FEATURES = ["hrs_work", "income", "time_to_work", "age"]
# Most rows that one task of the clustering keeps, at about 100 bytes each.
ROWS_PER_TASK = 2_000_000


def segment_pipeline(k: int = 6, seed: int = 7) -> Pipeline:
    """Median-impute the four measures, standardize them, cluster with k-means."""
    imputed = [f"_{c}_f" for c in SEGMENT_FEATURES]
    return Pipeline(
        stages=[
            Imputer(inputCols=SEGMENT_FEATURES, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="_raw_features"),
            StandardScaler(inputCol="_raw_features", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=40),
        ]
    )


def spread_rows(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` in enough partitions that none has to hold many more than ``rows_per_task`` rows.

    Stored columns are so small that one part of a file can hold tens of
    millions of rows. Tables with few rows per partition stay as they are.
    """
    largest = df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] or 0
    if largest <= rows_per_task:
        return df
    return df.repartition(-(-df.count() // rows_per_task) * 2, F.monotonically_increasing_id())


def assign_segments(clean: DataFrame, k: int = 6, seed: int = 7) -> tuple[DataFrame, PipelineModel]:
    """Each clean row with its segment (0..k-1), and the fitted pipeline.

    The clustering goes over the rows many times and keeps their features for
    that, so these are spread over tasks by number.
    """
    typed = clean.withColumn("_age_d", F.col("age").cast("double"))
    features = [c if c != "age" else "_age_d" for c in SEGMENT_FEATURES]
    pipeline = segment_pipeline(k, seed)
    pipeline.getStages()[0].setInputCols(features)
    *preparing, clustering = pipeline.getStages()
    prepared = Pipeline(stages=preparing).fit(typed)
    clusters = clustering.fit(spread_rows(prepared.transform(typed).select("_features")))
    model = PipelineModel([*prepared.stages, clusters])
    scored = model.transform(typed)
    return scored.select(*CLEAN_COLUMNS, F.col("segment").cast("int").alias("segment")), model


def respondent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean respondents grouped into six segments by hours, income, commute and age."""
    segmented, _ = assign_segments(clean_table(spark, data_dir, durable=True))
    return segmented


# Answer cells for income, finest first; a row takes the median income of the
# finest cell that holds enough reporting respondents.
INCOME_CELLS = [
    ["employment", "edu", "gender", "_age_band", "_hours_band"],
    ["employment", "edu", "_age_band", "_hours_band"],
    ["employment", "_age_band", "_hours_band"],
    ["employment", "_hours_band"],
    ["employment"],
    [],
]
HOURS_BANDS = [(1, "none"), (20, "short"), (35, "part"), (45, "full"), (60, "long")]


@dataclass
class IncomeModel:
    """Median income per answer cell at every level, learned from reporting rows."""

    levels: list[DataFrame]
    min_rows: int


def income_cells(df: DataFrame) -> DataFrame:
    """Helper columns defining the cells: age group and a band of weekly hours."""
    from cohortline.functions.banding import age_group, band

    hours = band(F.col("hrs_work"), HOURS_BANDS, "very long")
    return df.withColumns(
        {"_age_band": age_group(F.col("age")), "_hours_band": F.coalesce(hours, F.lit("unknown"))}
    )


def fit_income_model(clean: DataFrame, min_rows: int = 30) -> IncomeModel:
    """Median income of reporting respondents per cell, for every cell level.

    The rows are read once, to count them per finest cell and income; all
    levels add these counts up. A median is the smallest income that at least
    half of the cell's respondents do not exceed. The counts are summed up
    range by range, so neither a cell with a third of all rows nor one with
    millions of different incomes falls to one task. The results hold one row
    per cell, bounded by the answer vocabularies.
    """
    known = income_cells(clean).where(F.col("income").isNotNull())
    finest = INCOME_CELLS[0]
    counts = materialize(known.groupBy(*finest, "income").agg(F.count(F.lit(1)).alias("_rows")))
    cells = [
        F.struct(F.lit(i).alias("level"), *[(F.col(k) if k in keys else F.lit(None).cast("string")).alias(k) for k in finest])
        for i, keys in enumerate(INCOME_CELLS)
    ]
    by_level = counts.select(F.explode(F.array(*cells)).alias("_cell"), "income", "_rows")
    by_level = by_level.groupBy("_cell", "income").agg(F.sum("_rows").alias("_rows"))
    ranked = materialize(totals_before(by_level, ["_cell"], "income", {"_smaller": F.col("_rows")}))
    sizes = materialize(ranked.groupBy("_cell").agg(F.sum("_rows").alias("_size")))
    upper = join_small(ranked, sizes, "_cell", "inner").where(2 * (F.col("_smaller") + F.col("_rows")) >= F.col("_size"))
    medians = materialize(upper.groupBy("_cell", "_size").agg(F.min("income").alias("_median")))
    levels = []
    for i, keys in enumerate(INCOME_CELLS):
        level = medians.where((F.col("_cell.level") == i) & (F.col("_size") >= (min_rows if keys else 1)))
        levels.append(level.select(*[f"_cell.{k}" for k in keys], F.col("_median").alias(f"_median_{i}")))
    return IncomeModel(levels=levels, min_rows=min_rows)


def predict_income(model: IncomeModel, rows: DataFrame) -> DataFrame:
    """Rows with ``_predicted``: the median of the finest qualifying cell.

    The cell tables are small and checked: each is broadcast when its row
    count allows, so scoring is a map-side pass over the rows.
    """
    out = income_cells(rows)
    for i, (keys, cells) in enumerate(zip(INCOME_CELLS, model.levels)):
        if keys:
            renamed = cells.select(*[F.col(k).alias(f"_k{i}_{k}") for k in keys], f"_median_{i}")
            cond = [out[k].eqNullSafe(renamed[f"_k{i}_{k}"]) for k in keys]
            out = join_small(out, renamed, cond, "left").drop(*[f"_k{i}_{k}" for k in keys])
        else:
            overall = cells.first()
            out = out.withColumn(f"_median_{i}", F.lit(overall[0] if overall else None).cast("double"))
    medians = [F.col(f"_median_{i}") for i in range(len(INCOME_CELLS))]
    return out.withColumn("_predicted", F.coalesce(*medians)).drop(
        "_age_band", "_hours_band", *[f"_median_{i}" for i in range(len(INCOME_CELLS))]
    )


def impute_income(clean: DataFrame, model: IncomeModel) -> DataFrame:
    """The clean rows with missing incomes filled by the model; a flag marks filled rows."""
    scored = predict_income(model, clean)
    return scored.select(
        *[c for c in CLEAN_COLUMNS if c != "income"],
        F.coalesce(F.col("income"), F.col("_predicted")).alias("income"),
        F.col("income").isNull().alias("income_imputed"),
    ).select(*CLEAN_COLUMNS, "income_imputed")


def income_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table with every missing income filled by a model learned from the rest."""
    clean = clean_table(spark, data_dir, durable=True)
    return impute_income(clean, fit_income_model(clean))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per respondent segment: its size and the median of each clustering measure.

    Medians come from mergeable quantile sketches per segment, so a segment
    holding most respondents costs one sketch per task.
    """
    segmented, _ = assign_segments(clean_table(spark, data_dir, durable=True))
    return segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("respondents"),
        *[F.percentile_approx(c, 0.5, 10000).cast("double").alias(f"median_{c}") for c in SEGMENT_FEATURES],
    )


def imputed_income_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paid-worker income mart over the table with missing incomes filled.

    Compared with the plain mart, it shows how much respondents without a
    reported income would move each cohort's mean; ``imputed_workers``
    counts the paid workers whose income was filled.
    """
    from cohortline.functions.rounding import round_half_up
    from cohortline.operators.enrich import population_banded
    from cohortline.operators.marts import paid_workers, sort_mart

    clean = clean_table(spark, data_dir, durable=True)
    filled = impute_income(clean, fit_income_model(clean))
    workers = paid_workers(population_banded(filled))
    mart = workers.groupBy("gender", "edu", "race", "age_group").agg(
        round_half_up(F.avg("income"), 0).alias("average_income"),
        F.count_if("income_imputed").alias("imputed_workers"),
    )
    return sort_mart(mart, "dmart_income_avg")
