"""Learned models: podium and retirement probabilities, and driving-style clusters.

Features use only what is known before a race: the grid slot, the
qualifying position, the season, and the driver's and team's record in
earlier races - their previous seasons (a running sum over per-season totals)
and earlier races of the same season (a running sum over per-race totals,
so a team-mate's result in the same race never leaks in). Every window runs
over aggregated rows keyed by driver or team and season, never over a whole
career of raw rows. Models are Spark ML pipelines, trained distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.common import current_qualifying, distinct_lap_times, results_in_known_races
from pitwall.plans.qualifying import qualifying_best_times, qualifying_gap_to_pole
from pitwall.sources import ensure_checkpoint_dir

LAST_TRAINING_SEASON = 2015
# Grid slots above this share one indicator; the slot itself stays a numeric feature.
GRID_SLOTS = 30


def _rate(hits: str, total: str, prior: float, weight: float = 5.0) -> Column:
    """Smoothed rate: hits over total, pulled towards ``prior`` when there is little history."""
    return (F.col(hits) + F.lit(prior * weight)) / (F.col(total) + F.lit(weight))


def _history(known: DataFrame, entity: str, label: str, prefix: str) -> DataFrame:
    """Per (entity, race): label counts over earlier seasons and earlier races of this season."""
    per_race = known.groupBy(entity, "race_year", "raceId", "date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(label).cast("int")).alias("_k")
    )
    per_season = per_race.groupBy(entity, "race_year").agg(F.sum("_n").alias("_sn"), F.sum("_k").alias("_sk"))
    before_season = Window.partitionBy(entity).orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    seasons = per_season.select(
        entity,
        "race_year",
        F.coalesce(F.sum("_sn").over(before_season), F.lit(0)).alias(f"{prefix}_prev_n"),
        F.coalesce(F.sum("_sk").over(before_season), F.lit(0)).alias(f"{prefix}_prev_k"),
    )
    before_race = Window.partitionBy(entity, "race_year").orderBy("date", "raceId").rowsBetween(
        Window.unboundedPreceding, -1
    )
    races = per_race.select(
        entity,
        "race_year",
        "raceId",
        F.coalesce(F.sum("_n").over(before_race), F.lit(0)).alias(f"{prefix}_ytd_n"),
        F.coalesce(F.sum("_k").over(before_race), F.lit(0)).alias(f"{prefix}_ytd_k"),
    )
    return races.join(seasons, [entity, "race_year"])


def race_features(
    known: DataFrame, qualifying: DataFrame | None, label: str, last_training_season: int
) -> tuple[DataFrame, list[str]]:
    """Pre-race features of every current result, with ``label`` as a 0/1 column ``y``.

    Histories are shrunk towards the label's rate over the training seasons
    only. Without ``qualifying`` no qualifying feature is built.
    """
    training = known.where(F.col("race_year") <= last_training_season)
    rate = training.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    rows = known.join(_history(known, "driverId", label, "drv"), ["driverId", "race_year", "raceId"]).join(
        _history(known, "constructorId", label, "team"), ["constructorId", "race_year", "raceId"]
    )
    if qualifying is not None:
        quali = qualifying.groupBy("raceId", "driverId").agg(F.min("position").alias("quali_position"))
        rows = rows.join(quali, ["raceId", "driverId"], "left")
    else:
        rows = rows.withColumn("quali_position", F.lit(None).cast("int"))
    slot = F.when(F.col("grid").between(0, GRID_SLOTS), F.col("grid")).otherwise(F.lit(GRID_SLOTS + 1))
    features = rows.select(
        "resultId",
        "race_year",
        F.col(label).cast("double").alias("y"),
        slot.cast("double").alias("grid_slot"),
        F.col("grid").cast("double").alias("grid"),
        F.log1p(F.greatest(F.col("grid"), F.lit(0)).cast("double")).alias("log_grid"),
        F.coalesce(F.col("quali_position"), F.col("grid")).cast("double").alias("quali_position"),
        F.col("quali_position").isNull().cast("double").alias("no_quali"),
        ((F.col("race_year") - 1950) / 10.0).alias("era"),
        _rate("drv_prev_k", "drv_prev_n", rate).alias("drv_prev_rate"),
        _rate("drv_ytd_k", "drv_ytd_n", rate).alias("drv_ytd_rate"),
        _rate("team_prev_k", "team_prev_n", rate).alias("team_prev_rate"),
        _rate("team_ytd_k", "team_ytd_n", rate).alias("team_ytd_rate"),
        F.log1p(F.col("drv_prev_n").cast("double")).alias("drv_experience"),
    )
    numeric = [
        "grid", "log_grid", "era", "drv_prev_rate", "drv_ytd_rate", "team_prev_rate", "team_ytd_rate", "drv_experience",
    ]
    if qualifying is not None:
        numeric += ["quali_position", "no_quali"]
    return features, numeric


def _probability_model(numeric: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            OneHotEncoder(inputCols=["grid_slot"], outputCols=["grid_onehot"], handleInvalid="keep"),
            VectorAssembler(inputCols=numeric, outputCol="_numeric"),
            StandardScaler(inputCol="_numeric", outputCol="_scaled"),
            VectorAssembler(inputCols=["grid_onehot", "_scaled"], outputCol="features"),
            LogisticRegression(labelCol="y", featuresCol="features", regParam=1e-3, maxIter=100),
        ]
    )


def train_and_score(features: DataFrame, numeric: list[str], output: str, last_training_season: int) -> DataFrame:
    """Fit on seasons up to ``last_training_season``; return ``(result_id, output)`` for later seasons.

    The feature rows are checkpointed once to the shared folder: fitting makes
    several passes over them, and none should recompute the joins and windows
    behind them.
    """
    ensure_checkpoint_dir(features.sparkSession)
    features = features.checkpoint(eager=True)
    train = features.where(F.col("race_year") <= last_training_season)
    score = features.where(F.col("race_year") > last_training_season)
    model = _probability_model(numeric).fit(train)
    return model.transform(score).select(
        F.col("resultId").alias("result_id"), vector_to_array("probability")[1].alias(output)
    )


def podium_model(known: DataFrame, qualifying: DataFrame, last_training_season: int = LAST_TRAINING_SEASON) -> DataFrame:
    """Probability that each later-season result finishes on the podium (positions 1-3)."""
    labelled = known.withColumn("_podium", F.coalesce(F.col("position").between(1, 3), F.lit(False)))
    features, numeric = race_features(labelled, qualifying, "_podium", last_training_season)
    return train_and_score(features, numeric, "p_podium", last_training_season)


def retirement_model(known: DataFrame, last_training_season: int = LAST_TRAINING_SEASON) -> DataFrame:
    """Probability that each later-season result is not classified (position NULL).

    Features: season, grid, and the driver's and team's records in earlier races.
    """
    labelled = known.withColumn("_retired", F.col("position").isNull())
    features, numeric = race_features(labelled, None, "_retired", last_training_season)
    return train_and_score(features, numeric, "p_retire", last_training_season)


def lap_consistency(laps: DataFrame, full_race: int = 5) -> DataFrame:
    """Per driver the spread of lap times relative to their mean, averaged over races; first laps don't count.

    Races with fewer than ``full_race`` timed laps say little on their own, so a driver's short races count
    together as one, each measured against its own mean.
    """
    races = (
        laps.where(F.col("milliseconds").isNotNull() & (F.col("lap") != 1))
        .groupBy("raceId", "driverId")
        .agg(F.try_divide(F.stddev_samp("milliseconds"), F.avg("milliseconds")).alias("_cv"), F.count(F.lit(1)).alias("_n"))
    )
    full = F.col("_n") >= full_race
    pooled = F.sqrt(F.try_divide(F.sum((F.col("_n") - 1) * F.col("_cv") * F.col("_cv")), F.sum(F.col("_n") - 1)))
    races = races.groupBy("driverId", full.alias("_full"), F.when(full, F.col("raceId")).alias("_race"))
    return races.agg(pooled.alias("_cv")).groupBy("driverId").agg(F.avg("_cv").alias("lap_cv"))


def driver_profiles(known: DataFrame, qualifying: DataFrame, laps: DataFrame) -> DataFrame:
    """Per driver: qualifying pace, overtaking, lap consistency and reliability."""
    pace = (
        qualifying_gap_to_pole(qualifying_best_times(qualifying))
        .groupBy(F.col("driver_id").alias("driverId"))
        .agg(F.avg("gap_pct").alias("quali_gap_pct"))
    )
    racing = known.groupBy("driverId").agg(
        F.avg(F.when((F.col("grid") > 0) & F.col("position").isNotNull(), F.col("grid") - F.col("position"))).alias(
            "places_gained"
        ),
        F.avg(F.col("position").isNotNull().cast("double")).alias("finish_rate"),
        F.count(F.lit(1)).alias("starts"),
    )
    return racing.join(pace, "driverId", "left").join(lap_consistency(laps), "driverId", "left")


STYLE_FEATURES = ["quali_gap_pct", "places_gained", "lap_cv", "finish_rate"]


def driver_style_clusters(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means clusters of standardised driver profiles; missing measures take the average driver's value."""
    ensure_checkpoint_dir(profiles.sparkSession)
    # Kept before anything is computed from them: one row per driver, behind which lie all lap times.
    profiles = profiles.select("driverId", "starts", *STYLE_FEATURES).checkpoint(eager=True)
    means = profiles.agg(*[F.avg(c).alias(c) for c in STYLE_FEATURES]).first().asDict()
    filled = profiles.select(
        "driverId", "starts", *[F.coalesce(F.col(c), F.lit(means[c] or 0.0)).alias(c) for c in STYLE_FEATURES]
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=STYLE_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    clustered = pipeline.fit(filled).transform(filled)
    return clustered.select(
        F.col("driverId").alias("driver_id"), F.col("cluster").cast("int"), "starts", *STYLE_FEATURES
    )


def run_podium_model(spark: SparkSession, raw_root: str) -> DataFrame:
    """Podium probability of every result from 2016 on, learned from earlier seasons."""
    return podium_model(results_in_known_races(spark, raw_root), current_qualifying(spark, raw_root))


def run_retirement_model(spark: SparkSession, raw_root: str) -> DataFrame:
    """Retirement probability of every result from 2016 on, learned from earlier seasons."""
    return retirement_model(results_in_known_races(spark, raw_root))


def run_driver_style_clusters(spark: SparkSession, raw_root: str) -> DataFrame:
    """Drivers grouped by racing profile."""
    profiles = driver_profiles(
        results_in_known_races(spark, raw_root), current_qualifying(spark, raw_root), distinct_lap_times(spark, raw_root)
    )
    return driver_style_clusters(profiles)
