"""Driver and car told apart: how each driver would score in an average car.

A result's score is taken as the mean of all plus an effect of the driver plus one of the car (a team in a season).
Penalised least squares gives exactly one solution. The links between drivers and cars are sparse, so the equations
are never written out as a matrix: each step sends a value along every link, from drivers to cars and back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.common import results_in_known_races
from pitwall.plans.features import uniform_score
from pitwall.sources import ensure_checkpoint_dir

#: Weight of the squared effects, against the squared errors of all results.
PENALTY = 10.0


def driver_car_effects(
    known: DataFrame, penalty: float = PENALTY, tolerance: float = 1e-5, max_steps: int = 1000
) -> DataFrame:
    """``driver_id, entries, mean_score, neutral_score`` from results with ``race_year``.

    The cars' effects follow from the drivers', which leaves equations for the drivers alone. They are solved by
    conjugate gradients. No effect is further from the exact one than the length of what is left over, divided by
    the penalty; the steps end once that is under ``tolerance``. Not getting there is an error, never a result.
    """
    ensure_checkpoint_dir(known.sparkSession)
    links = (
        known.select("driverId", "constructorId", "race_year", uniform_score().alias("score"))
        .groupBy("driverId", "constructorId", "race_year")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score"))
        .checkpoint()
    )
    car = ["constructorId", "race_year"]
    mean = links.agg(F.try_divide(F.sum("score"), F.sum("n"))).head()[0]

    def back_from_cars(per_link: DataFrame) -> DataFrame:
        """For each driver the sum over its cars of what ``per_link`` adds up to at the car, shrunk by the car's size."""
        cars = per_link.groupBy(*car).agg((F.sum("sent") / (F.sum("n") + penalty)).alias("sent"))
        return links.join(cars, car).groupBy("driverId").agg(F.sum(F.col("n") * F.col("sent")).alias("back"))

    def above_mean(n: str) -> Column:
        return F.col("score") - F.lit(mean) * F.col(n)

    drivers = links.groupBy("driverId").agg(F.sum("n").alias("entries"), F.sum("score").alias("score"))
    start = back_from_cars(links.withColumn("sent", above_mean("n")))
    size = F.col("entries") + penalty
    state = drivers.join(start, "driverId").select(
        "driverId", "entries", "score", F.lit(0.0).alias("effect"), (above_mean("entries") - F.col("back")).alias("left")
    )
    state = state.withColumn("step", F.col("left") / size)
    for _ in range(max_steps):
        sent = links.join(state.select("driverId", "step"), "driverId").withColumn("sent", F.col("n") * F.col("step"))
        state = state.join(back_from_cars(sent), "driverId").withColumn("moved", size * F.col("step") - F.col("back")).drop("back").checkpoint()
        totals = state.agg(
            F.sum(F.col("left") * F.col("left")).alias("length"),
            F.sum(F.col("left") * F.col("left") / size).alias("old"),
            F.sum(F.col("step") * F.col("moved")).alias("along"),
            F.sum(F.col("left") * F.col("moved") / size).alias("cross"),
            F.sum(F.col("moved") * F.col("moved") / size).alias("moved"),
        ).head()
        if (totals["length"] or 0.0) ** 0.5 <= tolerance * penalty:
            return state.select(
                F.col("driverId").alias("driver_id"),
                "entries",
                (F.col("score") / F.col("entries")).alias("mean_score"),
                (F.lit(mean) + F.col("effect")).cast("double").alias("neutral_score"),
            )
        far = totals["old"] / totals["along"]
        new = totals["old"] - 2 * far * totals["cross"] + far * far * totals["moved"]
        left = F.col("left") - far * F.col("moved")
        state = state.select(
            "driverId",
            "entries",
            "score",
            (F.col("effect") + far * F.col("step")).alias("effect"),
            left.alias("left"),
            (left / size + max(0.0, new) / totals["old"] * F.col("step")).alias("step"),
        )
    raise RuntimeError(f"effects were still moving after {max_steps} steps; allow more")


def run_driver_car_effects(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each driver's mean score, and the one to expect in an average car."""
    return driver_car_effects(results_in_known_races(spark, raw_root))
