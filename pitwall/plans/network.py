"""Driver networks: team-mate communities, degrees of separation, and a beat-graph rank.

Team-mates are drivers with current results in the same race for the same
team. The graph is kept as driver -> (race, team) membership, so no job ever
lists all pairs of a group. The beat graph (who finished behind whom) is
never materialised either: each PageRank iteration sums, per race, the
scores of the cars that finished behind each car with a window ordered by
position, which is linear in the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators import rank_by
from pitwall.operators.graph import bfs_hops, connected_components
from pitwall.plans.common import CURRENT_RESULTS_SQL, current_results
from pitwall.sources import ensure_checkpoint_dir

TEAM_IN_RACE = ("raceId", "constructorId")


def teammate_membership(current: DataFrame) -> DataFrame:
    """Distinct (driver, race, team) of current results with a known race id."""
    return current.where(F.col("raceId").isNotNull()).select("driverId", *TEAM_IN_RACE).distinct()


def teammate_components(current: DataFrame) -> DataFrame:
    """Every driver with its community (smallest driver id in it) and the community's size."""
    labels = connected_components(teammate_membership(current), "driverId", TEAM_IN_RACE)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("driverId").alias("driver_id"), F.col("component").alias("component_id"), "component_size"
    )


def teammate_distance(current: DataFrame, source: int) -> DataFrame:
    """Degrees of separation through team-mates from ``source`` to every reachable driver."""
    hops = bfs_hops(teammate_membership(current), "driverId", TEAM_IN_RACE, source)
    return hops.select(F.col("driverId").alias("driver_id"), "hops")


def _beat_counts(rows: DataFrame) -> DataFrame:
    """Per result: links to cars ahead (out) and behind (in), cars of the same driver excluded, and the latter behind (own)."""
    race = Window.partitionBy("raceId").orderBy("position")
    own = Window.partitionBy("raceId", "driverId").orderBy("position")
    before, after = (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)
    count = F.count(F.lit(1))
    return rows.select(
        "raceId",
        "driverId",
        "position",
        (count.over(race.rangeBetween(*before)) - count.over(own.rangeBetween(*before))).alias("out_links"),
        (count.over(race.rangeBetween(*after)) - count.over(own.rangeBetween(*after))).alias("in_links"),
        count.over(own.rangeBetween(*after)).alias("own_links"),
    )


def _beat_step(linked: DataFrame, nodes: DataFrame, scores: DataFrame, damping: float, n: int) -> DataFrame:
    """One step of the random walk: ``driverId, score, share``, where ``share`` is what each link of a driver passes on.

    With ``linked`` and ``scores`` both dealt out by driver, results are shuffled and sorted once, by race.
    A driver's own cars behind all pass on the driver's share, so their number is enough to take them out.
    """
    behind = Window.partitionBy("raceId").orderBy(F.desc("position")).rangeBetween(Window.unboundedPreceding, -1)
    passed = linked.join(scores.select("driverId", "share"), "driverId").select(
        "driverId", "share", F.coalesce(F.sum("share").over(behind), F.lit(0.0)).alias("gain")
    )
    gains = passed.groupBy("driverId").agg(F.sum("gain").alias("gain"), F.max("share").alias("share"))
    score = F.lit((1.0 - damping) / n) + F.lit(damping) * (F.col("gain") - F.col("own_links") * F.col("share"))
    moved = gains.join(nodes, "driverId").select("driverId", "out_links", score.alias("score"))
    return moved.select("driverId", "score", _share())


def _share() -> Column:
    return F.when(F.col("out_links") > 0, F.col("score") / F.col("out_links")).otherwise(0.0).alias("share")


def beat_graph_rank(
    current: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_iterations: int = 300,
    steps_per_job: int = 10,
) -> DataFrame:
    """PageRank on the graph where each car links to every car that finished ahead of it in a race.

    Scores sum to 1; drivers without outgoing links spread their score over
    all drivers. What they spread adds the same to everyone, which only scales
    the solution, so it is left out of the steps and made up for by scaling the
    scores to a sum of 1 at the end. Iterates until the scores are as close to
    the solution as when a single step moves less than ``tolerance`` of their
    total (L1).
    """
    spark = current.sparkSession
    ensure_checkpoint_dir(spark)
    rows = current.where(F.col("raceId").isNotNull() & F.col("position").isNotNull()).select(
        "raceId", "driverId", "position"
    )
    results = _beat_counts(rows).checkpoint(eager=True)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = (
        results.groupBy("driverId")
        .agg(*[F.sum(c).alias(c) for c in ("out_links", "in_links", "own_links")])
        .where((F.col("out_links") > 0) | (F.col("in_links") > 0))
        .select("driverId", "out_links", "own_links")
        .repartition(tasks, "driverId")
        .sortWithinPartitions("driverId")
        .checkpoint(eager=True)
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "driver_id bigint, score double, rank int")
    linked = results.join(nodes.select("driverId"), "driverId", "left_semi").select("raceId", "driverId", "position")
    linked = linked.repartition(tasks, "driverId").sortWithinPartitions("driverId").cache()
    linked.count()
    scores = nodes.withColumn("score", F.lit(1.0 / n)).select("driverId", "score", _share())
    done, moved = 0, None
    while done < max_iterations:
        # ``steps_per_job`` steps are chained lazily and run as one job.
        steps = min(steps_per_job, max_iterations - done)
        state = scores
        for _ in range(steps):
            state = _beat_step(linked, nodes, state, damping, n)
        done += steps
        state = state.checkpoint(eager=True)
        change = state.join(scores.select("driverId", F.col("score").alias("_old")), "driverId")
        moved, total = change.agg(F.sum(F.abs(F.col("score") - F.col("_old"))), F.sum("score")).first()
        scores = state
        # Each step brings the scores closer to the solution by the damping factor at least.
        left = damping**steps / (1 - damping**steps)
        if moved * left < tolerance * total * damping / (1 - damping):
            break
    else:
        raise RuntimeError(f"scores still moved by {moved} after {max_iterations} iterations; allow more")
    linked.unpersist()
    shares = scores.select(F.col("driverId").alias("driver_id"), (F.col("score") / total).alias("score"))
    return rank_by(shares, ["score"])


def run_teammate_components(spark: SparkSession, raw_root: str) -> DataFrame:
    """Team-mate communities of all drivers."""
    return teammate_components(current_results(spark, raw_root))


def run_teammate_distance(spark: SparkSession, raw_root: str, source: int = 1) -> DataFrame:
    """Degrees of separation through team-mates from one driver (default: driver 1)."""
    return teammate_distance(current_results(spark, raw_root), source)


def run_beat_graph_rank(spark: SparkSession, raw_root: str) -> DataFrame:
    """Drivers ranked by a random-walk score on who finished behind whom."""
    return beat_graph_rank(current_results(spark, raw_root))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests. Recursive closure over
# team-mate pairs: fine for a check on small tables, which is why the jobs above never do it.
_TEAMMATES_SQL = f"""
m AS (SELECT DISTINCT driverId, raceId, constructorId FROM ({CURRENT_RESULTS_SQL}) WHERE raceId IS NOT NULL),
e AS (SELECT DISTINCT a.driverId AS a, b.driverId AS b FROM m a JOIN m b USING (raceId, constructorId))
"""

TEAMMATE_COMPONENTS_SQL = f"""
WITH RECURSIVE {_TEAMMATES_SQL},
reach(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a)
SELECT a AS driver_id, min(b) AS component_id, count(DISTINCT b) AS component_size FROM reach GROUP BY a
"""

TEAMMATE_DISTANCE_SQL = f"""
WITH RECURSIVE {_TEAMMATES_SQL},
n AS (SELECT count(DISTINCT a) AS nodes FROM e),
bfs(d, hops) AS (
  SELECT DISTINCT a, 0 FROM e WHERE a = 1
  UNION
  SELECT e.b, bfs.hops + 1 FROM bfs JOIN e ON bfs.d = e.a WHERE bfs.hops < (SELECT nodes FROM n)
)
SELECT d AS driver_id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY d
"""
