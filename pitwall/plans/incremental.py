"""Incremental loads: keep current tables up to date as deliveries arrive.

* upserts (results, qualifying): one row per id, the latest delivered version
  wins; an older version arriving after a newer one never replaces it.
* per-race replacement (lap times, pit stops): a race's rows are replaced
  whole by that race's newest delivery; races absent from a delivery keep
  their stored rows.
* a restartable load: deliveries are applied in date order and committed to
  a log, so a stopped run resumes at the first uncommitted delivery and a
  half-written delivery is never visible.
* season standings by id, stored one folder per season and rewritten only for
  the seasons of the rows a delivery brings or replaces.

Stored tables are bucketed by key (see :class:`~pitwall.operators.BucketedTable`),
so a delivery rewrites only the buckets it lands in. Because every merge rule
is order-independent and idempotent, a batch of several deliveries can be
merged at once and gives the same table as merging them one by one.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from pitwall.functions import count_where
from pitwall.operators import BucketedTable, keep_latest, keep_newest_delivery, latest_versions, rank_by
from pitwall.operators.merge import BUCKET, is_complete, stored_rows
from pitwall.plans.common import CURRENT_QUALIFYING_SQL, CURRENT_RESULTS_SQL
from pitwall.sources import fresh_folder, fresh_name, read_raw

# Raw results columns and their snake-case names in the current results table.
RESULT_COLUMNS = (
    ("resultId", "result_id"), ("raceId", "race_id"), ("driverId", "driver_id"),
    ("constructorId", "constructor_id"), ("number", "number"), ("grid", "grid"), ("position", "position"),
    ("positionText", "position_text"), ("positionOrder", "position_order"), ("points", "points"),
    ("laps", "laps"), ("time", "time"), ("milliseconds", "milliseconds"), ("fastestLap", "fastest_lap"),
    ("rank", "rank"), ("fastestLapTime", "fastest_lap_time"), ("fastestLapSpeed", "fastest_lap_speed"),
    ("statusId", "status_id"), ("file_date", "file_date"),
)
QUALIFYING_COLUMNS = (
    ("qualifyId", "qualify_id"), ("raceId", "race_id"), ("driverId", "driver_id"),
    ("constructorId", "constructor_id"), ("number", "number"), ("position", "position"),
    ("q1", "q1"), ("q2", "q2"), ("q3", "q3"), ("file_date", "file_date"),
)
LAP_TIME_COLUMNS = (
    ("raceId", "race_id"), ("driverId", "driver_id"), ("lap", "lap"), ("position", "position"),
    ("time", "time"), ("milliseconds", "milliseconds"), ("file_date", "file_date"),
)
PIT_STOP_COLUMNS = (
    ("raceId", "race_id"), ("driverId", "driver_id"), ("stop", "stop"), ("lap", "lap"), ("time", "time"),
    ("duration", "duration"), ("milliseconds", "milliseconds"), ("file_date", "file_date"),
)


def snake(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(raw).alias(name) for raw, name in columns])


def delivery_batches(deliveries: DataFrame, batches: int, version: str = "file_date") -> list[DataFrame]:
    """Split deliveries into ``batches`` consecutive date ranges, newest range first.

    Only the smallest and largest delivery date reach the driver. Rows without
    a date count as the oldest.
    """
    lo, hi = deliveries.agg(F.min(version), F.max(version)).first()
    if lo is None:
        return [deliveries]
    span = (hi - lo).days + 1
    edges = [lo + _dt.timedelta(days=span * i // batches) for i in range(batches + 1)]
    ranges = [
        deliveries.where((F.col(version) >= F.lit(a)) & (F.col(version) < F.lit(b)))
        for a, b in zip(edges[:-1], edges[1:])
    ]
    ranges[-1] = deliveries.where(F.col(version) >= F.lit(edges[-2]))
    undated = F.col(version).isNull()
    ranges[0] = deliveries.where(undated | (F.col(version) < F.lit(edges[1]))) if batches > 1 else deliveries
    return list(reversed(ranges))


def merge_deliveries(
    spark: SparkSession, table: BucketedTable, deliveries: Sequence[DataFrame], rule, root: str
) -> None:
    """Merge each batch of deliveries into ``table``, which may hold earlier ones, in the given order."""
    run = fresh_name("merge")
    for i, batch in enumerate(deliveries):
        table.merge(spark, batch, rule, staging=f"{root}/_staging/{run}-{i}")


def _upsert_job(
    spark: SparkSession,
    rows: DataFrame,
    key: str,
    label: str,
    batches: int = 2,
    buckets: int = 16,
) -> DataFrame:
    root = fresh_folder(spark, label)
    table = BucketedTable(f"{root}/current", (key,), buckets)
    # Newer deliveries first: the older ones merged afterwards must not replace them.
    merge_deliveries(spark, table, delivery_batches(rows, batches), keep_latest([key], "file_date"), root)
    return table.read(spark, rows.schema)


def _replace_job(
    spark: SparkSession, rows: DataFrame, row_key: Sequence[str], label: str, batches: int = 2, buckets: int = 16
) -> DataFrame:
    root = fresh_folder(spark, label)
    table = BucketedTable(f"{root}/current", ("race_id",), buckets)
    rule = keep_newest_delivery(["race_id"], row_key, "file_date")
    merge_deliveries(spark, table, delivery_batches(rows, batches), rule, root)
    return table.read(spark, rows.schema)


def run_results_upsert(spark: SparkSession, raw_root: str) -> DataFrame:
    """Merge results deliveries into a stored current-results table (latest version per result id)."""
    rows = snake(read_raw(spark, raw_root, "results"), RESULT_COLUMNS)
    return _upsert_job(spark, rows, "result_id", "results-current")


def run_qualifying_upsert(spark: SparkSession, raw_root: str) -> DataFrame:
    """Merge qualifying deliveries into a stored current-qualifying table."""
    rows = snake(read_raw(spark, raw_root, "qualifying"), QUALIFYING_COLUMNS)
    return _upsert_job(spark, rows, "qualify_id", "qualifying-current")


def run_lap_times_incremental(spark: SparkSession, raw_root: str) -> DataFrame:
    """Keep current lap times: each race replaced whole by its newest delivery."""
    rows = snake(read_raw(spark, raw_root, "lap_times"), LAP_TIME_COLUMNS)
    return _replace_job(spark, rows, ["race_id", "driver_id", "lap"], "laptimes-current")


def run_pit_stops_incremental(spark: SparkSession, raw_root: str) -> DataFrame:
    """Keep current pit stops: each race replaced whole by its newest delivery."""
    rows = snake(read_raw(spark, raw_root, "pit_stops"), PIT_STOP_COLUMNS)
    return _replace_job(spark, rows, ["race_id", "driver_id", "stop"], "pitstops-current")


class DeliveryLog:
    """Restartable delivery-by-delivery load into a log-structured table.

    Deliveries (one ``file_date`` each) are applied in date order, a few
    consecutive dates per commit: one pass over the pending deliveries writes
    each commit's rows to a folder named after its first date, then the
    commits' dates are appended to the commit log one commit at a time. Readers only see committed dates, so a commit written half-way by a
    stopped run stays invisible; the restart starts at that same first date,
    so it rewrites the same folder whole before committing it.
    """

    def __init__(self, root: str, key: Sequence[str], version: str = "file_date"):
        self.data = f"{root}/deliveries"
        self.log = f"{root}/commits"
        self.key = list(key)
        self.version = version

    def committed(self, spark: SparkSession) -> DataFrame:
        schema = StructType([StructField(self.version, DateType())])
        try:
            return spark.read.schema(schema).parquet(self.log)
        except AnalysisException:
            return spark.createDataFrame([], schema)

    def pending(self, spark: SparkSession, incoming: DataFrame) -> list[_dt.date]:
        """Dates of deliveries not committed yet, ascending (one value per delivery day)."""
        dates = incoming.select(self.version).distinct().join(self.committed(spark), self.version, "left_anti")
        return [r[0] for r in dates.orderBy(self.version).collect()]

    def load(
        self,
        spark: SparkSession,
        incoming: DataFrame,
        per_commit: int = 1,
        max_commits: int | None = None,
    ) -> int:
        """Apply pending deliveries in date order, ``per_commit`` consecutive dates per commit.

        Returns the number of commits made; ``max_commits`` stops early (as a
        crash would, between two commits).
        """
        todo = self.pending(spark, incoming)
        groups = [todo[i : i + per_commit] for i in range(0, len(todo), per_commit)]
        if max_commits is not None:
            groups = groups[:max_commits]
        if not groups:
            return 0
        # One pass writes every group to its own folder (named after its first date); the
        # date -> group map is bounded by the number of delivery days, so it is broadcast.
        assignment = spark.createDataFrame(
            [(d, g[0].isoformat()) for g in groups for d in g], f"{self.version} date, _commit string"
        )
        (
            incoming.join(F.broadcast(assignment), self.version)
            .repartition("_commit")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_commit")
            .parquet(self.data)
        )
        # Then each group is committed in date order; until its dates are in the log, its rows stay invisible.
        for dates in groups:
            spark.createDataFrame([(d,) for d in dates], f"{self.version} date").coalesce(1).write.mode(
                "append"
            ).parquet(self.log)
        return len(groups)

    def current(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The committed deliveries reduced to the latest version per key."""
        try:
            data = spark.read.parquet(self.data)
        except AnalysisException:
            return spark.createDataFrame([], schema)
        visible = data.join(self.committed(spark), self.version, "left_semi")
        return latest_versions(visible, self.key, self.version).select(*schema.fieldNames())


class SeasonStandings:
    """Season standings by id (driver or team) kept current as results deliveries arrive.

    Current results live in a table bucketed by result id; the standings in a
    table partitioned by season. Applying a delivery merges it by result id
    (latest version wins) and recomputes only the seasons of the rows it
    brings or replaces, rewriting just those season folders. Applying the
    same delivery again, or deliveries in any order, gives the same table as
    a full recomputation.
    """

    def __init__(self, root: str, races: DataFrame, entity: str, out_name: str, buckets: int = 16):
        self.root = root
        self.entity = entity
        self.out_name = out_name
        # Joins on tables that grow are merge joins here: a broadcast would pass through the driver, time and again.
        self.races = races.select("raceId", F.col("year").alias("race_year")).hint("merge")
        self.current = BucketedTable(f"{root}/current_results", ("resultId",), buckets)
        self.standings = f"{root}/standings"

    def apply(self, delivery: DataFrame, batch_id: int) -> None:
        spark = delivery.sparkSession
        incoming = delivery.select("resultId", "raceId", self.entity, "points", "position", "file_date")
        seasons = self._touched_seasons(spark, incoming, batch_id)
        self.current.merge(spark, incoming, keep_latest(["resultId"], "file_date"), f"{self.root}/_staging/{batch_id}")
        if not seasons:
            return
        known = spark.read.parquet(self.current.path).drop(BUCKET).join(self.races, "raceId")
        touched = known.where(F.col("race_year").isin(seasons))
        totals = touched.groupBy("race_year", F.col(self.entity).alias(self.out_name)).agg(
            F.sum("points").cast("double").alias("total_points"),
            count_where(F.col("position") == 1).alias("wins"),
        )
        ranked = rank_by(totals, [F.round("total_points", 6), "wins"], partition_by=["race_year"])
        # A season that lost its last result gets a row without a rank, which replaces what was stored.
        every = spark.createDataFrame([(s,) for s in seasons], "race_year int")
        (
            every.join(ranked.hint("merge"), "race_year", "left")
            .repartition("race_year")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("race_year")
            .parquet(self.standings)
        )

    def _touched_seasons(self, spark: SparkSession, incoming: DataFrame, batch_id: int) -> list[int]:
        """Seasons of the results that a delivery changes, before and after; the same when it is applied again."""
        path = f"{self.root}/_seasons/{batch_id}"
        if not is_complete(spark, path):
            changes, stored = incoming, stored_rows(spark, self.current.path)
            race_ids = incoming.select("raceId")
            if stored is not None:
                # Joining on the bucket as well lets Spark read only the buckets of this delivery's result ids.
                ids = self.current.bucket_of(incoming.select("resultId").distinct()).hint("merge")
                held = stored.join(ids, [BUCKET, "resultId"], "left_semi")
                held = held.select("resultId", F.col("raceId").alias("_race"), F.col("file_date").alias("_date"))
                changes = incoming.join(held.hint("merge"), "resultId", "left").where(
                    F.col("_date").isNull() | (F.col("file_date") > F.col("_date"))
                )
                race_ids = changes.select("raceId").unionByName(changes.select(F.col("_race").alias("raceId")))
            seasons = race_ids.join(self.races, "raceId").select("race_year").distinct()
            seasons.write.mode("overwrite").parquet(path)
        # A bounded set: one value per year of racing.
        return [r[0] for r in spark.read.schema("race_year int").parquet(path).collect()]

    def read(self, spark: SparkSession) -> DataFrame:
        stored = spark.read.parquet(self.standings).where("rank IS NOT NULL")
        return stored.select("race_year", self.out_name, "total_points", "wins", "rank")


def _standings_job(spark: SparkSession, raw_root: str, entity: str, out_name: str, label: str) -> DataFrame:
    table = SeasonStandings(fresh_folder(spark, label), read_raw(spark, raw_root, "races"), entity, out_name)
    # Newer deliveries first: the older ones applied afterwards must not replace them.
    for i, batch in enumerate(delivery_batches(read_raw(spark, raw_root, "results"), 2)):
        table.apply(batch, i)
    return table.read(spark)


def run_driver_standings_current(spark: SparkSession, raw_root: str) -> DataFrame:
    """Driver standings by id, stored by season and refreshed only for seasons a delivery touched."""
    return _standings_job(spark, raw_root, "driverId", "driver_id", "driver-standings")


def run_constructor_standings_current(spark: SparkSession, raw_root: str) -> DataFrame:
    """Team standings by id, stored by season and refreshed only for seasons a delivery touched."""
    return _standings_job(spark, raw_root, "constructorId", "constructor_id", "constructor-standings")


def run_results_incremental_load(spark: SparkSession, raw_root: str, per_commit: int = 128) -> DataFrame:
    """Load results delivery by delivery (grouped ``per_commit`` days to a commit) and return the table."""
    rows = snake(read_raw(spark, raw_root, "results"), RESULT_COLUMNS)
    log = DeliveryLog(fresh_folder(spark, "results-load"), ["result_id"])
    log.load(spark, rows, per_commit=per_commit)
    return log.current(spark, rows.schema)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
def _snake_sql(columns: Sequence[tuple[str, str]]) -> str:
    return ", ".join(f'"{raw}" AS {name}' for raw, name in columns)


RESULTS_UPSERT_SQL = f"SELECT {_snake_sql(RESULT_COLUMNS)} FROM ({CURRENT_RESULTS_SQL})"
RESULTS_INCREMENTAL_LOAD_SQL = RESULTS_UPSERT_SQL
QUALIFYING_UPSERT_SQL = f"SELECT {_snake_sql(QUALIFYING_COLUMNS)} FROM ({CURRENT_QUALIFYING_SQL})"
LAP_TIMES_INCREMENTAL_SQL = f"""
SELECT DISTINCT {_snake_sql(LAP_TIME_COLUMNS)} FROM lap_times l
WHERE file_date = (SELECT max(file_date) FROM lap_times m WHERE m.raceId IS NOT DISTINCT FROM l.raceId)
"""
PIT_STOPS_INCREMENTAL_SQL = f"""
SELECT DISTINCT {_snake_sql(PIT_STOP_COLUMNS)} FROM pit_stops p
WHERE file_date = (SELECT max(file_date) FROM pit_stops m WHERE m.raceId IS NOT DISTINCT FROM p.raceId)
"""
