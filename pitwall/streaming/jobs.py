"""Streaming jobs: deliveries arrive as a stream of files and the outputs stay current.

Every job is a ``foreachBatch`` sink with a checkpoint location. Each
micro-batch is merged into bucketed Parquet tables with an order-independent,
idempotent rule (latest version wins, copies count once), and the published
output is refreshed only for the seasons or races the batch touched. A batch
replayed after a restart therefore changes nothing, and a restart resumes
from the checkpoint without losing or doubling rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from pitwall.functions import count_where
from pitwall.operators import BucketedTable, keep_latest
from pitwall.operators.merge import BUCKET, stored_rows
from pitwall.plans.incremental import SeasonStandings

ADAPTIVE = "spark.sql.adaptive.enabled"


def run_until_caught_up(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything the source holds now, micro-batch by micro-batch, then stop.

    Streams are planned without adaptive execution. What ``process`` does with a micro-batch is ordinary
    batch work, though, so there the setting of the stream's session holds: small batches then take few
    tasks and leave few files, however many shuffle partitions the session has.
    """
    adaptive = stream.sparkSession.conf.get(ADAPTIVE)

    def process_adaptively(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        planned = conf.get(ADAPTIVE)
        conf.set(ADAPTIVE, adaptive)
        try:
            process(batch, batch_id)
        finally:
            conf.set(ADAPTIVE, planned)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_adaptively)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


class StandingsStream(SeasonStandings):
    """Season driver standings kept current while results deliveries stream in.

    Each micro-batch is applied with :meth:`SeasonStandings.apply`: current
    results are merged by result id and only the seasons of the rows the
    batch brings or replaces are recomputed and rewritten.
    """

    def __init__(self, root: str, races: DataFrame, buckets: int = 16):
        super().__init__(root, races, "driverId", "driver_id", buckets)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.apply(batch, batch_id)


class LapLeaderStream:
    """The leader of every lap, published as lap times stream in.

    The stored table keeps, per race and lap, the smallest and largest driver
    id and the lap time of the position-1 rows, none of which a repeated row
    can change. A micro-batch only rewrites the buckets of its races, and
    nothing is held in memory between two of them.
    """

    def __init__(self, root: str, buckets: int = 16):
        self.root = root
        self.leaders = BucketedTable(f"{root}/leaders", ("race_id",), buckets)

    @staticmethod
    def _per_lap(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        return rows.groupBy(*within, "race_id", "lap").agg(
            F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"), F.min("lap_ms").alias("lap_ms")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        led = batch.where((F.col("position") == 1) & F.col("raceId").isNotNull()).select(
            F.col("raceId").alias("race_id"),
            "lap",
            F.col("driverId").alias("first_id"),
            F.col("driverId").alias("last_id"),
            F.col("milliseconds").alias("lap_ms"),
        )
        self.leaders.merge(batch.sparkSession, led, self._per_lap, f"{self.root}/_staging/leaders-{batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The sole leader of each led lap and the time; both NULL when several drivers are given as first."""
        sole = F.col("first_id") == F.col("last_id")
        return spark.read.parquet(self.leaders.path).select(
            "race_id",
            "lap",
            F.when(sole, F.col("first_id")).alias("leader_driver_id"),
            F.when(sole, F.col("lap_ms")).alias("leader_ms"),
        )


class CutoffStream:
    """Results accepted only when delivered within ``days`` of their race; rejected rows kept aside.

    Distinct rows are flagged against the static race calendar and kept in two folders, one for accepted rows and
    one for rejected ones. A micro-batch only adds the rows that aren't stored yet: stored rows are recognised by
    128-bit fingerprints and never shuffled whole or written again, so the work of a delivery grows with its own rows.
    """

    def __init__(self, root: str, races: DataFrame, days: int = 30):
        self.days = days
        self.races = races.select("raceId", F.col("date").alias("_race_date"))
        self.rows = f"{root}/distinct_rows"

    @staticmethod
    def _with_fingerprint(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        # Hashes pass over NULLs, so where they stand is hashed too.
        values = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
        return rows.withColumns({"_print": F.xxhash64(*values), "_print2": F.xxhash64(F.lit(1), *values)})

    def process(self, batch: DataFrame, batch_id: int) -> None:
        columns = [*batch.columns, "accepted"]
        on_time = F.col("file_date") <= F.date_add("_race_date", self.days)
        known = batch.join(self.races, "raceId").withColumn("accepted", on_time).select(*columns)
        new = self._with_fingerprint(known, columns)
        stored = stored_rows(batch.sparkSession, self.rows, known.schema)
        if stored is not None:
            seen = self._with_fingerprint(stored, columns).select("_print", "_print2")
            new = new.join(seen, ["_print", "_print2"], "left_anti")
        # Rows with one fingerprint are together after the join, so this needs no further shuffle.
        new.distinct().select(*columns).write.mode("append").partitionBy("accepted").parquet(self.rows)

    def read(self, spark: SparkSession) -> DataFrame:
        schema = StructType([self.races.schema["raceId"], StructField("accepted", BooleanType())])
        return (
            spark.read.schema(schema)
            .parquet(self.rows)
            .groupBy(F.col("raceId").alias("race_id"))
            .agg(count_where(F.col("accepted")).alias("accepted"), count_where(~F.col("accepted")).alias("rejected"))
        )

    def read_rejected(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.rows).where(~F.col("accepted").cast("boolean")).drop("accepted")


class PitWindowStream:
    """Pit stops per race in ten-lap windows, kept current as pit-stop deliveries stream in.

    Stops are merged into buckets of races. The windows lie in folders of the same buckets, so those that a
    micro-batch touches are counted anew from their stops and replaced as they are, without a merge of their own.
    """

    def __init__(self, root: str, window: int = 10, buckets: int = 16):
        self.root = root
        self.window = window
        self.stops = BucketedTable(f"{root}/stops", ("raceId",), buckets)
        self.windows = f"{root}/windows"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stops = batch.select("raceId", "driverId", "stop", "lap", "milliseconds", "file_date")
        self.stops.merge(
            spark, stops, keep_latest(["raceId", "driverId", "stop"], "file_date"), f"{self.root}/_staging/s-{batch_id}"
        )
        touched = self.stops.bucket_of(stops).select(BUCKET).distinct()
        stored = spark.read.parquet(self.stops.path).where(F.col("raceId").isNotNull())
        start = (F.floor((F.col("lap") - 1) / self.window) * self.window + 1).cast("int")
        (
            stored.join(F.broadcast(touched), BUCKET, "left_semi")
            .groupBy(BUCKET, F.col("raceId").alias("race_id"), start.alias("window_start_lap"))
            .agg(F.count(F.lit(1)).alias("stops"), F.avg("milliseconds").alias("mean_ms"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(self.windows)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.windows).select("race_id", "window_start_lap", "stops", "mean_ms")
