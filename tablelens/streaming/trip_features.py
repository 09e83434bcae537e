"""Ride features from an arriving stream of ride exports, restartable after a stop.

Rides arrive as Parquet files in any order; re-sent rides carry a corrected, later
``ended_at``.  Each micro-batch is turned into features (stateless column expressions),
resolved within itself (latest end per ride), and written to its own ``batch_id=N`` folder of
the feature table.  Writing a batch overwrites only its own folder, so a batch that is
replayed after a failure replaces itself instead of adding copies; together with the
stream's checkpoint this gives exactly-once results across stops and restarts.

Upserts are resolved when the table is read: for each ride the row with the latest
``ended_at`` wins.  That is one hash aggregate with map-side partial results, so no state
grows inside the stream however long it runs or however late a ride is re-sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelens.operators import workflows as wf
from tablelens.operators.clean import latest_per_key
from tablelens.session import new_path
from tablelens.sources import RIDES_SCHEMA

FEATURE_COLUMNS = ["ride_id", "rideable_type", "member_casual", "started_at", "distance_miles", "ride_duration_mins",
                   "start_time_period", "day_type"]


def ride_features(rides: DataFrame) -> DataFrame:
    """Every ride row with its features.  The raw columns stay, so re-sends are resolved by
    the same rule as the batch preparation before rides without an end point are dropped."""
    return wf.with_ride_features(rides)


def _resolve(df: DataFrame) -> DataFrame:
    raw = [c for c in df.columns if c in RIDES_SCHEMA.fieldNames()]
    derived = [c for c in df.columns if c not in raw]
    return latest_per_key(df.select(*raw, *derived), "ride_id", [F.col("ended"), F.col("ended_at")])


def _write_batch(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        _resolve(batch).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    return write


def start_feature_stream(spark: SparkSession, source: str, table_path: str, checkpoint_path: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         file_glob: str = "*.parquet") -> StreamingQuery:
    """Start (or resume, from ``checkpoint_path``) the stream from the ride files matching
    ``file_glob`` in the folder ``source`` into the feature table at ``table_path``."""
    reader = spark.readStream.schema(RIDES_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = ride_features(reader.parquet(source))
    writer = stream.writeStream.foreachBatch(_write_batch(table_path)).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_feature_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The feature table with re-sent rides resolved: one row per ride, latest end wins."""
    stored = spark.read.parquet(table_path).drop("batch_id")
    resolved = _resolve(stored)
    return resolved.where(wf.end_present(resolved)).select(
        "ride_id", "rideable_type", "member_casual", F.col("started").alias("started_at"), "distance_miles",
        "ride_duration_mins", "start_time_period", "day_type")


def run_feature_stream(spark: SparkSession, source: str, table_path: str | None = None,
                       checkpoint_path: str | None = None, max_files_per_trigger: int | None = None,
                       file_glob: str = "*.parquet") -> DataFrame:
    """Process every matching file available in ``source`` and return the resolved feature table."""
    table_path = table_path or new_path(spark, "ride_feature_table")  # a fresh table and no resumption
    checkpoint_path = checkpoint_path or new_path(spark, "ride_feature_checkpoint")
    query = start_feature_stream(spark, source, table_path, checkpoint_path, max_files_per_trigger, file_glob=file_glob)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_feature_table(spark, table_path)
