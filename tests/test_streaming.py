"""The ride feature stream survives a stop and restart without losing or doubling rides."""

import os
import tempfile

from pyspark.sql import functions as F

from tablelens.operators import workflows as wf
from tablelens.sources import read_rides
from tablelens.streaming.trip_features import FEATURE_COLUMNS, read_feature_table, start_feature_stream


def test_stream_restart_matches_batch(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(scratch, "incoming")
    rides = read_rides(spark, small_dir)
    # Deliver the rides as six files, the last holding late re-sent and repeated rows.
    parts = rides.withColumn("__part", F.abs(F.hash("ride_id", "ended_at")) % 6)
    for i in range(6):
        parts.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")

    def run(folders):
        for f in folders:
            os.makedirs(os.path.join(src, "live"), exist_ok=True)
            for name in os.listdir(os.path.join(src, f)):
                if name.endswith(".parquet"):
                    os.link(os.path.join(src, f, name), os.path.join(src, "live", f"{f}-{name}"))
        q = start_feature_stream(spark, os.path.join(src, "live"), table, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
        assert q.exception() is None

    run([f"part{i}" for i in range(3)])
    first = read_feature_table(spark, table).count()
    run([f"part{i}" for i in range(3, 6)])
    run([])
    got = read_feature_table(spark, table)
    expected = wf.with_ride_features(wf.latest_rides(rides)).where(wf.end_present(rides)).select(
        "ride_id", "rideable_type", "member_casual", F.col("started").alias("started_at"), "distance_miles",
        "ride_duration_mins", "start_time_period", "day_type")
    assert 0 < first <= got.count()
    assert got.count() == got.select("ride_id").distinct().count()
    assert sorted(map(tuple, got.select(*FEATURE_COLUMNS).collect())) == sorted(map(tuple, expected.collect()))
