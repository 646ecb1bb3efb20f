import os

from pyspark.sql import functions as F

from netpulse import jobs
from netpulse.sources.storage import new_location


def split_copy(spark, src, name, parts):
    """Copy one landed table into a folder of `parts` files, in arrival order."""
    df = spark.read.parquet(src)
    order = "received_at" if "received_at" in df.columns else "time_received_ns"
    out = new_location(spark, f"split-{name}")
    df.repartitionByRange(parts, order).write.parquet(f"{out}/{name}.parquet")
    return out


def test_flow_rollups_stream_equals_batch(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    split = split_copy(spark, f"{src}/flow_records.parquet", "flow_records", 4)
    for t in ("ip_ranges",):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{split}/{t}.parquet")
    streamed = jobs.stream_flow_rollups(spark, split, max_files_per_trigger=1)
    batch = jobs.traffic_hourly(spark, src)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_ingest_stream_dedupes_across_batches(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    split = split_copy(spark, f"{src}/router_pushes.parquet", "router_pushes", 3)
    # A repeat of early pushes landing in a later file.
    early = spark.read.parquet(f"{src}/router_pushes.parquet").orderBy("push_id").limit(5)
    early.write.parquet(f"{split}/router_pushes.parquet/zz-late-repeat")
    for t in ("routers", "flow_records", "log_lines", "config_uploads"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{split}/{t}.parquet")
    streamed = jobs.stream_ingest(spark, split, max_files_per_trigger=1)
    batch = jobs.metrics_ingest(spark, src)
    key = F.col("push_id")
    assert streamed.count() == streamed.select(key).distinct().count()
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_restart_resumes_without_duplicates(spark, data_root):
    from netpulse.plans import flows as FW
    from netpulse.sources import flows as FS
    from netpulse.streaming import continuous as C

    src = os.path.join(data_root, "sf0.001")
    records = spark.read.parquet(f"{src}/flow_records.parquet")
    ranges = spark.read.parquet(f"{src}/ip_ranges.parquet")
    landing = new_location(spark, "landing-flows")
    out_root = new_location(spark, "flow-rollups")
    first, second = records.randomSplit([0.6, 0.4], seed=7)
    first.write.parquet(landing)
    C.stream_flow_rollups(spark, landing, ranges, out_root, max_files_per_trigger=1)
    # More records land after a stop; the restarted query reads only those.
    second.write.mode("append").parquet(landing)
    resumed = C.stream_flow_rollups(spark, landing, ranges, out_root, max_files_per_trigger=1)
    batch = FW.traffic_hourly(FS.flow_ingest(records))
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, batch.collect()))
