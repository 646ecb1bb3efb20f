"""Flow records: decoded export records to stored flows (flows_raw).

A record without a time is unparsable; a record whose bytes exceed 10^13 or
packets 10^10 is decoder garbage and dropped; everything else is kept, with
absent text as '' and absent numbers as 0.  Times are floored to whole
seconds.  Repeated records are separate records and all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.sources.tables import Lake

MAX_BYTES = 10**13
MAX_PACKETS = 10**10

FLOW_COLUMNS = [
    "ts", "exporter_ip", "src_addr", "dst_addr", "src_port", "dst_port", "proto",
    "bytes", "packets", "in_if", "out_if", "sampling_rate",
]


def flow_status(records: DataFrame):
    unparsable = F.col("time_received_ns").isNull()
    dropped = (F.coalesce(F.col("bytes"), F.lit(0)) > MAX_BYTES) | (
        F.coalesce(F.col("packets"), F.lit(0)) > MAX_PACKETS
    )
    return F.when(unparsable, "unparsable").when(dropped, "dropped").otherwise("kept")


def flow_ingest(records: DataFrame) -> DataFrame:
    """Kept records as flows_raw rows."""
    kept = records.filter(flow_status(records) == "kept")

    def text(c):
        return F.coalesce(F.col(c), F.lit(""))

    return kept.select(
        F.timestamp_seconds(F.expr("time_received_ns div 1000000000")).alias("ts"),
        F.col("sampler_address").alias("exporter_ip"),
        text("src_addr").alias("src_addr"),
        text("dst_addr").alias("dst_addr"),
        F.coalesce(F.col("src_port"), F.lit(0)).cast("int").alias("src_port"),
        F.coalesce(F.col("dst_port"), F.lit(0)).cast("int").alias("dst_port"),
        text("proto").alias("proto"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("long").alias("bytes"),
        F.coalesce(F.col("packets"), F.lit(0)).cast("long").alias("packets"),
        F.coalesce(F.col("in_if"), F.lit(0)).cast("long").alias("in_if"),
        F.coalesce(F.col("out_if"), F.lit(0)).cast("long").alias("out_if"),
        F.coalesce(F.col("sampling_rate"), F.lit(0)).cast("long").alias("sampling_rate"),
    )


def flow_ingest_counts(records: DataFrame) -> DataFrame:
    """One row: kept, dropped and unparsable record counts."""
    status = flow_status(records)
    return records.agg(
        F.count_if(status == "kept").alias("kept"),
        F.count_if(status == "dropped").alias("dropped"),
        F.count_if(status == "unparsable").alias("unparsable"),
    )


def flows_raw(lake: Lake) -> DataFrame:
    """Stored flows of a lake."""
    return lake.stored("flows_raw", "flow_records", flow_ingest, "ts")
