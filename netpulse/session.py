"""Session settings the jobs rely on.

The jobs never read the clock and never depend on the session time zone for
bucketing (buckets are computed from epoch microseconds), but timestamps are
rendered in the session zone, so a UTC session is recommended.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that matter for correctness or for plan quality at scale.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Dimension tables (routers, sites, customers, address maps) are broadcast
    # only when their measured size is under this bound; larger ones fall back
    # to a shuffled join automatically.
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()
