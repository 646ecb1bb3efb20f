"""Rows that once were lost, misread or stopped a job."""

import json

from pyspark.sql import functions as F

from netpulse.operators.ranking import global_position
from netpulse.plans.flows import provider_lookup
from netpulse.sources.sites import building_nodes


def test_positions_number_every_wide_row(spark):
    wide = spark.range(0, 20_000, 1, 40).select(F.xxhash64("id").alias("k"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 8).alias("pad"))
    out = global_position(wide.repartition(37), [F.col("k")])
    assert out.agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position")).first() == (20_000, 20_000, 1, 20_000)


def test_address_in_a_gap_of_a_used_bin_keeps_its_row(spark):
    asn = spark.createDataFrame([(1, 65_536, 65_600, 7, "Org")], "range_id long, ip_start long, ip_end long, asn long, org string")
    cdn = spark.createDataFrame([], "range_id long, ip_start long, ip_end long, label string")
    out = provider_lookup(spark.createDataFrame([(65_550,), (65_900,), (9_000_000,)], "ext long"), cdn, asn)
    assert dict(map(tuple, out.collect())) == {65_550: "Org (AS7)", 65_900: " (AS0)", 9_000_000: " (AS0)"}


def test_deeply_nested_sites_are_found(spark):
    # A made-up group tree of 33 levels.
    node = {"type": "BUILDING", "groupId": "deep", "name": "Deep"}
    for _ in range(33):
        node = {"type": "GROUP", "subGroups": [node]}
    trees = spark.createDataFrame([(3, json.dumps(node))], "controller_id int, body string").withColumn("received_at", F.current_timestamp())
    assert [r.site_name for r in building_nodes(trees).collect()] == ["deep"]
