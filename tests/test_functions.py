from pyspark.sql import functions as F
from netpulse.functions import network as NET


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_ipv4_parsing(spark):
    assert one(spark, NET.ipv4_to_long, "10.0.0.1") == 167772161
    assert one(spark, NET.ipv4_to_long, "256.1.1.1") is None
    assert one(spark, NET.ipv4_or_zero, "2001:db8::1") == 0
    assert one(spark, NET.is_private, "100.64.3.4") is True
    assert one(spark, NET.is_private, "100.128.0.1") is False
    assert one(spark, NET.is_private, None) is False


def test_cidr_bounds_mask_host_bits(spark):
    r = one(spark, NET.cidr_bounds, "192.0.2.5/30")
    assert (r["ip_start"], r["ip_end"]) == (3221225988, 3221225991)
    bare = one(spark, NET.cidr_bounds, "198.18.0.20")
    assert bare["ip_start"] == bare["ip_end"]
    assert one(spark, NET.cidr_bounds, "198.18.0.1/33") is None
    assert one(spark, NET.cidr_bounds, "2001:db8:1::/64") is None


def test_canonical_mac(spark):
    assert one(spark, NET.canonical_mac, "AABB.CC00.1122") == "aa:bb:cc:00:11:22"
    assert one(spark, NET.canonical_mac, "xyz") == "xyz"
    assert one(spark, NET.canonical_mac, "") is None
