"""netpulse: fleet-wide network quality-of-experience analytics on Spark.

Raw inputs (router pushes, Wi-Fi controller polls, flow records, logs,
configuration uploads and portal forms) are ingested into typed tables, then
rolled up, turned into rates, scanned for incidents and abuse, and shaped into
per-customer report datasets.  Every job is a function from DataFrames to a
DataFrame, so Catalyst plans each output end to end.
"""

__all__ = ["session"]
