"""Reusable table operators built from Spark primitives.

gapfill      every time bucket for every series present (outer join on a grid)
latest       newest row per key (max_by aggregate, map-side combinable)
runs         gaps-and-islands over flagged buckets
rates        per-series counter deltas turned into rates (lag window)
ranking      top rows per group and positions in a total order
"""
