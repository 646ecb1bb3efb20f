"""Column expressions shared by the jobs: addresses, MACs, time buckets and formats.

Everything here builds built-in Spark expressions, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""
