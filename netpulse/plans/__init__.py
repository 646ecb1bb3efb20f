"""Jobs: each function composes sources and operators into one output table.

Plan functions take DataFrames and parameters (periods, `as_of`, thresholds)
and return a DataFrame; they never read the clock and never collect facts to
the driver.  `netpulse.jobs` binds them to the tables of a data folder.
"""
