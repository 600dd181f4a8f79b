"""DataFrame operators of the customer-lifecycle analytics.

Each operator is a function from DataFrames to a DataFrame, so operators
compose with ``DataFrame.transform`` and ordinary Python calls.  Thresholds are
keyword arguments whose defaults are the study's own values.
"""
