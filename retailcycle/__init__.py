"""Customer-lifecycle analytics for a retail store, built on Spark DataFrames.

Raw invoice lines are staged, cleaned and split into customers, products,
orders and order items; the store tables then feed sales summaries, churn,
purchase cadence, lifetime value, RFM segments, monthly cohorts and chart-ready
report tables.
"""

__version__ = "0.1.0"
