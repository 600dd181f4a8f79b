"""Column expressions shared by the operators.

Everything here builds plain ``pyspark.sql.Column`` expressions, so the work
stays inside the JVM and whole-stage code generation.
"""

from retailcycle.functions.bands import first_match_band
from retailcycle.functions.dates import calendar_days, elapsed_months, month_label
from retailcycle.functions.rounding import (
    double_ratio,
    half_even_double,
    half_even_ratio_decimal,
    half_up_ratio,
    half_up_ratio_decimal,
    money_sum,
    revenue,
    thousands,
)
from retailcycle.functions.scalars import scalar_columns, with_scalars
from retailcycle.functions.text import collated_min, starts_with_cancel_prefix

__all__ = [
    "calendar_days",
    "double_ratio",
    "collated_min",
    "elapsed_months",
    "first_match_band",
    "half_even_double",
    "half_even_ratio_decimal",
    "half_up_ratio",
    "half_up_ratio_decimal",
    "money_sum",
    "month_label",
    "revenue",
    "scalar_columns",
    "starts_with_cancel_prefix",
    "thousands",
    "with_scalars",
]
