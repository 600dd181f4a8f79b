"""Text rules: collation-aware minimum and the cancellation prefix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode root collation ignoring case and accents (primary strength).
CASE_AND_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def collated_min(column: str) -> Column:
    """Smallest non-null value comparing text without case or accents, ties by code point.

    ``min`` over a struct compares field by field, so the collated key decides
    first and the raw text breaks ties among values that the collation calls
    equal.  The result is null when every value is null.
    """
    c = F.col(column)
    key = F.struct(F.collate(c, CASE_AND_ACCENT_INSENSITIVE).alias("k"), c.alias("v"))
    return F.min(F.when(c.isNotNull(), key)).getField("v")


def starts_with_cancel_prefix(invoice: str | Column = "invoice", prefix: str = "C") -> Column:
    """True when the invoice number starts with the cancellation prefix in either case.

    A null invoice gives false, so such a line is never treated as cancelled.
    """
    c = F.col(invoice) if isinstance(invoice, str) else invoice
    return F.coalesce(F.upper(F.substring(c, 1, len(prefix))) == F.lit(prefix.upper()), F.lit(False))
