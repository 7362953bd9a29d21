"""Error codes given to refused rows, their English messages, and the order in which they apply.

A refused row gets the first code that applies, in the order below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error codes in the order they are checked.
ERROR_ORDER = (
    "invalid_value",
    "value_too_long",
    "invalid_dates",
    "user_not_found",
    "property_not_found",
    "rating_out_of_range",
    "not_null_violation",
    "check_violation",
    "unique_violation",
    "foreign_key_violation",
)

# English messages for outcomes, including the accepted outcome.
MESSAGES = {
    "accepted": "Accepted",
    "invalid_value": "Value does not fit the column type",
    "value_too_long": "Value too long for the column",
    "invalid_dates": "Start date must be before end date",
    "user_not_found": "User not found",
    "property_not_found": "Property not found",
    "rating_out_of_range": "Rating must be from 1 to 5",
    "not_null_violation": "Required value is missing",
    "check_violation": "Check constraint failed",
    "unique_violation": "Duplicate record",
    "foreign_key_violation": "Foreign key error",
}


class RejectedBatch(Exception):
    """Raised by all-or-nothing writes when at least one row is refused; nothing is written."""

    def __init__(self, table: str, error_code: str, ord_value=None):
        self.table = table
        self.error_code = error_code
        self.ord = ord_value
        super().__init__(f"{table}: request {ord_value} refused with {error_code}: {MESSAGES.get(error_code, '')}")


def first_error(checks: list[tuple[str, Column]]) -> Column:
    """The code of the first check whose condition is true, else NULL.

    ``checks`` is a list of (code, condition); conditions must never be NULL.
    """
    expr = None
    for code, cond in checks:
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr if expr is not None else F.lit(None).cast("string")


def message_of(code: Column | str) -> Column:
    """English message for an outcome or error code column."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for key, text in MESSAGES.items():
        expr = F.when(c == key, F.lit(text)) if expr is None else expr.when(c == key, F.lit(text))
    return expr
