"""Transaction validation rules. The predicates in this module never evaluate to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, when


def has_keys() -> Column:
    """Check that the transaction and card IDs are non-null; empty strings are accepted."""
    return col("transaction_id").isNotNull() & col("card_id").isNotNull()


def has_amount() -> Column:
    """Check that the amount is neither null nor NaN, since NaN would propagate through sums."""
    return col("amount").isNotNull() & ~isnan("amount")


def has_positive_amount() -> Column:
    """Check that the amount is a number greater than zero."""
    return has_amount() & (col("amount") > 0)


def has_event_time() -> Column:
    """Check that the event time was parsed successfully."""
    return col("event_time_utc_ts").isNotNull()


def is_clean() -> Column:
    """Check that the transaction passes all validation rules for silver."""
    return has_keys() & has_positive_amount() & has_event_time()


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null in the given column."""
    return when(~isnan(col_name), col(col_name))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and positive or negative infinity with null in the given column."""
    return when(F.abs(col_name) < float("inf"), col(col_name))
