"""Column expressions for monetary amounts. Amounts use decimal types, so totals are exact to the cent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def amount_bucket(amount: Column | str) -> Column:
    """Return a logarithmic bucket index that is monotonically non-decreasing for positive amounts.

    Each bucket is 0.01% wide, so the full 18-digit amount range spans fewer than 500,000 buckets.
    """
    return F.floor(F.log(amount) * 10_000)
