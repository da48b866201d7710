"""Exact, overflow-checked sums of monetary amounts.

Amounts are summed as decimals and range-checked once at the end. A total therefore never wraps around, even with ANSI
mode off, and a total that fits in 64 bits never fails on an intermediate overflow caused by summation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytally.functions.reuse import reusable


@reusable
def widen(amount: Column | str) -> Column:
    """Cast `amount` to DECIMAL(38,0) so that intermediate sums do not overflow."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast("decimal(38,0)")


def narrow_to_bigint(total: Column) -> Column:
    """Cast a widened total back to BIGINT, failing the job on overflow."""
    overflow_error = F.when(
        F.isnotnull(total), F.raise_error("a total does not fit 64 bits")
    )
    return F.coalesce(total.try_cast("bigint"), overflow_error)


@reusable
def exact_sum(amount: Column | str = "amount") -> Column:
    """Aggregate function: return the sum of `amount`, or null if there are no non-null values."""
    return narrow_to_bigint(F.sum(widen(amount)))


def sum_where(condition: Column, amount: str = "amount") -> Column:
    """Aggregate function: return the sum of `amount` over the rows matching `condition`, or 0 if none match."""
    return narrow_to_bigint(F.zeroifnull(F.sum(F.when(condition, widen(amount)))))


@reusable
def exact_add(left: Column | str, right: Column | str) -> Column:
    """Add two amounts row-wise, treating null as zero."""
    return narrow_to_bigint(F.zeroifnull(widen(left)) + F.zeroifnull(widen(right)))
