"""Exact money arithmetic.

Amounts are stored as doubles, but floating-point sums depend on summation order and therefore on
partitioning. Amounts are instead summed as decimals and rounded to cents once, with ties away from
zero (HALF_UP). This also allows retracting an amount from a stored total without drift.

Extremely large amounts have no fractional part and would overflow a decimal. A *total* is therefore
a struct that also tracks their sum as a double (``huge``) and their count (``huge_count``). Once
all of them are retracted, any residual rounding error in ``huge`` is ignored.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from smeltery.schemas import BIGINT, DOUBLE, columns

MONEY = DecimalType(38, 9)
TOTAL_SCHEMA = columns(exact=MONEY, huge=DOUBLE, huge_count=BIGINT)

# Doubles at or above this limit are integers. A decimal sum can hold ten trillion smaller amounts.
_DECIMAL_AMOUNT_LIMIT = 1e16


def round_money(amount: Column | str) -> Column:
    """Round an amount to cents using its decimal string representation, so 1.005 becomes 1.01."""
    amount = _to_column(amount)
    return F.coalesce(F.round(_to_decimal(amount), 2).cast("double"), amount)


def exact_total(amount: Column | str, weight: Column | None = None) -> Column:
    """Aggregate non-null amounts, scaled by ``weight``, into a total (zero if there are none)."""
    amount = _to_column(amount)
    decimal_amount = _to_decimal(amount)
    exceeds_limit = F.abs(amount) >= _DECIMAL_AMOUNT_LIMIT
    if weight is None:
        weight = F.lit(1)
    else:
        # These precisions preserve all nine decimal places in the product.
        decimal_amount = decimal_amount.cast("decimal(25, 9)") * weight.cast(
            "decimal(12, 0)"
        )
    fields = (
        decimal_amount,
        F.when(exceeds_limit, amount * weight),
        F.when(exceeds_limit, weight),
    )
    return _build_total_struct(
        *(F.coalesce(F.sum(field), F.lit(0)) for field in fields)
    )


def add_totals(total: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum totals as an aggregate, or as a window function if ``over`` is given."""
    sums = (F.sum(_to_column(total)[field]) for field in TOTAL_SCHEMA.names)
    return _build_total_struct(
        *(field_sum.over(over) if over else field_sum for field_sum in sums)
    )


def difference(total: Column, other: Column) -> Column:
    return _build_total_struct(
        total["exact"] - other["exact"], _huge(total) - _huge(other), F.lit(1)
    )


def is_zero(total: Column) -> Column:
    """Return whether every field of the total is zero, so that adding it is a no-op."""
    return (total["exact"] == 0) & (total["huge"] == 0) & (total["huge_count"] == 0)


def total_to_double(total: Column | str) -> Column:
    """Convert a total to a double."""
    total = _to_column(total)
    return total["exact"].cast("double") + _huge(total)


def round_total(total: Column | str) -> Column:
    """Round a total to cents and return it as a double."""
    total = _to_column(total)
    return F.round(total["exact"], 2).cast("double") + _huge(total)


def money_sum(amount: Column | str) -> Column:
    """Aggregate non-null amounts into a rounded sum, or null if there are none."""
    return F.when(F.count(amount) > 0, money_total(amount))


def money_total(amount: Column | str, weight: Column | None = None) -> Column:
    """Aggregate non-null amounts into a rounded sum, or 0 if there are none."""
    return round_total(exact_total(amount, weight))


def money_mean(amount: Column | str) -> Column:
    """Aggregate non-null amounts into a rounded mean, or null if there are none."""
    return mean_from_total(exact_total(amount), F.count(amount))


def mean_from_total(total: Column, count: Column) -> Column:
    """Divide a total by a count and round to cents. Return null if the count is 0."""
    count = F.nullif(count, F.lit(0))
    decimal_total = total["exact"]
    # Decimal division also rounds. Truncating the quotient to tenths of a cent first makes the
    # division exact, which avoids double rounding of a mean just below half a cent.
    truncated_total = decimal_total - decimal_total % (count * F.lit(Decimal("0.001")))
    return F.round(truncated_total / count, 2).cast("double") + _huge(total) / count


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _to_decimal(amount: Column) -> Column:
    return F.when(F.abs(amount) < _DECIMAL_AMOUNT_LIMIT, amount).cast(MONEY)


def _huge(total: Column) -> Column:
    return F.when(total["huge_count"] != 0, total["huge"]).otherwise(0.0)


def _build_total_struct(*fields: Column) -> Column:
    return F.struct(
        *(
            field.alias(name)
            for field, name in zip(fields, TOTAL_SCHEMA.names, strict=True)
        )
    )
