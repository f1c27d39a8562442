"""Fixed-point money arithmetic, so sums are deterministic regardless of addition order.

Prices are read to six decimal places and a discount adds two, so amounts need a scale of eight. Spark
rounds wide decimal products to a scale of six, so amounts are stored in *cents*, where six is enough.
An amount that overflows becomes null, propagates through every sum, and fails the job in
`cents_to_money` if it reaches the output. This behaviour is the same with or without ANSI mode.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_CENTS_TYPE = "decimal(38,6)"
_MONEY_TYPE = "decimal(38,8)"
_MAX_EXACT_INTEGER = 2**53


def exact_price(price: Column) -> Column:
    """Convert a double to its shortest round-trip decimal, rounded half away from zero to six places."""
    return F.when(F.abs(price) < _MAX_EXACT_INTEGER, price.cast(_CENTS_TYPE)).otherwise(
        _shortest_integer_decimal(price).try_cast(_CENTS_TYPE)
    )


def _shortest_integer_decimal(price: Column) -> Column:
    """Format a large double by rounding its exact value, because Java before 19 misprints the last digits."""
    low = F.abs(price) % _MAX_EXACT_INTEGER
    high = ((F.abs(price) - low) / _MAX_EXACT_INTEGER).try_cast("bigint")
    digits = (
        high.cast("decimal(19,0)") * _MAX_EXACT_INTEGER + low.try_cast("bigint")
    ).cast("string")
    mantissa = F.concat(F.when(price < 0, "-0.").otherwise("0."), digits)
    candidates = (
        F.concat(mantissa.cast(f"decimal(18,{scale})"), F.lit("E"), F.length(digits))
        for scale in (15, 16, 17)
    )
    return F.coalesce(
        *(
            F.when(candidate.cast("double") == price, candidate)
            for candidate in candidates
        )
    )


def line_cents() -> Column:
    """Return an order line's discounted amount in unrounded cents, or 0 if the discount is null."""
    factor = F.col("quantity").cast("bigint") * (100 - F.col("discount").cast("bigint"))
    return F.when(
        factor != 0, F.try_multiply(exact_price(F.col("unit_price")), factor)
    ).otherwise(zero_cents())


def zero_cents() -> Column:
    return F.lit(0).cast(_CENTS_TYPE)


def sum_cents(cents: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum cents over a group or window. Unlike `F.sum`, this propagates nulls from overflowed amounts."""
    total = F.try_sum(cents)
    has_overflow = F.bool_or(F.isnull(cents))
    return (
        F.when(~has_overflow, total)
        if over is None
        else F.when(~has_overflow.over(over), total.over(over))
    )


def cents_to_money(cents: Column, name: str) -> Column:
    """Convert cents to currency units as `decimal(38,8)`, aliased to `name`. Fails the job on overflow."""
    amount = F.concat(cents.cast("string"), F.lit("E-2")).cast(_MONEY_TYPE)
    overflow_error = F.raise_error(
        F.lit(f"An amount in {name} overflows {_MONEY_TYPE}.")
    )
    return F.when(cents.isNull(), overflow_error).otherwise(amount).alias(name)
