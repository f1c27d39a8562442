"""Monetary amounts derived from order line columns."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from stockwright.functions.exact_money import cents_to_money, line_cents, zero_cents


def line_gross() -> Column:
    """Return an order line's amount before discount."""
    return F.col("quantity") * F.col("unit_price")


def line_net() -> Column:
    """Return an order line's amount after discount.

    A null discount yields a null amount, so the line counts toward units sold but not toward
    revenue.
    """
    return line_gross() * (1 - F.col("discount") / 100)


class MoneyArithmetic:
    """Money arithmetic using doubles. Null amounts are treated as unknown and ignored by sums."""

    def line(self) -> Column:
        """Return an order line's amount after discount."""
        return line_net()

    def total(self, amount: Column, over: WindowSpec | None = None) -> Column:
        """Sum amounts over a group or window, returning null if all of them are null."""
        return _apply_window(F.sum(amount), over)

    def times(self, amount: Column, count: Column) -> Column:
        return amount * count

    def or_zero(self, amount: Column) -> Column:
        return F.coalesce(amount, F.lit(0.0))

    def result(self, name: str, amount: Column | None = None) -> Column:
        """Return `amount` as the output column `name`. Defaults to the existing column of that name."""
        return F.col(name) if amount is None else amount.alias(name)


class ExactMoneyArithmetic(MoneyArithmetic):
    """Fixed-point money arithmetic with `decimal(38,8)` results.

    Amounts are structs with a `cents` field. This distinguishes an unknown amount (null struct), which
    sums ignore, from an overflow (null `cents`), which propagates through sums and fails the job if it
    reaches the output.
    """

    def line(self) -> Column:
        return F.when(F.isnotnull("discount"), _amount_struct(line_cents()))

    def total(self, amount: Column, over: WindowSpec | None = None) -> Column:
        non_null_count = _apply_window(F.count(amount), over)
        valid_count = _apply_window(F.count(amount["cents"]), over)
        return F.when(
            non_null_count > 0,
            _amount_struct(
                F.when(
                    valid_count == non_null_count,
                    _apply_window(F.try_sum(amount["cents"]), over),
                )
            ),
        )

    def times(self, amount: Column, count: Column) -> Column:
        return F.when(
            amount.isNotNull(), _amount_struct(F.try_multiply(amount["cents"], count))
        )

    def or_zero(self, amount: Column) -> Column:
        return F.coalesce(amount, _amount_struct(zero_cents()))

    def result(self, name: str, amount: Column | None = None) -> Column:
        amount = F.col(name) if amount is None else amount
        return F.when(amount.isNotNull(), cents_to_money(amount["cents"], name)).alias(
            name
        )


def get_money_arithmetic(exact: bool) -> MoneyArithmetic:
    """Return the arithmetic implementation selected by a job's `exact` option."""
    return ExactMoneyArithmetic() if exact else MoneyArithmetic()


def _amount_struct(cents: Column) -> Column:
    return F.struct(cents.alias("cents"))


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)
