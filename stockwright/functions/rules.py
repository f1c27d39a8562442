"""Row-level validation rules shared by checks, workflows and streams."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright import policy


def first_matching_rule(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null. Chain `.otherwise(...)` to set a default."""
    (name, condition), *remaining = conditions.items()
    label = F.when(condition, name)
    for name, condition in remaining:
        label = label.when(condition, name)
    return label


def invalid_discount() -> Column:
    """Return true if the discount is outside 0 to 100 percent. A null discount is valid."""
    return F.coalesce(~F.col("discount").between(*policy.DISCOUNT_RANGE), F.lit(False))


def invalid_quantity() -> Column:
    """Return true unless at least one unit is ordered. A null quantity is invalid."""
    return F.coalesce(
        ~F.col("quantity").between(*policy.ORDER_QUANTITY_RANGE), F.lit(True)
    )


def price_out_of_band(old_price, new_price):
    """Return true if a price change is large enough to be a likely typo. The allowed range is inclusive.

    Accepts either two columns or two floats.
    """
    too_high = new_price > old_price * policy.MAX_PRICE_FACTOR
    too_low = new_price < old_price * policy.MIN_PRICE_FACTOR
    return too_high | too_low


def is_invalid_text(
    name: str, max_length: int = policy.MAX_TEXT_LENGTH, required: bool = True
) -> Column:
    """Return true if a text column exceeds `max_length`, or is null when `required` is set."""
    return F.coalesce(F.length(name) > max_length, F.lit(required))


def is_column_assigned(column_name: str) -> Column:
    """Return whether the row's `column_names` array contains `column_name`; false if the array is null."""
    return F.coalesce(F.array_contains("column_names", column_name), F.lit(False))
