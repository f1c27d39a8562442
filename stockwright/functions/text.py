"""String normalisation and name formatting helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_key(text: Column | str) -> Column:
    """Normalise text for uniqueness comparisons by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def customer_name() -> Column:
    """Concatenate the first and last name, exactly as stored, with a single space between them."""
    return F.concat("first_name", F.lit(" "), "last_name").alias("customer_name")
