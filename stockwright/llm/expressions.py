"""Column expressions over arrays and spans that scale to very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Catalyst may inline a named column into a lambda or a filter, which would re-evaluate it per element.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative ints, with a leading zero: element `i` covers the first `i` values.

    Spark has no array scan, and appending to an accumulator is quadratic, so this works in chunks of size sqrt(n).
    """

    def fold(elements: Column, initial: Column) -> Column:
        return F.aggregate(elements, initial, lambda acc, value: combine(acc, value))

    def scan_chunk(chunk: Column, carry: Column) -> Column:
        return let(
            carry,
            lambda initial: F.transform(
                chunk, lambda _, i: fold(F.slice(chunk, 1, i + 1), initial)
            ),
        )

    def scan_all_chunks(chunks: Column) -> Column:
        return let(
            F.transform(chunks, lambda chunk: fold(chunk, F.lit(0))),
            lambda totals: F.transform(
                chunks,
                lambda chunk, i: scan_chunk(
                    chunk, fold(F.slice(totals, 1, i), F.lit(0))
                ),
            ),
        )

    def split_into_chunks(elements: Column) -> Column:
        chunk_size = F.ceil(F.sqrt(F.size(elements))).cast("int")
        return F.transform(
            indices(chunk_size),
            lambda i: F.slice(elements, i * chunk_size + 1, chunk_size),
        )

    return F.concat(
        F.array(F.lit(0)),
        F.flatten(let(let(values, split_into_chunks), scan_all_chunks)),
    )


def offsets(lengths: Column) -> Column:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return prefix_scan(lengths, lambda acc, length: acc + length)


def span_struct(start: Column, end: Column, *extra_fields: Column) -> Column:
    """Build a struct for the half-open text span `[start, end)`, in zero-based code point offsets."""
    return F.struct(start.alias("start"), end.alias("end"), *extra_fields)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the text of each span. Fixed-width UTF-32 keeps `substring` from scanning from the start for each one."""

    def extract_span(utf32_text: Column, span: Column) -> Column:
        span_bytes = F.substring(
            utf32_text, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return F.decode(F.concat(F.lit(_UTF32_BOM), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32_text: F.transform(
            spans, lambda span: extract_span(utf32_text, span)
        ),
    )
