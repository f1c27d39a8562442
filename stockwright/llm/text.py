"""Word tokenisation, with equivalent implementations for Spark columns and Arrow arrays."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate bytes of text a Python task processes at a time. A longer document is processed whole.
SLICE_BYTES = 8 << 20


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


class Words(NamedTuple):
    """The flattened words of several texts. The words of text `i` are `flat[offsets[i]:offsets[i + 1]]`."""

    flat: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lowercase: bool) -> "Words":
        """Tokenise non-null texts as `words` does, first applying the equivalent of `lower_ascii` if `lowercase` is set."""
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if lowercase else texts
        )
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(is_word),
            prefix_sums(is_word)[tokens.offsets.to_numpy()],
        )


def prefix_sums(sizes: np.ndarray) -> np.ndarray:
    """Return cumulative sums with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges, each exceeding `limit` by at most the size of its last item."""
    _, starts = np.unique(prefix_sums(sizes)[:-1] // limit, return_index=True)
    return pairwise([*starts.tolist(), len(sizes)])


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `size` bytes of `text`."""
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch["text"]).to_numpy(), size
        ):
            yield batch.slice(start, end - start)
