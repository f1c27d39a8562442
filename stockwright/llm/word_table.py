"""Join a lookup table with one row per distinct word to every word position in every text.

Shuffling one row per word occurrence would cost many times the corpus size, and common words would
be hot keys, so the join is split by frequency. A bounded number of the most frequent words is
broadcast, and each text is dictionary-encoded as indices into them. The positions of all other words
go through a shuffle join, and their values are collected into one list per document. The result
does not depend on the frequency cutoff.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwright.llm.corpus import ROW_KEY, select_keyed_texts, materialise
from stockwright.llm.text import Words, chunk_ranges, prefix_sums, rebatch_by_text_size
from stockwright.plans.joins import lookup_join

# Limits on the number of broadcast words and the bytes per word. `_pack_indices` cannot encode more words.
MAX_COMMON_WORDS = sys.maxunicode
MAX_COMMON_WORD_BYTES = 32
# Broadcasting a rarer word would cost more than shuffling its occurrences.
MIN_COMMON_WORD_COUNT = 4

_MAX_PACKED_BYTES_PER_CHUNK = 800_000

# Takes one list of word values per text. Returns columns with one entry per text.
SummaryFunction = Callable[[pa.ListArray], dict[str, pa.Array | np.ndarray]]


def aggregate_word_values(
    docs: DataFrame,
    table: DataFrame,
    summarise: SummaryFunction,
    columns: str,
    *,
    lowercase: bool,
    common_words: int,
) -> DataFrame:
    """Return, for each row of `docs`, its `doc_id` and the `columns` that `summarise` computes from its word values.

    `table` has the columns `word`, `count` and `value`. Words missing from it get a null value.
    """
    is_common = _build_common_word_filter(table, min(common_words, MAX_COMMON_WORDS))
    common_table = table.where(is_common).toArrow().sort_by([("count", "descending")])
    broadcast = docs.sparkSession.sparkContext.broadcast
    common, common_values = (
        broadcast(common_table[name].combine_chunks()) for name in ("word", "value")
    )
    texts = select_keyed_texts(docs)

    def build_schema(extra_columns: str) -> StructType:
        return StructType([texts.schema["doc_id"], *StructType.fromDDL(extra_columns)])

    rare_positions = texts.mapInArrow(
        partial(_find_rare_word_positions, common, lowercase),
        f"{ROW_KEY} binary, position bigint, word string",
    )
    rare_values = (
        rare_positions.join(table.where(~is_common), "word", "left")
        .groupBy(ROW_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "value")))["value"].alias(
                "rare_values"
            )
        )
    )
    encoded = texts.mapInArrow(
        partial(_encode_documents, common, lowercase),
        build_schema(f"{ROW_KEY} binary, slots binary"),
    )
    joined = lookup_join(encoded, materialise(rare_values), ROW_KEY, "left").drop(
        ROW_KEY
    )
    return joined.mapInArrow(
        partial(_summarise_batches, common_values, summarise), build_schema(columns)
    )


def _build_common_word_filter(table: DataFrame, limit: int) -> Column:
    """Build a predicate that selects at most `limit` of the table's most frequent words."""
    is_eligible = (F.octet_length("word") <= MAX_COMMON_WORD_BYTES) & (
        F.col("count") >= MIN_COMMON_WORD_COUNT
    )
    # Many words share each low count, so break ties with a few bits of the word's hash.
    priority = F.col("count") * 8 + F.pmod(F.xxhash64("word"), F.lit(8))
    histogram = table.where(is_eligible).groupBy(priority.alias("standing")).count()
    running_total = 0
    for level, num_words in (
        histogram.orderBy(F.desc("standing")).limit(limit + 1).collect()
    ):
        running_total += num_words
        if running_total > limit:
            return is_eligible & (priority > level)
    return is_eligible


def _lookup_word_indices(tokens: Words, common: pa.Array) -> np.ndarray:
    """Return each word's index in `common`, or -1 if absent. The hash table is built on the smaller side."""
    encoded = tokens.flat.dictionary_encode()
    matches = pc.index_in(common, value_set=encoded.dictionary)
    slots = np.full(len(encoded.dictionary), -1, np.int32)
    slots[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return slots[encoded.indices.to_numpy()]


def _find_rare_word_positions(
    common: Broadcast, lowercase: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        tokens = Words.of(batch["text"], lowercase)
        rare_idx = np.flatnonzero(_lookup_word_indices(tokens, common.value) < 0)
        doc_idx = np.searchsorted(tokens.offsets, rare_idx, side="right") - 1
        keys = batch[ROW_KEY].take(doc_idx)
        positions = rare_idx - tokens.offsets[doc_idx]
        yield pa.record_batch(
            {ROW_KEY: keys, "position": positions, "word": tokens.flat.take(rare_idx)}
        )


def _encode_documents(
    common: Broadcast, lowercase: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        tokens = Words.of(batch["text"], lowercase)
        slots_by_doc = np.split(
            _lookup_word_indices(tokens, common.value), tokens.offsets[1:-1]
        )
        yield batch.select(["doc_id", ROW_KEY]).append_column(
            "slots", pa.array(map(_pack_indices, slots_by_doc), pa.binary())
        )


def _pack_indices(slots: np.ndarray) -> bytes:
    """Pack indices using UTF-8 as a variable-length integer encoding, so the most frequent words take one byte."""
    return (
        (slots + 1)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
        .encode("utf-8", "surrogatepass")
    )


def _unpack_indices(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(
            packed.decode("utf-8", "surrogatepass").encode(
                "utf-32-le", "surrogatepass"
            ),
            "<i4",
        )
        - 1
    )


def _summarise_batches(
    common: Broadcast, summarise: SummaryFunction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch["slots"]).to_numpy(), _MAX_PACKED_BYTES_PER_CHUNK
        ):
            chunk = batch[start:end]
            slots_by_doc = [
                _unpack_indices(packed) for packed in chunk["slots"].to_pylist()
            ]
            slots = np.concatenate(slots_by_doc)
            rare_values = chunk["rare_values"].flatten().cast(common.value.type)
            slots[slots < 0] = len(common.value) + np.arange(len(rare_values))
            values = pa.concat_arrays([common.value, rare_values]).take(slots)
            summary = summarise(
                pa.ListArray.from_arrays(
                    prefix_sums(list(map(len, slots_by_doc))), values
                )
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], **summary})
