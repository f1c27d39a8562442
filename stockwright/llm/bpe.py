"""BPE encoding through a table of distinct words, and decoding through a join with the vocabulary.

Merges never cross a blank, so Spark splits the corpus into words, the tokenizer sees each distinct
word once, and the ids are joined back by position.
"""

import hashlib
import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockwright.llm.corpus import read_texts, materialise
from stockwright.llm.text import WHITESPACE, prefix_sums, words
from stockwright.llm.word_table import (
    MAX_COMMON_WORDS,
    SummaryFunction,
    aggregate_word_values,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a `tokenizers` file with truncation and padding disabled. Defaults to the word BPE in `$TOKENIZER_DIR`.

    The tokenizer must ignore whitespace between words. The file is only needed on the driver.
    """
    tokenizer = Tokenizer.from_file(
        path or str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(tokenizer.encode, add_special_tokens=False)
    if encode(f"a{WHITESPACE}b").ids != encode("a").ids + encode("b").ids:
        raise ValueError(
            "This tokenizer encodes blanks, so its words cannot be encoded one by one."
        )
    return tokenizer


def encode_distinct_words(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return `(word, count, ids)` for each distinct word in the corpus."""
    word_counts = (
        docs.select(F.explode(words(F.col("text"))).alias("word"))
        .groupBy("word")
        .count()
    )
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    return word_counts.mapInArrow(
        partial(_encode_words, definition), "word string, count bigint, ids array<int>"
    )


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, *, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return `(doc_id, ids)` for every row, equivalent to encoding its full text without adding special tokens.

    Null or blank text yields no token ids. Duplicate rows and rows with a null `doc_id` are preserved;
    other columns are ignored. Empty input produces empty output.
    """
    return _encode_and_summarise(
        docs, tokenizer, lambda ids: {"ids": ids}, "ids array<int>", common_words
    )


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace the `ids` column with `decoded`: the space-separated tokens, including special tokens.

    Null and out-of-vocabulary ids are skipped, and a null array decodes to an empty string.
    """
    vocabulary = _broadcast_vocabulary(encoded_df.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_ids(ids, vocabulary.value)

    return encoded_df.withColumn("decoded", decode_udf("ids")).drop("ids")


def round_trip_documents(
    docs: DataFrame, tokenizer: Tokenizer, *, keep_ids: bool = False
) -> DataFrame:
    """Encode and decode each document, returning `(doc_id, n_tokens, ids_sha256, decoded_sha256)`.

    `keep_ids` adds a `token_ids` column. Both steps run in the same task, so by default it only has to
    emit counts and digests.
    """
    vocabulary = _broadcast_vocabulary(docs.sparkSession, tokenizer)

    def summarise_ids(ids: pa.ListArray) -> dict[str, pa.Array]:
        return {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": _sha256(pc.binary_join(ids.cast(pa.list_(pa.string())), " ")),
            "decoded_sha256": _sha256(_decode_ids(ids, vocabulary.value)),
        } | ({"token_ids": ids} if keep_ids else {})

    schema = (
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
        + ", token_ids array<int>" * keep_ids
    )
    return _encode_and_summarise(
        docs, tokenizer, summarise_ids, schema, MAX_COMMON_WORDS
    )


def _encode_and_summarise(
    docs: DataFrame,
    tokenizer: Tokenizer,
    summarise_ids: SummaryFunction,
    schema: str,
    common_words: int,
) -> DataFrame:
    """Apply `summarise_ids` to each document's token ids, returning `doc_id` plus the columns in `schema`."""

    def flatten_and_summarise(ids_by_word: pa.ListArray) -> dict[str, pa.Array]:
        word_token_ids = ids_by_word.values
        return summarise_ids(
            pa.ListArray.from_arrays(
                word_token_ids.offsets.take(ids_by_word.offsets), word_token_ids.values
            )
        )

    word_table = materialise(encode_distinct_words(docs, tokenizer)).withColumnRenamed(
        "ids", "value"
    )
    return aggregate_word_values(
        docs,
        word_table,
        flatten_and_summarise,
        schema,
        lowercase=False,
        common_words=common_words,
    )


def _encode_words(
    definition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(definition.value)
    for batch in batches:
        encoding = tokenizer.encode(
            batch["word"].to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(batch.num_rows + 1))
        yield batch.append_column(
            "ids", pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.int32()))
        )


def _broadcast_vocabulary(spark: SparkSession, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast the vocabulary as an `(id, piece)` table. Its size is bounded by that of the tokenizer file."""
    if json.loads(tokenizer.to_str())["decoder"] is not None:
        raise ValueError(
            "This tokenizer has a decoder of its own, which a join with its vocabulary cannot apply."
        )
    token_to_id = tokenizer.get_vocab()
    vocabulary = pa.record_batch(
        {"id": pa.array(token_to_id.values(), pa.int32()), "piece": list(token_to_id)}
    )
    return spark.sparkContext.broadcast(vocabulary)


def _decode_ids(ids: pa.ListArray, vocabulary: pa.RecordBatch) -> pa.Array:
    """Decode ids with a broadcast hash join directly on the Arrow lists, without exploding to a row per token."""
    vocab_indices = pc.index_in(ids.flatten(), value_set=vocabulary["id"])
    offsets = prefix_sums(ids.value_lengths().fill_null(0).to_numpy())
    offsets -= np.searchsorted(np.flatnonzero(vocab_indices.is_null()), offsets)
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, vocabulary["piece"].take(vocab_indices.drop_null())
        ),
        " ",
    )


def _sha256(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(text).hexdigest()
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.string(),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return round_trip_documents(read_texts(spark, folder), load_tokenizer())
