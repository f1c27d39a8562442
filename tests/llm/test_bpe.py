"""Test that BPE encoding via the word table and decoding via the vocabulary match the reference tokenizer."""

import os
from pathlib import Path

import pytest

from stockwright.llm import bpe
from tests.llm.support import schema_string, documents, edge_case_rows, sha256, stored
from tests.support.compare import assert_rows


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer()


def described(tokenizer, rows: list[tuple]) -> list[tuple]:
    def summarise_round_trip(doc_id, text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded)

    return [summarise_round_trip(*row) for row in rows]


def test_sample_corpus_matches_tokenizer(spark, tiny, tokenizer):
    result = bpe.bpe_round_trip(spark, tiny)
    assert (
        schema_string(result)
        == "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    assert_rows(
        result, described(tokenizer, stored(tiny, "documents", "doc_id", "text"))
    )


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None)], []], ids=["odd", "wordless", "empty"]
)
def test_round_trip(spark, tokenizer, rows):
    assert_rows(
        bpe.round_trip_documents(documents(spark, rows), tokenizer),
        described(tokenizer, rows),
    )


@pytest.mark.parametrize("common_words", [0, 50])
def test_token_ids_are_independent_of_broadcast_word_count(
    spark, tokenizer, many_blocks, common_words
):
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in edge_case_rows()
    ]
    assert_rows(
        bpe.encode_documents(
            documents(spark, edge_case_rows()), tokenizer, common_words=common_words
        ),
        expected,
    )


def test_decoding_skips_unknown_ids_across_arrow_batches(spark, tokenizer, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    id_lists = [
        None,
        [],
        [320] * 7,
        [99_999],
        [None, 49_407, 99_999, 99_999, 99_999, 99_999, 5],
        [1, 2, 3],
        [],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    ).coalesce(1)
    non_null_id_lists = [
        [token for token in ids or [] if token is not None] for ids in id_lists
    ]
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in non_null_id_lists
    ]
    assert_rows(bpe.decode_documents(encoded_df, tokenizer), enumerate(expected))


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="blanks"):
        bpe.load_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
