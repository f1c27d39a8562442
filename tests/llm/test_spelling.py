"""Tests spelling variants against a brute-force comparison of all word pairs. All words are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from stockwright.llm.spelling import (
    group_variants,
    extract_words,
    find_one_edit_pairs,
    normalise_spelling,
    search_trie,
    compute_trie_paths,
)
from tests.llm.brute_force import (
    extract_letter_runs,
    is_one_edit_apart,
    spelling_variants,
)
from tests.llm.support import schema_string, documents, edge_case_rows

RESULT_SCHEMA = (
    "word string, form string, root string, n bigint, n_near bigint, form_n bigint"
)


def make_occurrences_df(spark, counts: dict):
    rows = [(word, "mine", "mine") for word in Counter(counts).elements()]
    return spark.createDataFrame(rows, "word string, n string, form string")


@pytest.mark.parametrize("words_per_block", [40, 20_000])
def test_variants_match_brute_force(spark, words_per_block):
    rng = random.Random(words_per_block)
    spellings = [
        "".join(rng.choices("ezatmñ😀", k=rng.randint(1, 5))) for _ in range(700)
    ]
    spellings += ["".join(letters) for letters in permutations("tequa")]
    spellings += [
        "e" * length + suffix for length in range(13, 19) for suffix in ("", "t", "z")
    ]
    counts = {word: rng.choice([1, 2, 2, 4, 9, 20]) for word in spellings}
    result = group_variants(
        make_occurrences_df(spark, counts | {None: 9}),
        min_length=1,
        min_count=2,
        dominance=2,
        words_per_block=words_per_block,
    )
    assert sorted(map(tuple, result.collect())) == spelling_variants(
        counts, min_length=1, min_count=2, dominance=2
    )


def test_forms_resolve_to_root_and_ties_break_alphabetically(spark):
    chain = {"colour": 625, "colours": 125, "kolours": 25, "kolourz": 5}
    counts = chain | {
        "barter": 25,
        "batter": 25,
        "bakter": 5,
        "better": 6,
        "short": 99,
        "colorr": 4,
    }
    result = group_variants(make_occurrences_df(spark, counts))
    assert schema_string(result) == RESULT_SCHEMA
    by_word = {row.word: row for row in result.collect()}
    assert tuple(by_word["kolourz"]) == ("kolourz", "kolours", "colour", 5, 1, 25)
    assert (by_word["bakter"].form, by_word["bakter"].n_near) == ("barter", 2)
    assert tuple(by_word["better"]) == ("better", None, "better", 6, 1, None)
    assert not by_word.keys() & {"short", "colorr"}


def test_edge_case_documents_match_brute_force(spark):
    rows = [*edge_case_rows(), (12, "w" * 19_999 + " ÉCOLE École éCOLE ecole×s")]
    rows = [(doc_id, text) for doc_id, text in rows if doc_id != 10] + [
        (10, "Lengthy lengthi " * 20_000)
    ]
    counts = Counter(word for _, text in rows for word in extract_letter_runs(text))
    result = group_variants(
        extract_words(documents(spark, rows)), min_length=2, min_count=1
    )
    assert sorted(map(tuple, result.collect())) == spelling_variants(
        counts, min_length=2, min_count=1
    )


def test_empty_table_has_no_variants(spark):
    result = group_variants(extract_words(documents(spark, [])))
    assert schema_string(result) == RESULT_SCHEMA and result.isEmpty()


def test_many_anagrams_yield_each_one_edit_pair_once(spark):
    anagrams = ["".join(letters) for letters in permutations("etaoins")]
    other_words = ["etaoin", "etaoinx", "etaoinss"]
    vocabulary_df = spark.createDataFrame(
        [(word, 1) for word in anagrams + other_words], "word string, n long"
    )
    pairs = [
        sorted((row.word, row.near))
        for row in find_one_edit_pairs(vocabulary_df, words_per_block=500).collect()
    ]
    expected = {
        tuple(sorted((a, b)))
        for a in other_words
        for b in anagrams + other_words
        if is_one_edit_apart(a, b)
    }
    assert sorted(map(tuple, pairs)) == sorted(expected)


def test_trie_search_allows_at_most_one_extra_and_one_missing_letter():
    words = ["eta", "ate", "et", "etao", "eto", "e", "etaoi", "eoi"]
    paths = compute_trie_paths(words)
    trie = np.sort(paths)
    leaves = [
        trie[start:end]
        for _, *ranges in search_trie(trie, paths[:1])
        for start, end in zip(*ranges)
    ]
    assert sorted(np.concatenate(leaves)) == sorted(paths[:5])


def test_dominance_must_exceed_one(spark):
    with pytest.raises(ValueError, match="dominance"):
        group_variants(make_occurrences_df(spark, {}), dominance=1)


def test_normalise_spelling_matches_word_by_word_substitution(spark):
    roots = {
        "tekst": "text",
        "twice": "thrice",
        "one": "a",
        "École": "Ècole",
        "go": "went",
        "tea": "tee",
    }
    rows = [
        *edge_case_rows(),
        (20, "Tekst, TEKST;tekst😀teKst2 teksts\ntekst"),
        (21, "tekst"),
    ]
    mapping_rows = [
        *roots.items(),
        ("tekst", "then"),
        ("same", "same"),
        ("line", None),
        (None, "lost"),
    ]

    def substitute(match: re.Match) -> str:
        word_bytes = match[0].encode()
        if (root := roots.get(word_bytes.lower().decode())) is None:
            return match[0]
        apply_case = (
            bytes.upper
            if word_bytes.isupper()
            else bytes.capitalize if word_bytes[:1].isupper() else bytes
        )
        return apply_case(root.encode()).decode()

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        n_respelled = sum(run in roots for run in extract_letter_runs(text))
        return doc_id, text and re.sub("[A-Za-zÀ-ÿ]+", substitute, text), n_respelled

    docs = documents(spark, rows)
    normalised_df = normalise_spelling(
        docs, spark.createDataFrame(mapping_rows, "word string, root string")
    )
    actual = normalised_df.collect()
    assert normalised_df.columns == [*docs.columns, "n_respelled"] and {
        row.word for row in actual
    } == {"mine"}
    assert Counter(
        (row.doc_id, row.text, row.n_respelled) for row in actual
    ) == Counter(build_expected_row(*row) for row in rows)


@pytest.mark.parametrize(
    "texts", [["a wardrobe"] * 9 + ["Wardrbe!"], ["a wardrobe"], []]
)
def test_corpus_is_normalised_using_its_own_variant_groups(spark, texts):
    docs = documents(spark, list(enumerate(texts)))
    normalised_df = normalise_spelling(
        docs, group_variants(extract_words(docs), min_count=1)
    )
    assert [row.text for row in normalised_df.orderBy("doc_id").collect()] == [
        text.replace("rbe", "robe") for text in texts
    ]
