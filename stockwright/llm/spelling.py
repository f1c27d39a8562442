"""Group spelling variants by mapping rare words to a much more frequent word at edit distance one.

Candidates are found with a *frequency-vector trie*, in which a word's path is its letter count for
each letter group. One edit adds at most one letter and removes at most one, so a depth-first search
that allows one count to differ by +1 and one by -1 reaches every word at edit distance one. The
candidates in the leaves it reaches are then verified.

Each path is packed into one integer, so a sorted array of paths acts as a trie in which each node is
a range. Spark range-partitions the vocabulary's trie into blocks of similar size. The same search
runs first over the block boundaries, to route each word to the blocks it can reach, and then within
each block.
"""

import math
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    materialise,
    join_annotations,
)
from stockwright.llm.expressions import let
from stockwright.llm.text import lower_ascii, chunk_ranges, prefix_sums, text_or_empty
from stockwright.plans.joins import lookup_join

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
_WORD_OR_GAP_PATTERN = f"{WORD_PATTERN}|[^A-Za-zÀ-ÿ]+"

# One group per trie level, pairing a common letter with a rare one. Other characters are assigned by code point.
LETTER_GROUPS = (
    "ez",
    "tq",
    "ax",
    "oj",
    "ik",
    "nv",
    "sb",
    "hp",
    "ry",
    "dg",
    "lf",
    "cw",
    "um",
)
WORDS_PER_BLOCK = 20_000

_TRIE_DEPTH = len(LETTER_GROUPS)
# Larger counts are clamped to the last branch, which can only reduce the distance between paths.
_BRANCHING_FACTOR = 16
_PLACE_VALUES = _BRANCHING_FACTOR ** np.arange(_TRIE_DEPTH - 1, -1, -1)
_PAIRS_PER_CHUNK = 1 << 16


def extract_words(docs: DataFrame) -> DataFrame:
    """Return `(doc_id, word)` for each run of Latin-1 letters, with A-Z lowercased. Null texts yield no rows."""
    tokens = F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(WORD_PATTERN), 0)
    return docs.select("doc_id", F.explode(tokens).alias("word"))


def group_variants(
    occurrences: DataFrame,
    *,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    words_per_block: int = WORDS_PER_BLOCK,
) -> DataFrame:
    """Return `(word, form, root, n, n_near, form_n)` for each `word` that meets `min_length` and `min_count`.

    A word occurs `n` times and has `n_near` neighbours at edit distance one. The most frequent
    neighbour, with ties broken by code-point order, is its `form` if it occurs at least `dominance`
    times as often. `root` is the end of the chain of forms. Every input row counts as an occurrence,
    including duplicates. Null words and other columns are ignored, there is no maximum word length,
    and empty input gives empty output.
    """
    if dominance <= 1:
        raise ValueError(
            "A form has to be commoner than its variants, so `dominance` must exceed 1."
        )
    word_counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocabulary = materialise(word_counts.where(F.col("n") >= min_count))

    def build_edge(word: str, near: str, near_n: str):
        return F.struct(
            F.col(word).alias("word"),
            F.col(near).alias("near"),
            F.col(near_n).alias("near_n"),
        )

    symmetric_edges = F.inline(
        F.array(build_edge("word", "near", "near_n"), build_edge("near", "word", "n"))
    )
    most_frequent = F.min(
        F.struct((-F.col("near_n")).alias("rarity"), "near", "near_n")
    )
    neighbours = (
        find_one_edit_pairs(vocabulary, words_per_block)
        .select(symmetric_edges)
        .groupBy("word")
    )
    is_dominant = F.col("best.near_n") >= dominance * F.col("n")
    word_forms = vocabulary.join(
        neighbours.agg(F.count("*").alias("n_near"), most_frequent.alias("best")),
        "word",
        "left",
    )
    word_forms = word_forms.select(
        "word",
        F.when(is_dominant, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_dominant, F.col("best.near_n")).alias("form_n"),
    )
    return _resolve_roots(word_forms).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def normalise_spelling(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each variant in `text` with its `root` from `groups`, and add an `n_respelled` count.

    Uppercase and capitalised words keep their case, and the rest of the text is preserved. Null and
    empty texts are unchanged, there is no maximum text length, duplicate rows are all corrected,
    other columns pass through, and empty input gives empty output. If a word has multiple roots, the
    first in sort order is used.
    """
    variants = materialise(
        groups.where(F.col("word") != F.col("root"))
        .groupBy("word")
        .agg(F.min("root").alias("root"))
    )
    min_variant_length = variants.agg(F.min(F.length("word"))).first()[0]
    pieces = F.regexp_extract_all("text", F.lit(_WORD_OR_GAP_PATTERN), 0)
    exploded = select_keyed_texts(docs).select(
        ROW_KEY, F.posexplode(pieces).alias("place", "piece")
    )
    words = exploded.where(F.length("piece") >= F.lit(min_variant_length)).withColumn(
        "word", lower_ascii(F.col("piece"))
    )
    fix = F.struct(
        "place", _match_case(F.col("piece"), F.col("root")).alias("spelling")
    )
    fixes = (
        lookup_join(words, variants, "word")
        .groupBy(ROW_KEY)
        .agg(F.sort_array(F.collect_set(fix)).alias("fixes"))
    )

    corrected = F.when(F.isnull("fixes"), F.col("doc.text")).otherwise(
        let(pieces, partial(_apply_corrections, F.col("fixes")))
    )
    fix_count = F.coalesce(F.array_size("fixes"), F.lit(0)).cast("long")
    return join_annotations(
        docs, materialise(fixes), {"text": corrected, "n_respelled": fix_count}
    )


def _match_case(original: Column, word: Column) -> Column:
    def upper_ascii(text: Column) -> Column:
        return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)

    capitalised = F.overlay(word, upper_ascii(F.substring(word, 1, 1)), 1)
    is_uppercase = original.rlike("[A-Z]") & (original == upper_ascii(original))
    return (
        F.when(is_uppercase, upper_ascii(word))
        .when(original.rlike("^[A-Z]"), capitalised)
        .otherwise(word)
    )


def _apply_corrections(fixes: Column, pieces: Column) -> Column:
    """Concatenate `pieces`, substituting each of the sorted `fixes` at its position."""

    def concat_through_fix(fix: Column, i: Column) -> Column:
        start = F.coalesce(F.get(fixes, i - 1)["place"] + 1, F.lit(0))
        return F.concat_ws(
            "", F.slice(pieces, start + 1, fix["place"] - start), fix["spelling"]
        )

    suffix = F.slice(pieces, F.element_at(fixes, -1)["place"] + 2, F.size(pieces))
    return F.concat_ws("", F.transform(fixes, concat_through_fix), suffix)


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve each word's `root` by pointer jumping.

    Few iterations are needed: each doubles the distance followed, and counts grow geometrically along a chain.
    """
    words = materialise(
        word_forms.withColumns(
            {"root": F.coalesce("form", "word"), "moved": F.col("form").isNotNull()}
        )
    )
    while not words.where("moved").isEmpty():
        next_roots = words.dropna(subset="form").select(
            F.col("word").alias("root"), F.col("root").alias("next")
        )
        updates = {
            "root": F.coalesce("next", "root"),
            "moved": F.col("next").isNotNull(),
        }
        words = materialise(
            lookup_join(words, next_roots, "root", "left")
            .withColumns(updates)
            .drop("next")
        )
    return words


def find_one_edit_pairs(
    vocabulary: DataFrame, words_per_block: int = WORDS_PER_BLOCK
) -> DataFrame:
    """Return `(word, n, near, near_n)` once per pair of the distinct `(word, n)` rows at edit distance one.

    A leaf too large for one block, such as a large set of anagrams, is salted across several blocks.
    """
    schema = "word string, n bigint, salt int, path bigint"
    word_paths = materialise(
        vocabulary.select("word", "n", F.hash("word").alias("salt")).mapInArrow(
            _add_trie_paths, schema
        )
    )
    num_blocks = math.ceil(word_paths.count() / words_per_block)
    quantiles = [i / num_blocks for i in range(1, num_blocks)]
    # Collects only one boundary per block. Paths have 52 bits, so approxQuantile's doubles represent them exactly.
    cuts = np.array(
        (
            word_paths.approxQuantile("path", quantiles, 0.1 / num_blocks)
            if quantiles
            else []
        ),
        np.int64,
    )
    routed = word_paths.mapInArrow(
        partial(_route_to_blocks, cuts), f"{schema}, block bigint, lives_here boolean"
    ).drop("salt")
    candidates = routed.groupBy("block").applyInArrow(
        _search_block, "word string, n bigint, near string, near_n bigint"
    )
    length_diff = F.length("word") - F.length("near")
    is_canonical_order = (length_diff > 0) | (
        (length_diff == 0) & (F.col("word") > F.col("near"))
    )
    return candidates.where(
        is_canonical_order & (F.levenshtein("word", "near", 1) == 1)
    )


def compute_trie_paths(words: list[str]) -> np.ndarray:
    """Encode each word's counts per letter group as the digits of one integer."""
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    group_ids = code_points % _TRIE_DEPTH
    for group_id, group in enumerate(LETTER_GROUPS):
        group_ids[np.isin(code_points, [ord(letter) for letter in group])] = group_id
    word_idx = np.repeat(np.arange(len(words)), [len(word) for word in words])
    counts = np.bincount(
        word_idx * _TRIE_DEPTH + group_ids, minlength=len(words) * _TRIE_DEPTH
    ).reshape(-1, _TRIE_DEPTH)
    return np.minimum(counts, _BRANCHING_FACTOR - 1) @ _PLACE_VALUES


def search_trie(
    trie: np.ndarray, paths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Search the sorted `trie` depth-first for all `paths` at once, allowing each one +1 and one -1 deviation.

    Yields `(path_idx, start, end)` wherever a traversal ends: at the leaf `trie[start:end]`, or at an
    empty range if the trie has no such branch.
    """

    def descend(
        level: int, path_idx: np.ndarray, node: np.ndarray, budget: frozenset[int]
    ) -> Iterator[tuple]:
        width = _PLACE_VALUES[level]
        query_count = paths[path_idx] // width % _BRANCHING_FACTOR
        for delta in (0, *budget):
            count = query_count + delta
            in_range = (count >= 0) & (count < _BRANCHING_FACTOR)
            active_idx = path_idx[in_range]
            child = (node + count * width)[in_range]
            start = trie.searchsorted(child)
            end = trie.searchsorted(child + width)
            can_descend = (start < end) & (level + 1 < _TRIE_DEPTH)
            yield active_idx[~can_descend], start[~can_descend], end[~can_descend]
            if can_descend.any():
                yield from descend(
                    level + 1,
                    active_idx[can_descend],
                    child[can_descend],
                    budget - {delta},
                )

    return descend(0, np.arange(len(paths)), np.zeros_like(paths), frozenset({+1, -1}))


def _add_trie_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "path", pa.array(compute_trie_paths(batch["word"].to_pylist()))
        )


def _route_to_blocks(
    cuts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each word to every block it can reach. A leaf on a boundary belongs to the blocks on both sides."""
    for batch in batches:
        paths = batch["path"].to_numpy()
        first_block = cuts.searchsorted(paths)
        last_block = cuts.searchsorted(paths, "right")
        primary_block = first_block + batch["salt"].to_numpy() % (
            last_block - first_block + 1
        )
        path_idx, start, end = map(np.concatenate, zip(*search_trie(cuts, paths)))
        range_idx, reachable_blocks = _expand_ranges(start, end + 1)
        rows, blocks = np.divmod(
            np.unique(path_idx[range_idx] * (len(cuts) + 1) + reachable_blocks),
            len(cuts) + 1,
        )
        replicas = batch.take(rows).append_column("block", pa.array(blocks))
        yield replicas.append_column(
            "lives_here", pa.array(blocks == primary_block[rows])
        )


def _search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Generate candidate pairs for each word from the leaves it reaches in one block.

    A single edit leaves one half of the shorter word unchanged, so each leaf is probed by half-word
    hashes instead of being compared pairwise.
    """
    probe_rows = pa.concat_batches(list(batches)).sort_by("path")
    build_rows = probe_rows.filter(probe_rows["lives_here"])
    trie = build_rows["path"].to_numpy()
    probe_words = probe_rows["word"].to_pylist()
    paths, path_starts = np.unique(probe_rows["path"].to_numpy(), return_index=True)
    path_offsets = np.append(path_starts, len(probe_words))
    probe_hashes = np.stack(
        [_hash_word_halves(probe_words, length_diff) for length_diff in (0, 1)], axis=1
    ).reshape(-1, 2)
    build_hashes = _hash_word_halves(build_rows["word"].to_pylist(), 0)
    build_keys = (trie.searchsorted(trie)[:, None] << 32 | build_hashes).ravel()
    sort_order = build_keys.argsort()
    build_keys = build_keys[sort_order]

    for path_idx, start, end in search_trie(trie, paths):
        if not (at_leaf := start < end).any():
            continue
        range_idx, probes = _expand_ranges(
            2 * path_offsets[path_idx[at_leaf]], 2 * path_offsets[path_idx[at_leaf] + 1]
        )
        probe_keys = (
            start[at_leaf][range_idx, None] << 32 | probe_hashes[probes]
        ).ravel()
        low = build_keys.searchsorted(probe_keys)
        high = build_keys.searchsorted(probe_keys, "right")
        for chunk_start, chunk_end in chunk_ranges(high - low, _PAIRS_PER_CHUNK):
            key_idx, match_idx = _expand_ranges(
                low[chunk_start:chunk_end], high[chunk_start:chunk_end]
            )
            probe_idx, (build_idx, half) = probes[
                (chunk_start + key_idx) // 2
            ], np.divmod(sort_order[match_idx], 2)
            is_new = (half == 0) | (
                probe_hashes[probe_idx, 0] != build_hashes[build_idx, 0]
            )
            pair = probe_rows.select(["word", "n"]).take(
                probe_idx[is_new] // 2
            ), build_rows.take(build_idx[is_new])
            yield pa.record_batch(
                [*pair[0].columns, pair[1]["word"], pair[1]["n"]],
                ["word", "n", "near", "near_n"],
            )


def _hash_word_halves(words: list[str], length_diff: int) -> np.ndarray:
    """Return 32-bit hashes of the prefix and suffix each word could share with one `length_diff` letters shorter.

    The two low bits encode prefix or suffix and length parity, so a hash collision never duplicates a pair.
    """
    hashes = []
    for word in words:
        size = len(word) - length_diff
        hashes.append(
            (
                hash((size, word[: size // 2])),
                hash((size, word[size // 2 + length_diff :])),
                size % 2,
            )
        )
    hashes = np.array(hashes, np.int64).reshape(-1, 3)
    return hashes[:, :2] & 0xFFFFFFFC | hashes[:, 2:] << 1 | [0, 1]


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        range_idx,
        np.arange(len(range_idx))
        + (starts - prefix_sums(ends - starts)[:-1])[range_idx],
    )
