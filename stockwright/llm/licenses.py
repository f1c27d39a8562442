"""Detects license notices, including ones that are reworded, reordered or wrapped over several lines.

Each text is split into blocks, and a block matches a notice if it *contains* enough of the notice's
distinct words. This is an exact set-similarity join with prefix filtering (Xiao et al., WWW 2008).
Words are ordered by the number of blocks in the corpus that contain them, rarest first. If two sets
share `needed` words, the first shared word comes before the last `needed - 1` words of either set, so
only those prefixes are joined. Candidates are pruned by length and positional filters, then verified.

Words are delimited by ASCII punctuation, whitespace and control characters. Only A-Z is lowercased.
"""

import math
import re
from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    pack_documents,
    read_texts,
    materialise,
    join_annotations,
)
from stockwright.llm.expressions import indices, let, offsets, span_struct
from stockwright.llm.license_notices import (
    LICENSE_NOTICES,
    LICENSE_PHRASES,
    LicenseNotice,
)
from stockwright.llm.text import lower_ascii
from stockwright.plans.joins import lookup_join

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block ends at a line with no words or a line that ends a sentence, so wrapped sentences are not split.
BLOCK_END_PATTERN = (
    r"[.!?][\x20\t\r]*+\n|\n[\x00-\x09\x0B-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*+\n"
)
MIN_CONTAINMENT = 0.8

# Limits on distinct words per notice and summed over all notices. They bound the data collected and broadcast.
MAX_NOTICE_WORDS = 500
MAX_WORDS = 50_000

_INDEX_SCHEMA = "rank int, notice int, notice_place int, notice_ranks array<int>, needed int, key_ranks array<int>"


def find_matching_blocks(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = LICENSE_NOTICES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return `(doc_id, block, notice, containment)` for every matching block and notice in each row.

    Block and notice indices are zero-based. Null and empty texts produce no matches.
    """
    matches = _join_notices(_read(docs, notices, {}), notices, min_containment)
    return matches.select("doc_id", "block", "notice", "containment")


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = LICENSE_NOTICES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return `(doc_id, n_words, places, notices, labels, score)` for every row, including duplicates.

    `places` lists the `(start, label)` of each phrase match, with `start` as a zero-based word offset.
    `notices` lists the `(block, label, containment)` of each block's best match per notice family. Ties
    go to the longest notice, then the first. `labels` is the sorted union of the labels in both lists.
    `score` is 1 if a phrase matches, otherwise the highest containment, or 0 if nothing matches.

    Null text is treated as empty, text length is unlimited, other columns are ignored, and empty input
    produces empty output.
    """
    return _scan(docs, notices, phrases, min_containment).drop(ROW_KEY)


def annotate_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = LICENSE_NOTICES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Add `licenses` (the labels from `scan_licenses`) and `notice_spans` columns to every input row.

    `notice_spans` lists the `(start, end, label, containment)` of each block that contains a notice, so
    matches can be displayed or removed. Offsets are zero-based code points with an exclusive end.
    Both arrays may be empty.
    """
    labelled_docs = _scan(docs, notices, phrases, min_containment).where(
        F.size("labels") > 0
    )
    annotations = materialise(
        labelled_docs.select(ROW_KEY, "labels", "notices").distinct()
    )
    spans = F.when(F.size("notices") > 0, _block_spans(F.col("text"), F.col("notices")))
    columns = {
        "licenses": F.coalesce("labels", F.array()),
        "notice_spans": F.coalesce(spans, F.array()),
    }
    return join_annotations(docs, annotations, columns)


def drop_documents_by_license(
    docs: DataFrame,
    excluded_labels: Collection[str],
    notices: Sequence[LicenseNotice] = LICENSE_NOTICES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop rows in which `scan_licenses` finds any of `excluded_labels`. Other rows, including duplicates, are unchanged.

    Raises `ValueError` for a label that no notice or phrase defines, since a typo would silently filter nothing.
    """
    if (
        unknown_labels := set(excluded_labels)
        - {notice.label for notice in notices}
        - set(phrases.values())
    ):
        raise ValueError(
            f"No notice or phrase has the labels {sorted(unknown_labels)}."
        )
    is_excluded = F.arrays_overlap(
        "labels", F.lit(sorted(excluded_labels)).cast("array<string>")
    )
    excluded_keys = materialise(
        _scan(docs, notices, phrases, min_containment)
        .where(is_excluded)
        .select(ROW_KEY)
        .distinct()
    )
    return lookup_join(
        pack_documents(docs), excluded_keys, ROW_KEY, "left_anti"
    ).select("doc.*")


def _block_spans(text: Column, matches: Column) -> Column:
    def build_spans(sizes: Column, starts: Column) -> Column:
        def to_span(match: Column) -> Column:
            start = starts[match["block"]]
            extra_fields = (
                match[name].alias(name) for name in ("label", "containment")
            )
            return span_struct(start, start + sizes[match["block"]], *extra_fields)

        return F.transform(matches, to_span)

    def add_delimiter_lengths(sizes: Column) -> Column:
        delimiters = F.regexp_extract_all(text, F.lit(BLOCK_END_PATTERN), 0)
        return F.transform(
            delimiters,
            lambda delimiter, block_index: sizes[block_index] + F.length(delimiter),
        )

    block_lengths = F.transform(
        F.split(text, BLOCK_END_PATTERN), lambda block: F.length(block)
    )
    return let(
        block_lengths,
        lambda sizes: let(
            offsets(add_delimiter_lengths(sizes)),
            lambda starts: build_spans(sizes, starts),
        ),
    )


def _scan(
    docs: DataFrame,
    notices: Sequence[LicenseNotice],
    phrases: Mapping[str, str],
    min_containment: float,
) -> DataFrame:
    tokenized_docs = _read(docs, notices, phrases)
    labels, families = (
        F.lit(names).cast("array<string>")
        for names in (
            [n.label for n in notices],
            [n.family or n.label for n in notices],
        )
    )
    keyword_matches = _join_notices(tokenized_docs, notices, min_containment).where(
        F.size(F.array_except("key_ranks", "ranks")) == 0
    )
    match_struct = F.struct(
        "block", labels[F.col("notice")].alias("label"), "containment"
    )
    best_matches = (
        keyword_matches.groupBy(
            ROW_KEY, "block", families[F.col("notice")].alias("family")
        )
        .agg(
            F.max_by(
                match_struct, F.struct("containment", "needed", -F.col("notice"))
            ).alias("finding")
        )
        .groupBy(ROW_KEY)
        .agg(F.sort_array(F.collect_list("finding")).alias("notices"))
    )
    scanned = lookup_join(tokenized_docs.drop("blocks"), best_matches, ROW_KEY, "left")
    return scanned.withColumn("notices", F.coalesce("notices", F.array())).select(
        ROW_KEY,
        "doc_id",
        "n_words",
        "places",
        "notices",
        F.sort_array(F.array_union("places.label", "notices.label")).alias("labels"),
        F.greatest(
            F.array_max("notices.containment"), (F.size("places") > 0).cast("double")
        ).alias("score"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _read(
    docs: DataFrame, notices: Sequence[LicenseNotice], phrases: Mapping[str, str]
) -> DataFrame:
    """Tokenize the texts into blocks and find phrase matches in a single pass.

    Blocks keep only words in the notice vocabulary, since no other word can contribute to an overlap.
    """
    notice_sizes = [len(set(_tokenize(notice.text))) for notice in notices]
    if (
        not all(0 < size <= MAX_NOTICE_WORDS for size in notice_sizes)
        or sum(notice_sizes) > MAX_WORDS
    ):
        raise ValueError(
            f"A notice needs 1 to {MAX_NOTICE_WORDS} distinct words, and all may have {MAX_WORDS}."
        )
    vocabulary = sorted(
        {
            word
            for notice in notices
            for word in _tokenize(f"{notice.text} {notice.key_words}")
        }
    )

    def filter_to_vocabulary(block: Column) -> Column:
        return F.array_distinct(F.filter(block, lambda word: word.isin(vocabulary)))

    def build_features(blocks: Column, words: Column) -> Column:
        n_words = F.size(words).cast("long")
        positions = _phrase_positions(words, phrases)
        return F.struct(
            n_words.alias("n_words"),
            positions.alias("places"),
            F.transform(blocks, filter_to_vocabulary).alias("blocks"),
        )

    block_texts = F.split(lower_ascii(F.col("text")), BLOCK_END_PATTERN)
    block_words = F.transform(
        block_texts,
        lambda block_text: F.regexp_extract_all(block_text, F.lit(WORD_PATTERN), 0),
    )
    features = let(
        block_words,
        lambda blocks: let(
            F.flatten(blocks), lambda words: build_features(blocks, words)
        ),
    )
    return materialise(
        select_keyed_texts(docs).select(ROW_KEY, "doc_id", F.inline(F.array(features)))
    )


def _phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    tokenized_phrases = [
        (tokens, label)
        for phrase, label in phrases.items()
        if (tokens := _tokenize(phrase))
    ]

    def match_phrase(starts: Column, tokens: list[str], label: str) -> Column:
        match_starts = F.filter(
            starts,
            lambda start: F.slice(words, start + 1, len(tokens)) == F.lit(tokens),
        )
        return F.transform(
            match_starts,
            lambda start: F.struct(start.alias("start"), F.lit(label).alias("label")),
        )

    first_words = [tokens[0] for tokens, _ in tokenized_phrases]
    candidate_starts = F.filter(
        indices(F.size(words)), lambda start: words[start].isin(first_words)
    )
    empty_array = F.array().cast("array<struct<start: int, label: string>>")
    return F.sort_array(
        let(
            candidate_starts,
            lambda starts: F.concat(
                empty_array,
                *(match_phrase(starts, *entry) for entry in tokenized_phrases),
            ),
        )
    )


def _join_notices(
    tokenized_docs: DataFrame, notices: Sequence[LicenseNotice], min_containment: float
) -> DataFrame:
    if not 0 < min_containment <= 1:
        raise ValueError("`min_containment` has to be above 0 and at most 1.")
    blocks = tokenized_docs.select(
        ROW_KEY, "doc_id", F.posexplode("blocks").alias("block", "words")
    )
    frequencies = {
        word: 0
        for notice in notices
        for word in _tokenize(f"{notice.text} {notice.key_words}")
    }
    frequencies |= dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    words_by_freq_asc = sorted(frequencies, key=lambda word: (frequencies[word], word))
    index = _build_prefix_index(
        notices,
        {word: rank for rank, word in enumerate(words_by_freq_asc)},
        min_containment,
    )
    min_overlap = min(
        (required_overlap for *_, required_overlap, _ in index), default=1
    )

    # Search the most frequent words first so that most linear lookups finish within a few steps.
    words_by_freq_desc = F.lit(words_by_freq_asc[::-1]).cast("array<string>")
    ranks = F.transform(
        "words",
        lambda word: len(words_by_freq_asc)
        - F.array_position(words_by_freq_desc, word).cast("int"),
    )
    ranked_blocks = (
        blocks.where(F.size("words") >= min_overlap)
        .withColumn("ranks", F.sort_array(ranks))
        .drop("words")
    )
    prefix = F.slice("ranks", 1, F.size("ranks") - min_overlap + 1)
    prefixes = ranked_blocks.select("*", F.posexplode(prefix).alias("place", "rank"))

    is_long_enough = F.size("ranks") >= F.col("needed")
    max_overlap = F.least(
        F.size("ranks") - F.col("place"), F.size("notice_ranks") - F.col("notice_place")
    )
    is_first_shared_word = ~F.arrays_overlap(
        F.slice("notice_ranks", 1, F.col("notice_place")), "ranks"
    )
    overlap = F.size(F.array_intersect("notice_ranks", "ranks"))
    return (
        prefixes.join(
            F.broadcast(
                tokenized_docs.sparkSession.createDataFrame(index, _INDEX_SCHEMA)
            ),
            "rank",
        )
        .where(
            is_long_enough
            & (max_overlap >= F.col("needed"))
            & is_first_shared_word
            & (overlap >= F.col("needed"))
        )
        .withColumn("containment", overlap / F.size("notice_ranks"))
    )


def _build_prefix_index(
    notices: Sequence[LicenseNotice],
    word_ranks: Mapping[str, int],
    min_containment: float,
) -> list[tuple]:
    """Return one index row for each word in each notice's prefix."""
    index = []
    for notice_id, notice in enumerate(notices):
        ranks = sorted({word_ranks[word] for word in _tokenize(notice.text)})
        key_ranks = [word_ranks[word] for word in _tokenize(notice.key_words)]
        required_overlap = math.ceil(Fraction(str(min_containment)) * len(ranks))
        index += [
            (ranks[pos], notice_id, pos, ranks, required_overlap, key_ranks)
            for pos in range(len(ranks) - required_overlap + 1)
        ]
    return index


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses detected in each document, with the count and first and last offsets of exact phrase matches."""
    return scan_licenses(read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        F.concat_ws(",", F.sort_array(F.array_distinct("places.label"))).alias(
            "base_labels"
        ),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )
