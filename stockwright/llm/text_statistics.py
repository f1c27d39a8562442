"""Text quality statistics, computed as Spark expressions over whole texts, and features derived from them."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.corpus import sample_labelled_documents
from stockwright.llm.expressions import indices, let, total
from stockwright.llm.text import WORD_PATTERN, text_or_empty, words

REPEAT_WINDOW = 5


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    - `n_words`, and `word_chars`, the number of code points in words
    - `n_symbols`: characters among `#*$%&|<>`
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line
    - `n_repeat_words`: words inside a five-word window that occurs more than once
    - `n_stutters`: words equal to the previous word
    - `n_capitals`, `n_exclamations`
    """

    def build_counts(tokens: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_stutters": F.size(
                F.filter(tokens, lambda word, i: word == F.get(tokens, i - 1))
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(words(text), build_counts)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    Sorting makes duplicate windows adjacent. Most texts skip the sort because their window hashes are all distinct.
    """
    starts = indices(F.size(tokens) - REPEAT_WINDOW + 1)

    def get_window(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                F.get(sorted_windows, i - 1)["words"],
                F.get(sorted_windows, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        return total(
            F.transform(
                positions,
                lambda start, i: F.least(
                    start - F.get(positions, i - 1), F.lit(REPEAT_WINDOW)
                ),
            )
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_window(start)))
    windows = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        ),
    )
    return F.when(
        let(hashes, _count_duplicates) > 0,
        let(let(F.sort_array(windows), find_repeated_starts), count_covered_words),
    ).otherwise(0)


def _ratio(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda counts: counts[numerator] / F.greatest(counts[denominator], F.lit(1))


# These ratios do not drift with text length. A distinct-word ratio would, making long prose look low quality.
FEATURES: dict[str, Callable[[Column], Column]] = {
    "symbol_share": _ratio("n_symbols", "word_chars"),
    "capital_share": _ratio("n_capitals", "word_chars"),
    "exclamation_share": _ratio("n_exclamations", "word_chars"),
    "repeat_share": _ratio("n_repeat_words", "n_words"),
    "stutter_share": _ratio("n_stutters", "n_words"),
    "dup_lines_per_word": _ratio("n_dup_lines", "n_words"),
    "words_per_char": _ratio("n_words", "word_chars"),
    "log_words": lambda counts: F.log1p(counts["n_words"]),
}


def feature_vector(text: Column) -> Column:
    """Return an array of feature values in `FEATURES` order."""
    return let(
        text_statistics(text),
        lambda counts: F.array(*(feature(counts) for feature in FEATURES.values())),
    )


def collect_labelled_features(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and `quality == 1` targets for at most `max_examples` labelled documents.

    Labels other than 0 and 1 are ignored. Rows are returned in a deterministic pseudo-random order.
    """
    valid_labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    examples = sample_labelled_documents(
        docs.select("doc_id", "text"), valid_labels, max_examples
    )
    featurised = examples.select(
        F.hash("doc_id"), "quality", feature_vector(text_or_empty()).alias("features")
    )
    rows = sorted(
        featurised.groupBy(featurised.columns[:2]).agg(F.min("features")).collect()
    )
    features = np.array([row[2] for row in rows]).reshape(len(rows), len(FEATURES))
    return features, np.array([row[1] == 1 for row in rows], dtype=bool)
