"""Brute-force reference implementations of selected operators."""

import re
from collections.abc import Mapping


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def extract_letter_runs(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", lower_ascii(text))


def extract_terms(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    short, long = sorted((left, right), key=len)
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1 :] == short for i in range(len(long))
    )


def spelling_variants(
    counts: Mapping[str, int],
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
) -> list[tuple]:
    words = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in words if is_one_edit_apart(word, other)]
        for word in words
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-words[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: neighbour
        for word, neighbour in top_neighbour.items()
        if words[neighbour] >= dominance * words[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            words.get(parents.get(w)),
        )
        for w, n in words.items()
    )
