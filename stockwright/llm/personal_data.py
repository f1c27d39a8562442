"""Pattern-based detection of email addresses, IP addresses, card numbers and phone numbers, without UDFs."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.llm.expressions import let, offsets, span_struct, total

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"


def _extract_digits(candidate: Column) -> Column:
    return F.regexp_replace(candidate, "[^0-9]", "")


def _is_ip_address(candidate: Column) -> Column:
    return F.forall(
        F.split(candidate, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(candidate: Column) -> Column:
    def luhn_value(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = total(
        F.transform(F.split(F.reverse(_extract_digits(candidate)), ""), luhn_value)
    )
    return F.when(
        F.length(_extract_digits(candidate)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(candidate: Column) -> Column:
    return F.length(_extract_digits(candidate)).between(8, 15)


class PiiDetector(NamedTuple):
    """A regex that finds candidates, a validator for them, and a normaliser used to compare mentions."""

    pattern: str
    is_valid: Callable[[Column], Column]
    normalised: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and avoid stack overflows on long runs of letters or digits.
PII_DETECTORS = {
    "email": PiiDetector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda candidate: F.lit(True),
        F.lower,
    ),
    "ip": PiiDetector(
        r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
        _is_ip_address,
        lambda candidate: candidate,
    ),
    "card": PiiDetector(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits),
    "phone": PiiDetector(
        r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, _extract_digits
    ),
}


def find_pii_mentions(text: Column, protected_terms: Sequence[str] = ()) -> Column:
    """Return an array of `(start, end, kind, value)` PII mentions, ordered by kind and then by start.

    The candidates for each kind are its leftmost non-overlapping matches; invalid ones are dropped.
    Mentions of different kinds may overlap. Mentions of kind "protected" come last: whole-word,
    case-insensitive matches of the terms or phrases in `protected_terms`. `text` must not be null.
    """
    prefiltered_text = F.when(text.rlike("[0-9@]"), text).otherwise("")
    pattern_mentions = let(
        prefiltered_text,
        lambda bound_text: F.concat(
            *(
                _find_mentions_of_kind(*item, bound_text)
                for item in PII_DETECTORS.items()
            )
        ),
    )
    if not protected_terms:
        return pattern_mentions
    terms_pattern = "|".join(
        map(re.escape, sorted(protected_terms, key=len, reverse=True))
    )
    term_detector = PiiDetector(
        f"(?iu)(?<!{TERM_CHARACTER})(?:{terms_pattern})(?!{TERM_CHARACTER})",
        lambda _: F.lit(True),
        F.lower,
    )
    return F.concat(
        pattern_mentions, _find_mentions_of_kind("protected", term_detector, text)
    )


def _find_mentions_of_kind(kind: str, detector: PiiDetector, text: Column) -> Column:
    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_mention(match: Column, i: Column, end_offsets: Column) -> Column:
            mention = span_struct(
                end_offsets[i + 1] - F.length(match),
                end_offsets[i + 1],
                F.lit(kind).alias("kind"),
                detector.normalised(match).alias("value"),
            )
            return F.when(detector.is_valid(match), mention)

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            offsets(segment_lengths),
            lambda end_offsets: F.transform(
                matches, lambda match, i: build_mention(match, i, end_offsets)
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
    candidates = let(
        matches,
        lambda bound_matches: let(
            F.split(text, detector.pattern),
            lambda gaps: locate_matches(bound_matches, gaps),
        ),
    )
    return F.filter(candidates, lambda candidate: candidate.isNotNull())
