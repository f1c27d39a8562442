"""Redacts personal data and the terms that could disclose it (based on Sánchez and Batet, JASIST 2016).

Masking a phone number is ineffective if a name that always co-occurs with it remains. Every
address or number found in the corpus, and every term that the caller specifies, is a protected entity
`c`, with information content `IC(c) = -log P(c)`. A term `t` reveals `PMI(c, t) = log P(c | t) - log P(c)`
of that information, and the ratio of the two is its *disclosure*: 0 if the term is independent of the
entity, 1 if it only ever occurs with the entity.

All probabilities are computed over the distinct texts of the whole corpus, so duplicates add no evidence.
Entity-term pairs are pruned when their individual counts rule out reaching the disclosure threshold,
and entities that occur in exactly the same texts are collapsed into one.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    read_texts,
    row_key,
    materialise,
    join_annotations,
)
from stockwright.llm.expressions import (
    let,
    offsets,
    prefix_scan,
    span_struct,
    extract_span_texts,
)
from stockwright.llm.personal_data import (
    PII_DETECTORS,
    TERM_CHARACTER,
    find_pii_mentions,
)
from stockwright.llm.text import text_or_empty
from stockwright.plans.joins import lookup_join

TERM_PATTERN = f"{TERM_CHARACTER}+"

# Maximum number of entries in the hash filter that is broadcast before a join.
FILTER_SLOTS = 1 << 22


class RedactionPolicy(NamedTuple):
    """Configures what to protect besides addresses and numbers, and how to redact disclosing terms.

    A term with a disclosure of at least `generalise_at` is replaced by its entry in `broader_terms`,
    or else by a placeholder for the kind of entity it discloses. At `remove_at` or above it is removed.
    It must co-occur with the entity in at least `min_texts` distinct texts, since any rare word looks
    disclosing after a single co-occurrence. To count only nearby terms, set `passage_break` to a
    regex that splits documents into passages, each of which is counted as a text.
    """

    protected_terms: Sequence[str] = ()
    generalise_at: float = 0.9
    remove_at: float = 0.99
    min_texts: int = 3
    broader_terms: Mapping[str, str] = {}
    passage_break: str | None = None


def compute_term_disclosures(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return `(term, disclosure, kind)` for each lowercase term's highest disclosure, if it reaches `generalise_at`."""
    texts_df = materialise(_extract_entities_and_terms(docs, policy))
    occurrences_df = materialise(_find_entity_occurrences(texts_df, policy.min_texts))
    # Append an empty sentinel term to every text, so that its count is the total number of texts.
    terms_df = texts_df.select(F.explode(F.array_append("terms", "")).alias("term"))
    term_counts_df = terms_df.groupBy("term").agg(F.count("*").alias("with_term"))
    frequent_terms_df = materialise(
        term_counts_df.where(F.col("with_term") >= policy.min_texts)
    )
    n_texts = frequent_terms_df.agg(F.max("with_term")).first()[0] or 1

    def compute_disclosure(cooccurrence_count: Column) -> Column:
        information_content = F.log(n_texts / F.col("with_entity"))
        return 1 + F.try_divide(
            F.log(cooccurrence_count / F.col("with_term")), information_content
        )

    candidate_terms_df = _prefilter_by_key_hash(
        texts_df, occurrences_df, ROW_KEY
    ).select(ROW_KEY, F.explode("terms").alias("term"))
    return (
        lookup_join(
            occurrences_df,
            lookup_join(candidate_terms_df, frequent_terms_df, "term"),
            ROW_KEY,
        )
        .where(
            compute_disclosure(F.least("with_entity", "with_term"))
            >= policy.generalise_at
        )
        .groupBy("kind", "value", "with_entity", "term", "with_term")
        .agg(F.count("*").alias("together"))
        .withColumn("disclosure", compute_disclosure(F.col("together")))
        .where(
            (F.col("together") >= policy.min_texts)
            & (F.col("disclosure") >= policy.generalise_at)
        )
        .groupBy("term")
        .agg(F.max(F.struct("disclosure", "kind")).alias("worst"))
        .select("term", "worst.*")
    )


def _extract_entities_and_terms(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return `(row_key, entities, terms)` for each distinct text. Terms are extracted after masking the entities."""
    passages = (
        F.explode(F.split(text_or_empty(), policy.passage_break))
        if policy.passage_break
        else text_or_empty()
    )
    text = F.col("text")

    def build_annotations(mentions: Column) -> Column:
        entities = F.transform(
            mentions,
            lambda mention: F.struct(
                mention["kind"].alias("kind"), mention["value"].alias("value")
            ),
        )
        mask_spans = F.transform(
            mentions,
            lambda mention: span_struct(
                mention["start"], mention["end"], F.lit(" ").alias("replacement")
            ),
        )
        terms = F.array_distinct(
            _extract_lowercase_terms(_redact_spans(text, mask_spans))
        )
        return F.struct(entities.alias("entities"), terms.alias("terms"))

    distinct_df = _deduplicate_texts(docs.select(passages.alias("text")))
    annotations = let(
        find_pii_mentions(text, policy.protected_terms), build_annotations
    )
    return distinct_df.select(row_key(by_text=True), F.inline(F.array(annotations)))


def _deduplicate_texts(texts_df: DataFrame) -> DataFrame:
    """Equivalent to `texts_df.distinct()`, but shuffles only hashes and potential duplicates.

    A text whose hash occurs once is unique. The others are compared in full, so hash collisions lose no rows.
    """
    hashed_df = texts_df.withColumn("text_hash", F.xxhash64("text"))
    duplicate_hashes_df = materialise(
        hashed_df.groupBy("text_hash")
        .count()
        .where(F.col("count") > 1)
        .select("text_hash")
    )
    unique_df = _prefilter_by_key_hash(
        hashed_df, duplicate_hashes_df, "text_hash", "left_anti"
    ).select("text")
    candidate_duplicates_df = _prefilter_by_key_hash(
        hashed_df, duplicate_hashes_df, "text_hash"
    ).select("text")
    return unique_df.union(candidate_duplicates_df.distinct())


def _find_entity_occurrences(texts_df: DataFrame, min_texts: int) -> DataFrame:
    """Return `(kind, value, row_key, with_entity)` for entities that occur in at least `min_texts` texts.

    Entities that occur in exactly the same texts are collapsed into one representative.
    """
    entity_cols = ["kind", "value"]
    occurrences_df = texts_df.select(ROW_KEY, F.inline("entities")).distinct()
    text_set_fingerprint = F.sum(F.xxhash64(ROW_KEY).cast("decimal(38,0)"))
    representatives_df = (
        occurrences_df.groupBy(entity_cols)
        .agg(
            F.count("*").alias("with_entity"),
            F.min(ROW_KEY).alias("first_text"),
            text_set_fingerprint.alias("texts"),
        )
        .where(F.col("with_entity") >= min_texts)
        .groupBy("with_entity", "first_text", "texts")
        .agg(F.max(F.struct(*entity_cols)).alias("entity"))
        .select("entity.*", "with_entity")
    )
    return lookup_join(occurrences_df, representatives_df, entity_cols)


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)


def _extract_lowercase_terms(text: Column) -> Column:
    return F.transform(_extract_terms(text), lambda term: F.lower(term))


def _prefilter_by_key_hash(
    df: DataFrame, keys_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose `key` is in `keys_df`, plus some false positives, to reduce the shuffle in a later exact join.

    `keys_df` can be arbitrarily large, so only a fixed-size filter of its key hashes is broadcast.
    "left_anti" returns the complement, in which no row has a key in `keys_df`.
    """
    slot = F.pmod(F.hash(key), F.lit(FILTER_SLOTS))
    slots_df = F.broadcast(keys_df.select(slot.alias("slot")).distinct())
    return df.withColumn("slot", slot).join(slots_df, "slot", how).drop("slot")


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact `text` and add `spans`, an array of `(start, end, kind, replacement)` with offsets into the original.

    Spans are ordered by kind (as in `find_pii_mentions`, then "term") and start. All rows and other
    columns are preserved, except that an existing `spans` column is overwritten. A null text becomes
    empty, duplicate rows do not affect the spans, and empty input returns an empty DataFrame.
    """
    replacements_df = materialise(
        compute_term_disclosures(docs, policy).select("term", _replacement(policy))
    )
    terms_df = select_keyed_texts(docs).select(
        ROW_KEY,
        F.posexplode(_extract_lowercase_terms(F.col("text"))).alias("position", "term"),
    )
    hits_df = (
        lookup_join(
            _prefilter_by_key_hash(terms_df, replacements_df, "term"),
            replacements_df,
            "term",
        )
        .groupBy(ROW_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "replacement"))).alias(
                "hits"
            )
        )
    )
    spans = _redaction_spans(F.col("text"), F.col("hits"), policy)
    annotated_df = join_annotations(
        docs, materialise(hits_df), {"text": F.col("text"), "spans": spans}
    )
    return annotated_df.withColumn("text", _redact_spans(F.col("text"), F.col("spans")))


def _replacement(policy: RedactionPolicy) -> Column:
    generalisation = F.concat(F.lit("["), F.upper("kind"), F.lit("-RELATED]"))
    if policy.broader_terms:
        terms, broader_terms = zip(
            *(
                (term.lower(), broader_term)
                for term, broader_term in policy.broader_terms.items()
            )
        )
        generalisation = F.coalesce(
            F.map_from_arrays(F.lit(list(terms)), F.lit(list(broader_terms)))[
                F.col("term")
            ],
            generalisation,
        )
    return (
        F.when(F.col("disclosure") >= policy.remove_at, "")
        .otherwise(generalisation)
        .alias("replacement")
    )


def _redaction_spans(text: Column, hits: Column, policy: RedactionPolicy) -> Column:
    def build_mask_span(mention: Column) -> Column:
        mask = F.concat(F.lit("["), F.upper(mention["kind"]), F.lit("]"))
        return span_struct(
            mention["start"],
            mention["end"],
            mention["kind"].alias("kind"),
            mask.alias("replacement"),
        )

    pii_spans = F.transform(
        find_pii_mentions(text, policy.protected_terms), build_mask_span
    )
    return F.when(hits.isNull(), pii_spans).otherwise(
        F.concat(pii_spans, _term_spans(text, hits))
    )


def _term_spans(text: Column, hits: Column) -> Column:
    """Convert term positions to character spans, using the cumulative lengths of the terms and preceding gaps."""

    def locate_hits(terms: Column, gaps: Column) -> Column:
        def build_hit_span(hit: Column, end_offsets: Column) -> Column:
            end = end_offsets[hit["position"] + 1]
            length = F.length(terms[hit["position"]])
            return span_struct(
                end - length,
                end,
                F.lit("term").alias("kind"),
                hit["replacement"].alias("replacement"),
            )

        segment_lengths = F.transform(
            terms, lambda term, i: F.length(gaps[i]) + F.length(term)
        )
        return let(
            offsets(segment_lengths),
            lambda end_offsets: F.transform(
                hits, lambda hit: build_hit_span(hit, end_offsets)
            ),
        )

    return let(
        _extract_terms(text),
        lambda terms: let(
            F.split(text, TERM_PATTERN), lambda gaps: locate_hits(terms, gaps)
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text`. Where spans overlap, every character in their union is redacted."""

    def apply_replacements(sorted_spans: Column, running_max_ends: Column) -> Column:
        def build_gap_span(start: Column, i: Column) -> Column:
            return span_struct(
                start,
                F.greatest(
                    start, F.coalesce(F.get(sorted_spans, i)["start"], F.length(text))
                ),
            )

        unredacted_parts = extract_span_texts(
            text, F.transform(running_max_ends, build_gap_span)
        )
        replacements = F.transform(
            sorted_spans,
            lambda span, i: F.when(
                span["end"] > running_max_ends[i], span["replacement"]
            ),
        )
        return F.concat_ws(
            "",
            F.zip_with(
                unredacted_parts,
                replacements,
                lambda part, replacement: F.concat_ws("", part, replacement),
            ),
        )

    def redact_sorted_spans(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda running_max_ends: apply_replacements(sorted_spans, running_max_ends),
        )

    return F.when(F.size(spans) == 0, text).otherwise(
        let(F.sort_array(spans), redact_sorted_spans)
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's redaction counts by kind, its spans, and a hash of its sanitised text."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitise(read_texts(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_DETECTORS
        ),
        F.sha2(format_spans(filter_spans(*PII_DETECTORS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("term")).cast("long").alias("n_terms"),
        F.sha2("text", 256).alias("sanitised_sha256"),
    )
