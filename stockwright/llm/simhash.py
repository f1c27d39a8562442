"""Find near-duplicate groups by joining 64-bit SimHash fingerprints on their deletion variants.

If two fingerprints within Hamming distance `k` are split into `k // 2 + 1` segments, some segment
differs by at most one bit. Each segment is therefore indexed both unchanged and with each bit as a
wildcard, and an equi-join on those variants finds every such pair. This needs half as many segments
as exact matching, so join keys are twice as long and random collisions are far rarer.

A segment alone has too low a cardinality for billions of documents, so keys grow with the corpus.
The bits outside the segment are split into `k + a` blocks, of which near-duplicates share at least
`a`, and every combination of `a` such *anchors* is indexed with the segment. The resulting groups
do not depend on `a`.

Fingerprints are deduplicated first. Those that share a segment are shuffled in buckets of bounded
size, and each verified pair of buckets emits a spanning forest instead of all its edges.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    pack_documents,
    read_texts,
    materialise,
)
from stockwright.llm.expressions import indices, let
from stockwright.llm.text import lower_ascii, chunk_ranges, prefix_sums, words
from stockwright.plans.graphs import connected_components
from stockwright.plans.joins import lookup_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_SIZE = 256

# Bucket pairs with at most this many candidate pairs are verified in the join condition.
_PAIRS_IN_JOIN = 64
# Number of hashes or pairs processed per NumPy chunk.
_VALUES_PER_CHUNK = 1 << 18
# Assumed cost of shuffling one fingerprint, measured in comparisons.
_COMPARISONS_PER_SHUFFLE = 32


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return `(row_key, doc_id, fingerprint)`, setting each bit that is set in over half of the shingle hashes.

    A text with fewer than `shingle_words` words is a single shingle. A null text, or one with no
    words, has fingerprint zero.
    """

    def hash_shingles(tokens: Column) -> Column:
        count = F.greatest(
            F.size(tokens) - shingle_words + 1, F.least(F.size(tokens), F.lit(1))
        )
        return F.transform(
            indices(count),
            lambda start: F.xxhash64(
                F.concat_ws(
                    " ", *(F.get(tokens, start + i) for i in range(shingle_words))
                )
            ),
        )

    texts = select_keyed_texts(docs)
    hashed = texts.select(
        ROW_KEY,
        "doc_id",
        let(words(lower_ascii(F.col("text"))), hash_shingles).alias("hashes"),
    )
    return hashed.mapInArrow(
        _compute_simhashes, texts.drop("text").schema.add("fingerprint", "long")
    )


def _compute_simhashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["hashes"].value_lengths().to_numpy()
        simhashes = np.zeros(len(sizes), np.int64)
        for start, end in chunk_ranges(sizes, _VALUES_PER_CHUNK):
            hashes = batch["hashes"][start:end].flatten().to_numpy()
            nonempty_rows = start + np.flatnonzero(sizes[start:end])
            offsets = prefix_sums(sizes[nonempty_rows])[:-1]
            for bit in range(64):
                bit_counts = np.add.reduceat((hashes >> bit) & 1, offsets)
                simhashes[nonempty_rows] |= (
                    2 * bit_counts > sizes[nonempty_rows]
                ).astype(np.int64) << bit
        yield batch.drop_columns("hashes").append_column(
            "fingerprint", pa.array(simhashes)
        )


class Signature(NamedTuple):
    """A fingerprint index key definition. `mask` selects the bits of `segment` and of its anchors."""

    segment: list[int]
    mask: int


def build_signatures(max_distance: int, anchors: int) -> list[Signature]:
    """Build signatures such that fingerprints within `max_distance` match on one, except for at most one segment bit."""
    bits, signatures = 1 << np.arange(64), []
    for segment in np.array_split(bits, max_distance // 2 + 1):
        blocks = np.array_split(
            bits[~np.isin(bits, segment)], max(max_distance + anchors, 1)
        )
        for anchor_blocks in combinations(blocks, anchors):
            signatures.append(
                Signature(
                    segment.tolist(),
                    int(np.concatenate([segment, *anchor_blocks]).sum()),
                )
            )
    return signatures


def work_per_fingerprint(count: int, max_distance: int, anchors: int) -> float:
    """Estimate the shuffle and collision cost, in comparisons, for each of `count` unrelated fingerprints."""
    return sum(
        (1 + len(segment))
        * (_COMPARISONS_PER_SHUFFLE + count / 2 ** (1 + (mask % 2**64).bit_count()))
        for segment, mask in build_signatures(max_distance, anchors)
    )


def choose_anchor_count(count: int, max_distance: int) -> int:
    """Return the anchor count beyond which extra shuffle cost outweighs the comparisons saved."""
    estimate_cost = partial(work_per_fingerprint, count, max_distance)
    anchors = 0
    while estimate_cost(anchors + 1) < estimate_cost(anchors):
        anchors += 1
    return anchors


def find_spanning_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
    anchors: int = 0,
) -> DataFrame:
    """Return `(node, link)` edges that give the same connected components as all near-duplicate `fingerprint` pairs."""
    segments, masks = zip(*build_signatures(max_distance, anchors))
    wildcards = F.array(*(F.lit(np.array([0, *bits])) for bits in segments))
    variants = (
        materialise(_build_salted_buckets(distinct_fingerprints, masks, bucket_size))
        .withColumn("wildcard", F.explode(wildcards[F.col("signature")]))
        .withColumn("hidden", F.col("bits").bitwiseAND(F.col("wildcard")))
        .withColumn("variant", F.col("bits").bitwiseXOR(F.col("hidden")))
    )
    # Segments that differ by one bit join on that wildcard. Equal segments join only once, with no wildcard.
    low = variants.where(F.col("hidden") == 0).alias("low")
    high = variants.where(F.col("hidden") == F.col("wildcard")).alias("high")
    low_members = F.col("low.members")
    high_members = F.col("high.members")
    has_near_pair = F.exists(
        low_members,
        lambda x: F.exists(
            high_members,
            lambda y: F.bit_count(x.bitwiseXOR(y)).between(1, max_distance),
        ),
    )
    conditions = [
        *(
            F.col(f"low.{key}") == F.col(f"high.{key}")
            for key in ("variant", "wildcard", "signature")
        ),
        (F.col("low.wildcard") != 0) | (F.col("low.bundle") <= F.col("high.bundle")),
        (F.size(low_members) * F.size(high_members) > _PAIRS_IN_JOIN) | has_near_pair,
    ]
    # Force a sort-merge join: Spark estimates sizes from the stored buckets, before the explode, and would broadcast.
    matches = low.join(high.hint("merge"), conditions).select(
        low_members.alias("ones"), high_members.alias("others")
    )
    return matches.hint("rebalance").mapInArrow(
        partial(_verify_candidate_pairs, max_distance), "node bigint, link bigint"
    )


def _build_salted_buckets(
    distinct_fingerprints: DataFrame, masks: Sequence[int], bucket_size: int
) -> DataFrame:
    """Group fingerprints into `(signature, bits, bundle, members)`, salting hot keys across multiple buckets."""
    masked_bits = F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in masks)
    )
    members = distinct_fingerprints.select(
        "fingerprint", F.posexplode(masked_bits).alias("signature", "bits")
    )
    hot_keys = (
        members.groupBy("signature", "bits").count().where(F.col("count") > bucket_size)
    )
    salt = F.coalesce(
        F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / bucket_size)),
        F.lit(0),
    )
    return (
        lookup_join(members, hot_keys, ["signature", "bits"], "left")
        .groupBy("signature", "bits", salt.alias("bundle"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left_sizes, right_sizes = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        left, right = (column.flatten().to_numpy() for column in batch.columns)
        left_offsets = prefix_sums(left_sizes)
        right_offsets = prefix_sums(right_sizes)
        pair_counts = left_sizes * right_sizes
        for start, end in chunk_ranges(pair_counts, _VALUES_PER_CHUNK):
            row = np.repeat(np.arange(start, end), pair_counts[start:end])
            left_idx, right_idx = np.divmod(
                np.arange(len(row)) - prefix_sums(pair_counts[start:end])[row - start],
                right_sizes[row],
            )
            pairs = np.stack(
                [
                    left[left_offsets[row] + left_idx],
                    right[right_offsets[row] + right_idx],
                ]
            )
            distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            yield _build_star_edges(
                pairs[:, (distances > 0) & (distances <= max_distance)]
            )


def _build_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    """Link each node in an edge list to the smallest node in its connected component."""
    nodes, edges = np.unique(endpoints, return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges[0] != edges[1]).any():
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    return pa.record_batch({"node": nodes, "link": nodes[root]})


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, anchors: int | None
) -> DataFrame:
    """Return the `fingerprints` of all rows, with a `component` column identifying each row's group."""
    fingerprinted = materialise(fingerprints(docs, shingle_words))
    distinct_fingerprints = materialise(fingerprinted.select("fingerprint").distinct())
    anchors = (
        choose_anchor_count(distinct_fingerprints.count(), max_distance)
        if anchors is None
        else anchors
    )
    edges = materialise(
        find_spanning_edges(distinct_fingerprints, max_distance, anchors=anchors)
    )
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = lookup_join(fingerprinted, labels.hint("merge"), "fingerprint", "left")
    return labelled.withColumn("component", F.coalesce("component", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    anchors: int | None = None,
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` per row, using the smallest id in its connected component.

    Texts without words are grouped like any others. Rows with a null id still connect other rows, but
    never supply the `component_id`. Empty input gives empty output. `anchors` affects only
    performance, and by default is chosen from the corpus size.
    """
    grouped = materialise(
        _assign_components(docs, shingle_words, max_distance, anchors).drop(ROW_KEY)
    )
    component_ids = grouped.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    # Avoid a broadcast: both sides have up to one row per document, however small their compressed files are.
    return lookup_join(grouped, component_ids.hint("merge"), "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    anchors: int | None = None,
) -> DataFrame:
    """Keep exactly one row per group, with all its columns: the row with the smallest id, nulls last.

    Empty input gives empty output.
    """
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY)
    groups = _assign_components(docs, shingle_words, max_distance, anchors).groupBy(
        "component"
    )
    retained_keys = materialise(
        groups.agg(F.min(sort_key)[ROW_KEY].alias(ROW_KEY)).select(ROW_KEY)
    )
    return (
        pack_documents(docs)
        .dropDuplicates([ROW_KEY])
        .join(retained_keys.hint("merge"), ROW_KEY)
        .select("doc.*")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint, as 16 hex digits, and its near-duplicate group."""
    groups = find_near_duplicate_groups(read_texts(spark, folder))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))
