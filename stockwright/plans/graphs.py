"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.plans.joins import lookup_join
from stockwright.plans.lineage import materialize

# Number of Arrow batches a task holds at a time for local label propagation.
BATCHES_IN_MEMORY = 200


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return `(node, component)` labels for `(link, node)` rows. Each link is a hyperedge over its nodes.

    Nodes are 64-bit ids, and each component is identified by one of its nodes. Isolated nodes are
    excluded.

    At each level, every link proposes its lowest-hash node as a label, every node adopts the lowest
    proposal, and the graph is contracted to those labels. Links are never expanded into node pairs.
    Each level removes a constant fraction of the nodes regardless of topology, so even a long chain
    converges in a logarithmic number of levels.
    """
    levels = []
    while not (
        proposals := materialize(_propose_labels(memberships, len(levels)))
    ).isEmpty():
        levels.append(materialize(_select_labels(proposals, len(levels))))
        memberships = _relabel(
            proposals.withColumnRenamed("offer", "link"), "node", levels[-1]
        ).distinct()

    labels = (
        levels.pop() if levels else proposals.withColumnRenamed("offer", "component")
    )
    for level_labels in reversed(levels):
        labels = _relabel(level_labels, "component", labels)
    return labels.select("node", "component")


def _draw(column: str, level: int) -> Column:
    """Hash a node id, seeded by the level. The hash is collision-free for 64-bit ids."""
    return F.xxhash64(F.lit(level), column).alias(f"{column}_draw")


def _propose_labels(memberships: DataFrame, level: int) -> DataFrame:
    """Return proposed labels as `(node, offer)` for links that still connect distinct nodes."""
    active_links = (
        memberships.groupBy("link")
        .agg(
            F.min_by("node", _draw("node", level)).alias("offer"),
            (F.min("node") < F.max("node")).alias("is_open"),
        )
        .where("is_open")
    )
    return lookup_join(memberships, active_links, "link").select("node", "offer")


def _select_labels(proposals: DataFrame, level: int) -> DataFrame:
    hashed = proposals.select("*", _draw("node", level), _draw("offer", level))
    local_labels = hashed.mapInArrow(
        _propagate_labels_locally, "node bigint, offer bigint"
    )
    return local_labels.groupBy("node").agg(
        F.min_by("offer", _draw("offer", level)).alias("component")
    )


def _propagate_labels_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map-side combiner: give each node the lowest-hash label reachable within the current chunk of batches."""
    for chunk in batched(batches, BATCHES_IN_MEMORY):
        table = pa.Table.from_batches(chunk)
        hashes = np.concatenate([table["node_draw"], table["offer_draw"]])
        _, first_indices, ranks = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([table["node"], table["offer"]])[first_indices]
        edges = ranks.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (edges[0] != edges[1]).any():
            np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            edges = parent[edges]
        yield pa.record_batch({"node": nodes, "offer": nodes[parent]})


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its label, if it has one."""
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup_join(df, label_lookup, column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
