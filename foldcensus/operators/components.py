"""Compute connected components and use them to group proteins.

Large graphs are contracted by alternating large-star and small-star steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014), which never increase the edge count and
converge in a logarithmic number of steps even on a long chain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    least,
    length,
    posexplode,
)

from foldcensus.conventions import PROTEIN_KEY
from foldcensus.functions.names import extract_protein_id
from foldcensus.functions.numbers import finite_or_null
from foldcensus.operators.joins import skew_join
from foldcensus.runtime import checkpoint, materialize, compute_task_count

STRONG_TM_SCORE = 0.7
MAX_EDGES_PER_TASK = 1_000_000


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node in ``0..n_nodes-1`` with the smallest node in its component.

    Edge ``i`` connects ``src[i]`` and ``dst[i]`` and is undirected.
    """
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its local component."""
    endpoints = pa.concat_arrays(
        [batch[name] for name in ("node", "component") for batch in batches]
    )
    nodes = pc.unique(endpoints).sort()
    roots = label_components(
        *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2), len(nodes)
    )
    labels = pa.record_batch({"node": nodes, "component": nodes.take(roots)})
    return labels.filter(pa.array(roots != np.arange(len(nodes))))


def _contract_partitions(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Contract each partition's edges into star graphs, about ``chunk_size`` edges at a time."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > chunk_size:
                yield _to_star_edges(buffer)
                buffer = []
        if buffer:
            yield _to_star_edges(buffer)

    return edges.mapInArrow(contract, edges.schema)


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``component``, dropping loops and duplicates."""
    pairs = edges.filter(col(src_col) != col(dst_col))
    return pairs.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("component"),
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "component")
    joined = skew_join(edges, min_neighbours, ["component"], "left")
    return joined.select(
        "node", coalesce("lowest", "component").alias("component")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = _min_neighbours(edges)
    redirected = skew_join(edges, min_neighbours, ["node"]).select(
        col("component").alias("node"), "lowest"
    )
    return _orient_edges(redirected.unionByName(min_neighbours), "node", "lowest")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        posexplode(array("node", "component")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()


def connected_components(
    edges: DataFrame, max_edges_in_one_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``.

    A component is identified by its smallest node, which is itself omitted from the output. Edges
    are first range-partitioned and contracted locally, which resolves most of a dense graph. Once
    the edge count is small enough, a single task finishes the job to avoid further shuffles.
    """
    edges = materialize(_orient_edges(edges, *edges.columns))
    n_partitions = compute_task_count(
        edges.sparkSession, edges.count(), MAX_EDGES_PER_TASK
    )
    partitioned = edges.repartitionByRange(n_partitions, "node", "component")
    edges = materialize(_contract_partitions(partitioned, MAX_EDGES_PER_TASK))
    while edges.count() > max_edges_in_one_task:
        if _has_converged(edges):
            return edges
        edges = materialize(_small_star(_large_star(edges)))
    return _contract_partitions(edges.repartition(1), max_edges_in_one_task)


def with_groups(members: DataFrame, components: DataFrame, id_col: str) -> DataFrame:
    """Replace ``node`` with its component's ``group_id`` (minimum ``id_col``) and ``group_size``."""
    assigned = checkpoint(
        skew_join(members, components, ["node"], "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    groups = assigned.groupBy("component").agg(
        F.min(id_col).alias("group_id"), count("*").alias("group_size")
    )
    return skew_join(assigned, groups, ["component"]).drop("node", "component")


def group_linked_proteins(
    hits: DataFrame,
    min_tm_score: float = STRONG_TM_SCORE,
    max_edges_in_one_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Group each dataset's proteins transitively by strong hits on shared library entries.

    To avoid generating protein pairs, the graph's nodes are a dataset's library entries. Each
    protein links its entries to the smallest of them and is assigned that entry's component.
    """
    entry_key = concat_ws(":", length("organism"), "organism", "target_id")
    links = checkpoint(
        hits.filter(
            col("target_id").isNotNull() & (finite_or_null("max_tm") >= min_tm_score)
        )
        .select(
            "organism",
            extract_protein_id("query").alias("protein_id"),
            entry_key.alias("entry"),
        )
        .distinct()
    )
    proteins = links.groupBy(*PROTEIN_KEY).agg(F.min("entry").alias("node"))
    edges = skew_join(links, proteins, PROTEIN_KEY).select("entry", "node")
    components = connected_components(edges, max_edges_in_one_task)
    grouped = with_groups(proteins, components, "protein_id")
    return grouped.select(*PROTEIN_KEY, "group_id", "group_size")
