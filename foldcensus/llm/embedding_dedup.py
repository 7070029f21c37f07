"""Near-duplicate detection for embeddings using Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, a cosine threshold is equivalent to a distance threshold. Each hash table
quantizes several Gaussian projections into intervals, and vectors that match on all of them share a
bucket. Exact cosine similarity is computed only for these candidate pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from foldcensus.llm.columns import digest
from foldcensus.llm.forest import UnionFind
from foldcensus.llm.steps import stored
from foldcensus.operators.components import connected_components, with_groups
from foldcensus.operators.joins import skew_join
from foldcensus.runtime import compute_task_count

MIN_COSINE = 0.93
RECALL = 0.99
BLOCK_SIZE = 1024
TABLES_PER_PASS = 12

_BUCKET_WIDTH_FACTOR = 5
_ROWS_PER_BATCH = 128
_ROWS_PER_GROUP = 16_384


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart collide in one projection."""
    ratio = width / distance
    tail = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - tail


@dataclass(frozen=True)
class HashFamily:
    """LSH parameters: ``n_tables`` tables of ``n_projections`` projections, binned by ``width``."""

    width: float
    n_projections: int
    n_tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, n_vectors: int, min_cosine: float, recall: float
    ) -> "HashFamily":
        """Tune for about one unrelated vector per bucket and ``recall`` at the cosine threshold."""
        distance = max(math.sqrt(2 - 2 * min_cosine), 1e-3)
        width = _BUCKET_WIDTH_FACTOR * distance
        p_unrelated = _collision_probability(math.sqrt(2), width)
        n_projections = math.ceil(math.log(max(n_vectors, 2)) / -math.log(p_unrelated))
        p_match = _collision_probability(distance, width) ** n_projections
        return cls(
            width,
            n_projections,
            math.ceil(math.log(1 - recall) / math.log(1 - p_match)),
        )


class _LshTables:
    """Random projections for a hash family and vector length, seeded identically in every task."""

    def __init__(self, family: HashFamily, n_dims: int) -> None:
        rng = np.random.default_rng([family.seed, n_dims])
        n_tables = family.n_tables
        n_projections = family.n_projections
        self._directions = (
            rng.standard_normal((n_tables, n_dims, n_projections)) / family.width
        )
        self._shifts = rng.random((n_tables, n_projections))
        self._factors = rng.integers(1 << 62, size=n_projections)

    def keys(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        intervals = np.floor(
            unit_vectors @ self._directions[table] + self._shifts[table]
        )
        return intervals.astype(np.int64) @ self._factors


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_buckets(
    vectors: DataFrame, family: HashFamily, tables: tuple[int, ...]
) -> DataFrame:
    """Assign each ``node`` a ``bucket`` in each of ``tables``, which must be consecutive."""

    @arrow_udf("array<long>")
    def compute_hash_keys(embeddings: pa.Array) -> pa.Array:
        keys = np.zeros((len(embeddings), len(tables)), np.int64)
        dims = embeddings.value_lengths().to_numpy()
        for n_dims in np.unique(dims):
            unit_vectors, lsh = _normalize_rows(
                embeddings.filter(dims == n_dims)
            ), _LshTables(family, n_dims)
            keys[dims == n_dims] = np.column_stack(
                [lsh.keys(unit_vectors, table) for table in tables]
            )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * len(tables), keys.ravel()
        )

    hashed = vectors.select("node", "space", posexplode(compute_hash_keys("embedding")))
    table = col("pos") + tables[0]
    bucket = xxhash64("space", table, "col")
    return hashed.select("node", table.alias("table"), bucket.alias("bucket"))


def _find_similar_pairs(
    unit_vectors: np.ndarray, tile: np.ndarray, side: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices of similar pairs within each tile. Rows must be sorted by tile.

    A tile compares a block with itself (side 0), or two blocks with each other (sides -1 and 1).
    """
    for start in range(0, len(unit_vectors), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        end = np.searchsorted(tile, tile[batch][-1], "right")
        a, b = np.add(
            np.nonzero(unit_vectors[batch] @ unit_vectors[start:end].T >= min_cosine),
            start,
        )
        is_valid_pair = (a < b) & (tile[a] == tile[b]) & (side[a] == -side[b])
        yield a[is_valid_pair], b[is_valid_pair]


def _compare_tiles(rows: pa.Table, family: HashFamily, min_cosine: float) -> pa.Table:
    """Return each linked ``node`` with its count of new links and its local component ``root``."""
    rows = rows.sort_by("tile").combine_chunks()
    unit_vectors = _normalize_rows(rows["embedding"].chunk(0))
    tile, side, table, copies = (
        rows[c].to_numpy() for c in ("tile", "side", "table", "copies")
    )
    lsh = _LshTables(family, unit_vectors.shape[1])
    union_find = UnionFind(len(unit_vectors))
    n_links = np.zeros(len(unit_vectors), np.int64)
    for a, b in _find_similar_pairs(unit_vectors, tile, side, min_cosine):
        # Count a pair only in the first table where it collides, to deduplicate without a shuffle.
        for earlier_table in range(table[a].max(initial=0)):
            in_pair = np.zeros(len(unit_vectors), bool)
            keys = np.zeros(len(unit_vectors), np.int64)
            in_pair[a] = in_pair[b] = True
            keys[in_pair] = lsh.keys(unit_vectors[in_pair], earlier_table)
            is_new = (table[a] <= earlier_table) | (keys[a] != keys[b])
            a, b = a[is_new], b[is_new]
            if not len(a):
                break
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        union_find.link(a, b)
    nodes = rows["node"]
    result = pa.table(
        {"node": nodes, "root": nodes.take(union_find.root), "n_links": n_links}
    )
    return result.filter(n_links > 0)


def _find_edges(
    vectors: DataFrame,
    family: HashFamily,
    tables: tuple[int, ...],
    min_cosine: float,
    block_size: int,
) -> DataFrame:
    """Find similarity edges in ``tables``, shuffling vectors only to non-singleton buckets."""
    assignments = _assign_buckets(vectors, family, tables)
    buckets = (
        assignments.groupBy("bucket")
        .count()
        .filter(col("count") > 1)
        .select("bucket", ceil(col("count") / block_size).alias("n_blocks"))
    )
    candidates = stored(skew_join(assignments, buckets, ["bucket"]))
    n_rows = candidates.agg(F.sum("n_blocks")).first()[0] or 0
    n_groups = compute_task_count(vectors.sparkSession, n_rows, _ROWS_PER_GROUP)
    block = pmod(xxhash64("node"), "n_blocks")
    other_block = col("other")
    return stored(
        candidates.join(vectors, "node")
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .select(
            xxhash64(
                "bucket", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            signum(block - other_block).cast("int").alias("side"),
            *("node", "table", "copies", "embedding"),
        )
        .withColumns(
            {"group": pmod("tile", lit(n_groups)), "n_dims": size("embedding")}
        )
        .groupBy("group", "n_dims")
        .applyInArrow(
            lambda rows: _compare_tiles(rows, family, min_cosine),
            "node binary, root binary, n_links long",
        )
    )


def _is_comparable(embedding: Column, label: Column) -> Column:
    is_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return label.isNotNull() & is_finite & exists(embedding, lambda x: x != 0)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = None,
    recall: float = RECALL,
    block_size: int = BLOCK_SIZE,
    tables_per_pass: int = TABLES_PER_PASS,
) -> DataFrame:
    """Cluster the rows of ``vec_id, embedding`` into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their cosine similarity is at least ``min_cosine`` and they match on the
    ``within`` column. There are no false positives. A pair exactly at the threshold is found with
    probability ``recall``, and a more similar pair with higher probability, at any corpus size.
    ``component_id`` is the smallest id in the component, and rows with that id are marked ``kept``.

    Identical vectors are deduplicated first and weighted by their count. A bucket with more than
    ``block_size`` vectors is split into blocks that are compared in separate tasks.
    ``tables_per_pass`` limits how many copies of the vectors are on disk at once.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite value, or
    has a null ``within``. Vectors of different lengths are never linked to each other. Duplicate
    rows count as separate vectors. Null ids sort last. Other columns are ignored.
    """
    embedding = col("embedding")
    label = col(within) if within else lit(0)
    comparable = _is_comparable(embedding, label)
    node = when(comparable, digest(label, embedding)).otherwise(
        digest(lit(""), "vec_id")
    )
    vectors = stored(
        embeddings.filter(comparable)
        .select(
            node.alias("node"),
            xxhash64(label, size(embedding)).alias("space"),
            embedding,
        )
        .groupBy("node", "space")
        .agg(any_value("embedding").alias("embedding"), count("*").alias("copies"))
    )
    max_space_size = (
        vectors.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    )
    family = HashFamily.sized_for(max_space_size, min_cosine, recall)
    table_batches = batched(range(family.n_tables), tables_per_pass)
    edges = reduce(
        DataFrame.unionByName,
        (
            _find_edges(vectors, family, tables, min_cosine, block_size)
            for tables in table_batches
        ),
    )
    duplicate_counts = vectors.filter(col("copies") > 1).select(
        "node", col("copies") - 1
    )
    degrees = edges.select("node", "n_links").union(duplicate_counts)
    degrees = degrees.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    members = skew_join(
        embeddings.select("vec_id", node.alias("node")), degrees, ["node"], "left"
    )
    grouped = with_groups(
        members, connected_components(edges.select("node", "root")), "vec_id"
    )
    return grouped.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        col("group_id").alias("component_id"),
        col("vec_id").eqNullSafe(col("group_id")).alias("kept"),
    )
