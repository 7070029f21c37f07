"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and exact tiled comparison.

If two fingerprints are within Hamming distance ``radius``, their popcounts also differ by at most
``radius``. Distinct fingerprints are therefore partitioned into tiles by popcount, and tile pairs
whose popcounts are further apart are pruned. The same bound holds for the L1 distance between the
popcounts of a fingerprint's halves, quarters or bytes. Larger corpora are partitioned by those,
which prunes more pairs without changing the result.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from foldcensus.llm.columns import document_key, document_text
from foldcensus.llm.forest import UnionFind
from foldcensus.llm.shingles import shingle_hashes
from foldcensus.llm.steps import stored
from foldcensus.llm.terms import iter_text_batches
from foldcensus.operators.components import connected_components
from foldcensus.operators.joins import skew_join
from foldcensus.runtime import compute_task_count

SHINGLE_WORDS = 4
HASH_SEED = 42
RADIUS = 4
TILE_SIZE = 16_384

_PAIRS_PER_BATCH = 1 << 17
_PAIRS_PER_TASK = 1 << 35
_CELL_BASE = 128
_MAX_CELL_OFFSETS = 4096
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _majority_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    """For each text, return the bits that are set in more than half of its hashes."""
    bin_offsets = np.repeat(np.arange(len(shingle_counts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(shingle_counts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text's word shingles (repeats included), or 0 if it has no words."""

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        hashed_batches = (
            shingle_hashes(batch, shingle_words, HASH_SEED)
            for batch in iter_text_batches(texts)
        )
        return pa.array(
            np.concatenate([_majority_bits(*batch) for batch in hashed_batches])
        )

    return simhash(text)


def _neighbour_cell_offsets(n_parts: int, radius: int) -> list[int]:
    """Return the id offsets between cells whose popcounts are within L1 distance ``radius``."""
    if n_parts == 0:
        return [0]
    return [
        delta + _CELL_BASE * rest
        for delta in range(-radius, radius + 1)
        for rest in _neighbour_cell_offsets(n_parts - 1, radius - abs(delta))
    ]


def choose_part_count(n_fingerprints: int, radius: int, tile_size: int) -> int:
    """Return the highest part count for which the largest cell is still expected to fill a tile."""
    for n_parts in (8, 4, 2):
        bits = 64 // n_parts
        largest_cell_size = (
            n_fingerprints * (math.comb(bits, bits // 2) / 2**bits) ** n_parts
        )
        n_offsets = sum(
            2**k * math.comb(n_parts, k) * math.comb(radius, k) for k in range(9)
        )
        if largest_cell_size >= tile_size and n_offsets <= _MAX_CELL_OFFSETS:
            return n_parts
    return 1


def _cell_id(value: Column, n_parts: int) -> Column:
    """Encode the popcount of each part as one digit of a base-``_CELL_BASE`` cell id."""
    bits = 64 // n_parts
    parts = (
        shiftrightunsigned(shiftleft(value, i * bits), 64 - bits)
        for i in range(n_parts)
    )
    return sum(
        bit_count(part).cast("long") * _CELL_BASE**i for i, part in enumerate(parts)
    )


def _candidate_tile_pairs(
    fingerprints: DataFrame, radius: int, tile_size: int, n_parts: int
) -> DataFrame:
    """Return the ``left`` and ``right`` fingerprints of each tile pair that may contain a match."""
    bucketed_df = fingerprints.withColumn("cell", _cell_id(col("fingerprint"), n_parts))
    cells = bucketed_df.groupBy("cell").agg(
        ceil(count("*") / tile_size).alias("n_tiles")
    )
    tiles = stored(
        skew_join(bucketed_df, cells, ["cell"])
        .groupBy("cell", pmod(xxhash64("fingerprint"), "n_tiles").alias("part"))
        .agg(collect_list("fingerprint").alias("members"))
        .select("cell", struct("cell", "part").alias("tile"), "members")
    )
    offsets = sorted(
        {offset for offset in _neighbour_cell_offsets(n_parts, radius) if offset >= 0}
    )
    probes = tiles.select(
        col("tile").alias("from"), explode(lit(offsets)).alias("step")
    )
    pairs = stored(
        probes.join(tiles, col("from.cell") + col("step") == col("cell"))
        .filter(col("from") <= col("tile"))
        .select("from", col("tile").alias("to"))
    )
    n_tasks = compute_task_count(
        fingerprints.sparkSession, pairs.count() * tile_size**2, _PAIRS_PER_TASK
    )
    for join_key, side in (("from", "left"), ("to", "right")):
        pairs = pairs.join(
            tiles.select("tile", "members").toDF(join_key, side), join_key
        )
    return pairs.repartition(n_tasks, "from", "to").select("left", "right")


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Compare two tiles and return a spanning forest of the fingerprints within ``radius`` bits."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    union_find = UnionFind(len(nodes))
    batch_size = max(1, _PAIRS_PER_BATCH // len(right))
    for start in range(0, len(left), batch_size):
        differing_bits = (left[start : start + batch_size, None] ^ right).view(
            np.uint64
        )
        matches = np.flatnonzero(np.bitwise_count(differing_bits) <= radius)
        if len(matches):
            rows, columns = np.divmod(matches, len(right))
            union_find.link(
                node_indices[start + rows], node_indices[len(left) + columns]
            )
    children, roots = union_find.edges()
    return pa.record_batch({"a": nodes[children], "b": nodes[roots]})


def with_fingerprint_components(
    df: DataFrame,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
    n_parts: int | None = None,
) -> DataFrame:
    """Add ``component``, the connected component of each ``fingerprint`` in the near-duplicate graph.

    Fingerprints are deduplicated first, so a group of exact duplicates costs no more to compare
    than a single document.
    """
    fingerprints = stored(df.select("fingerprint").distinct())
    n_parts = n_parts or choose_part_count(fingerprints.count(), radius, tile_size)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                yield _find_spanning_edges(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )

    edges = _candidate_tile_pairs(fingerprints, radius, tile_size, n_parts).mapInArrow(
        compare_tiles, "a long, b long"
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    joined_df = skew_join(df, components, ["fingerprint"], "left")
    return stored(
        joined_df.withColumn("component", coalesce("component", "fingerprint"))
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``component``, and each component's ``leader`` and ``group_size``."""
    fingerprinted_df = docs.select(
        "doc_id",
        document_key().alias("document"),
        fingerprint(document_text(), shingle_words).alias("fingerprint"),
    )
    members = with_fingerprint_components(stored(fingerprinted_df), radius)
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "document")
    groups = members.groupBy("component").agg(
        F.min(sort_key).alias("leader"), count("*").alias("group_size")
    )
    return members, groups


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, hexadecimal ``fingerprint``, ``component_id`` and ``group_size`` per row.

    Documents are connected if their fingerprints are within Hamming distance ``radius``.
    ``component_id`` is the smallest id in the connected component, and is null only if all of its
    ids are null. Null and empty texts have fingerprint 0 and are matched like any other. Duplicate
    rows each produce an output row. Other columns are ignored.
    """
    members, groups = _cluster_documents(docs, shingle_words, radius)
    return skew_join(members, groups, ["component"]).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    _, groups = _cluster_documents(docs, shingle_words, radius)
    keyed_df = docs.select(document_key().alias("document"), struct("*").alias("row"))
    canonical_keys = groups.select("leader.document")
    return (
        keyed_df.dropDuplicates(["document"])
        .join(canonical_keys, "document", "left_semi")
        .select("row.*")
    )
