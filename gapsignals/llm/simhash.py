"""SimHash near-duplicate detection using a deletion-variant index.

For a maximum Hamming distance d, fingerprints are split into d // 2 + 1 segments, so any matching
pair has a segment that differs by at most one bit. Each segment is indexed once per bit, with that
bit as a wildcard. Matching fingerprints therefore share a variant: an equi-join finds candidate
pairs, which are verified by their full Hamming distance. There are no false negatives.

Exact duplicates share a fingerprint and are indexed once. Hot buckets (variants shared by many
fingerprints) are subdivided by the bits outside their segment and then split into tiles. Tiles are
verified in separate tasks and emit only the edges needed to preserve connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapsignals.llm.batches import Columns, configure_workers, with_computed_columns
from gapsignals.llm.components import find_connected_components
from gapsignals.llm.tables import (
    apply_dedup_flags,
    force_shuffle_join,
    row_identity,
    deterministic_salt,
    salted_join,
    materialize,
    with_group_minimum,
)
from gapsignals.operators.skew import lookup_join, get_shuffle_parallelism

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Buckets with more fingerprints than this are verified in tiles instead of with a self-join.
HOT_BUCKET_THRESHOLD = 32

# Average number of fingerprints per tile. Each pair of tiles is compared as one distance matrix.
TILE = 1000

_VARIANT_KEY = ["wildcard", "variant"]
_SHINGLE_BATCH_SIZE = 1 << 16


def _compute_simhash(text: bytes, shingle_size: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_size, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def with_fingerprints(docs_df: DataFrame, shingle_size: int = 4) -> DataFrame:
    """Add a bigint `fingerprint` column: the bitwise majority of the text's XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Shingles are weighted by frequency, and
    tied bits are 0. Text with fewer than `shingle_size` words forms a single shingle. Text that is
    null or has no words gets fingerprint 0.
    """
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> Columns:
        fingerprints = b"".join(
            _compute_simhash(text or b"", shingle_size) for text in texts.to_pylist()
        )
        return {"fingerprint": np.frombuffer(fingerprints, np.int64)}

    return with_computed_columns(
        docs_df,
        F.col("text").cast("binary"),
        compute_fingerprints,
        "fingerprint bigint",
    )


def _split_bit_segments(max_distance: int) -> list[range]:
    n_segments = max_distance // 2 + 1
    return [
        range(*bounds)
        for bounds in pairwise(
            FINGERPRINT_BITS * i // n_segments for i in range(n_segments + 1)
        )
    ]


def _bitmask_sql(bits: range | set[int]) -> str:
    """Return a SQL bigint literal with the given bits set."""
    return f"{np.uint64(sum(1 << bit for bit in bits)).astype(np.int64)}L"


def _explode_variants(fingerprints_df: DataFrame, segments: list[range]) -> DataFrame:
    masks = ", ".join(
        _bitmask_sql(set(segment) - {bit}) for segment in segments for bit in segment
    )
    exploded_df = fingerprints_df.selectExpr(
        "fingerprint", f"posexplode(array({masks})) AS (wildcard, mask)"
    )
    return exploded_df.selectExpr(
        "wildcard", "fingerprint & mask AS variant", "fingerprint"
    )


def _is_first_shared_variant(segments: list[range]) -> Column:
    """Match only the first variant shared by `a` and `b`, to avoid emitting duplicate pairs."""
    cases = " ".join(
        f"WHEN ((a ^ b) & {_bitmask_sql(segment)}) = 0 THEN wildcard = {segment[0]} "
        f"WHEN bit_count((a ^ b) & {_bitmask_sql(segment)}) = 1 THEN wildcard <= {segment[-1]}"
        for segment in segments
    )
    return F.expr(f"CASE {cases} END")


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Compare two tiles and return edges from each fingerprint to its component's minimum."""
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    rows, columns = np.nonzero(distances <= max_distance)
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    a = node_indices[rows]
    b = node_indices[len(left) + columns]
    root = np.arange(len(nodes))
    while (needs_merge := root[a] != root[b]).any():
        a, b = root[a[needs_merge]], root[b[needs_merge]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _split_large_buckets(
    variants_df: DataFrame, segments: list[range], max_distance: int
) -> DataFrame:
    """Split the oversized buckets that occur with billions of fingerprints and recompute `count`.

    The bits outside the segment are split into d + 1 parts, and fingerprints within distance d match
    exactly on at least one. At distance 4, only 1 in 80 random candidate pairs is left to verify.
    """
    n_parts = max_distance + 1

    def build_masks_sql(segment: range) -> str:
        remaining_bits = [bit for bit in range(FINGERPRINT_BITS) if bit not in segment]
        return f"array({', '.join(_bitmask_sql(set(remaining_bits[part::n_parts])) for part in range(n_parts))})"

    cases = " ".join(
        f"WHEN wildcard <= {bits[-1]} THEN {build_masks_sql(bits)}" for bits in segments
    )
    parts_sql = (
        f"posexplode(CASE WHEN count <= {n_parts * TILE} THEN array(0L) {cases} END)"
    )
    split_df = variants_df.selectExpr("*", f"{parts_sql} AS (part, mask)").selectExpr(
        f"wildcard * {n_parts} + part AS wildcard",
        "variant | (fingerprint & mask) AS variant",
        "fingerprint",
    )
    split_df = materialize(split_df, "crowded-fingerprints")
    return lookup_join(split_df, split_df.groupBy(*_VARIANT_KEY).count(), _VARIANT_KEY)


def _find_hot_bucket_edges(variants_df: DataFrame, max_distance: int) -> DataFrame:
    """Find edges within buckets of any size by comparing tiles. `count` holds the bucket size."""

    def verify_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _find_spanning_edges(
                    left.values.to_numpy(), right.values.to_numpy(), max_distance
                )
                for left, right in zip(batch["members"], batch["others"])
            ]
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["a", "b"])

    tile_id = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / TILE)).alias(
        "tile"
    )
    tiles_df = variants_df.groupBy(*_VARIANT_KEY, "count", tile_id).agg(
        F.collect_list("fingerprint").alias("f")
    )
    column_indices = F.sequence("tile", F.ceil(F.col("count") / TILE) - 1)
    row_indices = F.sequence(F.lit(0), "tile")
    left_df = tiles_df.select(*_VARIANT_KEY, "tile", F.explode(column_indices), "f")
    right_df = tiles_df.select(*_VARIANT_KEY, F.explode(row_indices), "tile", "f")
    join_keys = [*_VARIANT_KEY, "row", "column"]
    n_partitions = get_shuffle_parallelism(variants_df.sparkSession)
    left_df = left_df.toDF(*join_keys, "members").repartition(n_partitions, *join_keys)
    right_df = right_df.toDF(*join_keys, "others").repartition(n_partitions, *join_keys)
    tile_pairs_df = left_df.join(force_shuffle_join(right_df), join_keys)
    return tile_pairs_df.select("members", "others").mapInArrow(
        verify_tile_pairs, "a bigint, b bigint"
    )


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int = 4
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as all pairs within `max_distance`."""
    if not 0 <= max_distance <= FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be between 0 and {FINGERPRINT_BITS}")
    spark = fingerprints_df.sparkSession
    configure_workers(spark)
    segments = _split_bit_segments(max_distance)
    # The explode grows this small input 64x, so repartition to a fixed partition count first.
    distinct_df = fingerprints_df.select("fingerprint").distinct()
    variants_df = _explode_variants(
        distinct_df.repartition(get_shuffle_parallelism(spark), F.hash("fingerprint")),
        segments,
    )
    bucket_sizes_df = variants_df.groupBy(*_VARIANT_KEY).count()
    hot_buckets_df = materialize(
        bucket_sizes_df.filter(F.col("count") > HOT_BUCKET_THRESHOLD),
        "crowded-variants",
    )
    cold_variants_df = lookup_join(variants_df, hot_buckets_df, _VARIANT_KEY, "anti")
    left_df, right_df = (
        cold_variants_df.withColumnRenamed("fingerprint", side) for side in "ab"
    )
    is_within_distance = F.expr(f"a < b AND bit_count(a ^ b) <= {max_distance}")
    candidate_pairs_df = left_df.join(force_shuffle_join(right_df), _VARIANT_KEY)
    edges_df = candidate_pairs_df.filter(
        is_within_distance & _is_first_shared_variant(segments)
    ).select("a", "b")
    if hot_buckets_df.isEmpty():
        return edges_df
    hot_variants_df = _split_large_buckets(
        lookup_join(variants_df, hot_buckets_df, _VARIANT_KEY), segments, max_distance
    )
    return edges_df.union(_find_hot_bucket_edges(hot_variants_df, max_distance))


def _cluster_near_duplicates(
    docs_df: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's `identity`, `fingerprint`, `rank` and minimum cluster rank (`first`)."""
    texts_df = docs_df.select(row_identity().alias("identity"), "text")
    fingerprints_df = materialize(
        with_fingerprints(texts_df, shingle_size).drop("text"), "fingerprints"
    )
    components_df = find_connected_components(
        build_fingerprint_edges(fingerprints_df, max_distance)
    ).toDF("fingerprint", "root")
    clustered_df = salted_join(
        fingerprints_df,
        components_df,
        ["fingerprint"],
        deterministic_salt(fingerprints_df, "identity"),
        "left",
    )
    rank = F.struct(F.isnull("identity.doc_id").alias("lacks_id"), "identity")
    ranked_df = clustered_df.withColumns(
        {"root": F.coalesce("root", "fingerprint"), "rank": rank}
    )
    return with_group_minimum(
        materialize(ranked_df, "near-groups"), "root", "rank", "first"
    )


def find_near_duplicates(
    docs_df: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's smallest ID).

    Fingerprints within Hamming distance `max_distance` are clustered transitively. Null and empty
    texts have fingerprint 0, which is matched like any other. `component_id` is null only if every
    ID in the cluster is null. Duplicate rows are preserved, other columns are ignored, and empty
    input produces empty output.
    """
    return _cluster_near_duplicates(docs_df, shingle_size, max_distance).select(
        "identity.doc_id",
        "fingerprint",
        F.col("first.identity.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unchanged row per `find_near_duplicates` cluster, chosen by smallest ID."""
    clusters_df = _cluster_near_duplicates(docs_df, shingle_size, max_distance)
    return apply_dedup_flags(
        docs_df, clusters_df.withColumn("kept", F.col("rank") == F.col("first"))
    )
