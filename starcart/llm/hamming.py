"""Exact k-nearest-neighbour search over binary codes using incremental multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing" (2014).
Codes are split into m segments, each indexed in its own hash table. Two codes that differ in fewer than
m * (r + 1) bits differ in at most r bits of some segment, so probing every table up to radius r finds
all such pairs. The radius increases until a query's k-th verified distance falls below that bound.

Rows are hash-partitioned into shards. Each Spark pass probes the next radii in all shards and merges the
candidates, so a query terminates as soon as its global top k is final, without needing each shard's top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcart.llm.batches import expand_group_indices, to_offsets, unpack_binary_array
from starcart.operators.frames import create_empty_df, union_all
from starcart.sources.scratch import materialize

_RADII_PER_PASS = 2
_PAIRS_PER_BATCH = 1 << 19
_NEIGHBOR_SCHEMA = "query_id long, distance long, neighbor_id long"


def sign_code(vector: Column) -> Column:
    """Encode a vector as one bit per component, set if positive and not NaN. Return null for a null or empty vector."""

    def encode_hex_digit(digit_idx: Column) -> Column:
        is_positive = [
            F.nanvl(F.get(vector, 4 * digit_idx + bit), F.lit(0)) > 0
            for bit in range(4)
        ]
        return F.hex(
            sum(
                F.when(is_set, 8 >> bit).otherwise(0)
                for bit, is_set in enumerate(is_positive)
            )
        )

    digit_indices = F.sequence(F.lit(0), 2 * F.ceil(F.size(vector) / 8).cast("int") - 1)
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(digit_indices, encode_hex_digit), "")),
    )


def nearest_codes(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    code_col: str = "code",
    shard_rows: int = 1 << 20,
) -> DataFrame:
    """Return each query's `k` nearest rows as `query_id`, 1-based `rank`, `neighbor_id` and Hamming `distance`.

    Both inputs need an integer id and a binary code; other columns are ignored. Ties are broken by id,
    and self-matches are included. If there are fewer than `k` rows, all are returned. Rows and queries
    with a missing id or code are dropped, ids are deduplicated by keeping the lowest code, and shorter
    codes are right-padded with zeros. Each task holds at most roughly `shard_rows` rows and as many
    queries, regardless of how many share the same code.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows, queries = (
        materialize(_deduplicate_codes(df, id_col, code_col)) for df in (rows, queries)
    )
    (row_count, row_bytes), (query_count, query_bytes) = (
        df.agg(F.count("*"), F.max(F.length("code"))).first() for df in (rows, queries)
    )
    empty_neighbors = F.array().cast("array<struct<distance: long, neighbor_id: long>>")
    pending_df = queries.select(
        F.col("id").alias("query_id"), "code", empty_neighbors.alias("best")
    )
    if not row_count or not query_count:
        return _rank_neighbors(create_empty_df(rows.sparkSession, pending_df.schema))

    k = min(k, row_count)
    code_bytes = max(row_bytes, query_bytes)
    num_shards = max(
        math.ceil(row_count / shard_rows),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    num_blocks = math.ceil(query_count / shard_rows)
    # Segments of log2(rows per shard) bits give about one row per hash bucket.
    segments = math.ceil(8 * code_bytes / max(math.log2(row_count / num_shards), 4))
    padded_code = F.rpad("code", code_bytes, F.lit(b"\0")).alias("code")
    sharded_df = rows.select(
        "id",
        padded_code,
        _hash_partition_id(num_shards, "id").alias("shard"),
        _explode_partition_ids(num_blocks).alias("block"),
    )
    kth_distance = F.coalesce(F.get("best", k - 1)["distance"], F.lit(8 * code_bytes))

    completed_dfs, radius = [], 0
    while not pending_df.isEmpty():
        radii = range(radius, radius := radius + _RADII_PER_PASS)
        partition_cols = (
            _explode_partition_ids(num_shards).alias("shard"),
            _hash_partition_id(num_blocks, "query_id").alias("block"),
        )
        probes_df = pending_df.select(
            "query_id", padded_code, kth_distance.alias("bound"), *partition_cols
        )
        cogrouped = sharded_df.groupBy("shard", "block").cogroup(
            probes_df.groupBy("shard", "block")
        )
        candidates_df = cogrouped.applyInArrow(
            partial(_search_shard, segments, radii, k), _NEIGHBOR_SCHEMA
        )
        merged_df = materialize(_merge_top_k(pending_df, candidates_df, k))
        is_complete = kth_distance < segments * radius
        completed_dfs.append(merged_df.filter(is_complete))
        pending_df = merged_df.filter(~is_complete)
    return _rank_neighbors(union_all(completed_dfs))


def _deduplicate_codes(rows: DataFrame, id_col: str, code_col: str) -> DataFrame:
    rows = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(code_col).cast("binary").alias("code"),
    )
    return (
        rows.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("code").alias("code"))
        .filter(F.length("code") > 0)
    )


def _hash_partition_id(num_partitions: int, id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _merge_top_k(queries: DataFrame, candidates_df: DataFrame, k: int) -> DataFrame:
    """Merge new candidates into each query's top `k`; each task applies the limit before the shuffle."""
    rows = union_all(
        [
            queries.select("query_id", "code"),
            queries.select("query_id", F.inline("best")),
            candidates_df,
        ]
    )
    distance_window = Window.partitionBy("query_id").orderBy(
        F.asc_nulls_first("distance"), "neighbor_id"
    )
    rows = rows.withColumn("place", F.row_number().over(distance_window)).filter(
        F.col("place") <= k + 1
    )
    neighbor = F.when(
        F.col("distance").isNotNull(), F.struct("distance", "neighbor_id")
    )
    return rows.groupBy("query_id").agg(
        F.max("code").alias("code"),
        F.sort_array(F.collect_list(neighbor)).alias("best"),
    )


def _rank_neighbors(queries: DataFrame) -> DataFrame:
    neighbors_df = queries.select(
        "query_id", F.posexplode("best").alias("place", "find")
    )
    return neighbors_df.select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "find.neighbor_id",
        "find.distance",
    )


def _search_shard(
    segments: int, radii: range, k: int, rows: pa.Table, queries: pa.Table
) -> pa.Table:
    """Return each query's top `k` among rows first matched at these radii and within its distance `bound`."""
    results = [np.empty((3, 0), np.int64)]
    if len(rows) and len(queries):
        index = _MultiIndex(rows, segments, k)
        query_ids = queries["query_id"].to_numpy()
        bounds = queries["bound"].to_numpy()
        keys, _ = _segment_keys(queries["code"], segments)
        masks_by_radius = {
            radius: np.flatnonzero(index.bit_counts == radius) for radius in radii
        }
        batch_size = max(
            _PAIRS_PER_BATCH // max(1, *map(len, masks_by_radius.values())), 1
        )
        for start in range(0, len(query_ids), batch_size):
            query_indices, distances, neighbor_ids = index.search(
                keys[start : start + batch_size],
                bounds[start : start + batch_size],
                masks_by_radius,
            )
            results.append(
                np.stack([query_ids[start + query_indices], distances, neighbor_ids])
            )
    return pa.table(
        list(np.concatenate(results, axis=1)),
        names=["query_id", "distance", "neighbor_id"],
    )


def _segment_keys(
    codes: pa.ChunkedArray, segments: int
) -> tuple[np.ndarray, list[int]]:
    """Return the integer segment keys of each code and the bit width of each segment."""
    bits = np.unpackbits(
        unpack_binary_array(codes.combine_chunks())[0].reshape(len(codes), -1), axis=1
    )
    keys = np.zeros((len(codes), segments), np.int32)
    for bit_idx in range(bits.shape[1]):
        keys[:, bit_idx % segments] |= (
            bits[:, bit_idx].astype(np.int32) << bit_idx // segments
        )
    return keys, [
        len(range(segment, bits.shape[1], segments)) for segment in range(segments)
    ]


class _MultiIndex:
    """Multi-index for one shard, with a hash table per segment that buckets rows by segment key."""

    def __init__(self, rows: pa.Table, segments: int, k: int):
        keys, widths = _segment_keys(rows["code"], segments)
        ids = rows["id"].to_numpy()
        order = np.lexsort([ids, *keys.T])
        # Keep only the k lowest ids per distinct code, since the rest can never reach a query's top k.
        order = np.concatenate(
            [order[:k], order[k:][(keys[order[k:]] != keys[order[:-k]]).any(axis=1)]]
        )
        self.k = k
        self.ids = ids[order]
        self.keys = keys[order]
        self.bit_counts = np.bitwise_count(np.arange(1 << max(widths)))
        self.tables = [
            (np.argsort(values), to_offsets(np.bincount(values, minlength=1 << width)))
            for values, width in zip(self.keys.T, widths)
        ]

    def search(
        self,
        keys: np.ndarray,
        bounds: np.ndarray,
        masks_by_radius: dict[int, np.ndarray],
    ) -> np.ndarray:
        """Return stacked query indices, distances and neighbour ids. `masks_by_radius[r]` holds the masks with r bits set."""
        top_k = np.empty((3, 0), np.int64)
        bounds = bounds.copy()
        for radius, masks in masks_by_radius.items():
            for segment in range(len(self.tables)):
                # Skip queries whose bound is below the minimum possible distance of any unvisited code.
                active_queries = np.flatnonzero(
                    bounds >= len(self.tables) * radius + segment
                )
                for key_indices, row_indices in self._probe(
                    segment, keys[active_queries, segment], masks
                ):
                    query_indices = active_queries[key_indices]
                    segment_distances = np.bitwise_count(
                        keys[query_indices] ^ self.keys[row_indices]
                    )
                    distances = segment_distances.sum(axis=1, dtype=np.int64)
                    is_new = (distances <= bounds[query_indices]) & (
                        segment_distances.argmin(axis=1) == segment
                    )
                    top_k = np.concatenate(
                        [
                            top_k,
                            [
                                query_indices[is_new],
                                distances[is_new],
                                self.ids[row_indices[is_new]],
                            ],
                        ],
                        axis=1,
                    )
                    top_k = top_k[:, np.lexsort(top_k[::-1])]
                    _, rank = expand_group_indices(np.bincount(top_k[0]))
                    bounds[top_k[0, rank == self.k - 1]] = top_k[1, rank == self.k - 1]
                    top_k = top_k[:, rank < self.k]
        return top_k

    def _probe(
        self, segment: int, keys: np.ndarray, masks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Probe each `key ^ mask` bucket and yield matching (key indices, row indices) in batches of bounded size."""
        row_indices, offsets = self.tables[segment]
        masks = masks[masks < len(offsets) - 1]
        buckets = (keys[:, None] ^ masks).ravel()
        bucket_sizes = offsets[buckets + 1] - offsets[buckets]
        nonempty_probes = np.flatnonzero(bucket_sizes)
        batch_ids = np.cumsum(bucket_sizes[nonempty_probes]) // _PAIRS_PER_BATCH
        for probes in np.split(nonempty_probes, np.flatnonzero(np.diff(batch_ids)) + 1):
            probe_indices, positions = expand_group_indices(bucket_sizes[probes])
            yield probes[probe_indices] // max(len(masks), 1), row_indices[
                offsets[buckets[probes]][probe_indices] + positions
            ]
