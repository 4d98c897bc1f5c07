"""Exact top-k inner-product search using the three-phase uniform threshold algorithm (Cao and Wang, PODC 2004).

The dimensions are split into slices. Each slice gives a query one list of partial scores, and a row's score is the sum
of its entries in these lists. Queries and rows are cogrouped into fixed-size tiles, which bounds the size of each task.

1. Every tile reports the best scores among the heads (top entries) of its lists, and an upper bound on all its scores.
   The k-th best reported score is a safe cutoff.
2. The cutoff is sent to the tiles whose upper bound reaches it: about k per query, regardless of the number of tiles.
   A row that reaches the cutoff must score at least ``cutoff / num_lists`` in some list, so only entries at or above
   that threshold are selected.
3. The remaining entries of those rows are looked up in the other lists, within the same tile. Only rows whose exact
   score reaches the cutoff are shuffled and ranked: about k per query, versus k per tile for a naive merge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
)

from muster.llm.joins import join_group_totals
from muster.workspace import briefly_materialized, materialize

# Approximate limits on the number of vectors and the total number of components on each side of a tile.
TILE_ROWS = 1 << 15
TILE_COMPONENTS = 1 << 21

# Larger tiles replicate each vector less often, so tiles only shrink (down to this size) to give every core a few.
_SMALL_TILE_ROWS = 1 << 12
_TILES_PER_CORE = 8

# The head of a list is the top 1/N of its entries.
_HEAD_FRACTION_DIVISOR = 64

MAX_BROADCAST_CUTOFFS = 1_000_000
_MAX_ENTRIES_PER_BATCH = 1 << 20

# The inner product of two vectors with squared norms below this limit cannot overflow a long.
_MAX_SQUARED_NORM = 2.0**62
_NO_CUTOFF = -(2**63) + 1


def quantise(
    embeddings: DataFrame,
    scale: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``(id, vector)`` with each component ``x`` quantised to ``floor(scale * x)``.

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm so large (2**31 after scaling)
    that scores could overflow a long. Other columns are ignored.
    """
    scaled = transform(vector_column, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings.where(
        col(id_column).isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    quantised = transform(scaled, lambda x: floor(x))
    return valid_df.select(
        col(id_column).cast("long").alias("id"), quantised.alias("vector")
    )


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix


def _iter_partial_scores(
    queries: pa.Table, rows: pa.Table, width: int, num_lists: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice of each query batch and its partial scores, with shape ``(lists, queries, rows)``."""
    left = _to_matrix(queries, width)
    right = _to_matrix(rows, width)
    if (
        int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * width
        < 2**53
    ):
        # Doubles represent every partial sum exactly here, and floating-point matrix multiplication is much faster.
        left = left.astype(float)
        right = right.astype(float)
    parts = list(
        zip(
            np.array_split(left, num_lists, axis=1),
            np.array_split(right, num_lists, axis=1),
        )
    )
    batch_size = 1 + _MAX_ENTRIES_PER_BATCH // (num_lists * max(len(right), 1))
    for start in range(0, len(left) if len(right) else 0, batch_size):
        batch = slice(start, start + batch_size)
        yield batch, np.array(
            [query_part[batch] @ row_part.T for query_part, row_part in parts], np.int64
        )


def _top_indices_per_query(
    query_ids: np.ndarray, row_ids: np.ndarray, scores: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each query's ``count`` highest scores, breaking ties by the smaller row id."""
    order = np.lexsort((row_ids, -scores, query_ids))
    return order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
        < count
    ]


def _score_list_heads(
    partial_scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``count`` scores among the rows in its list heads, and an upper bound on all its scores.

    A row that appears in no head scores at most the sum of each head's lowest entry.
    """
    depth = min(
        partial_scores.shape[2],
        max(count, partial_scores.shape[2] // _HEAD_FRACTION_DIVISOR),
    )
    heads = np.argpartition(partial_scores, -depth, axis=2)[:, :, -depth:]
    unseen_bound = np.take_along_axis(partial_scores, heads[:, :, :1], axis=2).sum(
        axis=(0, 2)
    )
    seen_rows = np.sort(np.hstack(heads), axis=1)
    scores = np.take_along_axis(partial_scores, seen_rows[None], axis=2).sum(axis=0)
    scores[:, 1:][seen_rows[:, 1:] == seen_rows[:, :-1]] = _NO_CUTOFF
    top_scores = np.sort(scores, axis=1)[:, -min(count, depth) :]
    return top_scores, np.maximum(top_scores[:, -1], unseen_bound)


def _assign_block(num_blocks: Column) -> Column:
    return pmod(F.hash("id"), num_blocks).cast("int")


def _explode_blocks(num_blocks: Column) -> Column:
    return explode(sequence(lit(0), num_blocks.cast("int") - 1))


def _cogroup_tiles(queries: DataFrame, rows: DataFrame) -> PandasCogroupedOps:
    # Re-alias the columns, since Spark prunes the right side's columns when both sides of a cogroup share a source.
    keys = ("query_block", "row_block")
    rows = rows.toDF(*rows.columns)
    return queries.groupBy(*keys).cogroup(rows.groupBy(*keys))


@dataclass(frozen=True)
class _Tiling:
    """Tile layout for vectors of up to ``width`` components, split into ``lists`` slices.

    Vectors are hash-partitioned into blocks of about ``side`` vectors each.
    """

    width: int
    lists: int
    side: int
    query_blocks: int
    row_blocks: int

    @classmethod
    def of(
        cls, num_queries: int, num_rows: int, width: int, num_lists: int, num_cores: int
    ) -> _Tiling:
        target_side = max(
            _SMALL_TILE_ROWS,
            math.isqrt(num_queries * num_rows // (_TILES_PER_CORE * num_cores)),
        )
        side = max(1, min(TILE_ROWS, TILE_COMPONENTS // width, target_side))
        return cls(
            width,
            num_lists,
            side,
            *(max(1, math.ceil(count / side)) for count in (num_queries, num_rows)),
        )

    def report_heads(self, queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
        """Return the top scores (``heads``) and upper bound (``ceiling``) for each query ``id`` and ``row_block``."""
        # Hash partitioning spreads the best rows across tiles, so each tile only needs to report a few.
        count = min(k, math.ceil(4 * k / self.row_blocks))
        fields = {
            "id": pa.int64(),
            "row_block": pa.int32(),
            "heads": pa.list_(pa.int64()),
            "ceiling": pa.int64(),
        }
        schema = pa.schema(fields)

        def summarize_tile(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
            reports = [schema.empty_table()]
            for batch, partial_scores in _iter_partial_scores(
                tile_queries, tile_rows, self.width, self.lists
            ):
                top_scores, upper_bounds = _score_list_heads(partial_scores, count)
                heads = pa.ListArray.from_arrays(
                    np.arange(len(top_scores) + 1, dtype=np.int32)
                    * top_scores.shape[1],
                    top_scores.ravel(),
                )
                reports.append(
                    pa.table(
                        [
                            tile_queries["id"][batch],
                            tile_queries["row_block"][batch],
                            heads,
                            upper_bounds,
                        ],
                        schema=schema,
                    )
                )
            return pa.concat_tables(reports).combine_chunks()

        query_blocks = lit(self.query_blocks)
        row_blocks = lit(self.row_blocks)
        queries = queries.withColumn("query_block", _assign_block(query_blocks))
        rows = rows.withColumn("row_block", _assign_block(row_blocks)).withColumn(
            "query_block", _explode_blocks(query_blocks)
        )
        tiles = _cogroup_tiles(
            queries.withColumn("row_block", _explode_blocks(row_blocks)), rows
        )
        return tiles.applyInArrow(
            summarize_tile, "id long, row_block int, heads array<long>, ceiling long"
        )

    def resolve(
        self, candidates: DataFrame, queries: DataFrame, rows: DataFrame, k: int
    ) -> DataFrame:
        """Return the top ``k`` rows that reach the ``cutoff`` for each (query, row block) pair in ``candidates``.

        Each row block is replicated once per full or partial block of its queries, so hot blocks do not cause skew.
        """

        def search_tile(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
            query_ids, row_ids, cutoffs = (
                c.to_numpy()
                for c in (tile_queries["id"], tile_rows["id"], tile_queries["cutoff"])
            )
            results = [np.empty((3, 0), np.int64)]
            for batch, partial_scores in _iter_partial_scores(
                tile_queries, tile_rows, self.width, self.lists
            ):
                list_thresholds = -(-cutoffs[batch, None] // self.lists)
                query_idx, row_idx = np.nonzero(
                    (partial_scores >= list_thresholds).any(axis=0)
                )
                scores = partial_scores[:, query_idx, row_idx].sum(axis=0)
                hits = np.stack(
                    [query_ids[batch][query_idx], row_ids[row_idx], scores]
                )[:, scores >= cutoffs[batch][query_idx]]
                results.append(hits[:, _top_indices_per_query(*hits, k)])
            return pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])

        num_replicas = ceil(F.count("*") / self.side).alias("copies")
        candidate_queries = join_group_totals(
            candidates, "row_block", "id", num_replicas
        ).join(queries, "id")
        rows_with_block = rows.withColumn(
            "row_block", _assign_block(lit(self.row_blocks))
        )
        candidate_rows = rows_with_block.join(
            candidates.groupBy("row_block").agg(num_replicas), "row_block"
        )
        tiles = _cogroup_tiles(
            candidate_queries.withColumn(
                "query_block", _assign_block(col("copies"))
            ).drop("copies"),
            candidate_rows.withColumn(
                "query_block", _explode_blocks(col("copies"))
            ).drop("copies"),
        )
        return tiles.applyInArrow(search_tile, "query_id long, id long, score long")


def _get_candidate_blocks(reports: DataFrame, k: int, num_queries: int) -> DataFrame:
    """Return ``(id, row_block, cutoff)`` for every row block that may contain a row reaching the query's cutoff."""
    scores = reports.select("id", explode("heads").alias("cutoff"))
    ranked = scores.withColumn(
        "rank", row_number().over(Window.partitionBy("id").orderBy(desc("cutoff")))
    )
    cutoffs = ranked.where(col("rank") == k).drop("rank")
    if num_queries <= MAX_BROADCAST_CUTOFFS:
        cutoffs = broadcast(cutoffs)
    with_cutoffs = reports.join(cutoffs, "id", "left").withColumn(
        "cutoff", coalesce("cutoff", lit(_NO_CUTOFF))
    )
    return with_cutoffs.where(col("ceiling") >= col("cutoff")).select(
        "id", "row_block", "cutoff"
    )


def _materialize_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Deduplicate vectors by id, materialize them to shared storage, and return them with their count and max width."""
    deduplicated = materialize(
        vectors.groupBy("id").agg(F.max("vector").alias("vector"))
    )
    count, width = deduplicated.agg(F.count("*"), F.max(size("vector"))).first()
    return deduplicated, count, width or 1


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    exclude_self: bool = True,
    num_lists: int = 2,
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product, as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Both inputs must come from ``quantise``. With ``exclude_self``, a query never matches the row with the same id. Ties
    are broken by the smaller id, and a query with fewer than ``k`` candidates returns all of them. Shorter vectors are
    zero-padded. Duplicate ids keep only their greatest vector. If either input is empty, the result is empty.
    """
    (queries, num_queries, query_width), (rows, num_rows, row_width) = (
        _materialize_vectors(queries),
        _materialize_vectors(rows),
    )
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    search_k = k + exclude_self
    tiling = _Tiling.of(
        num_queries, num_rows, max(query_width, row_width), num_lists, num_cores
    )
    with briefly_materialized(tiling.report_heads(queries, rows, search_k)) as reports:
        candidates = materialize(_get_candidate_blocks(reports, search_k, num_queries))
    matches = tiling.resolve(candidates, queries, rows, search_k)
    if exclude_self:
        matches = matches.where(col("id") != col("query_id"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return matches.select("query_id", rank.alias("rank"), "id", "score").where(
        col("rank") <= k
    )
