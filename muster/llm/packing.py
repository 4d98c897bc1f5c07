"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Documents are tokenised and split map-side. A single shuffle hash-partitions the pieces into pools, which also mixes
the sources, and each pool is packed independently. The result does not depend on row order or partitioning.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from muster.llm.batches import (
    factorize,
    limit_batch_size,
    lengths_to_offsets,
    rebatch_by_key,
    iter_slices,
)
from muster.llm.bpe import CHUNK_BYTES, END_OF_TEXT_ID, StreamEncoder
from muster.llm.columns import text_or_empty, unique_column_name
from muster.llm.merges import MergeList

DEFAULT_WINDOW_TOKENS = 1024
DOCUMENTS_PER_POOL = 2048

# Very long documents can push a pool over this many pieces, in which case it is packed in several chunks.
_PIECES_PER_CHUNK = 8192


def partition_karmarkar_karp(
    sizes: Sequence[int], num_windows: int
) -> tuple[np.ndarray, int]:
    """Balance the items across ``num_windows`` windows; return each item's window index and the maximum load.

    Every item starts as its own partial partition. The two with the largest imbalance are merged, pairing the heaviest
    windows of one with the lightest of the other, until one is left. Only non-empty windows are stored, as a heap of
    ``(load, first item)``, so the cost of a merge scales with the smaller partition.
    """
    parents = list(range(len(sizes)))
    partitions = sorted(
        (-size, item, size, [(size, item)]) for item, size in enumerate(sizes)
    )
    while len(partitions) > 1:
        (_, partition_id, max_load, larger), (_, _, other_max_load, smaller) = (
            heapq.heappop(partitions),
            heapq.heappop(partitions),
        )
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        smaller.sort(reverse=True)
        num_empty = num_windows - len(larger)
        merged = smaller[:num_empty]
        for load, item in smaller[num_empty:]:
            lightest_load, parents[item] = heapq.heappop(larger)
            merged.append((load + lightest_load, parents[item]))
        for window in merged:
            heapq.heappush(larger, window)
        max_load = max(max_load, other_max_load, max(merged)[0])
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heapq.heappush(
            partitions, (min_load - max_load, partition_id, max_load, larger)
        )
    roots = np.array(parents, np.int64)
    while (roots[roots] != roots).any():
        roots = roots[roots]
    return factorize(roots), partitions[0][2] if partitions else 0


def pack_into_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's window index, raising the window count from its lower bound until all fit ``capacity``."""
    if sizes.max(initial=0) > capacity:
        raise ValueError(f"A piece is longer than the window of {capacity} tokens.")
    is_partial = sizes < capacity
    num_windows = math.ceil(sizes[is_partial].sum() / capacity)
    while True:
        partial_window_ids, max_load = partition_karmarkar_karp(
            sizes[is_partial].tolist(), num_windows
        )
        if max_load <= capacity:
            break
        num_windows += 1 + num_windows * (max_load - capacity) // (16 * capacity)
    window_ids = partial_window_ids.max(initial=-1) + np.cumsum(~is_partial)
    window_ids[is_partial] = partial_window_ids
    return window_ids


def _compute_piece_starts(num_tokens: int, window: int, max_tail: int) -> list[int]:
    tail_start = num_tokens - num_tokens % window
    return [*range(0, tail_start, window), *range(tail_start, num_tokens, max_tail)]


def split_into_pieces(
    documents: DataFrame,
    merges: MergeList,
    window: int,
    max_tail: int,
    separator_id: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Tokenise each document, append ``separator_id``, and split it into full windows and short tail pieces."""
    limit_batch_size()
    encoder = StreamEncoder(merges)
    source_df = documents.select(id_column, text_or_empty(text_column))
    fields_ddl = (
        "start long, length long, ids_crc32 long, doc_tokens long, token_ids array<int>"
    )
    schema = StructType([source_df.schema[0], *StructType.fromDDL(fields_ddl)])

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[1], CHUNK_BYTES):
                token_ids = encoder.encode_texts(batch[1][row_slice])
                doc_offsets = np.append(
                    0, np.flatnonzero(token_ids == END_OF_TEXT_ID) + 1
                )
                token_ids[doc_offsets[1:] - 1] = separator_id
                doc_sizes = np.diff(doc_offsets)
                starts_by_doc = [
                    _compute_piece_starts(size, window, max_tail)
                    for size in doc_sizes.tolist()
                ]
                doc_indices = np.repeat(
                    np.arange(len(starts_by_doc)), list(map(len, starts_by_doc))
                )
                starts = np.concatenate(starts_by_doc)
                offsets = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
                uint32_ids = token_ids.astype("<u4")
                checksums = [
                    zlib.crc32(uint32_ids[start:stop])
                    for start, stop in zip(offsets, offsets[1:])
                ]
                pieces = pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids)
                columns = [
                    batch[0][row_slice].take(doc_indices),
                    starts,
                    np.diff(offsets),
                    checksums,
                    doc_sizes[doc_indices],
                    pieces,
                ]
                yield pa.record_batch(columns, names=schema.names)

    return source_df.mapInArrow(tokenize_and_split, schema)


def _compute_window_offsets(window_ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    order = np.argsort(window_ids, kind="stable")
    prefix_sums = lengths_to_offsets(sizes[order])[:-1]
    offsets = np.empty_like(prefix_sums)
    offsets[order] = (
        prefix_sums - prefix_sums[np.searchsorted(window_ids[order], window_ids[order])]
    )
    return offsets


def assign_pieces_to_sequences(
    pieces: DataFrame, num_pools: int, window: int, id_column: str
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``. The id's upper 32 bits hold the pool, and the rest the index in that pool."""
    pool_column = unique_column_name(pieces, "pool")
    key_columns = [id_column, "start", "ids_crc32", "length", "doc_tokens"]
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for pool_id, table in rebatch_by_key(batches, pool_column, _PIECES_PER_CHUNK):
            sizes = table["length"].to_numpy()
            sequence_ids = max(next_id, pool_id << 32) + pack_into_windows(
                sizes, window
            )
            next_id = int(sequence_ids.max()) + 1
            assigned = table.drop_columns(pool_column).append_column(
                "sequence_id", [sequence_ids]
            )
            yield from assigned.append_column(
                "offset", [_compute_window_offsets(sequence_ids, sizes)]
            ).to_batches()

    pooled_df = pieces.withColumn(
        pool_column, pmod(xxhash64(*key_columns), lit(num_pools))
    ).repartition(pool_column)
    return pooled_df.sortWithinPartitions(
        pool_column, F.hash(*key_columns), *key_columns
    ).mapInArrow(pack_pools, schema)


def pack_documents(
    documents: DataFrame,
    merges: MergeList,
    window: int = DEFAULT_WINDOW_TOKENS,
    max_tail: int | None = None,
    separator_id: int = 0,
    with_tokens: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack every token of every document into sequences of at most ``window`` tokens; return one row per piece.

    Each row has the document id, the piece's ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``token_ids`` and their checksum ``ids_crc32``, and its assigned ``sequence_id`` and ``offset``. If
    ``with_tokens`` is false, ``token_ids`` is dropped before the shuffle and only the layout is returned.

    The remainder of a document after its full windows is split into pieces of at most ``max_tail`` tokens. The default
    of half a window leaves well under 1% padding. Setting it to ``window`` never splits a document that fits, at the
    cost of 2 to 3% padding.

    A null or empty text yields only the separator. Rows with null or duplicate ids are all packed, ties in size are
    broken by hash, other columns are ignored, and empty input produces no pieces.
    """
    num_pools = max(1, math.ceil(documents.count() / DOCUMENTS_PER_POOL))
    pieces = split_into_pieces(
        documents,
        merges,
        window,
        max_tail or (window + 1) // 2,
        separator_id,
        id_column,
        text_column,
    )
    return assign_pieces_to_sequences(
        pieces if with_tokens else pieces.drop("token_ids"),
        num_pools,
        window,
        id_column,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = DEFAULT_WINDOW_TOKENS, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``piece_offsets`` and ``token_ids``.

    Sequences are padded to ``window`` unless their length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    padding_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(window - col("n_tokens"))
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        concat(
            flatten("pieces.token_ids"), array_repeat(lit(padding_id), padding_length)
        ).alias("token_ids"),
    )
