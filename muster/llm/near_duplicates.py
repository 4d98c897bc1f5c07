"""Find groups of near-duplicate documents with MinHash LSH, without enumerating the pairs in each bucket.

1. Documents with identical shingle sets are linked to the minimum id among them, and only that document continues.
2. Each LSH bucket selects a pivot: the member with the largest total bucket size. Near duplicates therefore select the
   same pivot in all bands. A pivot's buckets are merged into one candidate group containing all their candidate pairs.
3. Each candidate group is hash-partitioned into bounded-size blocks, each including the pivot. A block prefilters by
   signature, verifies on full shingle sets, and emits at most one link per member.
4. Members not linked to the pivot within their block are unmatched (``strays``). Those that could still have a match
   are compared with the rest of the group, one block pair at a time, so partitioning loses no candidate pair.
5. The large-star/small-star algorithm computes connected components from the links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from muster.llm.columns import unique_column_name, expand_struct
from muster.llm.components import connected_components
from muster.llm.joins import filter_by_ids, join_group_totals
from muster.llm.minhash import BYTES_PER_MINHASH, MinHash
from muster.workspace import briefly_materialized, materialize

# Target number of documents per block. Blocks hold fewer if their total shingle count would exceed SHINGLES_PER_BLOCK.
BLOCK_DOCUMENTS = 192
SHINGLES_PER_BLOCK = 1 << 19

_MaterializeFn = Callable[[DataFrame], DataFrame]


def _document_weight() -> Column:
    return greatest(col("n_shingles"), lit(SHINGLES_PER_BLOCK // BLOCK_DOCUMENTS))


def _required_block_count(weights: Column) -> Column:
    return ceil(coalesce(F.sum(weights), lit(0)) / SHINGLES_PER_BLOCK)


def _assign_block(block_count_column: str) -> Column:
    return pmod(xxhash64("id", "pivot"), col(block_count_column))


def _drop_singleton_groups(groups: DataFrame) -> DataFrame:
    return groups.filter(col("size") > 1)


def _find_exact_duplicate_links(sketches_df: DataFrame) -> DataFrame:
    aggregates = F.min("id").alias("root"), count("*").alias("size")
    duplicates_df = join_group_totals(
        sketches_df.select("id", "fingerprint"),
        "fingerprint",
        "id",
        *aggregates,
        refine=_drop_singleton_groups,
    )
    return duplicates_df.select("id", "root")


def _build_candidate_groups(
    sketches_df: DataFrame, minhash: MinHash, materialize_temp: _MaterializeFn
) -> DataFrame:
    """Return ``(pivot, id)`` for each non-pivot member of the LSH buckets that selected ``pivot``."""
    band_bytes = minhash.band_rows * BYTES_PER_MINHASH
    bucket_keys = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(minhash.bands)
    ]
    deduplicated_df = sketches_df.groupBy("fingerprint", "signature").agg(
        F.min("id").alias("id")
    )
    buckets_df = deduplicated_df.select(
        "id", explode(array(*bucket_keys)).alias("bucket")
    )
    collisions_df = join_group_totals(
        buckets_df,
        "bucket",
        "id",
        count("*").alias("size"),
        refine=_drop_singleton_groups,
    )
    centrality_df = materialize_temp(
        collisions_df.select(
            "bucket",
            "id",
            F.sum("size").over(Window.partitionBy("id")).alias("centrality"),
        )
    )
    with_pivot_df = join_group_totals(
        centrality_df,
        "bucket",
        "id",
        F.max(struct("centrality", "id")).id.alias("pivot"),
    )
    return (
        with_pivot_df.filter(col("id") != col("pivot")).select("pivot", "id").distinct()
    )


def _compare_within_blocks(
    assignments_df: DataFrame, shingle_sets_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Give connected ``(pivot, block, id, root)`` rows in each block a common root, preferring the pivot."""
    output_schema = assignments_df.select("pivot", "id", "root").schema

    def cluster_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("root")
        roots = block["root"].combine_chunks().dictionary_encode()
        initial_labels = roots.indices.to_numpy()
        labels = minhash.join_similar(block, initial_labels)
        label_to_root = np.arange(len(roots.dictionary))
        np.minimum.at(label_to_root, labels, initial_labels)
        is_linked_to_pivot = pc.equal(block["root"], block["pivot"]).to_numpy()
        label_to_root[labels[is_linked_to_pivot]] = initial_labels[is_linked_to_pivot]
        return pa.table(
            [block["pivot"], block["id"], roots.dictionary.take(label_to_root[labels])],
            names=output_schema.names,
        )

    return (
        assignments_df.join(shingle_sets_df, "id")
        .groupBy("pivot", "block")
        .applyInArrow(cluster_block, output_schema)
    )


def _count_shingles_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each distinct shingle in a batch with its document count and minimum document id.

    Near duplicates share most of their shingles, so this pre-aggregation reduces the shuffle size.
    """
    for batch in batches:
        doc_ids = batch["id"].take(pc.list_parent_indices(batch["shingles"]))
        by_shingle = pa.table(
            {"shingle": batch["shingles"].flatten(), "id": doc_ids}
        ).group_by("shingle", False)
        shingle_counts = by_shingle.aggregate([("id", "min"), ("id", "count")])
        yield from shingle_counts.rename_columns(
            {"id_min": "id", "id_count": "holders"}
        ).to_batches()


def _prune_unmatchable_candidates(
    members_df: DataFrame, shingle_sets_df: DataFrame, min_percent: int
) -> DataFrame:
    """Drop members with too many unique shingles to reach the similarity threshold with any other member.

    This eliminates pages that share only a template or a passage in linear time.
    """
    member_sets_df = filter_by_ids(
        shingle_sets_df.select("id", "shingles"), "id", members_df.select("id")
    )
    partial_counts_df = member_sets_df.mapInArrow(
        _count_shingles_per_batch,
        f"shingle long, id {member_sets_df.dtypes[0][1]}, holders long",
    )
    doc_frequencies_df = partial_counts_df.groupBy("shingle").agg(
        F.min("id").alias("id"), F.sum("holders").alias("holders")
    )
    unique_counts_df = (
        doc_frequencies_df.filter(col("holders") == 1)
        .groupBy("id")
        .agg(count("*").alias("lone"))
    )
    max_intersection = col("n_shingles") - coalesce("lone", lit(0))
    min_union = col("n_shingles") + greatest(col("smallest") - max_intersection, lit(0))
    can_match = (100 * max_intersection >= min_percent * min_union) | (
        col("n_texts") > 1
    )
    return (
        members_df.join(unique_counts_df, "id", "left")
        .filter(can_match)
        .select("pivot", "id", "root", "n_shingles")
    )


def _assign_unmatched_block_pairs(members_df: DataFrame) -> DataFrame:
    """Pair each block of unmatched members with itself and with every other block in its candidate group."""
    is_unmatched = col("root") != col("pivot")
    block_counts = (
        _required_block_count(when(is_unmatched, _document_weight())).alias(
            "stray_blocks"
        ),
        _required_block_count(when(~is_unmatched, _document_weight())).alias(
            "joined_blocks"
        ),
    )
    with_counts_df = join_group_totals(
        members_df,
        "pivot",
        "id",
        *block_counts,
        refine=lambda groups: groups.filter("stray_blocks > 0"),
    )
    member_block = when(is_unmatched, _assign_block("stray_blocks")).otherwise(
        col("stray_blocks") + _assign_block("joined_blocks")
    )
    num_partner_blocks = col("stray_blocks") + when(
        is_unmatched, col("joined_blocks")
    ).otherwise(0)
    block_pairs_df = with_counts_df.select(
        "*",
        member_block.alias("own"),
        explode(sequence(lit(0), num_partner_blocks - 1)).alias("partner"),
    )
    block_pair_id = least("own", "partner") + greatest("own", "partner") * col(
        "stray_blocks"
    )
    return block_pairs_df.select("pivot", block_pair_id.alias("block"), "id", "root")


def _find_near_duplicate_links(
    candidate_groups_df: DataFrame,
    shingle_sets_df: DataFrame,
    minhash: MinHash,
    materialize_temp: _MaterializeFn,
) -> DataFrame:
    """Return enough ``(id, root)`` links to connect all similar documents within each candidate group."""
    sizes_df = shingle_sets_df.groupBy("id").agg(
        F.min("n_shingles").alias("n_shingles"), count("*").alias("n_texts")
    )
    aggregates = _required_block_count(_document_weight()).alias("blocks"), F.min(
        "n_shingles"
    ).alias("smallest")
    members_df = materialize_temp(
        join_group_totals(
            candidate_groups_df.join(sizes_df, "id"), "pivot", "id", *aggregates
        )
    )
    assignments_df = members_df.select(
        "pivot", _assign_block("blocks").alias("block"), "id"
    )
    assignments_df = assignments_df.union(
        assignments_df.select("pivot", "block", col("pivot").alias("id")).distinct()
    )
    links_df = materialize_temp(
        _compare_within_blocks(
            assignments_df.withColumn("root", col("id")), shingle_sets_df, minhash
        )
    )

    multi_block_df = members_df.filter(col("blocks") > 1).join(
        links_df, ["pivot", "id"]
    )
    unmatched_count = count_if(col("root") != col("pivot")).alias("strays")
    unresolved_df = materialize_temp(
        join_group_totals(
            multi_block_df,
            "pivot",
            "id",
            unmatched_count,
            refine=lambda groups: groups.filter("strays > 0"),
        )
    )
    if unresolved_df.count():
        matchable_df = materialize_temp(
            _prune_unmatchable_candidates(
                unresolved_df, shingle_sets_df, minhash.min_percent
            )
        )
        links_df = links_df.union(
            materialize_temp(
                _compare_within_blocks(
                    _assign_unmatched_block_pairs(matchable_df),
                    shingle_sets_df,
                    minhash,
                )
            )
        )
    return links_df.select("id", "root")


def find_near_duplicate_groups(
    documents_df: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per input row with its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum id in the connected component of similar documents, and ``kept`` flags the document
    with that id. Texts that are null or have no words have no shingles and are never linked. Rows with a null id are
    never linked and always kept. Rows that share an id are treated as one document with the links of all its texts.
    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    texts_df = documents_df.select(col(id_column).alias("id"), col(text).alias("text"))
    with ExitStack() as stack:

        def materialize_temp(df: DataFrame) -> DataFrame:
            return stack.enter_context(briefly_materialized(df))

        sketches_df = materialize_temp(
            expand_struct(texts_df, minhash.sketch("text")).drop("text")
        )
        valid_sketches_df = sketches_df.filter(
            col("id").isNotNull() & (col("n_shingles") > 0)
        )
        candidate_groups_df = materialize_temp(
            _build_candidate_groups(valid_sketches_df, minhash, materialize_temp)
        )
        candidate_texts_df = filter_by_ids(
            texts_df,
            "id",
            candidate_groups_df.select(explode(array("pivot", "id"))).distinct(),
        )
        shingle_sets_df = materialize_temp(
            expand_struct(candidate_texts_df, minhash.full_set("text"))
            .drop("text")
            .filter("n_shingles > 0")
        )
        components_df = connected_components(
            _find_exact_duplicate_links(valid_sketches_df).union(
                _find_near_duplicate_links(
                    candidate_groups_df, shingle_sets_df, minhash, materialize_temp
                )
            )
        )
        labeled_df = sketches_df.join(
            components_df.toDF("id", "least"), "id", "left"
        ).select(
            col("id").alias(id_column),
            "n_shingles",
            coalesce("least", "id").alias("component_id"),
            col("least").isNull().alias("kept"),
        )
        return materialize(labeled_df)


def drop_near_duplicates(
    documents_df: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each group from ``find_near_duplicate_groups``, with all its columns.

    If several rows share that id, only the one whose text sorts last is kept. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(documents_df, minhash, id_column, text).toDF(
        "id", "n_shingles", "component", "kept"
    )
    id_counts_df = groups.dropna(subset="id").groupBy("id", "kept").count()
    dropped_or_repeated_df = materialize(id_counts_df.filter("NOT kept OR count > 1"))
    unique_df = filter_by_ids(
        documents_df, id_column, dropped_or_repeated_df.select("id"), keep=False
    )
    repeated_ids_df = dropped_or_repeated_df.filter("kept").select("id")
    if not repeated_ids_df.count():
        return unique_df
    row_number_column = unique_column_name(documents_df, "place")
    window = Window.partitionBy(id_column).orderBy(
        desc(text), struct("*").cast("string")
    )
    ranked_df = filter_by_ids(documents_df, id_column, repeated_ids_df).withColumn(
        row_number_column, row_number().over(window)
    )
    return unique_df.union(
        ranked_df.filter(col(row_number_column) == 1).drop(row_number_column)
    )
