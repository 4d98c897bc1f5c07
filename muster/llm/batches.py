"""Helpers for processing Arrow batches in tasks, with working memory bounded by byte size rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from muster.llm.columns import text_or_empty

MAX_SLICE_BYTES = 2 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ARROW_BATCH_BYTES = 8 << 20


def limit_batch_size() -> None:
    """Cap the Arrow batch size in bytes, unless the session already configures it.

    Text batches reach Spark's default limit of 64 MB, and each task holds several copies of its batch off-heap.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, _MAX_ARROW_BATCH_BYTES)


def iter_slices(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Split the rows into contiguous slices of at most ``max_bytes``, not counting each slice's first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
        if start < stop
    )


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], Iterable],
    schema_ddl: str,
    max_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF and return a struct column with schema ``schema_ddl``.

    ``func`` receives an array of complete texts, with nulls replaced by empty strings, and returns one column per field.
    """
    limit_batch_size()
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, max_bytes):
                columns = zip(func(texts[row_slice]), arrow_fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(c, field.type) for c, field in columns],
                    fields=arrow_fields,
                )

    return arrow_udf(evaluate, schema)(text_or_empty(text))


def scan_with_prefilter(
    texts: pa.Array, prefilter_pattern: str, scan: Callable[[str], list]
) -> list[list]:
    """Apply ``scan`` to each text that matches the RE2 ``prefilter_pattern``; other texts get an empty list.

    The pattern must match every text for which ``scan`` would return results.
    """
    results: list[list] = [[]] * len(texts)
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter_pattern)
    ).to_pylist():
        results[row_idx] = scan(texts[row_idx].as_py())
    return results


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, assigned in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, plus each word's code and source row index, in order."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).to_numpy()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy()[is_nonempty].astype(np.int64),
        row_indices[is_nonempty],
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, max_rows: int
) -> Iterator[tuple[int, pa.Table]]:
    """Regroup batches into tables of at most ``max_rows`` consecutive rows with the same integer ``key``."""
    buffer, n_buffered, current_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        ):
            while start < stop:
                if buffer and (keys[start] != current_key or n_buffered == max_rows):
                    yield current_key, pa.Table.from_batches(buffer)
                    buffer, n_buffered = [], 0
                slice_length = min(stop - start, max_rows - n_buffered)
                buffer.append(batch.slice(start, slice_length))
                current_key = int(keys[start])
                n_buffered = n_buffered + slice_length
                start = start + slice_length
    if buffer:
        yield current_key, pa.Table.from_batches(buffer)
