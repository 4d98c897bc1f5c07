"""The table that models are trained on and that their scores come back in."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from muster.functions.values import explode_records
from muster.workspace import materialize

INPUTS_COLUMN = "inputs"

# Tasks work on blocks of this many rows, which keeps the arrays of many fits within the processor's cache.
BLOCK_ROWS = 4096

# A tree has a fixed cost per block, and a fold model scores only its own share of one. Blocks to score are therefore
# larger: this many rows, or fewer if they would hold more values than that.
_MAX_SCORING_BLOCK_ROWS = 1 << 18
_MAX_SCORING_BLOCK_VALUES = 1 << 24


@dataclass(frozen=True)
class Examples:
    """Rows with an id, a 0/1 label (null if unlabelled), fold columns, and all inputs in one array column.

    The array's entries are named in ``inputs``. Scores use the same layout, so that they can feed a second model.
    Scores that only models read may be packed: the column then holds the bytes of the doubles, and SQL cannot read it.
    """

    frame: DataFrame
    inputs: tuple[Hashable, ...]
    row_id: str
    label: str

    @classmethod
    def of(
        cls, frame: DataFrame, inputs: Sequence[str], *, row_id: str, label: str
    ) -> Examples:
        """Gather the ``inputs`` columns, which must not be null, and carry all others along."""
        carried = [name for name in frame.columns if name not in inputs]
        gathered = array(*inputs).cast("array<double>").alias(INPUTS_COLUMN)
        return cls(frame.select(*carried, gathered), tuple(inputs), row_id, label)

    @property
    def carried(self) -> list[str]:
        return [name for name in self.frame.columns if name != INPUTS_COLUMN]

    @property
    def labelled(self) -> DataFrame:
        return self.frame.filter(col(self.label).isNotNull())

    def column(self, name: Hashable) -> Column:
        return expr(f"{INPUTS_COLUMN}[{self.inputs.index(name)}]")

    def named(self, columns: Mapping[str, Hashable]) -> DataFrame:
        """The rows with some of the inputs as columns of their own, under the given names."""
        return self.frame.withColumns(
            {name: self.column(entry) for name, entry in columns.items()}
        )

    def long(self, name: str, value: str) -> DataFrame:
        """One row per row and input, with the input's name and value."""
        return self.frame.select(
            *self.carried,
            explode_records(
                {name: key, value: self.column(key)} for key in self.inputs
            ),
        )

    def with_frame(self, frame: DataFrame) -> Examples:
        return replace(self, frame=frame)

    def stored(self) -> Examples:
        return self.with_frame(materialize(self.frame))

    def require_both_classes(self) -> Examples:
        if tuple(self.frame.agg(F.min(self.label), F.max(self.label)).first()) != (
            0,
            1,
        ):
            raise ValueError(
                f"The training rows must hold both values of {self.label}."
            )
        return self


def iter_blocks(
    batches: Iterator[pa.RecordBatch], size: int = BLOCK_ROWS
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Join or cut a task's batches into blocks of ``size`` rows, each with its inputs as an array of inputs by rows."""
    for block in _rebatch(batches, size):
        yield block, decode_inputs(block[INPUTS_COLUMN])


def decode_inputs(column: pa.Array) -> np.ndarray:
    """The values in a column of inputs, packed or not, as inputs by rows."""
    if isinstance(column, pa.BinaryArray | pa.LargeBinaryArray):
        _, offsets, content = column.buffers()
        start = np.frombuffer(
            offsets,
            np.int32 if column.type == pa.binary() else np.int64,
            column.offset + 1,
        )[-1]
        values = np.frombuffer(content.slice(start, column.total_values_length))
    else:
        values = column.flatten().to_numpy()
    return values.reshape(len(column), -1).T.copy()


def encode_inputs(x: np.ndarray, packed: bool) -> pa.Array:
    """The inverse of ``from_column``."""
    values = x.T.ravel()
    offsets = np.arange(0, x.size + 1, len(x), dtype=np.int32)
    if packed:
        return pa.Array.from_buffers(
            pa.binary(), x.shape[1], [None, *map(pa.py_buffer, (8 * offsets, values))]
        )
    return pa.ListArray.from_arrays(offsets, values)


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    parts, room = [], size
    for batch in batches:
        while batch.num_rows >= room:
            block = pa.concat_batches([*parts, batch.slice(0, room)])
            batch, parts, room = batch.slice(room), [], size
            yield block
        if batch.num_rows:
            parts.append(batch)
            room -= batch.num_rows
    if parts:
        yield pa.concat_batches(parts)


def get_scoring_block_rows(n_values: int) -> int:
    """The size of a block to score, if a row comes with ``n_values`` inputs and results."""
    return max(
        BLOCK_ROWS, min(_MAX_SCORING_BLOCK_ROWS, _MAX_SCORING_BLOCK_VALUES // n_values)
    )
