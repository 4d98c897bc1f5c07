"""Storage helpers for intermediate tables and job output.

Intermediate tables are written to the shared directory set by ``spark.checkpoint.dir``. They therefore survive
executor loss, and a retried task re-reads a file instead of recomputing its lineage.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_DEFAULT_ROW_GROUP_BYTES = 128 << 20

# Cap the rows per row group in scratch tables, so that read parallelism can exceed write parallelism.
_SCRATCH_ROW_GROUP_ROWS = 1 << 17

# Name prefixes expected in an output directory: data files, prediction sets, and Spark metadata and staging files.
_RESULT_ENTRY_PREFIXES = ("part-", "set=", "_", ".spark-staging-", ".part-", "._")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="muster-"))
    return sc.getCheckpointDir()


def _get_file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_file_system(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_file_system(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def spread(frame: DataFrame, id_column: str) -> DataFrame:
    """Repartition a small table across all cores. Parquet splits only by row group, and it may have just one."""
    spark = frame.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    files = frame.inputFiles()
    if (
        len(files) >= n_cores
        or sum(_get_file_size(spark, file) for file in files)
        >= n_cores * _DEFAULT_ROW_GROUP_BYTES
    ):
        return frame
    return frame.repartition(n_cores, id_column)


def _get_file_size(spark: SparkSession, uri: str) -> int:
    file_system, hadoop_path = _get_file_system(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def _write_scratch(frame: DataFrame) -> tuple[DataFrame, str]:
    spark = frame.sparkSession
    path = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    frame.write.option(
        "parquet.block.row.count.limit", _SCRATCH_ROW_GROUP_ROWS
    ).parquet(path)
    return spark.read.schema(frame.schema).parquet(path), path


def materialize(frame: DataFrame) -> DataFrame:
    """Truncate the lineage of ``frame`` by writing it to a scratch table that is deleted on application exit."""
    materialized_df, scratch_path = _write_scratch(frame)
    file_system, hadoop_path = _get_file_system(frame.sparkSession, scratch_path)
    file_system.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def briefly_materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on context exit. Use for large tables not read afterwards."""
    materialized_df, scratch_path = _write_scratch(frame)
    try:
        yield materialized_df
    finally:
        remove_owned_folder(frame.sparkSession, scratch_path)


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created in this run."""
    file_system, hadoop_path = _get_file_system(spark, path)
    file_system.delete(hadoop_path, True)


def safe_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` contains anything other than previous job output."""
    unexpected_entries = [
        name
        for name in list_child_names(frame.sparkSession, path)
        if not name.startswith(_RESULT_ENTRY_PREFIXES)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]}, which is not part of an earlier result."
        )
    # Restarts rely on the _SUCCESS marker, which some clusters disable.
    return frame.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    safe_overwrite_writer(frame, path).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


@dataclass(frozen=True)
class Output:
    """A job's output directory. The job writes to named subpaths and leaves other contents untouched."""

    folder: str

    @classmethod
    def of(cls, spark: SparkSession, output_dir: str | None, job_name: str) -> Output:
        """Use ``output_dir``, defaulting to a new subdirectory of the shared checkpoint directory."""
        return cls(
            str(
                output_dir
                or f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
            ).rstrip("/")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def child(self, name: str) -> Output:
        return Output(self.path(name))

    def table(self, name: str, frame: DataFrame) -> DataFrame:
        """Overwrite the output table ``name`` and return a DataFrame that reads it back."""
        return write_table(frame, self.path(name))
