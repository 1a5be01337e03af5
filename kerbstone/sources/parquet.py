"""Read and write Parquet tables in a data directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kerbstone.rules import TableSpec
from kerbstone.sources.files import Folder, escape_glob
from kerbstone.sources.workspace import new_temp_path

# Temporary directories created in the innermost active ``working_tables_removed`` block, if any.
_WORKING_FOLDERS: ContextVar[list[str]] = ContextVar("working_folders")


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name.lower()}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(spec.schema).parquet(
        escape_glob(table_path(data_dir, spec.name))
    )


def publish_table(
    df: DataFrame, out_dir: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a table, overwriting any existing one, and return a DataFrame that reads it back.

    Without ``out_dir``, it is written to a new directory under ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = table_path(out_dir or new_temp_path(spark), name)
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    written_df = spark.read.schema(df.schema).parquet(escape_glob(path))
    return written_df.select(*df.columns) if partition_by else written_df


def materialise(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a temporary Parquet table in the checkpoint directory.

    Unlike a checkpoint, the result supports column pruning and gives Spark accurate size statistics.
    """
    temp_dir = new_temp_path(df.sparkSession)
    _WORKING_FOLDERS.get([]).append(temp_dir)
    return publish_table(df, temp_dir, "working")


@contextmanager
def working_tables_removed(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the temporary tables materialised in this block. Write out results before it ends."""
    temp_dirs: list[str] = []
    token = _WORKING_FOLDERS.set(temp_dirs)
    try:
        yield
    finally:
        _WORKING_FOLDERS.reset(token)
        for temp_dir in temp_dirs:
            Folder(spark, temp_dir).remove()


def materialise_with_metrics(
    df: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, *tuple[float, ...]]:
    """Return the result of ``materialise``, then the given SQL aggregates (default: row count), with nulls as zero.

    Metrics are computed from the stored columns, or from the file footers for a count. An ``Observation`` would avoid
    that small job, but in Spark 4.1 it leaves the session unable to serialise any MLlib model with a training summary.
    """
    materialised_df = materialise(df)
    (metrics,) = materialised_df.selectExpr(*metric_exprs or ["count(*)"]).collect()
    return materialised_df, *(metric or 0 for metric in metrics)
