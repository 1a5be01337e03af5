"""Base classes and helpers for streaming jobs: a file source, checkpointing and a stored result."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbstone.operators.reshape import aggregate, derive_columns
from kerbstone.rules import TableSpec
from kerbstone.session import default_settings
from kerbstone.sources.parquet import materialise, working_tables_removed
from kerbstone.sources.versioned import KeyedTable

# Replays and late rows can arrive at any time, so state never expires. RocksDB keeps it off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and its subdirectories, using the table's schema."""
    options = {"recursiveFileLookup": True} | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return spark.readStream.schema(spec.schema).options(**options).parquet(input_dir)


class StreamJob(ABC):
    """Base class for jobs that incrementally update a result in ``out_dir`` from a stream.

    Spark's checkpoint tracks the next batch to process, and ``apply`` is idempotent when a batch is replayed.
    A job recreated on the same directory therefore resumes without losing or duplicating rows.
    """

    output_mode = "append"

    def __init__(self, stream: DataFrame, out_dir: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.out_dir = out_dir

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored result."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``; without one, process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run)
            .trigger(**trigger)
        )
        with default_settings(self.spark, STATE_SETTINGS):
            return writer.start(
                checkpointLocation=f"{self.out_dir}/_checkpoints/{type(self).__name__}"
            )

    def _run(self, batch: DataFrame, batch_id: int) -> None:
        with working_tables_removed(self.spark):
            self.apply(batch, batch_id)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start().awaitTermination()
        return self.result()


class RunningTotals(StreamJob):
    """Maintain running totals per key in a keyed table, from the output of ``deduplicate_stream``.

    Each row of ``partials`` is a partial aggregate, and ``merge_exprs`` maps each column to the SQL aggregate that
    combines it. A batch reads and writes only the affected keys, and is skipped if it has already been applied.
    """

    output_mode = "update"

    def __init__(
        self,
        partials: DataFrame,
        out_dir: str,
        name: str,
        keys: Sequence[str],
        merge_exprs: Mapping[str, str],
    ):
        super().__init__(partials.select(*keys, *merge_exprs), out_dir)
        self._merges = merge_exprs
        self.table = KeyedTable(self.spark, f"{out_dir}/{name}", keys)
        self.table.declare(self.stream.schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_totals = materialise(aggregate(batch, self.table.keys, **self._merges))
        if not self.table.has_batch(batch_id):
            combined = self.table.matching(batch_totals).unionByName(batch_totals)
            self.table.upsert(
                aggregate(combined, self.table.keys, **self._merges), batch_id
            )
        self.after_adding(batch_totals, batch_id)

    def after_adding(self, batch_totals: DataFrame, batch_id: int) -> None:
        """Hook for updating results derived from the totals, for the keys affected by a batch."""

    def result(self) -> DataFrame:
        return self.table.read()


def build_conditional_counts(
    stream: DataFrame, conditions: Mapping[str, str]
) -> tuple[DataFrame, dict[str, str]]:
    """Build the ``RunningTotals`` partial aggregates and merge expressions to count rows matching each SQL condition."""
    partials = derive_columns(
        stream,
        **{name: f"IF({condition}, 1L, 0L)" for name, condition in conditions.items()},
    )
    return partials, {name: f"sum({name})" for name in conditions}
