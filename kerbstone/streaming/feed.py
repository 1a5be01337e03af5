"""Streaming jobs that clean the update feed and merge it into the collision table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kerbstone.operators.dedupe import first_per_key
from kerbstone.operators.joins import materialise_and_lookup
from kerbstone.preset import COLLISIONS, ROAD_RULES, UPDATES
from kerbstone.rules import Rules
from kerbstone.sources.files import Folder, escape_glob
from kerbstone.sources.parquet import materialise
from kerbstone.sources.versioned import KeyedTable
from kerbstone.sources.workspace import create_small_df
from kerbstone.streaming.job import StreamJob
from kerbstone.updates.merge import CollisionStore, clean_updates


class CleanUpdates(StreamJob):
    """Append cleaned updates to ``clean_updates``, and misplaced ones to ``quarantine/misplaced_updates``.

    Withdrawals and replays are dropped. A stored table of update IDs detects replays however late they arrive.
    Each batch writes to its own partition, which is overwritten on retry.
    """

    CLEAN = "clean_updates"
    MISPLACED = "quarantine/misplaced_updates"

    def __init__(self, updates: DataFrame, out_dir: str, rules: Rules = ROAD_RULES):
        cleaned = clean_updates(updates.filter("NOT withdrawn"), rules)
        super().__init__(
            cleaned.select("update_id", "changed_at", *COLLISIONS.columns, "misplaced"),
            out_dir,
        )
        self._seen = KeyedTable(self.spark, f"{out_dir}/seen_updates", UPDATES.key)
        self._seen.declare(StructType.fromDDL("update_id bigint, batch_id bigint"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = materialise(first_per_key(batch, UPDATES.key, "changed_at"))
        replays = self._seen.matching(deduplicated).filter(f"batch_id < {batch_id}")
        new_updates = materialise_and_lookup(
            deduplicated, replays, UPDATES.key, "left_anti", spread_by=UPDATES.key
        )
        for name, condition in {
            self.CLEAN: "NOT misplaced",
            self.MISPLACED: "misplaced",
        }.items():
            output_df = new_updates.filter(condition).drop("misplaced")
            output_df.write.parquet(
                f"{self.out_dir}/{name}/batch={batch_id}", mode="overwrite"
            )
        self._seen.upsert(
            new_updates.selectExpr("update_id", f"{batch_id}L AS batch_id"), batch_id
        )

    def result(self) -> DataFrame:
        return self._read(self.CLEAN)

    def misplaced(self) -> DataFrame:
        """Return the updates quarantined so far."""
        return self._read(self.MISPLACED)

    def _read(self, name: str) -> DataFrame:
        schema = self.stream.drop("misplaced").schema
        if not Folder(self.spark, self.out_dir).exists(name):
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(escape_glob(f"{self.out_dir}/{name}"))
            .drop("batch")
        )


class MergeUpdates(StreamJob):
    """Merge corrections and withdrawals into the clean collision table, regardless of arrival order."""

    def __init__(
        self,
        updates: DataFrame,
        raw_collisions: DataFrame,
        out_dir: str,
        rules: Rules = ROAD_RULES,
    ):
        super().__init__(updates, out_dir)
        self.store = CollisionStore(self.spark, out_dir, rules)
        self.store.start(raw_collisions)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.store.merge(batch)

    def result(self) -> DataFrame:
        return self.store.read()
