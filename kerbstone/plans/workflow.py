"""Resumable inspection and build workflow that skips finished stages on restart."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators.reshape import aggregate, union_with_label
from kerbstone.plans.figures import column_profiles
from kerbstone.plans.inspection import PROFILE_CSV, read_profile, write_profile
from kerbstone.plans.processed import OUTPUT_NAMES, write_processed
from kerbstone.preset import RELEASE_TABLES
from kerbstone.release import Release
from kerbstone.sources.files import Folder, escape_glob
from kerbstone.sources.journal import Journal
from kerbstone.sources.workspace import new_temp_path, create_small_df

log = logging.getLogger(__name__)

PROFILE_STAGE = "columns_profile_csv"
_TABLE_STAGES = {name: spec for spec, name in OUTPUT_NAMES.items()}

# Stage names mapped to their output paths, in execution order.
STAGES = {PROFILE_STAGE: PROFILE_CSV} | {
    name: f"{name}.parquet" for name in _TABLE_STAGES
}

_STATUS_SCHEMA = "stage_no bigint, finished_in_run bigint, row_count bigint"


class Workflow:
    """Run and track the stages for one release in one output folder.

    The journal records a stage as started before its output is modified, and as finished once the write completes.
    A stage is skipped only if it is recorded as finished, its output exists, and input files and rules are unchanged.
    """

    def __init__(self, release: Release, out_dir: str):
        self._release = release
        self._folder = Folder(release.spark, out_dir)
        self._journal = Journal(self._folder)

    def run(self, until: str | None = None) -> list[str]:
        """Run the unfinished stages, stopping after ``until`` if given, and return the names of the stages run."""
        requested = (
            list(STAGES)[: list(STAGES).index(until) + 1] if until else list(STAGES)
        )
        finished = self.finished()
        run_metadata = {
            "run": (self._journal.latest() or {"run": 0})["run"] + 1,
            "inputs": self._inputs(),
        }
        self._journal.append(run_metadata)
        pending = [stage for stage in requested if stage not in finished]
        for stage in pending:
            self._journal.append({**run_metadata, "stage": stage, "finished": False})
            self._write(stage)
            self._journal.append({**run_metadata, "stage": stage, "finished": True})
            log.info("Run %d finished %s", run_metadata["run"], stage)
        return pending

    def finished(self) -> dict[str, int]:
        """Map each finished stage to the number of the run that completed it."""
        fingerprint = self._inputs()
        latest_entries = {
            entry["stage"]: entry
            for entry in self._journal.entries()
            if "stage" in entry
        }
        return {
            stage: entry["run"]
            for stage, entry in latest_entries.items()
            if entry["finished"]
            and entry["inputs"] == fingerprint
            and self._folder.exists(STAGES[stage])
        }

    def status(self) -> DataFrame:
        """Return one row per stage with the run that finished it and its output row count, both null if unfinished."""
        finished = self.finished()

        def get_stage_status(stage_no: int, stage: str) -> DataFrame:
            if stage not in finished:
                return create_small_df(
                    self._release.spark, [(stage_no, None, None)], _STATUS_SCHEMA
                )
            literal_exprs = {
                "stage_no": f"{stage_no}L",
                "finished_in_run": f"{finished[stage]}L",
            }
            return aggregate(
                self._read(stage), [], **literal_exprs, row_count="count(*)"
            )

        return union_with_label(
            {
                stage: get_stage_status(stage_no, stage)
                for stage_no, stage in enumerate(STAGES, 1)
            },
            "stage",
        )

    def _write(self, stage: str) -> None:
        if stage == PROFILE_STAGE:
            write_profile(column_profiles(self._release), self._folder)
        else:
            write_processed(self._release, _TABLE_STAGES[stage], self._folder.path)

    def _read(self, stage: str) -> DataFrame:
        if stage == PROFILE_STAGE:
            return read_profile(self._release.spark, self._folder)
        return self._release.spark.read.parquet(
            escape_glob(self._folder / STAGES[stage])
        )

    def _inputs(self) -> str:
        paths = [self._release.paths.get(spec.name.lower()) for spec in RELEASE_TABLES]
        files = [Folder(self._release.spark, path) for path in paths if path]
        input_metadata = [
            (file.path, file.size(), file.modified()) for file in files
        ], self._release.rules
        return hashlib.sha256(repr(input_metadata).encode()).hexdigest()


def inspect_then_build_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a restart: stop the workflow halfway, resume it, run it again and return each stage's status."""
    out_dir = out_dir or new_temp_path(spark)
    release = Release.open(spark, data_dir)
    for until in ("collisions_clean", None, None):
        Workflow(release, out_dir).run(until)
    return Workflow(release, out_dir).status()
