"""Inspect, clean, enrich and analyse police records of road collisions."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kerbstone.catalog import QUERIES
from kerbstone.config import parse_rules
from kerbstone.deliveries.build import build_deliveries
from kerbstone.deliveries.folders import scan_deliveries
from kerbstone.deliveries.store import DeliveryStore
from kerbstone.functions.csv_text import MISSING_MARKERS
from kerbstone.plans.build import BuildRefused, build_release
from kerbstone.plans.figures import find_issues, key_metrics
from kerbstone.plans.inspection import inspect_release
from kerbstone.plans.workflow import STAGES, Workflow
from kerbstone.preset import CASUALTIES, COLLISIONS, ROAD_RULES, UPDATES, VEHICLES
from kerbstone.quality.validation import SchemaMismatch, validate_outputs
from kerbstone.release import MissingLink, Release
from kerbstone.rules import Rules, TableSpec
from kerbstone.session import build_session
from kerbstone.sources.csv_files import CsvFormat
from kerbstone.sources.csv_records import MalformedCsv
from kerbstone.sources.locate import MissingTables
from kerbstone.sources.parquet import publish_table, read_table, working_tables_removed
from kerbstone.streaming.arrivals import EnrichCasualties, VehicleParity
from kerbstone.streaming.feed import CleanUpdates, MergeUpdates
from kerbstone.streaming.job import read_file_stream
from kerbstone.streaming.monitors import DailyCounts, HotspotCells, QualityMonitor

log = logging.getLogger(__name__)

OK, CHECK_FAILED, BAD_INPUT = 0, 1, 2
MAX_DISPLAY_ROWS = 50

# Each streaming job with the tables that arrive and the tables at rest, in the order of its arguments.
STREAM_JOBS = {
    "clean-updates": (CleanUpdates, [UPDATES], []),
    "merge-updates": (MergeUpdates, [UPDATES], [COLLISIONS]),
    "enrich-casualties": (EnrichCasualties, [CASUALTIES], [COLLISIONS, VEHICLES]),
    "count-parity": (VehicleParity, [COLLISIONS, VEHICLES], []),
    "daily-counts": (DailyCounts, [UPDATES], []),
    "quality-monitor": (QualityMonitor, [UPDATES], []),
    "hotspot-cells": (HotspotCells, [UPDATES], []),
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("kerbstone").setLevel(logging.INFO)
    spark = spark or build_session(options.master)
    with working_tables_removed(spark) if options.clean_up else nullcontext():
        try:
            return options.command(spark, options)
        except BuildRefused as refusal:
            log.error("%s", refusal)
            _show(refusal.offenders)
            return CHECK_FAILED
        except (MalformedCsv, MissingTables, MissingLink, SchemaMismatch) as problem:
            log.error("%s", problem)
            return BAD_INPUT


def _inspect(spark: SparkSession, options: Namespace) -> int:
    """Check and profile a raw release, and write the reports."""
    release = _release(spark, options, rows_needed=options.nrows)
    findings = inspect_release(
        release, options.out, row_cap=options.nrows, samples=options.emit_samples
    )
    _show(findings.summary())
    return CHECK_FAILED if options.fail_on_issues and findings.issues() else OK


def _gate(spark: SparkSession, options: Namespace) -> int:
    """List the key-integrity issues of a raw release."""
    issues = sorted(find_issues(key_metrics(_release(spark, options))).collect())
    print("\n".join(issue.message for issue in issues) or "No issues")
    return CHECK_FAILED if options.fail_on_issues and issues else OK


def _build(spark: SparkSession, options: Namespace) -> int:
    """Clean, deduplicate and enrich a raw release, and write the three processed tables."""
    return _show(
        build_release(
            _release(spark, options),
            options.out,
            refuse_null_keys=options.refuse_null_keys,
        )
    )


def _workflow(spark: SparkSession, options: Namespace) -> int:
    """Profile and build a release, resuming where an earlier run stopped."""
    workflow = Workflow(_release(spark, options), options.out)
    workflow.run(options.until)
    return _show(workflow.status())


def _validate(spark: SparkSession, options: Namespace) -> int:
    """Validate the processed tables of an output folder."""
    report = validate_outputs(spark, options.out, options.rules, options.all_columns)
    _show(report)
    return (
        CHECK_FAILED
        if options.fail_on_issues and not report.filter("NOT passed").isEmpty()
        else OK
    )


def _convert(spark: SparkSession, options: Namespace) -> int:
    """Store a raw release as typed Parquet tables, uncleaned, for the queries to read."""
    _release(spark, options).save(options.target)
    return OK


def _deliveries(spark: SparkSession, options: Namespace) -> int:
    """Build every folder below the data folder as a delivery of its own."""
    return _show(
        build_deliveries(
            scan_deliveries(spark, options.data), options.out, options.rules
        )
    )


def _append(spark: SparkSession, options: Namespace) -> int:
    """Add the folders below DELIVERIES that are new to a store, which starts from the release in the data folder."""
    store = DeliveryStore(spark, options.out, options.rules)
    if not store.exists():
        store.start(_release(spark, options))
    store.load(scan_deliveries(spark, options.deliveries))
    return _show(store.summary())


def _query(spark: SparkSession, options: Namespace) -> int:
    """Run a named query on a folder of Parquet tables, and store its result."""
    query = QUERIES[options.name]
    writes_outputs = "out_dir" in inspect.signature(query).parameters
    result = (
        query(spark, options.data, out_dir=options.out)
        if writes_outputs
        else query(spark, options.data)
    )
    return _show(publish_table(result, options.out, f"results/{options.name}"))


def _stream(spark: SparkSession, options: Namespace) -> int:
    """Run a streaming job on the Parquet files that arrive in INBOX/TABLE."""
    job_type, arriving, at_rest = STREAM_JOBS[options.name]

    def stream(spec: TableSpec) -> DataFrame:
        return read_file_stream(
            spark, f"{options.inbox}/{spec.name.lower()}", spec, options.files_per_batch
        )

    stored = [read_table(spark, options.data, spec) for spec in at_rest]
    job = job_type(*map(stream, arriving), *stored, options.out, options.rules)
    job.start(options.interval).awaitTermination()
    return _show(job.result())


def _release(
    spark: SparkSession, options: Namespace, rows_needed: int | None = None
) -> Release:
    csv = CsvFormat(
        missing_markers=() if options.keep_markers else MISSING_MARKERS,
        infer_types=options.infer_types,
        rows_needed=rows_needed,
    )
    return Release.open(spark, options.data, csv, options.rules)


def _rules_file(path: str) -> Rules:
    try:
        return parse_rules(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as problem:
        raise argparse.ArgumentTypeError(str(problem)) from problem


def _show(result: DataFrame) -> int:
    result.show(MAX_DISPLAY_ROWS, truncate=80)
    return OK


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbstone", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    parser.add_argument(
        "--clean-up",
        action="store_true",
        help="remove this run's working tables at its end",
    )
    parser.set_defaults(rules=ROAD_RULES)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    data, out, rules, csv, strict = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument(
        "--data", default="data/raw", help="input folder (default: %(default)s)"
    )
    out.add_argument(
        "--out", default="data/processed", help="output folder (default: %(default)s)"
    )
    rules.add_argument(
        "--rules",
        type=_rules_file,
        default=ROAD_RULES,
        help="TOML file that changes the preset rules",
    )
    csv.add_argument(
        "--infer-types",
        action="store_true",
        help="type columns by their values, not by the schema",
    )
    csv.add_argument(
        "--keep-markers", action="store_true", help="read NA, null and the like as text"
    )
    strict.add_argument(
        "--fail-on-issues",
        action="store_true",
        help="exit with status 1 if a check fails",
    )

    def command(
        run: Callable[[SparkSession, Namespace], int], *shared: argparse.ArgumentParser
    ):
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            parents=shared,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(command=run)
        return added

    inspection = command(_inspect, data, out, rules, csv, strict)
    inspection.add_argument(
        "--nrows", type=int, help="look only at the first rows of each table"
    )
    inspection.add_argument(
        "--emit-samples",
        action="store_true",
        help="also write each table's first rows as CSV",
    )
    command(_gate, data, rules, csv, strict)
    build = command(_build, data, out, rules, csv)
    build.add_argument(
        "--refuse-null-keys",
        action="store_true",
        help="refuse children without a collision key",
    )
    command(_workflow, data, out, rules, csv).add_argument(
        "--until", choices=STAGES, help="stop after this stage"
    )
    validation = command(_validate, out, rules, strict)
    validation.add_argument(
        "--all-columns",
        action="store_true",
        help="require the optional declared columns too",
    )
    command(_convert, data, csv).add_argument(
        "target", help="folder for the Parquet tables"
    )
    command(_deliveries, data, out, rules)
    command(_append, data, out, rules, csv).add_argument(
        "deliveries", help="folder with one subfolder per delivery"
    )

    query = command(_query, data, out)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    purposes = (
        f"  {name}: {run.__doc__.splitlines()[0]}" for name, run in QUERIES.items()
    )
    query.epilog = "\n".join(purposes).replace("%", "%%")

    stream = command(_stream, data, out, rules)
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument("inbox", help="folder with one subfolder per arriving table")
    stream.add_argument(
        "--interval",
        help='keep running, and look for files this often, such as "1 minute"',
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files that one batch takes"
    )
    return parser
