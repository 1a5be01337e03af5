"""Inspection job: validate and profile a raw release before merging, and write the reports."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.sql import quoted
from kerbstone.operators.cleaning import data_columns, nullify_sentinels
from kerbstone.operators.ordering import head, approx_head
from kerbstone.plans.figures import column_profiles
from kerbstone.plans.reports import (
    Findings,
    render_json,
    render_markdown,
    read_json_report,
    read_markdown_report,
    build_report,
)
from kerbstone.preset import ROAD_RULES
from kerbstone.release import Release
from kerbstone.rules import ROW_ORDER, Rules, TableSpec
from kerbstone.sources.csv_files import CsvFormat, read_csv_file, write_csv_file
from kerbstone.sources.files import Folder
from kerbstone.sources.workspace import new_temp_path, create_small_df

log = logging.getLogger(__name__)

SAMPLE_ROWS = 1000

# Inspection output paths, relative to the output folder.
PROFILE_CSV = "_profile/columns_profile.csv"
JSON_REPORT = "_profile/premerge_profile.json"
MARKDOWN_REPORT = "_profile/premerge_profile.md"
SAMPLE_CSV = "_profile/samples/{table}_sample_{rows}.csv"

PROFILE_SCHEMA = (
    "table_name string, column_name string, dtype string, non_null bigint, null_pct double, nunique bigint, "
    "memory_bytes bigint"
)


def write_profile(profile_df: DataFrame, folder: Folder) -> DataFrame:
    """Write the combined column profiles to a single sorted CSV file and read them back."""
    renamed_df = profile_df.withColumnsRenamed(
        {"table_name": "table", "column_name": "column"}
    )
    write_csv_file(renamed_df, folder, PROFILE_CSV, order=["table", "column"])
    return read_profile(profile_df.sparkSession, folder)


def read_profile(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read the column profiles from an output folder."""
    return read_csv_file(spark, folder / PROFILE_CSV, PROFILE_SCHEMA)


def write_samples(
    release: Release, folder: Folder, sample_size: int = SAMPLE_ROWS
) -> Release:
    """Write each table's first rows to CSV, with sentinel values replaced by null, and read them back."""

    def write_sample(spec: TableSpec, df: DataFrame) -> DataFrame:
        path = SAMPLE_CSV.format(table=spec.name.lower(), rows=sample_size)
        sample_df = nullify_sentinels(
            approx_head(df, sample_size).orderBy(ROW_ORDER).limit(sample_size),
            release.rules,
        )
        write_csv_file(sample_df, folder, path, order=[ROW_ORDER], omit=[ROW_ORDER])
        stored_df = read_csv_file(
            release.spark, folder / path, sample_df.drop(ROW_ORDER).schema
        )
        return stored_df.selectExpr(
            f"monotonically_increasing_id() + 1 AS {ROW_ORDER}", "*"
        )

    return release.map(write_sample)


def inspect_release(
    release: Release, out_dir: str, *, row_cap: int | None = None, samples: bool = False
) -> Findings:
    """Inspect a raw release and write the reports, overwriting existing ones. Findings never fail the run.

    ``row_cap`` limits each table to its first rows independently, so child rows whose collision falls beyond the
    limit count as orphans.
    """
    folder = Folder(release.spark, out_dir)
    if row_cap is not None:
        release = release.map(
            lambda _, df: head(df, row_cap) if df.count() > row_cap else df
        )
    findings = Findings.gather(release)
    if samples:
        row_counts = (
            write_samples(release, folder)
            .stack(lambda _, df: df.groupBy().count())
            .collect()
        )
        findings = replace(
            findings,
            metrics=findings.metrics
            | {(table, "sample_rows"): n for table, n in row_counts},
        )

    report = build_report(findings, row_cap, samples)
    write_profile(
        create_small_df(release.spark, findings.columns, PROFILE_SCHEMA), folder
    )
    folder.write_text(JSON_REPORT, render_json(report))
    folder.write_text(
        MARKDOWN_REPORT, render_markdown(report, release.rules.speeds.allowed)
    )
    log.info("Wrote %s with %d issues", folder / MARKDOWN_REPORT, len(report["issues"]))
    return findings


def run_inspection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    row_cap: int | None = None,
    samples: bool = False,
    csv: CsvFormat = CsvFormat(),
    rules: Rules = ROAD_RULES,
) -> Findings:
    """Find the three CSV files under ``data_dir``, inspect them and write the reports to ``out_dir``."""
    release = Release.from_csv(
        spark, data_dir, replace(csv, rows_needed=row_cap), rules
    )
    return inspect_release(release, out_dir, row_cap=row_cap, samples=samples)


def columns_profile_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile every column of the raw tables and write the statistics to CSV for comparison over time."""
    folder = Folder(spark, out_dir or new_temp_path(spark))
    return write_profile(column_profiles(Release.from_parquet(spark, data_dir)), folder)


def profile_json_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the inspection report as JSON and return the values used by automated checks."""
    folder = Folder(spark, out_dir or new_temp_path(spark))
    findings = Findings.gather(Release.from_parquet(spark, data_dir))
    folder.write_text(JSON_REPORT, render_json(build_report(findings)))
    return read_json_report(spark, folder / JSON_REPORT)


def profile_markdown_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the inspection report as Markdown and return its metric lines."""
    folder = Folder(spark, out_dir or new_temp_path(spark))
    release = Release.from_parquet(spark, data_dir)
    report = build_report(Findings.gather(release, profile_columns=False))
    folder.write_text(
        MARKDOWN_REPORT, render_markdown(report, release.rules.speeds.allowed)
    )
    return read_markdown_report(spark, folder / MARKDOWN_REPORT)


def sample_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each table's first 1,000 rows to CSV and return the null count and string length of each row read back."""

    def compute_row_metrics(_: TableSpec, df: DataFrame) -> DataFrame:
        null_exprs = [f"bigint({quoted(name)} IS NULL)" for name in data_columns(df)]
        length_exprs = [
            f"coalesce(length({quoted(name)}), 0L)"
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        return df.selectExpr(
            f"{ROW_ORDER} AS position",
            "collision_index",
            f"{' + '.join(null_exprs)} AS null_cells",
            f"{' + '.join(length_exprs)} AS text_chars",
        )

    folder = Folder(spark, out_dir or new_temp_path(spark))
    return write_samples(Release.from_parquet(spark, data_dir), folder).stack(
        compute_row_metrics
    )
