"""Inspection reports in machine-readable JSON and human-readable Markdown.

Spark aggregates the release to a few metrics per column. Only those are collected to the driver and formatted here.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from kerbstone.functions.sql import literal, literals
from kerbstone.operators.profiling import BYTES_PER_MIB
from kerbstone.plans import figures
from kerbstone.preset import CASUALTIES, RELEASE_TABLES, VEHICLES
from kerbstone.release import Release
from kerbstone.session import map_concurrently
from kerbstone.sources.files import escape_glob
from kerbstone.sources.workspace import create_small_df

TABLES = tuple(spec.name for spec in RELEASE_TABLES)
METRICS_SCHEMA = "table_name string, metric string, metric_value bigint"

# JSON report fields that automated checks compare between runs.
CHECKED_MEMBERS = ("shapes", "ranges", "years_present", "contracts", "issues", "run")
_CHECKED_DEPTH = 3

# Markdown report layout.
TOP_VALUES_SHOWN = 6
MARKDOWN = """\
# Pre-merge Inspection Report

- Data root: `{data_root}`
- Rows × Cols: {shapes}

## Years present
{years}

## Range checks (out-of-bounds counts)
{ranges}

## Key integrity
- Collisions.collision_index unique: {unique}
- Vehicles duplicates on {vehicle_key}: {vehicles_dup}
- Casualties duplicates on {casualty_key}: {casualties_dup}
- Vehicles missing FK -> Collisions: {vehicles_missing_fk}
- Casualties missing FK -> Collisions: {casualties_missing_fk}
- Speed limits not in {allowed_speeds}: {speeds}
{misfits}
## Top categorical values (previews)
{top}

## Issues found
{issues}
"""

# Sections returned by ``read_markdown_report``, keyed by the first word of their heading.
_SECTIONS = {
    "#": "shapes",
    "Years": "years",
    "Range": "ranges",
    "Top": "top",
    "Issues": "issues",
}


@dataclass(frozen=True)
class Findings:
    """Collected inspection results. Their size scales with the column count, not the row count."""

    release: Release
    metrics: dict[tuple[str, str], int]
    years: dict[str, list[int]]
    top_values: Sequence[Row]
    columns: Sequence[Row] = ()
    examples: Sequence[Row] = ()

    @classmethod
    def gather(cls, release: Release, profile_columns: bool = True) -> "Findings":
        """Compute and collect the metrics for a raw release concurrently.

        Column profiles are the most expensive step and are not needed for the Markdown report.
        """
        queries = [
            figures.value_metrics,
            figures.key_metrics,
            figures.years_present,
            figures.category_previews,
        ]
        if profile_columns:
            queries += [figures.column_profiles, figures.column_examples]
        value_rows, key_rows, year_rows, *column_results = map_concurrently(
            release.spark, lambda query: query(release).collect(), queries
        )
        years = {
            spec.name: sorted(
                row.value for row in year_rows if row.table_name == spec.name
            )
            for spec in figures.tables_with_years(release)
        }
        metrics = {
            (table, metric): value for table, metric, value in value_rows + key_rows
        }
        metrics |= {(table, "years"): len(years.get(table, [])) for table in TABLES}
        return cls(release, metrics, years, *column_results)

    def summary(self) -> DataFrame:
        """Return one row per table and metric."""
        return create_small_df(
            self.release.spark,
            [(*key, value) for key, value in self.metrics.items()],
            METRICS_SCHEMA,
        )

    def issues(self) -> list[str]:
        """Return the key integrity issue messages in report order."""
        return [
            row.message for row in sorted(figures.find_issues(self.summary()).collect())
        ]

    def by_table(self, metric: str) -> dict[str, int]:
        """Return the value of ``metric`` for each table."""
        return {table: self.metrics[table, metric] for table in TABLES}


def build_report(
    findings: Findings, row_cap: int | None = None, samples: bool = False
) -> dict:
    """Build the content of both reports as a dict matching the JSON report's structure."""
    rules = findings.release.rules
    metrics = findings.metrics
    top_values = _collect_lists_by_column(
        findings.top_values, lambda row: [row.value_text, row.frequency]
    )
    return {
        "paths": dict(findings.release.paths),
        "shapes": {table: _shape(findings, table) for table in TABLES},
        "profiles": _collect_profiles(findings),
        "ranges": {
            rule.column: {
                **findings.by_table(f"range_{rule.column}"),
                "bounds": [rule.low, rule.high],
            }
            for rule in rules.ranges
        },
        "categories_top": {
            name: {table: top_values[table, name] for table in TABLES}
            for name in rules.categorical
        },
        "years_present": findings.years,
        **(
            {"misfit_cells": findings.release.misfits}
            if findings.release.misfits
            else {}
        ),
        "contracts": {
            "collisions_unique": metrics["Collisions", "surplus_rows"] == 0,
            "vehicles_dup": metrics["Vehicles", "duplicate_rows"],
            "casualties_dup": metrics["Casualties", "duplicate_rows"],
            "vehicles_missing_fk": metrics["Vehicles", "missing_fk"],
            "casualties_missing_fk": metrics["Casualties", "missing_fk"],
            "speed_limit_outside_allowed": findings.by_table("speed_not_allowed"),
        },
        "issues": findings.issues(),
        "run": {"nrows": row_cap, "emit_samples": samples},
    }


def _shape(findings: Findings, table: str) -> list[int]:
    return [findings.metrics[table, "rows"], findings.metrics[table, "columns"]]


def _collect_lists_by_column(
    rows: Iterable[Row], get_value: Callable[[Row], object]
) -> dict[tuple[str, str], list]:
    """Group values into one ordered list per column. Each row must start with table, column and rank."""
    values_by_column = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[:3]):
        values_by_column[row.table_name, row.column_name].append(get_value(row))
    return values_by_column


def _collect_profiles(findings: Findings) -> dict:
    examples = _collect_lists_by_column(findings.examples, lambda row: row.example)
    profiles = {}
    for spec in RELEASE_TABLES:
        column_order = findings.release[spec].columns
        rows = [row for row in findings.columns if row.table_name == spec.name]
        profiles[spec.name] = {
            "name": spec.name,
            "shape": _shape(findings, spec.name),
            "memory_mb": round(
                sum(row.memory_bytes for row in rows) / BYTES_PER_MIB, 2
            ),
            "columns": [
                {
                    "name": row.column_name,
                    "dtype": row.dtype,
                    "non_null": row.non_null,
                    "null_pct": (
                        None if row.null_pct is None else round(row.null_pct, 2)
                    ),
                    "nunique": row.nunique,
                    "examples": examples[spec.name, row.column_name],
                }
                for row in sorted(
                    rows, key=lambda row: column_order.index(row.column_name)
                )
            ],
        }
    return profiles


def render_json(report: dict) -> str:
    """Serialise the report to JSON, preserving null fields."""
    return json.dumps(report, indent=2, ensure_ascii=False) + "\n"


def render_markdown(report: dict, allowed_speeds: Iterable[int]) -> str:
    """Render the report as Markdown."""

    def format_by_table(values: dict) -> str:
        return ", ".join(f"{table}={values[table]}" for table in TABLES)

    def format_top_values(column: str, counts_by_table: dict) -> list[str]:
        formatted = {
            table: [
                f"{'NA' if value is None else value}×{count}"
                for value, count in pairs[:TOP_VALUES_SHOWN]
            ]
            for table, pairs in counts_by_table.items()
        }
        return [
            f"**{column}**",
            *(
                f"- {table}: {', '.join(pairs)}"
                for table, pairs in formatted.items()
                if pairs
            ),
        ]

    checks = report["contracts"]
    mismatch_lines = [
        f"- **{table}.{column}**: {mismatch_count}"
        for table, columns in report.get("misfit_cells", {}).items()
        for column, mismatch_count in columns.items()
        if mismatch_count
    ]
    sections = {
        "misfits": (
            ["", "## Cells that do not fit their type", *mismatch_lines, ""]
            if mismatch_lines
            else []
        ),
        "years": [
            f"- **{table}**: {', '.join(map(str, years))}"
            for table, years in report["years_present"].items()
        ],
        "ranges": [
            f"- **{name}** {rule['bounds']}: {format_by_table(rule)}"
            for name, rule in report["ranges"].items()
        ],
        "top": [
            line
            for item in report["categories_top"].items()
            for line in format_top_values(*item)
        ],
        "issues": [
            f"- {message}" for message in report["issues"] or ["None detected."]
        ],
    }
    return MARKDOWN.format(
        data_root=report["paths"].get("data_root", ""),
        shapes=format_by_table(
            {
                table: f"{rows:,}×{columns}"
                for table, (rows, columns) in report["shapes"].items()
            }
        ),
        unique="✅" if checks["collisions_unique"] else "❌",
        vehicle_key=list(VEHICLES.key),
        casualty_key=list(CASUALTIES.key),
        allowed_speeds=sorted(allowed_speeds),
        speeds=format_by_table(checks["speed_limit_outside_allowed"]),
        **checks,
        **{name: "\n".join(lines) for name, lines in sections.items()},
    )


def read_json_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON report and flatten its checked fields to one row per leaf value, for comparison or alerting.

    ``json_path`` is a dot-separated path of field names and zero-based array indices.
    """
    fields_df = spark.read.text(escape_glob(path), wholetext=True).selectExpr(
        "explode(cast(parse_json(value) AS map<string, variant>)) AS (json_path, node)"
    )
    nodes_df = fields_df.filter(f"json_path IN ({literals(CHECKED_MEMBERS)})")
    child_template = "named_struct('json_path', concat(json_path, '.', {}), 'node', {})"
    children_expr = f"""coalesce(
        transform(map_entries(try_cast(node AS map<string, variant>)), e -> {child_template.format("e.key", "e.value")}),
        transform(try_cast(node AS array<variant>), (item, i) -> {child_template.format("i", "item")}),
        array(struct(json_path, node)))"""
    for _ in range(_CHECKED_DEPTH):
        nodes_df = nodes_df.selectExpr(f"inline({children_expr})")
    return nodes_df.selectExpr("json_path", "string(node) AS json_value")


def read_markdown_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the metric lines of a Markdown report, each with its section and position within that section."""
    section_map = f"map_from_arrays(array({literals(_SECTIONS)}), array({literals(_SECTIONS.values())}))"
    is_metric = f"IF(section = 'shapes', startswith(line, {literal('- Rows × Cols')}), number > 0 AND line != '')"
    return (
        spark.read.text(escape_glob(path), lineSep="\n## ")
        .selectExpr(
            f"{section_map}[substring_index(value, ' ', 1)] AS section",
            r"split(value, '\n') AS lines",
        )
        .filter("section IS NOT NULL")
        .selectExpr(
            "section",
            f"posexplode(filter(lines, (line, number) -> {is_metric})) AS (place, line_text)",
        )
        .selectExpr("section", "place + 1L AS position", "line_text")
    )
