"""Data quality checks that run on delivered files before any column is cast."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.deliveries.parsing import (
    ACCEPTED,
    EXPECTED_COLUMNS,
    KEY_COMPLETE,
    Deliveries,
    deduplicate_headers,
)
from kerbstone.functions.csv_text import MISSING_MARKERS
from kerbstone.functions.sql import literals, literal_at
from kerbstone.functions.values import infer_narrowest_type, parse_number
from kerbstone.operators.reshape import aggregate, derive_columns, union_all
from kerbstone.preset import RELEASE_TABLES, ROAD_RULES, TEXT_IDENTIFIERS
from kerbstone.rules import Rules
from kerbstone.sources.workspace import create_small_df


def compare_headers(deliveries: Deliveries) -> DataFrame:
    """Report each selected file's missing and extra columns, and whether it has all key columns."""
    headers = derive_columns(deliveries.headers(), names="coalesce(names, array())")
    return headers.selectExpr(
        "delivery",
        "table_name",
        "file_id",
        "bigint(array_size(names)) AS column_count",
        f"array_join(sort_array(array_except({EXPECTED_COLUMNS}, names)), ',') AS missing_columns",
        f"array_join(sort_array(array_except(names, {EXPECTED_COLUMNS})), ',') AS extra_columns",
        f"{KEY_COMPLETE} AS key_complete",
    )


def infer_file_types(deliveries: Deliveries) -> DataFrame:
    """Infer the narrowest type that fits all values, per selected file and column. Identifiers remain strings."""
    headers = deduplicate_headers(deliveries.headers())
    cells = (
        deliveries.records(headers)
        .selectExpr(
            "file_id", f"posexplode(IF({ACCEPTED}, fields, NULL)) AS (place, cell)"
        )
        .filter(f"cell NOT IN ({literals(MISSING_MARKERS)})")
    )
    column_stats = aggregate(
        cells,
        ["file_id", "place"],
        narrowest=infer_narrowest_type("cell"),
        non_null="count(*)",
    )
    columns = headers.selectExpr("file_id", "posexplode(names) AS (place, column_name)")
    keep_as_string = (
        f"narrowest IS NULL OR column_name IN ({literals(TEXT_IDENTIFIERS)})"
    )
    return columns.join(column_stats, ["file_id", "place"], "left").selectExpr(
        "file_id",
        "place + 1L AS position",
        "column_name",
        f"IF({keep_as_string}, 'string', narrowest) AS inferred_type",
        "coalesce(non_null, 0) AS non_null",
    )


def check_text_cells(deliveries: Deliveries, rules: Rules = ROAD_RULES) -> DataFrame:
    """Count numeric cells, rule violations and unparsable cells per table and rule."""
    checks = [*rules.ranges, rules.speeds]
    columns = [rule.column for rule in checks]
    records = deliveries.bound_records(
        deliveries.headers(), f"array({literals(columns)})", "table_name"
    )
    cells = (
        records.selectExpr("table_name", "posexplode_outer(cells) AS (rule_no, cell)")
        .filter("cell IS NOT NULL")
        .selectExpr(
            "table_name", "rule_no", "cell", f"{parse_number('cell')} AS number"
        )
    )
    branches = [
        f"WHEN {rule_no} THEN {rule.on('number').violated({'number': 'double'})}"
        for rule_no, rule in enumerate(checks)
    ]
    table_rule_pairs = create_small_df(
        records.sparkSession,
        [
            (spec.name, rule_no)
            for spec in RELEASE_TABLES
            for rule_no in range(len(checks))
        ],
        "table_name string, rule_no int",
    )
    return aggregate(
        union_all([cells, table_rule_pairs]),
        ["table_name", "rule_no"],
        numbers="count(number)",
        violations=f"count_if(CASE rule_no {' '.join(branches)} END)",
        unparsable="count(cell) - count(number)",
    ).selectExpr(
        "table_name",
        f"{literal_at(columns, 'rule_no')} AS column_name",
        "numbers",
        "violations",
        "unparsable",
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered file's header with its table's columns and key."""
    return compare_headers(Deliveries.from_parquet(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each delivered file's columns from all of their values."""
    return infer_file_types(Deliveries.from_parquet(spark, data_dir))


def csv_text_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the range and speed rules to raw string cells, tolerating non-numeric values."""
    return check_text_cells(Deliveries.from_parquet(spark, data_dir))
