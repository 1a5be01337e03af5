"""A data release: the collision, vehicle and casualty tables, and the rules that apply to them."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators.cleaning import nullify_sentinels
from kerbstone.operators.reshape import union_with_label
from kerbstone.preset import (
    CASUALTIES,
    COLLISIONS,
    RELEASE_TABLES,
    ROAD_RULES,
    TEXT_IDENTIFIERS,
    VEHICLES,
)
from kerbstone.rules import Rules, TableSpec
from kerbstone.session import CODEGEN_LIMIT_SETTINGS, default_settings, map_concurrently
from kerbstone.sources.csv_files import CsvFormat, CsvTable, parse_csv
from kerbstone.sources.files import Folder, escape_glob
from kerbstone.sources.locate import locate_tables
from kerbstone.sources.parquet import read_table, table_path
from kerbstone.sources.workspace import create_small_df

TableTransform = Callable[[TableSpec, DataFrame], DataFrame]


class MissingLink(ValueError):
    """Raised when a table is missing the collision join key."""


@dataclass(frozen=True)
class Release:
    """Related DataFrames keyed by table spec, each with a ``source_row`` column.

    A job only needs to load the tables that it reads. ``paths`` records their source paths. For CSV input,
    ``misfits`` counts the values that do not match the declared type, by table and column, and ``unnumbered``
    lists the tables whose ``source_row`` was generated from each row's position in the file.
    """

    tables: Mapping[TableSpec, DataFrame]
    rules: Rules = ROAD_RULES
    paths: Mapping[str, str] = field(default_factory=dict)
    misfits: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    unnumbered: Collection[TableSpec] = ()

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        data_dir: str,
        *specs: TableSpec,
        rules: Rules = ROAD_RULES,
    ) -> Self:
        """Read the given raw tables (all by default) from Parquet, with their declared columns."""
        tables = {
            spec: read_table(spark, data_dir, spec) for spec in specs or RELEASE_TABLES
        }
        return cls(
            tables,
            rules,
            _build_source_paths(
                data_dir,
                {spec.name: table_path(data_dir, spec.name) for spec in tables},
            ),
        )

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        data_dir: str,
        csv: CsvFormat = CsvFormat(),
        rules: Rules = ROAD_RULES,
    ) -> Self:
        """Find the raw CSV files recursively and parse them once. Raises an error listing any missing files."""
        paths = locate_tables(spark, data_dir, [spec.name for spec in RELEASE_TABLES])

        def parse_table(spec: TableSpec) -> tuple[TableSpec, CsvTable]:
            return spec, parse_csv(
                spark, paths[spec.name], spec.columns, csv, TEXT_IDENTIFIERS, spec.key
            )

        with default_settings(spark, CODEGEN_LIMIT_SETTINGS):
            parsed = map_concurrently(spark, parse_table, RELEASE_TABLES)
        return cls(
            {spec: table.rows for spec, table in parsed},
            rules,
            _build_source_paths(data_dir, paths),
            {spec.name: table.misfits for spec, table in parsed},
            [spec for spec, table in parsed if not table.numbered],
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        csv: CsvFormat = CsvFormat(),
        rules: Rules = ROAD_RULES,
    ) -> Self:
        """Read the raw tables with all their source columns, from Parquet if present and otherwise from CSV."""
        paths = {spec.name: table_path(data_dir, spec.name) for spec in RELEASE_TABLES}
        if not Folder(spark, paths[COLLISIONS.name]).exists():
            return cls.from_csv(spark, data_dir, csv, rules)
        release = cls.assemble(
            spark, lambda spec: spark.read.parquet(escape_glob(paths[spec.name])), rules
        )
        return replace(release, paths=_build_source_paths(data_dir, paths))

    @classmethod
    def assemble(
        cls,
        spark: SparkSession,
        build: Callable[[TableSpec], DataFrame],
        rules: Rules = ROAD_RULES,
    ) -> Self:
        """Create a release by building its three tables concurrently."""
        return cls(
            dict(
                zip(
                    RELEASE_TABLES,
                    map_concurrently(spark, build, RELEASE_TABLES),
                    strict=True,
                )
            ),
            rules,
        )

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        return self.tables[spec]

    @property
    def collisions(self) -> DataFrame:
        """The collisions table, with one row per collision report."""
        return self[COLLISIONS]

    @property
    def vehicles(self) -> DataFrame:
        """The vehicles table, with one row per vehicle in a collision."""
        return self[VEHICLES]

    @property
    def casualties(self) -> DataFrame:
        """The casualties table, with one row per injured person."""
        return self[CASUALTIES]

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return next(iter(self.tables.values())).sparkSession

    def only(self, specs: Sequence[TableSpec]) -> Self:
        """Return a release containing only the given tables."""
        return replace(self, tables={spec: self[spec] for spec in specs})

    def map(self, transform: TableTransform) -> Self:
        """Return a release with ``transform`` applied to each table. Any Spark jobs it triggers run concurrently."""
        results = map_concurrently(
            self.spark, lambda spec: transform(spec, self[spec]), self.tables
        )
        return replace(self, tables=dict(zip(self.tables, results, strict=True)))

    def stack(self, transform: TableTransform) -> DataFrame:
        """Apply ``transform`` to each table and union the results, labelled with a ``table_name`` column."""
        return union_with_label(
            {spec.name: df for spec, df in self.map(transform).tables.items()}
        )

    def without_sentinels(self) -> Self:
        """Return a release with sentinel values and NaN replaced by null."""
        return replace(
            self,
            tables={
                spec: nullify_sentinels(df, self.rules)
                for spec, df in self.tables.items()
            },
        )

    def require_link(self) -> None:
        """Raise ``MissingLink`` if any table is missing the collision join key."""
        (join_key,) = COLLISIONS.key
        if tables_without_key := [
            spec.name for spec, df in self.tables.items() if join_key not in df.columns
        ]:
            raise MissingLink(
                f"No {join_key} column in {', '.join(tables_without_key)}"
            )

    def save(self, data_dir: str) -> None:
        """Write the tables unchanged, in the layout that ``from_parquet`` reads. Fails if a table already exists."""
        paths = {spec: table_path(data_dir, spec.name) for spec in self.tables}
        map_concurrently(
            self.spark, lambda spec: self[spec].write.parquet(paths[spec]), paths
        )

    def row_counts(self) -> dict[str, int]:
        """Return row counts by table name."""
        return dict(
            map_concurrently(
                self.spark, lambda spec: (spec.name, self[spec].count()), self.tables
            )
        )

    def misfit_cells(self) -> DataFrame:
        """Return the type mismatch counts in ``misfits``, with one row per table and column."""
        rows = [
            (table, *column_count)
            for table, counts in self.misfits.items()
            for column_count in counts.items()
        ]
        return create_small_df(
            self.spark,
            rows,
            "table_name string, column_name string, misfit_cells bigint",
        )


def _build_source_paths(
    data_dir: str, table_paths: Mapping[str, str]
) -> dict[str, str]:
    return {"data_root": data_dir} | {
        name.lower(): path for name, path in table_paths.items()
    }
