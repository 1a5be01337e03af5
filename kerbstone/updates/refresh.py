"""Incrementally refresh the enriched vehicles table from collision updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.sql import any_of, identifiers
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.reshape import derive_columns
from kerbstone.plans.processed import read_enriched_vehicles
from kerbstone.preset import COLLISIONS, ROAD_RULES, UPDATES, VEHICLES
from kerbstone.rules import ROW_ORDER
from kerbstone.sources.parquet import read_table
from kerbstone.sources.versioned import KeyedTable
from kerbstone.sources.workspace import new_temp_path
from kerbstone.updates.merge import get_latest_updates


def resolve_context_column_names(
    enriched: DataFrame, context_columns: Sequence[str]
) -> dict[str, str]:
    """Map each context column to its name in the enriched table, which may have a ``_y`` join suffix."""
    return {
        name: f"{name}_y" if f"{name}_y" in enriched.columns else name
        for name in context_columns
    }


def refresh_context(
    table: KeyedTable,
    latest_updates: DataFrame,
    context_columns: Sequence[str] = ROAD_RULES.context,
) -> DataFrame:
    """Upsert and return the enriched rows whose context columns are changed by the latest updates.

    Rows of a deleted collision are kept with null context columns. When processing updates in batches, pass the
    result of ``CollisionStore.merge`` so that an older, late-arriving update is not applied.
    """
    enriched = table.read()
    column_mapping = resolve_context_column_names(enriched, context_columns)
    new_context = latest_updates.selectExpr(
        *COLLISIONS.key,
        f"IF(removed, NULL, struct({identifiers(context_columns)})) AS _fresh",
    )
    stale = lookup_join(enriched, new_context, COLLISIONS.key, "inner").filter(
        any_of(
            f"NOT {target} <=> _fresh.{source}"
            for source, target in column_mapping.items()
        )
    )
    return table.upsert(
        derive_columns(
            stale,
            **{target: f"_fresh.{source}" for source, target in column_mapping.items()},
        ).drop("_fresh")
    )


def refresh_enriched_vehicles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propagate collision updates to the enriched vehicles table and return the changed rows."""
    table = KeyedTable(
        spark, f"{out_dir or new_temp_path(spark)}/vehicles_current", [ROW_ORDER]
    )
    if not table.exists():
        table.replace(read_enriched_vehicles(spark, data_dir))
    changed = refresh_context(
        table, get_latest_updates(read_table(spark, data_dir, UPDATES))
    )
    return changed.select(
        ROW_ORDER,
        *VEHICLES.key,
        *resolve_context_column_names(changed, ROAD_RULES.context).values(),
    )
