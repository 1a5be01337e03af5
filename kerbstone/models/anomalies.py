"""Anomaly detection for vehicle records whose values are individually valid but implausible in combination."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.sql import any_of, literal_at, explode_rows
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.ordering import with_global_rank
from kerbstone.operators.reshape import aggregate, derive_columns
from kerbstone.plans.processed import clean_child_table
from kerbstone.preset import ROAD_RULES, VEHICLES
from kerbstone.rules import ROW_ORDER, Rules
from kerbstone.sources.parquet import read_table
from kerbstone.sources.workspace import checkpoint_df

# Binning expression for each compared column. Engine capacity is binned on a log2 scale.
BANDS = {
    "vehicle_type": "vehicle_type",
    "engine_capacity_cc": "floor(log2(engine_capacity_cc + 1))",
    "age_of_driver": "age_of_driver div 8",
    "age_of_vehicle": "age_of_vehicle div 8",
}

# Flag a record if any pair of its values is at least 2^5 times rarer than expected under independence.
MIN_SURPRISE_BITS = 5.0


def rank_anomalies(
    vehicles: DataFrame, rules: Rules = ROAD_RULES, min_bits: float = MIN_SURPRISE_BITS
) -> DataFrame:
    """Rank cleaned vehicle records that pass all range rules by how rarely their values co-occur.

    A pair of bands is anomalous if it occurs far less often than their marginal frequencies predict. This flags
    a bicycle with an engine, but not a value that is merely rare. ``surprise_bits`` is the negative pointwise
    mutual information of the record's most anomalous pair, ``oddest_pair``.
    """
    dtypes = dict(vehicles.dtypes)
    output_cols = [ROW_ORDER, *VEHICLES.key, *BANDS]
    band_exprs = {f"{name}_band": expr for name, expr in BANDS.items()}
    in_range = vehicles.filter(
        f"NOT {any_of(rule.violated(dtypes) for rule in rules.ranges)}"
    )
    binned = checkpoint_df(derive_columns(in_range.select(*output_cols), **band_exprs))
    profiles = aggregate(binned, list(band_exprs), size="count(*)")
    anomalous_profiles = _score_profiles(profiles, list(band_exprs)).filter(
        f"surprise_bits >= {min_bits}"
    )
    anomalies = lookup_join(binned, anomalous_profiles, list(band_exprs), "inner").drop(
        *band_exprs
    )
    return with_global_rank(
        anomalies, [F.desc("surprise_bits"), ROW_ORDER], "unusual_rank"
    )


def _score_profiles(profiles: DataFrame, band_cols: list[str]) -> DataFrame:
    pairs = [(str(i), a, b) for i, (a, b) in enumerate(combinations(band_cols, 2))]
    exploded = profiles.selectExpr(
        "*", explode_rows(pairs, "pair_no", "a", "b")
    ).dropna(subset=["a", "b"])
    total, count_a, count_b, joint_count = (
        f"double(sum(size) OVER (PARTITION BY pair_no{extra_keys}))"
        for extra_keys in ("", ", a", ", b", ", a, b")
    )
    scored = derive_columns(
        exploded, bits=f"-log2({total} * {joint_count} / ({count_a} * {count_b}))"
    )
    pair_names = [f"{a} and {b}" for a, b in combinations(BANDS, 2)]
    top_pair = literal_at(pair_names, "max(struct(bits, pair_no)).pair_no")
    return aggregate(scored, band_cols, oddest_pair=top_pair, surprise_bits="max(bits)")


def unusual_vehicle_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicle records whose values pass every range rule but are implausible in combination."""
    return rank_anomalies(
        clean_child_table(read_table(spark, data_dir, VEHICLES), VEHICLES)
    )
