"""Detect typos in vehicle records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    length,
    levenshtein,
    struct,
    transform,
)

from forecourt.operators.dedup import assign_canonical_id
from forecourt.operators.graph import connected_components
from forecourt.operators.pairs import find_one_substitution_pairs
from forecourt.operators.sizes import materialize_if_needed
from forecourt.plans.warehouse import Warehouse

VIN_LENGTH = 17

# Matches placeholders entered for an unknown VIN: a single repeated character, or text with no digits.
PLACEHOLDER_VIN_PATTERN = r"(?s)^(?:(.)\1*|[^0-9]*)\z"

# Columns that match across duplicates of a vehicle, but rarely across different vehicles with a reused or similar VIN.
VEHICLE_IDENTITY_COLUMNS = ("acquisition_date", "model_year", "mileage")


def vin_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find VIN pairs that differ by one character (likely duplicates), with the lowest vehicle id for each VIN."""
    vins = (
        Warehouse(spark, data_dir)["raw_vehicles"]
        .groupBy("vin")
        .agg(F.min("vehicle_id").alias("vehicle_id"))
    )
    pairs = find_one_substitution_pairs(vins, "vin", VIN_LENGTH)
    return pairs.select("vin_a", "vin_b", "differs_at", "vehicle_id_a", "vehicle_id_b")


def vehicle_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate vehicles that staging missed because of a VIN typo or a spelling variant.

    Records are linked if they match on `VEHICLE_IDENTITY_COLUMNS` (null-safe) and have non-placeholder VINs that
    differ by at most one character. Returns each linked vehicle with its cluster's lowest id and size.
    """
    vehicles = Warehouse(spark, data_dir)["stg_vehicles"].filter(
        length("vin") == VIN_LENGTH
    )
    valid_vehicles = vehicles.filter(~col("vin").rlike(PLACEHOLDER_VIN_PATTERN))
    profiles = materialize_if_needed(
        valid_vehicles.select(
            "vehicle_id", "vin", struct(*VEHICLE_IDENTITY_COLUMNS).alias("facts")
        )
    )
    records = materialize_if_needed(
        assign_canonical_id(profiles, ["vin", "facts"], "vehicle_id", out="first_id")
    )
    same_vin_edges = records.filter("vehicle_id != first_id").select(
        "vehicle_id", "first_id"
    )
    canonical_records = records.filter("vehicle_id = first_id")
    near_vin_edges = find_one_substitution_pairs(
        canonical_records, "vin", VIN_LENGTH, ["facts"]
    ).select("vehicle_id_a", "vehicle_id_b")
    return connected_components(same_vin_edges.union(near_vin_edges)).toDF(
        "vehicle_id", "cluster_id", "cluster_size"
    )


def suggest_spellings(
    df: DataFrame, column: str, min_frequency: float, max_edits: int
) -> DataFrame:
    """Return each rare value's `count`, closest frequent value (`suggestion`) and edit `distance`, or nulls if none.

    At most 1 / `min_frequency` values can be frequent, so they are sent to every task as one small array.
    """
    counts = df.filter(col(column) != "").groupBy(column).count()
    is_frequent = col("count") / counts.agg(F.sum("count")).scalar() >= min_frequency
    frequent_values = counts.filter(is_frequent).agg(
        collect_list(struct(column, "count"))
    )
    candidates = transform(
        "trusted",
        lambda candidate: struct(
            levenshtein(column, candidate[column]).alias("distance"),
            (-candidate["count"]).alias("rarity"),
            candidate[column].alias("suggestion"),
        ),
    )
    closest = array_min(
        F.filter(candidates, lambda candidate: candidate["distance"] <= max_edits)
    )
    rare_values = counts.filter(~is_frequent).withColumn(
        "trusted", frequent_values.scalar()
    )
    return rare_values.withColumn("closest", closest).select(
        column, "count", "closest.suggestion", "closest.distance"
    )


def make_spelling_repairs(
    spark: SparkSession, data_dir: str, min_frequency: float = 0.02, max_edits: int = 2
) -> DataFrame:
    """Suggest a spelling correction for each rare vehicle make that remains after cleaning."""
    suggestions = suggest_spellings(
        Warehouse(spark, data_dir)["stg_vehicles"], "make", min_frequency, max_edits
    )
    return suggestions.toDF("make", "vehicle_count", "suggested_make", "edit_distance")
