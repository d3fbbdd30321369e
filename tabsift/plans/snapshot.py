"""The property snapshot: single-family homes enriched with their latest transaction and lookup descriptions."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.operators.joins import many_to_many_join
from tabsift.operators.latest import get_latest_rows
from tabsift.operators.latest_store import LatestRowStore
from tabsift.operators.lookups import code_coverage, decode
from tabsift.operators.missing import nan_to_null
from tabsift.plans import catalog
from tabsift.plans.workspace import Workspace
from tabsift.runtime import create_small_dataframe
from tabsift.sources.csv import read_through_cache

# Snapshot filters: the land use type and the inclusive cutoff date for a parcel's latest transaction.
SINGLE_FAMILY = "Single Family Residential"
CUTOFF_DATE = date(2017, 12, 31)
SNAPSHOT_FILE = "property_snapshot.csv"

DECODED_COLUMNS = [output_column for _, output_column in catalog.CODE_TABLES.values()]
SNAPSHOT_SCHEMA = ", ".join(
    [
        catalog.PROPERTY_SCHEMA,
        "logerror double, transactiondate date",
        *(f"{name} string" for name in DECODED_COLUMNS),
    ]
)

# Exclusion reasons in evaluation order, followed by the outcome for records that pass every filter.
FUNNEL_OUTCOMES = (
    "no_transaction",
    "other_land_use",
    "after_cutoff",
    "no_coordinates",
    "kept",
)


def make_snapshot_builder(
    spark: SparkSession, data_dir: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that maps parcels' latest transactions to snapshot rows, one per record and transaction."""
    properties_df = catalog.read_properties(spark, data_dir)
    lookups = {table.name: table for table in catalog.read_code_tables(spark, data_dir)}
    # Only land use is needed for filtering. Decode the other codes after the join has reduced the row count.
    geocoded_df = decode(
        properties_df.filter(_has_coordinates()), [lookups.pop(catalog.LAND_USE)]
    )
    single_family_df = geocoded_df.filter(F.col("property_type") == SINGLE_FAMILY)

    def build_snapshot(latest_df: DataFrame) -> DataFrame:
        transactions_df = latest_df.filter(
            F.col("transactiondate") <= CUTOFF_DATE
        ).select("parcelid", "logerror", "transactiondate")
        enriched_df = decode(
            many_to_many_join(
                single_family_df, transactions_df, "parcelid", is_selective=True
            ),
            list(lookups.values()),
        )
        return nan_to_null(
            enriched_df.select(
                *properties_df.columns, "logerror", "transactiondate", *DECODED_COLUMNS
            )
        )

    return build_snapshot


def compute_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the snapshot from the source tables, bypassing the CSV cache."""
    transactions_df = catalog.read_transactions(spark, data_dir).select(
        "parcelid", "logerror", "transactiondate"
    )
    return make_snapshot_builder(spark, data_dir)(
        get_latest_rows(
            transactions_df, "parcelid", "transactiondate", not_after=CUTOFF_DATE
        )
    )


def property_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_name: str = SNAPSHOT_FILE,
) -> DataFrame:
    """Return single-family properties with their latest transaction and lookup descriptions, cached as CSV.

    Every record of a parcel is joined to every transaction on the parcel's latest date. Records
    without coordinates and parcels with any transaction after the cutoff are excluded. If
    ``<out_dir>/<file_name>`` exists, it is read instead of the source tables.
    """
    root = Workspace.of(spark, "property_snapshot", out_dir).root
    return read_through_cache(
        spark,
        lambda: compute_snapshot(spark, data_dir),
        root,
        file_name,
        SNAPSHOT_SCHEMA,
    )


def snapshot_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count property records by outcome: the first snapshot filter that excludes them, or ``kept``.

    ``joined_rows`` is the size of the join of records to latest transactions, computed without materialising it.
    """
    transactions_df = (
        catalog.read_transactions(spark, data_dir)
        .select("parcelid", "transactiondate")
        .dropna()
    )
    latest_df = (
        transactions_df.groupBy("parcelid", "transactiondate")
        .count()
        .groupBy("parcelid")
        .agg(
            F.max("transactiondate").alias("latest_date"),
            F.max_by("count", "transactiondate").alias("sales"),
        )
    )
    properties_df = catalog.read_properties(spark, data_dir).select(
        "parcelid", "propertylandusetypeid", "latitude", "longitude"
    )
    is_single_family = F.col("property_type").eqNullSafe(SINGLE_FAMILY)
    # Pre-aggregate by parcel so there are at most four rows per join key.
    parcels_df = (
        decode(
            properties_df, [catalog.read_code_table(spark, data_dir, catalog.LAND_USE)]
        )
        .groupBy(
            "parcelid",
            is_single_family.alias("is_home"),
            _has_coordinates().alias("located"),
        )
        .agg(F.count("*").alias("records"))
        .join(latest_df, "parcelid", "left")
    )
    outcome = (
        F.when(F.isnull("latest_date"), "no_transaction")
        .when(~F.col("is_home"), "other_land_use")
        .when(F.col("latest_date") > CUTOFF_DATE, "after_cutoff")
        .when(~F.col("located"), "no_coordinates")
        .otherwise("kept")
    )
    counts_df = parcels_df.groupBy(outcome.alias("outcome")).agg(
        F.sum("records").alias("record_count"),
        F.count_distinct("parcelid").alias("parcel_count"),
        F.sum(F.col("records") * F.col("sales")).alias("joined_rows"),
    )
    return (
        create_small_dataframe(spark, zip(FUNNEL_OUTCOMES), "outcome string")
        .join(counts_df, "outcome", "left")
        .fillna(0)
    )


def lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven lookup descriptions for every property record, regardless of land use."""
    enriched_df = decode(
        catalog.read_properties(spark, data_dir),
        catalog.read_code_tables(spark, data_dir),
    )
    return enriched_df.select("id", "parcelid", *DECODED_COLUMNS)


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the lookup tables against the properties and report matched, unknown and unused codes."""
    return code_coverage(
        catalog.read_properties(spark, data_dir),
        catalog.read_code_tables(spark, data_dir),
    )


def snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    arrived_since: date = date(2017, 10, 1),
) -> DataFrame:
    """Incrementally merge new transactions into the stored snapshot and report the changes per record.

    The first run initialises the snapshot from transactions loaded before ``arrived_since``. Every run then
    merges the transactions loaded since the snapshot's high-water mark as a single batch.
    """
    snapshot_dir = Workspace.of(spark, "snapshot_merge", out_dir).path("snapshot")
    store = LatestRowStore(
        spark,
        snapshot_dir,
        "parcelid",
        "transactiondate",
        make_snapshot_builder(spark, data_dir),
    )
    transactions_df = catalog.read_transactions(spark, data_dir)

    def is_loaded_before(timestamp: str) -> Column:
        return F.col("loaded_at") < F.lit(timestamp).cast("timestamp_ntz")

    # Each batch is identified by its high-water mark, the exclusive upper bound on loaded_at.
    if (batch_start := store.last_delivery()) is None:
        batch_start = arrived_since.isoformat()
        store.merge(transactions_df.filter(is_loaded_before(batch_start)), batch_start)
    incremental_df = transactions_df.filter(~is_loaded_before(batch_start))
    batch_end = incremental_df.selectExpr(
        "STRING(max(loaded_at) + INTERVAL 1 MICROSECOND)"
    ).collect()[0][0]
    if batch_end is not None:
        store.merge(incremental_df.filter(is_loaded_before(batch_end)), batch_end)
    return _diff_snapshots(store.read(after_delivery=batch_start), store.read())


def _diff_snapshots(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    def aggregate_by_id(snapshot_df: DataFrame, suffix: str) -> DataFrame:
        return snapshot_df.groupBy("id").agg(
            F.count("*").alias(f"rows_{suffix}"),
            F.max("transactiondate").alias(f"date_{suffix}"),
        )

    joined_df = aggregate_by_id(before_df, "before").join(
        aggregate_by_id(after_df, "after"), "id", "full"
    )
    filled_df = joined_df.fillna(0, ["rows_before", "rows_after"])
    change_kind = (
        F.when(F.col("rows_before") == 0, "inserted")
        .when(F.col("rows_after") == 0, "deleted")
        .when(
            F.expr("rows_before != rows_after OR date_before != date_after"), "updated"
        )
        .otherwise("unchanged")
    )
    return filled_df.select(
        "id",
        change_kind.alias("change_kind"),
        "rows_before",
        "rows_after",
        "date_before",
        "date_after",
    )


def _has_coordinates() -> Column:
    return (
        F.isnotnull("latitude")
        & F.isnotnull("longitude")
        & ~F.isnan("latitude")
        & ~F.isnan("longitude")
    )
