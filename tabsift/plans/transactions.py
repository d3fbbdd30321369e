"""Jobs that process transactions and their price estimate error (``logerror``)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.values import all_finite, finite_or_null
from tabsift.operators import joins
from tabsift.operators.bloom import MAX_FILTER_BYTES
from tabsift.operators.latest import (
    group_max,
    get_latest_rows,
    get_latest_values,
    mark_preferred,
)
from tabsift.operators.missing import nan_to_null
from tabsift.operators.outliers import (
    IQR_MULTIPLIER,
    drop_outliers,
    with_upper_outlier_distances,
)
from tabsift.operators.quantiles import summarize_numbers
from tabsift.operators.running_distinct import RunningDistinct
from tabsift.operators.running_profile import RunningProfile
from tabsift.operators.sketches import approx_fences, approx_quartiles_by
from tabsift.operators.splitting import DEFAULT_SEED, EXPLORATION_SPLIT, assign_splits
from tabsift.plans import catalog
from tabsift.plans.workspace import Workspace
from tabsift.runtime import create_small_dataframe
from tabsift.sources.bucketed import BucketedTables

PERCENTILES = (0, 1, 25, 50, 75, 99, 100)
AREA_RANK_ERROR = 0.01


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact, interpolated quantiles of ``logerror``, a high-cardinality column."""
    probabilities = [pct / 100 for pct in PERCENTILES]
    summary = summarize_numbers(
        catalog.read_transactions(spark, data_dir), "logerror", probabilities
    )["logerror"]
    rows = [
        (pct, summary.quantiles[p], summary.count)
        for pct, p in zip(PERCENTILES, probabilities, strict=True)
    ]
    return create_small_dataframe(
        spark, rows, "percent_point int, quantile_value double, value_count bigint"
    )


def iqr_filter(
    spark: SparkSession, data_dir: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the transactions whose ``logerror`` is strictly within the IQR fences."""
    return drop_outliers(
        catalog.read_transactions(spark, data_dir), "logerror", multiplier
    )


def upper_outlier_distance(
    spark: SparkSession, data_dir: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return every transaction with the amount by which its ``logerror`` exceeds the upper IQR fence."""
    return with_upper_outlier_distances(
        nan_to_null(catalog.read_transactions(spark, data_dir)), "logerror", multiplier
    )


def approx_iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each transaction's ``logerror`` is within IQR fences computed from approximate quartiles."""
    transactions = catalog.read_transactions(spark, data_dir)
    fences = approx_fences(transactions, "logerror")
    return nan_to_null(transactions).withColumns(
        {
            "q1": F.lit(fences.q1).cast("double"),
            "q3": F.lit(fences.q3).cast("double"),
            "kept": fences.contain("logerror").eqNullSafe(True),
        }
    )


def approx_error_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ``logerror`` quartiles, grouped by the ZIP code in each parcel's latest record."""
    zip_lookup = get_latest_values(
        catalog.read_properties(spark, data_dir), "parcelid", "id", "regionidzip"
    ).dropna()
    errors = (
        catalog.read_transactions(spark, data_dir)
        .select("parcelid", "logerror")
        .filter(all_finite(["logerror"]))
    )
    errors_with_zip = joins.lookup_join(errors, zip_lookup, "parcelid")
    quartiles = approx_quartiles_by(
        errors_with_zip, "regionidzip", "logerror", AREA_RANK_ERROR
    )
    return quartiles.withColumnsRenamed(
        {"min_value": "min_logerror", "max_value": "max_logerror"}
    )


def latest_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest transaction date for each parcel."""
    return group_max(
        catalog.read_transactions(spark, data_dir), "parcelid", "transactiondate"
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's transactions on its latest date, including ties, and flag the last one loaded as chosen."""
    latest = get_latest_rows(
        catalog.read_transactions(spark, data_dir), "parcelid", "transactiondate"
    )
    candidates = nan_to_null(
        latest.select("parcelid", "transactiondate", "logerror", "loaded_at")
    )
    return mark_preferred(candidates, "parcelid", ["loaded_at", "logerror"])


def attach_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the per-parcel property and transaction aggregates with a full outer join."""
    aggregates = _compute_parcel_aggregates(spark, data_dir)
    return joins.join_one_to_one(
        *aggregates.values(), "parcelid", sides=tuple(aggregates)
    )


def parcel_feature_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    renew: Sequence[str] = (),
    deliveries: Sequence[str] = (),
) -> DataFrame:
    """Enrich every transaction with its parcel's aggregates, using co-bucketed tables to avoid a shuffle.

    The first run writes the 'transactions' table and the 'properties' and 'predictions' aggregates. Later
    runs reuse them, rebuilding only those named in ``renew``. Rebuilding 'transactions' rebuilds all tables.

    ``deliveries`` lists the Parquet paths of additional transaction batches. Each is appended exactly once,
    however often it is passed, and is joined to the stored parcel aggregates.
    """
    aggregates = _compute_parcel_aggregates(spark, data_dir)
    if unknown_tables := sorted(set(renew) - {"transactions", *aggregates}):
        raise ValueError(f"There are no stored tables called {unknown_tables}")
    store = BucketedTables(
        spark, Workspace.of(spark, "parcel_feature_store", out_dir).folder
    )
    if not store.has_rows() or "transactions" in renew:
        store.store_rows(
            nan_to_null(catalog.read_transactions(spark, data_dir)), "parcelid"
        )
    for path in deliveries:
        store.append_rows(path, nan_to_null(spark.read.parquet(path)))
    for name, aggregate_df in aggregates.items():
        if name in renew or name not in store.attachments():
            store.store_attachment(name, aggregate_df)
    return store.attach(list(aggregates))


def delinquent_sales(
    spark: SparkSession, data_dir: str, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return every transaction of a tax-delinquent parcel, once per property record flagged as delinquent.

    These parcels are a small fraction of the total, but their number grows with the tables. A Bloom filter of
    at most ``max_filter_bytes`` prunes other parcels' transactions before the shuffle.
    """
    delinquent = catalog.read_properties(spark, data_dir).filter(
        "taxdelinquencyflag = 'Y'"
    )
    records = delinquent.select(
        "parcelid", "id", "fips", "taxvaluedollarcnt", "taxamount"
    )
    return nan_to_null(
        joins.bloom_join(
            catalog.read_transactions(spark, data_dir),
            records,
            "parcelid",
            max_filter_bytes,
        )
    )


def split_three_way(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Reproducibly split transactions, which have no primary key, into train, validation and test sets of exact sizes."""
    return assign_splits(
        nan_to_null(catalog.read_transactions(spark, data_dir)),
        scheme=EXPLORATION_SPLIT,
        seed=seed,
    )


def profile_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reload_months: Sequence[str] = (),
) -> DataFrame:
    """Incrementally update a cumulative ``logerror`` profile from a stored summary per load month.

    A rerun reads only the last stored month, which may have been incomplete, and the months after it.
    List any earlier month that has changed in ``reload_months`` (e.g. 2017-03) to overwrite its summary.
    """
    profile = RunningProfile(
        spark, Workspace.of(spark, "profile_merge", out_dir).path("summaries")
    )
    profile.load(
        _read_incremental_transactions(
            spark, data_dir, profile.last_month(), reload_months
        ),
        "loaded_at",
        "logerror",
    )
    return profile.read().selectExpr(
        "load_month",
        "month_rows",
        "total_rows",
        "missing AS missing_errors",
        "mean AS mean_logerror",
        "std AS std_logerror",
        "minimum AS min_logerror",
        "maximum AS max_logerror",
    )


def running_distinct_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reload_months: Sequence[str] = (),
) -> DataFrame:
    """Maintain exact cumulative distinct counts of parcels and transaction dates from a stored bitmap per month.

    A rerun reads only the last stored month, which may have been incomplete, and the months after it.
    List any earlier month that has changed or arrived late in ``reload_months`` (e.g. 2017-03).
    """
    counter = RunningDistinct(
        spark, Workspace.of(spark, "running_distinct_counts", out_dir).path("bitmaps")
    )
    transactions = _read_incremental_transactions(
        spark, data_dir, counter.last_month(), reload_months
    )
    counter.load(transactions, "loaded_at", ["parcelid", "transactiondate"])
    return counter.read()


def _read_incremental_transactions(
    spark: SparkSession, data_dir: str, last_month: date | None, reload: Sequence[str]
) -> DataFrame:
    """Read the transactions loaded in or after ``last_month``, or in any month listed in ``reload``."""
    transactions = catalog.read_transactions(spark, data_dir)
    if last_month is None:
        return transactions
    predicate = F.col("loaded_at") >= last_month
    for month_start in (date.fromisoformat(f"{month}-01") for month in reload):
        predicate |= (F.col("loaded_at") >= month_start) & (
            F.col("loaded_at") < F.add_months(F.lit(month_start), 1)
        )
    return transactions.filter(predicate)


def _compute_parcel_aggregates(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Aggregate properties and transactions by parcel, returning one DataFrame per source."""
    property_groups = (
        catalog.read_properties(spark, data_dir)
        .dropna(subset="parcelid")
        .groupBy("parcelid")
    )
    sale_groups = (
        catalog.read_transactions(spark, data_dir)
        .dropna(subset="parcelid")
        .groupBy("parcelid")
    )
    max_tax_value = F.max(finite_or_null("taxvaluedollarcnt"))
    mean_logerror = F.avg(finite_or_null("logerror"))
    return {
        "properties": property_groups.agg(
            F.count("*").alias("record_count"), max_tax_value.alias("max_tax_value")
        ),
        "predictions": sale_groups.agg(
            F.count("*").alias("transaction_count"),
            mean_logerror.alias("mean_logerror"),
        ),
    }
