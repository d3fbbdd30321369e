"""Jobs that load customer data and preprocess it for modelling: encoding, splitting and scaling.

Jobs that create one column per categorical level fail if the number of levels exceeds ``max_levels``.
"""

from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.draws import random_category, random_integer
from tabsift.operators.alias_table import AliasTable
from tabsift.operators.columns import select_columns
from tabsift.operators.encoding import MAX_LEVELS, LevelTable, OneHotEncoder
from tabsift.operators.missing import nulls_by_column
from tabsift.operators.outliers import Fences, fence_report
from tabsift.operators.preparation import Preparation
from tabsift.operators.profile import description_table, table_shape
from tabsift.operators.quantiles import QUARTILES, summarize_numbers
from tabsift.operators.recipes import Scaling, prepare_for_modelling
from tabsift.operators.scaling import SCALED, MinMaxScaler, scale_within_groups
from tabsift.operators.splitting import (
    DEFAULT_SEED,
    EXPLORATION_SPLIT,
    MODELLING_SPLIT,
    SMALL_HOLDOUT_SPLIT,
    SPLIT,
    TEST,
    TRAIN,
    VALIDATE,
    assign_splits,
    is_train,
)
from tabsift.operators.stratified import STRATUM_SIZE, assign_stratified_splits
from tabsift.operators.summary import write_summary
from tabsift.plans import catalog
from tabsift.plans.workspace import Workspace
from tabsift.runtime import cached, run_in_parallel
from tabsift.sources.csv import read_through_cache, has_cached_csv
from tabsift.sources.parquet import write_table, write_tables

KEY = "customer_id"
CSV_CACHE_NAME = "customers"
TEXT_FEATURES = ("gender", "transportation", "hair_color")
SCALED_FEATURES = ("age", "annual_income")
TARGET = "spending_score"
SPLIT_SCHEMES = {
    "exploration": EXPLORATION_SPLIT,
    "modelling": MODELLING_SPLIT,
    "small_holdout": SMALL_HOLDOUT_SPLIT,
}

# Sampling parameters for synthetic customer attributes: transportation mode probabilities, the
# range of group sizes, and hair colours.
TRANSPORTATION_PROBABILITIES = {
    "personal_vehicle": 0.75,
    "walking": 0.05,
    "dropoff": 0.2,
}
GROUP_SIZES = range(1, 10)
HAIR_COLORS = ("black", "brown", "blonde", "grey", "other")


def fetch_customers(spark: SparkSession, data_dir: str, directory: str) -> DataFrame:
    """Read customers through a CSV cache in ``directory``, populating it on first use."""
    read_source = partial(catalog.customers, spark, data_dir)
    return read_through_cache(
        spark, read_source, directory, CSV_CACHE_NAME, catalog.CUSTOMER_SCHEMA
    )


def customer_cached_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read customers twice through the same CSV cache, recording whether each run used the source or the cache."""
    root = Workspace.of(spark, "customer_cached_extract", out_dir).root

    def fetch(run_no: int) -> DataFrame:
        served_from = (
            "copy" if has_cached_csv(spark, root, CSV_CACHE_NAME) else "source"
        )
        customers = fetch_customers(spark, data_dir, root)
        return customers.select(
            F.lit(run_no).alias("run_no"), F.lit(served_from).alias("served_from"), "*"
        )

    return fetch(1).union(fetch(2))


def customer_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the customer summary tables and return a report of shape, statistics, missing values and value counts."""
    folder = Workspace.of(spark, "customer_summary", out_dir).folder
    return write_summary(catalog.customers(spark, data_dir), KEY, folder).report()


def encode_split_scale(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str = TARGET,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """One-hot encode string columns, assign splits, separate the target, and scale age and income per split.

    Writes ``full``, ``X`` and ``y``, each partitioned by split, plus their ``shapes``. Only ``X`` is scaled.
    """
    workspace = Workspace.of(spark, "encode_split_scale", out_dir)
    with cached(fetch_customers(spark, data_dir, workspace.root)) as customers:
        dataset = prepare_for_modelling(
            customers, KEY, SCALED_FEATURES, Scaling.PER_SPLIT, max_levels=max_levels
        )
        x, y = dataset.features_and_target(target)
        write_splits = partial(
            write_tables,
            {"full": dataset.unscaled(), "X": x, "y": y},
            workspace.folder,
            SPLIT,
        )
        saved_tables, _ = run_in_parallel(
            spark,
            [
                write_splits,
                partial(write_table, dataset.shapes(), workspace.path("shapes")),
            ],
        )
    output_cols = dict.fromkeys(
        [*SCALED_FEATURES, target, *(name + SCALED for name in SCALED_FEATURES)]
    )
    return replace(dataset, encoded=saved_tables["full"]).rows.select(
        KEY, SPLIT, _indicator_list(dataset.encoder), *output_cols
    )


def encode_split_scale_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Profile customers, one-hot encode string columns, assign splits, and scale age and income in train only.

    Writes ``splits``, partitioned by split, their ``shapes``, and the ``statistics``, ``fences``
    and ``nulls`` profiling reports.
    """
    workspace = Workspace.of(spark, "encode_split_scale_train", out_dir)

    def preprocess_and_write(customers: DataFrame) -> DataFrame:
        dataset = prepare_for_modelling(
            customers, KEY, SCALED_FEATURES, Scaling.TRAIN_ONLY, max_levels=max_levels
        )
        saved_df = write_table(dataset.scaled(), workspace.path("splits"), SPLIT)
        write_table(dataset.shapes(), workspace.path("shapes"))
        return saved_df.select(
            KEY, SPLIT, _indicator_list(dataset.encoder), *SCALED_FEATURES, TARGET
        )

    with cached(fetch_customers(spark, data_dir, workspace.root)) as customers:
        write_profile = partial(_write_profile_reports, customers, workspace.folder)
        result, _ = run_in_parallel(
            spark, [partial(preprocess_and_write, customers), write_profile]
        )
    return result


def one_hot_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Append one-hot ``hair_color`` columns (first level dropped), write the result, and return the indicators."""
    customers = catalog.customers(spark, data_dir)
    encoder = OneHotEncoder.fit(customers, "hair_color", max_levels=max_levels)
    saved_df = write_table(
        encoder.append(customers),
        Workspace.of(spark, "one_hot_append", out_dir).path("encoded"),
    )
    return saved_df.select(
        KEY,
        "hair_color",
        F.lit([level for _, level in encoder.indicators])
        .cast("array<string>")
        .alias("indicator_names"),
        F.array(*encoder.indicator_values())
        .cast("array<int>")
        .alias("indicator_values"),
    )


def one_hot_replace(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Replace string columns with prefixed one-hot columns, write the result, and return active indicators per row."""
    customers = catalog.customers(spark, data_dir)
    encoder = OneHotEncoder.fit(customers, drop_first=False, max_levels=max_levels)
    write_table(
        encoder.replace(customers),
        Workspace.of(spark, "one_hot_replace", out_dir).path("encoded"),
    )
    return customers.select(
        KEY,
        F.lit(len(encoder.indicators)).alias("indicator_count"),
        F.array_compact(F.array(*encoder.set_labels("_"))).alias("set_names"),
        encoder.set_ordinals().alias("set_ordinals"),
    )


def minmax_train_fit(
    spark: SparkSession,
    data_dir: str,
    validate_from: date = date(2017, 8, 1),
    test_from: date = date(2017, 10, 15),
) -> DataFrame:
    """Split customers by ``loaded_at``, fit a min-max scaler on the training set, and apply it to all three splits."""
    features = [*SCALED_FEATURES, TARGET]
    customers = catalog.customers(spark, data_dir)
    in_train = F.col("loaded_at") < validate_from
    split = (
        F.when(in_train, TRAIN)
        .when(F.col("loaded_at") < test_from, VALIDATE)
        .otherwise(TEST)
    )
    scaled_df = MinMaxScaler.fit(customers.filter(in_train), features).transform(
        customers, SCALED
    )
    return scaled_df.select(
        KEY, split.alias(SPLIT), *(name + SCALED for name in features)
    )


def minmax_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale age and income with both training-set and per-split ranges, to compare the two methods."""
    split_df = assign_splits(
        catalog.customers(spark, data_dir).select(KEY, *SCALED_FEATURES),
        KEY,
        MODELLING_SPLIT,
    )
    scaled_df = MinMaxScaler.fit(
        split_df.filter(is_train()), SCALED_FEATURES
    ).transform(split_df, "_on_train")
    return scale_within_groups(scaled_df, SPLIT, SCALED_FEATURES, "_on_own_split").drop(
        *SCALED_FEATURES
    )


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the training, validation and test sets for each split scheme."""
    customers = catalog.customers(spark, data_dir)

    def compute_shapes(scheme: str) -> DataFrame:
        split_df = assign_splits(customers, KEY, SPLIT_SCHEMES[scheme])
        return table_shape(split_df, SPLIT).select(F.lit(scheme).alias("scheme"), "*")

    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark, [partial(compute_shapes, scheme) for scheme in SPLIT_SCHEMES]
        ),
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    by: str = "transportation",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign train/validate/test splits stratified on ``by``, preserving proportions even for rare classes.

    Writes all customer columns to ``splits``, partitioned by split.
    """
    split_df = assign_stratified_splits(
        catalog.customers(spark, data_dir), by, KEY, EXPLORATION_SPLIT, seed
    )
    write_table(
        split_df.drop(STRATUM_SIZE),
        Workspace.of(spark, "stratified_split", out_dir).path("splits"),
        SPLIT,
    )
    return select_columns(split_df, [KEY, by, STRATUM_SIZE, SPLIT])


def random_attributes(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a transportation mode, group size and hair colour for each customer, reproducibly for a given seed."""
    modes, probabilities = zip(*TRANSPORTATION_PROBABILITIES.items(), strict=True)
    group_size = random_integer(
        KEY, GROUP_SIZES.start, GROUP_SIZES.stop, seed=seed, purpose="group_size"
    )
    return catalog.customers(spark, data_dir).select(
        KEY,
        random_category(
            KEY, modes, probabilities, seed=seed, purpose="transportation"
        ).alias("drawn_transportation"),
        group_size.cast("int").alias("drawn_group_size"),
        random_category(KEY, HAIR_COLORS, seed=seed, purpose="hair_color").alias(
            "drawn_hair_color"
        ),
    )


def random_home_areas(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a ZIP code for each customer, weighted by the number of property records per ZIP code.

    Results are deterministic for a given seed. ``drawn_zip`` is null if no property record has a ZIP code.
    """
    customers = catalog.customers(spark, data_dir).select(KEY)
    zip_codes = catalog.read_properties(spark, data_dir).select("regionidzip").dropna()
    if zip_codes.isEmpty():
        return customers.withColumn("drawn_zip", F.lit(None).cast("bigint"))
    sampler = AliasTable.fit(
        zip_codes.groupBy("regionidzip").count(), "regionidzip", "count"
    )
    return sampler.draw(customers, KEY, "drawn_zip", seed=seed)


def saved_preparation_apply(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    arrived_since: date = date(2017, 10, 1),
) -> DataFrame:
    """Fit preprocessing on historical customers, save the fitted state, and reload it to transform new customers.

    Outlier fences and scaling ranges are saved to ``preparation.json``. Categorical levels are saved to the
    ``levels`` table, which has no cardinality limit.
    """
    workspace = Workspace.of(spark, "saved_preparation_apply", out_dir)
    params_path = workspace.path("preparation.json")
    levels_path = workspace.path("levels")
    customers = catalog.customers(spark, data_dir)
    is_new = F.col("loaded_at") >= arrived_since
    Preparation.fit(customers.filter(~is_new), "annual_income", SCALED_FEATURES).save(
        spark, params_path
    )
    LevelTable.fit(customers.filter(~is_new), TEXT_FEATURES).save(levels_path)
    prepared_df = Preparation.load(spark, params_path).transform(
        customers.filter(is_new)
    )
    encoded_df = LevelTable.load(spark, levels_path).transform(
        prepared_df, TEXT_FEATURES
    )
    return encoded_df.select(
        KEY,
        F.col("annual_income_outlier").alias("income_outlier"),
        *(name + SCALED for name in SCALED_FEATURES),
        *(
            F.array_join(name, "|").alias(name)
            for name in ("indicators", "unseen_levels")
        ),
    )


def _write_profile_reports(customers: DataFrame, folder: str) -> None:
    summaries = summarize_numbers(customers, probabilities=QUARTILES)
    fences = {
        name: Fences.around(s.quantiles[0.25], s.quantiles[0.75])
        for name, s in summaries.items()
    }
    reports = {
        "statistics": description_table(customers.sparkSession, summaries),
        "fences": fence_report(customers, fences),
        "nulls": nulls_by_column(customers),
    }
    write_tables(reports, folder)


def _indicator_list(encoder: OneHotEncoder) -> Column:
    return F.concat_ws("|", *encoder.set_labels("=")).alias("indicators")
