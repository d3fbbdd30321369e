"""Decision trees for string and numeric features, supporting missing values and any number of classes.

Trees grow one level per pass. The Gini impurity of a split needs only sums over the labels, which Spark
aggregates, so labels are never enumerated or merged; MLlib would keep a counter per label in every bin.
A fitted tree is stored as plain rules, serialized as JSON and evaluated as a single CASE expression.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tabsift.functions.labels import recode
from tabsift.functions.names import ColumnNames, as_list, column, require_columns
from tabsift.functions.values import typed_literal, finite_or_null
from tabsift.operators.columns import select_columns, text_columns
from tabsift.operators.copies import DUPLICATE_COUNT, deduplicate_with_counts
from tabsift.operators.quantiles import summarize_numbers
from tabsift.runtime import collect_bounded, run_in_parallel, stage_summary
from tabsift.sources import filesystem

MAX_DEPTH = 8
MIN_LEAF_SHARE = 0.002
MAX_MODELS = 1000
# Number of quantile bins per numeric feature. Frequent values are also candidate split thresholds.
QUANTILE_CUTS = 32
# Minimum gain per row in a node, so that floating-point noise cannot cause a split.
MIN_GAIN = 1e-9


@dataclass(frozen=True)
class TreeShape:
    """Tree size limits. Each leaf must hold at least ``min_leaf_share`` of the training rows.

    Less frequent values can never be split off, which bounds the number of candidate splits.
    """

    max_depth: int = MAX_DEPTH
    min_leaf_share: float = MIN_LEAF_SHARE

    def __post_init__(self):
        if not 0 < self.min_leaf_share <= 1:
            raise ValueError(
                f"min_leaf_share must lie in (0, 1], not {self.min_leaf_share}"
            )


@dataclass(frozen=True)
class TreeClassifier:
    """A decision tree fitted on ``features``.

    ``rules`` is a leaf label or a split dictionary with ``yes`` and ``no`` subtrees. A split tests whether ``feature``
    ``equals`` a string, or is missing or ``at_most`` a threshold. ``rules`` is None if there were no training rows.
    """

    features: Sequence[str]
    rules: dict | str | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: ColumnNames,
        target: str,
        shape: TreeShape = TreeShape(),
    ) -> "TreeClassifier":
        """Fit a tree on rows where the string column ``target`` is not null. Training is deterministic."""
        return _fit_tree(
            _aggregate_examples(df, features, target), as_list(features), target, shape
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeClassifier":
        """Load a classifier written by :meth:`save`."""
        return cls(**filesystem.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier as JSON."""
        filesystem.write_json(spark, path, asdict(self))

    def prediction(self) -> Column:
        """Return an expression for the predicted label. Handles missing and unseen feature values."""

        def build_expression(rules: dict | str | None) -> Column:
            if not isinstance(rules, dict):
                return F.lit(rules)
            if "equals" in rules:
                condition = column(rules["feature"]).eqNullSafe(rules["equals"])
            else:
                value = finite_or_null(rules["feature"])
                condition = value.isNull() | (value <= F.lit(rules["at_most"]))
            return F.when(condition, build_expression(rules["yes"])).otherwise(
                build_expression(rules["no"])
            )

        return build_expression(self.rules).cast("string")

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        """Add :meth:`prediction` as the column ``output``."""
        require_columns(df, self.features)
        return df.withColumn(output, self.prediction())


def fit_per_group(
    df: DataFrame,
    group: str,
    features: ColumnNames,
    target: str,
    shape: TreeShape = TreeShape(),
    max_models: int = MAX_MODELS,
) -> dict[object, TreeClassifier]:
    """Fit a classifier per non-null group. Each is a distributed fit, so exceeding ``max_models`` raises an error."""
    features = as_list(features)
    examples = _aggregate_examples(
        df.filter(column(group).isNotNull()), [group, *features], target
    )
    group_keys = collect_bounded(
        examples.select(column(group)).distinct(), max_models, f"groups in {group!r}"
    )
    group_dfs = {
        name: examples.filter(column(group) == name) for (name,) in sorted(group_keys)
    }
    fit_tasks = [
        partial(_fit_tree, group_df, features, target, shape)
        for group_df in group_dfs.values()
    ]
    return dict(
        zip(group_dfs, run_in_parallel(df.sparkSession, fit_tasks), strict=True)
    )


def predict_per_group(
    df: DataFrame, group: str, classifiers: Mapping[object, TreeClassifier], output: str
) -> DataFrame:
    """Add predictions using each row's group classifier. Groups without a classifier get null."""
    predictions = {
        name: classifier.prediction() for name, classifier in classifiers.items()
    }
    return df.withColumn(output, recode(column(group), predictions))


def accuracy(
    df: DataFrame, target: str, predictions: ColumnNames, by: ColumnNames
) -> DataFrame:
    """Compute ``row_count`` and a ``<prediction>_accuracy`` for each prediction column, grouped by ``by``."""
    is_correct = {
        name: column(name).eqNullSafe(column(target)).cast("int")
        for name in as_list(predictions)
    }
    accuracies = [
        F.avg(flag).alias(f"{name}_accuracy") for name, flag in is_correct.items()
    ]
    return df.groupBy(*map(column, as_list(by))).agg(
        F.count("*").alias("row_count"), *accuracies
    )


@dataclass(frozen=True)
class _BinnedFeature:
    """A discretized feature. Bin 0 holds missing values, and the last bin holds values not covered by ``cuts``."""

    name: str
    is_number: bool
    cuts: list

    def bin(self) -> Column:
        if self.is_number:
            value = finite_or_null(self.name)
            bin_index = 1 + F.size(
                F.filter(
                    typed_literal(self.cuts, "array<double>"), lambda cut: cut < value
                )
            )
        else:
            value = column(self.name).cast("string")
            position = F.array_position(
                typed_literal(self.cuts, "array<string>"), value
            )
            bin_index = F.when(position > 0, position).otherwise(len(self.cuts) + 1)
        return F.when(value.isNull(), 0).otherwise(bin_index).cast("int")

    def question(self, last_bin: int) -> dict:
        return {
            "feature": self.name,
            "at_most" if self.is_number else "equals": [None, *self.cuts][last_bin],
        }


def _aggregate_examples(df: DataFrame, features: ColumnNames, target: str) -> DataFrame:
    """Deduplicate training rows into weighted rows, which yields a small table for low-cardinality features."""
    labelled = select_columns(df, [*as_list(features), target]).filter(
        column(target).isNotNull()
    )
    return stage_summary(deduplicate_with_counts(labelled))


def _fit_tree(
    examples: DataFrame, names: list[str], target: str, shape: TreeShape
) -> TreeClassifier:
    if not (row_count := examples.agg(F.sum(DUPLICATE_COUNT)).first()[0]):
        return TreeClassifier(names, None)
    min_leaf_size = shape.min_leaf_share * row_count
    features = _features(examples, names, min_leaf_size)
    bins = (
        F.array(*(feature.bin() for feature in features))
        .cast("array<int>")
        .alias("bins")
    )
    label = column(target).cast("string").alias("label")
    binned = stage_summary(
        examples.groupBy(bins, label).agg(F.sum(DUPLICATE_COUNT).alias("rows"))
    )

    # Leaf nodes are None. A split node routes a feature's bins ``low`` to ``high`` to the node at index
    # ``yes``, and all other bins to ``yes + 1``.
    nodes, level_start = [None], 0
    for depth in range(shape.max_depth):
        # Wrap the tree traversal in a generator so that Spark does not evaluate it again for the filter.
        with_node = binned.withColumn(
            "node", F.explode(F.array(_leaf_index(nodes, depth)))
        )
        frontier = with_node.filter(F.col("node") >= level_start)
        level_start = len(nodes)
        for node, bin_stats in groupby(
            _sums_per_bin(frontier, features), lambda row: row.node
        ):
            if split := _best_split(list(bin_stats), features, min_leaf_size):
                nodes[node] = {**split, "yes": len(nodes)}
                nodes += [None, None]
        if level_start == len(nodes):
            break

    leaf = _leaf_index(nodes, shape.max_depth).alias("node")
    votes = binned.groupBy(leaf, "label").agg((-F.sum("rows")).alias("rarity"))
    labels = dict(
        votes.groupBy("node").agg(F.min(F.struct("rarity", "label"))["label"]).collect()
    )

    def build_rules(node: int) -> dict | str:
        if (split := nodes[node]) is None:
            return labels[node]
        yes = build_rules(split["yes"])
        no = build_rules(split["yes"] + 1)
        return (
            yes
            if yes == no
            else {
                **features[split["feature"]].question(split["high"]),
                "yes": yes,
                "no": no,
            }
        )

    return TreeClassifier(names, build_rules(0))


def _features(
    examples: DataFrame, names: list[str], min_leaf_size: float
) -> list[_BinnedFeature]:
    numeric_cols = [name for name in names if name not in text_columns(examples)]
    values = examples.withColumns({name: finite_or_null(name) for name in numeric_cols})
    strings = F.array(*(column(name).cast("string") for name in names)).cast(
        "array<string>"
    )
    counts = (
        values.select(F.posexplode(strings), DUPLICATE_COUNT)
        .dropna()
        .groupBy("pos", "col")
        .agg(F.sum(DUPLICATE_COUNT).alias("rows"))
    )
    frequent_values = counts.filter(F.col("rows") >= min_leaf_size).collect()
    summaries = summarize_numbers(
        values, numeric_cols, [cut / QUANTILE_CUTS for cut in range(1, QUANTILE_CUTS)]
    )
    features = []
    for position, name in enumerate(names):
        cuts = {row.col for row in frequent_values if row.pos == position}
        if name in numeric_cols:
            cuts = {*map(float, cuts), *summaries[name].quantiles.values()} - {None}
        features.append(_BinnedFeature(name, name in numeric_cols, sorted(cuts)))
    return features


def _leaf_index(nodes: list[dict | None], depth: int) -> Column:
    splits = typed_literal(
        nodes, "array<struct<feature: int, low: int, high: int, yes: int>>"
    )

    def descend(node: Column, _: Column) -> Column:
        split = splits[node]
        is_outside = ~F.col("bins")[split["feature"]].between(
            split["low"], split["high"]
        )
        return F.coalesce(split["yes"] + is_outside.cast("int"), node)

    return F.aggregate(F.array_repeat(F.lit(0), depth), F.lit(0), descend)


def _sums_per_bin(frontier: DataFrame, features: list[_BinnedFeature]) -> list[Row]:
    """Compute each bin's contribution to the ``yes`` branch of a split, per node and feature.

    Let c be a label's row count in that branch and t its count in the whole node. The results are the increments
    to the sums over all labels of c (``rows``), c * c (``squares``) and c * t (``products``).
    """
    exploded = frontier.select(
        "node", "label", "rows", F.posexplode("bins").alias("feature", "bin")
    )
    counts = exploded.groupBy("node", "feature", "label", "bin").agg(
        F.sum("rows").cast("double").alias("rows")
    )
    label_window = Window.partitionBy("node", "feature", "label")
    row_count = F.col("rows")
    is_numeric = typed_literal(
        [feature.is_number for feature in features], "array<boolean>"
    )[F.col("feature")]
    preceding = F.when(
        is_numeric, F.sum(row_count).over(label_window.orderBy("bin")) - row_count
    ).otherwise(0.0)
    label_total = F.sum(row_count).over(label_window)
    terms = counts.withColumns(
        {
            "squares": row_count * (2 * preceding + row_count),
            "products": row_count * label_total,
        }
    )
    sums = [F.sum(name).alias(name) for name in ("rows", "squares", "products")]
    return sorted(terms.groupBy("node", "feature", "bin").agg(*sums).collect())


def _best_split(
    bin_stats: list[Row], features: list[_BinnedFeature], min_leaf_size: float
) -> dict | None:
    """Return the node's split with the largest decrease in Gini impurity, keeping the first on ties."""
    best, best_gain = None, 0.0
    for feature, rows in groupby(bin_stats, lambda row: row.feature):
        bins, *deltas = np.array([row[2:] for row in rows]).T
        size, _, purity = np.sum(deltas, axis=1)
        is_numeric = features[feature].is_number
        for last_bin, yes_count, squares, products in zip(
            bins, *(np.cumsum(deltas, axis=1) if is_numeric else deltas)
        ):
            if (
                last_bin <= len(features[feature].cuts)
                and min(yes_count, size - yes_count) >= min_leaf_size
            ):
                gain = (
                    squares / yes_count
                    + (purity - 2 * products + squares) / (size - yes_count)
                    - purity / size
                )
                if gain > best_gain + MIN_GAIN * size:
                    best_gain = gain
                    best = {
                        "feature": feature,
                        "low": 0 if is_numeric else int(last_bin),
                        "high": int(last_bin),
                    }
    return best
