"""Detect multiline CSV record boundaries with a parallel prefix scan.

Counting quotes is not enough, because a quote in the middle of a field is a literal character. However, a line
starts either outside or inside a quoted field, and in both cases its text alone determines its end state.
These transitions compose associatively, so a prefix scan gives the exact state of every line: transitions are
composed within each range of lines, then across the ranges of a file to find each range's initial state.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tabsift.functions.csv_grammar import ends_inside_quotes
from tabsift.operators.joins import lookup_join
from tabsift.operators.ordering import running_total
from tabsift.runtime import stage

RANGE_LINES = 2**18


def find_multiline_records(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Return ``file_name`` and the ``first`` and ``last`` line number of each multiline record in ``lines``.

    ``last`` is null if the file ends inside a quoted field.
    """
    state_changes = _with_quote_states(
        _compute_quote_transitions(lines, delimiter)
    ).filter("starts_inside != ends_inside")
    state_changes = state_changes.select(
        "file_name", "line_no", F.col("ends_inside").cast("int").alias("opens")
    )
    numbered_df = running_total(
        state_changes, ["file_name", "line_no"], "opens", "record"
    )
    bounds = [
        F.expr("min(line_no) AS first"),
        F.expr("max(line_no) FILTER (WHERE opens = 0) AS last"),
    ]
    return numbered_df.groupBy("file_name", "record").agg(*bounds).drop("record")


def _compute_quote_transitions(lines: DataFrame, delimiter: str) -> DataFrame:
    """Compute whether each line ends inside quotes for both start states: ``from_outside`` and ``from_inside``.

    Lines that cannot change the state are omitted.
    """
    text = F.col("line_text")
    end_states = F.struct(
        ends_inside_quotes(text, delimiter).alias("from_outside"),
        ends_inside_quotes(F.concat(F.lit('"'), text), delimiter).alias("from_inside"),
    )
    transitions = lines.filter(text.contains('"')).select(
        "file_name", "line_no", F.inline(F.array(end_states))
    )
    return transitions.filter("from_outside OR NOT from_inside")


def _with_quote_states(transitions: DataFrame) -> DataFrame:
    """Add the ``starts_inside`` and ``ends_inside`` quote state columns."""
    range_window = Window.partitionBy("file_name", "range").orderBy("line_no")
    ranged_df = transitions.withColumn("range", F.expr(f"line_no div {RANGE_LINES}"))
    lines = stage(
        _compose_transitions(ranged_df, range_window).withColumn(
            "before", F.lag("so_far").over(range_window)
        )
    )

    file_window = Window.partitionBy("file_name").orderBy("range")
    ranges = lines.groupBy("file_name", "range").agg(
        F.max_by("so_far", "line_no").alias("whole")
    )
    ranges = _compose_transitions(
        ranges.select("file_name", "range", "whole.*"), file_window
    )
    initial_states = ranges.select(
        "file_name",
        "range",
        F.lag("so_far.from_outside", 1, False).over(file_window).alias("entry"),
    )

    def apply_transition(transition: str) -> Column:
        return F.expr(
            f"coalesce(IF(entry, {transition}.from_inside, {transition}.from_outside), entry)"
        )

    joined_df = lookup_join(lines, initial_states, ["file_name", "range"])
    return joined_df.withColumns(
        {
            "starts_inside": apply_transition("before"),
            "ends_inside": apply_transition("so_far"),
        }
    )


def _compose_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``so_far``, the cumulative transition up to and including the current row.

    A transition preserves, flips or sets the state. The result is therefore the most recently set state
    (or the initial state if none was set), with every subsequent flip applied.
    """
    is_flipped = (
        F.count_if(F.expr("from_outside AND NOT from_inside")).over(window) % 2 == 1
    )
    state_before_flips = F.expr(
        "IF(from_outside = from_inside, from_outside != is_flipped, NULL)"
    )
    cumulative_sql = """named_struct('from_outside', coalesce(last_set, false) != is_flipped,
                             'from_inside', coalesce(last_set, true) != is_flipped)"""
    return (
        transitions.withColumn("is_flipped", is_flipped)
        .withColumn(
            "last_set", F.last(state_before_flips, ignorenulls=True).over(window)
        )
        .withColumn("so_far", F.expr(cumulative_sql))
        .drop("from_outside", "from_inside", "is_flipped", "last_set")
    )
