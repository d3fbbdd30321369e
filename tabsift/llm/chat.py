"""Format conversations with any chat template and compute the loss mask spans for training.

Turns are grouped by conversation in one shuffle and rendered as described in :mod:`tabsift.llm.chat_spans`.
Long conversations are first split into parts, so a task never has to hold or render more than a part as a unit.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabsift.functions.names import column
from tabsift.llm.chat_spans import locate_turns, is_context_sufficient
from tabsift.llm.chat_templates import INSTRUCTION_TEMPLATE, ChatTemplate, Turn
from tabsift.llm.text import sanitize_text
from tabsift.operators.copies import DUPLICATE_INDEX, with_duplicate_index
from tabsift.operators.joins import lookup_join
from tabsift.operators.ordering import running_total
from tabsift.runtime import stage

PARTS_PER_BATCH = 256

_FORMATTED_SCHEMA = """
    text string,
    turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int, rewritten: boolean>>,
    loss_spans array<struct<start: int, end: int>>,
    rewrites_history boolean
"""


@dataclass(frozen=True)
class ChatFormatter:
    """Formats a DataFrame of conversation turns as training text.

    Attributes:
        template: Any function that renders a list of turns as text.
        trained_roles: Roles whose text is included in the loss mask.
        part_turns: Maximum number of turns per part. None disables splitting.
        context_turns: Number of context turns rendered on each side of a part and then trimmed from the output.

    Concatenating a conversation's parts in order matches its unsplit rendering, provided no turn's output depends
    on turns outside the context window. A template can therefore append a footer or keep only the last turn's
    reasoning. Each turn of a long conversation is validated within its part, and the job fails if the template
    needs more context there. Dependencies that only appear across parts go undetected; use ``part_turns=None``.
    """

    template: ChatTemplate = INSTRUCTION_TEMPLATE
    trained_roles: Collection[str] = ("assistant",)
    part_turns: int | None = 128
    context_turns: int = 2

    def __post_init__(self):
        if self.context_turns < 1 or (
            self.part_turns is not None and self.part_turns < self.context_turns + 2
        ):
            raise ValueError(
                "context_turns must be positive, and part_turns larger by at least two"
            )

    def format(
        self,
        turns: DataFrame,
        key: str = "conv_id",
        order: str = "turn",
        role: str = "role",
        text: str = "text",
    ) -> DataFrame:
        """Return one row of formatted ``text`` per ``key`` and ``part``, numbered from 0 to ``n_parts - 1``.

        In the output, ``turns`` contains each turn's span, ``loss_spans`` contains the non-empty text spans of the
        trained roles, and ``rewrites_history`` indicates whether a later turn changed an earlier turn's output.

        Null roles and texts are treated as empty, and text is never truncated. Rows with a null key form one
        conversation. Turns with a null ``order`` sort last, ties are broken by role and then text, and duplicate
        rows become repeated turns. Other columns are ignored regardless of name. Empty input produces no rows.
        """
        sort_keys = [
            column(order).isNull().alias("is_unordered"),
            column(order).alias("order"),
        ]
        turns_df = turns.select(
            F.struct(column(key).alias("id")).alias("conversation"),
            F.struct(
                *sort_keys,
                sanitize_text(role).alias("role"),
                sanitize_text(text).alias("text"),
            ).alias("turn"),
        )
        parts = self._in_parts(turns_df).groupBy("conversation", "part", "n_parts")
        aggregated = parts.agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        settings = (
            self.template,
            self.trained_roles,
            self.part_turns,
            self.context_turns,
        )
        render_udf = _make_render_udf(partial(_render_part, *settings))
        formatted = aggregated.withColumn(
            "formatted", render_udf("turns.role", "turns.text", "part", "n_parts")
        )
        return formatted.select(
            F.col("conversation.id").alias(key), "part", "n_parts", "formatted.*"
        )

    def _in_parts(self, df: DataFrame) -> DataFrame:
        """Add ``part`` and ``n_parts``, replicating boundary turns into adjacent parts as context."""
        single_part_cols = {
            "part": F.lit(0).cast("long"),
            "n_parts": F.lit(1).cast("long"),
        }
        if self.part_turns is None:
            return df.withColumns(single_part_cols)
        oversized = stage(
            df.groupBy("conversation").count().where(F.col("count") > self.part_turns)
        )
        if oversized.isEmpty():
            return df.withColumns(single_part_cols)

        numbered = with_duplicate_index(
            lookup_join(df, oversized, "conversation", "left_semi")
        ).withColumn("one", F.lit(1))
        ranked = running_total(
            numbered, ["conversation", "turn", DUPLICATE_INDEX], "one", "rank"
        )
        indexed = lookup_join(
            ranked,
            running_total(oversized, "conversation", "count", "last_rank"),
            "conversation",
        )
        indexed = indexed.withColumn("place", F.expr("rank - 1 - (last_rank - count)"))
        last_part = f"(count - 1) div {self.part_turns}"
        min_part = f"greatest(place - {self.context_turns}, 0) div {self.part_turns}"
        max_part = (
            f"least((place + {self.context_turns}) div {self.part_turns}, {last_part})"
        )
        split_df = indexed.selectExpr(
            "conversation",
            "turn",
            f"explode(sequence({min_part}, {max_part})) AS part",
            f"{last_part} + 1 AS n_parts",
        )
        return (
            lookup_join(df, oversized, "conversation", "left_anti")
            .withColumns(single_part_cols)
            .unionByName(split_df)
        )


def _make_render_udf(render: Callable[..., tuple]) -> Callable[..., Column]:
    spark_type = DataType.fromDDL(_FORMATTED_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    def render_batches(*arrays: pa.Array) -> pa.Array:
        offsets = range(0, len(arrays[0]), PARTS_PER_BATCH)
        batches = (
            [array.slice(offset, PARTS_PER_BATCH).to_pylist() for array in arrays]
            for offset in offsets
        )
        return pa.concat_arrays(
            [pa.array(map(render, *batch), arrow_type) for batch in batches]
        )

    return F.arrow_udf(render_batches, spark_type)


def _render_part(
    template: ChatTemplate,
    trained_roles: Collection[str],
    part_turns: int | None,
    context_turns: int,
    roles: list[str],
    texts: list[str],
    part: int,
    n_parts: int,
) -> tuple:
    turns = list(map(Turn, roles, texts))
    output, spans = locate_turns(template, turns)
    if n_parts > 1 and not is_context_sufficient(
        template, turns, output, spans, context_turns
    ):
        raise ValueError(
            f"The template looks more than {context_turns} turns back or ahead, so a long conversation "
            "cannot be cut into parts. Raise part_turns or context_turns."
        )
    spans = (spans[context_turns:] if part else spans)[:part_turns]
    start, end = spans[0].start, spans[-1].end
    spans = [span.moved(-start) for span in spans]
    trained_spans = (span for span in spans if span.role in trained_roles)
    loss_spans = [
        (span.text_start, span.text_end)
        for span in trained_spans
        if span.text_start < span.text_end
    ]
    return output[start:end], spans, loss_spans, any(span.rewritten for span in spans)
