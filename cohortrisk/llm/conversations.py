"""The conversations table and the input contract shared by its operators.

* Each row is one turn, with ``conv_id``, ``turn``, ``role`` and ``text``. Rows with a null
  ``conv_id`` are dropped.
* A null role or text is treated as an empty string. Texts are never truncated. Invalid UTF-8
  bytes are replaced with U+FFFD.
* Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. Turn numbers
  may have gaps, and duplicate rows count as separate turns.
* Empty input gives an empty result. Extra columns are ignored, regardless of their names.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.operators.bloom import BloomFilter
from cohortrisk.operators.keyed import union_all
from cohortrisk.operators.ordering import SLICE_KEYS, sort_into_slices
from cohortrisk.operators.skew import HOT_KEY_ROWS, find_hot_keys
from cohortrisk.sources.tables import require_columns
from cohortrisk.workspace import checkpoint_with_total

_TURN_KEY = ["conv_id", "turn"]


def _cumulative_sums(
    amounts: dict[str, Column], keys: Sequence[str], order: Sequence
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return {name: F.sum(amount).over(window) for name, amount in amounts.items()}


def running_totals(
    rows: DataFrame,
    hot_keys: DataFrame | None,
    order: Sequence[str | Column],
    **amounts: Column,
) -> DataFrame:
    """Add an inclusive running total per conversation for each named expression in ``amounts``.

    Conversations in ``hot_keys`` are sorted into slices to spread them across tasks. There is one
    slice per shuffle partition plus one per hot key, so the slice totals can be broadcast.
    """
    if hot_keys is None:
        return rows.withColumns(_cumulative_sums(amounts, ["conv_id"], order))
    non_hot_totals = running_totals(
        rows.join(hot_keys, "conv_id", "left_anti"), None, order, **amounts
    )
    # Break ties by source partition id so that many duplicate rows can span several slices.
    hot_rows = rows.join(hot_keys, "conv_id", "left_semi").withColumn(
        "_origin", F.spark_partition_id()
    )
    sliced = sort_into_slices(hot_rows, ["conv_id"], [*order, "_origin"])
    slice_totals = sliced.groupBy(*SLICE_KEYS).agg(
        *(F.sum(a).alias(name) for name, a in amounts.items())
    )
    cumulative_totals = _cumulative_sums(
        {name: F.col(name) for name in amounts}, ["_group"], ["_slice"]
    )
    preceding_totals = F.struct(
        *((cumulative_totals[name] - F.col(name)).alias(name) for name in amounts)
    )
    offsets = F.broadcast(
        slice_totals.select(*SLICE_KEYS, preceding_totals.alias("_before"))
    )
    local_totals = _cumulative_sums(amounts, SLICE_KEYS, ["_serial"])
    totals = (
        (F.col("_before")[name] + local_totals[name]).alias(name) for name in amounts
    )
    return non_hot_totals.unionByName(
        sliced.join(offsets, SLICE_KEYS).select(*rows.columns, *totals)
    )


def _clean_turns(rows: DataFrame) -> DataFrame:
    require_columns(rows, "conversations", ["conv_id", "turn", "role", "text"])
    return rows.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        *(
            f"make_valid_utf8(coalesce(string({name}), '')) {name}"
            for name in ("role", "text")
        ),
    ).where("conv_id IS NOT NULL")


@dataclass(frozen=True)
class Conversations:
    """Cleaned conversation turns, numbered in order.

    ``turns`` has ``conv_id``, ``role``, ``text`` and ``depth``, a consecutive 1-based turn number.
    ``long`` lists the conversations that are too long for one task (hot keys), if any.
    """

    turns: DataFrame
    long: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, hot_key_threshold: int = HOT_KEY_ROWS) -> Self:
        """Clean and number the turns. ``hot_key_threshold`` affects the plan, not the result."""
        turns = _clean_turns(rows)
        return cls._numbered(
            turns, find_hot_keys(turns, ["conv_id"], hot_key_threshold)
        )

    @classmethod
    def summarized(
        cls, rows: DataFrame, hot_key_threshold: int, **summaries: Column
    ) -> Self:
        """Like ``of``, but replace each turn's text with the ``summaries`` columns.

        Text is then needed only as a tiebreaker, so it is shuffled only for turns that may be tied.
        """
        turns = _clean_turns(rows)
        hot_keys = find_hot_keys(turns, ["conv_id"], hot_key_threshold)
        ties, n_ties = checkpoint_with_total(
            turns.groupBy(*_TURN_KEY).count().where("count > 1")
        )
        turns = turns.withColumns(summaries)
        if bloom := BloomFilter.of(ties, _TURN_KEY, n_ties):
            maybe_tied, untied = bloom.split(turns)
            turns = union_all([maybe_tied, untied.drop("text")])
        return cls(cls._numbered(turns, hot_keys).turns.drop("text"), hot_keys)

    @classmethod
    def _numbered(cls, turns: DataFrame, hot_keys: DataFrame | None) -> Self:
        numbered = running_totals(
            turns, hot_keys, ["turn", "role", "text"], depth=F.lit(1)
        )
        return cls(numbered.drop("turn"), hot_keys)
