"""Skew-resistant ordered window calculations per key.

A standard window sends every row of a key to one task. Here a hot key is range-partitioned into
pieces, the window runs within each piece, and one summary row per piece propagates state to the
other pieces. Without hot keys the plan is just a standard window: one shuffle and one sort.

    build_sequences(log, ["alarm"], ["log_offset"]).scan(before=lag_value("value")).rows()
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    named_struct,
    struct,
    when,
)

from keyrelay.operators.skew import PIECE, SkewSplit, find_skew_split, key_hash
from keyrelay.sources.storage import materialize

# Sorting on a hash first lets Spark resolve most comparisons without reading long keys.
_GROUP_HASH = "_group_hash"
_IS_REPEAT = "_is_repeat"


@dataclass(frozen=True)
class WindowCalculation:
    """A window calculation that can be computed per piece and merged across a key's pieces.

    ``within`` is the calculation over one piece. ``summarise`` aggregates a piece to one value,
    given the sort key. ``across`` derives each piece's carry-over from the other pieces' summaries,
    and ``merge`` combines that with ``within``. ``ignores_repeats`` means that duplicate rows affect
    neither a summary nor the result for a record's first occurrence.
    """

    within: Callable[[WindowSpec], Column]
    summarise: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    ignores_repeats: bool
    finish: Callable[[Column], Column] = lambda result: result


def last_non_null(value: Column | str) -> WindowCalculation:
    """Compute the last non-null ``value`` up to and including the current row (forward fill)."""
    return WindowCalculation(
        within=lambda window: last(value, ignorenulls=True).over(
            _frame_through_current_row(window)
        ),
        summarise=lambda sort_key: max_by(value, when(isnotnull(value), sort_key)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            _frame_before_current_row(window)
        ),
        merge=coalesce,
        ignores_repeats=True,
    )


def running_max(value: Column | str, inclusive: bool = True) -> WindowCalculation:
    """Compute the running maximum of ``value``, including the current row if ``inclusive``."""
    frame = _frame_through_current_row if inclusive else _frame_before_current_row
    return WindowCalculation(
        within=lambda window: F.max(value).over(frame(window)),
        summarise=lambda sort_key: F.max(value),
        across=lambda summary, window: F.max(summary).over(
            _frame_before_current_row(window)
        ),
        merge=greatest,
        ignores_repeats=True,
    )


def running_count(condition: Column | None = None) -> WindowCalculation:
    """Count the rows that satisfy ``condition``, up to and including the current row."""
    count = F.count("*") if condition is None else F.count(when(condition, 1))
    return WindowCalculation(
        within=lambda window: count.over(_frame_through_current_row(window)),
        summarise=lambda sort_key: count,
        across=lambda summary, window: F.sum(summary).over(
            _frame_before_current_row(window)
        ),
        merge=lambda local_count, prior_count: local_count
        + coalesce(prior_count, lit(0)),
        ignores_repeats=False,
    )


def lag_value(value: Column | str) -> WindowCalculation:
    """Get the previous row's ``value``, even if it is null; null for a key's first row."""
    return _shifted_value(value, lag, max_by, ignores_repeats=True)


def lead_value(value: Column | str) -> WindowCalculation:
    """Get the next row's ``value``, even if it is null; null for a key's last row."""
    return _shifted_value(value, lead, min_by, ignores_repeats=False)


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by key and ordered within it. Successive scans share one shuffle and sort."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    split: SkewSplit | None
    has_repeats: bool

    def scan(self, **calculations: WindowCalculation) -> "Sequences":
        """Add one column per calculation, deduplicating rows if not already done."""
        return self._scan(calculations, store_summaries=False)

    def scan_first(self, **calculations: WindowCalculation) -> "Sequences":
        """Run a ``scan`` that will be followed by another.

        Materializes the small hot-key summaries; otherwise each later scan would double the plan.
        """
        return self._scan(calculations, store_summaries=True)

    def where(self, condition: Column | str) -> "Sequences":
        """Filter rows; later scans see only those that match."""
        return replace(self, frame=self.frame.where(condition))

    def rows(self) -> DataFrame:
        return self.frame.drop(_GROUP_HASH, PIECE)

    def grouped(self, *extra_keys: Column | str) -> GroupedData:
        """Group by the keys and ``extra_keys``. Needs no further shuffle unless a key was split."""
        hash_columns = [] if self.split else [_GROUP_HASH]
        return self.frame.groupBy(*hash_columns, *self.keys, *extra_keys)

    def _scan(
        self, calculations: dict[str, WindowCalculation], store_summaries: bool
    ) -> "Sequences":
        if self.has_repeats and not all(
            calc.ignores_repeats for calc in calculations.values()
        ):
            return self.scan()._scan(calculations, store_summaries)

        window = Window.partitionBy(*self._group).orderBy(*self.order)
        columns = {name: calc.within(window) for name, calc in calculations.items()}
        if self.has_repeats:
            equals_previous = (
                col(name).eqNullSafe(lag(name).over(window)) for name in self.order
            )
            columns[_IS_REPEAT] = reduce(
                and_, equals_previous, _has_adjacent_row(lag, window)
            )
        df = self.frame.withColumns(columns)
        if self.has_repeats:
            df = df.where(~col(_IS_REPEAT)).drop(_IS_REPEAT)
        if self.split and calculations:
            df = self._inherit(df, calculations, store_summaries)
        df = df.withColumns(
            {name: calc.finish(col(name)) for name, calc in calculations.items()}
        )
        return replace(self, frame=df, has_repeats=False)

    @property
    def _group(self) -> list[str]:
        return (
            [_GROUP_HASH, *self.keys, PIECE]
            if self.split
            else [_GROUP_HASH, *self.keys]
        )

    def _inherit(
        self,
        df: DataFrame,
        calculations: dict[str, WindowCalculation],
        store_summaries: bool,
    ) -> DataFrame:
        """Merge carry-over values into hot-key results. The join reuses the window's partitioning."""
        sort_key = struct(*self.order)
        summaries = (
            self.frame.where(self.split.is_hot())
            .groupBy(*self._group)
            .agg(
                *(
                    calc.summarise(sort_key).alias(name)
                    for name, calc in calculations.items()
                )
            )
        )
        piece_window = Window.partitionBy(*self.keys).orderBy(PIECE)
        values = (
            calc.across(col(name), piece_window).alias(name)
            for name, calc in calculations.items()
        )
        carry_over = summaries.select(*self._group, struct(*values).alias("_inherited"))
        merged_columns = {
            name: calc.merge(col(name), col("_inherited")[name])
            for name, calc in calculations.items()
        }
        joined = df.join(
            materialize(carry_over) if store_summaries else carry_over,
            self._group,
            "left",
        )
        return joined.withColumns(merged_columns).select(*df.columns)


def build_sequences(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    repeats: bool = True,
    sample_from: DataFrame | None = None,
) -> Sequences:
    """Prepare ``df`` for scanning. Keys must not be null.

    Rows with equal ``keys`` and ``order_by`` values are duplicates, and the first scan keeps one of
    them; pass ``repeats=False`` if the input is already unique. Hot keys are detected eagerly, using
    ``sample_from`` if given: a cheaper DataFrame with a similar key and order distribution.
    """
    order_columns = [col(name) for name in order_by]
    split = find_skew_split(
        df if sample_from is None else sample_from, keys, order_columns
    )
    if repeats and split and split.has_heavy_ties:
        # Deduplication normally follows the window's shuffle, but this many duplicates would skew it.
        df, repeats = df.distinct(), False
    group_hash = key_hash(keys)
    if split:
        df = split.with_piece(df, order_columns)
        group_hash = key_hash([*keys, PIECE])
    hashed_df = df.withColumn(_GROUP_HASH, group_hash)
    return Sequences(hashed_df, tuple(keys), tuple(order_by), split, repeats)


def _shifted_value(
    value: Column | str,
    shift_fn: Callable[[Column], Column],
    boundary_agg: Callable[[Column, Column], Column],
    ignores_repeats: bool,
) -> WindowCalculation:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in this piece.
    # Wrap after the lag or lead, or the value would go through the shuffle and the sort twice.
    def wrap_in_struct(column: Column | str) -> Column:
        return named_struct(lit("value"), column)

    def shift_within_piece(window: WindowSpec) -> Column:
        return when(
            _has_adjacent_row(shift_fn, window),
            wrap_in_struct(shift_fn(value).over(window)),
        )

    return WindowCalculation(
        within=shift_within_piece,
        summarise=lambda sort_key: boundary_agg(wrap_in_struct(value), sort_key),
        across=lambda summary, window: shift_fn(summary).over(window),
        merge=coalesce,
        ignores_repeats=ignores_repeats,
        finish=lambda wrapped: wrapped["value"],
    )


def _has_adjacent_row(
    shift_fn: Callable[[Column], Column], window: WindowSpec
) -> Column:
    return shift_fn(col(_GROUP_HASH)).over(window).isNotNull()


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
