"""Window functions for skewed data, where some groups are too large for a single task.

A standard window sends an entire series to one task, and the series of a shared default ID can hold a third of a
table. ``SplitWindow`` produces the same results without that bottleneck:

1. A bounded sample identifies the oversized groups and the split points that divide them into equal *pieces*.
2. The window is evaluated within each piece. A normal group is a single piece, so rows are still shuffled once.
3. Each piece of a split group is also aggregated to one row. Applying the same window to these partial aggregates
   gives each piece the contribution of the other pieces.

The split points only affect load balancing. They never change the results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    get,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from meterline.functions.columns import alias_columns, coalesce_zero
from meterline.operators.folds import WindowFold, before
from meterline.operators.joins import join_null_safe
from meterline.operators.rows import repeat
from meterline.session import (
    MAX_PIECE_ROWS_KEY,
    MIN_PIECE_ROWS_KEY,
    get_setting,
    get_shuffle_partitions,
)

COPIES_COLUMN = "copies"

# Together these limit the sample to a million rows, and each broadcast to one small entry per piece.
MAX_PIECES = 2**15
SAMPLES_PER_PIECE = 32

# Internal columns: the ID of a split group (null for unsplit groups) and the index of a piece within its group.
_GROUP, _PIECE = "_cut_group", "_piece"


@dataclass(frozen=True)
class SplitWindow:
    """Skew-aware replacement for ``Window.partitionBy(*keys).orderBy(*order)``. Create instances with ``plan``.

    Attributes:
        merges_copies: Whether enough rows share one sort key to fill a piece. No split point can separate them,
            so they are pre-aggregated into counts before the shuffle.
        cuts: One row per oversized group, with its split points; None if no group is split.
        most_cuts: The maximum number of split points in any group.
        cut_first_keys: The values of the first partition key in the oversized groups.
    """

    keys: Sequence[str]
    order: Sequence[str]
    merges_copies: bool = False
    cuts: DataFrame | None = None
    most_cuts: int = 0
    cut_first_keys: Sequence[str | int] = ()

    @classmethod
    def plan(
        cls,
        table: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> "SplitWindow":
        """Compute the split points for ``transform(table)``, where ``transform`` is a row-wise transformation.

        This counts and samples ``table``, which should be stored or cached. Only the sample is transformed.
        """
        spark = table.sparkSession
        row_count = table.count()
        piece_rows = _rows_per_piece(spark, row_count)
        if row_count < 2 * piece_rows:
            return cls(keys, order)

        samples_per_piece = min(SAMPLES_PER_PIECE, piece_rows)
        sort_keys = sort_array(collect_list(_sort_key(order)))
        distinct_starts = array_distinct("starts")
        oversized_groups = (
            transform(table.sample(samples_per_piece / piece_rows, seed=0))
            .groupBy(*keys)
            .agg(
                F.filter(
                    sort_keys, lambda _, index: index % samples_per_piece == 0
                ).alias("starts")
            )
            .filter(size("starts") > 2)
            .select(
                *keys,
                monotonically_increasing_id().alias(_GROUP),
                F.slice(distinct_starts, 2, size("starts")).alias("_cuts"),
                (size(distinct_starts) < size("starts")).alias("has_ties"),
            )
            .toArrow()
        )
        has_ties = bool(pc.any(oversized_groups["has_ties"]).as_py())
        max_split_points = pc.max(
            pc.list_value_length(oversized_groups["_cuts"])
        ).as_py()
        if not max_split_points:
            return cls(keys, order, has_ties)
        split_points = spark.createDataFrame(oversized_groups.drop_columns("has_ties"))
        first_key_values = (
            oversized_groups[keys[0]].drop_null().unique().to_pylist() if keys else []
        )
        return cls(
            keys, order, has_ties, split_points, max_split_points, first_key_values
        )

    @property
    def is_skewed(self) -> bool:
        """Whether any group is large enough to need splitting or pre-aggregation."""
        return self.cuts is not None or self.merges_copies

    @property
    def piece_keys(self) -> list[str]:
        """The columns that identify a piece in the result of ``with_piece``."""
        return list(self.keys) if self.cuts is None else [*self.keys, _GROUP, _PIECE]

    @property
    def within_piece(self) -> WindowSpec:
        """The standard window partitioned by piece, for use on the result of ``with_piece``."""
        return Window.partitionBy(*self.piece_keys).orderBy(*self.order)

    def with_piece(self, df: DataFrame) -> DataFrame:
        """Add any missing ``piece_keys`` columns."""
        if self.cuts is None or _PIECE in df.columns:
            return df
        if self.keys:
            df = join_null_safe(df, broadcast(self.cuts), self.keys, "left")
        else:
            df = df.withColumns(
                {name: self.cuts.select(name).scalar() for name in self.cuts.columns}
            )

        # Binary search for the number of split points at or before each row, using one projection per iteration.
        df = df.withColumns({_PIECE: lit(0), "_position": _sort_key(self.order)})
        piece_index = col(_PIECE)
        for stride in reversed(
            [2**level for level in range(self.most_cuts.bit_length())]
        ):
            is_at_or_after_split = get("_cuts", piece_index + (stride - 1)) <= col(
                "_position"
            )
            df = df.withColumn(
                _PIECE, piece_index + when(is_at_or_after_split, stride).otherwise(0)
            )
        return df.drop("_cuts", "_position")

    def group_by_position(self, df: DataFrame) -> GroupedData:
        """Group rows by piece and sort key. Shares its shuffle with ``add`` unless duplicates must be merged first."""
        df = self.with_piece(df)
        if not self.merges_copies:
            df = df.repartition(*self.piece_keys)
        return df.groupBy(*self.piece_keys, *self.order)

    def count_copies(self, df: DataFrame) -> DataFrame:
        """Add ``COPIES_COLUMN``, the number of input rows each row represents (1 unless duplicates are merged)."""
        if self.merges_copies:
            return df.groupBy(*df.columns).agg(count("*").alias(COPIES_COLUMN))
        return df.withColumn(COPIES_COLUMN, lit(1).cast("long"))

    def restore_copies(self, df: DataFrame) -> DataFrame:
        """Undo ``count_copies``."""
        return (repeat(df, COPIES_COLUMN, "_copy") if self.merges_copies else df).drop(
            COPIES_COLUMN, "_copy"
        )

    def add(self, df: DataFrame, **folds: WindowFold) -> DataFrame:
        """Add one column per fold, such as ``next_t=following("t")``. Ties are ordered arbitrarily."""
        df = self.with_piece(df)
        local_exprs = {
            name: fold.over(fold.source, self.piece_keys, self.order)
            for name, fold in folds.items()
        }
        if self.cuts is None:
            return df.withColumns(local_exprs)

        partial_aggs = {
            name: fold.condense(col(fold.source), _sort_key(self.order))
            for name, fold in folds.items()
        }
        cross_piece_exprs = {
            name: fold.over(name, [_GROUP], [_PIECE]) for name, fold in folds.items()
        }
        combined_exprs = {
            name: fold.combine(col(name), col("_beyond")[name])
            for name, fold in folds.items()
        }
        cross_piece_df = (
            self._in_cut_groups(df)
            .groupBy(_GROUP, _PIECE)
            .agg(*alias_columns(partial_aggs))
            .select(
                _GROUP,
                _PIECE,
                struct(*alias_columns(cross_piece_exprs)).alias("_beyond"),
            )
        )
        return (
            df.withColumns(local_exprs)
            .join(broadcast(cross_piece_df), [_GROUP, _PIECE], "left")
            .withColumns(combined_exprs)
            .drop(_GROUP, _PIECE, "_beyond")
        )

    def with_neighbours(self, df: DataFrame, source_col: str, radius: int) -> DataFrame:
        """Add ``neighbours``, an array of the ``source_col`` values of the ``radius`` rows on each side.

        ``source_col`` must be non-null, and sort keys must be unique within a group. Offsets outside the group yield
        null. The ``radius`` rows at each piece boundary have incomplete neighbours, so they are recomputed in a
        second window, with the adjacent ``radius`` rows as context.
        """

        def collect_neighbours(window: WindowSpec) -> Column:
            return array(
                *[
                    lead(source_col, offset).over(window)
                    for offset in range(-radius, radius + 1)
                    if offset
                ]
            )

        def is_near_boundary(distance: int) -> Column:
            lag_value, lead_value = (
                shift(source_col, distance).over(self.within_piece)
                for shift in (lag, lead)
            )
            return col(_GROUP).isNotNull() & (lag_value.isNull() | lead_value.isNull())

        local_exprs = {"neighbours": collect_neighbours(self.within_piece)}
        if self.cuts is None:
            return df.withColumns(local_exprs)
        local_exprs |= {
            "_lacks": is_near_boundary(radius),
            "_lends": is_near_boundary(2 * radius),
        }
        local_df = self.with_piece(df).withColumns(local_exprs)
        cross_piece_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        boundary_df = self._in_cut_groups(local_df).filter("_lends")
        recomputed_df = boundary_df.withColumn(
            "neighbours", collect_neighbours(cross_piece_window)
        ).filter("_lacks")
        return (
            local_df.filter(~col("_lacks"))
            .unionByName(recomputed_df)
            .drop(_GROUP, _PIECE, "_lacks", "_lends")
        )

    def _in_cut_groups(self, df: DataFrame) -> DataFrame:
        if self.keys:
            # The filter below implies this one, but this one is pushed down to the scan and avoids parsing other rows.
            first_key = col(self.keys[0])
            df = df.filter(
                first_key.isin(list(self.cut_first_keys)) | first_key.isNull()
            )
        return df.filter(col(_GROUP).isNotNull())


def with_global_row_number(
    table: DataFrame, order: Sequence[str], col_name: str
) -> DataFrame:
    """Add a one-based row number over a total ordering of a stored table, avoiding a single-partition sort."""
    counted = SplitWindow.plan(table, [], order).add(
        table.withColumn(col_name, lit(1)), _ahead=before(F.sum, col_name)
    )
    return counted.withColumn(col_name, coalesce_zero("_ahead") + 1).drop("_ahead")


def _rows_per_piece(spark: SparkSession, row_count: int) -> int:
    """Return half the average rows per shuffle partition, subject to the session's limits and ``MAX_PIECES``."""
    target_rows = row_count // (2 * get_shuffle_partitions(spark))
    clamped_rows = min(
        max(target_rows, get_setting(spark, MIN_PIECE_ROWS_KEY)),
        get_setting(spark, MAX_PIECE_ROWS_KEY),
    )
    return max(clamped_rows, row_count // MAX_PIECES + 1)


def _sort_key(order: Sequence[str]) -> Column:
    return col(order[0]) if len(order) == 1 else struct(*order)
