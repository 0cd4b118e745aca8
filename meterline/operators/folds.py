"""Window functions that ``SplitWindow.add`` can compute across the piece boundaries of a split group.

Each function ignores nulls and returns null if its frame has no non-null values.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    max_by,
    min_by,
    when,
)

Aggregate = Callable[[Column], Column]

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing

_COMBINERS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


@dataclass(frozen=True)
class WindowFold:
    """A window function on the column ``source``, with the two steps that extend it across piece boundaries.

    ``over(name, keys, order)`` builds the window expression for the named column. ``condense(value, position)``
    reduces a piece to a single partial aggregate. ``combine(local, carried)`` merges a row's result within its
    own piece with the result from the other pieces.
    """

    source: str
    over: Callable[[str, Sequence[str], Sequence[str]], Column]
    condense: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous(source: str) -> WindowFold:
    """Build a fold that returns the nearest non-null value in the preceding rows."""
    return _nearest(source, "lag", max_by)


def following(source: str) -> WindowFold:
    """Build a fold that returns the nearest non-null value in the following rows."""
    return _nearest(source, "lead", min_by)


def before(aggregate: Aggregate, source: str) -> WindowFold:
    """Build a fold that applies ``F.sum``, ``F.min`` or ``F.max`` to the preceding rows."""
    return _running(
        aggregate, source, asc, lambda window: window.rowsBetween(_START, -1)
    )


def strictly_before(aggregate: Aggregate, source: str) -> WindowFold:
    """Like ``before``, but exclude ties with the current row. Requires ordering by a single integer column."""
    return _running(
        aggregate, source, asc, lambda window: window.rangeBetween(_START, -1)
    )


def after(aggregate: Aggregate, source: str) -> WindowFold:
    """Build a fold over the following rows, in reverse because an unbounded following frame takes quadratic time."""
    return _running(
        aggregate, source, desc, lambda window: window.rowsBetween(_START, -1)
    )


def overall(aggregate: Aggregate, source: str) -> WindowFold:
    """Build a fold that aggregates all rows in the group."""
    fold = _running(
        aggregate, source, asc, lambda window: window.rowsBetween(_START, _END)
    )
    # The aggregate over all pieces already includes the current row's piece.
    return replace(fold, combine=lambda local, carried: coalesce(carried, local))


def _nearest(
    source: str, offset_fn: str, agg: Callable[[Column, Column], Column]
) -> WindowFold:
    def over(name: str, keys: Sequence[str], order: Sequence[str]) -> Column:
        return expr(f"{offset_fn}(`{name}`) IGNORE NULLS").over(
            Window.partitionBy(*keys).orderBy(*order)
        )

    return WindowFold(
        source,
        over,
        lambda value, position: agg(value, when(value.isNotNull(), position)),
        coalesce,
    )


def _running(
    aggregate: Aggregate,
    source: str,
    direction: Callable[[str], Column],
    frame: Callable[[WindowSpec], WindowSpec],
) -> WindowFold:
    def over(name: str, keys: Sequence[str], order: Sequence[str]) -> Column:
        return aggregate(col(name)).over(
            frame(Window.partitionBy(*keys).orderBy(*map(direction, order)))
        )

    return WindowFold(
        source, over, lambda value, position: aggregate(value), _COMBINERS[aggregate]
    )
