"""Edit similarity checks for pairs of normalized lines, using only column expressions.

Edit distance takes quadratic time, so cheaper bounds are checked first. They never change the result: for any
segmentation of the two lines, the segment distances sum to an upper bound, and character counts give a lower bound.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    call_function,
    ceil,
    coalesce,
    concat,
    flatten,
    floor,
    get,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    nvl,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

from meterline.functions.columns import bind_once

_MIN_ANCHOR_BYTES = 6
# Line lengths above which the anchor bound and the last two bounds, respectively, are worth computing.
_MEASURED_AT_ONCE, _LONG_LINE = 120, 1_000
# A segment's exact distance is computed only if its length is at most this factor times sqrt(line length).
_SEGMENT_SQRT_FACTOR = 10


def are_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Return whether ``1 - edit_distance / max_length`` is at least ``min_similarity``."""
    max_length = greatest(length(left), length(right))
    max_distance = floor(max_length * (1 - min_similarity) + 1e-6).cast("int")
    return (
        when(F.abs(length(left) - length(right)) > max_distance, False)
        .when(_word_aligned_upper_bound(left, right) <= max_distance, True)
        .when(
            (max_length > _MEASURED_AT_ONCE)
            & (_anchor_upper_bound(left, right) <= max_distance),
            True,
        )
        .when(
            (max_length > _LONG_LINE) & (_bag_distance(left, right) > max_distance),
            False,
        )
        .when(
            (max_length > _LONG_LINE)
            & (_equal_split_upper_bound(left, right, max_length) <= max_distance),
            True,
        )
        .otherwise(call_function("levenshtein", left, right, max_distance) >= 0)
    )


def _word_aligned_upper_bound(left: Column, right: Column) -> Column:
    """Bound the distance by comparing words by position. The bound is tight when words were only substituted."""

    def word_distance(left_word: Column, right_word: Column) -> Column:
        return coalesce(
            _levenshtein(left_word, right_word),
            length(coalesce(left_word, right_word)) + 1,
        )

    return _array_sum(zip_with(split(left, " "), split(right, " "), word_distance))


def _anchor_upper_bound(left: Column, right: Column) -> Column:
    """Bound the distance by splitting before anchors: selected long words that occur exactly once in each line.

    This keeps prose aligned across insertions and deletions.
    """

    def build_split_pattern(words: Column) -> Column:
        duplicates = flatten(
            transform(
                words,
                lambda line_words: bind_once(
                    sort_array(line_words), _adjacent_duplicates
                ),
            )
        )
        anchors = bind_once(
            array_except(array_intersect(words[0], words[1]), duplicates),
            _downsample_anchors,
        )
        return concat(lit("(?= (?:"), array_join(anchors, "|"), lit(") )"))

    long_words = array(
        *[F.filter(split(line, " "), _is_long_word) for line in (left, right)]
    )
    return bind_once(
        bind_once(long_words, build_split_pattern),
        lambda pattern: _segmented_upper_bound(
            left, right, lambda line: split(line, pattern)
        ),
    )


def _equal_split_upper_bound(left: Column, right: Column, max_length: Column) -> Column:
    """Bound the distance by splitting both lines at word boundaries into the same number of segments.

    This suits repetitive text, which has no anchors.
    """

    def split_evenly(words: Column, num_segments: Column) -> Column:
        def build_segment(index: Column) -> Column:
            start, end = (
                call_function("div", boundary * size(words), num_segments)
                for boundary in (index, index + 1)
            )
            segment_words = F.slice(
                words, (start + 1).cast("int"), (end - start).cast("int")
            )
            return array_join(array_append(segment_words, ""), " ")

        return transform(sequence(lit(0), num_segments - 1), build_segment)

    def compute_bound(num_segments: Column) -> Column:
        return _segmented_upper_bound(
            left,
            right,
            lambda line: bind_once(
                split(line, " "), lambda words: split_evenly(words, num_segments)
            ),
        )

    return bind_once(ceil(sqrt(max_length)), compute_bound)


def _bag_distance(left: Column, right: Column) -> Column:
    """Count the longer line's unmatched characters, ignoring order. Each needs an edit, so this is a lower bound."""

    def count_matches(char: Column) -> Column:
        byte_counts = [
            octet_length(line) - octet_length(replace(line, char))
            for line in (left, right)
        ]
        return (least(*byte_counts) / octet_length(char)).cast("int")

    num_matches = _array_sum(
        transform(array_remove(array_distinct(split(left, "")), ""), count_matches)
    )
    return greatest(length(left), length(right)) - num_matches


def _segmented_upper_bound(
    left: Column, right: Column, split_fn: Callable[[Column], Column]
) -> Column:
    """Sum the segment distances. Oversized segments that differ count as fully replaced, preserving the upper bound."""
    max_segment_bytes = _SEGMENT_SQRT_FACTOR * sqrt(octet_length(left))

    def segment_distance(left_segment: Column, right_segment: Column) -> Column:
        left_segment = nvl(left_segment, lit(""))
        right_segment = nvl(right_segment, lit(""))
        replacement_cost = greatest(
            octet_length(left_segment), octet_length(right_segment)
        )
        return when(
            (replacement_cost > max_segment_bytes) & (left_segment != right_segment),
            replacement_cost,
        ).otherwise(_levenshtein(left_segment, right_segment))

    return _array_sum(zip_with(split_fn(left), split_fn(right), segment_distance))


def _levenshtein(left: Column, right: Column) -> Column:
    return when(left == right, 0).otherwise(levenshtein(left, right))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0), lambda acc, x: acc + x)


def _is_long_word(word: Column) -> Column:
    return octet_length(word) >= _MIN_ANCHOR_BYTES


def _adjacent_duplicates(words: Column) -> Column:
    return F.filter(words, lambda word, index: word == get(words, index + 1))


def _downsample_anchors(anchors: Column) -> Column:
    """Downsample anchors to balance shorter segments against the cost of searching for more anchors."""
    step = ceil(sqrt(size(anchors)) / 3)
    return F.filter(anchors, lambda _, index: index % step == 0)
