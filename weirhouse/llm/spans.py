"""Column expressions to find, format and mask text spans. Offsets are in code points; end offsets are exclusive."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    concat,
    concat_ws,
    element_at,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from weirhouse.functions.binding import let

CONTEXT_CHARS = 40


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima of an array of counts. Uses a doubling scan, as appending is quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(lit(2), step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    return let(
        values,
        lambda array: aggregate(
            sequence(lit(0), _ceil_log2(size(array))), array, scan_step
        ),
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, value, before, after)`` structs.

    ``before`` and ``after`` hold the context, bounded by adjacent matches. The pattern must not match an empty string.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(strides, lambda current, previous: current + previous),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        return let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[kind]``. Spans must be sorted by start; overlaps merge and keep the first kind."""

    def apply_masks(max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = span["start"] - max_ends[i]
            return when(
                gap >= 0,
                format_string(
                    "%s[%s]", substr(text, max_ends[i] + 1, gap), span["kind"]
                ),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            substr(text, element_at(max_ends, -1) + 1),
        )

    return let(prefix_scan(array_prepend(spans["end"], 0), greatest), apply_masks)


def _ceil_log2(count: Column) -> Column:
    return ceil(log2(greatest(count, lit(1)))).cast("int")
