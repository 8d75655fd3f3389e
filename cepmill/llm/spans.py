"""Column expressions that locate and replace spans of text. Offsets are in code points."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    concat,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    nvl,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

_PAGE_SIZE = 512


def find_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (start, end, value), with exclusive ends."""

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        offset_deltas = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        return zip_with(values, _prefix_scan(offset_deltas, Column.__add__), build_span)

    def build_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    matches = array(regexp_extract_all(text, lit(pattern), 0))
    return flatten(
        transform(F.filter(matches, lambda values: size(values) > 0), locate_matches)
    )


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace each of the sorted spans in the text. Overlapping spans share the first's replacement.

    Seeking to a string offset requires a scan from the start, so the text between spans is
    extracted from small fixed-size pages.
    """

    def apply_replacements(pages: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            page_indices = sequence(
                (start / _PAGE_SIZE).cast("int"), (end / _PAGE_SIZE).cast("int")
            )
            page_text = array_join(
                transform(page_indices, lambda index: get(pages, index)), ""
            )
            return substr(page_text, start % _PAGE_SIZE + 1, end - start)

        def render_segment(span: Column, prev_end: Column) -> Column:
            return when(span.isNull(), slice_text(prev_end, length(text))).when(
                span.start >= prev_end,
                concat(slice_text(prev_end, span.start), replacement_fn(span)),
            )

        return array_join(zip_with(spans, _running_max_end(spans), render_segment), "")

    text_pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)
    return transform(array(text_pages), apply_replacements)[0]


def drop_overlapping_spans(
    spans: Column, is_droppable: Callable[[Column], Column]
) -> Column:
    """Drop spans that satisfy `is_droppable` and overlap another span. `spans` must be sorted."""

    def should_keep(span: Column, index: Column, max_ends: Column) -> Column:
        next_start = nvl(get(spans, index + 1).start, span.end)
        return ~is_droppable(span) | (
            (max_ends[index] <= span.start) & (span.end <= next_start)
        )

    def filter_spans(max_ends: Column) -> Column:
        return F.filter(spans, lambda span, index: should_keep(span, index, max_ends))

    return transform(array(_running_max_end(spans)), filter_spans)[0]


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum end offset before each span and after the last one."""
    return array_prepend(_prefix_scan(spans.end, greatest), 0)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling, since each array append makes a copy."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda value, index: nvl(combine(value, get(acc, index - stride)), value),
        )

    return aggregate(sequence(lit(0), floor(log2(size(values) + 1))), values, scan_step)
