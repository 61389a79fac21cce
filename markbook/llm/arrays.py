"""Array expressions whose cost is near-linear in text length.

A span is a struct with a zero-based ``start`` and an exclusive ``end``.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``; a lambda would otherwise recompute it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def count_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy a predicate."""
    return F.size(F.filter(values, predicate))


def span(start: Column, end: Column) -> Column:
    """Build a span struct."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge(boundaries: Column) -> Column:
        # With starts and ends sorted independently, an end before the next start indicates a gap.
        starts = boundaries["starts"]
        ends = boundaries["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (F.get(ends, i - 1) < start)
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    def sort_boundaries(input_spans: Column) -> Column:
        starts = F.sort_array(input_spans["start"])
        ends = F.sort_array(input_spans["end"])
        return F.struct(starts.alias("starts"), ends.alias("ends"))

    return bind(bind(spans, sort_boundaries), merge)


def sum_span_lengths(spans: Column) -> Column:
    """Return the total length of the spans."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(spans, zero, lambda acc, s: acc + s["end"] - s["start"])


def find_span_gaps(spans: Column, length: Column) -> Column:
    """Return the gaps around and between sorted, disjoint spans; the outer two may be empty."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], length)
    return F.zip_with(starts, ends, span)


def slice_bytes(data: Column, spans: Column) -> Column:
    """Extract a slice of a binary value for each span."""

    def extract_slices(buffer: Column) -> Column:
        return F.transform(
            spans, lambda s: buffer.substr(s["start"] + 1, s["end"] - s["start"])
        )

    return bind(data, extract_slices)


def slice_text(text: Column, spans: Column) -> Column:
    """Extract a substring for each span of code points.

    UTF-32 is fixed-width, so it allows random access to each span. Its decoder strips one leading
    byte-order mark (BOM), so an extra BOM is prepended to each slice to preserve its content.
    """
    byte_spans = F.transform(spans, lambda s: span(4 * s["start"], 4 * s["end"]))
    parts = slice_bytes(F.encode(text, "UTF-32"), byte_spans)
    return F.transform(
        parts, lambda part: F.decode(F.concat(F.lit(BOM_UTF32_BE), part), "UTF-32")
    )
