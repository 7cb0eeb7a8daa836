"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_CHARS = 1024


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    return F.regexp_count(or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; inside a lambda Spark would recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array with an associative ``combine``.

    The stride doubles at each step, so the cost is O(n log n), compared with O(n^2) for repeatedly
    appending to an array.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    def run_scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(initial))) - 1),
            initial,
            scan_step,
        )

    return let(values.cast("array<bigint>"), run_scan)


def running_sum(values: Column) -> Column:
    return prefix_scan(values, lambda left, right: left + right)


def substrings(text: Column, spans: Column) -> Column:
    """Extract a substring of ``text`` for each ``start, end`` span (zero-based code points, end exclusive).

    ``substring`` scans from the start of the string, so the text is split into short chunks first.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        first, last = (
            (span[field] / _CHUNK_CHARS).cast("int") for field in ("start", "end")
        )
        enclosing_text = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
        offset = span["start"] % _CHUNK_CHARS
        length = span["end"] - span["start"]
        return enclosing_text.substr(offset.cast("int") + 1, length.cast("int"))

    text_chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return let(
        text_chunks,
        lambda chunks: F.transform(spans, lambda span: extract_span(chunks, span)),
    )
