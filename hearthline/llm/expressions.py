"""Array and text expressions that stay fast on very long values. All of them run in the JVM."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.text import quoted

# Matches a word character in any Unicode script.
WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"

_PAGE_CHARS = 1024


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating `value` once. Spark otherwise re-evaluates it at each reference in a lambda."""
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]


def pack_row_struct(df: DataFrame, *exclude: str) -> Column:
    """Pack all columns except `exclude` into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(
        *(quoted(name) for name in df.columns if name.lower() not in exclude)
    ).alias("row")


def words_of(text: Column) -> Column:
    """Extract lowercase words, defined as runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{WORD_CHARACTER}++"), 0)


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the exclusive prefix scan of non-negative numbers, starting from 0. Defaults to a prefix sum.

    Appending to an array one element at a time is quadratic, so blocks are scanned separately, each starting from
    the scan of the block totals.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_total(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        return F.slice(
            F.aggregate(items, F.array(initial), append_total), 1, F.size(items)
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = (2 * F.cbrt(F.size(items)) + 8).cast("int")
        starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), block_size)
        return F.transform(starts, lambda start: F.slice(items, start, block_size))

    def scan_blocks(blocks: Column) -> Column:
        zero = F.lit(0).cast("long")
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(
                block, zero, lambda acc, item: combine(acc, item)
            ),
        )
        return F.flatten(
            F.zip_with(blocks, bound(totals, lambda items: scan(items, zero)), scan)
        )

    return bound(bound(values, split_into_blocks), scan_blocks)


def with_substrings(
    text: Column, func: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call `func` with a ``substring(start, end)`` function that slices `text` by code point, clamped to its length.

    Spark's ``substring`` scans from the start of the text on every call, so the text is first split into pages.
    """

    def apply_to_pages(pages: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            offset = (start % _PAGE_CHARS).cast("int")
            length = F.greatest(end - start, F.lit(0)).cast("int")
            first_page = (start / _PAGE_CHARS).cast("int")
            extra_pages = ((offset + length) / _PAGE_CHARS).cast("int")
            return F.substring(
                F.array_join(F.slice(pages, first_page + 1, extra_pages + 1), ""),
                offset + 1,
                length,
            )

        return func(substring)

    return bound(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0),
        apply_to_pages,
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``start, end, value``, with end-exclusive code point offsets."""

    def locate_matches(matches: Column) -> Column:
        def build_spans(gaps: Column) -> Column:
            starts = F.zip_with(
                exclusive_scan(
                    F.zip_with(gaps, matches, lambda gap, value: gap + F.length(value))
                ),
                gaps,
                add,
            )
            return F.zip_with(starts, matches, make_span)

        gaps = F.transform(
            F.slice(F.split(text, pattern), 1, F.size(matches)),
            lambda gap: F.length(gap),
        )
        return F.when(F.size(matches) > 0, bound(gaps, build_spans)).otherwise(
            F.array()
        )

    def add(offset: Column, gap: Column) -> Column:
        return offset + gap

    def make_span(start: Column, value: Column) -> Column:
        return F.struct(
            start.alias("start"),
            (start + F.length(value)).alias("end"),
            value.alias("value"),
        )

    return bound(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
