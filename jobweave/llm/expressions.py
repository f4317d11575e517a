"""Column expressions for text and spans, using only built-in Spark functions.

A span is a struct of zero-based code point offsets: `start` (inclusive) and `end` (exclusive).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

_SCAN_BLOCK_SIZE = 256
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes texts with duplicate or null IDs.

    Keys sort by `id`, with nulls last.
    """
    doc_id = col(id_column)
    return named_struct(
        unnamed=doc_id.isNull(), id=doc_id, text_hash=xxhash64(text_column)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Inside a lambda, Spark would otherwise re-evaluate it for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of a numeric array with `combine`, starting from 0.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """
    zero = lit(0).cast("long")

    def scan(items: Column, start: Column) -> Column:
        return aggregate(
            items,
            array(start),
            lambda acc, x: concat(acc, array(combine(element_at(acc, -1), x))),
            lambda acc: F.slice(acc, 1, size(acc) - 1),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), size(items) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda b: aggregate(b, zero, lambda acc, x: combine(acc, x))
        )
        return flatten(zip_with(blocks, scan(totals, zero), scan))

    return let(let(values, split_into_blocks), scan_blocks)


def span(start: Column, end: Column) -> Column:
    return named_struct(start=start.cast("long"), end=end.cast("long"))


def merged(spans: Column) -> Column:
    """Sort spans and merge any that overlap or are adjacent."""

    def merge_sorted(sorted_spans: Column) -> Column:
        prev_max_ends = exclusive_scan(sorted_spans["end"], greatest)
        gaps = zip_with(prev_max_ends, sorted_spans["start"], span)
        gaps = F.filter(gaps, lambda gap, i: (i == 0) | (gap["start"] < gap["end"]))
        max_end = array(array_max(sorted_spans["end"]))
        return let(
            gaps,
            lambda g: zip_with(
                g["end"], F.slice(concat(g["start"], max_end), 2, size(g)), span
            ),
        )

    return let(sort_array(spans), merge_sorted)


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring covered by each span.

    Uses fixed-width UTF-32, since every UTF-8 slice would scan the text from the beginning.
    """

    def extract(utf32: Column, s: Column) -> Column:
        start = (s["start"] * 4 + 1).cast("int")
        length = (s["end"] - s["start"]).cast("int") * 4
        with_bom = concat(lit(_UTF32_BYTE_ORDER_MARK), substring(utf32, start, length))
        return decode(with_bom, "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda s: extract(utf32, s)),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span with `replacement`, merging overlapping or adjacent spans first."""

    def invert_spans(merged_spans: Column) -> Column:
        starts = concat(array(lit(0)), merged_spans["end"])
        return zip_with(
            starts, concat(merged_spans["start"], array(F.length(text))), span
        )

    def replace(target_spans: Column) -> Column:
        fragments = extract_spans(text, let(merged(target_spans), invert_spans))
        return when(
            size(target_spans) > 0, array_join(fragments, replacement)
        ).otherwise(text)

    return let(spans, replace)
