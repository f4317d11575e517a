import operator
import random
from itertools import accumulate

import pyarrow as pa
from pyspark.sql.functions import col

from jobweave.llm.blocks import blocks
from jobweave.llm.expressions import merged, replace_spans, exclusive_scan


def test_exclusive_scan_across_block_boundaries(spark):
    arrays = [(list(range(1, size + 1)),) for size in (0, 1, 255, 256, 257, 1000)]
    df = spark.createDataFrame(arrays, "values array<int>")
    for values, prefix_sums in df.select(
        "values", exclusive_scan(col("values"), operator.add)
    ).collect():
        assert prefix_sums == list(accumulate(values, initial=0))[:-1]


def test_merges_and_replaces_spans_by_code_point_offsets(spark):
    rng, text = random.Random(1), "a😀﻿é" * 10
    starts = [rng.choices(range(36), k=count) for count in (0, 1, 2, 5, 9, 30)]
    cases = [
        (text, [(start, start + rng.randint(1, 4)) for start in case])
        for case in starts
    ]
    df = spark.createDataFrame(
        cases, "text string, spans array<struct<start: long, end: long>>"
    )

    result_df = df.select(
        "spans", merged(df.spans), replace_spans(df.text, df.spans, "#")
    )

    for spans, merged_spans, replaced_text in result_df.collect():
        covered = {pos for start, end in spans for pos in range(start, end)}
        expected_starts = sorted(pos for pos in covered if pos - 1 not in covered)
        assert [span.start for span in merged_spans] == expected_starts
        assert {
            pos for start, end in merged_spans for pos in range(start, end)
        } == covered
        expected_chars = (
            "#" * (pos in expected_starts) if pos in covered else c
            for pos, c in enumerate(text)
        )
        assert replaced_text == "".join(expected_chars)


def test_blocks_are_size_bounded_and_preserve_all_rows_in_order():
    texts = ["x" * size for size in (10, 5000, 0, 300, 300, 300, 300, 1)]
    rows = pa.StructArray.from_arrays([texts], ["text"])
    actual = [
        block.field(0).to_pylist()
        for block in blocks([rows[:3], rows[3:3], rows[3:]], 1000)
    ]
    assert actual == [texts[:2], texts[2:6], texts[6:]]
