"""Telling which rows cannot have a partner in a table, before any of them is shuffled.

The table's keys are aggregated into a Bloom filter of two bytes a key, which is broadcast. It
never rejects a row that has a partner, and lets about one in 200 of the others pass. Its size is
bounded: beyond 16 million keys it lets more pass, which costs the join that follows only time.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 16
_MAX_BLOCKS = 2**20
# So many bits of a key's hash choose one of the 64 bits of a word.
_BITS_PER_HASH = 6


def with_may_match(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], into: str
) -> DataFrame:
    """Add the flag `into`, which is false only if no row of `table` has the same `keys`.

    Keys are texts or integers, and null equals null. Starts no job; `table` is read twice.
    """
    wanted = floor(count("*") / _KEYS_PER_BLOCK) + 1
    n_blocks = table.agg(least(wanted, lit(_MAX_BLOCKS))).scalar()
    digest = xxhash64(*(col(key).cast("string") for key in keys))
    block = pmod(shiftright(digest, _WORDS_PER_BLOCK * _BITS_PER_HASH), n_blocks)
    bits = {}
    for n in range(_WORDS_PER_BLOCK):
        place = shiftright(digest, n * _BITS_PER_HASH).bitwiseAND(63).cast("int")
        bits[f"_word{n}"] = call_function("shiftleft", lit(1).cast("long"), place)

    blocks = table.withColumn("_block", block).groupBy("_block")
    sieve = blocks.agg(*(bit_or(bit).alias(word) for word, bit in bits.items()))
    probed = rows.withColumn("_block", block).join(broadcast(sieve), "_block", "left")
    all_set = reduce(
        and_, (bit.bitwiseAND(col(word)) != 0 for word, bit in bits.items())
    )
    return probed.withColumn(into, coalesce(all_set, lit(False))).drop("_block", *bits)


def apply_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """All `rows` whose `keys` are in `table`, and a few others."""
    return (
        with_may_match(rows, table, keys, "_may_match")
        .filter("_may_match")
        .drop("_may_match")
    )
