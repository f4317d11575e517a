"""Broadcast and join strategies for applying per-language character models to texts.

Small models are sent to every task. Large models stay in a table, and each block of texts is
joined to the entries it needs. Both strategies produce the same results.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, monotonically_increasing_id, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from jobweave.llm.blocks import BLOCK_BYTES, lengths_to_offsets, with_computed
from jobweave.llm.character_models import CharacterModel, GramKeys, Grams
from jobweave.operators.joins import lookup
from jobweave.scratch import materialize


@dataclass(frozen=True)
class BroadcastModels:
    """Models that are fully loaded in every task."""

    languages: Sequence[str]
    models: Mapping[str, CharacterModel]

    def with_computed(
        self, df: DataFrame, inputs: Sequence[Column], schema: str, compute: Callable
    ) -> DataFrame:
        """Add the columns in `schema` by applying `compute` to the models and inputs.

        Inputs must be non-null strings, and the first must be the text to look up.
        """
        return with_computed(df, inputs, schema, partial(compute, self.models))


@dataclass(frozen=True)
class JoinedModels:
    """Table-backed models that are accessed by join instead of being fully loaded in memory."""

    languages: Sequence[str]
    entries: DataFrame
    order: int

    def with_computed(
        self, df: DataFrame, inputs: Sequence[Column], schema: str, compute: Callable
    ) -> DataFrame:
        """Like `BroadcastModels.with_computed`, but `df` is read twice."""
        languages, order = self.languages, self.order
        struct = StructType.fromDDL(schema)
        fields = pa.schema(to_arrow_type(struct))
        names = [f"input_{i}" for i in range(len(inputs))]

        def get_lookup_keys(block: pa.Table) -> pa.Table:
            hashes = (
                GramKeys(Grams.of(block[names[0]], order).distinct)
                .hashes()
                .view(np.int64)
            )
            return pa.table(
                {"block": pa.repeat(block["block"][0], len(hashes)), "hash": hashes}
            )

        def compute_block(block: pa.Table, entries: pa.Table) -> pa.Table:
            arrays = (block[name].combine_chunks() for name in names)
            results = zip(
                compute(_build_models(entries, languages), *arrays), fields, strict=True
            )
            columns = {
                field.name: pa.array(values, field.type) for values, field in results
            }
            return pa.table({"digest": block["digest"], **columns})

        digest = concat(*(unhex(sha2(column, 256)) for column in inputs))
        texts = df.select(digest, *inputs).toDF("digest", *names)
        # Each block loads entries for all languages at once, so divide its size by their count.
        blocks = _assign_blocks(
            texts, names[0], max(BLOCK_BYTES // len(languages), 1)
        ).groupBy("block")
        lookup_keys = blocks.applyInArrow(get_lookup_keys, "block long, hash long")
        matched = lookup(lookup_keys, self.entries, "hash", "inner").groupBy("block")
        computed = blocks.cogroup(matched).applyInArrow(
            compute_block, f"digest binary, {schema}"
        )

        key, result = (f"{name}_{uuid.uuid4().hex}" for name in ("digest", "computed"))
        computed = computed.dropDuplicates(["digest"]).select(
            "digest", F.struct(*struct.names)
        )
        joined = lookup(
            df.withColumn(key, digest), materialize(computed.toDF(key, result)), key
        )
        output_columns = {name: col(result)[name] for name in struct.names}
        return joined.withColumns(output_columns).drop(key, result)


ModelSet = BroadcastModels | JoinedModels


def load_model_set(entries: DataFrame, order: int, broadcast_limit: int) -> ModelSet:
    """Load models from a materialized table of `lang`, `is_context`, `hash` and `value`."""
    sizes = dict(entries.groupBy("lang").count().collect())
    languages = sorted(sizes)
    if languages and sum(sizes.values()) > broadcast_limit:
        return JoinedModels(languages, entries, order)
    return BroadcastModels(languages, _build_models(entries.toArrow(), languages))


def _assign_blocks(df: DataFrame, text_column: str, block_bytes: int) -> DataFrame:
    """Assign one `block` id per roughly `block_bytes` of text and materialize the result."""

    def get_block_ids(texts: pa.Array, row_ids: pa.Array) -> list[pa.Array]:
        return [pa.repeat(row_ids[0], len(texts))]

    numbered = df.withColumn("block", monotonically_increasing_id())
    inputs = [col(text_column), col("block")]
    return materialize(
        with_computed(numbered, inputs, "block long", get_block_ids, block_bytes)
    )


def _build_models(
    entries: pa.Table, languages: Sequence[str]
) -> dict[str, CharacterModel]:
    lang_ids = pc.index_in(entries["lang"], pa.array(languages, pa.string())).to_numpy()
    ends = lengths_to_offsets(np.bincount(lang_ids, minlength=len(languages)))[1:]
    columns = [entries[name].to_numpy() for name in ("hash", "value", "is_context")]
    return {
        language: CharacterModel(*(column[indices] for column in columns))
        for language, indices in zip(
            languages, np.split(np.argsort(lang_ids, kind="stable"), ends)
        )
    }
