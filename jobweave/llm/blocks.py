"""Run NumPy and Arrow code on blocks of rows bounded by byte size."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 32
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_computed(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    compute: Callable[..., Sequence],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by calling `compute` with one Arrow array per input.

    Only `inputs` are serialized to Python workers. Block size is measured on the first input.
    """
    _set_default_batch_bytes(df)
    output_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_type))

    @arrow_udf(output_type)
    def compute_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in blocks(batches, block_bytes):
            results = zip(compute(*block.flatten()), fields, strict=True)
            arrays = [pa.array(values, field.type) for values, field in results]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    temp_col = f"computed_{uuid.uuid4().hex}"
    # Mark the UDF nondeterministic to prevent filter pushdown, which would evaluate it twice.
    computed = df.withColumn(
        temp_col, compute_blocks.asNondeterministic()(input_struct)
    )
    return computed.withColumns(
        {field: col(temp_col)[field] for field in output_type.names}
    ).drop(temp_col)


def blocks(
    batches: Iterable[pa.StructArray], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.StructArray]:
    """Rebatch rows, ending each block with the row where the first field reaches `block_bytes`."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            _byte_sizes(batch.field(0)) + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining_bytes -= byte_offsets[stop] - byte_offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield from _flush_block(pending)
                pending, remaining_bytes = [], block_bytes
    if pending:
        yield from _flush_block(pending)


def map_blocks(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Iterable[Sequence]],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `compute` to each block of rows and return the column batches it yields."""
    _set_default_batch_bytes(df)
    arrow_schema = pa.schema(to_arrow_type(StructType.fromDDL(schema)))

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(
            (batch.to_struct_array() for batch in batches), block_bytes
        ):
            for columns in compute(*block.flatten()):
                results = zip(columns, arrow_schema, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(compute_blocks, schema)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit each string."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at zero and ending at the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def group_into_lists(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group values into `num_lists` lists by `parent_indices`, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(parent_indices, minlength=num_lists)), values
    )


def concat_lists(lists: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _flush_block(chunks: list[pa.StructArray]) -> Iterator[pa.StructArray]:
    yield pa.concat_arrays(chunks)
    # Python workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def _set_default_batch_bytes(df: DataFrame) -> None:
    """Cap the Arrow batch size unless already set, since each batch has several off-heap copies."""
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, str(2 * BLOCK_BYTES)))


def _byte_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        width = values.type.value_type.byte_width
        return pc.list_value_length(values).fill_null(0).to_numpy() * width
    return pc.binary_length(values).fill_null(0).to_numpy()
