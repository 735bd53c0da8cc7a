"""Run vectorized Python functions over text inside Spark tasks, in chunks of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

# Added to each row's text size so that chunks of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 64

CACHE_MAX_BYTES = 160 << 20
CACHE_ENTRY_OVERHEAD_BYTES = 160

ChunkFunction = Callable[[pa.RecordBatch], dict]


def map_texts(
    df: DataFrame, output_ddl: str, make_chunk_fn: Callable[[], ChunkFunction]
) -> DataFrame:
    """Replace the ``text`` column, which must not be null, with the columns defined by ``output_ddl``.

    Each task calls ``make_chunk_fn`` once. The returned function takes a chunk of rows and returns one array per
    output column. Unless it emits exactly one result per row, it must also return ``owner``, the input row index
    of each result. Invalid UTF-8 bytes are replaced with U+FFFD before the function is called.
    """
    output_fields = StructType.fromDDL(output_ddl)
    passthrough_cols = [name for name in df.columns if name != "text"]
    arrow_fields = to_arrow_schema(output_fields)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_fn = make_chunk_fn()
        for chunk in iter_chunks(batches):
            outputs = chunk_fn(chunk)
            result = (
                chunk.select(passthrough_cols).take(outputs["owner"])
                if "owner" in outputs
                else chunk.select(passthrough_cols)
            )
            for field in arrow_fields:
                result = result.append_column(
                    field, pa.array(outputs[field.name], field.type)
                )
            yield result

    schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *output_fields]
    )
    return df.withColumn("text", make_valid_utf8("text")).mapInArrow(
        process_batches, schema
    )


def cache_per_worker(
    spark: SparkSession, make_chunk_fn: Callable[[], ChunkFunction]
) -> Callable[[], ChunkFunction]:
    """Cache ``make_chunk_fn`` per Python worker, so tasks share state such as lookup tables and a ``BatchCache``.

    A worker keeps a broadcast value between tasks and releases it when it moves on to other work.
    """
    worker_cache = spark.sparkContext.broadcast([])

    def get_or_create() -> ChunkFunction:
        if not worker_cache.value:
            worker_cache.value.append(make_chunk_fn())
        return worker_cache.value[0]

    return get_or_create


def iter_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` of ``text`` each. Longer texts are not split."""
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch["text"]).to_numpy() + ROW_OVERHEAD_BYTES,
            target_bytes,
        ):
            yield batch.slice(start, end - start)


def split_by_size(sizes: Sequence[int], target_size: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) ranges whose ``sizes``, excluding each range's last item, sum to less than ``target_size``."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each item when concatenated, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray, sizes: Sequence[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


class ScalarCache(dict):
    """Like ``BatchCache``, but ``compute`` takes a single string. A cache hit costs one dict lookup."""

    def __init__(
        self, compute: Callable[[str], bytes], capacity: int = CACHE_MAX_BYTES
    ):
        self._compute = compute
        self._capacity = capacity
        self._size = 0

    def __missing__(self, key: str) -> bytes:
        if self._size > self._capacity:
            self.clear()
            self._size = 0
        self[key] = value = self._compute(key)
        self._size += CACHE_ENTRY_OVERHEAD_BYTES + len(key) + len(value)
        return value


class BatchCache:
    """Memoize ``compute`` for the strings a task has seen, since most words occur many times.

    ``compute`` takes a list of strings and returns bytes for each. The cache is cleared once it exceeds ``capacity``.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], list[bytes]],
        capacity: int = CACHE_MAX_BYTES,
    ):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[str, bytes] = {}
        self._size = 0

    def joined(self, sequences: list[list[str]]) -> list[bytes]:
        """Return the concatenated values of each sequence's strings, computing any that are not cached."""
        if self._size > self._capacity:
            self._known, self._size = {}, 0
        if missing := list(set().union(*sequences).difference(self._known)):
            values = self._compute(missing)
            self._known.update(zip(missing, values, strict=True))
            self._size += (
                CACHE_ENTRY_OVERHEAD_BYTES * len(missing)
                + sum(map(len, missing))
                + sum(map(len, values))
            )
        return [
            b"".join(map(self._known.__getitem__, sequence)) for sequence in sequences
        ]
