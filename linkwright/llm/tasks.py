"""Helpers for running Arrow UDFs over texts in size-bounded chunks inside Spark tasks."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sanitized document text used by every operator: null becomes an empty string and invalid UTF-8 becomes U+FFFD.
TEXT_EXPR = "make_valid_utf8(coalesce(string(text), ''))"

_CHUNK_BYTES = 1 << 20


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of about `chunk_bytes` bytes, without splitting any text.

    Processing a whole Spark batch at once would make the intermediate arrays too large.
    """
    lengths = pc.binary_length(texts).to_numpy()
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // chunk_bytes, prepend=-1)
    ).tolist()
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
        yield texts[start:end]
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of `TEXT_EXPR` as an Arrow UDF. It must return one `return_type` value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_chunks(batch, chunk_bytes))

    return F.arrow_udf(process_batches, return_type)(F.expr(TEXT_EXPR))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any existing columns with the same names."""
    temp_name = f"results_{uuid4().hex}"
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {name: F.col(temp_name)[name] for name in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def cache_per_worker[Data, Built](
    spark: SparkSession, data: Data, factory: Callable[[Data], Built]
) -> Callable[[], Built]:
    """Broadcast `data` and return a getter for tasks that lazily computes `factory(data)` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_create
