"""Helpers for running this package's Python code on executors over size-bounded chunks of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import chain
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from meterline.llm.arrays import slice_by_size
from meterline.sources.scratch import create_scratch_folder

# Keep chunks small: intermediate arrays use tens of bytes per byte of input text.
CHUNK_BYTES = 3 * 2**20

_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to chunks of the sanitized ``text`` column as an Arrow UDF."""

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _release_memory_after(batches):
            yield from (func(texts[chunk]) for chunk in _chunk_slices(texts))

    ship_package(SparkSession.active())
    return arrow_udf(process_chunks, return_type)(sanitized_text())


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over size-bounded record batches of a DataFrame with a ``text`` column."""
    return map_text_partitions(
        df, lambda chunks: chain.from_iterable(map(func, chunks)), schema
    )


def map_text_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like ``map_texts``, but call ``func`` once per partition with an iterator over its chunks."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[chunk]
            for batch in _release_memory_after(batches)
            for chunk in _chunk_slices(batch["text"])
        )

    ship_package(df.sparkSession)
    return df.withColumn("text", sanitized_text()).mapInArrow(process_chunks, schema)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it need not be installed on them."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    folder = create_scratch_folder(spark)
    name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.write_bytes(name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folder / name)
    _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _release_memory_after(batches: Iterator) -> Iterator:
    """Yield a task's batches, then release unused Arrow memory, since the worker may stay idle for a long time."""
    yield from batches
    pa.default_memory_pool().release_unused()


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
