"""Helpers for running Arrow code in Spark tasks with bounded memory and truncating lineage between operator steps."""

from __future__ import annotations

import ctypes
import gc
import io
import platform
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.session import session_settings
from tillwise.sources.files import Location
from tillwise.sources.scratch import materialize, get_checkpoint_dir

# Target bytes of text per slice. Vectorised code needs tens of bytes of working memory per byte of text.
SLICE_BYTES = 3 * 2**20

# Each task and its Python worker hold several copies of a batch (64 MB by default) and never release that memory.
ARROW_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(2 * SLICE_BYTES))

Columns = dict[str, object]
State = TypeVar("State")


@cache
def ship_library(context: SparkContext) -> None:
    """Distribute the package to the executors once, via shared storage. Skipped if it was deployed as a zip."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession(context)
    zip_path = (
        Location(spark, get_checkpoint_dir(spark)).temporary_child("tillwise-code")
        / "tillwise-tasks.zip"
    )
    zip_path.create(buffer.getvalue())
    context.addPyFile(str(zip_path))


def prepare_task_schema(df: DataFrame, schema: str) -> pa.Schema:
    """Convert a task's DDL output schema to an Arrow schema.

    Also distributes the package so that executors can import the task's code, and lowers the Arrow batch size unless
    it is already configured on the session.
    """
    spark = df.sparkSession
    ship_library(spark.sparkContext)
    if spark.conf.get(ARROW_BATCH_CONF[0], None) is None:
        spark.conf.set(*ARROW_BATCH_CONF)
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns listed in ``schema``, cast to its types."""
    return pa.RecordBatch.from_pydict(
        {name: columns[name] for name in schema.names}, schema
    )


def batch_to_columns(batch: pa.RecordBatch) -> Columns:
    return dict(zip(batch.schema.names, batch.columns, strict=True))


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused, so retained memory adds to the next task's peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


@lru_cache(maxsize=1)
def resident(build: Callable[..., State], *arguments: bytes | str) -> State:
    """Return ``build(*arguments)``, e.g. a tokenizer, cached on the worker while its tasks set ``uses_resident``."""
    return build(*arguments)


def _evict_worker_cache() -> None:
    if resident.cache_info().currsize:
        resident.cache_clear()
        gc.collect()
        release_memory()


def slice_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices of about ``slice_bytes`` each, given the size of every row."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    total_bytes = int(sizes.sum()) + 1
    starts = np.flatnonzero(
        np.diff(offsets * round(total_bytes / slice_bytes) // total_bytes, prepend=-1)
    )
    for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=False):
        yield batch.slice(start, stop - start)
    release_memory()


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches by the byte length of their ``text`` column, if present. Individual texts are never split."""
    for batch in batches:
        if "text" in batch.schema.names:
            yield from slice_batch(
                batch, pc.binary_length(batch["text"]).to_numpy(), slice_bytes
            )
        else:
            yield batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    uses_resident: bool = False,
) -> DataFrame:
    """Apply ``func`` to each partition. It takes an iterator of batch slices and yields dicts of columns.

    Unless ``uses_resident`` is set, the worker first evicts anything an earlier operator cached in :func:`resident`.
    """
    arrow_schema = prepare_task_schema(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not uses_resident:
            _evict_worker_cache()
        return (
            to_record_batch(columns, arrow_schema)
            for columns in func(slice_text_batches(batches))
        )

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    uses_resident: bool = False,
) -> DataFrame:
    """Apply ``func`` to each batch slice. Schema columns that it does not return are passed through from the input."""
    return map_partitions(
        df,
        lambda batches: (batch_to_columns(batch) | func(batch) for batch in batches),
        schema,
        uses_resident,
    )


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back. Upstream shuffle files are cleaned up immediately."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)
