"""Read an append-only table as a stream and commit each micro-batch to a store exactly once."""

from __future__ import annotations

import hashlib
import os
import re
import threading
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillwise.errors import TillwiseError
from tillwise.session import session_settings
from tillwise.sources.files import Location
from tillwise.sources.schemas import TABLE_SCHEMAS, to_ddl
from tillwise.sources.store import PLAIN_TABLE_PATTERN, Transaction, Store

# Keep state that grows with the customer count off-heap in RocksDB, and upload only its changelog at each checkpoint.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of micro-batches between small-file compactions.
COMPACT_EVERY = 32

# How often a long-running stream polls its source table for new commits.
COMMIT_POLL_SECONDS = 2


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval for a stream.

    A micro-batch contains whole files: at least one, and up to ``batch_bytes`` (default: 1 GiB per cluster core). With
    an ``interval`` such as '1 minute' the job polls until stopped; without one it exits after processing all available
    data.
    """

    batch_bytes: int | None = None
    interval: str | None = None


DEFAULT_TRIGGER = Pace()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and the store transaction that commits its writes."""

    number: int
    rows: DataFrame
    change: Transaction
    _cleanup: ExitStack

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist a reused DataFrame until the batch completes. Lost blocks are recomputed."""
        self._cleanup.callback(df.unpersist)
        return df.persist()


@dataclass(frozen=True)
class StreamSource:
    """A source table to read as a stream, with an optional streaming transformation in ``prepare``."""

    source: str
    table: str
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df

    def paths(self, spark: SparkSession) -> list[str]:
        return Store(spark, self.source).paths(self.table)

    def read(self, spark: SparkSession, paths: list[str], trigger: Pace) -> DataFrame:
        """Stream from the committed directories and the plain ``<table>.parquet``, where files may arrive at any time.

        The glob lists each committed directory explicitly, so the stream never reads uncommitted writes.
        """
        options = {
            "maxBytesPerTrigger": trigger.batch_bytes
            or spark.sparkContext.defaultParallelism * 2**30,
            # By default Spark skips files more than a week older than the newest one.
            "maxFileAge": "36500d",
        }

        def read_stream(path: str, **kwargs: str) -> DataFrame:
            columns = TABLE_SCHEMAS[self.table]
            return (
                spark.readStream.schema(to_ddl(columns))
                .options(**options, **kwargs)
                .parquet(path)
                .select(*columns)
            )

        plain_paths = [path for path in paths if PLAIN_TABLE_PATTERN.match(path)]
        committed_paths = [
            path for path in paths if not PLAIN_TABLE_PATTERN.match(path)
        ]
        # A checkpoint fixes the number of sources, so define one for committed directories even before any exist.
        streams = [
            read_stream(
                _paths_to_glob(
                    committed_paths
                    or [f"{Location(spark, self.source)}/{self.table}/none"]
                )
            )
        ]
        if plain_paths:
            root = PLAIN_TABLE_PATTERN.match(plain_paths[0]).group()
            if Location(spark, root).is_file():
                streams.append(read_stream(_paths_to_glob(plain_paths)))
            else:
                streams.append(
                    read_stream(root)
                    if plain_paths == [root]
                    else read_stream(_paths_to_glob(plain_paths), basePath=root)
                )
        return self.prepare(reduce(DataFrame.unionByName, streams))


def _paths_to_glob(paths: list[str]) -> str:
    """Build a Hadoop glob that matches exactly the given paths, which must be on the same file system."""
    parent = os.path.commonprefix(paths).rpartition("/")[0] + "/"
    prefix, *suffixes = (
        re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", part)
        for part in (parent, *(path[len(parent) :] for path in paths))
    )
    return f"{prefix}{{{','.join(suffixes)}}}"


def _resolve_source_paths(store: Store, name: str, feed: StreamSource) -> list[str]:
    """Return the feed's current paths after verifying that all previously seen paths are still in use.

    New paths are only ever appended, so only the count and digest of the seen paths are stored.
    """

    def fingerprint_paths(paths: list[str]) -> list:
        return [len(paths), hashlib.sha256("\n".join(paths).encode()).hexdigest()]

    paths = feed.paths(store.spark)
    mark_key = f"feed:{name}"
    stored_fingerprint = store.marks.get(mark_key, fingerprint_paths([]))
    if fingerprint_paths(paths[: stored_fingerprint[0]]) != stored_fingerprint:
        raise TillwiseError(
            f"files of {feed.table} at {feed.source} that the stream into {store.location} has read were rewritten or "
            "moved since; start it again with a new target"
        )
    if fingerprint_paths(paths) != stored_fingerprint:
        with store.change() as txn:
            txn.marks[mark_key] = fingerprint_paths(paths)
    return paths


def run_stream_to_store(
    store: Store,
    name: str,
    feed: StreamSource,
    process_batch: Callable[[MicroBatch], None],
    trigger: Pace,
    output_mode: str = "append",
) -> None:
    """Run a streaming query, calling ``process_batch`` to write each micro-batch to the store.

    The batch ID is committed atomically with its writes. If the job fails between that commit and Spark's checkpoint
    commit, the replayed batch is detected and skipped, so no rows are lost or duplicated.

    The stream reads both files that arrive in the feed's directory and rows that a load commits to it. Consumed rows
    cannot be retracted, so the stream fails if a merge rewrites them.
    """
    mark_key = f"stream:{name}"
    checkpoint = store.location / f"_checkpoints/{name}"
    if mark_key in store.marks and not checkpoint.exists():
        raise TillwiseError(
            f"{checkpoint} is gone, so it is not known which files {store.location} holds already"
        )

    # Stopping a query does not wait for its Python batch callback, which must finish before the store is used again.
    write_lock = threading.Lock()

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.marks.get(mark_key, -1):
            # Spark only saves its state for a batch if the batch is evaluated, so force that with a no-op write.
            batch_df.write.format("noop").mode("append").save()
            return
        with write_lock, ExitStack() as cleanup, store.change() as txn:
            process_batch(MicroBatch(batch_id, batch_df, txn, cleanup))
            if (batch_id + 1) % COMPACT_EVERY == 0:
                for table in txn.tables:
                    txn.compact(table, latest=2 * COMPACT_EVERY)
            txn.marks[mark_key] = batch_id

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    needs_restart = True
    while needs_restart:
        with write_lock:
            paths, needs_restart = _resolve_source_paths(store, name, feed), False
        writer = (
            feed.read(store.spark, paths, trigger)
            .writeStream.outputMode(output_mode)
            .trigger(**trigger_options)
        )
        with session_settings(
            store.spark, LARGE_STATE_SETTINGS if output_mode == "update" else {}
        ):
            query = (
                writer.option("checkpointLocation", str(checkpoint))
                .foreachBatch(commit_batch)
                .start()
            )
        try:
            while not needs_restart and not query.awaitTermination(COMMIT_POLL_SECONDS):
                if trigger.interval and feed.paths(store.spark) != paths:
                    # Restart with the new paths, but only once the query is idle or has completed a batch.
                    needs_restart = (
                        not query.status["isDataAvailable"]
                        or query.lastProgress is not None
                    )
        finally:
            query.stop()
