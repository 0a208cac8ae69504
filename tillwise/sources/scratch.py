"""Intermediate tables, written to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.errors import TillwiseError
from tillwise.sources.files import Location
from tillwise.sources.schemas import Columns, to_ddl

log = logging.getLogger(__name__)

# Compresses full sales and customer rows better than Spark's default codec.
COMPACT_CODEC = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise TillwiseError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, target: str | None, output_name: str
) -> str:
    """Return ``target``, defaulting to a unique path under the checkpoint directory. Outputs are never deleted."""
    if target is None:
        target = str(
            Location(spark, get_checkpoint_dir(spark))
            / f"tillwise-{output_name}-{uuid.uuid4().hex}"
        )
        log.info("writing %s to %s", output_name, target)
    return str(target)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a temporary Parquet table, deleted when the application exits, and read it back.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream and gives the planner an
    accurate table size for choosing a join strategy. ``compression`` overrides the session's codec.
    """
    spark = df.sparkSession
    path = f"{Location(spark, get_checkpoint_dir(spark)).temporary_child('tillwise-scratch')}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame (model parameters, counts) as a local relation, so no task has to deserialize it."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
