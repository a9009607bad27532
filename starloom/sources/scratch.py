"""Materialize intermediate results on shared storage, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import resolve_hadoop_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="starloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder under `spark.checkpoint.dir`."""
    return f"{_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, partition_by: str | None = None, *, dense: bool = False
) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    Downstream steps benefit from column and partition pruning, and Spark has an accurate size
    when choosing a join strategy. `dense` trades some CPU time for smaller files.
    """
    return _read_materialized(rows, _write_materialized(rows, partition_by, dense))


def materialized(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-pass step to run eagerly and keep only its materialized result on disk.

    The step's first argument must be a DataFrame. Each pass's shuffle files are deleted as soon as
    its output is materialized, and these intermediate outputs are deleted once the final result
    is written.
    """

    @wraps(step)
    def wrapper(input_df: DataFrame, *args, **kwargs) -> DataFrame:
        conf = input_df.sparkSession.conf
        with temporary_stages(), ExitStack() as stack:
            stack.callback(
                conf.set, _SHUFFLE_CLEANUP_KEY, conf.get(_SHUFFLE_CLEANUP_KEY)
            )
            conf.set(_SHUFFLE_CLEANUP_KEY, "true")
            result_df = step(input_df, *args, **kwargs)
            path = _write_materialized(result_df)
        return _read_materialized(result_df, path)

    return wrapper


def _write_materialized(
    rows: DataFrame, partition_by: str | None = None, dense: bool = False
) -> str:
    path = new_scratch_path(rows.sparkSession, "staged")
    rows.write.options(**(_COMPACT_PARQUET_OPTIONS if dense else {})).parquet(
        path, partitionBy=partition_by
    )
    return path


def _read_materialized(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    if cleanup := _cleanup.get():
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        cleanup.callback(fs.delete, hadoop_path, True)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete the directories `materialize` created in this block or decorated function.

    Intended for steps that write their results to tables. DataFrames that read the materialized
    data must not be used after the block exits.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint; cheaper than `materialize` in a tight loop."""
    _scratch_root(rows.sparkSession)
    return rows.checkpoint()
