"""List and read input files on the executors.

Spark's built-in file sources list directories on the driver and skip empty files. Here the listing
is a DataFrame, so it can be joined against previously imported files and only the remaining files
are opened. Tasks use PyArrow file systems, which support local mounts, HDFS and object stores.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.sources.files import resolve_hadoop_path
from starloom.sources.inline import create_literal_df
from starloom.sources.scratch import materialize

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "file_name": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
        "subfolder": pa.string(),
    }
)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 << 20
_BYTES_PER_TASK = 128 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 64 << 10


def list_files(
    spark: SparkSession, path: str, suffix: str, recursive: bool = False
) -> DataFrame:
    """List the `folder`, `file_name`, `size` and `modified` time of files ending in `suffix`.

    Names starting with a dot or an underscore are skipped. Each directory is listed by one task,
    so with `recursive`, directories at the same depth are listed in parallel.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"there is no folder {path}")
    url = (
        fs.makeQualified(hadoop_path).toUri().toASCIIString().replace("s3a://", "s3://")
    )
    pending_dirs = create_literal_df(spark, [(url,)], "subfolder string")
    levels = []
    while not levels or recursive and not pending_dirs.isEmpty():
        listing = pending_dirs.mapInArrow(
            partial(_list_entries, suffix=suffix), from_arrow_schema(_LISTING_SCHEMA)
        )
        levels.append(materialize(listing))
        subdirs = levels[-1].select("subfolder").dropna()
        pending_dirs = subdirs.repartition(
            spark.sparkContext.defaultParallelism, "subfolder"
        )
    return reduce(DataFrame.union, levels).where("subfolder IS NULL").drop("subfolder")


def with_content(files_df: DataFrame) -> DataFrame:
    """Add each file's bytes as `content` to `list_files` output. Only the listing is shuffled."""
    cost_bytes = (
        files_df.agg(F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    min_partitions = min(
        files_df.sparkSession.sparkContext.defaultParallelism,
        cost_bytes // _BYTES_PER_BATCH,
    )
    repartitioned_df = files_df.repartition(
        max(cost_bytes // _BYTES_PER_TASK + 1, min_partitions), "folder", "file_name"
    )
    return repartitioned_df.mapInArrow(
        _read_contents, f"{files_df.schema.toDDL()}, content binary"
    )


def _list_entries(
    batches: Iterator[pa.RecordBatch], suffix: str
) -> Iterator[pa.RecordBatch]:
    def list_directory(url: str) -> Iterator[tuple]:
        fs, path = FileSystem.from_uri(url)
        for entry in fs.get_file_info(FileSelector(path)):
            name = entry.base_name
            if name.startswith((".", "_")):
                continue
            if entry.type == FileType.Directory:
                yield url, name, None, None, f"{url}/{quote(name)}"
            elif name.endswith(suffix):
                yield url, name, entry.size, entry.mtime_ns, None

    urls = (url for batch in batches for url in batch["subfolder"].to_pylist())
    for rows in batched(
        (row for url in urls for row in list_directory(url)), _ENTRIES_PER_BATCH
    ):
        yield pa.record_batch(list(zip(*rows)), schema=_LISTING_SCHEMA)


def _read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    resolve_uri = cache(FileSystem.from_uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        file_locations = zip(
            batch["folder"].to_pylist(), batch["file_name"].to_pylist()
        )
        for num_read, (url, name) in enumerate(file_locations, 1):
            fs, path = resolve_uri(url)
            with fs.open_input_stream(f"{path}/{name}", compression=None) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or num_read == len(batch):
                rows = batch.slice(num_read - len(contents), len(contents))
                yield rows.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0
