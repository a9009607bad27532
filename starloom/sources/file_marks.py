"""File fingerprints that let a load skip the files it has already processed.

A fingerprint is a hash of the file's path, size and modification time. Spark evaluates filters on
fingerprints during file listing, so pruned files are never opened.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.files import as_pattern

_FILE_FINGERPRINT_SQL = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def file_fingerprint() -> Column:
    """Return the fingerprint of a row's source file, aliased as `file`."""
    return F.expr(_FILE_FINGERPRINT_SQL).alias("file")


def is_in_files(fingerprints: Collection[int]) -> Column:
    """Check whether a row's source file matches one of the fingerprints."""
    return (
        F.expr(
            f"{_FILE_FINGERPRINT_SQL} IN ({', '.join(f'{fp}L' for fp in fingerprints)})"
        )
        if fingerprints
        else F.lit(False)
    )


def get_file_fingerprints(rows: DataFrame) -> set[int]:
    """Return the fingerprints of a DataFrame's input files without opening them."""
    paths = list(map(as_pattern, rows.inputFiles()))
    files_df = rows.sparkSession.read.format("binaryFile").load(paths)
    return set(files_df.select(file_fingerprint()).toArrow()["file"].to_pylist())
