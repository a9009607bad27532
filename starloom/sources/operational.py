"""Operational source tables that feed the warehouses, read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.files import as_pattern, glob_paths
from starloom.sources.warehouse import Table, TableSpec

# Values of `treasure_log.log_type`; 0 is a note.
NOT_FOUND, FOUND = 1, 2

SCHEMAS = {
    "country": "code string, code3 string, name string",
    "city": """
        city_id binary, city_name string, latitude double, longitude double,
        postal_code string, country_code string""",
    "user_table": """
        id binary, first_name string, last_name string, number string, street string,
        city_city_id binary, extracted_at timestamp_ntz""",
    "treasure": "id binary, difficulty int, terrain int, city_city_id binary, owner_id binary",
    "stage": """
        id binary, container_size int, description string, latitude double, longitude double,
        sequence_number int, type int, visibility int""",
    "treasure_stages": "treasure_id binary, stages_id binary",
    "treasure_log": """
        id binary, log_time timestamp_ntz, session_start timestamp_ntz, log_type int,
        hunter_id binary, treasure_id binary, received_at timestamp_ntz""",
    "weather_response": """
        city_id binary, start_date date, end_date date, fetched_at timestamp_ntz,
        status_code int, body string""",
    "geo_file": "file_id bigint, file_name string, xml_text string",
    "sales_rep": "sales_rep_id bigint, name string, office string, extracted_at timestamp_ntz",
    "sales_order": """
        order_id bigint, order_date date, customer_name string, sales_rep_id bigint,
        amount decimal(18,2), entered_at timestamp_ntz""",
    "survey_response": """
        survey_sk bigint, user_sk bigint, role string, project_sk bigint, flow_sk bigint,
        flow_type string, topic_sk bigint, title string, location_sk bigint, location string,
        country string, date_sk bigint, year int, month int, dayofmonth int, hoursofday int,
        dayofweek int, answers_filled int, answers_not_filled int""",
}

# Key columns have the same name in every warehouse table, so tables can be joined by column name.
_KEY_RENAMES = {
    "user_table": {"id": "user_id", "city_city_id": "city_id"},
    "treasure": {"id": "treasure_id", "city_city_id": "city_id"},
    "stage": {"id": "stage_id"},
    "treasure_stages": {"stages_id": "stage_id"},
    "treasure_log": {"id": "log_id"},
}
# Streams of these tables tolerate duplicates, so they also read overwrites and compactions.
_DUPLICATE_TOLERANT_TABLES = {"weather_response"}


def is_find() -> Column:
    """Check whether a log reports that the treasure was found."""
    return F.col("log_type") == FOUND


def is_search() -> Column:
    """Check whether a log reports a search, successful or not."""
    return F.col("log_type").isin(NOT_FOUND, FOUND)


class Sources:
    """Access to the operational tables in a data directory.

    A table combines upstream data delivered as `<name>.parquet` (a file or a directory) with rows
    landed by jobs. The file listing is cached, so all steps of a job see the same snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._listed: dict[str, DataFrame] = {}

    def landed(self, name: str) -> Table:
        """Return the landing table that jobs append to or overwrite."""
        return Table(
            self.spark, f"{self.folder}/{name}", TableSpec(name, SCHEMAS[name])
        )

    def has(self, name: str) -> bool:
        """Check whether the table exists."""
        return bool(self._paths(name))

    def raw(self, name: str) -> DataFrame:
        """Read the table with the source system's column names."""
        if name not in self._listed:
            if not (paths := self._paths(name)):
                raise FileNotFoundError(f"there is no table {name} in {self.folder}")
            self._listed.setdefault(
                name, self.spark.read.schema(SCHEMAS[name]).parquet(*paths)
            )
        return self._listed[name]

    def read(self, name: str) -> DataFrame:
        """Read the table with keys renamed to their warehouse names, such as `id` to `log_id`."""
        return self.raw(name).withColumnsRenamed(_KEY_RENAMES.get(name, {}))

    def files(self, name: str) -> DataFrame:
        """List the table's files (`file`, `size` and `modified` time) without opening them."""
        paths = list(map(as_pattern, self.raw(name).inputFiles()))
        files_df = self.spark.read.format("binaryFile").load(paths)
        metadata_cols = (
            "_metadata.file_path",
            "length",
            F.unix_millis("modificationTime"),
        )
        return files_df.select(*metadata_cols).toDF("file", "size", "modified")

    def read_files(self, name: str, files_df: DataFrame) -> DataFrame:
        """Like `read`, but limited to the paths in the `file` column.

        The paths are collected to the driver, where Spark holds the file listing anyway.
        """
        paths = [
            as_pattern(file) for (file,) in files_df.select("file").distinct().collect()
        ]
        df = self.spark.read.schema(SCHEMAS[name]).parquet(*paths)
        return df.withColumnsRenamed(_KEY_RENAMES.get(name, {}))

    def finds(self) -> DataFrame:
        """Return the logs that report a find."""
        return self.read("treasure_log").filter(is_find())

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Like `read`, but as a stream of upstream files and committed landing table writes."""
        self.check_streamable(name)
        # By default, Spark ignores files more than a week older than the newest one.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        write_globs = (
            ["*"]
            if name in _DUPLICATE_TOLERANT_TABLES
            else ["000000001_replace_*", "*_append_*"]
        )
        landing_globs = ",".join(
            f"{name}/write={write_glob}" for write_glob in write_globs
        )
        pattern = f"{self.folder}/{{{name}.parquet,{landing_globs}}}"
        df = reader.option("recursiveFileLookup", "true").parquet(pattern)
        return df.withColumnsRenamed(_KEY_RENAMES.get(name, {}))

    def check_streamable(self, name: str) -> None:
        """Raise if streaming the table could miss landed rows or include deleted ones."""
        if (
            name not in _DUPLICATE_TOLERANT_TABLES
            and not self.landed(name).has_only_grown()
        ):
            raise ValueError(
                f"a stream cannot follow {name}: landed rows were replaced or their appends removed"
            )

    def _paths(self, name: str) -> list[str]:
        matched_paths = glob_paths(self.spark, f"{self.folder}/{name}{{,.parquet}}")
        upstream_paths = [path for path in matched_paths if path.endswith(".parquet")]
        return (
            upstream_paths
            if upstream_paths == matched_paths
            else upstream_paths + self.landed(name).folders()
        )
