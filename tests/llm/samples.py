"""Small test corpora. All texts, including junk and corrupted ones, are synthetic."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starloom.specs import build_spec_sql

SAMPLE_DIR = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")

# Extra columns whose names collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = """key KEY_ owner spans rest bytes digest score fingerprint group words lines token_ids
    n_tokens rejected label metadata row host folder kept n_words""".split()
DOCUMENT_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}

_SYLLABLES = "ka lo mi ne su ta ri vo é ñu ße 日".split()


def random_text(seed, num_words):
    """Generate a text of random words with no repeated passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows():
    """Return rows covering nulls, blanks, a very long text, duplicates, and two texts with one ID."""
    duplicate_text = random_text("repeated", 90)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "One"),
        (None, random_text("no id", 80)),
        (None, None),
        (904, duplicate_text),
        (904, duplicate_text),
        (905, random_text("first of two", 70)),
        (905, random_text("second of two", 70)),
        (906, random_text("long", 200_000)),
        (907, "\x00 😀 É x y"),
        (-908, "a" * 3000),
    ]


def make_df(spark, columns, rows):
    """Build a three-partition DataFrame, padding rows with nulls and adding COLLIDING_COLUMNS."""
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    for name in COLLIDING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def make_documents_df(spark, rows):
    return make_df(spark, DOCUMENT_COLUMNS, rows)


def read_sample_rows(table_name, *columns):
    """Read the given columns of a sample corpus table as a list of tuples."""
    table = pq.read_table(f"{SAMPLE_DIR}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_sample_sql(name):
    """Run the named SQL spec on the sample corpus in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{SAMPLE_DIR}/{table}.parquet'"
            )
        return connection.sql(build_spec_sql(name)).to_arrow_table()


def assert_preserves_columns(result_df, docs_df):
    """Assert that the schema and colliding column values are unchanged, and return the result rows."""
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return rows
