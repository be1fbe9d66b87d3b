"""Test helpers for creating input tables and comparing results."""

import inspect
import math
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tastemill.sources.storage import load
from tastemill.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


@dataclass(frozen=True)
class InputTables:
    """A directory of Parquet input tables."""

    folder: str

    def rows(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def sql(self, statement):
        with duckdb.connect() as connection:
            for path in Path(self.folder).glob("*.parquet"):
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
            result = connection.sql(statement)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


class JobResult:
    """The `rows`, `columns` and output directory of a single job run."""

    def __init__(self, job, spark, data_dir, output_dir):
        options = (
            {"output_dir": output_dir}
            if "output_dir" in inspect.signature(job).parameters
            else {}
        )
        df = job(spark, data_dir, **options)
        self.rows = collect_rows(df)
        self.columns = df.columns
        self.folder = output_dir
        self._spark = spark

    def stored(self, name):
        return load(self._spark, self.folder, name)


def parametrize_jobs(*jobs):
    """Parametrize a test over `jobs`; the `outcome` fixture provides each job's result."""
    return pytest.mark.parametrize("job", jobs)


def write_tables(data_dir, **rows_by_table):
    """Write all input tables to Parquet from row tuples. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in map(str.split, ddl.split(","))
            }
        )
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return InputTables(str(data_dir))


def collect_rows(df):
    return df.toArrow().to_pylist()


def _canonicalize_rows(rows):
    def normalize(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return sorted(
        (
            tuple(map(normalize, row.values() if isinstance(row, dict) else row))
            for row in rows
        ),
        key=sort_key,
    )


def _same_value(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames or lists of rows match, ignoring row order."""
    actual = _canonicalize_rows(actual)
    expected = _canonicalize_rows(expected)
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            _same_value(a, b, tolerance) for a, b in zip(row, expected_row)
        )
        assert matches, f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"
