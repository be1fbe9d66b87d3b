"""Parallel reading of CSV files of any size and schema into typed tables, including multiline quoted fields."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.operators.ordering import with_row_index
from tastemill.session import run_concurrently
from tastemill.sources import deliveries
from tastemill.sources.csv_files import (
    infer_narrowest_type,
    try_cast_field,
    nullify_missing_token,
)
from tastemill.sources.large_csv import read_csv_chunks, rejected_by_file
from tastemill.sources.storage import VersionedModelState, checkpoint
from tastemill.sources.tables import literal_table

# Column name of a row index that was accidentally written to the file.
INDEX_COLUMN = "Unnamed: 0"

_COLUMN_SCHEMA = "column_no int, column_name string, inferred_type string"
_VALUE_TYPES = ("bigint", "double", "boolean", "string")
_VALUE_FIELDS = ", ".join(f"{dtype}_value: {dtype}" for dtype in _VALUE_TYPES)
_CELL_TYPE = f"struct<column_name: string, inferred_type: string, {_VALUE_FIELDS}>"


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Make column names unique by appending '.1', '.2' and so on to case-insensitive duplicates."""
    seen: dict[str, str] = {}
    for name in names:
        unique_name = next(
            candidate
            for n in count()
            if (candidate := f"{name}.{n}" if n else name).lower() not in seen
        )
        seen[unique_name.lower()] = unique_name
    return list(seen.values())


def _typed_column(column_no: int | None, dtype: str) -> Column:
    text = (
        F.lit(None).cast("string") if column_no is None else F.get("texts", column_no)
    )
    return try_cast_field(text, "string" if dtype == "empty" else dtype)


def _scan_csv_files(
    spark: SparkSession, paths: str | list[str]
) -> tuple[list[str], DataFrame]:
    """Return the first file's column names and the checkpointed `split_records` output for all files, in order."""
    chunks = read_csv_chunks(spark, paths)
    first_chunk = (
        chunks.filter(F.col("csv_text").rlike(r"[^\r\n]")).orderBy("file_id").limit(1)
    )
    columns, records = run_concurrently(
        spark,
        deliveries.column_names(first_chunk).collect,
        lambda: checkpoint(deliveries.split_records(chunks.orderBy("file_id"))),
    )
    return [column.column_name for column in columns], records


def _infer_column_types(records: DataFrame, n_columns: int) -> list[str]:
    """Infer each column's type: the first of 'empty', 'bigint', 'double', 'boolean' and 'string' to fit all values."""
    text = F.col("text")
    is_boolean = F.bool_and(
        F.lower(F.left(nullify_missing_token(text), F.lit(6))).isin("true", "false")
    )
    by_column = records.select(
        F.posexplode("texts").alias("column_no", "text")
    ).groupBy("column_no")
    dtypes = dict(
        by_column.agg(
            F.when(is_boolean, "boolean").otherwise(infer_narrowest_type(text))
        ).collect()
    )
    return [dtypes.get(column_no, "empty") for column_no in range(n_columns)]


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: str | None = None
) -> DataFrame:
    """Read CSV files that share a header, treating missing-value tokens as null and dropping a saved index column.

    Columns are resolved by name. Without a `schema`, types are inferred from all rows. Every record produces a row:
    missing fields are null and extra fields are ignored. `ImportedCsv` quarantines such records instead.
    """
    names, records = _scan_csv_files(spark, paths)
    if schema:
        output_fields = [
            (field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(schema)
        ]
    else:
        output_fields = [
            name_and_type
            for name_and_type in zip(
                _deduplicate_column_names(names),
                _infer_column_types(records, len(names)),
            )
            if name_and_type[0] != INDEX_COLUMN
        ]
    column_positions = {
        name: column_no
        for column_no, name in enumerate(_deduplicate_column_names(names))
    }
    return records.select(
        *(
            _typed_column(column_positions.get(name), dtype).alias(name)
            for name, dtype in output_fields
        )
    )


@dataclass(frozen=True)
class ImportedCsv(VersionedModelState):
    """An imported CSV file, represented as three tables that `save` writes as a single version.

    `columns` holds each original `column_name` and its `inferred_type`. `records` holds the valid, typed records
    with a trailing `record_no` column, zero-based in file order. `quarantine` holds the records whose field count
    does not match the header.
    """

    columns: DataFrame
    records: DataFrame
    quarantine: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Self:
        """Import a file, or a directory of files that share a header. Types are inferred from all valid records."""
        names, records = _scan_csv_files(spark, path)
        valid_records = records.filter("accepted")
        dtypes = _infer_column_types(valid_records, len(names))
        typed_records = valid_records.select(
            *(
                _typed_column(n, dtype).alias(f"column_{n}")
                for n, dtype in enumerate(dtypes)
            )
        )
        return cls(
            literal_table(spark, _COLUMN_SCHEMA, list(zip(count(), names, dtypes))),
            with_row_index(typed_records).rows.toDF(
                *_deduplicate_column_names([*names, "record_no"])
            ),
            rejected_by_file(records),
        )

    def as_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return vars(self)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            *(
                spark.read.parquet(f"{folder}/{name}")
                for name in ("columns", "records", "quarantine")
            )
        )

    def cells(self) -> DataFrame:
        """Unpivot to one row per record and column, populating only the `<type>_value` column of the inferred type."""
        column_metadata = sorted(self.columns.collect())
        records = self.records.toDF(
            *(f"column_{n}" for n, _, _ in column_metadata), "record_no"
        )

        def build_cell_struct(column_no: int, name: str, dtype: str) -> Column:
            value_columns = (
                (
                    F.col(f"column_{column_no}")
                    if value_type == dtype
                    else F.lit(None).cast(value_type)
                )
                for value_type in _VALUE_TYPES
            )
            return F.struct(F.lit(name), F.lit(dtype), *value_columns).cast(_CELL_TYPE)

        cells = F.array(
            *(build_cell_struct(*column) for column in column_metadata)
        ).cast(f"array<{_CELL_TYPE}>")
        return records.select("record_no", F.inline(cells))
