"""Parse recipe CSV files from multiple providers, each file with its own header.

Spark's CSV reader applies one column order to a whole directory and does not expose record positions.
Each file is therefore held as one row (`file_id`, `csv_text`) and parsed with column expressions, so a
malformed file can never affect another one. `large_csv` chunks files that are too large for one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.operators.ordering import with_row_index
from tastemill.session import scan_task_count, repartition_if_small
from tastemill.sources.csv_files import (
    infer_narrowest_type,
    try_cast_field,
    nullify_missing_token,
)
from tastemill.sources.tables import NUMERIC_FIELDS, RECIPE_FIELDS

# A field is an optional quoted part, which may span lines, followed by plain text. The quantifiers are
# possessive, so matching takes linear time and constant stack space regardless of field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\r?(?:\n|\z)"
)

REJECTED_SCHEMA = "file_id bigint, record_no bigint, record string, reason string"

_PARTITIONS_PER_CORE = 8
# On local disk, Hadoop would write a checksum file for every data file, which costs as much as the data file itself.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_landing_files(files: DataFrame, landing_dir: str) -> None:
    """Append each row to `landing_dir` as a separate text file under `shelf=<n>/file_id=<id>/`.

    The `shelf` partition level lets Spark list the directory with a few tasks per core instead of one per file. One
    task writes each `shelf` partition, so the commit renames new partition directories rather than individual files.
    """
    num_partitions = (
        files.sparkSession.sparkContext.defaultParallelism * _PARTITIONS_PER_CORE
    )
    keyed = files.select(
        F.pmod("file_id", F.lit(num_partitions)).alias("shelf"), "file_id", "csv_text"
    )
    partitioned = keyed.repartitionById(num_partitions, F.col("shelf").cast("int"))
    partitioned.write.mode("append").options(**_RAW_LOCAL_FS_OPTIONS).partitionBy(
        "shelf", "file_id"
    ).text(landing_dir)


def file_id_from_path(path_col: str = "_metadata.file_path") -> Column:
    """Extract the ID from a file's `file_id=<id>/` parent directory. Defaults to the file being scanned."""
    return F.regexp_extract(path_col, r"/file_id=(-?\d+)/[^/]+$", 1).try_cast("bigint")


def _fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _split_header(files: DataFrame) -> DataFrame:
    """Return one row per file with its `file_id`, `header` column names and raw data `records`."""
    records = F.array_remove(
        F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN), 1), ""
    )
    header = F.coalesce(F.transform(_fields(F.get("records", 0)), _unquote), F.array())
    return files.select("file_id", records.alias("records")).select(
        "file_id",
        header.alias("header"),
        F.slice("records", 2, F.size("records")).alias("records"),
    )


def _split_records(files: DataFrame) -> DataFrame:
    """Return one row per `record` with header metadata. A file without records yields one row with nulls."""
    with_metadata = _split_header(files).select(
        "file_id",
        F.size("header").alias("n_columns"),
        F.array(
            *(
                F.array_position("header", name).cast("int") - 1
                for name in RECIPE_FIELDS
            )
        ).alias("positions"),
        F.arrays_overlap("header", F.lit(["", "Unnamed: 0"])).alias("has_index"),
        "records",
    )
    return with_metadata.select(
        "*", F.posexplode_outer("records").alias("record_no", "record")
    ).drop("records")


def _split_fields(records: DataFrame) -> DataFrame:
    # The explode blocks predicate pushdown, which would otherwise re-evaluate the split in downstream filters.
    with_fields = records.withColumn(
        "fields", F.explode(F.array(_fields(F.col("record"))))
    )
    return with_fields.withColumn(
        "accepted", F.array_size("fields") == F.col("n_columns")
    )


def _with_text_columns(records: DataFrame, text_cols: dict[str, Column]) -> DataFrame:
    rejection_cols = {
        "record": F.when(~F.col("accepted"), F.col("record")),
        "n_fields": F.array_size("fields"),
    }
    return _split_fields(records).withColumns(text_cols | rejection_cols).drop("fields")


def _extract_recipe_fields(records: DataFrame) -> DataFrame:
    text_cols = {
        name: F.when(
            F.col("accepted"), _unquote(F.get("fields", F.col("positions")[index]))
        )
        for index, name in enumerate(RECIPE_FIELDS)
    }
    return _with_text_columns(records, text_cols)


def split_records(files: DataFrame) -> DataFrame:
    """Parse files like `parse_records`, but return all fields as `texts` and omit files without records."""
    return _with_text_columns(
        _split_records(files).dropna(subset="record"),
        {"texts": F.transform("fields", _unquote)},
    )


def parse_records(files: DataFrame) -> DataFrame:
    """Return every record with header metadata and, if it is `accepted`, its recipe fields as strings.

    A record is accepted if its field count matches the header; otherwise `record` holds its raw text.
    A file without records yields one placeholder row where `accepted` is null. Does not shuffle.
    """
    return _extract_recipe_fields(_split_records(files))


def accepted_recipes(records: DataFrame) -> DataFrame:
    """Return the seven typed recipe fields of the accepted records, dropping all other columns."""
    typed_cols = (
        try_cast_field(F.col(name), dtype).alias(name)
        for name, dtype in RECIPE_FIELDS.items()
    )
    return records.filter("accepted").select(*typed_cols)


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their raw text and rejection reason."""
    reason = F.format_string(
        "%d fields where the header has %d", "n_fields", "n_columns"
    )
    return records.filter(~F.col("accepted")).select(
        "file_id", "record_no", "record", reason.alias("reason")
    )


def parse_ordered_records(files: DataFrame) -> DataFrame:
    """Return the rows of `parse_records` sorted by file and position, spreading large files across tasks."""
    sort_keys = ["file_id", "record_no"]
    partitioned = _split_records(
        repartition_if_small(files, "file_id")
    ).repartitionByRange(scan_task_count(files), *sort_keys)
    return _extract_recipe_fields(partitioned.sortWithinPartitions(*sort_keys))


def assign_recipe_ids(ordered_records: DataFrame) -> DataFrame:
    """Build a recipe table from the accepted rows of `parse_ordered_records`, with consecutive IDs from 0."""
    return with_row_index(accepted_recipes(ordered_records), "id").rows.select(
        "id", *RECIPE_FIELDS
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return per-file data quality metrics, including header checks, rejected records and unparseable numbers."""
    is_parsed = {
        name: try_cast_field(F.col(name), dtype).isNotNull()
        for name, dtype in RECIPE_FIELDS.items()
    }
    cast_failures = [
        nullify_missing_token(F.col(name)).isNotNull() & ~is_parsed[name]
        for name in NUMERIC_FIELDS
    ]
    num_missing_fields = len(RECIPE_FIELDS) - F.size(F.array_remove("positions", -1))
    is_complete = sum(check.cast("int") for check in is_parsed.values()) == len(
        RECIPE_FIELDS
    )
    return (
        parse_records(files)
        .groupBy(
            "file_id",
            "n_columns",
            "has_index",
            num_missing_fields.alias("n_absent_fields"),
        )
        .agg(
            F.count("accepted").alias("n_records"),
            F.count_if(~F.col("accepted")).alias("n_rejected"),
            F.sum(sum(check.cast("int") for check in cast_failures)).alias(
                "n_bad_numbers"
            ),
            F.count_if(is_complete).alias("n_complete"),
        )
    )


def column_names(files: DataFrame) -> DataFrame:
    """Return one row per file and header field. Empty names become `Unnamed: <column_no>`."""
    name = F.when(
        F.col("name") == "", F.format_string("Unnamed: %d", "column_no")
    ).otherwise(F.col("name"))
    columns = _split_header(files).select(
        "file_id", F.posexplode("header").alias("column_no", "name")
    )
    return columns.select("file_id", "column_no", name.alias("column_name"))


def infer_schemas(files: DataFrame) -> DataFrame:
    """Return one row per file and column with its name and the narrowest type that fits all its values."""
    inferred_types = (
        _split_fields(_split_records(files))
        .filter("accepted")
        .select("file_id", F.posexplode("fields").alias("column_no", "field"))
        .withColumn("text", _unquote(F.col("field")))
        .groupBy("file_id", "column_no")
        .agg(
            infer_narrowest_type(F.col("text")).alias("inferred_type"),
            F.count(nullify_missing_token(F.col("text"))).alias("n_values"),
        )
    )
    return (
        column_names(files)
        .join(inferred_types, ["file_id", "column_no"], "left")
        .fillna({"inferred_type": "empty", "n_values": 0})
    )
