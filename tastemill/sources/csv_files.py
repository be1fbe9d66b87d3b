"""CSV field parsing, type inference and export. For readers, see `csv_tables` and `deliveries`."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tastemill.functions.numbers import (
    is_decimal,
    parse_double,
    parse_integer,
    parse_whole,
)
from tastemill.sources.storage import publish

# Field values that are treated as null.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

# Inferred column types from the narrowest to the widest.
TYPE_WIDENING_ORDER = ("empty", "bigint", "double", "string")

# Quotes are escaped by doubling. Without charToEscapeQuoteEscaping, the reader treats NUL as an escape character.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "header": True,
    "encoding": "UTF-8",
}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def nullify_missing_token(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def try_cast_field(text: Column, dtype: str) -> Column:
    """Cast a CSV field to `dtype`, returning null if it is missing or cannot be parsed."""
    parser = {"double": parse_double, "bigint": parse_whole}.get(dtype)
    return parser(text) if parser else nullify_missing_token(text).try_cast(dtype)


def infer_narrowest_type(text: Column) -> Column:
    """Return an aggregate expression for the name of the narrowest type that fits all values of a string column."""
    type_index = (
        F.when(nullify_missing_token(text).isNull(), 0)
        .when(parse_integer(text).isNotNull(), 1)
        .when(is_decimal(text), 2)
        .otherwise(3)
    )
    return F.lit(list(TYPE_WIDENING_ORDER))[F.coalesce(F.max(type_index), F.lit(0))]


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write UTF-8 CSV files with a header to a new directory. Null, NaN and empty strings become empty fields."""
    nan_to_null_exprs = {
        name: F.nanvl(name, F.lit(None))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    df.withColumns(nan_to_null_exprs).write.csv(
        output_dir,
        emptyValue="",
        lineSep="\n",
        **_DIALECT,
        **_PRESERVE_WHITESPACE_OPTIONS
    )


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Publish `df` as CSV files in `path/current`, replacing any previous export, and read it back.

    Empty fields are read as null; all other values round-trip exactly. Nothing is published if `df` is empty.
    """

    def write_version(output_dir: str) -> bool:
        observation = Observation()
        write_csv(df.observe(observation, F.count("*").alias("rows")), output_dir)
        return observation.get["rows"] > 0

    output_dir = publish(df.sparkSession, path, write_version)
    if output_dir is None:
        return df.limit(0)
    return df.sparkSession.read.csv(
        output_dir,
        df.schema,
        multiLine=True,
        lineSep="\n",
        **_DIALECT,
        **_PRESERVE_WHITESPACE_OPTIONS
    )
