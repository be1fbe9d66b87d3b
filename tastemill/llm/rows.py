"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import Sized, lookup_join, materialize

# In Spark regexes, \S matches anything except a space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving order. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda inside `body` uses it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_safe_key(*key_cols: Column | str) -> Column:
    """Build a struct join key named `key` in which nulls compare equal."""
    columns = (F.col(col) if isinstance(col, str) else col for col in key_cols)
    return F.struct(
        *(column.alias(f"part_{n}") for n, column in enumerate(columns))
    ).alias("key")


def left_join_lookup(
    df: DataFrame, key: Column, lookup: DataFrame | Sized, hot_keys: bool = False
) -> DataFrame:
    """Left-join `lookup` to `df` on `key`, filling the lookup columns with nulls for unmatched rows.

    Lookup columns replace input columns of the same name, and no other names can collide. The lookup table is
    broadcast only if its measured size is small. With `hot_keys`, a shuffle join salts skewed keys.
    """
    lookup = lookup if isinstance(lookup, Sized) else materialize(lookup)
    lookup_cols = [name for name in lookup.rows.columns if name != "key"]
    keyed = df.select(F.struct("*").alias("row"), key.alias("key"))
    joined = (
        lookup_join(keyed, lookup, ["key"], "left")
        if hot_keys
        else keyed.join(lookup.for_join(), "key", "left")
    )
    return joined.select(
        *(
            F.col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in lookup_cols
        ),
        *lookup_cols,
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row whose text sorts last. All rows with a null id are kept.

    Ids are counted first to avoid shuffling the text when there are no duplicates.
    """
    with_id = docs.filter(F.col("doc_id").isNotNull())
    if with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    max_row = F.max(F.struct("text", F.struct("*").alias("row"))).alias("greatest")
    return (
        with_id.groupBy("doc_id")
        .agg(max_row)
        .select("greatest.row.*")
        .union(docs.filter(F.isnull("doc_id")))
    )
