"""Cleaning rules and data quality profiling for recipes."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numbers import is_finite
from tastemill.functions.text import strip
from tastemill.sources.tables import RECIPE_FIELDS, literal_table

# Minimum rating count for a reliable mean, and the upper limit of the star scale.
MIN_RATINGS = 5
MAX_STARS = 5

TEXT_FIELDS = ("title", "ingredients")
RATING_FIELDS = ("rating_avg", "rating_val")

# Required fields for each type of analysis.
CLEANING_RULES = {
    "all_columns": tuple(RECIPE_FIELDS),
    "text": TEXT_FIELDS,
    "ratings": RATING_FIELDS,
}


def has_values(df: DataFrame, columns: Iterable[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite. Empty strings pass, and the result is never null."""
    dtypes = dict(df.dtypes)
    checks = [
        (
            F.isnotnull(name) & is_finite(F.col(name))
            if dtypes[name] in ("double", "float")
            else F.isnotnull(name)
        )
        for name in columns
    ]
    return reduce(operator.and_, checks)


def drop_missing(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with missing values in `columns`. Defaults to all columns, even those unused downstream."""
    return df.filter(has_values(df, df.columns if columns is None else columns))


def has_min_ratings(
    count_column: str = "rating_val", min_ratings: int = MIN_RATINGS
) -> Column:
    """Check whether a recipe has enough ratings for its mean rating to be reliable."""
    return F.col(count_column) >= min_ratings


def fill_defaults(df: DataFrame, defaults: Mapping[str, Column | str]) -> DataFrame:
    """Replace nulls with per-column defaults, given as literals or column expressions."""
    return df.withColumns(
        {
            name: F.coalesce(F.col(name), F.lit(value))
            for name, value in defaults.items()
        }
    )


def count_rows_by_rule(
    recipes: DataFrame, rules: Iterable[str] = CLEANING_RULES
) -> DataFrame:
    """Count input rows, valid rows and valid rows with enough ratings for each cleaning rule, in one pass."""

    def build_rule_counts(rule: str) -> Column:
        is_valid = has_values(recipes, CLEANING_RULES[rule])
        return F.struct(
            F.lit(rule).alias("rule"),
            F.count("*").alias("n_before"),
            F.count_if(is_valid).alias("n_after"),
            F.count_if(is_valid & has_min_ratings()).alias("n_significant"),
        )

    return recipes.agg(F.array(*map(build_rule_counts, rules)).alias("rules")).select(
        F.inline("rules")
    )


def _is_suspect(name: str) -> Column:
    value = F.col(name)
    if RECIPE_FIELDS[name] == "string":
        return (value == "") | (strip(value) != value)
    return ~value.between(0, MAX_STARS) if name == "rating_avg" else value < 0


def profile_columns(recipes: DataFrame) -> DataFrame:
    """Count missing, distinct and suspect values per recipe field, and rows where only that field is missing."""
    presence_checks = {name: has_values(recipes, [name]) for name in RECIPE_FIELDS}

    def build_field_struct(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0; they are numerically equal but cast to different strings.
        string_value = (
            F.col(name)
            if RECIPE_FIELDS[name] == "string"
            else (F.col(name) + 0).cast("string")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.when(presence_checks[name], string_value).alias("value"),
            (presence_checks[name] & _is_suspect(name)).alias("suspect"),
        )

    n_missing_fields = sum((~check).cast("int") for check in presence_checks.values())
    unpivoted = recipes.withColumn("gaps", n_missing_fields).select(
        "gaps", F.inline(F.array(*map(build_field_struct, RECIPE_FIELDS)))
    )
    per_value = unpivoted.groupBy("column_name", "value").agg(
        F.count_if(F.isnull("value")).alias("n_missing"),
        F.count_if(F.isnull("value") & (F.col("gaps") == 1)).alias("n_only_missing"),
        F.count_if("suspect").alias("n_suspect"),
    )
    profile = per_value.groupBy("column_name").agg(
        F.sum("n_missing").alias("n_missing"),
        F.sum("n_only_missing").alias("n_only_missing"),
        F.count("value").alias("n_distinct"),
        F.sum("n_suspect").alias("n_suspect"),
    )
    column_names = literal_table(
        recipes.sparkSession, "column_name string", [(name,) for name in RECIPE_FIELDS]
    )
    return column_names.join(profile, "column_name", "left").fillna(0)
