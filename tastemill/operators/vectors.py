"""Schema and column helpers for vector tables.

A vector table has an `id` and four arrays: `terms` and `weights` (the sparse text block), `tags` (the
feature index of each one-hot value, or NO_TAG) and `numerics` (z-scores). Vectors stay sparse, so their
size does not grow with the vocabulary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VECTOR_COLUMNS = ("id", "terms", "weights", "tags", "numerics")
VECTOR_SCHEMA = "id bigint, terms array<bigint>, weights array<double>, tags array<bigint>, numerics array<double>"
NO_TAG = -1

# The feature blocks of a hybrid vector, and the source recipe column of each one-hot block.
TEXT_BLOCK, NUMERIC_BLOCK = "ingr", "num"
TAG_BLOCKS = {"cat": "category", "cuisine": "cuisine"}
BLOCKS = (TEXT_BLOCK, *TAG_BLOCKS, NUMERIC_BLOCK)


def _add_square(total: Column, value: Column) -> Column:
    return total + value * value


def squared_length(values: Column | str) -> Column:
    """Return the sum of squares (squared L2 norm) of an array."""
    return F.aggregate(values, F.lit(0.0), _add_square)


def l2_normalize(values: Column | str) -> Column:
    """Scale an array of non-zero numbers to unit L2 norm."""
    return F.aggregate(
        values,
        F.lit(0.0),
        _add_square,
        lambda total: F.transform(values, lambda v: v / F.sqrt(total)),
    )


def block_dot_products(a: Column, b: Column) -> dict[str, Column]:
    """Return the per-block dot products of two hybrid vectors, each given as a struct of its columns."""

    def sum_products(products: Column) -> Column:
        return F.aggregate(
            products, F.lit(0.0), lambda acc, product: acc + F.zeroifnull(product)
        )

    term_weights = (
        F.map_from_arrays(vector["terms"], vector["weights"]) for vector in (a, b)
    )
    return {
        TEXT_BLOCK: sum_products(
            F.map_values(F.map_zip_with(*term_weights, lambda _, x, y: x * y))
        ),
        **{
            block: (
                (a["tags"][index] == b["tags"][index]) & (a["tags"][index] != NO_TAG)
            ).cast("double")
            for index, block in enumerate(TAG_BLOCKS)
        },
        NUMERIC_BLOCK: sum_products(
            F.zip_with(a["numerics"], b["numerics"], lambda x, y: x * y)
        ),
    }


def l2_norm() -> Column:
    """Return the L2 norm of each row of a vector table."""
    return F.sqrt(
        squared_length("weights")
        + F.size(F.array_remove("tags", NO_TAG))
        + squared_length("numerics")
    )


def without_block(vectors: DataFrame, block: str) -> DataFrame:
    """Remove one of the `BLOCKS` from hybrid vectors, leaving all other values unchanged."""
    if block in TAG_BLOCKS:
        remaining_tags = [
            F.col("tags")[index]
            for index, name in enumerate(TAG_BLOCKS)
            if name != block
        ]
        return vectors.withColumn("tags", F.array(*remaining_tags))
    block_columns = {TEXT_BLOCK: ("terms", "weights"), NUMERIC_BLOCK: ("numerics",)}[
        block
    ]
    return vectors.withColumns({name: F.slice(name, 1, 0) for name in block_columns})


def with_sparse(vectors: DataFrame) -> DataFrame:
    """Add sparse `columns` and `values` arrays that concatenate the blocks: numerics, then tags, then terms."""
    n_numerics = F.size("numerics")
    tags = F.array_remove("tags", NO_TAG)
    columns = F.concat(
        F.transform("numerics", lambda _, position: position.cast("bigint")),
        F.transform(
            F.concat(tags, "terms"), lambda feature_no: feature_no + n_numerics
        ),
    )
    values = F.concat("numerics", F.array_repeat(F.lit(1.0), F.size(tags)), "weights")
    return vectors.withColumns({"columns": columns, "values": values})


def as_sparse(vectors: DataFrame) -> DataFrame:
    """Replace the block columns with the `columns` and `values` arrays from `with_sparse`."""
    return with_sparse(vectors).drop(*VECTOR_COLUMNS[1:])
