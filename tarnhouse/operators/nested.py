"""Flatten the arrays in web API responses into rows and columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, posexplode


def explode_parallel_lists(
    df: DataFrame,
    struct_col: str,
    primary_field: str,
    other_fields: Iterable[str],
    index_col: str,
) -> DataFrame:
    """Explode the array `primary_field` of `struct_col`, taking the element at the same index from `other_fields`.

    The index is stored in `index_col`. Arrays that are null or too short yield null, and elements beyond the length of
    the primary array are ignored.
    """
    other_fields = list(other_fields)
    passthrough_cols = [name for name in df.columns if name != struct_col]
    # Select the arrays before exploding so that the Parquet reader can prune the struct's other fields.
    arrays_df = df.select(
        *passthrough_cols,
        *[col(struct_col)[name].alias(name) for name in (primary_field, *other_fields)]
    )
    exploded_df = arrays_df.select(
        *passthrough_cols,
        *other_fields,
        posexplode(primary_field).alias(index_col, primary_field)
    )
    return exploded_df.withColumns(
        {name: get(name, index_col) for name in other_fields}
    )


def array_to_columns(
    array_col: Column | str, field_specs: Mapping[str, tuple[int, str]]
) -> list[Column]:
    """Extract typed columns from an array, given `{name: (index, type)}`. Missing or uncastable elements are null."""
    return [
        get(array_col, index).try_cast(data_type).alias(name)
        for name, (index, data_type) in field_specs.items()
    ]
