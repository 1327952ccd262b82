"""Arrow UDF helpers that process a text column in size-limited slices, so task memory does not grow with input size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tarnhouse.sources.shipping import ship_library

SLICE_BYTES = 1 << 20


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of at most `slice_bytes` each, not counting their first text. Texts are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def apply_per_slice(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one slice at a time. Nulls are passed as empty strings."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, slice_bytes):
                yield func(texts[row_slice])

    ship_library(SparkSession.active())
    return arrow_udf(apply, return_type)(sanitize_utf8(text))


def apply_per_text(
    func: Callable[[str], object], text: Column | str, return_type: str
) -> Column:
    """Apply `func` to each value of a text column. Nulls are passed as empty strings."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return apply_per_slice(
        lambda texts: pa.array(
            [func(value) for value in texts.to_pylist()], arrow_type
        ),
        text,
        return_type,
    )


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with '' and invalid UTF-8 bytes, which Python cannot decode, with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def build_list_array(
    row_indices: np.ndarray, values: pa.Array, num_rows: int
) -> pa.ListArray:
    """Group the values into `num_rows` lists by `row_indices`, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )
