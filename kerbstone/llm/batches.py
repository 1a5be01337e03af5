"""Run Arrow and NumPy code in Spark tasks on batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kerbstone.llm.arrays import sizes_to_offsets, run_offsets

SLICE_BYTES = 2 << 20

# A kernel takes equal-length Arrow columns and returns one value per row.
Kernel = Callable[..., pa.Array | list]


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a column into slices of about ``slice_bytes``. Values are never split, so a slice may be larger."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return [
        slice(start, end)
        for start, end in pairwise(run_offsets(starts // slice_bytes).tolist())
    ]


def batch_function(
    kernel: Kernel, return_ddl: str, slice_bytes: int | None = None
) -> Callable[..., Column]:
    """Wrap a kernel in an Arrow UDF. ``return_ddl`` is its return type as a DDL string."""
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = text_slices(columns[0], slice_bytes) if slice_bytes else [slice(None)]
        return pa.concat_arrays(
            [
                pa.array(kernel(*(column[chunk] for column in columns)), arrow_type)
                for chunk in chunks
            ]
        )

    # The kernels are deterministic. asNondeterministic() only stops Spark from rerunning them for a pushed-down filter.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def text_function(
    kernel: Kernel, return_ddl: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create a ``batch_function`` that runs the kernel per slice, sized by the text in the first column."""
    return batch_function(kernel, return_ddl, slice_bytes)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Stream a partition sorted by an integer column, yielding each key with an iterator over its batches."""

    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(run_offsets(keys).tolist()):
                yield int(keys[start]), batch[start:end]

    for key_value, group in groupby(split_by_key(), itemgetter(0)):
        yield key_value, map(itemgetter(1), group)
