"""Apply a vectorized function to a column in slices to limit per-task memory."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from relist.llm.arrays import slice_by_size

# A kernel's intermediate arrays are tens of times larger than its input slice.
SLICE_BYTES = 2 * 1024**2

# Pickle by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

Kernel = Callable[..., Mapping[str, Any]]


def apply_kernel(df: DataFrame, kernel: Kernel, ddl: str, *inputs: Column) -> DataFrame:
    """Run `kernel` on the inputs as Arrow arrays and add the output columns declared in `ddl`.

    Each call receives about `SLICE_BYTES` of the first input. Values are never split.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_size(_byte_lengths(columns[0]), SLICE_BYTES):
                outputs = kernel(*(column[row_slice] for column in columns))
                arrays = [
                    _as_arrow(outputs[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Kernels are deterministic; the flag stops Spark from re-evaluating them via filter pushdown.
    kernel_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    result_df = df.withColumn("_made", kernel_udf(*inputs))
    return result_df.withColumns(
        {name: F.col("_made")[name] for name in schema.names}
    ).drop("_made")


def _byte_lengths(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 4 * pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(column).fill_null(0).to_numpy()


def _as_arrow(values: Any, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


class _PickleByValue:
    """Serializes an object along with its class definition and unpickles as that object."""

    def __init__(self, value: Any) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size so each Python worker deserializes it only once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
