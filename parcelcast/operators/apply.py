"""Apply a user-defined Python function to the values of a column."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from parcelcast.functions.literals import quoted
from parcelcast.operators.columns import require_columns


def apply_to_values(
    df: DataFrame,
    column: str,
    func: Callable[[Any], Any],
    result_type: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` by applying ``func`` to each value of a scalar column.

    Nulls are passed as None. Values are processed in Arrow batches, and ``func`` is called once
    per distinct value in each batch, so it must be deterministic.
    """
    require_columns(df, [column])
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def apply_to_batch(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode(null_encoding="encode")
        results = [func(value) for value in encoded.dictionary.to_pylist()]
        return pa.array(results, arrow_type).take(encoded.indices)

    return df.withColumn(output_col, apply_to_batch(F.col(quoted(column))))
