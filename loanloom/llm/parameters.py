"""Save and load fitted model arrays as a single-row Parquet table on any Spark-accessible storage, without pickle."""

import io

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from loanloom.session import collect_bounded


def save_parameters(
    spark: SparkSession, path: str, kind: str, **arrays: ArrayLike
) -> None:
    """Write ``arrays`` to a new directory, raising an error if it already exists."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    spark.createDataFrame(
        pa.table({"kind": [kind], "npz": [buffer.getvalue()]})
    ).write.parquet(path)


def load_parameters(spark: SparkSession, path: str, kind: str) -> dict:
    """Load the output of ``save_parameters``, with scalars as Python numbers. Raise if ``kind`` does not match."""
    rows = collect_bounded(
        spark.read.schema("kind string, npz binary").parquet(path),
        1,
        f"row in the {kind} {path}",
    )
    if not rows or rows[0].kind != kind:
        raise ValueError(f"{path} holds no {kind}")
    with np.load(io.BytesIO(rows[0].npz), allow_pickle=False) as arrays:
        return {
            name: array if array.ndim else array.item()
            for name, array in arrays.items()
        }
