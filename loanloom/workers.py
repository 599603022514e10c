"""Utilities for Python workers: import path setup, broadcasting fitted parameters and Arrow array conversion."""

import gc
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Just under glibc's maximum dynamic mmap threshold. Freeing a block this large makes malloc retain memory for reuse.
_REUSED_BYTES = 30 << 20


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """Add the driver's library location to PYTHONPATH so that local Python workers can import it.

    Remote workers get the library through ``--py-files`` or their environment, as usual.
    """
    environment = spark.sparkContext.environment
    import_root = str(Path(__file__).resolve().parents[1])
    paths = [
        *filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)),
        import_root,
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))


def share[T](spark: SparkSession, parameters: T) -> Broadcast[T]:
    """Broadcast bounded-size parameters to the Python workers, which need the library to deserialize them."""
    configure_worker_pythonpath(spark)
    return spark.sparkContext.broadcast(parameters)


@cache
def settle_worker() -> None:
    """Exclude imported modules from garbage collection and enable array memory reuse, once per worker.

    A reused worker runs a full GC after every task, and scanning those modules takes longer than a short task.
    Also, until a large block has been freed, the allocator requests new pages from the OS for every array of a few MB.
    """
    np.empty(_REUSED_BYTES, dtype=np.uint8)
    gc.collect()
    gc.freeze()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow list column to a NumPy matrix. Raise ValueError if the list lengths differ."""
    min_length, max_length = pc.min_max(pc.list_value_length(vectors)).as_py().values()
    if min_length != max_length:
        raise ValueError(
            f"the vectors differ in length, from {min_length} to {max_length}"
        )
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
