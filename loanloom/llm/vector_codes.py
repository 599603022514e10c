"""Compress embeddings to a few bytes with product quantization.

Each vector is quantized to integers and split into equal-length subvectors, and each subvector is replaced by the index
of the nearest centroid in its subspace's codebook. Codebooks are fitted on all rows with exact integer k-means.

Each iteration is one scan and does not shuffle the vectors. It reads the table of vectors and their distance bounds
(see ``distance_bounds``) and writes the next one to shared storage, where it survives executor loss. Only the
codebooks are broadcast to the tasks, and only per-centroid sums are collected.
"""

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.functions.sql import quoted, to_column
from loanloom.llm import distance_bounds
from loanloom.llm.distance_bounds import (
    MAX_ENTRIES,
    MAX_SQUARED_DISTANCE,
    Bounds,
    squared_distances,
    squared_norms,
)
from loanloom.llm.parameters import load_parameters, save_parameters
from loanloom.llm.totals import sum_partition_counts
from loanloom.llm.vectors import (
    VectorStats,
    quantize_to_matrix,
    is_valid_vector,
    compute_vector_stats,
    iter_vector_chunks,
)
from loanloom.staging import ScratchDir, store
from loanloom.workers import share, to_list_array

_ARTIFACT_KIND = "set of codebooks"


@dataclass(frozen=True)
class ProductQuantizationSettings:
    """Settings for codes of ``n_parts`` bytes, using ``n_entries`` centroids per codebook and ``n_rounds`` iterations.

    The bounds settings trade storage against distance computations and never change the result. Each subvector
    initially tracks ``max_bounds`` centroids. After each iteration that number drops halfway to the smallest value that
    would have limited full searches to ``search_share`` of the subvectors, but not below ``min_bounds``. If no such
    value exists, it doubles, up to ``max_bounds``.
    """

    n_parts: int = 4
    n_entries: int = MAX_ENTRIES
    n_rounds: int = 4
    scale: int = 1_024
    min_bounds: int = 8
    max_bounds: int = 32
    search_share: float = 0.10

    def __post_init__(self) -> None:
        if not (
            0 < self.n_entries <= MAX_ENTRIES
            and 0 < self.min_bounds <= self.max_bounds < MAX_ENTRIES - 1
        ):
            raise ValueError(
                f"a codebook has 1 to {MAX_ENTRIES} entries, and a part tracks at least one but not all"
            )

    def adapted_bounds(self, candidate_histogram: np.ndarray) -> int:
        """Choose the next number of bounds from a histogram of candidate counts whose last bin counts full searches."""
        full_searches = candidate_histogram.sum() - np.cumsum(candidate_histogram[:-1])
        sufficient = np.flatnonzero(
            full_searches <= self.search_share * candidate_histogram.sum()
        )
        n_bounds = len(candidate_histogram) - 2
        return int(
            np.clip(
                (sufficient[0] + n_bounds) // 2 if len(sufficient) else 2 * n_bounds,
                self.min_bounds,
                self.max_bounds,
            )
        )


@dataclass(frozen=True)
class Codebooks:
    """Fitted codebooks. ``entries[subspace, index]`` is a centroid, quantized as ``floor(scale * component)``."""

    entries: np.ndarray
    scale: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written by ``save``."""
        return cls(**load_parameters(spark, path, _ARTIFACT_KIND))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new directory."""
        save_parameters(
            spark, path, _ARTIFACT_KIND, entries=self.entries, scale=self.scale
        )

    @property
    def sha256(self) -> str:
        """Digest of all components as comma-separated decimals, identifying the codebooks that produced a code."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def encode(
        self, df: DataFrame, vector_col: str = "embedding", name: str = "code"
    ) -> DataFrame:
        """Drop rows with invalid vectors and add a code column. Fails if the dimension differs from the fitted one."""
        broadcast_codebooks = share(df.sparkSession, self.entries)
        scale = self.scale

        @F.arrow_udf("binary")
        def encode_vectors(vectors: pa.Array) -> pa.Array:
            codebooks = broadcast_codebooks.value
            subvectors = _split_subvectors(vectors, len(codebooks), scale)
            codes = [
                squared_distances(points, codebook).argmin(axis=1)
                for points, codebook in zip(subvectors, codebooks)
            ]
            return _to_binary(np.stack(codes, axis=1).astype(np.uint8))

        return df.filter(is_valid_vector(vector_col)).withColumn(
            name, encode_vectors(to_column(vector_col))
        )

    def decode(
        self, df: DataFrame, code_col: str = "code", name: str = "embedding"
    ) -> DataFrame:
        """Drop rows with null codes and reconstruct each vector from its centroids' quantization bin midpoints."""
        centroids = share(df.sparkSession, (self.entries + 0.5) / self.scale)

        @F.arrow_udf("array<double>")
        def decode_vectors(codes: pa.Array) -> pa.Array:
            indexes = _from_binary(codes, np.dtype(np.uint8)).reshape(
                len(codes), len(centroids.value)
            )
            return to_list_array(
                centroids.value[np.arange(len(centroids.value)), indexes].reshape(
                    len(codes), -1
                )
            )

        return df.filter(to_column(code_col).isNotNull()).withColumn(
            name, decode_vectors(to_column(code_col))
        )


class CompressionResult(NamedTuple):
    """Fitted ``codebooks``, row ``codes`` and per-iteration histograms of candidate centroid counts (``rivals``)."""

    codebooks: Codebooks
    codes: DataFrame
    rivals: list[np.ndarray]


def compress_vectors(
    df: DataFrame,
    settings: ProductQuantizationSettings = ProductQuantizationSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: Sequence[str] = (),
) -> CompressionResult:
    """Fit codebooks to all rows and encode them.

    Centroids are initialized from the vectors with the smallest ids. Each iteration assigns every subvector to its
    nearest centroid (lowest index on ties) and sets each non-empty cluster's centroid to its floored mean. ``codes``
    has the id, the ``keep`` columns, the binary ``code`` and ``error``, the squared reconstruction error in quantized units.

    Rows whose vector is null or empty, or contains null or non-finite components, are dropped. Duplicate rows are all
    used and returned. Null ids sort last, and ties on id are broken by vector. With fewer rows than centroids the
    codebooks shrink to match, and empty input gives empty codebooks and codes. Other columns are ignored.
    """
    passthrough_cols = [
        name for name in dict.fromkeys([id_col, *keep]) if name not in ("code", "error")
    ]
    vectors_df = df.filter(is_valid_vector(vector_col)).select(
        F.struct(*map(quoted, passthrough_cols)).alias("carried"),
        to_column(vector_col).alias("vector"),
    )
    stats = compute_vector_stats(vectors_df, "vector", settings.scale)
    if not stats.n:
        empty_df = vectors_df.selectExpr(
            "carried.*", "binary(NULL) AS code", "bigint(NULL) AS error"
        )
        return CompressionResult(
            Codebooks(
                np.zeros((settings.n_parts, 0, 0), dtype=np.int64), settings.scale
            ),
            empty_df,
            [],
        )

    layout = _Layout.of(stats, settings)
    seeds_df = vectors_df.orderBy(
        F.col("carried")[id_col].asc_nulls_last(), "vector"
    ).limit(settings.n_entries)
    codebooks = _split_subvectors(
        seeds_df.select("vector").toArrow()["vector"], settings.n_parts, settings.scale
    )
    bounds_limit, history = codebooks.shape[1] - 1, []
    with ScratchDir(df.sparkSession, "vector-codes") as scratch:
        layout = layout._replace(b=min(settings.max_bounds, bounds_limit))
        state_df = scratch.store(
            _initialize_assignments(vectors_df, layout, codebooks, settings.scale)
        )
        for _ in range(settings.n_rounds):
            new_codebooks, candidate_histogram = _update_centroids(
                state_df, layout, codebooks
            )
            new_layout = layout._replace(
                b=min(settings.adapted_bounds(candidate_histogram), bounds_limit),
                tested=layout.b,
            )
            previous_df, state_df = state_df, scratch.store(
                _update_assignments(
                    state_df, layout, new_layout, codebooks, new_codebooks
                )
            )
            scratch.release(previous_df)
            layout, codebooks, history = (
                new_layout,
                new_codebooks,
                [*history, candidate_histogram],
            )
        return CompressionResult(
            Codebooks(codebooks, settings.scale),
            store(_extract_codes(state_df, layout, codebooks), "codes"),
            history,
        )


class _Layout(NamedTuple):
    """Binary layout of a row's subvectors and bounds in ``state``, using the narrowest integer types that fit.

    ``b`` is the number of bounds per subvector. Candidate counts come from the previous iteration's ``tested`` bounds.
    """

    shape: tuple[int, int]
    component: np.dtype
    distance: np.dtype
    b: int
    tested: int

    @classmethod
    def of(cls, stats: VectorStats, settings: ProductQuantizationSettings) -> "_Layout":
        subvector_dim, remainder = divmod(stats.dimensions, settings.n_parts)
        if remainder:
            raise ValueError(
                f"{stats.dimensions} components cannot be cut into {settings.n_parts} equal parts"
            )
        max_squared_distance = subvector_dim * (2 * stats.largest) ** 2
        if max_squared_distance > MAX_SQUARED_DISTANCE:
            raise ValueError(
                f"the components are too large for exact distances at a scale of {settings.scale}"
            )
        component_dtype = np.min_scalar_type(-stats.largest - 1)
        distance_dtype = np.min_scalar_type(math.isqrt(max_squared_distance) + 1)
        return cls(
            (settings.n_parts, subvector_dim),
            component_dtype,
            distance_dtype,
            settings.max_bounds,
            settings.max_bounds,
        )

    @property
    def dtype(self) -> np.dtype:
        n_subspaces = self.shape[0]
        return np.dtype(
            [
                ("parts", self.component, self.shape),
                ("entries", np.uint8, (n_subspaces, self.b + 1)),
                ("limits", self.distance, (n_subspaces, self.b + 2)),
                ("rivals", np.uint8, (n_subspaces,)),
            ]
        )

    def pack(
        self,
        subvectors: np.ndarray,
        bounds: Sequence[Bounds],
        candidate_counts: Sequence[np.ndarray],
    ) -> pa.Array:
        """Serialize each row's state. All three arguments are indexed by subspace, then by row."""
        states = np.empty(subvectors.shape[1], self.dtype)
        for name, values in zip(
            self.dtype.names, (subvectors, *zip(*bounds), candidate_counts)
        ):
            states[name] = np.stack(values, axis=1)
        return _to_binary(states)

    def unpack(self, states: pa.Array, *names: str) -> list[np.ndarray]:
        """Deserialize the named fields, indexed as in ``pack``."""
        records = _from_binary(states, self.dtype)
        return [
            records[name].swapaxes(0, 1).astype(np.int64, order="C") for name in names
        ]


def _split_subvectors(
    vectors: pa.Array | pa.ChunkedArray, n_subspaces: int, scale: int
) -> np.ndarray:
    return (
        quantize_to_matrix(vectors, scale)
        .reshape(len(vectors), n_subspaces, -1)
        .swapaxes(0, 1)
    )


def _initialize_assignments(
    vectors_df: DataFrame, layout: _Layout, codebooks: np.ndarray, scale: int
) -> DataFrame:
    broadcast_codebooks = share(vectors_df.sparkSession, codebooks)

    def assign(chunk: pa.RecordBatch) -> dict[str, pa.Array]:
        subvectors = _split_subvectors(
            chunk["vector"], len(broadcast_codebooks.value), scale
        )
        bounds = [
            distance_bounds.search(points, codebook, layout.b)
            for points, codebook in zip(subvectors, broadcast_codebooks.value)
        ]
        return {
            "state": layout.pack(
                subvectors, bounds, np.full(subvectors.shape[:2], layout.tested + 1)
            )
        }

    return _map_rows(vectors_df, assign, "state binary")


def _update_assignments(
    state_df: DataFrame,
    old_layout: _Layout,
    new_layout: _Layout,
    old_codebooks: np.ndarray,
    new_codebooks: np.ndarray,
) -> DataFrame:
    broadcast_codebooks = share(state_df.sparkSession, (old_codebooks, new_codebooks))

    def assign(chunk: pa.RecordBatch) -> dict[str, pa.Array]:
        subvectors, centroid_ids, limits = old_layout.unpack(
            chunk["state"], "parts", "entries", "limits"
        )
        subspaces = zip(
            subvectors, map(Bounds, centroid_ids, limits), *broadcast_codebooks.value
        )
        bounds, candidate_counts = zip(
            *(
                distance_bounds.update_bounds(*subspace, new_layout.b)
                for subspace in subspaces
            )
        )
        return {"state": new_layout.pack(subvectors, bounds, candidate_counts)}

    return _map_rows(state_df, assign, "state binary")


def _update_centroids(
    state_df: DataFrame, layout: _Layout, codebooks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return codebooks updated to each non-empty cluster's floored mean, and the histogram of candidate counts."""
    n_subspaces, n_centroids, subvector_dim = codebooks.shape
    shape = (n_subspaces, n_centroids, subvector_dim + 1)
    n_bins = layout.tested + 2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        sums = np.zeros(shape, dtype=np.int64)
        counts = np.zeros(n_bins, dtype=np.int64)
        for chunk in iter_vector_chunks(batches):
            subvectors, centroid_ids, candidate_counts = layout.unpack(
                chunk["state"], "parts", "entries", "rivals"
            )
            with_count = np.pad(subvectors, [(0, 0), (0, 0), (0, 1)], constant_values=1)
            np.add.at(
                sums,
                (np.arange(n_subspaces)[:, None], centroid_ids[..., 0]),
                with_count,
            )
            counts += np.bincount(candidate_counts.ravel(), minlength=n_bins)
        yield from [(0, counts), (n_bins, sums)]

    candidate_histogram, totals = np.split(
        sum_partition_counts(
            state_df.select("state"), aggregate_partition, n_bins + math.prod(shape)
        ),
        [n_bins],
    )
    sums, cluster_sizes = np.split(totals.reshape(shape), [subvector_dim], axis=2)
    return (
        np.where(cluster_sizes > 0, sums // np.maximum(cluster_sizes, 1), codebooks),
        candidate_histogram,
    )


def _extract_codes(
    state_df: DataFrame, layout: _Layout, codebooks: np.ndarray
) -> DataFrame:
    broadcast_codebooks = share(state_df.sparkSession, codebooks)

    def compute_codes_and_errors(chunk: pa.RecordBatch) -> dict[str, pa.Array]:
        subvectors, centroid_ids = layout.unpack(chunk["state"], "parts", "entries")
        errors = squared_norms(
            subvectors
            - np.take_along_axis(
                broadcast_codebooks.value, centroid_ids[..., :1], axis=1
            )
        )
        return {
            "code": _to_binary(centroid_ids[..., 0].T.astype(np.uint8)),
            "error": pa.array(errors.sum(axis=0)),
        }

    return _map_rows(
        state_df, compute_codes_and_errors, "code binary, error long"
    ).select("carried.*", "code", "error")


def _map_rows(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    added_schema: str,
) -> DataFrame:
    """Apply ``compute`` to each chunk of rows, returning ``carried`` plus the columns in ``added_schema``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_vector_chunks(batches):
            yield pa.record_batch({"carried": chunk["carried"], **compute(chunk)})

    return df.mapInArrow(
        map_partition,
        StructType([df.schema["carried"], *StructType.fromDDL(added_schema)]),
    )


def _to_binary(rows: np.ndarray) -> pa.Array:
    fixed_width = pa.Array.from_buffers(
        pa.binary(rows.nbytes // len(rows)),
        len(rows),
        [None, pa.py_buffer(rows.tobytes())],
    )
    return fixed_width.cast(pa.binary())


def _from_binary(values: pa.Array, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), dtype)
