"""Approximate nearest neighbour search using a permutation index.

Each vector is represented by an ordered list of its nearest pivots and added to each of those pivots' inverted files
(Amato and Savino, "Approximate Similarity Search in Metric Spaces Using Inverted Files"). A query probes its nearest
pivots, ranks the vectors assigned to them by Spearman's footrule, and reranks the top candidates by exact
Euclidean distance.

Vectors are sharded by their nearest pivot. Nearby pivots are co-located, and a pivot with many vectors is split
across shards. A query is routed only to the shards of the pivots it probes. The number of probes is tuned at build
time: a few are enough for clustered embeddings, while unstructured vectors require probing most pivots.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.functions.sql import named, quoted
from loanloom.llm.frames import join_lookup
from loanloom.llm.parameters import load_parameters, save_parameters
from loanloom.llm.vectors import (
    is_valid_vector,
    compute_vector_stats,
    iter_vector_chunks,
)
from loanloom.llm.words import lookup_sorted, lengths_to_offsets, concat_ranges
from loanloom.session import collect_bounded, run_concurrently, get_shuffle_partitions
from loanloom.staging import store
from loanloom.workers import share, to_list_array, to_matrix

# Target number of queries per task when searching a shard.
BLOCK_QUERIES = 4_096
MAX_PIVOTS = 16_384

# Number of vector-to-pivot distances held in memory at once.
_CHUNK_DISTANCES = 1 << 20
_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_KIND = "permutation index"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building, tuning and searching a permutation index.

    At least ``n_pivots`` vectors are sampled by hash as pivots, and a permutation lists the ``depth`` nearest.
    For large tables, the pivot count is the square root of the row count, capped at ``MAX_PIVOTS``. In each shard,
    the top ``rerank_share`` by footrule distance (at least ``min_rerank`` vectors) is reranked by exact distance.

    Tuning uses the ``trial_neighbours`` exact neighbours of ``n_trials`` additional vectors. The probe count is set to
    cover a ``reach`` fraction of those neighbours, and ``rerank_share`` is doubled until recall meets ``min_recall``.
    """

    n_pivots: int = 512
    depth: int = 128
    reach: float = 0.98
    min_recall: float = 0.95
    n_trials: int = 128
    trial_neighbours: int = 10
    rerank_share: float = 0.05
    min_rerank: int = 200
    shard_vectors: int = 4_096


@dataclass(frozen=True)
class PermutationIndex:
    """A materialized table of ``vec_id``, ``vector`` and ``permutation``, together with its pivots.

    ``sizes`` counts the entries assigned to each pivot. Entries are ordered by nearest pivot and split into
    shards of ``shard_vectors`` entries.
    """

    entries: DataFrame
    pivots: np.ndarray
    sizes: np.ndarray
    n_probes: int
    settings: IndexSettings

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by ``save``, without copying its entries."""
        params = load_parameters(spark, f"{path}/parameters", _KIND)
        fitted = [params.pop(name) for name in ("pivots", "sizes", "n_probes")]
        return cls(
            spark.read.parquet(f"{path}/entries"), *fitted, IndexSettings(**params)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the index to a new directory. Pivots are written last so that a partial write cannot be loaded."""
        self.entries.write.parquet(f"{path}/entries")
        fitted = {"pivots": self.pivots, "sizes": self.sizes, "n_probes": self.n_probes}
        save_parameters(
            spark, f"{path}/parameters", _KIND, **fitted, **asdict(self.settings)
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score`` (distance).

        Ties are broken by the smaller id, and entries with the query's own id are excluded. Invalid queries return
        no rows, and a dimension mismatch raises an error. Results are deduplicated by query id and entry id.
        """
        n_partitions = get_shuffle_partitions(queries.sparkSession)
        settings = self.settings
        routed = self.visits(select_valid_vectors(queries, id_col, vector_col), k)
        block_counts = store(
            routed.groupBy("shard").agg(
                *named(n_blocks=f"ceil(count(1) / {BLOCK_QUERIES})")
            ),
            "loads",
        )
        blocks = join_lookup(routed, block_counts, ["shard"]).withColumn(
            "block", F.expr("pmod(xxhash64(vec_id), n_blocks)")
        )
        probed_entries = join_lookup(
            self._in_shards(), block_counts, ["shard"], "inner"
        )
        shards = probed_entries.selectExpr(
            "*", "explode(sequence(0L, n_blocks - 1)) AS block"
        )
        # Task cost scales with entries times queries, so partitions must not be coalesced based on byte size.
        left, right = (
            df.drop("n_blocks").repartition(n_partitions, "shard", "block")
            for df in (shards, blocks)
        )
        results = (
            left.groupBy("shard", "block")
            .cogroup(right.groupBy("shard", "block"))
            .applyInArrow(
                lambda shard, block: _search_shard(shard, block, k, settings),
                "query_id long, vec_id long, score double",
            )
        )
        deduplicated = results.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return deduplicated.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    def visits(self, queries: DataFrame, k: int) -> DataFrame:
        """Return one row per query and ``shard`` to search, with the query's ``permutation`` and ``probes``.

        ``queries`` is the output of ``select_valid_vectors``. Each query probes its ``n_probes`` nearest pivots,
        or more if needed to get enough candidates.
        """
        broadcast = share(queries.sparkSession, (self.pivots, self.sizes))
        settings = self.settings
        min_probes = self.n_probes

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pivots, sizes = broadcast.value
            offsets = lengths_to_offsets(sizes)
            first_shard = offsets[:-1] // settings.shard_vectors
            last_shard = (offsets[1:] - 1) // settings.shard_vectors
            n_shards = (last_shard + 1 - first_shard) * (sizes > 0)
            for chunk, permutations in _find_nearest_pivots(
                batches if len(pivots) else (), pivots, len(pivots)
            ):
                needs_more_probes = np.cumsum(sizes[permutations], axis=1) <= max(
                    k, settings.min_rerank
                )
                probes = [
                    perm[: max(min_probes, n + 1)]
                    for perm, n in zip(permutations, needs_more_probes.sum(axis=1))
                ]
                shards = [
                    np.unique(
                        concat_ranges(first_shard[pivot_ids], n_shards[pivot_ids])
                    )
                    for pivot_ids in probes
                ]
                routing = {
                    "permutation": to_list_array(permutations[:, : settings.depth]),
                    "probes": probes,
                    "shards": shards,
                }
                yield pa.record_batch(
                    {"vec_id": chunk["vec_id"], "vector": chunk["vector"], **routing}
                )

        schema = "vec_id long, vector array<double>, permutation array<short>, probes array<short>, shards array<long>"
        routed = store(queries.distinct().mapInArrow(route_queries, schema), "queries")
        return routed.selectExpr("* EXCEPT (shards)", "explode(shards) AS shard")

    def _in_shards(self) -> DataFrame:
        """Assign each entry a ``shard`` by hashing it to a position within its nearest pivot's range."""
        offsets = F.from_json(
            F.lit(str(lengths_to_offsets(self.sizes).tolist())), "array<long>"
        )
        start, end = (offsets[F.col("permutation")[0] + step] for step in (0, 1))
        position = start + F.pmod(F.xxhash64("vec_id", "vector"), end - start)
        return self.entries.withColumn(
            "shard", F.floor(position / self.settings.shard_vectors)
        )


def build_index(
    vectors: DataFrame,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> PermutationIndex:
    """Index all valid vectors. Mixed dimensions raise an error, and empty input produces an empty index."""
    spark = vectors.sparkSession
    valid_vectors = select_valid_vectors(vectors, id_col, vector_col)
    n_vectors = compute_vector_stats(valid_vectors, "vector").n
    if not n_vectors:
        empty_entries = valid_vectors.selectExpr(
            "*", "cast(NULL AS array<short>) AS permutation"
        )
        return PermutationIndex(
            empty_entries, np.zeros((0, 0)), np.zeros(0, dtype=np.int64), 0, settings
        )

    n_pivots = min(max(settings.n_pivots, math.isqrt(n_vectors)), MAX_PIVOTS)
    sample = valid_vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(
        n_pivots + settings.n_trials
    )
    sample_table = sample.toArrow()
    pivots = _order_pivots_by_proximity(
        np.unique(to_matrix(sample_table["vector"][:n_pivots]), axis=0)
    )
    broadcast = share(spark, pivots)
    trials = sample_table[-settings.n_trials :]

    def add_permutations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, permutations in _find_nearest_pivots(
            batches, broadcast.value, settings.depth
        ):
            yield chunk.append_column("permutation", to_list_array(permutations))

    entries = store(
        valid_vectors.mapInArrow(
            add_permutations,
            "vec_id long, vector array<double>, permutation array<short>",
        ),
        "index",
    )
    assignments = entries.selectExpr("vector", "permutation[0] AS leader")
    counts, (pivot_ids, distances) = run_concurrently(
        spark,
        lambda: collect_bounded(
            assignments.groupBy("leader").count(), MAX_PIVOTS, "pivots"
        ),
        lambda: _find_exact_neighbours(
            assignments, to_matrix(trials["vector"]), settings.trial_neighbours + 1
        ),
    )
    sizes = np.bincount(*zip(*counts), minlength=len(pivots)).astype(np.int64)
    pivot_ranks = (
        _ranking_distances(to_matrix(trials["vector"]), pivots)
        .argsort(axis=1)
        .argsort(axis=1)
    )
    n_probes = (
        int(
            np.quantile(
                np.take_along_axis(pivot_ranks, pivot_ids, axis=1),
                settings.reach,
                method="higher",
            )
        )
        + 1
    )
    index = PermutationIndex(entries, pivots, sizes, n_probes, settings)
    while (
        max(
            rerank_share := index.settings.rerank_share, settings.min_rerank / n_vectors
        )
        < 1
    ):
        if _estimate_recall(index, trials, distances[:, -1]) >= settings.min_recall:
            break
        index = replace(
            index, settings=replace(settings, rerank_share=2 * rerank_share or 1.0)
        )
    return index


def select_valid_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Select ``vec_id`` and ``vector``, dropping null ids and vectors that are null, all-zero or not fully finite."""
    typed = vectors.filter(is_valid_vector(vector_col)).selectExpr(
        f"bigint({quoted(id_col)}) AS vec_id",
        f"cast({quoted(vector_col)} AS array<double>) AS vector",
    )
    return typed.filter(
        "vec_id IS NOT NULL AND (array_max(vector) > 0 OR array_min(vector) < 0)"
    )


class InvertedFiles:
    """Inverted index of each pivot's rank weight in each row's permutation: highest if first, 0 if absent."""

    def __init__(self, permutations: np.ndarray) -> None:
        n_rows, self._depth = permutations.shape
        self._pivots, pivot_indices = np.unique(permutations, return_inverse=True)
        self._falling = np.arange(
            self._depth, 0, -1, dtype=np.min_scalar_type(self._depth)
        )
        self._leads = np.zeros(
            (len(self._pivots) + 1, n_rows), dtype=self._falling.dtype
        )
        self._leads[pivot_indices.reshape(n_rows, -1), np.arange(n_rows)[:, None]] = (
            self._falling
        )

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance to ``permutation``, ranking absent pivots just past the last position.

        Since ``|a - b| = a + b - 2 * min(a, b)``, only the inverted files of the query's pivots need to be read.
        """
        max_distance = self._depth * (self._depth + 1)
        overlap = np.minimum(
            self._leads[lookup_sorted(self._pivots, permutation)],
            self._falling[:, None],
        )
        return max_distance - 2 * overlap.sum(
            axis=0, dtype=np.min_scalar_type(max_distance)
        )


def _ranking_distances(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, omitting a per-row constant that does not affect ranking."""
    if vectors.shape[1] != targets.shape[1]:
        raise ValueError(
            f"the vectors differ in length: {vectors.shape[1]} and {targets.shape[1]}"
        )
    return np.square(targets).sum(axis=1) - 2 * vectors @ targets.T


def _find_nearest_pivots(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, depth: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of rows with each row's ``depth`` nearest pivots, sorted by distance."""
    for chunk in iter_vector_chunks(batches, _CHUNK_DISTANCES // max(len(pivots), 1)):
        distances = _ranking_distances(to_matrix(chunk["vector"]), pivots)
        nearest = np.argpartition(distances, min(depth, len(pivots)) - 1, axis=1)[
            :, :depth
        ]
        order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
        yield chunk, np.take_along_axis(nearest, order, axis=1).astype(np.int16)


def _order_pivots_by_proximity(pivots: np.ndarray) -> np.ndarray:
    """Order pivots to preserve locality by recursively splitting along the axis between two distant pivots."""
    if len(pivots) <= 2:
        return pivots
    endpoint = pivots[np.square(pivots - pivots[0]).sum(axis=1).argmax()]
    projections = pivots @ (
        pivots[np.square(pivots - endpoint).sum(axis=1).argmax()] - endpoint
    )
    order = projections.argsort()
    min_size = len(pivots) // 4 + 1
    split_index = (
        min_size
        + np.diff(projections[order])[min_size - 1 : len(pivots) - min_size].argmax()
    )
    return np.concatenate(
        list(map(_order_pivots_by_proximity, np.split(pivots[order], [split_index])))
    )


def _find_exact_neighbours(
    assignments: DataFrame, trials: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the assigned pivots and distances of each trial vector's ``k`` nearest entries, including itself."""
    broadcast = share(assignments.sparkSession, trials)

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_trials = len(broadcast.value)
        scores, pivot_ids = np.zeros((n_trials, 0)), np.zeros(
            (n_trials, 0), dtype=np.int64
        )
        for chunk in iter_vector_chunks(batches):
            scores = np.hstack(
                [
                    scores,
                    _ranking_distances(broadcast.value, to_matrix(chunk["vector"])),
                ]
            )
            pivot_ids = np.hstack(
                [pivot_ids, np.tile(chunk["leader"].to_numpy(), (n_trials, 1))]
            )
            top_k = np.argpartition(scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
            scores, pivot_ids = (
                np.take_along_axis(values, top_k, axis=1)
                for values in (scores, pivot_ids)
            )
        trial_ids = np.arange(n_trials).repeat(scores.shape[1])
        yield pa.record_batch(
            {
                "trial": trial_ids,
                "remoteness": scores.ravel(),
                "leader": pivot_ids.ravel(),
            }
        )

    candidates = assignments.mapInArrow(
        find_partition_top_k, "trial long, remoteness double, leader long"
    )
    ranked = candidates.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("trial").orderBy("remoteness", "leader")
        ),
    )
    table = (
        ranked.filter(F.col("rank") <= k)
        .toArrow()
        .sort_by([("trial", "ascending"), ("rank", "ascending")])
    )
    pivot_ids, scores = (
        table[name].to_numpy().reshape(len(trials), -1)
        for name in ("leader", "remoteness")
    )
    # Round up slightly, since this distance formula loses floating-point precision.
    squared_distances = scores + np.square(trials).sum(axis=1, keepdims=True) * (
        1 + 1e-12
    )
    return pivot_ids, np.sqrt(np.maximum(squared_distances, 0)) * (1 + 1e-12)


def _estimate_recall(
    index: PermutationIndex, trials: pa.Table, radii: np.ndarray
) -> float:
    """Return the fraction of trial search results that are no farther than the query's farthest exact neighbour."""
    queries = index.entries.sparkSession.createDataFrame(trials)
    results = (
        index.search(queries, index.settings.trial_neighbours, vector_col="vector")
        .toArrow()
        .to_pylist()
    )
    radius_by_id = dict(zip(trials["vec_id"].to_pylist(), radii))
    return np.mean(
        [row["score"] <= radius_by_id[row["query_id"]] for row in results] or [True]
    )


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, settings: IndexSettings
) -> pa.Table:
    if not len(shard) or not len(queries):
        return _FOUND.empty_table()
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = to_matrix(shard["vector"])
    permutations = to_matrix(shard["permutation"])
    inverted_files = InvertedFiles(permutations)
    nearest_pivots = permutations[:, 0].copy()
    n_rerank = max(k, settings.min_rerank, math.ceil(settings.rerank_share * len(ids)))

    results = []
    query_rows = zip(
        queries["vec_id"].to_numpy(),
        to_matrix(queries["vector"]),
        to_matrix(queries["permutation"]),
    )
    for (query_id, vector, permutation), probes in zip(query_rows, queries["probes"]):
        probed = np.flatnonzero(
            np.isin(nearest_pivots, probes.values.to_numpy()) & (ids != query_id)
        )
        candidates = probed[
            np.argsort(inverted_files.footrule(permutation)[probed], kind="stable")[
                :n_rerank
            ]
        ]
        distances = np.sqrt(np.square(vectors[candidates] - vector).sum(axis=1))
        order = np.lexsort((candidates, distances))
        top_k = order[
            np.sort(np.unique(ids[candidates[order]], return_index=True)[1])[:k]
        ]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], distances[top_k])
        )
    return pa.table([np.concatenate(column) for column in zip(*results)], schema=_FOUND)
