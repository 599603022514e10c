"""Gradient-boosted default risk model, packaged with its preprocessing as an MLlib pipeline."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.config import Boosting
from loanloom.functions.sql import literal, quoted, with_sql_columns
from loanloom.models.early_stopping import (
    StagedLosses,
    fit_intercepts,
    compute_staged_losses,
    find_stopping_round,
)
from loanloom.models.encoding import InputReader, ModelInput, fit_inputs
from loanloom.models.forest import MARGIN_UNIT, Forest
from loanloom.models.histogram_trees import fit_histogram_gbt
from loanloom.operators.cleaning import select_columns
from loanloom.operators.splitting import with_holdout_flag
from loanloom.schema import FEATURES
from loanloom.session import checkpoint, run_concurrently
from loanloom.sources.files import require_replaceable
from loanloom.sources.versions import OWN_ENTRIES, in_force, publishing
from loanloom.workers import share, to_matrix

# Every training task returns a full set of histograms per tree level, so prefer fewer, larger tasks.
ROWS_PER_TASK = 1_000_000
MIN_ROWS_PER_TASK = 6_000
MIN_TASKS = 8

# Native MLlib jobs have less startup overhead than jobs with Python tasks, but are much slower per row.
MAX_MLLIB_ROWS = 100_000

# Above this node count, generated expressions are slow to plan and compile, and slower per row than Arrow batches.
MAX_GENERATED_NODES = 4_000

# Larger datasets benefit from more rounds. This generous estimate per sqrt(row count) sizes the first training attempt.
ROUNDS_PER_ROOT_OF_ROWS = 0.65

_INPUT_PREFIX = "_input_"
_MARGIN = "_margin_units"
# Escape dots: MLlib parses them in column names as struct field access, and a clipped category code can be fractional.
_DOT = "%2E"


@dataclass(frozen=True)
class BoostedModel:
    """A ``DefaultRiskModel`` made of an encoder, a vector assembler, trees and a final stage that adds ``pd_month``.

    All four are built-in MLlib stages, so the saved model loads in any Spark application and scores
    both batch and streaming DataFrames.
    """

    pipeline: PipelineModel

    @classmethod
    def fit(cls, train: DataFrame, settings: Boosting = Boosting()) -> "BoostedModel":
        """Run ``train_boosted_model`` and return only the model."""
        return train_boosted_model(train, settings).model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        """Load the latest completely saved version of the model."""
        return cls(PipelineModel.load(in_force(spark, path)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish preprocessing and trees atomically. The previous version stays active until the write completes."""
        require_replaceable(
            spark, path, own_entries=("metadata", "stages", *OWN_ENTRIES)
        )
        with publishing(spark, path) as version:
            self.pipeline.write().overwrite().save(version.folder)

    @property
    def trees(self) -> GBTClassificationModel:
        """The fitted ensemble. ``thresholds[1]`` stores the intercept as the odds divisor ``exp(-intercept)``."""
        return self.pipeline.stages[2]

    @property
    def input_names(self) -> list[str]:
        columns = self.pipeline.stages[1].getInputCols()
        return [
            column.removeprefix(_INPUT_PREFIX).replace(_DOT, ".") for column in columns
        ]

    def score(self, df: DataFrame, name: str = "pd_month") -> DataFrame:
        """Add the default probability. Small forests use generated SQL, large ones an Arrow UDF, with equal results."""
        encoder, assembler, trees, _ = self.pipeline.stages
        forest = Forest.of(trees)
        inputs = list(map(quoted, assembler.getInputCols()))
        encoded = encoder.transform(df)
        if len(forest.slots) > MAX_GENERATED_NODES:
            encoded = encoded.withColumn(
                _MARGIN, _batched_margin(df.sparkSession, forest, inputs)
            )
            margin = _MARGIN
        else:
            margin = forest.margin_sql(inputs)
        probability = _probability_sql(trees, margin)
        columns = {column: quoted(column) for column in df.columns} | {
            name: f"{probability} AS {quoted(name)}"
        }
        return encoded.selectExpr(*columns.values())

    def encode(self, df: DataFrame) -> DataFrame:
        return _with_inputs(self.pipeline.stages, df, "inputs")

    def score_inputs(self, df: DataFrame, name: str) -> DataFrame:
        margin = Forest.of(self.trees).margin_sql(
            [f"inputs[{slot}]" for slot in range(len(self.input_names))]
        )
        return with_sql_columns(df, {name: _probability_sql(self.trees, margin)})

    def score_swaps(self, pairs: DataFrame) -> DataFrame:
        """Score single-input swaps, reusing baseline tree margins and updating only those that a swap changes."""
        shared_forest = share(pairs.sparkSession, Forest.of(self.trees))
        base_schema = pairs.drop("own", "donor").schema

        def compute_swap_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in shared_forest.value.chunks(batches):
                own = to_matrix(chunk["own"])
                margins = shared_forest.value.tree_margins(own)
                deltas = np.pad(
                    shared_forest.value.swap_changes(
                        own, to_matrix(chunk["donor"]), margins
                    ),
                    [(0, 0), (1, 0)],
                )
                row_idx, col_idx = np.nonzero(
                    (deltas != 0) | (np.arange(deltas.shape[1]) == 0)
                )
                baseline = margins.sum(axis=1)[row_idx]
                slots = pa.array(col_idx - 1, pa.int32(), mask=col_idx == 0)
                scores = {
                    "slot": slots,
                    "own_score": baseline,
                    "new_score": baseline + deltas[row_idx, col_idx],
                }
                yield pa.record_batch(
                    {name: chunk[name].take(row_idx) for name in base_schema.names}
                    | scores
                )

        score_schema = StructType.fromDDL("slot int, own_score long, new_score long")
        swaps_df = pairs.mapInArrow(
            compute_swap_margins, StructType([*base_schema.toNullable(), *score_schema])
        )
        return with_sql_columns(
            swaps_df,
            {
                name: _probability_sql(self.trees, name)
                for name in score_schema.names[1:]
            },
        )


class TrainingResult(NamedTuple):
    """The fitted ``model``, its ``intercepts`` from round 0, the encoded ``rows`` with ``is_stop``, and their reader.

    ``intercepts`` is empty unless the training split contained both classes.
    """

    model: BoostedModel
    intercepts: np.ndarray
    rows: DataFrame
    reader: InputReader = InputReader()

    def losses(self, *dfs: DataFrame) -> list[StagedLosses]:
        """Compute losses at every round of the model for each DataFrame of features and ``target``."""
        forest = Forest.of(self.model.trees)
        jobs = [
            lambda df=df: compute_staged_losses(
                forest, self.intercepts, df, self.reader
            )
            for df in dfs
        ]
        return run_concurrently(self.rows.sparkSession, *jobs)


def train_boosted_model(
    train: DataFrame, settings: Boosting = Boosting()
) -> TrainingResult:
    """Fit preprocessing and trees to predict ``target``, using only the rows in ``train``.

    A seeded, stratified holdout is used for early stopping: the model ends at the round where holdout loss has not
    improved for ``patience`` rounds. MLlib supports neither patience nor warm starts, so more trees than are likely
    needed are fitted and the ensemble is truncated. If that is too few, the model is refitted with ``max_trees``.
    Trees do not depend on later trees, so the initial estimate affects only training time.
    """
    columns = ["row_id", "target", *FEATURES]
    train = select_columns(train, columns, required=columns)
    n_rows = train.count()
    if n_rows == 0:
        raise ValueError("there are no rows to train on")
    inputs, flagged_df = run_concurrently(
        train.sparkSession,
        lambda: fit_inputs(train),
        lambda: with_holdout_flag(
            train, settings.early_stopping_share, settings.seed, "is_stop"
        ),
    )
    preprocessing = _build_preprocessing_stages(inputs)
    reader = InputReader(inputs)
    # Checkpoint before encoding: inputs are several times larger than features, and faster to recompute than to store.
    encoded = _with_inputs(
        preprocessing,
        checkpoint(_repartition_deterministically(flagged_df, n_rows)),
        "inputs",
    )
    df = encoded.select("inputs", "target", "is_stop", *FEATURES)
    fit_df = df.filter("NOT is_stop")
    holdout_df = df.filter("is_stop")
    n_fit, n_bad = fit_df.selectExpr("count(1)", "count_if(target = 1)").first()
    if not 0 < n_bad < n_fit:
        trees = _fit_gbt(
            df, n_rows, inputs, settings, min(settings.patience, settings.max_trees)
        )
        return TrainingResult(
            _assemble_model(preprocessing, trees, 0.0), np.zeros(0), df, reader
        )

    n_initial = (
        settings.patience + math.ceil(ROUNDS_PER_ROOT_OF_ROWS * math.sqrt(n_fit))
        if n_fit < n_rows
        else math.inf
    )
    bad_weight = (n_fit - n_bad) / n_bad if settings.start_at_base_rate else None
    for n_trees in sorted({min(n_initial, settings.max_trees), settings.max_trees}):
        trees = _fit_gbt(fit_df, n_fit, inputs, settings, n_trees, bad_weight)
        forest = Forest.of(trees)
        intercepts = fit_intercepts(forest, fit_df, n_bad / n_fit, reader)
        holdout_losses = (
            compute_staged_losses(forest, intercepts, holdout_df, reader).loss
            if n_fit < n_rows
            else []
        )
        if stop_round := find_stopping_round(holdout_losses, settings):
            trees = _truncate_ensemble(train.sparkSession, trees, stop_round)
            intercepts = intercepts[: stop_round + 1]
            break
    return TrainingResult(
        _assemble_model(preprocessing, trees, intercepts[-1]), intercepts, df, reader
    )


def _build_preprocessing_stages(
    fitted_inputs: Sequence[ModelInput],
) -> list[Transformer]:
    """Build the encoder and assembler. Trees cannot handle nulls, so impute the training median (0 after scaling)."""
    input_exprs = {
        _INPUT_PREFIX + feature.name.replace(".", _DOT): feature.sql
        for feature in fitted_inputs
    }
    select_list = ", ".join(
        f"nvl({sql}, 0D) AS {quoted(column)}" for column, sql in input_exprs.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(input_exprs), outputCol="_features"),
    ]


def _with_inputs(stages: list[Transformer], df: DataFrame, name: str) -> DataFrame:
    encoder, assembler, *_ = stages
    # The lambda stops Spark codegen from fusing all inputs into one method too large for the JVM to compile.
    inputs = f"array({', '.join(map(quoted, assembler.getInputCols()))} * transform(array(1D), x -> x)[0]) AS {name}"
    return encoder.transform(df).selectExpr(*map(quoted, df.columns), inputs)


def _repartition_deterministically(train: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort by ``row_id`` so that the layout is independent of the input files and the cluster."""
    n_partitions = min(
        max(math.ceil(n_rows / ROWS_PER_TASK), MIN_TASKS),
        math.ceil(n_rows / MIN_ROWS_PER_TASK),
    )
    return train.repartition(n_partitions, "row_id").sortWithinPartitions("row_id")


def _fit_gbt(
    df: DataFrame,
    n_rows: int,
    inputs: list[ModelInput],
    settings: Boosting,
    n: int,
    bad_weight: float | None = None,
) -> GBTClassificationModel:
    classifier = GBTClassifier(
        featuresCol="_features",
        labelCol="target",
        predictionCol="_prediction",
        lossType="logistic",
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        maxIter=n,
        maxBins=settings.max_bins,
        seed=settings.seed,
    )
    classifier.setRawPredictionCol("_margin").setProbabilityCol("_probability")
    if bad_weight is not None:
        classifier.setWeightCol("_weight")
    if n_rows > MAX_MLLIB_ROWS:
        groups = [
            list(slots)
            for _, slots in groupby(
                range(len(inputs)), lambda slot: inputs[slot].source
            )
        ]
        return fit_histogram_gbt(
            classifier, df, groups, settings, bad_weight or 1.0, InputReader(inputs)
        )
    examples_df = df.select(array_to_vector("inputs").alias("_features"), "target")
    if bad_weight is None:
        return classifier.fit(examples_df)
    weighted_df = examples_df.selectExpr(
        "*", f"IF(target = 1, {literal(bad_weight)}, 1D) AS _weight"
    )
    return classifier.fit(weighted_df)


def _truncate_ensemble(
    spark: SparkSession, trees: GBTClassificationModel, n: int
) -> GBTClassificationModel:
    """Return a model with the first ``n`` trees. Only the JVM class can be constructed from existing trees."""
    jmodel = trees._java_obj
    jclass = getattr(
        spark._jvm, "org.apache.spark.ml.classification.GBTClassificationModel"
    )
    truncated = GBTClassificationModel(
        jclass(
            trees.uid,
            jmodel.trees()[:n],
            jmodel.treeWeights()[:n],
            trees.numFeatures,
            2,
        )
    )
    for param in filter(trees.isSet, trees.params):
        truncated.set(truncated.getParam(param.name), trees.getOrDefault(param))
    return truncated


def _assemble_model(
    preprocessing: list[Transformer], trees: GBTClassificationModel, intercept: float
) -> BoostedModel:
    trees.setThresholds([1.0, math.exp(-intercept)])
    scorer = SQLTransformer(
        statement=f"SELECT *, {_score_sql(preprocessing[1], trees)} AS pd_month FROM __THIS__"
    )
    return BoostedModel(PipelineModel([*preprocessing, trees, scorer]))


def _batched_margin(
    spark: SparkSession, forest: Forest, inputs: Sequence[str]
) -> Column:
    """Compute the same margin as ``Forest.margin_sql`` with a vectorized Arrow UDF."""
    shared_forest = share(spark, forest)

    @F.arrow_udf("long")
    def compute_margin(*columns: pa.Array) -> pa.Array:
        chunks = shared_forest.value.chunks(
            [pa.record_batch(list(columns), names=inputs)]
        )
        matrices = (
            np.array([column.to_numpy() for column in chunk.columns]).T
            for chunk in chunks
        )
        return pa.array(
            np.concatenate(
                [
                    shared_forest.value.tree_margins(matrix).sum(axis=1)
                    for matrix in matrices
                ]
            )
        )

    return compute_margin(*inputs)


def _score_sql(assembler: VectorAssembler, trees: GBTClassificationModel) -> str:
    return _probability_sql(
        trees, Forest.of(trees).margin_sql(list(map(quoted, assembler.getInputCols())))
    )


def _probability_sql(trees: GBTClassificationModel, margin: str) -> str:
    _, odds_divisor = trees.getThresholds()
    return (
        f"1 / (1 + {literal(odds_divisor)} * exp({margin} * {literal(-MARGIN_UNIT)}))"
    )
