"""Random forest and gradient-boosted tree training with MLlib."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, partial
from posixpath import join
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.operators.cells import WEIGHT, merge_into_cells
from rooftally.operators.encoding import FEATURES_COL, TargetEncoder, assemble_features
from rooftally.operators.lookup import store_with_size
from rooftally.operators.ranks import running_totals
from rooftally.schema import AREA, FEATURES, LABEL, SIZE_COLUMNS
from rooftally.session import compute_task_count
from rooftally.settings import TrainingSettings
from rooftally.sources.scratch import checkpoint, create_scratch_folder
from rooftally.sources.versions import VersionStore

FOREST, BOOSTED = MODEL_NAMES = "rf", "gbt"

# Training runs one job per tree level, so fill a few partitions before adding more. These values
# are fixed because partitioning determines which rows each tree in the forest samples.
_FEW_PARTITIONS, _LEAST_PARTITION_ROWS = 8, 16_000
# A forest stores a sample count and a node ID per row and tree. With 50 trees, a task reads
# 900 bytes per row.
_MOST_PARTITION_ROWS = 200_000
# Skew threshold: exceeding that size by this factor indicates many equal listings, not chance.
_OVERFILL = 1.25
# Below this row count, rows rarely share a cell, so merging them would save little.
_MOST_UNMERGED_ROWS = 1_600_000
_MAPPINGS = "mappings"

TreeModel = RandomForestRegressionModel | GBTRegressionModel
Result = TypeVar("Result")


def prediction_name(model_name: str) -> str:
    """Return the column name for a model's predicted log price."""
    return f"p_{model_name}"


def run_concurrently(
    spark: SparkSession, tasks: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent fits concurrently to keep the cluster busy between each fit's Spark jobs."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def _partition_count(rows: int) -> int:
    min_partitions = min(_FEW_PARTITIONS, math.ceil(rows / _LEAST_PARTITION_ROWS))
    return max(min_partitions, math.ceil(rows / _MOST_PARTITION_ROWS))


def prepare_training_rows(train: DataFrame, row_count: int) -> DataFrame:
    """Return feature vectors and labels for `row_count` listings, partitioned and sorted by value.

    Bootstrap sampling depends on row position. Checkpointing a deterministic order to shared
    storage keeps samples reproducible across reruns, cluster sizes and executor failures. Listings
    with equal price and sizes share a partition, unless that would make it too large.
    """
    # Encodings are sums whose last digit can vary between runs, so they only break ties.
    stable_cols = [LABEL, *SIZE_COLUMNS]
    sort_cols = list(dict.fromkeys([*stable_cols, *FEATURES]))
    rows = train.select(*FEATURES, LABEL)
    num_partitions = _partition_count(row_count)
    skew_threshold = _MOST_PARTITION_ROWS * _OVERFILL
    if (
        row_count > skew_threshold
        and _max_partition_rows(rows, num_partitions, stable_cols) > skew_threshold
    ):
        partitioned_df = _repartition_by_rank(rows, num_partitions, sort_cols)
    else:
        partitioned_df = rows.repartition(num_partitions, *stable_cols)
    sorted_df = partitioned_df.sortWithinPartitions(*sort_cols)
    return checkpoint(assemble_features(sorted_df).select(FEATURES_COL, LABEL))


def _max_partition_rows(
    rows: DataFrame, num_partitions: int, keys: Sequence[str]
) -> int:
    """Return the row count of the largest partition that repartitioning by `keys` would produce."""
    partition_sizes = rows.groupBy(F.pmod(F.hash(*keys), F.lit(num_partitions))).count()
    return partition_sizes.agg(F.max("count")).first()[0]


def _repartition_by_rank(
    rows: DataFrame, num_partitions: int, sort_cols: Sequence[str]
) -> DataFrame:
    """Repartition by a unique row rank, so partitions stay balanced despite duplicate rows.

    `sort_cols` covers all columns, so the order of tied rows doesn't matter.
    """
    # The ID lets the ranking step itself split a large group of duplicates into slices.
    keys = {"_order": F.struct(*sort_cols), "_id": F.monotonically_increasing_id()}
    ranked_df = running_totals(
        store_with_size(rows.withColumns(keys)), [], "_order", F.lit(1)
    )
    return ranked_df.repartition(num_partitions, "upto").select(*rows.columns)


def _build_training_cells(rows: DataFrame, num_bins: int) -> DataFrame:
    """Merge the output of `prepare_training_rows` into weighted cells, balanced across cores.

    Boosting makes hundreds of passes and each waits for its slowest task, so no core should idle.
    """
    array_df = rows.select(vector_to_array(FEATURES_COL).alias(FEATURES_COL), LABEL)
    feature_cols = (
        F.col(FEATURES_COL)[i].alias(name) for i, name in enumerate(FEATURES)
    )
    cells = store_with_size(
        merge_into_cells(array_df.select(*feature_cols, LABEL), num_bins)
    )
    tasks = compute_task_count(rows.sparkSession, cells.rows, _LEAST_PARTITION_ROWS)
    parallelism = min(tasks, rows.sparkSession.sparkContext.defaultParallelism)
    partitioned_df = cells.frame.repartition(
        math.ceil(tasks / parallelism) * parallelism, *FEATURES
    )
    # Most splits are on area, so sorting by it sends adjacent rows down mostly the same tree path.
    sorted_df = partitioned_df.sortWithinPartitions(AREA, *FEATURES)
    return checkpoint(assemble_features(sorted_df).select(FEATURES_COL, LABEL, WEIGHT))


def _shared_parameters(model_name: str, settings: TrainingSettings) -> dict:
    return {
        "featuresCol": FEATURES_COL,
        "labelCol": LABEL,
        "predictionCol": prediction_name(model_name),
        "maxBins": settings.feature_bins,
        "seed": settings.seed,
    }


def train_random_forest(
    rows: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> RandomForestRegressionModel:
    """Fit a random forest to the log price. Each tree is trained on a bootstrap sample."""
    return RandomForestRegressor(
        **_shared_parameters(FOREST, settings),
        numTrees=settings.forest_trees,
        maxDepth=settings.forest_depth,
        # Cache each row's node IDs to avoid sending the growing forest to the tasks at each level.
        cacheNodeIds=True,
    ).fit(rows)


def train_gbt(
    rows: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> GBTRegressionModel:
    """Fit gradient-boosted trees to the log price with squared error loss and no early stopping.

    Each level of each tree takes a pass over the data, so large inputs are first merged into
    weighted cells. Every row still contributes, both to the fit and to the choice of bins.
    """
    estimator = GBTRegressor(
        **_shared_parameters(BOOSTED, settings),
        maxIter=settings.boosting_rounds,
        maxDepth=settings.boosting_depth,
        stepSize=settings.boosting_step,
        # Truncate the lineage, which ships with every task and is recomputed after executor loss.
        checkpointInterval=5,
    )
    if rows.count() <= _MOST_UNMERGED_ROWS:
        return estimator.fit(rows)
    cells = _build_training_cells(rows, settings.feature_bins)
    # MLlib finds split candidates in a position-dependent sample of maxBins ** 2 rows. If that
    # covers all cells, each distinct feature value gets its own bin on any cluster. One extra bin
    # may be reserved for zero.
    max_bins = max(settings.feature_bins, math.isqrt(cells.count())) + 1
    model = estimator.setParams(weightCol=WEIGHT, maxBins=max_bins).fit(cells)
    # The model is evaluated on listings, which have no weight column.
    return model.copy({model.weightCol: ""})


_TRAINERS = {FOREST: train_random_forest, BOOSTED: train_gbt}
_MODEL_TYPES = {FOREST: RandomForestRegressionModel, BOOSTED: GBTRegressionModel}


@dataclass(frozen=True)
class PriceModels:
    """Fitted MLlib models keyed by name, and the target encoder that produces their features."""

    encoder: TargetEncoder
    by_name: dict[str, TreeModel]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        encoder: TargetEncoder,
        settings: TrainingSettings,
        names: Sequence[str] = MODEL_NAMES,
    ) -> Self:
        """Fit the named models on the output of `prepare_training_rows`."""
        fit_tasks = [partial(_TRAINERS[name], rows, settings) for name in names]
        return cls(
            encoder, dict(zip(names, run_concurrently(rows.sparkSession, fit_tasks)))
        )

    @cached_property
    def forest_weights(self) -> list[float]:
        """Equal weights for the forest's trees, with zero for any whose bootstrap sample was empty.

        Such a tree is a single leaf that predicts zero, which is not a valid log price.
        """
        dummy_features = Vectors.dense([0.0] * len(FEATURES))
        trained_flags = [
            tree.predict(dummy_features) != 0 for tree in self.by_name[FOREST].trees
        ]
        return [is_trained / max(sum(trained_flags), 1) for is_trained in trained_flags]

    def predict(self, encoded: DataFrame) -> DataFrame:
        """Add each model's predicted log price. The input must have the eight feature columns."""
        rows = assemble_features(encoded)
        for model in self.by_name.values():
            rows = model.transform(rows)
        if FOREST in self.by_name:
            num_trees = len(self.forest_weights)
            prediction_col = prediction_name(FOREST)
            num_trained = max(num_trees - self.forest_weights.count(0), 1)
            rows = rows.withColumn(
                prediction_col, F.col(prediction_col) * (num_trees / num_trained)
            )
        return rows.drop(FEATURES_COL)

    def boosting_errors(self, labelled_df: DataFrame) -> list[float]:
        """Return the log-price RMSE after each boosting iteration, computed in a single pass."""
        rows = assemble_features(labelled_df)
        return list(
            map(math.sqrt, self.by_name[BOOSTED].evaluateEachIteration(rows, "squared"))
        )

    def save(self, spark: SparkSession, location: str) -> str:
        """Publish the encoder and the models (in MLlib's format) and return the version path."""
        metadata = {"models": list(self.by_name), "prior": self.encoder.prior}
        with VersionStore(spark, location).draft(metadata) as version:
            self.encoder.mappings.write.parquet(join(version.path, _MAPPINGS))
            for name, model in self.by_name.items():
                model.save(join(version.path, name))
        return version.path

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        version = VersionStore(spark, location).current()
        mappings = spark.read.parquet(join(version.path, _MAPPINGS))
        names = version.notes["models"]
        by_name = {
            name: _MODEL_TYPES[name].load(join(version.path, name)) for name in names
        }
        return cls(
            TargetEncoder.from_mappings(mappings, version.notes["prior"]), by_name
        )

    def as_tree_table(self, spark: SparkSession) -> DataFrame:
        """Return all trees in the bundle schema: (tree_id, model_name, tree_weight, nodes)."""
        saved_path = self.save(spark, create_scratch_folder(spark))
        all_trees_df, id_offset = None, 0
        for name, model in self.by_name.items():
            weights = self.forest_weights if name == FOREST else model.treeWeights
            trees_df = _read_saved_nodes(spark, join(saved_path, name)).select(
                (F.col("treeID").cast("long") + id_offset).alias("tree_id"),
                F.lit(name).alias("model_name"),
                F.lit(weights)[F.col("treeID")].alias("tree_weight"),
                "nodes",
            )
            all_trees_df = (
                trees_df if all_trees_df is None else all_trees_df.unionByName(trees_df)
            )
            id_offset += len(weights)
        return all_trees_df


def _read_saved_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read each tree's nodes, ordered by node ID, from a saved MLlib model."""
    threshold = F.get("split.leftCategoriesOrThreshold", 0)
    is_split = F.col("leftChild") >= 0
    node = F.struct(
        F.when(is_split, F.col("split.featureIndex")).alias("feature_index"),
        F.when(is_split, threshold).alias("threshold"),
        F.when(is_split, F.col("leftChild")).alias("left_child"),
        F.when(is_split, F.col("rightChild")).alias("right_child"),
        F.when(~is_split, F.col("prediction")).alias("leaf_value"),
    )
    sorted_nodes = F.sort_array(F.collect_list(F.struct("id", node.alias("node"))))
    nodes_df = spark.read.parquet(join(path, "data")).select("treeID", "nodeData.*")
    return nodes_df.groupBy("treeID").agg(sorted_nodes["node"].alias("nodes"))
