"""Tree-ensemble models on the assembled feature vector, with Spark ML.

Fitting, cross-validation and scoring are Spark ML's distributed tree
learners; this module fixes their settings, wraps the fitted trees together
with the feature stages into one saveable ``PipelineModel``, and reads
summaries (trees, depth, importances, grid metrics) off fitted models.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesense.operators.features import FEATURES_COL

LABEL_COL = "Y"
# Column metadata that states the two classes, so that forests don't look for them in the rows.
BINARY_LABEL = {"ml_attr": {"type": "nominal", "vals": ["0", "1"]}}
MODEL_SEED = 42
MODEL_KINDS = ("gbt", "random_forest")

# Search grids of the tuning jobs, in grid order (first parameter varies slowest).
RANDOM_FOREST_GRID = (("maxDepth", (1, 3, 5)), ("numTrees", (15, 20, 25)),
                      ("minInstancesPerNode", (1, 2, 3)), ("bootstrap", (True, False)),
                      ("impurity", ("gini", "entropy")))
BOOSTED_TREES_GRID = (("maxDepth", (1, 3, 5)), ("stepSize", (0.05, 0.1, 0.2)),
                      ("minInstancesPerNode", (1, 2, 3)))


def classifier(kind: str, seed: int = MODEL_SEED, **params):
    """A classifier of indoor (0) versus outdoor (1) with the default
    settings: 20 boosting rounds of depth 5 with step 0.1 and logistic loss,
    or 20 gini trees of depth 5; 32 bins, at least one row per node."""
    common = dict(labelCol=LABEL_COL, featuresCol=FEATURES_COL, maxDepth=5, maxBins=32,
                  minInstancesPerNode=1, seed=seed)
    if kind == "gbt":
        est = GBTClassifier(maxIter=20, stepSize=0.1, lossType="logistic", **common)
    elif kind == "random_forest":
        est = RandomForestClassifier(numTrees=20, impurity="gini", **common)
    else:
        raise ValueError(f"unknown model kind {kind!r}; use one of {MODEL_KINDS}")
    return est.setParams(**params) if params else est


def with_classifier(feature_stages: Sequence[Transformer], fitted) -> PipelineModel:
    """One saveable model: the feature stages followed by the fitted trees."""
    return PipelineModel([*feature_stages, fitted])


def outdoor_probability(probability: str = "probability") -> Column:
    return vector_to_array(F.col(probability))[1]


def scored(predictions: DataFrame) -> tuple[Column, Column]:
    """PROBABILITY as [indoor, outdoor] and PREDICTION = 1.0 when the
    outdoor probability exceeds 0.5, else 0.0, from a model's output."""
    prob = vector_to_array(F.col("probability"))
    return (prob.alias("PROBABILITY"),
            F.when(prob[1] > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("PREDICTION"))


def save_model(model: PipelineModel, path: str) -> str:
    """Save, replacing whatever the path held."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def trees_of(model) -> list:
    """The fitted tree ensemble of a pipeline or a bare ensemble model."""
    last = model.stages[-1] if isinstance(model, PipelineModel) else model
    return last.trees


def tree_summary(model) -> tuple[int, int]:
    """(number of trees, depth of the deepest tree)."""
    trees = trees_of(model)
    return len(trees), max((t.depth for t in trees), default=0)


def slot_names_of(df: DataFrame, column: str = FEATURES_COL) -> list[str]:
    """Slot names of an assembled vector column, from its ML metadata."""
    attrs = df.schema[column].metadata.get("ml_attr", {}).get("attrs", {})
    named = sorted((a["idx"], a["name"]) for group in attrs.values() for a in group)
    return [name for _, name in named]


def top_importances(model, names: Sequence[str], top: int = 10) -> list[tuple[int, str, float]]:
    """(rank, slot name, importance) of the ``top`` most important slots;
    ties go to the lower slot position."""
    last = model.stages[-1] if isinstance(model, PipelineModel) else model
    imp = last.featureImportances.toArray()
    order = sorted(range(len(imp)), key=lambda i: (-imp[i], i))[:top]
    return [(r + 1, names[i], float(imp[i])) for r, i in enumerate(order)]


# Partitions of the rows that trees are fitted on: so many at least, more for large
# training sets, as each tree level is one Spark job in which a task reads a partition.
FIT_PARTITIONS = 8
ROWS_PER_FIT_PARTITION = 100_000
# Fits of a cross-validation that run at a time.
PARALLEL_FITS = 12


def fit_partitions(rows: int, least: int = FIT_PARTITIONS) -> int:
    """Partitions to fit trees on ``rows`` rows, ``least`` or more. They don't depend on how
    the rows are stored, so that the same rows give the same trees."""
    return max(least, -(-rows // ROWS_PER_FIT_PARTITION))


def fixed_layout(df: DataFrame, partitions: int = FIT_PARTITIONS, key: str = "ROW_ID") -> DataFrame:
    """Deal the rows over ``partitions`` by their key and sort them there. Tree
    fitting samples and sums rows by partition, so the fitted trees depend on this
    layout; with a fixed one they are the same however the input was stored."""
    return df.repartition(partitions, key).sortWithinPartitions(key)


def param_grid(estimator, grid: Sequence[tuple[str, Sequence]]) -> list[dict]:
    """Spark parameter maps of a grid, first parameter varying slowest."""
    builder = ParamGridBuilder()
    for name, values in grid:
        builder = builder.addGrid(estimator.getParam(name), list(values))
    return builder.build()


def label_auc_evaluator() -> BinaryClassificationEvaluator:
    """ROC area of the 0/1 prediction, which equals (TPR + TNR) / 2."""
    return BinaryClassificationEvaluator(rawPredictionCol="prediction", labelCol=LABEL_COL,
                                         metricName="areaUnderROC")


def cross_validate(train: DataFrame, kind: str, grid: Sequence[tuple[str, Sequence]],
                   fold_col: str, folds: int = 10, parallelism: int = PARALLEL_FITS,
                   seed: int = MODEL_SEED, partitions: int = FIT_PARTITIONS):
    """Cross-validate ``kind`` over ``grid`` with the folds given by
    ``fold_col`` (a seeded hash of the row key, so copies share a fold and
    the folds do not depend on partitioning). ``parallelism`` fits run at a time, of any
    grid point and fold. The rows are stored in the session's checkpoint folder, which
    must be set. Returns the best model, refitted on all of ``train`` dealt over
    ``partitions``, and one row per grid point with the point's values and its mean fold
    metric."""
    est, evaluator = classifier(kind, seed), label_auc_evaluator()
    maps = param_grid(est, grid)
    # A fit is many small jobs, and each sends its tasks all steps that lead to the rows.
    # Stored rows keep those steps few.
    label = F.col(LABEL_COL).alias(LABEL_COL, metadata=BINARY_LABEL)
    train = fixed_layout(train.select("ROW_ID", label, FEATURES_COL, fold_col), partitions).checkpoint()
    sizes = dict(train.groupBy(fold_col).count().collect())
    if set(sizes) != set(range(folds)):
        raise ValueError(f"each of the folds 0 to {folds - 1} needs rows, and each row one of them")
    # Many fits at a time keep the cores busy, so one fit needs no more tasks than its rows ask for.
    dealt = fixed_layout(train, min(partitions, fit_partitions(sum(sizes.values()), least=1))).checkpoint()

    def fold_metric(point: int, fold: int) -> float:
        model = est.fit(dealt.where(F.col(fold_col) != fold), maps[point])
        return evaluator.evaluate(model.transform(dealt.where(F.col(fold_col) == fold)))

    # Later grid points have deeper trees; they go first, so that no long fit is left for the end.
    fits = [(point, fold) for point in reversed(range(len(maps))) for fold in range(folds)]
    tasks = [inheritable_thread_target(train.sparkSession)(partial(fold_metric, *fit)) for fit in fits]
    with ThreadPoolExecutor(parallelism) as pool:
        metrics = dict(zip(fits, pool.map(lambda task: task(), tasks)))
    rows = []
    for i, pm in enumerate(maps):
        values = {p.name: v for p, v in pm.items()}
        mean = sum(metrics[i, fold] for fold in range(folds)) / folds
        rows.append(tuple(values[name] for name, _ in grid) + (mean,))
    return est.fit(train, maps[best_index(rows)]), rows


def best_index(rows: Sequence[tuple]) -> int:
    """Position of the highest mean metric; ties go to the earlier grid point."""
    return max(range(len(rows)), key=lambda i: (rows[i][-1], -i))


def best_point(rows: Sequence[tuple], grid: Sequence[tuple[str, Sequence]]) -> Mapping:
    """The grid point with the highest mean metric; ties go to the earlier one."""
    best = best_index(rows)
    return {name: rows[best][k] for k, (name, _) in enumerate(grid)} | {"metric": rows[best][-1]}
