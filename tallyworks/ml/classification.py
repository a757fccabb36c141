"""Binary classifiers that are fit on the ``train`` split and score the full dataset."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numeric import ratio
from tallyworks.ml.features import SEED, TEST, TRAIN, Scaler, fitting_rows
from tallyworks.workspace import map_concurrently

# Builds an estimator from the number of training rows.
EstimatorFactory = Callable[[int], Estimator]

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30
MIN_LEAF_FRACTION = 0.001

DECISION_THRESHOLD = 0.5
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def ridge_logistic(inverse_reg_strength: float = 1.0) -> EstimatorFactory:
    """Return a logistic regression factory with objective ``C * sum(log_loss) + ||w||^2 / 2``."""
    return lambda n_rows: LogisticRegression(
        regParam=1 / (inverse_reg_strength * n_rows), standardization=False
    )


def random_forest(
    trees: int = 100,
    depth: int = MAX_DEPTH,
    min_leaf_share: float = MIN_LEAF_FRACTION,
    seed: int = SEED,
) -> EstimatorFactory:
    """Return a factory for a random forest that samples ``sqrt(n_features)`` features per split.

    Each leaf holds at least ``min_leaf_share`` of the rows, which bounds tree size as data grows.
    Node IDs are cached to avoid sending the trees to every task at every level.
    """
    return lambda n_rows: RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        minWeightFractionPerNode=min_leaf_share,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=seed,
    )


def predict(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    factories: Mapping[str, EstimatorFactory],
) -> dict[str, DataFrame]:
    """Fit each model and return its class 1 ``probability`` and ``predicted`` label for every row.

    ``df`` must have a ``split`` column and no null features. The scaler and models are fit on the
    training split only. If that split has a single class, the probability is that class's label;
    if it is empty, the probability is null.
    """
    train_df = df.filter(F.col("split") == TRAIN)
    train_stats = Scaler.fit(train_df, [*features, label])
    scaler = Scaler(
        train_stats.n_rows, {name: train_stats.moments[name] for name in features}
    )
    passthrough_cols, (positive_rate, _) = [key, "split", label], train_stats.moments[
        label
    ]
    if positive_rate in (None, 0, 1):
        return dict.fromkeys(
            factories,
            _to_predictions(df, passthrough_cols, F.lit(positive_rate).cast("double")),
        )

    examples_df = scaler.with_features(train_df).select(
        key,
        "features",
        F.col(label).cast("double").alias("label", metadata=BINARY_LABEL_METADATA),
    )
    with fitting_rows(examples_df, key, scaler.n_rows) as cached_df:
        models = map_concurrently(
            df.sparkSession,
            lambda factory: factory(scaler.n_rows).fit(cached_df),
            factories.values(),
        )

    features_df = scaler.with_features(df).select(*passthrough_cols, "features")
    return {
        name: _to_predictions(
            model.transform(features_df),
            passthrough_cols,
            vector_to_array("probability")[1],
        )
        for name, model in zip(factories, models)
    }


def classification_metrics(predictions: DataFrame, label: str) -> DataFrame:
    """Return one row of test metrics: confusion counts, accuracy, class 1 precision and recall."""
    actual = F.col(label) == 1
    predicted = F.col("predicted") == 1
    confusion_df = predictions.filter(F.col("split") == TEST).agg(
        F.count("*").alias("test_rows"),
        F.count_if(actual & predicted).alias("tp"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(actual & ~predicted).alias("fn"),
        F.count_if(~actual & ~predicted).alias("tn"),
    )
    tp = F.col("tp")
    return confusion_df.withColumns(
        {
            "accuracy": ratio(tp + F.col("tn"), "test_rows"),
            "precision_score": ratio(tp, tp + F.col("fp")),
            "recall_score": ratio(tp, tp + F.col("fn")),
        }
    )


def _to_predictions(
    scored_df: DataFrame, passthrough_cols: Sequence[str], probability: Column
) -> DataFrame:
    probabilities_df = scored_df.select(
        *passthrough_cols, probability.alias("probability")
    )
    is_positive = F.col("probability") > DECISION_THRESHOLD
    return probabilities_df.withColumn("predicted", F.when(is_positive, 1).otherwise(0))
