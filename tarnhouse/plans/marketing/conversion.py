"""Predict a session's conversion probability using only features available before add-to-cart."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log2, rint, when

from tarnhouse.functions.parsing import null_to_false
from tarnhouse.operators.combining import union_all
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.sources.scratch import materialise

CATEGORIES = ["utm_source", "utm_medium", "device_category", "is_new_user", "brand"]
# Numeric features have no upper bound. Negative values are invalid and, like nulls, are treated as missing.
AMOUNTS = ["page_views", "session_duration_seconds"]

# Size of the hashed feature vector. Hashing needs no vocabulary and no special handling of unseen categories.
_WEIGHTS = 4096
# L2 regularisation strength, in sessions. It shrinks the coefficients of rare categories and weakens as the data grows.
_PRIOR_STRENGTH = 20.0
# Bin width for log-scaled numeric features, so that many sessions share a feature vector. A second log transform
# preserves ordering while limiting the leverage of extreme outliers.
_LOG_STEP = 0.25

_FEATURES = [
    *CATEGORIES,
    *[f"{prefix}_{name}" for name in AMOUNTS for prefix in ("log", "has")],
]


def _add_features(sessions: DataFrame) -> DataFrame:
    features = {}
    for name in AMOUNTS:
        is_valid = null_to_false(col(name) >= 0)
        binned = rint(log2(col(name) + 1.0) / _LOG_STEP) * _LOG_STEP
        features |= {
            f"log_{name}": when(is_valid, log2(binned + 1)).otherwise(0.0),
            f"has_{name}": is_valid,
        }
    return sessions.withColumns(features)


def _hash_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        numFeatures=_WEIGHTS, inputCols=_FEATURES, outputCol="features"
    ).transform(df)


def add_conversion_label(sessions: DataFrame) -> DataFrame:
    """Add the `converted` label, which is true if the session had a transaction."""
    return sessions.withColumn("converted", null_to_false(col("transactions") > 0))


def train(sessions: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on sessions labelled with `converted`.

    Sessions with identical features and label are aggregated in one pass, so the optimiser iterates over weighted rows
    instead of all sessions. A pseudocount of 0.5 per class lets the model fit even on single-class or empty input.
    """
    grouped = _add_features(sessions).groupBy(
        *_FEATURES, col("converted").cast("double").alias("label")
    )
    prior_df = create_literal_df(
        sessions.sparkSession, [(0.0, 0.5), (1.0, 0.5)], "label double, weight double"
    )
    train_df = materialise(
        union_all([grouped.agg(count("*").cast("double").alias("weight")), prior_df])
    )
    total_weight = train_df.agg(F.sum("weight")).first()[0]
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_STRENGTH / total_weight,
        standardization=False,
        tol=1e-5,
    )
    return estimator.fit(_hash_features(train_df))


def score(sessions: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the predicted conversion `probability` for each session."""
    predictions = model.transform(_hash_features(_add_features(sessions)))
    return predictions.select(
        *sessions.columns, vector_to_array("probability")[1].alias("probability")
    )


def area_under_roc(predictions: DataFrame) -> float:
    """Return the ROC AUC: the probability that a converting session scores higher than a non-converting one."""
    labelled_df = predictions.select(
        "probability", col("converted").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(labelled_df)
