"""Logistic regression on named feature columns: training, saving, scoring and evaluation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, try_divide

from corpledger.operators.grouping import union_all
from corpledger.storage.tables import VersionedFolder

# Feature expressions keyed by name. Strings and booleans are categorical, numeric features should
# be roughly unit scale, and nulls are ignored.
Features = Mapping[str, Column]

_NUM_HASHED_FEATURES = 2**14
_SCORE_DECIMALS = 4


def fit_and_save(
    examples: DataFrame,
    features: Features,
    label: Column | str,
    path: str,
    l2_penalty: float = 1.0,
) -> PipelineModel:
    """Fit a classifier for a boolean ``label``, save it under ``path`` and return it reloaded.

    ``l2_penalty`` is the precision of a Gaussian prior on the weights, so its effect decreases as
    the training set grows.
    """
    feature_cols = _get_feature_columns(features)
    labelled = examples.select(label, *feature_cols.values()).toDF(
        "label", *feature_cols
    )
    # Add one all-null example per class so the fit is defined for single-class or empty input.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        (col("id") > 0).alias("label")
    )
    train_df = (
        union_all(labelled, prior)
        .withColumn("label", expr("double(label)"))
        .checkpoint()
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(
            regParam=l2_penalty / train_df.count(), standardization=False, tol=1e-4
        ),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    return PipelineModel.load(
        VersionedFolder(examples.sparkSession, path).add(model.save)
    )


def with_score(
    df: DataFrame, features: Features, model: PipelineModel, output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    scored = model.transform(df.withColumns(_get_feature_columns(features)))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def evaluate_classifier(scored: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row of metrics for ``score_col`` over the rows with a non-null ``label_col``.

    The metrics are the counts of ``positives`` and ``negatives``, the area under the ROC curve
    (``auc``), and the ``accuracy`` when scores of at least 0.5 are classified as positive.
    """
    # Rounding limits the sort to at most 10,001 score buckets, regardless of the row count.
    bucket = F.round(score_col, _SCORE_DECIMALS).alias("level")
    label = col(label_col)
    bucket_counts = scored.groupBy(bucket).agg(
        count_if(label).alias("yes"),
        count_if(~label).alias("no"),
        count_if(label == (col(score_col) >= 0.5)).alias("right"),
    )
    negatives_below = F.sum("no").over(Window.orderBy("level")) - col("no") / 2
    positives, negatives = F.sum("yes"), F.sum("no")
    return bucket_counts.withColumn("wins", col("yes") * negatives_below).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(F.sum("wins"), positives.cast("double") * negatives).alias("auc"),
        try_divide(F.sum("right"), positives + negatives).alias("accuracy"),
    )


def _get_feature_columns(features: Features) -> dict[str, Column]:
    return {f"feature_{name}": value for name, value in features.items()}
