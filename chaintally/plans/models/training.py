"""Train, save and apply a binary classification model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.sources.versions import VersionedFolder

# Fallback score for every row when the training data does not contain both classes.
DEFAULT_SCORE = 0.5


def with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble SQL expressions into the ``features`` vector column used by Spark ML."""
    feature_sql = ", ".join(f"double({feature})" for feature in features)
    return df.withColumn("features", array_to_vector(F.expr(f"array({feature_sql})")))


def fit_and_score(
    classifier: Estimator, train_df: DataFrame, scoring_df: DataFrame, model_folder: str
) -> DataFrame:
    """Fit a classifier and add the positive-class probability to ``scoring_df`` as ``score``.

    The model is trained on the ``features`` and ``label`` columns of ``train_df`` and saved as the
    latest version in ``model_folder``. It is reloaded before scoring, so the scores match those a
    later job would get from the saved model.
    """
    if train_df.select("label").distinct().count() < 2:
        return scoring_df.withColumn("score", F.lit(DEFAULT_SCORE))
    model = classifier.fit(train_df)
    with VersionedFolder(train_df.sparkSession, model_folder).commit(
        "model", full=True
    ) as version:
        model.save(version.path)
    predictions = type(model).load(version.path).transform(scoring_df)
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("score")
    )
