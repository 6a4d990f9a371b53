"""Binary classifier shared by the propensity and churn jobs."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

log = logging.getLogger(__name__)

# Feature hashing keeps the model size fixed and handles categories not seen in training.
_CATEGORY_HASH_BUCKETS = 256


def score_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    max_iterations: int = 500,
) -> DataFrame:
    """Fit a logistic regression for the boolean ``label_col`` on ``train_df`` and add a ``score`` to ``scoring_df``.

    If the training data does not contain both classes, skip fitting and give every row the smoothed base rate.
    Training stops at convergence, or logs a warning on reaching ``max_iterations``.
    """
    row_count, positive_count = train_df.agg(count("*"), count_if(label_col)).first()
    if positive_count in (0, row_count):
        return scoring_df.withColumn(
            "score", lit((positive_count + 1) / (row_count + 2))
        )
    stages = [
        FeatureHasher(
            inputCols=categorical_cols,
            categoricalCols=categorical_cols,
            outputCol="_hashed",
            numFeatures=_CATEGORY_HASH_BUCKETS,
        ),
        VectorAssembler(inputCols=[*numeric_cols, "_hashed"], outputCol="_features"),
        LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            regParam=0.003,
            maxIter=max_iterations,
            tol=1e-4,
        ),
    ]
    model = Pipeline(stages=stages).fit(
        train_df.withColumn("_label", col(label_col).cast("double"))
    )
    if model.stages[-1].summary.totalIterations >= max_iterations:
        log.warning(
            "The model of %s had not converged after %d iterations.",
            label_col,
            max_iterations,
        )
    return model.transform(scoring_df).select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("score")
    )
