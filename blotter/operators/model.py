"""Arrest likelihood: a logistic model of arrest from type, place and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Inputs the model may use, split by how they enter it.
CATEGORICAL = ["crimetype", "description", "location_description", "am_pm", "hour", "month", "district", "ward",
               "communityarea"]
NUMERIC = ["year"]


def _prepared(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Categorical inputs as text with nulls as their own level; the label as 0/1."""
    cats = {f"{c}_level": F.coalesce(F.col(c).cast("string"), F.lit("(none)")) for c in categorical}
    return df.withColumns(cats).withColumn("label", F.col("arrest").cast("double"))


def fit_arrest_model(
    train: DataFrame,
    categorical: Sequence[str] = CATEGORICAL,
    numeric: Sequence[str] = NUMERIC,
    reg_param: float = 0.001,
    max_iter: int = 50,
    width: int = 2**16,
) -> PipelineModel:
    """Fit a logistic regression on the hashed inputs of ``train``.

    Rows need a non-null ``arrest``.  Each level of a categorical input is
    hashed to one of ``width`` features, so the model's size is fixed however
    many free-text descriptions the data holds, and levels unseen in training
    need no special case.  Fitting sums gradients in the tasks.
    """
    levels = [f"{c}_level" for c in categorical]
    stages = [
        FeatureHasher(inputCols=levels + list(numeric), outputCol="features", numFeatures=width),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter,
                           standardization=True),
    ]
    return Pipeline(stages=stages).fit(_prepared(train, categorical))


def score_arrests(model: PipelineModel, rows: DataFrame, categorical: Sequence[str] = CATEGORICAL) -> DataFrame:
    """(id, p_arrest, arrest): the model's arrest probability for each row."""
    scored = model.transform(_prepared(rows, categorical))
    return scored.select("id", vector_to_array("probability")[1].alias("p_arrest"), "arrest")


def arrest_likelihood_model(master: DataFrame, last_train_year: int = 2016,
                            score_years: Sequence[int] = (2017, 2018)) -> DataFrame:
    """Train on years up to ``last_train_year``, score ``score_years``: (id, p_arrest)."""
    known = master.where(F.col("arrest").isNotNull())
    model = fit_arrest_model(known.where(F.col("year") <= last_train_year))
    later = known.where(F.col("year").isin(list(score_years)))
    return score_arrests(model, later).select("id", "p_arrest")


def roc_auc(scored: DataFrame, score: str = "p_arrest", label: str = "arrest") -> float:
    """Area under the ROC curve of ``score`` against a boolean ``label``."""
    rows = scored.select(F.col(score).alias("score"), F.col(label).cast("double").alias("label"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return float(evaluator.evaluate(rows))
