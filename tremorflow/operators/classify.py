"""A text classifier for the processed table's label, trained and applied with Spark ML.

The processed table's label is a placeholder with no meaning, so the model is the project's stated
prediction use rather than a useful predictor: the pipeline is what a real label would plug into.
Training is distributed (tree aggregation inside the estimator); features are hashed, so their
size does not grow with the vocabulary.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorflow.functions.text import TOKEN_PATTERN


def label_pipeline(num_features: int = 1 << 16, max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    """Tokenise, hash term frequencies, weight by IDF, fit a multinomial logistic regression."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=max_iter, regParam=reg),
    ])


def train(labelled: DataFrame, **params) -> PipelineModel:
    """Fit on rows of (text, label); NULL texts and labels are skipped."""
    data = labelled.filter(F.col("text").isNotNull() & F.col("label").isNotNull()).select(
        "text", F.col("label").cast("double").alias("label"))
    return label_pipeline(**params).fit(data)


def predict(model: PipelineModel, posts: DataFrame, key: str) -> DataFrame:
    """key, predicted label (smallint) and its probability."""
    scored = model.transform(posts.filter(F.col("text").isNotNull()))
    prob = F.get(vector_to_array(F.col("probability")), F.col("prediction").cast("int"))
    return scored.select(key, F.col("prediction").cast("smallint").alias("predicted_label"), prob.alias("probability"))


def accuracy(model: PipelineModel, labelled: DataFrame) -> float:
    """Share of labelled rows the model predicts correctly."""
    scored = model.transform(labelled.filter(F.col("text").isNotNull() & F.col("label").isNotNull()).select(
        "text", F.col("label").cast("double").alias("label")))
    return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] or 0.0
