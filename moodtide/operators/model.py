"""A learned sentiment classifier, trained and applied with Spark ML.

Text is cleaned like the lexicon scorer's input (non-ASCII runs to a space,
lower case) and split into the same tokens; unigrams and bigrams (so that
``not good`` is its own feature) are hashed, weighted by IDF and fed to a
multinomial logistic regression. Training and scoring are distributed Spark
ML stages; the fitted pipeline is saved so scoring jobs can load it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.scoring import TOKEN_PATTERN
from moodtide.functions.text import ascii_sanitize
from moodtide.sinks.tables import Scratch

FEATURE_BITS = 16


def model_input(df: DataFrame, text_col: str = "text") -> DataFrame:
    return df.withColumn("_clean", F.lower(ascii_sanitize(F.col(text_col))))


def _feature_stages() -> list:
    tokens = RegexTokenizer(inputCol="_clean", outputCol="_tokens", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True)
    bigrams = NGram(n=2, inputCol="_tokens", outputCol="_bigrams")
    tf1 = HashingTF(inputCol="_tokens", outputCol="_tf1", numFeatures=1 << FEATURE_BITS)
    tf2 = HashingTF(inputCol="_bigrams", outputCol="_tf2", numFeatures=1 << FEATURE_BITS)
    idf1 = IDF(inputCol="_tf1", outputCol="_idf1")
    idf2 = IDF(inputCol="_tf2", outputCol="_idf2")
    features = VectorAssembler(inputCols=["_idf1", "_idf2"], outputCol="_features")
    return [tokens, bigrams, tf1, tf2, idf1, idf2, features]


def _training_vectors(rows: DataFrame) -> DataFrame:
    """Label and feature vector, without the list of feature names that the assembler attaches.

    That list has an entry per feature, and Spark would send it with every
    stage of every training iteration.
    """
    return rows.select("_label", F.col("_features").alias("_features", metadata={}))


def fit(training: DataFrame, text_col: str = "text", out_col: str = "predicted") -> PipelineModel:
    """Fit on rows with text and a non-null ``rating``; the model maps text to ``out_col``.

    Labels are indexed outside the scoring pipeline, so applying the model
    never reads a rating. Texts and feature vectors are stored while fitting,
    so that ratings are merged and texts are split once, not in each pass.
    """
    with Scratch(training.sparkSession, "training") as scratch:
        rated = model_input(training.where(F.col("rating").isNotNull()), text_col)
        rows = scratch.store(rated.select("rating", "_clean"), "rows")
        indexer = StringIndexer(inputCol="rating", outputCol="_label").fit(rows)
        features = Pipeline(stages=_feature_stages()).fit(rows)
        classifier = LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                                        family="multinomial", maxIter=60, regParam=0.01, elasticNetParam=0.0)
        fitted = classifier.fit(scratch.store(_training_vectors(features.transform(indexer.transform(rows))), "vectors"))
    to_label = IndexToString(inputCol="_prediction", outputCol=out_col, labels=indexer.labels)
    return PipelineModel(stages=[*features.stages, fitted, to_label])


def predict(model: PipelineModel, df: DataFrame, text_col: str = "text", out_col: str = "predicted") -> DataFrame:
    """Add the predicted label (``positive``, ``neutral`` or ``negative``) from the text."""
    produced = model.stages[-1].getOutputCol()
    return model.transform(model_input(df, text_col)).select(*df.columns, F.col(produced).alias(out_col))


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
