"""A level classifier trained on message text with Spark ML.

Log messages are mostly templates ("Request 1f2e3d completed in 12 ms") plus
free text. Each message becomes a bag of tokens: its words, in lower case and
with numbers and hex ids masked, and every two neighbouring ones. Tokens are
hashed into a fixed-width vector (no vocabulary to collect) and a
multinomial Naive Bayes model is fitted in one distributed pass. Every stage,
the feature SQL included, is saved with the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame

NUM_FEATURES = 1 << 16

MESSAGE_TOKENS_SQL = """
SELECT *, concat(words, transform(slice(words, 2, size(words)), (w, i) -> concat(words[i], ' ', w))) AS tokens
FROM (SELECT *, split(lower(regexp_replace(message, '[0-9a-f]{6,}|[0-9]+', '#')), ' ') AS words FROM __THIS__)"""


def level_pipeline(smoothing: float = 1.0) -> Pipeline:
    """Message tokens, hashed term counts and a multinomial Naive Bayes model."""
    tokens = SQLTransformer(statement=MESSAGE_TOKENS_SQL)
    counts = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES)
    labels = StringIndexer(inputCol="level", outputCol="label", handleInvalid="error")
    model = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing)
    return Pipeline(stages=[tokens, counts, labels, model])


def train_level_classifier(train: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline on rows with ``message`` and ``level``."""
    return level_pipeline(**params).fit(train)


def predict_levels(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_level`` to rows with a ``message`` column."""
    labels = model.stages[-2].labels
    to_level = IndexToString(inputCol="prediction", outputCol="predicted_level", labels=labels)
    return to_level.transform(model.transform(rows))
