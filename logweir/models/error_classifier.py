"""Classify logs as errors from their message alone, to detect incorrect log levels."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.events import ERROR_COUNT, IS_ERROR
from logweir.functions.text import let, mask_numbers, quote
from logweir.operators.frames import derive, materialize, summarize

# Idempotent, so the same pipeline can train on templates and score raw messages.
_MESSAGE_TEMPLATE = mask_numbers("lower(message)")
_WORD = r"[\p{L}\p{M}]+|#"
_UNIGRAMS_AND_BIGRAMS = let(
    "words",
    f"regexp_extract_all({_MESSAGE_TEMPLATE}, {quote(_WORD)}, 0)",
    "array_union(words, transform(words, (word, i) -> concat_ws(' ', word, get(words, i + 1))))",
)


def train(
    logs: DataFrame, max_iter: int = 25, n_features: int = 2**18
) -> PipelineModel:
    """Fit a logistic regression on the unigrams and bigrams of full messages.

    Logs with the same template and label are aggregated into one weighted example, so the optimiser
    iterates over distinct templates rather than individual logs. All terms are kept and hashed into
    `n_features` buckets. The model expects a `message` column.
    """
    examples = summarize(
        logs,
        [f"{_MESSAGE_TEMPLATE} AS message", f"double({IS_ERROR}) AS label"],
        weight="double(count(*))",
    )
    # A pseudo-count of 0.5 per class keeps the fit well defined when a class is missing.
    pseudo_examples = logs.sparkSession.sql(
        "SELECT '#' AS message, explode(array(0D, 1D)) AS label, 0.5D AS weight"
    )
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {_UNIGRAMS_AND_BIGRAMS} AS terms FROM __THIS__"
        ),
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
        ),
        LogisticRegression(
            weightCol="weight", regParam=1e-4, standardization=False, maxIter=max_iter
        ),
    ]
    return Pipeline(stages=stages).fit(
        materialize(examples.unionByName(pseudo_examples))
    )


def score(model: PipelineModel, logs: DataFrame) -> DataFrame:
    """Return the log count, error count and model prediction for each distinct message."""
    message_counts = summarize(logs, ["message"], logs="count(*)", errors=ERROR_COUNT)
    # Round to four decimals to hide floating-point noise in the coefficients from summation order.
    probability = F.round(vector_to_array("probability")[1], 4).alias(
        "error_probability"
    )
    scored = model.transform(message_counts).select(
        "message", "logs", "errors", probability
    )
    return derive(scored, predicted_error="error_probability >= 0.5")
