"""Train a toxicity classifier with positive-unlabelled (PU) learning.

Moderation provides confirmed positives but no verified negatives. The unlabelled texts are a
mixture with a known class prior, so the negative-class risk is the risk on unlabelled texts minus
the prior-weighted risk on positives. This estimate must stay non-negative to avoid overfitting.
See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm.arrays import to_list_array, parent_indices
from logweir.llm.corpus import map_blocks, scratch, stage, text_blocks
from logweir.llm.words import ALPHANUMERIC, Words, hash_binaries
from logweir.operators.frames import summarize

# Lowercase the text and replace non-ASCII punctuation with spaces.
_PLAIN_TEXT = r"""regexp_replace(
    lower(make_valid_utf8(coalesce(text, ''))), r'[^\x00-\x7F\p{L}\p{M}\p{N}]', ' ')"""

_STEM_LETTERS = 5
_SHORT_TEXT_WORDS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Up to `max_examples` positive and `max_examples` unlabelled texts are sampled by hash. A term is
    selected as a feature if it is overrepresented in positives with a log-likelihood ratio of at
    least `min_evidence`. Penalties are measured in misclassified examples per unit of weight.
    """

    max_examples: int = 50_000
    min_evidence: float = 5.0
    l1_penalty: float = 0.01
    l2_penalty: float = 0.001
    steps: int = 300
    learning_rate: float = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier. `terms` holds the sorted hashes of words and their prefix stems."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity `score` between 0 and 1, computed over each row's full `text`.

        Null text is scored as an empty string. Only `text` is read, so null ids and duplicate rows
        have no effect. An existing `score` column is replaced; all other columns are preserved.
        """

        @F.arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            scores = [np.zeros(0)]
            for batch in text_blocks([pa.record_batch({"text": texts})]):
                rows, columns, values = _build_feature_matrix(batch["text"], self.terms)
                margins = np.bincount(rows, self.weights[columns] * values, len(batch))
                scores.append(_sigmoid(margins + self.bias))
            return pa.array(np.concatenate(scores))

        return docs.withColumn("score", score_toxicity(F.expr(_PLAIN_TEXT)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to `path`, which must not already exist."""
        model = pa.table(
            {"terms": [self.terms], "weights": [self.weights], "bias": [self.bias]}
        )
        spark.createDataFrame(model).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        terms, weights, bias = spark.read.parquet(path).first()
        return cls(np.array(terms, np.int64), np.array(weights), bias)


def train(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model using documents labelled `toxic` = 1 as positives and all documents as unlabelled.

    `prior` is the fraction of toxic texts in the corpus. It defaults to the positive rate among
    labelled texts, which is the only use of negative labels. If there are no negative labels, it
    defaults to the fraction of all texts that are labelled positive.

    Texts are deduplicated and count as positive if any of their labels is positive. Null labels,
    labels with no matching document and documents with a null id are ignored. If there are no
    positives, the model scores every text as 0.
    """
    texts = docs.selectExpr("doc_id", "text", "xxhash64(text) AS lot").where(
        "doc_id IS NOT NULL"
    )
    doc_labels = texts.drop("text").join(
        labels.selectExpr("doc_id", "int(toxic)"), "doc_id", "left"
    )
    with scratch(docs.sparkSession):
        unique_docs = stage(
            summarize(doc_labels, ["lot"], doc_id="min(doc_id)", toxic="max(toxic)")
        )
        counts = unique_docs.selectExpr(
            "count(*)", "count(toxic)", "count_if(toxic = 1)"
        )
        n_total, n_labelled, n_positive = counts.first()
        if not n_positive:
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
        examples = _sample_examples(texts, unique_docs, config.max_examples)
        terms = _select_informative_terms(examples, config.min_evidence)
        vectors = _collect_feature_vectors(examples, terms)
    if prior is None:
        prior = n_positive / (n_labelled if n_positive < n_labelled else n_total)
    params = _minimise_risk(vectors, len(terms), prior, config)
    return ToxicityModel(terms, params[:-1], float(params[-1]))


def _sample_examples(
    texts: DataFrame, unique_docs: DataFrame, max_examples: int
) -> DataFrame:
    """Sample positives from the toxic texts and unlabelled examples from all texts."""

    def sample_by_hash(df: DataFrame, is_positive: bool) -> DataFrame:
        sampled = df.orderBy("lot").limit(max_examples)
        return sampled.selectExpr("doc_id", "lot", f"{is_positive} AS confirmed")

    sample = stage(
        sample_by_hash(unique_docs.where("toxic = 1"), True).union(
            sample_by_hash(unique_docs, False)
        )
    )
    return stage(
        texts.join(F.broadcast(sample), ["doc_id", "lot"])
        .dropDuplicates(["lot", "confirmed"])
        .selectExpr("lot", "confirmed", f"{_PLAIN_TEXT} AS text")
    )


def _collect_feature_vectors(examples: DataFrame, terms: np.ndarray) -> pa.Table:
    """Collect the examples' sparse feature vectors to the driver in a deterministic order."""

    def vectorize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, columns, values = _build_feature_matrix(batch["text"], terms)
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        arrays = [
            batch["lot"],
            batch["confirmed"],
            to_list_array(columns, offsets),
            to_list_array(values, offsets),
        ]
        return pa.record_batch(arrays, ["lot", "confirmed", "columns", "values"])

    schema = (
        "lot bigint, confirmed boolean, columns array<bigint>, values array<double>"
    )
    vectors = map_blocks(examples, vectorize_batch, schema).toArrow()
    return vectors.sort_by([("confirmed", "ascending"), ("lot", "ascending")])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _hash_terms(vocabulary: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (hashes, mask) pairs for words and stems. Each mask marks the words with that term."""
    words = vocabulary.view(pa.string())
    stems = (
        pc.utf8_slice_codeunits(words, 0, _STEM_LETTERS)
        .view(pa.binary())
        .dictionary_encode()
    )
    stem_hashes = hash_binaries(stems.dictionary, seed=1)[stems.indices.to_numpy()]
    return [
        (hash_binaries(vocabulary).view(np.int64), np.ones(len(words), bool)),
        (stem_hashes.view(np.int64), pc.utf8_length(words).to_numpy() > _STEM_LETTERS),
    ]


def _build_feature_matrix(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse document-term matrix in COO format (rows, columns, values).

    Term frequencies are scaled sublinearly. Long texts are down-weighted further because they are
    more likely to contain any given word by chance.
    """
    words = Words.of(texts, ALPHANUMERIC)
    (vocabulary, codes), rows, packed_indices = words.encoded(), words.rows(), []
    for hashes, has_term in _hash_terms(vocabulary):
        matched = np.flatnonzero((has_term & np.isin(hashes, terms))[codes])
        packed_indices.append(
            rows[matched] << 32 | np.searchsorted(terms, hashes[codes[matched]])
        )
    packed_indices, counts = np.unique(
        np.concatenate(packed_indices), return_counts=True
    )
    length_norm = np.maximum(words.counts() / _SHORT_TEXT_WORDS, 1) ** -0.25
    return (
        packed_indices >> 32,
        packed_indices & 0xFFFFFFFF,
        np.sqrt(counts) * length_norm[packed_indices >> 32],
    )


def _select_informative_terms(examples: DataFrame, min_evidence: float) -> np.ndarray:
    """Select the terms overrepresented in positive examples relative to unlabelled ones."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(batch["text"], ALPHANUMERIC)
        (vocabulary, codes), count_batches = words.encoded(), []
        is_positive = batch["confirmed"].to_numpy(zero_copy_only=False)
        for hashes, has_term in _hash_terms(vocabulary):
            terms, term_indices = np.unique(hashes, return_inverse=True)
            packed_indices = pc.unique(
                (words.rows() << 32 | term_indices[codes])[has_term[codes]]
            ).to_numpy()
            term_label_bins = (
                2 * (packed_indices & 0xFFFFFFFF) + is_positive[packed_indices >> 32]
            )
            n_unlabelled, n_positive = (
                np.bincount(term_label_bins, minlength=2 * len(terms)).reshape(-1, 2).T
            )
            count_batches.append(
                pa.record_batch(
                    {"term": terms, "toxic": n_positive, "unlabelled": n_unlabelled}
                )
            )
        return pa.concat_batches(count_batches)

    partial_counts = map_blocks(
        examples, count_doc_frequencies, "term bigint, toxic bigint, unlabelled bigint"
    )
    counts = stage(
        summarize(
            partial_counts, ["term"], toxic="sum(toxic)", unlabelled="sum(unlabelled)"
        )
    )
    (ratio,) = counts.selectExpr(
        "coalesce(try_divide(sum(toxic), sum(unlabelled)), 1)"
    ).first()
    expected_expr = f"(greatest(unlabelled, 1) * {ratio!r}D)"
    llr_expr = (
        f"toxic * ln(try_divide(toxic, {expected_expr})) - (toxic - {expected_expr})"
    )
    informative_terms = counts.where(
        f"toxic > {expected_expr} AND {llr_expr} >= {min_evidence}"
    )
    return np.sort(informative_terms.select("term").toArrow()["term"].to_numpy())


def _minimise_risk(
    examples: pa.Table, n_terms: int, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Minimise the non-negative sigmoid-loss risk with Adam. Return the weights, then the bias."""
    is_positive = examples["confirmed"].to_numpy()
    rows = parent_indices(examples["columns"].combine_chunks().offsets.to_numpy())
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
    )
    weight_per_positive = prior / is_positive.sum()
    positive_coefs = is_positive * weight_per_positive
    negative_coefs = ~is_positive / (~is_positive).sum() - positive_coefs

    params, mean, variance = np.zeros((3, n_terms + 1))
    params[-1], weights = np.log(prior), params[:-1]
    for step in range(1, config.steps + 1):
        scores = _sigmoid(
            np.bincount(rows, weights[columns] * values, len(is_positive)) + params[-1]
        )
        # If the negative-class risk estimate is below zero, do gradient ascent on that term only.
        risk_coefs = (
            negative_coefs - positive_coefs
            if negative_coefs @ scores >= 0
            else -negative_coefs
        )
        margin_gradients = risk_coefs * scores * (1 - scores)
        penalty = weight_per_positive * (
            config.l1_penalty + config.l2_penalty * weights
        )
        gradient = (
            np.bincount(columns, margin_gradients[rows] * values, n_terms) + penalty
        )
        gradient = np.append(gradient, margin_gradients.sum())

        mean = 0.9 * mean + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        learning_rate = config.learning_rate * (1 - step / (config.steps + 1))
        params -= (
            learning_rate
            * mean
            / (1 - 0.9**step)
            / (np.sqrt(variance / (1 - 0.99**step)) + 1e-9)
        )
        # Clip weights at zero so that benign words cannot offset toxic ones.
        np.maximum(weights, 0, out=weights)
    return params
