"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderators label toxic text but rarely clean text, and unlabelled text is a mixture of both. Given the class prior,
the risk on clean text can be estimated as the risk on all text minus the prior-weighted risk on toxic
text. Training keeps this estimate non-negative, since a negative value indicates overfitting (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The model is linear in term features ("cues"): whole words and their prefixes, so that inflected forms also match.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    lit,
    log,
    struct,
    try_divide,
    xxhash64,
)

from tallyhouse.llm.arrays import to_list_array, flatten_list_array, runs
from tallyhouse.llm.tasks import (
    iter_chunks,
    select_document_texts,
    map_batches,
    map_texts,
    settle,
    spread,
    to_valid_text,
)
from tallyhouse.llm.words import Words
from tallyhouse.sources.parquet import materialize

THRESHOLD = 0.3
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Feature hashing bounds the size of both the per-task term counts and the model.
NUM_HASH_BUCKETS = 1 << 22

_STEPS, _LEARNING_RATE = 600, 0.1
# L1 penalty per unit weight of the top-scoring term, in units of one toxic example's loss.
_L1_PENALTY = 0.05
_TYPICAL_WORD_COUNT = 300
# The weighted frequency of a term that occurs once in a very short text.
_TERM_WEIGHT_SCALE = 256


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with sorted term buckets (``cues``) and weights for each term, text length and the intercept."""

    cues: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, values = _extract_features(texts, self.cues)
        return _sigmoid(np.bincount(rows, values * self.weights[columns], len(texts)))

    def score_column(self, spark: SparkSession) -> Column:
        """Return an expression that scores the ``text`` column."""
        return map_texts(spark, to_valid_text(), self.scores, "double")


def train(
    documents: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_examples: int = 30_000,
    max_cues: int = 512,
) -> ToxicityModel:
    """Train with the documents whose ``doc_id`` is in ``toxic_ids`` as positives, and all documents as unlabelled.

    Features are selected using term counts over the whole corpus. Null, duplicate and unmatched ids are tolerated.
    If there are no toxic examples, every text scores zero.

    Args:
        prior: fraction of all documents that are toxic, whether labelled or not.
        max_examples: maximum size of each of the toxic and unlabelled samples used to fit the weights.
            Documents are sampled by id hash. This bounds the data that is broadcast and collected.
        max_cues: maximum number of term features in the model.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must be a share from 0 to 1")
    ids = documents.select(col("doc_id").cast("long").alias("doc_id")).dropna()
    positive_ids = ids.join(toxic_ids.select("doc_id"), "doc_id", "left_semi")
    texts = select_document_texts(documents)
    for flag_col, candidate_ids in (("is_toxic", positive_ids), ("is_unlabelled", ids)):
        sample = (
            candidate_ids.distinct()
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
        )
        sample = materialize(sample.withColumn(flag_col, lit(True)), "examples")
        texts = texts.join(broadcast(sample), "doc_id", "left").fillna(
            {flag_col: False}
        )

    feature_buckets, feature_scores = _select_features(texts, max_cues)
    examples = (
        _build_training_examples(
            texts.filter(col("is_toxic") | col("is_unlabelled")), feature_buckets
        )
        .toArrow()
        .sort_by("doc_id")
    )
    return ToxicityModel(feature_buckets, _fit_weights(examples, feature_scores, prior))


def train_from_labels(
    documents: DataFrame, labels: DataFrame, **options: int
) -> ToxicityModel:
    """Call ``train`` using a labelled random sample with ``doc_id`` and ``toxic`` (1, 0, or null for unknown).

    The positive rate estimates the prior. Documents labelled 0 are otherwise treated as unlabelled.
    """
    is_toxic = col("toxic").cast("int") == 1
    prior = labels.agg(avg(is_toxic.cast("double"))).first()[0] or 0.0
    return train(documents, labels.filter(is_toxic), prior, **options)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` in [0, 1]. Texts with no words are scored as matching no terms."""
    return select_document_texts(documents).select(
        "doc_id", model.score_column(documents.sparkSession).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``. Each row is scored on its text alone, regardless of id."""
    return spread(documents).filter(
        model.score_column(documents.sparkSession) < threshold
    )


def risk_gradient(
    margins: np.ndarray, toxic_weights: np.ndarray, unlabelled_weights: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the non-negative risk under sigmoid loss with respect to each example's margin.

    ``unlabelled_weights`` are sample weights that sum to one, and ``toxic_weights`` sum to the prior.
    If the estimated risk on clean text is negative, return only that term's negated gradient to correct it.
    """
    scores = _sigmoid(margins)
    sigmoid_grad = scores * (1 - scores)
    clean_weights = unlabelled_weights - toxic_weights
    return (
        -clean_weights * sigmoid_grad
        if clean_weights @ scores < 0
        else (clean_weights - toxic_weights) * sigmoid_grad
    )


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each word and stem. A word and an identical stem hash differently."""
    text_indices = [words.owners]
    hashes = [~words.hashes()]
    for length in STEM_LENGTHS:
        word_indices = np.flatnonzero(words.lengths >= length)
        text_indices.append(text_indices[0][word_indices])
        hashes.append(words.hashes(word_indices, length))
    return np.concatenate(text_indices), np.concatenate(hashes).view(np.int64) & (
        NUM_HASH_BUCKETS - 1
    )


def _select_features(texts: DataFrame, max_cues: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets and scores of the terms most overrepresented in toxic examples relative to the corpus.

    A term must occur in at least two toxic examples, to avoid overfitting to the topic of a single one.
    """
    counts = map_batches(
        texts, _count_terms, "slot int, overall long, toxic long, examples int"
    ).groupBy("slot")
    counts = settle(
        counts.agg(
            *(F.sum(name).alias(name) for name in ("overall", "toxic", "examples"))
        ),
        "terms",
    )
    toxic_rate = counts.filter(col("slot") == NUM_HASH_BUCKETS).agg(
        try_divide(F.sum("toxic"), F.sum("overall"))
    )
    observed = col("toxic")
    expected = col("overall") * (toxic_rate.first()[0] or 1.0)
    log_likelihood_ratio = observed * log(observed / expected) - observed + expected
    top_terms = counts.filter(
        (observed > expected) & (col("examples") > 1) & (col("slot") < NUM_HASH_BUCKETS)
    )
    top_terms = (
        top_terms.select("slot", log_likelihood_ratio.alias("surprise"))
        .orderBy(desc("surprise"), "slot")
        .limit(max_cues)
    )
    feature_buckets, feature_scores = top_terms.toArrow().sort_by("slot").columns
    return feature_buckets.to_numpy(), feature_scores.to_numpy()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Aggregate a partition by bucket: weighted term frequency in all and toxic texts, and toxic document frequency.

    Term frequency is log-scaled and normalized by text length, since long texts contain many rare terms by chance.
    It is rounded up to an integer so that sums are order-independent. One extra bucket holds the document counts.
    """
    overall_tf, toxic_tf = np.zeros((2, NUM_HASH_BUCKETS + 1), np.int64)
    toxic_doc_counts = np.zeros(NUM_HASH_BUCKETS + 1, np.int32)
    for chunk in iter_chunks(batches, "text"):
        is_toxic = chunk["is_toxic"].to_numpy(zero_copy_only=False)
        words = Words.of(chunk["text"].to_pylist())
        text_indices, buckets = _hash_terms(words)
        packed_keys, counts = np.unique(
            buckets << 32 | text_indices, return_counts=True
        )
        buckets = packed_keys >> 32
        text_indices = packed_keys & 0xFFFFFFFF
        weighted_tf = np.ceil(
            _TERM_WEIGHT_SCALE
            * np.log2(1 + counts / _normalized_lengths(words)[text_indices])
        ).astype(np.int64)
        toxic_indices = np.flatnonzero(is_toxic[text_indices])
        np.add.at(overall_tf, buckets, weighted_tf)
        np.add.at(toxic_tf, buckets[toxic_indices], weighted_tf[toxic_indices])
        np.add.at(toxic_doc_counts, buckets[toxic_indices], np.int32(1))
        overall_tf[NUM_HASH_BUCKETS] += len(chunk)
        toxic_tf[NUM_HASH_BUCKETS] += is_toxic.sum()
    used_buckets = np.flatnonzero(overall_tf)
    yield [
        used_buckets,
        overall_tf[used_buckets],
        toxic_tf[used_buckets],
        toxic_doc_counts[used_buckets],
    ]


def _normalized_lengths(words: Words) -> np.ndarray:
    """Return each text's length, scaled so that an empty text is 1 and a typical text is 2."""
    return 1 + np.diff(words.bounds) / _TYPICAL_WORD_COUNT


def _extract_features(
    texts: list[str], feature_buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix in COO format (rows, columns, values). Counts and lengths are log-scaled."""
    words = Words.of(texts)
    text_indices, buckets = _hash_terms(words)
    is_feature = np.zeros(NUM_HASH_BUCKETS, bool)
    is_feature[feature_buckets] = True
    matches = np.flatnonzero(is_feature[buckets])
    packed_keys, counts = np.unique(
        text_indices[matches] << 32
        | np.searchsorted(feature_buckets, buckets[matches]),
        return_counts=True,
    )
    log_lengths = np.log(_normalized_lengths(words) / 2)
    rows = np.concatenate([packed_keys >> 32, np.tile(np.arange(len(texts)), 2)])
    columns = np.concatenate(
        [
            packed_keys & 0xFFFFFFFF,
            np.repeat([len(feature_buckets), len(feature_buckets) + 1], len(texts)),
        ]
    )
    return (
        rows,
        columns,
        np.concatenate([np.log2(1 + counts), log_lengths, np.ones(len(texts))]),
    )


def _build_training_examples(
    texts: DataFrame, feature_buckets: np.ndarray
) -> DataFrame:
    """Extract features from the sampled documents, deduplicated to one row per id."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches, "text"):
            rows, columns, values = _extract_features(
                chunk["text"].to_pylist(), feature_buckets
            )
            order = np.argsort(rows, kind="stable")
            list_arrays = (
                to_list_array(array[order], runs(rows[order])[0])
                for array in (columns, values.astype(np.float32))
            )
            yield [
                chunk["doc_id"],
                chunk["is_toxic"],
                chunk["is_unlabelled"],
                *list_arrays,
            ]

    schema = "doc_id long, is_toxic boolean, is_unlabelled boolean, columns array<int>, values array<float>"
    by_id = map_batches(texts, featurize, schema).groupBy(
        "doc_id", "is_toxic", "is_unlabelled"
    )
    return (
        by_id.agg(F.min(struct("columns", "values")).alias("row"))
        .select("*", "row.*")
        .drop("row")
    )


def _fit_weights(
    examples: pa.Table, feature_scores: np.ndarray, prior: float
) -> np.ndarray:
    """Minimize the non-negative risk with Adam.

    Term weights are constrained to be non-negative, and L1 regularization drives uninformative ones to zero. Terms
    with lower selection scores are penalized more, so each example is explained by its best-supported term. The
    length weight is constrained to be non-positive, to offset the terms that a long text matches by chance.
    """
    num_terms = len(feature_scores)
    weights = np.zeros(num_terms + 2)
    toxic, unlabelled = (
        examples[name].to_numpy() for name in ("is_toxic", "is_unlabelled")
    )
    if prior == 0 or not toxic.any():
        return np.append(weights[:-1], -np.inf)
    rows = np.repeat(
        np.arange(len(examples)), examples["columns"].combine_chunks().value_lengths()
    )
    columns = flatten_list_array(examples["columns"]).astype(np.intp)
    values = flatten_list_array(examples["values"])
    penalty = (
        _L1_PENALTY
        * prior
        / toxic.sum()
        * np.sqrt(feature_scores.max(initial=1) / np.maximum(feature_scores, 1))
    )
    toxic = prior * toxic / toxic.sum()
    unlabelled = unlabelled / unlabelled.sum()

    weights[-1], mean, variance = np.log(prior), 0, 0
    for step in range(1, _STEPS + 1):
        margins = np.bincount(rows, values * weights[columns], len(examples))
        gradient = np.bincount(
            columns,
            values * risk_gradient(margins, toxic, unlabelled)[rows],
            len(weights),
        )
        gradient[:num_terms] += penalty
        mean = 0.9 * mean + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        direction = (
            mean / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-12)
        )
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * direction
        weights[:num_terms], weights[num_terms] = np.maximum(
            weights[:num_terms], 0
        ), min(weights[num_terms], 0)
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
