"""Toxicity scoring with non-negative positive-unlabelled (nnPU) learning (Kiryo, Niu, du Plessis and Sugiyama, 2017).

Training needs only confirmed toxic documents and the class prior (the toxic fraction of the corpus). Spark computes
the document frequency of each word and stem, and terms over-represented in the positives are selected as features. A
linear classifier is then fitted in NumPy. Its negative-class risk is estimated as the risk on unlabelled text minus
the prior-weighted contribution of the positives, and is constrained to be non-negative.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetide.llm.columns import text_or_empty
from sharetide.llm.staging import stage
from sharetide.llm.words import (
    TokenizedTexts,
    chunk_bounds,
    distinct,
    tokenize_unicode,
    configure_arrow_batch_size,
)

_STEM_LENGTHS = (4, 6)
# A G-test statistic of 11 corresponds to a p-value of about 0.001.
_MIN_TERM_SCORE = 11
_DENSITY_WORDS = 100
_MAX_DENSITY = 2.0
_DOC_COUNT_TERM = ""


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and hyperparameters for training.

    Training uses at most ``max_toxic`` positive and ``max_unlabelled`` unlabelled documents, both sampled by hash.
    Either sample is reduced further if it would have more than about ``max_values`` non-zero feature values.
    """

    max_toxic: int = 20_000
    max_unlabelled: int = 50_000
    max_features: int = 4_096
    max_values: int = 5_000_000
    steps: int = 300
    learning_rate: float = 0.2
    sparsity: float = 0.005


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with a non-negative weight per term. ``terms`` are words, or stems ending in a hyphen."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float

    def score(self, text_col: str = "text") -> Column:
        """Score the full text from 0 to 1, where 0.5 or more is toxic. Null or empty text gets the lowest score."""
        terms = self.terms
        weights = np.array(self.weights)
        bias = self.bias

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            rows, columns, values = _extract_features(texts, terms)
            return pa.array(
                _sigmoid(
                    np.bincount(rows, weights[columns] * values, len(texts)) + bias
                )
            )

        # Spark would evaluate a deterministic UDF twice: once for a filter on its result and again for the projection.
        return toxicity.asNondeterministic()(text_or_empty(text_col))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(model.score(text_col) < threshold)


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    training: TrainingConfig = TrainingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model on ``docs``, given one column of confirmed ``toxic_ids`` and the corpus's toxic fraction ``prior``.

    Null texts are treated as empty and duplicate rows as separate documents. Null, duplicate and unknown toxic ids are
    tolerated, and other columns are ignored. With no documents, no positives or no discriminative terms, the model
    scores every text close to 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"{prior} is no share of a corpus")
    configure_arrow_batch_size(docs.sparkSession)
    ids = (
        toxic_ids.toDF("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training.max_toxic)
    )
    labels = F.broadcast(stage(ids.withColumn("toxic", F.lit(True)), "toxic-ids").rows)
    texts = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    training_docs = texts.join(labels, "doc_id", "left").fillna({"toxic": False})

    terms, n_docs = _select_discriminative_terms(
        training_docs, prior, training.max_features
    )
    if not terms or prior == 0:
        return ToxicityModel((), (), -30.0)
    weights, bias = _fit(
        _sample_training_examples(training_docs, terms, n_docs, training),
        len(terms),
        prior,
        training,
    )
    return ToxicityModel(terms, tuple(weights.tolist()), bias)


def _extract_terms(tokens: TokenizedTexts) -> list[pa.Array]:
    """Return the vocabulary and its stems for each stem length. A stem is null unless the word exceeds that length."""
    lengths = pc.utf8_length(tokens.vocabulary)
    stems = {
        n: pc.utf8_replace_slice(tokens.vocabulary, n, 1 << 30, "-")
        for n in _STEM_LENGTHS
    }
    return [
        tokens.vocabulary,
        *(pc.if_else(pc.greater(lengths, n), stem, None) for n, stem in stems.items()),
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per chunk, over all documents and over the toxic ones."""
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in chunk_bounds(batch["text"])
    ):
        tokens, is_toxic = tokenize_unicode(chunk["text"]), chunk["toxic"].to_numpy(
            zero_copy_only=False
        )
        terms = pa.concat_arrays(
            [pa.array([_DOC_COUNT_TERM]), *_extract_terms(tokens)]
        ).dictionary_encode()
        word_to_terms = (
            terms.indices.fill_null(0)
            .to_numpy()[1:]
            .reshape(1 + len(_STEM_LENGTHS), -1)
        )
        doc_term_keys = (tokens.owners() << 32) | word_to_terms[:, tokens.codes]
        pairs = distinct(np.append(doc_term_keys, np.arange(len(is_toxic)) << 32))
        term_ids, n_terms = pairs & 0xFFFFFFFF, len(terms.dictionary)
        counts = [
            np.bincount(ids, minlength=n_terms)
            for ids in (term_ids, term_ids[is_toxic[pairs >> 32]])
        ]
        yield pa.record_batch(
            [terms.dictionary, *counts], names=["term", "n", "n_toxic"]
        )


def _select_discriminative_terms(
    docs: DataFrame, prior: float, max_terms: int
) -> tuple[tuple[str, ...], int]:
    """Return the terms most significantly over-represented in the positives (G-test), and the total document count."""
    partial_counts = docs.select("text", "toxic").mapInArrow(
        _count_terms, "term string, n long, n_toxic long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    )
    staged = stage(
        counts.filter("n_toxic > 1"),
        "toxic-terms",
        n=F.max("n"),
        n_toxic=F.max("n_toxic"),
    )
    if staged.n_rows == 0:
        return (), 0

    def g_test_component(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0)

    n = F.col("n")
    n_toxic = F.col("n_toxic")
    label_rate = staged.totals["n_toxic"] / staged.totals["n"]
    g_stat = g_test_component(n_toxic, label_rate * n) + g_test_component(
        n - n_toxic, (1 - label_rate) * n
    )
    # In a large corpus even small effects for common words are significant, so a term must also double the odds.
    selected = staged.rows.filter(
        (n_toxic >= 2 / (1 + prior) * label_rate * n) & (g_stat >= _MIN_TERM_SCORE)
    )
    return (
        tuple(
            row.term
            for row in selected.orderBy(g_stat.desc(), "term")
            .limit(max_terms)
            .collect()
        ),
        staged.totals["n"],
    )


def _extract_features(
    texts: pa.Array, terms: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term frequencies per hundred words as a sparse matrix in COO format (rows, columns, values)."""
    feature_terms = pa.array(terms, pa.string())
    parts = []
    for chunk_slice in chunk_bounds(texts):
        tokens = tokenize_unicode(texts[chunk_slice])
        word_to_terms = np.array(
            [
                pc.index_in(forms, feature_terms).fill_null(-1).to_numpy()
                for forms in _extract_terms(tokens)
            ]
        )
        positions = np.flatnonzero((word_to_terms >= 0).any(axis=0)[tokens.codes])
        rows = np.searchsorted(tokens.bounds, positions, side="right") - 1
        term_ids = word_to_terms[:, tokens.codes[positions]]
        pairs, counts = np.unique(
            ((rows << 32) | term_ids)[term_ids >= 0], return_counts=True
        )
        density = (
            counts
            * _DENSITY_WORDS
            / (np.diff(tokens.bounds)[pairs >> 32] + _DENSITY_WORDS)
        )
        parts.append(
            (
                (pairs >> 32) + chunk_slice.start,
                pairs & 0xFFFFFFFF,
                np.minimum(density, _MAX_DENSITY),
            )
        )
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _sample_training_examples(
    docs: DataFrame, terms: tuple[str, ...], n_docs: int, training: TrainingConfig
) -> list[pa.Table]:
    """Collect feature vectors for the positive sample and the unlabelled sample, which is drawn from all documents."""

    @F.arrow_udf("columns array<int>, values array<float>")
    def vectorize(texts: pa.Array) -> pa.Array:
        rows, columns, values = _extract_features(texts, terms)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        lists = [
            pa.ListArray.from_arrays(offsets, flat)
            for flat in (columns.astype("i4"), values.astype("f4"))
        ]
        return pa.StructArray.from_arrays(lists, ["columns", "values"])

    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / F.lit(2.0**53)
    is_sampled = F.col("lot") < training.max_unlabelled / n_docs
    sampled_docs = docs.withColumn("lot", sample_key).filter(
        F.col("toxic") | is_sampled
    )
    samples = {
        "toxic": (F.col("toxic"), training.max_toxic),
        "unlabelled": (is_sampled, training.max_unlabelled),
    }
    avg_nnz = {
        name: F.avg(F.when(predicate, F.size("vector.values")))
        for name, (predicate, _) in samples.items()
    }
    vectors = stage(
        sampled_docs.select("toxic", "lot", vectorize("text").alias("vector")),
        "toxic-examples",
        **avg_nnz,
    )

    def collect_sample(name: str, predicate: Column, max_rows: int) -> pa.Table:
        row_budget = math.ceil(training.max_values / (vectors.totals[name] or 1))
        return (
            vectors.rows.filter(predicate)
            .orderBy("lot")
            .limit(min(max_rows, row_budget))
            .select("vector.*")
            .toArrow()
        )

    return [collect_sample(name, *sample) for name, sample in samples.items()]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


class _SparseFeatures:
    """Sparse feature vectors with a constant last feature, whose weight is the bias."""

    def __init__(self, vectors: pa.Table, n_terms: int) -> None:
        columns, values = (
            vectors[name].combine_chunks() for name in ("columns", "values")
        )
        self.size = len(vectors)
        self.rows = np.append(
            pc.list_parent_indices(columns).to_numpy(), np.arange(self.size)
        )
        self.columns = np.append(
            columns.flatten().to_numpy(), np.full(self.size, n_terms)
        )
        self.values = np.append(values.flatten().to_numpy(), np.ones(self.size))

    def toxic_share(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score (the sigmoid loss against the negative label) and its gradient."""
        scores = _sigmoid(
            np.bincount(self.rows, weights[self.columns] * self.values, self.size)
        )
        gradient = np.bincount(
            self.columns, (scores * (1 - scores))[self.rows] * self.values, len(weights)
        )
        return scores.sum() / max(self.size, 1), gradient / max(self.size, 1)


def _fit(
    examples: list[pa.Table], n_terms: int, prior: float, training: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Minimise the nnPU risk ``prior * (1 - toxic_score) + max(0, unlabelled_score - prior * toxic_score)`` with Adam."""
    toxic, unlabelled = (_SparseFeatures(vectors, n_terms) for vectors in examples)
    weights = np.append(np.zeros(n_terms), np.log(prior))
    l1_penalty = np.append(np.full(n_terms, training.sparsity * prior / toxic.size), 0)
    moment1, moment2 = np.zeros((2, len(weights)))
    for step in range(1, training.steps + 1):
        toxic_score, toxic_grad = toxic.toxic_share(weights)
        unlabelled_score, unlabelled_grad = unlabelled.toxic_share(weights)
        nontoxic_risk = unlabelled_score - prior * toxic_score
        nontoxic_grad = unlabelled_grad - prior * toxic_grad
        # A risk estimate below zero indicates overfitting to the positives, so take a gradient ascent step on it.
        gradient = l1_penalty + (
            nontoxic_grad - prior * toxic_grad if nontoxic_risk >= 0 else -nontoxic_grad
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        weights -= (
            training.learning_rate
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-12)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights[:-1], float(weights[-1])
