"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek-Mercer).

A token's probability is a weighted sum of a uniform distribution and the maximum-likelihood
estimates of each order. Weights are bucketed by the longest observed context and the base-2
logarithm of its count. They are fitted by expectation-maximisation (EM) with leave-one-out counts:
each tuning document is evaluated with its own n-grams subtracted from the corpus counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapsignals.llm.batches import Columns, factorize, sanitize_text
from gapsignals.llm.ngram_counts import (
    DocumentBlock,
    CountedCorpus,
    count_ngrams,
    mix_hashes,
)
from gapsignals.llm.tables import materialize

# One bucket per power of two in the range of a 64-bit count.
BUCKETS_PER_ORDER = 64

_SCORES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "held_out": pa.bool_()}
    | dict.fromkeys(["n_tokens", "n_known", "train_tokens"], pa.int64())
    | dict.fromkeys(["base_score", "score", "perplexity"], pa.float64())
)


@dataclass(frozen=True)
class InterpolatedModel:
    """N-gram counts and per-bucket interpolation weights for the uniform term and each order.

    `likelihoods` holds the held-out log-likelihood per token before each EM iteration.
    """

    corpus: CountedCorpus
    weights: np.ndarray
    likelihoods: list[float]


def _estimate_ngram_probabilities(
    block: DocumentBlock, counts: list[np.ndarray], n_tokens: np.ndarray, n_docs: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and probability estimate per order (0 for an unseen context).

    A context's count is the count of the (n-1)-gram ending at the previous token.
    """
    context_counts = [
        n_tokens,
        *(block.previous(count, at_start=n_docs) for count in counts[:-1]),
    ]
    buckets = np.zeros(len(n_tokens), np.int32)
    for order, context_count in enumerate(context_counts, start=1):
        _, bit_length = np.frexp(context_count)
        buckets = np.where(
            context_count > 0, order * BUCKETS_PER_ORDER + bit_length - 1, buckets
        )
    return buckets, [
        count / np.maximum(context_count, 1)
        for count, context_count in zip(counts, context_counts)
    ]


def _count_held_out_events(corpus: CountedCorpus) -> DataFrame:
    """Count each combination of bucket and leave-one-out estimates in the tuning documents."""
    n_docs, n_tokens = corpus.n_docs, corpus.n_tokens
    estimate_cols = [f"estimate_{order}" for order in range(1, corpus.order + 1)]

    def count_events(block: DocumentBlock, counts: list[np.ndarray]) -> Columns:
        doc_idx = block.tokens.row_numbers()
        leave_one_out_counts = []
        for order, count in enumerate(counts, start=1):
            doc_ngram_ids, _ = factorize(
                mix_hashes(block.ngrams(order)) + doc_idx.astype(np.uint64)
            )
            leave_one_out_counts.append(
                count - np.bincount(doc_ngram_ids)[doc_ngram_ids]
            )
        n_other_tokens = n_tokens - block.tokens.lengths[doc_idx]
        buckets, estimates = _estimate_ngram_probabilities(
            block, leave_one_out_counts, n_other_tokens, n_docs - 1
        )
        table = pa.table([buckets, *estimates], ["bucket", *estimate_cols])
        event_counts = table.group_by(table.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return {name: event_counts[name] for name in table.column_names} | {
            "n": event_counts["count_all"]
        }

    fields = {"bucket": pa.int32(), "n": pa.int64()} | dict.fromkeys(
        estimate_cols, pa.float64()
    )
    return materialize(
        corpus.map_blocks(count_events, pa.schema(fields), tuning_only=True),
        "held-out-counts",
    )


def _fit_weights(
    corpus: CountedCorpus, max_passes: int, tolerance: float
) -> InterpolatedModel:
    """Fit interpolation weights by EM, aggregating held-out events by bucket once per iteration.

    Valid components use add-one smoothing, so a bucket with no events weights them equally.
    """
    orders = range(corpus.order + 1)
    uniform_prob = F.lit(1 / (corpus.n_distinct_tokens + 1))
    events = _count_held_out_events(corpus).withColumn("estimate_0", uniform_prob)
    pseudocounts = np.repeat(np.tri(len(orders)), BUCKETS_PER_ORDER, axis=0)
    weights, likelihoods = pseudocounts / pseudocounts.sum(axis=1, keepdims=True), []
    for _ in range(max_passes):
        weight_literals = (
            ", ".join(f"{weight!r}D" for weight in column)
            for column in weights.T.tolist()
        )
        components = [
            F.expr(f"array({literals})[bucket] * estimate_{k}")
            for k, literals in enumerate(weight_literals)
        ]
        weighted = events.withColumns(
            {f"part_{k}": component for k, component in enumerate(components)}
        )
        mixture_prob, n = sum(F.col(f"part_{k}") for k in orders), F.col("n")
        posterior_sums = (F.sum(n * F.col(f"part_{k}") / mixture_prob) for k in orders)
        bucket_stats = (
            weighted.groupBy("bucket")
            .agg(F.sum(n), F.sum(n * F.log(mixture_prob)), *posterior_sums)
            .collect()
        )
        if not bucket_stats:
            break
        bucket_stats = np.array(bucket_stats)
        expected_counts = pseudocounts.copy()
        expected_counts[bucket_stats[:, 0].astype(int)] += bucket_stats[:, 3:]
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        likelihoods.append(float(bucket_stats[:, 2].sum() / bucket_stats[:, 1].sum()))
        if len(likelihoods) > 1 and likelihoods[-1] - likelihoods[-2] < tolerance:
            break
    return InterpolatedModel(corpus, weights, likelihoods)


def fit_interpolation(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    tuning: Column | None = None,
    max_passes: int = 30,
    tolerance: float = 1e-3,
) -> InterpolatedModel:
    """Count n-grams in documents that are not `held_out` and fit the weights on a subset of them.

    `tuning` selects the subset and defaults to a 10% sample by `doc_id` hash. EM stops early when
    an iteration gains less than `tolerance` nats per token. Null conditions are treated as false.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    is_training = F.lit(True) if held_out is None else ~held_out.eqNullSafe(True)
    tuning = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0 if tuning is None else tuning
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
        is_training.alias("counted"),
        (is_training & tuning.eqNullSafe(True)).alias("tuning"),
    )
    return _fit_weights(count_ngrams(texts, order), max_passes, tolerance)


def score_documents(model: InterpolatedModel) -> DataFrame:
    """Return one row of scores per row in the model's corpus, including held-out documents.

    The columns are `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (log10 probability under an add-one unigram baseline), `score`
    (log10 probability under the model) and `perplexity`. Null or empty text has only an end token.
    Duplicate rows are counted and scored separately, null ids are preserved, and other columns are
    ignored. With no training data, every token maps to the unknown token and scores 0.
    """
    corpus, weights = model.corpus, model.weights
    n_docs = corpus.n_docs
    n_tokens = corpus.n_tokens
    vocab_size = corpus.n_distinct_tokens + 1

    def score_block(block: DocumentBlock, counts: list[np.ndarray]) -> Columns:
        tokens = block.tokens
        buckets, estimates = _estimate_ngram_probabilities(
            block, counts, np.full(len(counts[0]), n_tokens), n_docs
        )
        mixture_prob = sum(
            w[buckets] * p for w, p in zip(weights.T, [1 / vocab_size, *estimates])
        )
        score = tokens.sums(np.log10(mixture_prob))
        return {
            "doc_id": block.doc_ids,
            "held_out": ~block.counted,
            "n_tokens": tokens.lengths,
            "n_known": tokens.sums(counts[0] > 0),
            "train_tokens": np.full(len(tokens), n_tokens),
            "base_score": tokens.sums(
                np.log10((counts[0] + 1) / (n_tokens + vocab_size))
            ),
            "score": score,
            "perplexity": 10 ** (-score / tokens.lengths),
        }

    return corpus.map_blocks(score_block, _SCORES_SCHEMA)
