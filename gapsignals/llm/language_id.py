"""Language identification using prediction by partial matching (PPM, escape method C).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context where it was observed, after one escape from each longer context. Bytes observed in an
escaped context are excluded from lower orders. The trees are frozen after training, and the
predicted language is the one that encodes the full text in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.llm.batches import (
    Columns,
    RaggedArray,
    factorize,
    configure_workers,
    sanitize_text,
    with_computed_columns,
)
from gapsignals.llm.tables import materialize
from gapsignals.operators.skew import lookup_join

UNDETERMINED = "und"

# A context and its next byte are packed into one int64, with the last byte in the lowest bits.
MAX_ORDER = 6

# UTF-8 never uses this byte, so it can pad the contexts at the start of a text.
_PADDING_BYTE = 0xFF


def _ngram_mask(order: int) -> int:
    """Return a bitmask covering a byte and its context of `order` bytes."""
    return (1 << 8 * (order + 1)) - 1


def _pack_byte_ngrams(texts: RaggedArray, order: int) -> np.ndarray:
    """Pack each byte and the `order` preceding bytes into an int64."""
    ngrams = np.zeros((len(texts.values), 8), np.uint8)
    shifted_bytes = texts.values
    starts = texts.offsets[:-1][texts.lengths > 0]
    for lag in range(order + 1):
        ngrams[:, lag] = shifted_bytes
        shifted_bytes = np.roll(shifted_bytes, 1)
        shifted_bytes[starts] = _PADDING_BYTE
    return ngrams.view("<i8").ravel()


class _ContextLevel:
    """Context statistics for one order and language. A context's parent omits its first byte."""

    def __init__(
        self,
        order: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        parents: _ContextLevel | None,
    ):
        self.order = order
        self.grams = pd.Index(ngrams)
        self.counts = counts
        context_idx, context_keys = factorize(ngrams >> 8)
        self.contexts = pd.Index(context_keys.to_numpy())
        self.totals = np.bincount(context_idx, counts)
        self.escapes = np.bincount(context_idx)
        self.excluded_in_parent = np.zeros(len(context_keys))
        if parents is not None:
            parent_counts = parents.counts[
                parents.grams.get_indexer(ngrams & _ngram_mask(order - 1))
            ]
            self.excluded_in_parent = np.bincount(context_idx, parent_counts)


def _compute_code_lengths(tree: list[_ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, including escapes."""
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    excluded = 0.0
    for level in reversed(tree):
        suffixes = ngrams[pending] & _ngram_mask(level.order)
        context_idx = level.contexts.get_indexer(suffixes >> 8)
        ngram_idx = level.grams.get_indexer(suffixes)
        total_counts = level.totals[context_idx] - excluded + level.escapes[context_idx]
        symbol_counts = np.where(
            ngram_idx >= 0, level.counts[ngram_idx], level.escapes[context_idx]
        )
        bits[pending] += np.log2(
            np.where(context_idx >= 0, total_counts / symbol_counts, 1)
        )
        excluded = np.where(context_idx >= 0, level.excluded_in_parent[context_idx], 0)[
            ngram_idx < 0
        ]
        pending = pending[ngram_idx < 0]
    bits[pending] += np.log2(256 - len(tree[0].grams))
    return bits


@dataclass(frozen=True)
class LanguageModels:
    """A frozen context tree per language, sorted by language name."""

    order: int
    trees: Mapping[str, list[_ContextLevel]]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return exact code lengths in bits, with one row per language and one column per text."""
        text_bytes = RaggedArray.of_bytes(texts)
        ngram_idx, ngrams = factorize(_pack_byte_ngrams(text_bytes, self.order))
        costs = (
            _compute_code_lengths(tree, ngrams.to_numpy())
            for tree in self.trees.values()
        )
        return np.array([text_bytes.sums(cost[ngram_idx]) for cost in costs])


def _sample_training_docs(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Sample whole documents in hash order until each language reaches its share of `max_bytes`.

    A document larger than the per-language budget would dominate the sample, so it is only eligible
    if its language has no shorter document.
    """
    texts = docs.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0)).select(
        "lang",
        "text",
        F.octet_length("text").alias("size"),
        (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / 2.0**53).alias(
            "draw"
        ),
    )
    sizes = materialize(texts.drop("text"), "text-sizes")
    min_sizes = sizes.groupBy("lang").agg(F.min("size").alias("shortest"))
    bytes_per_lang = max_bytes / max(min_sizes.count(), 1)
    is_eligible = F.col("size") <= F.greatest("shortest", F.lit(bytes_per_lang))
    eligible_by_lang = (
        lookup_join(sizes, min_sizes, ["lang"])
        .where(is_eligible)
        .groupBy("lang", "shortest")
    )
    lang_stats = eligible_by_lang.agg(
        F.sum("size").alias("total"), F.min("draw").alias("first_draw")
    )
    # Downsample first so the exact cutoff only sorts about twice each language's budget.
    downsampled = lookup_join(texts, lang_stats, ["lang"]).where(
        is_eligible
        & (F.col("draw") <= F.col("first_draw") + 2 * bytes_per_lang / F.col("total"))
    )
    cumulative_window = (
        Window.partitionBy("lang")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = downsampled.distinct().withColumn(
        "start", F.sum("size").over(cumulative_window) - F.col("size")
    )
    return with_offsets.where(F.col("start") < bytes_per_lang).select(
        "lang", sanitize_text().alias("text")
    )


def fit_language_models(
    docs: DataFrame,
    order: int = 4,
    max_training_bytes: int = 8 << 20,
    max_entries: int = 10_000_000,
) -> LanguageModels:
    """Fit a PPM model per `lang` on a bounded sample, with contexts of up to `order` bytes.

    `max_training_bytes` is split equally across languages, and the document that crosses a budget
    is kept whole. Rows with a null `lang` or no text are ignored, and duplicate rows count once.

    The trees are broadcast, at 16 to 48 bytes per (context, next byte) entry. Entries are counted
    before being collected to the driver, and exceeding `max_entries` raises a `ValueError`.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")

    def count_byte_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = RaggedArray.of_bytes(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                ngrams, counts = np.unique(
                    _pack_byte_ngrams(texts, order), return_counts=True
                )
                columns = [pa.repeat(lang, len(ngrams)), ngrams, counts]
                yield pa.record_batch(columns, ["lang", "gram", "n"])

    configure_workers(docs.sparkSession)
    sample = _sample_training_docs(docs, max_training_bytes)
    masks = F.array(
        *(F.lit(_ngram_mask(length)).cast("bigint") for length in range(order + 1))
    )
    counts = (
        sample.mapInArrow(count_byte_ngrams, "lang string, gram bigint, n bigint")
        .select("*", F.posexplode(masks).alias("order", "mask"))
        .groupBy("lang", "order", F.expr("gram & mask").alias("gram"))
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize(counts, "context-counts")
    if (n_entries := counts.count()) > max_entries:
        raise ValueError(
            f"{n_entries} entries are too many; lower order or max_training_bytes"
        )
    trees: dict[str, list[_ContextLevel]] = {}
    for (lang, length), rows in counts.toArrow().to_pandas().groupby(["lang", "order"]):
        tree = trees.setdefault(lang, [])
        parents = tree[-1] if tree else None
        tree.append(
            _ContextLevel(
                int(length), rows["gram"].to_numpy(), rows["n"].to_numpy(), parents
            )
        )
    return LanguageModels(order, trees)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add the prediction `lang_pred`, its posterior probability `score`, and its `code_bits`.

    Reads only `text`, without truncation. The prior is uniform, and ties go to the first language
    by name. Text that is null or has no letters gets `und`, score 0 and null bits, as does all text
    if no language was trained. Requires no shuffle and preserves duplicate rows.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)

    def predict_batch(texts: pa.Array) -> Columns:
        languages = list(broadcast_models.value.trees)
        bits = (
            broadcast_models.value.code_lengths(texts)
            if languages
            else np.zeros((1, len(texts)))
        )
        is_identifiable = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            languages
        )
        lang_idx = np.where(is_identifiable, bits.argmin(axis=0), len(languages))
        min_bits = bits.min(axis=0)
        return {
            "lang_pred": pa.array([*languages, UNDETERMINED]).take(lang_idx),
            "score": is_identifiable / np.exp2(min_bits - bits).sum(axis=0),
            "code_bits": pa.array(min_bits, mask=~is_identifiable),
        }

    prediction_schema = "lang_pred string, score double, code_bits double"
    return with_computed_columns(
        docs, sanitize_text(), predict_batch, prediction_schema
    )
