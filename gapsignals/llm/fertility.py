"""Quality filters based on tokeniser fertility: how efficiently public vocabularies encode a text.

Vocabularies trained on prose encode it as long, varied tokens. Symbol noise, data dumps and
encoding errors yield short tokens or single bytes, while menus and spam repeat a few tokens.
Typical values depend on the writing system, so thresholds are set per script or per language.

Documents are scored independently, without a shuffle. Only the vocabulary files are broadcast.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapsignals.llm.batches import (
    Columns,
    RaggedArray,
    factorize,
    lengths_to_offsets,
    mix_hashes,
    split_words,
    sanitize_text,
    with_computed_columns,
)
from gapsignals.llm.tables import unique_column_name
from gapsignals.llm.vocabularies import (
    WORD_PATTERN,
    concat_chunk_tokens,
    split_chunks,
    resolve_vocabulary_path,
)

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"

METRICS_DDL = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    script string, n_tokens bigint, chars_per_token double, chars_per_piece double,
    byte_fallback_share double, token_entropy double, collision_entropy double
"""

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

# Cap whitespace run length: the tokeniser's regex stack overflows on a run of a million spaces.
_BOUNDED_WORD_PATTERN = WORD_PATTERN.replace(r"\s+(?!\S)", r"\s{1,65536}(?!\S)")


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive bounds on the quality metrics. Token length bounds apply to both vocabularies."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_fallback_share: float
    min_token_entropy: float
    min_collision_entropy: float


# Thresholds by Unicode script. "Other" covers unlisted scripts and texts without letters.
SCRIPT_THRESHOLDS = {
    "Latin": QualityThresholds(1.6, 7.0, 0.2, 4.5, 4.9),
    "Cyrillic": QualityThresholds(1.3, 6.0, 0.2, 4.5, 4.9),
    "Greek": QualityThresholds(0.8, 5.0, 0.3, 4.0, 4.5),
    "Arabic": QualityThresholds(0.8, 5.0, 0.3, 4.0, 4.0),
    "Hebrew": QualityThresholds(0.8, 5.0, 0.3, 4.0, 4.0),
    "Devanagari": QualityThresholds(0.5, 4.0, 0.6, 3.0, 2.5),
    "Thai": QualityThresholds(0.5, 4.0, 0.6, 3.0, 3.0),
    "Hangul": QualityThresholds(0.4, 3.0, 0.8, 4.0, 4.0),
    "Hiragana": QualityThresholds(0.4, 3.0, 0.7, 4.0, 4.0),
    "Katakana": QualityThresholds(0.4, 3.0, 0.7, 4.0, 4.0),
    "Han": QualityThresholds(0.4, 3.0, 0.8, 4.0, 4.0),
    "Other": QualityThresholds(0.3, 5.0, 1.0, 2.5, 1.5),
}

_SCRIPTS = [script for script in SCRIPT_THRESHOLDS if script != "Other"]


class _Vocabularies:
    """Holds both vocabulary files. Each Python worker lazily builds and caches its tokenisers."""

    def __init__(self, vocabulary_dir: str | None):
        self._ranks = resolve_vocabulary_path(
            BYTE_VOCABULARY, vocabulary_dir
        ).read_bytes()
        self._pieces = resolve_vocabulary_path(
            PIECE_VOCABULARY, vocabulary_dir
        ).read_bytes()

    @cached_property
    def byte_level(self) -> tiktoken.Encoding:
        lines = (line.rpartition(b" ") for line in self._ranks.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        return tiktoken.Encoding(
            "", pat_str=_BOUNDED_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def token_bytes(self) -> np.ndarray:
        decoded_tokens = self.byte_level.decode_tokens_bytes(
            range(self.byte_level.n_vocab)
        )
        return np.fromiter(map(len, decoded_tokens), np.int64)

    def tokens(self, chunks: pa.Array) -> RaggedArray:
        """Tokenise chunks in one call. Each must start with a space and not end in whitespace."""
        chunk_bytes = RaggedArray.of_bytes(chunks)
        joined = chunk_bytes.values.tobytes().decode()
        ids = np.array(self.byte_level.encode_ordinary(joined), np.int32)
        return RaggedArray(
            ids,
            np.searchsorted(
                lengths_to_offsets(self.token_bytes[ids]), chunk_bytes.offsets
            ),
        )

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._pieces)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Mask of byte-fallback pieces, except line breaks and tabs, which are normal in prose."""
        is_byte = np.array(
            [self.pieces.is_byte(n) for n in range(self.pieces.vocab_size())]
        )
        is_byte[[self.pieces.piece_to_id(f"<0x{byte:02X}>") for byte in b"\t\n\r"]] = (
            False
        )
        return is_byte


def _count_repeated_words(words: RaggedArray, n_distinct: int) -> np.ndarray:
    """Count the words in each text that are covered by a trigram repeated within that text."""
    row_ids = words.row_numbers()
    starts = np.flatnonzero(row_ids[:-2] == row_ids[2:])
    # Most trigrams hash to a unique bucket, so only those sharing a bucket need exact comparison.
    hashes = row_ids[starts].astype(np.uint64)
    for i in range(3):
        hashes = mix_hashes(hashes) + words.values[starts + i].astype(np.uint64)
    buckets = (hashes % np.uint64(4 * len(starts) + 1)).astype(np.int64)
    starts = starts[np.bincount(buckets)[buckets] > 1]
    ngram_ids = row_ids[starts]
    for i in range(3):
        ngram_ids, _ = factorize(
            ngram_ids.astype(np.int64) * n_distinct + words.values[starts + i]
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(row_ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return words.sums(is_covered)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_word_metrics(texts: pa.Array) -> Columns:
    (words, unique_words), text_bytes = split_words(texts), RaggedArray.of_bytes(texts)
    symbol_positions = np.flatnonzero(_IS_SYMBOL[text_bytes.values])
    return {
        "n_words": words.lengths,
        "word_chars": words.sums(pc.utf8_length(unique_words).to_numpy()[words.values]),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, text_bytes.offsets)),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, text_bytes.to_binaries().to_pylist()), np.int64
        ),
        "n_repeat_words": _count_repeated_words(words, len(unique_words)),
    }


def _detect_dominant_scripts(chunk_ids: RaggedArray, chunks: pa.Array) -> np.ndarray:
    """Return each text's dominant script, weighting words by length.

    A mixed-script word counts towards whichever of its scripts is listed last in `_SCRIPTS`.
    """

    def filter_by_regex(pattern: str, indices: np.ndarray) -> np.ndarray:
        return indices[
            np.asarray(pc.match_substring_regex(chunks.take(indices), pattern))
        ]

    names = np.array(["Other", *_SCRIPTS])
    with_letters = filter_by_regex(r"\pL", np.arange(len(chunks)))
    non_latin = filter_by_regex(r"[^\PL\p{Latin}]", with_letters)
    script_ids = np.full(len(chunks), 1 + _SCRIPTS.index("Latin"))
    weights = np.zeros(len(chunks))
    script_ids[non_latin], weights[with_letters] = (
        0,
        pc.utf8_length(chunks).to_numpy()[with_letters],
    )
    for script_id, name in enumerate(_SCRIPTS, start=1):
        script_ids[filter_by_regex(rf"\p{{{name}}}", non_latin)] = script_id
    flat_indices = chunk_ids.row_numbers() * len(names) + script_ids[chunk_ids.values]
    char_counts = np.bincount(
        flat_indices, weights[chunk_ids.values], len(chunk_ids) * len(names)
    )
    return names[char_counts.reshape(-1, len(names)).argmax(axis=1)]


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return dividend / np.maximum(divisor, 1)


def _compute_entropies(tokens: RaggedArray) -> Columns:
    """Compute the Shannon and collision (order-2 Renyi) entropy of each text's tokens, in bits.

    Collision entropy is the negative log probability that two tokens in the text are equal. Unlike
    Shannon entropy, it barely depends on text length. If no pair matches, one match is assumed.
    """
    keys, counts = np.unique(
        tokens.row_numbers() << 32 | tokens.values, return_counts=True
    )
    row_ids, n_tokens = keys >> 32, tokens.lengths
    bits = np.bincount(
        row_ids, counts * np.log2(n_tokens[row_ids] / counts), len(tokens)
    )
    equal_pairs = np.bincount(row_ids, counts * (counts - 1) / 2, len(tokens))
    total_pairs = np.maximum(n_tokens * (n_tokens - 1) / 2, 1)
    return {
        "token_entropy": _safe_divide(bits, n_tokens),
        "collision_entropy": np.log2(_safe_divide(total_pairs, equal_pairs)),
    }


def _compute_token_metrics(texts: pa.Array, vocabularies: _Vocabularies) -> Columns:
    # SentencePiece prepends a space to its input, so make every chunk start with a space and strip
    # it before calling SentencePiece. Trailing whitespace is excluded from the metrics.
    texts = pc.utf8_rtrim_whitespace(texts)
    n_chars = pc.utf8_length(texts).to_numpy()
    chunk_ids, chunks = split_chunks(
        pc.ascii_rtrim(pc.binary_replace_slice(texts, 0, 0, " "), " ")
    )
    stripped_chunks = (
        pc.utf8_slice_codeunits(chunks, 1).to_numpy(zero_copy_only=False).tolist()
    )
    chunk_pieces = RaggedArray.of_lists(
        vocabularies.pieces.encode(stripped_chunks, num_threads=1)
    )
    chunk_fallbacks = chunk_pieces.sums(vocabularies.is_fallback[chunk_pieces.values])
    tokens = concat_chunk_tokens(chunk_ids, vocabularies.tokens(chunks))
    n_pieces = chunk_ids.sums(chunk_pieces.lengths[chunk_ids.values])
    return {
        "script": _detect_dominant_scripts(chunk_ids, chunks),
        "n_tokens": tokens.lengths,
        "chars_per_token": _safe_divide(n_chars, tokens.lengths),
        "chars_per_piece": _safe_divide(n_chars, n_pieces),
        "byte_fallback_share": _safe_divide(
            chunk_ids.sums(chunk_fallbacks[chunk_ids.values]), n_pieces
        ),
        **_compute_entropies(tokens),
    }


def with_fertility_metrics(
    docs: DataFrame, vocabulary_dir: str | None = None
) -> DataFrame:
    """Add the `METRICS_DDL` columns for each full text. Metrics are 0 for null or empty text.

    Words are split on ASCII whitespace. `n_symbols` counts `#*$%&|<>`, `n_dup_lines` counts
    non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words in repeated
    trigrams. Token and entropy metrics use the byte-level vocabulary; piece and byte-fallback
    metrics use the SentencePiece vocabulary.
    """
    vocabularies = docs.sparkSession.sparkContext.broadcast(
        _Vocabularies(vocabulary_dir)
    )

    def compute_metrics(texts: pa.Array) -> Columns:
        return {
            **_compute_word_metrics(texts),
            **_compute_token_metrics(texts, vocabularies.value),
        }

    return with_computed_columns(docs, sanitize_text(), compute_metrics, METRICS_DDL)


def _build_threshold_cases(
    column: str, thresholds: Mapping[str, QualityThresholds]
) -> list[Column]:
    def to_struct(limits: QualityThresholds) -> Column:
        return F.struct(
            *(F.lit(float(limit)).alias(name) for name, limit in asdict(limits).items())
        )

    return [
        F.when(F.col(column) == key, to_struct(limits))
        for key, limits in thresholds.items()
    ]


def apply_quality_rules(
    docs: DataFrame,
    language_thresholds: Mapping[str, QualityThresholds] | None = None,
    script_thresholds: Mapping[str, QualityThresholds] | None = None,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Add the metrics, `base_failed`, `rejected_for` (the first violated rule, or null) and `kept`.

    A text fails the base rules if it has too few words (including null and empty texts) or too many
    repeated words. Otherwise its metrics must meet the thresholds for its `lang`, falling back to
    its dominant script if `lang` is null or has no thresholds. `script_thresholds` overrides the
    defaults per script. Duplicate rows get the same result, and empty input gives empty output.
    """
    with_metrics = with_fertility_metrics(docs, vocabulary_dir)
    thresholds_col = unique_column_name(with_metrics, "band")
    by_language = _build_threshold_cases("lang", language_thresholds or {})
    by_script = _build_threshold_cases(
        "script", SCRIPT_THRESHOLDS | dict(script_thresholds or {})
    )
    thresholds = F.col(thresholds_col)
    length_cols = ("chars_per_token", "chars_per_piece")
    violations = {
        "few_words": F.col("n_words") < min_words,
        "repetition": 100 * F.col("n_repeat_words")
        > max_repeated_percent * F.col("n_words"),
        "byte_fallback": F.col("byte_fallback_share")
        > thresholds["max_byte_fallback_share"],
        "short_tokens": F.least(*length_cols) < thresholds["min_chars_per_token"],
        "long_tokens": F.greatest(*length_cols) > thresholds["max_chars_per_token"],
        "low_entropy": (F.col("token_entropy") < thresholds["min_token_entropy"])
        | (F.col("collision_entropy") < thresholds["min_collision_entropy"]),
    }
    reason = F.coalesce(
        *(F.when(is_violated, rule) for rule, is_violated in violations.items())
    )
    result_columns = {
        "base_failed": violations["few_words"] | violations["repetition"],
        "rejected_for": reason,
        "kept": reason.isNull(),
    }
    with_thresholds = with_metrics.withColumn(
        thresholds_col, F.coalesce(*by_language, *by_script)
    )
    return with_thresholds.withColumns(result_columns).drop(thresholds_col)
