"""Byte-level BPE encoding and decoding of documents, using speculative longest-match encoding.

Greedy longest match usually gives the same tokens as BPE merging. The encoder tries it on every
word, checks all adjacent tokens for compatibility, and falls back to pairwise merging only for the
words that fail (see `merges`). Token ids match those of the `tokenizers` library.

No shuffle is needed. Only the vocabulary is broadcast, and its size does not depend on the data.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from gapsignals.llm.batches import (
    Columns,
    RaggedArray,
    lengths_to_offsets,
    sanitize_text,
    with_computed_columns,
)
from gapsignals.llm.merges import MergeTable
from gapsignals.llm.vocabularies import (
    WORD_PATTERN,
    concat_chunk_tokens,
    split_chunks,
    resolve_vocabulary_path,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_WORD_REGEX = regex.compile(WORD_PATTERN)
_WORD_PRE_TOKENIZER = pre_tokenizers.Split(Regex(WORD_PATTERN), "isolated")


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes map directly; others start at U+0100."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    visible = {chr(byte): byte for byte in range(256) if byte not in remapped}
    return visible | {chr(256 + index): byte for index, byte in enumerate(remapped)}


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    extra_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        model["type"] != "BPE" or any(map(model.get, extra_options)),
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        pre_tokenizer.get("add_prefix_space") or spec["normalizer"],
        *(
            " " in token["content"]
            or token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            for token in spec["added_tokens"]
        ),
    ]
    if any(unsupported):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


class Codec:
    """Encodes and decodes batches with the vocabulary of a `tokenizer.json` file."""

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(spec)
        vocab = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        tokens = [b""] * (max((vocab | self.special_ids).values()) + 1)
        for text, token_id in (vocab | self.special_ids).items():
            is_byte_encoded = all(char in alphabet for char in text)
            tokens[token_id] = (
                bytes(map(alphabet.get, text)) if is_byte_encoded else text.encode()
            )
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        self.table = MergeTable(
            tokens, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self.size = len(tokens)
        self._spellings = pa.array([*tokens, b""], pa.large_binary())
        self._word_stops = bytes(set(b".,\n") - set("".join(self.special_ids).encode()))
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    @staticmethod
    def _ordinary_words(chunk: str) -> list[str]:
        # Regex engines disagree on recent Unicode characters, which Python reports as unprintable.
        if chunk.isprintable() or chunk.replace("\n", "").isprintable():
            return (
                [chunk]
                if chunk.removeprefix(" ").isalpha()
                else _WORD_REGEX.findall(chunk)
            )
        return [word for word, _ in _WORD_PRE_TOKENIZER.pre_tokenize_str(chunk)]

    def _words_and_special_tokens(self, chunk: str) -> list[str]:
        words = []
        for index, part in enumerate(self._special.split(chunk)):
            words += [part] if index % 2 else self._ordinary_words(part)
        return words

    def encode(self, texts: pa.Array, special_tokens: bool = True) -> RaggedArray:
        chunk_ids, chunks = split_chunks(texts, self._word_stops)
        allowed_special = self.special_ids if special_tokens else ()
        found_special = [
            token
            for token in allowed_special
            if pc.any(pc.match_substring(chunks, token)).as_py()
        ]
        split = (
            self._words_and_special_tokens if found_special else self._ordinary_words
        )
        chunk_words = list(map(split, chunks.to_numpy(zero_copy_only=False)))
        words = pa.array(chain.from_iterable(chunk_words), pa.large_string())
        if found_special:
            tokens = self._encode_with_special_tokens(words, found_special)
        else:
            tokens = self.table.encode(RaggedArray.of_bytes(words))
        return concat_chunk_tokens(
            chunk_ids, tokens.joined(lengths_to_offsets(list(map(len, chunk_words))))
        )

    def _encode_with_special_tokens(
        self, words: pa.Array, found_special: list[str]
    ) -> RaggedArray:
        """Encode with a one-byte placeholder for each special token, then substitute its id."""
        indices = (
            pc.index_in(words, pa.array(found_special, words.type))
            .fill_null(-1)
            .to_numpy()
        )
        tokens = self.table.encode(
            RaggedArray.of_bytes(pc.if_else(indices >= 0, " ", words))
        )
        ids = tokens.values.copy()
        special_ids = np.array([self.special_ids[t] for t in found_special])
        ids[tokens.offsets[:-1][indices >= 0]] = special_ids[indices[indices >= 0]]
        return RaggedArray(ids, tokens.offsets)

    def decode(self, tokens: RaggedArray) -> pa.Array:
        is_known = (tokens.values >= 0) & (tokens.values < self.size)
        token_bytes = self._spellings.take(np.where(is_known, tokens.values, self.size))
        texts = (
            RaggedArray.of_bytes(token_bytes)
            .joined(tokens.offsets)
            .to_binaries()
            .to_pylist()
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts], pa.large_string()
        )


@lru_cache(maxsize=4)
def _read_codec(path: Path) -> Codec:
    return Codec(path)


def load_codec(vocabulary: str | Path | None = None) -> Codec:
    """Load a codec from a vocabulary file, defaulting to the 50,000-token one in TOKENIZER_DIR."""
    return _read_codec(Path(vocabulary or resolve_vocabulary_path(DEFAULT_VOCABULARY)))


def _broadcast_codec(df: DataFrame, vocabulary: str | Path | None) -> Broadcast[Codec]:
    return df.sparkSession.sparkContext.broadcast(load_codec(vocabulary))


def encode(
    docs: DataFrame, vocabulary: str | Path | None = None, special_tokens: bool = True
) -> DataFrame:
    """Add `token_ids` by encoding `text` without truncation. Null or empty text yields no tokens.

    Special token strings in the text are encoded as special tokens unless `special_tokens` is
    false. Rows are encoded independently, so duplicate rows and other columns pass through.
    """
    codec = _broadcast_codec(docs, vocabulary)

    def encode_batch(texts: pa.Array) -> Columns:
        return {"token_ids": codec.value.encode(texts, special_tokens).to_lists()}

    return with_computed_columns(
        docs, sanitize_text(), encode_batch, "token_ids array<int>"
    )


def decode(df: DataFrame, vocabulary: str | Path | None = None) -> DataFrame:
    """Add `decoded_text` by decoding `token_ids`, including special tokens.

    Null arrays, null ids and unknown ids decode to empty strings. Invalid UTF-8 becomes U+FFFD.
    """
    codec = _broadcast_codec(df, vocabulary)

    def decode_batch(ids: pa.Array) -> Columns:
        return {"decoded_text": codec.value.decode(RaggedArray.of_arrow(ids))}

    return with_computed_columns(
        df, F.array_compact("token_ids"), decode_batch, "decoded_text string"
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: str | Path | None = None
) -> DataFrame:
    """Compute `decode(encode(docs))` in a single Python UDF pass instead of two."""
    codec = _broadcast_codec(docs, vocabulary)

    def round_trip_batch(texts: pa.Array) -> Columns:
        tokens = codec.value.encode(texts)
        return {
            "token_ids": tokens.to_lists(),
            "decoded_text": codec.value.decode(tokens),
        }

    output_ddl = "token_ids array<int>, decoded_text string"
    return with_computed_columns(docs, sanitize_text(), round_trip_batch, output_ddl)
