"""Helpers to locate public vocabulary files and tokenise each distinct chunk of a batch once."""

from __future__ import annotations

import os
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa

from gapsignals.llm.batches import RaggedArray, factorize

# Pre-tokenisation pattern for byte-level BPE. Merges never cross the resulting word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IS_ASCII_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_WHITE_SPACE = filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
_MAY_END_WHITE_SPACE = np.isin(
    np.arange(256), [space.encode()[-1] for space in _WHITE_SPACE]
)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def split_chunks(
    texts: pa.Array, delimiters: bytes = b""
) -> tuple[RaggedArray, pa.Array]:
    """Split texts at safe token boundaries and return their chunk IDs and the distinct chunks.

    Splits occur before a space that follows non-whitespace, and between an ASCII letter and one of
    the `delimiters`. Most chunks in a batch are duplicates.
    """
    text_bytes = RaggedArray.of_bytes(texts)
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    split_rules = dict.fromkeys(delimiters, _IS_ASCII_LETTER) | {
        ord(" "): ~_MAY_END_WHITE_SPACE
    }
    for delimiter, may_precede in split_rules.items():
        prev_indices = np.flatnonzero(text_bytes.values[1:] == delimiter)
        is_boundary[prev_indices[may_precede[text_bytes.values[prev_indices]]] + 1] = (
            True
        )
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunk_ids, chunks = factorize(
        RaggedArray(text_bytes.values, boundaries).to_binaries()
    )
    return RaggedArray(
        chunk_ids, np.searchsorted(boundaries, text_bytes.offsets)
    ), chunks.cast(pa.large_string())


def concat_chunk_tokens(
    chunk_ids: RaggedArray, chunk_tokens: RaggedArray
) -> RaggedArray:
    """Build each text's token sequence by concatenating the tokens of its chunks."""
    return chunk_tokens.take(chunk_ids.values).joined(chunk_ids.offsets)
