"""Compute corpus-wide counts of the n-grams ending at each token, without a row per token.

Documents are packed into blocks of a few megabytes. Each block pre-aggregates its n-grams and sends
each distinct n-gram, with its partial count, to the shard that owns its hash. Each shard sums the
partial counts and returns the totals in request order, so responses need no n-gram keys. A frequent
n-gram therefore costs one entry per block, and a frequent context is distributed across all shards.
A shard streams its requests in two passes and keeps only its distinct n-grams in memory. The shard
count scales with the corpus; nothing is pruned, broadcast or collected.

N-grams are identified by 64-bit hashes. With ten trillion distinct n-grams, about one in two
million would collide with another and share its count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gapsignals.llm.batches import (
    Columns,
    RaggedArray,
    lengths_to_offsets,
    configure_workers,
    mix_hashes,
    split_words,
)
from gapsignals.llm.tables import materialize
from gapsignals.llm.varints import decode_varints, encode_varints
from gapsignals.operators.skew import get_shuffle_parallelism

# Every block writes to every shard, so the shard count scales with corpus size, not cluster size.
TOKENS_PER_SHARD = 1_000_000
MIN_SHARDS = 64

# Words are never empty, so the empty string is a safe end-of-document sentinel.
_END_TOKEN = b""

_BLOCK_KEY = {"block": pa.int64(), "tuning": pa.bool_()}
_BLOCK_SCHEMA = pa.schema(
    _BLOCK_KEY
    | {"doc_ids": pa.list_(pa.int64()), "counted": pa.list_(pa.bool_())}
    | {"lengths": pa.binary(), "words": pa.binary(), "word_hashes": pa.binary()}
    | {"n_tokens": pa.int64(), "counted_tokens": pa.int64(), "counted_docs": pa.int64()}
)
_REQUEST_SCHEMA = pa.schema(
    _BLOCK_KEY | {"shard": pa.int64(), "hashes": pa.binary(), "counts": pa.binary()}
)
_RESPONSE_SCHEMA = pa.schema(
    _BLOCK_KEY | {"shard": pa.int64(), "counts": pa.binary(), "n_distinct": pa.int64()}
)


@dataclass(frozen=True)
class DocumentBlock:
    """A block of documents with their IDs, `counted` flags and token hashes."""

    doc_ids: pa.Array
    counted: np.ndarray
    tokens: RaggedArray

    @classmethod
    def unpack(cls, row: pa.Table) -> DocumentBlock:
        word_hashes = np.frombuffer(row["word_hashes"][0].as_py(), np.uint64)
        offsets = lengths_to_offsets(decode_varints(row["lengths"]))
        tokens = RaggedArray(word_hashes[decode_varints(row["words"])], offsets)
        return cls(
            row["doc_ids"][0].values, np.asarray(row["counted"][0].values), tokens
        )

    def previous(self, values: np.ndarray, at_start: int) -> np.ndarray:
        """Lag `values` by one token within each document, filling the gap with `at_start`."""
        shifted = np.roll(values, 1)
        shifted[self.tokens.offsets[:-1]] = at_start
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, left-padding each document."""
        hashes = self.tokens.values
        for _ in range(order - 1):
            hashes = mix_hashes(self.previous(hashes, at_start=1)) + self.tokens.values
        return hashes


def _pack_block(docs: pa.RecordBatch, block: int, tuning: bool) -> pa.RecordBatch:
    words, distinct_words = split_words(pc.ascii_lower(docs["text"]))
    vocabulary = [
        _END_TOKEN,
        *distinct_words.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
    ]
    tokens = np.insert(words.values + 1, words.offsets[1:], 0)
    lengths = words.lengths + 1
    is_counted = np.asarray(docs["counted"])
    row = {
        "block": block,
        "tuning": tuning,
        "doc_ids": docs["doc_id"].to_pylist(),
        "counted": is_counted,
        "lengths": encode_varints(
            RaggedArray(lengths, lengths_to_offsets([len(lengths)]))
        )[0].as_py(),
        "words": encode_varints(RaggedArray(tokens, lengths_to_offsets([len(tokens)])))[
            0
        ].as_py(),
        "word_hashes": np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
        ).tobytes(),
        "n_tokens": len(tokens),
        "counted_tokens": lengths[is_counted].sum(),
        "counted_docs": is_counted.sum(),
    }
    return pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack batches into blocks, separating tuning documents so they can be read independently."""
    for block, batch in enumerate(batches, start=TaskContext.get().partitionId() << 32):
        for tuning in (False, True):
            if len(docs := batch.filter(pc.equal(batch["tuning"], tuning))):
                yield _pack_block(docs, block, tuning)


def _build_count_requests(row: pa.Table, order: int, n_shards: int) -> pa.RecordBatch:
    """Range-partition a block's sorted, distinct n-gram hashes into per-shard requests."""
    block = DocumentBlock.unpack(row)
    hashes, inverse_indices = np.unique(block.ngrams(order), return_inverse=True)
    is_counted = np.repeat(block.counted, block.tokens.lengths)
    counts = np.bincount(inverse_indices[is_counted], minlength=len(hashes))
    shard_ids = ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)
    offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
    key_cols = [pa.repeat(row[name][0], len(offsets) - 1) for name in _BLOCK_KEY]
    hash_bytes = RaggedArray(hashes.view(np.uint8), 8 * offsets)
    payload_cols = [
        hash_bytes.to_binaries(),
        encode_varints(RaggedArray(counts, offsets)),
    ]
    return pa.record_batch(
        [*key_cols, shard_ids[offsets[:-1]], *payload_cols], _REQUEST_SCHEMA.names
    ).cast(_REQUEST_SCHEMA)


def _sum_shard_counts(requests: Iterable[pa.RecordBatch]) -> pd.Series:
    """Sum a shard's counts by hash, periodically merging partial counts to limit memory use."""
    partial_counts: list[pd.Series] = []
    for batch in requests:
        if sum(map(len, partial_counts[1:])) > TOKENS_PER_SHARD:
            partial_counts = [
                pd.concat(partial_counts).groupby(level=0, sort=False).sum()
            ]
        hashes = RaggedArray.of_bytes(batch["hashes"]).values.view(np.uint64)
        partial_counts.append(pd.Series(decode_varints(batch["counts"]), hashes))
    return pd.concat(partial_counts).groupby(level=0, sort=False).sum()


def _build_count_responses(
    requests: pa.RecordBatch, totals: pd.Series, is_first_batch: bool
) -> pa.RecordBatch:
    """Look up the requested totals. A shard's first row also holds its number of nonzero totals."""
    hash_bytes = RaggedArray.of_bytes(requests["hashes"])
    counts = totals.to_numpy()[
        totals.index.get_indexer(hash_bytes.values.view(np.uint64))
    ]
    n_distinct = np.zeros(len(requests), np.int64)
    n_distinct[0] = np.count_nonzero(totals) if is_first_batch else 0
    key_cols = requests.select([*_BLOCK_KEY, "shard"]).columns
    columns = [
        *key_cols,
        encode_varints(RaggedArray(counts, hash_bytes.offsets // 8)),
        n_distinct,
    ]
    return pa.record_batch(columns, _RESPONSE_SCHEMA.names).cast(_RESPONSE_SCHEMA)


def _split_by_pass(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Split batches at the end of each shard's aggregation pass and response pass."""
    for batch in batches:
        is_second_pass = np.asarray(batch["is_repeated"])
        offsets = np.flatnonzero(
            np.diff(is_second_pass.astype(int), prepend=-1, append=-1)
        )
        yield from (
            (is_second_pass[start], batch[start:end])
            for start, end in pairwise(offsets)
        )


def _process_shard_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for is_second_pass, group in groupby(_split_by_pass(batches), itemgetter(0)):
        requests = map(itemgetter(1), group)
        if not is_second_pass:
            totals = _sum_shard_counts(requests)
        else:
            yield from (
                _build_count_responses(batch, totals, i == 0)
                for i, batch in enumerate(requests)
            )


def _count_ngrams_of_order(
    blocks_df: DataFrame, order: int, n_shards: int
) -> DataFrame:
    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield _build_count_requests(
                    pa.table(batch.slice(row_index, 1)), order, n_shards
                )

    responses_df = (
        blocks_df.mapInArrow(generate_requests, from_arrow_schema(_REQUEST_SCHEMA))
        .repartitionById(
            min(n_shards, get_shuffle_parallelism(blocks_df.sparkSession)),
            F.col("shard").cast("int"),
        )
        .withColumn("is_repeated", F.explode(F.lit([False, True])))
        .sortWithinPartitions("shard", "is_repeated")
        .mapInArrow(_process_shard_requests, from_arrow_schema(_RESPONSE_SCHEMA))
    )
    return materialize(responses_df, "ngram-counts").withColumn("order", F.lit(order))


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized document blocks, their n-gram counts, and totals over the counted documents."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    n_docs: int
    n_tokens: int
    n_distinct_tokens: int

    def map_blocks(
        self,
        func: Callable[[DocumentBlock, list[np.ndarray]], Columns],
        schema: pa.Schema,
        tuning_only: bool = False,
    ) -> DataFrame:
        """Apply `func` to each block and its per-token n-gram counts for orders 1 to `order`."""
        orders = range(1, self.order + 1)

        def process_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block, counts = DocumentBlock.unpack(row), []
            for order in orders:
                sorted_responses = responses.filter(
                    pc.equal(responses["order"], order)
                ).sort_by("shard")
                _, inverse_indices = np.unique(block.ngrams(order), return_inverse=True)
                counts.append(
                    decode_varints(sorted_responses["counts"])[inverse_indices]
                )
            return pa.table(dict(func(block, counts))).select(schema.names).cast(schema)

        grouped_blocks, grouped_responses = (
            (df.where("tuning") if tuning_only else df).groupBy(*_BLOCK_KEY)
            for df in (self.blocks, self.answers)
        )
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(
            process_block, from_arrow_schema(schema)
        )


def count_ngrams(docs_df: DataFrame, order: int) -> CountedCorpus:
    """Count n-grams up to `order`. Requires `doc_id` and non-null `text`, `counted` and `tuning`.

    Text is ASCII-lowercased and split on ASCII whitespace, and an end token is appended.
    Orders are counted sequentially so that only one order's shuffle files are on disk at a time.
    """
    spark = docs_df.sparkSession
    configure_workers(spark)
    blocks_df = materialize(
        docs_df.mapInArrow(_pack_blocks, from_arrow_schema(_BLOCK_SCHEMA)),
        "token-blocks",
    )
    totals = (
        blocks_df.groupBy().sum("n_tokens", "counted_docs", "counted_tokens").first()
    )
    total_tokens, n_docs, n_tokens = (total or 0 for total in totals)
    n_shards = max(MIN_SHARDS, total_tokens // TOKENS_PER_SHARD)
    response_dfs = [
        _count_ngrams_of_order(blocks_df, ngram_order, n_shards)
        for ngram_order in range(order, 0, -1)
    ]
    n_distinct = response_dfs[-1].agg(F.sum("n_distinct")).first()[0] or 0
    all_responses_df = reduce(DataFrame.union, response_dfs)
    return CountedCorpus(
        blocks_df, all_responses_df, order, n_docs, n_tokens, n_distinct
    )
