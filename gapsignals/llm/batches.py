"""Vectorised text processing in Spark tasks, using flat Arrow and NumPy batches of a few MB."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapsignals.llm.tables import unique_column_name

# Size limit for the Arrow batches Spark sends to Python workers. Longer texts are never split.
BATCH_BYTES = 4 << 20

# Processing text takes about 30x its size in memory, so each batch is split into sub-batches.
MAX_SUB_BATCH_BYTES = 1_500_000

Columns = Mapping[str, np.ndarray | pa.Array]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously: row i is `values[offsets[i]:offsets[i+1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]]) -> RaggedArray:
        offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
        return cls(
            np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1]), offsets
        )

    @classmethod
    def of_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Return a zero-copy byte view of non-null string or binary values."""
        texts = texts.cast(pa.large_binary())
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `terms`, which must align with `values`."""
        totals = np.zeros(len(self), np.result_type(terms, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def take(self, rows: np.ndarray) -> RaggedArray:
        return RaggedArray.of_arrow(self.to_lists().take(rows))

    def joined(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate adjacent rows into groups delimited by the row indices in `group_offsets`."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def to_binaries(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values in order of appearance, returning the codes and unique values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> 31


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split on ASCII whitespace, returning each text's word ids and the unique words."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(parts.flatten()), 0)
    word_ids, unique_words = factorize(parts.flatten().filter(is_word))
    word_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))
    return RaggedArray(word_ids, word_offsets[parts.offsets.to_numpy()]), unique_words


def sanitize_text(column: str = "text") -> Column:
    """Prepare text for Python workers: nulls become empty strings and invalid UTF-8 U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def configure_workers(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size and add this checkout to the workers' PYTHONPATH.

    Remote executors need the package installed, or shipped with `--py-files`.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def _split_batch(values: pa.Array) -> Iterator[pa.Array]:
    """Recursively halve a batch until each part fits `MAX_SUB_BATCH_BYTES` or is a single value."""
    if values.nbytes <= MAX_SUB_BATCH_BYTES or len(values) == 1:
        yield values
    else:
        yield from _split_batch(values[: len(values) // 2])
        yield from _split_batch(values[len(values) // 2 :])


def with_computed_columns(
    rows: DataFrame, source: Column, compute: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Add the columns in `ddl` by running `compute` on sub-batches of `source` in an Arrow UDF."""
    configure_workers(rows.sparkSession)
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_schema(schema))

    def compute_struct_array(values: pa.Array) -> pa.Array:
        columns = pa.record_batch(dict(compute(values)))
        arrays = [columns[field.name].cast(field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_struct_array(batch) for batch in _split_batch(values)]
        )

    # Mark the UDF nondeterministic so a downstream filter on its result does not evaluate it twice.
    udf = F.arrow_udf(process_batch, schema).asNondeterministic()
    result_col = unique_column_name(rows, "computed")
    new_columns = {name: F.col(result_col)[name] for name in schema.names}
    return (
        rows.withColumn(result_col, udf(source))
        .withColumns(new_columns)
        .drop(result_col)
    )
