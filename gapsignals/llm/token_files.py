"""Write flat token files and count tokens per document by scanning for separators.

A token file contains only little-endian token ids, with an end-of-document id after each document.
It has no index, so it is split into blocks regardless of document boundaries. Blocks are scanned
independently, and a prefix scan gives each block the count and last position of earlier separators.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapsignals.llm.batches import (
    Columns,
    RaggedArray,
    configure_workers,
    sanitize_text,
    with_computed_columns,
)
from gapsignals.llm.bpe import load_codec
from gapsignals.llm.tables import materialize
from gapsignals.operators.skew import get_shuffle_parallelism

END_OF_TEXT = 50256

# The prefix scan runs within spans of this many blocks, and then over one row per span.
BLOCKS_PER_SPAN = 1024

_BLOCK_SCAN_SCHEMA = (
    "path string, block bigint, file_tokens bigint, is_last boolean, ends array<bigint>"
)


def _get_token_dtype(token_bytes: int, max_token_id: int) -> np.dtype:
    if token_bytes not in (1, 2, 4, 8) or not 0 <= max_token_id < 256**token_bytes:
        raise ValueError(f"id {max_token_id} cannot be stored in {token_bytes} bytes")
    return np.dtype(f"<u{token_bytes}")


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    separator: int = END_OF_TEXT,
    token_bytes: int = 2,
    vocabulary: str | Path | None = None,
) -> None:
    """Write one flat token file per partition to a new directory, preserving row order.

    A null or empty text is written as just a separator. Special token strings in a text are encoded
    as ordinary text, so they never terminate a document.
    """
    codec = load_codec(vocabulary)
    if separator < codec.size and separator not in codec.special_ids.values():
        raise ValueError(
            f"id {separator} is an ordinary token and cannot separate documents"
        )
    token_dtype = _get_token_dtype(token_bytes, max(separator, codec.size - 1))
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: pa.Array) -> Columns:
        tokens = broadcast_codec.value.encode(texts, special_tokens=False)
        data = tokens.values.astype(token_dtype).view(np.uint8)
        return {"ids": RaggedArray(data, tokens.offsets * token_bytes).to_binaries()}

    # The text writer preserves each row's bytes and commits files safely across retries. lineSep is
    # set to the separator token's bytes, decoded as Latin-1, which maps every byte to a character.
    encoded_df = with_computed_columns(
        docs_df.select("text"), sanitize_text(), encode_batch, "ids binary"
    )
    line_sep = separator.to_bytes(token_bytes, "little").decode("latin-1")
    writer = encoded_df.select(F.col("ids").cast("string")).write
    writer.options(encoding="ISO-8859-1", maxRecordsPerFile=0).text(
        output_dir, lineSep=line_sep
    )


def _scan_block_separators(
    files_df: DataFrame, separator: int, token_dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Return one row per block, with the positions of its separators within the file."""
    token_bytes = token_dtype.itemsize

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                start = block["block"] * block_tokens
                n_tokens = min(block_tokens, block["file_tokens"] - start)
                file_system, path = FileSystem.from_uri(
                    re.sub("^s3a:", "s3:", block["path"])
                )
                with file_system.open_input_file(path) as file:
                    token_ids = np.frombuffer(
                        file.read_at(n_tokens * token_bytes, start * token_bytes),
                        token_dtype,
                    )
                positions = pa.array(
                    [start + np.flatnonzero(token_ids == separator)],
                    pa.list_(pa.int64()),
                )
                yield batch.slice(row_index, 1).append_column("ends", positions)

    truncation_error = F.raise_error(
        F.concat("path", F.lit(" ends in the middle of a token"))
    )
    file_tokens = F.when(F.col("length") % token_bytes > 0, truncation_error).otherwise(
        F.expr(f"length div {token_bytes}")
    )
    last_block = F.expr(f"(file_tokens - 1) div {block_tokens}")
    return (
        files_df.filter("length > 0")
        .select(
            F.col("_metadata.file_path").alias("path"), file_tokens.alias("file_tokens")
        )
        .select(
            "path",
            F.explode(F.sequence(F.lit(0), last_block)).alias("block"),
            "file_tokens",
        )
        .withColumn("is_last", F.col("block") == last_block)
        .repartition(get_shuffle_parallelism(files_df.sparkSession), "path", "block")
        .mapInArrow(find_separators, _BLOCK_SCAN_SCHEMA)
    )


def _scan(rows: DataFrame, partition_cols: list[str], order: str) -> DataFrame:
    """Return the count and last position of separators before each row (exclusive prefix scan)."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.select(
        *partition_cols,
        order,
        F.coalesce(F.sum("n_ends").over(window), F.lit(0)).alias(
            f"ends_before_{order}"
        ),
        F.coalesce(F.max("last_end").over(window), F.lit(-1)).alias(
            f"last_before_{order}"
        ),
    )


def _compute_block_offsets(blocks_df: DataFrame) -> DataFrame:
    """For each block, return the count and last position of earlier separators in the same file."""
    block_stats_df = blocks_df.selectExpr(
        "path",
        f"block div {BLOCKS_PER_SPAN} AS span",
        "block",
        "size(ends) AS n_ends",
        "try_element_at(ends, -1) AS last_end",
    )
    span_stats_df = block_stats_df.groupBy("path", "span").agg(
        F.sum("n_ends").alias("n_ends"), F.max("last_end").alias("last_end")
    )
    block_prefix_df = _scan(block_stats_df, ["path", "span"], "block")
    span_prefix_df = _scan(span_stats_df, ["path"], "span")
    return block_prefix_df.join(span_prefix_df, ["path", "span"]).selectExpr(
        "path",
        "block",
        "ends_before_span + ends_before_block AS ends_before",
        "greatest(last_before_span, last_before_block) AS last_before",
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int = END_OF_TEXT,
    token_bytes: int = 2,
    block_tokens: int = 4 << 20,
) -> DataFrame:
    """Return one row per document in the token files at `path` (a file, directory or glob).

    The columns are `path` (the file URI), `doc_index` (zero-based within the file), `first_token`
    (the start offset), `n_tokens` (excluding the separator) and `terminated`. Consecutive separators
    delimit an empty document, and a document may span any number of blocks. Tokens after a file's
    last separator form an unterminated document. Empty files and directories produce no rows; a
    file truncated mid-token raises an error. Executors read byte ranges through `pyarrow.fs`.
    """
    if block_tokens < 1:
        raise ValueError("a block needs at least one token")
    configure_workers(spark)
    files_df = spark.read.format("binaryFile").load(path)
    scanned_df = _scan_block_separators(
        files_df, separator, _get_token_dtype(token_bytes, separator), block_tokens
    )
    blocks_df = materialize(scanned_df, "separators")
    doc_ends = F.when(
        F.col("is_last"), F.array_append("ends", F.col("file_tokens"))
    ).otherwise(F.col("ends"))
    return (
        blocks_df.join(_compute_block_offsets(blocks_df), ["path", "block"])
        .withColumn("end", doc_ends)
        .withColumn(
            "previous", F.expr("slice(array_prepend(end, last_before), 1, size(end))")
        )
        .select(
            "path",
            "file_tokens",
            "ends_before",
            F.posexplode(F.arrays_zip("previous", "end")),
        )
        .selectExpr(
            "path",
            "ends_before + pos AS doc_index",
            "col.previous + 1 AS first_token",
            "col.end - col.previous - 1 AS n_tokens",
            "col.end < file_tokens AS terminated",
        )
        .filter("terminated OR n_tokens > 0")
    )
