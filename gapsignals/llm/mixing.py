"""Mixing sources to target weights by Poisson resampling, using only built-in functions.

A source's sampling rate is its target size in the mix divided by its input size. Each document's
hash is mapped to a Poisson count with that mean, and the document is replicated that many times.
Documents are sampled independently, so no source is collected or ranked, regardless of its size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.llm.tables import materialize, unique_column_name
from gapsignals.operators.skew import lookup_join, get_shuffle_parallelism

# Documents with more copies than this are replicated across multiple tasks.
COPIES_PER_CHUNK = 1000


def explicit_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Column:
    """Return target weights from a per-source mapping, on any scale. `None` matches a null source."""
    if not all(
        0 <= weight < math.inf for weight in [*weights.values(), default_weight]
    ):
        raise ValueError("weights must be finite and not negative")
    weight_exprs = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    return F.coalesce(*weight_exprs, F.lit(float(default_weight)))


def temperature_weights(temperature: float) -> Column:
    """Return temperature-scaled weights: 1 is proportional to size, and higher is more uniform."""
    if temperature <= 0:
        raise ValueError("temperature must be positive")
    return F.pow("size", 1 / temperature)


def compute_sampling_rates(
    docs: DataFrame, weights: Column, epochs: float = 1.0, size: Column | None = None
) -> DataFrame:
    """Return the total `size`, normalised `target_weight` and sampling `rate` for each `source`.

    Proportions are measured by document `size`, which defaults to text length in bytes. The mix is
    `epochs` times the input size. A source with no size or weight gets target weight and rate 0.
    """
    if not 0 <= epochs < math.inf:
        raise ValueError("epochs must be finite and not negative")
    size = F.coalesce(F.octet_length("text") if size is None else size, F.lit(0))
    source_sizes = materialize(
        docs.groupBy("source").agg(F.sum(size).alias("size")), "source-sizes"
    )
    weighted = source_sizes.withColumn("weight", F.when(F.col("size") > 0, weights))
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    target_weight = F.coalesce(
        F.try_divide("weight", F.lit(total_weight or 0.0)), F.lit(0.0)
    )
    rate = F.coalesce(
        F.try_divide(target_weight * (epochs * (total_size or 0)), "size"), F.lit(0.0)
    )
    return weighted.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def _with_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Add the Poisson CDF as the array column `cdf`, starting at count `fewest`.

    The array covers all counts reachable from a 53-bit uniform sample. Probabilities are computed
    in log space from the ratio of consecutive terms, rate / count, to avoid underflow at high rates.
    """
    rate, count = F.col("rate"), F.col("copies")
    half_width = 9 * F.sqrt(rate) + 20
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    max_count = F.when(rate > 0, F.ceil(rate + half_width)).otherwise(0)
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("copies")
    log_ratio = F.when(count > min_count, F.log(rate / count)).otherwise(0.0)
    return (
        rates.withColumn("copies", F.explode(F.sequence(min_count, max_count)))
        .withColumn("mass", F.exp(F.sum(log_ratio).over(cumulative_window)))
        .withColumn("below", F.sum("mass").over(cumulative_window))
        .withColumn("below", F.col("below") / F.max("below").over(source_window))
        .groupBy(*rates.columns)
        .agg(
            F.min(count).alias("fewest"),
            F.sort_array(F.collect_list("below")).alias("cdf"),
        )
    )


def _replicate(docs: DataFrame, spread: bool) -> DataFrame:
    """Explode each document into `n_copies` rows, in chunks to limit array and task sizes."""
    chunk_col = unique_column_name(docs, "run")
    last_copy_idx = F.col("n_copies") - 1
    chunk_starts = F.when(
        last_copy_idx >= 0, F.sequence(F.lit(0), last_copy_idx, F.lit(COPIES_PER_CHUNK))
    )
    chunks = docs.withColumn(chunk_col, F.explode(chunk_starts))
    if spread:
        chunks = chunks.repartition(
            get_shuffle_parallelism(docs.sparkSession), "doc_id", chunk_col
        )
    copy_indices = F.sequence(
        F.col(chunk_col),
        F.least(F.col(chunk_col) + COPIES_PER_CHUNK - 1, last_copy_idx),
    )
    return chunks.withColumn("copy_index", F.explode(copy_indices)).drop(chunk_col)


def _sort_by_shuffle_key(df: DataFrame) -> DataFrame:
    """Sort globally by `shuffle_key`. Keys are uniform, so range partitioning needs no sampling."""
    n_partitions = get_shuffle_parallelism(df.sparkSession)
    partition_id = F.shiftright(
        (F.shiftright("shuffle_key", 32) + 2**31) * n_partitions, 32
    ).cast("int")
    return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def mix_sources(
    docs: DataFrame,
    weights: Column,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to match the source `weights` and return them in a global random order.

    Adds the source's `target_weight` and `rate`, the document's `n_copies`, a zero-based
    `copy_index` and the `shuffle_key` used for sorting. Counts and order are deterministic for a
    given seed and input, regardless of partitioning or retries. A null source is treated as its own
    source. Null and empty texts have size 0 and are sampled at their source's rate. Rows with the
    same `doc_id` and `text` share a random draw. Empty input or all-zero weights produce no rows.
    """
    rates = compute_sampling_rates(docs, weights, epochs, size)
    join_key, params_col, hash_col = (
        unique_column_name(docs, prefix) for prefix in ("source", "plan", "ticket")
    )
    source_struct = F.struct(F.col("source").alias("source"))
    sampling_params = _with_poisson_cdf(rates).select(
        source_struct.alias(join_key),
        F.struct("target_weight", "rate", "fewest", "cdf").alias(params_col),
    )
    keyed_docs = docs.withColumns(
        {join_key: source_struct, hash_col: F.xxhash64(F.lit(seed), "doc_id", "text")}
    )
    uniform = F.shiftrightunsigned(hash_col, 11) / 2.0**53
    cdf_idx = F.size(F.filter(F.col(params_col)["cdf"], lambda p: p <= uniform))
    sampling_cols = {
        "target_weight": F.col(params_col)["target_weight"],
        "rate": F.col(params_col)["rate"],
        "n_copies": F.col(params_col)["fewest"] + cdf_idx,
    }
    max_rate = rates.agg(F.max("rate")).first()[0] or 0
    # Row size relative to a typical lookup row; wider rows lower the broadcast threshold.
    row_weight = 10 + 5 * math.ceil(math.sqrt(max_rate))
    with_counts = (
        lookup_join(keyed_docs, sampling_params, [join_key], weight=row_weight)
        .withColumns(sampling_cols)
        .drop(join_key, params_col)
    )
    replicated = _replicate(with_counts, spread=max_rate > COPIES_PER_CHUNK)
    with_shuffle_key = replicated.withColumn(
        "shuffle_key", F.xxhash64(hash_col, "copy_index")
    ).drop(hash_col)
    return _sort_by_shuffle_key(with_shuffle_key)
