"""Licence notice detection with MinHash LSH over sliding windows, using only built-in functions.

A notice is a small part of a document, so whole-document similarity would miss it. Instead, each
template is assigned a stride, the next power of two above its length, and is compared with windows
two strides long that start at every stride. Any passage of up to one stride fits in one window.
LSH band collisions generate candidate window-template pairs, which are verified by exact
containment: the fraction of the template's shingles present in the window.

Shingles that appear in no template cannot affect containment, so they are dropped before MinHash.
This only increases the collision probability, and avoids hashing and shuffling unrelated text.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsignals.llm.license_templates import LicenseTemplate, build_standard_templates
from gapsignals.llm.tables import force_shuffle_join, row_identity, materialize
from gapsignals.operators.skew import get_shuffle_parallelism

# Templates are broadcast with their shingles and bands, so their count and size are capped.
MAX_TEMPLATES = 2_000
MAX_TEMPLATE_CHARS = 5_000_000


@dataclass(frozen=True)
class ScanSettings:
    """Shingling and LSH settings, including the match threshold and maximum false-negative rate."""

    shingle_words: int = 3
    min_containment: float = 0.8
    rows_per_band: int = 2
    max_miss_probability: float = 1e-4

    def __post_init__(self) -> None:
        thresholds_valid = (
            0 < self.min_containment <= 1 and 0 < self.max_miss_probability < 1
        )
        if not thresholds_valid or min(self.shingle_words, self.rows_per_band) < 1:
            raise ValueError(f"impossible settings: {self}")

    def bands_needed(self, n_shingles: Column, stride: Column) -> Column:
        """Return the number of LSH bands needed to stay within `max_miss_probability`.

        Assumes the worst case: a minimal match in a window full of other template shingles. A band
        of r rows collides with probability J ** r at Jaccard similarity J, so b bands all miss with
        probability (1 - J ** r) ** b.
        """
        min_shared = n_shingles * self.min_containment
        jaccard = min_shared / (2 * stride + n_shingles - min_shared)
        log_band_miss_prob = F.log1p(-F.pow(jaccard, self.rows_per_band))
        return F.ceil(math.log(self.max_miss_probability) / log_band_miss_prob).cast(
            "int"
        )


def _extract_shingles(df: DataFrame, key_col: str, shingle_words: int) -> DataFrame:
    """Explode `text` into word shingles with their `position`, ignoring case and punctuation."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    n_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(0))
    ngrams = F.arrays_zip(
        *(
            F.slice("words", 1 + i, n_shingles).alias(f"word_{i}")
            for i in range(shingle_words)
        )
    )
    shingle = F.concat_ws(" ", *(f"run.word_{i}" for i in range(shingle_words)))
    return (
        df.select(key_col, words.alias("words"))
        .select(key_col, F.posexplode(ngrams).alias("position", "run"))
        .select(key_col, "position", shingle.alias("shingle"))
    )


def _lsh_band_keys(settings: ScanSettings) -> Column:
    """Return `n_bands` LSH keys for `shingles`, each a hash of `rows_per_band` MinHash values."""

    def hash_band(band: Column) -> Column:
        def minhash(row: int) -> Column:
            return F.array_min(
                F.transform("shingles", lambda s: F.xxhash64(band, F.lit(row), s))
            )

        return F.xxhash64("stride", band, *map(minhash, range(settings.rows_per_band)))

    return F.transform(F.sequence(F.lit(1), "n_bands"), hash_band)


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], settings: ScanSettings
) -> DataFrame:
    """Return each `template` with its `shingles` and `stride`, skipping any shorter than a shingle."""
    if (
        len(templates) > MAX_TEMPLATES
        or sum(len(t.text) for t in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            "too many templates to broadcast; scan for them in several parts"
        )
    templates_json = json.dumps([template._asdict() for template in templates])
    fields = ", ".join(f"{name} string" for name in LicenseTemplate._fields)
    parsed = F.from_json(F.lit(templates_json), f"array<struct<{fields}>>")
    template_rows = spark.range(1).select(F.posexplode(parsed))
    template = F.struct(
        F.col("pos").alias("number"), "col.family", "col.license", "col.form"
    )
    texts = template_rows.select(template.alias("template"), "col.text")
    index = (
        _extract_shingles(texts, "template", settings.shingle_words)
        .groupBy("template")
        .agg(
            F.collect_set("shingle").alias("shingles"),
            F.expr("shiftleft(1, length(bin(count(*))))").alias("stride"),
        )
    )
    return materialize(index, "license-templates")


def _find_candidate_windows(
    docs: DataFrame, index: DataFrame, stride_params: DataFrame, shingle_words: int
) -> DataFrame:
    """Return windows with enough template `shingles` to match, with their positions in `hits`."""
    template_shingles = F.broadcast(
        index.select(F.explode("shingles").alias("shingle"), "stride").distinct()
    )
    texts = docs.select(row_identity().alias("identity"), "text")
    last_window = F.expr("position div stride")
    return (
        _extract_shingles(texts, "identity", shingle_words)
        .join(template_shingles, "shingle")
        .withColumn("window", F.explode(F.array(last_window - 1, last_window)))
        .groupBy("identity", "stride", "window")
        .agg(F.collect_set(F.struct("position", "shingle")).alias("hits"))
        .withColumn("shingles", F.array_distinct("hits.shingle"))
        .join(stride_params, "stride")
        .filter(F.size("shingles") >= F.col("fewest_shared"))
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return the best matching passage per document and template, preferring the earliest on ties.

    The columns are `doc_id`, the template's `family`, `license` and `form`, `containment`, the
    shared shingle count `n_shared`, and the passage's zero-based `first_word` and `last_word`.
    Null and empty texts never match. Duplicate rows are reported once, null ids are preserved, and
    other columns are ignored. The result is empty if there are no documents or no templates.
    """
    index = _build_template_index(
        docs.sparkSession,
        build_standard_templates() if templates is None else templates,
        settings,
    )
    n_shingles = F.size("shingles")
    stride_aggs = [
        F.max(settings.bands_needed(n_shingles, F.col("stride"))).alias("n_bands"),
        F.floor(F.min(n_shingles) * settings.min_containment).alias("fewest_shared"),
    ]
    stride_params = F.broadcast(index.groupBy("stride").agg(*stride_aggs))
    band = F.explode(_lsh_band_keys(settings)).alias("band")
    template_bands = index.join(stride_params, "stride").select(band, "template.number")

    windows = materialize(
        _find_candidate_windows(docs, index, stride_params, settings.shingle_words),
        "license-windows",
    )
    window_keys = ["identity", "stride", "window"]
    # MinHash is CPU-intensive relative to the data size, so set the partition count explicitly.
    windows = windows.repartition(
        get_shuffle_parallelism(docs.sparkSession), *window_keys
    )
    collisions = windows.select(*window_keys, band).join(
        F.broadcast(template_bands), "band"
    )
    candidate_pairs = collisions.drop("band").distinct()
    template_shingles = index.select("template.*", F.col("shingles").alias("wanted"))
    candidates = candidate_pairs.join(force_shuffle_join(windows), window_keys)
    candidates = candidates.join(F.broadcast(template_shingles), "number")

    n_shared = F.size(F.array_intersect("shingles", "wanted"))
    positions = F.filter("hits", lambda hit: F.array_contains("wanted", hit.shingle))[
        "position"
    ]
    passage = F.struct(
        (-n_shared).alias("rank"),
        F.array_min(positions).alias("first_word"),
        (F.array_max(positions) + settings.shingle_words - 1).alias("last_word"),
        (n_shared / F.size("wanted")).alias("containment"),
        n_shared.alias("n_shared"),
    )
    return (
        candidates.filter(n_shared / F.size("wanted") >= settings.min_containment)
        .groupBy("identity", "number", "family", "license", "form")
        .agg(F.min(passage).alias("best"))
        .select(
            "identity.doc_id",
            *("family", "license", "form"),
            *("best.containment", "best.n_shared", "best.first_word", "best.last_word"),
        )
    )


def summarize_document_licenses(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate the matches from `find_licenses` into one row per distinct `doc_id`.

    `notices` lists all matches in text order. The best match per family is selected by containment,
    then shared shingle count, then licence name, all descending. `licenses` lists these by name,
    `n_licenses` counts them, and `license` and `containment` describe the best overall match, or
    are null if there is none. Rows with a null id are treated as one document.
    """
    notice = F.struct("first_word", "last_word", "license", "form", "containment")
    # Deduplicate to one notice per id and template, so the template count bounds each list's size.
    per_family = (
        matches.groupBy("doc_id", "family", "license", "form")
        .agg(
            F.expr("max(struct(containment, n_shared, license)) best"),
            F.min(notice).alias("one"),
        )
        .groupBy("doc_id", "family")
        .agg(F.max("best").alias("best"), F.collect_list("one").alias("notices"))
    )
    all_docs = per_family.unionByName(docs.select("doc_id"), allowMissingColumns=True)
    return all_docs.groupBy("doc_id").agg(
        F.count("best").alias("n_licenses"),
        F.sort_array(F.collect_list("best.license")).alias("licenses"),
        F.max("best")["license"].alias("license"),
        F.max("best")["containment"].alias("containment"),
        F.sort_array(F.flatten(F.collect_list("notices"))).alias("notices"),
    )
