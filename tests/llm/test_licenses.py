"""Tests for the license scan against a brute-force comparison of all windows and templates."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from gapsignals.llm.license_templates import LicenseTemplate, build_standard_templates
from gapsignals.llm.licenses import (
    MAX_TEMPLATES,
    ScanSettings,
    find_licenses,
    summarize_document_licenses,
)
from gapsignals.llm.queries import license_notices
from tests.compare import values
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PROSE,
    make_documents_df,
    make_documents_from_texts,
    shuffled_prose,
)


def shingles_of(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def best_containment(shingles, template):
    template_shingles = shingles_of(template.text)
    stride = 2 ** len(template_shingles).bit_length()
    windows = (
        shingles[start : start + 2 * stride]
        for start in range(0, len(shingles), stride)
    )
    return max(
        (len(set(template_shingles) & set(window)) for window in windows), default=0
    ) / len(set(template_shingles))


def test_lsh_scan_matches_brute_force(spark):
    rng = random.Random(0)
    templates = build_standard_templates()
    texts = [*EDGE_CASE_TEXTS, " ".join(template.text for template in templates)]
    for i, template in enumerate(templates):
        # Synthetic notices with randomly corrupted words.
        corrupted = " ".join(
            "x" if rng.random() < 0.05 else w for w in template.text.split()
        )
        for notice in (template.text.upper(), corrupted):
            texts.append(f"{shuffled_prose(i, rng.randrange(300))}\n{notice}\n{PROSE}")
    expected = {
        (doc_id, template.license, template.form, containment)
        for doc_id, shingles in enumerate(map(shingles_of, texts))
        for template in templates
        if (containment := best_containment(shingles, template)) >= 0.8
    }
    matches_df = find_licenses(make_documents_from_texts(spark, texts))
    actual = values(matches_df, "doc_id", "license", "form", "containment")
    assert sorted(actual) == sorted(expected)
    assert any(containment < 1 for *_, containment in actual)


@pytest.mark.parametrize("rows_per_band", [1, 2, 3])
def test_uses_fewest_bands_that_meet_max_miss_probability(spark, rows_per_band):
    settings = ScanSettings(rows_per_band=rows_per_band)
    n_bands = (
        spark.range(1).select(settings.bands_needed(F.lit(10), F.lit(16))).first()[0]
    )
    # Jaccard similarity is 8 / 34 when 8 of 10 template shingles appear in a window of 32.
    band_miss_prob = 1 - (8 / 34) ** rows_per_band
    assert (
        band_miss_prob**n_bands
        <= settings.max_miss_probability
        < band_miss_prob ** (n_bands - 1)
    )


def test_finds_notice_at_end_of_long_text(spark):
    text = "word " * 200_000 + "(c) ALL rights\nreserved!"
    matches_df = find_licenses(make_documents_from_texts(spark, [text]))
    assert values(matches_df, "license", "first_word", "last_word") == [
        ("All-Rights-Reserved", 200_001, 200_003)
    ]


def test_scattered_notice_fragments_do_not_match(spark):
    template = LicenseTemplate(
        "own", "Own-1.0", "grant", "you may share this text with anyone"
    )
    docs = make_documents_from_texts(
        spark,
        [f"you may share this {PROSE} share this text with anyone", template.text],
    )
    assert values(find_licenses(docs, [template]), "doc_id") == [1]


def test_reports_best_match_per_license_family(spark):
    [bsd_text] = [
        t.text
        for t in build_standard_templates()
        if t[1:3] == ("BSD-3-Clause", "grant")
    ]
    rows = [
        (None, "CC BY-SA 3.0"),
        (1, f"All rights reserved. {bsd_text}"),
        (2, None),
        (3, PROSE),
    ]
    docs = corpus.with_clashing_columns(make_documents_df(spark, rows + rows))
    summary_df = summarize_document_licenses(docs, find_licenses(docs))
    assert list(map(len, values(summary_df, "notices"))) == [1, 3, 0, 0]
    assert values(summary_df, "licenses", "license") == [
        (["CC-BY-SA-3.0"], "CC-BY-SA-3.0"),
        (["All-Rights-Reserved", "BSD-3-Clause"], "BSD-3-Clause"),
        ([], None),
        ([], None),
    ]


def test_query_finds_notices_in_sample(spark, sample_dir, sample_docs):
    markers = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "general public license",
        "MIT": "mit license",
    }
    expected = [
        ",".join(
            name for name, marker in markers.items() if marker in doc["text"].lower()
        )
        for doc in sample_docs
    ]
    notices_df = license_notices(spark, sample_dir)
    assert values(notices_df, "licenses") == expected
    assert any(expected)
    assert not corpus.uses_python_udf(notices_df)


def test_handles_empty_inputs_and_rejects_too_many_templates(spark):
    assert find_licenses(make_documents_from_texts(spark, [])).isEmpty()
    assert find_licenses(make_documents_from_texts(spark, [PROSE]), []).isEmpty()
    with pytest.raises(ValueError, match="too many templates"):
        find_licenses(
            make_documents_from_texts(spark, []),
            build_standard_templates() * MAX_TEMPLATES,
        )
