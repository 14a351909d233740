"""Tests for the corpus query CLI."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from gapsignals.llm.__main__ import main
from tests.compare import values


def test_query_runs_with_only_id_and_text_columns(spark, tmp_path):
    docs = pa.table(
        {"doc_id": pa.array([1, 2, 3], pa.int32()), "text": ["a", "b", "A"]}
    )
    pq.write_table(docs, tmp_path / "documents.parquet")
    main(["exact_copies", f"--data={tmp_path}", f"--output={tmp_path}/copies"])
    assert values(spark.read.parquet(f"{tmp_path}/copies"), "keep_id") == [3, 2, 3]
