"""Test documents and helpers. All texts, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

PROSE = """The ferry left the harbour a little after seven, when the fog had lifted enough for the
pilot to see the second buoy. Most passengers stayed below with their coffee and newspapers. A few
children stood at the rail and counted gulls, while an older woman explained to anyone who would
listen how the island had changed since her first visit. Nobody had told her that the bakery closed
last winter, or that the school now opens only three days a week."""

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS ",
    "ÄÖÜ İstanbul ǅ\u00a0no-break\u2003em\u0085next\x1cseparator\x00nul",
    "汉字没有空格。🙂🙂 e\u0301",
    "a b c a b c a b\nline\n\nline\n \n \nline\r\n#*$%&|<>",
    "it's 'll 're x'd  '' 3.14 <|endoftext|> <|endoftext|><|endoftext|>x",
]

# Intermediate and output column names that may collide with input columns.
CLASHING_COLUMNS = (
    *(
        "_computed",
        "_SALT",
        "_identity",
        "_rank",
        "_band",
        "_plan",
        "_source",
        "_ticket",
        "_run",
    ),
    *(
        "_probe",
        "_verdict",
        "identity",
        "content",
        "digest",
        "count",
        "kept",
        "size",
        "rate",
    ),
    *(
        "fingerprint",
        "words",
        "score",
        "n_tokens",
        "token_ids",
        "day",
        "with.dot",
        "with space",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def shuffled_prose(seed: int, n_words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(PROSE.split(), k=n_words))


def make_documents_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build a table from `(doc_id, text, lang, source, n_chars)` rows. Missing fields are null."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows)).repartition(3)


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents_df(spark, enumerate(texts))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("own")))


def assert_input_columns_preserved(
    result_df: DataFrame, *replaced_columns: str
) -> None:
    """Assert that each input column appears once and only `replaced_columns` were overwritten."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first().asDict()
    assert {name for name in CLASHING_COLUMNS if row[name] != "own"} == set(
        replaced_columns
    )


def uses_python_udf(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InArrow|InPandas", plan))
