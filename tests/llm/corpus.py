"""Test documents and corpus helpers. All data is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows
from tillhouse.schemas import LONG, TEXT, schema_of
from tillhouse.sources.inputs import create_inline_table

DOCUMENTS_SCHEMA = schema_of(
    doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
)
PAGES_SCHEMA = schema_of(page_id=LONG, url=TEXT, html=TEXT)
BENCHMARK_SCHEMA = schema_of(item_id=LONG, text=TEXT)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "id",
    "salt",
    "uses",
    "count",
    "group",
    "block",
    "kept",
    "n_words",
    "spans",
    "fingerprint",
    "size",
    "shard",
    "slot",
    "start",
    "length",
    "offset",
    "score",
    "host",
    "verdict",
    "licenses",
    "payload",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int,
    n_words: int = 80,
    syllables: Sequence[str] = ("ta", "ri", "mo", "ne", "lu", "ka", "si"),
) -> str:
    """Generate lines of synthetic words with no repeated passages."""
    rng = random.Random(str(seed))
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return "".join(
        word + (".\n" if i % 20 == 19 else " ") for i, word in enumerate(random_words)
    ).strip()


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_ROWS = [
    make_document(-1, None),
    make_document(-2, ""),
    make_document(-3, " \t\r\n\x0b\x0c", None, None),
    make_document(None, generate_text(-4)),
    make_document(None, None, None, None),
    make_document(-5, generate_text(-5)),
    make_document(-5, generate_text(-5)),
    make_document(-5, generate_text(-6), None),
    make_document(-7, "İSTANBUL ΟΔΟΣ é ́x 😀 漢字 no break a\x00b"),
    make_document(-8, "one two"),
    make_document(-9, generate_text(-9, 70_000)),
    make_document(-10, "x" * 50_000),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema=DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that expose name collisions."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        create_inline_table(spark, rows, schema).coalesce(3).select("*", *extra_columns)
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` matches the columns, types and rows of a SQL query over the corpus tables in `data_dir`."""
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(actual, expected)
