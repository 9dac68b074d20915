"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.session import create_small_df

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "anchor block component_id counts cut digest document draw fingerprint ids index kept label length offset piece "
    "prefix row runs score sequence_id size start verdict"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\tWORDS\n",
    "it's 'll''d I'M don't\n\n\n x y   z \x1c\x85 ",
    "Éé ß İ 漢字かな 😀👍🏽 é ١٢٣ 12,5% \x00 \\n <|endoftext|> #*$%&|<>",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words separated by spaces and occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(chr(ord("a") + int(digit)) for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice(" " * 14 + "\n") for word in words)[:-1]


def make_edge_case_rows() -> Rows:
    """Return rows covering the edge-case texts, a very long text, a duplicate row, a duplicate text and a null ID."""
    duplicate = (50, generate_text(1, 80))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (40, generate_text(0, 150_000)),
        duplicate,
        duplicate,
        (51, duplicate[1]),
        (None, generate_text(2, 80)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    """Create a repartitioned ``(doc_id, text)`` DataFrame with extra columns that collide with internal names."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string").repartition(
            num_partitions
        )
    )


def read_document_rows(data_dir: str) -> Rows:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql).fetchall()
