"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import to_multiset
from trafficlens.functions.columns import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "  two  spaces  and a last one ",
    "It's 1234 o'clock, we'LL see...\n\n\tnext   line\r\n",
    "<s> </s> <unk> <|endoftext|> a<|startoftext|>b <0x41>",
    "naïve café ﬁn ΟΔΟΣ İstanbul e\u0301 \u0301x 日本語のテキスト 👩\u200d👩\u200d👧 \u00a0nbsp\u2003em \x85 \x1c",
    "mark▁ here ▁▁ there ▁",
    "nul\x00byte \x01 x\x01 \ufffd \U00011de0\u088f new\u088fletters",
    "a" * 3_000,
    "ab" * 700 + " " * 70 + "!" * 300,
]


def generate_text(rng: Random, n_words: int) -> str:
    """Generate words from random syllables, so that repeated 5-grams are very unlikely."""
    syllables = "ta re mi so la ne ko bu di fé gö pa".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return ``text`` with up to ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one with a dot in its name."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in (*column_names, "a.b"))
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns from a table's Parquet file as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_equals_sql(
    actual_df: DataFrame, data_dir: str, table: str, query: str
) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query over one table."""
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    cursor = connection.execute(query)
    assert actual_df.columns == [column[0] for column in cursor.description]
    assert to_multiset(actual_df) == to_multiset(cursor.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
