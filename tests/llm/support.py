"""Small test corpora and brute-force reference implementations. All text here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sql_checks import load_sql
from tests.support import rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "band class_key digest document document_key draw fingerprint id kept label line lines measures metadata"
    " position queue rank rest row row_id score shard size spans start tag target odd.name"
).split()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words, so that different seeds share no word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


LONG_TEXT = "\n".join(" ".join(generate_words(line, 200)) for line in range(-300, 0))

# Null and duplicate IDs, duplicate rows, null and blank text, special characters, and two 60,000-word documents that
# differ only at the end.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (4, "one"),
    (4, "same id, other text"),
    (5, "ONE"),
    (None, "no id at all on this row"),
    (None, "one"),
    (None, None),
    (-6, "É é \U0001f600 \x00 日本語 end\n\n\r\n"),
    (7, LONG_TEXT + " left"),
    (2**62, LONG_TEXT + " right"),
]


def corpus(
    spark: SparkSession, records: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from tuples of its leading columns, adding extra columns with conflicting names."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, record)) for record in records],
        DOCUMENT_SCHEMA,
    )
    docs_df = spark.createDataFrame(table).repartition(partitions, "doc_id")
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def shingle_set(tokens: Sequence[str]) -> set[tuple[str, ...]]:
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}


def brute_force_components(sets: Sequence[set], threshold_percent: int) -> list[int]:
    """Label each set with the lowest index in its connected component, using all-pairs Jaccard similarity."""
    component_ids = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (
            component_ids[i] != component_ids[j]
            and left
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return component_ids


def sort_records(records: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls last, matching the order returned by ``rows``."""
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def run_corpus_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the documents and labels tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for table_name in ("documents", "labels"):
            conn.read_parquet(str(data_dir / f"{table_name}.parquet")).create_view(
                table_name
            )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: Path, query_name: str) -> None:
    expected = run_corpus_sql(data_dir, load_sql(query_name))
    assert result_df.columns == expected.column_names
    assert rows(result_df) == rows(expected)
