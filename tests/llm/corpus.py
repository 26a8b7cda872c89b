"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import sort_rows, collect_sorted_rows
from waybill.catalog import load_sql_definition

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
TEXTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    anchor content count digest document draw group id keep_id kept key label lang_pred links n_tokens norm offset
    part position range repeats row row_key score shard size source_size start target text_hash tree weight
    a_ids bucket form n prefix rank runs stop tie
""".split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, rows, schema: str = TEXTS_SCHEMA):
    """Create a DataFrame from tuples via Arrow, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: F.lit(f"my {name}")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def generate_random_text(
    rng: random.Random, num_words: int, syllables: str = "ta re mi so lu ka ne po vi da"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_edge_case_texts() -> list[tuple]:
    """Return (id, text) rows covering nulls, blanks, duplicate rows and ids, non-Latin scripts and very long texts."""
    long_text = generate_random_text(random.Random(9), 60_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "12 34 ... 56"),
        (5, "Two Words"),
        (5, "Two Words"),
        (6, "two\twords "),
        (6, "the same id with another text"),
        (None, "TWO WORDS"),
        (None, "a row that has no id at all"),
        (None, None),
        (-7, "İstanbul ÉCOLE ΟΔΟΣ 東京 駅 😀 é \x00 <|endoftext|>"),
        (2**40, "İstanbul éCOLE ΟΔΟΣ 東京 駅 😀 é \x00 <|endoftext|>"),
        (8, long_text),
        (9, long_text + " coda"),
        (10, "x" * 20_000),
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def min_id_per_component(ids: list, adjacency: list[list[int]]) -> list:
    """Return, for each row, the minimum non-null id in its connected component."""
    min_ids = {}
    for start in range(len(ids)):
        if start not in min_ids:
            visited, stack = {start}, [start]
            while stack:
                unvisited = set(adjacency[stack.pop()]) - visited
                visited |= unvisited
                stack += unvisited
            min_ids |= dict.fromkeys(
                visited,
                min(
                    (ids[row] for row in visited if ids[row] is not None), default=None
                ),
            )
    return [min_ids[row] for row in range(len(ids))]


def assert_query_matches_sql(spark, query, data_dir: str, table_name: str) -> None:
    path = Path(data_dir) / f"{table_name}.parquet"
    connection = duckdb.connect()
    connection.read_parquet(
        str(path / "*.parquet" if path.is_dir() else path)
    ).create_view(table_name)
    expected = connection.sql(load_sql_definition(query))
    result = query(spark, data_dir)
    assert result.columns == expected.columns
    assert collect_sorted_rows(result) == sort_rows(expected.fetchall())
