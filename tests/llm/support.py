"""Small test corpora and brute-force reference implementations. All words and texts are synthetic."""

import random
from collections.abc import Iterable
from itertools import product

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from filmloom.llm.queries import SQL_FOLDER
from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [
    "".join(syllables)
    for syllables in product(["ba", "de", "ki", "lo", "mu", "né", "ra", "so"], repeat=3)
]
ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r",
    "x",
    "Two WORDS",
    "ÀÉ İß ǅ 日本語 😀",
    "nul\0in\x1fside\xa0kept\x0bapart\x0c",
]
# Column names that the operators also use internally for temporary columns.
CLASHING_COLUMNS = [
    "id",
    "node",
    "count",
    "rank",
    "key",
    "shard",
    "_salt",
    "_place",
    "_computed",
    "_leaf",
    "_id",
    "_spans",
    "a.b",
]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, ZIPF_WEIGHTS, k=n_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, ...)`` tuples. Omitted columns are null."""
    return table(spark, DOCUMENTS_SCHEMA, list(rows)).repartition(num_partitions)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("theirs") for name in (*CLASHING_COLUMNS, *extra_columns)}
        | {"tags": create_map(lit(1), lit(2))}
    )


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    assert len(set(df.columns)) == len(df.columns)
    assert {
        value
        for row in df.select([f"`{name}`" for name in CLASHING_COLUMNS]).collect()
        for value in row
    } == {"theirs"}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(
            (SQL_FOLDER / f"{query_name}.sql").read_text("utf-8")
        ).to_arrow_table()
