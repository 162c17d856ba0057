"""Small reshaping helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, xxhash64


def as_list(names: str | Sequence[str]) -> list[str]:
    """Convert a column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are not parsed as field access."""
    return col("`" + name.replace("`", "``") + "`")


def row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark cannot hash."""
    return xxhash64(
        *(
            named(name)
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_rows(df: DataFrame, rows: Iterable[Mapping[str, Column]]) -> DataFrame:
    """Evaluate several rows of aggregates in one pass. Every row is returned even if ``df`` is empty."""
    structs = [
        struct(*(expr.alias(name) for name, expr in row.items())) for row in rows
    ]
    return df.agg(array(*structs).alias("_rows")).select(inline("_rows"))


def unpivot_row(
    df: DataFrame, name: str, value: str, data_type: str, prefix: str = ""
) -> DataFrame:
    """Unpivot a single-row DataFrame into one (name, value) row per column."""
    pairs = [
        struct(
            lit(prefix + column).alias(name),
            col(f"`{column}`").cast(data_type).alias(value),
        )
        for column in df.columns
    ]
    return df.select(inline(array(*pairs)))
