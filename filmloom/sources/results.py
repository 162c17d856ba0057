"""Read and write ordered CSV results that round-trip losslessly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    split,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from filmloom.functions.text import ColumnOrName
from filmloom.sources import files

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
# Multiline CSV files are not splittable, so cap their size to keep read tasks short.
ROWS_PER_FILE = 250_000
PART_FILE_PATTERN = r"^part-(\d+)-.*c(\d+)\.csv"


def write_csv(
    df: DataFrame,
    folder: str,
    order_by: Sequence[ColumnOrName] = (),
    decimal_places: Mapping[str, int] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    single_file: bool = False,
) -> None:
    """Overwrite the folder with ``df`` as CSV, sorted by ``order_by`` and then rounded to ``decimal_places``.

    Rows are sorted in parallel, and file names follow the sort order. With ``single_file``, one task
    writes all rows. Array columns are serialized as JSON.
    """
    if order_by:
        df = df.orderBy(*order_by)
    if single_file:
        df, rows_per_file = df.coalesce(1), 0
    rounded_cols = {
        name: col(name).cast(f"decimal(38, {scale})")
        for name, scale in (decimal_places or {}).items()
    }
    json_cols = {
        name: to_json(name)
        for name, data_type in df.dtypes
        if data_type.startswith("array")
    }
    writer = df.withColumns(rounded_cols | json_cols).write.mode("overwrite")
    writer.options(
        maxRecordsPerFile=rows_per_file, **CSV_OPTIONS, **files.COMMIT_MARKER_OPTIONS
    ).csv(folder)


def read_csv(
    spark: SparkSession, folder: str | list[str], schema: str | StructType
) -> DataFrame:
    """Read all CSV files of a result. Only empty fields become null, and malformed records raise an error."""
    return (
        spark.read.schema(schema)
        .options(multiLine=True, mode="FAILFAST", **CSV_OPTIONS)
        .csv(folder)
    )


def read_csv_numbered(
    spark: SparkSession, folder: str, schema: str | StructType, row_number_col: str
) -> DataFrame:
    """Read a result with ``read_csv`` and add a 1-based row number, in write order, as ``row_number_col``.

    Each file's rows are numbered in parallel; only the per-file row counts are shuffled to a single partition.
    """
    df = read_csv(spark, folder, schema)
    file_name = col("_metadata.file_name")
    file_key = struct(
        *(
            regexp_extract(file_name, PART_FILE_PATTERN, n).cast("long").alias(f"n{n}")
            for n in (1, 2)
        )
    )
    keyed_df = df.select("*", file_key.alias("_file"))

    cumulative_window = Window.orderBy("_file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = (
        keyed_df.groupBy("_file")
        .count()
        .select(
            "_file",
            (F.sum("count").over(cumulative_window) - col("count")).alias("_offset"),
        )
    )
    file_row_number = row_number().over(
        Window.partitionBy("_file").orderBy("_position")
    )
    return (
        keyed_df.withColumn("_position", monotonically_increasing_id())
        .withColumn("_in_file", file_row_number)
        .join(offsets, "_file")
        .select((col("_offset") + col("_in_file")).alias(row_number_col), *df.columns)
    )


def count_records(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Count the records of several results in one scan, returning each folder's base name and ``n_rows``."""
    reader = spark.read.schema("first string").options(
        **(CSV_OPTIONS | {"header": False}), multiLine=True
    )
    file_counts = (
        reader.csv(list(folders))
        .groupBy(col("_metadata.file_path").alias("path"))
        .count()
    )
    result_name = element_at(split("path", "/"), -2).alias("result_name")
    return file_counts.groupBy(result_name).agg(F.sum(col("count") - 1).alias("n_rows"))
