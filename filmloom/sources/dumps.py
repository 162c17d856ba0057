"""Read and write TSV catalogue dumps, gzipped or plain, with a header line, no quoting and ``\\N`` for null."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    floor,
    get,
    monotonically_increasing_id,
    split,
    when,
    xxhash64,
)

from filmloom.functions.parsing import parse_cell
from filmloom.functions.text import is_blank, recode
from filmloom.session import clone_session
from filmloom.sources import files
from filmloom.sources.sizes import estimated_bytes, max_split_bytes
from filmloom.sources.tables import Table

NULL_MARKERS = ("", "\\N")
MIN_SPLIT_BYTES = 4 << 20
# ``monotonically_increasing_id`` starts each partition's ids at a multiple of this value.
IDS_PER_PARTITION = 1 << 33
LINES_PER_FILE = 500_000


def find_dump(spark: SparkSession, folder: str, table_name: str) -> list[str]:
    """Return the paths of a table's dump.

    These are files named like ``title_basics-00003.tsv.gz`` or ``title.basics.tsv.gz``, or the table's
    partition of a folder written by ``land_lines``.
    """
    partition_path = files.join(folder, f"table_name={table_name}")
    if files.is_committed(spark, folder) and files.exists(spark, partition_path):
        return [partition_path]
    return files.glob(
        spark, files.join(folder, table_name.replace("_", "[._]") + "*.{tsv,tsv.gz}")
    )


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read text files into a ``value`` column, skipping the header line of each file.

    Plain files are split across tasks. Gzip files are not splittable, so if they are too few or too
    large to load the cluster evenly, their lines are rebalanced before further processing.
    """

    def scan(session: SparkSession) -> DataFrame:
        return session.read.text(paths, lineSep="\n", recursiveFileLookup=True)

    raw_df = scan(spark)
    total_bytes = estimated_bytes(raw_df)
    input_files = raw_df.inputFiles()
    bytes_per_task = min(
        max_split_bytes(spark), total_bytes // spark.sparkContext.defaultParallelism
    )
    split_bytes = max(bytes_per_task, min(max_split_bytes(spark), MIN_SPLIT_BYTES))
    # An open cost equal to the split size limits each task to one file, so a header is always its task's first row.
    scan_conf = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": split_bytes,
        "maxPartitionNum": 2**31 - 1,
    }
    lines = scan(
        clone_session(
            spark,
            {f"spark.sql.files.{name}": value for name, value in scan_conf.items()},
        )
    )
    is_header = (monotonically_increasing_id() % IDS_PER_PARTITION == 0) & (
        col("_metadata.file_block_start") == 0
    )
    data_lines = lines.filter(~is_header)
    needs_rebalance = any(
        path.endswith(".gz") for path in input_files
    ) and total_bytes > bytes_per_task * len(input_files)
    return data_lines.hint("rebalance") if needs_rebalance else data_lines


def _split_cells(lines: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    cell_array = split("value", "\t", len(table.columns) + 1)
    split_df = lines.filter(~is_blank("value")).select(
        *extra_cols, cell_array.alias("cells")
    )
    cells = {name: get("cells", index) for index, name in enumerate(table.columns)}
    return split_df.select(
        *extra_cols,
        *(
            when(~cell.isin(*NULL_MARKERS), cell).alias(name)
            for name, cell in cells.items()
        ),
    )


def _cast_cells(cells: DataFrame, table: Table) -> DataFrame:
    return cells.withColumns(
        {name: parse_cell(name, data_type) for name, data_type in table.columns.items()}
    )


def read_cells(spark: SparkSession, paths: list[str], table: Table) -> DataFrame:
    """Read a dump's declared columns as strings. Empty and missing cells become null; blank lines are skipped."""
    return _split_cells(
        read_lines(spark, paths) if paths else files.empty_table(spark, "value string"),
        table,
    )


def read_dump(spark: SparkSession, paths: list[str], table: Table) -> DataFrame:
    """Read a dump with the table's schema. Malformed, empty or missing cells become null and the row is kept."""
    return _cast_cells(read_cells(spark, paths, table), table)


def parse_logged_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse a table's lines from the raw line log as ``read_dump`` would, keeping each row's ``line_id``."""
    data_lines = lines.filter((col("table_name") == table.name) & (col("line_no") != 1))
    return _cast_cells(
        _split_cells(
            data_lines.withColumnRenamed("line_text", "value"), table, "line_id"
        ),
        table,
    )


def land_lines(
    lines: DataFrame,
    tables: Iterable[Table],
    folder: str,
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Write the raw line log as gzipped dumps of the given tables, overwriting existing dumps.

    Gzip files are not splittable, so large files are written in chunks, each with its own header.
    """
    headers = {table.name: "\t".join(table.columns) for table in tables}
    chunk_id = xxhash64("file_name", floor(col("line_no") / lines_per_file))
    data_lines = lines.filter(
        col("table_name").isin(*headers) & (col("line_no") != 1)
    ).select("table_name", chunk_id.alias("piece"), "line_no", "line_text")
    header_lines = (
        data_lines.select("table_name", "piece")
        .distinct()
        .withColumn("line_text", recode("table_name", headers))
    )
    (
        header_lines.unionByName(data_lines, allowMissingColumns=True)
        .repartition("table_name", "piece")
        .sortWithinPartitions("table_name", "piece", asc_nulls_first("line_no"))
        .drop("line_no")
        .write.mode("overwrite")
        .options(
            compression="gzip",
            maxRecordsPerFile=0,
            partitionOverwriteMode="static",
            **files.COMMIT_MARKER_OPTIONS,
        )
        .partitionBy("table_name", "piece")
        .text(folder)
    )
