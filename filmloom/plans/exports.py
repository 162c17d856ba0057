"""Catalog exports for tools that only read CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from filmloom.plans.workspace import Workspace
from filmloom.sources.results import read_csv_numbered


def result_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the rated feature films to CSV, sorted by descending vote count, and read the export back."""
    ws = Workspace(spark, data_dir, out_dir)
    films = ws.catalog.rated_films(
        details=["primary_title", "start_year", "runtime_minutes", "genres"]
    ).drop("score")
    ws.deliver("rated_films", films, [desc("num_votes"), "tconst"])
    exported = read_csv_numbered(
        spark, ws.result_folder("rated_films"), films.schema, "row_no"
    )
    return exported.select("tconst", "row_no", *films.columns[1:])
