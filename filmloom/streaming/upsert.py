"""Upsert a stream of lookup answers, keeping the latest answer per entity ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, pmod

from filmloom.plans.workspace import Workspace
from filmloom.sources import files
from filmloom.sources.tables import ARTICLE_LINKS
from filmloom.sources.versions import MergeOnReadTable
from filmloom.streaming.outputs import ParquetSink, run_streams
from filmloom.streaming.replay import NO_FILE_AGE_LIMIT, DELIVERY_COLUMN, LogReplayer

CURRENT_ANSWER_SCHEMA = (
    "entity_id string, article string, link_id bigint, n_answers bigint"
)


def merge_answers(answers: DataFrame) -> DataFrame:
    """Merge answers into one ``CURRENT_ANSWER_SCHEMA`` row per entity.

    The answer with the highest ``link_id`` is kept, so the result does not depend on arrival order.
    """
    return answers.groupBy("entity_id").agg(
        max_by("article", "link_id").alias("article"),
        F.max("link_id").alias("link_id"),
        F.sum("n_answers").alias("n_answers"),
    )


def get_answer_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the table of current answers that ``stream_answer_upserts`` maintains in ``folder``."""
    return MergeOnReadTable(
        spark, files.join(folder, "current"), CURRENT_ANSWER_SCHEMA, merge_answers
    )


def upsert_batch(table: MergeOnReadTable, answers: DataFrame, batch: int) -> None:
    """Upsert one batch of answers by entity ID. Replaying a batch is a no-op."""
    table.add(answers.withColumn("n_answers", lit(1).cast("long")), batch)


def stream_answer_upserts(spark: SparkSession, inbox: str, folder: str) -> DataFrame:
    """Upsert new Parquet files from ``inbox`` into the table in ``folder`` and return its contents."""
    table = get_answer_table(spark, folder)
    files.make_folder(spark, inbox)
    answers = (
        spark.readStream.schema(ARTICLE_LINKS.schema)
        .options(recursiveFileLookup=True, **NO_FILE_AGE_LIMIT)
        .parquet(inbox)
    )
    writer = answers.writeStream.foreachBatch(
        lambda batch_df, batch_id: upsert_batch(table, batch_df, batch_id)
    )
    run_streams([ParquetSink(folder, "current").checkpointed(writer)])
    return table.read()


def article_cache_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = 3
) -> DataFrame:
    """Upsert new rows from the stored log into the table of current article answers, in ``deliveries`` batches."""
    ws = Workspace(spark, data_dir, out_dir)
    folder = ws.path("streams", "articles")
    replayer = LogReplayer(spark, folder)
    # The merge is order-independent, so any even partitioning works.
    delivery_id = pmod(F.hash("link_id"), lit(deliveries))
    replayer.prepare(
        ws.source(ARTICLE_LINKS),
        "link_id",
        lambda df: df.withColumn(DELIVERY_COLUMN, delivery_id),
        "parquet",
    )
    for _ in replayer:
        stream_answer_upserts(spark, replayer.inbox, folder)
    return get_answer_table(spark, folder).read()
