"""Pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the output of the previous stage, and the directory of input tables.
Every stage except the last returns the ``documents`` columns and drops all others, regardless of name.
Texts are never truncated, and empty input produces empty output. Each stage summarizes its handling of
nulls and duplicate rows; see the underlying operator for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from filmloom.llm import recipe
from filmloom.llm.decontamination import find_contamination
from filmloom.llm.mixing import build_mixture
from filmloom.llm.quality import score_quality
from filmloom.llm.queries import read_table
from filmloom.llm.simhash import drop_near_duplicates
from filmloom.llm.token_store import write_token_store
from filmloom.sources.scratch import materialize, new_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifiers flag as junk or toxic. Null text is scored as empty,
    duplicate rows get the same result, and all rows are kept if there are no labels.
    """
    return (
        score_quality(docs, read_table(spark, sf_dir, "labels"))
        .filter("keep")
        .select(*recipe.DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest ID in each cluster. Texts with no words form
    a single cluster, and rows with a null ID are kept.
    """
    return drop_near_duplicates(
        docs.select(*recipe.DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from a benchmark item. Null and empty texts are kept."""
    flagged_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~col("contaminated")).select(*recipe.DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target weights. A null language or source forms its own
    leaf in the mixture, and texts with no words are dropped.
    """
    with_domain_df = docs.withColumn("domain", recipe.domain_of(col("source")))
    return build_mixture(
        with_domain_df, recipe.MIXTURE, max_epochs=recipe.MAX_EPOCHS
    ).documents.select(*recipe.DOCUMENT_COLUMNS)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a token store, then read it back and return metadata for each record. Duplicate documents are stored
    once per occurrence, and null text is stored as just the end token ID.
    """
    store_dir = out_dir or new_folder(spark, "tokens")
    store = write_token_store(
        docs, store_dir, recipe.resolve_tokenizer_path(), end_id=recipe.END_ID
    )
    records_df = store.scan(spark).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
    return records_df.withColumn("store", lit(store.folder))


STAGES = [
    ("quality_filter", filter_quality),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read.

    The token store is written to ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    *prep_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in prep_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return materialize(last_stage(spark, docs, sf_dir, out_dir), last_name)
