"""Queries that run each operator on a full table in a folder of ``NAME.parquet`` files, using ``recipe`` settings.

Archives, indexes and token files are written to ``out_dir``, which defaults to a new folder under
``spark.checkpoint.dir``.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from filmloom.llm import recipe
from filmloom.llm.decontamination import find_contamination
from filmloom.llm.embedding_dedup import find_near_duplicate_vectors
from filmloom.llm.line_dedup import remove_duplicate_line_runs
from filmloom.llm.lm_scoring import score_corpus
from filmloom.llm.mixing import build_mixture
from filmloom.llm.quality import score_quality
from filmloom.llm.simhash import find_near_duplicate_groups
from filmloom.llm.token_store import write_token_store
from filmloom.llm.url_filter import compile_rules, apply_url_rules
from filmloom.llm.warc import write_archive
from filmloom.sources import files
from filmloom.sources.scratch import new_folder

# Equivalent DuckDB SQL for each query that can be expressed in plain SQL, in a file named after the query.
SQL_FOLDER = Path(__file__).parent / "sql"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``embeddings``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC bundles and read back each page's record metadata."""
    archive = write_archive(
        read_table(spark, data_dir, "pages"), out_dir or new_folder(spark, "archive")
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return archive.pages(payloads=False).select(columns)


def url_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Allow or block each page according to the longest rule matching its URL."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in recipe.URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    index = compile_rules(rules, out_dir or new_folder(spark, "url-rules"))
    return apply_url_rules(read_table(spark, data_dir, "pages"), index).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-view and combined quality and toxicity scores, plus a ``keep`` flag, for each document."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    score_cols = [
        f"{target}_{suffix}"
        for target in ("quality", "toxic")
        for suffix in ("score", "content", "metadata")
    ]
    return scored.select("doc_id", "keep", *score_cols)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a context-mixing model and a unigram baseline, both fit on the training folds."""
    return score_corpus(
        read_table(spark, data_dir, "documents"), recipe.source_to_domain(col("doc_id"))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's group and its number of near duplicates with the same label."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line runs of any length, keeping first occurrences. Return the documents and removed spans."""
    deduplicated = remove_duplicate_line_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_lines=1
    )
    return deduplicated.select("doc_id", "text", "n_lines_removed", "removed_runs")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mixture, with one row for each epoch in which a document is sampled."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "domain", recipe.domain_of(col("source"))
    )
    mixture = build_mixture(docs, recipe.MIXTURE, max_epochs=recipe.MAX_EPOCHS)
    return mixture.documents.select(
        "doc_id", "domain", "lang", "source", "epoch", "draw", "n_tokens"
    )


def token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids, read them back through the index, and return their offsets and checksums."""
    docs = read_table(spark, data_dir, "documents")
    folder = out_dir or new_folder(spark, "tokens")
    store = write_token_store(
        docs, folder, recipe.resolve_tokenizer_path(), end_id=recipe.END_ID
    )
    records = store.fetch(docs).unionByName(store.unindexed(spark))
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the matching item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )
