"""WARC archives as seekable Zstandard bundles, with an index from record identifiers to their places.

An archive is a folder with ``bundles/*.warc.zst`` and the Parquet table ``index``. Reading one record takes
the bundle's seek table and one frame.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha1,
    sha2,
    struct,
    unhex,
)

from filmloom.llm import storage
from filmloom.llm.frames import first_per_key
from filmloom.llm.seekable import SeekableReader, SeekableWriter
from filmloom.llm.tasks import Columns, map_partitions, split_batches
from filmloom.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    parse_page_record,
    record_id,
)
from filmloom.operators.joins import lookup_join
from filmloom.sources import files
from filmloom.sources.scratch import materialize
from filmloom.sources.sizes import shuffle_partitions

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset int, length int"
)
HEADER_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, "
    "payload_digest string, payload_bytes long, refers_to_record string"
)
ROW_BATCH_SIZE = 256
FRAMES_PER_READ = 8


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in split_batches(batches, ROW_BATCH_SIZE)
        for row in batch.to_pylist()
    )


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    level: int,
) -> Iterator[Columns]:
    pages = _rows(batches)
    for first in pages:
        bundle = storage.make_attempt_filename("pages", ".warc.zst")
        entries = []
        with storage.create(files.join(folder, "bundles", bundle)) as file:
            writer = SeekableWriter(file, frame_bytes, level)
            writer.append(build_warcinfo_record(bundle, date))
            for number, page in enumerate(chain([first], pages)):
                # A response is named after its payload, so a revisit can refer to it without having seen it.
                identifier, refers_to = record_id(page["sha256"]), None
                if page["payload"] is None:
                    identifier, refers_to = (
                        record_id(f"{bundle}/{number}".encode()),
                        identifier,
                    )
                record = build_page_record(identifier, date, page, refers_to)
                frame, offset = writer.append(record)
                place = {
                    "bundle": bundle,
                    "frame": frame,
                    "offset": offset,
                    "length": len(record),
                }
                entries.append(
                    {"record_id": identifier, "page_id": page["page_id"], **place}
                )
                if len(entries) == ROW_BATCH_SIZE:
                    yield _rows_to_columns(entries)
                    entries = []
                if writer.compressed_bytes >= bundle_bytes:
                    break
            writer.finish()
        if entries:
            yield _rows_to_columns(entries)


def _read_entries(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    for bundle, in_bundle in groupby(_rows(batches), itemgetter("bundle")):
        with storage.open_file(files.join(folder, "bundles", bundle)) as file:
            reader = SeekableReader(file)
            for frame, entries in groupby(in_bundle, itemgetter("frame")):
                content = reader.frame(frame)
                spans = (
                    slice(entry["offset"], entry["offset"] + entry["length"])
                    for entry in entries
                )
                yield _rows_to_columns(
                    [parse_page_record(content[span]) for span in spans]
                )


@dataclass(frozen=True)
class Archive:
    """An archive that ``write_archive`` has finished."""

    spark: SparkSession
    folder: str

    @property
    def index(self) -> DataFrame:
        """Per record: its identifier and page, its bundle and frame, and its offset and length within the frame."""
        location = files.join(self.folder, "index")
        if not files.is_committed(self.spark, location):
            raise FileNotFoundError(f"{self.folder} holds no finished archive")
        return self.spark.read.schema(INDEX_SCHEMA).parquet(location)

    def read(
        self, entries: DataFrame | None = None, *, payloads: bool = True
    ) -> DataFrame:
        """The records at the given rows of the index, or all: the ``HEADERS`` and, if wanted, the ``payload``.

        Only the frames that hold them are read, each once. Every response is checked against its digest.
        A revisit has no payload, but the size and digest of the one that it refers to.
        """
        entries = self.index if entries is None else entries
        stretch = floor(col("frame") / FRAMES_PER_READ)
        # Entries are far smaller than their records, so their size must not decide the number of tasks.
        dealt = entries.repartition(shuffle_partitions(self.spark), "bundle", stretch)
        places = dealt.sortWithinPartitions("bundle", "frame", "offset").select(
            "bundle", "frame", "offset", "length"
        )
        reader = partial(
            _read_entries, folder=storage.qualify_path(self.spark, self.folder)
        )
        return map_partitions(
            places,
            reader,
            f"{HEADER_SCHEMA}, payload binary" if payloads else HEADER_SCHEMA,
        )

    def fetch(self, wanted: DataFrame, by: str = "record_id") -> DataFrame:
        """The records whose ``record_id``, or ``page_id``, is in that column of ``wanted``, as far as they exist."""
        return self.read(self.index.join(wanted.select(by).distinct(), by, "left_semi"))

    def pages(self, *, payloads: bool = True) -> DataFrame:
        """All records with revisits resolved: ``refers_to`` is the page of their response, whose payload they get."""
        records = materialize(self.read(payloads=payloads), "warc-records")
        responses = records.filter(col("record_type") == "response")
        shared = ["payload_digest", "payload_bytes", *(["payload"] if payloads else [])]
        targets = responses.select("record_id", "page_id", *shared).toDF(
            "refers_to_record", "refers_to", *shared
        )
        revisits = records.filter(col("record_type") == "revisit").drop(*shared)
        return responses.unionByName(
            lookup_join(revisits, targets, "refers_to_record", "left"),
            allowMissingColumns=True,
        )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """All rows but the first of each payload, without the payload. Storing them gives repeated rows an identity."""
    heads = materialize(
        captures.drop("payload").withColumn("row", monotonically_increasing_id()),
        "warc-heads",
    )
    first_row = F.min(struct(col("page_id").isNull(), "page_id", "url", "row"))["row"]
    repeated = heads.groupBy("sha256").agg(
        first_row.alias("first_row"), count("*").alias("copies")
    )
    repeated = materialize(
        repeated.filter(col("copies") > 1).drop("copies"), "warc-repeated"
    )
    return (
        lookup_join(heads, repeated, "sha256")
        .filter(col("row") != col("first_row"))
        .drop("row", "first_row")
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    key: str = "page_id",
    url: str = "url",
    content: str = "html",
    captured_at: datetime | None = None,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 1 << 30,
    level: int = 3,
) -> Archive:
    """Write one record per row to a new or empty folder. The payload is ``content`` in UTF-8.

    Of rows with equal payloads, the one with the smallest integer ``key`` is stored as a response and the
    others as revisits of it. Null keys come last and ties go by URL; repeated rows are revisits too.
    Null content is an empty payload, a null or empty URL is ``about:blank``, and characters that a URI
    cannot hold are percent-encoded. A record larger than ``frame_bytes`` is a frame of its own. Other
    columns are ignored, and an empty table gives an archive without records.

    Each task keeps one payload per digest before the shuffle, so copies travel only as their headers.
    """
    spark = pages.sparkSession
    folder = storage.create_folder(spark, folder)
    payload = coalesce(col(content).cast("binary"), lit(b""))
    captures = pages.select(
        col(key).cast("long").alias("page_id"),
        col(url).cast("binary").alias("url"),
        unhex(sha2(payload, 256)).alias("sha256"),
        unhex(sha1(payload)).alias("sha1"),
        octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    responses = first_per_key(
        captures, "sha256", [asc_nulls_last("page_id"), asc("url")]
    )
    records = responses.unionByName(_find_revisits(captures), allowMissingColumns=True)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    sizes = {"frame_bytes": frame_bytes, "bundle_bytes": bundle_bytes, "level": level}
    index = map_partitions(
        records,
        partial(_write_bundles, folder=folder, date=date, **sizes),
        INDEX_SCHEMA,
    )
    index.write.options(**files.COMMIT_MARKER_OPTIONS).parquet(
        files.join(folder, "index")
    )
    return Archive(spark, folder)
