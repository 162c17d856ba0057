import mmap
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.sql.functions import col, floor

from filmloom.llm import storage
from filmloom.llm.components import PARENT_POINTER_SCHEMA, find_connected_components
from filmloom.llm.frames import with_exclusive_prefix_sum
from filmloom.llm.tasks import coalesce_batches, map_partitions
from filmloom.llm.texts import NOT_SPACE, Texts, iter_text_chunks
from tests.llm.support import reference_connected_components
from tests.support import rows, table


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aB é\n\xa0"), max_size=6))
def test_word_tokenization_matches_regex(texts):
    words = (
        Texts.of(pa.array(["skipped", *texts], pa.string())[1:])
        .lower()
        .words(NOT_SPACE)
    )
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    assert words.counts.tolist() == [len(matches) for matches in expected]
    assert (
        words.array().to_pylist()
        == words.spaced()[0].split(b" ")[:-1]
        == sum(expected, [])
    )


def test_chunking_does_not_split_texts():
    column = pa.array(["ab", None, "cd", "much too long", "e"])
    assert [chunk.sizes.tolist() for chunk in iter_text_chunks(column, 4)] == [
        [2, 0, 2],
        [13],
        [1],
    ]


def test_coalesce_batches_keeps_rows_with_same_key_together():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 1], [1, 2], [2, 3], [4])
    ]
    assert [
        batch["key"].to_pylist() for batch in coalesce_batches(batches, 3, "key")
    ] == [[1] * 5, [2, 2], [3, 4]]


@pytest.mark.parametrize("remote", [False, True])
def test_arrays_round_trip_as_read_only(tmp_path, monkeypatch, remote):
    path = local_path = str(tmp_path / "some.arrays")
    if remote:
        path = f"s3://made-up-bucket{local_path}"
        monkeypatch.setattr(
            storage, "_resolve", lambda _: (fs.LocalFileSystem(), local_path)
        )
    arrays = {
        "grid": np.arange(6, dtype="<u2").reshape(2, 3).T,
        "none": np.zeros(0),
        "flags": np.array([True, False]),
    }
    storage.save_arrays(path, **arrays)
    loaded = storage.map_arrays(path)
    for name, array in arrays.items():
        assert np.array_equal(loaded[name], array) and loaded[name].dtype == array.dtype
        assert not loaded[name].flags.writeable


def test_tasks_memory_map_file_distributed_from_hadoop_only_filesystem(spark, tmp_path):
    filename = storage.make_attempt_filename("some", ".arrays")
    storage.save_arrays(str(tmp_path / filename), values=np.arange(3))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.arrays.link./shared", tmp_path.as_uri()
    )
    path = f"viewfs://arrays/shared/{filename}"
    storage.distribute_files(spark, [path])

    def read_mapped_array(_):
        values = storage.map_arrays(path)["values"]
        yield {
            "total": [int(values.sum())],
            "mapped": [isinstance(values.base, mmap.mmap)],
        }

    assert (
        rows(
            map_partitions(
                spark.range(2, numPartitions=2),
                read_mapped_array,
                "total long, mapped boolean",
            )
        )
        == [(3, True)] * 2
    )


def test_create_folder_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        storage.create_folder(spark, str(tmp_path))


def test_prefix_sum_accumulates_across_chunks(spark):
    df = spark.range(40).withColumn("group", col("id") % 2)
    result = with_exclusive_prefix_sum(
        df, "id", "before", within=["group"], order=["id"], chunk=floor(col("id") / 7)
    )
    assert dict(rows(result, "id", "before")) == {
        n: sum(range(n % 2, n, 2)) for n in range(40)
    }


CHAIN = random.Random(0).sample(range(-200, 200), 400)
GRAPHS = {
    "chain and hub": [
        *zip(CHAIN, CHAIN[1:]),
        *((1500, leaf) for leaf in range(1000, 1400)),
        (500, 501),
        (501, 500),
    ],
    "two hubs that every task joins": [
        (leaf, hub) for leaf in range(10, 100) for hub in (1, 2)
    ],
}


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_connected_components_match_reference_across_partitions(spark, links):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    expected = reference_connected_components(
        {node for link in links for node in link}, links
    )
    actual = rows(
        find_connected_components(table(session, PARENT_POINTER_SCHEMA, links))
    )
    assert sorted(actual) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )
