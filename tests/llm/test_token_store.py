import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filmloom.llm import recipe
from filmloom.llm.perfect_hash import PerfectHash
from filmloom.llm.queries import token_files
from filmloom.llm.texts import Texts
from filmloom.llm.token_store import TokenStore, write_token_store
from filmloom.llm.tokenizing import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import rows

FRAGMENTS = [
    *" \n\t\r.,'!1aZé×\xa0\x85\u2003\u3000日😀",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "...",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[recipe.TOKENIZER_NAME, "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = (
        Path(recipe.resolve_tokenizer_path())
        .with_name(request.param)
        .read_text("utf-8")
    )
    return Encoder(tokenizer_json, "<u2"), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(recipe.resolve_tokenizer_path())
    return lambda text, end_id=2: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_tokenization(both_encoders, texts):
    encoder, tokenizer = both_encoders
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    ids, lengths = encoder.encode(Texts.of(pa.array(texts)), 2)
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        [len(doc_tokens) for doc_tokens in expected],
    )


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.arange(count) * 2**40 - 7
    perfect_hash = PerfectHash.of(keys)
    assert (
        sorted(perfect_hash.slots(keys)) == list(range(count))
        and 8 * perfect_hash.words.nbytes < 4 * count + 400
    )


def test_token_files_query_matches_tokenizer_output(spark, tmp_path, encode):
    texts = dict(
        zip(
            range(-300, 10**6, 7),
            [
                *(generate_text(n, n) for n in range(100)),
                *EDGE_CASE_TEXTS,
                generate_text(0, 350_000),
            ],
        )
    )
    with_clashing_columns(documents(spark, texts.items()), "start").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    ids = [np.array(encode(text), "<u4") for text in texts.values()]
    expected = list(
        zip(
            texts,
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            map(zlib.crc32, ids),
        )
    )
    assert sorted(rows(token_files(spark, str(tmp_path)))) == expected


def test_shards_store_raw_token_ids_and_support_key_lookup(spark, out, encode):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = {n * 3: generate_text(n, 20) for n in range(-50, 150)}
    sorted_docs = sorted([*texts.items(), (0, texts[0])]) + [(None, "no key")]
    write_token_store(
        documents(session, sorted_docs[::-1]),
        out,
        recipe.resolve_tokenizer_path(),
        end_id=70_000,
    )
    store = TokenStore.open(out)
    stream = np.concatenate(
        [np.fromfile(f"{out}/shards/{name}", "<u4") for name in store.shards]
    )
    assert len(store.shards) > 1 and stream.tolist() == [
        n for _, text in sorted_docs for n in encode(text, 70_000)
    ]
    for key in range(-200, 500):
        assert (
            store.get(key).tolist() == encode(texts[key], 70_000)
            if key in texts
            else store.get(key) is None
        )
    scanned_rows = sorted(rows(store.scan(session), "start", "doc_id", "ids"))
    assert [key for _, key, _ in scanned_rows] == [
        key for key, _ in sorted_docs
    ] and b"".join(row[2] for row in scanned_rows) == stream.tobytes()
    fetched_df = store.fetch(documents(session, [(0,), (0,), (1,), (None,)]))
    assert rows(fetched_df, "start", "doc_id", "ids") == [
        next(row for row in scanned_rows if row[1] == 0)
    ]
    assert rows(store.unindexed(session), "doc_id") == [(None,), (0,)]


def test_empty_store_returns_no_results(spark, out):
    store = write_token_store(
        documents(spark, []), out, recipe.resolve_tokenizer_path(), end_id=2
    )
    assert (
        store.get(1) is None
        and rows(store.scan(spark)) == rows(store.fetch(documents(spark, [(1,)]))) == []
    )
