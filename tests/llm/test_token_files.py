"""Tests for tokenization, grammar compression and token files."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    read_parquet_rows,
    tokenizer_file,
    with_dummy_columns,
)
from vitalsheets.llm.grammar import Grammar, compress
from vitalsheets.llm.queries import token_file_contents
from vitalsheets.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from vitalsheets.llm.tokenizing import TOKEN_ID_DTYPE, encode
from vitalsheets.llm.word_cache import WordCache

FRAGMENTS = [*"aZ1.,'<! \n\t\r\0éΣİж漢́ \u0085 🙂", "  ", "'s", "<|endoftext|>", " the"]


@pytest.mark.parametrize(
    "name, prefix_space",
    [
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
    ],
)
def test_per_word_encoding_matches_full_text_encoding(name, prefix_space):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    if prefix_space:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer_json = tokenizer.to_str()
    rng = np.random.default_rng(0)
    fragment_indices = (rng.integers(len(FRAGMENTS), size=i % 14) for i in range(6000))
    texts = EDGE_CASE_TEXTS + [
        "".join(FRAGMENTS[index] for index in indices) for indices in fragment_indices
    ]
    ids, offsets = encode(tokenizer_json, pa.array(texts), 7)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        e.ids + [7] for e in encodings
    ]


@given(
    st.lists(st.sampled_from([[0], [1], [70_000], [0] * 9, [1, 2, 3] * 4]), min_size=1),
    st.data(),
)
@settings(deadline=None, database=None)
def test_serialized_grammar_expands_any_range_to_original_ids(parts, data):
    ids = np.concatenate(parts)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    grammar = Grammar.from_bytes(compress(ids).to_bytes())
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "a\0", "\0" * 24, "é" * 12, "é" * 13, "b"]))
    )
)
@settings(deadline=None, database=None)
def test_full_cache_may_evict_but_never_returns_wrong_ids(batches):
    cache = WordCache(slots=2, most_ids=40)
    for batch in batches:
        words = pa.array(batch, pa.string())
        for word, start, size in zip(batch, *cache.find(words)):
            assert size == -1 or cache.ids[start : start + size].tolist() == list(
                map(ord, word)
            )
        cache.add(words, [*map(ord, "".join(batch))], np.array([*map(len, batch)], int))


@pytest.mark.parametrize("unit", [[5], list(range(100))])
def test_repetitive_input_compresses_into_nested_rules(unit):
    grammar = compress(np.resize(unit, 100_000))
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 1000


def test_token_files_round_trip_edge_cases_in_order_and_support_range_reads(
    spark, tmp_path
):
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    output_dir = str(tmp_path / "tokens")
    texts = [make_prose(i % 9, i) for i in range(2500)] + EDGE_CASE_TEXTS
    rows = [(-5, "twice"), (-5, "twice"), *enumerate(texts), (None, "last")]
    docs = with_dummy_columns(make_documents(spark, rows), "part", "start", "ids")
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
    }
    with support.settings(spark, spark_conf):
        write_token_files(docs, output_dir, tokenizer_path, 1, shard_tokens=1000)

    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [t or "" for _, t in rows], add_special_tokens=False
    )
    token_stream = []
    results = read_token_files(spark, output_dir).orderBy("start").collect()
    for row, (doc_id, _), encoding in zip(results, rows, encodings, strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (
            doc_id,
            len(token_stream),
            len(encoding) + 1,
        )
        assert np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() == encoding.ids + [1]
        token_stream += encoding.ids + [1]
    segments = (
        read_token_range(spark, output_dir, 17, len(token_stream) - 9)
        .orderBy("start")
        .collect()
    )
    assert len(segments) > 2
    assert (
        np.frombuffer(b"".join(row.ids for row in segments), TOKEN_ID_DTYPE).tolist()
        == token_stream[17:-9]
    )


def test_corpus_query_round_trips_all_documents_through_compressed_files(
    spark, sample, tmp_path
):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_parquet_rows(sample, "documents")
    )
    encodings = tokenizer.encode_batch_fast(
        [text for _, text in docs], add_special_tokens=False
    )
    results = (
        token_file_contents(spark, sample, str(tmp_path / "tokens"))
        .orderBy("start")
        .collect()
    )
    assert [row.ids_crc32 for row in results] == [
        zlib.crc32(np.array(e.ids + [1], TOKEN_ID_DTYPE)) for e in encodings
    ]
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert stored_bytes < 1.6 * sum(row.n_tokens for row in results)


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        make_documents(spark, []), str(tmp_path), tokenizer_file("word_bpe_49k.json"), 1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
