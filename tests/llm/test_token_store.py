import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from lowrank.llm import chunks, queries, token_store
from tests.llm.samples import (
    TextGenerator,
    sort_rows,
    documents,
    read_table_rows,
    with_columns,
    with_edge_case_rows,
)

BYTE_LEVEL_TOKENIZER_FILE = queries.tokenizer_file(queries.BYTE_LEVEL_TOKENIZER)
TOKENIZER_JSON = Path(BYTE_LEVEL_TOKENIZER_FILE).read_text(encoding="utf-8")
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000aZé漢😀1.,!'s<",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(BYTE_LEVEL_TOKENIZER_FILE)


def expected_rows(rows, tokenizer):
    rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0], (row[1] or "").encode())
    )
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    sequences = [[*encoding.ids, 2] for encoding in encodings]
    return [
        (row[0], start, len(ids), ids)
        for row, ids, start in zip(
            rows, sequences, accumulate(map(len, sequences), initial=0)
        )
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6)
)
def test_chunked_tokenization_matches_full_text_tokenization(tokenizer, texts):
    ids = chunks.concat_chunk_ids(
        *token_store._build_chunk_cache(TOKENIZER_JSON).rows_of(
            pa.array(texts, pa.string())
        )
    )
    assert ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(chunks, "CACHE_BYTES", 2000)
    cache = token_store._build_chunk_cache(TOKENIZER_JSON)
    text_gen = TextGenerator(8)
    for text in (text_gen.text(300) for _ in range(20)):
        assert chunks.concat_chunk_ids(
            *cache.rows_of(pa.array([text]))
        ).to_pylist() == [tokenizer.encode(text).ids]


@pytest.mark.parametrize("name", [queries.BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_round_trip_in_doc_id_order(spark, tmp_path, configure, name):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 3)
    text_gen = TextGenerator(9)
    tokenizer_path = queries.tokenizer_file(name)
    rows = with_edge_case_rows(
        [text_gen.text(text_gen.random.randint(1, 80)) for _ in range(60)]
        + [text_gen.text(40_000), "end"]
    )
    token_store.write_token_store(
        with_columns(documents(spark, rows), "part ids start"),
        f"{tmp_path}/ids",
        tokenizer_path,
        2,
    )
    stored = token_store.read_token_store(spark, f"{tmp_path}/ids").collect()
    expected = expected_rows(rows, Tokenizer.from_file(tokenizer_path))
    assert sort_rows(stored) == sort_rows(expected)
    doc_ids_per_file = [
        orc.read_table(path)["doc_id"].to_pylist()
        for path in sorted(tmp_path.glob("ids/*.orc"))
    ]
    assert len(doc_ids_per_file) == 3 and sum(doc_ids_per_file, []) == [
        row[0] for row in expected
    ]


def count_scanned_rows(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_stripes_are_read_in_parallel_and_pruned(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 1)
    docs = spark.range(12_000).selectExpr(
        "10 * id AS doc_id", "concat_ws(' ', id % 97, id % 89, id % 83) AS text"
    )
    token_store.write_token_store(
        docs, f"{tmp_path}/ids", BYTE_LEVEL_TOKENIZER_FILE, 2, stripe_bytes=1 << 14
    )
    (orc_file,) = map(orc.ORCFile, tmp_path.glob("ids/*.orc"))
    assert orc_file.nstripes > 1 and orc_file.row_index_stride == 1000

    stored_df = spark.read.orc(f"{tmp_path}/ids")
    assert count_scanned_rows(stored_df.filter("doc_id = 54320")) <= 1000
    assert (
        sum(
            count_scanned_rows(stored_df.filter(f"doc_id = {missing_id}"))
            for missing_id in range(54_321, 54_326)
        )
        <= 1000
    )
    lookup_df = token_store.read_token_store(spark, f"{tmp_path}/ids").filter(
        "doc_id = 54320"
    )
    assert (
        "EqualTo(doc_id,54320)"
        in lookup_df._jdf.queryExecution().executedPlan().toString()
    )

    configure("spark.sql.files.maxPartitionBytes", orc_file.file_length // 8)
    assert stored_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_empty_table_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    token_store.write_token_store(
        documents(spark, []), f"{tmp_path}/ids", BYTE_LEVEL_TOKENIZER_FILE, 2
    )
    assert token_store.read_token_store(spark, f"{tmp_path}/ids").collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        token_store.write_token_store(
            documents(spark, []), f"{tmp_path}/ids", BYTE_LEVEL_TOKENIZER_FILE, 2
        )


def test_query_matches_tokenizers_library(spark, tables, tokenizer):
    expected = expected_rows(
        read_table_rows(tables, "documents", "doc_id", "text"), tokenizer
    )
    checksum_rows = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in expected
    ]
    assert sort_rows(queries.stored_token_ids(spark, tables).collect()) == sort_rows(
        checksum_rows
    )
