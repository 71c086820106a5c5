import tempfile

import numpy as np
import pytest
from corpora import documents, texts
from hypothesis import given, settings
from hypothesis import strategies as st
from test_packing import plain

from playlens.llm import token_blocks as blocks
from playlens.llm.tokens import tokenizer_path

TOKENIZER = "byte_bpe_50k.json"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=2100))
def test_blocks_give_back_their_ids(ids):
    coded = blocks.encode_blocks(np.array(ids, "<u4"))
    assert [x for b in coded for x in blocks.decode_block(b).tolist()] == ids


def test_few_large_ids_do_not_widen_a_block():
    ids = np.arange(blocks.BLOCK, dtype="<u4") % 16
    plain_size = len(blocks.encode_blocks(ids)[0])
    ids[5] = 4_000_000_000
    assert len(blocks.encode_blocks(ids)[0]) == plain_size + 6


def test_shards_hold_all_documents_in_order(spark, tmp_path):
    rows = texts()
    blocks.write_tokens(documents(spark, rows).repartition(5), f"{tmp_path}/t", tokenizer_path(TOKENIZER), 2)
    found = sorted(blocks.read_tokens(spark, f"{tmp_path}/t").collect())
    encode, at = plain(TOKENIZER), 0
    assert [r.doc_id for r in found] == list(range(len(rows)))
    for r in found:
        ids = encode(rows[r.doc_id]) + [2]
        assert r.start == at and np.frombuffer(r.ids, "<u4").tolist() == ids
        at += len(ids)
    uri = spark.read.parquet(f"{tmp_path}/t/shards").orderBy("part").first().uri
    shard = blocks.ShardReader(uri)
    assert shard.read(3, 9).tolist() == shard.read(0, 20).tolist()[3:9]


def test_null_and_repeated_ids_empty_table_and_foreign_file(spark, tmp_path):
    docs = spark.createDataFrame([(3, "b"), (None, "x"), (3, "a"), (-1, None)], "doc_id long, text string").selectExpr("*", "1 as id")
    blocks.write_tokens(docs, f"{tmp_path}/n", tokenizer_path(TOKENIZER), 2)
    found = sorted(blocks.read_tokens(spark, f"{tmp_path}/n").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, -1, 3, 3]
    blocks.write_tokens(documents(spark, []), f"{tmp_path}/e", tokenizer_path(TOKENIZER), 2)
    assert blocks.read_tokens(spark, f"{tmp_path}/e").count() == 0
    with tempfile.NamedTemporaryFile(dir=tmp_path) as other:
        other.write(b"x" * 100)
        other.flush()
        with pytest.raises(ValueError):
            blocks.ShardReader(other.name)
