import os
from collections import defaultdict

import numpy as np
import pytest
from corpora import documents, texts
from tokenizers import Tokenizer

from playlens.llm import packing
from playlens.llm.tokens import Encoder, tokenizer_path


def plain(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_the_tokenizer(name):
    import pyarrow as pa

    odd = ["a  b", "a   b", " a", "a ", "a  ", "a \n b", "a\n  b", "\n \n", "a\xa0 b", "a\xa0  b", "a\u2003 \u2003b", "x\x1c y",
           "don't  'll", "<|endoftext|> <|startoftext|>", "e\u0301 \u0301e", "\u0130 \u03a3\u03a3"]
    rows = texts() + odd
    encoder, expected = Encoder(tokenizer_path(name)), plain(name)
    for part in (rows, rows[::-1], rows[3:]):
        array = pa.array(["skipped", *part], pa.string())[1:]
        ids, bounds = encoder.encode(array, end=7)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [expected(t) + [7] for t in part]


def checked(rows, limits, expected):
    """Every id in one piece, no limit exceeded, offsets without gaps; returns the sequences' lengths."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for name, ids in expected.items():
        at = 0
        for start, part in sorted(pieces.pop(name)):
            assert start == at and part == ids[at:at + len(part)]
            at += len(part)
        assert at == len(ids)
    assert not pieces
    lengths = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length
            at += length
        assert at <= limits.tokens and len(parts) <= limits.segments
        lengths.append(at)
    return lengths


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(256, 3, 256), packing.Limits(512, 8, 100)])
def test_every_token_is_packed_once_with_little_padding(spark, limits):
    rows = texts(n=200)
    found = packing.pack(documents(spark, rows).repartition(3), tokenizer_path("word_bpe_49k.json"), 1, limits, waiting=50).collect()
    encode = plain("word_bpe_49k.json")
    lengths = checked(found, limits, {i: encode(t) + [1] for i, t in enumerate(rows)})
    padding = sum(limits.tokens - n for n in lengths if n & (n - 1))
    assert padding < 0.02 * sum(lengths)


def test_prompts_bear_no_loss(spark):
    rows = [(i, "prompt word " * (5 * i), "answer " * 30) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, prompt string, text string")
    limits = packing.Limits(400, 10, 64)
    encode = plain("word_bpe_49k.json")
    found = packing.pack(docs, tokenizer_path("word_bpe_49k.json"), 1, limits, prompt_col="prompt").collect()
    checked(found, limits, {i: encode(a) + encode(b) + [1] for i, a, b in rows})
    loss = defaultdict(int)
    for r in found:
        free = len(encode(rows[r.doc_id][1]))
        loss[r.sequence_id] += sum(k >= free for k in range(r.start, r.start + len(r.ids) // 4))
    assert max(loss.values()) <= 64


def test_null_and_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (None, None), (1, ""), (1, "b c")], "doc_id int, text string").selectExpr("*", "1 as ids")
    found = packing.pack(docs, tokenizer_path("word_bpe_49k.json"), 1)
    assert found.schema["doc_id"].dataType.simpleString() == "int" and found.count() >= 4
    assert packing.pack(documents(spark, []), tokenizer_path("word_bpe_49k.json"), 1).count() == 0
    with pytest.raises(ValueError):
        packing.Limits(tokens=0)
