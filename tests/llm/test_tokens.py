import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playlens.llm.tokens import Encoder, slices, tokenizer_path

#: Characters that lower-casing, normal forms, white space or special tokens make hard to cut between.
PIECES = [*"aAbIiK.,!'\"-_ \n\t0<>|      ", "İ", "ı", "ß", "̇", "́", "é", "\xa0", " ", "\x85", "中", "🙂", "Σ", "ς", "​", "\x1c", "'s",
          "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_ids_are_those_of_the_plain_call(monkeypatch, name, special_as_text):
    monkeypatch.setattr("playlens.llm.tokens.REMEMBERED", 20_000)  # forgets pieces in between
    rng = random.Random(9)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 25))) for _ in range(20_000)] + ["İ.", "x " * 3000, None]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    plain.encode_special_tokens = special_as_text
    encoder = Encoder(tokenizer_path(name), special_as_text)
    for at in range(0, len(texts), 3000):
        part = texts[at:at + 3000]
        ids, bounds = encoder.encode(pa.array(part), end=7)
        for i, text in enumerate(part):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 7]


def test_no_texts():
    ids, bounds = Encoder(tokenizer_path("word_bpe_49k.json")).encode(pa.array([], pa.string()), end=1)
    assert len(ids) == 0 and bounds.tolist() == [0]


def test_parts_hold_as_much_text_as_asked():
    batch = pa.record_batch({"text": [*["x" * 100] * 50, None]})
    parts = list(slices(batch, "text", 1000))
    assert max(part.num_rows for part in parts) == 10
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
