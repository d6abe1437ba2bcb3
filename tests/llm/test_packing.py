import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logweave.llm import packing
from tests.llm.rows import DOCS, ODD_TEXTS, documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TRICKY = ["Don't stop.  It's é ́x ok...!? <|endoftext|>, <|ENDOFTEXT|> a<|endoftext|>b", "A B\x1cC\x0bD\x0cE\x85F\rG H",
          "ÀÉ.Σ ΟΔΟΣ İstanbul ﬁ. 12,5 3rd x.y. ?! 're .", "word.Word, (word) 'word' word's WORD", "日本語 です。 👍🏽!"]


@pytest.mark.parametrize("length", [1, 7, 2048])
def test_pieces_hold_every_token_once_in_full_sequences(spark, length):
    texts = [*ODD_TEXTS, *TRICKY, *[prose(s, 50 * s) for s in range(12)]]
    texts = [t for t in texts if length > 1 or len(t or "") < 300]
    docs = documents(spark, texts)
    pieces = packing.pack(docs.union(docs.where("doc_id = 0")).repartition(5), FILE, length)
    rows = pieces.collect()
    tokenizer, got = Tokenizer.from_file(FILE), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.sequence_id, r.offset)):
        assert len(r.ids) == 4 * r.length > 0
        if r.doc_id:
            assert r.start == len(got.get(r.doc_id, b"")) // 4
            got[r.doc_id] = got.get(r.doc_id, b"") + bytes(r.ids)
            assert r.doc_tokens == len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids) + 1
    assert sum(r.doc_id == 0 for r in rows) == 2
    for i, text in enumerate(texts[1:], 1):
        assert np.frombuffer(got[i], "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1], text
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert sorted(filled) == list(range(len(filled)))
    assert all(filled[s] == length for s in range(len(filled) - 1))

    made = {r.sequence_id: r for r in packing.sequences(pieces, length).collect()}
    joined = b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)))
    assert b"".join(bytes(made[s].ids)[:4 * made[s].n_tokens] for s in range(len(made))) == joined
    last = made[len(made) - 1]
    assert len(last.ids) == 4 * (last.n_tokens if last.n_tokens.bit_count() == 1 else length)


def test_forgotten_words_and_thin_slices_change_nothing(spark, monkeypatch):
    texts = [prose(s, 100) for s in range(10)]
    with open(FILE, encoding="utf-8") as f:
        tokenizer = packing.WordTokenizer(f.read())
    monkeypatch.setattr(packing, "MOST_WORDS", 5)
    once = tokenizer.ids(pa.array(texts))
    assert once == [tokenizer.ids(pa.array([t]))[0] for t in texts]


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], DOCS), FILE).count() == 0
