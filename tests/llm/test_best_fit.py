import bisect
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from logweave.llm import best_fit, packing
from logweave.llm.byte_tokens import ByteTokenizer
from tests.llm.rows import DOCS, ODD_TEXTS, documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TRICKY = ["Don't  stop.\n\n It's é ́x ok...!? <|endoftext|>, a<|endoftext|>b ", "日本語 です。 👍🏽!\t x", "12,5 3rd \x85 'LL 'll"]


def rooms_left(sizes, length):
    """Best-fit decreasing, one piece after another: the rooms left in all sequences."""
    open_rooms, full = [], 0
    for size in sorted(sizes, reverse=True):
        k = bisect.bisect_left(open_rooms, size)
        room = (open_rooms.pop(k) if k < len(open_rooms) else length) - size
        full += room == 0
        if room:
            bisect.insort(open_rooms, room)
    return [0] * full + open_rooms


def test_placement_equals_placing_one_piece_after_another():
    rng = random.Random(1)
    for _ in range(200):
        length = rng.choice([1, 2, 5, 16, 100, 2048])
        sizes = [rng.randint(1, length if rng.random() < 0.5 else max(1, length // 8)) for _ in range(rng.randrange(400))]
        used, placed = Counter(), Counter()
        for size, low, high, sequence, each, offset in best_fit.placement(Counter(sizes), length):
            assert placed[size] == low
            placed[size] = high
            for k in range(high - low):
                assert used[sequence + k // each] == offset + k % each * size
                used[sequence + k // each] += size
        assert placed == Counter(sizes)
        assert sorted(length - u for u in used.values()) == rooms_left(sizes, length)


def test_the_table_of_places_does_not_grow_with_the_documents():
    few, many = ({k: factor * (3000 // k) + k % 3 for k in range(1, 2049)} for factor in (1, 10**6))
    assert len(best_fit.placement(many, 2048)) < 2 * len(best_fit.placement(few, 2048))


@pytest.mark.parametrize("length, broadcast_rows", [(1, 10**6), (7, 0), (2048, 10**6)])
def test_every_token_has_one_place(spark, monkeypatch, length, broadcast_rows):
    monkeypatch.setattr(best_fit, "BROADCAST_ROWS", broadcast_rows)
    texts = [t for t in [*ODD_TEXTS, *TRICKY, *[prose(s, 90 * s) for s in range(12)]] if length > 1 or len(t or "") < 300]
    docs = documents(spark, texts)
    rows = best_fit.pack_best_fit(docs.union(docs.where("doc_id = 0")).repartition(5), FILE, length).collect()
    tokenizer, filled = Tokenizer.from_file(FILE), {}
    assert sum(r.doc_id == 0 for r in rows) == 2
    for k, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)[:1 if k == 0 else None]
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], text
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == length for r in own[1:])
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= length
    assert len(filled) == len(rooms_left([r.length for r in rows], length))


def test_sequences_can_be_put_together(spark):
    pieces = best_fit.pack_best_fit(documents(spark, [prose(s, 40) for s in range(9)]), FILE, 256)
    made = packing.sequences(pieces, 256).collect()
    assert sum(r.n_tokens for r in made) == sum(r.length for r in pieces.collect())


def test_no_documents(spark):
    assert best_fit.pack_best_fit(spark.createDataFrame([], DOCS), FILE).count() == 0


@pytest.mark.parametrize("plain", [False, True])
def test_ids_equal_those_of_the_general_tokenizer(plain):
    with open(FILE, encoding="utf-8") as f:
        tokenizer = ByteTokenizer(f.read(), plain)
    general = Tokenizer.from_file(FILE)
    general.encode_special_tokens = plain
    for text in [*TRICKY, *ODD_TEXTS[1:], prose(1, 200), " " * 200_000 + "x"]:
        ids = tokenizer.ids(text).tolist()
        assert ids == general.encode(text, add_special_tokens=False).ids
        if plain:
            assert b"".join(tokenizer.pieces[i] for i in ids) == text.encode()
