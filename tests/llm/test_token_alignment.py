import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from logweave.llm import token_alignment as A
from tests.llm.rows import DOCS, ODD_TEXTS, documents, prose

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [*ODD_TEXTS, "a ▁ changes on the way back", "one  two\n\nthree <|endoftext|> <s> 日本 👍🏽", *[prose(s, 60 * s) for s in range(8)], prose(3, 180)]


def walked(text, tokenizers):
    """Both tokenizers' ids, the overlapping pairs and the groups of a text, by walking along it."""
    a, names = tokenizers[0].encode(" " + text, add_special_tokens=False), tokenizers[1].encode(text, out_type=str)
    b_ids = tokenizers[1].encode(text)
    a_ends = np.cumsum([len(t) for t in a.tokens]).tolist()         # a letter for every byte
    b_ends = np.cumsum([1 if tokenizers[1].is_byte(i) else len(n.replace("▁", " ").encode()) for i, n in zip(b_ids, names)]).tolist()
    links, groups, i, j = [], [[[], []]], 0, 0
    while i < len(a_ends):
        links.append((a.ids[i], b_ids[j]))
        end = min(a_ends[i], b_ends[j])
        step = a_ends[i] == end, b_ends[j] == end
        if step[0]:
            groups[-1][0].append(a.ids[i])
            i += 1
        if step[1]:
            groups[-1][1].append(b_ids[j])
            j += 1
        if all(step):
            groups.append([[], []])
    return a.ids, b_ids, links, ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups[:-1])


@pytest.mark.parametrize("known_pairs", [A.KNOWN_PAIRS, 20, 0])
def test_scores_equal_a_walk_along_each_text(spark, monkeypatch, known_pairs):
    monkeypatch.setattr(A, "PENDING_PAIRS", 50)
    tokenizers = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    tokenizers[0].encode_special_tokens = True
    aligned = A.stored(A.align(documents(spark, TEXTS).repartition(3), BYTES, PIECES), "aligned")
    got = {r.id: r for r in A.score_alignments(aligned, A.stored(A.pair_counts(aligned), "pairs"), known_pairs).collect()}
    want = {k: walked(t, tokenizers) if t and "▁" not in t else ([], [], [], "") for k, t in enumerate(TEXTS)}
    counts = Counter(link for _, _, links, _ in want.values() for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    for k, (a, b, links, groups) in want.items():
        assert (got[k].n_a, got[k].n_b, got[k].n_links) == (len(a), len(b), len(links)), TEXTS[k]
        assert got[k].n_groups == (groups.count(";") + 1 if groups else 0)
        assert got[k].n_best == sum(counts[x] == best[x[1]] for x in links)
        assert got[k].count_sum == sum(counts[x] for x in links)
    batch = aligned.toArrow().combine_chunks().to_batches()[0]
    assert dict(zip(batch.column("id").to_pylist(), A.group_texts(batch))) == {k: w[3].encode() for k, w in want.items()}


def test_no_documents(spark):
    aligned = A.stored(A.align(spark.createDataFrame([], DOCS), BYTES, PIECES), "aligned")
    assert A.score_alignments(aligned, A.pair_counts(aligned)).count() == 0
