"""Alignment of two tokenizers: which tokens of one cover the same text as which of the other.

Both tokenizers cut the same bytes. Tokens that overlap belong together, and so
do those that overlap one of them: a group ends where both tokenizers end a
token. Groups are labelled by pointer jumping. Every token points to the token
that overlaps it and reaches farthest to the right; following the pointers of
pointers doubles the distance each time, until all tokens of a group point to
its last one. How often two ids overlap in the whole corpus says how well they
translate into each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.batches import by_size
from logweave.llm.byte_tokens import ByteTokenizer
from logweave.llm.storage import stored

SLICE_BYTES = 256 << 10         # text aligned at a time
KNOWN_PAIRS = 2_000_000         # most frequent id pairs that every Python worker gets, 16 bytes each
PENDING_PAIRS = 1_000_000       # different id pairs that a Python worker counts before it hands them on
A_ENDS, B_ENDS, BOTH_END = 0, 1, 2


class PieceTokenizer:
    """A sentencepiece tokenizer and the bytes of its pieces."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        name, n = self.model.id_to_piece, self.model.get_piece_size()
        self.pieces = [bytes([int(name(k)[3:5], 16)]) if self.model.is_byte(k) else name(k).replace("▁", " ").encode() for k in range(n)]

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1) if texts else []


def group_ends(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every overlap of an A token with a B token, and whether it is the last of its group.

    The sizes are the tokens' bytes; both add up to the same. Returns the number
    of the A token, that of the B token, and the step that follows the overlap.
    """
    n = len(a_sizes)
    a_at, b_at = (np.repeat(np.arange(len(s), dtype=np.int32), s) for s in (a_sizes, b_sizes))     # token of each byte
    a_last, b_last = np.cumsum(a_sizes) - 1, np.cumsum(b_sizes) - 1
    over_a, over_b = b_at[a_last], a_at[b_last]         # the farthest token of the other side that overlaps
    farther = b_last[over_a] > a_last
    reach = np.concatenate((np.where(farther, n + over_a, np.arange(n)), over_b))
    while True:
        jumped = reach[reach]
        if np.array_equal(jumped, reach):
            break
        reach = jumped
    ends = np.zeros(len(a_at), np.bool_)
    ends[a_last] = ends[b_last] = True
    at = np.flatnonzero(ends)                           # an overlap ends where either token does
    a, b = a_at[at], b_at[at]
    group = reach[a]
    step = np.where(at == a_last[a], A_ENDS, B_ENDS).astype(np.uint8)
    step[np.append(group[1:] != group[:-1], True)[:len(group)]] = BOTH_END
    return a, b, step


def overlaps(step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the A and the B token of every overlap, from a text's steps."""
    a, b = np.cumsum(step != B_ENDS), np.cumsum(step != A_ENDS)
    return a - (step != B_ENDS), b - (step != A_ENDS)


_TOKENIZERS: dict[tuple, tuple[ByteTokenizer, PieceTokenizer]] = {}     # kept by a Python worker from task to task


def align(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every text by both tokenizers and group the tokens that cover the same stretch of it.

    ``byte_file`` defines a byte-level tokenizer (A), which gets each text behind
    a space; ``piece_file`` is a sentencepiece model (B) that adds the space
    itself. Returns a row per row: ``row``, a number of its own; ``id``;
    ``a_ids`` and ``b_ids`` (little-endian unsigned, two bytes each if the
    vocabularies allow, else four); and ``steps``, a byte for every overlap of
    two tokens, that says which of them ends there (see :func:`overlaps`).
    Null and empty texts, and those that a tokenizer changes, have no tokens.
    """
    with open(byte_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = tuple(map(hash, files.value))
        if key not in _TOKENIZERS:
            _TOKENIZERS[key] = ByteTokenizer(files.value[0], plain=True), PieceTokenizer(files.value[1])
        tokenizers = _TOKENIZERS[key]
        sizes = [np.fromiter(map(len, t.pieces), np.int64, len(t.pieces)) for t in tokenizers]
        width = id_type(*tokenizers)
        row = TaskContext.get().partitionId() << 33
        for whole in batches:
            for batch in by_size(whole, "text", SLICE_BYTES):
                texts = [t or "" for t in batch.column("text").to_pylist()]
                a = [tokenizers[0].ids(" " + t).tolist() if t else () for t in texts]
                b = tokenizers[1].ids(texts)
                for k, text in enumerate(texts):
                    plain = (" " + text).encode()
                    if not text or any(b"".join([t.pieces[i] for i in x[k]]) != plain for t, x in zip(tokenizers, (a, b))):
                        a[k] = b[k] = ()
                flat = [np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (a, b)]
                steps = group_ends(sizes[0][flat[0]], sizes[1][flat[1]])[2]
                n_a, n_b = (np.cumsum([0, *map(len, x)]) for x in (a, b))
                # a text's last overlap is that of its last A token
                cuts = np.append(0, np.cumsum(steps != B_ENDS))
                cuts = np.searchsorted(cuts, n_a, "left")
                cut = lambda data, at: pa.array([data[p:q].tobytes() for p, q in zip(at, at[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(texts))), batch.column("id"), cut(flat[0].astype(width), n_a), cut(flat[1].astype(width), n_b),
                     cut(steps, cuts)], ["row", "id", "a_ids", "b_ids", "steps"])
                row += len(texts)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(of_batches, f"row long, id {kind}, a_ids binary, b_ids binary, steps binary")


def id_type(*tokenizers) -> str:
    return "<u2" if max(len(t.pieces) for t in tokenizers) <= 1 << 16 else "<u4"


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all overlaps in a batch: the ids as one number (A above B), the step, and the row within the batch."""
    steps = [np.frombuffer(x.as_buffer(), np.uint8) for x in batch.column("steps")]
    count = np.fromiter(map(len, steps), np.int64, len(steps))
    step = np.concatenate([np.zeros(0, np.uint8), *steps])
    sides = [np.concatenate([np.zeros(0, "<u2"), *(np.frombuffer(x.as_buffer(), width) for x in batch.column(c))])
             for c in ("a_ids", "b_ids") for width in [_width(batch)]]
    a, b = overlaps(step)
    return sides[0][a].astype(np.int64) << 32 | sides[1][b], step, np.repeat(np.arange(len(steps)), count)


def _width(batch: pa.RecordBatch) -> str:
    """The ids' type: every A token ends one overlap."""
    for ids, steps in zip(batch.column("a_ids"), batch.column("steps")):
        if n := int(np.count_nonzero(np.frombuffer(steps.as_buffer(), np.uint8) != B_ENDS)):
            return f"<u{len(ids.as_buffer()) // n}"
    return "<u2"


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (part for batch in batches for part in by_size(batch, "steps", SLICE_BYTES))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many overlaps in the corpus hold each pair of ids: ``pair`` (A's id times 2^32 plus B's), ``n``, and ``best``, whether B's id has no more frequent partner."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for batch in _slices(batches):
            pending.append(pa.array(_ids(batch)[0]).value_counts().flatten())
            size += len(pending[-1][0])
            if size > PENDING_PAIRS:
                yield _added(pending)
                pending, size = [], 0
        if pending:
            yield _added(pending)

    counts = aligned.select("a_ids", "b_ids", "steps").mapInArrow(of_batches, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    partners = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    return counts.withColumn("best", F.col("n") == F.max("n").over(partners))


def _added(pending: list) -> pa.RecordBatch:
    table = pa.table([pa.chunked_array([p[k] for p in pending]) for k in (0, 1)], ["pair", "n"]).group_by("pair").aggregate([("n", "sum")])
    return table.select(["pair", "n_sum"]).rename_columns(["pair", "n"]).combine_chunks().to_batches()[0] if len(table) else \
        pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, ["pair", "n"])


def score_alignments(aligned: DataFrame, counts: DataFrame, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """How well each text's overlaps agree with the rest of the corpus.

    Adds to a stored table from :func:`align`: ``n_a``, ``n_b``, ``n_groups``,
    ``n_links`` (overlaps), ``n_best`` (those whose pair is the best for B's id)
    and ``count_sum`` (the pairs' counts, added up over the overlaps).

    The ``known_pairs`` most frequent pairs are sent to all Python workers; the
    rest, which are rare, are looked up by a join.
    """
    frequent = counts.orderBy(F.desc("n"), "pair").limit(known_pairs) if counts.count() > known_pairs else counts
    table = frequent.select("pair", F.when(F.col("best"), F.col("n")).otherwise(-F.col("n")).alias("n")).toArrow().sort_by("pair")
    known = aligned.sparkSession.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("pair", "n")))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, signed = known.value
        for batch in _slices(batches):
            pair, step, row = _ids(batch)
            coded = pa.array(pair).dictionary_encode()
            different, index = coded.dictionary.to_numpy(), coded.indices.to_numpy()
            at = np.minimum(np.searchsorted(pairs, different), max(len(pairs) - 1, 0))
            found = pairs[at] == different if len(pairs) else np.zeros(len(different), np.bool_)
            n = np.where(found, signed[at], 0) if len(pairs) else np.zeros(len(different), np.int64)
            edges = np.searchsorted(row, np.arange(len(batch) + 1))
            total = lambda x: np.diff(np.append(0, np.cumsum(x, dtype=np.int64))[edges])
            rare = np.flatnonzero(~found[index])
            cuts = np.searchsorted(row[rare], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(total(step != B_ENDS)), pa.array(total(step != A_ENDS)), pa.array(total(step == BOTH_END)),
                 pa.array(np.diff(edges)), pa.array(total((n > 0)[index])), pa.array(total(np.abs(n)[index])),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(pair[rare]))], [*batch.schema.names, *names, "rare"])

    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema) + "".join(f", {n} long" for n in names)
    scored = aligned.mapInArrow(of_batches, kinds + ", rare array<long>")
    if frequent is counts:
        return scored.drop("rare")
    scored = stored(scored, "alignment-scores")
    rest = scored.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times")).join(counts, "pair") \
        .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more"))
    return scored.drop("rare").join(rest, "row", "left").withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0))) \
        .withColumn("count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0))).drop("more_best", "more")


def group_texts(batch: pa.RecordBatch) -> list[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: A's ids, then B's, in decimal."""
    _, step, row = _ids(batch)
    width = _width(batch)
    keys, ids, rows, last = [], [], [], []
    group = np.cumsum(step == BOTH_END) - (step == BOTH_END)
    for side, (name, other) in enumerate((("a_ids", B_ENDS), ("b_ids", A_ENDS))):
        ends = step != other                            # one overlap for every token of this side
        own = group[ends]
        keys.append(2 * own + side)
        last.append(np.append(own[1:] != own[:-1], True)[:len(own)])
        rows.append(row[ends])
        ids.append(np.concatenate([np.zeros(0, width), *(np.frombuffer(x.as_buffer(), width) for x in batch.column(name))]))
    marks = np.concatenate([np.where(x, ord("|;"[side]), ord(",")) for side, x in enumerate(last)])
    order = np.argsort(np.concatenate(keys), kind="stable")
    ids, rows, marks = np.concatenate(ids)[order].astype(np.int64), np.concatenate(rows)[order], marks[order]
    digits = max(1, len(str(ids.max(initial=0))))
    text = np.zeros((len(ids), digits + 1), np.uint8)
    for place in range(digits):
        tens = 10 ** (digits - 1 - place)
        text[:, place] = np.where((ids >= tens) | (tens == 1), ids // tens % 10 + ord("0"), 0)
    text[:, digits] = marks
    flat, cuts = text.ravel(), np.searchsorted(rows, np.arange(len(batch) + 1)) * (digits + 1)
    return [flat[p:q][flat[p:q] != 0].tobytes()[:-1] for p, q in zip(cuts, cuts[1:])]
