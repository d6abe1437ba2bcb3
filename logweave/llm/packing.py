"""Packing: concatenate tokenised documents and cut them into full training sequences.

The first pass tokenises the documents and counts each partition's tokens. The
prefix sums of these totals give every document its place in one long row of
tokens, which is then cut into windows of fixed length; a document on a boundary
gives a piece to each side.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import accumulate
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.batches import by_size
from logweave.llm.storage import stored

END = 1                     # follows every document
SLICE_BYTES = 8 << 20       # text tokenised at a time
MOST_WORDS = 700_000        # remembered by a Python worker; forgetting costs time only
LATIN = 0x250               # letters below this code point never combine with each other


class WordTokenizer:
    """A tokenizer that remembers the ids of words.

    For tokenizers that never join text across white space and give no ids for
    it, so a text's ids are those of its words. A word of Latin letters goes
    straight to the tokenizer's model, and sentence marks behind it are looked
    up apart from it.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark runs a task per core already
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.letters = {c: self._prepared(chr(c)) for c in range(LATIN)}
        self.folds = self.letters[ord("A")] == self.letters[ord("a")]
        self.direct = all(self._of_letters(w) == self._whole(w) for w in ("word", "Words", "Éclairß", "xqzj"))

    def _prepared(self, letter: str) -> str:
        """What the model gets for a letter within a word; a null character if the word must be taken whole."""
        steps = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        letter = steps[0].normalize_str(letter) if steps[0] else letter
        pieces = [p for p, _ in steps[1].pre_tokenize_str(letter)] if steps[1] else [letter]
        return pieces[0] if len(pieces) == 1 and letter.isalpha() else "\0"

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _of_letters(self, stem: str) -> bytes:
        name = stem.lower() if self.folds and stem.isascii() else stem.translate(self.letters)
        ids = self.known.get(name)
        if ids is None:
            ids = self._whole(stem) if "\0" in name else array("I", [t.id for t in self.tokenizer.model.tokenize(name)]).tobytes()
            self.known[name] = ids
        return ids

    def _word(self, text: str) -> bytes:
        stem = text.rstrip(punctuation)
        if not self.direct or not stem.isalpha() or not stem.isascii() and ord(max(stem)) >= LATIN:
            return self._whole(text)
        rest = text[len(stem):]
        if not rest:
            return self._of_letters(stem)
        if rest not in self.known:
            self.known[rest] = self._whole(rest)
        return self._of_letters(stem) + self.known[rest]

    def ids(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers, with the end mark.

        Every different word is looked up once; the texts' ids are then
        gathered from those of their words in one step.
        """
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        found = [self._word(w) for w in words.dictionary.to_pylist()]
        table, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        word = words.indices.to_numpy()
        size = sizes[word]
        ends = np.concatenate(([0], np.cumsum(size)))
        ids = table[np.repeat((np.cumsum(sizes) - sizes)[word] - ends[:-1], size) + np.arange(ends[-1])]
        cuts = ends[np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))].tolist()
        end = np.array([END], "<u4").tobytes()
        return [ids[a:b].tobytes() + end for a, b in zip(cuts, cuts[1:])]


_TOKENIZERS: dict[str, WordTokenizer] = {}      # kept by a Python worker from task to task


def tokenize(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each row, with its partition and the tokens that precede it there.

    Returns ``id``, ``ids`` (binary, four bytes a token), ``part`` and
    ``before``. A null text is empty; every document ends with token 1.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _TOKENIZERS.get(definition.value) or _TOKENIZERS.setdefault(definition.value, WordTokenizer(definition.value))
        part, before = TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in by_size(whole, "text", SLICE_BYTES):
                ids = tokenizer.ids(batch.column("text"))
                places = list(accumulate((len(x) // 4 for x in ids), initial=before))
                before = places.pop()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(ids, pa.binary()), pa.array([part] * len(ids), pa.int32()), pa.array(places, pa.int64())],
                    ["id", "ids", "part", "before"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .mapInArrow(of_batches, f"id {kind}, ids binary, part int, before long")


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Cut all documents' tokens into sequences of ``length``; only the last can be shorter.

    Returns one row per piece of a document: the id; ``start``, its first
    token's place in the document; ``length``; ``ids`` (binary, little-endian
    unsigned 32-bit numbers); ``doc_tokens``; ``sequence_id``; and ``offset``,
    its place in the sequence. Null and empty texts are a single end mark.
    Repeated rows are packed each. An empty table gives no pieces.

    The tokenised table is stored once, which fixes the documents' order. The
    only thing gathered from it is one total per partition.
    """
    tokens = stored(tokenize(docs, tokenizer_file, id_col, text_col), "tokens")
    size = F.length("ids") / 4
    totals = tokens.groupBy("part").agg(F.max(F.col("before") + size).cast("long").alias("n")).orderBy("part").collect()
    starts = list(zip((r.part for r in totals), accumulate((r.n for r in totals), initial=0)))
    bases = docs.sparkSession.createDataFrame(starts, "part int, base long")
    n, at = F.lit(length), F.col("at")
    placed = tokens.join(F.broadcast(bases), "part") \
        .select("id", "ids", size.cast("long").alias("doc_tokens"), (F.col("base") + F.col("before")).alias("at"))
    first, last = F.floor(at / n), F.floor((at + F.col("doc_tokens") - 1) / n)
    begin = F.greatest(F.col("sequence_id") * n - at, F.lit(0))
    end = F.least((F.col("sequence_id") + 1) * n - at, F.col("doc_tokens"))
    return placed.select("*", F.explode(F.sequence(first, last)).alias("sequence_id")) \
        .select(F.col("id").alias(id_col), begin.alias("start"), (end - begin).alias("length"),
                F.substring("ids", (4 * begin + 1).cast("int"), (4 * (end - begin)).cast("int")).alias("ids"),
                "doc_tokens", "sequence_id", (at + begin - F.col("sequence_id") * n).alias("offset"))


def sequences(pieces: DataFrame, length: int = 2048, padding: int = 0) -> DataFrame:
    """The training sequences made of the pieces: ``sequence_id``, ``ids`` and ``n_tokens`` without padding.

    A sequence shorter than ``length`` is filled up with ``padding``, unless its length is a power of two.
    """
    joined = pieces.groupBy("sequence_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))), lambda p: p["ids"]), "").alias("ids"),
        F.sum("length").alias("n_tokens"))
    whole = F.log2("n_tokens") == F.floor(F.log2("n_tokens"))
    fill = F.repeat(F.lit(padding.to_bytes(4, "little").hex()), F.when(whole, 0).otherwise(length - F.col("n_tokens")).cast("int"))
    return joined.select("sequence_id", F.unhex(F.concat("ids", fill)).alias("ids"), "n_tokens")
