"""Line deduplication: remove lines that repeat an earlier line, up to a few edits.

Two lines within ``t`` edits share one of ``t + 1`` segments of the shorter one
at nearly the same place. Every line is filed under its own segments and looks
up the substrings that could be a segment of a line as long or a little shorter.
Where many lines share a segment, the edits of near copies lie in what is left of
them, so these remainders are compared in the same way, until the groups are small.
Then only lines whose remainders are within the limit meet. All lines that meet are
verified with a banded bit-parallel edit distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import components
from logweave.llm.storage import stored

SHORTEST = 20               # characters; shorter lines are alike by chance and are left alone
BROADCAST_ROWS = 500_000    # of 16-byte line ids
HOT = 200                   # lines under one key from which their remainders are divided; from a tenth of it, remainders are compared
SAMPLE = 50                 # remainders of a group that its segments are chosen from


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and length of each of ``edits + 1`` segments of a line."""
    cuts = [k * length // (edits + 1) for k in range(edits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def own_keys(line: str, edits: int) -> list[int]:
    """What a line is filed under: its length, and each segment with its number."""
    return [xxhash.xxh64_intdigest(line[a:a + n], len(line) << 8 | k) for k, (a, n) in enumerate(segments(len(line), edits))]


def shifts(cuts: list[tuple[int, int]], less: int, edits: int) -> Iterator[tuple[int, int, int]]:
    """Number, start and length of each substring that could be a segment of a line ``less`` characters shorter.

    If the first ``k`` segments each took an edit, segment ``k`` has moved by at
    most ``k`` places from the start, and likewise counted from the end.
    """
    for k, (a, n) in enumerate(cuts):
        for at in range(max(0, a - k, a + less - (edits - k)), min(a + k, a + less + (edits - k)) + 1):
            yield k, at, n


def sought_keys(line: str, edits: int) -> list[int]:
    """The keys, besides its own, of lines of equal length or up to ``edits`` shorter that this line may be a copy of."""
    found = []
    for less in range(edits + 1):
        cuts = segments(len(line) - less, edits)
        found += [xxhash.xxh64_intdigest(line[at:at + n], len(line) - less << 8 | k)
                  for k, at, n in shifts(cuts, less, edits) if less or at != cuts[k][0]]
    return found


def parity(line: str) -> int:
    """Which of 64 classes of characters occur an odd number of times; an edit changes two bits at most."""
    classes = np.bincount(np.frombuffer(line.encode("utf-32-le", "surrogatepass"), "<u4") & 63, minlength=64)
    return int(np.packbits(classes.astype(np.uint8) & 1, bitorder="little").view("<i8")[0])


def within(a: str, b: str, edits: int) -> bool:
    """Whether ``a`` becomes ``b`` by at most ``edits`` insertions, deletions and substitutions.

    Keeps only the band of cells around the diagonal, as bits that say where
    the distance rises or falls from one row to the next.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > edits:
        return False
    width = 2 * edits + 1
    band, lowest = (1 << width) - 1, 1 << 2 * edits
    places: dict[str, int] = {}
    for k, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << k + edits       # row 0 of the first band is bit ``edits``
    rises, falls, distance = band & ~((1 << edits) - 1), 0, edits
    for column, c in enumerate(b):
        same = places.get(c, 0) >> column & band
        level = (((same & rises) + rises) ^ rises | same | falls) & band
        right_up, right_down = falls | ~(level | rises) & band, level & rises
        row = column + edits                # of ``a``, at the band's lower edge
        if row < len(a):
            distance += not level & lowest
        else:                               # the edge has left the table: go along its last row
            last = lowest >> row - len(a) + 1
            distance += bool(right_up & last) - bool(right_down & last)
        rises, falls = right_down | ~(level >> 1 | right_up) & band, level >> 1 & right_up
    return distance <= edits


def _places(docs: DataFrame, id_col: str, text_col: str, shortest: int) -> DataFrame:
    """One row per line to judge: ``id``, ``line_no`` and ``line_id``, a digest. Lines need a character that is no white space if they may be short."""
    return docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "line")) \
        .where(F.length("line") >= shortest if shortest > 1 else (F.length("line") >= SHORTEST) | F.col("line").rlike(r"\S")).select("id", "line_no", F.unhex(F.md5("line")).alias("line_id"))


def _lines(docs: DataFrame, text_col: str, edits: int, shortest: int) -> DataFrame:
    """One row per different line to judge: ``line_id`` (a short digest), ``parity`` and keys."""
    signed = lambda keys: np.array(keys, "<u8").view("<i8")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                lines = {x for text in batch.column(0).slice(at, 200) if text.is_valid for x in text.as_py().split("\n") if len(x) >= shortest}
                yield pa.RecordBatch.from_arrays([
                    pa.array([hashlib.md5(x.encode()).digest() for x in lines], pa.binary()),
                    pa.array([parity(x) for x in lines], pa.int64()),
                    pa.array([signed(own_keys(x, edits)) for x in lines], pa.list_(pa.int64())),
                    pa.array([signed(sought_keys(x, edits)) for x in lines], pa.list_(pa.int64()))], ["digest", "parity", "own", "sought"])

    return docs.select(text_col).mapInArrow(of_batches, "digest binary, parity long, own array<long>, sought array<long>") \
        .select(F.xxhash64("digest").alias("line_id"), "parity", "own", "sought").dropDuplicates(["line_id", "parity"])


def _texts(docs: DataFrame, text_col: str, ids: DataFrame) -> DataFrame:
    """``line_id``, ``digest`` and ``line`` of the lines with the given short digests."""
    few = ids.count() <= BROADCAST_ROWS
    return stored(docs.select(F.explode(F.split(text_col, "\n")).alias("line"))
                  .withColumn("digest", F.unhex(F.md5("line"))).withColumn("line_id", F.xxhash64("digest"))
                  .join(F.broadcast(ids) if few else ids, "line_id", "left_semi").dropDuplicates(["digest"]), "line-texts")


def _remainders(rows: DataFrame, edits: int) -> DataFrame:
    """File and look up each ``rest`` under the segments ``cuts`` of its group, and cut the segment out.

    ``key`` is the group and ``size`` the length of what is filed there. Without
    ``cuts`` the segments are of equal length.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                out = []
                for r in batch.slice(at, 200).to_pylist():
                    rest, size = r["rest"], r["size"]
                    sizes = [size] if size is not None else [len(rest)] if r["filed"] else range(len(rest) - edits, len(rest) + 1)
                    for m in sizes:
                        edges = r["cuts"] and [0, *r["cuts"], m]
                        cuts = [(a, b - a) for a, b in zip(edges, edges[1:])] if edges else segments(m, edits)
                        less = len(rest) - m
                        for k, p, n in ((k, a, n) for k, (a, n) in enumerate(cuts)) if r["filed"] else shifts(cuts, less, edits):
                            seed = m << 8 | k if r["key"] is None else xxhash.xxh64_intdigest(r["key"].to_bytes(8, "little", signed=True), k)
                            key = xxhash.xxh64_intdigest(rest[p:p + n], seed)
                            out.append((r["line_id"], r["parity"], r["filed"], key - (1 << 64) if key >> 63 else key, rest[:p] + rest[p + n:], m - n))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, kinds)], names)

    names, kinds = ["line_id", "parity", "filed", "key", "rest", "size"], [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.string(), pa.int32()]
    return rows.select(*names, "cuts").mapInArrow(of_batches, "line_id long, parity long, filed boolean, key long, rest string, size int")


def _group_shapes(members: DataFrame, hot: DataFrame, edits: int) -> DataFrame:
    """How the lines of each hot group differ, judged by a sample of them.

    ``cuts`` is where the group's segments begin, so that each has places in which
    the lines differ. If they differ in ``edits`` places or fewer, it is null; those
    places are in ``varied``, and ``base`` is one of the lines.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, rests in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                varied = [at for at, found in enumerate(zip(*rests)) if len(set(found)) > 1]
                cuts = [int(part[0]) for part in np.array_split(varied, edits + 1)[1:]] if len(varied) > edits else None
                rows.append((key, cuts, varied if cuts is None else [], rests[0]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, kinds)], ["key", "cuts", "varied", "base"])

    kinds = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.string()]
    sample = members.where("filed").join(hot, "key").where(F.pmod(F.xxhash64("line_id", "key"), F.col("count")) < SAMPLE)
    return stored(sample.groupBy("key").agg(F.collect_list("rest").alias("rests"))
                  .mapInArrow(of_batches, "key long, cuts array<int>, varied array<int>, base string"), "group-shapes")


def _meeting_alike(members: DataFrame, shapes: DataFrame, edits: int) -> DataFrame:
    """Pairs in groups whose lines, or nearly all of them, differ in ``edits`` places or fewer.

    Lines that equal each other in all other places are within the limit, so each is
    paired with the first of them only, which puts them in one class. The few that
    differ elsewhere are compared with all.
    """
    hidden = lambda text: F.aggregate("varied", text, lambda t, at: F.overlay(t, F.lit("\0"), at + 1, F.lit(1)))
    same = F.col("filed") & (F.length("rest") == F.length("base")) & (hidden(F.col("rest")) == hidden(F.col("base")))
    marked = stored(members.join(shapes, "key", "left").where("cuts IS NULL")
                    .select("key", "line_id", "parity", "filed", F.coalesce(same, F.lit(False)).alias("same")), "alike-lines")
    alike, looking = marked.where("same"), marked.where("NOT filed")
    odd = looking.join(alike.select("key", "line_id"), ["key", "line_id"], "left_anti")
    first = alike.groupBy("key").agg(F.min("line_id").alias("a"))
    return alike.join(first, "key").where("a != line_id").select("a", F.col("line_id").alias("b")) \
        .union(_meeting(marked.where("filed AND NOT same"), looking, edits)).union(_meeting(alike, odd, edits))


def _meeting(filed: DataFrame, looking: DataFrame, edits: int, also: Column | None = None) -> DataFrame:
    """Pairs of different lines under one key whose parities allow ``edits`` edits; ``also`` is a further condition on ``x`` filed and ``y`` looking."""
    near = F.bit_count(F.col("x.parity").bitwiseXOR(F.col("y.parity"))) <= 2 * edits
    near &= F.col("x.line_id") != F.col("y.line_id")
    return filed.alias("x").join(looking.alias("y"), "key").where(near if also is None else near & also) \
        .select(F.least("x.line_id", "y.line_id").alias("a"), F.greatest("x.line_id", "y.line_id").alias("b"))


def _meeting_remainders(rows: DataFrame, edits: int) -> DataFrame:
    """Pairs under one key whose remainders are within ``edits`` edits.

    Lines of equal length look each other up; one of the two finds is enough.
    """
    once = (F.length("y.rest") > F.col("y.size")) | (F.col("x.line_id") < F.col("y.line_id"))
    return _meeting(rows.where("filed"), rows.where("NOT filed"), edits, once & (F.levenshtein("x.rest", "y.rest", edits) >= 0))


def _hot_keys(filed: DataFrame, more_than: int) -> DataFrame:
    return stored(filed.groupBy("key").count().where(F.col("count") > more_than), "hot-keys")


def _meeting_in_hot_groups(docs: DataFrame, text_col: str, filed: DataFrame, looking: DataFrame, hot: DataFrame, edits: int) -> DataFrame | None:
    """The pairs under the keys ``hot``, found by comparing what the lines do not share."""
    if hot.isEmpty():
        return None
    of_hot = lambda rows, is_filed: rows.join(hot, "key", "left_semi").select("line_id", "parity").distinct().withColumn("filed", F.lit(is_filed))
    wanted = stored(of_hot(filed, True).union(of_hot(looking, False)), "hot-lines")
    lines = wanted.join(_texts(docs, text_col, wanted.select("line_id").distinct()), "line_id") \
        .select("line_id", "parity", "filed", F.lit(None).cast("long").alias("key"), F.col("line").alias("rest"),
                F.lit(None).cast("int").alias("size"), F.lit(None).cast("array<int>").alias("cuts"))
    members, pairs = stored(_remainders(lines, edits).join(hot, "key", "left_semi"), "hot-members"), None
    while True:
        hot = _hot_keys(members.where("filed"), HOT)
        met = _meeting_remainders(members.join(hot, "key", "left_anti"), edits)
        if hot.isEmpty():
            return stored((pairs.union(met) if pairs else met).distinct(), "hot-pairs")
        members = stored(members.join(hot, "key", "left_semi"), "hot-members")
        shapes = _group_shapes(members, hot, edits)
        met = met.union(_meeting_alike(members, shapes, edits))
        pairs = stored((pairs.union(met) if pairs else met).distinct(), "hot-pairs")
        members = stored(_remainders(members.join(shapes.where("cuts IS NOT NULL").select("key", "cuts"), "key"), edits), "remainders")


def line_links(docs: DataFrame, lines: DataFrame, text_col: str, edits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different lines within ``edits`` edits, each once: enough to join all such lines into classes.

    Of many near copies of one line, not every pair is listed. ``lines`` is from :func:`_lines`. Only short digests are shuffled; the pairs found have whole ones.
    """
    filed = lines.select("line_id", "parity", F.explode("own").alias("key"))
    looking = lines.select("line_id", "parity", F.explode(F.array_distinct("sought")).alias("key"))
    hot = _hot_keys(filed, HOT // 10)
    cold = filed.join(hot, "key", "left_anti")
    met = _meeting(cold, cold, edits, F.col("x.line_id") < F.col("y.line_id")).union(_meeting(cold, looking, edits))
    in_hot = _meeting_in_hot_groups(docs, text_col, filed, looking.union(filed), hot, edits)
    pairs = stored((met.union(in_hot) if in_hot else met).distinct(), "line-pairs")
    texts = _texts(docs, text_col, stored(pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct(), "line-ids"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [within(p.as_py(), q.as_py(), edits) for p, q in zip(batch.column("p"), batch.column("q"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(texts.select(F.col("line_id").alias("a"), F.col("digest").alias("c"), F.col("line").alias("p")), "a") \
        .join(texts.select(F.col("line_id").alias("b"), F.col("digest").alias("d"), F.col("line").alias("q")), "b") \
        .select(F.col("c").alias("a"), F.col("d").alias("b"), "p", "q").mapInArrow(verify, "a binary, b binary")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 2,
                   shortest: int = SHORTEST, exact_from: int = 1) -> DataFrame:
    """The lines to remove from each document, because an earlier document or line has them.

    Lines are what ``\\n`` separates. Those of ``shortest`` characters or more that
    lie within ``edits`` edits are linked, and linked lines form a class; shorter
    ones only with their exact copies, from ``exact_from`` characters on. Of a class
    only the first line stays: the one in the document with the smallest id (null
    ids come last), and there the topmost. A row per document that loses lines:
    ``id`` and ``repeats``, an array in line order of ``line_no`` (from 0),
    ``first_id`` and ``first_line`` (where the class begins), and ``n_lines`` (the
    different lines of the class). Null texts have no lines. Repeated rows of a
    document count as one.
    """
    links = stored(line_links(docs, stored(_lines(docs, text_col, edits, shortest), "lines"), text_col, edits), "line-links")
    classes = stored(components(links).withColumnRenamed("vertex", "line_id"), "line-classes")
    linked = classes.join(classes.groupBy("root").agg(F.count("*").alias("n_lines")), "root")
    placed = _places(docs, id_col, text_col, exact_from).join(linked, "line_id", "left") \
        .select("id", "line_no", F.coalesce("root", "line_id").alias("root"), F.coalesce("n_lines", F.lit(1)).alias("n_lines"))
    first = stored(placed.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "line_no")).alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "first-lines")
    later = ~(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("line_no") == F.col("first.line_no")))
    return placed.join(first, "root").where(later).groupBy("id").agg(F.sort_array(F.collect_set(F.struct(
        "line_no", F.col("first.id").alias("first_id"), F.col("first.line_no").alias("first_line"), "n_lines"))).alias("repeats"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 2) -> DataFrame:
    """``docs`` without the long lines that :func:`repeated_lines` finds; documents that add nothing go.

    A document that loses every judged line stays only if one of its short
    lines is in no document with a smaller id. The other columns stay as they are.
    """
    found = repeated_lines(docs, id_col, text_col, edits, exact_from=SHORTEST).select(F.col("id").alias("__id"), F.col("repeats.line_no").alias("repeats"))
    short = docs.select(F.col(id_col).alias("id"), F.explode(F.split(text_col, "\n")).alias("line")) \
        .where((F.length("line") < SHORTEST) & F.col("line").rlike(r"\S"))
    new = stored(short.groupBy(F.md5("line")).agg(F.min("id").alias("__id")).select("__id").distinct(), "new-short-lines").withColumn("new", F.lit(True))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("__id"), F.col(text_col).alias("text")) \
        .join(found, "__id", "left").join(new, "__id", "left")
    lines = F.split("text", "\n")
    rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeats"))
    text = F.when(F.col("repeats").isNull(), F.col("text")).otherwise(F.array_join(F.transform(rest, lambda k: F.get(lines, k)), "\n"))
    judged = F.exists(F.split("kept", "\n"), lambda x: (F.length(x) >= SHORTEST) & x.rlike(r"\S"))
    return rows.withColumn("kept", text).where(F.col("repeats").isNull() | F.col("new") | judged) \
        .select(*[F.col("kept").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
