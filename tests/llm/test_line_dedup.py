import random

import pytest
from pyspark.sql import functions as F

from logweave.llm import line_dedup
from tests.llm.rows import DOCS, ODD_TEXTS, documents, prose


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, n):
    for _ in range(n):
        at = rng.randrange(len(line))
        line = line[:at] + rng.choice(("", "x", "é" + line[at])) + line[at + 1:]
    return line


def texts(edits):
    rng = random.Random(edits)
    pool = [prose(s, 8) for s in range(40)] + ["x" * 19, "x" * 20, "x" * 21, "x" * 22]
    out = [*ODD_TEXTS, "line\r\n" * 3]
    for _ in range(60):
        out.append("\n".join(edited(rng, line, rng.choice((0, 0, 1, edits, edits + 2))) for line in rng.choices(pool, k=rng.randrange(1, 6))))
    return out


def expected(rows, edits):
    """Class and class size of every repeated line by comparing all pairs; short lines only equal their copies."""
    places = [(i, n, x) for i, t in enumerate(rows) if t is not None for n, x in enumerate(t.split("\n"))
              if len(x) >= 20 or x.strip(" \t\x0b\f\r")]
    lines = sorted({x for _, _, x in places})
    near = {x: [y for y in lines if x != y and len(x) >= 20 <= len(y) and abs(len(x) - len(y)) <= edits and distance(x, y) <= edits] for x in lines}
    removed, root, size = {}, {}, {}
    for i, n, x in places:
        if x not in root:
            todo = [x]
            while todo:
                if (y := todo.pop()) not in root:
                    root[y] = (i, n)
                    size[i, n] = size.get((i, n), 0) + 1
                    todo += near[y]
        if root[x] != (i, n):
            removed.setdefault(i, []).append((n, *root[x], x))
    return {i: [(n, a, b, size[a, b]) for n, a, b, _ in found] for i, found in removed.items()}


@pytest.mark.parametrize("edits, hot", [(0, 200), (1, 200), (1, 2), (2, 2), (3, 200)])
def test_repeats_equal_a_comparison_of_all_lines(spark, monkeypatch, edits, hot):
    monkeypatch.setattr(line_dedup, "HOT", hot)
    monkeypatch.setattr(line_dedup, "BROADCAST_ROWS", 500_000 if hot > 2 else 0)
    rows = texts(edits)
    docs = documents(spark, rows).withColumn("key", F.lit(1)).withColumn("line_id", F.lit("x"))
    got = {r.id: [tuple(x) for x in r.repeats] for r in line_dedup.repeated_lines(docs, edits=edits).collect()}
    want = expected(rows, edits)
    assert len(want) > 20 and got == want


@pytest.mark.parametrize("edits", [1, 2])
def test_lines_of_one_template_are_not_all_paired(spark, monkeypatch, edits):
    rng, sizes = random.Random(1), {}
    lines = [f"request {rng.randrange(10**12):012} was answered by the second server" for _ in range(1500)]
    lines.append(lines[0].replace("second", "secnd"))

    def counted(df, name, store=line_dedup.stored):
        out = store(df, name)
        sizes[name] = max(sizes.get(name, 0), out.count())
        return out

    monkeypatch.setattr(line_dedup, "stored", counted)
    found = line_dedup.repeated_lines(documents(spark, lines), edits=edits).collect()
    assert [(r.id, r.repeats[0].first_id) for r in found] == [(1500, 0)]
    assert sizes["line-pairs"] < 10 * len(lines)


@pytest.mark.parametrize("varied", [1, 2])
def test_near_copies_are_paired_in_proportion(spark, monkeypatch, varied):
    sizes = {}

    def counted(df, name, store=line_dedup.stored):
        out = store(df, name)
        sizes[name] = sizes.get(name, 0) + out.count()
        return out

    monkeypatch.setattr(line_dedup, "stored", counted)
    letters = [chr(0x4E00 + k) for k in range(1200)]
    lines = [f"the offer {a if varied == 1 else a + letters[-k]} ends on the last day of this month" for k, a in enumerate(letters)]
    lines += ["the offer 一 ends on the last day of that month", "the offer ends on the last day of this month", "the offer 一 ends on the last day of his moon"]
    found, alike = line_dedup.repeated_lines(documents(spark, lines)).collect(), 1202 if varied == 1 else 1200
    assert sorted(r.id for r in found) == list(range(1, alike)) and found[0].repeats[0].n_lines == alike
    assert sizes["line-pairs"] < 8 * len(lines) and sizes["hot-pairs"] < 30 * len(lines)


def test_lines_with_several_words_changed_are_not_paired(spark, monkeypatch):
    """Of 401 made-up versions of a line, two are within two edits; the others share long passages only."""
    rng, sizes, words = random.Random(4), {}, prose(1, 60).split(" ")

    def counted(df, name, store=line_dedup.stored):
        out = store(df, name)
        sizes[name] = out.count()
        return out

    monkeypatch.setattr(line_dedup, "stored", counted)
    lines = []
    for k in range(400):
        changed = set(rng.sample(range(60), 3))
        lines.append(" ".join("".join(rng.choices("aeinorst", k=len(w))) if at in changed else w for at, w in enumerate(words)))
    lines.append(lines[7][:50] + "é" + lines[7][51:-1])
    found = line_dedup.repeated_lines(documents(spark, lines)).collect()
    assert [(r.id, r.repeats[0].first_id) for r in found] == [(400, 7)]
    assert sizes["line-pairs"] < len(lines)


def test_lines_with_another_two_digit_number_are_repeats(spark):
    rows = [f"{prose(1, 8)} in 14 days", f"{prose(1, 8)} in 27 days"]
    assert [r.id for r in line_dedup.repeated_lines(documents(spark, rows)).collect()] == [1]


def test_first_lines_stay_and_emptied_documents_go(spark):
    a, b, c = (prose(s, 12) for s in range(3))
    rows = [f"{a}\nshort\n{b}", None, "", f"{b}\nshort\n{c}\n{c}", f"{a}\n{b}", f"{a}.\n", f"new {c}"]
    docs = documents(spark, rows)
    kept = line_dedup.without_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: rows[0], 1: None, 2: "", 3: f"short\n{c}", 6: rows[6]}


def test_copies_go_with_their_short_lines_but_new_short_lines_stay(spark):
    a, b = prose(1, 12), prose(2, 12)
    rows = [f"{a}\nshort\n{b}", f"{a}\nshort\n{b}", f"{b}\n\nshort", f"{a}\nnew\nshort", "short"]
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(spark, rows)).collect()}
    assert kept == {0: rows[0], 3: "new\nshort", 4: "short"}


def test_lines_of_documents_without_an_id_stay_elsewhere(spark):
    docs = spark.createDataFrame([(None, prose(1, 12)), (1, prose(1, 12)), (2, prose(1, 12))], "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.without_repeated_lines(docs).collect()} == {None, 1}


def test_no_documents(spark):
    assert line_dedup.repeated_lines(spark.createDataFrame([], DOCS)).count() == 0
