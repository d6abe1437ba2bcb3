"""Point identity, collision resolution, text protocol and the stored point table."""

import datetime as dt


from logweave.operators import points as PT
from logweave.plans import point_store
from logweave.sources.points import parse_line_protocol

TIME = dt.datetime(2024, 1, 1, 10, 0, 0, 500000)
SCHEMA = "write_seq bigint, measurement string, time timestamp, tags map<string,string>, fields map<string,bigint>"


def test_protocol_escaping(spark):
    pts = spark.createDataFrame([
        (1, "page", TIME, {"method": "GET", "page": "/a b,c=d"}, {"duration": 12}),
        (2, "page", TIME, {"page": "", "method": "GET"}, {"duration": 12}),
        (3, "my meas,x", TIME, {"a=b": "c"}, {"z": 1, "y": -2}),
    ], SCHEMA)
    lines = {r.write_seq: r.line for r in pts.select("write_seq", PT.line_protocol(pts).alias("line")).collect()}
    assert lines[1] == r"page,method=GET,page=/a\ b\,c\=d duration=12i 1704103200500"
    assert lines[2] == "page,method=GET duration=12i 1704103200500"
    assert lines[3] == r"my\ meas\,x,a\=b=c y=-2i,z=1i 1704103200500"


def test_protocol_round_trip(spark):
    pts = spark.createDataFrame([
        (1, "page", TIME, {"method": "GET", "page": "/ä b,c=d\\x"}, {"duration": 12, "bytes": 7}),
        (2, "jvm", TIME, {"host": "h 1"}, {"gc_count": 3}),
    ], SCHEMA)
    lines = pts.select("write_seq", PT.line_protocol(pts).alias("value"))
    back = {r.write_seq: r for r in parse_line_protocol(lines).collect()}
    for r in pts.collect():
        b = back[r.write_seq]
        assert (b.measurement, b.time, dict(b.tags), dict(b.fields)) == \
            (r.measurement, dt.datetime(2024, 1, 1, 10, 0, 0, 500000), dict(r.tags), dict(r.fields))


def test_latest_points_merges_fields(spark):
    pts = spark.createDataFrame([
        (1, "page", TIME, {"method": "GET", "page": "/a"}, {"duration": 1, "bytes": 10}),
        (2, "page", TIME, {"page": "/a", "method": "GET"}, {"duration": 2}),
        (3, "page", TIME + dt.timedelta(milliseconds=1), {"method": "GET", "page": "/a"}, {"duration": 3}),
        (4, "page", TIME, {"method": "GET", "page": "/A"}, {"duration": 4}),
    ], SCHEMA)
    got = {r.write_seq: dict(r.fields) for r in PT.latest_points(pts).collect()}
    assert got == {2: {"duration": 2, "bytes": 10}, 3: {"duration": 3}, 4: {"duration": 4}}


def test_point_store_merge_is_idempotent(spark, scratch):
    rows = [(i, "page", TIME + dt.timedelta(seconds=i % 5), {"method": "GET", "page": f"/p{i % 3}"},
             {"duration": i}) for i in range(1, 41)]
    pts = spark.createDataFrame(rows, SCHEMA)
    store = f"{scratch}/store"
    batches = point_store.write_seq_batches(pts, 4)
    for i, b in enumerate(batches):
        point_store.merge_point_batch(spark, store, b)
    point_store.merge_point_batch(spark, store, batches[2])
    stored = sorted((r.write_seq, dict(r.fields)["duration"]) for r in point_store.read_store(spark, store).collect())
    expected = sorted((r.write_seq, dict(r.fields)["duration"]) for r in PT.latest_points(pts).collect())
    assert stored == expected
    assert sum(b.count() for b in batches) == 40


def test_send_line_protocol_in_batches(spark, scratch):
    import glob
    import os
    import uuid

    from logweave.sources.points import send_line_protocol
    rows = [(i, "page", TIME, {"method": "GET", "page": f"/p{i}"}, {"duration": i}) for i in range(2500)]
    pts = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = os.path.join(scratch, "sent")
    os.makedirs(out)

    # a stand-in transport: each call writes one file holding the batch
    def send(lines):
        with open(os.path.join(out, uuid.uuid4().hex), "w") as f:
            f.write("\n".join(lines))

    send_line_protocol(pts, send, batch_size=1000)
    batches = [open(p).read().split("\n") for p in glob.glob(os.path.join(out, "*"))]
    assert max(len(b) for b in batches) <= 1000
    assert sum(len(b) for b in batches) == 2500
