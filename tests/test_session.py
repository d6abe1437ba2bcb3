"""Session helpers: the shared work folder and materialised intermediates."""

from logweave.session import CHECKPOINT_CONF, fresh_dir, materialize, work_root


def test_work_root_follows_the_session_setting(spark):
    root = spark.conf.get(CHECKPOINT_CONF)
    assert work_root(spark) == root.rstrip("/")
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/job-")


def test_materialize_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice").filter("id % 3 = 0")
    m = materialize(df)
    assert sorted(map(tuple, m.collect())) == sorted(map(tuple, df.collect()))
    plan = m._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" not in plan
