"""Stored tables: what jobs leave behind, alone and one after another."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from stockwatch import jobs, schemas
from stockwatch.operators.ids import max_id
from stockwatch.sources.store import TableStore, input_key, warehouse_root
from stockwatch.sources.tables import Tables


@pytest.fixture()
def warehouse(spark, scratch_dir):
    spark.conf.set("spark.stockwatch.warehouse", scratch_dir)
    yield scratch_dir
    spark.conf.unset("spark.stockwatch.warehouse")
    spark.conf.unset(jobs.CONTINUE_CONF)


def _alerts(spark, data_dir, folder):
    store = TableStore(spark, f"{warehouse_root(spark)}/{input_key(data_dir)}/{folder}")
    return store.read("alerts", schemas.struct_type("alerts"))


def test_jobs_in_a_row_lose_no_alerts(spark, data_dir, warehouse):
    spark.conf.set(jobs.CONTINUE_CONF, "true")
    given = Tables(spark, data_dir).alerts.count()
    raised = jobs.daily_health_check(spark, data_dir).count() + jobs.process_changes(spark, data_dir).count()
    jobs.resolve_alerts(spark, data_dir)
    resolved = _alerts(spark, data_dir, "current")
    assert resolved.count() == resolved.select("alert_id").distinct().count() == given + raised
    jobs.purge_latest_alerts(spark, data_dir)
    left = _alerts(spark, data_dir, "current")
    assert left.count() == given + raised - 20 and max_id(left, "alert_id") < max_id(resolved, "alert_id")


def test_seasonal_reviews_compound_on_stored_policies(spark, data_dir, warehouse):
    spark.conf.set(jobs.CONTINUE_CONF, "true")
    total = lambda df: df.agg(F.sum("reorder_point")).first()[0]
    first, second = (total(jobs.seasonal_reorder_update(spark, data_dir)) for _ in range(2))
    assert total(Tables(spark, data_dir).reorder_points) != first != second


def test_each_health_check_adds_its_alerts(spark, data_dir, warehouse):
    first, second = (jobs.daily_health_check(spark, data_dir).collect() for _ in range(2))
    plain = lambda rows: sorted(str(r[:1] + r[2:]) for r in rows)
    assert plain(first) == plain(second) and max(r.alert_id for r in first) < min(r.alert_id for r in second)
    stored = _alerts(spark, data_dir, "daily_health_check")
    assert stored.count() == stored.select("alert_id").distinct().count() == Tables(spark, data_dir).alerts.count() + 2 * len(first)


def test_closing_a_period_equals_its_jobs_in_a_row(spark, data_dir, warehouse):
    spark.conf.set(jobs.CONTINUE_CONF, "true")
    given = Tables(spark, data_dir)
    texts = ["product_id", "alert_type", "severity", "message", "recommended_action", "created_at"]
    steps = [("writes", jobs.process_changes(spark, data_dir), "seq"), ("stock_take", jobs.reconcile_alerts(spark, data_dir), "count_id")]
    jobs.seasonal_reorder_update(spark, data_dir)
    steps.append(("health_check", jobs.daily_health_check(spark, data_dir), None))
    spark.conf.unset(jobs.CONTINUE_CONF)
    steps.append(("given", jobs.resolve_alerts(spark, data_dir), "alert_id"))
    want = sorted(str((step, r[source] if source else None, *[r[c] for c in texts])) for step, df, source in steps for r in df.collect())
    closed = jobs.period_close(spark, data_dir).collect()
    assert sorted(str((r.step, r.source_id, *[r[c] for c in texts])) for r in closed) == want
    ids = {step: [r.alert_id for r in closed if r.step == step] for step in ("given", "writes", "stock_take", "health_check")}
    assert len({r.alert_id for r in closed}) == len(closed) and given.alerts.count() == len(ids["given"])
    for before, after in zip(list(ids.values()), list(ids.values())[1:]):
        assert after and max(before) < min(after)


def test_a_period_is_closed_on_stored_tables(spark, data_dir, warehouse):
    spark.conf.set(jobs.CONTINUE_CONF, "true")
    first, second = (jobs.period_close(spark, data_dir).collect() for _ in range(2))
    assert {r.alert_id for r in first} == {r.alert_id for r in second if r.step == "given"}
    store = TableStore(spark, f"{warehouse_root(spark)}/{input_key(data_dir)}/current")
    for name in ("alerts", "inventory", "transactions"):
        rows, key = store.read(name, schemas.struct_type(name)).distinct(), schemas.PRIMARY_KEYS[name]
        assert rows.count() == rows.select(key).distinct().count() > getattr(Tables(spark, data_dir), name).distinct().count()
    reviewed = store.read("reorder_points", schemas.struct_type("reorder_points")).where("last_review_date = date'2025-02-01'")
    twice = reviewed.alias("r").join(Tables(spark, data_dir).reorder_points.alias("g"), "reorder_id").selectExpr(
        "r.reorder_point as got", "round(round(g.reorder_point * 0.8BD) * 0.8BD) as want").collect()
    assert twice and all(r.got == r.want for r in twice)


def test_rejected_updates_keep_all_columns(spark, data_dir, warehouse):
    jobs.validate_stock_updates(spark, data_dir)
    jobs.process_changes(spark, data_dir)
    root = f"{warehouse_root(spark)}/{input_key(data_dir)}"
    found = [TableStore(spark, f"{root}/{job}").read("quarantine_stock_updates") for job in ("validate_stock_updates", "process_changes")]
    assert {*found[0].columns} == {*found[1].columns} == {*schemas.column_names("stock_updates"), "outcome"}


def test_jobs_run_on_a_cluster_with_a_mounted_warehouse(spark, data_dir, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert jobs.active_alerts(spark, data_dir).count() > 0
    assert jobs.append_receipts(spark, data_dir).count() > 0


def test_a_folder_that_executors_do_not_share_is_noticed(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.commit(replace={"alerts": spark.range(0)})
    with pytest.raises(ValueError):
        store._check_shared(f"{scratch_dir}/_commits")


def test_days_are_replaced_even_by_nothing(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    day = lambda n: dt.date(2025, 1, n)
    rows = lambda *days: spark.createDataFrame([(day(n), n) for n in days], "as_of date, n int")
    store.replace_days("checks", rows(1, 2, 3), "as_of", [day(1), day(2), day(3)])
    assert [r.n for r in store.replace_days("checks", rows(2), "as_of", [day(2), day(3)]).collect()] == [2]
    assert sorted(r.n for r in store.read_days("checks", rows(1).schema, "as_of").collect()) == [1, 2]


def test_a_commit_never_replaces_another(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.register("alerts", "/somewhere")
    with pytest.raises(RuntimeError):
        store._fs.write_text(f"{scratch_dir}/_commits/000000001.json", "{}")
