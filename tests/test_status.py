import datetime as dt

from pyspark.sql import functions as F

from orderlens import queries
from orderlens.plans import status
from tests.compare import assert_same
from tests.conftest import data_dir, duck_for


def test_apply_changes_matches_reference_sql(spark):
    for folder in ("sf0.01", "odd"):
        base = data_dir(folder)
        got = queries.apply_order_status_changes(spark, base)
        assert_same(got, duck_for(base).sql(status.APPLY_ORDER_STATUS_CHANGES_SQL))


def test_batches_in_any_order_and_repeats_give_same_rows(spark):
    s = queries.shop(spark, data_dir("sf0.001"))
    changes = s.status_changes
    at_once = status.apply_order_status_changes(s.orders, changes)
    late = changes.where(F.col("change_id") % 3 == 0)
    early = changes.where(F.col("change_id") % 3 != 0)
    cur, applied = status.initial_current(s.orders), status.no_applied(spark)
    for batch in (late, early, late, early):
        cur, fresh = status.merge_changes(cur, applied, batch)
        cur = cur.checkpoint()
        applied = applied.unionByName(fresh).checkpoint()
    in_batches = status.current_view(cur)
    assert sorted(at_once.collect()) == sorted(in_batches.collect())


def test_late_event_never_overrides_newer_change(spark):
    orders = spark.createDataFrame(
        [("O1", "C1", dt.date(2022, 1, 1), "Pending")],
        "order_id string, customer_id string, order_date date, status string")
    schema = "change_id bigint, order_id string, status string, changed_at timestamp"
    newer = spark.createDataFrame([(2, "O1", "Delivered", dt.datetime(2022, 1, 5))], schema)
    older = spark.createDataFrame([(1, "O1", "Cancelled", dt.datetime(2022, 1, 3)),
                                   (9, "O2", "Returned", dt.datetime(2022, 1, 9))], schema)
    cur, applied = status.merge_changes(status.initial_current(orders),
                                        status.no_applied(spark), newer)
    cur, _ = status.merge_changes(cur, applied, older)
    row = status.current_view(cur).collect()
    assert len(row) == 1
    assert row[0]["status"] == "Delivered" and row[0]["change_count"] == 2


def test_status_change_latency_matches_reference_sql(spark):
    for folder in ("sf0.01", "odd"):
        base = data_dir(folder)
        got = queries.status_change_latency(spark, base)
        assert_same(got, duck_for(base).sql(status.STATUS_CHANGE_LATENCY_SQL), ordered=True)
