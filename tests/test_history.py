import datetime as dt

from pyspark.sql import functions as F

from orderlens import queries
from orderlens.plans import history, status
from orderlens.session import checkpoint_dir
from tests.compare import assert_same
from tests.conftest import data_dir, duck_for

ORDERS = "order_id string, customer_id string, order_date date, status string"
CHANGES = "change_id bigint, order_id string, status string, changed_at timestamp"
DAY = lambda n: dt.datetime(2023, 1, n)


def test_history_matches_reference_sql_and_a_rerun_writes_nothing(spark):
    for folder in ("sf0.001", "odd"):
        base = data_dir(folder)
        want = duck_for(base).sql(history.ORDER_STATUS_HISTORY_SQL).df()
        assert_same(queries.build_order_status_history(spark, base), want)
        store = queries.output_store(spark, base)
        run = store.newest_with("order_status_history")
        assert_same(queries.build_order_status_history(spark, base), want)
        assert store.newest_with("order_status_history") == run


def test_periods_of_one_order(spark):
    orders = spark.createDataFrame([("O1", "C", None, "Pending"), ("O2", "C", None, "Delivered")], ORDERS)
    changes = spark.createDataFrame([
        (1, "O1", "Pending", DAY(1)),  # no new status, no new period
        (2, "O1", "Cancelled", DAY(3)), (3, "O1", "Delivered", DAY(3)),  # at one moment the larger id counts
        (3, "O1", "Delivered", DAY(3)), (4, "O1", "Delivered", DAY(4)), (5, "O9", "Returned", DAY(5))], CHANGES)
    got = sorted(map(tuple, history.status_periods(orders, changes).collect()), key=str)
    assert got == sorted([("O1", "Pending", None, DAY(3), False), ("O1", "Delivered", DAY(3), None, True),
                          ("O2", "Delivered", None, None, True)], key=str)


def test_batches_in_any_order_give_the_same_history(spark):
    s = queries.shop(spark, data_dir("sf0.001"))
    checkpoint_dir(spark)
    batches = [s.status_changes.where(F.col("change_id") % 3 == i) for i in range(3)]
    want = sorted(map(str, history.status_periods(s.orders, s.status_changes.dropDuplicates(["change_id"])).collect()))
    for order in ((2, 0, 1, 0), (1, 2, 2, 0)):
        state = ()
        for i in order:
            periods, log, _ = history.revise_history(s.orders, batches[i], *state)
            state = (periods.checkpoint(), log.checkpoint())
        assert sorted(map(str, state[0].collect())) == want
    *_, touched = history.revise_history(s.orders, batches[0], *state)
    assert touched.count() == 0


def test_current_orders_resume_from_the_stored_table(spark, monkeypatch):
    base = data_dir("sf0.001")
    s = queries.shop(spark, base)
    changes, want = s.status_changes, duck_for(base).sql(status.APPLY_ORDER_STATUS_CHANGES_SQL).df()
    monkeypatch.setattr(queries, "output_store", lambda spark, _, root=queries.work_path(spark, "resumed"): queries.TableStore(spark, root))
    monkeypatch.setitem(s.__dict__, "status_changes", changes.where("change_id % 2 = 0"))
    queries.apply_order_status_changes(spark, base)
    monkeypatch.setitem(s.__dict__, "status_changes", changes)
    assert_same(queries.apply_order_status_changes(spark, base), want)
    runs = queries.output_store(spark, base).committed_runs()
    assert_same(queries.apply_order_status_changes(spark, base), want)
    assert len(runs) == 2 and queries.output_store(spark, base).committed_runs() == runs


def test_restated_revenue(spark):
    for folder in ("sf0.01", "odd"):
        base = data_dir(folder)
        got = queries.restate_monthly_revenue(spark, base)
        assert_same(got, duck_for(base).sql(status.RESTATE_MONTHLY_REVENUE_SQL))
        cents = lambda c: F.round(F.col(c) * 100).cast("long")
        assert got.where(cents("current_revenue") != cents("exported_revenue") + cents("gained_revenue") - cents("lost_revenue")).count() == 0
