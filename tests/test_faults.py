"""Value rules at their edges, with results worked out by hand."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from orderlens.functions.numeric import exact_ratio
from orderlens.functions.text import parse_number
from orderlens.operators.stats import column_profile
from orderlens.sources.tables import TableStore


def test_number_followed_by_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("12\n",), ("12",)], "x string")
    assert [r[0] for r in df.select(parse_number("x")).collect()] == [None, 12.0]


def test_ratio_with_a_negative_denominator(spark):
    df = spark.createDataFrame([(1, -8), (1, 8), (1, 0)], "a long, b long")
    assert [r[0] for r in df.select(exact_ratio("a", "b")).collect()] == [-0.13, 0.13, None]


def test_profile_of_an_empty_table(spark):
    rows = column_profile(spark.createDataFrame([], "a long"), "t").collect()
    assert [(r.row_count, r.null_count, r.null_pct) for r in rows] == [(0, 0, None)]


def test_tables_of_earlier_runs_are_found_by_name(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for name, value in (("first_table", 1), ("second_table", 2), ("first_table", 3)):
        run = store.begin()
        run.write(name, spark.range(value, value + 1))
        run.commit()
    assert store.read("second_table").first()[0] == 2
    assert store.read("first_table").first()[0] == 3
    assert spark.table("first_table").first()[0] == 3


def test_distinct_counts_are_exact_for_small_months(spark):
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg("id"))
    for n in (1, 99, 100):
        assert spark.range(n).agg(sketch).first()[0] == n


def test_session_without_a_checkpoint_setting(tmp_path):
    code = ("from orderlens.session import build_session, checkpoint_dir\n"
            "s = build_session('local[1]', extra={'spark.ui.enabled': 'false'})\n"
            "assert checkpoint_dir(s) and s.range(3).checkpoint().count() == 3")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    assert subprocess.run([sys.executable, "-c", code], cwd=root, timeout=120).returncode == 0
