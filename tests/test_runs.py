"""Tables that stay whole while they are replaced, and merges that write their own rows only."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from lakecheck.plans import incremental
from lakecheck.sources import runs
from lakecheck.sources.runs import add_to_table, complete_runs, replace_table, stored_table
from lakecheck.sources.tables import read_input


def _ids(df):
    return sorted(r.id for r in df.collect())


def _broken(spark, rows):
    """Rows of which the last task fails, when others have written theirs."""
    stop = F.when(F.col("id") == rows - 1, F.raise_error(F.lit("stop"))).otherwise(F.col("id"))
    return spark.range(0, rows, 1, 10).select(stop.cast("long").alias("id"))


@pytest.mark.parametrize("write", [replace_table, add_to_table])
def test_a_failed_write_leaves_the_table(spark, tmp_path, write):
    root = str(tmp_path / "table")
    assert stored_table(spark, root) is None
    with pytest.raises(Exception, match="stop"):
        write(_broken(spark, 100), root)
    assert stored_table(spark, root) is None
    assert replace_table(spark.range(5), root) == 5
    with pytest.raises(Exception, match="stop"):
        write(_broken(spark, 100), root)
    assert _ids(stored_table(spark, root)) == list(range(5))
    assert replace_table(spark.range(7), root) == 7
    assert _ids(stored_table(spark, root)) == list(range(7))


def test_added_rows_are_read_in_one_scan(spark, tmp_path):
    root = str(tmp_path / "table")
    for begin in (0, 10, 20):
        add_to_table(spark.range(begin, begin + 2), root)
    table = stored_table(spark, root)
    assert _ids(table) == [0, 1, 10, 11, 20, 21]
    assert table._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    reader = stored_table(spark, root)
    replace_table(spark.range(1), root)
    add_to_table(spark.range(5, 6), root)
    assert _ids(stored_table(spark, root)) == [0, 5]
    assert _ids(reader) == [0, 1, 10, 11, 20, 21]


def test_formats_with_transactions_are_written_in_place(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "FILE_FORMATS", ())
    root = str(tmp_path / "table")
    assert stored_table(spark, root) is None
    assert (replace_table(spark.range(3), root), add_to_table(spark.range(5, 6), root)) == (3, 1)
    assert _ids(stored_table(spark, root)) == [0, 1, 2, 5] == _ids(spark.read.parquet(root))


def test_a_small_batch_writes_its_own_rows_only(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "COMPACT_AFTER", 3)
    rows = read_input(spark, sf0001, "employee_rows").withColumn("part", F.pmod(F.hash("source_file"), F.lit(5))).cache()
    root = str(tmp_path / "silver")
    for part in (3, 0, 4, 1, 2, 0):
        incremental.merge_extracts(spark, root, rows.where(F.col("part") == part).drop("part"))
    once = str(tmp_path / "once")
    incremental.merge_extracts(spark, once, rows.drop("part"))
    a, b = incremental.silver_current(spark, root), incremental.silver_current(spark, once)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert len(complete_runs(spark, root)) <= 4
    monkeypatch.setattr(incremental, "COMPACT_AFTER", 30)
    before = set(glob.glob(os.path.join(root, "run-*")))
    incremental.merge_extracts(spark, root, rows.where("part = 0").drop("part").limit(3))
    (new,) = set(glob.glob(os.path.join(root, "run-*"))) - before
    assert spark.read.parquet(new).count() <= 3


def test_numeric_file_names_stay_text(spark, sf0001, tmp_path):
    rows = read_input(spark, sf0001, "employee_rows").limit(20).withColumn("source_file", F.lit("007")).withColumn("arrival", F.lit(1))
    root = str(tmp_path / "bronze")
    assert incremental.append_new_files(spark, rows, root) == 20
    assert incremental.append_new_files(spark, rows, root) == 0
    assert {r.source_file for r in stored_table(spark, root).collect()} == {"007"}


def test_loading_new_files_does_not_shuffle_their_rows(spark, sf0001, tmp_path, monkeypatch):
    plans, add = [], incremental.add_to_table

    def planned(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return add(df, *args, **kwargs)

    monkeypatch.setattr(incremental, "add_to_table", planned)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        arrived = spark.read.parquet(f"{sf0001}/employee_rows.parquet").selectExpr("*", "1 as arrival")
        assert incremental.append_new_files(spark, arrived, str(tmp_path / "bronze")) == arrived.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
