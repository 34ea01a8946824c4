"""Store load and fact-table jobs: statistics law, reruns and appends."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from starmart.plans import jobs
from starmart.schemas import REVIEW, TIP
from starmart.sources.store import ParquetStore


def test_load_statistics_and_reruns(spark):
    root = data_dir("sf0.001")
    inputs = jobs.raw_inputs(spark, root)
    store = ParquetStore(spark, os.path.join(tempfile.mkdtemp(prefix="store-"), "s"))
    stats = {r.table_name: r for r in jobs.run_ods(spark, inputs, store).collect()}
    for r in stats.values():
        assert r.input_rows == r.loaded_rows + r.rejected_rows + r.duplicates_dropped
    assert store.read(REVIEW).count() == stats["review"].loaded_rows

    facts = jobs.run_mart(spark, store).count()
    assert jobs.run_mart(spark, store, mode="append", load_id="again").count() == facts
    assert jobs.run_mart(spark, store).count() == facts

    # A second load of the same feeds in append mode stores nothing twice.
    again = {r.table_name: r for r in jobs.run_ods(spark, inputs, store, load_id="second", mode="append").collect()}
    assert {r.loaded_rows for r in again.values()} == {0}
    ids = [r.id for r in store.read(TIP).collect()]
    assert len(ids) == len(set(ids)) == stats["tip"].loaded_rows

    # A new review arrives with the same weather: it gets the fact rows of its day, once.
    old = inputs["review"].where("review_id is not null").join(
        store.read(REVIEW).select(F.col("id").alias("review_id")), "review_id").first().asDict()
    new = spark.createDataFrame([{**old, "review_id": "a-review-made-for-tests"}], inputs["review"].schema)
    jobs.run_ods(spark, {**inputs, "review": new}, store, load_id="third", mode="append")
    after = jobs.run_mart(spark, store, mode="append", load_id="third")
    assert after.where("review_id = 'a-review-made-for-tests'").count() == after.where(
        F.col("review_id") == old["review_id"]).count()


def test_first_append_compares_with_no_stored_rows(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path / "store"))
    store.create_table(TIP)
    row = spark.createDataFrame([(7, "b", "u", None, 0, "made up for the test")], TIP.schema)
    store.write(row, TIP, "stopped", "append")
    assert jobs._Loader(spark, store, "stopped", "append")._existing(TIP) is None
    assert jobs._Loader(spark, store, "next", "append")._existing(TIP).count() == 1
