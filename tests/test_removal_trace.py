"""Removing rows from stored tables by key, and tracing texts through an index of values."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from rightsflow.operators import removal as R
from rightsflow.operators import trace as TR
from rightsflow.sources.tables import Tables
from tests.cases import FOLDERS, check, folder_path
from tests.oracle import duck


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", [(R.retract_assets_job, R.RETRACT_ASSETS_SQL), (R.undo_load_jobs_job, R.UNDO_LOAD_JOBS_SQL)], ids=["assets", "jobs"])
def test_counts(spark, job, sql, folder):
    check(spark, job, sql, folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_trace(spark, folder):
    base = folder_path(folder)
    con, want = duck(base), {}
    for table in TR.TRACED_TABLES:
        columns = {r[0] for r in con.execute(f"DESCRIBE {table}").fetchall()}
        for c in columns & set(TR.TRACED_COLUMNS):
            for cms, value, n in con.execute(f"SELECT cms_id, {c}, count(*) FROM {table} WHERE {c} IS NOT NULL GROUP BY ALL").fetchall():
                for text in TR.DEFAULT_TEXTS:
                    if text.lower() in str(value).lower():
                        want[(text, table, c, cms, value)] = n
    assert {tuple(r[:5]): r[5] for r in TR.trace_texts_job(spark, base).collect()} == want and want


def test_later_searches_index_new_files_only(spark, small_dir, scratch):
    for name in TR.TRACED_TABLES:
        Tables(spark, small_dir).read(name).limit(50).write.parquet(f"{scratch}/w/{name}.parquet")
    t = Tables(spark, f"{scratch}/w")
    first = TR.trace_texts(TR.update_index(t, f"{scratch}/index"), ["a new title"]).count()
    indexed = set(glob.glob(f"{scratch}/index/values/*.parquet"))
    t.subscription_lines.limit(1).withColumn("asset_title", F.lit("A New Title")).write.mode("append").parquet(t.path("subscription_lines"))
    found = TR.trace_texts(TR.update_index(t, f"{scratch}/index"), ["a new title", "a new title"]).collect()
    assert first == 0 and [(r.table_name, r.value, r.rows) for r in found] == [("subscription_lines", "A New Title", 1)]
    added = set(glob.glob(f"{scratch}/index/values/*.parquet")) - indexed
    assert {r.table_name for r in spark.read.parquet(*added).collect()} == {"subscription_lines"}
    with pytest.raises(ValueError):
        TR.trace_texts(TR.update_index(t, f"{scratch}/index"), ["x", ""])
