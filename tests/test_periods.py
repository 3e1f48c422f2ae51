import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from rightsflow.operators import catalog, corrections, statements
from rightsflow.sources.partitions import TENANT_GROUPS, replace_periods, rewrite_changed
from rightsflow.sources.tables import Tables

SCHEMA = "cms_id string, month int, value string"


def rows(df):
    return sorted(df.collect(), key=str)


def files(path):
    return {os.path.join(r, f) for r, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_reload_replaces_only_its_periods(spark, scratch):
    path = os.path.join(scratch, "t")
    first = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 2, "y"), (None, 1, ""), ("007", 1, None)], SCHEMA)
    assert rows(replace_periods(first, path, ["cms_id", "month"])) == rows(first)
    kept = files(os.path.join(path, "cms_id_period=a", "month_period=1"))
    assert rows(replace_periods(first.where("month = 2"), path, ["cms_id", "month"])) == rows(first)
    again = spark.createDataFrame([("a", 2, "z"), ("", 1, "w")], SCHEMA)
    want = spark.createDataFrame([("a", 1, "x"), ("a", 2, "z"), ("", 1, "w"), ("007", 1, None)], SCHEMA)
    assert rows(replace_periods(again, path, ["cms_id", "month"])) == rows(want)
    assert files(os.path.join(path, "cms_id_period=a", "month_period=1")) == kept
    assert rows(replace_periods(first.where("false"), path, ["cms_id", "month"])) == rows(want)


def test_tenants_share_the_folders_of_a_day(spark, scratch):
    path, schema, days = os.path.join(scratch, "t"), "cms_id string, day date, n int", [date(2024, 3, 1), date(2024, 3, 2), None]
    table = [(tenant, day, 0) for tenant in [None, *(f"t{i}" for i in range(60))] for day in days]
    assert rows(replace_periods(spark.createDataFrame(table, schema), path, ["cms_id", "day"])) == rows(spark.createDataFrame(table, schema))
    assert len({os.path.dirname(f) for f in files(path)}) <= TENANT_GROUPS * len(days)
    kept = {f for f in files(path) if "day_period=2024-03-02" in f}
    again = [("t1", days[0], 1), ("t1", days[0], 1), ("t2", None, 1), ("", days[0], 1), ("new", days[0], 1)]
    want = [r for r in table if r[:2] not in {("t1", days[0]), ("t2", None), (None, days[0])}] + again
    for _ in range(2):
        assert rows(replace_periods(spark.createDataFrame(again, schema), path, ["cms_id", "day"])) == rows(spark.createDataFrame(want, schema))
    assert {f for f in files(path) if "day_period=2024-03-02" in f} == kept


def test_a_correction_rewrites_changed_periods_whole(spark, scratch):
    path = os.path.join(scratch, "t")
    before = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), ("b", 1, "x"), (None, 1, "y"), (None, 1, "x")], SCHEMA)
    replace_periods(before, path, ["cms_id", "month"])
    kept = files(os.path.join(path, "cms_id_period=b"))
    hit = F.col("value") == "y"
    after = before.withColumns({"changed": hit, "value": F.when(hit, "new").otherwise(F.col("value"))})
    for _ in range(2):
        assert rows(rewrite_changed(after, F.col("changed"), path, ["cms_id", "month"])) == rows(after.drop("changed"))
    assert files(os.path.join(path, "cms_id_period=b")) == kept


def test_label_map_merges_and_replays(spark):
    at = "cms_id string, channel_id string, label string, updated_at string"
    versions = spark.createDataFrame([("a", "c", "old", "2024-01-01"), ("a", "c", "new", "2024-01-02"), ("a", "d", "", "2024-01-01")], at)
    stored = catalog.upsert_channel_labels(versions)
    assert rows(catalog.upsert_channel_labels(versions, stored)) == rows(stored)
    assert {r.label for r in stored.collect()} == {"new", ""}


def test_csv_export_reads_back_as_written(spark, scratch):
    lines = spark.createDataFrame([(None, 1, ""), ("a,b", 2, ' "x" \\'), ("two\nlines", 3, "ü")], SCHEMA)
    assert rows(statements.write_csv_export(lines, os.path.join(scratch, "csv"))) == rows(lines)


def test_mappings_with_repeated_ids_fail(spark, small_dir):
    ads = Tables(spark, small_dir).ads_lines
    asset = ads.where("asset_id <> ''").first().asset_id
    twice = spark.createDataFrame([(asset, "x"), (asset, "y")], "asset_id string, label string")
    with pytest.raises(Exception, match="duplicate"):
        corrections.correct_labels(ads, twice).collect()
