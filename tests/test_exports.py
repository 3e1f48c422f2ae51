"""Ad-hoc SQL within one tenant's tables, frozen payouts, and the media library's reports."""

import json

import pytest
from pyspark.sql import functions as F

from rightsflow.operators import media
from rightsflow.sources import exports as X
from rightsflow.sources.tables import Tables


def test_sql_sees_one_tenant(spark, sf_dir):
    out = [json.loads(r.row) for r in X.warehouse_sql_job(spark, sf_dir).collect()]
    ads = Tables(spark, sf_dir).ads_lines
    top = ads.groupBy("cms_id").count().orderBy(F.col("count").desc(), "cms_id").first()
    assert sum(r["rows"] for r in out if r["source"] == "ads") == top["count"]


def test_sql_refuses_other_sources(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    tables = {n: t.read(n) for n in ("ads_lines", "subscription_lines")}
    cms = t.ads_lines.first().cms_id
    t.tax_rates.createOrReplaceTempView("not_for_tenants")
    run = lambda query, fmt="json": X.warehouse_sql(spark, tables, cms, query, fmt).collect()
    file = t.path("ads_lines")
    for query in (f"SELECT * FROM parquet.`{file}`", f"SELECT (SELECT count(*) FROM parquet.`{file}`) AS n FROM ads_lines",
                  f"SELECT * FROM ads_lines WHERE cms_id IN (SELECT cms_id FROM parquet.`{file}`)", "SELECT * FROM not_for_tenants",
                  f"WITH ads_lines AS (SELECT * FROM parquet.`{file}`) SELECT * FROM ads_lines", f"SELECT * FROM identifier('parquet.`{file}`')",
                  "DROP VIEW ads_lines", f"INSERT OVERWRITE DIRECTORY '{scratch}/x' USING csv SELECT 1", "SHOW TABLES",
                  "SELECT java_method('java.lang.System', 'getProperty', 'user.dir') AS d FROM ads_lines"):
        with pytest.raises(PermissionError):
            run(query)
    joined = "WITH s AS (SELECT video_id FROM subscription_lines) SELECT count(*) AS n, NULL AS x FROM ads_lines JOIN s USING (video_id), range(1), VALUES (1) v WHERE cms_id IN (SELECT cms_id FROM subscription_lines)"
    assert json.loads(run(joined)[0].row).keys() == {"n", "x"}
    assert run("SELECT 'a,b' AS `odd``name`, 2", "csv")[0].row == '"a,b",2'


def test_payouts_are_frozen_whole(spark, sf_dir):
    files = Tables(spark, sf_dir).statement_files
    given = [line for r in files.where("file_type = 'payouts'").collect() for line in json.loads(r.content)]
    frozen = X.frozen_payouts(spark, sf_dir)
    assert frozen.count() == len(given)
    assert abs(float(frozen.agg(F.sum("net_revenue_idr")).first()[0]) - sum(x.get("net_revenue_local") or 0 for x in given)) < 0.01
    assert frozen.where("track_title is null or artist is null or track_type is null").count() == 0
    stmt = X.settlement_statement_job(spark, sf_dir).collect()
    assert len({(r.settlement_id, r.recipient_id) for r in stmt}) == 1
    assert [r.net_revenue_idr for r in stmt] == sorted((r.net_revenue_idr for r in stmt), reverse=True)


def test_media_reports_over_the_library(spark, sf_dir):
    records = Tables(spark, sf_dir).media_library
    n = {r.kind: r["count"] for r in records.groupBy("kind").count().collect()}
    usage = media.account_usage_job(spark, sf_dir).agg(F.count("*"), F.sum("videos"), F.sum("streams")).first()
    assert usage[0] == n["user"] and usage[1] <= n["file"] and usage[2] <= n["stream"]
    assert media.video_health_job(spark, sf_dir).count() == n["file"]
    assert media.playlist_compatibility_job(spark, sf_dir).count() == n["playlist_item"]
    rollup = media.collection_rollup_job(spark, sf_dir).collect()
    assert sum(r["items"] for r in rollup) == n["playlist_item"] and all(len(r.thumbnails) == min(4, r["items"]) for r in rollup)
    listing = media.stream_listing_job(spark, sf_dir).collect()
    assert len(listing) == 20 and [r.status for r in listing] == sorted((r.status for r in listing), key=media.STATUS_ORDER.index)
    assert 0 < media.broadcast_history_job(spark, sf_dir).count() <= n["run"]
