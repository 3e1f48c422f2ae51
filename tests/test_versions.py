"""Version picks and staging, checked against brute-force loops on small rows built here."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rightsflow.functions.versions import latest_deliveries, latest_delivery_keys
from rightsflow.sources.staging import stage

SCHEMA = "cms_id string, day date, delivery_id bigint, received_at timestamp, video_id string, views bigint"


def _rows(seed: int = 7):
    rng = random.Random(seed)
    base = dt.datetime(2024, 3, 1, 6, 0, 0)
    rows = []
    for tenant in ("t1", "t2"):
        for d in range(1, 5):
            day = dt.date(2024, 3, d)
            for delivery in range(rng.randint(1, 4)):
                # Two deliveries may arrive at the same time; the greater id then wins.
                received = base + dt.timedelta(hours=rng.choice([1, 2, 2]))
                n = 40 if (tenant, d) == ("t1", 2) else rng.randint(1, 3)   # one hot tenant-day
                for i in range(n):
                    rows.append((tenant, day, 100 * d + delivery, received, f"v{i % 5}", rng.randint(0, 9)))
    # An exact repeat of a row must survive the pick as a repeat.
    rows.append(rows[-1])
    return rows


def _brute_force(rows):
    best = {}
    for cms, day, did, rec, _, _ in rows:
        key = (cms, day)
        if key not in best or (rec, did) > best[key]:
            best[key] = (rec, did)
    return best


def test_latest_delivery_keys_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.cms_id, r.day): r.delivery_id for r in latest_delivery_keys(df).collect()}
    want = {k: v[1] for k, v in _brute_force(rows).items()}
    assert got == want


def test_latest_deliveries_keep_every_row_of_the_kept_delivery(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, SCHEMA)
    keep = {(k[0], k[1], v[1]) for k, v in _brute_force(rows).items()}
    want = sorted(r for r in rows if (r[0], r[1], r[2]) in keep)
    got = sorted(tuple(r) for r in latest_deliveries(df).select(*df.columns).collect())
    assert got == want


def test_stage_returns_the_same_rows_from_written_files(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("doubled", F.col("views") * 2)
    staged = stage(df, "test_rows")
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, df.collect()))
    # Later steps read the staged files, not the upstream plan.
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    assert "LocalRelation" not in plan and "Relation" in plan


def test_stage_keeps_the_schema_of_an_empty_result(spark):
    df = spark.createDataFrame(_rows(5), SCHEMA).where(F.col("views") < 0)
    staged = stage(df, "test_empty")
    assert staged.count() == 0
    assert [(f.name, f.dataType) for f in staged.schema] == [(f.name, f.dataType) for f in df.schema]
