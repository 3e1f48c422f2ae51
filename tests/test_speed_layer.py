"""The speed layer on made-up payloads: money is kept, quotas hold, and a batch depends on its days only."""

import glob
import json
import os

from pyspark.sql import functions as F

from rightsflow.sources.payloads import PAYLOAD_SCHEMA, archived_payloads, scan_metric_payload
from rightsflow.sources.tables import Tables
from rightsflow.streaming import speed_layer as SL

COLUMNS = ["video_id", "channel_id", "views", "estimated_partner_revenue", "estimated_partner_transaction_revenue"]
TOTALS = [{"channel_id": "UC1", "total_revenue": "20", "ad_revenue": "12", "red_revenue": "0", "transaction_revenue": "3"}]


def payload(day, seq, part, rows):
    return {"cms_id": "t", "day": day, "seq": seq, "part": part, "columns": COLUMNS, "rows": rows, "totalCmsRevenue": "20", "channelTransactions": TOTALS}


def send(folder, name, *payloads):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(map(json.dumps, payloads)))


def no_catalogs(spark, small_dir):
    t = Tables(spark, small_dir)
    return t.claim_snapshots.where("false"), t.asset_snapshots.where("false")


def revenue(spark, sink):
    rows = spark.read.parquet(sink).groupBy("day", "seq").agg(F.sum("estimated_partner_revenue"), F.sum("estimated_partner_transaction_revenue")).collect()
    return {str(r.day): (r.seq, float(r[2]), float(r[3])) for r in rows}


def test_parts_replacements_and_restarts(spark, small_dir, scratch):
    source, sink = f"{scratch}/in", f"{scratch}/daily"
    run = lambda: SL.start_speed_layer(spark, source, *no_catalogs(spark, small_dir), sink, f"{scratch}/checkpoint").awaitTermination()
    first = ["v1", "UC1", "5", "6", "2"], ["v2", "UC1", "5", "6", "2"]
    send(source, "1.json", payload("2024-03-01", 1, 0, [first[0]]), payload("2024-03-02", 1, 0, list(first)))
    run()
    # Two transactions of 2 meet a quota of 3; what the channel reports beyond the rows is added.
    assert {day: found[:2] for day, found in revenue(spark, sink).items()} == {"2024-03-01": (1, 20.0), "2024-03-02": (1, 20.0)}
    for kept in glob.glob(f"{sink}_state/*/on_day_period=2024-03-02/*.parquet"):
        with open(kept, "wb") as broken:
            broken.write(b"not read")
    # A second part of the first day completes it, though the state of the other day cannot be read.
    send(source, "2.json", payload("2024-03-01", 1, 1, [first[1]]))
    run()
    day = spark.read.parquet(sink).where("day = '2024-03-01' and video_id <> ''")
    assert sorted((r.video_id, float(r.estimated_partner_transaction_revenue)) for r in day.collect()) == [("v1", 2.0), ("v2", 1.0)]
    # A newer payload replaces both parts, an older one that comes late changes nothing.
    send(source, "3.json", payload("2024-03-01", 3, 0, [["v9", "UC1", "1", "1", "0"]]))
    run()
    send(source, "4.json", payload("2024-03-01", 2, 0, [["v8", "UC1", "1", "1", "0"]]))
    run()
    assert {r.video_id for r in spark.read.parquet(sink).where("day = '2024-03-01'").collect()} == {"v9", ""}
    state = spark.read.schema(PAYLOAD_SCHEMA).parquet(f"{sink}_state/*/on_day_period=2024-03-01")
    assert [r.seq for r in state.collect()] == [3], "replaced parts are dropped"


def test_archived_metrics(spark, small_dir):
    files = Tables(spark, small_dir).statement_files
    out = SL.stream_speed_layer_job(spark, small_dir).where("claim_origin <> 'Channel Adjustment'")
    rows = scan_metric_payload(SL.newest_payloads(archived_payloads(files)))
    total = rows.agg(F.sum(F.col("estimated_partner_revenue") - F.col("estimated_partner_transaction_revenue")), F.count("*")).first()
    got = out.agg(F.sum(F.col("estimated_partner_revenue") - F.col("estimated_partner_transaction_revenue"))).first()[0]
    assert total[1] and abs(float(got) - float(total[0])) < 1e-6
