import gzip
import io
import os
import zipfile

from rightsflow.sources.statement_files import ADS_SPEC, scan_report

# Made-up statement rows for the test: two lines, one US line with a quoted comma in the policy.
HEADER = ["Day", "Country", "Video ID", "Channel ID", "Asset ID", "Policy", "Owned Views",
          "YouTube Revenue Split", "Partner Revenue", "Adjustment Type"]
ROWS = [["20240301", "US", "vidAAAAAAAA", "UCx", "A1", "Monetize, all", "1,234", "1.5", "0.75", ""],
        ["2024-03-02", "DE", "vidBBBBBBBB", "y", "", "Block", "n/a", "", "-0.01", "Late Claim"]]


def _csv(header, rows, sep):
    def q(v):
        return f'"{v}"' if (sep in v or '"' in v) else v
    return "\n".join(sep.join(q(v) for v in r) for r in [header, *rows]) + "\n"


def _expected(row, header):
    d = dict(zip(header, row))
    return (d["Day"], d["Country"], d["Video ID"], d["Channel ID"], d["Asset ID"], d["Policy"], d["Owned Views"],
            d["YouTube Revenue Split"], d["Partner Revenue"], d["Adjustment Type"])


def _got(df):
    cols = ["day", "country", "video_id", "channel_id", "asset_id", "policy", "owned_views", "yt_rev_total",
            "partner_rev_total", "adjustment_type"]
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_scan_reads_every_layout_by_header_name(spark, scratch):
    paths = []

    def put(name, data: bytes):
        p = os.path.join(scratch, name)
        with open(p, "wb") as f:
            f.write(data)
        paths.append(p)

    tsv = "Monthly report for the test\n" + _csv(HEADER, ROWS, "\t")
    put("title_tab.csv", tsv.encode())
    order = [5, 0, 9, 1, 2, 3, 4, 6, 7, 8]
    h2 = [HEADER[i] for i in order]
    r2 = [[r[i] for i in order] for r in ROWS]
    put("reordered.csv", ("﻿" + _csv(h2, r2, ",").replace("\n", "\r\n")).encode())
    put("gzip_no_suffix.dat", gzip.compress(_csv(HEADER, ROWS, ",").encode()))
    zbuf = io.BytesIO()
    with zipfile.ZipFile(zbuf, "w") as z:
        z.writestr("__MACOSX/._report.csv", b"junk")
        z.writestr("report.csv.gz", gzip.compress(_csv(HEADER, ROWS, "\t").encode()))
    put("bundle.zip", zbuf.getvalue())
    put("plain.csv.gz", gzip.compress(_csv(HEADER, ROWS, ",").encode()))
    put("header_only.csv", (",".join(HEADER) + "\n").encode())
    both = HEADER + ["day"]
    put("two_days.csv", _csv(both, [r + ["19990101"] for r in ROWS], ",").encode())

    out = scan_report(spark, paths, ADS_SPEC)
    want = sorted(_expected(r, HEADER) for r in ROWS) * 1
    got = _got(out)
    assert len(got) == 12
    assert sorted(set(got)) == sorted(set(want))
    assert all(got.count(w) == 6 for w in want)
    assert set(out.columns) >= {f.name for f in ADS_SPEC}


def test_a_large_titled_file_is_read_by_many_tasks(spark, scratch):
    path = os.path.join(scratch, "large.tsv")
    rows = [[*ROWS[i % 2][:3], f"c{i}", *ROWS[i % 2][4:]] for i in range(20_000)]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\ufeffA title\n\nAnother, with commas, in it\n" + _csv(HEADER, rows, "\t"))
    setting = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(setting, "200k")
    out = scan_report(spark, [path], ADS_SPEC)
    parts = out.rdd.getNumPartitions()
    assert {r.channel_id for r in out.select("channel_id").collect()} == {f"c{i}" for i in range(20_000)} and out.count() == 20_000
    spark.conf.unset(setting)
    assert parts > 4
