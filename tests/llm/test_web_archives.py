"""Archives are written and read back; all pages here are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os

from carelake.llm import web_archives

LONG = "<p>" + "same text on many pages " * 20 + "</p>"


def pages(spark):
    rows = [(1, "http://a.example/\r\nX: y", "<p>one</p>"), (2, "http://b.example/é", LONG), (3, None, LONG),
            (4, "http://c.example/", None), (5, "http://c.example/", ""), (6, "http://d.example/", "WARC/1.1\r\n\r\n" * 20),
            (2, "http://b.example/again", LONG), (None, "http://e.example/", LONG), (7, "u", "<p>one</p>"),
            (8, "u", "x" * 300_000)]
    return spark.createDataFrame([(i, u, h, "extra") for i, u, h in rows], "page_id long, url string, html string, payload string")


def test_archives_round_trip(spark, scratch):
    web_archives.archive_pages(pages(spark), scratch)
    rows = web_archives.read_archives(spark, scratch).collect()
    got = sorted((r.record_id, r.record_type, r.payload_bytes, r.payload and bytes(r.payload), r.refers_to) for r in rows)
    expected = []
    for page in pages(spark).collect():
        html = (page.html or "").encode()
        revisit = page.html == LONG and page.page_id != 2
        expected.append((f"urn:page:{'' if page.page_id is None else page.page_id}", "revisit" if revisit else "response",
                         len(html), None if revisit else html, "urn:page:2" if revisit else None))
    assert [(*r[:3], r[3] or None, r[4]) for r in got] == sorted((*r[:3], r[3] or None, r[4]) for r in expected)
    digests = {r.payload_digest for r in rows if r.record_type == "revisit"}
    assert digests == {hashlib.sha256(LONG.encode()).hexdigest()}
    assert {r.target_uri for r in rows if r.record_id == "urn:page:1"} == {"http://a.example/%0D%0AX: y"}


def test_filters_reach_the_reader(spark, scratch):
    web_archives.archive_pages(pages(spark), scratch)
    records = web_archives.read_archives(spark, scratch)
    assert records.where("record_type = 'revisit'").count() == 2
    assert records.where("record_type = 'response' and target_uri like 'http://b%'").count() == 2
    assert records.where("target_uri is null and payload_bytes > 10").count() == 1
    plan = records.where("record_type = 'revisit'")._jdf.queryExecution().executedPlan().toString()
    assert "Filter" not in plan.split("BatchScan")[0]
    assert web_archives.read_archives(spark, scratch, payloads=False).where("payload is not null").count() == 0


def test_unwanted_payloads_are_stepped_over(scratch, monkeypatch):
    path = f"{scratch}/some.warc.gz"
    rows = [{"record_type": kind, "record_id": f"r:{n}", "payload": os.urandom(200_000)}
            for n, kind in enumerate(["response", "response", "resource", "response"])]
    with open(path, "wb") as out:
        out.writelines(web_archives.pack(web_archives.record_bytes(row, "2025-01-01T00:00:00Z")) for row in rows)
    read = []
    more = web_archives._PackedRecord._more
    monkeypatch.setattr(web_archives._PackedRecord, "_more", lambda self: read.append(1) or more(self))
    found = list(web_archives.read_records(path, lambda row: row["record_type"] == "resource"))
    assert [row["payload"] for row in found] == [rows[2]["payload"]]
    assert len(read) < 12


def test_archives_of_other_tools_are_read(scratch):
    rows = [{"record_type": "response", "record_id": f"r:{n}", "payload": bytes([65 + n]) * 100_000 * n} for n in range(4)]
    records = [web_archives.record_bytes(row, "2025-01-01T00:00:00Z") for row in rows]
    with open(f"{scratch}/a.warc.gz", "wb") as out:
        out.writelines(map(gzip.compress, records))
    with open(f"{scratch}/b.warc", "wb") as out:
        out.writelines(records)
    for name in ("a.warc.gz", "b.warc"):
        for wanted in ("r:0", "r:3"):
            found = list(web_archives.read_records(f"{scratch}/{name}", lambda row: row["record_id"] == wanted))
            assert [row["payload"] for row in found] == [rows[int(wanted[-1])]["payload"]]


def test_no_pages_no_records(spark, scratch):
    web_archives.archive_pages(pages(spark).limit(0), scratch)
    assert web_archives.read_archives(spark, scratch).count() == 0
    assert web_archives.read_archives(spark, f"{scratch}/nowhere").count() == 0


def test_large_archives_go_on_in_another_file(spark, scratch):
    records = web_archives.page_records(pages(spark))
    web_archives.register(spark)
    records.coalesce(1).write.format("warc").option("fileBytes", 1).mode("append").save(scratch)
    assert len([name for name in os.listdir(scratch) if name.endswith(".warc.gz")]) == 10
    reader = spark.read.format("warc").option("partitionBytes", 1).load(scratch)
    assert (reader.rdd.getNumPartitions(), reader.count()) == (10, 10)
