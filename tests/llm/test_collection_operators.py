"""Sharding, archives and neighbour search on small made-up collections."""

import base64
import gzip
import hashlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from scanfold.llm import neighbours, sharding, warc
from scanfold.llm.files import located
from scanfold.llm.storage import new_folder


def test_shards_hold_every_row_once_and_repeat_by_seed(spark):
    rows = [(i, None if i % 7 == 0 else "same text" if i % 3 else "x" * i, "old") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    place = lambda d, **k: {r.doc_id: (r.shard, r.slot, r.text) for r in sharding.shuffle_into_shards(d, new_folder(spark, "s"), bucket_bytes=2000, shards=7, **k).collect()}
    found = place(docs)
    assert {k: v[2] for k, v in found.items()} == {k: t for k, t, _ in rows}
    slots = defaultdict(list)
    for shard, slot, _ in found.values():
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert found == place(docs.repartition(5)) != place(docs, seed=3)
    assert place(docs.limit(0)) == {} and len(place(docs.limit(3))) == 3


def test_archives_round_trip_with_revisits(spark):
    html = ["<p>é</p>", "<p>é</p>", None, "", "x" * 300_000, "<p>é</p>"]
    pages = spark.createDataFrame([(i + 1, f"http://h.example/{i}\r\nX: y" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = new_folder(spark, "warc")
    rows = {r.record_id: r for r in warc.archive_pages(pages, folder).collect()}
    for i, h in enumerate(html):
        row, data = rows[f"urn:page:{i + 1}"], (h or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert row.payload in (data, None)
    assert {k: r.refers_to for k, r in rows.items() if r.record_type == "revisit"} == {
        "urn:page:2": "urn:page:1", "urn:page:6": "urn:page:1", "urn:page:4": "urn:page:3"}
    assert warc.read_archives(spark, folder, record_type="revisit").count() == 3
    assert [r.payload for r in warc.read_archives(spark, folder, payloads=False, record_id=["urn:page:5"]).collect()] == [None]
    assert warc.archive_pages(pages.limit(0), new_folder(spark, "warc")).count() == 0


def test_digests_in_base32(spark):
    digests = [bytes(20), b"\xff" * 20, *[hashlib.sha1(b"%d" % i).digest() for i in range(500)]]
    rows = spark.createDataFrame([(d.hex(),) for d in digests], "h string").select("h", warc.base32(F.col("h")).alias("b")).collect()
    assert {r.h: r.b for r in rows} == {d.hex(): base64.b32encode(d).decode() for d in digests}


def test_archives_of_other_writers(spark):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    system, path = located(folder := new_folder(spark, "warc"))
    system.create_dir(path, recursive=True)
    for name, data in (("a.warc", record % 1 + record % 2), ("b.warc.gz", gzip.compress(record % 3) + gzip.compress(record % 4))):
        with system.open_output_stream(f"{path}/{name}", compression=None) as file:
            file.write(data)
    assert sorted((r.record_id, bytes(r.payload)) for r in warc.read_archives(spark, folder).collect()) == [(f"urn:x:{i}", b"hello") for i in range(1, 5)]
    assert warc.read_archives(spark, folder, record_id=["urn:x:2", "urn:x:4"]).count() == 2


def test_nearest_equal_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(400, 8)).round(1)]
    vectors[50:90] = [vectors[0]] * 40
    rows = list(enumerate(vectors)) + [(1000, None), (1100, [0.0] * 8), (1200, [float("nan")] * 8), (1300, [1.0, None]), (1400, []), (1500, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    m = np.array(vectors, np.float32).astype(float)
    assert set(found) == {0, 100, 200, 300}
    for q, near in found.items():
        exact = np.sqrt(((m - m[q]) ** 2).sum(axis=1))
        expected = [int(i) for i in np.lexsort((np.arange(len(m)), exact)) if i != q][:10]
        assert [v for v, _ in near] == expected and np.allclose([s for _, s in near], exact[expected], atol=1e-12)
    assert Counter(len(n) for n in found.values()) == {10: 4}
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0
    assert neighbours.nearest(table.limit(4), F.col("vec_id") == 0).count() == 3
