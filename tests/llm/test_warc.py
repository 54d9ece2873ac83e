import hashlib
import os
from pathlib import Path

from countywatch.llm import warc


def test_archives_return_every_page(spark, scratch_dir):
    # Made-up payloads: one holds whole records, others only the magic.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 12\r\n\r\nx"
    rows = [(1, "u", inner * 3), (2, "u\r\nWARC/1.1\r\n", None), (3, "u", "é" * 700), (4, None, "é" * 700), (5, "v", "WARC/1.1\r\n"),
            (None, None, "é" * 700), (6, "v", ""), (7, "w", "x" * 300_000), (7, "w", "x" * 300_000), (-8, "w", "x" * 300_000), (9, "a", inner + "\r\n\r\n")]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string").repartition(2)
    path = os.path.join(scratch_dir, "archives")
    warc.write_archives(pages, path)
    got = warc.read_archives(spark, path).collect()
    assert {r["intact"] for r in got if r["record_type"] == "response"} == {True, None}
    got = sorted((tuple(r)[:5] for r in got), key=repr)
    want = []
    for page, _, html in rows:
        data = (html or "").encode()
        top = max((p for p, _, h in rows if h == html and p is not None), default=None)
        again = len(data) >= 1000 and page is not None and page < top
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", top if again else None))
    assert got == sorted(want, key=repr)


def test_a_long_url_ends_no_archive(spark, scratch_dir):
    # Made-up pages; the second has its picture in the url.
    rows = [(1, "u", "first"), (2, "data:image/png;base64," + "A" * 100_000, "second"), (3, "v", "third"), (4, "w", "last")]
    path = os.path.join(scratch_dir, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
    got = warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type").collect()
    assert sorted(map(tuple, got)) == [(page, len(html), hashlib.sha1(html.encode()).hexdigest(), "response")
                                       for page, _, html in rows]


def test_a_page_of_header_lines_and_a_changed_payload(spark, scratch_dir):
    # Made up: the second page looks like a record whose header never ends, and the third is changed in the archive.
    endless = "WARC/1.1\r\nx: y\r\n\r\nHTTP/1.1 200 OK" + "\r\nx: y" * 20_000
    path = os.path.join(scratch_dir, "archives")
    rows = [(1, "u", "first"), (2, "u", endless), (3, "v", "third"), (4, "w", "last")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
    changed = os.path.join(scratch_dir, "changed")
    os.mkdir(changed)
    for part in Path(path).glob("part-*"):
        Path(changed, part.name).write_bytes(part.read_bytes().replace(b"third", b"THIRD"))
    got = warc.read_archives(spark, changed).orderBy("page_id").collect()
    assert [(r["page_id"], r["payload_bytes"], r["intact"]) for r in got] == [
        (1, 5, True), (2, len(endless), None), (3, 5, False), (4, 4, True)]


def test_no_pages(spark, scratch_dir):
    path = os.path.join(scratch_dir, "none")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
