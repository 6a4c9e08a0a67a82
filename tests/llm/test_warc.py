"""Archives round-trip; damaged ones give back every undamaged record and name the gaps."""

import base64
import hashlib
import os
import tempfile

import pytest

from tallyframe.llm.storage import corpus_table
from tallyframe.llm.warc import EMPTY_MEMBER, archived_pages, gzip_member, read_archives, record, salvage, sha1_base32, write_archives


def plain_archive(pages):
    largest = {}
    for i, html in pages:
        largest[html or ""] = max(i, largest.get(html or "", i))
    return sorted((i, len((html or "").encode()), base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode(),
                   "response" if largest[html or ""] == i else "revisit", None if largest[html or ""] == i else largest[html or ""])
                  for i, html in pages)


def by_page(rows):
    return sorted(rows, key=lambda r: r[0])


def test_all_pages_come_back(spark, folder):
    pages = [(r.page_id, r.html) for r in corpus_table(spark, folder, "pages").collect()]
    assert by_page(map(tuple, archived_pages(spark, folder).collect())) == plain_archive(pages)


def test_odd_pages(spark):
    # Made-up pages: null, empty, one holding a record head, and one with the bytes that start a gzip member.
    tricky = "WARC/1.1\r\nWARC-Type: response\r\n\r\nnot a record\r\n\r\n"
    rows = [(1, None, None, 1), (2, "http://a b\n", "", 2), (3, "http://c", tricky, 3), (4, "http://d", "\x1f\u008b\x08 é", 4),
            (5, "http://e", tricky, 5), (5, "http://e", tricky, 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    path = os.path.join(tempfile.mkdtemp(), "archives")
    write_archives(pages, path)
    found = read_archives(spark, path).collect()
    assert [r.record_type for r in found].count("gap") == 0
    held = {r.record_id: (r.record_type, r.refers_to, r.payload and r.payload.decode()) for r in found}
    assert held == {"<urn:page:1>": ("revisit", "<urn:page:2>", None), "<urn:page:2>": ("response", None, b""),
                    "<urn:page:3>": ("revisit", "<urn:page:5>", None), "<urn:page:4>": ("response", None, "\x1f\u008b\x08 é"),
                    "<urn:page:5>": ("response", None, tricky)}
    assert len(found) == 6
    write_archives(pages.where("false"), path + "-none")
    assert read_archives(spark, path + "-none").collect() == []


@pytest.mark.parametrize("packed", [False, True])
def test_damage_costs_only_the_damaged_records(packed):
    # The damage is made up for the test.
    parts = [record(i, f"http://example.org/{i}", f"<p>page {i}</p>".encode() * 50) for i in range(8)]
    parts = [gzip_member(p) for p in parts] if packed else parts
    starts = [sum(map(len, parts[:i])) for i in range(9)]
    data = bytearray(b"".join(parts))
    for hurt in (1, 4, 5):
        at = starts[hurt] + len(parts[hurt]) // 2
        data[at:at + 4] = b"\xff\x00\xff\x00"
    del data[starts[7] + len(parts[7]) - 20:]
    found = salvage(bytes(data))
    assert [h["warc-record-id"] for h, _ in found.records] == [f"<urn:page:{i}>" for i in (0, 2, 3, 6)]
    lost = {i for start, stop, _ in found.gaps for i in range(8) if start <= starts[i] < stop}
    assert lost == {1, 4, 5, 7} and max(stop for _, stop, _ in found.gaps) == len(data)
    assert salvage(b"") .records == [] and salvage(b"no archive").gaps == [(0, 10, "no record head")]


def test_plain_records_beside_gzip_members():
    # Made-up payloads that hold gzip members, and damage made up for the test.
    inner = gzip_member(record(99, None, b"inside a payload"))
    payloads = [b"before " + EMPTY_MEMBER + b" after", b"before " + inner + b" after", b"plain"]
    parts = [record(i, None, payload) for i, payload in enumerate(payloads)]
    found = salvage(b"".join(parts))
    assert [body for _, body in found.records] == payloads and found.gaps == []
    hurt = bytearray(gzip_member(record(7, None, b"damaged" * 50)))
    hurt[len(hurt) // 2:len(hurt) // 2 + 4] = b"\xff\x00\xff\x00"
    found = salvage(bytes(hurt) + b"".join(parts) + gzip_member(record(8, None, b"last")))
    assert [body for _, body in found.records] == [*payloads, b"last"]
    assert [gap[:2] for gap in found.gaps] == [(0, len(hurt))]


def http_record(content, **digests):
    names = {"payload": "WARC-Payload-Digest", "block": "WARC-Block-Digest"}
    head = "".join(f"{names[name]}: {digest}\r\n" for name, digest in digests.items())
    return (f"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http; msgtype=response\r\n{head}"
            f"Content-Length: {len(content)}\r\n\r\n").encode() + content + b"\r\n\r\n"


def test_digests_of_http_records():
    # Made-up responses; the damage keeps their length.
    page, head = b"<p>page</p>" * 9, b"HTTP/1.1 200 OK\r\nServer: x\r\n"
    sent = head + b"\r\n" + page
    chunked = head + b"Transfer-Encoding: chunked\r\n\r\n" + b"b\r\n" + page[:11] + b"\r\n58;x=y\r\n" + page[11:] + b"\r\n0\r\n\r\n"
    sha1 = "sha1:" + sha1_base32(page)
    good = [http_record(sent, payload=sha1), http_record(chunked, payload=sha1), http_record(sent, payload="sha1:" + hashlib.sha1(page).hexdigest()),
            http_record(chunked, payload="sha1:" + sha1_base32(chunked.partition(b"\r\n\r\n")[2])), http_record(sent, payload="other:1"),
            http_record(sent, block="sha256:" + hashlib.sha256(sent).hexdigest()), http_record(sent)]
    found = salvage(b"".join(good))
    assert len(found.records) == len(good) and found.gaps == []
    for whole in good[:4]:
        assert [reason for *_, reason in salvage(whole.replace(b"<p>page", b"<p>pagf", 1)).gaps] == ["payload digest differs"]
    assert [reason for *_, reason in salvage(good[5].replace(b"Server: x", b"Server: y")).gaps] == ["block digest differs"]
