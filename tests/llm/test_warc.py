"""Archives round trip, and damaged ones give up everything but the damage."""

import glob
import gzip
import hashlib

from dukaflow.llm import warc

#: Pages made up for the test.
LONG = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 90


def test_round_trip(spark, scratch):
    rows = [(1, "http://a/1", LONG), (5, "http://a/5", LONG), (3, None, LONG), (4, "http://a/\r\n4", "short"), (2, "u", "short")]
    rows += [(6, "u", None), (7, "u", ""), (7, "u", ""), (8, "u", "x" * 20_000_000), (None, "u", "no id")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    warc.write_archives(pages, f"{scratch}/a")
    got = warc.read_archives(spark, f"{scratch}/a").select(
        warc.page_number(warc.F.col("record_id")), "record_type", warc.page_number(warc.F.col("refers_to")),
        "payload_bytes", "payload_digest", "problem",
    )
    want = [
        (n, "revisit" if n in (1, 3) else "response", 5 if n in (1, 3) else None, len((t or "").encode()),
         hashlib.sha1((t or "").encode()).hexdigest(), None)
        for n, _, t in rows
    ]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    for name in glob.glob(f"{scratch}/a/part-*"):
        with gzip.open(name) as file:
            assert file.read(8) in (b"WARC/1.1", b"")


def record(n):
    body = f"HTTP/1.1 200 OK\r\n\r\npage {n}".encode()
    return b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Type: application/http\r\n" \
        b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (n, len(body), body)  # fmt: skip


def read(data):
    """Record numbers, and the gaps' bytes."""
    rows = list(warc.salvage(data))
    return [int(r["record_id"][10:-1]) for r in rows if "record_id" in r], [(r["start"], r["end"]) for r in rows if "problem" in r]


def test_salvage():
    """The damage is done on purpose."""
    for pack in (bytes, gzip.compress):
        parts = [pack(record(n)) for n in range(6)]
        starts = [sum(map(len, parts[:n])) for n in range(7)]
        whole = b"".join(parts)
        assert read(whole) == ([0, 1, 2, 3, 4, 5], [])
        assert read(whole[: starts[5] + 9]) == ([0, 1, 2, 3, 4], [(starts[5], starts[5] + 9)])
        assert read(b"junk" + whole) == ([0, 1, 2, 3, 4, 5], [(0, 4)])
        cut = whole[: starts[2] + 20] + whole[starts[2] + 60 :]
        assert read(cut) == ([0, 1, 3, 4, 5], [(starts[2], starts[3] - 40)])
        assert read(whole[: starts[2]] + b"\0" * 7 + whole[starts[3] :]) == ([0, 1, 3, 4, 5], [(starts[2], starts[2] + 7)])
    assert read(b"") == ([], []) and read(b"nothing") == ([], [(0, 7)])


def test_damaged_record_among_others_in_a_member():
    """The damage is done on purpose."""
    records = [record(n) for n in range(5)]
    records[2] = records[2].replace(b"Content-Length: ", b"Content-Length: 9")
    member = gzip.compress(b"".join(records))
    assert read(member + gzip.compress(record(5))) == ([0, 1, 3, 4, 5], [(0, len(member))])


def test_empty_table(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/b")
    assert warc.read_archives(spark, f"{scratch}/b").count() == 0
