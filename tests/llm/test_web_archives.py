import gzip
import tracemalloc

from pyspark.sql import functions as F

from tidemark.llm import web_archives as wa
from tidemark.session import work_dir

# Made-up archives: both versions, a URL with a space, a payload without server headers, damage.
BODY = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nWARC/1.1\r\n\r\nbody"
NAMES = {1: b"URL IP-address Archive-date Content-type Archive-length", 2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def archive(version, records):
    block = b"%d 0 me\n%s\n" % (version, NAMES[version])
    out = b"filedesc://f 0.0.0.0 20010101000000 text/plain %d\n%s\n" % (len(block), block)
    more = b"" if version == 1 else b" 200 - - 0 f"
    return out + b"".join(b"%s 1.2.3.4 %s text/html%s %d\n%s\n" % (url, date, more, len(body), body) for url, date, body in records)


def test_versions_and_damage():
    data = archive(1, [(b"http://a/x y", b"20010203040506", BODY)]) + b"garbage here\n" + b"http://b/ 1.2.3.4 2001 text/html 5\nplain\n"
    good, bad, plain = wa._parse_arc("f", data)
    assert (good["url"], good["status"], good["payload"]) == ("http://a/x y", 200, b"WARC/1.1\r\n\r\nbody")
    assert bad["problem"] and bad["payload"] == b"garbage here\n"
    assert (plain["http_head"], plain["payload"]) == (b"", b"plain")
    (second,) = wa._parse_arc("f", archive(2, [(b"http://a/", b"20010203040506", BODY)]))
    assert (second["version"], second["status"]) == (2, 200)
    assert list(wa._parse_arc("f", b"")) == []


def test_a_record_cut_short_loses_no_other():
    # Made-up damage: the first header declares more bytes than the file has.
    data = b"http://a/ 1.2.3.4 2001 text/html 99999999999999\nlost\n\n" + b"http://b/ 1.2.3.4 2001 text/html 5\nplain\nhttp://c/ 1.2"
    bad, plain, rest = wa._parse_arc("f", data)
    assert bad["problem"] and bad["position"] == 0 and bad["payload"].endswith(b"lost\n\n")
    assert (plain["url"], plain["payload"], plain["position"]) == ("http://b/", b"plain", data.index(b"http://b/"))
    assert rest["problem"] and rest["payload"] == b"http://c/ 1.2" and rest["position"] == data.index(b"http://c/")


def test_one_record_is_unpacked_at_a_time():
    pages = [(b"http://a/%d" % k, b"20010203040506", b"x" * 1_000_000) for k in range(50)]
    data = gzip.compress(archive(1, pages))
    del pages
    tracemalloc.start()
    assert sum(len(row["payload"]) for row in wa._parse_arc("f", data)) == 50_000_000
    assert tracemalloc.get_traced_memory()[1] < 10_000_000
    tracemalloc.stop()


def test_round_trip(spark):
    records = [(b"http://a/%d" % k, b"2001020304050%d" % k, BODY + b"\xff" * (k % 2)) for k in range(6)]
    rows = [("f", k, r) for k, r in enumerate(wa._parse_arc("f", archive(1, records)))]
    fields = ["url", "ip", "archived_at", "http_head", "payload", "payload_digest"]
    schema = "archive string, position long, url string, ip string, archived_at string, http_head binary, payload binary, payload_digest string"
    captures = spark.createDataFrame([(f, k, *(r[x] for x in fields)) for f, k, r in rows], schema).withColumn("problem", F.lit(None).cast("string"))
    path = work_dir(spark, "warc")
    wa.write_warc(captures, "archived_at", path)
    found = {r.url: r for r in wa.read_warc(spark, path).collect()}
    assert {url: r.record_type for url, r in found.items()} == {f"http://a/{k}": "response" if k > 3 else "revisit" for k in range(6)}
    assert bytes(found["http://a/5"].payload) == b"WARC/1.1\r\n\r\nbody\xff" and found["http://a/5"].date == "2001-02-03T04:05:05Z"
    assert all(found[f"http://a/{k}"].refers_to_id == found[f"http://a/{4 + k % 2}"].record_id for k in range(4))
