"""Operators on web pages: url rules, archives and visible text."""

from __future__ import annotations

import gzip
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from glyphkit.llm import archives
from glyphkit.llm.archives import INDEX, read_archives, stored_members, unpacked, write_archives
from glyphkit.llm.html_text import page_texts, visible_text
from glyphkit.llm.urls import TokenRule, judge_urls, matcher

URLS = {
    "https://WWW.Example.com/en/1?x=/fr/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "http://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://a.net/fr/x#y": ("a.net", "/fr/x", "net/fr/", "block"),
    "http://a.com": ("a.com", "", None, "allow"),
    "a.com/x": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "x\n://É.COM?q://b.net/fr/": ("É.com", "", None, "allow"),
}


def test_site_rules(spark):
    pages = spark.createDataFrame([(i, url, "t") for i, url in enumerate(URLS)], "page_id long, url string, host string")
    found = judge_urls(pages).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in found] == list(URLS.values())
    assert judge_urls(pages.limit(0)).count() == 0


def test_token_rules(spark):
    labelled = [(f"http://s{k}.org/casino/{k}", "block") for k in range(20)] + [(f"http://s{k}.org/news/{k}", "allow") for k in range(20)]
    pages = spark.createDataFrame([(1, "http://new.org/casino/x"), (2, "http://new.org/news/y"), (3, "http://new.org/z")], "page_id long, url string")
    found = judge_urls(pages, labelled=spark.createDataFrame(labelled, "url string, verdict string")).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == [(None, "block"), (None, "allow"), (None, "allow")]
    assert found[0].token_rule and found[2].token_rule is None


def test_token_rules_on_any_label_and_part(spark):
    labelled = [(f"http://{'ads' if k % 2 else 'www'}.s{k}.org/", "block" if k % 2 else "allow") for k in range(40)]
    labelled += [(f"http://t{k}.net/x/y/{'casino' if k % 2 else 'news'}/{k}", "block" if k % 2 else "allow") for k in range(40)]
    urls = ["http://ads.new.org/", "http://a.ads.new.org/", "http://www.new.org/", "http://new.net/x/y/casino/z", "http://new.net/x/y/z/casino", "http://new.net/x/y/news"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                       labelled=spark.createDataFrame(labelled, "url string, verdict string")).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "block", "allow", "block", "block", "allow"]
    assert all(r.token_rule for r in found)


def test_matcher_equals_search_through_all_rules():
    rules = [TokenRule(tokens, "block", 1.0) for tokens in (("a", "b"), ("a",), ("b", "c"), ("d", "e", "f"), ("c",))]
    for k in range(64):
        own = [t for i, t in enumerate("abcdef") if k >> i & 1]
        assert matcher(rules)(own) == next((r for r in rules if set(r.tokens) <= set(own)), None)


def test_archives_round_trip(spark, tmp_path):
    long, html = "é" * 600, [None, "", "short", "short", "x" * 999, "x" * 999]
    rows = [(i, f"http://a.com/{i} é\r\n", h) for i, h in enumerate([*html, long, long, long, "y" * 1000])]
    rows += [(8, None, long), (None, "u", long), (None, None, "z" * 2000), (None, None, "z" * 2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    packages = write_archives(pages, str(tmp_path / "a"), most_bytes=500)
    found = read_archives(spark, packages, with_payload=True).collect()
    want = []
    for page_id, _, h in rows:
        payload = (h or "").encode()
        refers = 8 if h == long and page_id != 8 else None
        want.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "response" if refers is None else "revisit", refers,
                     payload if refers is None else None))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert packages.count() > 1
    assert read_archives(spark, write_archives(pages.limit(0), str(tmp_path / "b"))).count() == 0


def test_members_of_any_size():
    records = [b"", b"a" * 100, bytes(range(256)) * 500, b"last"]
    data = b"".join(map(gzip.compress, records))
    for step in (1, 7, 1 << 14):
        assert list(unpacked(data[k:k + step] for k in range(0, len(data), step))) == records
    with pytest.raises(ValueError, match="cut off"):
        list(unpacked([data[:-1]]))


def record(kind: str, number: int, block: bytes, **fields: str) -> bytes:
    """A gzipped record as another writer might make it."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{number}>", "Content-Length": str(len(block))} | \
        {name.replace("_", "-"): value for name, value in fields.items()}
    head = "WARC/1.0\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n")


@pytest.mark.parametrize("most", [1, 8_000_000])
def test_packages_of_other_writers(spark, tmp_path, monkeypatch, most):
    # Made up for the test: two members with records that no index lists, a third without any index.
    http = {"Content_Type": "application/http; msgtype=response", "WARC_Target_URI": "http://a.com/"}
    page = b"HTTP/1.1 200 OK\r\nX-Name: \xe9\r\n\r\n<p>one"
    digest = hashlib.sha1(b"<p>one").hexdigest()
    members = {
        "one.warc.gz": [record("warcinfo", 1, b"software: x"), record("response", 2, page, WARC_Payload_Digest=f"sha1:{digest}", **http),
                        record("request", 3, b"GET / HTTP/1.1\r\n\r\n", Content_Type="application/http; msgtype=request")],
        "two.warc.gz": [record("resource", 4, b"\0\1", Content_Type="image/png", WARC_Payload_Digest="sha256:00"),
                        record("revisit", 5, b"", WARC_Refers_To="<urn:uuid:2>", WARC_Payload_Digest=f"sha1:{digest}")],
        "three.warc.gz": [record("response", 6, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n1\r\na\r\n0\r\n\r\n",
                                 WARC_Payload_Digest=f"sha1:{hashlib.sha1(b'a').hexdigest()}", **http)]}
    path = tmp_path / "other.zip"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        for name, records in members.items():
            package.writestr(f"archive/{name}", b"".join(records))
        line = 'com,a)/ 20200101000000 {"url": "http://a.com/", "offset": "%d", "length": "%d", "filename": "%s"}\n'
        one, two = members["one.warc.gz"], members["two.warc.gz"]
        package.writestr("indexes/a.cdxj", '!meta {"format": "x"}\n' + line % (len(one[0]), len(one[1]), "one.warc.gz"))
        package.writestr("indexes/b.cdx.gz", gzip.compress((line % (len(two[0]), len(two[1]), "two.warc.gz")).encode()))
    monkeypatch.setattr(archives, "RANGE_BYTES", most)
    ranges = list(archives._ranges(iter([pa.RecordBatch.from_pydict({"path": [str(path)]})])))
    assert ranges[0].num_rows == (5 if most == 1 else 3)
    found = read_archives(spark, spark.createDataFrame([(str(path),)], "path string"), with_payload=True).orderBy("record_id").collect()
    assert [(r.record_id, r.record_type, r.payload_bytes) for r in found] == [
        (f"<urn:uuid:{k}>", kind, size) for k, kind, size in
        [(1, "warcinfo", 11), (2, "response", 6), (3, "request", 0), (4, "resource", 2), (5, "revisit", None), (6, "response", 11)]]
    assert found[1].payload_digest == found[4].payload_digest == digest and bytes(found[1].payload) == b"<p>one"
    assert found[4].refers_to_id == "<urn:uuid:2>" and found[4].payload is None and found[1].page_id is None


class File(io.BytesIO):
    def size(self) -> int:
        return len(self.getvalue())


def test_members_of_packages(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):  # a low limit makes the writer use ZIP64 fields throughout
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        file = File()
        with zipfile.ZipFile(file, "w") as package:
            for name, data in (("first", b"a" * 100), (INDEX, b"b" * 50)):
                package.writestr(name, data)
            package.comment = b"PK comment"
        for name, data in (("first", b"a" * 100), (INDEX, b"b" * 50)):
            offset, size = stored_members(file)[name]
            assert file.getvalue()[offset:offset + size] == data
    with pytest.raises(ValueError, match="no ZIP directory"):
        stored_members(File(b"nothing"))


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain", "plain"), ("<p>one<p>two", "one\n\ntwo"), ("a<br>b<br><br>c", "a\nb\n\nc"),
    ("<ul><li>a<li>b</ul><ol><li>x<li>y</ol>", "- a\n- b\n\n1. x\n2. y"),
    ("<head><title>t</title></head><body>v<script>s</script><style>c</style><div hidden>h</div><i style='display: none'>n</i></body>", "v"),
    ("<table><tr><th>name<th>n<tr><td>long name<td>1</table>after", "name       n\nlong name  1\n\nafter"),
    ("<pre>a\n  b</pre>", "a\n  b"), ("x &amp; y&nbsp;<b>z</b>!", "x & y z!"), ("</div></p>stray<", "stray<"),
    ("<table><caption>c</caption><tr><td>a</table>", "c\na"),
    ("<head><title>t</title><p>no end of head", "no end of head"), ("<head><meta charset=x>text", "text"),
    ("<table><tbody>x<tr>y<td>a<td>b</table>", "xy\na  b"), ("<table><form><tr><td>a<td>b</form></table>c", "a  b\n\nc"),
    ("<td>a</td><td>b</td>", "a b"), ("<svg><title>t</title><text>s</text></svg>", "s"),
    ("<ul><li>a<ol><li>b<li>c</ol><li>d</ul>e", "- a\n  1. b\n  2. c\n- d\n\ne"),
    ("<table><tr><td>a<table><tr><td>x<td>y</table><td>b</table>", "a     b\n\nx  y"),
    ("<table><tr><td><h2>T</h2><p>one</p><p>two</p><ul><li>x<li>y</ul><pre>a\n  b</pre><td>side</table>", "T    side\n\none\n\ntwo\n\n- x\n- y\n\na\n  b"),
    ("<table><tr><td colspan=2>wide heading<td>c<tr><td>1<td>2<td>3</table>", "wide heading  c\n1  2          3"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<p>Size <select><option>S<option selected>M<option>L</select> only", "Size M only"),
    ("<select><optgroup label=g><option>first</option><option>second</option></optgroup></select>", "first"),
    ("<body hidden>all", ""), ("<dialog>closed</dialog><dialog open>open</dialog>", "open"),
    ("<ol><li>a<li hidden>b<li>c</ol><ol start=7><li>x<li value=9>y<li>z</ol>", "1. a\n2. c\n\n7. x\n9. y\n10. z"),
    ("<table><tr><td>" + "w" * 500 + "<td>x<tr><td>a<td>b</table>", "w" * 500 + "  x\na" + " " * 81 + "b"),
    ("<table><tr><td>" * 3000 + "deep", "deep"), ("<b></i>" * 50_000 + "x", "x"),
])
def test_visible_text(html, text):
    assert visible_text(html) == text


def test_deep_pages(spark):
    pages = spark.createDataFrame([(1, "<div>" * 5000 + "deep"), (2, None), (2, None)], "page_id long, html string")
    assert sorted(map(tuple, page_texts(pages).collect())) == [(1, "deep"), (2, ""), (2, "")]
