"""Archives of pages: exact round trips, and ZIP directories of all kinds."""

import hashlib
import io
import zipfile

import pytest

from holdwise.llm import web_archives

SCHEMA = "page_id long, url string, html string, digest string, salt int"


def test_archives_return_every_page(spark, scratch_dir):
    # made-up pages
    long, other = "<p>é" * 400, "x" * 999
    html = {1: long, 2: None, 3: "", 4: long, 5: other, 6: other, 7: long + "\r\n\r\n", 9: long, None: long, 11: "y" * 40_000}
    rows = [(k, f"http://a.example/{k} \n ü", h, "d", 1) for k, h in html.items()] + [(9, None, long, "d", 1)]
    listing = web_archives.write_packages(spark.createDataFrame(rows, SCHEMA), scratch_dir + "/a", package_bytes=300)
    assert listing.count() > 1 and listing.agg({"n_records": "sum"}).first()[0] == len(rows)
    found = web_archives.read_packages(listing, range_bytes=200).collect()
    assert len(found) == len(rows)
    for r in found:
        full = (html[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(full), hashlib.sha1(full).hexdigest())
        revisit = r.page_id in (1, 4, None)
        assert (r.record_type, r.refers_to) == (("revisit", 9) if revisit else ("response", None))
        assert r.payload == (None if revisit else full)
    assert {r.url for r in found if r.page_id == 4} == {"http://a.example/4%20%0A%20%C3%BC"}


def test_no_pages(spark):
    assert web_archives.archived_pages(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_stored_members_are_found(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)  # at 10 bytes all sizes take the wide form
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("first.txt", b"a" * 50)
        package.writestr("packed.txt", b"b" * 50, zipfile.ZIP_DEFLATED)
        package.writestr("ü/last.txt", b"c" * 20)
        package.comment = b"a comment with PK\5\6 in it"
    data = out.getvalue()
    found = web_archives.stored_members(lambda start, length: data[start : start + length], len(data))
    assert {name: data[start : start + length] for name, (start, length) in found.items()} == {
        "first.txt": b"a" * 50,
        "ü/last.txt": b"c" * 20,
    }
    with pytest.raises(ValueError):
        web_archives.stored_members(lambda start, length: b"x" * length, 40)
