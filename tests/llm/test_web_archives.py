import base64
import hashlib
import zipfile

import pytest

from playlens.llm import web_archives as archives
from playlens.llm.storage import open_file, read_range

SCHEMA = "page_id long, url string, html string"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def read(spark, folder, rows, **options):
    archives.write_packages(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as digest", "2 as id").repartition(3), folder, **options)
    return archives.read_packages(spark, folder).collect()


def test_pages_come_back_and_copies_are_revisits(spark, tmp_path):
    page = "<p>é\r\n\r\nWARC/1.1 </p>" * 50
    rows = [(5, "http://a/é", page), (3, "http://b/ c\r\nX: y", page), (9, None, page), (1, "u", None), (2, "u", ""), (4, "u", "x" * 300_000), (-7, "u", "é")]
    found = {int(r.record_id.removeprefix(archives.RECORD_ID)): r for r in read(spark, f"{tmp_path}/a", rows)}
    assert len(found) == len(rows)
    for name, _, html in rows:
        same = min(i for i, _, other in rows if (other or "") == (html or ""))
        r = found[name]
        assert (r.payload_bytes, r.payload_digest) == (len((html or "").encode()), digest(html))
        assert r.record_type == ("response" if same == name else "revisit")
        assert r.refers_to == (None if same == name else f"{archives.RECORD_ID}{same}")
        assert r.payload == ((html or "").encode() if same == name else None)


def test_short_payloads_may_be_repeated(spark, tmp_path):
    found = read(spark, f"{tmp_path}/s", [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc"), (None, "u", "abc")], least_revisit=3)
    assert sorted((r.record_id[9:], r.record_type) for r in found) == [("", "revisit"), ("1", "response"), ("2", "response"), ("3", "response"), ("4", "revisit")]
    assert read(spark, f"{tmp_path}/e", []) == []


@pytest.mark.parametrize("limit", [None, 10])
def test_members_of_plain_and_wide_zip_files(tmp_path, monkeypatch, limit):
    if limit:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    path = f"{tmp_path}/x.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.comment = b"PK and more"
        for i in range(5):
            z.writestr(f"m{i}", b"data" * (i + 30), zipfile.ZIP_DEFLATED if i == 4 else zipfile.ZIP_STORED)
    with open_file(path) as file:
        members = archives.zip_members(file)
        assert [(m.name, m.stored) for m in members] == [(f"m{i}", i < 4) for i in range(5)]
        assert all(read_range(file, m.start, m.size) == b"data" * (i + 30) for i, m in enumerate(members[:4]))


def test_more_members_than_a_plain_directory_can_count(tmp_path):
    path = f"{tmp_path}/many.zip"
    with zipfile.ZipFile(path, "w") as z:
        for i in range(66_000):
            z.writestr(zipfile.ZipInfo(str(i)), b"")
    with open_file(path) as file:
        assert len(archives.zip_members(file)) == 66_000
    with open(f"{tmp_path}/other", "wb") as other:
        other.write(b"no archive")
    with open_file(f"{tmp_path}/other") as file, pytest.raises(ValueError):
        archives.zip_members(file)
