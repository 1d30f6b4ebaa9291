import gzip
import hashlib
import os
import random

import pytest

from marquee.llm import web_archive as wa
from marquee.session import output_path


def pages(spark):
    """Made-up pages: repeated, empty, null, long, and one that holds gzip headers as text."""
    rng = random.Random(1)
    texts = ["<p>" + "".join(rng.choices("abcdé \r\n", k=n)) for n in (10, 99, 100, 500, 4000, 300_000)]
    texts += [None, "", "x" * 97, "y" * 100, "\x1f\u008b\x08" * 60, "WARC/1.1\r\n\r\n" * 20]
    rows = [(i, None if i == 3 else f"http://a.example/é\r\n{i}", t, "clash") for i, t in enumerate(texts * 3)]
    return spark.createDataFrame([*rows, rows[4]], "page_id long, url string, html string, digest string").repartition(3)


def expected(rows):
    first, found = {}, []
    for page_id, html in sorted((r.page_id, (r.html or "").encode()) for r in rows):
        one = first.setdefault(html, page_id) if len(html) >= 100 else page_id
        found.append((page_id, "response" if one == page_id else "revisit", None if one == page_id else one, len(html), hashlib.sha256(html).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("split_bytes", [1000, 1 << 26])
def test_pages_read_back_once_each_whatever_the_splits(spark, split_bytes):
    table, folder = pages(spark), output_path(spark, "archive_test")
    files = wa.write_archives(table, folder)
    rows = wa.read_archives(spark, files, folder, split_bytes).collect()
    number = lambda name: int(name[len(wa.RECORD_PREFIX) : -1]) if name else None
    found = [(number(r.record_id), r.record_type, number(r.refers_to), r.payload_bytes, r.payload_digest[7:]) for r in rows]
    assert sorted(found, key=str) == expected(table.collect())
    assert all((r.payload is None) == (r.record_type == "revisit") for r in rows)
    assert all(hashlib.sha256(r.payload).hexdigest() == r.payload_digest[7:] for r in rows if r.payload is not None)
    assert gzip.open(files[0][0]).read().startswith(b"WARC/1.1\r\n")


def test_broken_members_are_passed_over():
    good = gzip.compress(b"WARC/1.1\r\nWARC-Type: response\r\n\r\nblock\r\n\r\n")
    noise = os.urandom(50) + wa.GZIP_MAGIC + b"\x00" * 20
    data = noise + good + gzip.compress(b"no archive") + good[:-9] + good
    found = list(wa.members(data, 0, len(data), lambda: b""))
    assert [at for at, _ in found] == [len(noise), len(data) - len(good)]


def test_no_pages(spark):
    folder = output_path(spark, "archive_test")
    files = wa.write_archives(pages(spark).limit(0), folder)
    assert wa.read_archives(spark, files, folder).count() == 0
    assert wa.read_archives(spark, [], folder).count() == 0
