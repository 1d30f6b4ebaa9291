import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from marquee.llm import exact_duplicates as ed


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    return sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    )


def test_groups_equal_those_found_one_by_one(documents):
    assert sorted(map(tuple, ed.duplicate_groups(documents).collect())) == expected(documents.collect())


def test_texts_that_share_a_digest_are_told_apart(documents):
    weak = ed.duplicate_groups(documents, digest=lambda text: F.length(text) % 7).drop("digest")
    assert sorted(map(tuple, weak.collect())) == [r[:4] for r in expected(documents.collect())]


def test_one_row_of_each_text_stays_with_all_its_columns(documents):
    kept = ed.without_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r[1] for r in expected(documents.collect())})


def test_no_rows(no_documents):
    assert ed.duplicate_groups(no_documents).count() == 0
    assert ed.without_duplicates(no_documents).count() == 0
