import random

import numpy as np
import xxhash

from marquee.llm import near_duplicates as nd


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=2):
    """The smallest key that each key reaches, by comparing all pairs."""
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[a] < group[b]:
                    group[b], changed = group[a], True
    return group


def test_groups_equal_those_of_all_pairs(documents):
    prints = {r.doc_id: plain_simhash(r.text) for r in documents.collect()}
    found = nd.near_duplicate_groups(documents).collect()
    assert len(found) == documents.count()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == plain_groups(prints)


def test_chains_and_crowds_of_fingerprints_are_linked(spark):
    rng = random.Random(3)
    prints = []
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(25):
            prints.append(at)
            at ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            if rng.random() < 0.1:
                at ^= 0b111 << rng.randrange(61)
    centre = rng.getrandbits(64)
    prints += [centre ^ 1 << i for i in range(64)] + [centre ^ 3 << i for i in range(0, 62, 5)]
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = nd.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    groups = {r.node: r.component for r in nd.components(links).collect()}
    by_value = {p: p for p in signed}
    expected = plain_groups({p: p % 2**64 for p in by_value})
    assert {p: groups.get(p, p) for p in by_value} == expected


def test_every_near_pair_meets_at_the_home_of_one():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**63, 300, dtype=np.uint64)
    b = a.copy()
    for _ in range(2):
        b ^= np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)
    row, anchor, home = nd.anchors(a)
    homes = dict(zip(row[home].tolist(), anchor[home].tolist()))
    assert len(homes) == 300
    row, anchor, _ = nd.anchors(b)
    assert set(homes.items()) <= set(zip(row.tolist(), anchor.tolist()))


def test_one_document_of_a_group_stays(documents):
    kept = nd.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    prints = {r.doc_id: plain_simhash(r.text) for r in documents.collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_groups(prints).values()))


def test_no_rows(no_documents):
    assert nd.near_duplicate_groups(no_documents).count() == 0
