import heapq
import random
import zlib
from collections import Counter, defaultdict

from marquee.llm import shards


def one_by_one(sizes, n):
    heap = [(0, s) for s in range(n)]
    for size in sorted((s for s, count in sizes for _ in range(count)), reverse=True):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
    return sorted(load for load, _ in heap)


def test_dealing_many_at_once_gives_the_loads_of_dealing_one_by_one():
    rng = random.Random(2)
    for n in (1, 2, 5, 16):
        sizes = [(s, rng.choice([1, 2, 30, 400])) for s in rng.sample(range(1, 900), 60)]
        loads = Counter(dict.fromkeys(range(n), 0))
        for size, used, ends in shards.deal(sizes, n):
            assert ends[-1] == dict(sizes)[size]
            for shard, first, end in zip(used, [0, *ends], ends):
                loads[shard] += size * (end - first)
        assert sorted(loads.values()) == one_by_one(sizes, n)


def test_shards_are_even_whole_and_numbered_without_gaps(documents):
    rows, texts = shards.balanced_shards(documents, 4).collect(), {r.doc_id: r.text or "" for r in documents.collect()}
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in documents.collect())
    slots, of_text, loads = defaultdict(list), defaultdict(set), Counter()
    groups = Counter()
    for r in rows:
        raw = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        slots[r.shard].append(r.slot)
        of_text[raw].add(r.shard)
        loads[r.shard] += r["size"]
        groups[raw] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())
    assert sorted(loads[s] for s in range(4)) == one_by_one([(g, 1) for g in groups.values()], 4)


def test_no_rows(no_documents):
    assert shards.balanced_shards(no_documents).count() == 0
