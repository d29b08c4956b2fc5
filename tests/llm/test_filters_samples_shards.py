"""The filter audit, the target sample and the shards against plain loops. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations, product

import pytest

from shopledger.llm import filter_audit, sharding, target_sampling

SCHEMA = "doc_id bigint, text string, source string, shard string, failed string, position int"


@pytest.fixture(scope="module")
def rows():
    """Ids, texts and sources with nulls, blanks, copies, a very long text and a repeated row."""
    r = random.Random(4)
    words = ["Alpha", "beta", "gamma", "DELTA", "épsilon", "straße", "x1", "a-b", "50%", "\n", "ß", "z" * 300]
    texts = [" ".join(r.choices(words[: r.randint(2, 12)], k=r.randint(0, 120))) for _ in range(60)]
    texts += [None, "", " ", "\t\x0b", "word " * 30_000, *texts[:20], *texts[:5]]
    found = [(i, text, r.choice(["a", "b", "b", None, ""])) for i, text in enumerate(texts)]
    return [*found, found[3], (None, texts[0], "a"), (None, "no id", "a")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "x", "x", 1) for row in rows], SCHEMA).repartition(5)


def failed_filters(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": copy,
    }
    return {name for name, fails in tests.items() if fails}


def test_every_filter_order_removes_what_a_loop_removes(spark, docs, rows):
    labels = [(i, i % 3 == 0, i % 5 == 0) for i in range(0, 80, 2)] + [(0, 0, None), (None, 1, 1)]
    marks = spark.createDataFrame([(i, int(q), None if t is None else int(t)) for i, q, t in labels], "doc_id int, quality int, toxic int")
    good, toxic = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    want = Counter()
    for i, text, source in rows:
        fails = failed_filters(text or "", i is not None and first[text or ""] < i)
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order):
                here = (source or "", "".join(order), step + 1)
                removed = name in fails and not gone
                want[here, "redundant"] += name in fails and gone
                gone |= name in fails
                want[here, "kept"] += not gone
                want[here, "removed"] += removed
                want[here, "unique_fails"] += fails == {name}
                want[here, "good_lost"] += removed and i in good and i is not None
                want[here, "toxic_lost"] += removed and i in toxic and i is not None
                want[here[0], name] += removed
    got = filter_audit.audit_filters(docs, marks).collect()
    assert len(got) == 3 * 600
    for row in got:
        here = (row.part, row.filter_order, row.step)
        assert [row[c] for c in filter_audit.COUNTS] == [want[here, c] for c in filter_audit.COUNTS], here
        assert row.shapley == want[row.part, row.filter_order[row.step - 1]]


def hashed(text, longest):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 100 for run in runs]


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_sample_is_the_one_a_loop_draws(spark, docs, rows, longest):
    aims = ["beta gamma beta", None, "", "épsilon x1 ALPHA"]
    target = spark.createDataFrame([(t,) for t in aims], "text string")
    corpus = Counter(b for _, text, _ in rows for b in hashed(text, longest)[1])
    aim = Counter(b for text in aims for b in hashed(text, longest)[1])
    s, t = sum(corpus.values()), sum(aim.values())
    gains = [math.floor(1000 * math.log((aim[b] + 1) * (s + 100) / ((corpus[b] + 1) * (t + 100)))) for b in range(100)]
    want = []
    for i, text, _ in rows:
        n_words, buckets = hashed(text, longest)
        drawn = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        weight = sum(gains[b] for b in buckets)
        want.append((i, n_words, len(buckets), weight, weight + noise))
    found = target_sampling.resample(docs, target, percent=30, buckets=100, longest=longest).collect()
    plain = [tuple(row)[:5] for row in found]
    assert Counter(plain) == Counter(want)
    allowed = sorted((-row[4], row[0] if row[0] is not None else -1) for row in want if row[1] >= 20)
    drawn = sorted((row["rank"], -row.score, row.doc_id if row.doc_id is not None else -1) for row in found if row["rank"])
    assert drawn == [(at + 1, *row) for at, row in enumerate(allowed[: len(allowed) * 30 // 100])]


def test_shards_are_gapless_and_keep_copies_together(docs, rows):
    found = sharding.assign_shards(docs, shards=4).collect()
    texts = {i: text or "" for i, text, _ in rows if i is not None}
    assert Counter(row.doc_id for row in found) == Counter(i for i, _, _ in rows)
    shard_of = {}
    for row in found:
        if row.doc_id is not None:
            text = texts[row.doc_id].encode()
            assert (row.size, row.text_crc32) == (len(text) + 8, zlib.crc32(text))
            assert shard_of.setdefault(text, row.shard) == row.shard
    slots = sorted((row.shard, row.slot) for row in found)
    counts = Counter(shard for shard, _ in slots)
    assert slots == [(shard, slot) for shard in sorted(counts) for slot in range(counts[shard])]


def one_by_one(sizes, capacity):
    """Room left in each shard after best fit decreasing, one group at a time."""
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [room for room in rooms if room >= size]
        if fitting:
            rooms[rooms.index(min(fitting))] -= size
        else:
            rooms.append(max(capacity, size) - size)
    return sorted(rooms)


def test_packing_runs_of_equal_sizes_equals_packing_one_by_one():
    r = random.Random(5)
    for _ in range(300):
        groups = r.choices(range(1, r.choice([4, 12, 60])), k=r.randint(0, 60))
        sizes, capacity = sorted(Counter(groups).items(), reverse=True), r.randint(20, 70)
        runs = sharding.best_fit_decreasing(sizes, capacity)
        held, order = Counter(), iter(sorted(groups, reverse=True))
        for n, shard in runs:
            held[shard] += sum(next(order) for _ in range(n))
        assert next(order, None) is None
        assert sorted(max(capacity, load) - load for load in held.values()) == one_by_one(groups, capacity)


def test_shards_are_nearly_equal_and_a_large_group_stays_alone():
    r = random.Random(6)
    groups = [90_000, *(r.randint(8, 900) for _ in range(2000))]
    runs = sharding.near_equal_shards(sorted(Counter(groups).items(), reverse=True), 12)
    loads, order = Counter(), iter(sorted(groups, reverse=True))
    for n, shard in runs:
        loads[shard] += sum(next(order) for _ in range(n))
    assert next(order, None) is None and sorted(loads) == list(range(12))
    largest, *others = sorted(loads.values(), reverse=True)
    assert largest == 90_000 or largest - min(loads.values()) < 900
    assert others[0] - others[-1] < 900


def test_empty_tables_give_empty_results(spark, docs):
    nothing, labels = docs.limit(0), spark.createDataFrame([], "doc_id int, quality int, toxic int")
    assert filter_audit.audit_filters(nothing, labels).count() == 0
    assert target_sampling.resample(nothing, nothing).count() == 0
    assert sharding.assign_shards(nothing).count() == 0
    assert filter_audit.audit_filters(docs, labels).where("good_lost > 0").count() == 0


def test_matrix_checksums_equal_single_ones():
    import pyarrow as pa

    r = random.Random(7)
    features = [r.randbytes(n) for n in [*range(210), *r.choices(range(30), k=500)]]
    found = target_sampling.checksums(pa.array(features, pa.large_binary())[3:])
    assert found.tolist() == [zlib.crc32(f) for f in features[3:]]
