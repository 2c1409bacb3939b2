"""SimHash near duplicates against brute force over rows made up for the test."""

from __future__ import annotations

import random

import xxhash

from stratus.llm import simhash
from stratus.llm.components import connected_components


def _brute_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _brute_components(prints: dict[int, int]) -> dict[int, int]:
    label = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_matches_brute_force(spark):
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "delta", "éta", "theta", "iota", "kappa"]
    base = [rng.choice(words) for _ in range(300)]
    texts = [None, "", " \n", "One", "one two", "ONE two three"]
    for i in range(20):
        changed = list(base)
        changed[i * 7] = "changed"
        texts += [" ".join(changed), "\t".join(rng.choice(words) for _ in range(rng.randint(3, 60)))]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component string")).collect()}
    prints = {i: _brute_fingerprint(t) for i, t, _ in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == _brute_components(prints)


def test_links_of_near_bits_survive_splitting_large_groups(spark):
    rng = random.Random(7)
    centre = rng.getrandbits(64)
    prints = {0: centre}
    while len(prints) < 90:
        near = rng.choice(list(prints.values()))
        for _ in range(rng.randint(1, 5)):
            near ^= 1 << rng.randrange(64)
        if near not in prints.values():
            prints[len(prints)] = near
    signed = [(i, p - 2**64 if p >> 63 else p) for i, p in prints.items()]
    nodes = spark.createDataFrame(signed, "node long, fingerprint long")
    expected = _brute_components(prints)
    for most in (3, 16384):
        found = {r.node: r.component for r in connected_components(simhash.links(nodes, most)).collect()}
        assert {i: found.get(i, i) for i in prints} == expected


def test_empty_table_and_first_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    docs = spark.createDataFrame([(2, "a b c"), (1, "a b c"), (3, None), (4, "")], "doc_id long, text string")
    assert sorted(r.doc_id for r in simhash.keep_first(docs).collect()) == [1, 3]


def test_variants_are_not_collected_to_be_sent_to_every_task(spark):
    prints = spark.range(50).selectExpr("id as node", "xxhash64(id) as fingerprint")
    plan = simhash.links(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
