import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import row_counts, rows
from unstick.llm import queries, simhash
from unstick.llm.components import connected_components
from unstick.llm.simhash import (
    SimHash,
    find_similar_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = Counter(
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    )
    hashes = [
        (xxh64_intdigest(shingle, 42), count) for shingle, count in shingles.items()
    ]
    votes = [
        sum(count for value, count in hashes if value >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > shingles.total())


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(2, 1), (2, 2), (2, 4), (1, 2), (3, 8), (4, 16)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance, segment_bits):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, rng.getrandbits(64), rng.getrandbits(64)]
    for _ in range(400):
        bits_to_flip = rng.sample(
            rng.choice([range(64), [0, 1, 2, 3, 60, 61, 62, 63]]),
            rng.randint(1, distance + 1),
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    signed_records = [(value - (value >> 63 << 64),) for value in set(fingerprints)]
    settings = SimHash(max_distance=distance, segment_bits=segment_bits)
    actual = row_counts(
        find_similar_pairs(table(spark, "bits long", signed_records), settings)
    )
    expected = {
        frozenset(pair)
        for pair in combinations(set(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    }
    assert {frozenset(value % 2**64 for value in pair) for pair in actual} == expected


def test_dense_grid_cell_reduces_segment_width(spark):
    # Each of the lowest 12 two-bit segments has one set bit, so all these fingerprints have the same embedding.
    colliding_fingerprints = [
        sum(1 << 2 * segment + (n >> segment & 1) for segment in range(12))
        for n in range(4096)
    ]
    fingerprints_df = table(
        spark, "bits long", [(value,) for value in colliding_fingerprints]
    )
    assert simhash._choose_segment_width(fingerprints_df, SimHash()) == 1
    assert simhash._choose_segment_width(fingerprints_df.limit(32), SimHash()) == 4
    assert (
        len(set(map(frozenset, row_counts(find_similar_pairs(fingerprints_df)))))
        == 4096 * 12 // 2
    )


@pytest.mark.parametrize("task_links", [40, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, task_links):
    rng = random.Random(0)
    path_nodes = rng.sample(range(-150, 150), 300)
    edges = [*zip(path_nodes, path_nodes[1:]), *((1000, n) for n in range(900, 1000))]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(90)]
    actual = {}
    for node, label in rows(
        connected_components(table(spark, "a long, b long", edges), task_links)
    ):
        actual.setdefault(label, set()).add(node)
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


def test_query_groups_near_duplicates_transitively_matching_brute_force(spark, stored):
    rng = random.Random(0)
    words = generate_text(0, 300)
    texts = []
    for version in range(120):
        words[rng.randrange(len(words))] = f"edit{version}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = [reference_fingerprint(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    components = reference_components(range(len(texts)), edges)
    assert 3 < max(map(len, components.values())) < len(texts)
    actual = rows(
        queries.simhash_groups(
            spark, stored("documents", DOCUMENTS_SCHEMA, enumerate(texts))
        )
    )
    assert actual == [
        (n, f"{value:016x}", min(components[n])) for n, value in enumerate(fingerprints)
    ]


def test_handles_edge_case_rows(spark):
    # Records are (doc_id, text, expected group ID). With two shingles, the vote ties on each bit where the hashes differ.
    records = [
        *[(3, None, 2), (2, "", 2), (None, " \n", 2)],
        *[(5, "Two\tWORDS", 4), (4, "two words", 4), (4, "two  words", 4)],
        *[(6, "É", 6), (7, "é", 7)],
        *[(8, "four words that tie", 8), (None, "nobody's text", None)] * 2,
        (9, " ".join(generate_text(1, 500) * 400), 9),
    ]
    edge_case_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, records), "bits", "rank", "fingerprint"
    )
    expected = Counter(
        (doc_id, f"{reference_fingerprint(text):016x}", group_id)
        for doc_id, text, group_id in records
    )
    assert row_counts(near_duplicate_groups(edge_case_df)) == expected
    deduplicated_df = drop_near_duplicates(edge_case_df)
    assert deduplicated_df.columns == edge_case_df.columns
    assert rows(deduplicated_df, "doc_id") == [
        (None,),
        (2,),
        (4,),
        (6,),
        (7,),
        (8,),
        (9,),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert (
        rows(near_duplicate_groups(documents(spark, [])))
        == rows(drop_near_duplicates(documents(spark, [])))
        == []
    )
