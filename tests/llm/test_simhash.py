import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallywick.llm import simhash
from tallywick.llm.scratch import ScratchDirectory
from tallywick.plans.side_tables import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    frame,
    find_connected_components,
    generate_text,
    make_shingles,
    mutate_text,
)

DOCS = [
    *((n, mutate_text(generate_text(400, n % 4), n // 8, n)) for n in range(60)),
    (60, generate_text(400, 0).upper().replace("Ü", "ü").replace("Ç", "ç")),
    (61, "a b c d"),
    *EDGE_CASE_DOCS,
]


def reference_fingerprint(text, shingle_size):
    words = (text or "").encode().lower().split()
    shingles = make_shingles(words, min(shingle_size, len(words)))
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_groups(docs, shingle_size, max_distance):
    fingerprints = [reference_fingerprint(text, shingle_size) for _, text in docs]
    roots = find_connected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), max_distance)
    )
    members = [
        (roots[fingerprint], doc_id)
        for (doc_id, _), fingerprint in zip(docs, fingerprints)
    ]
    min_id_by_root = dict(
        sorted((member for member in members if member[1] is not None), reverse=True)
    )
    return [
        (doc_id, fingerprint, min_id_by_root.get(root))
        for (root, doc_id), fingerprint in zip(members, fingerprints)
    ]


def generate_clustered_values(n_values, seed):
    rng = random.Random(seed)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    while len(values) < n_values:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(rng.choice(values) ^ flip_mask)
    return sorted(set(values))


@pytest.mark.usefixtures("any_size")
def test_groups_match_brute_force(spark):
    rows = simhash.simhash_groups(frame(spark, DOCS)).collect()
    expected = reference_groups(DOCS, 3, 2)
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in rows
        ],
        expected,
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_trie_traversal_finds_each_pair_within_distance_once(distance):
    fingerprints = generate_clustered_values(500, distance)
    leaves = np.array(fingerprints, np.uint64)
    edge_batches = simhash._walk_subtries(leaves, leaves, 0, distance)
    actual = [
        pair
        for batch in edge_batches
        for pair in zip(*np.array(batch).view(np.uint64).tolist())
    ]
    assert sorted(actual) == find_pairs_within_distance(fingerprints, distance)


def test_splitting_oversized_trie_node_preserves_connected_components(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "MAX_NODE_SIZE", 40)
    fingerprints = sorted(
        {
            *generate_clustered_values(300, 1),
            *(0xABC << 52 | n << 45 for n in range(0, 128, 2)),
        }
    )
    nodes_df = create_local_df(
        spark, [(value - (value >> 63 << 64),) for value in fingerprints], "node bigint"
    )
    with ScratchDirectory(spark) as scratch_dir:
        signed_edges = simhash.find_hamming_edges(nodes_df, 3, scratch_dir).collect()
        edges = [(node % 2**64, parent % 2**64) for node, parent in signed_edges]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text(300, 1)
    other_text = generate_text(40, 2)
    docs = [
        (5, text),
        (3, text),
        (3, text),
        (None, text),
        (None, other_text),
        (8, None),
        (7, " "),
    ]
    deduped_df = simhash.drop_near_duplicates(frame(spark, docs))
    assert_same_rows(deduped_df, [(3, text), (None, other_text), (7, " ")])
