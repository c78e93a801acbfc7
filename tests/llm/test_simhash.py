import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    find_connected_components,
    create_documents_df,
    make_edge_case_rows,
    order_of,
    read_document_rows,
)
from tidemill.llm import queries
from tidemill.llm.arrays import rebatch_by_key
from tidemill.llm.components import connected_components
from tidemill.llm.simhash import (
    RingFilter,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tidemill.sources.tables import create_small_dataframe

UINT64_MASK = (1 << 64) - 1


def compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def is_close(first: int, second: int, distance: int = 3) -> bool:
    return ((first ^ second) & UINT64_MASK).bit_count() <= distance


def brute_force_simhash_dedup(rows):
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    groups = find_connected_components(
        {fingerprint for _, fingerprint in fingerprints}, is_close
    )
    for doc_id, fingerprint in fingerprints:
        yield doc_id, fingerprint, min(
            (
                other_id
                for other_id, other_fingerprint in fingerprints
                if other_fingerprint in groups[fingerprint]
            ),
            key=order_of,
        )


def test_simhash_groups_match_brute_force(spark, sample_tables):
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in brute_force_simhash_dedup(
            read_document_rows(sample_tables)
        )
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, sample_tables).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_near_duplicate_groups_handles_edge_cases(spark, rows):
    actual = near_duplicate_groups(create_documents_df(spark, rows)).collect()
    assert Counter(
        (doc_id, fingerprint & UINT64_MASK, canonical_id)
        for doc_id, fingerprint, canonical_id in actual
    ) == Counter(brute_force_simhash_dedup(rows))


def test_drop_near_duplicates_keeps_one_row_per_group(spark, without_broadcasts):
    docs = create_documents_df(spark, make_edge_case_rows())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [1, 4, 5, 7, 7, None, -9, 1 << 40]
    )


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(0, 2048), (3, 2048), (3, 40), (6, 2048)]
)
def test_link_fingerprints_yields_same_components_as_brute_force(
    spark, distance, bucket_rows
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(150)]
    bit_masks = [1 << position for position in range(64)]
    fingerprints = {
        centre ^ sum(rng.sample(bit_masks, num_flips))
        for centre in centres
        for num_flips in (0, 3, 6)
    }
    fingerprints |= {centres[0] ^ rng.getrandbits(24) for _ in range(400)}
    signed_fingerprints = [fingerprint - (1 << 63) for fingerprint in fingerprints]
    edges = link_fingerprints(
        create_small_dataframe(spark, zip(signed_fingerprints), "node long"),
        distance,
        bucket_rows,
    ).collect()
    pairs = set(map(frozenset, edges))
    expected = find_connected_components(
        signed_fingerprints, lambda first, second: is_close(first, second, distance)
    )
    assert (
        find_connected_components(
            signed_fingerprints, lambda *pair: frozenset(pair) in pairs
        )
        == expected
    )


def test_ring_filter_keeps_pair_only_at_viable_chain_start():
    # All three differing bits are in the second segment, so only the chain that visits it last is viable.
    entries = pa.table(
        {
            "bucket": [0, 0, 2, 2, 3, 3],
            "segment": [0, 0, 2, 2, 3, 3],
            "node": [0, 0b111 << 16] * 3,
        }
    )
    assert RingFilter(entries, 3).viable(np.array([0, 2, 4]), 1).tolist() == [2]


def test_connected_components_of_path_and_star_graphs_spanning_tasks(spark):
    path_nodes = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (7000, 7001),
        (7001, 7000),
    ]
    random.Random(1).shuffle(edges)
    actual = connected_components(
        create_small_dataframe(spark, edges, "node long, other long"),
        links_in_memory=20,
    )
    expected = (
        dict.fromkeys(path_nodes, -100)
        | dict.fromkeys([5000, *range(1000, 1300)], 1000)
        | {7000: 7000, 7001: 7000}
    )
    assert sorted(map(tuple, actual.collect())) == sorted(expected.items())


def test_rebatch_by_key_never_splits_groups():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2], [3], [3], [4, 5])
    ]
    assert [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")] == [
        [1, 1, 1],
        [2],
        [3, 3, 4],
        [5],
    ]
