"""Test the pigeonring recall guarantee, and SimHash fingerprints and groups against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from martwright.llm.simhash_dedup import (
    Pigeonring,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.comparing import assert_same_rows, rows
from tests.llm.building import (
    DOCS_SCHEMA,
    INTERNAL_COLUMN_NAMES,
    make_edge_case_docs,
    random_text,
    reference_connected_components,
    with_clashing_columns,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


@pytest.mark.parametrize(
    ("distance", "indexed"), [(4, 1), (4, 3), (4, 5), (3, 9), (0, 3), (7, 2)]
)
def test_pairs_within_hamming_distance_share_a_key_and_pass_chain_filter(
    distance, indexed
):
    ring = Pigeonring(distance, indexed)
    rng = random.Random(1)
    key_masks = ring.key_masks()
    chain_masks = ring.chain_masks().tolist()
    for _ in range(5_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(
            not flipped_bits & mask
            and all(
                (flipped_bits & bits).bit_count() <= n
                for n, bits in enumerate(chain_masks[start])
            )
            for start, mask in key_masks
        )
    assert {chain[-1] for chain in chain_masks} == {2**64 - 1}


def test_longer_chains_produce_more_and_wider_keys():
    key_masks = [
        Pigeonring(4, chain_length).key_masks() for chain_length in range(1, 6)
    ]
    assert [len(masks) for masks in key_masks] == [5, 10, 25, 70, 210]
    assert min(mask.bit_count() for _, mask in key_masks[2]) >= 24


def test_groups_match_brute_force_with_skewed_buckets(frame, at_any_scale):
    rng = random.Random(2)
    base_docs = [random_text(rng, 150).split() for _ in range(12)]
    texts = []
    for _ in range(300):
        words = list(base_docs[rng.choice([0, rng.randrange(12)])])
        for _ in range(rng.randrange(4)):
            words[rng.randrange(150)] = random_text(rng, 1).title()
        texts.append(rng.choice(" \n\t").join(words))
    docs = [
        *zip(rng.sample(range(5_000), 300), texts, strict=True),
        *make_edge_case_docs(),
    ]
    fingerprints = {id_: reference_simhash(text) for id_, text in docs}
    distances = {
        pair: (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count()
        for pair in combinations(fingerprints, 2)
    }
    assert {0, 4, 5} <= set(distances.values())
    groups = reference_connected_components(
        fingerprints, (pair for pair, distance in distances.items() if distance <= 4)
    )
    result_df = group_near_duplicates(
        frame(DOCS_SCHEMA, docs), ring=Pigeonring(block_rows=8)
    )
    actual = [
        (id_, signed_hash % 2**64, group)
        for id_, signed_hash, group, _ in rows(result_df)
    ]
    assert_same_rows(
        actual, [(id_, fingerprints[id_], groups[id_]) for id_ in fingerprints]
    )


def test_keeps_one_row_per_duplicate_group(frame):
    docs = [
        (3, "a b"),
        (3, "a b"),
        (4, "A  b"),
        (None, "a b"),
        (None, "alone"),
        (8, ""),
        (7, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(frame(DOCS_SCHEMA, docs))
    )
    expected = [(3, "a b"), (None, "alone"), (7, None)]
    assert_same_rows(
        deduplicated_df, [(*doc, *INTERNAL_COLUMN_NAMES) for doc in expected]
    )
