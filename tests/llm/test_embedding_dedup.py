"""Test quantized similarity search against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from martwright.llm.embedding_dedup import IndexSettings, group_similar_embeddings
from martwright.llm.quantization import Quantizer
from tests.building import INF, NAN
from tests.comparing import assert_same_rows, rows
from tests.llm.building import reference_connected_components, with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def l2_normalize(vectors):
    vectors = np.asarray(vectors, np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicate_groups(vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    groups = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (id_, int(adjacency[id_].sum()), group, group == id_)
        for id_, group in groups.items()
    ]


def test_high_recall_just_above_threshold_and_no_false_positives(frame):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(3_000, 64)))
    above_threshold = make_vectors_at_cosine(rng, base[:1_000], 0.9501)
    below_threshold = make_vectors_at_cosine(rng, base[1_000:2_000], 0.9499)
    vectors = np.vstack([base, above_threshold, below_threshold]).astype(np.float32)
    actual = sorted(
        rows(
            group_similar_embeddings(frame(VECTORS_SCHEMA, enumerate(vectors.tolist())))
        )
    )
    degrees, expected_degrees = (
        np.array([row[1] for row in result])
        for result in (actual, brute_force_duplicate_groups(vectors))
    )
    assert expected_degrees.sum() == 2_000
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() / expected_degrees.sum() >= 0.99


def test_skewed_inverted_lists_duplicates_and_chains_match_brute_force(
    frame, at_any_scale
):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(200, 20)))
    cluster = make_vectors_at_cosine(rng, np.repeat(base[:1], 150, axis=0), 0.975)
    chain = [base[1:2]]
    for _ in range(6):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.96))
    vectors = np.vstack(
        [base, cluster, cluster[:3], cluster[:3], *chain, 7 * base[2:5]]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    small_tile_settings = IndexSettings(recall=1, sample_rows=160, tile_bytes=50_000)
    vectors_df = frame(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    assert_same_rows(
        group_similar_embeddings(vectors_df, settings=small_tile_settings),
        brute_force_duplicate_groups(vectors),
    )


def test_high_recall_when_a_third_of_vectors_are_near_duplicates(frame):
    rng = np.random.default_rng(4)
    base = l2_normalize(rng.normal(size=(10_000, 32)))
    cluster = make_vectors_at_cosine(rng, np.repeat(base[:1], 5_000, axis=0), 0.99)
    vectors_df = frame(VECTORS_SCHEMA, enumerate(np.vstack([base, cluster]).tolist()))
    total_degree = sum(row[1] for row in rows(group_similar_embeddings(vectors_df)))
    assert 0.99 <= total_degree / (5_001 * 5_000) <= 1


def test_invalid_vectors_have_no_neighbors(frame):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [NAN, 1.0], [INF, 1.0]] * 2
    valid_rows = [
        (20, [3e38, 3e38]),
        (21, [1e-44, 1e-44]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
    ]
    duplicate_rows = [(30, [0.0, 5.0])] * 2
    vectors_df = frame(
        VECTORS_SCHEMA,
        [*enumerate(invalid_vectors), *valid_rows, *duplicate_rows, (None, [1.0, 1.0])],
    )
    assert_same_rows(
        group_similar_embeddings(with_clashing_columns(vectors_df)),
        [
            *((id_, 0, id_, True) for id_ in [*range(12), 22, 23, None]),
            (20, 1, 20, True),
            (21, 1, 20, False),
            *[(30, 1, 30, True)] * 2,
        ],
    )


@pytest.mark.parametrize("given", [[], [(1, None)], [(1, [2.0])]])
def test_handles_empty_and_single_row_tables(frame, given):
    assert rows(group_similar_embeddings(frame(VECTORS_SCHEMA, given))) == [
        (1, 0, 1, True)
    ] * len(given)


def test_asymmetric_distance_error_is_bounded_by_quantization_error():
    vectors = l2_normalize(np.random.default_rng(3).normal(size=(1_500, 30)))
    quantizer = Quantizer.fit(vectors[:1_000], lists=4, subspaces=8)
    codes, errors = quantizer.encode(vectors, np.zeros(len(vectors), int))
    estimated = np.sqrt(quantizer.asymmetric_distances(codes, 0, vectors[-50:]))
    exact = np.linalg.norm(vectors[:, None] - vectors[-50:], axis=2)
    assert 0 < errors.mean() < 0.5
    assert (np.abs(estimated - exact) <= errors[:, None] + 1e-4).all()
