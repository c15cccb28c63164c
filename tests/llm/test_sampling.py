"""Test that samples are bounded in size, uniform and deterministic."""

from martwright.llm.sampling import bounded_sample
from tests.comparing import assert_same_rows, rows


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    first_sample, second_sample = (
        rows(
            bounded_sample(spark.range(50_000, numPartitions=num_partitions), "id", 500)
        )
        for num_partitions in (1, 7)
    )
    assert first_sample == second_sample and len(set(first_sample)) == 500
    assert 200 < sum(id_ < 25_000 for (id_,) in first_sample) < 300


def test_small_table_is_returned_in_full(spark):
    assert_same_rows(bounded_sample(spark.range(3), "id", 3), [(0,), (1,), (2,)])
    assert rows(bounded_sample(spark.range(0), "id", 3)) == []
