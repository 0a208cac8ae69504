"""Tests for state cached on Python workers across tasks."""

from __future__ import annotations

import pytest

from tillwise.llm import tasks


@pytest.mark.parametrize("uses_resident", [True, False])
def test_worker_cache_is_retained_only_while_tasks_use_it(spark, uses_resident):
    # Use far more tasks than workers so that later tasks reuse workers with cached state.
    df = spark.range(64, numPartitions=64)
    tasks.map_slices(
        df,
        lambda _: {"id": [tasks.resident(len, "state")]},
        "id bigint",
        uses_resident=True,
    ).collect()
    cache_sizes_df = tasks.map_slices(
        df,
        lambda _: {"id": [tasks.resident.cache_info().currsize]},
        "id bigint",
        uses_resident,
    )
    assert any(row.id for row in cache_sizes_df.collect()) == uses_resident
