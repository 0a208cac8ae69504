"""Streaming upserts into stored tables with one row per key."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwise.operators.relational import matching, union_by_name
from tillwise.sources.schemas import Columns
from tillwise.streaming.runner import MicroBatch


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with an associative, commutative ``combine`` function that reduces rows to one per key."""

    name: str
    key: str
    columns: Columns
    combine: Callable[[DataFrame], DataFrame]

    @property
    def definition(self) -> dict[str, Columns]:
        return {self.name: self.columns}

    def upsert(self, batch: MicroBatch, incoming_df: DataFrame) -> None:
        """Merge incoming rows with the stored rows by key. The result is visible to readers once the batch commits."""
        incoming_df = batch.keep(incoming_df)
        stored_df = batch.keep(
            matching(
                batch.change.store.read_with_files(self.name), incoming_df, self.key
            )
        )
        merged_df = batch.keep(
            self.combine(union_by_name([stored_df, incoming_df]).select(*self.columns))
        )
        batch.change.upsert(self.name, merged_df, self.key, stored_df)
