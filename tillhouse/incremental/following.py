"""Base class for models that are updated incrementally from the fact journal and published under their own names."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame

from tillhouse.incremental.journal import FactJournal
from tillhouse.models.definitions import Table
from tillhouse.storage.batch_tables import KeyedTable
from tillhouse.storage.scratch import scratch_scope


class IncrementalModel(ABC):
    """Maintains `MODEL` in `<name>_state`, a table keyed by `KEY` and merged using the aggregates in `COMBINE`.

    The state is seeded from the base table (the last full build). The model's name then becomes a view over the state,
    exposing the model and audit columns. A rebuild makes it a table again, from which the next update seeds new state.
    """

    MODEL: ClassVar[Table]
    KEY: ClassVar[Sequence[str]]
    COMBINE: ClassVar[Mapping[str, str]] = {}

    def __init__(self, journal: FactJournal) -> None:
        warehouse, name = journal.home, self.MODEL.name
        version = warehouse.adopt(name)
        self.journal = journal
        self.built = warehouse.spark.read.schema(version.columns).parquet(
            version.folder
        )
        # A mart rebuilt from the stored fact already includes some journal batches. State batch n covers the first n.
        self.start: int = version.notes.get("batches", 0)
        self._is_orphaned = (
            self.start > 0 and version.notes["fact_version"] != journal.built.number
        )
        self.updates = warehouse.at(
            f"{warehouse.folder(name)}/updates-{version.number}-{journal.built.number}"
        )
        merge_aggregates = self.COMBINE and {
            **self.COMBINE,
            **dict.fromkeys(self.MODEL.stamps, "max"),
        }
        self.state = KeyedTable(
            self.updates, f"{name}_state", self.KEY, merge_aggregates
        )

    @abstractmethod
    def starting_rows(self) -> DataFrame:
        """Return the initial state derived from the base table, `built`."""

    @abstractmethod
    def apply(self, batch_id: int) -> None:
        """Apply journal batch `batch_id`, writing the result as state batch `batch_id + 1`."""

    @abstractmethod
    def columns(self) -> Sequence[str]:
        """Return the model's columns as SQL expressions over the state table."""

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add any missing audit columns, set to the journal's run time."""
        audit_columns = zip(
            self.MODEL.stamps, self.MODEL.stamped(self.journal.run_time)
        )
        return df.selectExpr(
            "*", *(expr for name, expr in audit_columns if name not in df.columns)
        )

    def catch_up(self) -> None:
        """Apply all pending journal batches in order."""
        if self._is_orphaned:
            raise RuntimeError(
                f"{self.MODEL.name} holds sales of a fact that has been replaced. Rebuild it first."
            )
        if not self.state.next_batch:
            self.state.replace(self.start, self.stamped(self.starting_rows()))
        pending_batches = range(self.state.next_batch - 1, self.journal.next_batch)
        for batch_id in pending_batches:
            with scratch_scope(self.updates.spark):
                self.apply(batch_id)
            self.publish()
        if not pending_batches:
            self.publish()

    def publish(self) -> None:
        """Publish the state, if it exists, as a view under the model's name."""
        if self.state.next_batch:
            columns = ", ".join([*self.columns(), *self.MODEL.stamps])
            self.updates.publish_view(
                self.MODEL.name, f"SELECT {columns} FROM {self.state.qualified_name}"
            )

    def rows(self, *state_columns: str) -> DataFrame:
        """Return the model's current rows, excluding audit columns and appending `state_columns`."""
        return self.state.read().selectExpr(*self.columns(), *state_columns)
