"""The current state of every visit, maintained from states and cancellations that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from clicklens.ingest.loads import quarantine_rows
from clicklens.operators.id_index import IdIndex
from clicklens.quality.cleaning import (
    VISIT_STATE_COLUMNS,
    select_current_visits,
    net_visit_states,
)
from clicklens.sources import tsv
from clicklens.sources.outputs import write_output
from clicklens.sources.schemas import VISITS, build_schema
from clicklens.sources.scratch import temporary_copies
from clicklens.sources.versioned import VersionedTable

_STATE_FIELDS = [VISITS[name] for name in VISIT_STATE_COLUMNS]


class VisitStore:
    """A ``table`` of current visits, partitioned by ``start_date``; ``changed_by`` labels a row's last change.

    A cancellation may arrive before its state or restore an older one, so the current rows alone are
    not enough. The net sign of every state is appended to a change log, from which the affected
    visits are recomputed. A visit's rows may be in any date partition, so both tables are indexed
    by visit id, and a change reads only the files that may contain its visits.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        state_schema = build_schema(*_STATE_FIELDS, net=LongType())
        visit_schema = build_schema(*_STATE_FIELDS, changed_by=StringType())
        self._states = VersionedTable(
            spark, f"{folder}/states", state_schema, "start_date"
        )
        self.table = VersionedTable(
            spark, f"{folder}/visits", visit_schema, "start_date"
        )
        self._state_index = IdIndex(self._states, f"{folder}/state_index", "visit_id")
        self.index = IdIndex(self.table, f"{folder}/visit_index", "visit_id")

    def apply(self, visits: DataFrame, label: str) -> None:
        """Apply signed visit rows as inserts, updates and deletes. Idempotent per label."""
        state_write = self._states.commit(net_visit_states(visits), label)
        if self._states.labels() == [label]:
            self.table.commit(self._current(self._states.read(), label), label)
        elif label not in self.table.labels():
            with temporary_copies():
                changes = self._states.rows_of(state_write)
                states = (
                    self._state_index.rows_with(changes)
                    .groupBy(*VISIT_STATE_COLUMNS)
                    .agg(F.sum("net").alias("net"))
                )
                self.index.replace(
                    self.index.holders(changes), self._current(states, label), label
                )
            for table in (self._states, self.table):
                table.compact(f"{label}-compacted")
        for index in (self._state_index, self.index):
            index.refresh()

    def apply_delivery(self, lines: DataFrame, delivery: str) -> None:
        """Apply a delivery's valid lines idempotently, and write malformed ones to ``quarantine/<delivery>``."""
        if delivery not in self.table.labels():
            write_output(
                quarantine_rows(lines, tsv.VISIT_LAYOUT),
                f"{self._folder}/quarantine/{delivery}",
            )
            self.apply(tsv.accepted(lines.select("line"), tsv.VISIT_LAYOUT), delivery)

    @staticmethod
    def _current(states: DataFrame, label: str) -> DataFrame:
        return select_current_visits(states).select(
            *VISIT_STATE_COLUMNS, F.lit(label).alias("changed_by")
        )
