"""A table with one row per hit id, maintained by upserting deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clicklens.ingest.loads import quarantine_rows
from clicklens.operators.id_index import IdIndex
from clicklens.quality.cleaning import dedupe_hits
from clicklens.sources import tsv
from clicklens.sources.outputs import write_output
from clicklens.sources.schemas import HITS, build_schema
from clicklens.sources.scratch import materialize, temporary_copies
from clicklens.sources.versioned import INITIAL_LOAD, VersionedTable


class HitStore:
    """A hit table partitioned by ``event_date``, with each row's provenance in ``origin``.

    ``origin`` is ``stored`` for the initial load, and ``inserted`` or ``updated`` for a delivered row. Rows that
    cannot be merged are written to ``quarantine/<delivery>`` and ``without_id/<delivery>`` next to the table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.table = VersionedTable(
            spark,
            f"{folder}/hits",
            build_schema(*HITS, origin=StringType()),
            "event_date",
        )
        self.index = IdIndex(self.table, f"{folder}/hit_index", "watch_id")

    def _with_id(self, hits: DataFrame, label: str) -> DataFrame:
        write_output(
            hits.filter(F.isnull("watch_id")), f"{self._folder}/without_id/{label}"
        )
        return hits.filter(F.isnotnull("watch_id"))

    def initialise(self, hits: DataFrame) -> None:
        """Run the initial load if it is not yet committed, keeping the first record of each hit."""
        if INITIAL_LOAD not in self.table.labels():
            deduped_hits = dedupe_hits(self._with_id(hits, INITIAL_LOAD))
            self.table.commit(
                deduped_hits.withColumn("origin", F.lit("stored")), INITIAL_LOAD
            )
        self.index.refresh()

    def merge(
        self, lines: DataFrame, delivery: str, order: Sequence[str] = ("line_id",)
    ) -> None:
        """Upsert a delivery idempotently. For each hit id, the last line by ``order`` replaces any stored row.

        A correction can change a hit's date, so its stored row may be in any partition. The index prunes the
        scan to files that may contain a delivered id, and only files with a replaced row are rewritten.
        """
        if delivery not in self.table.labels():
            write_output(
                quarantine_rows(lines, tsv.HIT_LAYOUT),
                f"{self._folder}/quarantine/{delivery}",
            )
            with temporary_copies():
                accepted = materialize(
                    tsv.accepted(lines.select(*order, "line"), tsv.HIT_LAYOUT),
                    "accepted",
                )
                hits = self._with_id(accepted, delivery)
                existing = self.index.holders(hits)
                latest_hit = F.max_by(F.struct(*HITS.names), F.struct(*order)).alias(
                    "hit"
                )
                upserts = (
                    hits.groupBy("watch_id")
                    .agg(latest_hit)
                    .join(existing, "watch_id", "left")
                )
                origin = F.when(F.isnull("stored_rows"), "inserted").otherwise(
                    "updated"
                )
                self.index.replace(
                    existing, upserts.select("hit.*", origin.alias("origin")), delivery
                )
            self.table.compact(f"{delivery}-compacted")
        self.index.refresh()
