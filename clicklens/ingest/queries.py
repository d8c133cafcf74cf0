"""Delivery jobs over a data folder that contains the stored tables and the next delivery's lines.

Each job writes its tables under ``output``. Jobs are resumable and idempotent when rerun with the
same ``output``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.ingest.binding import ingest_with_inferred_mapping
from clicklens.ingest.compaction import TARGET_FILE_BYTES, compact_hits
from clicklens.ingest.daily_traffic import DailyTraffic
from clicklens.ingest.hit_store import HitStore
from clicklens.ingest.loads import ingest_strictly
from clicklens.ingest.resumable import FileLoader
from clicklens.ingest.visit_store import VisitStore
from clicklens.operators.id_index import IdIndex
from clicklens.plans.colocated_logs import DEFAULT_NUM_BUCKETS, ColocatedLogs
from clicklens.sources import schemas, tables, tsv
from clicklens.sources.scratch import new_scratch_path
from clicklens.sources.versioned import INITIAL_LOAD, VersionedTable

log = logging.getLogger(__name__)

NEXT_DELIVERY = "delivery"


def quarantine_tsv_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid lines to typed tables and return the malformed ones with their rejection reasons."""
    output = output or new_scratch_path(spark, "strict-load")
    rejected_hits = ingest_strictly(
        tables.hit_lines(spark, data_dir), tsv.HIT_LAYOUT, output
    )
    return rejected_hits.unionByName(
        ingest_strictly(tables.visit_lines(spark, data_dir), tsv.VISIT_LAYOUT, output)
    )


def resume_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each delivered file that is not yet in the ledger exactly once, and return the ledger."""
    output = output or new_scratch_path(spark, "loaded-files")
    hit_ledger = FileLoader(spark, output, tsv.HIT_LAYOUT).load_all(
        tables.hit_lines(spark, data_dir)
    )
    return hit_ledger.unionByName(
        FileLoader(spark, output, tsv.VISIT_LAYOUT).load_all(
            tables.visit_lines(spark, data_dir)
        )
    )


def merge_hit_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: str = NEXT_DELIVERY,
) -> DataFrame:
    """Upsert the delivery into the stored hits by hit id and return the merged table."""
    store = HitStore(spark, output or new_scratch_path(spark, "hit-store"))
    store.initialise(tables.hits(spark, data_dir))
    store.merge(tables.hit_lines(spark, data_dir), delivery)
    return store.table.read()


def upsert_visit_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: str = NEXT_DELIVERY,
) -> DataFrame:
    """Apply the delivery and return each visit's current state; ``touched`` flags visits in the delivery."""
    store = VisitStore(spark, output or new_scratch_path(spark, "visit-store"))
    store.apply(tables.visits(spark, data_dir), INITIAL_LOAD)
    store.apply_delivery(tables.visit_lines(spark, data_dir), delivery)
    return (
        store.table.read()
        .withColumn("touched", F.col("changed_by") == delivery)
        .drop("changed_by")
    )


def refresh_daily_traffic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: str = NEXT_DELIVERY,
) -> DataFrame:
    """Apply the delivery and return daily traffic per site; ``refreshed`` flags the recomputed dates."""
    traffic = DailyTraffic(spark, output or new_scratch_path(spark, "daily-traffic"))
    traffic.add(tables.hits(spark, data_dir), INITIAL_LOAD)
    traffic.add(tsv.parse(tables.hit_lines(spark, data_dir), tsv.HIT_LAYOUT), delivery)
    return (
        traffic.table.read()
        .withColumn("refreshed", F.col("built_by") == delivery)
        .drop("built_by")
    )


def compact_hit_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append each delivered hit file, compact and expire the small files, and return row and file counts per day."""
    table = VersionedTable(
        spark, output or new_scratch_path(spark, "hit-log"), schemas.HITS, "event_date"
    )
    table.commit(tables.hits(spark, data_dir), INITIAL_LOAD)
    table.append_deliveries(
        tsv.parse(tables.hit_lines(spark, data_dir), tsv.HIT_LAYOUT), "file_name"
    )
    daily_stats = compact_hits(table, target_bytes)
    table.expire()
    if stale_folders := table.superseded_folders():
        log.warning(
            "%d replaced folders of earlier runs are left, such as %s",
            len(stale_folders),
            stale_folders[0],
        )
    return daily_stats


def index_hit_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and index the hits by id, and return the date partitions that already contain each delivered id."""
    output = output or new_scratch_path(spark, "indexed-hits")
    table = VersionedTable(spark, f"{output}/hits", schemas.HITS, "event_date")
    table.commit(tables.hits(spark, data_dir), INITIAL_LOAD)
    delivered_hits = tsv.parse(tables.hit_lines(spark, data_dir), tsv.HIT_LAYOUT)
    return IdIndex(table, f"{output}/hit_index", "watch_id").locate(delivered_hits)


def colocated_logs_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: str = NEXT_DELIVERY,
    num_buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Bucket both logs by visitor and site, append the delivery, and return join statistics per site."""
    logs = ColocatedLogs(
        spark, output or new_scratch_path(spark, "colocated-logs"), num_buckets
    )
    logs.append(tables.hits(spark, data_dir), tables.visits(spark, data_dir))
    hits = tsv.parse(tables.hit_lines(spark, data_dir), tsv.HIT_LAYOUT)
    logs.append(
        hits, tsv.parse(tables.visit_lines(spark, data_dir), tsv.VISIT_LAYOUT), delivery
    )
    return logs.join_report()


def bind_tsv_fields(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hit_lines: DataFrame | None = None,
    visit_lines: DataFrame | None = None,
) -> DataFrame:
    """Load the delivery, or the given lines, by inferring the field order, and return the column-to-field mapping."""
    output = output or new_scratch_path(spark, "bound-load")
    hit_lines = tables.hit_lines(spark, data_dir) if hit_lines is None else hit_lines
    visit_lines = (
        tables.visit_lines(spark, data_dir) if visit_lines is None else visit_lines
    )
    hit_mapping = ingest_with_inferred_mapping(
        hit_lines, tables.hits(spark, data_dir), tsv.HIT_LAYOUT, f"{output}/hits"
    )
    visit_mapping = ingest_with_inferred_mapping(
        visit_lines,
        tables.visits(spark, data_dir),
        tsv.VISIT_LAYOUT,
        f"{output}/visits",
    )
    return hit_mapping.unionByName(visit_mapping)
