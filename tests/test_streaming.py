"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clicklens.functions.aggregates import row_count, total
from clicklens.functions.times import utc_hour_start
from clicklens.operators.change_log import ChangeLog
from clicklens.quality.cleaning import collapse_visits
from clicklens.session import SQL_SETTINGS
from clicklens.sources import event_logs, schemas, tables, tsv
from clicklens.streaming.base import parquet_stream, text_stream
from clicklens.streaming.hits import DistinctHits, HitIngest, HourlyTraffic, TopRegions
from clicklens.streaming.logs import LogMonitor
from clicklens.streaming.sessions import Sessions
from clicklens.streaming.trips import BoroughDemand
from clicklens.streaming.visits import DailyVisitsByOs, VisitState
from clicklens.traffic.reports import top_regions
from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    day,
    rows_of,
    count_parquet_rows,
    settings,
    stop_before_commit,
)
from tests.test_deliveries import hit_line

VISITOR = {"user_id": 1, "counter_id": 1}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class SourceFolder:
    """Source directory that receives Parquet files for one table."""

    def __init__(self, spark, folder, name):
        self._spark = spark
        self._folder = folder / name
        self._schema = tables.SCHEMAS[name]
        self._folder.mkdir()

    def deliver(self, rows):
        pq.write_table(
            make_arrow_table(self._schema, rows),
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet",
        )

    def stream(self):
        return parquet_stream(
            self._spark, str(self._folder), self._schema, maxFilesPerTrigger="1"
        )

    def table(self):
        return tables.read_parquet(self._spark, str(self._folder), self._schema)


def hourly_traffic(hits):
    by_hour = hits.dropna(subset=["event_time"]).groupBy(
        "counter_id", utc_hour_start("event_time")
    )
    return by_hour.agg(
        row_count(), F.count_distinct("user_id"), F.count_if(F.col("good_event") == 0)
    )


def sessions(hits):
    valid_hits = hits.dropna(subset=[*VISITOR, "event_time"])
    return (
        valid_hits.groupBy(*VISITOR, F.session_window("event_time", "30 minutes"))
        .agg(
            F.min("event_time"),
            F.max("event_time"),
            row_count(),
            F.count_if(F.col("good_event") == 1),
        )
        .drop("session_window")
    )


def daily_visits_by_os(hits, visits):
    joined = hits.join(visits.dropna(subset=["visit_id"]), list(VISITOR)).filter(
        "event_date = start_date"
    )
    return joined.groupBy("event_date", "os").agg(F.count_distinct("visit_id"))


def borough_demand(trips, zones):
    joined = trips.join(zones, trips.pu_location_id == zones.location_id, "left")
    window_index = F.floor(F.unix_seconds("pickup_time") / 900) - F.col("back")
    exploded = joined.dropna(subset=["pickup_time"]).withColumn(
        "back", F.explode(F.lit([0, 1, 2, 3]))
    )
    return exploded.groupBy("borough", F.timestamp_seconds(window_index * 900)).agg(
        row_count(), total("fare_cents")
    )


def application_progress(lines):
    event_counts = [
        F.count_if(F.col("kind") == kind).alias(kind)
        for kind in ("JobStart", "JobEnd", "ApplicationEnd")
    ]
    apps = event_logs.events(lines, "unused int").groupBy("app").agg(*event_counts)
    by_app = event_logs.task_ends(lines).groupBy("app")
    tasks = by_app.agg(
        row_count().alias("n"),
        F.count_if("failed"),
        F.sum("spill_bytes"),
        F.max("run_ms").alias("ms"),
    )
    joined = apps.join(tasks, "app", "left").fillna(0, tasks.columns[1:4])
    return joined.select(
        "app", "JobStart", "JobEnd", *tasks.columns[1:], F.col("ApplicationEnd") > 0
    )


# Job class -> (input tables, equivalent batch query, number of the last commit in a micro-batch).
JOBS = {
    DistinctHits: (["web_hits"], lambda hits: hits.distinct(), 1),
    HourlyTraffic: (["web_hits"], hourly_traffic, 1),
    TopRegions: (["web_hits"], top_regions, 1),
    Sessions: (["web_hits"], sessions, 1),
    VisitState: (
        ["web_visits"],
        lambda visits: collapse_visits(visits).drop("live_states"),
        2,
    ),
    DailyVisitsByOs: (["web_hits", "web_visits"], daily_visits_by_os, 1),
    BoroughDemand: (["taxi_trips", "taxi_zones"], borough_demand, 1),
    LogMonitor: (["app_log_lines"], application_progress, 1),
}


@pytest.mark.usefixtures("tiny_pieces")
@pytest.mark.parametrize("job_class", JOBS)
def test_stream_matches_batch_despite_failures_before_and_after_commit(
    spark, tmp_path, job_class
):
    table_names, batch_query, last_commit = JOBS[job_class]
    rows = generate_edge_case_rows(seed=2)
    sources = {name: SourceFolder(spark, tmp_path, name) for name in table_names}
    job = job_class(spark, str(tmp_path / "job"))

    def write_batch(batch_index):
        for name, source in sources.items():
            if name != "taxi_zones":
                source.deliver(rows[name][batch_index::3])
            elif batch_index == 0:
                source.deliver(rows[name])

    def run_stream():
        inputs = (
            source.table() if name == "taxi_zones" else source.stream()
            for name, source in sources.items()
        )
        return job_class(spark, job.folder).catch_up(*inputs)

    def assert_matches_batch(result):
        assert_same_rows(
            result, batch_query(*(source.table() for source in sources.values()))
        )

    write_batch(0)
    assert_matches_batch(run_stream())
    write_batch(1)
    write_batch(2)
    with stop_before_commit(last_commit), pytest.raises(StreamingQueryException):
        run_stream()
    with stop_before_commit(1, let_it_through=True), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    assert_matches_batch(run_stream())
    assert job.table.labels() == ["batch-0", "batch-1", "batch-2"]


def total_shuffle_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    executors = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        context.statusStore().executorList(True)
    )
    return sum(executor.totalShuffleWrite() for executor in executors)


@pytest.mark.parametrize(
    "job_class", [DistinctHits, HourlyTraffic, Sessions, VisitState, DailyVisitsByOs]
)
def test_single_row_batch_on_rocksdb_does_not_reshuffle_or_rewrite_history(
    spark, tmp_path, job_class
):
    table_names, batch_query, _ = JOBS[job_class]
    sources = [SourceFolder(spark, tmp_path, name) for name in table_names]
    job = job_class(spark, str(tmp_path / "job"))
    base_row = {
        "event_time": at(),
        "event_date": day(),
        "start_date": day(),
        "sign": 1,
        "os": 1,
    }

    def measure_batch_cost(ids):
        for source in sources:
            source.deliver(
                [
                    {**base_row, "user_id": n, "counter_id": n, "visit_id": n}
                    for n in ids
                ]
            )
        bytes_before = total_shuffle_bytes(spark)
        rows_before = count_parquet_rows(tmp_path / "job")
        job.catch_up(*(source.stream() for source in sources))
        return (
            total_shuffle_bytes(spark) - bytes_before,
            count_parquet_rows(tmp_path / "job") - rows_before,
        )

    provider = "spark.sql.streaming.stateStore.providerClass"
    # RocksDB copies its files with Hadoop's default LocalFileSystem, not the faster one used by the other tests.
    fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.LocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    with settings(
        spark,
        {
            provider: SQL_SETTINGS[provider],
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            **fs_conf,
        },
    ):
        (history_bytes, _), (batch_bytes, batch_rows) = measure_batch_cost(
            range(10_000)
        ), measure_batch_cost([-1])
    assert batch_bytes < history_bytes / 100 and batch_rows <= 2
    assert (
        job.result().count()
        == batch_query(*(source.table() for source in sources)).count()
    )


def test_key_lookup_bytes_read_scale_sublinearly_with_partition_size(spark, tmp_path):
    def total_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    def measure_lookup_bytes(num_keys: int) -> int:
        df = spark.range(num_keys).select(
            "id", F.xxhash64("id").alias("noise"), F.lit(day()).alias("day")
        )
        log = ChangeLog(
            spark, str(tmp_path / str(num_keys)), df.schema, "day", owner=["id"]
        )
        log.add(df.withColumn("copies", F.lit(1)), "first")
        bytes_before = total_bytes_read()
        assert rows_of(log.read_of(spark.range(7, 8)), "id") == [(7,)]
        return total_bytes_read() - bytes_before

    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        assert measure_lookup_bytes(300_000) < 3 * measure_lookup_bytes(30_000)


def test_hot_visitor_key_is_distributed_across_state_partitions(spark, tmp_path):
    hits = SourceFolder(spark, tmp_path, "web_hits")
    visits = SourceFolder(spark, tmp_path, "web_visits")
    hits.deliver([{**VISITOR, "os": 1, "event_date": day()}])
    visits.deliver(
        [
            {**VISITOR, "visit_id": visit_id, "start_date": day()}
            for visit_id in range(3_000)
        ]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "6"}):
        visit_counts = DailyVisitsByOs(spark, str(tmp_path / "job")).catch_up(
            hits.stream(), visits.stream()
        )
    assert rows_of(visit_counts) == [(day(), 1, 3_000)]
    checkpoint_dir = str(tmp_path / "job" / "checkpoint")
    joins = (
        spark.read.format("state-metadata")
        .load(checkpoint_dir)
        .filter("operatorName = 'symmetricHashJoin'")
    )
    ((last_join_id,),) = rows_of(joins.agg(F.min("operatorId")))
    state_df = spark.read.load(
        checkpoint_dir, "statestore", operatorId=last_join_id, joinSide="left"
    )
    partition_sizes = [
        size for _, size in rows_of(state_df.groupBy("partition_id").count())
    ]
    assert sum(partition_sizes) == 3_000 and len(partition_sizes) > 4


def test_text_files_are_ingested_exactly_once_and_partitioned_by_date(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    rows = generate_edge_case_rows(seed=2)["hit_lines"]
    source_dir.mkdir()
    job = HitIngest(spark, str(tmp_path / "job"))
    for file_index in range(2):
        (source_dir / f"{file_index}.tsv").write_text(
            "\n".join(row["line"] for row in rows[file_index::2])
        )
        job.catch_up(text_stream(spark, str(source_dir)))
    ingested_df = job.catch_up(text_stream(spark, str(source_dir)))
    assert_same_rows(
        ingested_df.select(*schemas.HITS.names),
        tsv.read_files(spark, str(source_dir), tsv.HIT_LAYOUT),
    )
    assert set(rows_of(ingested_df, "file_name")) == {("0.tsv",), ("1.tsv",)}
    assert (tmp_path / "job" / "hits" / f"event_date={day(0)}").is_dir()


def test_multi_file_batch_writes_one_file_per_date_partition(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    job = HitIngest(spark, str(tmp_path / "job"))
    source_dir.mkdir()
    for file_index in range(6):
        (source_dir / f"{file_index}.tsv").write_text(
            "\n".join(hit_line(file_index, day(days)) for days in range(2))
        )
    assert len(job.catch_up(text_stream(spark, str(source_dir))).inputFiles()) == 2


def test_late_hits_merge_sessions_across_days(spark, tmp_path):
    source = SourceFolder(spark, tmp_path, "web_hits")
    job = Sessions(spark, str(tmp_path / "job"))

    def sessionize_hits(offsets_seconds):
        source.deliver(
            [{**VISITOR, "event_time": at(offset)} for offset in offsets_seconds]
        )
        return sorted(
            rows_of(
                job.catch_up(source.stream()), "session_start", "session_end", "hits"
            )
        )

    three_days = 3 * 86_400
    assert (
        len(
            sessionize_hits(
                [-5_400, -3_600, *range(0, three_days + 1, 1_800), three_days + 3_600]
            )
        )
        == 3
    )
    assert len(sessionize_hits([three_days + 1_800])) == 2
    assert sessionize_hits([-1_800]) == [(at(-5_400), at(three_days + 3_600), 150)]


def test_visit_joins_late_arriving_hit(spark, tmp_path):
    hits = SourceFolder(spark, tmp_path, "web_hits")
    visits = SourceFolder(spark, tmp_path, "web_visits")
    job = DailyVisitsByOs(spark, str(tmp_path / "job"))
    visits.deliver([{**VISITOR, "visit_id": 1, "start_date": day(0)}])
    hits.deliver([{**VISITOR, "os": 9, "event_date": day(400)}])
    assert job.catch_up(hits.stream(), visits.stream()).isEmpty()
    hits.deliver([{**VISITOR, "os": 3, "event_date": day(0)}])
    assert rows_of(job.catch_up(hits.stream(), visits.stream())) == [(day(0), 3, 1)]
