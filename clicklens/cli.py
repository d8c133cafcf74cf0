"""Command-line interface: ``python -m clicklens <command>`` or ``spark-submit clicklens/__main__.py <command>``."""

import argparse
import datetime
import inspect
import logging
import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.catalog import all_queries
from clicklens.ingest import binding, compaction, loads
from clicklens.ingest.daily_traffic import DailyTraffic
from clicklens.ingest.hit_store import HitStore
from clicklens.ingest.resumable import FileLoader
from clicklens.ingest.visit_store import VisitStore
from clicklens.operators.id_index import IdIndex
from clicklens.operators.layout import ArrangedTable
from clicklens.plans import (
    colocated_logs,
    nightly,
    skew_sweep,
    taxi_wide_etl,
    web_traffic,
)
from clicklens.quality import dependencies
from clicklens.runs import (
    diagnosis,
    history,
    jobs,
    lineage,
    loops,
    machines,
    overheads,
    regressions,
    storage,
    tasks,
)
from clicklens.runs.progress import LogTailer
from clicklens.session import build_session
from clicklens.sources import event_logs, schemas, tables, text, tsv
from clicklens.sources.outputs import resolve_current_version, read_output
from clicklens.sources.versioned import INITIAL_LOAD, VersionedTable
from clicklens.streaming import hits as hit_streams
from clicklens.streaming.base import parquet_stream, text_stream
from clicklens.streaming.logs import LogMonitor
from clicklens.streaming.sessions import Sessions
from clicklens.streaming.trips import BoroughDemand
from clicklens.streaming.visits import DailyVisitsByOs, VisitState
from clicklens.traffic.views import run_sql

log = logging.getLogger("clicklens")

_LAYOUTS_BY_SOURCE = {
    layout.source: layout for layout in (tsv.HIT_LAYOUT, tsv.VISIT_LAYOUT)
}
_LOG_REPORTS = {
    "summary": tasks.event_log_summary,
    "stages": tasks.stage_task_skew,
    "executors": tasks.executor_load,
    "slow-executors": machines.slow_executors,
    "concurrency": tasks.task_concurrency,
    "settings": tasks.compare_run_settings,
    "jobs": jobs.job_timeline,
    "critical-paths": jobs.job_critical_path,
    "lineage": lineage.stage_lineage,
    "idle": overheads.idle_between_jobs,
    "loops": loops.loop_trends,
    "phases": loops.loop_phases,
    "failures": overheads.task_failure_causes,
    "storage": storage.cached_storage_usage,
    "diagnosis": diagnosis.diagnose_slow_runs,
}
# Maps each streaming job name to its class and the input types it expects.
_STREAMS = {
    "ingest-hits": (hit_streams.HitIngest, ["text"]),
    "distinct-hits": (hit_streams.DistinctHits, ["hits"]),
    "hourly-traffic": (hit_streams.HourlyTraffic, ["hits"]),
    "top-regions": (hit_streams.TopRegions, ["hits"]),
    "sessions": (Sessions, ["hits"]),
    "visit-state": (VisitState, ["visits"]),
    "visits-by-os": (DailyVisitsByOs, ["hits", "visits"]),
    "borough-demand": (BoroughDemand, ["trips", "zones"]),
    "log-monitor": (LogMonitor, ["text"]),
}
_STREAM_INPUTS = {
    "text": text_stream,
    "hits": partial(parquet_stream, schema=schemas.HITS),
    "visits": partial(parquet_stream, schema=schemas.VISITS),
    "trips": partial(parquet_stream, schema=schemas.TRIPS),
    "zones": lambda spark, path, **_: read_output(spark, path, schemas.ZONES),
}
_PARAMETER_TYPES = {int: int, float: float, datetime.date: datetime.date.fromisoformat}


def _parse_key_value(setting: str) -> tuple[str, str]:
    key, separator, value = setting.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {setting!r}")
    return key, value


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = all_queries()[args.name]
    parameters = inspect.signature(query).parameters
    unknown_keys = [key for key, _ in args.set if key not in list(parameters)[2:]]
    if unknown_keys:
        raise ValueError(f"{args.name} has no parameter {unknown_keys[0]}")
    kwargs = {
        key: _PARAMETER_TYPES.get(parameters[key].annotation, str)(value)
        for key, value in args.set
    }
    return query(spark, resolve_current_version(spark, args.data), **kwargs)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    hits = tsv.read_files(spark, args.hits, tsv.HIT_LAYOUT)
    visits = tsv.read_files(spark, args.visits, tsv.VISIT_LAYOUT)
    return run_sql(hits, visits, args.text)


def _run_web_traffic(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return web_traffic.build_dashboard_metrics(
        web_traffic.run(
            spark, args.hits, args.visits, args.output, sql_reports=dict(args.sql)
        )
    )


def _run_skew_sweep(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return skew_sweep.run(spark, args.hits, args.visits, args.output)


def _run_taxi_wide(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return taxi_wide_etl.run(spark, args.trips, args.output)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    layout = _LAYOUTS_BY_SOURCE[args.kind]
    if args.mode == "strict":
        return loads.ingest_strictly(
            text.read_lines(spark, args.files), layout, args.output
        )
    if args.mode == "resume":
        lines = text.read_text(spark, args.files)
        files = text.list_files(spark, args.files)
        return FileLoader(spark, args.output, layout).load_all(lines, files)
    return loads.ingest_files(
        spark, args.files, args.output, layout, quotes=args.mode != "raw-quotes"
    )


def _run_ingest_like(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    layout = _LAYOUTS_BY_SOURCE[args.kind]
    reference_df = read_output(spark, args.like, layout.schema)
    return binding.ingest_with_inferred_mapping(
        text.read_text(spark, args.files), reference_df, layout, args.output
    )


def _run_merge_hits(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = HitStore(spark, args.output)
    if args.history:
        store.initialise(read_output(spark, args.history, schemas.HITS))
    store.merge(
        text.read_lines(spark, args.files),
        args.delivery,
        order=["file_name", "line_id"],
    )
    return store.table.read()


def _run_merge_visits(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = VisitStore(spark, args.output)
    if args.history:
        store.apply(read_output(spark, args.history, schemas.VISITS), INITIAL_LOAD)
    store.apply_delivery(text.read_lines(spark, args.files), args.delivery)
    return store.table.read()


def _run_refresh_daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    traffic = DailyTraffic(spark, args.output)
    if args.history:
        traffic.add(read_output(spark, args.history, schemas.HITS), INITIAL_LOAD)
    traffic.add(tsv.read_files(spark, args.files, tsv.HIT_LAYOUT), args.delivery)
    return traffic.table.read()


def _run_nightly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    run = nightly.NightlyRun(spark, args.output)
    if args.history:
        hits_path, visits_path = args.history
        run.initialise(
            read_output(spark, hits_path, schemas.HITS),
            read_output(spark, visits_path, schemas.VISITS),
        )
    return run.deliver(args.hits, args.visits, args.delivery)


def _run_compact_hits(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    table = VersionedTable(spark, args.table, schemas.HITS, "event_date")
    # Use the stored schema: a table of merged hits has an extra column that must be preserved.
    table = VersionedTable(spark, args.table, table.stored_schema(), "event_date")
    return compaction.compact_hits(table, args.target_mb * 2**20)


def _run_locate_hits(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    index = IdIndex(
        VersionedTable(spark, args.table, schemas.HITS, "event_date"),
        args.index,
        "watch_id",
    )
    return index.locate(tsv.read_files(spark, args.files, tsv.HIT_LAYOUT))


def _run_colocate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = colocated_logs.ColocatedLogs(spark, args.output, args.parts)
    if args.history:
        hits, visits = args.history
        store.append(
            read_output(spark, hits, schemas.HITS),
            read_output(spark, visits, schemas.VISITS),
        )
    hits = tsv.read_files(spark, args.hits, tsv.HIT_LAYOUT)
    visits = tsv.read_files(spark, args.visits, tsv.VISIT_LAYOUT)
    store.append(hits, visits, args.delivery)
    return store.join_report()


def _run_arrange(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return ArrangedTable.write(
        read_output(spark, args.table), args.output, args.by, args.files
    ).ranges()


def _keys(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return dependencies.discover_keys(
        read_output(spark, args.table).select(*args.columns), args.table
    )


def _run_regression(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return regressions.run(spark, args.folder, args.output)


def _run_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    run_history = history.RunHistory(spark, args.output)
    log.info("read %d new or changed log files", run_history.load(args.folder))
    return run_history.table(args.table)


def _run_log_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _LOG_REPORTS[args.report](event_logs.read_log_folders(spark, args.folder))


def _run_follow_logs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tailer = LogTailer(spark, args.output)
    while True:
        log.info("read %d new or changed log files", tailer.poll(args.folder))
        if args.every is None:
            return tailer.result()
        tailer.result().filter("NOT finished").show(args.rows, truncate=60)
        time.sleep(args.every)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_class, input_types = _STREAMS[args.job]
    if len(args.inputs) != len(input_types):
        raise ValueError(
            f"{args.job} takes these input folders: {', '.join(input_types)}"
        )
    job = job_class(spark, args.output)
    options = dict(args.option)
    folders = (resolve_current_version(spark, path) for path in args.inputs)
    inputs = (
        _STREAM_INPUTS[input_type](spark, folder, **options)
        for input_type, folder in zip(input_types, folders, strict=True)
    )
    job.start(*inputs, interval=args.every).awaitTermination()
    return job.result()


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    folders = VersionedTable(
        spark, args.table, schemas.build_schema()
    ).superseded_folders()
    return spark.range(1).select(
        F.explode(F.lit(folders).cast("array<string>")).alias("folder")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clicklens", description="Web-traffic, taxi and event-log jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries that run over a data folder")

    def add_command(
        name: str, handler, description: str, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(handler=handler)
        for option, help_text in path_options.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder instead",
        )
        subparser.add_argument(
            "--rows", type=int, default=25, help="how many rows to show"
        )
        add_key_value_option(subparser, "--conf", "a Spark setting")
        return subparser

    def add_key_value_option(
        subparser: argparse.ArgumentParser, option: str, help_text: str
    ) -> None:
        subparser.add_argument(
            option,
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help=help_text,
        )

    log_options = {
        "hits": "tab-separated hit files",
        "visits": "tab-separated visit files",
    }
    output_option = {"output": "where the job keeps its tables"}

    query_parser = add_command(
        "query",
        _run_query,
        "run a query over a data folder",
        data="the folder with the Parquet tables",
    )
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="see the list command",
    )
    add_key_value_option(
        query_parser,
        "--set",
        "a parameter of the query, such as seed, cutoff or output",
    )
    add_command(
        "sql", _run_sql, "run SQL text over raw hit and visit files", **log_options
    ).add_argument("text")
    traffic_parser = add_command(
        "web-traffic",
        _run_web_traffic,
        "build all reports from raw files",
        **log_options,
        **output_option,
    )
    add_key_value_option(
        traffic_parser, "--sql", "a further report: its name and its SQL text"
    )
    add_command(
        "skew-sweep",
        _run_skew_sweep,
        "count the skewed join at every region threshold",
        **log_options,
        **output_option,
    )
    add_command(
        "taxi-wide",
        _run_taxi_wide,
        "run the wide taxi job",
        trips="the trips as Parquet",
        **output_option,
    )
    ingest_parser = add_command(
        "ingest",
        _run_ingest,
        "load raw files into a typed table",
        files="tab-separated files",
        **output_option,
    )
    ingest_parser.add_argument("kind", choices=_LAYOUTS_BY_SOURCE)
    ingest_parser.add_argument(
        "--mode",
        choices=["lenient", "raw-quotes", "strict", "resume"],
        default="lenient",
    )
    ingest_like_options = {
        "files": "tab-separated files",
        "like": "a Parquet table of such rows",
    }
    ingest_like_parser = add_command(
        "ingest-like",
        _run_ingest_like,
        "load raw files whose field order is unknown",
        **ingest_like_options,
        **output_option,
    )
    ingest_like_parser.add_argument("kind", choices=_LAYOUTS_BY_SOURCE)
    for name, handler, description in (
        ("merge-hits", _run_merge_hits, "upsert a delivery into the stored hits"),
        ("merge-visits", _run_merge_visits, "apply a delivery to the current visits"),
        (
            "refresh-daily",
            _run_refresh_daily,
            "count a delivery into the daily traffic table",
        ),
    ):
        merge_parser = add_command(
            name,
            handler,
            description,
            files="the delivery's tab-separated files",
            **output_option,
        )
        merge_parser.add_argument("delivery", help="its name; a name is applied once")
        merge_parser.add_argument(
            "--history", metavar="PATH", help="a Parquet table to load first, once"
        )
    nightly_parser = add_command(
        "nightly",
        _run_nightly,
        "apply a delivery of both logs and restate the report",
        **log_options,
        **output_option,
    )
    colocate_parser = add_command(
        "colocate",
        _run_colocate,
        "append both logs so that they join without a shuffle",
        **log_options,
        **output_option,
    )
    colocate_parser.add_argument(
        "--parts",
        type=int,
        default=colocated_logs.DEFAULT_NUM_BUCKETS,
        help="buckets; always the same",
    )
    for delivery_parser in (nightly_parser, colocate_parser):
        delivery_parser.add_argument(
            "delivery", help="its name; a name is applied once"
        )
        delivery_parser.add_argument(
            "--history",
            nargs=2,
            metavar=("HITS", "VISITS"),
            help="Parquet tables to load first, once",
        )
    table_option = {
        "table": "the folder with the table's data and commits; its writer must be stopped"
    }
    compact_parser = add_command(
        "compact-hits",
        _run_compact_hits,
        "merge the small files of a stored hit table",
        **table_option,
    )
    compact_parser.add_argument(
        "--target-mb",
        type=int,
        default=compaction.TARGET_FILE_BYTES // 2**20,
        help="the file size",
    )
    lookup_options = {
        "index": "where the table's id index is kept",
        "files": "tab-separated hit files",
    }
    add_command(
        "locate-hits",
        _run_locate_hits,
        "tell under which dates delivered hits are stored",
        **table_option,
        **lookup_options,
    )
    arrange_parser = add_command(
        "arrange",
        _run_arrange,
        "rewrite a table for filters on two columns",
        table="as Parquet",
        **output_option,
    )
    arrange_parser.add_argument(
        "--by",
        nargs=2,
        required=True,
        metavar="COLUMN",
        help="numbers, dates or timestamps",
    )
    arrange_parser.add_argument(
        "--files", type=int, required=True, help="how many files to write at most"
    )
    keys_parser = add_command(
        "keys",
        _keys,
        "find a table's minimal keys and dependencies",
        table="any Parquet table",
    )
    keys_parser.add_argument(
        "--columns",
        nargs="+",
        default=["*"],
        help="the columns to examine; all by default",
    )
    log_folder_option = {"folder": "the folder with the rolling logs"}
    add_command(
        "logs", _run_log_report, "report on Spark event logs", **log_folder_option
    ).add_argument("report", choices=_LOG_REPORTS)
    history_parser = add_command(
        "run-history",
        _run_history,
        "load event logs into lasting tables",
        **log_folder_option,
        **output_option,
    )
    history_parser.add_argument(
        "--table",
        choices=history.TABLES,
        default="runs",
        help="the stored table to show",
    )
    add_command(
        "run-regression",
        _run_regression,
        "compare every run with the one before it",
        **log_folder_option,
        **output_option,
    )
    follow_parser = add_command(
        "follow-logs",
        _run_follow_logs,
        "track applications whose logs still grow",
        **log_folder_option,
        **output_option,
    )
    follow_parser.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep polling; else poll once and stop",
    )
    stream_parser = add_command(
        "stream", _run_stream, "keep a table current as files arrive", **output_option
    )
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument("inputs", nargs="+", metavar="FOLDER")
    stream_parser.add_argument(
        "--every",
        help='keep running, with a batch every "5 minutes" or so; else catch up and stop',
    )
    add_key_value_option(
        stream_parser,
        "--option",
        "an option of the file source, such as maxBytesPerTrigger=50g",
    )
    add_command(
        "superseded",
        _list_superseded,
        "list the folders of a stored table that can be expired",
        **table_option,
    )
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and return its exit status. Exceptions are logged, not raised."""
    try:
        result = args.handler(spark, args)
        if args.save:
            tables.write_parquet(result, args.save)
        else:
            result.show(args.rows, truncate=60)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    return _build_parser().parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:36}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"clicklens {args.command}", dict(args.conf))
    try:
        return execute(spark, args)
    finally:
        spark.stop()
