"""Generators for small random tables with many ties, nulls, boundary values and malformed records.

All data is synthetic, including the deliberately corrupted lines.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from clicklens.sources import schemas, tables
from tests.support import make_arrow_table, at, day

_SITES = [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, -9]
_USERS = [0, 0, 7, 7, 7, 7, 999, -3, 2**63 - 1, *range(10, 40)]
# Offsets in seconds at and around second, minute, session gap, hour and day boundaries.
_OFFSETS = [
    0,
    0,
    0.25,
    1,
    30,
    59,
    59.999999,
    60,
    120,
    120.000001,
    599,
    600,
    1799,
    1800,
    1800.5,
    1801,
    3600,
    86399,
]
_HOSTS = [
    "https://a.example",
    "HTTP://WWW.A.Example:80",
    "https://b.example",
    "https://www.",
    "junk",
    "://É.example",
]
_PATHS = [
    "",
    "/",
    "/item/1",
    "/item/é",
    "/item/cart",
    "/cart",
    "/Cart",
    "/checkout",
    "/thanks",
    "/\U0001f600",
    "/￮",
]
_QUERIES = [
    *[""] * 6,
    "#top?q=hidden",
    "?q=Two++Words+&q=second",
    "?x=1&q=%D0%9C%d0%b8%D1%80#frag",
    "?aq=no&q=",
    "?q=100%",
    "?q=%FF",
    "?q=%EF%BF%BD",
    "?q=%2B1+a?b",
    "?q=%+1",
    "?q=++",
]
_TITLES = [
    "",
    " padded ",
    "Title",
    "title",
    "Заголовок",
    "\U0001f600",
    "￮",
    "back\\slash",
]
_BAD_FIELDS = [
    "",
    "abc",
    "1.5",
    " 1",
    "+1",
    "007",
    "40000",
    "18446744073709551615",
    "0000-00-00",
    "2025-02-30",
    "2025-3-3",
    "2025-03-03 24:00:00",
    "2025-03-03T01:02:03",
    '""',
    '"12"',
    '"open',
    '"a\\b"',
    '"q" r',
    'in"side',
    "WatchID",
]


class _RowGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.04):
        return None if self.random() < null_rate else value

    def with_nulls(self, **columns) -> dict:
        return {name: self.maybe(value) for name, value in columns.items()}

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * 25
        self.shuffle(rows)
        return rows

    def day_number(self) -> int:
        return self.choice(
            [
                0,
                0,
                0,
                0,
                1,
                1,
                2,
                3,
                4,
                5,
                5,
                5,
                5,
                5,
                5,
                5,
                5,
                7,
                12,
                27,
                28,
                29,
                34,
                -20150,
            ]
        )

    def instant(self, day_offset: int):
        return at(
            self.choice(_OFFSETS) + self.choice([0, 0, 0, 1800, 3600]), day_offset
        )

    def address(self) -> str:
        return self.choice(
            ["", "?q=bare"]
            + [self.choice(_HOSTS) + self.choice(_PATHS) + self.choice(_QUERIES)] * 20
        )

    def hit(self) -> dict:
        day_offset = self.day_number()
        return self.with_nulls(
            watch_id=self.randrange(-5, 1500),
            java_enable=self.randrange(2),
            title=self.choice(_TITLES),
            good_event=self.choice([0, 1, 1, 2]),
            event_time=self.instant(day_offset),
            event_date=day(day_offset),
            counter_id=self.choice(_SITES),
            client_ip=self.randrange(3000),
            region_id=self.choice(
                [-199, -7, 0, 1, 25, 26, 99, 100, 150, 151, 199, 226, 10_050]
            ),
            user_id=self.choice(_USERS),
            counter_class=self.choice([-128, 0, 127]),
            os=self.choice([-32768, -65, -1, 0, 0, 1, 2, 3, 63, 64, 127, 32767]),
            user_agent=self.randrange(3),
            url=self.address(),
            referer=self.address(),
        )

    def visit(self) -> dict:
        day_offset = self.day_number()
        return self.with_nulls(
            counter_id=self.choice(_SITES),
            start_date=day(day_offset),
            sign=self.choice([1, 1, 1, 1, 1, -1, 0, 2]),
            is_new=self.randrange(2),
            visit_id=self.randrange(-5, 250),
            user_id=self.choice(_USERS),
            start_time=self.instant(day_offset),
            duration=self.choice(
                [-5, 0, 0, 1, 59, 60, 600, 1800, 3601, 200_000, 10**13]
            ),
            utc_start_time=self.instant(day_offset),
            page_views=self.choice([0, 1, 5, 2**31 - 1]),
            hits=self.randrange(3),
            is_bounce=self.choice([0, 1, 1, 2]),
        )

    def visits(self, count: int) -> list[dict]:
        rows = [self.visit() for _ in range(count)]
        return self.with_repeats(
            rows + [{**row, "sign": -1} for row in self.sample(rows, count // 3)]
        )

    def trip(self) -> dict:
        pickup = self.instant(self.day_number())
        duration_seconds = self.choice(
            [-5, 0, 0.5, 1, 60, 61, 120, 1800, 21_600, 21_600.5, 90_000]
        )
        return self.with_nulls(
            pickup_time=pickup,
            dropoff_time=pickup + (at(duration_seconds) - at()),
            passenger_count=self.randrange(4),
            trip_distance=self.choice(
                [
                    -0.0,
                    0.0,
                    0.5,
                    2.5,
                    2.5,
                    2.5,
                    200.0,
                    200.1,
                    float("nan"),
                    float("inf"),
                ]
            ),
            pu_location_id=self.choice([1, 1, 1, 1, 2, 3, 4, 5, 999]),
            do_location_id=self.choice([1, 1, 2, 3, 4, 0]),
            payment_type=self.choice(
                ["card", "card", "CARD", " cash", "", "\U0001f600", "￮"]
            ),
            fare_cents=self.choice([-1_234, 0, 700, 700, 999, 12_345, 2**40 + 1]),
            tip_cents=self.randrange(2),
            total_cents=self.randrange(-100, 900),
        )

    def lines(self, rows: list[dict], header: tuple[str, ...]) -> list[dict]:
        def format_field(value) -> str:
            return (
                "\\N"
                if value is None
                else (
                    f"{value:%Y-%m-%d %H:%M:%S}"
                    if hasattr(value, "hour")
                    else str(value)
                )
            )

        lines = ["", "  ", "\t\t", "\t".join(header), header[0], "1", '"']
        for row in rows:
            fields = [format_field(value) for value in row.values()]
            while self.random() < 0.25:
                fields[self.randrange(len(fields))] = self.choice(_BAD_FIELDS)
            lines.append(
                "\t".join(
                    self.choice(
                        [fields] * 20 + [fields[:-1], fields[:3], [*fields, "extra"]]
                    )
                )
            )
        self.shuffle(lines)
        names = ["a.tsv", "b c.tsv", "B.tsv", "d/é%41.tsv", "e=1.tsv", "f.tsv", "g.tsv"]
        records = [
            {"line_id": 3 * n, "file_name": self.choice(names), "line": line}
            for n, line in enumerate(lines)
        ]
        return [*records, {"line_id": -1, "file_name": "only-blank.tsv", "line": " "}]

    def sparse(self, value):
        """Drop random fields from a dict, recursively. Other values are returned unchanged."""
        if isinstance(value, dict):
            return {
                name: self.sparse(child)
                for name, child in value.items()
                if self.random() > 0.04
            }
        return value

    def event(self) -> dict:
        def random_metric() -> int:
            return self.choice([0, 0, 1, 10, 11, 5_000, 5_001, 10**9])

        def random_stage_id() -> int:
            return self.randrange(12)

        stage_ids = [random_stage_id() for _ in range(self.randrange(7))]
        payloads = {
            "TaskEnd": {
                "Stage ID": random_stage_id(),
                "Stage Attempt ID": self.choice([0, 0, 0, 1]),
                "Task End Reason": {
                    "Reason": self.choice(
                        ["Success"] * 5 + ["FetchFailed", "TaskKilled", "success"]
                    )
                },
                "Task Info": {
                    "Task ID": self.randrange(50),
                    "Executor ID": self.choice(["1", "01", "2", "x"]),
                    "Launch Time": random_metric(),
                    "Finish Time": random_metric(),
                },
                "Task Metrics": {
                    "Executor Run Time": self.choice([random_metric()] * 20 + ["slow"]),
                    "JVM GC Time": random_metric(),
                    "Disk Bytes Spilled": random_metric(),
                    "Input Metrics": {
                        "Bytes Read": random_metric(),
                        "Records Read": random_metric(),
                    },
                    "Shuffle Read Metrics": {
                        "Local Bytes Read": random_metric(),
                        "Remote Bytes Read": random_metric(),
                    },
                    "Shuffle Write Metrics": {"Shuffle Bytes Written": random_metric()},
                },
            },
            "JobStart": {
                "Job ID": self.randrange(8),
                "Submission Time": random_metric(),
                "Stage IDs": stage_ids[:-2],
                "Stage Infos": [
                    self.sparse(
                        {
                            "Stage ID": n,
                            "Parent IDs": [random_stage_id() for _ in "abcd"],
                        }
                    )
                    for n in stage_ids
                ],
                "Properties": {
                    "spark.jobGroup.id": self.choice(
                        ["load", "Load", "", "SparkListenerTaskEnd"]
                    )
                },
            },
            "JobEnd": {
                "Job ID": self.randrange(9),
                "Completion Time": random_metric(),
                "Job Result": {"Result": "JobFailed"},
            },
            "StageCompleted": {
                "Stage Info": {
                    "Stage ID": random_stage_id(),
                    "Submission Time": 5,
                    "Completion Time": random_metric(),
                }
            },
            "BlockUpdated": {
                "Block Updated Info": {
                    "Block Manager ID": {"Executor ID": self.choice("12")},
                    "Block ID": self.choice(
                        [
                            "rdd_1_0",
                            "rdd_1_0",
                            "rdd_01_1",
                            "rdd_2_0",
                            "rdd_2_0_x",
                            "broadcast_1",
                        ]
                    ),
                    "Memory Size": random_metric(),
                    "Disk Size": self.choice([0, random_metric()]),
                }
            },
            "ApplicationStart": {
                "App Name": self.choice(["nightly", "Übersicht"]),
                "Timestamp": random_metric(),
            },
            "ApplicationEnd": {"Timestamp": random_metric()},
            "EnvironmentUpdate": {
                "Spark Properties": {
                    "spark.executor.memory": self.choice(["1g", "1g", "1024m"])
                }
            },
            "SomethingNew": {"Stage ID": "of another type"},
        }
        (event_type,) = self.choices(list(payloads), [45, 10, 4, 10, 22, 2, 2, 2, 2])
        return self.sparse(
            {"Event": f"SparkListener{event_type}", **payloads[event_type]}
        )

    def log_lines(self, count: int) -> list[dict]:
        apps = ["hot"] * 6 + ["b", "c", "d", "e", "f", "é +%41"]
        paths = [f"logs/eventlog_v2_{app}/events_1_{app}" for app in apps] + [
            "stray/events_1",
            "eventlog_v2_no_slash",
        ]
        rows = []
        for i in range(count):
            line = json.dumps(self.event(), separators=(",", ":"))
            truncated = line[: self.randrange(len(line))]
            corrupted_lines = [
                truncated,
                line[:-1],
                line + line,
                f"[{line}]",
                f" {line} ",
                "null",
                "{}",
            ]
            text = self.choice(corrupted_lines) if self.random() < 0.1 else line
            rows.append(
                {"line_id": i * 40_000, "file_path": self.choice(paths), "line": text}
            )
        self.shuffle(rows)
        return rows

    def loop_lines(self, count: int) -> list[dict]:
        lines = []
        for job_id in range(count):
            suffix = self.choice(["", "0", "9" * 30, *map(str, range(12)), "007"])
            group = (
                self.choice(
                    [
                        "sweep_",
                        "sweep_",
                        "sweep_",
                        "pass_2_of_",
                        "Prüfung_",
                        "_",
                        "plain",
                    ]
                )
                + suffix
            )
            start = {
                "Job ID": job_id,
                "Submission Time": 10 * job_id,
                "Properties": {"spark.jobGroup.id": group},
            }
            end = {
                "Job ID": job_id,
                "Completion Time": 10 * job_id + self.choice([-1, 0, 5, 5, 900]),
            }
            path = f"eventlog_v2_{self.choice('aab')}/events_1"
            for event_type, fields in (("JobStart", start), ("JobEnd", end)):
                event = self.sparse({"Event": f"SparkListener{event_type}", **fields})
                lines.append({"file_path": path, "line": json.dumps(event)})
        return [
            {"line_id": line_id, **line}
            for line_id, line in enumerate(self.with_repeats(lines))
        ]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    visits = generator.visits(400)
    trips = generator.with_repeats([generator.trip() for _ in range(400)])
    boroughs = {1: "North", 2: "North", 3: "N/A", 4: None, 5: "South", 6: "Unused"}
    redelivered_visits = [
        {**row, "sign": generator.choice([1, -1])}
        for row in generator.sample(visits, 100)
    ]
    return {
        "web_hits": generator.with_repeats([generator.hit() for _ in range(1_500)]),
        "web_visits": visits,
        "hit_lines": generator.lines(
            generator.with_repeats([generator.hit() for _ in range(500)]),
            schemas.HIT_HEADER,
        ),
        "visit_lines": generator.lines(
            generator.visits(150) + redelivered_visits, schemas.VISIT_HEADER
        ),
        "taxi_trips": [{"trip_id": 50 - 2 * i, **trip} for i, trip in enumerate(trips)],
        "taxi_zones": [
            {"location_id": n, "borough": name, "zone_name": name}
            for n, name in boroughs.items()
        ],
        "app_log_lines": generator.log_lines(1_200),
        "loop_log_lines": generator.loop_lines(150),
    }


def write_data_folder(
    data_dir: Path, rows: dict[str, list[dict]], files: int = 3
) -> str:
    """Write each table as a directory of Parquet part files. Tables missing from ``rows`` are written empty."""
    for name, schema in tables.SCHEMAS.items():
        target = Path(tables.table_path(str(data_dir), name))
        target.mkdir(parents=True)
        for part in range(files):
            pq.write_table(
                make_arrow_table(schema, rows.get(name, [])[part::files]),
                target / f"part-{part}.parquet",
            )
    return str(data_dir)
