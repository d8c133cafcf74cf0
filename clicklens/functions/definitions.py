"""Shared SQL fragments for the reference queries, in DuckDB's dialect.

Each package specifies its expected query results in a ``definitions`` module, using SQL written for
clarity rather than scale. The tests compare the Spark results against these reference queries.
"""


def page(url: str) -> str:
    return f"nullif(regexp_extract({url}, '^[^?#]*'), '')"


def host(url: str) -> str:
    raw_host = f"regexp_extract({url}, '://([^/?#:]*)', 1)"
    lowercased = f"translate({raw_host}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return rf"nullif(regexp_replace({lowercased}, '^www\.', ''), '')"


def utc_day(timestamp: str) -> str:
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def micros_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start}))"


def total(value: str) -> str:
    return f"CAST(coalesce(sum({value}), 0) AS BIGINT)"


def position(order_by: str, partition_by: str = "") -> str:
    partition_clause = f"PARTITION BY {partition_by} " if partition_by else ""
    return f"CAST(row_number() OVER ({partition_clause}ORDER BY {order_by}) AS INTEGER)"


def draw(salt: str, key: str) -> str:
    return f"(CAST('0x' || substr(md5('{salt}:' || {key}), 1, 8) AS BIGINT) % 10000)"
