import hashlib

import pytest
from pyspark.sql import functions as F

from clicklens.functions import addresses, times
from clicklens.functions.draws import random_by_key
from tests.support import at, day, make_df, rows_of


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in rows_of(df.select(expression(F.col("value"))))]


def phrase_of(address):
    return addresses.normalize_phrase(
        addresses.strict_url_decode(addresses.query_parameter(address, "q"))
    )


@pytest.mark.parametrize(
    "expression, expected",
    [
        (
            addresses.page_of,
            {
                "http://a/B?x#y": "http://a/B",
                "a#b?c": "a",
                "?q": None,
                "": None,
                None: None,
            },
        ),
        (
            addresses.host_of,
            {
                "HTTPS://WWW.Shop.Example:8443/x": "shop.example",
                "http://www.www.a?x=://b": "www.a",
                "http://ÉA.example": "Éa.example",
                "http://www./": None,
                "http:///path": None,
                "no scheme": None,
            },
        ),
        (
            addresses.is_home_page,
            {
                "http://a": True,
                "http://a/": True,
                "http://a//": False,
                "http:///": False,
                "x://a/b://c": False,
            },
        ),
        (
            phrase_of,
            {
                "s?q=+Two++%57ords+&q=other": "two words",
                "s?aq=no&q=%D0%9C%D0%98%D0%A0#q=no": "мир",
                "s?q=%2541%2B": "%41+",
                "s?q=%EF%BF%BD": "\ufffd",
                "s?q=tab%09kept": "tab\tkept",
                "s?q=%FF": None,
                "s?q=%D0": None,
                "s?q=%ED%A0%80": None,
                "s?q=50%": None,
                "s?q=%+1": None,
                "s?q=++": None,
                "s?q=&q=second": None,
                "s#?q=hidden": None,
                "s&q=no query": None,
                "s?" + "x=1&" * 20_000 + "q=late": "late",
            },
        ),
    ],
)
def test_url_functions(spark, expression, expected):
    assert evaluate(spark, expression, expected) == list(expected.values())


def test_floor_division_is_exact_and_rounds_down(spark):
    numbers = [-8, -7, -1, 0, 6, 7, 2**63 - 1]
    assert evaluate(spark, lambda n: times.floor_div(n, 7), numbers, "long") == [
        n // 7 for n in numbers
    ]


def test_day_and_hour_functions_use_utc(spark):
    timestamps = [at(-0.000001), at(0), at(86_399), at(-1, days=-20_150)]
    assert evaluate(spark, times.utc_day, timestamps, "timestamp") == [
        day(-1),
        day(0),
        day(0),
        day(-20_151),
    ]
    assert evaluate(spark, times.utc_hour_of_day, timestamps, "timestamp") == [
        23,
        0,
        23,
        23,
    ]
    assert evaluate(spark, times.utc_hour_start, timestamps[:3], "timestamp") == [
        at(-3_600),
        at(0),
        at(82_800),
    ]


def test_weeks_begin_on_monday(spark):
    assert evaluate(spark, times.monday_of, [day(-1), day(0), day(6)], "date") == [
        day(-7),
        day(0),
        day(0),
    ]


def test_random_by_key_is_reproducible_outside_spark(spark):
    keys = [-(2**63), -1, 2**63 - 1, *range(300)]
    expected = [
        int(hashlib.md5(f"salt:{key}".encode()).hexdigest()[:8], 16) % 10_000 / 10_000
        for key in keys
    ]
    assert evaluate(
        spark, lambda key: random_by_key("salt", key), [*keys, None], "long"
    ) == [*expected, None]
