"""Tests that the models beat simple baselines on held-out data, avoid data leakage, and handle edge cases."""

import datetime
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from clicklens.models import forecast, queries, recommendations, unusual_users
from clicklens.models.segments import segment_users
from clicklens.quality.definitions import COLLAPSED_VISITS
from clicklens.sources import tables
from tests.awkward_tables import write_data_folder
from tests.support import (
    assert_same_rows,
    at,
    day,
    make_hits_df,
    rows_of,
    shared_data_dir,
    sql_rows,
)

CUTOFF = queries.CUTOFF
REALISTIC_SCALES = ["sf0.01", "sf0.1"]


def train_test_visits(data_dir):
    sql = f"""SELECT visit_id, counter_id, is_bounce, start_time < '{CUTOFF}' FROM ({COLLAPSED_VISITS})
        WHERE start_time IS NOT NULL AND is_bounce IN (0, 1)"""
    rows = sql_rows(data_dir, sql)
    return [row[:3] for row in rows if row[3]], [row[:3] for row in rows if not row[3]]


def log_loss(labels_and_probs):
    return -np.mean(
        [math.log(prob if label else 1 - prob) for label, prob in labels_and_probs]
    )


def test_every_held_out_visit_gets_a_valid_probability(spark, data_dir):
    predictions = rows_of(queries.predict_bounce(spark, data_dir))
    _, test = train_test_visits(data_dir)
    assert_same_rows(
        [row[:2] for row in predictions],
        [(visit_id, label) for visit_id, _, label in test],
    )
    assert all(0 < prob < 1 for *_, prob in predictions)


@pytest.mark.parametrize("scale", REALISTIC_SCALES)
def test_bounce_model_beats_site_bounce_rate_baseline(spark, scale):
    train, test = train_test_visits(shared_data_dir(scale))
    global_rate = np.mean([label for *_, label in train])
    visits = Counter(site for _, site, _ in train)
    bounces = Counter(site for _, site, label in train if label)
    baseline = log_loss(
        (label, (bounces[site] + 10 * global_rate) / (visits[site] + 10))
        for _, site, label in test
    )
    assert (
        log_loss(
            rows_of(
                queries.predict_bounce(spark, shared_data_dir(scale)),
                "is_bounce",
                "probability",
            )
        )
        < baseline
    )


def train_test_trips(data_dir):
    sql = f"""SELECT trip_id, trip_distance, epoch(dropoff_time - pickup_time) AS seconds, pickup_time < '{CUTOFF}'
        FROM taxi_trips WHERE seconds > 0 AND seconds <= 21600 AND trip_distance > 0 AND trip_distance <= 200"""
    rows = sql_rows(data_dir, sql)
    return [row[:3] for row in rows if row[3]], [row[:3] for row in rows if not row[3]]


def test_every_held_out_trip_gets_a_finite_duration(spark, data_dir):
    predictions = rows_of(queries.predict_trip_duration(spark, data_dir))
    _, test = train_test_trips(data_dir)
    assert_same_rows(
        [row[:2] for row in predictions],
        [(trip_id, int(seconds)) for trip_id, _, seconds in test],
    )
    assert all(0 <= seconds < math.inf for *_, seconds in predictions)


@pytest.mark.parametrize("scale", REALISTIC_SCALES)
def test_duration_model_beats_mean_speed_baseline(spark, scale):
    train, test = train_test_trips(shared_data_dir(scale))
    seconds_per_mile = sum(seconds for *_, seconds in train) / sum(
        miles for _, miles, _ in train
    )
    baseline = sum(
        abs(miles * seconds_per_mile - seconds) for _, miles, seconds in test
    )
    predictions = rows_of(queries.predict_trip_duration(spark, shared_data_dir(scale)))
    assert (
        sum(abs(actual - predicted) for _, actual, predicted in predictions)
        < 0.9 * baseline
    )


def train_test_user_sites(data_dir):
    sql = f"""SELECT DISTINCT user_id, counter_id, event_date < '{CUTOFF}' FROM web_hits
        WHERE user_id <> 0 AND counter_id IS NOT NULL AND event_date IS NOT NULL"""
    train, test = defaultdict(set), defaultdict(set)
    for user, site, is_train in sql_rows(data_dir, sql):
        (train if is_train else test)[user].add(site)
    return train, test


def test_recommends_five_unseen_sites_per_user_or_all_remaining(spark, data_dir):
    train, _ = train_test_user_sites(data_dir)
    known_sites = set().union(*train.values())
    recs_by_user = defaultdict(dict)
    for user, position, site in rows_of(queries.recommend_counters(spark, data_dir)):
        recs_by_user[user][position] = site
    assert recs_by_user.keys() <= train.keys()
    for user, seen in train.items():
        expected_count = min(5, len(known_sites - seen))
        assert sorted(recs_by_user[user]) == list(range(1, expected_count + 1))
        assert (
            len(set(recs_by_user[user].values()) & (known_sites - seen))
            == expected_count
        )


def test_recommendations_beat_popularity_baseline(spark):
    train, test = train_test_user_sites(shared_data_dir("sf0.1"))
    audience_sizes = Counter(site for sites in train.values() for site in sites)
    popular_sites = sorted(
        audience_sizes, key=lambda site: (-audience_sizes[site], site)
    )
    baseline = sum(
        len(test[user] & {*[s for s in popular_sites if s not in seen][:5]})
        for user, seen in train.items()
    )
    recs = rows_of(queries.recommend_counters(spark, shared_data_dir("sf0.1")))
    assert sum(site in test[user] for user, _, site in recs) > 1.5 * baseline


def test_recommends_distant_neighbour_when_nearest_are_already_visited(spark):
    base_pairs = [
        (site * 100 + i, site)
        for site in range(1, 26)
        for i in range(3 if site < 25 else 1)
    ]
    pairs = [
        *base_pairs,
        *((user, 0) for user, _ in base_pairs),
        *((1, site) for site in range(25)),
        (2, 90),
        (3, 90),
        (4, 90),
    ]
    hits = make_hits_df(
        spark,
        *(
            {"user_id": user, "counter_id": site, "event_date": day()}
            for user, site in pairs
        ),
    )
    recs = recommendations.recommend_counters(hits, k=1).filter("user_id = 1")
    assert rows_of(recs, "counter_id") == [(25,)]


def test_forecast_uses_history_from_many_weeks_earlier(spark):
    def run_forecast(extra_hits):
        day_offsets = [*range(-56, 0), *range(-56, 0), *[-50] * extra_hits]
        hits = make_hits_df(
            spark,
            *({"counter_id": 1, "event_date": day(offset)} for offset in day_offsets),
        )
        return [
            value
            for (value,) in rows_of(
                forecast.forecast_counter_hits(hits, day()), "forecast_hits"
            )
        ]

    baseline = run_forecast(0)
    assert (
        baseline == pytest.approx([2] * 7)
        and sum(run_forecast(1)) > sum(baseline) + 0.01
    )


def daily_counts(data_dir):
    sql = "SELECT counter_id, event_date, count(*) FROM web_hits GROUP BY ALL"
    return Counter(
        {
            (site, date): count
            for site, date, count in sql_rows(data_dir, sql)
            if None not in (site, date)
        }
    )


def test_every_known_site_gets_a_week_of_forecasts(spark, data_dir):
    counts = daily_counts(data_dir)
    week = [CUTOFF + datetime.timedelta(days) for days in range(7)]
    sites = {site for site, date in counts if date < CUTOFF}
    forecasts = rows_of(queries.forecast_counter_hits(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in forecasts],
        [(site, date, counts[site, date]) for site in sites for date in week],
    )
    assert all(0 <= predicted < math.inf for *_, predicted in forecasts)


@pytest.mark.parametrize("scale", REALISTIC_SCALES)
def test_forecast_beats_seasonal_naive_baseline(spark, scale):
    counts = daily_counts(shared_data_dir(scale))
    forecasts = rows_of(queries.forecast_counter_hits(spark, shared_data_dir(scale)))
    baseline = sum(
        abs(actual - counts[site, date - datetime.timedelta(7)])
        for site, date, actual, _ in forecasts
    )
    assert (
        sum(abs(actual - predicted) for *_, actual, predicted in forecasts)
        < 0.9 * baseline
    )


@pytest.fixture(scope="module")
def other_future(tmp_path_factory):
    """Write a copy of the sf0.01 tables with outcomes on or after the cutoff altered."""
    rng = random.Random(0)
    rows_by_table = {
        name: pq.read_table(
            tables.table_path(shared_data_dir("sf0.01"), name)
        ).to_pylist()
        for name in ("web_hits", "web_visits", "taxi_trips")
    }
    rows_by_table["web_hits"] = [
        (
            {**hit, "counter_id": rng.randrange(5)}
            if hit["event_date"] and hit["event_date"] >= CUTOFF
            else hit
        )
        for hit in rows_by_table["web_hits"]
    ]
    for visit in rows_by_table["web_visits"]:
        if (
            visit["start_time"]
            and visit["start_time"].date() >= CUTOFF
            and visit["is_bounce"] is not None
        ):
            visit["is_bounce"] = 1 - visit["is_bounce"]
    for trip in rows_by_table["taxi_trips"]:
        start = trip["pickup_time"]
        end = trip["dropoff_time"]
        if (
            start
            and end
            and start.date() >= CUTOFF
            and start < end <= start + datetime.timedelta(hours=6)
        ):
            trip.update(
                dropoff_time=start + datetime.timedelta(seconds=rng.randint(1, 999)),
                fare_cents=1,
            )
    return write_data_folder(tmp_path_factory.mktemp("future"), rows_by_table, files=1)


@pytest.mark.parametrize(
    "query, columns",
    [
        (queries.predict_bounce, ["visit_id", "probability"]),
        (queries.predict_trip_duration, ["trip_id", "predicted_seconds"]),
        (queries.recommend_counters, ["user_id", "position", "counter_id"]),
        (
            queries.forecast_counter_hits,
            ["counter_id", "forecast_date", "forecast_hits"],
        ),
    ],
)
def test_held_out_outcomes_do_not_leak_into_predictions(
    spark, other_future, query, columns
):
    assert_same_rows(
        *(
            query(spark, path).select(*columns)
            for path in (shared_data_dir("sf0.01"), other_future)
        )
    )


def test_segmentation_preserves_features_and_groups_identical_users(spark, data_dir):
    result = rows_of(queries.segment_users(spark, data_dir))
    sql = """SELECT user_id, count(*), count(DISTINCT event_date), count(DISTINCT counter_id), count(DISTINCT url)
        FROM web_hits WHERE user_id IS NOT NULL GROUP BY ALL"""
    assert_same_rows([row[:5] for row in result], sql_rows(data_dir, sql))
    assert len({row[1:] for row in result}) == len({row[1:5] for row in result})
    assert all(row[5] in range(5) for row in result)


@pytest.mark.parametrize("scale", REALISTIC_SCALES)
def test_segments_are_compact(spark, scale):
    result = np.array(
        rows_of(queries.segment_users(spark, shared_data_dir(scale)).drop("user_id"))
    )
    points, segments = np.log1p(result[:, :4]), result[:, 4]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    distances = np.stack(
        [
            ((points - points[segments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ],
        axis=1,
    )
    assert np.mean(distances.argmin(axis=1) == segments) > 0.98
    assert distances[np.arange(len(points)), segments].sum() < 0.25 * (points**2).sum()


@pytest.mark.parametrize(
    "hit_counts", [[1], [3] * 7, [1, 1, 2], [1] * 96 + [500, 501, 502, 503]]
)
def test_few_distinct_feature_vectors_get_one_segment_each(spark, hit_counts):
    hits = make_hits_df(
        spark,
        *(
            {"user_id": user}
            for user, count in enumerate(hit_counts)
            for _ in range(count)
        ),
    )
    expected = [(count, sorted(set(hit_counts)).index(count)) for count in hit_counts]
    assert_same_rows(segment_users(hits).select("hits", "segment"), expected)


def test_bot_with_human_hit_rate_has_highest_anomaly_score(spark):
    rng = random.Random(0)
    rows = []
    for user in range(200):
        for _ in range(rng.randint(1, 4)):
            seconds = rng.randrange(20) * 86_400 + rng.uniform(7, 22) * 3_600
            for _ in range(rng.randint(1, 9)):
                seconds += int(rng.lognormvariate(3.5, 1)) + 1
                rows.append((user, seconds, rng.choice(["link"] * 9 + [None])))
    rows += [
        (-1, 9 * 3_600 + 35 * step + rng.randrange(3), "link") for step in range(60)
    ]
    hits = make_hits_df(
        spark,
        *(
            {"user_id": u, "counter_id": 1, "event_time": at(s), "referer": r}
            for u, s, r in rows
        ),
    )
    scores = rows_of(
        unusual_users.score_unusual_users(hits).orderBy("score"),
        "user_id",
        "main_reason",
        "score",
    )
    assert scores[-1][:2] == (-1, "rhythm") and scores[-1][2] > 1.5 * scores[-2][2]
    assert 0.5 < scores[len(scores) // 2][2] < 1.2


def test_anomaly_scores_are_finite_and_non_negative(spark, data_dir):
    assert all(
        0 <= score < math.inf
        for (score,) in rows_of(queries.score_unusual_users(spark, data_dir), "score")
    )
