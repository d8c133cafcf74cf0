"""Example-based tests for edge cases in report logic."""

import random

import pytest

from clicklens.quality import cleaning
from clicklens.skew import pairs
from clicklens.sources import scratch
from clicklens.taxi import self_joins, shapes
from clicklens.traffic import reports, views
from clicklens.visitors import definitions, journeys, overlap, sessions
from tests.awkward_tables import write_data_folder
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    day,
    make_hits_df,
    rows_of,
    count_parquet_rows,
    make_trips_df,
    make_visits_df,
)

VISITOR = {"user_id": 1, "counter_id": 1}


def test_null_user_id_counts_as_hit_but_not_as_user(spark):
    hits = make_hits_df(spark, {"user_id": 0}, {"user_id": 0}, {})
    assert rows_of(reports.traffic_totals(hits)) == [(3, 1)]


def test_top_regions_breaks_ties_by_id_with_nulls_last(spark):
    hits = make_hits_df(
        spark, *({"region_id": region} for region in [None, *range(10, -2, -1), 5])
    )
    expected = [(5, 2), *((region, 1) for region in (-1, 0, 1, 2, 3, 4, 6, 7, 8))]
    assert rows_of(reports.top_regions(hits)) == [
        (*row, position) for position, row in enumerate(expected, 1)
    ]


def test_visit_stats_count_cancellations_and_skip_nulls(spark):
    visits = make_visits_df(
        spark,
        {"sign": 1, "duration": 10},
        {"sign": -1, "duration": 30},
        {"page_views": 4},
    )
    assert rows_of(reports.visit_stats(visits)) == [(20.0, 4.0, 30)]


def test_visit_counts_once_per_os_used_that_day(spark):
    hits = make_hits_df(
        spark,
        *({**VISITOR, "event_date": day(0), "os": os} for os in (1, 1, 2, None)),
        {**VISITOR, "event_date": day(1), "os": 3},
        {**VISITOR, "event_date": day(2), "os": 4},
        {"counter_id": 1, "event_date": day(0), "os": 5},
    )
    visits = make_visits_df(
        spark,
        {**VISITOR, "start_date": day(0), "visit_id": 10},
        {**VISITOR, "start_date": day(2)},
        {"counter_id": 1, "start_date": day(0), "visit_id": 11},
    )
    assert rows_of(reports.visits_by_os(hits, visits)) == [
        (1, 1, 1),
        (2, 1, 2),
        (None, 1, 3),
        (4, 0, 4),
    ]


def test_run_sql_supports_source_schema_names_and_named_parameters(spark):
    hits = make_hits_df(spark, {**VISITOR, "os": 3}, {"user_id": 2, "os": 4})
    visits = make_visits_df(spark, {**VISITOR, "duration": 9})
    sql = "SELECT OS, Duration FROM hits_v1 JOIN visits_v1 USING (UserID) WHERE Duration > :least"
    assert rows_of(views.run_sql(hits, visits, sql, least=5)) == [(3, 9)]


def test_threshold_filter_keeps_only_positive_remainders(spark):
    hits = make_hits_df(
        spark, *({"region_id": region} for region in (-7, -151, 100, 150, 151, None))
    )
    assert rows_of(pairs.filter_above_threshold(hits, 50), "region_id") == [(151,)]


def test_threshold_sweep_matches_single_threshold_queries(spark):
    rng = random.Random(0)
    keys = [
        {"user_id": rng.randrange(4), "counter_id": rng.randrange(3)}
        for _ in range(120)
    ]
    hits = make_hits_df(
        spark,
        *(
            {**key, "os": rng.choice([None, 1]), "region_id": rng.randrange(300)}
            for key in keys
        ),
    )
    visits = make_visits_df(spark, *keys[:15])
    sweep = rows_of(pairs.threshold_sweep(hits, visits))
    assert [row[0] for row in sweep] == list(range(100)) and sweep[99] == (99, 0, 0)
    for threshold in (0, 50, 90, 98):
        counts = [
            count
            for (count,) in rows_of(
                pairs.count_pairs_per_os_and_site(hits, visits, threshold), "cnt"
            )
        ]
        assert sweep[threshold] == (threshold, len(counts), sum(counts))


def test_cancellation_restores_previous_visit_state(spark):
    old_state = {"visit_id": 1, "hits": 1}
    new_state = {"visit_id": 1, "hits": 2}
    visits = make_visits_df(
        spark,
        {**new_state, "sign": -1},
        {**old_state, "sign": 1},
        {**new_state, "sign": 1},
    )
    assert rows_of(cleaning.collapse_visits(visits), "hits", "live_states") == [(1, 1)]


def test_gap_of_exactly_thirty_minutes_does_not_end_session(spark):
    events = [
        (-900, "b"),
        (-900, "a"),
        (-900, None),
        (900, "c"),
        (900, "d"),
        (2_700.5, None),
    ]
    hits = make_hits_df(
        spark,
        *(
            {**VISITOR, "event_time": at(seconds), "url": url}
            for seconds, url in events
        ),
    )
    expected = [
        (1, 1, 1, at(-900), at(900), 5, "a", "d"),
        (1, 1, 2, at(2_700.5), at(2_700.5), 1, None, None),
    ]
    assert_same_rows(sessions.sessionize(hits), expected)


def test_burst_is_detected_across_midnight(spark):
    seconds = [-30] * 10 + [29.999] * 10 + [30] * 5 + [5_000]
    hits = make_hits_df(
        spark, *({**VISITOR, "event_time": at(second)} for second in seconds)
    )
    assert rows_of(sessions.burst_users(hits)) == [(1, 1, 20, at(-30), 26)]


@pytest.mark.usefixtures("tiny_pieces")
def test_bursts_and_funnels_are_exact_in_hot_time_slots(spark, tmp_path):
    rng = random.Random(3)
    pages = ["/item/1", "/cart", "/checkout", "/thanks", "/item/cart", *["/help"] * 40]
    hits = [
        {
            "user_id": user,
            "counter_id": 1,
            "event_time": at(rng.randint(-40, 40) * step),
            "url": rng.choice(pages),
        }
        for user, step in enumerate([0.000_001, 0.03, 0.1, 1.5, 20])
        for _ in range(150)
    ]
    data_dir = write_data_folder(tmp_path, {"web_hits": hits})
    assert_matches_sql(
        sessions.burst_users(make_hits_df(spark, *hits)),
        data_dir,
        definitions.BURST_USERS,
    )
    assert_matches_sql(
        journeys.funnel(make_hits_df(spark, *hits)),
        data_dir,
        definitions.CHECKOUT_FUNNEL,
    )


def test_funnel_steps_require_strictly_increasing_timestamps(spark):
    page_views_by_user = {
        1: [(0, "/item/1"), (1, "/cart?x"), (90_000, "/checkout"), (90_001, "/thanks")],
        2: [(0, "/item/1"), (0, "/cart"), (5, "/checkout")],
        3: [(0, "/cart"), (1, "/item/cart"), (2, "/item/cart"), (2, "/checkout")],
        4: [(0, "/cart")],
    }
    hits = make_hits_df(
        spark,
        *(
            {"user_id": user, "counter_id": 1, "event_time": at(seconds), "url": url}
            for user, page_views in page_views_by_user.items()
            for seconds, url in page_views
        ),
    )
    assert_same_rows(journeys.funnel(hits), [(1, 3, 2, 1, 1, 1 / 3)])


@pytest.mark.usefixtures("tiny_pieces")
@pytest.mark.parametrize("max_paired_sites", [0, 3, 1_000])
def test_audience_overlap_is_exact_with_crawlers(spark, tmp_path, max_paired_sites):
    rng = random.Random(max_paired_sites)
    user_sites = [
        (user, rng.randrange(40))
        for user in range(1, 50)
        for _ in range(rng.choice([1, 1, 2, 3, 5]))
    ]
    user_sites += [
        (user, site)
        for user, num_sites in ((0, 60), (100, 50), (101, 25))
        for site in range(num_sites)
    ]
    rows = [{"user_id": user, "counter_id": site} for user, site in user_sites]
    result = overlap.audience_overlap(
        make_hits_df(spark, *rows), max_paired_sites=max_paired_sites
    )
    assert_matches_sql(
        result,
        write_data_folder(tmp_path, {"web_hits": rows}),
        definitions.AUDIENCE_OVERLAP,
    )


def test_materialized_rows_scale_linearly_when_crawlers_visit_half_the_sites(
    spark, tmp_path, monkeypatch
):
    def count_rows_written(num_sites):
        rng = random.Random(0)
        scratch_dir = tmp_path / str(num_sites)
        rows = [
            {"user_id": user, "counter_id": site}
            for user in range(1, 21)
            for site in range(num_sites)
        ]
        monkeypatch.setattr(scratch, "shared_folder", lambda _: scratch_dir)
        result = overlap.audience_overlap(
            make_hits_df(spark, *rng.sample(rows, 10 * num_sites)), max_paired_sites=20
        )
        assert result.count() == 5 * num_sites
        return count_parquet_rows(scratch_dir)

    assert count_rows_written(240) < 2.2 * count_rows_written(120)


@pytest.mark.parametrize(("crawlers", "sites_each"), [(12, 150), (150, 12)])
def test_audience_overlap_is_exact_when_crawlers_dominate(
    spark, tmp_path, monkeypatch, crawlers, sites_each
):
    rng = random.Random(crawlers)
    user_sites = [
        (user, site)
        for user in range(1, crawlers + 1)
        for site in rng.sample(range(300), sites_each)
    ]
    user_sites += [
        (user, rng.randrange(300))
        for user in range(1_000, 1_200)
        for _ in range(rng.choice([1, 1, 2]))
    ]
    rows = [{"user_id": user, "counter_id": site} for user, site in user_sites]
    monkeypatch.setattr(overlap, "_SITES_PER_BLOCK", 16)
    result = overlap.audience_overlap(make_hits_df(spark, *rows), max_paired_sites=5)
    assert_matches_sql(
        result,
        write_data_folder(tmp_path, {"web_hits": rows}),
        definitions.AUDIENCE_OVERLAP,
    )


def test_comparisons_scale_linearly_with_fixed_sites_per_crawler(spark, monkeypatch):
    original_best_of_blocks = overlap._best_of_blocks
    comparison_counts = []

    def spy_best_of_blocks(comparisons_df, k):
        comparison_counts.append(
            comparisons_df.selectExpr("sum(size(block))").first()[0]
        )
        return original_best_of_blocks(comparisons_df, k)

    def count_comparisons(num_sites):
        rng = random.Random(0)
        rows = [
            (user, site)
            for user in range(1, num_sites // 10 + 1)
            for site in rng.sample(range(num_sites), 30)
        ]
        comparison_counts.clear()
        overlap.audience_overlap(
            spark.createDataFrame(rows, "user_id long, counter_id long"),
            max_paired_sites=20,
        )
        return sum(comparison_counts)

    monkeypatch.setattr(overlap, "_best_of_blocks", spy_best_of_blocks)
    assert count_comparisons(2_000) < 4.5 * count_comparisons(500)


def test_back_to_back_trips_do_not_overlap(spark):
    spans = [(0, 100), (100, 200), (150, 90_000), (86_000, 86_500), (50, 50)]
    trips = make_trips_df(
        spark,
        *(
            {"pu_location_id": 1, "pickup_time": at(a), "dropoff_time": at(b)}
            for a, b in spans
        ),
    )
    assert rows_of(self_joins.peak_trips_in_progress(trips)) == [(1, 4, 2, at(150))]


def test_rides_within_two_minutes_are_paired_across_midnight(spark):
    route = {"pu_location_id": 1, "do_location_id": 2, "passenger_count": 1}
    trips = make_trips_df(
        spark, *({**route, "pickup_time": at(seconds)} for seconds in (60, -60, 180.5))
    )
    assert rows_of(self_joins.shared_ride_pairs(trips)) == [(1, 2, 1, 2, 120, 2)]


def test_zone_payment_summary_is_sorted(spark):
    fares = [
        (2, "cash", 5),
        (None, "cash", 5),
        (1, None, 5),
        (1, "card", 5),
        (3, "card", 9),
    ]
    trips = make_trips_df(
        spark,
        *(
            {"pu_location_id": z, "payment_type": p, "fare_cents": f}
            for z, p, f in fares
        ),
    )
    expected = [
        (3, "card", 1),
        (1, "card", 2),
        (1, None, 3),
        (2, "cash", 4),
        (None, "cash", 5),
    ]
    assert (
        rows_of(
            shapes.zone_payment_summary(trips),
            "pu_location_id",
            "payment_type",
            "position",
        )
        == expected
    )
