"""Compare the graph reports with single-machine reference implementations."""

import random
import re
from collections import defaultdict

import pytest

from clicklens.links import pages, queries, users
from clicklens.operators import graphs
from tests.support import assert_same_rows, make_hits_df, sql_rows


def strip_query_and_fragment(url):
    return (url and re.split("[?#]", url)[0]) or None


def followed_links(data_dir):
    rows = sql_rows(data_dir, "SELECT counter_id, referer, url FROM web_hits")
    return {
        (site, strip_query_and_fragment(referer), strip_query_and_fragment(url))
        for site, referer, url in rows
    }


def reference_page_rank(links):
    nodes = {page for link in links for page in link if page}
    edges = {
        (source, target)
        for source, target in links
        if source and target and source != target
    }
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20 if nodes else 0):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - adjacency.keys()) / len(nodes)
        )
        for source, target in edges:
            contributions[target] += scores[source] / len(adjacency[source])
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    in_degree = defaultdict(int)
    for _, target in edges:
        in_degree[target] += 1
    return [(node, score, in_degree[node]) for node, score in scores.items()]


def reference_click_depth(links):
    nodes = {(site, target) for site, _, target in links if site is not None and target}
    adjacency = defaultdict(set)
    for site, source, target in links:
        adjacency[site, source].add((site, target))
    frontier = {
        node for node in nodes if re.fullmatch("[^/]+/?", node[1].partition("://")[2])
    }
    depths, depth = {}, 0
    while frontier:
        depths.update(dict.fromkeys(frontier, depth))
        frontier, depth = {
            target for node in frontier for target in adjacency[node]
        } & nodes - depths.keys(), depth + 1
    return [(*node, depths.get(node)) for node in nodes]


def reference_user_groups(user_ip_pairs):
    groups = {user: {user} for user, _ in user_ip_pairs if user is not None}
    first_user_by_ip = {}
    for user, ip in user_ip_pairs:
        if user is not None and ip is not None:
            smaller, larger = sorted(
                (groups[user], groups[first_user_by_ip.setdefault(ip, user)]), key=len
            )
            if smaller is not larger:
                larger |= smaller
                groups.update(dict.fromkeys(smaller, larger))
    return [(user, min(group), len(group)) for user, group in groups.items()]


def test_page_rank(spark, data_dir):
    links = {link[1:] for link in followed_links(data_dir)}
    assert_same_rows(queries.page_rank(spark, data_dir), reference_page_rank(links))


def test_page_rank_is_uniform_without_links(spark):
    hits_df = make_hits_df(
        spark,
        {"url": "a"},
        {"url": "b?x", "referer": "b#y"},
        {"referer": "c"},
        {"url": "?"},
    )
    assert_same_rows(
        pages.page_rank(hits_df, iterations=3), [(page, 1 / 3, 0) for page in "abc"]
    )


def test_click_depth(spark, data_dir):
    assert_same_rows(
        queries.click_depth(spark, data_dir),
        reference_click_depth(followed_links(data_dir)),
    )


@pytest.mark.usefixtures("tiny_pieces")
def test_click_depth_handles_long_chains_hubs_and_cycles(spark):
    chain = ["http://a/", *(f"http://a/{i}" for i in range(1, 14))]
    links = {
        (1, source, target)
        for source, target in zip([None, *chain], chain, strict=False)
    }
    links |= {
        (1, chain[-1], chain[2]),
        (1, chain[3], chain[6]),
        (1, "http://a/x", "http://a/y"),
    }
    links |= {
        (1, "http://a/y", "http://a/x"),
        (2, chain[0], "http://b/other-site"),
        (None, None, "http://c"),
    }
    links |= {(1, chain[1], f"http://a/leaf{n}") for n in range(30)} | {
        (1, page, chain[1]) for page in chain
    }
    hits_df = make_hits_df(
        spark,
        *(
            {"counter_id": site, "referer": source, "url": url}
            for site, source, url in links
        ),
    )
    assert_same_rows(pages.click_depth(hits_df), reference_click_depth(links))


@pytest.mark.parametrize("length, max_shortcuts", [(400, 2_000_000), (40, 150)])
def test_click_depth_uses_shortcut_edges_on_deep_graphs(
    spark, monkeypatch, length, max_shortcuts
):
    monkeypatch.setattr(graphs, "_MAX_SHORTCUTS", max_shortcuts)
    rng = random.Random(length)
    chain = ["http://a", *(f"http://a/{i}" for i in range(1, length))]
    edges = [(i, i + 1) for i in range(length - 1)]
    edges += [
        (i, rng.randrange(max(0, i - 30), min(length, i + 4)))
        for i in range(0, length, 3)
    ]
    links = {
        (1, None, chain[0]),
        *((1, chain[source], chain[target]) for source, target in edges),
    }
    hits_df = make_hits_df(
        spark,
        *(
            {"counter_id": site, "referer": source, "url": url}
            for site, source, url in links
        ),
    )
    depths_df = pages.click_depth(hits_df)
    assert_same_rows(depths_df, reference_click_depth(links))
    assert len({path.rpartition("/")[0] for path in depths_df.inputFiles()}) < 45


def test_linked_user_groups(spark, data_dir):
    user_ip_pairs = sql_rows(data_dir, "SELECT user_id, client_ip FROM web_hits")
    assert_same_rows(
        queries.linked_user_groups(spark, data_dir),
        reference_user_groups(user_ip_pairs),
    )


@pytest.mark.usefixtures("tiny_pieces")
def test_long_chain_and_shared_ip_each_form_one_connected_component(spark):
    rng = random.Random(0)
    chain_pairs = [(user, user + offset) for user in range(300) for offset in (0, 1)]
    shared_ip_pairs = [(user, -1) for user in range(1_000, 1_200)]
    random_pairs = [
        (rng.randrange(-200, 0), rng.randrange(5_000, 5_300)) for _ in range(250)
    ]
    user_ip_pairs = [
        *chain_pairs,
        *shared_ip_pairs,
        *random_pairs,
        (7_000, None),
        (7_001, None),
        (None, 0),
        (None, -1),
    ]
    hits_df = make_hits_df(
        spark, *({"user_id": user, "client_ip": ip} for user, ip in user_ip_pairs)
    )
    assert_same_rows(
        users.linked_user_groups(hits_df), reference_user_groups(user_ip_pairs)
    )
