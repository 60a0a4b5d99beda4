"""Test graph jobs against brute-force references on a graph with a hub, long chain and cycles."""

import random
from collections import Counter, defaultdict
from contextlib import contextmanager
from itertools import combinations

import numpy as np
import pytest

from tests import sites
from tests.support import bag, duckdb_rows, collect_rows
from threadlens.graph import reach
from threadlens.graph import users as jobs
from threadlens.graph.communities import find_communities
from threadlens.graph.edges import messenger
from threadlens.graph.page_rank import page_rank
from threadlens.graph.reach import label_components
from threadlens.plans.report_sql import TOP_USERS_BY_QUESTION_VIEWS_SQL

ANSWERS_SQL = """
SELECT q.owner_user_id, a.owner_user_id
FROM posts a JOIN posts q ON q.id = a.parent_id
WHERE a.post_type_id = 2 AND q.post_type_id = 1
"""
COMMENTS_SQL = """
SELECT p.owner_user_id, c.user_id
FROM (SELECT DISTINCT id, post_id, user_id FROM comments) c JOIN posts p ON p.id = c.post_id
"""


@pytest.fixture(scope="module")
def tangled_site(tmp_path_factory):
    rng = random.Random(0)
    chain = rng.sample(range(100, 114), 14)
    pairs = [
        *((1, other) for other in range(2, 50)),
        *((rng.randint(1, 60), rng.randint(1, 60)) for _ in range(110)),
        *combinations(range(3, 10), 2),
        *zip([2, *chain], chain),
        *[(70, 71), (71, 70), (72, 70), (73, 73), (None, 74), (75, 999), (999, 76)],
    ]
    posts = []
    for i, (asker, answerer) in enumerate(pairs):
        views = 100 - asker if asker and (asker < 10 or asker == 73) else None
        question = {"post_type_id": 1, "owner_user_id": asker, "view_count": views}
        answer = {"post_type_id": 2, "owner_user_id": answerer, "parent_id": 2 * i}
        posts += [question | {"id": 2 * i}, answer | {"id": 2 * i + 1}]
    users = [{"id": user_id} for user_id in range(1, 120)]
    return sites.write_site(
        tmp_path_factory.mktemp("tangled"), users=users, posts=posts
    )


@pytest.fixture(params=["tangled_site", "usual_site", "empty_site"])
def site(request):
    if request.param == "tangled_site":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def network(site, sql=ANSWERS_SQL):
    """Return the undirected adjacency sets of all users and the directed edge weights."""
    neighbours = {user: set() for (user,) in duckdb_rows("SELECT id FROM users", site)}
    pairs = duckdb_rows(sql, site)
    weights = Counter(
        (a, b) for a, b in pairs if a != b and a in neighbours and b in neighbours
    )
    for a, b in weights:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return neighbours, weights


def shortest_distances(neighbours, source):
    distances, queue = {source: 0}, [source]
    for user in queue:
        for neighbour in neighbours[user] - distances.keys():
            distances[neighbour] = distances[user] + 1
            queue.append(neighbour)
    return distances


def test_expertise_rank_matches_exact_solution_within_tolerance(spark, site):
    neighbours, weights = network(site)
    user_index = {user: n for n, user in enumerate(neighbours)}
    size = len(neighbours)
    adjacency = np.zeros((size, size))
    for (asker, answerer), weight in weights.items():
        adjacency[user_index[answerer], user_index[asker]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(
        np.eye(size) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(size, 0.15)
    )
    ranks = collect_rows(jobs.user_expertise_rank(spark, site))
    assert len(ranks) == size
    assert dict(ranks) == pytest.approx(dict(zip(neighbours, exact)), rel=0.001)


def test_page_rank_meets_tolerance_on_cycles_and_long_paths(spark):
    pairs = [
        (0, 1),
        *((n + 1, n) for n in range(30)),
        *((n, 30) for n in range(31, 200)),
    ]
    transition = np.zeros((200, 200))
    for src, dst in pairs:
        transition[dst, src] = 1
    exact = np.linalg.solve(np.eye(200) - 0.85 * transition, np.full(200, 0.15))
    edges = spark.createDataFrame(pairs, "src long, dst long").selectExpr(
        "*", "1 AS weight"
    )
    ranks = dict(
        collect_rows(page_rank(spark.range(200).toDF("node"), edges, tolerance=0.01))
    )
    assert ranks == pytest.approx(dict(enumerate(exact)), rel=0.01)


def test_connected_components_match_reference(spark, site):
    neighbours, _ = network(site)
    expected = {}
    for user in sorted(neighbours):
        if user not in expected:
            members = shortest_distances(neighbours, user)
            expected |= {member: (member, user, len(members)) for member in members}
    assert bag(jobs.user_interaction_components(spark, site)) == bag(expected.values())


def test_long_chain_is_single_component(spark):
    labels = label_components(
        spark.range(5_000).selectExpr("id AS src", "id + 1 AS dst")
    )
    assert collect_rows(labels.groupBy("label").count().select("count")) == [(5_001,)]


def test_hops_from_top_users_match_reference(spark, site):
    neighbours, _ = network(site)
    sources = [row[0] for row in duckdb_rows(TOP_USERS_BY_QUESTION_VIEWS_SQL, site)]
    candidates = defaultdict(list)
    for source in sources:
        for user, hops in shortest_distances(neighbours, source).items():
            candidates[user].append((hops, source))
    expected = [
        (user, *min(candidates[user], default=(None, None))) for user in neighbours
    ]
    assert bag(jobs.hops_from_top_users(spark, site)) == bag(expected)


def test_bfs_sends_messages_from_each_node_once(spark, monkeypatch):
    senders = []

    @contextmanager
    def spy_messenger(edges):
        with messenger(edges) as send:
            yield lambda nodes: senders.extend(
                row.node for row in nodes.collect()
            ) or send(nodes)

    monkeypatch.setattr(reach, "messenger", spy_messenger)
    ring = spark.range(9).selectExpr("id AS src", "(id + 1) % 9 AS dst")
    distances = reach.multi_source_bfs(spark.range(1).toDF("node"), ring)
    assert bag(distances) == bag((node, min(node, 9 - node), 0) for node in range(9))
    assert sorted(senders) == list(range(9))


def test_core_numbers_match_reference(spark, site):
    neighbours, _ = network(site)
    degrees = {user: len(adjacent) for user, adjacent in neighbours.items()}
    expected, core = [], 0
    while degrees:
        user = min(degrees, key=degrees.get)
        core = max(core, degrees.pop(user))
        expected.append((user, len(neighbours[user]), core))
        for neighbour in neighbours[user] & degrees.keys():
            degrees[neighbour] -= 1
    assert bag(jobs.user_core_numbers(spark, site)) == bag(expected)


def test_communities_cover_all_users_and_exceed_modularity_threshold(spark, site):
    neighbours, weights = network(site, f"{ANSWERS_SQL} UNION ALL {COMMENTS_SQL}")
    rows = collect_rows(jobs.user_communities(spark, site))
    community = {row[0]: row[1] for row in rows}
    members = defaultdict(list)
    strength = Counter()
    internal_weight = Counter()
    for user in neighbours:
        members[community[user]].append(user)
    for (a, b), weight in weights.items():
        for user in (a, b):
            strength[user] += weight
            internal_weight[user] += weight * (community[a] == community[b])
    assert bag(rows) == bag(
        (user, min(group), len(group), strength[user], internal_weight[user])
        for group in members.values()
        for user in group
    )
    if total := strength.total():
        volumes = [sum(strength[user] for user in group) for group in members.values()]
        assert (
            internal_weight.total() / total
            - sum((volume / total) ** 2 for volume in volumes)
            > 0.3
        )


def test_detects_planted_communities_despite_hub(spark):
    cliques = [range(start, start + 8) for start in (10, 20, 30, 40)]
    edges = [(a, b, 1) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(0, member, 1) for clique in cliques for member in clique]
    labels = find_communities(
        spark.createDataFrame(edges, "src long, dst long, weight long")
    )
    members = defaultdict(set)
    for row in labels.filter("node <> 0").collect():
        members[row.label].add(row.node)
    assert sorted(members.values(), key=min) == [set(clique) for clique in cliques]
