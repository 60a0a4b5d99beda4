"""Test that tables that scale with the graph are not broadcast based on file size alone."""

import pytest

from tests import sites
from tests.support import bag, get_physical_plan
from threadlens.graph import users as jobs
from threadlens.graph.edges import resolve_labels, relabel
from threadlens.operators.sizing import estimated_bytes
from threadlens.session import session_settings
from threadlens.sources.scratch import materialize

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_communities_do_not_broadcast_tables_that_fit_only_on_disk(
    spark, tmp_path, monkeypatch
):
    posts = []
    for asker in range(0, 4000, 2):
        answer = {"id": asker + 1, "post_type_id": 2, "owner_user_id": asker + 1}
        question = {"id": asker, "post_type_id": 1, "owner_user_id": asker}
        posts += [question, answer | {"parent_id": asker}]
    site = sites.write_site(
        tmp_path, users=[{"id": n} for n in range(4000)], posts=posts
    )
    plans, writer_cls = [], type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def spy_parquet(self, path):
        plans.append(get_physical_plan(self._df))
        original_parquet(self, path)

    monkeypatch.setattr(writer_cls, "parquet", spy_parquet)
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "64k"}):
        result = materialize(jobs.user_communities(spark, site), "communities")
    assert len(plans) > 5
    assert sum("BroadcastExchange" in plan for plan in plans) == 0
    assert bag(result) == bag((user, user - user % 2, 2, 1, 1) for user in range(4000))


@pytest.mark.parametrize(("room", "is_broadcast"), [(2, False), (100, True)])
def test_labels_are_broadcast_only_if_in_memory_size_fits(spark, room, is_broadcast):
    labels = materialize(
        spark.range(500).selectExpr("id AS node", "id DIV 2 AS label"), "labels"
    )
    edges = materialize(
        spark.range(499).selectExpr("id AS src", "id + 1 AS dst"), "edges"
    )
    with session_settings(
        spark, {BROADCAST_THRESHOLD_KEY: str(room * estimated_bytes(labels))}
    ):
        relabelled = relabel(edges, labels)
        resolved = resolve_labels([labels, labels])
        assert ("BroadcastExchange" in get_physical_plan(relabelled)) == is_broadcast
        assert ("BroadcastExchange" in get_physical_plan(resolved)) == is_broadcast
        assert bag(relabelled) == bag((n // 2, (n + 1) // 2) for n in range(499))
        assert bag(resolved) == bag((n, n // 4) for n in range(500))
