"""Sessions and influence against plain restatements on random small inputs."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest

from feedpulse.operators.influence import influence
from feedpulse.plans import accounts
from helpers import T0, land, post, topic_table


def test_sessions_equal_a_walk_over_sorted_posts(spark):
    rng, gap = random.Random(5), accounts.SESSION_GAP_MS
    posts = [(u, T0 + t) for u in range(4) for t in [0, gap, 2 * gap + 1, *rng.choices(range(40 * gap), k=60 * (u == 0) + 12)]]
    posts += posts[:3] + [(9, -1), (9, -1 - gap), (9, gap)]
    want, last = [], None
    for user, ms in sorted(posts):
        if last is None or last[0] != user or ms - last[2] > gap:
            last = [user, ms, ms, 0]
            want.append(last)
        last[2:] = [ms, last[3] + 1]
    got = accounts.sessions(spark.createDataFrame(posts, "user_id BIGINT, event_ms BIGINT"))
    assert sorted(list(r) for r in got.select("user_id", "start_ms", "end_ms", "posts").collect()) == want


@pytest.mark.parametrize("links", [{}, {(0, 1): 2, (1, 0): 1, (2, 0): 1, (2, 3): 4, (3, 4): 1, (5, 4): 7}])
def test_influence_solves_the_score_equations(spark, links):
    n = 7
    flow = np.zeros((n, n))
    for (a, b), w in links.items():
        flow[b, a] = w / sum(v for (s, _), v in links.items() if s == a)
    flow[:, flow.sum(axis=0) == 0] = 1 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    edges = spark.createDataFrame([(a, b, w) for (a, b), w in links.items()], "source BIGINT, target BIGINT, weight BIGINT")
    got = {r.node: r.score for r in influence(spark.range(n).withColumnRenamed("id", "node"), edges).collect()}
    assert [got[k] for k in range(n)] == pytest.approx(list(want), rel=1e-3)


def test_influential_accounts_reads_first_deliveries(spark, tmp_path):
    def reply(post_id, user, to=None):  # a made-up post
        return json.dumps({**json.loads(post(1)), "id": post_id, "user": {"id": user}, "in_reply_to_status_id": to})

    values = [reply(1, 10), reply(2, 20, 1), reply(3, 10, 1), reply(4, 30, 99), reply(2, 40, 4), reply(5, "x", 1), "junk", None]
    table = topic_table(values)
    land(str(tmp_path / "post_messages.parquet"), pa.concat_tables([table, table.slice(1, 1)]))
    rows = {r.user_id: (r.replies, r.score) for r in accounts.influential_accounts(spark, str(tmp_path)).collect()}
    assert {user: replies for user, (replies, _) in rows.items()} == {10: 1, 20: 0, 30: 0}
    assert rows[10][1] == pytest.approx(1.85 * rows[20][1]) and sum(s for _, s in rows.values()) == pytest.approx(1)
