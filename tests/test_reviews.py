"""Order attribution, cohorts and the audit on small made-up rows with ties, hot users and broken records."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from shoplens.operators import attribution, audience, propensity
from shoplens.plans import refresh, reviews
from shoplens.session import new_run_dir
from shoplens.sources import tables as T
from tests.conftest import data_root

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_last_visit_equals_a_search_through_all_visits(spark):
    r = random.Random(1)

    def moment():
        return START + dt.timedelta(minutes=20 * r.randrange(400))

    visits = [(f"s{i:03d}", r.choice(["hot", "hot", "a", "b", None]), r.choice([moment(), None]), "email") for i in range(300)]
    orders = [(f"t{i:03d}", r.choice(["hot", "a", "b", "unknown", None]), r.choice([moment(), moment(), None])) for i in range(200)]
    got = attribution.last_visits(
        spark.createDataFrame(orders, "transaction_id string, user_id string, timestamp timestamp"),
        spark.createDataFrame(visits, "session_id string, user_id string, start_time timestamp, referrer string")).collect()
    expected = {}
    for order, user, at in orders:
        if user and at:
            before = [(-v[2].timestamp(), v[0]) for v in visits if v[1] == user and v[2] and v[2] <= at]
            expected[order] = min(before)[1] if before else None
    assert {row.transaction_id: row.visit.session_id for row in got} == expected


def test_audience_is_close_and_repeated_days_change_nothing(spark, sf001):
    sessions, orders = T.sessions(spark, sf001), T.transactions(spark, sf001)
    target = new_run_dir(spark, "audience")
    early = "start_time < '2026-08-10'"
    refresh.take_in_audience(sessions.where(early), orders, target)
    refresh.take_in_audience(sessions.where(early), orders.limit(0), target)
    stored = refresh.take_in_audience(sessions.where(f"NOT {early}"), orders, target)
    got = {(r["date"], r["days"]): (r["visitors"], r["buyers"]) for r in audience.audience(stored, [7, 30]).collect()}
    whole = {(r["date"], r["days"]): (r["visitors"], r["buyers"]) for r in reviews.audience_job(spark, sf001).collect()}
    assert got.keys() == whole.keys()
    visits = {(r[0].date(), r[1]) for r in sessions.where("user_id IS NOT NULL").select("start_time", "user_id").collect()}
    sales = {(r[0].date(), r[1]) for r in orders.where("status = 'completed' AND user_id IS NOT NULL AND timestamp IS NOT NULL").select(
        "timestamp", "user_id").collect()}
    for (date, days), figures in got.items():
        for figure, rows in zip(figures, (visits, sales)):
            exact = len({user for of, user in rows if 0 <= (date - of).days < days})
            assert abs(figure - exact) <= 0.05 * exact


def test_propensity_tells_buyers_from_others_without_looking_ahead(spark):
    root = os.path.join(data_root(), "sf0.1")
    users, sessions, orders = T.users(spark, root), T.sessions(spark, root), T.transactions(spark, root)
    cutoff = dt.datetime(2026, 8, 30, tzinfo=dt.timezone.utc)
    scores = {r["user_id"]: r["score"] for r in reviews.purchase_propensity(spark, root).collect()}
    assert len(scores) == users.count()
    earlier = propensity.purchase_propensity(
        users, sessions.where("end_time < '2026-08-30'"), orders.where("timestamp < '2026-08-30'"), cutoff)
    few = {r["user_id"]: r["score"] for r in earlier.collect()}
    ended = sessions.where("end_time IS NULL").select("user_id").distinct().collect()
    assert all(abs(few[u] - s) < 0.02 for u, s in scores.items() if u not in {r[0] for r in ended})
    bought = {r[0] for r in orders.where(
        "status = 'completed' AND timestamp >= '2026-08-30' AND timestamp < '2026-09-29'").select("user_id").collect()}
    yes, no = ([s for u, s in scores.items() if (u in bought) == side] for side in (True, False))
    assert sum((y > n) + (y == n) / 2 for y in yes for n in no) / (len(yes) * len(no)) >= 0.55
    share = len(yes) / len(scores)
    loss = -sum(map(math.log, yes)) - sum(math.log(1 - n) for n in no)
    assert loss < -len(yes) * math.log(share) - len(no) * math.log(1 - share)
