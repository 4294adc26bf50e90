"""Visitor sessions against a plain pass over each client's visits in order."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from tributary.plans.weblog import visitor_sessions

START = datetime(2024, 2, 28, 23, 50)


def by_hand(events):
    clients = defaultdict(list)
    for ip, time, address in events:
        clients[ip].append((time, address))
    sessions = set()
    for ip, visits in clients.items():
        visits.sort(key=lambda v: v[0])
        runs = [[visits[0]]]
        for visit in visits[1:]:
            if visit[0] - runs[-1][-1][0] > timedelta(minutes=30):
                runs.append([])
            runs[-1].append(visit)
        sessions |= {(ip, run[0][0], run[-1][0], len(run), len({a for _, a in run} - {None})) for run in runs}
    return sessions


def test_sessions_equal_an_ordered_pass_with_one_very_busy_client(spark):
    chance = random.Random(5)
    # Half of all visits come from one client; minutes between visits are often close to the gap.
    events = [("busy", START + timedelta(seconds=chance.randrange(200_000)), chance.choice("abc")) for _ in range(2000)]
    for ip in range(60):
        time = START
        for _ in range(chance.randint(1, 40)):
            time += timedelta(seconds=chance.choice([0, 60, 1799, 1800, 1801, 1860, 5000]))
            events.append((f"c{ip}", time, chance.choice(["x", "X", "y", "", None])))
    chance.shuffle(events)
    got = visitor_sessions(spark.createDataFrame(events, "ip string, event_time timestamp_ntz, address string")
                           .selectExpr("ip", "cast(event_time as timestamp) event_time", "address"))
    assert {tuple(r) for r in got.collect()} == by_hand(events)
    assert got.columns == ["ip", "session_start", "session_end", "visits", "apps"]


def test_exactly_the_gap_continues_a_session(spark):
    times = [START, START + timedelta(minutes=30), START + timedelta(minutes=60, seconds=1)]
    events = spark.createDataFrame([("a", t, None) for t in times], "ip string, event_time timestamp, address string")
    assert sorted(r.visits for r in visitor_sessions(events).collect()) == [1, 2]
    assert visitor_sessions(events.limit(0)).count() == 0
