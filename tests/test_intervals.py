"""Moments matched with the interval open at the time, against brute force."""

import datetime as dt
import random

from tidemark.operators.intervals import latest_open

START = dt.datetime(2026, 3, 1)


def brute_force(moments, intervals):
    found = {}
    for key, moment_id, at in moments:
        held = [(start, i) for k, i, start, end in intervals if None not in (key, at, start, end) and k == key and start <= at <= end]
        if held:
            found[moment_id] = max(held)[1]
    return found


def test_overlapping_nested_and_very_long_intervals(spark):
    chance = random.Random(4)
    moment = lambda: START + dt.timedelta(minutes=chance.randrange(4000), microseconds=chance.choice([0, 0, 1]))
    intervals = []
    for k in range(400):
        start = moment()
        length = chance.choice([0, 1, 30, 90, 500, 60 * 24 * 40, 60 * 24 * 365 * 20, -10])
        key = "hot" if k % 3 else f"user {k % 7}"
        intervals.append((key, f"s{k:03}", start, start + dt.timedelta(minutes=length)))
    intervals += [("hot", "s000", intervals[0][2], intervals[0][3]), ("hot", "nul", None, START), (None, "key", START, START)]
    moments = [("hot" if k % 3 else f"user {k % 9}", f"m{k}", moment()) for k in range(600)]
    moments += [("hot", f"edge{k}", t) for k, (_, _, a, b) in enumerate(intervals[:60]) for t in (a, b)][::2] + [(None, "nokey", START), ("hot", "notime", None)]
    left = spark.createDataFrame(moments, "key string, moment_id string, at timestamp_ntz")
    right = spark.createDataFrame(intervals, "key string, interval_id string, start timestamp_ntz, end timestamp_ntz")
    found = {r.moment_id: r.interval_id for r in latest_open(left, right).collect()}
    assert found == brute_force(moments, intervals)
    assert latest_open(left, right.limit(0)).count() == 0
    assert latest_open(left.limit(0), right).count() == 0
