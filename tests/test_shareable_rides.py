"""Shared rides against the best pairing found by trying all."""

from __future__ import annotations

import random

from tesela.plans.trip_jobs import shareable_rides_report
from tesela.sources.trips import RAW_NAMES, RAW_SCHEMA


def most_pairs(times, wait):
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    best = most_pairs(rest, wait)
    for i, other in enumerate(rest):
        if abs(other - first) <= wait:
            best = max(best, 1 + most_pairs(rest[:i] + rest[i + 1 :], wait))
    return best


def test_as_many_pairs_as_the_best_pairing(spark):
    rnd = random.Random(9)
    empty = dict.fromkeys(RAW_NAMES)
    routes, rows = {}, []
    for zone in range(25):
        times = [1767225600 + rnd.randrange(60) for _ in range(rnd.randrange(1, 8))]
        routes[zone] = (len(times), most_pairs(times, 7))
        for i, at in enumerate(times):
            # The tip tells trips of the same second apart; each row is sent twice.
            trip = empty | dict(tpep_pickup_datetime=str(at), trip_distance=1.0, total_amount=9.0, tip_amount=float(i), passenger_count=1 + i % 2, pulocationid=zone, dolocationid=zone)
            rows += [tuple(trip.values())] * 2
            rows.append(tuple((trip | {"passenger_count": 3}).values()))
    found = shareable_rides_report(spark.createDataFrame(rows, RAW_SCHEMA), wait=7).collect()
    assert {r.pu_location_id: (r.trips, r.shared_pairs) for r in found} == routes
