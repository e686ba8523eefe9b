"""The aggregate-first price-change plans against plain Python over random
calendars with repeated nights, NULL prices and NULL dates."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from rentalytics.operators import pricing


def _random_calendar(seed: int, listings: int = 120):
    rng = random.Random(seed)
    rows = []
    start = dt.date(2023, 6, 1)
    for lid in range(listings):
        nights = rng.randint(0, 40)
        for _ in range(nights):
            day = None if rng.random() < 0.03 else start + dt.timedelta(days=rng.randint(0, 120))
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                price = None if rng.random() < 0.25 else rng.choice([5000, 7500, 9999, 12000, 2147483647])
                rows.append((lid, day, price is None, price))
    return rows


def _sort_key(row):
    _, day, _, price = row
    return (day is not None, day or dt.date.min, price is not None, price or 0)


def _average_price_change(rows):
    by_listing = defaultdict(list)
    for r in rows:
        by_listing[r[0]].append(r)
    out = {}
    for lid, rs in by_listing.items():
        rs.sort(key=_sort_key)
        diffs = [b[3] - a[3] for a, b in zip(rs, rs[1:]) if a[3] is not None and b[3] is not None]
        out[lid] = sum(diffs) / len(diffs) if diffs else None
    return out


def _seasonal_price_change(rows):
    by_listing = defaultdict(lambda: defaultdict(list))
    for lid, day, _, price in rows:
        month = (day.year, day.month) if day is not None else None
        by_listing[lid][month].append(price)
    out = {}
    for lid, months in by_listing.items():
        keys = sorted(months, key=lambda k: (k is not None, k or (0, 0)))
        total, n, prev, best = 0, 0, None, None
        for i, k in enumerate(keys):
            prices = [p for p in months[k] if p is not None]
            total += sum(prices)
            n += len(prices)
            mean = total / n if n else None
            candidates = []
            if i > 0 and mean is not None and prev is not None:
                candidates.append(mean - prev)
            if len(months[k]) > 1 and mean is not None:
                candidates.append(0.0)
            for c in candidates:
                best = c if best is None else max(best, c)
            prev = mean
        out[lid] = best
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_price_changes_match_brute_force(spark):
    for seed in (1, 2, 3):
        rows = _random_calendar(seed)
        df = spark.createDataFrame(rows, "listing_id BIGINT, date DATE, available BOOLEAN, price INT")
        got = {r[0]: r[1] for r in pricing.average_price_change(df).collect()}
        want = _average_price_change(rows)
        assert set(got) == set(want)
        assert all(_close(got[k], want[k]) for k in want), seed
        got = {r[0]: r[1] for r in pricing.seasonal_price_change(df).collect()}
        want = _seasonal_price_change(rows)
        assert set(got) == set(want)
        assert all(_close(got[k], want[k]) for k in want), seed
