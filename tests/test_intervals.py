import random
from datetime import date, timedelta
from itertools import groupby

from tallyhouse.operators.intervals import join_covering_period, resolve_overlaps
from tests.comparison import assert_rows

PERIOD_SCHEMA = "key int, value int, start date, stop date"
HORIZON_DAYS = 700


def day(offset):
    return None if offset is None else date(1969, 6, 1) + timedelta(offset)


def offsets_to_dates(periods):
    return [(key, value, day(start), day(stop)) for key, value, start, stop in periods]


def reference_resolve_overlaps(periods):
    for key, key_periods in groupby(
        sorted(periods, key=lambda period: period[0]), key=lambda period: period[0]
    ):
        key_periods = [
            (start, value, HORIZON_DAYS if stop is None else stop)
            for _, value, start, stop in key_periods
        ]
        daily_values = [
            max((p for p in key_periods if p[0] <= n < p[2]), default=(None, None))[1]
            for n in range(HORIZON_DAYS)
        ]
        for value, days in groupby(range(HORIZON_DAYS), key=daily_values.__getitem__):
            days = list(days)
            if value is not None:
                yield key, value, days[0], (
                    days[-1] + 1 if days[-1] + 1 < HORIZON_DAYS else None
                )


def test_resolve_overlaps_matches_day_by_day_reference(spark):
    rng = random.Random(5)
    periods = [(-1, n % 5, n, 600 - n) for n in range(290)]
    periods += [(-2, 1, 0, None)] + [(-2, 2, n, n + 2) for n in range(3, 600, 5)]
    for _ in range(1500):
        start = rng.randrange(0, 300, 3)
        length = rng.choice([-4, 0, 1, 2, 3, 16, 33, 64, 257, None])
        periods.append(
            (
                rng.randrange(120),
                rng.randrange(4),
                start,
                None if length is None else start + length,
            )
        )
    resolved_df = resolve_overlaps(
        spark.createDataFrame(offsets_to_dates(periods), PERIOD_SCHEMA), "key", "value"
    )
    assert_rows(resolved_df, offsets_to_dates(reference_resolve_overlaps(periods)))


def test_join_covering_period_includes_start_and_excludes_stop(spark):
    periods_df = spark.createDataFrame(
        offsets_to_dates([(1, 10, 2, 4), (1, 20, 4, 5), (1, 30, 7, None)]),
        PERIOD_SCHEMA,
    )
    daily_df = spark.createDataFrame(
        [(key, day(n)) for key in (1, 2) for n in range(9)], "key int, day date"
    )
    joined_df = join_covering_period(daily_df, periods_df, "key").select("day", "value")
    assert_rows(
        joined_df,
        [(day(2), 10), (day(3), 10), (day(4), 20), (day(7), 30), (day(8), 30)],
    )
