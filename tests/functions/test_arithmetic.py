from datetime import datetime
from decimal import Decimal
from random import Random

from sluiceway.functions import clock
from sluiceway.functions.numbers import exact_units, ratio
from tests.support.frames import create_df


def test_exact_units_preserves_full_precision(spark):
    rng = Random(1)
    magnitudes = [
        rng.randrange(10**digits) for digits in range(1, 39) for _ in range(5)
    ]
    units = [
        sign * n
        for n in (*magnitudes, 10**32 - 1, 10**32, 10**38 - 1)
        for sign in (1, -1)
    ]
    df = create_df(
        spark, ((Decimal(f"{n}e-18"),) for n in units), "value decimal(38,18)"
    )
    assert [int(row[0]) for row in df.select(exact_units("value")).collect()] == units


def test_ratio_returns_zero_for_zero_denominator(spark):
    df = create_df(spark, [(0, 0), (1, 20)], "part bigint, whole bigint")
    assert [row[0] for row in df.select(ratio("part", "whole")).collect()] == [
        0.0,
        0.05,
    ]


def test_timestamp_arithmetic_is_unaffected_by_dst(spark):
    before_gap = datetime(2025, 3, 9, 1, 30)
    in_gap = datetime(2025, 3, 9, 2, 30)
    df = create_df(
        spark, [(before_gap, in_gap)], "before timestamp_ntz, skipped timestamp_ntz"
    )
    hour_micros = clock.round_down(clock.epoch_micros("skipped"), clock.HOUR)
    result_df = df.select(
        clock.elapsed(
            "before",
            clock.timestamp_ntz_literal(datetime(2025, 3, 9, 3, 30)),
            clock.MINUTE,
        ),
        clock.from_epoch_micros(hour_micros),
    )
    assert result_df.first() == (120, datetime(2025, 3, 9, 2))


def test_pre_epoch_timestamps_round_to_floor_and_ceiling(spark):
    micros = clock.epoch_micros(
        clock.timestamp_ntz_literal(datetime(1969, 12, 31, 22, 15))
    )
    rounded = (
        round_fn(micros, clock.HOUR) for round_fn in (clock.round_down, clock.round_up)
    )
    hours = spark.range(1).select(*map(clock.from_epoch_micros, rounded)).first()
    assert hours == (datetime(1969, 12, 31, 22), datetime(1969, 12, 31, 23))
