import math
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from demand_signals.functions import dates, numbers, probability
from demand_signals.sources.schemas import SOCIAL_DATE_FORMATS
from tests.support import assert_rows


def test_date_from_key_parses_only_valid_eight_digit_keys(table):
    expected = {
        20240229: date(2024, 2, 29),
        10000101: date(1000, 1, 1),
        99991231: date(9999, 12, 31),
    }
    expected |= dict.fromkeys(
        [
            20230229,
            21000229,
            20240431,
            20241301,
            20240100,
            2024011,
            -20240101,
            2**63 - 1,
            None,
        ]
    )
    keys = table("key bigint", *[(key,) for key in expected])
    assert_rows(keys.select("key", dates.date_from_key("key")), expected.items())


def test_date_from_text_matches_formats_strictly(table):
    expected = dict.fromkeys(
        ["3/2/2024", "03/02/2024", "3-02-2024", "2024-3-2"], date(2024, 3, 2)
    )
    expected |= dict.fromkeys(["2/30/2024", "3/2/24", " 3/2/2024", "3/2/2024\n"])
    expected |= dict.fromkeys(["3/2-2024", "2024/3/2", "٣/2/2024", None])
    texts = table("text string", *[(text,) for text in expected])
    assert_rows(
        texts.select("text", dates.date_from_text("text", SOCIAL_DATE_FORMATS)),
        expected.items(),
    )


def test_period_ends_match_pandas(table):
    days = pd.date_range("2019-12-20", "2021-01-10")
    period_ends = [
        days.to_period(freq).end_time.date for freq in ("W-SAT", "W", "M", "Q", "Y")
    ]
    result = table("day date", *zip(days.date)).select(
        "day",
        dates.week_end("day"),
        *[dates.period_end("day", frequency) for frequency in dates.FREQUENCIES],
    )
    assert_rows(result, zip(days.date, *period_ends, strict=True))


def test_percent_change_from_zero_is_infinite_or_null(table):
    cases = [
        (150.0, 100.0, 50.0),
        (5.0, 0.0, math.inf),
        (-5.0, 0.0, -math.inf),
        (0.0, 0.0, None),
        (5.0, None, None),
    ]
    totals = table("now double, before double", *[case[:2] for case in cases])
    assert_rows(
        totals.select("*", numbers.percent_change(F.col("now"), F.col("before"))), cases
    )


def test_uniform_draw_is_uniform_and_uncorrelated_across_seeds(spark):
    samples = spark.range(40_000).select(
        *[numbers.uniform_draw("id", seed=seed).alias(f"u{seed}") for seed in (0, 42)]
    )
    low, high, fraction, correlation = samples.selectExpr(
        "min(u0)", "max(u0)", "avg(int(u0 < 0.3))", "corr(u0, u42)"
    ).first()
    assert 0 <= low < high < 1
    assert fraction == pytest.approx(0.3, abs=0.01)
    assert abs(correlation) < 0.02


def test_p_values_match_statistical_tables(table):
    cases = [
        (2.228139, 10, 0.05),
        (-2.228139, 10, 0.05),
        (0.0, 3, 1.0),
        (1.959964, 10**8, 0.05),
        (1.0, 0, None),
    ]
    statistics = table("t double, df bigint", *[case[:2] for case in cases], (None, 4))
    p_values = statistics.select(
        "*", probability.t_test_p_value(F.col("t"), F.col("df"))
    )
    assert_rows(p_values, [*cases, (None, 4, None)], tolerance=1e-6)
    f_test = statistics.select(
        probability.f_test_p_value(F.lit(3.098391), F.lit(3), F.lit(20))
    )
    assert f_test.first()[0] == pytest.approx(0.05, abs=1e-6)
