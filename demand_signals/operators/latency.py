"""Test whether the delay from posts to searches to sales differs between themes.

A single delay per theme has no error estimate, so the delay is estimated separately for each year and the
between-theme variance is compared with the within-theme variance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_signals.functions.numbers import correlation
from demand_signals.functions.probability import f_test_p_value
from demand_signals.operators.lags import PAIRS, SERIES
from demand_signals.operators.timeseries import fill_gaps
from demand_signals.sources.literals import create_literal_df
from demand_signals.sources.scratch import checkpoint

LEGS = (*PAIRS, "social_sales")

_THEME_WINDOW = "OVER (PARTITION BY theme_name)"


def yearly_delays(aligned: DataFrame) -> DataFrame:
    """Estimate each theme's delays in weeks for every calendar year in which it has aligned data.

    Positive delays follow the order social, search, sales. Each year of the lagging series is correlated with the
    leading series at every lag where they overlap. Lags are scored by Fisher's z, scaled by sample size to penalize
    short overlaps. The score is weighted by the overlapping fraction of the full series to avoid matching the same
    season of another year. The delay is the highest-scoring lag, or null if its score does not exceed
    ``sqrt(2 ln n)``, the level expected from noise alone when testing ``n`` lags.
    """
    stack_args = ", ".join(
        f"'{leg}', leader.{leading}, {lagging}, {leading}_persistence * {lagging}_persistence"
        for leg, (leading, lagging) in PAIRS.items()
    )
    # The date range bounds the weeks per theme, and therefore the collected list and the exploded pairs.
    pairs = (
        _with_autocorrelation(_smooth_and_detrend(aligned))
        .selectExpr(
            "*",
            f"collect_list(struct(week_end, social, search)) {_THEME_WINDOW} AS leaders",
        )
        .withColumn(
            "span",
            F.expr(
                f"datediff(max(week_end) {_THEME_WINDOW}, min(week_end) {_THEME_WINDOW}) DIV 7 + 1"
            ),
        )
        .withColumn("leader", F.explode("leaders"))
        .selectExpr(
            "*", f"stack({len(PAIRS)}, {stack_args}) AS (leg, x, y, persistence)"
        )
        .withColumns({"x": F.expr("nvl2(y, x, NULL)"), "y": F.expr("nvl2(x, y, NULL)")})
    )
    # Autocorrelation makes the effective sample size smaller than the number of weeks (Bartlett, 1935).
    effective_n = F.expr("count(x) * sqrt((1 - max(persistence)) / pi())")
    fisher_z = F.atanh(0.999999 * correlation("x", "y")) * F.sqrt(
        F.greatest(effective_n - 3, F.lit(0))
    )
    delay = F.expr("int(datediff(week_end, leader.week_end) DIV 7) AS delay")
    lag_scores = (
        pairs.groupBy(
            "theme_name", F.year("week_end").alias("year"), "span", "leg", delay
        )
        .agg(fisher_z.alias("z"))
        .withColumn("evidence", F.expr("round(z * (1 - abs(delay) / span), 9)"))
    )

    significant_delay = "IF(evidence > sqrt(2 * ln(2 * span - 1)), delay, NULL)"
    best_delay = f"max_by({significant_delay}, struct(evidence, -abs(delay), delay))"
    delays = lag_scores.groupBy("theme_name", "year").agg(
        *[
            F.expr(f"{best_delay} FILTER (WHERE leg = '{leg}') AS {leg}_weeks")
            for leg in PAIRS
        ]
    )
    return delays.withColumn(
        "social_sales_weeks", F.expr("social_search_weeks + search_sales_weeks")
    )


def delay_significance(delays: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Run a one-way ANOVA on the ranks of the yearly delays for each leg, with themes as groups.

    The rank transform makes the test robust to outliers (Conover and Iman, 1981). Every leg gets a result row.
    ``alpha`` is the family-wise error rate, with a Bonferroni correction across legs. ``differs`` is null when too
    few themes or years have a delay to run the test.
    """
    stack_args = ", ".join(f"'{leg}', {leg}_weeks" for leg in LEGS)
    samples = checkpoint(
        delays.selectExpr(
            "theme_name", f"stack({len(LEGS)}, {stack_args}) AS (leg, delay)"
        ).dropna()
    )
    # Doubling the average rank of tied delays gives an integer, so the sums of squares are exact.
    rank = "2 * sum(count) OVER (PARTITION BY leg ORDER BY delay) - count + 1 AS rank"
    # Safe to broadcast: the date range bounds the number of distinct delays.
    ranks = F.broadcast(
        samples.groupBy("leg", "delay").count().selectExpr("leg", "delay", rank)
    )
    agg_exprs = (
        "count(*) AS n",
        "sum(delay) AS weeks",
        "sum(rank) AS total",
        "sum(rank * rank) AS squares",
    )
    theme_stats = (
        samples.join(ranks, ["leg", "delay"])
        .groupBy("leg", "theme_name")
        .agg(*map(F.expr, agg_exprs))
    )
    leg_stats = theme_stats.groupBy("leg").agg(
        F.expr("count(*) AS theme_count"),
        F.expr("sum(n) AS measurement_count"),
        F.expr("sum(weeks) / sum(n) AS mean_delay_weeks"),
        F.expr("min(weeks / n) AS shortest_theme_delay"),
        F.expr("max(weeks / n) AS longest_theme_delay"),
        F.expr(
            "greatest(sum(total / n * total) - sum(total) / sum(n) * sum(total), 0D) AS between_themes"
        ),
        F.expr("sum((n * squares - total * total) / n) AS within_themes"),
    )
    ss_between = F.col("between_themes")
    ss_within = F.col("within_themes")
    dof_between = F.expr("theme_count - 1")
    dof_within = F.expr("measurement_count - theme_count")
    zero_variance_fallback = F.when(ss_between > 0, float("inf")).otherwise(0.0)
    f_statistic = F.coalesce(
        F.try_divide(ss_between * dof_within, ss_within * dof_between),
        zero_variance_fallback,
    )
    return (
        create_literal_df(delays.sparkSession, [(leg,) for leg in LEGS], "leg string")
        .join(leg_stats, "leg", "left")
        .fillna(0, ["theme_count", "measurement_count"])
        .withColumn(
            "f_statistic", F.when((dof_between > 0) & (dof_within > 0), f_statistic)
        )
        .withColumn(
            "p_value", f_test_p_value(F.col("f_statistic"), dof_between, dof_within)
        )
        .withColumn("differs", F.col("p_value") < alpha / len(LEGS))
        .drop("between_themes", "within_themes")
    )


def _smooth_and_detrend(aligned: DataFrame) -> DataFrame:
    """Divide each series' three-week rolling mean by its one-year rolling mean to reduce noise and remove trend.

    Weeks absent from ``aligned`` are treated as missing, not zero.
    """

    def rolling_mean(column: str, radius: int) -> str:
        window = f"PARTITION BY theme_name ORDER BY week_end ROWS BETWEEN {radius} PRECEDING AND {radius} FOLLOWING"
        return f"avg(IF(known = 1, {column}, NULL)) OVER ({window})"

    observed = aligned.selectExpr(
        "theme_name", "week_end", "1 AS known", *SERIES.values()
    )
    ratio_exprs = [
        f"try_divide({rolling_mean(c, 1)}, {rolling_mean(c, 26)}) AS {name}"
        for name, c in SERIES.items()
    ]
    gap_filled = fill_gaps(observed, ["theme_name"], "week_end", "week")
    return (
        gap_filled.selectExpr("theme_name", "week_end", "known", *ratio_exprs)
        .filter("known = 1")
        .drop("known")
    )


def _with_autocorrelation(detrended: DataFrame) -> DataFrame:
    """Add each series' estimated lag-1 autocorrelation per theme, clipped to the range 0 to 1."""
    window = "OVER (PARTITION BY theme_name ORDER BY week_end)"
    differenced = detrended.withColumns(
        {f"{name}_step": F.expr(f"{name} - lag({name}) {window}") for name in SERIES}
    )

    def autocorrelation_expr(name: str) -> Column:
        variance_ratio = f"try_divide(avg(pow({name}_step, 2)) {_THEME_WINDOW}, 2 * var_pop({name}) {_THEME_WINDOW})"
        return F.expr(f"greatest(1 - {variance_ratio}, 0D) AS {name}_persistence")

    return differenced.select(*detrended.columns, *map(autocorrelation_expr, SERIES))
