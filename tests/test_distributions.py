import math
from collections import Counter

import numpy as np
import pytest

from demand_signals.operators import outliers, quantiles
from demand_signals.plans import distributions, preparation_sql, themes
from tests.support import (
    assert_rows,
    append_parquet_files,
    collect_rows,
    run_sql,
    read_table,
)


def assert_rank_within(
    values: np.ndarray, estimate: float, probability: float, rank_error: float
) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def test_quantiles_of_edge_case_distributions_match_numpy(table):
    rng, size = np.random.default_rng(5), 30_000
    columns = {
        "long_tail": rng.lognormal(3, 4, size) * rng.choice([-1, 1], size),
        "narrow": 1e9 + rng.random(size) ** 8,
        "mostly_equal": np.where(
            rng.random(size) < 0.6, 7.0, rng.normal(7, 1e-6, size)
        ),
        "tiny_and_zero": rng.choice([0.0, -0.0, 5e-324, 1e-300, -1e300], size),
        "gaps": np.where(rng.random(size) < 0.5, np.nan, rng.integers(0, 5, size)),
    }
    probabilities = [0, 0.01, 0.25, 1 / 3, 0.5, 0.99, 1]
    df = table(
        ", ".join(f"{name} double" for name in columns),
        *zip(*columns.values(), strict=True),
    )
    for name, result in quantiles.column_quantiles(
        df.repartition(5), list(columns), probabilities
    ).items():
        assert result.value_count == np.count_nonzero(~np.isnan(columns[name]))
        np.testing.assert_allclose(
            result.values, np.nanquantile(columns[name], probabilities), rtol=1e-13
        )
    for name, result in quantiles.column_quantiles(
        df, list(columns), probabilities, rank_error=0.001
    ).items():
        assert result.values == sorted(result.values)
        for probability, estimate in zip(probabilities, result.values, strict=True):
            assert_rank_within(
                columns[name][~np.isnan(columns[name])], estimate, probability, 0.001
            )


def test_quantiles_include_infinite_values(table):
    df = table("x double", (-math.inf,), (1.0,), (2.0,), (math.inf,), (math.inf,))
    assert quantiles.column_quantiles(df, ["x"], [0.1, 0.375, 0.9])["x"] == (
        5,
        [-math.inf, 1.5, math.inf],
    )


def test_boundary_value_is_assigned_to_lower_bin(table):
    binned = quantiles.quantile_bins(
        table("x double", *[(float(x),) for x in range(11)], (None,)), "x"
    )
    assert_rows(
        binned.select("x", "bin"),
        [(0.0, 0), *[(float(x), x - 1) for x in range(1, 11)], (None, None)],
    )


def test_iqr_fences_and_box_plot_whiskers(table):
    df = table(
        "x double", (1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (math.nan,), (None,)
    )
    assert_rows(outliers.iqr_outliers(df, "x"), [(100.0, -1.0, 7.0)])
    assert_rows(outliers.box_stats(df, "x"), [(5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)])


def test_fitted_bounds_cap_or_drop_outliers_in_new_data(table):
    bounds = outliers.percentile_bounds(
        table("x double", *[(float(x),) for x in range(101)]), ["x"]
    )
    new_df = table("x double", (-5.0,), (1.0,), (200.0,), (None,))
    assert_rows(
        outliers.cap_outliers(new_df, bounds),
        [(1.0, True), (1.0, False), (99.0, True), (None, False)],
    )
    assert_rows(outliers.drop_outliers(new_df, bounds), [(1.0,), (None,)])


def test_constant_and_single_values_are_never_capped(table):
    df = table("x double, y double", (0.1, 5.0), (0.1, None), (0.1, None))
    assert not any(
        row.was_capped
        for row in outliers.cap_outliers(
            df, outliers.stddev_bounds(df, ["x", "y"])
        ).collect()
    )


def test_approx_quantiles_are_within_rank_error(
    spark, medium_dir, awkward_dir, empty_dir
):
    for data_dir in (medium_dir, awkward_dir):
        sales = read_table(data_dir, "product_sales").to_pandas()
        estimates = distributions.approx_sales_quantiles(spark, data_dir).collect()
        assert len(estimates) == 15
        for measure, percentile, value_count, value in estimates:
            assert value_count == sales[measure].count()
            assert_rank_within(
                sales[measure].dropna().to_numpy(), value, percentile / 100, 0.001
            )
    assert_rows(
        distributions.approx_sales_quantiles(spark, empty_dir).select(
            "value_count", "value"
        ),
        [(0, None)] * 15,
    )


def test_theme_outlier_counts_are_exact_for_approx_fences(
    spark, medium_dir, awkward_dir
):
    for data_dir in (medium_dir, awkward_dir):
        merged = (
            run_sql(preparation_sql.MERGED_SALES, data_dir)
            .to_pandas()
            .dropna(subset="sales_dollars_value")
        )
        stats_by_theme = {
            row.theme_id: row
            for row in distributions.approx_theme_outliers(spark, data_dir).collect()
        }
        assert set(stats_by_theme) == set(merged.theme_id)
        for theme_id, dollars in merged.groupby("theme_id").sales_dollars_value:
            row = stats_by_theme[theme_id]
            assert_rank_within(dollars.to_numpy(), row.q1, 0.25, 0.005)
            assert_rank_within(dollars.to_numpy(), row.q3, 0.75, 0.005)
            assert row.value_count == len(dollars)
            assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
            assert (
                row.outlier_count
                == (~dollars.between(row.lower_fence, row.upper_fence)).sum()
            )


def test_approx_distinct_product_counts_are_within_five_percent(
    spark, awkward_dir, tmp_path
):
    products = range(40_000)
    high_cardinality_dir = append_parquet_files(
        tmp_path,
        product_sales=[
            (20220101 + 10_000 * (n % 3), n % 40_000, 1.0, 1, 1.0)
            for n in range(60_000)
        ],
        product_vendors=[(product, "A") for product in products],
        product_themes=[(product, product % 2) for product in products],
        themes=[(0, "oat")],
    )
    reference_sql = f"""
        WITH merged AS ({preparation_sql.MERGED_SALES})
        SELECT theme_id, year(sale_date), count(*), count(DISTINCT product_id),
               (SELECT count(DISTINCT product_id) FROM merged whole WHERE whole.theme_id = merged.theme_id)
        FROM merged GROUP BY 1, 2"""
    for data_dir in (awkward_dir, high_cardinality_dir):
        estimates = sorted(
            collect_rows(themes.approx_products_per_theme(spark, data_dir))
        )
        for estimate, exact in zip(
            estimates,
            sorted(collect_rows(run_sql(reference_sql, data_dir))),
            strict=True,
        ):
            assert estimate[:3] == exact[:3]
            assert estimate[3:] == pytest.approx(exact[3:], rel=0.05)


def test_ten_percent_sample_is_deterministic_and_samples_duplicates_independently(
    spark, tmp_path, settings
):
    rows = [(20240106, 1, None, 1, 1.0)] * 4000 + [
        (20240106, product, 2.0, 1, 1.0) for product in range(2, 8002)
    ]
    data_dir = append_parquet_files(
        append_parquet_files(tmp_path, product_sales=rows[::2]),
        product_sales=rows[1::2],
    )
    sample = Counter(collect_rows(distributions.sample_sales(spark, data_dir)))
    assert sample <= Counter(rows)
    assert abs(sample.total() - 1200) <= 1 + 4 * math.sqrt(0.09 * 12_000)
    assert abs(sample[rows[0]] - 400) <= 1 + 4 * math.sqrt(0.09 * 4000)
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    assert Counter(collect_rows(distributions.sample_sales(spark, data_dir))) == sample
