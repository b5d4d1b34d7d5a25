"""Test feature engineering and OLS regression against NumPy with an explicit design matrix."""

import logging
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from demand_signals.modelling import features, linear
from demand_signals.modelling.features import ALL_FEATURES, KEY_DRIVERS, LABEL
from demand_signals.modelling.metrics import regression_report
from demand_signals.modelling.store import load_model
from demand_signals.operators.quality import DuplicateKeyError
from demand_signals.plans import (
    sales_drivers,
    sales_drivers_sql,
    sampled_training,
    scoring,
    training,
)
from demand_signals.sources.inputs import read_input
from demand_signals.sources.schemas import SchemaError
from demand_signals.sources.warehouse import Warehouse
from tests.awkward import edge_case_tables
from tests.support import (
    assert_rows,
    append_parquet_files,
    collect_rows,
    run_sql,
    read_table,
    count_versions,
)

DRIVERS = list(KEY_DRIVERS)


def with_derived_columns(panel: pd.DataFrame) -> pd.DataFrame:
    weeks = pd.to_datetime(panel.week_end).dt
    prices = {
        f"{prefix}_unit_price": panel[f"{prefix}_dollars_value"]
        / panel[f"{prefix}_units_value"].replace(0, np.nan)
        for prefix in ("client", "competitor")
    }
    return panel.assign(
        year=weeks.year,
        month=weeks.month,
        quarter=weeks.quarter,
        intercept=1.0,
        **prices,
    )


def one_hot_encode_themes(pdf: pd.DataFrame, themes: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        {f"theme={name}": pdf.theme_name == name for name in sorted(set(themes))[1:]},
        dtype=float,
    )


def fit_ols(
    design: pd.DataFrame, label: pd.Series
) -> tuple[pd.Series, pd.Series, float]:
    """Fit ordinary least squares and return the coefficients, standard errors and R-squared."""
    pseudoinverse = np.linalg.pinv(design.to_numpy(float))
    coefficients = pd.Series(pseudoinverse @ label, design.columns)
    rss = ((label - design @ coefficients) ** 2).sum()
    stderr = np.sqrt(
        rss / (len(design) - design.shape[1]) * (pseudoinverse**2).sum(axis=1)
    )
    r2 = 1 - rss / ((label - label.mean()) ** 2).sum() if label.nunique() > 1 else None
    return coefficients, pd.Series(stderr, design.columns), r2


def to_rows(pdf: pd.DataFrame) -> list[list]:
    return pdf.astype(object).where(pdf.notna(), None).to_numpy().tolist()


@pytest.fixture(scope="module", params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def panel(spark, data_dir) -> pd.DataFrame:
    splits = (
        training.train_test_split(spark, data_dir).select("row_id", "split").toPandas()
    )
    return with_derived_columns(read_table(data_dir, "model_panel").to_pandas()).merge(
        splits
    )


def test_split_covers_all_rows_and_separates_target_from_features(
    spark, data_dir, panel, tmp_path
):
    result = training.train_test_split(spark, data_dir, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    assert_rows(
        result,
        to_rows(
            panel[
                ["row_id", "split", "client_unit_price", "competitor_unit_price", LABEL]
            ]
        ),
    )
    for pdf in (panel, *(year_pdf for _, year_pdf in panel.groupby("year"))):
        assert abs((pdf.split == "test").sum() - 0.3 * len(pdf)) <= 1 + 4 * math.sqrt(
            0.21 * len(pdf)
        )
    for split, pdf in panel.groupby("split"):
        assert_rows(warehouse.read(f"{split}/target"), to_rows(pdf[["row_id", LABEL]]))
        assert_rows(
            warehouse.read(f"{split}/features").select("row_id"),
            to_rows(pdf[["row_id"]]),
        )
        assert not {LABEL, "target"} & set(warehouse.read(f"{split}/features").columns)


def test_split_is_independent_of_row_order_and_file_layout(
    spark, awkward_dir, tmp_path
):
    rows = edge_case_tables()["model_panel"][::-1]
    reordered_dir = append_parquet_files(
        append_parquet_files(tmp_path, model_panel=rows[::2]), model_panel=rows[1::2]
    )
    assert_rows(
        training.train_test_split(spark, reordered_dir),
        collect_rows(training.train_test_split(spark, awkward_dir)),
    )


def test_theme_encoder_is_fitted_on_training_split(spark, data_dir, panel, tmp_path):
    valid_pdf = panel.dropna()
    indices = {
        name: i
        for i, name in enumerate(
            sorted(set(valid_pdf.theme_name[valid_pdf.split == "train"]))
        )
    }
    expected = valid_pdf.assign(
        theme_slot=valid_pdf.theme_name.map(indices).fillna(0),
        indicator_count=len(indices) - 1,
    )
    result = training.feature_engineering_job(spark, data_dir, str(tmp_path))
    integer_dtypes = {
        name: int for name, dtype in result.dtypes if dtype in ("int", "bigint")
    }
    assert_rows(result, to_rows(expected[result.columns].astype(integer_dtypes)))

    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        warehouse.read("train/engineered").dtypes
        == warehouse.read("test/engineered").dtypes
    )
    assert_rows(warehouse.read("models/theme_encoding"), indices.items())
    for row in warehouse.read("test/engineered").collect():
        assert list(row.theme_indicators.toArray()) == [
            i == row.theme_slot for i in range(1, len(indices))
        ]


def test_baseline_and_unseen_themes_encode_as_zero_vectors(table):
    def encode(train_themes: str, test_themes: str) -> list:
        encoding = features.ThemeEncoder().fit(
            table("theme_name string", *zip(train_themes))
        )
        df = features.ThemeEncoding(encoding.slots).transform(
            table("theme_name string", *zip(test_themes))
        )
        return [
            list(row.theme_indicators.toArray())
            for row in df.orderBy("theme_name").collect()
        ]

    assert encode("cab", "acd") == [[0, 0], [0, 1], [0, 0]]
    assert encode("a", "ab") == [[], []]


def test_feature_engineering_supports_custom_stages_and_column_selection(
    spark, awkward_dir
):
    def with_price_gap(df):
        return df.withColumn(
            "price_gap", F.col("client_unit_price") - F.col("competitor_unit_price")
        )

    result = training.feature_engineering_job(
        spark, awkward_dir, stages=[with_price_gap], keep=["price_gap", "year"]
    )
    assert result.columns == ["row_id", "split", "price_gap", "year", "indicator_count"]


def test_simple_regression_matches_known_values(table):
    df = table(
        "theme_name string, x double, actual double",
        *zip("aaaaa", [1, 2, 3, 4, 5], [2, 4, 5, 4, 5]),
    )
    fit = linear.fit_least_squares(df, {"x": "x"}, by_theme=True, label="actual")
    slope = ("x", 0.6, 0.282843, 2.121320, 0.124027, 5, 0.6, 0.466667)
    assert_rows(
        fit.summary(),
        [slope, ("intercept", 2.2, 0.938083, 2.345208, 0.100743, *slope[5:])],
        tolerance=1e-6,
    )
    report = regression_report(
        fit.model().predict(df).withColumn("split", F.lit("train"))
    )
    assert_rows(
        report,
        [("train", 5, 0.692820, 0.64, 0.188, 0.6), ("test", 0, None, None, None, None)],
        1e-6,
    )


def test_collinear_features_fit_without_unique_solution(table):
    df = table("x double, y double", *[(x / 10, 3 * x / 10 + 1) for x in range(9)])
    fit = linear.fit_least_squares(
        df,
        {"x": "x", "twice": "2 * x + 1", "flat": "(x + 1) * 3.3 / (x + 1)"},
        label="y",
    )
    assert not fit.is_unique
    assert all(
        row.prediction == pytest.approx(row.y)
        for row in fit.model().predict(df).collect()
    )
    assert all(
        row.prediction is None
        for row in fit.model(only_if_unique=True).predict(df).collect()
    )


def test_ols_summary_matches_numpy_fit_with_one_hot_themes(spark, data_dir, panel):
    pdf = panel.dropna()
    nonconstant_cols = [name for name in ALL_FEATURES if pdf[name].nunique() > 1]
    design = pdf[["intercept", *nonconstant_cols]].join(
        one_hot_encode_themes(pdf, pdf.theme_name)
    )
    coefficients, stderr, r2 = fit_ols(design, pdf[LABEL])
    adjusted_r2 = 1 - (1 - r2) * (len(pdf) - 1) / (len(pdf) - design.shape[1])
    expected = [
        (
            t,
            coefficients[t],
            stderr[t],
            coefficients[t] / stderr[t],
            len(pdf),
            r2,
            adjusted_r2,
        )
        for t in design
    ]
    assert_rows(
        sales_drivers.ols_summary(spark, data_dir).drop("p_value"),
        expected,
        tolerance=1e-6,
    )


def test_linear_predictions_match_after_save_and_load(spark, data_dir, panel, tmp_path):
    pdf = panel.dropna()
    train_pdf = pdf[pdf.split == "train"]
    nonconstant_cols = [name for name in ALL_FEATURES if train_pdf[name].nunique() > 1]
    design = pdf[["intercept", *nonconstant_cols]].join(
        one_hot_encode_themes(pdf, train_pdf.theme_name)
    )
    pdf = pdf.assign(
        prediction=design @ fit_ols(design.loc[train_pdf.index], train_pdf[LABEL])[0]
    )
    result = training.fit_linear_model(spark, data_dir, str(tmp_path))
    assert_rows(
        result, to_rows(pdf[["row_id", "split", LABEL, "prediction"]]), tolerance=1e-6
    )
    rescored_df = scoring.score_with_saved_model(
        spark, data_dir, str(tmp_path), "linear"
    )
    rescored_df = rescored_df.join(result, "row_id", "left_semi")
    assert_rows(
        rescored_df.select("row_id", "prediction"),
        to_rows(pdf[["row_id", "prediction"]]),
        tolerance=1e-6,
    )


def test_fits_separate_model_per_theme(spark, data_dir, panel):
    expected = []
    for name, pdf in panel.groupby("theme_name"):
        pdf = pdf.dropna(subset=[LABEL, *DRIVERS])
        design = pdf[["intercept", *DRIVERS]]
        if len(pdf) < 6 or np.linalg.matrix_rank(design) < 5:
            expected.append((name, len(pdf), *[None] * 6))
        else:
            coefficients, _, r2 = fit_ols(design, pdf[LABEL])
            expected.append((name, len(pdf), *coefficients, r2))
    assert_rows(
        sales_drivers.theme_sales_drivers(spark, data_dir), expected, tolerance=1e-6
    )


def test_sales_drivers_from_raw_match_numpy_fit(spark, data_dir, tmp_path):
    pdf = with_derived_columns(
        run_sql(sales_drivers_sql.MODELLING_TABLE, data_dir).to_pandas()
    ).dropna()
    design = pdf[["intercept", *DRIVERS]].join(
        one_hot_encode_themes(pdf, pdf.theme_name)
    )
    coefficients, stderr, _ = fit_ols(design, pdf[LABEL])
    expected = [
        (name, coefficients[name], stderr[name], len(pdf), pdf.theme_name.nunique())
        for name in DRIVERS
    ]
    assert_rows(
        sales_drivers.sales_drivers_from_raw(spark, data_dir, str(tmp_path)),
        expected,
        tolerance=1e-6,
    )

    warehouse = Warehouse(spark, str(tmp_path))
    scored_df = (
        load_model(warehouse, "sales_drivers")
        .predict(warehouse.read("modelling/table"))
        .dropna()
    )
    expected_pdf = pdf.assign(prediction=design @ coefficients)[
        ["week_end", "theme_name", "prediction"]
    ]
    assert_rows(
        scored_df.select(*expected_pdf.columns), to_rows(expected_pdf), tolerance=1e-6
    )


def test_training_accepts_raw_inputs_and_rejects_duplicate_ids(spark, small_dir):
    valid_pdf = with_derived_columns(
        run_sql(sales_drivers_sql.MODELLING_TABLE, small_dir).to_pandas()
    ).dropna()
    metrics = training.model_training_from_raw(
        spark, small_dir, models=["linear"]
    ).toPandas()
    assert metrics.row_count.sum() == len(valid_pdf)
    assert (metrics.r2 > 0.6).all()

    df = read_input(spark, small_dir, "model_panel")
    with pytest.raises(DuplicateKeyError):
        training.train_models(df.union(df), Warehouse(spark))


def test_batch_scoring_handles_unlabelled_rows_and_validates_schema(
    spark, data_dir, panel, tmp_path
):
    labelled_pdf = panel.dropna(subset=[LABEL, *DRIVERS])
    coefficients = fit_ols(labelled_pdf[["intercept", *DRIVERS]], labelled_pdf[LABEL])[
        0
    ]
    expected = panel.assign(prediction=panel[["intercept", *DRIVERS]] @ coefficients)
    result = scoring.score_batch(spark, data_dir, str(tmp_path))
    assert_rows(
        result,
        to_rows(expected[["row_id", "week_end", "theme_name", LABEL, "prediction"]]),
    )

    warehouse = Warehouse(spark, str(tmp_path))
    df = read_input(spark, data_dir, "model_panel")
    scored_df = scoring.score_table(df.drop(LABEL), warehouse).select(
        "row_id", "prediction"
    )
    assert_rows(scored_df, to_rows(expected[["row_id", "prediction"]]))
    with pytest.raises(SchemaError, match="client_units_value, total_post"):
        scoring.score_table(df.drop("total_post", "client_units_value"), warehouse)


def test_sampled_model_is_fitted_on_sample_with_capped_outliers(spark, data_dir, panel):
    result = sampled_training.sampled_training_job(spark, data_dir)
    pdf = panel.dropna().merge(
        result.select("row_id", "sampled").toPandas(), how="left"
    )
    train_count = (pdf.split == "train").sum()
    assert abs(pdf.sampled.sum() - 0.1 * train_count) <= 1 + 4 * math.sqrt(
        0.09 * train_count
    )
    assert set(pdf.split[pdf.sampled]) == {"train"}

    mean = pdf[pdf.sampled][DRIVERS].mean()
    max_deviation = 3 * pdf[pdf.sampled][DRIVERS].std()
    design = (
        pdf[DRIVERS]
        .clip(mean - max_deviation, mean + max_deviation, axis=1)
        .assign(intercept=1.0)
    )
    pdf["prediction"] = (
        design @ fit_ols(design[pdf.sampled], pdf[LABEL][pdf.sampled])[0]
    )
    assert_rows(
        result, to_rows(pdf[["row_id", "split", "sampled", LABEL, "prediction"]])
    )


def test_sampled_pipeline_runs_steps_by_name_and_skips_completed_steps(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="sampled/caps"):
        sampled_training.sampled_training_step(spark, awkward_dir, output_dir, "train")
    status_df = sampled_training.sampled_training_step(
        spark, awkward_dir, output_dir, "split"
    ).drop("output")
    assert_rows(
        status_df,
        [("split", True), ("features", False), ("train", False), ("score", False)],
    )
    sampled_training.sampled_training_job(spark, awkward_dir, output_dir)
    assert [
        count_versions(tmp_path / name)
        for name in sampled_training.SampledTraining.JOBS.values()
    ] == [1, 1, 1, 1]


def test_warns_about_features_with_undefined_correlation(spark, awkward_dir, caplog):
    with caplog.at_level(logging.WARNING):
        sales_drivers.driver_correlations(spark, awkward_dir)
    assert "walmart_search_volume" in caplog.text


def test_empty_input_returns_empty_results(spark, empty_dir):
    for query in (
        training.feature_engineering_job,
        sales_drivers.ols_summary,
        sales_drivers.theme_sales_drivers,
        scoring.score_batch,
        sampled_training.sampled_training_job,
    ):
        assert query(spark, empty_dir).collect() == []
    assert_rows(
        sales_drivers.sales_drivers_from_raw(spark, empty_dir),
        [(name, None, None, 0, 0) for name in DRIVERS],
    )
