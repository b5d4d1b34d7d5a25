"""Sales driver analysis: correlations and regression coefficients for the client's pounds sold."""

import logging

from pyspark.sql import DataFrame, SparkSession

from demand_signals.modelling import linear
from demand_signals.modelling.features import (
    ALL_FEATURES,
    KEY_DRIVERS,
    LABEL,
    UNIT_PRICES,
    filter_complete_rows,
    with_features,
)
from demand_signals.modelling.store import save_model
from demand_signals.operators import alignment
from demand_signals.operators.columns import columns_of_kind
from demand_signals.operators.market import CLIENT
from demand_signals.operators.quality import require_unique
from demand_signals.plans.delivery import Delivery
from demand_signals.sources.inputs import read_input
from demand_signals.sources.literals import create_literal_df
from demand_signals.sources.scratch import checkpoint
from demand_signals.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_modelling_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    client: str = CLIENT,
) -> DataFrame:
    """Write client and competitor sales joined to search volume and post counts, one row per week and theme."""
    panel_df = alignment.modelling_table(
        Delivery(spark, data_dir).signals("vendor"), client
    )
    return Warehouse(spark, output_dir).write(
        "modelling/table",
        panel_df,
        check=lambda df: require_unique(df, ["week_end", "theme_name"]),
    )


def driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each numeric feature with the client's pounds sold. Undefined correlations are logged and dropped."""
    panel_df = with_features(read_input(spark, data_dir, "model_panel"), UNIT_PRICES)
    feature_cols = [
        name
        for name in columns_of_kind(panel_df, "numeric")
        if name not in ("row_id", LABEL)
    ]
    correlations_df = checkpoint(
        linear.label_correlations(panel_df, feature_cols).dropna()
    )
    if dropped_features := set(feature_cols) - {
        row.feature for row in correlations_df.collect()
    }:
        log.warning(
            "Left out features whose correlation is undefined: %s",
            ", ".join(sorted(dropped_features)),
        )
    return correlations_df


def ols_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OLS coefficient, standard error and significance for each feature and theme."""
    complete_df = filter_complete_rows(read_input(spark, data_dir, "model_panel"))
    return linear.fit_least_squares(complete_df, ALL_FEATURES, by_theme=True).summary()


def theme_sales_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each theme, regress the client's pounds sold on client and competitor prices, posts and searches."""
    coef_names = (
        "client_price_coef",
        "competitor_price_coef",
        "post_coef",
        "search_coef",
    )
    feature_exprs = dict(zip(coef_names, KEY_DRIVERS.values(), strict=True))
    return linear.fit_per_theme(
        read_input(spark, data_dir, "model_panel"), feature_exprs
    )


def sales_drivers_from_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    client: str = CLIENT,
) -> DataFrame:
    """Estimate key-driver coefficients from the six raw inputs, with a separate intercept per theme.

    Also writes the modelling table and saves the fitted model.
    """
    warehouse = Warehouse(spark, output_dir)
    panel_df = build_modelling_table(spark, data_dir, warehouse.root.path, client)
    fit = linear.fit_least_squares(panel_df, KEY_DRIVERS, by_theme=True)
    save_model(warehouse, "sales_drivers", fit.model(only_if_unique=True))

    if fit.is_unique and fit.degrees_of_freedom > 0:
        estimates = zip(KEY_DRIVERS, fit.solution.slopes, fit.std_errors, strict=True)
    else:
        estimates = [(feature, None, None) for feature in KEY_DRIVERS]
    return create_literal_df(
        spark,
        [(*estimate, fit.row_count, fit.theme_count) for estimate in estimates],
        "feature string, coefficient double, std_error double, row_count bigint, theme_count bigint",
    )
