"""Feature engineering for the modelling table.

A feature is a name and a SQL expression over the modelling table. The expressions are saved with the model, so
scoring applies exactly the same transformations as training.
"""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_signals.functions.numbers import uniform_draw
from demand_signals.operators.columns import keep_columns, replace_nan_with_null
from demand_signals.operators.joins import Lookup
from demand_signals.operators.ranking import with_position
from demand_signals.sources.schemas import INPUTS, SchemaError

Features = Mapping[str, str]

LABEL = "client_lbs_value"
SPLITS = ("train", "test")
TEST_SHARE = 0.3
SPLIT_SEED = 42

DATE_FEATURES = {part: f"{part}(week_end)" for part in ("year", "month", "quarter")}
UNIT_PRICES = {
    f"{side}_unit_price": f"try_divide(nanvl({side}_dollars_value, NULL), {side}_units_value)"
    for side in ("client", "competitor")
}
# Chewy search volume is too sparse to be useful, and the total is redundant with the per-platform volumes.
_PASSTHROUGH_FEATURES = (
    "client_dollars_value",
    "client_units_value",
    "competitor_lbs_value",
    "competitor_dollars_value",
    "competitor_units_value",
    "total_post",
    "google_search_volume",
    "amazon_search_volume",
    "walmart_search_volume",
)
ALL_FEATURES = {
    **DATE_FEATURES,
    **UNIT_PRICES,
    **{name: name for name in _PASSTHROUGH_FEATURES},
}

# Sales drivers and leading indicators. Unlike the client's own dollars and units, they do not leak the label.
KEY_DRIVERS = {
    name: ALL_FEATURES[name]
    for name in (*UNIT_PRICES, "total_post", "google_search_volume")
}


def filter_complete_rows(panel: DataFrame) -> DataFrame:
    """Keep rows with no missing values and non-zero client and competitor units, so every feature is defined."""
    return panel.dropna().filter(
        "client_units_value != 0 AND competitor_units_value != 0"
    )


def with_split(
    panel: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a pseudo-random ``split`` column (``train`` or ``test``) determined only by ``row_id`` and the seed."""
    if not 0 <= test_share <= 1:
        raise ValueError("The test share must lie between 0 and 1.")
    return panel.withColumn(
        "split",
        F.when(uniform_draw("row_id", seed=seed) < test_share, "test").otherwise(
            "train"
        ),
    )


def with_features(panel: DataFrame, features: Features) -> DataFrame:
    return panel.withColumns({name: F.expr(sql) for name, sql in features.items()})


def without_target(panel: DataFrame) -> DataFrame:
    """Add the unit price columns and drop the label."""
    return with_features(replace_nan_with_null(panel), UNIT_PRICES).drop(LABEL)


def target(panel: DataFrame) -> DataFrame:
    """Select the label as ``target``, keyed by ``row_id``."""
    return replace_nan_with_null(panel.selectExpr("row_id", f"{LABEL} AS target"))


def require_inputs(df: DataFrame, features: Features, *extra_columns: str) -> None:
    """Raise ``SchemaError`` unless ``df`` has every column that the features are computed from."""
    identifiers = {*re.findall(r"\w+", " ".join(features.values())), *extra_columns}
    missing = [
        name
        for name in INPUTS["model_panel"].names
        if name in identifiers and name not in df.columns
    ]
    if missing:
        raise SchemaError(
            f"The model needs columns that the table lacks: {', '.join(missing)}"
        )


class FunctionStage(Transformer):
    """Wraps a DataFrame-to-DataFrame function as a ``Pipeline`` stage."""

    def __init__(self, function: Callable[..., DataFrame], **kwargs: object):
        super().__init__()
        self.function, self.arguments = function, kwargs

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.transform(self.function, **self.arguments)


class ThemeEncoding(Model):
    """Adds the category index ``theme_slot`` and the sparse one-hot vector ``theme_indicators`` for slots 1 and up.

    Slot 0 encodes as all zeros. It holds the first theme and any theme not seen during training.
    The only state to save is ``slots``, a lookup table from ``theme_name`` to ``theme_slot``.
    """

    def __init__(self, slots: DataFrame):
        super().__init__()
        self._lookup = Lookup.of(slots)
        self.slots = self._lookup.rows
        self.indicator_count = max(self._lookup.row_count - 1, 0)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indexed_df = self._lookup.join(dataset, ["theme_name"], "left").fillna(
            0, "theme_slot"
        )
        if not self.indicator_count:
            return indexed_df.withColumn(
                "theme_indicators", array_to_vector(F.array().cast("array<double>"))
            )
        # OneHotEncoder drops the last category, so move slot 0 to the end. The metadata avoids a scan during fit.
        category_count = self.indicator_count + 1
        category = F.pmod(F.col("theme_slot") - 1, F.lit(category_count))
        metadata = {"ml_attr": {"type": "nominal", "num_vals": category_count}}
        category_df = indexed_df.select(
            "*", category.alias("_category", metadata=metadata)
        )
        encoder = OneHotEncoder(inputCol="_category", outputCol="theme_indicators")
        return encoder.fit(category_df).transform(category_df).drop("_category")


class ThemeEncoder(Estimator):
    """Fits a ``ThemeEncoding`` by indexing the theme names in code point order.

    ``StringIndexer`` would collect all names to the driver and give unseen names their own indicator.
    """

    def _fit(self, dataset: DataFrame) -> ThemeEncoding:
        indexed_df = with_position(
            dataset.select("theme_name").distinct(), ["theme_name"]
        )
        return ThemeEncoding(
            indexed_df.selectExpr("theme_name", "int(position - 1) AS theme_slot")
        )


def build_feature_pipeline(
    stages: Sequence[Callable[[DataFrame], DataFrame]] = (),
    output_cols: Sequence[str] = (),
) -> Pipeline:
    """Build a pipeline that encodes themes, computes ``ALL_FEATURES``, runs ``stages`` and selects ``output_cols``.

    ``row_id`` and ``split`` are always kept. If ``output_cols`` is empty, all columns are kept.
    """
    keys = ["row_id", "split"]
    columns = [
        *keys,
        *[f"{sql} AS {name}" for name, sql in ALL_FEATURES.items()],
        "theme_slot",
        "theme_indicators",
    ]
    return Pipeline(
        stages=[
            ThemeEncoder(),
            FunctionStage(lambda encoded_df: encoded_df.selectExpr(*columns)),
            *map(FunctionStage, stages),
            FunctionStage(
                keep_columns,
                columns=(
                    list(dict.fromkeys([*keys, *output_cols])) if output_cols else ()
                ),
            ),
        ]
    )
