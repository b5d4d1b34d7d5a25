"""Fast model training on a sample of the training set, run as four jobs linked by persisted outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.functions.numbers import uniform_draw
from demand_signals.modelling.features import (
    KEY_DRIVERS,
    LABEL,
    SPLIT_SEED,
    TEST_SHARE,
    filter_complete_rows,
    with_features,
    with_split,
)
from demand_signals.modelling.linear import fit_least_squares
from demand_signals.modelling.store import load_model, save_model
from demand_signals.operators.outliers import capped_sql, stddev_bounds
from demand_signals.sources.inputs import input_fingerprint, read_input
from demand_signals.sources.literals import create_literal_df
from demand_signals.sources.warehouse import Warehouse


class SampledTraining:
    """Pipeline that splits the data, fits outlier caps on a sample, trains on the capped sample and scores all rows."""

    # Jobs in execution order, each mapped to the output that marks it complete.
    JOBS = {
        "split": "sampled/rows",
        "features": "sampled/caps",
        "train": "models/sampled",
        "score": "scored/sampled",
    }

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        fraction: float = 0.1,
        seed: int = 0,
        test_share: float = TEST_SHARE,
        split_seed: int = SPLIT_SEED,
    ):
        self.data_dir = data_dir
        self.fraction = fraction
        self.seed = seed
        self.test_share = test_share
        self.split_seed = split_seed
        fingerprint = input_fingerprint(
            spark, data_dir, ("model_panel",), fraction, seed, test_share, split_seed
        )
        self.warehouse = Warehouse(spark, output_dir, fingerprint)

    def unfinished(self) -> list[str]:
        """Return the first job whose output is missing or stale, followed by all downstream jobs."""
        up_to_date = [
            self.warehouse.is_up_to_date(output) for output in self.JOBS.values()
        ]
        return [] if all(up_to_date) else list(self.JOBS)[up_to_date.index(False) :]

    def run(self, job: str | None = None) -> None:
        """Run the named job, or all pending jobs in order if none is given."""
        if job is not None and job not in self.JOBS:
            raise ValueError(
                f"There is no job {job!r}; the jobs are {', '.join(self.JOBS)}."
            )
        for name in [job] if job else self.unfinished():
            getattr(self, name)()

    def split(self) -> None:
        panel_df = filter_complete_rows(
            read_input(self.warehouse.spark, self.data_dir, "model_panel")
        )
        split_df = with_split(panel_df, self.test_share, self.split_seed)
        is_sampled = (
            uniform_draw(F.lit("sample"), "row_id", seed=self.seed) < self.fraction
        )
        self.warehouse.write(
            "sampled/rows",
            split_df.withColumn("sampled", (F.col("split") == "train") & is_sampled),
        )

    def features(self) -> None:
        bounds = stddev_bounds(
            with_features(self._sample(), KEY_DRIVERS), list(KEY_DRIVERS)
        )
        caps = [(feature, low, high) for feature, (low, high) in bounds.items()]
        caps_df = create_literal_df(
            self.warehouse.spark, caps, "feature string, low double, high double"
        )
        self.warehouse.write("sampled/caps", caps_df.coalesce(1))

    def train(self) -> None:
        caps = self.warehouse.read("sampled/caps").collect()
        capped_exprs = {
            feature: capped_sql(KEY_DRIVERS[feature], low, high)
            for feature, low, high in caps
        }
        fit = fit_least_squares(self._sample(), KEY_DRIVERS | capped_exprs)
        save_model(self.warehouse, "sampled", fit.model(only_if_unique=True))

    def score(self) -> None:
        scored_df = load_model(self.warehouse, "sampled").predict(
            self.warehouse.read("sampled/rows")
        )
        self.warehouse.write(
            "scored/sampled",
            scored_df.selectExpr(
                "row_id", "split", "sampled", f"{LABEL} AS actual", "prediction"
            ),
        )

    def _sample(self) -> DataFrame:
        return self.warehouse.read("sampled/rows").filter("sampled")


def sampled_training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Run the sampled training pipeline from its first pending job and return the scored rows."""
    pipeline = SampledTraining(
        spark, data_dir, output_dir, test_share=test_share, split_seed=seed
    )
    pipeline.run()
    return pipeline.warehouse.read("scored/sampled")


def sampled_training_step(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    job: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Run the named job of the sampled training pipeline, if given, and return the status of every job."""
    pipeline = SampledTraining(
        spark, data_dir, output_dir, test_share=test_share, split_seed=seed
    )
    if job:
        pipeline.run(job)
    pending_jobs = pipeline.unfinished()
    statuses = [
        (name, output, name not in pending_jobs)
        for name, output in pipeline.JOBS.items()
    ]
    return create_literal_df(
        spark, statuses, "job string, output string, finished boolean"
    )
