from demand_signals.plans.sampled_training import (
    sampled_training_job,
    sampled_training_step,
)
from demand_signals.plans.training import train_test_split
from tests.support import collect_rows


def test_sampled_pipeline_reruns_when_split_parameters_change(
    spark, small_dir, tmp_path
):
    sampled_training_step(spark, small_dir, str(tmp_path), "split")
    scored_df = sampled_training_job(
        spark, small_dir, str(tmp_path), test_share=0.5, seed=7
    )
    expected_df = train_test_split(spark, small_dir, test_share=0.5, seed=7)
    splits = set(collect_rows(scored_df.select("row_id", "split")))
    assert splits and splits <= set(collect_rows(expected_df.select("row_id", "split")))
