"""Tests for streaming jobs across micro-batches, restarts and replays."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from demand_signals.plans import preparation_sql, scoring
from demand_signals.sources.keyed_table import KeyedTable
from demand_signals.streaming import jobs, jobs_sql
from demand_signals.streaming.runner import Pace
from tests.awkward import edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_parquet_files,
    collect_rows,
    count_versions,
)


@pytest.fixture
def run_with_mishaps(spark, tmp_path, monkeypatch):
    """Return a runner that streams out-of-order rows to a job in three files, with a failure and a restart.

    The failure is injected after the second micro-batch is written, before Spark records it in the commit log.
    """

    def run(job, *stream_names: str):
        tables = edge_case_tables()
        upsert = KeyedTable.upsert
        rows = {
            name: random.Random(3).sample(tables[name], len(tables[name]))
            for name in stream_names
        }
        data_dir = append_parquet_files(
            tmp_path / "in",
            **{name: tables[name] for name in tables if name not in stream_names}
        )

        def upsert_then_fail(table, batch_df, batch_id):
            upsert(table, batch_df, batch_id)
            if batch_id == 1:
                raise OSError("stopped")

        for part in (0, 1):
            append_parquet_files(
                data_dir, **{name: rows[name][part::3] for name in stream_names}
            )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            job(spark, data_dir, str(tmp_path / "out"), Pace(files_per_batch=1))
        append_parquet_files(
            data_dir, **{name: rows[name][2::3] for name in stream_names}
        )
        return job(spark, data_dir, str(tmp_path / "out"), Pace(files_per_batch=1))

    return run


@pytest.mark.parametrize(
    ("job", "streamed", "sql"),
    [
        (jobs.stream_weekly_search, ["search_volumes"], preparation_sql.WEEKLY_SEARCH),
        (jobs.stream_weekly_social, ["social_posts"], preparation_sql.WEEKLY_SOCIAL),
        (
            jobs.stream_signal_alignment,
            ["search_volumes", "social_posts"],
            jobs_sql.WEEKLY_SEARCHES_AND_POSTS,
        ),
        (jobs.stream_client_share, ["product_sales"], jobs_sql.MONTHLY_REPORTED_SHARE),
    ],
    ids=["search", "social", "alignment", "share"],
)
def test_streaming_result_matches_batch_query(
    run_with_mishaps, awkward_dir, job, streamed, sql
):
    assert_matches_sql(run_with_mishaps(job, *streamed), sql, awkward_dir)


def test_upsert_handles_out_of_order_revisions_and_quarantines_invalid_dates(
    spark, run_with_mishaps, awkward_dir, tmp_path
):
    result_df = run_with_mishaps(jobs.stream_sales_upsert, "sales_revisions")
    assert_matches_sql(result_df, jobs_sql.LATEST_REVISIONS, awkward_dir)
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out/streams/latest_revisions/quarantine")
    )
    invalid_revision_ids = [
        row[:1]
        for row in edge_case_tables()["sales_revisions"]
        if row[2] in (0, 20210229)
    ]
    assert_rows(quarantined_df.select("revision_id"), invalid_revision_ids)


def test_scoring_reuses_saved_model_and_writes_each_row_exactly_once(
    spark, run_with_mishaps, awkward_dir, tmp_path
):
    batch_scores_df = scoring.score_batch(spark, awkward_dir, str(tmp_path / "out"))
    weekly_df = run_with_mishaps(jobs.stream_scoring, "model_panel")
    assert count_versions(tmp_path / "out/models/key_drivers") == 1
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/streams/scoring/rows")),
        collect_rows(batch_scores_df),
    )

    expected = []
    for week, rows in batch_scores_df.toPandas().groupby("week_end"):
        error = (rows.actual - rows.prediction).dropna()
        metrics = (
            ((error**2).mean() ** 0.5, (error / rows.actual).abs().mean())
            if len(error)
            else (None, None)
        )
        expected.append(
            (
                week,
                len(rows),
                int(rows.prediction.count()),
                rows.prediction.sum(),
                *metrics,
            )
        )
    assert_rows(weekly_df, expected)


def test_alignment_handles_one_stream_finishing_before_the_other_starts(
    spark, tmp_path
):
    tables = edge_case_tables()
    output_dir = str(tmp_path / "out")
    data_dir = append_parquet_files(
        tmp_path / "in", search_volumes=tables["search_volumes"], social_posts=[]
    )
    assert jobs.stream_signal_alignment(spark, data_dir, output_dir).count() == 0
    append_parquet_files(data_dir, social_posts=tables["social_posts"])
    result_df = jobs.stream_signal_alignment(spark, data_dir, output_dir)
    assert_matches_sql(result_df, jobs_sql.WEEKLY_SEARCHES_AND_POSTS, data_dir)


def test_job_uses_rocksdb_state_store_and_leaves_session_unchanged(
    spark, small_dir, tmp_path
):
    original_conf = spark.conf.getAll
    jobs.stream_weekly_social(spark, small_dir, str(tmp_path))
    assert list(Path(tmp_path).rglob("*.changelog"))
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    def wait_for_batches(count: int) -> None:
        deadline = time.monotonic() + 120
        while count_versions(tmp_path / "out/streams/weekly_social/table") < count:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    data_dir = append_parquet_files(tmp_path / "in", social_posts=[(1, "1/2/2024", 5)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_weekly_social,
            spark,
            data_dir,
            str(tmp_path / "out"),
            Pace("1 second"),
        )
        try:
            wait_for_batches(1)
            append_parquet_files(
                data_dir, social_posts=[(1, "2024-01-02", 5), (1, "2024-01-03", 2)]
            )
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows(future.result(), [(date(2024, 1, 6), 1, 7)])


def test_missing_source_table_raises_instead_of_idling(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="social_posts.parquet"):
        jobs.stream_weekly_social(spark, str(tmp_path))
