from datetime import UTC, date, datetime

from demand_signals.operators import joins, repair
from demand_signals.plans import revisions, revisions_sql
from demand_signals.sources.warehouse import Warehouse
from tests.awkward import edge_case_tables
from tests.support import assert_matches_sql, assert_rows, append_parquet_files


def assert_refresh_equals_rebuild(spark, data_dir: str, output_dir: str) -> None:
    refreshed_df = revisions.refresh_theme_sales(spark, data_dir, output_dir)
    assert_matches_sql(
        refreshed_df, revisions_sql.THEME_SALES_BEFORE_AND_AFTER, data_dir
    )


def test_upsert_handles_out_of_order_and_overlapping_batches(
    spark, awkward_dir, tmp_path
):
    tables = edge_case_tables()
    output_dir = str(tmp_path / "out")
    revisions_desc = sorted(
        tables["sales_revisions"], key=lambda row: row[1], reverse=True
    )
    for i, batch in enumerate(
        [revisions_desc[:40], revisions_desc[80:], revisions_desc[20:90]]
    ):
        data_dir = append_parquet_files(
            tmp_path / f"in{i}",
            product_sales=tables["product_sales"],
            sales_revisions=batch,
        )
        result = revisions.upsert_sales_revisions(spark, data_dir, output_dir)
    assert_matches_sql(result, revisions_sql.REVISED_SALES, awkward_dir)


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path):
    tables = edge_case_tables()
    output_dir = str(tmp_path / "out")
    all_revisions = tables.pop("sales_revisions")
    data_dir = append_parquet_files(
        tmp_path / "in", **tables, sales_revisions=all_revisions[:30]
    )
    assert_refresh_equals_rebuild(spark, data_dir, output_dir)

    # Simulate a run that stops after the upsert, leaving the totals stale relative to the sales table.
    revisions.upsert_sales_revisions(
        spark,
        append_parquet_files(data_dir, sales_revisions=all_revisions[30:]),
        output_dir,
    )
    assert_refresh_equals_rebuild(spark, data_dir, output_dir)
    assert_refresh_equals_rebuild(
        spark, append_parquet_files(data_dir, product_themes=[(12, 9)]), output_dir
    )
    assert_refresh_equals_rebuild(
        spark,
        append_parquet_files(data_dir, product_sales=[(20250111, 3, 2.0, 4, 0.0)]),
        output_dir,
    )

    quarantined_df = (
        Warehouse(spark, output_dir)
        .read("quarantine/sales_revisions")
        .select("revision_id")
    )
    assert_rows(
        quarantined_df, [row[:1] for row in all_revisions if row[2] in (0, 20210229)]
    )


def test_refresh_resumes_after_upsert_and_is_idempotent(spark, awkward_dir, tmp_path):
    revisions.upsert_sales_revisions(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        assert_refresh_equals_rebuild(spark, awkward_dir, str(tmp_path))


def test_refresh_reaggregates_only_revised_products_with_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    captured_dfs = []
    original_subtotals = repair.subtotals
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(
        repair,
        "subtotals",
        lambda df, by: captured_dfs.append(df) or original_subtotals(df, by),
    )
    data_dir = append_parquet_files(
        tmp_path,
        product_sales=[
            (key, product, 1.0, 1, 2.0)
            for key in (20240106, 20240113)
            for product in (1, 2)
        ],
        sales_revisions=[
            (1, datetime(2025, 1, 1, tzinfo=UTC), 20240106, 2, 1.0, 1, 6.0)
        ],
        product_vendors=[(1, "A"), (2, "A")],
        product_themes=[(1, 7), (2, 7)],
        themes=[(7, "oat")],
    )
    refreshed_df = revisions.refresh_theme_sales(spark, data_dir)
    assert_rows(
        refreshed_df.select("lbs_before", "lbs_after"), [(4.0, 8.0), (4.0, 4.0)]
    )
    assert_rows(captured_dfs[-1].select("product_id").distinct(), [(2,)])


def test_revisions_update_imputed_values_delete_empty_totals_and_correct_outliers(
    spark, tmp_path
):
    issued_at = datetime(2025, 1, 1, tzinfo=UTC)
    data_dir = append_parquet_files(
        tmp_path / "in",
        product_sales=[
            (20240106, 1, 1.0, 2, 1e17),
            (20240113, 1, 1.0, 5, 0.0),
            (20240120, 2, 1.0, 1, 4.0),
        ]
        + [(20240106, 3, 1.0, 1, 0.1)],
        sales_revisions=[
            (1, issued_at, 20240106, 1, 1.0, 2, 6.0),
            (2, issued_at, 20240120, 2, 1.0, 1, 0.0),
        ],
        product_vendors=[(product, "A") for product in (1, 2, 3)],
        product_themes=[(product, 7) for product in (1, 2, 3)],
        themes=[(7, "oat")],
    )
    result = revisions.refresh_theme_sales(spark, data_dir, str(tmp_path / "out"))
    expected = [
        (date(2024, 1, 6), 2, 6.1),
        (date(2024, 1, 13), 1, 15.0),
        (date(2024, 1, 20), 0, None),
    ]
    assert_rows(result.select("week_end", "rows_after", "lbs_after"), expected)
    assert (
        Warehouse(spark, str(tmp_path / "out")).read("stored/theme_sales").count() == 2
    )
