from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demand_signals.operators import repair, signals
from demand_signals.plans import market, preparation, preparation_sql
from demand_signals.sources.inputs import read_input
from demand_signals.sources.schemas import (
    CSV_HEADERS,
    RAW_TABLES,
    SALES_MEASURES,
    SchemaError,
)
from demand_signals.sources.warehouse import Dataset, Warehouse
from tests.awkward import BAD_KEYS, edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_parquet_files,
    collect_rows,
    read_table,
    count_versions,
)

SALES_SCHEMA = "product_id bigint, sales_dollars_value double, sales_units_value bigint, sales_lbs_value double"


def test_zero_is_imputed_as_units_times_ratio_of_sums(table):
    sales = table(
        SALES_SCHEMA,
        (1, 1.0, 2, 4.0),
        (1, 1.0, 8, 26.0),
        (1, 1.0, 5, 0.0),
        (2, 1.0, 3, 0.0),
    )
    assert_rows(
        repair.repair_sales(sales),
        [(1, 1.0, 2, 4.0), (1, 1.0, 8, 26.0), (1, 1.0, 5, 15.0)],
    )


def test_imputation_counts_units_with_null_measures_and_propagates_null_units(table):
    sales = table(
        SALES_SCHEMA,
        (1, 1.0, 2, 8.0),
        (1, 1.0, 2, None),
        (1, 1.0, 3, 0.0),
        (1, 1.0, None, 0.0),
        (1, 0.0, 0, 1.0),
    )
    expected = [
        (1, 1.0, 2, 8.0),
        (1, 1.0, 2, None),
        (1, 1.0, 3, 6.75),
        (1, 1.0, None, None),
    ]
    assert_rows(repair.repair_sales(sales), expected)


amounts = st.sampled_from([None, 0.0, 0.0, 2.0, -2.0, 7.5])
lines = st.tuples(
    st.integers(1, 12), amounts, st.sampled_from([None, 0, 1, -1, 4]), amounts
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(lines, min_size=60, max_size=90))
def test_repaired_subtotals_match_aggregated_repaired_rows(table, rows):
    sales = table(SALES_SCHEMA, *rows)
    sum_exprs = [F.sum(measure) for measure in SALES_MEASURES]
    expected = (
        repair.repair_sales(sales).groupBy("product_id").agg(F.count("*"), *sum_exprs)
    )
    assert_rows(
        repair.repaired_totals(sales)
        .groupBy("product_id")
        .agg(F.sum("row_count"), *sum_exprs),
        collect_rows(expected),
    )


def test_weekly_search_aggregates_to_week_ending_saturday_and_pivots_by_platform(table):
    searches = table(
        "day date, theme_id bigint, platform string, search_volume bigint",
        (date(2019, 1, 5), 1, "google", 5),
        (date(2019, 1, 5), 1, "google", 5),
        (date(2018, 12, 30), 1, "amazon", 2),
        (date(2019, 1, 4), 1, "Google", 9),
        (date(2019, 1, 6), 1, "elsewhere", 9),
        (date(2019, 1, 26), 1, None, 9),
    )
    expected = [
        (date(2019, 1, 5), 1, 5, 0, 2, 0, 7),
        (date(2019, 1, 12), 1, 0, 0, 0, 0, 0),
    ]
    assert_rows(signals.weekly_search(searches), expected)


def test_sales_with_invalid_dates_are_quarantined_and_rerun_overwrites_table(
    spark, awkward_dir, small_dir, tmp_path
):
    preparation.clean_sales(spark, small_dir, str(tmp_path))
    preparation.clean_sales(spark, awkward_dir, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    assert_matches_sql(
        warehouse.read("/processed/sales"), preparation_sql.CLEAN_SALES, awkward_dir
    )
    quarantined_df = warehouse.read("quarantine/sales").select(
        "system_calendar_key_n", "reason"
    )
    assert_rows(quarantined_df, [(key, "no_real_date") for key in BAD_KEYS])


def test_missing_column_fails_job_before_writing(spark, tmp_path):
    data_dir = append_parquet_files(
        tmp_path / "in", **edge_case_tables() | {"themes": pa.table({"claim_id": [1]})}
    )
    with pytest.raises(SchemaError, match="themes: column claim_name is missing"):
        preparation.data_preparation_job(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_read_input_widens_narrow_types_and_rejects_incompatible_types(spark, tmp_path):
    vendors = pa.table(
        {"Vendor": ["A"], "PRODUCT_ID": pa.array([7], pa.int16()), "note": ["ignored"]}
    )
    data_dir = append_parquet_files(
        tmp_path,
        product_vendors=vendors,
        themes=pa.table({"claim_id": [1.5], "claim_name": ["oat"]}),
    )
    assert_rows(
        read_input(spark, data_dir, "product_vendors"),
        [(7, "A", None, None, None, None, None)],
    )
    with pytest.raises(SchemaError, match="claim_id is double, not bigint"):
        read_input(spark, data_dir, "themes")


def test_failed_job_resumes_and_new_input_triggers_rebuild(
    spark, tmp_path, monkeypatch
):
    data_dir = append_parquet_files(tmp_path / "in", **edge_case_tables())
    output_dir = tmp_path / "out"
    original_write = Dataset.write

    def fail_after_partial_write(dataset, df, folder):
        if "merged/sales" not in folder.path:
            return original_write(dataset, df, folder)
        original_write(dataset, df.limit(3), folder)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Dataset, "write", fail_after_partial_write)
        preparation.data_preparation_job(spark, data_dir, str(output_dir))
    assert not Warehouse(spark, str(output_dir)).exists("merged/sales")

    resumed_df = preparation.data_preparation_job(spark, data_dir, str(output_dir))
    assert_matches_sql(resumed_df, preparation_sql.PREPARED_TABLE_SIZES, data_dir)
    assert count_versions(output_dir / "processed/sales") == 1

    append_parquet_files(data_dir, product_sales=[(20240106, 1, 2.0, 1, 3.0)])
    rebuilt_df = preparation.data_preparation_job(spark, data_dir, str(output_dir))
    assert_matches_sql(rebuilt_df, preparation_sql.PREPARED_TABLE_SIZES, data_dir)


def test_csv_inputs_with_source_headers_match_parquet_results(
    spark, small_dir, tmp_path
):
    for name in RAW_TABLES:
        raw_pdf = read_table(small_dir, name).to_pandas()
        raw_pdf.columns = [
            CSV_HEADERS[name].get(column, "") for column in raw_pdf.columns
        ]
        raw_pdf.to_csv(tmp_path / f"{name}.csv", na_rep="NA")
    result = preparation.data_preparation_job(spark, str(tmp_path))
    assert_matches_sql(result, preparation_sql.PREPARED_TABLE_SIZES, small_dir)
    assert_rows(
        market.theme_ranking(spark, str(tmp_path)),
        collect_rows(market.theme_ranking(spark, small_dir)),
    )


def test_csv_export_has_header_and_no_index(spark, small_dir, tmp_path):
    preparation.export_merged_sales_csv(spark, small_dir, str(tmp_path))
    files = list(
        Path(Warehouse(spark, str(tmp_path)).folder("export/merged_sales").path).glob(
            "*.csv"
        )
    )
    header = "sale_date,product_id,sales_dollars_value,sales_units_value,sales_lbs_value,vendor,theme_id,theme_name"
    assert {file.read_text().split("\n")[0] for file in files} == {header}
