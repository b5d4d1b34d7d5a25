"""Test input paths and formats, and that no input data is silently dropped."""

import json

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from demand_signals.plans import health, preparation, trends
from demand_signals.plans.delivery import Delivery
from demand_signals.sources.inputs import read_input
from demand_signals.sources.warehouse import Warehouse
from demand_signals.streaming import jobs
from tests.awkward import edge_case_tables
from tests.support import assert_rows, append_parquet_files, collect_rows

SALES_HEADER = "system_calendar_key_N,product_id,sales_dollars_value,sales_units_value,sales_lbs_value"


def test_stream_fails_when_new_file_is_missing_column(spark, tmp_path):
    data_dir = append_parquet_files(tmp_path / "in", social_posts=[(1, "1/2/2024", 5)])
    output_dir = tmp_path / "out"
    assert_rows(
        jobs.stream_weekly_social(spark, data_dir, str(output_dir)).select(
            "total_post"
        ),
        [(5,)],
    )

    append_parquet_files(
        data_dir,
        social_posts=pa.table(
            {"theme_id": [1], "published_date": ["1/3/2024"], "posts": [7]}
        ),
    )
    with pytest.raises(
        StreamingQueryException, match="social_posts: column total_post is missing"
    ):
        jobs.stream_weekly_social(spark, data_dir, str(output_dir))
    assert [
        path.name for path in output_dir.glob("streams/*/progress/table/commits/[0-9]")
    ] == ["0"]


def test_malformed_csv_lines_are_quarantined_with_reasons(spark, tmp_path):
    # Synthetic, intentionally malformed lines.
    reasons = {
        "20240120,1,1,200.5,3,4": "wrong_field_count",
        "20240120,1,2.5": "wrong_field_count",
        "20240120,x7,2.5,3,4": "malformed_product_id",
        "20240120,1,2.5,3,heavy": "malformed_sales_lbs_value",
    }
    (tmp_path / "product_sales.csv").write_text(
        "\n".join([SALES_HEADER, *reasons, "20240120,2,2.5,8.0,NA"])
    )
    cleaned = preparation.clean_sales(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows(cleaned.drop("sale_date"), [(2, 2.5, 8, None)])
    assert_rows(
        read_input(spark, str(tmp_path), "product_sales").select("product_id"), [(2,)]
    )
    quarantine = Warehouse(spark, str(tmp_path / "out")).read(
        "quarantine/malformed/product_sales"
    )
    assert_rows(quarantine.select("text", "reason"), reasons.items())


def test_csv_read_fails_on_mismatched_column_order(spark, tmp_path):
    (tmp_path / "product_themes.csv").mkdir()
    for name in "ab":
        (tmp_path / f"product_themes.csv/{name}.csv").write_text(
            "PRODUCT_ID,CLAIM_ID\n1,7\n"
        )
    assert_rows(read_input(spark, str(tmp_path), "product_themes"), [(1, 7)] * 2)
    (tmp_path / "product_themes.csv/c.csv").write_text("CLAIM_ID,PRODUCT_ID\n7,1\n")
    with pytest.raises(SparkRuntimeException, match="another header"):
        read_input(spark, str(tmp_path), "product_themes").collect()


def test_profiling_uses_stored_schema(spark, tmp_path):
    vendors = pa.table(
        {"product_id": [1, 2], "Vendor": ["A", "B"], "country": ["NO", "SE"]}
    )
    data_dir = append_parquet_files(
        tmp_path, **edge_case_tables() | {"product_vendors": vendors}
    )
    summary = health.health_summary(spark, data_dir).filter(
        "table_name = 'product_vendors'"
    )
    assert_rows(summary.select("column_count", "missing_cell_pct"), [(3, 0.0)])
    missing = health.missing_summary(spark, data_dir).filter(
        "table_name = 'product_vendors'"
    )
    assert_rows(
        missing.select("column_name"), [("product_id",), ("vendor",), ("country",)]
    )


def test_path_and_format_are_configurable_per_input(spark, tmp_path):
    (tmp_path / "posts.txt").write_text(
        "Theme Id;published_date;total_post\n7;1/2/2024;5\n8;1/2/2024;1\n"
    )
    (tmp_path / "claims.json").write_text('{"claim_id": 7, "claim_name": "oat"}')
    inputs = {
        "social_posts": {
            "path": str(tmp_path / "posts.txt"),
            "format": "csv",
            "options": {"sep": ";"},
        },
        "themes": str(tmp_path / "claims.json"),
    }
    (tmp_path / "inputs.json").write_text(json.dumps(inputs))
    for input_config in (inputs, str(tmp_path / "inputs.json")):
        assert_rows(
            preparation.merge_social(spark, input_config).select(
                "theme_name", "total_post"
            ),
            [("oat", 5)],
        )
    with pytest.raises(FileNotFoundError, match="product_sales"):
        preparation.clean_sales(spark, inputs)


@pytest.mark.parametrize("query", [trends.seasonal_decompose, trends.cross_correlation])
def test_theme_filter_returns_matching_subset_of_full_result(spark, small_dir, query):
    all_rows = collect_rows(query(spark, small_dir))
    theme = min(row[0] for row in all_rows)
    assert_rows(
        query(spark, small_dir, themes=[theme]),
        [row for row in all_rows if row[0] == theme],
    )
    assert (
        Delivery(spark, small_dir, [theme]).sales.count()
        < Delivery(spark, small_dir).sales.count()
    )
