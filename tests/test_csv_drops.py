"""Test CSV ingestion against a line-by-line reference parser built on Python's ``csv`` module."""

import csv
import re
from collections import Counter
from datetime import UTC, datetime

import pytest

from demand_signals.operators.csv_drops import LAYOUTS
from demand_signals.plans import ingestion
from demand_signals.sources.files import Location
from demand_signals.sources.inputs import read_input
from demand_signals.sources.schemas import DOUBLE, INPUTS, LONG
from demand_signals.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    append_parquet_files,
    collect_rows,
    read_table,
    count_versions,
)

DATE_FORMATS = {
    "system_calendar_key_n": {r"\d{8}": "%Y%m%d"},
    "search_date": {r"\d\d?-\d\d?-\d{4}": "%d-%m-%Y"},
    "published_date": {
        r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
        r"\d\d?-\d\d?-\d{4}": "%m-%d-%Y",
        r"\d{4}-\d\d?-\d\d?": "%Y-%m-%d",
    },
}
RECEIVED_AT = datetime(2025, 1, 1, tzinfo=UTC)


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def fields_of(line: str) -> list[str]:
    try:
        return next(csv.reader([line.replace("\r", "?")], strict=True))
    except csv.Error:
        return []


def parse_value(text: str, column: str, table_name: str):
    """Parse a CSV field for the given column, raising ValueError for a malformed number."""
    data_type, value = INPUTS[table_name][column].dataType, text
    if text in ("", "NA"):
        return None
    if data_type in (LONG, DOUBLE):
        value = float(text) if data_type == DOUBLE else int(text.split(".")[0])
        if (
            not re.fullmatch(
                r"-?\d+(\.\d+)?" if data_type == DOUBLE else r"-?\d+(\.0+)?", text
            )
            or value >= 2**63
        ):
            raise ValueError(text)
    if column not in DATE_FORMATS:
        return value
    try:
        date_format = next(
            fmt
            for pattern, fmt in DATE_FORMATS[column].items()
            if re.fullmatch(pattern, str(value))
        )
        return datetime.strptime(str(value), date_format).date()
    except (StopIteration, ValueError):
        return None


def parse_csv_reference(dataset: str, text: str | None) -> tuple[str, int, list[dict]]:
    """Parse a CSV file and return its status, data line count and accepted rows."""
    header_line, *data_lines = re.split(r"\r?\n", (text or "").removeprefix("\ufeff"))
    header = fields_of(header_line)
    layout = LAYOUTS.get(dataset)
    line_count = sum(map(bool, data_lines))
    if layout is None or not text or not set(layout.headers.values()) <= set(header):
        return (
            "unknown_dataset" if layout is None else "bad_header" if text else "empty",
            line_count,
            [],
        )
    accepted = []
    for line_no, fields in enumerate(map(fields_of, data_lines), start=2):
        if len(fields) != len(header):
            continue
        try:
            row = {
                name: parse_value(fields[header.index(h)], name, layout.table)
                for name, h in layout.headers.items()
            }
        except ValueError:
            continue
        if all(row[name] is not None for name in layout.must_have):
            accepted.append(
                {
                    "line_no": line_no,
                    **{layout.renamed.get(name, name): v for name, v in row.items()},
                }
            )
    return "ok", line_count, accepted


@pytest.mark.parametrize(
    ("job", "datasets"),
    [
        (ingestion.ingest_sales_csv, {"sales"}),
        (ingestion.ingest_signal_csv, {"search", "social"}),
        (ingestion.ingest_lookup_csv, {"product_vendor", "product_theme", "theme"}),
    ],
)
def test_accepted_rows_match_reference_parser(spark, data_dir, job, datasets):
    result = job(spark, data_dir)
    expected = [
        [
            {"drop_id": drop_id, "dataset": dataset, **row}.get(column)
            for column in result.columns
        ]
        for drop_id, dataset, _, text in collect_rows(read_table(data_dir, "csv_drops"))
        if dataset in datasets
        for row in parse_csv_reference(dataset, text)[2]
    ]
    assert expected
    assert_rows(result, expected)


def test_validation_report_and_rejection_counts(spark, data_dir):
    first_drop_ids = {}
    expected = []
    rejected_counts = Counter()
    for drop_id, dataset, _, text in sorted(
        collect_rows(read_table(data_dir, "csv_drops")), key=lambda d: (d[2], d[0])
    ):
        status, line_count, accepted = parse_csv_reference(dataset, text)
        duplicate_of = first_drop_ids.get((dataset, text)) if text else None
        first_drop_ids.setdefault((dataset, text), drop_id)
        expected.append(
            (
                drop_id,
                dataset,
                status,
                line_count,
                len(accepted),
                line_count - len(accepted),
                duplicate_of,
            )
        )
        rejected_counts[dataset] += line_count - len(accepted)
    assert_rows(ingestion.validate_csv_drops(spark, data_dir), expected)
    assert_rows(
        ingestion.csv_rejection_reasons(spark, data_dir)
        .groupBy("dataset")
        .sum("line_count"),
        rejected_counts.items(),
    )


def test_quarantine_records_rejection_reason_per_line(spark, tmp_path):
    reasons = {
        '1,"oat': "broken_quoting",
        '1,o"at': "broken_quoting",
        "1,oat,x": "wrong_field_count",
        "1.5,oat": "malformed_claim_id",
        "NA,oat": "no_claim_id",
    }
    drops = [
        (
            1,
            "theme",
            RECEIVED_AT,
            "\n".join(["CLAIM_ID,Claim Name", *reasons, "1,oat"]),
        ),
        (2, "theme", RECEIVED_AT, "id,Claim Name"),
        (3, "theme", RECEIVED_AT, None),
    ]
    drops_df = read_input(
        spark, append_parquet_files(tmp_path, csv_drops=drops), "csv_drops"
    )
    quarantine = ingestion.load_drops(drops_df, ["theme"], Warehouse(spark))[
        "quarantine"
    ]
    assert_rows(
        quarantine.select("text", "reason"),
        [*reasons.items(), ("id,Claim Name", "bad_header"), ("", "empty")],
    )


def test_ingestion_is_idempotent_across_reruns_and_restarts(
    spark, tmp_path, monkeypatch
):
    def append_drop(drop_id: int) -> str:
        return append_parquet_files(
            tmp_path / "in",
            csv_drops=[(drop_id, "theme", RECEIVED_AT, "CLAIM_ID,Claim Name\n1,oat")],
        )

    def fail_write(*_):
        raise OSError("stopped")

    output_dir = str(tmp_path / "out")
    ingestion.ingest_lookup_csv(spark, append_drop(1), output_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "write_text", fail_write)
        ingestion.ingest_lookup_csv(spark, append_drop(2), output_dir)
    data_dir = append_drop(3)
    for _ in range(2):
        assert_rows(
            ingestion.ingest_lookup_csv(spark, data_dir, output_dir).select("drop_id"),
            [(1,), (2,), (3,)],
        )
    assert count_versions(tmp_path / "out/ingested") == 2
    assert ingestion.ingest_sales_csv(spark, data_dir, output_dir).count() == 0


def test_compaction_preserves_all_datasets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingestion, "MAX_LOADS", 2)
    files = [
        ("theme", "CLAIM_ID,Claim Name\n1,oat"),
        *[("product_vendor", "PRODUCT_ID,Vendor\n1,A")] * 2,
    ]
    warehouse = Warehouse(spark)
    for drop_id, (dataset, text) in enumerate(files):
        drops_df = read_input(
            spark,
            append_parquet_files(
                tmp_path, csv_drops=[(drop_id, dataset, RECEIVED_AT, text)]
            ),
            "csv_drops",
        )
        loaded_tables = ingestion.load_drops(drops_df, [dataset], warehouse)
    assert len(warehouse.versions("ingested").live()) == 1
    assert_rows(loaded_tables["product_vendor"].select("drop_id"), [(1,), (2,)])
    assert_rows(
        ingestion.load_drops(drops_df, ["theme"], warehouse)["theme"].select("drop_id"),
        [(0,)],
    )


def test_empty_input_returns_empty_results(spark, empty_dir):
    assert ingestion.ingest_signal_csv(spark, empty_dir).count() == 0
    assert ingestion.validate_csv_drops(spark, empty_dir).count() == 0
