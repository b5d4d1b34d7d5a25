"""Parse delivered CSV files, each stored as a single ``csv_text`` value.

Required columns are matched by exact header name, so column order, a saved row index and blank headers do not
matter. Every file and line is either accepted or assigned a rejection reason.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from demand_signals.functions import csv_fields
from demand_signals.operators.columns import with_column_evaluated_once
from demand_signals.operators.joins import Lookup
from demand_signals.operators.standardize import (
    DATE_COLUMNS,
    parsed_date,
    with_parsed_dates,
)
from demand_signals.sources.schemas import CALENDAR_KEY, CSV_HEADERS, INPUTS, TEXT
from demand_signals.sources.scratch import checkpoint

_LINES_PER_BLOCK = 1000


@dataclass(frozen=True)
class DatasetLayout:
    """A dataset's CSV layout: its declared ``table``, non-nullable columns (``must_have``) and column renames."""

    table: str
    must_have: tuple[str, ...]
    renamed: Mapping[str, str]

    @property
    def headers(self) -> Mapping[str, str]:
        return CSV_HEADERS[self.table]

    def cell(self, column: str) -> str:
        """Return SQL for the raw string value of a required column in a split line."""
        return f"cells[{list(self.headers).index(column)}]"

    def type_of(self, column: str) -> DataType:
        return INPUTS[self.table][column].dataType

    def value(self, column: str) -> str:
        return csv_fields.try_cast_field(self.cell(column), self.type_of(column))


LAYOUTS = {
    "sales": DatasetLayout(
        "product_sales", ("product_id", CALENDAR_KEY), {CALENDAR_KEY: "sale_date"}
    ),
    "search": DatasetLayout(
        "search_volumes",
        ("search_date",),
        {
            "search_date": "signal_date",
            "claim_id": "theme_id",
            "search_volume": "amount",
        },
    ),
    "social": DatasetLayout(
        "social_posts", (), {"published_date": "signal_date", "total_post": "amount"}
    ),
    "product_vendor": DatasetLayout("product_vendors", ("product_id",), {}),
    "product_theme": DatasetLayout(
        "product_themes", ("product_id", "claim_id"), {"claim_id": "theme_id"}
    ),
    "theme": DatasetLayout(
        "themes", ("claim_id",), {"claim_id": "theme_id", "claim_name": "theme_name"}
    ),
}


def parse_drops(
    drops: DataFrame, datasets: Sequence[str] = tuple(LAYOUTS)
) -> DataFrame:
    """Parse files in a single pass, returning one row per header (``line_no`` 1) and per non-empty data line.

    ``status`` is the file-level status. Valid lines have a null ``reason`` and the raw values of their required
    columns in ``cells``. Rejected lines retain their original ``text``.
    """
    layouts = {dataset: LAYOUTS[dataset] for dataset in datasets}
    lines = _split_lines(_with_headers(drops, layouts))
    for dataset, layout in layouts.items():
        for date_col in set(layout.must_have).intersection(DATE_COLUMNS):
            lines = lines.withColumn(
                date_col,
                F.expr(f"IF(dataset = '{dataset}', {layout.value(date_col)}, NULL)"),
            )
            lines = lines.withColumn(date_col, parsed_date(date_col))

    reason = f"""CASE
        WHEN status != 'ok' THEN status
        WHEN line_no = 1 THEN NULL
        WHEN fields IS NULL THEN 'broken_quoting'
        WHEN size(fields) != width THEN 'wrong_field_count'
        ELSE {_case_by_dataset(layouts, _value_error_sql)} END"""
    return with_column_evaluated_once(lines, "reason", F.expr(reason)).selectExpr(
        *[name for name in drops.columns if name != "csv_text"],
        "status",
        "line_no",
        "reason",
        "cells",
        "IF(reason IS NULL, NULL, text) AS text",
    )


def accepted_rows(parsed: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's valid rows with typed values, parsed dates and standardized column names."""
    layout = LAYOUTS[dataset]
    accepted = parsed.filter(
        f"dataset = '{dataset}' AND line_no > 1 AND reason IS NULL"
    )
    typed = accepted.selectExpr(
        "drop_id",
        "line_no",
        *[f"{layout.value(name)} AS {name}" for name in layout.headers],
    )
    return with_parsed_dates(typed).withColumnsRenamed(dict(layout.renamed))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine. For a rejected file, this is every line, including the header."""
    return parsed.filter("reason IS NOT NULL").select(
        "drop_id", "dataset", "line_no", "reason", "text"
    )


def with_digest(drops: DataFrame) -> DataFrame:
    """Add a SHA-256 ``digest`` for detecting duplicate deliveries. It is null for empty files."""
    return drops.withColumn("digest", F.expr("sha2(nullif(csv_text, ''), 256)"))


def validate_drops(drops: DataFrame) -> DataFrame:
    """Report each file's status, accepted and rejected line counts, and the earlier file it duplicates, if any."""
    file_stats = checkpoint(
        parse_drops(with_digest(drops))
        .groupBy("drop_id", "dataset", "status", "received_at", "digest")
        .agg(
            F.expr("count_if(line_no > 1) AS data_lines"),
            F.expr("count_if(line_no > 1 AND reason IS NULL) AS accepted_lines"),
        )
    )
    originals = (
        file_stats.filter("digest IS NOT NULL")
        .groupBy("dataset", "digest")
        .agg(
            F.expr("min(struct(received_at, drop_id)).drop_id AS original"),
            F.expr("count(*) AS copies"),
        )
        .filter("copies > 1")
    )
    return (
        Lookup.of(originals)
        .join(file_stats, ["dataset", "digest"], "left")
        .selectExpr(
            "drop_id",
            "dataset",
            "status",
            "data_lines",
            "accepted_lines",
            "data_lines - accepted_lines AS rejected_lines",
            "nullif(original, drop_id) AS resent_of",
        )
    )


def _with_headers(drops: DataFrame, layouts: Mapping[str, DatasetLayout]) -> DataFrame:
    """Add each file's ``status``, field count (``width``) and 1-based required column positions (``places``)."""
    required_headers = _case_by_dataset(
        layouts, lambda layout: f"array{tuple(layout.headers.values())}"
    )
    status = """CASE
        WHEN places IS NULL THEN 'unknown_dataset'
        WHEN nvl(csv_text, '') = '' THEN 'empty'
        WHEN array_min(places) > 0 THEN 'ok'
        ELSE 'bad_header' END"""
    return (
        drops.withColumn("header", F.expr(csv_fields.header_line("csv_text")))
        .withColumn("header", F.expr(csv_fields.split_fields("header")))
        .withColumn(
            "places",
            F.expr(
                f"transform({required_headers}, name -> int(array_position(header, name)))"
            ),
        )
        .selectExpr("*", "array_size(header) AS width", f"{status} AS status")
    )


def _split_lines(files: DataFrame) -> DataFrame:
    """Explode each file into its header and non-empty lines, with all ``fields`` and the required ``cells``.

    Parsing a line costs far more than shuffling it, so large files are repartitioned across tasks first.
    """
    lines = (
        files.selectExpr(
            "*",
            f"posexplode({csv_fields.split_lines("nvl(csv_text, '')")}) AS (index, text)",
        )
        .filter("index = 0 OR text != ''")
        .withColumn("line_no", F.expr("index + 1"))
        .repartition("drop_id", F.expr(f"line_no div {_LINES_PER_BLOCK}"))
    )
    cells = f"transform(places, place -> {csv_fields.missing_to_null('get(fields, place - 1)')})"
    with_fields = with_column_evaluated_once(
        lines, "fields", F.expr(csv_fields.split_fields("text"))
    )
    return with_column_evaluated_once(with_fields, "cells", F.expr(cells))


def _value_error_sql(layout: DatasetLayout) -> str:
    """Return SQL for a line's first validation error, or null. Required dates must already be parsed."""
    checks = [
        f"IF({layout.cell(name)} IS NOT NULL AND {layout.value(name)} IS NULL, 'malformed_{name}', NULL)"
        for name in layout.headers
        if layout.type_of(name) != TEXT
    ]
    for name in layout.must_have:
        value_sql, reason = (
            (name, "no_real_date")
            if name in DATE_COLUMNS
            else (layout.cell(name), f"no_{name}")
        )
        checks.append(f"IF({value_sql} IS NULL, '{reason}', NULL)")
    # Avoid coalesce: it would put every dataset's checks in one generated method, too large for the JVM to compile.
    return f"get(array_compact(array({', '.join(checks)})), 0)"


def _case_by_dataset(
    layouts: Mapping[str, DatasetLayout], build_sql: Callable[[DatasetLayout], str]
) -> str:
    branches = [
        f"WHEN '{dataset}' THEN {build_sql(layout)}"
        for dataset, layout in layouts.items()
    ]
    return f"CASE dataset {' '.join(branches)} END"
