import pytest

from demand_signals import cli
from demand_signals.plans import market
from tests.support import assert_rows, collect_rows


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert {"data_preparation_job", "close_competitors", "stream_scoring"} < set(
        cli.discover_commands()
    )
    assert all(name in help_text for name in cli.discover_commands())


def test_options_are_passed_to_query(spark, small_dir, tmp_path):
    cli.main(
        ["client_share", small_dir, "--client", "B", "--save", str(tmp_path / "share")]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "share")),
        collect_rows(market.client_share(spark, small_dir, "B")),
    )


def test_prints_job_result_and_lists_superseded_output(
    spark, small_dir, tmp_path, capsys
):
    for _ in range(2):
        cli.main(
            ["weekly_social", small_dir, "--output-dir", str(tmp_path), "--show", "2"]
        )
    assert "total_post" in capsys.readouterr().out
    cli.main(["superseded_folders", str(tmp_path)])
    assert capsys.readouterr().out.splitlines() == [
        str(tmp_path / "processed/social/000001-full")
    ]


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["sales_quantiles", str(tmp_path)])
    assert exc_info.value.code == 1
    assert (
        "neither product_sales.parquet nor product_sales.csv" in capsys.readouterr().err
    )
