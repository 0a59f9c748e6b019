"""End-to-end tests that run the pipeline through the CLI."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import captured, rows
from wickwork import cli
from wickwork.sources.dataset import TABLE_SCHEMAS
from wickwork.streaming.jobs import Job
from wickwork.streaming.live import LiveIngest


def test_list_prints_queries_with_descriptions(capsys):
    assert cli.main(["list"]) == cli.SUCCESS
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("market_breadth ") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_pipeline_runs_end_to_end(spark, tmp_path, awkward_dir, capsys):
    def make_trade_message(minute):
        payload = rows.payload(
            p=f"{10 + minute}.0", T=rows.to_epoch_millis(rows.at(minute))
        )
        return rows.make_message(
            minute, payload, rows.at(minute if minute != 1 else 30)
        )

    tables = {
        "trade_messages": map(make_trade_message, range(3)),
        "schema_versions": captured.table(awkward_dir, "schema_versions"),
        "metric_samples": [rows.sample("up", rows.at(minute), 1) for minute in (0, 9)],
    }
    for name, records in tables.items():
        pq.write_table(
            rows.table(TABLE_SCHEMAS[name], records), tmp_path / f"{name}.parquet"
        )
    symbols_csv = tmp_path / "symbols.csv"
    symbols_csv.write_text(
        "symbol_code,base_asset_name,quote_asset,exchange,sector\nAAA,Ay,U,X,All\n"
    )
    home_arg = f"--home={tmp_path}/home"
    data_arg = f"--data={tmp_path}"
    symbols_arg = f"--symbols={symbols_csv}"
    (tmp_path / "site.toml").write_text('catalog_prefix = "site_"')

    def run_cli(*args, exit_code=cli.SUCCESS):
        settings_args = [f"--settings={tmp_path}/site.toml"] if home_arg in args else []
        assert cli.main([*args, *settings_args], spark) == exit_code
        return capsys.readouterr().out.replace(" ", "")

    assert "|topic|FolderTopic|" in run_cli("setup", home_arg)
    run_cli("publish", home_arg, data_arg, "--once")
    run_cli("candles", home_arg, data_arg, "--once")
    assert "|2|" in run_cli(
        "sql", home_arg, "SELECT count(*) FROM site_raw.candles_latest"
    )
    assert "|AAA|" not in run_cli("history", home_arg, "--day=2025-03-08")
    run_cli("archive", home_arg, data_arg, "--once", "--max-records=5000")
    run_cli("ingest", home_arg, data_arg, "--once")
    assert "3changedcandles" in run_cli(
        "watch", home_arg, data_arg, "--once", "--max-records=5000"
    )
    report_args = ("report", "completeness", home_arg, "--end=2025-03-08T00:05")
    run_cli("update", home_arg, symbols_arg)
    assert "|AAA|4|2|false|" in run_cli(*report_args)
    run_cli("backfill", home_arg, "--day=2025-03-08")
    run_cli("update", home_arg, symbols_arg)
    assert "|AAA|4|3|false|" in run_cli(*report_args)
    assert "|AAA|2025-03-0800:02:00|12.0|11.0|" in run_cli(
        "signals", home_arg, "--once"
    )
    assert "|job_stopped|2025-03-0800:09:00|firing|" in run_cli(
        "alerts", home_arg, data_arg, "--once"
    )

    run_cli("compact", home_arg, "--day=2025-03-08")
    assert "|AAA|2025-03-08|3|" in run_cli("history", home_arg, "--day=2025-03-08")
    assert "|candles_log|close|3|0|3|" in run_cli("maintain", home_arg)
    assert "|4|" in run_cli(
        "sql", home_arg, "SELECT count(*) FROM site_gold.technical_analysis"
    )
    snapshots = run_cli("export", home_arg, "--day=2025-03-08").split()
    assert len(snapshots) == 4 and all(Path(path).is_dir() for path in snapshots)
    run_cli("query", "message_parse", data_arg, f"--output={tmp_path}/trades")
    assert spark.read.parquet(f"{tmp_path}/trades").count() == 3

    symbols_csv.write_text(symbols_csv.read_text().replace("AAA", "BBB"))
    assert "|gold|technical_analysis|4|" in run_cli(
        "refresh", home_arg, symbols_arg, exit_code=cli.CHECKS_FAILED
    )
    run_cli("refresh", home_arg, symbols_arg, "--select", "daily_candles")
    run_cli("test", home_arg, "--select", "market_breadth", "staged_candles")
    assert "|symbol|relationships|4|false|" in run_cli(
        "test", home_arg, exit_code=cli.CHECKS_FAILED
    )


def test_failed_quality_suite_returns_failure_exit_code(spark, sample_dir):
    args = ["query", "warehouse_quality_suite", f"--data={sample_dir}"]
    assert cli.main(args, spark) == cli.CHECKS_FAILED


def test_interval_option_sets_trigger_interval(
    spark, tmp_path, sample_dir, monkeypatch
):
    calls = []
    monkeypatch.setattr(
        LiveIngest, "start_archive", lambda _, **kwargs: calls.append(kwargs) or Job()
    )
    cli.main(
        ["archive", f"--home={tmp_path}", f"--data={sample_dir}", "--interval=90"],
        spark,
    )
    assert calls == [{"interval": timedelta(seconds=90)}]
