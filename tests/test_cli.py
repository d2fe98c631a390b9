"""Test that CLI commands dispatch to their jobs."""

import pytest
from pyspark.errors import AnalysisException

from barcast.cli import COMMANDS, main
from barcast.plans import ingest_sql, streams_sql
from barcast.sources.tables import table_path
from barcast.streaming.bars import closed_bar_table
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: barcast {command}" in capsys.readouterr().out


def test_named_query_writes_output_and_refuses_to_overwrite(
    spark, market_dir, tmp_path
):
    args = ["query", "resample_trades", market_dir, "--output", str(tmp_path / "bars")]
    main(args)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "bars")),
        run_sql(ingest_sql.RESAMPLE_TRADES, market_dir),
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    with pytest.raises(SystemExit, match="choose from"):
        main(["query", "no_such_query", market_dir])


def test_stream_without_trigger_interval_processes_available_data_and_stops(
    spark, market_dir, tmp_path
):
    main(["stream-closed-bars", table_path(market_dir, "kline_polls"), str(tmp_path)])
    assert_same_rows(
        closed_bar_table(spark, str(tmp_path)).read(),
        run_sql(streams_sql.STREAM_CLOSED_BARS, market_dir),
    )
