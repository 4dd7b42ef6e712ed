import pytest

from tests.support import to_sorted_tuples
from wickline import cli, schemas
from wickline.queries import get_catalog
from wickline.sources.files import get_dataset_path
from wickline.sources.tables import read_current


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_a_command_with_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "--output" in capsys.readouterr().out


def test_lookup_command_prints_untruncated_rows(spark, tmp_path, capsys):
    for version in range(3):
        (tmp_path / f"version={version}").mkdir()
    cli.main(["list-superseded", "--table", str(tmp_path)], spark)
    assert f"|{tmp_path}/version=0|" in capsys.readouterr().out


def test_lists_queries_without_spark_session(capsys):
    cli.main(["queries"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_catalog())


def test_passes_cli_options_to_job(spark, awkward_dir, output):
    path_args = [
        "--trades",
        get_dataset_path(awkward_dir, "trades"),
        "--output",
        output,
    ]
    cli.main(
        [
            "track-forming-candles",
            *path_args,
            "--intervals",
            "5m,1d",
            "--max-files",
            "1",
        ],
        spark,
    )
    forming_candles = read_current(
        spark, f"{output}/candles", schemas.PARTIAL_CANDLE_SCHEMA
    )
    assert set(to_sorted_tuples(forming_candles, "interval_label")) == {
        ("5m",),
        ("1d",),
    }


def test_query_command_writes_and_prints_result(spark, awkward_dir, output, capsys):
    cli.main(
        ["query", "topic_catalog", "--data", awkward_dir, "--output", output], spark
    )
    assert "candles_retry" in capsys.readouterr().out
    assert spark.read.parquet(output).count() == 10
