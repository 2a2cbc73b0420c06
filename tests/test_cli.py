import pytest

from tests.support import parse, collect_sorted_rows
from tilegrid import Store, cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.get_chart_commands()) <= set(capsys.readouterr().out.split())


def test_query_command_accepts_parameters_and_writes_result(spark, sample, output):
    cli.main(["approx_top_values", sample, "--n-slots", "2", "--output", output])
    assert collect_sorted_rows(Store(spark, output).read("result"), "position") == [
        (1,),
        (2,),
    ]
