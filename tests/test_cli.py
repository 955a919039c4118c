"""End-to-end CLI tests, from a raw export file to JSON output."""

import json

import pytest

from harvane import cli
from harvane.catalog import QUERIES
from harvane.sources.warehouse import Warehouse
from tests.builders import make_export_record


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*argv):
        cli.main([str(argument) for argument in argv])
        return capsys.readouterr().out

    return run_cli


def test_import_analyse_latest_and_expire(command, tmp_path):
    root = tmp_path / "warehouse"
    export_file = tmp_path / "export-1.json"
    export_file.write_text(
        f"[\n{make_export_record('a')},\n{make_export_record('b', at='2024-03-02 08:00:00')}\n]\n"
    )
    command("import", root, export_file)
    command("analyse", root)
    output = command("latest", root, "shop", "--as-of", "2024-03-05 00:00:00+0000")
    assert [row["testresultId"] for row in json.loads(output)] == ["b", "a"]

    assert command("latest", root, "shop") == "[]\n"
    assert command("rebucket", root) == "Rewrote 0 days\n"
    assert command("expire", root) == "Archived 2 days\n"
    assert len(command("retired", root / "statistics").splitlines()) == 2


def test_follow_ingests_each_file_once(spark, command, tmp_path):
    root = tmp_path / "warehouse"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "export-2.json").write_text(
        f"[\n{make_export_record('z')},\n{make_export_record('kept')},\noops\n]\n"
    )
    command("follow", root, input_dir)
    (input_dir / "export-1.json").write_text(
        f"[\n{make_export_record('outdated')}\n]\n"
    )
    command("follow", root, input_dir)

    output = command("latest", root, "shop", "--as-of", "2024-03-05 00:00:00+0000")
    assert [row["testresultId"] for row in json.loads(output)] == ["kept"]
    command("compact", root / "rejected_lines")
    assert Warehouse(spark, root).rejected_lines.read().collect() == [
        (2, 4, "not_object", "oops")
    ]


def test_lists_queries_and_saves_query_result(spark, command, awkward_dir, tmp_path):
    assert [line.split()[0] for line in command("list").splitlines()] == list(QUERIES)
    command("query", "count_testresults", awkward_dir, "--save", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).first().runs == 160


@pytest.mark.parametrize(
    "argv",
    [
        ("latest", "nowhere", "shop"),
        ("latest", "nowhere", "shop", "--since", ""),
        ("import", "nowhere", "nothing"),
        ("query", "no_such_query", "nowhere"),
        ("query", "count_testresults", "nowhere", "--testcase-id", "shop"),
    ],
)
def test_invalid_arguments_exit_with_error(command, argv):
    with pytest.raises(SystemExit) as exc_info:
        command(*argv)
    assert exc_info.value.code
