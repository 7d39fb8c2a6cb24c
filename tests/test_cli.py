"""Test the command-line interface."""

import inspect

import pytest

from mastline import cli
from tests.builders import HEADER, read_csv_folder, write_files


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)


@pytest.fixture
def folder(tmp_path):
    return write_files(
        tmp_path / "in",
        {"m_forklift.csv": [HEADER, "7,9.5,1,1,1000", "7,1.5,0,1,2000"]},
    )


@pytest.mark.parametrize("command", cli.JOBS)
def test_every_job_parses_required_arguments_and_has_help(command, capsys):
    _, *parameters = inspect.signature(cli.JOBS[command]).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    values = [str(position) for position in range(len(required))]
    options = vars(cli.build_parser().parse_args([command, *values]))
    assert [str(options[name]) for name in required] == values
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_options_are_passed_to_job_settings(folder, tmp_path, capsys):
    options = ["--mode", "clip", "--max-height", "4", "--show", "5"]
    assert cli.main(["clean-height", folder, str(tmp_path / "out"), *options]) == 0
    assert [row["Height"] for row in read_csv_folder(tmp_path / "out")] == [
        "4.0",
        "1.5",
    ]
    assert "adjusted" in capsys.readouterr().out


def test_runs_and_saves_builtin_query_by_name(spark, data_dir, tmp_path):
    assert (
        cli.main(["query", "height_sensor_trust", data_dir, "--output", str(tmp_path)])
        == 0
    )
    assert (
        "trusted" in spark.read.parquet(str(tmp_path / "height_sensor_trust")).columns
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["clean-height", "{0}", "{0}"], "is the input folder"),
        (["clean-height", "{0}", "{0}/out", "--mode", "smooth"], "mode must be one of"),
        (["standardize", "{0}/missing", "{0}/out"], "does not exist"),
        (["query", "nonsense", "{0}"], "there is no query"),
    ],
)
def test_invalid_arguments_print_error_and_exit_nonzero(
    folder, capsys, arguments, complaint
):
    assert cli.main([argument.format(folder) for argument in arguments]) == 1
    assert complaint in capsys.readouterr().err
