from __future__ import annotations

import json

import pytest

from parcelcast import cli


@pytest.fixture
def run(spark, small, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_command(*args):
        cli.main([*args, "--input", small, "--output", str(tmp_path)])
        return json.loads(capsys.readouterr().out)

    return run_command


def test_parse_settings_supports_json_strings_and_nested_keys():
    parsed = cli.parse_settings(
        ["a.b=1", "a.c=[0.5, 1]", "cutoff=2016-09-15", "lasso=true"]
    )
    assert parsed == {
        "a": {"b": 1, "c": [0.5, 1]},
        "cutoff": "2016-09-15",
        "lasso": True,
    }


def test_settings_are_passed_to_plan(spark, run):
    summary = run("sample_fraction", "--set", "share=1")
    assert (
        spark.read.parquet(summary["paths"]["sample_fraction"])
        .filter("NOT sampled")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "arguments",
    [["fit_olss"]],
)
def test_invalid_arguments_exit_without_writing_output(run, arguments, tmp_path):
    with pytest.raises(SystemExit):
        run(*arguments)
    assert not list(tmp_path.iterdir())
