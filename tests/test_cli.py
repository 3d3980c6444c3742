"""End-to-end CLI tests that chain jobs as a production pipeline would."""

import json

import pytest

from salesfloor.cli import COMMANDS, build_parser, main
from salesfloor.sources.snapshots import read_rows


@pytest.fixture
def run(spark, tmp_path, small_folder):
    def run_command(command_line: str) -> None:
        main(
            [
                arg.format(out=tmp_path, exports=small_folder)
                for arg in command_line.split()
            ],
            spark,
        )

    return run_command


@pytest.mark.parametrize("name", [command.name for command in COMMANDS])
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert f"salesfloor {name}" in capsys.readouterr().out


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.name)
def test_options_do_not_shadow_command_attribute(command):
    argv = [command.name]
    for flag, settings in command.options:
        if not flag.startswith("--"):
            argv.append(settings.get("choices", ["1"])[0])
        elif settings.get("required"):
            argv += [flag, "somewhere"]
    assert build_parser().parse_args(argv).command is command


def test_goal_pipeline_end_to_end(spark, tmp_path, run):
    run("build-features --exports {exports} --output {out}/features")
    run(
        "train --features {out}/features --registry {out}/models --holdout-start 2026-03-01"
    )
    run("promote --registry {out}/models 1 Production")
    run(
        "compare --features {out}/features --registry {out}/models --start 2026-05-01 --output {out}/a/b.csv"
    )
    run(
        "score-new --features {out}/features --model {out}/models/versions/1 --table {out}/predictions"
    )
    run(
        "evaluate --features {out}/features --registry {out}/models --holdout-start 2026-03-01"
    )
    run(
        "explain --features {out}/features --registry {out}/models --stores 100000 --output {out}/why.pq"
    )

    assert (tmp_path / "models" / "evaluations" / "1.json").exists()
    assert {
        row.store_number for row in read_rows(spark, f"{tmp_path}/why.pq").collect()
    } == {"100000"}
    report_rows = read_rows(spark, f"{tmp_path}/a/b.csv").collect()
    assert report_rows and all(row.business_date.month >= 5 for row in report_rows)
    predictions_df, features_df = (
        read_rows(spark, f"{tmp_path}/{name}") for name in ("predictions", "features")
    )
    assert predictions_df.count() == features_df.count()


def test_additive_model_pipeline_end_to_end(tmp_path, run):
    run("explore --exports {exports} --output {out}/days.csv --tenure-start 2021-01-01")
    run("fit-additive --snapshot {out}/days.csv --model {out}/model --power 1.4")
    metadata = json.loads((tmp_path / "model" / "model.json").read_text())
    assert metadata["power"] == 1.4
    assert (
        0 < metadata["statistics"]["deviance"] < metadata["statistics"]["null_deviance"]
    )


def test_reports_print_to_stdout_or_write_to_output_path(spark, tmp_path, run, capsys):
    run("query store_usual_hours --exports {exports}")
    assert "open_hour" in capsys.readouterr().out
    run(
        "hourly-profile --exports {exports} --level month --analysis-start 2026-05-31 --output {out}/p.pq"
    )
    assert {
        row.month_nbr for row in read_rows(spark, f"{tmp_path}/p.pq").collect()
    } == {6}
    with pytest.raises(SystemExit):
        run("hourly-profile --exports {exports} --level year")
