import json

import pytest

from modelmill import cli
from modelmill.learning.backbones import load_onnx
from modelmill.streaming.core import MicroBatchConfig


def test_every_job_has_help(capsys):
    for name in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.build_parser().parse_args([name, "--help"])
        assert f"modelmill {name}" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "option", "text", "expected"),
    [
        (
            "stream-replies --source s --output o",
            "cadence",
            '{"interval": "1 hour"}',
            MicroBatchConfig("1 hour"),
        ),
        ("bikes-train --rides r --working w", "epochs", "3", 3),
        ("bikes-train --rides r", "working", "2024", "2024"),
        (
            "images-score --images i --weights-path w --output o",
            "load-model",
            "modelmill.learning.backbones:load_onnx",
            load_onnx,
        ),
    ],
)
def test_options_are_parsed_into_job_argument_types(command, option, text, expected):
    args = cli.build_parser().parse_args([*command.split(), f"--{option}", text])
    assert getattr(args, option.replace("-", "_")) == expected


def test_job_runs_from_command_line(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text("7;a|b\nseven;\n")
    features = [{"name": "no", "kind": "long"}, {"name": "tags", "form": "list"}]
    schema = json.dumps({"features": features, "delimiter": ";"})
    cli.main(
        [
            "decode",
            "--files",
            f"{tmp_path}/in.csv",
            "--schema",
            schema,
            "--output",
            str(tmp_path),
        ]
    )
    stdout = capsys.readouterr().out
    assert "[a, b]" in stdout and "bad_number" in stdout
