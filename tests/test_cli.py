"""Tests for the command-line interface."""

import pandas as pd
import pytest

from tallyloom.cli import jobs, main
from tests.support import get_sample_dir


def test_job_applies_settings_and_writes_result(spark, tmp_path):
    main(
        [
            "top_late_payments",
            "--input",
            get_sample_dir("sf0.001"),
            "--output",
            str(tmp_path),
            "--set",
            "size=3",
        ]
    )
    assert sorted(pd.read_parquet(tmp_path / "result.parquet").place) == [1, 2, 3]


def test_rejects_unknown_setting(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "top_late_payments",
                "--input",
                "a",
                "--output",
                "b",
                "--set",
                "colour=red",
            ]
        )
    assert "no setting colour" in capsys.readouterr().err
