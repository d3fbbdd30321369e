import pandas as pd
import pytest

from tabsift.cli import find_jobs, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in find_jobs())


def test_job_parameters_are_exposed_as_cli_options(spark, small, tmp_path):
    main(
        [
            "sample_n",
            small.folder,
            "--rows",
            "3",
            "--seed",
            "7",
            "--result",
            str(tmp_path / "sample"),
        ]
    )
    assert sorted(pd.read_parquet(tmp_path / "sample").draw_no) == [1, 2, 3]


def test_result_is_shown_by_default(spark, small, capsys):
    main(
        [
            "minmax_train_fit",
            small.folder,
            "--validate-from",
            "2000-01-01",
            "--test-from",
            "2100-01-01",
        ]
    )
    stdout = capsys.readouterr().out
    assert "validate" in stdout and "train" not in stdout


def test_error_message_includes_malformed_conf(capsys):
    with pytest.raises(SystemExit):
        main(["sample_n", "tables", "--conf", "oops"])
    assert "expected KEY=VALUE, not 'oops'" in capsys.readouterr().err


def test_rejects_nonempty_result_path_before_reading_tables(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        main(["sample_n", str(tmp_path / "no_tables_here"), "--result", str(tmp_path)])
