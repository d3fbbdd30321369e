import re
from pathlib import Path

from tabsift.cli import find_jobs

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_first_example_runs(spark, small, tmp_path):
    namespace = {"spark": spark, "data_dir": small.folder, "out_dir": str(tmp_path)}
    exec(re.search(r"```python\n(.*?)```", README, re.DOTALL)[1], namespace)
    assert {row.cluster for row in namespace["scored"].collect()} == {0, 1, 2, 3, None}


def test_second_example_runs(spark, small, tmp_path):
    namespace = {"spark": spark, "data_dir": small.folder, "out_dir": str(tmp_path)}
    exec(re.findall(r"```python\n(.*?)```", README, re.DOTALL)[1], namespace)
    assert len(namespace["surveyed"].collect()) == namespace["homes"].count()
    assert (
        0
        < namespace["with_pools"].count()
        < namespace["sized"].count()
        == namespace["sales"].count()
    )


def test_every_job_is_listed():
    assert [name for name in find_jobs() if f"`{name}`" not in README] == []
