import re
from pathlib import Path

README = (Path(__file__).parents[2] / "README.md").read_text()


def test_corpus_example_runs(spark, small):
    namespace = {"spark": spark, "data_dir": small.folder}
    exec(
        re.search(
            r"## Preparing a text corpus\s+```python\n(.*?)```", README, re.DOTALL
        )[1],
        namespace,
    )
    assert 0 < namespace["polite"].count() < namespace["groups"].count()
    assert {row.source for row in namespace["pieces"].collect()} == {"src0", "src1"}
