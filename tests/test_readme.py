"""Test that the README's Python examples run as written."""

import re
import runpy
from pathlib import Path

README = Path(__file__).resolve().parents[1] / "README.md"


def test_readme_examples_build_marts(lake, sample_dir, tmp_path):
    code = "\n".join(re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL))
    script = tmp_path / "examples.py"
    script.write_text(
        code.replace('"/data/lake', f'"{lake.root}').replace(
            '"/data/', f'"{sample_dir}/'
        )
    )
    runpy.run_path(str(script))
    for mart_name in (
        "repos_per_language",
        "daily_activity",
        "forks_per_language",
        "clicks_per_kind",
    ):
        assert not lake.mart(mart_name).read().isEmpty()
