"""Check that the README stays in sync with the CLI."""

from pathlib import Path

from gaugelake.cli import COMMANDS
from gaugelake.reports import REPORTS


def test_readme_mentions_every_command_and_report():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in (*COMMANDS, *REPORTS) if f"`{name}`" not in readme] == []
