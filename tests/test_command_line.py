"""End-to-end CLI test, from CSV ingestion to query results."""

from __future__ import annotations

import pytest

from tests.support.rows import make_csv, make_line
from tillhouse import __main__ as command_line


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)

    def invoke_cli(*args):
        return (
            command_line.main([str(tmp_path / "warehouse"), *args]),
            capsys.readouterr().out,
        )

    return invoke_cli


def test_ingest_load_and_query(run, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    (upload_dir / "monday.csv").write_text(
        make_csv(make_line(), make_line(order_id="O2", quantity="two"))
    )
    assert run("ingest", str(upload_dir)) == (0, "Landed 2 lines\n")

    exit_code, output = run("load-new", "--model", "star", "--strict")
    assert (
        exit_code == 1
        and "5 success, 1 failed, 0 skipped; sales: MalformedLinesError" in output
    )

    # A correction ingested before the failed run resumes is not loaded until the following run.
    (upload_dir / "tuesday.csv").write_text(
        make_csv(make_line(order_id="O2", sales="4"))
    )
    assert run("ingest", str(upload_dir)) == (0, "Landed 1 lines\n")
    exit_code, output = run("load-new", "--model", "star")
    assert (
        exit_code == 0
        and "1 success, 0 failed, 0 skipped, 5 finished_earlier" in output
    )
    exit_code, output = run("load-new", "--model", "star")
    assert exit_code == 0 and "6 success" in output
    assert run("load-new", "--model", "star") == (0, "No new lines\n")

    exit_code, output = run(
        "sql", "SELECT cost FROM star_sales WHERE order_id = ?", "O2"
    )
    assert exit_code == 0 and "|1.0000|" in output
    assert "|star_sales|2|NULL|" in run("tables")[1].replace(" ", "")
    assert run("load", "--only", "invoice")[0] == 1
