"""The command line runs a report and a refresh end to end."""

from __future__ import annotations

import tempfile

from starling.__main__ import main


def test_report_and_refresh_commands(spark, sf0001, capsys):
    main(["report", "devices_west", "--root", sf0001])
    out = capsys.readouterr().out
    assert "name" in out and "total" in out
    warehouse = f"{tempfile.mkdtemp(prefix='cli-test-')}/warehouse"
    main(["refresh", "--root", sf0001, "--warehouse", warehouse])
    out = capsys.readouterr().out
    assert "published" in out and "customer" in out
