"""The command-line runner: all stages in one go, then one stage alone on the loaded table."""

from __future__ import annotations

from casewatch.__main__ import main


def test_all_stages_then_report_alone(spark, sf0001, scratch, capsys):
    main(["all", "--tables", sf0001, "--warehouse", f"{scratch}/wh", "--reports", f"{scratch}/reports"])
    out = capsys.readouterr().out
    assert "rows loaded:" in out
    assert "view department_weekly_cases:" in out
    summary = spark.read.parquet(f"{scratch}/reports/executive_summary").first()
    location = out.split("rows loaded: ")[1].split(" -> ")[1].splitlines()[0]
    main(["report", "--cases", location, "--reports", f"{scratch}/again"])
    assert spark.read.parquet(f"{scratch}/again/executive_summary").first() == summary
    assert summary.total_cases == int(out.split("rows loaded: ")[1].split(" ")[0])
