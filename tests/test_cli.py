"""The command-line entry."""

from __future__ import annotations

from citelens import jobs
from citelens.__main__ import main, reports
from citelens.session import new_work_path
from citelens.sources.sinks import write_csv
from conftest import rows


def test_lists_every_report(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "first_year_citations" in listed and "pseudo_h_summary_full" in listed
    assert listed == sorted(reports())


def test_runs_a_report(spark, small):
    out = new_work_path(spark, "test-cli")
    assert main(["citations_duplicate_count", small, out, "--format", "csv"]) == 0
    stored = spark.read.option("header", True).csv(out).collect()
    assert len(stored) == 1 and int(stored[0]["rows"]) == int(stored[0]["distinct_rows"]) + int(stored[0]["surplus"])


def test_runs_the_project_on_csv_deliveries(spark, small):
    folder, out = new_work_path(spark, "test-deliveries"), new_work_path(spark, "test-project")
    for table in ("articles", "citations", "authorships"):
        write_csv(spark.read.parquet(f"{small}/{table}.parquet"), f"{folder}/{table}.csv")
    assert main(["project", folder, out]) == 0
    assert spark.read.option("header", True).csv(f"{out}/published_dois").columns == ["doi"]
    stored = spark.read.parquet(f"{out}/article_citations")
    assert stored.count() == jobs.eligible_cohort(spark, folder).count() > 0
    link = jobs.first_author_citations(spark, small)
    assert rows(spark.read.parquet(f"{out}/first_author_citations")) == rows(link)
