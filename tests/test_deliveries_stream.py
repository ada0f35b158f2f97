"""The citation table over streams of CSV files, against the batch job."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from citelens import schemas
from citelens.plans import citations as cz
from citelens.sources.csv import NULL_MARKERS, read_csv_table
from citelens.streaming.deliveries import Deliveries, first_year_stream_from_csv

# Articles and citations made up for the test.
ARTICLE = dict(arxiv_id="X/1", doi="10.1/A", srcid="NA", preprint_date="2010-01-01", publication_date="2011-06-01", preprint_days="516.0")
CITATION = dict(arxiv_id="x/1", doi="10.1/a", date="2010-02-01", cit_day="31", cit="2")


def deliver(folder: Path, name: str, columns: list[str], rows: list[dict]) -> None:
    folder.mkdir(exist_ok=True)
    lines = [",".join(columns), *[",".join(row.get(c, "null") for c in columns) for row in rows]]
    (folder / name).write_text("\n".join(lines) + "\n")


def test_files_in_any_order_and_a_restart(spark, tmp_path):
    articles, citations = tmp_path / "articles", tmp_path / "citations"
    a, c = list(schemas.ARTICLES), list(schemas.CITATIONS)
    run = lambda: first_year_stream_from_csv(
        spark, str(articles), str(citations), str(tmp_path / "checkpoint"), str(tmp_path / "output"), files_per_batch=1
    ).awaitTermination()
    articles.mkdir()
    # Citations come first, some of them for articles that never come or have no id.
    deliver(citations, "1.csv", c, [CITATION, CITATION, CITATION | {"arxiv_id": "x/9"}, CITATION | {"arxiv_id": "NA"}])
    run()
    with pytest.raises(ValueError, match="no articles"):
        Deliveries(spark, str(tmp_path / "output")).table()
    deliver(articles, "1.csv", a[::-1], [ARTICLE, ARTICLE | {"arxiv_id": "x/2", "doi": "N/A"}])
    deliver(citations, "2.csv", c[::-1], [CITATION, CITATION | {"arxiv_id": "X/3", "date": "2011-06-05", "cit_day": "520"}])
    run()
    deliver(articles, "2.csv", a[2:] + a[:2], [ARTICLE | {"arxiv_id": "x/3"}, ARTICLE | {"arxiv_id": "x/4", "preprint_days": "20"}])
    run()
    run()  # nothing new
    received = Deliveries(spark, str(tmp_path / "output"))
    received.apply(1, [str(articles / "1.csv")], [str(citations / "2.csv")])  # a micro-batch run again
    got = {r["arxiv_id"]: r for r in received.table().collect()}
    totals = {k: (r["doi"], r["preprint_citations_1styear"], r["postprint_citations_1styear"]) for k, r in got.items()}
    assert totals == {"x/1": ("10.1/a", 6, 0), "x/2": (None, 0, 0), "x/3": ("10.1/a", 0, 2)}
    tables = [read_csv_table(spark, str(tmp_path / t), t, null_markers=NULL_MARKERS) for t in ("articles", "citations")]
    want = cz.first_year_citations(*tables)
    assert want.exceptAll(received.table()).isEmpty() and want.count() == len(got)


def test_stored_citations_are_grouped_once(spark, tmp_path):
    deliver(tmp_path / "articles", "1.csv", list(schemas.ARTICLES), [ARTICLE])
    deliver(tmp_path / "citations", "1.csv", list(schemas.CITATIONS), [CITATION, CITATION])
    received = Deliveries(spark, str(tmp_path / "output"))
    received.apply(0, [str(tmp_path / "articles" / "1.csv")], [str(tmp_path / "citations" / "1.csv")])
    parts = [list(received._received(table).values()) for table in ("articles", "citations")]
    summary = received._summary(*parts)
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [arxiv_id" in plan and not re.search(r"Aggregate \[[^\]]*cit_day", plan)
    assert summary.first()["preprint_total"] == 4


def test_a_file_without_a_required_column_stops_the_stream(spark, tmp_path):
    (tmp_path / "articles").mkdir()
    deliver(tmp_path / "citations", "1.csv", ["arxiv_id", "date", "cit_day", "doi"], [CITATION])
    folders = [str(tmp_path / name) for name in ("articles", "citations", "checkpoint", "output")]
    with pytest.raises(StreamingQueryException, match="cit"):
        first_year_stream_from_csv(spark, *folders).awaitTermination()


def test_an_output_belongs_to_one_checkpoint(spark, tmp_path):
    (tmp_path / "articles").mkdir()
    deliver(tmp_path / "citations", "1.csv", list(schemas.CITATIONS), [CITATION])
    folders = [str(tmp_path / name) for name in ("articles", "citations", "checkpoint", "output")]
    first_year_stream_from_csv(spark, *folders).awaitTermination()
    folders[2] = str(tmp_path / "other")
    with pytest.raises(ValueError, match="another checkpoint"):
        first_year_stream_from_csv(spark, *folders)
