"""Physical plans: one scan of the citations, no Python in any plan,
pushdown reaching the scan, and results independent of partitioning."""

from __future__ import annotations

import pytest

from citelens import jobs
from citelens.plans import citations as cz
from citelens.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_year_scans_each_table_once(spark, small):
    plan = cz.first_year_citations(read_table(spark, small, "articles"), read_table(spark, small, "citations"))
    text = plan_text(plan)
    assert text.count("citations.parquet") == 1
    assert text.count("articles.parquet") == 1


@pytest.mark.parametrize(
    "name",
    ["first_year_citations_window_overlap", "citation_coverage", "author_breakdowns", "first_author_impact_citations",
     "repeated_citation_days", "impact_distribution_full", "citations_duplicate_rows", "first_author_breakdowns",
     "country_normalized_first_year_citations", "last_author_institution_first_year_citations"],
)
def test_no_python_in_plans(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    text = plan_text(df)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_null_filters_reach_the_scan(spark, small):
    clean = cz.clean_citations(read_table(spark, small, "citations"))
    text = plan_text(clean)
    assert "IsNotNull(date)" in text


def test_projection_is_pruned(spark, small):
    text = plan_text(jobs.last_author_positions(spark, small))
    scan = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and "full_name" not in " ".join(scan)


def test_result_independent_of_partitioning(spark, small):
    articles = read_table(spark, small, "articles")
    citations = read_table(spark, small, "citations")
    base = sorted(map(tuple, cz.first_year_citations(articles, citations).collect()))
    shuffled = sorted(
        map(tuple, cz.first_year_citations(articles.repartition(7), citations.repartition(13, "cit")).collect())
    )
    assert base == shuffled


def test_cluster_conf_sizes_partitions():
    from citelens.session import cluster_conf

    conf = cluster_conf(100 * 1024**4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert cluster_conf(10 * 1024**3)["spark.sql.shuffle.partitions"] == "40"
    assert conf["spark.sql.adaptive.enabled"] == "true"


def test_library_defines_no_python_udfs():
    import pathlib

    import citelens

    root = pathlib.Path(citelens.__file__).parent
    for path in root.rglob("*.py"):
        text = path.read_text()
        assert "udf(" not in text and "mapInPandas" not in text and "applyInPandas" not in text, path
