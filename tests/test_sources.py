"""CSV delivery and typed reads."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from citelens.operators.duplicates import expand_rows
from citelens.sources.csv import NULL_MARKERS, found_types, read_csv_table, read_csv_text
from citelens.sources.sinks import write_csv
from citelens.session import new_work_path


def write_text(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write(text)


def test_csv_binds_by_header_and_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = "doi,arxiv_id,srcid,preprint_date,publication_date,preprint_days,pre_publication_n_cit,post_publication_n_cit\n"
    # Made-up rows; columns deliberately out of declared order.
    write_text(
        folder,
        "a.csv",
        header + '"10.1/a, with comma",0704.0010,,2013-01-01,2015-01-01,730.0,1.0,2\n'
        '"10.1/""quoted""",hep-th/01," spaced ",2013-01-01,2014-01-01 00:00:00,365,,3\n',
    )
    write_text(folder, "b.csv", header + '"line\nbreak",x,s,2013-01-01,2015-01-01,364.9,0,0\n')
    got = {r["arxiv_id"]: r for r in read_csv_table(spark, folder, "articles").collect()}
    assert got["0704.0010"]["doi"] == "10.1/a, with comma"
    assert got["0704.0010"]["srcid"] is None
    assert got["0704.0010"]["pre_publication_n_cit"] == 1
    assert got["hep-th/01"]["doi"] == '10.1/"quoted"'
    assert got["hep-th/01"]["srcid"] == " spaced "
    assert got["x"]["doi"] == "line\nbreak" and got["x"]["preprint_days"] == 364.9


def test_each_csv_file_is_bound_by_its_own_header(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up impact rows in three column orders, one with a surplus column; one file is empty.
    write_text(folder, "a.csv", "pub_set_no1,p,mcs\n1,2,3\n")
    write_text(folder, "b c%20.csv", 'p,note,"pub_set_no1",mcs\n5,"x, y",4,6\n')
    write_text(folder, "c.csv", "\ufeffmcs,p,pub_set_no1\r\n9,8,7\r\n")
    write_text(folder, "d.csv", "")
    assert sorted(map(tuple, read_csv_table(spark, folder, "impact_full").collect())) == [(1, 2, 3), (4, 5, 6), (7, 8, 9)]
    extra = read_csv_table(spark, folder, "impact_full", keep_extra=True)
    assert sorted((r["pub_set_no1"], r["note"]) for r in extra.collect()) == [(1, None), (4, "x, y"), (7, None)]


def test_one_csv_file_without_a_required_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_text(folder, "a.csv", "pub_set_no1,p,mcs\n1,2,3\n")
    write_text(folder, "b.csv", "pub_set_no1,p\n1,2\n")
    with pytest.raises(ValueError, match="b.csv.*mcs"):
        read_csv_table(spark, folder, "impact_full")


def test_compressed_csv(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with gzip.open(f"{folder}/a.csv.gz", "wt") as file:
        file.write("mcs,pub_set_no1,p\n3,1,2\n")
    assert tuple(read_csv_table(spark, folder, "impact_full").first()) == (1, 2, 3)


def test_null_markers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fields = ["", "NA", '"N/A"', "NaN", "NULL", '"null"', '""', "na", " NA", "Null"]
    write_text(folder, "a.csv", "k,v\n" + "".join(f"{i},{f}\n" for i, f in enumerate(fields)))
    marked = {r["k"]: r["v"] for r in read_csv_text(spark, folder, null_markers=NULL_MARKERS).collect()}
    assert marked == {**{str(i): None for i in range(7)}, "7": "na", "8": " NA", "9": "Null"}
    plain = {r["k"]: r["v"] for r in read_csv_text(spark, folder).collect()}
    assert plain["0"] is None and plain["1"] == "NA" and plain["5"] == "null"


def test_csv_missing_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_text(folder, "a.csv", "arxiv_id,doi\nx,y\n")
    with pytest.raises(ValueError, match="missing required column"):
        read_csv_table(spark, folder, "articles")


def test_csv_non_number_fails(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_text(folder, "a.csv", "pub_set_no1,p,mcs\n1,2,abc\n")
    with pytest.raises(PySparkException, match="not a number"):
        read_csv_table(spark, folder, "impact_full").collect()


def test_csv_round_trip_keeps_spaces(spark):
    df = spark.createDataFrame([(" a ", None), ("b,c", "x")], "u string, v string")
    path = write_csv(df, new_work_path(spark, "test-csv"))
    back = spark.read.option("header", True).option("escape", '"').csv(path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted([(" a ", None), ("b,c", "x")], key=str)


def test_expand_rows_splits_large_groups(spark):
    groups = spark.createDataFrame([("a", 7), ("b", 2), ("c", 1)], "k string, n bigint")
    out = expand_rows(groups, "n", piece=3)
    counts = {r["k"]: r["c"] for r in out.groupBy("k").count().withColumnRenamed("count", "c").collect()}
    assert counts == {"a": 7, "b": 2, "c": 1}
    assert set(out.columns) == {"k", "n"}


def test_csv_inferred_types(spark):
    from citelens.sources.csv import read_csv_inferred

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up impact rows with a null field and a quoted separator.
    write_text(folder, "a.csv", 'pub_set_no1,p,mcs,label\n1,2.5,3,"a, b"\n2,,4,x\n')
    df = read_csv_inferred(spark, folder)
    assert dict(df.dtypes) == {"pub_set_no1": "bigint", "p": "double", "mcs": "bigint", "label": "string"}
    rows = sorted(map(tuple, df.collect()))
    assert rows == [(1, 2.5, 3, "a, b"), (2, None, 4, "x")]


def test_one_column_csv_keeps_its_null_row(spark, tmp_path):
    from citelens.sources.sinks import write_csv

    path = write_csv(spark.createDataFrame([("10.1/a",), (None,)], "doi string"), str(tmp_path / "dois"))
    lines = [x for f in (tmp_path / "dois").glob("part-*") for x in f.read_text().splitlines()]
    assert sorted(x for x in lines if x != "doi") == ['""', "10.1/a"]
    assert spark.read.option("header", True).csv(path).count() == 2


def test_types_are_inferred_from_all_rows(spark, tmp_path):
    from citelens.sources.csv import read_csv_inferred

    (tmp_path / "x.csv").write_text("id,p\n" + "".join(f"{i},{0.5 if i == 2999 else i}\n" for i in range(3000)))
    assert dict(read_csv_inferred(spark, str(tmp_path)).dtypes) == {"id": "bigint", "p": "double"}


def test_found_types(spark):
    columns = {
        "whole": ["1", "-9223372036854775808", None], "too_large": ["9223372036854775808", "1", None], "padded": [" 1", "2", "3"],
        "decimal": ["1", ".5", "-2.e-3"], "infinite": ["Infinity", "-inf", "0"], "word": ["1", "2", "x"], "empty": [None] * 3,
        "zeros": ["0704", "0", "1"], "nan": ["NaN", "1.0", None], "signed": ["+1", "1", "2"], "arabic": ["\u0663", "1", "2"],
    }
    text = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns)).repartition(3)
    assert found_types(text) == {
        "whole": "bigint", "too_large": "double", "padded": "string", "decimal": "double", "infinite": "double", "word": "string",
        "empty": "string", "zeros": "bigint", "nan": "string", "signed": "double", "arabic": "string",
    }
