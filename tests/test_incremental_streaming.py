"""Batch merging and the streaming jobs end in the batch job's result."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from citelens.plans import authors
from citelens.plans import citations as cz
from citelens.plans.incremental import CitationStore
from citelens.session import new_work_path, settings
from citelens.sources.tables import read_raw, read_table
from citelens.streaming import authorship_dedup_stream, first_year_stream, read_dedup_table, read_stream_totals
from citelens.streaming.citations import first_year_stream_to_store, state_partitions


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def merged_batches(store):
    return [row["batch_id"] for row in store.applied().orderBy("sequence").collect()]


def test_store_merges_batches_and_skips_repeats(spark, odd):
    articles = read_table(spark, odd, "articles")
    citations = read_table(spark, odd, "citations")
    expected = sorted_rows(cz.first_year_citations(articles, citations))
    store = CitationStore(spark, new_work_path(spark, "test-store"))
    assert sorted_rows(store.table(articles)) == sorted_rows(cz.first_year_citations(articles, citations.limit(0)))
    slot = F.pmod(F.xxhash64("arxiv_id", "date", "cit_day"), F.lit(3))
    for i in range(3):
        assert store.apply(articles, citations.where(slot == i), f"part-{i}")
    assert not store.apply(articles, citations.where(slot == 0), "part-0")
    assert merged_batches(store) == ["part-0", "part-1", "part-2"]
    assert sorted_rows(store.table(articles)) == expected


def test_store_merges_parts_and_rewrites_little(spark, small, monkeypatch):
    from citelens.plans import incremental

    monkeypatch.setattr(incremental, "MERGED_PARTS", 3)
    articles = read_table(spark, small, "articles")
    citations = read_table(spark, small, "citations").where("cit_day < 400").repartition(1)
    store = CitationStore(spark, new_work_path(spark, "test-parts"))
    cohort = cz.cohort_of(articles).select("arxiv_id", "preprint_date", "publication_date").checkpoint()
    slot = F.pmod(F.xxhash64("date", "cit_day"), F.lit(10))
    for i in range(10):
        store.apply(articles, citations.where(slot == i), f"part-{i}", cohort=cohort)
    # Ten batches: one part of nine, and the last one.
    assert [part["level"] for part in store._latest()["parts"]] == [2, 0]
    assert store.replaced().count() == 8 and not store.apply(articles, citations, "part-4", cohort=cohort)
    assert sorted_rows(store.table(articles)) == sorted_rows(cz.first_year_citations(articles, citations))


def _arrive(df, inbox):
    df.coalesce(1).write.mode("append").parquet(inbox)


def test_first_year_stream_survives_restart(spark, small):
    articles = read_table(spark, small, "articles")
    raw = read_raw(spark, small, "citations")
    work = new_work_path(spark, "test-stream")
    inbox, checkpoint, output = f"{work}/inbox", f"{work}/checkpoint", f"{work}/output"
    late_first = F.col("date") > "2015"
    _arrive(raw.where(late_first), inbox)
    first_year_stream(spark, articles, inbox, checkpoint, output).awaitTermination()
    _arrive(raw.where(~late_first | F.col("date").isNull()), inbox)
    first_year_stream(spark, articles, inbox, checkpoint, output, files_per_batch=1).awaitTermination()
    # Restarting with nothing new changes nothing.
    first_year_stream(spark, articles, inbox, checkpoint, output).awaitTermination()
    expected = sorted_rows(cz.first_year_citations(articles, read_table(spark, small, "citations")))
    assert sorted_rows(read_stream_totals(spark, articles, output)) == expected
    with pytest.raises(ValueError, match="another checkpoint"):
        first_year_stream(spark, articles, inbox, f"{work}/new-checkpoint", output)


def test_update_log_is_compacted(spark, small, monkeypatch):
    from citelens.streaming import citations as stream

    monkeypatch.setattr(stream, "COMPACTED_BATCHES", 2)
    articles, raw = read_table(spark, small, "articles"), read_raw(spark, small, "citations")
    work = new_work_path(spark, "test-compaction")
    for i in range(5):
        _arrive(raw.where(F.pmod(F.xxhash64("date", "cit"), F.lit(5)) == i), f"{work}/inbox")
    first_year_stream(spark, articles, f"{work}/inbox", f"{work}/checkpoint", f"{work}/output", files_per_batch=1).awaitTermination()
    log = spark.read.parquet(f"{work}/output/compacted/log")
    assert sorted(r["batch_id"] for r in log.collect()) == [1, 3]
    expected = sorted_rows(cz.first_year_citations(articles, read_table(spark, small, "citations")))
    assert sorted_rows(read_stream_totals(spark, articles, f"{work}/output")) == expected
    # A compacted batch that runs again changes nothing.
    stream.compact_updates(spark, f"{work}/output", 3)
    assert sorted_rows(read_stream_totals(spark, articles, f"{work}/output")) == expected


def test_dedup_stream_matches_batch(spark, small):
    raw = read_raw(spark, small, "authorships")
    work = new_work_path(spark, f"test-dedup-{uuid.uuid4().hex[:6]}")
    inbox, checkpoint, output = f"{work}/inbox", f"{work}/checkpoint", f"{work}/output"
    half = F.col("row_no") % 2 == 0
    _arrive(raw.where(half).unionByName(raw.limit(50)), inbox)
    authorship_dedup_stream(spark, inbox, checkpoint, output, raw.schema.toDDL()).awaitTermination()
    _arrive(raw.where(~half), inbox)
    authorship_dedup_stream(spark, inbox, checkpoint, output, raw.schema.toDDL()).awaitTermination()
    expected = sorted_rows(authors.clean_authorships(read_table(spark, small, "authorships")))
    assert sorted_rows(read_dedup_table(spark, output)) == expected


def test_streams_before_any_input(spark, small):
    import os

    articles = read_table(spark, small, "articles")
    work = new_work_path(spark, "test-empty")
    inbox = f"{work}/inbox"
    os.makedirs(inbox)
    first_year_stream(spark, articles, inbox, f"{work}/c1", f"{work}/o1").awaitTermination()
    totals = read_stream_totals(spark, articles, f"{work}/o1")
    assert totals.count() == cz.cohort_of(articles).count()
    assert totals.where("preprint_citations_1styear <> 0 OR postprint_citations_1styear <> 0").count() == 0
    assert read_dedup_table(spark, f"{work}/o2").count() == 0


def _join_of(query) -> str:
    plan = query._jsq.explainInternal(False)
    return "broadcast" if "BroadcastHashJoin" in plan else ("shuffle" if "SortMergeJoin" in plan else plan)


def test_stream_broadcasts_only_a_small_cohort(spark, odd):
    articles = read_table(spark, odd, "articles")
    raw = read_raw(spark, odd, "citations")
    expected = sorted_rows(cz.first_year_citations(articles, read_table(spark, odd, "citations")))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for limit, join in [(64 * 1024**2, "broadcast"), (0, "shuffle")]:
            work = new_work_path(spark, "test-stream-join")
            inbox, checkpoint, output = f"{work}/inbox", f"{work}/checkpoint", f"{work}/output"
            _arrive(raw, inbox)
            query = first_year_stream(spark, articles, inbox, checkpoint, output, broadcast_bytes=limit)
            query.awaitTermination()
            assert _join_of(query) == join
            assert sorted_rows(read_stream_totals(spark, articles, output)) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_stream_to_store_matches_batch_and_skips_replays(spark, odd):
    from citelens.streaming import first_year_stream_to_store

    articles = read_table(spark, odd, "articles")
    raw = read_raw(spark, odd, "citations")
    work = new_work_path(spark, "test-stream-store")
    inbox, checkpoint, folder = f"{work}/inbox", f"{work}/checkpoint", f"{work}/store"
    late_first = F.col("date") > "2015"
    _arrive(raw.where(late_first), inbox)
    first_year_stream_to_store(spark, articles, inbox, checkpoint, folder).awaitTermination()
    _arrive(raw.where(~late_first | F.col("date").isNull()), inbox)
    first_year_stream_to_store(spark, articles, inbox, checkpoint, folder, files_per_batch=1).awaitTermination()
    first_year_stream_to_store(spark, articles, inbox, checkpoint, folder).awaitTermination()
    store = CitationStore(spark, folder)
    assert merged_batches(store) == [f"{checkpoint}#0", f"{checkpoint}#1"]
    expected = sorted_rows(cz.first_year_citations(articles, read_table(spark, odd, "citations")))
    assert sorted_rows(store.table(articles)) == expected


def test_stream_state_has_partitions_by_the_number_of_articles(spark, odd):
    articles, raw = read_table(spark, odd, "articles"), read_raw(spark, odd, "citations")
    work = new_work_path(spark, "test-state-partitions")
    _arrive(raw, f"{work}/inbox")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        first_year_stream(spark, articles, f"{work}/inbox", f"{work}/checkpoint", f"{work}/output").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "32"
        assert state_partitions(spark, 10**6) == 10 and state_partitions(spark, 10**9) == 32
    state = [path for path in Path(f"{work}/checkpoint/state/0").iterdir() if path.name.isdigit()]
    assert len(state) == spark.sparkContext.defaultParallelism
    expected = sorted_rows(cz.first_year_citations(articles, read_table(spark, odd, "citations")))
    assert sorted_rows(read_stream_totals(spark, articles, f"{work}/output")) == expected


def test_stream_to_store_writes_few_files_for_small_batches(spark, odd):
    articles, raw = read_table(spark, odd, "articles"), read_raw(spark, odd, "citations")
    work = new_work_path(spark, "test-store-files")
    _arrive(raw, f"{work}/inbox")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        first_year_stream_to_store(spark, articles, f"{work}/inbox", f"{work}/checkpoint", f"{work}/store").awaitTermination()
    assert len(list(Path(f"{work}/store/parts").glob("*/*.parquet"))) <= spark.sparkContext.defaultParallelism
    expected = sorted_rows(cz.first_year_citations(articles, read_table(spark, odd, "citations")))
    assert sorted_rows(CitationStore(spark, f"{work}/store").table(articles)) == expected
