"""Test the built-in corpus queries and the corpus pipeline."""

import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import functions as F

import corpus_pipeline
from rooftally.llm import queries, queries_sql
from rooftally.llm.fingerprints import fingerprint_documents
from rooftally.sources.scratch import materialize
from tests.llm import samples
from tests.llm.samples import (
    mutate_text,
    collect_row_counts,
    corpus,
    generate_text,
    token_ids,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_duckdb_query


@pytest.mark.parametrize("name", ["near_duplicates", "rule_verdicts"])
@pytest.mark.parametrize("folder", ["small_dir", "corpus_dir"])
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_duckdb_query(getattr(queries_sql, name.upper()), data_dir)
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)


def test_empty_tables_produce_empty_results(spark, tmp_path):
    empty_df = samples.documents(spark, [])
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    pages_df = empty_df.selectExpr("doc_id AS page_id", "text AS url", "text AS html")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    query_fns = [
        corpus_pipeline.run,
        queries.deduplicated_lines,
        queries.near_duplicates,
        queries.quality_scores,
        queries.packed_pieces,
        queries.repeated_passages,
        queries.token_round_trip,
        queries.rule_verdicts,
        queries.archive_round_trip,
        queries.shard_manifest,
        lambda *_: fingerprint_documents(empty_df),
    ]
    run_query = inheritable_thread_target(spark)(
        lambda query_fn: query_fn(spark, str(tmp_path)).collect()
    )
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(run_query, query_fns)) == [[]] * len(query_fns)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    rng = random.Random(9)

    def make_line(num_words: int) -> str:
        return generate_text(num_words, rng).replace("\n", " ")

    clean_text = make_line(90)
    footer = make_line(25)
    article = make_line(200)
    passage = make_line(60)
    unique_line = make_line(80)
    injected_docs = {
        2001: clean_text,
        2002: make_line(90).upper().replace(" ", "!! "),
        2003: f"{article}\n{footer}",
        2004: f"{unique_line}\n{footer}",
        2005: mutate_text(article, 1, rng).replace(". ", ".\n"),
        2006: f"{make_line(70)} <{passage}>",
        2007: f"{make_line(70)} ({passage})",
        2008: clean_text,
    }
    docs = samples.documents(spark, [*corpus(), *injected_docs.items()])
    docs = samples.with_clashing_columns(docs).withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            "kept": F.lit("mine"),
            "n_lines": F.lit("mine"),
        }
    )
    input_dtypes, texts_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        rows = collect_row_counts(docs, "doc_id", "text", "n_chars", "kept", "n_lines")
        assert docs.dtypes == input_dtypes
        assert all(row[2:] == (len(row[1]), "mine", "mine") for row in rows)
        texts_by_stage[name] = {
            doc_id: text for doc_id, text, *_ in rows if doc_id in injected_docs
        }

    dropped_ids = [
        sorted(injected_docs.keys() - retained.keys())
        for retained in texts_by_stage.values()
    ]
    assert dropped_ids == [[2002], [2002, 2008], [2002, 2005, 2008], [2002, 2005, 2008]]
    assert texts_by_stage["line_dedup"][2004] == unique_line
    final_texts = texts_by_stage["suffix_array_dedup"]
    assert [
        final_texts[doc_id] == injected_docs[doc_id] for doc_id in (2001, 2003, 2006)
    ] == [True] * 3
    assert final_texts[2007] == injected_docs[2007].replace(passage, "")

    segments_df = corpus_pipeline.pack_sequences(spark, docs, "").filter(
        "doc_id = 2007"
    )
    ids = b"".join(ids for _, ids in collect_sorted_rows(segments_df, "start", "ids"))
    assert np.frombuffer(ids, "<u4").tolist() == [*token_ids(final_texts[2007]), 1]


@pytest.mark.parametrize("name", ["line_dedup", "suffix_array_dedup"])
def test_text_dedup_stages_preserve_null_and_empty_inputs(spark, docs, name):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    blank_df = result_df.filter("text IS NULL OR text = ''")
    assert collect_sorted_rows(blank_df, "text") == [(None,), (None,), ("",), ("",)]
