"""Columns that carry the operators' own names, and ids that a float cannot hold."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from snapgraph.llm import exact_dedup, near_dedup, packing, secrets, token_counts, toxicity, warc

BIG = 2**53 + 1
NAMES = ["_row", "_live", "_score", "counted", "_file", "_number", "_label", "_place", "_part", "row", "id", "text_sha256", "found"]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    # Made up for the test: a copy, an invented credential, a null text.
    rows = [(1, "the same text", "a"), (2, "the same text", "b"), (3, "token = q8Zr7Lm2Xw9Tb4Vn", "a"), (4, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for i, name in enumerate(NAMES):
        table = table.withColumn(name, F.col("doc_id") * 100 + i)
    path = str(tmp_path_factory.mktemp("docs") / "docs.parquet")
    table.write.parquet(path)
    return spark.read.parquet(path)


def kept_columns(before, after):
    own = {r["doc_id"]: [r[n] for n in NAMES] for r in before.collect()}
    rows = after.collect()
    assert rows and all([r[n] for n in NAMES] == own[r["doc_id"]] for r in rows)
    return {r["doc_id"]: r for r in rows}


@pytest.mark.parametrize("stored", [True, False])
def test_filters_return_every_column_unchanged(docs, stored):
    for drop in (exact_dedup.drop_exact_duplicates, near_dedup.drop_near_duplicates):
        out = drop(docs, stored=stored)
        assert out.columns == docs.columns and kept_columns(docs, out).keys() == {2, 3, 4}
    masked = secrets.mask_secrets(docs, stored=stored)
    assert masked.columns == docs.columns and kept_columns(docs, masked)[3]["text"] == "token = [secret]"


def test_added_columns_leave_the_others(spark, docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counted = token_counts.count_tokens(docs, ranks)
    assert counted.columns == [*docs.columns, "n_words", "n_tokens"] and kept_columns(docs, counted)[1]["n_words"] == 3
    assert kept_columns(docs, packing.pack_pieces(docs.withColumn("length", F.lit(5).cast("long")))).keys() == {1, 2, 3, 4}
    labels = spark.createDataFrame([(1, 0), (3, 1)], "doc_id long, toxic int")
    clean = toxicity.drop_toxic(docs, labels)
    assert clean.columns == docs.columns and kept_columns(docs, clean)


def test_archives_keep_large_page_ids(spark, tmp_path):
    html = "<p>equal pages</p>" * 20
    pages = spark.createDataFrame([(BIG, "http://a/", html), (BIG + 2, "http://b/", html), (None, None, None)], "page_id long, url string, html string")
    folder = str(tmp_path)
    parts = warc.write_index(warc.write_archives(pages, folder), folder)
    rows = warc.read_captures(warc.find_captures(warc.page_keys(pages), parts, folder), folder).collect()
    assert {(r["page_id"], r["record_type"], r["refers_to"]) for r in rows} == {
        (BIG, "response", None), (BIG + 2, "revisit", BIG), (None, "response", None)
    }
