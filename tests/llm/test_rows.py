"""Row numbers that stay the same, with and without a copy of the rows."""

from __future__ import annotations

from snapgraph.llm import exact_dedup, near_dedup, secrets
from snapgraph.llm.rows import number_rows


def test_rows_of_files_and_of_other_tables_get_unique_lasting_numbers(spark, tmp_root):
    spark.range(1000).repartition(7).write.parquet(f"{tmp_root}/stored")
    stored = spark.read.parquet(f"{tmp_root}/stored")
    for docs in (stored, stored.groupBy("id").count().select("id")):
        numbered = number_rows(docs, stored=True)
        first, again = ({r["id"]: r["_row"] for r in numbered.repartition(n).collect()} for n in (1, 5))
        assert first == again and len(set(first.values())) == 1000


def test_dropping_and_masking_stored_rows_equals_doing_so_with_a_copy(spark, tmp_root):
    # Made up for the test: repeated rows and ids, a null text, and an invented credential.
    words = " ".join(f"word{i}" for i in range(60))
    rows = [(1, "same text", "a"), (1, "same text", "a"), (1, "other", "b"), (2, None, "a"), (None, "Same text", "b"),
            (3, words, "a"), (4, words + " more", "b"), (5, "api_key = q8Zr7Lm2Xw9Tb4Vn", "a")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(f"{tmp_root}/docs")
    docs = spark.read.parquet(f"{tmp_root}/docs")
    for change in (exact_dedup.drop_exact_duplicates, near_dedup.drop_near_duplicates, secrets.mask_secrets):
        got, expected = (sorted(map(str, change(docs, stored=s).collect())) for s in (True, False))
        assert got == expected
