"""The operators applied to whole tables in a folder, one function per query.

Each function takes a session and a folder that holds the tables as
``<name>.parquet``, and returns one row per document, page, piece or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.llm import (
    byte_bpe, exact_dedup, mixing, near_dedup, neighbours, packing, periodic_runs, ranked_search, secrets, sharding, token_counts, toxicity, warc,
)
from snapgraph.sources.storage import new_work_dir

SHARD_BYTES = 64 << 20


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each: of texts equal up to A-Z case, the largest id."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-tokens and longest-match tokens of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, _vocabulary("byte_bpe_50k.tiktoken")).drop("text")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials of every document: counts, spans, and how many of them look live."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    named = F.transform("found", lambda s: s.withField("name", secrets.kind_name(s["kind"])))

    def written(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])))

    def count(condition):
        return F.size(F.filter("found", condition)).cast("long")

    def count_kind(kind):
        return count(lambda s: s["name"] == kind).alias(f"n_{kind}")

    return found.withColumn("found", named).select(
        "doc_id",
        *map(count_kind, ("assign", "access", "hex")),
        F.sha2(written(F.filter("found", lambda s: s["kind"] != secrets.BARE)), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: s["owners"] >= secrets.COPIED_OWNERS).alias("n_copied"),
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes decoded from them."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, with at most 64 MB of text per shard."""
    return sharding.assign_shards(_table(spark, tables_dir, "documents"), SHARD_BYTES)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from a classifier that never saw the held-out third."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train_classifier(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    docs = _table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, _vocabulary("byte_bpe_50k.tiktoken"))
    slim = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack_pieces(slim)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives, found in their index and read back."""
    pages, folder = _table(spark, tables_dir, "pages"), new_work_dir(spark, "archives")
    parts = warc.write_index(warc.write_archives(pages, folder), folder)
    found = warc.find_captures(warc.page_keys(pages), parts, folder)
    own = F.col("payload").isNotNull()
    return warc.read_captures(found, folder).select(
        "page_id",
        F.when(own, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(own, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one, by inner product."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every text: their number, the longest one, and digests.

    Digests are of the list of runs and of the text without its repeated words.
    """
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text")).drop("text")
    # Of runs with equal length the first, then the one with the shortest period.
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"], r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", F.array_max(ranked)["run"]).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
