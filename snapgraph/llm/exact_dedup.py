"""Exact duplicates by comparing chunk recipes instead of texts.

A text is cut where its content says so: at the first sentence end after 512
characters, or after 4096 without one.  Each chunk gets a 64-bit identifier
and a SHA-256 proof in the scan that reads the text, so a text crosses the
network only as its recipe, the ordered list of identifiers (about 1 % of its
size).  Distinct (identifier, proof) pairs show which identifiers stand for
more than one chunk; in those places the recipe also carries the proof.  Equal
recipes then mean equal texts.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.llm.rows import free_name, number_rows
from snapgraph.operators.skew import SMALL_ROWS
from snapgraph.sources.storage import materialize, new_work_dir, write_and_count

CHUNK = r"(?s).{512,4096}?(?:[.!?。！？]\s|\z)|.{1,4096}"


def fold_case(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def chunk_recipes(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``text_sha256`` and ``chunks``, an array of (id, proof)."""
    chunks = F.transform(
        F.regexp_extract_all("folded", F.lit(CHUNK), F.lit(0)),
        lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("proof")),
    )
    return docs.withColumn("folded", fold_case(F.col(text))).select(
        *[c for c in docs.columns if c != text],
        F.sha2("folded", 256).alias("text_sha256"),
        chunks.alias("chunks"),
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; a null
    text counts as empty.  Of equal texts the row with the largest id stays; of
    rows repeated with that id too, exactly one.  A null id is smaller than any
    other.  ``row`` may name a column with a unique number per row, which is
    then returned as well.
    """
    work = new_work_dir(docs.sparkSession, "exact-duplicates")
    number = F.monotonically_increasing_id() if row is None else F.col(row)
    slim = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), number.alias("row"))
    recipes = materialize(chunk_recipes(slim), f"{work}/recipes")

    chunks = recipes.select("row", F.posexplode("chunks").alias("place", "chunk")).select("row", "place", "chunk.*")
    shared_ids = (
        chunks.select("id", "proof").distinct().groupBy("id").count().where(F.col("count") > 1).select("id")
    )
    collisions = write_and_count(shared_ids, f"{work}/shared-ids")
    if collisions:
        shared_ids = docs.sparkSession.read.parquet(f"{work}/shared-ids")
        # Next to none of 64-bit identifiers are shared, so the chunks stay where they are.
        shared_ids = F.broadcast(shared_ids) if collisions <= SMALL_ROWS else shared_ids
        proofs = (
            chunks.join(shared_ids, "id", "left_semi")
            .groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("place", "proof"))).alias("proofs"))
        )
        recipes = materialize(
            recipes.join(proofs, "row", "left").select("id", "row", "text_sha256", "chunks", F.coalesce("proofs", F.array()).alias("proofs")),
            f"{work}/verified",
        )
    else:
        recipes = recipes.withColumn("proofs", F.array().cast("array<struct<place:int,proof:binary>>"))
    recipe = F.struct(F.col("chunks.id").alias("ids"), "proofs").alias("recipe")
    recipes = recipes.select("id", "row", "text_sha256", recipe)
    groups = materialize(
        recipes.groupBy("recipe")
        .agg(F.max(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1),
        f"{work}/groups",
    )
    out = recipes.join(groups, "recipe", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
        "row",
    )
    return out if row else out.drop("row")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", stored: bool = False) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    ``stored`` is as in ``number_rows``.
    """
    work = new_work_dir(docs.sparkSession, "without-duplicates")
    row = free_name(docs, "_row")
    numbered = number_rows(docs, stored, row)
    found = exact_duplicates(numbered, id_col, text, row=row)
    dropped = materialize(found.where(~F.col("kept")).select(F.col("row").alias(row)), f"{work}/dropped")
    return numbered.join(dropped, row, "left_anti").drop(row)
