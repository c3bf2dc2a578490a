"""Credentials in texts, told apart by who else has them.

Patterns find candidates in every text; then the whole corpus says how many
owners and repositories hold the same value.  A value that several owners
share is a copied example, and so is one with a placeholder word; any other
value behind a keyword or a key prefix is taken as live, whatever its letters,
since passwords need not look random.  A long word behind a keyword is
therefore live too unless several owners have it.  Hexadecimal strings must
mix letters and digits, which tells them from long numbers.  Program code
such as ``token = tokenizer.encode_plus(text)`` is no credential: a name that is
called, or names of letters joined by dots, are not live.  Bare strings,
which nothing marks, must look random, and are reported only when a single
owner has them.

Intermediate tables hold hashes and positions, never the values themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgraph.llm.rows import free_name, number_rows
from snapgraph.sources.storage import materialize, new_work_dir

#: kind -> (pattern, group with the value, least length of the value), in order of report.
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)(?=(\()?)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "bare": (r"[A-Za-z0-9_-]{32,}+", 0, 32),
}
ASSIGN, HEX, BARE = (list(PATTERNS).index(kind) for kind in ("assign", "hex", "bare"))
#: Group of the assign pattern that holds the parenthesis after the value, if there is one.
CALL_GROUP = 3
#: Program code behind a keyword: a name that is called, or names joined by dots.
CALLED_NAME = r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)*$"
DOTTED_NAMES = r"^[A-Za-z_]+(\.[A-Za-z_]+)+$"
#: A value that at least so many owners have is a copied example.
COPIED_OWNERS = 3
PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|your[_-]?|x{4,}|\*{4,}|0{6,}|12345"
MASK = "[secret]"


def kind_name(kind: Column) -> Column:
    """The name in ``PATTERNS`` of a span's kind."""
    return F.array(*map(F.lit, PATTERNS))[kind]


def _may_be_live(value: Column, kind: int, after: Column) -> Column:
    """No placeholder word and no code; hexadecimal and bare strings, which no name marks, must also look like keys."""
    genuine = ~value.rlike(PLACEHOLDER)
    if kind == ASSIGN:
        return genuine & ~value.rlike(DOTTED_NAMES) & ~((after == "(") & value.rlike(CALLED_NAME))
    if kind == HEX:
        return genuine & value.rlike("[0-9]") & value.rlike("[a-f]")
    if kind == BARE:
        return genuine & value.rlike("[0-9]") & (F.size(F.array_distinct(F.split(value, ""))) >= 10)
    return genuine


def _matches(text: Column, kind: int, pattern: str, group: int) -> Column:
    """Array of (kind, gap before the match, its size, size and hash of the value, genuine)."""
    empty = "array<struct<kind:int,gap:int,size:int,value_size:int,value:bigint,genuine:boolean>>"
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(CALL_GROUP if kind == ASSIGN else 0)).alias("after"),
    )
    found = F.transform(
        F.filter(parts, lambda m: m["all"].isNotNull()),
        lambda m: F.struct(
            F.lit(kind).alias("kind"),
            F.char_length(m["gap"]).alias("gap"),
            F.char_length(m["all"]).alias("size"),
            F.char_length(m["value"]).alias("value_size"),
            F.xxhash64(m["value"]).alias("value"),
            _may_be_live(m["value"], kind, m["after"]).alias("genuine"),
        ),
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array()).cast(empty)


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    owner: str = "source",
    repository: str = "source",
    row: str | None = None,
) -> DataFrame:
    """One row per row of ``docs``: its id and ``found``, an array of spans.

    A span has start and end (code points, end exclusive), kind, value_start,
    owners and repositories (how many hold the value, over all texts) and live.
    Spans are ordered by start, then kind.  A null text is empty; rows without
    an owner count as one owner.  ``row`` may name a column with a unique
    number per row, which is then returned as well.
    """
    work = new_work_dir(docs.sparkSession, "secrets")
    body = F.coalesce(F.col("text"), F.lit(""))
    scanned = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
            F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
            F.col(text).alias("text"),
            (F.monotonically_increasing_id() if row is None else F.col(row)).alias("row"),
        ).select(
            "id", "owner", "repository", "row",
            F.concat(*(_matches(body, k, p, g) for k, (p, g, _) in enumerate(PATTERNS.values()))).alias("matches"),
        ),
        f"{work}/scanned",
    )
    before = Window.partitionBy("row", "kind").orderBy("place")
    by_start, by_end = Window.partitionBy("row").orderBy("start"), Window.partitionBy("row").orderBy(F.desc("end"))
    named = F.col("kind") != BARE
    least = F.array(*(F.lit(least) for _, _, least in PATTERNS.values()))
    spans = (
        scanned.select("row", "owner", "repository", F.posexplode("matches").alias("place", "match"))
        .select("row", "owner", "repository", "place", "match.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before))
        .where(F.col("value_size") >= least[F.col("kind")])
        .withColumn("start", F.col("end") - F.col("size"))
        .where(named | F.col("genuine"))
        # A bare string counts only where no other kind overlaps it.
        .withColumn("last_end", F.max(F.when(named, F.col("end"))).over(by_start))
        .withColumn("next_start", F.min(F.when(named, F.col("start"))).over(by_end))
        .where(named | ((F.coalesce("last_end", "start") <= F.col("start")) & (F.coalesce("next_start", "end") >= F.col("end"))))
    )
    spans = materialize(spans, f"{work}/spans")
    frequency = materialize(
        spans.select("value", "owner", "repository")
        .distinct()
        .groupBy("value", "owner")
        .agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")),
        f"{work}/frequency",
    )
    live = F.col("genuine") & (F.col("owners") < COPIED_OWNERS)
    judged = (
        spans.join(frequency, "value")
        .where(named | (live & (F.col("owners") == 1)))
        .select(
            "row",
            F.struct(
                F.col("start").cast("int").alias("start"),
                "kind",
                F.col("end").cast("int").alias("end"),
                (F.col("end") - F.col("value_size")).cast("int").alias("value_start"),
                "owners",
                "repositories",
                live.alias("live"),
            ).alias("span"),
        )
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("span")).alias("found"))
    )
    empty = "array<struct<start:int,kind:int,end:int,value_start:int,owners:bigint,repositories:bigint,live:boolean>>"
    out = scanned.select("id", "row").join(judged, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("found", F.array().cast(empty)).alias("found"), "row"
    )
    return out if row else out.drop("row")


def mask_secrets(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", owner: str = "source", stored: bool = False
) -> DataFrame:
    """``docs`` with live values replaced by ``[secret]``; copied examples stay.

    All other rows and columns are unchanged, but ``n_chars``, where there is
    one, follows the new text.  ``stored`` is as in ``number_rows``.
    """
    work = new_work_dir(docs.sparkSession, "masked")
    row, own = free_name(docs, "_row"), free_name(docs, "_live")
    numbered = number_rows(docs, stored, row)
    found = find_secrets(numbered, id_col, text, owner, owner, row=row)
    live = materialize(
        found.select(F.col("row").alias(row), F.filter("found", lambda s: s["live"]).alias(own)).where(F.size(own) > 0),
        f"{work}/live",
    )
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    body = F.col(text)

    def mask(done: Column, span: Column) -> Column:
        between = F.substring(body, done["at"] + 1, span["value_start"] - done["at"])
        text_ = F.when(span["value_start"] >= done["at"], F.concat(done["text"], between, F.lit(MASK))).otherwise(done["text"])
        return F.struct(text_.alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    by_value = F.array_sort(F.transform(own, lambda s: F.struct(s["value_start"].alias("value_start"), s["end"].alias("end"))))
    masked = F.aggregate(
        by_value, start, mask, lambda done: F.concat(done["text"], F.substring(body, done["at"] + 1, F.char_length(body)))
    )
    out = numbered.join(live, row, "left").withColumn(text, F.when(F.col(own).isNull(), body).otherwise(masked))
    if "n_chars" in docs.columns:
        changed = F.col(own).isNotNull()
        out = out.withColumn("n_chars", F.when(changed, F.char_length(body).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)
