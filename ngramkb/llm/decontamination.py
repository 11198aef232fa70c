"""Find documents that hold benchmark questions, also with other numbers or names.

Texts are made canonical: words in lower case without punctuation, with numbers,
units and names replaced by typed placeholders. Windows of the resulting template
are hashed and joined with those of the benchmark, and a document that holds most
of an item's template in one passage is a candidate, also with words put in or left
out. Where the windows found have placeholders, each of the item's values must have one
value in the document: a question asked anew changes a value wherever it stands,
chance likeness doesn't. Two values may become equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.session import stage
from ngramkb.sources.tables import documents, read_table

WINDOW = 8
# Share of an item's windows that a document must hold.
MIN_COVERAGE = 0.5
# Benchmark windows up to which they are broadcast; more are joined by a shuffle.
MAX_BROADCAST_WINDOWS = 1_000_000

# Units of measure and currency that stand for a placeholder.
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
    "mg", "g", "kg", "ton", "tons", "ounce", "ounces", "pound", "pounds", "ml", "liter", "liters", "litre", "litres",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
    "dollar", "dollars", "cent", "cents", "euro", "euros", "percent", "degree", "degrees",
)
_NAME_MARK = "\x01"
# A capitalised word after a lower-case letter, digit or comma begins no sentence.
_NAME = r"(?<=[\p{Ll}\p{N},;]\x20)(?=\p{Lu}\p{Ll})"
_TOKEN = r"\x01?[\p{L}\p{N}]++(?:[.,]\p{N}++)*+"
_UNIT_SLOT, _NUMBER_SLOT, _NAME_SLOT = 1, 2, 3


def tokens(text: Column) -> Column:
    """Words in lower case without punctuation; names begin with a mark."""
    return F.regexp_extract_all(F.lower(F.regexp_replace(text, _NAME, _NAME_MARK)), F.lit(_TOKEN), F.lit(0))


def _slot(token: Column) -> Column:
    """The placeholder's number if the word is replaced by one, else null."""
    return (
        F.when(token < "\x02", _NAME_SLOT)
        .when((token >= "0") & (token < ":"), _NUMBER_SLOT)
        .when(token.isin(*UNITS), _UNIT_SLOT)
    )


def template_windows(df: DataFrame, *keys: str) -> DataFrame:
    """Each WINDOW consecutive words of ``text`` as a template's hash: keys, at, window."""
    words = df.select(*keys, tokens(F.col("text")).alias("words")).where(F.size("words") >= WINDOW)
    hashed = words.select(*keys, F.transform("words", lambda w: F.coalesce(_slot(w).cast("long"), F.xxhash64(w))).alias("words"))
    starts = F.sequence(F.lit(0), F.size("words") - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))))
    return hashed.select(*keys, F.posexplode(windows).alias("at", "window"))


def _consistent(candidates: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Compare the placeholders' values of candidates: ``changed`` (how many differ)
    and ``clashes`` (how many have more than one value in the document).

    A placeholder is compared at the offset of a window found that holds it, of the
    offset with most windows if there are several; others aren't compared.
    """
    values = items.select("item_id", F.posexplode(tokens(F.col("text"))).alias("at", "asked")).where(_slot(F.col("asked")).isNotNull())
    slotted = candidates.join(values.select("item_id").distinct(), "item_id", "left_semi")
    words = docs.join(slotted.select("doc_id", "text_hash").distinct(), ["doc_id"]).where(F.xxhash64("text") == F.col("text_hash"))
    words = words.select("doc_id", "text_hash", tokens(F.col("text")).alias("words")).dropDuplicates(["doc_id", "text_hash"])
    holds = lambda run: F.exists(run["item_at"], lambda start: F.col("at").between(start, start + WINDOW - 1))
    places = slotted.join(values, "item_id").withColumn("at", F.col("at") - F.get(F.filter("runs", holds), F.lit(0))["back"])
    places = places.where("at is not null")
    found = places.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("item_id", "passage", "at", "asked")).alias("places"))
    pairs = found.join(words, ["doc_id", "text_hash"]).select("doc_id", "text_hash", F.inline(F.transform(
        "places", lambda p: F.struct(p["item_id"].alias("item_id"), p["passage"].alias("passage"), p["asked"].alias("asked"), F.get("words", p["at"]).alias("given"))
    ))).where("given is not null")
    bare = lambda word: F.replace(word, F.lit(_NAME_MARK), F.lit(""))
    pairs = pairs.withColumns({"asked": bare(F.col("asked")), "given": bare(F.col("given"))})
    return pairs.groupBy("doc_id", "text_hash", "item_id", "passage").agg(
        F.sum((F.col("asked") != F.col("given")).cast("int")).alias("changed"),
        (F.count_distinct("asked", "given") - F.count_distinct("asked")).alias("clashes"),
    )


def contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The benchmark items that documents hold.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns doc_id,
    text_hash, item_id, coverage (share of the item's windows found in one passage)
    and kind: ``copy``, or ``reworded`` if placeholders hold other values.

    Windows belong to one passage if words put in or left out shift them by up to half
    the item. Passages overlap, so that none is cut, and are narrower than an item, so
    that two copies with different values aren't mixed up.

    Null texts hold nothing. Items under WINDOW words are too short to tell a leak
    from chance and are ignored. Repeated rows give one answer; a null id is an id
    like others, but its placeholders aren't compared. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.where("item_id is not null and text is not null").dropDuplicates(["item_id"])
    asked = stage(template_windows(items, "item_id"), "benchmark")
    sizes = asked.groupBy("item_id").agg(F.count("*").alias("windows"))
    wanted = asked.select("item_id", F.col("at").alias("item_at"), "window")
    if asked.count() <= MAX_BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    texts = docs.where("text is not null").withColumn("text_hash", F.xxhash64("text"))
    held = template_windows(texts, "doc_id", "text_hash").join(wanted, "window")
    shifts = held.groupBy("doc_id", "text_hash", "item_id", (F.col("at") - F.col("item_at")).alias("offset")).agg(
        F.collect_set("item_at").alias("item_at")
    ).join(sizes, "item_id")
    passage = F.floor(F.col("offset") / F.ceil(F.col("windows") / 2))
    run = F.struct(F.size("item_at").alias("found"), (-F.col("offset")).alias("back"), "item_at")
    passages = shifts.select("doc_id", "text_hash", "item_id", "windows", run.alias("run"), F.explode(F.array(passage - 1, passage)).alias("passage"))
    candidates = passages.groupBy("doc_id", "text_hash", "item_id", "windows", "passage").agg(
        F.sort_array(F.collect_list("run"), asc=False).alias("runs")
    ).withColumn("coverage", F.size(F.array_distinct(F.flatten("runs.item_at"))) / F.col("windows"))
    candidates = stage(candidates.where(F.col("coverage") >= min_coverage), "candidates")
    checked = candidates.join(_consistent(candidates, docs, items), ["doc_id", "text_hash", "item_id", "passage"], "left")
    kind = F.when(F.col("changed") > 0, "reworded").otherwise("copy").alias("kind")
    best = F.max(F.struct("coverage", F.col("kind") == "copy", "kind")).alias("best")
    right = checked.where("clashes is null or clashes = 0").select("doc_id", "text_hash", "item_id", "coverage", kind)
    return right.groupBy("doc_id", "text_hash", "item_id").agg(best).select("doc_id", "text_hash", "item_id", "best.coverage", "best.kind")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items it holds."""
    found = contaminated(documents(spark, folder), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.collect_list(F.struct("item_id", "coverage", "kind")))
    return found.groupBy("doc_id").agg(items.alias("items"), F.max("coverage").alias("coverage"))
