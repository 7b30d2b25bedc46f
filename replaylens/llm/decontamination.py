"""Benchmark passages in training documents, found by their word n-grams.

Test items are cut into windows of ``WINDOW`` words; an item with fewer words
is one window. The hashes of all windows form a set that travels with the
query, so documents are scanned once and never shuffled. Where a document's
window has a hash of the set, its words are compared with the item's own.

Only built-in DataFrame functions run on the data. The set grows with the test
items, so its size is checked: above ``MAX_SHIPPED`` windows a table of bits of
bounded size travels instead. Windows of documents whose bit is set, few of which
are no test window, are then joined with the hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
MAX_SHIPPED = 200_000
# Longest table of bits, in words of 64: 8 MB.
MAX_BIT_WORDS = 1 << 20

# The bit of a window's hash within its word of the table.
_BIT = "shiftleft(1L, cast(shiftrightunsigned(print, 58) as int))"

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# What separates words: every ASCII character but digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: F.Column) -> F.Column:
    """Lower-cased (A-Z) runs of ASCII letters, digits and all non-ASCII characters; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _LETTERS, _LETTERS.lower())
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(size, print, gram, items): every distinct window of the test items and who holds it."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), normalised_words(F.col("text")).alias("words")).where("size(words) > 0")
    size = f"least(size(words), {window})"
    return words.select("item", F.expr(size).cast("int").alias("size"), F.expr(
        f"explode(transform(sequence(1, size(words) - {size} + 1), i -> slice(words, i, {size})))").alias("gram")).groupBy(
        "size", "gram").agg(F.collect_set("item").alias("items")).withColumn("print", F.xxhash64("gram"))


def _hits_with_set(words: DataFrame, prints: dict[int, list[int]]) -> DataFrame:
    """Windows of documents whose hash is in the shipped set, taken out while the document is read."""
    found = [f"transform(filter(if(size(words) >= {size}, sequence(1, size(words) - {size - 1}), array()), "
             f"i -> xxhash64(slice(words, i, {size})) IN ({', '.join(map(str, held))})), "
             f"i -> named_struct('at', i, 'size', {size}, 'gram', slice(words, i, {size})))"
             for size, held in sorted(prints.items())]
    return words.select("key", F.expr(f"inline(concat({', '.join(found)}))"))


def _bit_table(grams: DataFrame, windows: int) -> tuple[F.Column, int]:
    """An array with a bit set for the hash of each test window, and its length: 32 bits or more a window, up to ``MAX_BIT_WORDS``."""
    length = min(1 << (windows // 2).bit_length(), MAX_BIT_WORDS)
    held = grams.select(F.expr(f"print & {length - 1}").alias("slot"), F.expr(_BIT).alias("bits"))
    full = grams.sparkSession.range(length).select(F.col("id").alias("slot"), F.lit(0).cast("long").alias("bits")).unionByName(held)
    words = full.groupBy("slot").agg(F.bit_or("bits").alias("bits"))
    return words.agg(F.array_sort(F.collect_list(F.struct("slot", "bits")))["bits"].alias("table")).scalar(), length


def _hits_with_join(words: DataFrame, grams: DataFrame, counts: dict[int, int]) -> DataFrame:
    """The same windows by a join on their hashes, for a set too large to ship; the table of bits keeps most others out of it."""
    table, length = _bit_table(grams, sum(counts.values()))
    every = [f"transform(if(size(words) >= {size}, sequence(1, size(words) - {size - 1}), array()), "
             f"i -> named_struct('at', i, 'size', {size}, 'print', xxhash64(slice(words, i, {size}))))" for size in sorted(counts)]
    marked = F.get(table, F.expr(f"cast(print & {length - 1} as int)")).bitwiseAND(F.expr(_BIT)) != 0
    found = words.select("key", F.expr(f"inline(concat({', '.join(every)}))")).where(marked).join(
        grams.select("size", "print").distinct(), ["size", "print"]).groupBy("key").agg(F.collect_list(F.struct("at", "size")).alias("found"))
    return words.join(found, "key").select("key", F.expr("inline(transform(found, f -> named_struct("
                                                         "'at', f.at, 'size', f.size, 'gram', slice(words, f.at, f.size))))"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_shipped: int = MAX_SHIPPED) -> DataFrame:
    """(key, hit, items) for documents with a test window: word positions from 1 on, and item ids.

    ``key`` is (doc_id, hash of the text), so rows without a doc_id or with a
    repeated one stay apart.
    """
    grams = item_windows(benchmark, window)
    counts = {r["size"]: r["count"] for r in grams.groupBy("size").count().collect()}  # a row for each size up to the window
    words = docs.select(_key(), normalised_words(F.col("text")).alias("words"))
    if not counts:
        hits = words.where("false").select("key", F.lit(1).alias("at"), F.lit(1).alias("size"), "words").withColumnRenamed("words", "gram")
    elif sum(counts.values()) <= max_shipped:
        prints: dict[int, list[int]] = {}
        for r in grams.select("size", "print").collect():
            prints.setdefault(r["size"], []).append(r["print"])
        hits, grams = _hits_with_set(words, prints), F.broadcast(grams)
    else:
        hits = _hits_with_join(words, grams, counts)
    return hits.join(grams.select("gram", "items"), "gram").groupBy("key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.expr("sequence(at, at + size - 1)"))))).alias("hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def _key() -> F.Column:
    return F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64("text").alias("print")).alias("key")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_shipped: int = MAX_SHIPPED) -> DataFrame:
    """(doc_id, n_words, n_hit, items, contaminated) for every row of ``docs``.

    A word is hit if it lies in any occurrence of a test window. Null texts and
    texts without words have no hits; null test items and items without words
    match nothing. ``items`` lists the ids of the items found, as sorted text.
    """
    hits = benchmark_hits(docs, benchmark, window, max_shipped)
    sized = docs.select("doc_id", _key(), F.size(normalised_words(F.col("text"))).cast("long").alias("n_words"))
    return sized.join(hits, "key", "left").select(
        "doc_id", "n_words", F.when(F.col("hit").isNull(), 0).otherwise(F.size("hit")).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("hit").isNotNull().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a test window."""
    found = benchmark_hits(docs, benchmark, window).select("key")
    return docs.join(found, F.struct(F.coalesce(docs["doc_id"].cast("long"), F.lit(-1)).alias("id"),
                                     F.xxhash64(docs["text"]).alias("print")) == found["key"], "left_anti")


def remove_contaminated_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with hit words, and what follows them up to the next word, cut from their texts.

    Texts without a hit come back unchanged, and all columns keep their names
    and order.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _key())
    joined = rows.join(benchmark_hits(docs, benchmark, window), "key", "left")
    word = r"[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
    between = r"[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]*"
    # Words with the separators after them; those between two hit words (or the text's ends) are kept.
    cut = F.expr(f"""concat(regexp_extract(row.text, '^{between}', 0), transform(
        array(named_struct('pieces', regexp_extract_all(row.text, '{word}{between}', 0), 'hit', hit)), t -> transform(
        array(named_struct('pieces', t.pieces, 'edge', concat(array(0), t.hit, array(size(t.pieces) + 1)))), t -> array_join(flatten(
        transform(filter(sequence(0, size(t.edge) - 2), i -> t.edge[i + 1] - t.edge[i] > 1),
                  i -> slice(t.pieces, t.edge[i] + 1, t.edge[i + 1] - t.edge[i] - 1))), ''))[0])[0])""")
    text = F.when(F.col("hit").isNull(), F.col("row.text")).otherwise(cut)
    return joined.select(*[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Test-set overlap of each document, with a digest of the items found in it."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
