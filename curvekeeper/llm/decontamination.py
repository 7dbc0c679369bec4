"""Find and remove benchmark passages in training documents.

Benchmark items are cut into windows of ten consecutive normalised words. The set of
distinct windows is broadcast when its measured size allows, every window of every document
is looked up in it, and equal hashes count only when the windows are equal word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvekeeper.llm.text import ascii_lower, document_key, keep_positions, stored

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The window set is broadcast up to this many bytes of text; a larger one is joined by shuffle.
BROADCAST_BYTES = 64 << 20


def normalised(text: Column) -> Column:
    """The words of ``text`` with A-Z lower-cased, each followed by one space."""
    spaced = F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS, " ")
    return F.concat(F.btrim(spaced), F.lit(" "))


def word_windows(words: Column, length: int) -> Column:
    """All runs of ``length`` consecutive words, one from each word that has enough after it."""
    return F.regexp_extract_all(words, F.lit(rf"(?<![^ ])(?=((?:[^ ]++ ){{{length}}}))"), F.lit(1))


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct ``window_words`` of all items, their ``length`` in words and the ``items`` that
    hold them. An item shorter than a window is one window; an item without words has none."""
    words = normalised(benchmark[text_col])
    items = benchmark.select(
        benchmark[id_col].cast("string").alias("item"),
        words.alias("words"),
        F.regexp_count(benchmark[text_col], F.lit(WORD)).alias("n_words"),
    ).where("n_words > 0")
    pieces = F.when(F.col("n_words") >= window, word_windows(F.col("words"), window)).otherwise(F.array("words"))
    return (
        items.select("item", F.least("n_words", F.lit(window)).alias("length"), F.explode(pieces).alias("window_words"))
        .groupBy("window_words", "length")
        .agg(F.collect_set("item").alias("items"))
    )


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """Benchmark passages in each document.

    Returns one row per input row: ``row`` (the whole input row as a struct, so that its
    column names never clash), ``n_words``, ``hit_words`` (sorted positions, from 0, of the
    words inside any benchmark window) and ``items`` (ids, as text, of the items with a window
    in the document, sorted). Both are empty for clean documents, for NULL and empty texts and
    when the benchmark is empty. An item without an id still marks words but is not listed.
    """
    windows = stored(benchmark_windows(benchmark, item_id_col, item_text_col, window), "benchmark-windows")
    measured = windows.groupBy("length").agg(F.sum(F.octet_length("window_words")).alias("bytes")).collect()
    if sum(row["bytes"] for row in measured) <= BROADCAST_BYTES:
        windows = F.broadcast(windows)
    key = document_key(docs[id_col], docs[text_col])
    lengths = sorted({row["length"] for row in measured} or {window})
    scan = docs.select(key.alias("key"), normalised(docs[text_col]).alias("words"))
    of_each_length = F.explode(F.array(*[word_windows(F.col("words"), length) for length in lengths]))
    placed = scan.select("key", of_each_length.alias("found")).select("key", F.posexplode("found").alias("start", "window_words"))
    hits = placed.join(windows, "window_words")
    covered = F.transform(
        F.collect_set(F.struct("start", "length")),
        lambda hit: F.sequence(hit["start"], hit["start"] + hit["length"] - 1),
    )
    found = hits.groupBy("key").agg(
        F.array_sort(F.array_distinct(F.flatten(covered))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    rows = docs.select(
        F.struct(*[docs[name] for name in docs.columns]).alias("row"),
        key.alias("key"),
        F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
    )
    return rows.join(found, "key", "left").select(
        "row",
        "n_words",
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def remove_documents(passages: DataFrame) -> DataFrame:
    """The input rows of :func:`find_passages` without the documents that hold a passage."""
    return passages.where(F.size("hit_words") == 0).select("row.*")


def remove_spans(passages: DataFrame, text_col: str = "text") -> DataFrame:
    """The input rows of :func:`find_passages` with the words of all passages cut out of the
    text, together with the punctuation and white space after each of them."""
    pieces = F.regexp_extract_all(F.col("row")[text_col], F.lit(f"^{SEPARATORS}|{WORD}(?:{SEPARATORS})?"), F.lit(0))
    lead = F.col("row")[text_col].rlike(f"^{SEPARATORS}").cast("int")
    # Pieces are stored with the hits first, as keep_positions looks into them again and again.
    cut = stored(
        passages.withColumn("pieces", pieces).withColumn("dropped", F.transform("hit_words", lambda p: p + lead)),
        "passage-pieces",
    )
    rest = F.array_join(keep_positions(F.col("pieces"), F.col("dropped")), "")
    text = F.when(F.size("hit_words") == 0, F.col("row")[text_col]).otherwise(rest)
    return cut.select(F.col("row").withField(text_col, text).alias("row")).select("row.*")
