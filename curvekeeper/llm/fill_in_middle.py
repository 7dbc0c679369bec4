"""Fill-in-the-middle texts: cut documents in three and put the middle part last.

A model trained on such texts learns to write what belongs between a beginning and an end. The
characters of a text are found by one repeated capture, ``(.)*``: the regex library keeps the end
of every repetition, so a single match gives their number and the offsets of both cuts.
"""

from __future__ import annotations

from array import array

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What stands before the prefix, the suffix and the middle.
PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK = "<P>", "<S>", "<M>"

CHARACTERS = regex.compile("(?s)(.)*")
# The library's memory for captures is limited: of longer texts, each such stretch is one match.
STRETCH = 1_000_000

CUTS = "n long, prefix_end long, middle_end long"


def character_ends(text: str) -> array:
    """The end of every character of ``text``, in order."""
    ends = array("q")
    for start in range(0, len(text), STRETCH):
        ends.extend(CHARACTERS.fullmatch(text, start, start + STRETCH).ends(1))
    return ends


def cut_points(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    """Length of each text and two places to cut it, chosen by two numbers of any size."""
    cuts = []
    for text, *numbers in zip(texts, first, second, strict=True):
        ends = character_ends(text)
        low, high = sorted(number % (len(ends) + 1) for number in numbers)
        cuts.append((len(ends), ends[low - 1] if low else 0, ends[high - 1] if high else 0))
    return pd.DataFrame(cuts, columns=["n", "prefix_end", "middle_end"])


def drawn_numbers(seed: int, key: Column) -> list[Column]:
    """Four repeatable random numbers below 2^32 for a document."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Rewrite about ``percent`` of the documents for fill-in-the-middle training.

    Returns one row per input row: ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``, the text to train on. ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) for ``suffix_first_percent`` of those rewritten, or
    ``plain`` for texts left as they are; plain texts have no cuts.

    A NULL text counts as empty. Empty texts and those that hold one of the marks stay plain, so
    that :func:`restored` gives back every text exactly. The draw depends on the seed and the id
    alone: repeated rows get equal results, and rows without an id are drawn as if it were empty.
    """
    low, high, drawn_form, drawn_order = drawn_numbers(seed, docs[id_col])
    cut = F.pandas_udf(cut_points, CUTS)
    drawn = docs.select(
        docs[id_col].alias("doc_id"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
        drawn_form.alias("drawn_form"),
        drawn_order.alias("drawn_order"),
        low.alias("low"),
        high.alias("high"),
    ).withColumn("cut", cut("text", "low", "high"))

    text = F.col("text")
    marked = text.contains(PREFIX_MARK) | text.contains(SUFFIX_MARK) | text.contains(MIDDLE_MARK)
    form = (
        F.when((text == "") | marked | (F.col("drawn_form") % 100 >= percent), "plain")
        .when(F.col("drawn_order") % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    prefix_end, middle_end = F.col("cut.prefix_end").cast("int"), F.col("cut.middle_end").cast("int")
    prefix = F.concat(F.lit(PREFIX_MARK), F.substring(text, F.lit(1), prefix_end))
    middle = F.concat(F.lit(MIDDLE_MARK), F.substring(text, prefix_end + 1, middle_end - prefix_end))
    suffix = F.concat(F.lit(SUFFIX_MARK), F.substring(text, middle_end + 1, F.length(text)))
    rewritten = F.col("form") != "plain"
    return drawn.withColumn("form", form).select(
        "doc_id",
        "cut.n",
        "form",
        F.when(rewritten, F.col("cut.prefix_end")).alias("prefix_chars"),
        F.when(rewritten, F.col("cut.middle_end") - F.col("cut.prefix_end")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(text)
        .alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The document that ``output`` was made from."""

    def after(mark: str) -> Column:
        """What stands between ``mark`` and the next mark."""
        rest = F.split_part(output, F.lit(mark), F.lit(2))
        for other in (PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK):
            rest = F.split_part(rest, F.lit(other), F.lit(1))
        return rest

    parts = F.concat(after(PREFIX_MARK), after(MIDDLE_MARK), after(SUFFIX_MARK))
    return F.when(form == "plain", output).otherwise(parts)
