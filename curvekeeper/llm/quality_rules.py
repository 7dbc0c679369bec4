"""Judge documents by how their make-up differs from that of their language.

The shares of character classes and of very common words are measured for every document
and, summed over all documents of a language, for each language. A document is kept if both
histograms are within a Jensen-Shannon distance of those of some language. Short documents
say too little for that, so each histogram is judged only above a minimum length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvekeeper.llm.text import stored

# The most common words of each language; their shares are measured in the corpus itself.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on are as with be at by this have from or",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par au avec sur pas",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como",
}
WORDS = sorted({word.encode() for words in COMMON_WORDS.values() for word in words.split()})

# Character classes by first byte of a character; later bytes of a character do not count.
CLASS_NAMES = ["lower", "upper", "digit", "space", "stop", "symbol", "other"]
SYMBOLS = "#*$%&|<>"

MIN_CHARS = 200
MIN_WORDS = 50
MAX_CLASS_DISTANCE = 0.27
MAX_WORD_DISTANCE = 0.34

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "classes array<double>, words array<double>"
)


def _class_of(byte: int) -> int:
    char = chr(byte)
    if byte >= 0x80:
        return 6 if byte >= 0xC0 else -1
    tests = [char.islower(), char.isupper(), char.isdigit(), char.isspace(), char in ".,;:!?'\"()-"]
    return tests.index(True) if True in tests else 5


CLASS_MATRIX = np.array([[_class_of(byte) == k for k in range(len(CLASS_NAMES))] for byte in range(256)], dtype=float)


def repeated_words(words: list[bytes], length: int = 3) -> int:
    """Words inside any window of ``length`` words that occurs more than once in the text."""
    windows = list(zip(*(words[i:] for i in range(length)), strict=False))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    total = end = 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            total += start + length - max(start, end)
            end = start + length
    return total


def measure(text: str | None) -> tuple:
    """Counts and histograms of one text; see ``MEASURES``."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    classes = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) @ CLASS_MATRIX
    times = Counter(raw.lower().split())
    common = [float(times[word]) for word in WORDS]
    word_bytes = b"".join(words)
    return (
        len(words),
        len(word_bytes.decode("utf-8", "replace")),
        sum(raw.count(symbol.encode()) for symbol in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        classes.tolist(),
        [*common, len(words) - sum(common)],
    )


def distances(histograms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, from 0 to 1, of each histogram (row) from each reference."""

    def shares(values: np.ndarray) -> np.ndarray:
        return values / np.maximum(values.sum(axis=1, keepdims=True), 1e-300)

    def entropy(values: np.ndarray) -> np.ndarray:
        return -(values * np.log2(np.maximum(values, 1e-300))).sum(axis=-1)

    p, q = shares(histograms), shares(references)
    middle = (p[:, None] + q[None]) / 2
    divergence = entropy(middle) - (entropy(p)[:, None] + entropy(q)[None]) / 2
    return np.sqrt(np.clip(divergence, 0, 1))


def language_references(measures: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Histograms of each language, summed over all its documents: one row per language.

    ``measures`` has ``lang`` and the histograms ``classes`` and ``words`` of every document.
    """

    def total(name: str, length: int):
        return F.array(*[F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0.0)) for i in range(length)]).alias(name)

    sums = measures.where("lang is not null").groupBy("lang")
    rows = sums.agg(total("classes", len(CLASS_NAMES)), total("words", len(WORDS) + 1)).collect()
    return {row["lang"]: (row["classes"], row["words"]) for row in rows}


def nearest_language(
    classes: pd.Series, words: pd.Series, references: dict[str, tuple[list[float], list[float]]]
) -> pd.DataFrame:
    """The language that each document is closest to by both histograms, and the distances."""
    names = sorted(references)
    by_class = distances(np.stack(classes), np.array([references[name][0] for name in names]))
    by_word = distances(np.stack(words), np.array([references[name][1] for name in names]))
    best = (by_class / MAX_CLASS_DISTANCE + by_word / MAX_WORD_DISTANCE).argmin(axis=1)
    row = np.arange(len(best))
    return pd.DataFrame(
        {"nearest": [names[i] for i in best], "class_distance": by_class[row, best], "word_distance": by_word[row, best]}
    )


def judge_quality(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_class_distance: float = MAX_CLASS_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
) -> DataFrame:
    """Counts of each document and whether its make-up is that of ordinary text.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, the ``nearest`` language with ``class_distance`` and
    ``word_distance``, and ``typical``. A text below ``MIN_CHARS`` characters or ``MIN_WORDS`` words
    is not judged by the histogram in question; NULL and empty texts count as typical. Without
    any document of a known language there is no reference and everything is typical.
    """
    columns = [field.split()[0] for field in MEASURES.split(", ")]
    gauge = F.pandas_udf(lambda texts: pd.DataFrame([measure(text) for text in texts], columns=columns), MEASURES)
    measures = stored(
        docs.select(docs[id_col].alias("doc_id"), docs[lang_col].alias("lang"), gauge(docs[text_col]).alias("m"))
        .select("doc_id", "lang", "m.*"),
        "text-measures",
    )
    counts = ["doc_id", *columns[:5]]
    references = language_references(measures)
    if not references:
        return measures.select(
            *counts,
            F.lit(None).cast("string").alias("nearest"),
            F.lit(None).cast("double").alias("class_distance"),
            F.lit(None).cast("double").alias("word_distance"),
            F.lit(True).alias("typical"),
        )
    compare = F.pandas_udf(
        lambda classes, words: nearest_language(classes, words, references),
        "nearest string, class_distance double, word_distance double",
    )
    characters = F.aggregate("classes", F.lit(0.0), lambda total, n: total + n)
    return measures.select(*counts, characters.alias("chars"), compare("classes", "words").alias("d")).select(
        *counts,
        "d.*",
        (
            ((F.col("chars") < MIN_CHARS) | (F.col("d.class_distance") <= max_class_distance))
            & ((F.col("n_words") < MIN_WORDS) | (F.col("d.word_distance") <= max_word_distance))
        ).alias("typical"),
    )
