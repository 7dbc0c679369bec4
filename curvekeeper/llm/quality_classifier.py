"""Score text quality by how well good and bad examples help to compress it.

Two zstandard dictionaries are built, one from texts labelled good and one from texts
labelled bad. A text that is like the good examples gets smaller with the good dictionary. The
difference of both sizes in proportion to their sum becomes a probability by a logistic
curve, which is fitted on labelled texts that went into neither dictionary.

Texts are compressed in outline: every run of letters of one case becomes a single letter, so
that what counts is how a text is written and not what it is about or in which language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvekeeper.llm.sampling import sample_per_class

# Outlines are compressed in pieces, so that the dictionary counts for all of a long text.
PIECE_BYTES = 1024
DICTIONARY_BYTES = 112_640
LEVEL = 12

# Bytes of an outline: small letters, capitals (also accented ones of Western Europe, after
# their lead byte C3 is left out), digits, and everything else as it is.
_LEAD = b"\xc3"
_FORMS = bytes(
    97 if 97 <= b <= 122 or b >= 0xA0 else 65 if 65 <= b <= 90 or 0x80 <= b < 0xA0 else 48 if 48 <= b <= 57 else b
    for b in range(256)
)


def outline(text: str | None) -> bytes:
    """``text`` with every run of small letters as ``a`` and every run of capitals as ``A``."""
    forms = (text or "").encode("utf-8", "replace").translate(_FORMS, _LEAD)
    return re.sub(rb"A+", b"A", re.sub(rb"a+", b"a", forms))


@dataclass
class CompressionClassifier:
    """Dictionaries of both classes and the curve ``1 / (1 + exp(-(slope * x + offset)))``."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def differences(self, texts: list[str | None]) -> np.ndarray:
        """``(bad size - good size) / (bad size + good size)`` of each text, 0 for empty ones."""
        good, bad = (
            zstandard.ZstdCompressor(
                level=LEVEL,
                dict_data=zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                write_content_size=False,
                write_dict_id=False,
            )
            for data in (self.good, self.bad)
        )
        values = np.zeros(len(texts))
        for i, text in enumerate(texts):
            raw = outline(text)
            pieces = [raw[start : start + PIECE_BYTES] for start in range(0, len(raw), PIECE_BYTES)]
            as_good = sum(len(good.compress(piece)) for piece in pieces)
            as_bad = sum(len(bad.compress(piece)) for piece in pieces)
            values[i] = (as_bad - as_good) / max(1, as_bad + as_good)
        return values

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.offset, -30, 30)))

    def calibrate(self, texts: list[str], labels: np.ndarray, rounds: int = 50) -> None:
        """Fit the curve by Newton's method; a small penalty keeps separable data finite."""
        scale = 100.0  # differences are hundredths; this keeps both unknowns of like size
        x = np.column_stack([self.differences(texts) * scale, np.ones(len(texts))])
        unknowns = np.zeros(2)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.clip(x @ unknowns, -30, 30)))
            slope = x.T @ (p - labels) + 1e-2 * unknowns
            curvature = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
            unknowns -= np.linalg.solve(curvature, slope)
        self.slope, self.offset = float(unknowns[0] * scale), float(unknowns[1])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    per_class: int = 1500,
    example_chars: int = 4000,
) -> CompressionClassifier | None:
    """Train on about ``per_class`` labelled texts of each class (1 good, 0 bad).

    Up to ``example_chars`` characters are taken of each example, from a random place. Returns
    None unless there are examples of both classes.
    """
    known = labels.where(labels[label_col].isin(0, 1)).select(
        labels[id_col].alias("label_id"), labels[label_col].alias("label")
    )
    chosen = sample_per_class(known.distinct(), "label", F.col("label_id"), per_class)
    text = docs[text_col]
    place = F.pmod(F.xxhash64(F.lit("place"), text), F.greatest(F.length(text) - example_chars, F.lit(1)))
    examples = (
        docs.where(F.length(text) > 0)
        .select(docs[id_col].alias("label_id"), F.substring(text, place.cast("int") + 1, F.lit(example_chars)).alias("text"))
        .join(F.broadcast(chosen), "label_id")  # at most about per_class ids of each class
        .select("label", "text")
    )
    rows = sorted((row["label"], row["text"]) for row in examples.collect())
    np.random.default_rng(5).shuffle(rows)
    by_class = {label: [text for given, text in rows if int(given) == label] for label in (0, 1)}
    if min(map(len, by_class.values())) < 2:
        return None
    dictionaries = {}
    for label, texts in by_class.items():
        share = max(200, 2 * DICTIONARY_BYTES // len(texts))
        dictionaries[label] = b"\n".join(outline(text)[:share] for text in texts[::2])[-DICTIONARY_BYTES:]
    model = CompressionClassifier(good=dictionaries[1], bad=dictionaries[0])
    rest = [(text, label) for label, texts in by_class.items() for text in texts[1::2]]
    model.calibrate([text for text, _ in rest], np.array([label for _, label in rest]))
    return model


def quality_score(text: Column, model: CompressionClassifier | None) -> Column:
    """Probability that ``text`` is good; 0.5 for every text if there is no model.

    NULL and empty texts get the score of a text that neither dictionary favours.
    """
    if model is None:
        return F.lit(0.5)
    return F.pandas_udf(lambda texts: pd.Series(model.scores(texts.tolist())), "double")(text)
