"""Identify the language of texts with a small convolutional network over bytes.

Texts are cut into windows of fixed length. Filters of several widths slide over the bytes
of a window, each keeps its strongest answer (max pooling), and a softmax layer turns these
into language probabilities. A text gets the mean over all its windows. The network is trained
with numpy on labelled texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvekeeper.llm.sampling import sample_per_class

WINDOW = 256
WIDTHS = (2, 4, 6)
FILTERS = 16
EMBEDDING = 8

UNDETERMINED = "und"
PREDICTION = "lang_pred string, score double"

# What the network sees: a-z, bytes beyond ASCII, and a space for everything else.
_LETTERS = bytes(ord(chr(b).lower()) if chr(b).isascii() and chr(b).isalpha() else b if b >= 0x80 else 0x20 for b in range(256))


def text_windows(text: str, window: int = WINDOW) -> np.ndarray:
    """All bytes of ``text`` as rows of ``window`` bytes, the last one filled up with spaces."""
    raw = b" " + b" ".join(text.encode("utf-8", "replace").translate(_LETTERS).split()) + b" "
    return np.frombuffer(raw.ljust(-(-len(raw) // window) * window), dtype=np.uint8).reshape(-1, window)


class ByteConvNet:
    """Byte embedding, filters of several widths, max pooling over the window, softmax."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"embedding": random.normal(0, 0.5, (256, EMBEDDING))}
        for width in WIDTHS:
            self.weights[f"filter{width}"] = random.normal(0, (width * EMBEDDING) ** -0.5, (width * EMBEDDING, FILTERS))
        self.weights["output"] = np.zeros((len(WIDTHS) * FILTERS, len(languages)))
        self.weights["bias"] = np.zeros(len(languages))
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 64, rate: float = 0.005) -> None:
        """Minimise the cross-entropy of ``labels`` (positions in ``languages``) with Adam."""
        random = np.random.default_rng(11)
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(windows), batch)
            for name, slope in self._slopes(windows[chosen], labels[chosen]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.999 * square[name] + 0.001 * slope**2
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
                self.weights[name] -= (rate * change).astype(np.float32)

    def _slopes(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients; max pooling passes them only to the place where a filter was strongest."""
        weights, count = self.weights, len(windows)
        embedded = weights["embedding"][windows]
        pooled, patches, bytes_at = [], [], []
        for width in WIDTHS:
            view = np.lib.stride_tricks.sliding_window_view(embedded, width, axis=1).swapaxes(2, 3)
            answers = view.reshape(count, view.shape[1], width * EMBEDDING) @ weights[f"filter{width}"]
            place = answers.argmax(axis=1)
            pooled.append(np.take_along_axis(answers, place[:, None], axis=1)[:, 0])
            at = place[:, :, None] + np.arange(width)
            seen = np.take_along_axis(windows[:, None, :].repeat(FILTERS, axis=1), at, axis=2)
            bytes_at.append(seen)
            patches.append(weights["embedding"][seen].reshape(count, FILTERS, width * EMBEDDING))
        features = np.maximum(np.concatenate(pooled, axis=1), 0)
        error = softmax(features @ weights["output"] + weights["bias"])
        error[np.arange(count), labels] -= 1
        error /= count
        slopes = {"output": features.T @ error, "bias": error.sum(axis=0), "embedding": np.zeros_like(weights["embedding"])}
        back = (error @ weights["output"].T) * (features > 0)
        for k, width in enumerate(WIDTHS):
            part = back[:, k * FILTERS : (k + 1) * FILTERS]
            slopes[f"filter{width}"] = np.einsum("bfp,bf->pf", patches[k], part)
            to_bytes = part[:, :, None] * weights[f"filter{width}"].T[None]
            np.add.at(slopes["embedding"], bytes_at[k].ravel(), to_bytes.reshape(-1, EMBEDDING))
        return slopes

    def pair_tables(self) -> list[list[np.ndarray]]:
        """For each width, what every pair of bytes adds to its filters at each even place."""
        embedding = self.weights["embedding"]
        tables = []
        for width in WIDTHS:
            single = np.einsum("be,wef->wbf", embedding, self.weights[f"filter{width}"].reshape(width, EMBEDDING, FILTERS))
            pairs = single[0::2, :, None] + single[1::2, None, :]
            tables.append([np.ascontiguousarray(pair.reshape(65536, FILTERS)) for pair in pairs])
        return tables

    def probabilities(self, windows: np.ndarray, tables: list[list[np.ndarray]], batch: int = 32) -> np.ndarray:
        """Language probabilities of each window, computed from :meth:`pair_tables`."""
        results = np.empty((len(windows), len(self.languages)))
        for start in range(0, len(windows), batch):
            part = windows[start : start + batch].astype(np.intp)
            pairs = part[:, :-1] * 256 + part[:, 1:]
            pooled = []
            for width, table in zip(WIDTHS, tables, strict=True):
                places = pairs.shape[1] - width + 2
                answers = table[0].take(pairs[:, :places], axis=0)
                for k in range(1, width // 2):
                    answers += table[k].take(pairs[:, 2 * k : 2 * k + places], axis=0)
                pooled.append(answers.max(axis=1))
            features = np.maximum(np.concatenate(pooled, axis=1), 0)
            results[start : start + batch] = softmax(features @ self.weights["output"] + self.weights["bias"])
        return results


def softmax(values: np.ndarray) -> np.ndarray:
    raised = np.exp(values - values.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train_language_model(
    examples: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 1000
) -> ByteConvNet | None:
    """Train on about ``per_language`` texts of each language; None if there is no example.

    One stretch of each chosen text is used, and a third of them are cut short, so that the
    network also learns to judge a few words.
    """
    rows = examples.where(examples[text_col].rlike(r"\p{L}")).select(
        examples[id_col].cast("string").alias("id"), examples[text_col].alias("text"), examples[lang_col].alias("lang")
    )
    place = F.pmod(F.xxhash64(F.lit("place"), "id", "text"), F.greatest(F.length("text") - WINDOW, F.lit(1)))
    stretch = F.substring("text", place.cast("int") + 1, F.lit(WINDOW))
    sample = sample_per_class(rows, "lang", F.struct("id", "text"), per_language)
    chosen = sorted((row["lang"], row["stretch"]) for row in sample.select("lang", stretch.alias("stretch")).collect())
    if not chosen:
        return None
    network = ByteConvNet(sorted({lang for lang, _ in chosen}))
    lengths = np.random.default_rng(3).integers(4, 60, len(chosen))
    texts = [text[: lengths[i]] if i % 3 == 0 else text for i, (_, text) in enumerate(chosen)]
    windows = np.stack([text_windows(text)[0] for text in texts])
    network.train(windows, np.array([network.languages.index(lang) for lang, _ in chosen]))
    return network


def predict_languages(texts: pd.Series, network: ByteConvNet, tables: list[list[np.ndarray]]) -> pd.DataFrame:
    """Most probable language and its mean probability over all windows of each text."""
    names, scores = [], []
    for text in texts:
        if not text:
            names.append(UNDETERMINED)
            scores.append(0.0)
            continue
        mean = network.probabilities(text_windows(text), tables).mean(axis=0)
        names.append(network.languages[int(mean.argmax())])
        scores.append(min(1.0, float(mean.max())))
    return pd.DataFrame({"lang_pred": names, "score": scores})


def language_of(text: Column, network: ByteConvNet | None) -> Column:
    """``lang_pred`` and ``score`` of ``text`` as a struct.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text if there
    is no network for want of examples.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown
    def predict(texts: pd.Series) -> pd.DataFrame:
        return predict_languages(texts, network, network.pair_tables())

    letters = F.when(text.rlike(r"\p{L}"), text)
    found = F.pandas_udf(predict, PREDICTION)(letters)
    return F.when(letters.isNull(), unknown).otherwise(found)
