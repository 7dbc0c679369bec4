"""Score texts with an n-gram language model learned from the corpus by deleted interpolation.

The probability of a word after another is a mix of its relative frequency after that word,
its relative frequency anywhere, and an equal share for every known word. The mixture weights
depend on how often the preceding word was seen; expectation-maximisation finds them on part of
the learning documents whose own counts are deleted from the frequencies meanwhile.

Counting and look-up share one exchange. Documents are first encoded in blocks of about a
million tokens. Every block asks for the counts of its distinct words and word pairs; questions
are grouped by key range, where the counts of all blocks are added up and sent back. Each
block asks for a key once, so a frequent word is no more work than a rare one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvekeeper.llm.text import stored

BLOCK_TOKENS = 1_000_000
# Keys that one task adds up at a time, on average.
KEYS_PER_RANGE = 2_000_000
# Ends every text; white space is never part of a word.
END = b"\n"
# One of this many learning documents helps to find the mixture weights.
TUNING_SHARE = 10
# Contexts are told apart by the binary logarithm of their frequency, up to this one.
CONTEXT_BUCKETS = 24
# Probabilities are rounded to this part of a binary order of magnitude when they are tallied.
STEPS_PER_OCTAVE = 8

BLOCKS = "block string, role string, ids array<string>, lengths array<int>, tokens binary, words binary, n_tokens long"
QUESTIONS = "block string, role string, size int, key_range long, keys binary, counts binary"
ANSWERS = "block string, size int, key_range long, counts binary, deleted binary, n_distinct long"
TALLY = "bucket int, pair_step int, word_step int, events long"
SCORES = "id string, n_tokens long, n_known long, base_score double, score double"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, all first bytes before all second ones and so on."""
    planes = values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def pack_keys(ascending: np.ndarray) -> bytes:
    """Sorted keys by their differences, which take fewer bytes."""
    return pack(np.diff(ascending, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


class Block:
    """Documents of one role, encoded as positions in the block's own list of words."""

    def __init__(self, role: str):
        self.role = role
        self.ids: list[str | None] = []
        self.lengths: list[int] = []
        self.tokens: list[np.ndarray] = []
        self.places: dict[bytes, int] = {}
        self.size = 0

    def add(self, doc_id: str | None, text: str | None) -> None:
        words = (text or "").encode("utf-8", "replace").lower().split()
        words.append(END)
        places = self.places
        self.tokens.append(np.fromiter((places.setdefault(w, len(places)) for w in words), np.int64, len(words)))
        self.ids.append(doc_id)
        self.lengths.append(len(words))
        self.size += len(words)

    def row(self) -> pd.DataFrame:
        """The block as one row, its words sorted by hash."""
        hashes = np.fromiter((xxhash.xxh64_intdigest(word) for word in self.places), np.uint64, len(self.places))
        order = np.argsort(hashes)
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        tokens = pack(rank[np.concatenate(self.tokens)])
        fields = [uuid.uuid4().hex, self.role, self.ids, self.lengths, tokens, pack_keys(hashes[order]), self.size]
        return pd.DataFrame([fields], columns=[field.split()[0] for field in BLOCKS.split(", ")])


def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Encode documents (``id``, ``text``, ``role``) in blocks."""
    open_blocks: dict[str, Block] = {}
    for batch in batches:
        for doc_id, text, role in zip(batch["id"], batch["text"], batch["role"], strict=True):
            block = open_blocks.setdefault(role, Block(role))
            block.add(doc_id, text)
            if block.size >= BLOCK_TOKENS:
                yield open_blocks.pop(role).row()
    for block in open_blocks.values():
        yield block.row()


def decode(tokens: bytes, words: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a block, the position of every token in them, and that of the token before
    it; the first token of a document comes after an end."""
    hashes, current = unpack_keys(words), unpack(tokens).astype(np.int64)
    before = np.roll(current, 1)
    before[np.concatenate([[0], np.cumsum(lengths)[:-1]])] = current[-1]
    return hashes, current, before


def pair_keys(hashes: np.ndarray, current: np.ndarray, before: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0x9E3779B97F4A7C15))[before] ^ hashes[current]


def ask(batches: Iterator[pd.DataFrame], range_bits: int) -> Iterator[pd.DataFrame]:
    """One question per block, n-gram size and key range, with the block's own counts."""
    for batch in batches:
        for row in batch.itertuples():
            hashes, current, before = decode(row.tokens, row.words, np.array(row.lengths))
            pairs, pair_counts = np.unique(pair_keys(hashes, current, before), return_counts=True)
            questions = []
            for size, keys, counts in ((1, hashes, np.bincount(current, minlength=len(hashes))), (2, pairs, pair_counts)):
                ranges = (keys >> np.uint64(64 - range_bits)).astype(np.int64)
                starts = np.flatnonzero(np.diff(ranges, prepend=-1))
                for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
                    packed = pack_keys(keys[start:end]), pack(counts[start:end])
                    questions.append((row.block, row.role, size, ranges[start], *packed))
            yield pd.DataFrame(questions, columns=[field.split()[0] for field in QUESTIONS.split(", ")])


def answer(questions: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of all blocks in one key range and give each block those it asked for.

    ``counts`` are those of all learning documents, ``deleted`` those of the tuning documents
    among them. ``n_distinct``, the learned keys of the range, stands in one of the rows.
    """
    keys = [unpack_keys(data) for data in questions["keys"]]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    own = np.concatenate([unpack(data) for data in questions["counts"]]).astype(np.float64)
    role = np.repeat(questions["role"].to_numpy(), [len(k) for k in keys])
    learned = np.bincount(place, own * (role != "test"), len(distinct)).astype(np.uint64)
    tuning = np.bincount(place, own * (role == "tune"), len(distinct)).astype(np.uint64)
    ends = np.cumsum([len(k) for k in keys])
    parts = np.split(place, ends[:-1])
    return pd.DataFrame(
        {
            "block": questions["block"],
            "size": questions["size"],
            "key_range": questions["key_range"],
            "counts": [pack(learned[part]) for part in parts],
            "deleted": [pack(tuning[part]) for part in parts],
            "n_distinct": [int((learned > 0).sum())] + [0] * (len(parts) - 1),
        }
    )


def looked_up(block: pd.Series, answers: pd.DataFrame, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token of a block: counts of its word, of the word before it, and of the pair."""
    hashes, current, before = decode(block["tokens"], block["words"], np.array(block["lengths"]))
    _, pair = np.unique(pair_keys(hashes, current, before), return_inverse=True)
    answers = answers.sort_values("key_range")
    words, pairs = (
        np.concatenate([unpack(data) for data in answers.loc[answers["size"] == size, column]]).astype(np.int64)
        for size in (1, 2)
    )
    return words[current], words[before], pairs[pair]


def context_bucket(count: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else 1 and the binary logarithm of its frequency."""
    return np.where(count > 0, np.minimum(np.log2(np.maximum(count, 1)).astype(int) + 1, CONTEXT_BUCKETS - 1), 0)


def tally(block: pd.DataFrame, answers: pd.DataFrame, learned_tokens: int) -> pd.DataFrame:
    """How often each context bucket meets each pair of frequencies in a tuning block."""
    everything, deleted = (looked_up(block.iloc[0], answers, column) for column in ("counts", "deleted"))
    word, context, pair = (a - b for a, b in zip(everything, deleted, strict=True))
    with np.errstate(divide="ignore"):
        steps = [
            np.where(p > 0, np.round(-np.log2(np.maximum(p, 1e-300)) * STEPS_PER_OCTAVE), -1).astype(int)
            for p in (pair / np.maximum(context, 1), word / max(learned_tokens, 1))
        ]
    events = pd.DataFrame({"bucket": context_bucket(context), "pair_step": steps[0], "word_step": steps[1]})
    return events.value_counts().reset_index(name="events")


def mixture_weights(events: pd.DataFrame, n_words: int, rounds: int = 60) -> np.ndarray:
    """Weights of pair, word and equal share per context bucket, by expectation-maximisation.

    Each part keeps a small weight, so that no word is impossible. Buckets without any event get
    the weights of all events together.
    """

    def fit(chosen: pd.DataFrame) -> np.ndarray:
        parts = np.column_stack(
            [
                *(np.where(chosen[s] >= 0, 2.0 ** (-chosen[s] / STEPS_PER_OCTAVE), 0) for s in ("pair_step", "word_step")),
                np.full(len(chosen), 1 / (n_words + 1)),
            ]
        )
        weights = np.full(3, 1 / 3)
        for _ in range(rounds):
            shares = parts * weights
            shares /= shares.sum(axis=1, keepdims=True)
            weights = shares.T @ chosen["events"].to_numpy(dtype=float) + 1e-3
            weights /= weights.sum()
        return weights

    overall = fit(events) if len(events) else np.full(3, 1 / 3)
    by_bucket = {bucket: fit(chosen) for bucket, chosen in events.groupby("bucket")}
    return np.array([by_bucket.get(bucket, overall) for bucket in range(CONTEXT_BUCKETS)])


def score_block(
    block: pd.DataFrame, answers: pd.DataFrame, weights: np.ndarray, learned_tokens: int, n_words: int
) -> pd.DataFrame:
    """Base score and model score of every document of a block."""
    row = block.iloc[0]
    word, context, pair = looked_up(row, answers, "counts")
    starts = np.concatenate([[0], np.cumsum(row["lengths"])[:-1]])
    base = np.log10((word + 1) / (learned_tokens + n_words + 1))
    mix = weights[context_bucket(context)]
    chance = (
        mix[:, 0] * pair / np.maximum(context, 1) + mix[:, 1] * word / max(learned_tokens, 1) + mix[:, 2] / (n_words + 1)
    )
    return pd.DataFrame(
        {
            "id": row["ids"],
            "n_tokens": row["lengths"],
            "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(np.log10(chance), starts),
        }
    )


def score_texts(docs: DataFrame, held_out: Column, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from all documents but those ``held_out``, and score every document.

    Returns one row per input row: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    seen in learning), ``train_tokens``, ``base_score`` (log10 probability by add-one word
    frequencies) and ``score`` (that of the model). A NULL or empty text is one end. With nothing
    to learn from, all words are equally unlikely. An empty input gives no rows.
    """
    text = docs[text_col]
    tuning = F.pmod(F.xxhash64(F.lit("tuning"), text), F.lit(TUNING_SHARE)) == 0
    role = F.when(held_out, "test").when(tuning, "tune").otherwise("train")
    rows = docs.select(docs[id_col].cast("string").alias("id"), text.alias("text"), role.alias("role"))
    blocks = stored(rows.mapInPandas(encode, BLOCKS), "token-blocks")
    sums = {row["role"]: row["n"] for row in blocks.groupBy("role").agg(F.sum("n_tokens").alias("n")).collect()}
    tuning_tokens = sums.get("tune", 0)
    learned_tokens = sums.get("train", 0) + tuning_tokens

    range_bits = max(1, int(np.ceil(np.log2(max(2, sum(sums.values()) / KEYS_PER_RANGE)))))
    questions = blocks.select("block", "role", "lengths", "tokens", "words").mapInPandas(
        lambda batches: ask(batches, range_bits), QUESTIONS
    )
    answers = stored(questions.groupBy("size", "key_range").applyInPandas(answer, ANSWERS), "token-counts")
    n_words = answers.where("size = 1").agg(F.coalesce(F.sum("n_distinct"), F.lit(0))).first()[0]

    def with_answers(chosen: DataFrame, use, schema: str) -> DataFrame:
        return chosen.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(use, schema)

    def tally_block(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if block.empty:
            return pd.DataFrame({"bucket": [], "pair_step": [], "word_step": [], "events": []}, dtype="int64")
        return tally(block, found, learned_tokens - tuning_tokens)

    tallied = with_answers(blocks.where("role = 'tune'"), tally_block, TALLY)
    events = tallied.groupBy("bucket", "pair_step", "word_step").agg(F.sum("events").alias("events")).toPandas()
    weights = mixture_weights(events, n_words)

    def score(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        return score_block(block, found, weights, learned_tokens, n_words)

    return with_answers(blocks, score, SCORES).select(
        F.col("id").cast(docs.schema[id_col].dataType).alias("doc_id"),
        "n_tokens",
        "n_known",
        F.lit(learned_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
