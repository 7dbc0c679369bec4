"""The same results by short plain-Python loops, to compare the jobs with."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import xxhash

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
TOKENS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def in_fold(doc_id, folds, chosen):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == chosen


def secrets(text):
    text, found = text or "", []
    key = r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD])|(?:[pP][aA][sS][sS][wW][dD])|(?:[sS][eE][cC][rR][eE][tT])|""" \
        r"""(?:[tT][oO][kK][eE][nN])|(?:[aA][pP][iI]_?[kK][eE][yY]))"""
    for m in re.finditer(key + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, "assign", m.end()))
    for m in re.finditer(r"AKIA[A-Z0-9]+", text):
        if len(m[0]) >= 20:
            found.append((m.start(), 1, "access", m.end()))
    for m in re.finditer(r"[0-9a-f]+", text):
        if len(m[0]) >= 24:
            found.append((m.start(), 2, "hex", m.end()))
    counts = Counter(kind for _, _, kind, _ in found)
    joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
    return counts["assign"], counts["access"], counts["hex"], sha(joined)


def quality(text):
    text = text or ""
    words = SPACED.findall(text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if SPACED.search(line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    hit = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 50 or 100 * len(hit) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, repeated, len(hit), failed


def without_common_lines(texts, least):
    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    documents = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")} if k)
    results = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if documents[key(line)] < least]
        results.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return results


def passages(texts, items, window=10):
    where = defaultdict(set)
    for item, text in items:
        words = TOKENS.findall(lower(text))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            where[tuple(words[i : i + size])].add(str(item))
    sizes = {len(w) for w in where}
    for text in texts:
        words, hit, found = TOKENS.findall(lower(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (piece := tuple(words[i : i + size])) in where:
                    hit |= set(range(i, i + size))
                    found |= where[piece]
        yield len(words), len(hit), sorted(found)


def base_scores(rows, folds, chosen):
    def tokens(text):
        return [*SPACED.findall(lower(text)), None]

    counts = Counter(t for doc_id, text in rows if not in_fold(doc_id, folds, chosen) for t in tokens(text))
    total = sum(counts.values())
    for _, text in rows:
        mine = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in mine)
        yield len(mine), sum(counts[t] > 0 for t in mine), total, base


def licenses(text, phrases):
    words, places, labels = TOKENS.findall(lower(text)), [], set()
    for phrase, label in phrases.items():
        parts = phrase.split()
        for i in range(len(words)):
            if words[i : i + len(parts)] == parts:
                places.append(i)
                labels.add(label)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def fingerprint(text, size=4):
    words = SPACED.findall(lower(text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(rows, distance):
    """Smallest id of each connected set, from (id, fingerprint) by comparing all pairs."""
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (rows[i][1] ^ rows[j][1]).bit_count() <= distance:
                root[find(i)] = find(j)
    members = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            members[find(i)].append(doc_id)
    return [min(members[find(i)], default=None) for i in range(len(rows))]


def filled(sizes, weights, epochs):
    """Targets by raising the share per weight in small steps until everything is dealt out."""
    total, low, high = sum(sizes), 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        dealt = sum(min(epochs * s, w * level) for s, w in zip(sizes, weights, strict=True))
        low, high = (level, high) if dealt < total else (low, level)
    return [min(epochs * s, w * high) for s, w in zip(sizes, weights, strict=True)]


def digest(parts):
    return sha("".join(parts))


def rows_above(nodes, fanout=16):
    """All levels of a tree from its leaves to its root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][i : i + fanout]) for i in range(0, len(levels[-1]), fanout)])
    return levels


def path_in(levels, place, fanout=16):
    """The hashes (left, right) beside the way up from the leaf at ``place``."""
    found = []
    for level in levels[:-1]:
        start = place - place % fanout
        found.append((level[start:place], level[place + 1 : start + fanout]))
        place //= fanout
    return found


def manifest(rows):
    """(group, id, leaf, hashes of the proof, subroot, root) of every leaf given as (group, id, leaf)."""
    groups = defaultdict(list)
    for group, doc_id, leaf in sorted(rows, key=lambda r: ((r[0] is not None, (r[0] or "").encode()), (r[1] is not None, r[1] or 0), r[2])):
        groups[group].append((doc_id, leaf))
    trees = {group: rows_above([leaf for _, leaf in members]) for group, members in groups.items()}
    top = rows_above([levels[-1][0] for levels in trees.values()])
    for number, (group, members) in enumerate(groups.items()):
        above = path_in(top, number)
        for place, (doc_id, leaf) in enumerate(members):
            yield group, doc_id, leaf, path_in(trees[group], place) + above, trees[group][-1][0], top[-1][0]


def record(values):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def middle_last(doc_id, text):
    """Form, sizes and text of a document rewritten to have its middle last."""
    text, drawn = text or "", sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    first, middle, last = "<P>" + text[:low], "<M>" + text[low:high], "<S>" + text[high:]
    if h[3] % 100 < 20:
        return len(text), "spm", low, high - low, last + first + middle
    return len(text), "psm", low, high - low, first + last + middle
