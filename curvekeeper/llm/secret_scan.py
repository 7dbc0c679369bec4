"""Find credentials in text: known forms by pattern, unknown ones by their randomness.

Strings that could be a key are slid over with a window; the Shannon entropy of the
characters in it is kept up to date by counts as one character enters and one leaves. A
string whose best window reaches the threshold of its character class is reported, unless
it is on the allow-list of things that look random but are no secret.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Known forms: kind, pattern, the group whose length counts, and its least length.
KNOWN_FORMS = [
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]
# What a text must contain for a known form to occur in it; hex and candidates need a long run.
ASSIGN_HINTS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

WINDOW = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
# Character classes of candidates with the bits per character that their window must reach.
# A window of 20 has at most 4.32 bits; random hex has 3.3 on average, base32 3.8, small letters
# with digits 3.8, and base64 4.1.
CLASSES = [
    ("entropy_hex", re.compile(r"(?=.*[0-9])(?=.*[a-fA-F])[0-9a-fA-F]+"), 3.0),
    ("entropy_base64", re.compile(r"(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_=-]+"), 3.7),
    ("entropy_lower", re.compile(r"(?=.*[0-9])(?=.*[a-z])[a-z0-9]+=*"), 3.5),
    ("entropy_upper", re.compile(r"(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+=*"), 3.4),
]
# What stands before the value in "name=value"; the "=" that pad a value at its end are no part of it.
NAME = re.compile(r".*=(?=[^=])")
# Not secrets: UUIDs, paths, digests that name their algorithm, and documented example keys.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
    r"|(?:/?[A-Za-z_]+/)+[A-Za-z_]*"
    r"|sha(?:1|256|512)-[A-Za-z0-9+/=]+"
    r"|.*EXAMPLE.*"
)

_HEX_RUN = bytes(49 if chr(b) in "0123456789abcdef" else 48 for b in range(256))
_CANDIDATE_RUN = bytes(49 if CANDIDATE.fullmatch(chr(b) * WINDOW) else 48 for b in range(256))

SPANS = "array<struct<kind: string, start: int, end: int>>"


def peak_entropy(value: str, window: int = WINDOW) -> float:
    """The greatest Shannon entropy, in bits per character, of any ``window`` characters."""
    gain = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    weighted = best = 0.0  # weighted: sum of n * log2(n) over the counts in the window
    for place, char in enumerate(value):
        n = counts.get(char, 0)
        weighted += gain[n + 1] - gain[n]
        counts[char] = n + 1
        if place >= window:
            left = value[place - window]
            n = counts[left]
            weighted += gain[n - 1] - gain[n]
            counts[left] = n - 1
        if place >= window - 1:
            best = max(best, math.log2(window) - weighted / window)
    return best


def random_part(candidate: str) -> tuple[int, int] | None:
    """``(rank, start)``: the character class in which ``candidate`` is random, and where it starts to be.

    The value after a ``name=`` is measured by itself, and with its name only if it is not random alone.
    """
    name = NAME.match(candidate)
    for start in (name.end(), 0) if name else (0,):
        value = candidate[start:]
        if ALLOWED.fullmatch(value):
            return None
        for rank, (_, form, bits) in enumerate(CLASSES):
            if form.fullmatch(value) and peak_entropy(value) >= bits:
                return rank, start
    return None


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all findings, by start and then by kind as listed above."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    lowered = raw.lower()
    present = {
        "assign": any(hint in lowered for hint in ASSIGN_HINTS),
        "access": b"AKIA" in raw,
        "hex": b"1" * 24 in raw.translate(_HEX_RUN),
    }
    found = [
        (rank, kind, match.start(), match.end())
        for rank, (kind, pattern, group, least) in enumerate(KNOWN_FORMS)
        if present[kind]
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]
    if b"1" * WINDOW in raw.translate(_CANDIDATE_RUN):
        for match in CANDIDATE.finditer(text):
            if part := random_part(match[0]):
                rank, start = part
                found.append((len(KNOWN_FORMS) + rank, CLASSES[rank][0], match.start() + start, match.end()))
    return [(kind, start, end) for _, kind, start, end in sorted(found, key=lambda f: (f[2], f[0]))]


def scan_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of every row: kind, start and exclusive end of each finding, in
    characters. NULL and empty texts have no spans; an empty input gives no rows."""
    find = F.pandas_udf(lambda texts: pd.Series([find_secrets(text) for text in texts]), SPANS)
    return docs.select(docs[id_col].alias("doc_id"), find(docs[text_col]).alias("spans"))
