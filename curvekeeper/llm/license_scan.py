"""Recognise licence texts by templates with optional and replaceable regions.

A template is the licence's wording with marked regions: ``[[ ... ]]`` may be left out and
``<<n>>`` stands for up to ``n`` words of any kind, such as the holder's name. Each template
is compiled to an automaton over words. It accepts a place in a text only if all mandatory
words stand there exactly and in order.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence, with the label each of them stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_PERMISSION_TO_USE = (
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted"
)
_BSD_START = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met [[1]] redistributions of source code must retain the above copyright notice this "
    "list of conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the above "
    "copyright notice this list of conditions and the following disclaimer in the documentation and or other "
    "materials provided with the distribution"
)

# Wording of public licences and of the notices that grant them.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "cc-by-4.0": "licensed under [[a]] [[the]] [[creative commons]] cc by 4 0 [[international]]",
    "cc-by-nc-4.0": "licensed under [[a]] [[the]] [[creative commons]] cc by nc 4 0 [[international]]",
    "cc-by-sa-4.0": "licensed under [[a]] [[the]] [[creative commons]] cc by sa 4 0 [[international]]",
    "gpl-2.0": "licensed under the gnu general public license [[as published by the free software foundation]] "
    "[[either]] version 2",
    "gpl-3.0": "licensed under the gnu general public license [[as published by the free software foundation]] "
    "[[either]] version 3",
    "mit-notice": "released under the [[terms of the]] mit license",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including without "
    "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
    "and to permit persons to whom the software is furnished to do so subject to the following conditions the above "
    "copyright notice and this permission notice [[including the next paragraph]] shall be included in all copies or "
    "substantial portions of the software",
    "isc": f"{_PERMISSION_TO_USE} provided that the above copyright notice and this permission notice appear in all "
    "copies",
    "0bsd": f"{_PERMISSION_TO_USE} the software is provided as is and <<4>> disclaims all warranties",
    "bsd-2-clause": f"{_BSD_START} this software is provided by <<12>> as is",
    "bsd-3-clause": f"{_BSD_START} [[3]] neither the name of <<12>> nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission",
}

# Notices at the head of source files, under the labels of the templates above. The version stands
# after the licence's name, before or after its publisher, or ahead of the name.
_GPL_TERMS = "under the terms [[and conditions]] of"
_GPL_NAME = "the gnu general public license"
_GPL_PUBLISHER = "as published by the free software foundation"
NOTICES = [
    (f"gpl-{version}.0", notice)
    for version in (2, 3)
    for notice in (
        f"{_GPL_TERMS} {_GPL_NAME} [[{_GPL_PUBLISHER}]] [[either]] version {version}",
        f"{_GPL_TERMS} [[either]] version {version} of {_GPL_NAME}",
    )
]

_TO_WORDS = bytes(
    ord(chr(b).lower()) if chr(b).isascii() and chr(b).isalnum() else b if b >= 0x80 else 0x20 for b in range(256)
)

FINDINGS = "n_words: long, phrases: array<struct<label: string, word: long>>, templates: array<struct<label: string, word: long>>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


class TemplateAutomaton:
    """A template as numbered states; ``steps[state]`` maps a word to the next states.

    ``skips`` holds the moves that read nothing, past an optional region; ``anything`` the
    states that go on with any word.
    """

    def __init__(self, template: str):
        self.steps: list[dict[bytes, int]] = [{}]
        self.skips: dict[int, set[int]] = {}
        self.anything: dict[int, int] = {}
        opened: list[int] = []
        for token in re.findall(r"\[\[|\]\]|<<\d+>>|[^\s\[\]<>]+", template):
            here = len(self.steps) - 1
            if token == "[[":
                opened.append(here)
            elif token == "]]":
                self.skips.setdefault(opened.pop(), set()).add(here)
            elif token.startswith("<<"):
                size = int(token[2:-2])
                for state in range(here, here + size):
                    self.anything[state] = state + 1
                    self.skips.setdefault(state, set()).add(here + size)
                    self.steps.append({})
            else:
                self.steps[here][token.encode()] = here + 1
                self.steps.append({})
        self.accepting = len(self.steps) - 1
        self.first_words = {word for state in self._spread({0}) for word in self.steps[state]}

    def _spread(self, states: set[int]) -> set[int]:
        waiting, reached = list(states), set(states)
        while waiting:
            for state in self.skips.get(waiting.pop(), ()):
                if state not in reached:
                    reached.add(state)
                    waiting.append(state)
        return reached

    def accepts(self, words: list[bytes], start: int) -> bool:
        """Whether the template's wording stands at ``start``."""
        states = self._spread({0})
        for word in words[start:start + len(self.steps)]:
            moved = {self.steps[state][word] for state in states if word in self.steps[state]}
            moved |= {self.anything[state] for state in states if state in self.anything}
            states = self._spread(moved)
            if self.accepting in states:
                return True
            if not states:
                return False
        return False


AUTOMATA = [(label, TemplateAutomaton(template)) for label, template in [*TEMPLATES.items(), *NOTICES]]
_STARTS: dict[bytes, list[tuple[str, TemplateAutomaton]]] = {}
for _label, _automaton in AUTOMATA:
    for _word in _automaton.first_words:
        _STARTS.setdefault(_word, []).append((_label, _automaton))

# Every template holds one of these words, so other texts need no search.
HINTS = (b"licensed", b"license", b"hereby", b"redistribution")


def find_licenses(text: str | None) -> tuple:
    """Number of words, places of the phrases, and places of the accepted templates."""
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    phrases = []
    for phrase, label in PHRASES.items():
        wanted = b" " + phrase.encode() + b" "
        place, word, counted = joined.find(wanted), 0, 0
        while place >= 0:
            word += joined.count(b" ", counted, place)
            counted = place
            phrases.append((label, word))
            place = joined.find(wanted, place + 1)
    templates = []
    if any(hint in joined for hint in HINTS):
        for start, word in enumerate(words):
            for label, automaton in _STARTS.get(word, ()):
                if automaton.accepts(words, start):
                    templates.append((label, start))
    return len(words), sorted(phrases, key=lambda found: found[1]), templates


def scan_licenses(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named or granted in each document.

    Returns one row per input row: ``doc_id``, ``n_words``, ``phrases`` (label and first word of
    each phrase that names a licence) and ``templates`` (label and first word of each accepted
    licence text or notice). NULL and empty texts have no words and no findings.
    """
    columns = ["n_words", "phrases", "templates"]
    find = F.pandas_udf(lambda texts: pd.DataFrame([find_licenses(t) for t in texts], columns=columns), FINDINGS)
    return docs.select(docs[id_col].alias("doc_id"), find(docs[text_col]).alias("found")).select("doc_id", "found.*")
