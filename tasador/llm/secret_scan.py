"""Secrets in texts: known key patterns, and credential values that are costly to guess.

A value next to a credential word is rated by the cheapest way to guess it: dynamic
programming splits it into common words, dates, repeats, keyboard walks and brute-force
characters, whose guesses multiply. Values above a bar are reported as credentials.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.spans import Span, found_spans

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("(?<![0-9a-f])[0-9a-f]{24,}")
#: Words that announce a credential, in English, Spanish, French and German.
CREDENTIAL = re.compile(
    r"(?i:pwd|passphrase|pass|password|passwd|secret|token|api[_-]?key|credential|auth|bearer|private[_-]?key"
    r"|contraseña|clave|mot de passe|passwort|kennwort)"
    r"""["']?\s{0,3}[:=]\s{0,3}["']?([^\s"',;<>]{6,})"""
)
#: Common parts of passwords, the likeliest first.
COMMON_WORDS = (
    "password", "qwerty", "dragon", "monkey", "letmein", "football", "iloveyou", "admin", "welcome", "login",
    "princess", "sunshine", "master", "shadow", "secret", "hello", "freedom", "whatever", "michael", "superman",
    "batman", "trustno", "flower", "summer", "winter", "spring", "autumn", "changeme", "default", "example",
    "test", "user", "root", "guest", "pass", "love", "baby", "angel", "computer", "internet", "server", "token",
)
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)[0-9]{2}(?:[-/.]?[01][0-9][-/.]?[0-3][0-9])?|[0-3][0-9][-/.]?[01][0-9][-/.]?(?:19|20)[0-9]{2}")
#: Log10 of the guesses from which a credential value counts as a secret.
MIN_GUESSES = 8.0

WORD_COST = {word: math.log10(rank + 1) for rank, word in enumerate(COMMON_WORDS, 1)}
LONGEST_WORD = max(map(len, COMMON_WORDS))
NEXT_KEY = {pair for row in KEYBOARD_ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:])}


def character_cost(c: str) -> float:
    """Log10 of the characters to try for one brute-force position."""
    return math.log10(10 if c.isdigit() else 26 if c.islower() else 52 if c.isalpha() else 33)


def guess_cost(value: str) -> float:
    """Log10 of the guesses that the cheapest segmentation of a value needs."""
    lower, size = value.lower(), len(value)
    if len(lower) != size:
        lower = value
    best = [0.0] + [math.inf] * size
    walk = run = 1  # lengths of the keyboard walk and of the repeat that end here
    for end in range(size + 1):
        last = end - 1
        if end:
            walk = walk + 1 if last and (lower[last - 1], lower[last]) in NEXT_KEY else 1
            run = run + 1 if last and value[last - 1] == value[last] else 1
            cost = min(best[end], best[last] + character_cost(value[last]))
            if walk >= 3:
                cost = min(cost, best[end - walk] + math.log10(50 * walk))
            if run >= 3:
                cost = min(cost, best[end - run] + character_cost(value[last]) + math.log10(run))
            for length in range(3, min(LONGEST_WORD, end) + 1):
                word = WORD_COST.get(lower[end - length : end])
                if word is not None:
                    changed = math.log10(2) * (value[end - length : end] != lower[end - length : end])
                    cost = min(cost, best[end - length] + word + changed)
            best[end] = cost
        date = DATE.match(value, end)
        if date:
            best[date.end()] = min(best[date.end()], best[end] + math.log10(365 * 120))
    return best[size]


def find_secrets(text: str) -> list[Span]:
    """Spans by start, then kind: assign, access, hex, credential. The score is log10 guesses."""
    base = []
    separated = ":" in text or "=" in text
    if separated:
        base += [("assign", m.start(), m.end(), guess_cost(m[1]), True) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        base += [("access", m.start(), m.end(), guess_cost(m[0]), True) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    base += [("hex", m.start(), m.end(), guess_cost(m[0]), True) for m in HEX.finditer(text)]
    added = []
    if separated:
        taken = {(start, end) for _, start, end, _, _ in base}
        for m in CREDENTIAL.finditer(text):
            cost = guess_cost(m[1])
            if cost >= MIN_GUESSES and m.span() not in taken:
                added.append(("credential", m.start(), m.end(), cost, False))
    return sorted(base + added, key=lambda s: (s[1], ("assign", "access", "hex", "credential").index(s[0])))


def find_secret_spans(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds secrets: the spans of every whole text, scored by log10 of the guesses needed.

    Null and empty texts have an empty array. Each row is searched on its own, so repeated
    rows stay; a column named secrets is replaced. An empty table stays empty.
    """
    return documents.withColumn("secrets", found_spans(F.col(text_column), find_secrets))
