"""Personal data in texts: patterns propose spans, checksums confirm, context words adjust.

Email addresses, IP addresses, payment cards and phone numbers are reported whenever their
pattern and check hold. Bank accounts (IBAN) must pass their mod-97 check. Identity and
account numbers have no checksum, so only a context word nearby lifts them over the bar.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm.spans import Span, found_spans

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Characters of an account number by country. Of other countries the longest proposal is checked.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
ACCOUNT = re.compile(r"(?<![0-9+.-])[0-9]{8,12}(?![0-9.-])")

#: Words near a span that make its kind likelier, in English, Spanish, French and German.
CONTEXT = {
    "email": ("mail", "contact", "correo", "courriel"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "tarjeta", "carte", "karte"),
    "phone": ("phone", "call", "tel", "mobile", "telefon", "teléfono", "téléphone"),
    "iban": ("iban", "account", "bank", "cuenta", "compte", "konto"),
    "identity": ("ssn", "social security", "passport", "pasaporte", "passeport", "ausweis", "dni"),
    "account": ("account", "bank", "cuenta", "compte", "konto"),
}
CONTEXT_CHARS = 40
#: Confidence of a span by its pattern and check alone.
START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "identity": 0.3, "account": 0.2}
CONTEXT_SCORE = 0.4
MIN_SCORE = 0.5


def address_part(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    number = digits.lstrip("0")
    return len(number) <= 3 and int(number or "0") <= 255


def passes_luhn(digits: str) -> bool:
    """Every second digit from the right is doubled; the digit sum must divide by ten."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """The account with its first four characters last, letters as 10 to 35, leaves 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches, found from each @ outwards so that long words cost no more."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - len(before) + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def bank_accounts(text: str) -> list[tuple[int, int]]:
    """Accounts that pass their check, each cut to its country's length: the pattern takes in words that follow."""
    found, match = [], IBAN.search(text)
    while match:
        start, end = match.span()
        length = IBAN_LENGTHS.get(text[start : start + 2])
        if length:
            places = [i for i in range(start, end) if text[i] != " "]
            end = places[length - 1] + 1 if length <= len(places) else start
        whole = end > start and not re.match("[A-Za-z0-9]", text[end : end + 1])
        if whole and passes_mod97(text[start:end].replace(" ", "")):
            found.append((start, end))
            match = IBAN.search(text, end)
        else:
            match = IBAN.search(text, start + 4)
    return found


def only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def find_personal_data(text: str) -> list[Span]:
    """Spans by kind, then start; kinds in the order of CONTEXT."""
    proposed = {"email": emails(text) if "@" in text else []}
    if re.search("[0-9]", text):
        spans = {
            kind: [m.span() for m in pattern.finditer(text)]
            for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE), ("identity", IDENTITY), ("account", ACCOUNT))
        }
        digits = {kind: [(s, only_digits(text[slice(*s)])) for s in spans[kind]] for kind in ("card", "phone")}
        spans["ip"] = [s for s in spans["ip"] if all(address_part(p) for p in text[slice(*s)].split("."))]
        spans["card"] = [s for s, d in digits["card"] if 13 <= len(d) <= 19 and passes_luhn(d)]
        spans["phone"] = [s for s, d in digits["phone"] if 9 <= len(d) <= 15]
        spans["iban"] = bank_accounts(text)
        proposed |= {kind: spans[kind] for kind in CONTEXT if kind in spans}
    found = []
    for kind, places in proposed.items():
        base = kind in ("email", "ip", "card", "phone")
        for start, end in places:
            near = (text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]).lower()
            score = min(1.0, START_SCORE[kind] + CONTEXT_SCORE * any(word in near for word in CONTEXT[kind]))
            if base or score >= MIN_SCORE:
                found.append((kind, start, end, score, base))
    return found


def find_personal_spans(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds personal_data: the spans of every whole text, with scores from 0 to 1.

    Null and empty texts have an empty array. Each row is searched on its own, so repeated
    rows stay; a column named personal_data is replaced. An empty table stays empty.
    """
    return documents.withColumn("personal_data", found_spans(F.col(text_column), find_personal_data))
