"""Personal data and secrets against the plain patterns. All data here is made up for the test."""

from __future__ import annotations

import random
import re

from tasador.llm.personal_data import find_personal_data, find_personal_spans, passes_luhn, passes_mod97
from tasador.llm.secret_scan import find_secret_spans, find_secrets, guess_cost


def plain_matches(pattern: str, text: str, keep) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(pattern, text) if keep(m)]


def of_kind(spans, kind):
    return [(start, end) for k, start, end, _, _ in spans if k == kind]


def random_texts(pieces: list[str], seed: int):
    chance = random.Random(seed)
    return ["".join(chance.choice(pieces) for _ in range(chance.randint(0, 14))) for _ in range(4000)]


def test_base_personal_data_equals_the_plain_patterns():
    pieces = ["a", "@", "b.c", ".", "x@y.org", "_", " ", "-", "1", "255", "256", "+", "(", "4111 1111 1111 1111", "10.0.0.1", "555-0100", "é"]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    for text in random_texts(pieces, 1):
        spans = find_personal_data(text)
        assert of_kind(spans, "email") == plain_matches(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text, lambda m: True)
        assert of_kind(spans, "ip") == plain_matches(
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, lambda m: all(int(p) <= 255 for p in m[0].split("."))
        )
        assert of_kind(spans, "card") == plain_matches(
            r"[0-9]([\x20-]?[0-9])+", text, lambda m: 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))
        )
        assert of_kind(spans, "phone") == plain_matches(r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda m: 9 <= len(digits(m)) <= 15)


def test_checksums_and_context():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod97("GB82WEST12345698765432") and not passes_mod97("GB82WEST12345698765433")
    assert of_kind(find_personal_data("pay GB82 WEST 1234 5698 7654 32 now"), "iban") == [(4, 31)]
    assert of_kind(find_personal_data("ssn 123-45-6789"), "identity") == [(4, 15)]
    assert of_kind(find_personal_data("part 123-45-6789"), "identity") == []


def test_an_address_part_may_have_thousands_of_zeros(spark):
    texts = ["0" * 5000 + ".0.0.1", "0" * 5000 + "256.0.0.1"]
    rows = find_personal_spans(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [[s.kind for s in row.personal_data if s.base and s.kind == "ip"] for row in rows] == [["ip"], []]


def test_words_after_a_bank_account_do_not_hide_it():
    german, british = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    for text in (f"{german} BIC COBADEFFXXX", f"{german} {british}", f"AB12 {german} EUR 500", f"{german} {german} X"):
        expected = [m.span() for m in re.finditer(f"{german}|{british}", text)]
        assert of_kind(find_personal_data(text), "iban") == expected
    assert of_kind(find_personal_data(german + "BIC"), "iban") == []


def test_base_secrets_equal_the_plain_patterns():
    pieces = ["password", "Token", "API_KEY", "apikey", "=", ":", " ", '"', "abc123", "AKIA", "ABCD1234EFGH5678", "deadbeef", "0123456789abcdef", "g", "ſecret", "é"]
    for text in random_texts(pieces, 2):
        spans = find_secrets(text)
        assert of_kind(spans, "assign") == plain_matches(
            r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            text, lambda m: len(m[2]) >= 6,
        )
        assert of_kind(spans, "access") == plain_matches("AKIA[A-Z0-9]+", text, lambda m: len(m[0]) >= 20)
        assert of_kind(spans, "hex") == plain_matches("[0-9a-f]+", text, lambda m: len(m[0]) >= 24)


def test_guess_cost_prefers_the_cheapest_segmentation():
    for easy, hard in (("password", "pbssxord"), ("qwertyui", "qpwmzrty"), ("aaaaaaaa", "akfhwnbz"), ("20240131", "84719365"), ("Summer2024", "Sjmwnr8517")):
        assert guess_cost(easy) < guess_cost(hard)
    assert guess_cost("") == 0
    kinds = lambda text: {span[0] for span in find_secrets(text)}
    assert kinds("pwd: password1") == set() and kinds("pwd: x9$Kq!vR2m") == {"credential"}


def test_odd_rows(spark):
    texts = [None, "", "mail a@b.example", "mail a@b.example", "a" * 200_000 + "@", "1" * 200_000, "pwd: " + "k3" * 20_000]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    found = find_personal_spans(rows).collect()
    assert [len(r.personal_data) for r in found] == [0, 0, 1, 1, 0, 0, 0] and found[0].secrets == "kept"
    assert [len(r.secrets) for r in find_secret_spans(rows).collect()] == [0, 0, 0, 0, 1, 1, 1]
    assert find_personal_spans(rows.limit(0)).count() == find_secret_spans(rows.limit(0)).count() == 0
