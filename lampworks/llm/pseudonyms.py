"""Pseudonyms for private values that keep their format.

Numbers and dates are taken for private only if they are valid in their format
(check digits, calendar, ranges).  A keyed Feistel network permutes each format
onto itself: a card number becomes another valid card number, a date another
date.  Equal values get equal pseudonyms, so they stay linked across
documents, dates also when their formats differ, and different values never
share one.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lampworks.llm.storage import read_landed, short_batches

KEY_SETTING = "spark.lampworks.pseudonyms.key"
ROUNDS = 8
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), 73_049  # to the end of 2099
_EDGE, _END = r"(?<![\w.+-])", r"(?![\w-]|\.\d)"


def permuted(value: str, key: bytes, kind: str = "") -> str:
    """A keyed permutation of the strings that have the same form as ``value``.

    ASCII digits become digits and letters letters of the same case; other
    characters stay.  Halves take turns: each is shifted by a hash of the other.
    """
    places = [(i, alphabet) for i, c in enumerate(value) for alphabet in _ALPHABETS if c in alphabet]
    halves = [places[:len(places) // 2], places[len(places) // 2:]]
    out = list(value)
    for turn in range(ROUNDS):
        moving, fixed = halves[turn % 2], halves[1 - turn % 2]
        seed = f"{kind}\0{turn}\0{''.join(out[i] for i, _ in fixed)}".encode()
        shifts = hashlib.shake_256(len(key).to_bytes(4, "big") + key + seed).digest(4 * len(moving))
        for n, (i, alphabet) in enumerate(moving):
            shift = int.from_bytes(shifts[4 * n:4 * n + 4], "big")
            out[i] = alphabet[(alphabet.index(out[i]) + shift) % len(alphabet)]
    return "".join(out)


def permuted_until(value: str, key: bytes, kind: str, valid: Callable[[str], bool]) -> str:
    """Permute again until the result is valid: a permutation of the valid values alone."""
    value = permuted(value, key, kind)
    while not valid(value):
        value = permuted(value, key, kind)
    return value


def luhn_digit(payload: str) -> str:
    """The check digit that card numbers end with."""
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(payload))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _spread(digits: str, pattern: str) -> str:
    """``pattern`` with its digits replaced by ``digits`` in turn."""
    turn = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(turn), pattern)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1] or not digits.strip("0"):
        return None
    payload = digits[0] + permuted(digits[1:-1], key, "card")
    return _spread(payload + luhn_digit(payload), text)


def _account(text: str) -> str | None:
    """The start of ``text`` that is as long as its country's account numbers; None if it ends within a word."""
    size = _IBAN_LENGTHS.get(text[:2])
    if not size:
        return text
    found = re.match(rf"(?: ?[A-Z0-9]){{{size}}}(?![A-Z0-9])", text)
    return found and found[0]


def _iban(text: str, key: bytes) -> str | None:
    account = text.replace(" ", "")

    def remainder(country: str, check: str, rest: str) -> int:
        return int("".join(str(int(c, 36)) for c in rest + country + check)) % 97

    if remainder(account[:2], account[2:4], account[4:]) != 1:
        return None
    rest = permuted(account[4:], key, f"iban {account[:2]}")
    new = iter(f"{account[:2]}{98 - remainder(account[:2], '00', rest):02}{rest}")
    return "".join(c if c == " " else next(new) for c in text)


def _phone(text: str, key: bytes) -> str | None:
    def range_of(number: str) -> int:
        return (number[0] > "0") + (number[0] > "5")

    digits = re.sub(r"\D", "", text)
    abroad = text[0] == "+"
    # The country code stays, or the 0 that national numbers start with.
    kept = (1 if digits[0] == "1" else 2) if abroad else int(digits[0] == "0")
    number = digits[kept:]
    if not 7 <= len(number) <= 13:
        return None
    # National formats differ in the first digit, so it stays in its range.
    new = permuted_until(number, key, f"phone {digits[:kept]}", lambda v: abroad or range_of(v) == range_of(number))
    return _spread(digits[:kept] + new, text)


def _social_security(text: str, key: bytes) -> str | None:
    def valid(value: str) -> bool:
        area, group, serial = value.split("-")
        return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"

    return permuted_until(text, key, "ssn", valid) if valid(text) else None


def _address(text: str, key: bytes) -> str | None:
    parts = text.split(".")
    if any(int(p) > 255 or p != str(int(p)) for p in parts):
        return None
    number = int.from_bytes(map(int, parts), "big")
    number = int(permuted_until(f"{number:010}", key, "ip", lambda v: int(v) < 1 << 32))
    return ".".join(map(str, number.to_bytes(4, "big")))


def _other_day(day: date, key: bytes) -> date:
    """The pseudonym of a day, the same in whichever format it is written.

    Days after the 12th of a month keep to themselves, so that a reader can
    still tell their day from their month.  Where both could be either, the
    pseudonym is the same string under both readings.
    """
    def swapped(d: date) -> date:
        return d.replace(month=d.day, day=d.month)

    def form(d: date) -> tuple[bool, int]:
        return d.day > 12, (d.day > d.month) - (d.day < d.month)

    def valid(number: str) -> bool:
        return int(number) < _DAYS and form(date.fromordinal(int(number) + _FIRST_DAY)) == form(first)

    turned = day.day < day.month
    first = swapped(day) if turned else day
    number = permuted_until(f"{first.toordinal() - _FIRST_DAY:05}", key, "date", valid)
    new = date.fromordinal(int(number) + _FIRST_DAY)
    return swapped(new) if turned else new


def _date(text: str, key: bytes) -> str | None:
    mark = re.search(r"\D", text)[0]
    # With slashes the day comes first if it can be no month.
    order = {"-": "ymd", ".": "dmy", "/": "dmy" if int(text[:2]) > 12 else "mdy"}[mark]
    parts = dict(zip(order, map(int, text.split(mark))))
    try:
        day = date(parts["y"], parts["m"], parts["d"])
    except ValueError:
        return None
    if not 0 <= day.toordinal() - _FIRST_DAY < _DAYS:
        return None
    new = _other_day(day, key)
    return mark.join({"y": f"{new.year}", "m": f"{new.month:02}", "d": f"{new.day:02}"}[c] for c in order)


# Kinds that start with a digit, "+" or "(", tried in this order at each place.
_NUMBERS = {
    "date": (r"\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4}", _date),
    "address": (r"\d{1,3}(?:\.\d{1,3}){3}", _address),
    "social_security": (r"\d{3}-\d{2}-\d{4}", _social_security),
    "card": (r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}", _card),
    "phone": (r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,5}"
              # An area code of one digit, as in France and Australia.
              r"|\+\d{2,3}[ .-]?(?:\(0\)[ .-]?)?\d(?:[ .-]?\d{2,4}){2,5}|\(\d{3}\) ?\d{3}-\d{4}"
              r"|\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}"
              # French, then British and German, then Spanish numbers.
              r"|0[1-9](?:[ .-]?\d{2}){4}"
              r"|0[1-9]\d{8,9}|(?:0[1-9]\d{1,3}(?: ?[/-] ?| )|\(0[1-9]\d{1,3}\) ?)\d{3,8}(?:[ -]\d{2,8}){0,3}"
              r"|[6-9]\d{2}(?: \d{3} \d{3}|-\d{3}-\d{3}|(?:[ -]\d{2}){3})", _phone),
}
_NUMBER = {kind: re.compile(rf"(?:{pattern}){_END}") for kind, (pattern, _) in _NUMBERS.items()}
_NUMBER_START = re.compile(r"(?<![\w.+-])[0-9+(](?=[0-9.])|(?<=[=:][\"'])[0-9+](?=[0-9])")
# What follows an account number can look like a part of it, so candidates may overlap.
_IBAN = re.compile(rf"{_EDGE}(?=([A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?){_END})")
_IBAN_LENGTHS = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_EMAIL = re.compile(r"(?<![\w.+-])([\w.+-]+)@[\w-]+(?:\.[\w-]+)+")
_SECRET = re.compile(r"[=:]\s*([\"']?)([A-Za-z0-9_+/.-]{8,})")
# "key", "api_key", "apikey" and "apiKey", but not "turkey".
_SECRET_NAME = re.compile(r"(?:(?:(?<![A-Za-z])|(?i:access|api|auth|client|private))(?i:password|passwd|pwd|token|secret|(key))"
                          r"|(?<=[a-z])(?:Password|Token|Secret|(Key)))[\"']?\s*\Z")
# Digits among letters, or several capitals within a word: prose has neither.
_MIXED = re.compile(r"[A-Za-z].*[0-9]|[0-9].*[A-Za-z]|[a-z][A-Z].*[a-z][A-Z]")
_ACCESS_KEY = re.compile(r"\b(?:AKIA|ASIA)([A-Z0-9]{16})\b")


def _found(text: str, key: bytes) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, kind and pseudonym of each private value; they may overlap."""
    for mark in _NUMBER_START.finditer(text):
        for kind, (_, replace) in _NUMBERS.items():
            hit = _NUMBER[kind].match(text, mark.start())
            new = hit and replace(hit[0], key)
            if new:
                yield hit.start(), hit.end(), kind, new
                break
    for hit in _IBAN.finditer(text):
        account = _account(hit[1])
        new = account and _iban(account, key)
        if new:
            yield hit.start(), hit.start() + len(account), "iban", new
    if "@" in text:
        for hit in _EMAIL.finditer(text):
            yield hit.start(1), hit.end(1), "email", permuted(hit[1], key, "email")
    for hit in _SECRET.finditer(text):
        name = _SECRET_NAME.search(text, max(0, hit.start() - 20), hit.start())
        # A quoted word is a secret after "password", but hardly after "key".
        if name and (_MIXED.search(hit[2]) or hit[1] and not (name[1] or name[2])):
            yield hit.start(2), hit.end(2), "secret", permuted(hit[2], key, "secret")
    if "AKIA" in text or "ASIA" in text:
        for hit in _ACCESS_KEY.finditer(text):
            yield hit.start(1), hit.end(1), "secret", permuted(hit[1], key, "secret")


def pseudonymised(text: str | None, key: bytes) -> tuple[str | None, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and kind, start and end of each in it."""
    if not text:
        return text, []
    parts, spans, at, length = [], [], 0, 0
    for start, end, kind, new in sorted(_found(text, key)):
        if start >= at:
            parts += [text[at:start], new]
            length += start - at + len(new)
            spans.append((kind, length - len(new), length))
            at = end
    return "".join([*parts, text[at:]]), spans


def pseudonymise(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``text`` with pseudonyms and their ``spans`` (kind, start, end) for every row.

    Covers card, phone, account and social security numbers, network
    addresses, dates, the names in mail addresses, and secrets.  A null text
    stays null, with no spans.  An empty key is refused.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")

    @pandas_udf("text string, spans array<struct<kind:string,start:int,end:int>>")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        rows = [pseudonymised(t, key) for t in texts]
        return pd.DataFrame({"text": [t for t, _ in rows],
                             "spans": [[{"kind": k, "start": a, "end": b} for k, a, b in s] for _, s in rows]})

    short_batches(docs)
    return docs.select(docs[id_col].alias("_id"), replaced(docs[text_col]).alias("new")).select(
        F.col("_id").alias(id_col), "new.text", "new.spans")


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for private values.

    The key is the session's ``spark.lampworks.pseudonyms.key``.  Where none is
    set, each call draws a key of its own: its pseudonyms link documents within
    that result only, and nobody can trace them back.
    """
    key = spark.conf.get(KEY_SETTING, "").encode() or secrets.token_bytes(32)
    return (pseudonymise(read_landed(spark, data_dir, "documents"), key)
            .withColumn("n_replaced", F.size("spans")))
