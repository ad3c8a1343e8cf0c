"""Keyed, format-preserving pseudonyms for personal data in texts.

Numbers, dates, addresses and credentials are found by their form and checked
(Luhn and IBAN check digits, octets, calendar dates), then replaced by another
value of the same form.  A Feistel network permutes the value's digits or
letters under a secret key: equal values always get equal pseudonyms, so
documents stay linked, different values never collide, and whoever holds the
key can reverse the step.  Check digits are worked out anew, so pseudonyms
still pass as valid.  Anything that fails its check stays as it is.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
HEX = DIGITS + "abcdef"
ROUNDS = 10
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

#: The forms that are looked for; an earlier one wins where two begin at one place.
FORMS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9][\w.+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "credential": r"\bAKIA[0-9A-Z]{16}\b|(?<=[=\"' :])[0-9a-fA-F]{40}\b|(?i:(?<=password=)|(?<=token=)|(?<=secret=))\w{8,}",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "date": r"\b(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})\b",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d-])(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\d-])",
    # a plus, an area code in brackets, or three groups joined by hyphens or points; numbers side by side are no phone
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}(?![\w-])"
             r"|(?<![\w+])\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?![\w-])"
             r"|(?<![\w+.-])\d{3}(?:-\d{3}-|\.\d{3}\.)\d{4}(?![\w-])"
             r"|(?<![\w+])\+\d{8,15}(?!\w)",
}
_ANY = re.compile("|".join(f"(?P<{name}>{form})" for name, form in FORMS.items()), re.ASCII)
#: Every value of every form holds one of these; texts without any are passed over quickly.
_HINTS = [re.compile(hint) for hint in (r"\d\.?\d", "@", "=", "AKIA", r"\b[0-9a-fA-F]{40}")]


class Permutation:
    """A keyed permutation of the strings of one length over one alphabet."""

    def __init__(self, key: bytes):
        self.key = blake2b(key, digest_size=32).digest()

    def _draw(self, *parts: object) -> int:
        return int.from_bytes(blake2b(repr(parts).encode(), key=self.key, digest_size=16).digest(), "big")

    def number(self, value: int, low: int, high: int, kind: str, back: bool = False) -> int:
        """Permute a number from ``low`` to ``high - 1``.

        The network works on the next larger square; values that fall outside
        the range go through it again until they are inside.
        """
        size = high - low
        side = isqrt(size - 1) + 1
        value -= low
        while True:
            left, right = divmod(value, side)
            for k in range(ROUNDS):
                if back:
                    left, right = (right - self._draw(kind, size, ROUNDS - 1 - k, left)) % side, left
                else:
                    left, right = right, (left + self._draw(kind, size, k, right)) % side
            value = left * side + right
            if value < size:
                return value + low

    def text(self, value: str, alphabet: str, kind: str, back: bool = False) -> str:
        """Permute the characters of ``alphabet`` in ``value``; others stay in place."""
        places = [i for i, c in enumerate(value) if c in alphabet]
        if not places:
            return value
        n, base = 0, len(alphabet)
        for i in places:
            n = n * base + alphabet.index(value[i])
        n = self.number(n, 0, base ** len(places), f"{kind}{len(places)}", back)
        out = list(value)
        for i in reversed(places):
            n, digit = divmod(n, base)
            out[i] = alphabet[digit]
        return "".join(out)


@lru_cache(maxsize=1)
def _late_days() -> list[int]:
    """All dates after the 12th of their month; written month first, they can't be misread."""
    return [d for d in range(_FIRST_DAY, _LAST_DAY + 1) if date.fromordinal(d).day > 12]


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _refill(shape: str, characters: str) -> str:
    """Put ``characters`` where ``shape`` has letters and digits."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def pseudonym(kind: str, value: str, use: Permutation, back: bool = False) -> str:
    """The pseudonym of a value, or the value itself if it isn't valid."""
    plain = re.sub(r"[^0-9A-Za-z]", "", value)
    if kind == "email":
        local, at, host = value.partition("@")
        local = use.text(use.text(local.lower(), LOWER, "mail", back), DIGITS, "mail", back)
        return local + at + host
    if kind == "credential":
        if value.startswith("AKIA"):
            return "AKIA" + use.text(value[4:], DIGITS + LOWER.upper(), "key", back)
        alphabet = HEX if set(value.lower()) <= set(HEX) else DIGITS + LOWER
        return use.text(value.lower(), alphabet, "secret", back)
    if kind == "iban":
        country, check, account = plain[:2], plain[2:4], plain[4:]
        if iban_check(country, account) != check:
            return value
        account = use.text(use.text(account, LOWER.upper(), "iban", back), DIGITS, "iban", back)
        return _refill(value, country + iban_check(country, account) + account)
    if kind == "date":
        a, b, c = (int(x) for x in re.findall(r"\d+", value))
        year, month, day = (a, b, c) if a > 31 else (c, b, a)
        month_first = a <= 31 and month > 12
        try:
            when = date(year, day if month_first else month, month if month_first else day).toordinal()
        except ValueError:
            return value
        if not _FIRST_DAY <= when <= _LAST_DAY:
            return value
        mark = "/" if "/" in value else "."
        if month_first:     # stays among the dates that can only be read so
            late = _late_days()
            new = date.fromordinal(late[use.number(bisect_left(late, when), 0, len(late), "date", back)])
            return f"{new.month:02d}{mark}{new.day:02d}{mark}{new.year}"
        new = date.fromordinal(use.number(when, _FIRST_DAY, _LAST_DAY + 1, "date", back))
        return new.isoformat() if a > 31 else f"{new.day:02d}{mark}{new.month:02d}{mark}{new.year}"
    if kind == "ip":
        octets = [int(x) for x in value.split(".")]
        if max(octets) > 255:
            return value
        n = use.number(int.from_bytes(bytes(octets), "big"), 0, 1 << 32, "ip", back)
        return ".".join(str(x) for x in n.to_bytes(4, "big"))
    if kind == "card":
        if luhn_digit(plain[:-1]) != plain[-1]:
            return value
        body = plain[0] + use.text(plain[1:-1], DIGITS, "card", back)
        return _refill(value, body + luhn_digit(body))
    if kind == "phone":
        if not 7 <= len(plain) <= 15:
            return value
        keep = max(0, len(plain) - 10)
        return _refill(value, plain[:keep] + use.text(plain[keep:], DIGITS, "phone", back))
    return _refill(value, use.text(plain, DIGITS, kind, back))


def replace_text(text: str, use: Permutation) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced."""
    if not any(hint.search(text) for hint in _HINTS):
        return text, 0
    n = 0

    def new(m: re.Match) -> str:
        nonlocal n
        found = pseudonym(m.lastgroup, m[0], use)
        n += found != m[0]
        return found

    return _ANY.sub(new, text), n


def pseudonymised(text: str | Column, key: bytes) -> Column:
    """A struct of the text with pseudonyms and the number of replaced values; null stays null."""
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        use = Permutation(key)
        for texts in batches:
            rows = [(None, 0) if t is None else replace_text(t, use) for t in texts]
            yield pd.DataFrame(rows, columns=["text", "replaced"])

    replace.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(replace, "text string, replaced int")(F.col(text) if isinstance(text, str) else text)
