"""Personal data replaced by pseudonyms of the same format.

A value that is found and passes its checks (a card number's check digit, a real
calendar date, an address in range) is permuted by a keyed Feistel cipher among
all values of its format. The same value has the same pseudonym in every document, so records
stay linked; without the key nobody can go back; with it :func:`restore` can.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import re
import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_ROUNDS = 8
_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY

#: Beginnings of dates, addresses, social and phone numbers: no number before them goes on there.
_MARKED = r"\d{4}-\d\d-\d\d\b|\d\d?[./]\d\d?[./]\d{4}\b|(?:\d{1,3}\.){3}\d|\d{3}-\d\d-\d{4}\b|\(?\d{3}\)?[ -]\d{3}-\d{4}\b"
#: Card numbers as they are mostly written, where a phone number before them ends.
_CARDS = r"\d{13,19}\b|\d{4}(?:[ -]\d{4}){3}\b|\d{4}[ -]\d{6}[ -]\d{5}\b"
#: What counts as a value of each kind, before its checks. Where several kinds begin, the first that passes counts.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|(?<=password=)[^\s\"']+|(?<=token = \")[^\s\"]+",
    "date": r"\b\d{4}-\d\d-\d\d\b|\b\d\d?[./]\d\d?[./]\d{4}\b",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "phone": rf"(?<![\w+])\+1[ (-]{{1,3}}\d{{3}}[ )-]{{1,3}}\d{{3}}[ -]\d{{4}}(?!\w)|(?<![\w+])\+\d[\d ()-]{{6}}(?:(?! (?:{_MARKED}|{_CARDS}))[\d ()-]){{0,14}}\d(?!\w)|(?<!\w)\(?\d{{3}}\)?[ -]\d{{3}}-\d{{4}}(?!\w)",
    "social": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "card": rf"(?<![\w-])\d(?:(?! (?:{_MARKED}))[ -]?\d){{12,18}}(?!\w)",
}
_KINDS = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
_FOUND = re.compile("|".join(PATTERNS.values()))
#: Every value lies within neighbouring words that hold a digit, ``@``, ``=`` or ``AKIA``, with the word after a closing ``=``
#: and the blanks, brackets and hyphens of phone numbers; the rest is skipped quickly.
_NEAR = re.compile(r"(?<!\S)(?:[^\s\d@=A]*+(?:A(?!KIA)[^\s\d@=A]*+)*+(?:[\d@=]|AKIA)\S*+(?:(?<==)\s\S++)?[ ()-]*+\s?)+")
#: The end of a text that could go on as a card number.
_SHORT_NUMBER = re.compile(r"(?<!\w)\d{1,18}\Z")
_BEFORE_DIGIT = re.compile(r" ++(?=\d)")
#: First digits of the card networks. They stay, so that a card is told from the numbers beside it as well afterwards.
_NETWORKS = "3456"
#: Longer values are permuted in parts of this many characters, as the numbers they stand for would be huge.
_PART = 64
_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


class Cipher:
    """Keyed permutations of the integers below any size."""

    def __init__(self, key: str, reverse: bool = False):
        self.key, self.reverse = hashlib.blake2b(key.encode()).digest()[:32], reverse

    def _step(self, value: int, size: int, tweak: str, turn: int, modulus: int) -> int:
        said = f"{tweak}|{size}|{turn}|{value}".encode()
        return int.from_bytes(hashlib.blake2b(said, key=self.key, digest_size=32).digest()) % modulus

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Where ``value`` goes among 0 to ``size`` - 1.

        The halves of a Feistel network hold a little more than ``size`` values;
        a result beyond it goes round again, which keeps the map one to one.
        """
        if size < 2:
            return value
        left = math.isqrt(size)
        right = -(-size // left)
        turns = range(_ROUNDS)
        while True:
            a, b = divmod(value, right)
            for turn in reversed(turns) if self.reverse else turns:
                sign = -1 if self.reverse else 1
                if turn % 2:
                    b = (b + sign * self._step(a, size, tweak, turn, right)) % right
                else:
                    a = (a + sign * self._step(b, size, tweak, turn, left)) % left
            value = a * right + b
            if value < size:
                return value

    def characters(self, value: str, tweak: str) -> str:
        """Digits stay digits, letters keep their case, all else stays as it is."""
        if len(value) > _PART:
            return "".join(self.characters(value[k : k + _PART], f"{tweak} {k}") for k in range(0, len(value), _PART))
        places = [(i, next(a for a in _CLASSES if c in a)) for i, c in enumerate(value) if c.isascii() and c.isalnum()]
        number, size = 0, 1
        for i, alphabet in places:
            number, size = number * len(alphabet) + alphabet.index(value[i]), size * len(alphabet)
        number, out = self.permute(number, size, tweak), list(value)
        for i, alphabet in reversed(places):
            number, digit = divmod(number, len(alphabet))
            out[i] = alphabet[digit]
        return "".join(out)


def _check_digit(digits: list[int]) -> int:
    """The last digit of a card number whose others are ``digits``."""
    return -sum(sum(divmod(d * 2, 10)) if k % 2 == 0 else d for k, d in enumerate(reversed(digits))) % 10


def _card(value: str, cipher: Cipher) -> str | None:
    """Another valid number with the same first digit.

    From the 13th digit on, what counts is how far each digit is from the check digit of those before it.
    No distance becomes or stops being zero, so a pseudonym has no valid shorter number in front either.
    """
    digits = [int(d) for d in re.findall(r"\d", value)]
    if len(digits) < 13 or len(set(digits)) == 1 or digits[-1] != _check_digit(digits[:-1]):
        return None
    if str(digits[0]) not in _NETWORKS and not re.fullmatch(r"\d+|\d{4}(?:[ -]\d{4}){3}", value):
        return None  # most likely a card with a short number before it
    far = [(digits[k] - _check_digit(digits[:k])) % 10 for k in range(12, len(digits))]
    number, size = int("".join(map(str, digits[1:12]))), 10**11
    for distance in filter(None, far):
        number, size = number * 9 + distance - 1, size * 9
    tweak = f"card {digits[0]} {[k for k, distance in enumerate(far) if distance]}"
    while True:
        number = rest = cipher.permute(number, size, tweak)
        fresh = []
        for distance in reversed(far):
            if distance:
                rest, distance = divmod(rest, 9)
                distance += 1
            fresh.append(distance)
        hidden = [digits[0], *map(int, f"{rest:011}")]
        for distance in reversed(fresh):
            hidden.append((_check_digit(hidden) + distance) % 10)
        if len(set(hidden)) > 1:
            break
    following = iter(hidden)
    return re.sub(r"\d", lambda d: chr(ord(d[0]) - int(d[0]) + next(following)), value)


def _date(value: str, cipher: Cipher) -> str | None:
    parts = re.split(r"[-./]", value)
    year, month, day = (parts if "-" in value else reversed(parts))
    try:
        shift = datetime.date(int(year), int(month), int(day)).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= shift < _DAYS:
        return None
    hidden = datetime.date.fromordinal(_FIRST_DAY + cipher.permute(shift, _DAYS, "date"))
    if "-" in value:
        return hidden.isoformat()
    return f"{hidden.day:02}{value[len(parts[0])]}{hidden.month:02}{value[len(parts[0])]}{hidden.year}"


def _address(value: str, cipher: Cipher) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    hidden = cipher.permute(int.from_bytes(bytes(parts)), 1 << 32, "address")
    return ".".join(str(b) for b in hidden.to_bytes(4))


def _phone(value: str, cipher: Cipher) -> str | None:
    """The country code stays; the digits after it are permuted."""
    code = re.match(r"\+\d{1,3}(?=[ (-])", value)
    kept = code.end() if code else 0
    return value[:kept] + cipher.characters(value[kept:], "phone")


def _email(value: str, cipher: Cipher) -> str | None:
    """The domain's last two names stay."""
    kept = value.rfind(".", value.index("@"), value.rfind("."))
    kept = kept if kept > 0 else value.index("@")
    return cipher.characters(value[:kept], "email") + value[kept:]


def _secret(value: str, cipher: Cipher) -> str | None:
    """A key's public prefix stays, and hexadecimal stays hexadecimal."""
    if re.fullmatch(rf"[0-9a-f]{{8,{_PART}}}", value):
        return f"{cipher.permute(int(value, 16), 16 ** len(value), 'secret'):0{len(value)}x}"
    kept = 4 * value.startswith("AKIA")
    return value[:kept] + cipher.characters(value[kept:], "secret")


_REPLACE: dict[str, Callable[[str, Cipher], str | None]] = {
    "email": _email,
    "secret": _secret,
    "date": _date,
    "address": _address,
    "card": _card,
    "phone": _phone,
    "social": lambda v, c: c.characters(v, "social"),
}


def _value_at(text: str, at: int, stop: int, cipher: Cipher, kinds: Iterable[str]) -> tuple[int, int, str, str] | None:
    """Where the valid value that begins at ``at`` begins and ends, its kind and its pseudonym.

    A card number may end after any group of digits. The shortest valid one counts: it
    does not depend on the numbers after it, so a card has one pseudonym before any of them.
    """
    for kind in kinds:
        if found := _KINDS[kind].match(text, at, stop):
            gaps = re.finditer("[ -]", found[0]) if kind == "card" else ()
            for length in (*(gap.start() for gap in gaps), len(found[0])):
                fresh = _REPLACE[kind](found[0][:length], cipher)
                if fresh is not None:
                    return at, at + length, kind, fresh
    return None


def _first_value(text: str, at: int, stop: int, cipher: Cipher) -> tuple[int, int, str, str] | None:
    """The first valid value from ``at`` on.

    A number and most of the card after it can look like a card by chance. If it has no network's
    first digit and a card that has one begins within it and ends later, that card counts.
    """
    while found := _FOUND.search(text, at, stop):
        at = found.start()
        if value := _value_at(text, at, stop, cipher, _KINDS):
            _, end, kind, _ = value
            if kind == "card" and text[at] not in _NETWORKS:
                for gap in re.finditer(f" (?=[{_NETWORKS}])", text[at:end]):
                    later = _value_at(text, at + gap.end(), stop, cipher, ["card"])
                    if later and later[1] > end:
                        return later
            return value
        at += 1
    return None


def _apart(gap: str, reverse: bool) -> str:
    """``gap``, which ends with blanks, with one more, or without it again."""
    return gap[:-1] if reverse and gap.endswith("  ") else gap if reverse else gap + " "


def replace_values(text: str, cipher: Cipher) -> str:
    """``text`` with every valid value of :data:`PATTERNS` replaced.

    A pseudonym could form a card number with the digits beside it, which would mislead :func:`restore`.
    Where that can happen, one more blank keeps them apart; the pseudonym is the same everywhere.
    """
    out, done = [], 0
    for near in _NEAR.finditer(text):
        at, stop = near.span()
        while value := _first_value(text, at, stop, cipher):
            start, end, kind, fresh = value
            gap, joins = text[at:start], kind in ("card", "email") and fresh[0].isdecimal()
            if joins and gap.endswith(" ") and _SHORT_NUMBER.search(gap.rstrip(" ")[-20:]):
                gap = _apart(gap, cipher.reverse)
            out += text[done:at], gap, fresh
            if kind == "card" and fresh[0] not in _NETWORKS and (blanks := _BEFORE_DIGIT.match(text, end, stop)):
                out.append(_apart(blanks[0], cipher.reverse))
                end = blanks.end()
            at = done = end
    return "".join([*out, text[done:]])


@lru_cache(maxsize=4)
def _cipher(key: str, reverse: bool) -> Cipher:
    return Cipher(key, reverse)


def pseudonymize(text: Column, key: str) -> Column:
    """``text`` with personal data replaced under ``key``. Null stays null; texts without any stay as they are."""
    return _replaced(text, key, False)


def restore(text: Column, key: str) -> Column:
    """The texts that :func:`pseudonymize` was given, apart from zeros that dates and addresses had in front."""
    return _replaced(text, key, True)


def _replaced(text: Column, key: str, reverse: bool) -> Column:
    @F.pandas_udf("string")
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cipher = _cipher(key, reverse)
        for texts in batches:
            yield texts.map(lambda t: None if t is None else replace_values(t, cipher))

    # A text without any of these holds nothing to replace.
    return F.when(text.rlike(r"[0-9@=]|AKIA"), replaced(text)).otherwise(text)
