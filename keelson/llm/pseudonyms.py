"""Format-preserving pseudonyms for personal data in text.

Card numbers, phone numbers, network addresses, social security numbers,
dates, e-mail addresses and long hexadecimal secrets are found and validated
(check digits, value ranges, calendar). Each value is replaced by another one
of the same format: a keyed Feistel network permutes all values of the
format. Equal values get equal pseudonyms in every document, however they
are punctuated, and the key turns them back. Numbers that fail their check
stay as they are.

Names in e-mail addresses are read and written in lower case. A null text stays null. Rows are rewritten one by one; other columns and
repeated rows pass unchanged. A column named ``n_replaced`` is replaced.
"""

from __future__ import annotations

import datetime as dt
import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.words import slices
from keelson.sources.tables import read_table

ROUNDS = 10

# What may follow a phone number after a space and is no part of it.
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"
SOCIAL = r"(?:\d{3}-\d\d-\d{4}|\d{3}[ ]\d\d[ ]\d{4})"
LOCAL_PHONE = r"(?:\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4})"
OTHER = rf"(?:{ADDRESS}|(?:\d{{4}}-\d\d-\d\d|\d\d[./]\d\d[./]\d{{4}}|{SOCIAL}|{LOCAL_PHONE}|\d(?:[ -]?\d){{12,18}})(?!\d|[.-]\d))"
NUMBERS = re.compile(rf"""
    (?P<secret>(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{{24,}}(?![0-9A-Za-z]))
  | (?P<date>(?<![\d.-])(?:\d{{4}}-\d\d-\d\d|\d\d[./]\d\d[./]\d{{4}})(?![\d]|[.-]\d))
  | (?P<social>(?<![\d-]){SOCIAL}(?![\d]|[ -]\d))
  | (?P<address>(?<![\d.])\d{{1,3}}(?:\.\d{{1,3}}){{3}}(?!\d|\.\d))
  | (?P<phone>\+\d{{1,3}}[ .-]?(?:\(\d{{2,4}}\)|\d{{2,4}})(?:(?![ ]{ADDRESS})[ .-]?\d{{2,4}}){{2}}
      (?:(?![ ]{OTHER})[ .-]?\d{{2,4}}){{0,2}}(?!\d)|(?<!\d)\(\d{{3}}\)[ ]?\d{{3}}-\d{{4}}(?!\d)
      |(?<![\d.+-]){LOCAL_PHONE}(?!\d|[.-]\d))
  | (?P<card>(?<![\d.+-])\d(?:[ -]?\d){{12,18}}(?!\d|[.-]\d))
""", re.VERBOSE)
EMAIL = re.compile(r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile("[0-9]")
DIGITS, LETTERS, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef"
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of 0 .. size - 1; ``back`` gives its inverse."""
    left_size = isqrt(size - 1) + 1
    right_size = -(-size // left_size)

    def step(number: int, half: int) -> int:
        data = f"{kind}:{size}:{number}:{half}".encode()
        return int.from_bytes(blake2b(data, key=key, digest_size=32).digest(), "big")

    sign = -1 if back else 1
    while True:  # walk on until the value is inside again; the two halves span a little more than ``size``
        left, right = divmod(value, right_size)
        for number in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if number % 2:
                right = (right + sign * step(number, left)) % right_size
            else:
                left = (left + sign * step(number, right)) % left_size
        value = left * right_size + right
        if value < size:
            return value


def permute_characters(text: str, alphabets: list[str], key: bytes, kind: str, back: bool = False) -> str:
    """``text`` with every character replaced by one of its own alphabet."""
    value, size = 0, 1
    for c, alphabet in zip(text, alphabets):
        value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    value, out = permute(value, size, key, kind, back), []
    for alphabet in reversed(alphabets):
        value, at = divmod(value, len(alphabet))
        out.append(alphabet[at])
    return "".join(reversed(out))


def check_digit(digits: str) -> str:
    """The Luhn digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def _replace_secret(text: str, key: bytes, back: bool) -> str:
    """Another hexadecimal number in the same case; both cases of a number have the same pseudonym but for the case."""
    if text.isdigit():
        return permute_characters(text, [DIGITS] * len(text), key, "digits", back)
    mixed = text not in (text.lower(), text.upper())
    made, alphabet = text if mixed else text.lower(), HEX + "ABCDEF" if mixed else HEX
    while True:  # walk on until digits and letters show again what kind of number it is
        made = permute_characters(made, [alphabet] * len(text), key, "mixed" if mixed else "secret", back)
        if DIGIT.search(made) and not made.isdigit() and mixed == (made not in (made.lower(), made.upper())):
            return made.upper() if text.isupper() else made


def _replace_date(text: str, key: bytes, back: bool) -> str:
    """Another date written alike. A date with slashes or dots is read as day first, else as month first.

    Month-first dates are those that no one can read as day first, and are
    permuted among themselves. So are days outside the usual centuries.
    """
    forms = ["%Y-%m-%d"] if text[4] == "-" else [f"%d{text[2]}%m{text[5]}%Y", f"%m{text[2]}%d{text[5]}%Y"]
    for form in forms:
        try:
            day = dt.datetime.strptime(text, form).toordinal()
        except ValueError:
            continue
        first, last = (FIRST_DAY, LAST_DAY) if FIRST_DAY <= day <= LAST_DAY else (1, dt.date.max.toordinal())
        month_first = form.startswith("%m")
        while True:  # walk on until the new date is of the same kind
            day = first + permute(day - first, last - first + 1, key, f"date{'m' * month_first}{first}", back)
            made = dt.date.fromordinal(day)
            if (first == FIRST_DAY or not FIRST_DAY <= day <= LAST_DAY) and (not month_first or made.day > 12):
                return form.replace("%Y", f"{made.year:04d}").replace("%m", f"{made.month:02d}").replace("%d", f"{made.day:02d}")
    return text


def replace_value(kind: str, text: str, key: bytes, back: bool = False) -> str:
    """The pseudonym of one value, or the value itself where it is not valid."""
    digits = "".join(c for c in text if c in DIGITS)
    if kind == "card":
        if check_digit(digits[:-1]) != digits[-1]:
            return text
        body = permute_characters(digits[:-1], [DIGITS] * (len(digits) - 1), key, kind, back)
        return _refill(text, body + check_digit(body))
    if kind == "phone":
        code = len(re.match(r"\+?(\d*)", text)[1]) if text[0] == "+" and not text[1:].isdigit() else 0
        return _refill(text, digits[:code] + permute_characters(digits[code:], [DIGITS] * (len(digits) - code), key, kind, back))
    if kind == "address":
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return text
        return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, kind, back).to_bytes(4, "big")))
    if kind == "social":
        area, group, serial = int(digits[:3]), int(digits[3:5]), int(digits[5:])
        if area in (0, 666) or area >= 900 or not group or not serial:
            return text
        areas = [a for a in range(1, 900) if a != 666]
        rest, serial = divmod(permute((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, key, kind, back), 9999)
        return _refill(text, f"{areas[rest // 99]:03d}{rest % 99 + 1:02d}{serial + 1:04d}")
    if kind == "date":
        return _replace_date(text, key, back)
    if kind == "email":
        name, _, host = text.partition("@")
        low = name.lower()
        at = [i for i, c in enumerate(low) if c in DIGITS or c in LETTERS]
        new = permute_characters("".join(low[i] for i in at), [DIGITS if low[i] in DIGITS else LETTERS for i in at], key, kind, back)
        out = list(low)
        for i, c in zip(at, new):
            out[i] = c
        return "".join(out) + "@" + host
    return _replace_secret(text, key, back)


def replacer(key: bytes, back: bool = False) -> Callable[[str], tuple[str, int]]:
    """A function from a text to its rewritten form and the number of values replaced."""
    value = lru_cache(100_000)(lambda kind, text: replace_value(kind, text, key, back))

    def rewrite(text: str) -> tuple[str, int]:
        count = 0

        def new(match: re.Match) -> str:
            nonlocal count
            made = value(match.lastgroup or "email", match[0])
            count += made != match[0]
            return made

        if not DIGIT.search(text) and "@" not in text:
            return text, 0
        text = NUMBERS.sub(new, text)
        return (EMAIL.sub(new, text) if "@" in text else text), count

    return rewrite


def pseudonymise(docs: DataFrame, key: bytes, back: bool = False) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the number of replaced values as ``n_replaced``."""
    docs = docs.drop("n_replaced")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rewrite = replacer(key, back)
        for part in slices(batches):
            made = [(None, 0) if t is None else rewrite(t) for t in part.column("text").to_pylist()]
            at = part.schema.get_field_index("text")
            yield part.set_column(at, "text", pa.array([t for t, _ in made], part.schema.field(at).type)).append_column(
                "n_replaced", pa.array([n for _, n in made], pa.int64()))

    return docs.mapInArrow(apply, docs.withColumn("n_replaced", F.lit(0).cast("long")).schema)


def document_pseudonyms(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced.

    Whoever has ``key`` can turn the pseudonyms back. Without one, a random
    key is drawn and forgotten: values stay linked within this result only.
    """
    return pseudonymise(read_table(spark, data_dir, "documents", ["doc_id", "text"]), key or secrets.token_bytes(32))
