"""Personal data replaced by keyed surrogates of the same type, script, gender and format.

Every value is split into character classes (digits, vowels and consonants of a
script, number groups of an address).  A key puts all values with the same
classes into one ring, and each is replaced by the next one.  The same value
therefore always gets the same surrogate, no value keeps its own, and two never
share one, without any table of values seen.  Candidates that break the type's
own rule (a card's check digit, a name list of the other gender) are passed over.
"""

from __future__ import annotations

import functools
import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.common import PerWord, read_table

#: Given names with a known gender; a name's surrogate comes from its own list.
FEMALE = ("Alice", "Anna", "Carmen", "Clara", "Elena", "Emma", "Greta", "Ines", "Julia", "Laura", "Lucia", "Maria", "Marie", "Nina", "Sarah", "Sophie")
MALE = ("Adam", "Carlos", "David", "Felix", "Hans", "Hugo", "James", "Jean", "John", "Karl", "Louis", "Lukas", "Paul", "Peter", "Pierre", "Thomas")

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr")

#: Classes of characters that stand for each other; all others stay as they are.
CLASSES = (
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz",
    "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "àâéèêëîïôûùäöüáíóúãõ", "çñß", "ÀÂÉÈÊËÎÏÔÛÙÄÖÜÁÍÓÚÃÕ", "ÇÑ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
)
CLASS_OF = {c: members for members in CLASSES for c in members}
HEX = "0123456789abcdef"

_TITLES = "|".join(FEMALE_TITLES + MALE_TITLES)
_NAME = r"[^\W\d_a-zß-ÿ][^\W\d_]+"

#: A password, or a value with a digit given to a key, token or secret; the label stays.
ASSIGNED = (
    r"(?<![^\W_])(?i:(?:password|passwd|pwd)[\"']?\s?[:=]\s?[\"']?(?=[^\s\"'<>,;()\[\]{}]{4})"
    r"|(?:key|token|secret)[\"']?\s?[:=]\s?[\"']?(?=[^\s\"'<>,;()\[\]{}\d]*\d)(?=[^\s\"'<>,;()\[\]{}]{8}))"
    r"[^\s\"'<>,;()\[\]{}]+(?![(\[])"
)
LABEL = re.compile(r"\w+[\"']?\s?[:=]\s?[\"']?")

#: The entities, by type.  Order matters where two could start at the same place.
ENTITIES = re.compile(
    rf"(?P<assigned>{ASSIGNED})"
    r"|(?P<email>(?<![\w.+-])[\w+-][\w.+-]*@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w))"
    r"|(?P<secret>(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z]))"
    r"|(?P<account>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<social>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w.])\d(?:[ -]?\d){12,18}(?![\w]))"
    r"|(?P<phone>(?<!\w)\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,3}(?!\w))"
    r"|(?P<national>(?<![\w.+-])(?:\(\d{2,5}\)[ -]?\d{2,4}(?:[ -]?\d{2,4}){1,3}|\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}"
    r"|0\d(?:[ .]\d\d){4}|0\d{1,4}[ /-]\d{3,4}(?:[ -]?\d{2,4}){1,2})(?![\w-]))"
    rf"|(?P<name>(?<=\b)(?:{_TITLES})\.? {_NAME}(?: {_NAME})?)",
)

#: What every entity contains, to pass over texts and lines without any.
LIKELY = re.compile(rf"@|\d\D?\d|[0-9A-Fa-f]{{32}}|\b(?:{_TITLES})\b|(?i:key|token|secret|password|passwd|pwd)[\"']?\s?[:=]")


@functools.lru_cache(maxsize=10_000)
def exchangeable(c: str) -> str:
    """The characters that may stand for ``c``, itself included; none for signs.

    A letter outside ``CLASSES`` may become any letter of the same case among
    the 64 code points around it, which are of its script.
    """
    if c in CLASS_OF or not c.isalpha():
        return CLASS_OF.get(c, "")
    start, case = ord(c) // 64 * 64, unicodedata.category(c)
    return "".join(o for o in map(chr, range(start, start + 64)) if unicodedata.category(o) == case and o not in CLASS_OF)


def permuted(digits: list[int], sizes: list[int], key: bytes, tweak: str, *, back: bool = False) -> list[int]:
    """A keyed permutation of the numbers written with ``digits`` in the mixed base ``sizes``, or its inverse.

    Alternating halves are shifted by a keyed hash of the other half.
    """
    half = (len(digits) + 1) // 2
    parts = [digits[:half], digits[half:]]
    bases = [sizes[:half], sizes[half:]]
    for turn in reversed(range(8)) if back else range(8):
        moved, other = turn % 2, 1 - turn % 2
        seed = hashlib.blake2b(repr((tweak, turn, parts[other], sizes)).encode(), key=key, digest_size=64).digest()
        shift = int.from_bytes(seed, "big")
        out = []
        for digit, base in zip(parts[moved], bases[moved], strict=True):
            shift, step = divmod(shift, base)
            out.append((digit - step if back else digit + step) % base)
        parts[moved] = out
    return parts[0] + parts[1]


def following(digits: list[int], sizes: list[int], key: bytes, tweak: str) -> Iterator[list[int]]:
    """All other numbers of the mixed base in a keyed order, from the one after ``digits`` on.

    The order is one ring, so each number has another one next to it and no two share it.
    """
    place = permuted(digits, sizes, key, tweak)
    while True:
        for i, size in enumerate(sizes):
            place[i] = (place[i] + 1) % size
            if place[i]:
                break
        found = permuted(place, sizes, key, tweak, back=True)
        if found == digits:
            return
        yield found


def disguised(value: str, key: bytes, kind: str, fits: Callable[[str], bool] = lambda v: True, alphabet: str = "") -> str:
    """``value`` with characters replaced by others of their class, so that the result ``fits`` and differs from ``value``.

    Taking the next value that fits keeps the mapping one-to-one among values
    that fit.  Only a value without exchangeable characters stays.
    """
    classes = [alphabet if c in alphabet else exchangeable(c) for c in value]
    places = [i for i, c in enumerate(classes) if c]
    shape = kind + "".join("\0" if c else v for v, c in zip(value, classes, strict=True))
    at = [classes[i].index(value[i]) for i in places]
    for other in following(at, [len(classes[i]) for i in places], key, shape):
        out = list(value)
        for i, n in zip(places, other, strict=True):
            out[i] = classes[i][n]
        if fits("".join(out)):
            return "".join(out)
    return value


def checksum_holds(number: str) -> bool:
    """The check-digit rule of payment cards."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def account_holds(number: str) -> bool:
    """The check-digit rule of international bank account numbers."""
    plain = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def entities(text: str) -> list[re.Match]:
    """The entities of a text; what only looks like a bank account is none."""
    return [m for m in ENTITIES.finditer(text) if m.lastgroup != "account" or account_holds(m.group())]


def _given_name(name: str, key: bytes, female: bool) -> str:
    names = FEMALE if female else MALE
    if name in names:
        # A keyed order of the list; each name moves to the next one, so none keeps its own.
        order = sorted(names, key=lambda n: hashlib.blake2b(n.encode(), key=key).digest())
        return order[(order.index(name) + 1) % len(order)]
    return disguised(name, key, "name", lambda v: v not in FEMALE + MALE)


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The surrogate of one entity.

    Names keep their title, and with it their gender; a surname alone and the
    same surname after a given name change alike.  An e-mail address keeps its
    last domain label; letter case is kept, and values that differ only in case
    change alike.
    """
    if kind == "card":
        valid = checksum_holds(value)
        return disguised(value, key, kind, lambda v: checksum_holds(v) == valid)
    if kind == "secret":
        new = disguised(value.lower(), key, kind, alphabet=HEX)
        return new.upper() if value.isupper() else new
    if kind == "ip":
        parts = [int(p) for p in value.split(".")]
        return ".".join(map(str, next(following(parts, [256] * 4, key, kind))))
    if kind == "account":
        return value[:2] + disguised(value[2:], key, kind, lambda v: account_holds(value[:2] + v))
    if kind == "social":
        return disguised(value, key, kind)
    if kind == "assigned":
        label = LABEL.match(value).group()
        value = value.removeprefix(label)
        known = ENTITIES.fullmatch(value)
        return label + (surrogate(known.lastgroup, value, key) if known else disguised(value, key, kind))
    if kind == "national":
        trunk = re.match(r"\(?0?", value).group()
        return trunk + disguised(value.removeprefix(trunk), key, kind)
    if kind == "phone":
        country, rest = re.match(r"(\+\d{1,3}(?=[ (-])|\+)(.*)", value, re.S).groups()
        return country + disguised(rest, key, kind)
    if kind == "email":
        local, _, domain = value.partition("@")
        host, _, top = domain.rpartition(".")
        new = f"{disguised(local.lower(), key, 'local')}@{disguised(host.lower(), key, 'host')}.{top.lower()}"
        return new.upper() if value.isupper() else new
    title, *names = value.split(" ")
    if len(names) == 2:
        names[0] = _given_name(names[0], key, title.rstrip(".") in FEMALE_TITLES)
    names[-1] = disguised(names[-1], key, "surname")
    return " ".join([title, *names])


def replaced(text: str, known: dict[tuple[str, str], str]) -> tuple[str, int]:
    """``text`` with surrogates for its entities, and their number.

    Names found with a title are also replaced where they stand without one.
    """
    found = entities(text)
    names = {}
    for m in found:
        if m.lastgroup == "name":
            for old, new in zip(m.group().split(" ")[1:], known["name", m.group()].split(" ")[1:], strict=True):
                names.setdefault(old, new)
                names.setdefault(old.upper(), new.upper())
    one = "|".join(sorted(map(re.escape, names), key=len, reverse=True))
    mentions = re.compile(rf"\b(?:{one})(?: (?:{one}))?\b") if names else None
    out, n, at = [], len(found), 0
    for start, end, new in [*((m.start(), m.end(), known[m.lastgroup, m.group()]) for m in found), (len(text), len(text), "")]:
        between = text[at:start]
        if mentions:
            between, more = mentions.subn(lambda m: " ".join(names[w] for w in m.group().split(" ")), between)
            n += more
        out += [between, new]
        at = end
    return "".join(out), n


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the entities in ``text_col`` replaced, plus ``n_entities``.

    Null texts stay null with 0 entities.  Keep ``key`` secret: whoever has it
    can link surrogates to values.
    """
    secret = hashlib.blake2b(key.encode()).digest()

    @F.pandas_udf("text string, n int")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = PerWord(lambda entity: surrogate(*entity, secret), most=100_000)
        for texts in batches:
            yield pd.DataFrame([replaced(t, known) if t and LIKELY.search(t) else (t, 0) for t in texts], columns=["text", "n"])

    return (
        docs.withColumn("n_entities", replace(F.col(text_col)))
        .withColumn(text_col, F.col("n_entities.text"))
        .withColumn("n_entities", F.col("n_entities.n"))
    )


#: Key of the registered job; a production run passes its own.
DEFAULT_KEY = "rotate-me"


def documents_with_surrogates(spark: SparkSession, folder: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Every row of ``documents`` as ``doc_id, n_entities, text`` with its personal data replaced."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_entities(docs, key).select("doc_id", "n_entities", "text")
