"""Replacing personal data in texts by surrogates of the same kind and form.

Email addresses, phone numbers, IP addresses, payment cards, US social
security numbers and names of persons are found by their form, and so is every
mention of a person by a part of a name that the same text has in full.  Each is
replaced by another of its kind: digits by digits, vowels by vowels of the same
script, a listed given name by one of the same gender and script; card numbers
keep their check digit right.  Titles, country codes and separators stay.

A surrogate is a keyed permutation of the original's own form.  So the same
entity gets the same surrogate in every document without any shared table,
different entities never get the same one, and nobody without the key can go
back.  ``surrogate_collisions`` checks that over a whole result.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtally.llm.columns import free_name
from moodtally.llm.packing import TOKENIZER

_ALPHABETS = (
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäãåéèêëíìîïóòôöõúùûü", "çñýšžčřćđł",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "άέήίόύώ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ",
    "".join(map(chr, range(0x4E00, 0x9FA6))),
)
_PLACE = {c: (a, i) for a in _ALPHABETS for i, c in enumerate(a)}

# Common given names: script and gender alike within a line.
GIVEN_NAMES = (
    ("James", "John", "Robert", "Michael", "William", "David", "Thomas", "Daniel", "Peter", "Paul", "Hans", "Pierre", "Carlos"),
    ("Mary", "Patricia", "Jennifer", "Linda", "Elizabeth", "Susan", "Sarah", "Anna", "Laura", "Julia", "Ursula", "Marie", "Carmen"),
    ("Иван", "Пётр", "Сергей", "Алексей", "Дмитрий", "Николай", "Андрей"),
    ("Анна", "Мария", "Ольга", "Елена", "Наталья", "Ирина", "Светлана"),
    ("Γιώργος", "Νίκος", "Δημήτρης", "Κώστας"),
    ("Μαρία", "Ελένη", "Κατερίνα", "Σοφία"),
)
TITLES = ("Mr", "Mrs", "Ms", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Господин", "Госпожа", "Κύριος", "Κυρία")

_NAME = r"[^\W\d_a-zà-öø-ÿα-ωа-я][^\W\d_]+"
_GIVEN = {n: names for names in GIVEN_NAMES for n in names}
_PERSON = re.compile(
    rf"\b(?:(?:{'|'.join(TITLES)})\b\.? (?P<titled>{_NAME}(?: {_NAME})?)|(?P<listed>(?:{'|'.join(_GIVEN)}) {_NAME}))"
)
_CAPITALISED = re.compile(rf"\b{_NAME}\b")
_NUMBERS = re.compile(
    r"(?<![\w.+-])(?:"
    r"(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w-]|\.\d)"
    r"|(?P<card>(?:[3-6]\d{3}|2(?:22[1-9]|2[3-9]\d|[3-6]\d\d|7[01]\d|720))([ -]?)(?:\d{4}\3\d{4}\3\d{4}|\d{6}\3\d{5}))(?![\w-])"
    r"|(?P<ssn>\d{3}-\d\d-\d{4})(?![\w-])"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}|\+\d{8,15})(?![\w-]))"
)
_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]+@[^\W_](?:[\w-]*\.)+[^\W\d_]{2,}")
_RESERVED = re.compile(r"(?:(?:^|\.)example\.(?:com|net|org)|\.(?:example|test|invalid))$", re.I)
# Where the surrogates of all other addresses lie.
_OWN_DOMAIN = ".mail.example"


def permuted(values: list[int], sizes: list[int], secret: str) -> list[int]:
    """A keyed permutation of all lists with ``0 <= values[i] < sizes[i]``."""
    half = len(values) // 2
    (a, sa), (b, sb) = (values[:half], sizes[:half]), (values[half:], sizes[half:])
    for turn in range(8):
        noise = hashlib.shake_256(f"{secret}|{turn}|{b}|{sizes}".encode()).digest(4 * len(a))
        a = [(v + int.from_bytes(noise[4 * i : 4 * i + 4])) % s for i, (v, s) in enumerate(zip(a, sa))]
        (a, sa), (b, sb) = (b, sb), (a, sa)
    return a + b


def _letters(text: str, secret: str) -> str:
    """``text`` with every known letter and digit replaced within its alphabet; case and the rest stay."""
    at = [i for i, c in enumerate(text) if c.lower() in _PLACE]
    alphabets, values = zip(*(_PLACE[text[i].lower()] for i in at)) if at else ((), ())
    out = list(text)
    for i, alphabet, v in zip(at, alphabets, permuted(list(values), [len(a) for a in alphabets], secret)):
        out[i] = alphabet[v].upper() if text[i] != text[i].lower() else alphabet[v]
    return "".join(out)


def _check_sum(digits: str) -> int:
    doubled = [int(d) * (1 + (i % 2 == len(digits) % 2)) for i, d in enumerate(digits)]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def _low_starts(number: str) -> list[bool]:
    return [group[0] in "01" for group in re.findall(r"\d+", number)]


@lru_cache(100_000)
def surrogate(kind: str, entity: str, key: str) -> str:
    """The replacement for ``entity``; the same for the same arguments everywhere."""
    secret = f"{key}|{kind}"
    if kind == "ip":
        return ".".join(map(str, permuted([int(x) for x in entity.split(".")], [256] * 4, secret)))
    if kind == "email":
        # The result lies in a reserved domain, so that it is nobody's address.
        kept = None if entity.endswith(_OWN_DOMAIN) else _RESERVED.search(entity.rpartition("@")[2])
        if not kept:
            return _letters(entity, secret) + _OWN_DOMAIN
        new = entity.removesuffix(kept[0])
        while True:
            new = _letters(new, secret)
            if not (new + kept[0]).endswith(_OWN_DOMAIN):
                return new + kept[0]
    if kind == "card":
        digits = re.sub(r"\D", "", entity)
        new = digits[0] + _letters(digits[1:-1], secret)
        # Only some numbers from 2 on are cards: go on until the new one is, too.
        while digits[0] == "2" and not "2221" <= new[:4] <= "2720":
            new = digits[0] + _letters(new[1:], secret)
        new += str((int(digits[-1]) + _check_sum(digits[:-1] + "0") - _check_sum(new + "0")) % 10)
        return re.sub(r"\d", lambda _, d=iter(new): next(d), entity)
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d|", entity)[0]
        # Go on until groups of digits start with 0 or 1 where they did: area codes stay possible ones.
        new = own = entity[len(country) :]
        while True:
            new = _letters(new, secret + country)
            if _low_starts(new) == _low_starts(own):
                return country + new
    if kind == "person":
        return " ".join(_given(w, key) if w in _GIVEN else _other_name(w, secret) for w in entity.split(" "))
    return _letters(entity, secret)


def _other_name(name: str, secret: str) -> str:
    """A name that isn't listed, as those stand for each other."""
    while (name := _letters(name, secret)) in _GIVEN:
        pass
    return name


def _given(name: str, key: str) -> str:
    """The next name of the same line, in an order that the key sets."""
    order = sorted(_GIVEN[name], key=lambda n: hashlib.sha256(f"{key}|{n}".encode()).digest())
    return order[(order.index(name) + 1) % len(order)]


@lru_cache(4)
def ordinary_words(tokenizer: str) -> frozenset[str]:
    """Capitalised words that are no names when they stand alone, such as Will or May.

    A tokenizer's vocabulary lists frequent words first; these have their
    lower-case form about as early as the other one.
    """
    with open(tokenizer) as file:
        place = {w[1:]: i for w, i in json.load(file)["model"]["vocab"].items() if w[0] == "\u0120"}
    return frozenset(w for w, i in place.items() if w[:1].isupper() and place.get(w.lower(), 2 * i) < 2 * i)


def entities(text: str, ordinary: frozenset[str] = frozenset()) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of each entity, in order, none overlapping.

    Of a person's name, parts that are ``ordinary`` words don't count as
    mentions of the person.
    """
    found = []
    if "@" in text:
        found += [(*m.span(), "email") for m in _EMAIL.finditer(text)]
    if any(c in text for c in "0123456789"):
        found += [(*m.span(m.lastgroup), m.lastgroup) for m in _NUMBERS.finditer(text)]
    if any(t in text for t in TITLES) or any(n in text for n in _GIVEN):
        persons = [m.span(m.lastgroup) for m in _PERSON.finditer(text)]
        found += [(*span, "person") for span in persons]
        # Later or earlier mentions by a part of the name; a surrogate is made part by part, so they still fit.
        parts = {part for start, end in persons for part in text[start:end].split(" ")} - ordinary
        if parts:
            found += [(*m.span(), "person") for m in _CAPITALISED.finditer(text) if m[0] in parts]
    out, end = [], 0
    # Of entities that start together, the longest counts.
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if entity[0] >= end:
            out.append(entity)
            end = entity[1]
    return out


def replace_personal_data(
    documents: DataFrame, key: str, found: str | None = "entities", tokenizer_dir: str | None = None
) -> DataFrame:
    """``documents`` with surrogates in ``text``, and the column ``found`` unless it is None.

    ``found`` lists what was replaced, as structs ``kind, start, entity_hash,
    surrogate``; ``start`` counts characters of the original text, and the hash
    tells entities apart without showing them.  A column of that name is
    replaced, and ``n_chars``, if there is one, follows the text.  Null texts
    stay null.  ``tokenizer_dir`` defaults to the environment variable
    TOKENIZER_DIR; see ``ordinary_words``.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    kind = "text string, found array<struct<kind:string,start:int,entity_hash:string,surrogate:string>>"

    @F.pandas_udf(kind)
    def replaced(texts: pd.Series) -> pd.DataFrame:
        new, lists, ordinary = [], [], ordinary_words(tokenizer)
        for text in texts:
            parts, listed, end = [], [], 0
            for start, stop, what in entities(text, ordinary) if text else ():
                old = text[start:stop]
                other = surrogate(what, old, key)
                parts += [text[end:start], other]
                digest = hashlib.sha256(f"{key}|{what}|{old}".encode()).hexdigest()
                listed.append({"kind": what, "start": start, "entity_hash": digest, "surrogate": other})
                end = stop
            new.append("".join([*parts, text[end:]]) if parts else text)
            lists.append(listed)
        return pd.DataFrame({"text": new, "found": lists})

    result = free_name(documents, "replaced")
    out = documents.withColumn(result, replaced("text"))
    text = F.col(f"{result}.text")
    new = {"text": text, "n_chars": F.coalesce(F.length(text), F.col("n_chars"))}
    columns = [new[c].alias(c) if c in new else F.col(f"`{c}`") for c in documents.columns if c != found]
    return out.select(*columns, *([F.col(f"{result}.found").alias(found)] if found else []))


def surrogate_collisions(replaced: DataFrame, found: str = "entities") -> DataFrame:
    """``kind, surrogate, n`` for surrogates that stand for several entities; no rows if all is well."""
    return (
        replaced.select(F.explode(found).alias("e"))
        .select("e.kind", "e.surrogate", "e.entity_hash")
        .distinct()
        .groupBy("kind", "surrogate")
        .agg(F.count("*").alias("n"))
        .filter("n > 1")
    )
