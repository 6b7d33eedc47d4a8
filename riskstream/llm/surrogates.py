"""Personal data replaced by keyed surrogates of the same type and format.

Emails, phone, card, bank account and social security numbers, network addresses, secrets,
and names after a title or an introduction ("my name is") are replaced; such a name is
replaced wherever its text mentions it. A surrogate is the original's place among all
strings of its format, moved by a keyed permutation: digits stay digits, letters stay in
their script, in upper or lower case, and vowels stay vowels where the script has both. So the same entity has the same surrogate everywhere, two
entities never share one, and none is its own surrogate. This holds by construction, also
between tasks that know nothing of each other. Titles stay, and with them the gender that
they state; so does the last letter of a name in scripts with capitals, which often shows it too.

Null texts stay null. Names that no title or introduction stands before aren't found.
"""

from __future__ import annotations

import hashlib
import hmac
import math
import re
import unicodedata
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskstream.llm.tables import read_table

#: Characters that may stand for each other. For letters of other scripts, `alphabet` has the rule.
CLASSES = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "àáâäèéêëìíîïòóôöùúûü",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
]
#: Characters that are permuted together.
PIECE = 128

HEX = ["0123456789abcdef", "0123456789ABCDEF"]

ENTITIES = re.compile(
    r"(?<![\w.+%-])(?P<email>[\w.+%-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?<![0-9A-Za-z])(?P<secret>(?=[A-Fa-f]*\d)(?:[0-9a-f]{32,}|[0-9A-F]{32,}))(?![0-9A-Za-z])"
    r"|(?<![\d.])(?P<address>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\d]|\.\d)"
    r"|(?<![0-9A-Za-z])(?P<account>[A-Z]{2}\d{2}(?=(?:[A-Z ]{0,9}\d){8})(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![0-9A-Za-z])"
    r"|(?<![\w-])(?P<security>\d{3}-\d{2}-\d{4})(?![\w-])"
    r"|(?<!\d)(?P<card>\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{4})(?!\d)"
    r"|(?<![\w+])(?P<phone>\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}|(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\(?0\d{2,4}(?:\) ?|[ /-])\d{3,4}[ -]?\d{3,5})(?!\d)"
    r"|(?<![0-9A-Za-z])(?P<prefix>AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abeoprs]-|[spr]k[-_](?:live_|test_|proj-)?|eyJ)(?P<token>(?=[\w-]*\d)[\w-]{16,}(?:\.[\w-]+)*)"
    r"|(?P<begin>-----BEGIN [A-Z ]*PRIVATE KEY-----)(?P<body>[^-]+)"
    r"|(?P<label>(?:[Pp]ass(?:word|wd|phrase)|PASSWORD|[Ss]ecret|SECRET|[Tt]oken|TOKEN|[Aa]pi[_-]?[Kk]ey|API_?KEY)[\"']?\s{0,3}[:=]\s{0,3}[\"']?)"
    r"(?P<value>(?=[^\s\"'<>,;]*\d)[^\s\"'<>,;]{6,})"
)

#: What every entity has, found much faster than the entities: most texts have none.
_SIGNS = re.compile(r"[\d@]|PRIVATE KEY")

#: Titles after which a name may also be written in lower case, those after which it may not, and introductions.
TITLES = ("Mr", "Mrs", "Herr", "Herrn", "Frau")
OTHER_TITLES = ("Ms", "Dr", "Prof", "Professor", "Fräulein", "Monsieur", "Madame", "Mme", "Mlle", "Señor", "Señora", "Sra", "Srta")
INTRODUCTIONS = ("y name is", "ein Name ist", "ch heiße", "e m'appelle", "e m’appelle", "e llamo", "i nombre es")
_BEFORE_NAMES = re.compile(rf"\b(?:{'|'.join(TITLES + OTHER_TITLES)})\b|{'|'.join(INTRODUCTIONS)}")

#: What stands before a name, and what can be the name after it: words, initials, and particles such as "van der" between them.
#: Names in scripts without capitals have up to two words, or up to three characters where words aren't separated.
NAMED = regex.compile(
    rf"(?:\b(?:(?P<title>{'|'.join(TITLES)})|{'|'.join(OTHER_TITLES)})\b\.?|(?:{'|'.join(INTRODUCTIONS)})) (?:(?:Dr|Prof|Professor)\b\.? )*"
    r"(?=(?P<name>[\p{Han}\p{Hangul}\p{Hiragana}\p{Katakana}]{2,3}|\p{Lo}[\p{Lo}\p{M}]+(?: \p{Lo}[\p{Lo}\p{M}]+)?"
    r"|(?:\p{Lu}\. ?)*(?:\p{Lu}['’])?[\p{L}\p{M}]{2,}(?:['’-][\p{L}\p{M}]+)*"
    r"(?: (?:(?:van|von|vom|der|den|de|del|della|di|da|dos|du|la|le|zu|zur|bin|al|el) )*\p{Lu}(?:\.|[\p{L}\p{M}'’-]+))*))"
)

#: Words that end a name though they may begin with a capital letter. Right after a title only those in lower case and titles do.
NO_NAMES = set(
    "a an and are as at but by for from had has have he her his i if in is it its my of on or our said she that the their they this to was we were"
    " who with you mr mrs ms dr aber als auf aus bei das dem den der des die ein eine er es frau für hat herr herrn ich ihr im ist mit"
    " oder sie sind und von war wir zu".split()
)
_LETTERS = regex.compile(r"[\p{L}\p{M}]+")
_UNSEPARATED = regex.compile(r"[\p{Han}\p{Hangul}\p{Hiragana}\p{Katakana}]")


def names_after_titles(text: str) -> set[str]:
    """The words of all names that stand after a title or an introduction somewhere in the text."""
    names = set()
    if not _BEFORE_NAMES.search(text):
        return names
    for found in NAMED.finditer(text):
        for k, word in enumerate(_LETTERS.findall(found["name"])):
            small = word[0].islower()
            if len(word) > 1 and word.lower() in NO_NAMES and small == (k == 0) or word in TITLES + OTHER_TITLES or small and k == 0 and not found["title"]:
                break
            if len(word) > 1 and (not small or k == 0):
                names.add(word)
    return names


def _mentions(names: set[str]) -> regex.Pattern:
    """Finds these names, alone or together, also in capitals; initials before them count as part of them."""
    # a name in lower case may be a common word elsewhere, so it counts only after its title
    titled = "|".join(rf"(?<=\b{title}{dot} )" for title in TITLES for dot in ("", r"\."))
    forms = {form for name in names for form in ((name, name.upper()) if name[0].isupper() else (name,))}
    inside = [form for form in forms if _UNSEPARATED.match(form)]  # such names have no boundaries
    words = [f"(?:{titled}){form}" if form[0].islower() else form for form in forms if form not in inside]
    found = sorted(inside, key=len, reverse=True)
    if words:
        one = rf"(?:{'|'.join(sorted(words, key=len, reverse=True))})(?![\p{{L}}\p{{M}}\p{{N}}])"
        found.append(rf"(?<![\p{{L}}\p{{M}}\p{{N}}])(?:\p{{Lu}}\. ?)*{one}(?:[ '’-](?:\p{{Lu}}\. )*{one})*")
    return regex.compile("|".join(found))


def _other_name(key: bytes, name: str) -> str:
    """The surrogate of one word of a name, the same in capitals."""
    if len(name) == 1:
        return surrogate(key, name)
    if name.lower() == name.upper():
        return surrogate(key, name)
    plain = name.capitalize() if name.isupper() else name
    other = surrogate(key, plain[:-1]) + plain[-1]
    return other.upper() if name.isupper() else other


def _half(key: bytes, size: int, n: int, value: int, bits: int) -> int:
    digest = hmac.digest(key, f"{size},{n},{value}".encode(), "sha512")
    return int.from_bytes(digest * (bits // 512 + 1), "big") & ((1 << bits) - 1)


def permuted(key: bytes, value: int, size: int, back: bool = False) -> int:
    """A keyed permutation of the numbers below `size`, or its inverse: Feistel rounds, repeated until below it."""
    bits = max(1, math.ceil((size - 1).bit_length() / 2))
    while True:
        left, right = value >> bits, value & ((1 << bits) - 1)
        for n in range(6):
            if back:
                left, right = right ^ _half(key, size, 5 - n, left, bits), left
            else:
                left, right = right, left ^ _half(key, size, n, right, bits)
        value = left << bits | right
        if value < size:
            return value


@lru_cache(1 << 16)
def alphabet(x: str) -> str:
    """The characters that may stand for a letter outside `CLASSES`: those of its category among its 128 neighbours.

    Everything else, accents on their own included, stands for itself.
    """
    category = unicodedata.category(x)
    if category[0] not in "LM" or "\u0300" <= x < "\u0370":
        return x
    first = ord(x) & ~127
    return "".join(y for y in map(chr, range(first, first + 128)) if unicodedata.category(y) == category and not any(y in c for c in CLASSES))


def surrogate(key: bytes, text: str, classes: list[str] = CLASSES) -> str:
    """Another string of the same format; different strings have different ones. Long strings are replaced piece by piece."""
    if len(text) > PIECE:
        return "".join(surrogate(key + str(k).encode(), text[k : k + PIECE], classes) for k in range(0, len(text), PIECE))
    alphabets = [next((c for c in classes if x in c), None) or alphabet(x) for x in text]
    size = math.prod(map(len, alphabets))
    if size < 2:
        return text
    value = 0
    for x, own in zip(text, alphabets):
        value = value * len(own) + own.index(x)
    value = permuted(key, (permuted(key, value, size) + 1) % size, size, back=True)  # a step along a keyed cycle: never itself
    found = []
    for own in reversed(alphabets):
        value, k = divmod(value, len(own))
        found.append(own[k])
    return "".join(reversed(found))


def _check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    doubled = [int(x) * (2 - k % 2) for k, x in enumerate(reversed(digits))]
    return str(-sum(x // 10 + x % 10 for x in doubled) % 10)


def _account_check(country: str, account: str) -> int:
    """The two digits after the country that make a bank account number valid."""
    return 98 - int("".join(str(int(x, 36)) for x in account.replace(" ", "") + country) + "00") % 97


def replaced(found: re.Match, key: bytes) -> str:
    """The surrogate of one entity."""
    text = found[0]
    if found["email"]:
        return surrogate(key, text.lower()) + ".example"  # a domain that nobody can have
    if found["secret"]:
        return surrogate(key, text, [HEX[text.upper() == text]])
    if found["address"]:
        value = int.from_bytes(map(int, text.split(".")), "big")
        value = permuted(key, (permuted(key, value, 2**32) + 1) % 2**32, 2**32, back=True)
        return ".".join(map(str, value.to_bytes(4, "big")))
    if found["account"]:
        country, check, account = text[:2], int(text[2:4]), text[4:]
        other = surrogate(key, account)
        check += _account_check(country, other) - _account_check(country, account)  # valid if the original is
        return f"{country}{(check - 2) % 97 + 2:02}{other}"
    if found["security"]:
        return surrogate(key + b"security", text)
    if found["card"]:
        digits = re.sub(r"\D", "", text)
        valid = _check_digit(digits[:-1]) == digits[-1]
        number = surrogate(key, digits[:-1])
        number += _check_digit(number) if valid else str((int(_check_digit(number)) + int(digits[-1]) - int(_check_digit(digits[:-1]))) % 10)
        return found["gap"].join(number[k : k + 4] for k in range(0, 16, 4))
    if found["phone"]:
        country = re.match(r"\+\d{1,3}(?=\D)|", text)[0]
        return country + surrogate(key + country.encode(), text[len(country) :])
    kept, secret = next((found[x], found[y]) for x, y in (("prefix", "token"), ("begin", "body"), ("label", "value")) if found[x])
    return kept + surrogate(key, secret)


def without_personal_data(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with surrogates, and how many it has; null stays null."""
    if not text:
        return text, 0
    names = names_after_titles(text)
    has_entities = _SIGNS.search(text)
    if not names:
        return ENTITIES.subn(lambda found: replaced(found, key), text) if has_entities else (text, 0)
    mentions = _mentions(names)
    parts, at, n = [], 0, 0

    def renamed(found: re.Match) -> str:
        return _LETTERS.sub(lambda word: _other_name(key + b"name", word[0]), found[0])

    for found in [*(ENTITIES.finditer(text) if has_entities else ()), None]:
        part, more = mentions.subn(renamed, text[at : found.start() if found else len(text)])
        parts.append(part)
        n += more
        if found:
            parts.append(replaced(found, key))
            at, n = found.end(), n + 1
    return "".join(parts), n


def replace_personal_data(text: str | Column, key: bytes) -> Column:
    """A column with the struct (text, n_replaced) for a text column. The key must be kept secret."""

    @F.arrow_udf(StructType().add("text", "string").add("n_replaced", "long"))
    def replace(texts: pa.Array) -> pa.Array:
        rows = [without_personal_data(x.as_py(), key) for x in texts]
        return pa.StructArray.from_arrays([pa.array([x[k] for x in rows], kind) for k, kind in enumerate((pa.string(), pa.int64()))], ["text", "n_replaced"])

    return replace(text)


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced.

    The key is the setting `riskstream.surrogates.key`; without it, a key that follows from
    the name of the setting, which protects nobody and only suits trials.
    """
    name = "riskstream.surrogates.key"
    key = hashlib.sha256(spark.conf.get(name, name).encode()).digest()
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", replace_personal_data("text", key).alias("found")).select("doc_id", "found.*")
