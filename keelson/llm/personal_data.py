"""Replace personal data in texts by surrogates that look alike.

Addresses, numbers and secrets are replaced by a keyed permutation of the strings of the same shape:
letters stay letters of their script and case, digits stay digits, and everything between
them stays. A permutation never maps two values to one, so distinct people stay distinct
at any size; and equal values, in whatever document, get equal surrogates.

People are found by a title or a common given name before their surname. A common given name becomes another one of its gender and
script, by a keyed order of each list; a rarer one after a title becomes a name of the title's gender with a permutation of the old
name behind it. Surnames are permuted. No step maps two names to one, so people stay distinct without being compared, and what a
name becomes depends on the key alone, not on the other documents. Where a text names the same person again, in full or in part, the same
surrogate stands. :func:`collisions` checks all this on any documents.

Everything is a Spark SQL expression, evaluated where the documents are read, without a shuffle.

Defined cases: a null text stays null and an empty one empty; other columns, null keys and rows
that repeat pass through; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Titles before a name, and the gender they tell.
TITLES = {
    "male": ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Господин"),
    "female": ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Госпожа"),
    "any": ("Dr", "Prof", "Doctor", "Professor", "Доктор", "Профессор"),
}
# Common given names, each in one list only.
GIVEN_NAMES = {
    ("male", "Latin"): (
        "Adam", "Alexander", "Andrew", "Anthony", "Antonio", "Benjamin", "Bruno", "Carl", "Carlos", "Charles", "Christopher", "Daniel",
        "David", "Edward", "Emil", "Felix", "François", "Frank", "George", "Hans", "Henry", "Hugo", "Ivan", "Jacques", "James", "Johann",
        "John", "José", "Joseph", "Juan", "Jürgen", "Karl", "Klaus", "Leon", "Luis", "Mark", "Martin", "Michael", "Miguel", "Oscar",
        "Paul", "Pedro", "Peter", "Philippe", "Pierre", "Piotr", "Richard", "Robert", "Thomas", "William", "Wolfgang",
    ),
    ("female", "Latin"): (
        "Ada", "Alice", "Alma", "Angela", "Anna", "Barbara", "Bella", "Carmen", "Catherine", "Clara", "Claudia", "Diana", "Elena",
        "Elizabeth", "Emily", "Emma", "Flora", "Greta", "Helen", "Ingrid", "Irene", "Isabel", "Jane", "Jennifer", "Julia", "Karen",
        "Katarzyna", "Laura", "Linda", "Margaret", "Maria", "María", "Marie", "Mary", "Monika", "Patricia", "Petra", "Sabine", "Sarah",
        "Sophie", "Susan", "Teresa", "Ursula",
    ),
    ("male", "Cyrillic"): ("Александр", "Алексей", "Андрей", "Борис", "Виктор", "Владимир", "Глеб", "Дмитрий", "Иван", "Михаил", "Олег", "Пётр", "Сергей"),
    ("female", "Cyrillic"): ("Алла", "Анна", "Вера", "Галина", "Екатерина", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Татьяна"),
    ("any", "Latin"): ("Alex", "Andrea", "Chris", "Dominique", "Kim", "Luca", "Nikita", "Noel", "Robin", "Sam", "Sascha", "Toni"),
    ("any", "Cyrillic"): ("Валя", "Женя", "Саша", "Слава", "Тоша", "Шура"),
}
# Names that are ordinary words too. At the start of a sentence they are taken for the word.
WORD_NAMES = (
    "Baker", "Bill", "Bishop", "Black", "Brown", "Bush", "Chase", "Cook", "Frank", "Grace", "Grant", "Green", "Hill", "Hope", "Hunter",
    "King", "Long", "Mark", "May", "Page", "Price", "Rich", "Rose", "Stone", "Summer", "Swift", "Walker", "White", "Will", "Wood", "Young",
)

# Letters and digits that may stand for one another.
ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "àáâäçèéêëíîïñóôöùúûüßąćęłńśźżčďěňřšťůžøåæõãşğőű",
    "ÀÁÂÄÇÈÉÊËÍÎÏÑÓÔÖÙÚÛÜĄĆĘŁŃŚŹŻČĎĚŇŘŠŤŮŽØÅÆÕÃŞĞŐŰ",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
    "АБВГДЕЁЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
)
_HEX = ("0123456789abcdef",)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_GAP = r"[^\p{L}\p{N}\n]{0,6}"
# Repetition that never gives back (++) takes no stack, so words may be of any length.
_NAME = r"\p{Lu}(?:\p{L}++|['’-]\p{L}(?=\p{L}))++"
_TITLE = rf"(?:(?:{'|'.join(t for titles in TITLES.values() for t in titles)})\.? )++"
_GIVEN = rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?:{'|'.join(n for names in GIVEN_NAMES.values() for n in names)})"
_PERSON = rf"(?U:\b{_TITLE}{_NAME}(?: {_NAME})?|{_GIVEN} {_NAME})"
# A domain name has at most 127 labels.
EMAIL = r"(?<![\p{L}\p{N}])[\p{L}\p{N}][\p{L}\p{N}._+-]*+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+){0,125}\.\p{L}{2,}"
# Four numbers behind such a word are a version.
ADDRESS = rf"(?<![\d.])(?<!\b(?i:version|release|build|firmware|v)[ :.]{{0,2}}){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
PHONE = rf"\+\d{{1,3}}{_GAP}\(?\d{{2,4}}\)?{_GAP}\d{{3,4}}{_GAP}\d{{3,4}}(?!\d)"
# Without a country: an area code in brackets, groups of 3, 3 and 4 digits, or 9 to 11 digits from a 0 on.
NATIONAL_PHONE = (
    r"(?<![\p{L}\d.-])(?:\(\d{2,5}\) ?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|(?:1[ .-])?\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}"
    r"|(?=0\d{1,4}[ /.-])0(?:[ /.-]?\d){8,10})(?![\p{L}\d]|[.-]\d)"
)
# 13 to 19 digits whose check digit is right, but no book number.
CARD = r"(?<!\d)(?!97[89]\d{10}(?!\d))\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
ACCOUNT = r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
_SECRET_KEY = r"""(?i:token|secret|password|passwd|api_?key)["']?\s{0,3}[=:]\s{0,3}["']?"""
SECRET = rf"{_SECRET_KEY}[\w+/-]{{12,}}"
ENTITIES = (EMAIL, ADDRESS, PHONE, SOCIAL, CARD, ACCOUNT, SECRET, NATIONAL_PHONE, _PERSON)

# Private-use characters that mark entities while a text is taken apart.
_MARK, _LITERAL, _BEGIN, _END = "\ue000", "\ue001", "\ue002", "\ue003"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _number(digest: Column, place: Column | int) -> Column:
    """A number from 0 to 65535 out of a hex digest."""
    at = (F.lit(place) if isinstance(place, int) else place) % 61 + 1
    return F.conv(F.substr(digest, at.cast("int"), F.lit(4)), 16, 10).cast("int")


def _moved(char: Column, by: Column, alphabets: Sequence[str]) -> Column:
    """``char`` moved on in its alphabet; a character outside all of them stays."""
    result = char
    for alphabet in alphabets:
        place = F.position(char, F.lit(alphabet))
        to = F.pmod(place - 1 + by, F.lit(len(alphabet))) + 1
        result = F.when(place > 0, F.substr(F.lit(alphabet), to, F.lit(1))).otherwise(result)
    return result


def permuted(value: Column, key: str, alphabets: Sequence[str] = ALPHABETS, rounds: int = 4) -> Column:
    """A keyed permutation of the strings that have the shape of ``value``.

    Each round moves every second character by amounts that depend on the key and the
    other characters, which the next round moves in turn (a Feistel network).
    """

    def step(turn: int) -> Callable[[Column], Column]:
        def moved(chars: Column) -> Column:
            fixed = F.array_join(F.filter(chars, lambda _, i: i % 2 != turn % 2), "")
            digest = F.sha2(F.concat(F.lit(f"{key}/{turn}/"), F.size(chars).cast("string"), F.lit("/"), fixed), 256)
            return _let(
                digest,
                lambda d: F.transform(
                    chars, lambda c, i: F.when(i % 2 == turn % 2, _moved(c, _number(d, i), alphabets)).otherwise(c)
                ),
            )

        return moved

    chars = F.split(value, "")
    for turn in range(rounds):
        chars = _let(chars, step(turn))
    return F.array_join(chars, "")


def _address(value: Column, key: str) -> Column:
    """A permutation of the IPv4 addresses: a Feistel network on their halves."""

    def step(turn: int) -> Callable[[Column], Column]:
        def swapped(halves: Column) -> Column:
            digest = F.sha2(F.concat(F.lit(f"{key}/ip/{turn}/"), halves[1].cast("string")), 256)
            return F.array(halves[1], (halves[0] + _number(digest, 0)) % 65536)

        return swapped

    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    halves = _let(octets, lambda o: F.array(o[0] * 256 + o[1], o[2] * 256 + o[3]))
    for turn in range(4):
        halves = _let(halves, step(turn))
    pairs = F.transform(halves, lambda h: F.concat_ws(".", F.floor(h / 256).cast("string"), (h % 256).cast("string")))
    return F.array_join(pairs, ".")


def _title(value: Column) -> Column:
    return F.regexp_extract(value, f"^{_TITLE}", 0)


def _untitled(value: Column) -> Column:
    return F.regexp_replace(value, f"^{_TITLE}", "")


def _other_names(key: str) -> dict[str, str]:
    """Every common given name with the next one of its list in a keyed order, so none stays and no two become one."""
    others = {}
    for names in GIVEN_NAMES.values():
        order = sorted(names, key=lambda name: hashlib.sha256(f"{key}/{name}".encode()).digest())
        others |= zip(order, order[1:] + order[:1], strict=True)
    return others


def _person(value: Column, key: str) -> Column:
    """Title, given name and surname, as far as ``value`` has them."""
    title, name = _title(value), _untitled(value)
    given = F.regexp_extract(name, r"^(\S+) ", 1)
    cyrillic = name.rlike(r"^\p{IsCyrillic}")
    names = F
    for gender in ("female", "male", "any"):
        told = title.rlike(rf"(?:^| )(?:{'|'.join(TITLES[gender])})\.? ")
        names = names.when(told & cyrillic, F.array(*map(F.lit, GIVEN_NAMES[gender, "Cyrillic"])))
        names = names.when(told, F.array(*map(F.lit, GIVEN_NAMES[gender, "Latin"])))
    digest = F.sha2(F.concat(F.lit(f"{key}/name/"), name), 256)
    rare = F.concat(_let(names, lambda n: F.get(n, _number(digest, 0) % F.size(n))), F.lit(" "), permuted(given, f"{key}/1"))
    common = F.try_element_at(F.create_map(*[F.lit(n) for pair in _other_names(key).items() for n in pair]), given)
    surname = permuted(F.regexp_extract(name, r"(\S+)$", 1), f"{key}/0")
    return F.concat(title, F.when(given != "", F.concat(F.coalesce(common, rare), F.lit(" "))).otherwise(""), surname)


def _named(value: Column, key: str, people: Column) -> Column:
    """The surrogate of a person, or of a further mention of one of ``people``."""
    called = F.filter(people, lambda p: F.concat(F.lit(" "), _untitled(p), F.lit(" ")).contains(F.concat(F.lit(" "), value, F.lit(" "))))

    def part(both: Column) -> Column:
        old, new = both[0], _untitled(both[1])
        return (
            F.when(value == old, both[1])
            .when(value == _untitled(old), new)
            .when(old.endswith(F.concat(F.lit(" "), value)), F.regexp_extract(new, r"(\S+)$", 1))
            .otherwise(F.regexp_extract(new, r"^(\S+)", 1))
        )

    return _let(_let(F.coalesce(F.get(called, F.lit(0)), value), lambda o: F.array(o, _person(o, key))), part)


def surrogate(value: Column, key: str, people: Column | None = None) -> Column:
    """The surrogate of one detected entity; ``people`` are the people named in its text."""
    people = F.array().cast("array<string>") if people is None else people
    # A mail address keeps its top-level domain, a phone number its country, a secret its label.
    kept = F.when(value.contains("@"), F.regexp_extract(value, r"(\.\p{L}+)$", 1)).otherwise("")
    label = F.regexp_extract(value, rf"^(\+\d{{1,3}}|{_SECRET_KEY})", 1)
    inner = F.substr(value, F.length(label) + 1, F.length(value) - F.length(label) - F.length(kept))
    return (
        F.when(value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), _address(value, key))
        .when(value.rlike(rf"^(?:{_PERSON}|{_NAME}(?: {_NAME})?)$"), _named(value, key, people))
        .when(inner.rlike("^(?=.*[a-f])[0-9a-f]{12,}$"), F.concat(label, permuted(inner, key, _HEX)))
        .otherwise(F.concat(label, permuted(inner, key), kept))
    )


def _names_someone(text: Column) -> Column:
    titled = reduce(or_, (text.contains(title) for titles in TITLES.values() for title in titles))
    return titled | text.rlike(rf"{_GIVEN} \p{{Lu}}")


def _may_hold_any(text: Column) -> Column:
    """False only for texts without personal data: a quick look before the full patterns."""
    return text.rlike(r"[\d@=:]") | _names_someone(text)


def _people(text: Column) -> Column:
    """The people named in a text, those with a title first."""
    found = _let(
        F.array_distinct(F.regexp_extract_all(text, F.lit(_PERSON), F.lit(0))),
        lambda people: F.concat(F.filter(people, lambda p: _title(p) != ""), F.filter(people, lambda p: _title(p) == "")),
    )
    return F.when(_names_someone(text), found).otherwise(F.array().cast("array<string>"))


def _is_personal(value: Column) -> Column:
    """False for digits that look like a card number but have a wrong check digit."""
    return ~value.rlike(f"^{CARD}$") | F.call_function("luhn_check", F.regexp_replace(value, "[ -]", ""))


def _taken_apart(text: Column, people: Column) -> Column:
    """The text in segments; those that begin with :data:`_BEGIN` are entities."""
    escaped = F.replace(text, F.lit(_MARK), F.lit(_MARK + _LITERAL))
    names = F.transform(people, _untitled)
    within = F.lit(r"(?<=[\p{L}\p{N}],? )")
    parts = F.transform(
        F.flatten(F.transform(names, lambda n: F.split(n, " "))), lambda p: F.when(p.isin(*WORD_NAMES), F.concat(within, p)).otherwise(p)
    )
    mentions = F.array_join(F.concat(names, parts), "|")
    known = "|".join(ENTITIES)
    pattern = F.when(F.size(people) == 0, F.lit(known)).otherwise(
        F.concat(F.lit(rf"{known}|(?<![\p{{L}}\p{{N}}])(?:"), mentions, F.lit(r")(?![\p{L}\p{N}])"))
    )
    marked = F.regexp_replace(escaped, pattern, F.lit(f"{_MARK}{_BEGIN}$0{_MARK}{_END}"))
    return F.split(marked, _MARK)


def entities(text: Column) -> Column:
    """The personal data found in a text, in order; null for a null text."""
    none = F.array().cast("array<string>")
    marked = _let(_people(text), lambda people: F.filter(_taken_apart(text, people), lambda x: x.startswith(_BEGIN)))
    found = F.filter(F.transform(marked, lambda x: F.substr(x, F.lit(2))), _is_personal)
    return F.when(~_may_hold_any(text), none).otherwise(found)


def collisions(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``surrogate`` and ``values`` of different entities in ``docs`` that would become one. There should be none."""
    found = docs.select(F.explode(entities(F.col(text))).alias("value")).distinct()
    alike = found.groupBy(surrogate(F.col("value"), key).alias("surrogate")).agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("a"), F.max("value").alias("b"))
    return alike.where("n > 1").select("surrogate", F.array("a", "b").alias("values"))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced.

    ``key`` is the secret that fixes the surrogates: the same key gives the same ones.
    """

    def rebuilt(segment: Column, people: Column) -> Column:
        rest = F.substr(segment, F.lit(2))
        return (
            F.when(segment.startswith(_BEGIN), F.when(_is_personal(rest), surrogate(rest, key, people)).otherwise(rest))
            .when(segment.startswith(_LITERAL), F.concat(F.lit(_MARK), rest))
            .when(segment.startswith(_END), rest)
            .otherwise(segment)
        )

    replaced = _let(
        _people(F.col(text)),
        lambda people: F.array_join(F.transform(_taken_apart(F.col(text), people), lambda segment: rebuilt(segment, people)), ""),
    )
    return docs.withColumn(text, F.when(_may_hold_any(F.col(text)), replaced).otherwise(F.col(text)))
