"""Detect PII mentions and resolve each one to an entity.

A person is recognised by titles or a known given name before a capitalised word. Once a name is
detected that way, every occurrence of each of its words in that text counts as a mention. Titles,
initials and particles are left unchanged.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_GROUP = r"[0-9a-fA-F]{1,4}"

# Java regex for each entity kind. If several match, the first takes precedence.
PII_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{M}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{M}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"(?:{_GROUP}:){{7}}{_GROUP}|[23fF][0-9a-fA-F]{{3}}:(?:{_GROUP}:){{0,5}}(?::{_GROUP}){{1,6}}",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": r"(?<!\d\.)(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+(?=(?:[ ().-]{0,2}\d){8})\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}"
    ),
}
NAME_KIND = "name"

TITLES = "Mr Mrs Ms Mx Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Srta".split()

# Particles that may precede a surname.
NAME_PARTICLES = "da de del den der di du la le van von".split()

# Common given names that are not also ordinary words.
FEMALE_NAMES = """
    Alice Amanda Angela Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena Elizabeth
    Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria
    María Marie Mary Monika Nancy Nathalie Olivia Patricia Priya Sabine Sandra Sarah Sofia Sophie Susan Ursula
    Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна Ελένη Κατερίνα Μαρία Σοφία
""".split()
MALE_NAMES = """
    Ahmed Alejandro Andreas Andrew Anthony Antonio Carlos Charles Christopher Daniel David François George
    Hans Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Michel
    Miguel Mohammed Nicolas Paul Peter Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang
    Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей Γιάννης Γιώργος Δημήτρης Νίκος
""".split()

# An entity must not be adjacent to a digit or cased letter. Other scripts are exempt because they may not use spaces.
_START = r"(?<![\p{LC}\d])"
_END = r"(?![\p{LC}\d])"
_CAPITALISED_WORD_PATTERN = (
    r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+){0,2}"
)


@dataclass(frozen=True)
class GivenNames:
    """Given names used to detect people and infer their gender."""

    female: tuple[str, ...] = tuple(FEMALE_NAMES)
    male: tuple[str, ...] = tuple(MALE_NAMES)

    def __post_init__(self):
        if invalid_names := [
            name for name in (*self.female, *self.male) if not name.isalpha()
        ]:
            raise ValueError(f"Given names must consist of letters: {invalid_names}")


def has_entities(text: Column, names: GivenNames) -> Column:
    """Check whether a text contains PII. Each pattern runs only if a character it requires is present."""
    has_email = text.contains("@") & text.rlike(
        f"{_START}{PII_PATTERNS['email']}{_END}"
    )
    has_number = text.rlike("[0-9:]") & text.rlike(
        f"{_START}{_numeric_pii_pattern()}{_END}"
    )
    return (
        has_email
        | has_number
        | text.rlike(rf"(?=\p{{Lu}}){_START}{_person_name_pattern(names)}{_END}")
    )


def mention_pattern(text: Column, names: GivenNames) -> Column:
    """Build a regex that matches every mention in this text, including the person names detected in it."""
    person_names = F.regexp_extract_all(
        text, F.lit(f"{_START}{_person_name_pattern(names)}{_END}"), 0
    )
    capitalised_words = F.regexp_extract_all(
        F.array_join(person_names, " "), F.lit(r"\p{Lu}[^. ]+"), 0
    )
    name_words = F.array_except(capitalised_words, F.lit(TITLES))
    variants = F.concat(
        F.lit(["(?!)"]), name_words, F.transform(name_words, lambda word: F.upper(word))
    )
    # Sort descending so that a compound name is tried before its prefix.
    name_pattern = F.concat(
        F.lit(r"(?=\p{Lu})(?:"),
        F.array_join(F.sort_array(variants, asc=False), "|"),
        F.lit(")"),
    )
    return F.concat(
        F.lit(f"{_START}(?:{PII_PATTERNS['email']}|{_numeric_pii_pattern()}|"),
        name_pattern,
        F.lit(f"){_END}"),
    )


def classify_mention(mention: Column) -> Column:
    """Return the first key in `PII_PATTERNS` whose pattern matches the mention, or `NAME_KIND` if none does."""
    return F.coalesce(
        *(
            F.when(mention.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in PII_PATTERNS.items()
        ),
        F.lit(NAME_KIND),
    )


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return a mention's canonical form, removing differences in case, separators and country code."""
    digits = F.regexp_replace(mention, r"\D", "")
    national_number = F.regexp_replace(mention, r"^\+(?:[17]|\d\d)|\D", "")
    return (
        F.when(kind == "phone", F.right(national_number, F.lit(10)))
        .when(kind.isin("card", "ssn"), digits)
        .when(kind == "iban", F.translate(mention, " ", ""))
        .when(kind == "ipv4", F.regexp_replace(mention, r"\b0+(?=\d)", ""))
        .otherwise(F.lower(mention))
    )


def _numeric_pii_pattern() -> str:
    """Combine all patterns except email. Each has a digit or colon near the start, so a lookahead skips most words."""
    alternation = "|".join(
        pattern for kind, pattern in PII_PATTERNS.items() if kind != "email"
    )
    return rf"(?=[(+A-Za-f]{{0,4}}+[\d:])(?:{alternation})"


def _person_name_pattern(names: GivenNames) -> str:
    """Build the regex for a person's name. A given name that follows a title does not have to be in `names`."""
    title = rf"{_build_word_alternation(TITLES)}\.?"
    given_name = _build_word_alternation([*names.female, *names.male])
    word = f"(?!{_build_word_alternation(TITLES)}{_END}){_CAPITALISED_WORD_PATTERN}"
    prefix = f"(?:{title}(?: {title}){{0,3}}(?: {word})?|{given_name})(?: {given_name}){{0,2}}"
    return rf"(?=\p{{Lu}}){prefix}(?: ?\p{{Lu}}\.){{0,3}}(?: {_build_word_alternation(NAME_PARTICLES)}){{0,2}} {word}"


def _build_word_alternation(words: Iterable[str]) -> str:
    """Build a regex alternation grouped by first letter, so that few words are tried at each position."""
    groups = groupby(sorted(words), lambda word: word[0])
    branches = [
        f"{first_letter}(?:{'|'.join(word[1:] for word in group)})"
        for first_letter, group in groups
    ]
    return f"(?:{'|'.join(branches) or '(?!)'})"
