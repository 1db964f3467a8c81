"""Alphabets and name suffixes used to generate surrogates."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """A cased script with vowels. `name` is its Unicode script name, as used in regular expressions."""

    name: str
    vowels: str
    consonants: str
    female_endings: tuple[str, ...]
    male_endings: tuple[str, ...]
    surname_endings: tuple[str, ...]


LATIN = Script(
    "Latin",
    "aeiou",
    "bcdfghjklmnprstvz",
    ("a", "ia", "ina", "ella", "ette"),
    ("o", "us", "an", "ert", "im"),
    ("son", "er", "ley", "ez", "ard", "mann"),
)
CYRILLIC = Script(
    "Cyrillic",
    "аеиоуыэюя",
    "бвгдзклмнпрстф",
    ("а", "ия", "ена"),
    ("ий", "ан", "ей"),
    ("енко", "ич", "ук"),
)
GREEK = Script(
    "Greek",
    "αεηιουω",
    "βγδζθκλμνπρτφχ",
    ("α", "η", "ια"),
    ("ος", "ης", "ας"),
    ("ογλου", "ιου"),
)
SCRIPTS = (LATIN, CYRILLIC, GREEK)

# Surname suffixes that indicate gender and are therefore preserved in surrogates.
GENDERED_SURNAME_ENDINGS = (
    "ova ov eva ev ska ski ова ов ева ев ина ин ская ский ος ης ας ου".split()
)

DIGITS = "0123456789"

# First and last character of the replacement range for each caseless script.
OTHER_SCRIPTS = {
    "Arabic": "بغ",
    "Devanagari": "कह",
    "Han": "一龥",
    "Hangul": "가힣",
    "Hebrew": "את",
    "Hiragana": "あん",
    "Katakana": "アン",
    "Thai": "กฮ",
}
