"""Dense text feature extraction. Each distinct word in a batch is processed only once."""

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedhouse.llm.batches import split_words

# Common insults and swear words in English, German, French and Spanish.
ABUSIVE_WORDS = """
    asshole bastard bitch bullshit clown creep cretin disgusting dumb dumbass fool fuck fucking garbage idiot
    idiots imbecile jerk loser losers moron morons pathetic scum scumbag shit stupid trash ugly useless worthless
    abschaum arschloch dummkopf scheiße trottel vollidiot
    abruti connard crétin imbécile merde ordure salaud
    basura cabrón estúpido gilipollas idiota imbécil mierda
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself you're u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros
""".split()

FEATURE_NAMES = (
    "words",
    "abusive_count",
    "abusive_density",
    "learned_weight",
    "learned_weight_density",
    "learned_density",
    "certain_weight",
    "certain_weight_density",
    "top_weight",
    "distinct_offensive",
    "offensive_density",
    "peak_offensive",
    "second_person_density",
    "addressed_share",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

# An offensive word within this many words of a second-person pronoun counts as directed at someone.
_SECOND_PERSON_WINDOW = 3

# `peak_offensive` is the maximum count of offensive words in a sliding window of this many words.
_DENSITY_WINDOW = 100

# Map leetspeak digits and symbols to letters, and remove separators.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "._-")
_OBFUSCATION_PATTERN = (
    r"\pL[0-9@$!*#]+\pL|^[013457]\pL{3}|^(?:\pL[._-]){3}|a{3}|e{3}|i{3}|o{3}|u{3}"
)
_MAX_OBFUSCATED_LENGTH = 40
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…–—"


@dataclass(frozen=True)
class Lexicon:
    """Words learned from labels, with log odds ratios (`weights`) and statistical significance flags (`certain`)."""

    words: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    certain: tuple[bool, ...] = ()


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURE_NAMES` order."""
    words, codes, offsets = split_words(texts)
    normalized = normalize_words(words)
    lexicon_index = (
        pc.index_in(normalized, pa.array(lexicon.words, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    weight = np.append(lexicon.weights, 0.0)[lexicon_index]
    is_significant = np.append(lexicon.certain, 0)[lexicon_index] > 0
    is_obfuscated = _to_numpy_mask(
        pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    )
    is_abusive = _to_numpy_mask(pc.is_in(normalized, pa.array(ABUSIVE_WORDS)))
    is_abusive[is_obfuscated] = [
        _is_obfuscated_abuse(word)
        for word in normalized.filter(is_obfuscated).to_pylist()
    ]
    is_pronoun = _to_numpy_mask(pc.is_in(normalized, pa.array(SECOND_PERSON_PRONOUNS)))
    word_lengths = pc.utf8_length(normalized).to_numpy()

    word_counts = np.diff(offsets)
    text_ids = np.repeat(np.arange(len(texts)), word_counts)
    per_word = 1 / np.maximum(word_counts, 1)

    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, word_values[codes], len(texts))

    def max_by_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, text_ids[positions], values)
        return maxima

    offensive_pos = np.flatnonzero((is_abusive | is_significant)[codes])
    learned_pos = np.flatnonzero((lexicon_index >= 0)[codes])
    offensive_text_ids = text_ids[offensive_pos]
    pronoun_pos = np.flatnonzero(is_pronoun[codes])

    def count_near_offensive(
        positions: np.ndarray, before: int, after: int
    ) -> np.ndarray:
        start = np.maximum(offensive_pos - before, offsets[offensive_text_ids])
        end = np.minimum(offensive_pos + after + 1, offsets[offensive_text_ids + 1])
        return positions.searchsorted(end) - positions.searchsorted(start)

    n_offensive = np.bincount(offensive_text_ids, minlength=len(texts))
    n_addressed = np.bincount(
        offensive_text_ids,
        count_near_offensive(pronoun_pos, _SECOND_PERSON_WINDOW, _SECOND_PERSON_WINDOW)
        > 0,
        len(texts),
    )
    distinct_word_text_ids = np.unique(
        offensive_text_ids * len(words) + codes[offensive_pos]
    ) // max(1, len(words))
    n_abusive = sum_by_text(is_abusive)
    learned_weight = sum_by_text(weight)
    significant_weight = sum_by_text(weight * is_significant)
    features = {
        "words": word_counts,
        "abusive_count": n_abusive,
        "abusive_density": n_abusive * per_word,
        "learned_weight": learned_weight,
        "learned_weight_density": learned_weight * per_word,
        "learned_density": sum_by_text(lexicon_index >= 0) * per_word,
        "certain_weight": significant_weight,
        "certain_weight_density": significant_weight * per_word,
        "top_weight": max_by_text(learned_pos, weight[codes[learned_pos]]),
        "distinct_offensive": np.bincount(distinct_word_text_ids, minlength=len(texts)),
        "offensive_density": n_offensive * per_word,
        "peak_offensive": max_by_text(
            offensive_pos, count_near_offensive(offensive_pos, 0, _DENSITY_WINDOW - 1)
        ),
        "second_person_density": sum_by_text(is_pronoun) * per_word,
        "addressed_share": n_addressed / np.maximum(n_offensive, 1),
        "capitals_rate": sum_by_text(
            _to_numpy_mask(pc.utf8_is_upper(words)) & (word_lengths > 1)
        )
        * per_word,
        "punctuation_rate": sum_by_text(pc.utf8_length(words).to_numpy() - word_lengths)
        * per_word,
        "exclamation_rate": sum_by_text(pc.count_substring(words, "!").to_numpy())
        * per_word,
        "obfuscation_rate": sum_by_text(is_obfuscated) * per_word,
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False, writable=True)


def _is_obfuscated_abuse(word: str) -> bool:
    """Return whether a word is abusive, allowing for leetspeak, masking, separators and repeated letters."""
    return (
        len(word) <= _MAX_OBFUSCATED_LENGTH
        and _abuse_pattern().fullmatch(word.translate(_LEETSPEAK_TABLE)) is not None
    )


@lru_cache(maxsize=1)
def _abuse_pattern() -> re.Pattern:
    return re.compile(
        "|".join(
            "".join(f"(?:{letter}+|[*#])" for letter in word) for word in ABUSIVE_WORDS
        )
    )
