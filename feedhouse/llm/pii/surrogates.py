"""Column expressions that derive a surrogate of the same kind, script and format from a keyed hash."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedhouse.llm.pii.alphabets import (
    DIGITS,
    GENDERED_SURNAME_ENDINGS,
    LATIN,
    OTHER_SCRIPTS,
    SCRIPTS,
    Script,
)
from feedhouse.llm.pii.detection import NAME_KIND, GivenNames

# After this many consecutive collisions, a format is considered nearly exhausted and its surrogates get longer.
_NAME_PATIENCE = 2
_EMAIL_PATIENCE = 4
_NUMBER_PATIENCE = 24

_SHA256_BLOCK_BYTES = 64


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    padded = (
        hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK_BYTES else key
    ).ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ mask for byte in padded)) for mask in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def surrogate(
    kind: Column, identity: Column, seed: Column, attempt: int, names: GivenNames
) -> Column:
    """Generate a surrogate identity of the given kind. `seed` is the only source of randomness."""
    rng = _SeededRandom(seed)
    padding = rng.string("padding", DIGITS, attempt // _NUMBER_PATIENCE)
    by_kind = {
        NAME_KIND: _name(identity, rng, 2 + attempt // _NAME_PATIENCE, names),
        "email": _generate_email(identity, rng, attempt // _EMAIL_PATIENCE),
        "ipv4": F.concat_ws(
            ".", 1 + rng.below(223, 0), *(rng.below(256, pos) for pos in (1, 2, 3))
        ),
        "ipv6": _generate_ipv6(identity, rng),
        "iban": _generate_iban(identity, rng),
        "card": _generate_card_number(identity, rng),
    }
    generated = F.coalesce(
        *(F.when(kind == name, value) for name, value in by_kind.items()),
        rng.digits_of(identity),
    )
    return F.when(kind.isin(NAME_KIND, "email"), generated).otherwise(
        F.concat(generated, padding)
    )


def apply_mention_format(
    mention: Column, kind: Column, identity: Column, replacement: Column
) -> Column:
    """Format the surrogate `replacement` with the casing, separators and country code of `mention`."""
    digits = F.regexp_replace(mention, r"\D", "")
    country_code = F.when(
        kind == "phone", F.left(digits, F.length(digits) - F.length(identity))
    ).otherwise("")
    new_digits = F.split(
        F.concat(country_code, F.regexp_replace(replacement, r"\D", "")), ""
    )
    number_parts = F.zip_with(
        F.split(mention, r"\d"),
        new_digits,
        lambda sep, digit: F.concat_ws("", sep, digit),
    )

    def match_case(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    return (
        F.when(
            kind.isin("phone", "card", "ssn", "iban"), F.array_join(number_parts, "")
        )
        .when(mention == F.lower(mention), replacement)
        .when(mention == F.upper(mention), F.upper(replacement))
        .when(kind == NAME_KIND, F.initcap(replacement))
        .otherwise(
            F.array_join(
                F.zip_with(F.split(mention, ""), F.split(replacement, ""), match_case),
                "",
            )
        )
    )


@dataclass(frozen=True)
class _SeededRandom:
    """Deterministic pseudorandom values from a seed column. Different labels give independent draws."""

    seed: Column

    def below(self, upper_bound: int, *label) -> Column:
        return F.pmod(
            F.xxhash64(self.seed, *map(F.lit, label)), F.lit(upper_bound)
        ).cast("int")

    def one_of(self, choices: Sequence[str], *label) -> Column:
        return F.split(F.lit(" ".join(choices)), " ")[self.below(len(choices), *label)]

    def string(self, label: str, alphabet: str, length: int) -> Column:
        return F.concat(
            F.lit(""), *(self.one_of(alphabet, label, pos) for pos in range(length))
        )

    def digits_of(self, text: Column) -> Column:
        """Replace each digit in `text` with a pseudorandom digit."""
        return _replace_chars(
            text,
            lambda char, pos: F.when(char.between("0", "9"), self.one_of(DIGITS, pos)),
        )


def _replace_chars(text: Column, replace_fn) -> Column:
    """Replace each character with `replace_fn(char, pos)`, keeping the original where the result is null."""
    return F.array_join(
        F.transform(
            F.split(text, ""), lambda char, pos: F.coalesce(replace_fn(char, pos), char)
        ),
        "",
    )


def _name(
    identity: Column, rng: _SeededRandom, num_syllables: int, names: GivenNames
) -> Column:
    def matches_any(given_names: Sequence[str]) -> Column:
        return (
            F.find_in_set(
                identity, F.lit(",".join(name.lower() for name in given_names))
            )
            > 0
        )

    gendered_ending = F.regexp_substr(
        identity, F.lit(f"(?:{'|'.join(GENDERED_SURNAME_ENDINGS)})$")
    )

    def generate_name(script: Script) -> Column:
        alphabets = [
            script.consonants,
            *[script.vowels, script.consonants] * num_syllables,
        ]
        ending = (
            F.when(
                matches_any(names.female), rng.one_of(script.female_endings, "ending")
            )
            .when(matches_any(names.male), rng.one_of(script.male_endings, "ending"))
            .otherwise(
                F.coalesce(
                    gendered_ending, rng.one_of(script.surname_endings, "ending")
                )
            )
        )
        return F.concat(
            *(rng.one_of(choices, pos) for pos, choices in enumerate(alphabets)), ending
        )

    non_latin = [
        F.when(identity.rlike(rf"^\p{{Is{s.name}}}"), generate_name(s))
        for s in SCRIPTS
        if s is not LATIN
    ]
    return F.coalesce(*non_latin, generate_name(LATIN))


def _generate_email(identity: Column, rng: _SeededRandom, extra_chars: int) -> Column:
    """Generate an email address, preserving punctuation, the TLD, and each character's script and class.

    The character classes are vowel, consonant and digit.
    """

    def randomize_char(char: Column, pos: Column) -> Column:
        random_int = rng.below(1 << 30, pos)
        alphabets = [(r"\p{N}", DIGITS)]
        for script in SCRIPTS:
            alphabets += [
                (f"[{script.vowels}]", script.vowels),
                (rf"\p{{Is{script.name}}}", script.consonants),
            ]
        for name, (first, last) in OTHER_SCRIPTS.items():
            code_points = range(ord(first), ord(last) + 1)
            alphabets.append(
                (
                    rf"\p{{Is{name}}}",
                    "".join(map(chr, code_points[:: 1 + len(code_points) // 100])),
                )
            )
        alphabets.append((r"\p{L}", LATIN.consonants))
        alphabet = F.coalesce(
            *(F.when(char.rlike(pattern), letters) for pattern, letters in alphabets)
        )
        return F.transform(
            F.array(alphabet),
            lambda a: F.substr(a, 1 + random_int % F.length(a), F.lit(1)),
        )[0]

    tld = F.substring_index(identity, ".", -1)
    prefix = F.left(identity, F.length(identity) - F.length(tld))
    return F.concat(
        rng.string("extra", LATIN.consonants, extra_chars),
        _replace_chars(prefix, randomize_char),
        tld,
    )


def _generate_ipv6(identity: Column, rng: _SeededRandom) -> Column:
    """Generate an IPv6 address, preserving the colons and the first digit, which identifies the address type."""
    return _replace_chars(
        identity,
        lambda char, pos: F.when(
            (pos > 0) & (char != ":"), rng.one_of(DIGITS + "abcdef", pos)
        ),
    )


def _generate_card_number(identity: Column, rng: _SeededRandom) -> Column:
    """Generate a card number with the same first (network) digit and Luhn remainder, so valid numbers stay valid."""

    def luhn_sum(number: Column) -> Column:
        weighted_digits = F.transform(
            F.split(F.reverse(number), ""),
            lambda digit, pos: F.when(
                pos % 2 == 1, F.translate(digit, DIGITS, "0246813579")
            ).otherwise(digit),
        )
        return F.aggregate(
            weighted_digits, F.lit(0), lambda acc, digit: acc + digit.cast("int")
        )

    body = F.concat(
        F.left(identity, F.lit(1)), F.substr(rng.digits_of(identity), F.lit(3))
    )
    return F.concat(
        body,
        F.pmod(
            luhn_sum(identity) - luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)
        ).cast("string"),
    )


def _generate_iban(identity: Column, rng: _SeededRandom) -> Column:
    """Generate an IBAN, preserving the letters and recomputing the check digits for the new account number."""

    def update_mod97(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    country_code = F.left(identity, F.lit(2))
    account = rng.digits_of(F.substr(identity, F.lit(5)))
    remainder = F.aggregate(
        F.split(F.concat(account, country_code, F.lit("00")), ""),
        F.lit(0),
        update_mod97,
    )
    return F.concat(
        country_code, F.lpad((98 - remainder).cast("string"), 2, "0"), account
    )
