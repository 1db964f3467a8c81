"""Test PII replacement with surrogate values. All names, addresses and numbers here are synthetic."""

import hmac
import ipaddress
import random
import re

import pytest
from pyspark.sql import functions as F

from feedhouse.frames import create_local_df
from feedhouse.llm import jobs
from feedhouse.llm.pii import replacement
from feedhouse.llm.pii.alphabets import CYRILLIC, GREEK, LATIN
from feedhouse.llm.pii.detection import GivenNames, has_entities, mention_pattern
from feedhouse.llm.pii.replacement import assign_surrogates, replace_personal_data
from feedhouse.llm.pii.surrogates import hmac_sha256
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    make_numbered_corpus,
    with_extra_columns,
)
from tests.support import to_multiset

KEY = b"made-up key"
ENTITY_SCHEMA = "kind string, identity string"
TEXTS = {
    "email": "Write to Kim.Lee7@mail.example.com, kim.lee7@mail.example.com or иван@пример.рф.",
    "phone": "Call +1 (202) 555-0143 or 202.555.0143; else +44 20 7946 0958!",
    "card": "Pay by 4111 1111 1111 1111, also written 4111111111111111%%% not 5500-0000-0000-0004.",
    "account": "SSN 078-05-1120, IBAN DE89 3704 0044 0532 0130 00 or DE89370400440532013000.",
    "address": "From 192.0.2.17 and 192.0.2.017, then 2001:db8::8a2e:7334.",
    "people": "Maria Schmidt met Dr. Peter O'Neill. Later Mrs Schmidt, or SCHMIDT, thanked Peter.",
    "scripts": "Анна Петрова, Иван Петров, Νίκος Παππάς.",
    "elsewhere": "Maria Schmidt has kim.lee7@mail.example.com",
    "titles": "Frau Prof. Dr. Müller spoke.",
    "titles alone": "Tick one: Mr Mrs Ms Dr",
    "hyphen": "Ask Dr. Lee-X.",
    "double name": "Mr Lee and Mrs Lee-Park",
    "full names": "Dr. Kim Lee, John F. Kestrel, Prof. J.R. Wren and Maria van der Meer",
    "clean": "Version 1.2.3.4.5 of 2020-01-02 at 12:30:45, pi 3.14159265358979, General Public License, a@b, +5 10",
    "empty": "",
    "null": None,
    "long": "é word " * 100_000 + "x" * 100_000 + " 192.0.2.17" * 2000,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*enumerate(TEXTS.values()), *[(None, TEXTS["phone"])] * 2]
    return with_extra_columns(
        make_corpus(spark, rows), "entities", "row", "pattern", "list", "_new"
    )


@pytest.fixture(scope="module")
def rows(docs):
    return replace_personal_data(docs, KEY).collect()


@pytest.fixture(scope="module")
def replaced(rows):
    return {list(TEXTS)[row.doc_id]: row for row in rows if row.doc_id is not None}


def get_surrogates(row) -> list[str]:
    return [entity.surrogate for entity in row.entities]


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def shape(text: str) -> str:
    for pattern, placeholder in {
        r"\d": "9",
        "[a-z]": "a",
        "[A-Z]": "A",
        "[а-я]": "я",
    }.items():
        text = re.sub(pattern, placeholder, text)
    return text


@pytest.mark.parametrize("name", ["email", "phone", "card", "account"])
def test_surrogates_preserve_format_and_script(replaced, name):
    assert shape(replaced[name].text) == shape(TEXTS[name])
    assert len(get_surrogates(replaced[name])) == 3 and not any(
        surrogate in TEXTS[name] for surrogate in get_surrogates(replaced[name])
    )


def test_has_entities_detects_single_mention_of_each_kind(spark):
    numbers = [
        "192.0.2.1",
        "fdab::abcd",
        "DE89370400440532013000",
        "4111111111111111",
        "078-05-1120",
        "202.555.0143",
    ]
    pii_texts = [
        f"see {mention}, please"
        for mention in ("kim@example.com", "Dr. Lee", "Анна Петрова", *numbers)
    ]
    corpus = make_numbered_corpus(
        spark, [*pii_texts, TEXTS["clean"], "xMaria Schmidt", ""]
    )
    assert {
        row.text
        for row in corpus.filter(has_entities(F.col("text"), GivenNames())).collect()
    } == set(pii_texts)


def test_entity_variants_map_to_same_surrogate(replaced):
    emails, phones, cards, accounts, addresses = (
        get_surrogates(replaced[name]) for name in list(TEXTS)[:5]
    )
    assert emails[0].lower() == emails[1] == get_surrogates(replaced["elsewhere"])[2]
    assert digits(phones[0]) == "1" + digits(phones[1]) and phones[2].startswith("+44 ")
    assert digits(cards[0]) == cards[1] != digits(cards[2])
    assert accounts[1].replace(" ", "") == accounts[2]
    assert addresses[0] == addresses[1] and [
        ipaddress.ip_address(a).version for a in addresses
    ] == [4, 4, 6]


def test_surrogates_have_valid_check_digits(replaced):
    for card in map(digits, get_surrogates(replaced["card"])):
        assert (
            sum(
                sum(divmod(int(digit) * (1 + i % 2), 10))
                for i, digit in enumerate(card[::-1])
            )
            % 10
            == 0
        )
    iban = get_surrogates(replaced["account"])[2]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    female_name, surname, male_name, male_surname, *_ = get_surrogates(
        replaced["people"]
    )
    expected = f"{female_name} {surname} met Dr. {male_name} {male_surname}. Later Mrs {surname}, or {surname.upper()}, thanked {male_name}."
    assert replaced["people"].text == expected and get_surrogates(
        replaced["elsewhere"]
    )[:2] == [female_name, surname]
    assert (
        female_name.endswith(LATIN.female_endings)
        and male_name.endswith(LATIN.male_endings)
        and surname != male_surname
    )

    names = get_surrogates(replaced["scripts"])
    endings = [
        CYRILLIC.female_endings,
        "ова",
        CYRILLIC.male_endings,
        "ов",
        GREEK.male_endings,
    ]
    assert all(name.endswith(ending) for name, ending in zip(names, endings))
    assert re.fullmatch(
        r"([А-Я][а-я]+,? ){4}[Α-Ω][α-ω]+ [Α-Ω][α-ω]+\.", replaced["scripts"].text
    )


def test_detects_names_after_multiple_titles_and_before_hyphens(replaced):
    assert replaced["titles"].text == "Frau Prof. Dr. {} spoke.".format(
        *get_surrogates(replaced["titles"])
    )
    surname, compound_surname = get_surrogates(replaced["double name"])
    assert (
        replaced["double name"].text == f"Mr {surname} and Mrs {compound_surname}"
        and surname != compound_surname
    )
    assert replaced["hyphen"].text == f"Ask Dr. {surname}-X."


def test_detects_surnames_after_unknown_given_names_initials_and_particles(replaced):
    names = get_surrogates(replaced["full names"])
    assert replaced[
        "full names"
    ].text == "Dr. {} {}, {} F. {}, Prof. J.R. {} and {} van der {}".format(*names)
    assert not set(names) & set(re.findall(r"\w+", TEXTS["full names"]))


def test_has_entities_agrees_with_mention_pattern(spark):
    rng, text = random.Random(4), F.col("text")
    words = [
        "Dr",
        "Dr.",
        "Prof.",
        "Mrs",
        "Maria",
        "Lee",
        "Lee-X",
        "Aa-Bb-Cc-Dd",
        "O'Neill",
        "F.",
        "van",
        "a@b.org",
    ]
    corpus = make_numbered_corpus(
        spark, [" ".join(rng.choices(words, k=rng.randrange(5))) for _ in range(2000)]
    )
    mention_count = F.regexp_count(text, mention_pattern(text, GivenNames()))
    assert (
        corpus.filter(has_entities(text, GivenNames()) != (mention_count > 0)).collect()
        == []
    )


def test_handles_edge_case_rows(docs, rows, replaced):
    assert replaced.keys() == TEXTS.keys()
    for name in ("clean", "titles alone", "empty", "null"):
        assert (replaced[name].text, replaced[name].entities) == (TEXTS[name], [])
    assert replaced["long"].text == TEXTS["long"].replace(
        "192.0.2.17", get_surrogates(replaced["address"])[0]
    )
    assert [row.text for row in rows if row.doc_id is None] == [
        replaced["phone"].text
    ] * 2
    assert all(
        list(row.asDict()) == docs.columns and row.pattern == row["_new"] == "clutter"
        for row in rows
    )
    assert replace_personal_data(docs.limit(0), KEY).collect() == []


def test_resolves_collisions_when_surrogate_space_is_exhausted(spark):
    short_emails = [f"{name}@{host}.org" for name in "aeiou" for host in "aeio"]
    entities = create_local_df(
        spark, [("email", address) for address in short_emails * 2], ENTITY_SCHEMA
    )
    surrogates = {
        row.identity: row.surrogate
        for row in assign_surrogates(entities, KEY).collect()
    }
    assert surrogates.keys() == set(short_emails)
    assert len(set(surrogates.values()) - set(short_emails)) == len(short_emails)


def test_surrogates_are_deterministic_per_hmac_key(spark, replaced):
    entity = create_local_df(spark, [("ipv4", "192.0.2.17")], ENTITY_SCHEMA)
    surrogate, other_key_surrogate = (
        assign_surrogates(entity, key).first().surrogate for key in (KEY, b"another")
    )
    assert surrogate == get_surrogates(replaced["address"])[0] != other_key_surrogate
    keys = (KEY, KEY * 20)
    hashes = (
        spark.range(1).select(*(hmac_sha256(key, F.lit("é")) for key in keys)).first()
    )
    assert list(hashes) == [
        hmac.new(key, "é".encode(), "sha256").hexdigest() for key in keys
    ]


def test_job_replaces_only_pii_in_sample_corpus(spark, tables, sample_texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    rows_by_id = collect_by_id(jobs.pseudonymised_documents(spark, tables))
    pairs = set()
    for doc_id, text in sample_texts.items():
        assert pii_pattern.split(rows_by_id[doc_id].text) == pii_pattern.split(text)
        pairs |= set(
            zip(
                pii_pattern.findall(text.lower()),
                pii_pattern.findall(rows_by_id[doc_id].text.lower()),
                strict=True,
            )
        )
    originals, surrogates = map(set, zip(*pairs))
    assert (
        len(originals) == len(surrogates) == len(pairs) and not originals & surrogates
    )


def test_output_is_unchanged_when_broadcast_limit_is_exceeded(docs, monkeypatch):
    broadcast_result = to_multiset(replace_personal_data(docs, KEY))
    monkeypatch.setattr(replacement, "MAX_BROADCAST_KEYS", 0)
    assert (
        to_multiset(replace_personal_data(docs, KEY)) == broadcast_result
        and broadcast_result.total() == docs.count()
    )
