"""Tests that surrogates preserve type, format and entity consistency. All PII is synthetic."""

import ipaddress
import re

from paysift.llm.name_lists import GIVEN_NAMES
from paysift.llm.pii import pseudonymize
from paysift.session import BROADCAST_BYTES
from tests.llm.texts import documents, collect_column_by_doc_id, make_random_text
from tests.support import get_physical_plan


def pseudonymize_texts(spark, texts, key="key"):
    return collect_column_by_doc_id(pseudonymize(documents(spark, texts), key), "text")


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def test_surrogates_preserve_format_and_have_valid_check_digits(spark):
    originals = [
        *(
            "jo.34@mail7.example.com",
            "+1 (262) 555-3752",
            "+49 151 12345678",
            "078-05-1120",
        ),
        *("4111 1111 1111 1111", "GB82 WEST 1234 5698 7654 32", "203.0.113.7"),
    ]
    texts = pseudonymize_texts(
        spark, [f"é🙂 see {value}, then." for value in originals]
    )
    surrogates = [re.fullmatch("é🙂 see (.*), then.", text)[1] for text in texts]
    assert all(new != old for new, old in zip(surrogates, originals))
    assert [*map(shape, surrogates[:-1])] == [*map(shape, originals[:-1])]

    email, us_phone, german_phone, _, card, iban, ip_address = surrogates
    assert (email[-4:], us_phone[:3], german_phone[:4]) == (".com", "+1 ", "+49 ")
    assert (card[0], iban[:2]) == ("4", "GB")
    digits = [int(digit) for digit in reversed(card.replace(" ", ""))]
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0
    assert (
        int("".join(str(int(c, 36)) for c in (iban[4:] + iban[:4]).replace(" ", "")))
        % 97
        == 1
    )
    assert ipaddress.ip_address(ip_address).version == 4


def test_entity_maps_to_same_surrogate_across_formats(spark, configure):
    texts = [
        "a@example.org;4111111111111111;+1 (262) 555-3752;a@example.org",
        "A@EXAMPLE.ORG;4111-1111-1111-1111;262.555.3752",
    ]
    results = pseudonymize_texts(spark, texts)
    first, second = (
        re.sub(r"\+1|[^\w;]", "", text).lower().split(";") for text in results
    )
    assert first == [*second, second[0]] and results[1].isupper()
    assert pseudonymize_texts(spark, texts, "another key")[0] != results[0]
    configure(BROADCAST_BYTES, 0)
    assert pseudonymize_texts(spark, texts[::-1]) == results[::-1]


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Maria Keller met Dr. John Keller. Keller thanked Maria.",
        "Ольга Петрова, Mr Stone",
    ]
    latin, cyrillic = pseudonymize_texts(spark, texts)
    female_name, surname, male_name = re.fullmatch(
        r"(\w+) (\w+) met Dr. (\w+) \2. \2 thanked \1.", latin
    ).groups()
    assert female_name in set(GIVEN_NAMES["Latin", "female"].split()) - {"Maria"}
    assert male_name in set(GIVEN_NAMES["Latin", "male"].split()) - {"John"}
    assert surname != "Keller" and shape(surname) == "Aaaaaa"
    given_name = re.fullmatch(
        r"(\w+) (?!Петр)[А-Я][а-я]{3}ова, Mr (?!Stone)\w{5}", cyrillic
    )[1]
    assert given_name in set(GIVEN_NAMES["Cyrillic", "female"].split()) - {"Ольга"}


def test_surrogates_do_not_collide_in_small_value_space(spark):
    texts = [
        f"Mr {consonant}{vowel}"
        for consonant in "BCDFGHJKLMNPQRSTVWXZ"
        for vowel in "aeiou"
    ]
    results = pseudonymize_texts(spark, texts)
    assert len(set(results)) == len(texts) and all(
        new != old for new, old in zip(results, texts)
    )


def test_non_pii_text_is_unchanged_and_plan_has_no_python_udfs(spark):
    texts = [
        make_random_text(300, 0),
        "Version 2.0 of 2026-01-31 costs 1,234.50; 999.1.1.1; New York; a@b",
    ]
    result_df = pseudonymize(documents(spark, texts), "key")
    assert collect_column_by_doc_id(result_df, "text") == texts
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
