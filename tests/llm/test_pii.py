import re
from ipaddress import IPv6Address

import pytest
import regex

from reelstat.frames import create_local_df
from reelstat.llm import queries
from reelstat.llm.entities import GIVEN_NAMES, flatten_name_lists
from reelstat.llm.pii import assign_surrogates, pseudonymize_pii
from tests.compare import assert_same_rows, get_final_plan, records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    documents,
    generate_prose,
    with_conflicting_columns,
)

# All names, numbers, addresses and credentials in this file are synthetic test data.
PII_TEXTS = {
    "email": "Write to jo.81@mail7.example.org, JO.81@MAIL7.EXAMPLE.ORG or юля@mail7.example.org.",
    "phone": "+1 (202) 555-0113, 202-555-0113 and 202.555.0114; id 000-12-3456",
    "card": "4111 1111 1111 1111 is 4111111111111111, not 9807915762804490",
    "ip": "From 192.0.2.17 to 192.0.2.18.",
    "secret": 'token = "04dbebab91ab85687d33eeaa" and ghp_Abcdefgh12345678Xyz',
    "names": "Maria O'Neill met Dr. John Smith. Maria and Smith left, said Mrs. O'Neill.",
    "russian": "Иван Петров и Анна Петрова",
    "full_names": "John F. Marlowe, Mary Ann Tolliver, Klaus van der Berg, Dr. J.R. Le: Marlowe",
    "unlisted": "Mrs. Zelda Quillfeather came. Zelda signed as QUILLFEATHER.",
    "capitals": "Mr. JOHN SMITH is John Smith",
    "patronymic": "Ольга Ивановна Смирнова и Сергей Иванович Смирнов",
    "abroad": "+49 30 901820, +4930901820, +33 1 23 45 67 89 and +353 1 234 5678",
    "bank": "DE89 3704 0044 0532 0130 00, DE89370400440532013000 or GB82 WEST 1234 5698 7654 32",
    "ipv6": "2001:db8:85a3::8a2e:370:7334, 2001:0DB8:85A3:0:0000:8A2E:0370:7334 and [fe80::1]:80",
    "mac": "00:1A:2B:3C:4D:5E is 00-1a-2b-3c-4d-5e",
    "long": f"{generate_prose(1, 40_000)} a@example.org {'a.' * 20_000} {'1 ' * 20_000}",
}
NON_PII_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Version 2.0 of 2024-01-31, 1.2.3.4.5, 999.1.1.1, pi 3.1415926535897932, 1,000,000 @ 5%.",
    "The key: understanding. Released under the MIT License. Mariachi Smith.",
    "x[2000::2], face::add, std::vec at 12:30:45 on 24-01-31-12-30-45, DE89 and ISO9001.",
    "The digest 00:1a:2b:3c:4d:5e:6f:70:81 has nine bytes.",
]


@pytest.fixture(scope="module")
def replaced(spark):
    docs_df = documents(spark, [*PII_TEXTS.values(), *NON_PII_TEXTS])
    rows = (
        pseudonymize_pii(docs_df, "test key", report="found")
        .orderBy("doc_id")
        .collect()
    )
    return dict(zip([*PII_TEXTS, *NON_PII_TEXTS], rows, strict=True))


def surrogates(row):
    return [mention.surrogate for mention in row.found]


def shape(text):
    return regex.sub(
        r"\d", "9", regex.sub(r"\p{Lu}", "A", regex.sub(r"\p{Ll}", "a", text))
    )


def test_texts_without_pii_are_unchanged(replaced):
    assert [replaced[text][1:] for text in NON_PII_TEXTS] == [
        (text, []) for text in NON_PII_TEXTS
    ]


@pytest.mark.parametrize("name", ["phone", "card", "ip", "abroad", "bank"])
def test_numeric_surrogates_preserve_format(replaced, name):
    assert shape(replaced[name].text) == shape(PII_TEXTS[name])
    assert not any(
        surrogate in PII_TEXTS[name] for surrogate in surrogates(replaced[name])
    )


def test_phone_surrogates_are_consistent_across_formats(replaced):
    assert [m.kind for m in replaced["phone"].found] == ["phone"] * 3 + ["national_id"]
    international, national, other, _ = (
        re.sub(r"\D", "", s) for s in surrogates(replaced["phone"])
    )
    assert international == "1" + national and national != other


def test_card_and_ipv4_surrogates_are_valid(replaced):
    first, duplicate, other = (
        card.replace(" ", "") for card in surrogates(replaced["card"])
    )
    assert first == duplicate != other and first[0] == "4"
    for card in (first, other):
        luhn_digits = "".join(
            str(int(digit) * (1 + n % 2)) for n, digit in enumerate(card[::-1])
        )
        assert sum(map(int, luhn_digits)) % 10 == 0
    assert all(
        int(octet) < 256 for s in surrogates(replaced["ip"]) for octet in s.split(".")
    )


def test_email_surrogates_preserve_case_script_and_shared_domain(replaced):
    lowercase, uppercase, cyrillic = surrogates(replaced["email"])
    assert re.fullmatch(r"[a-z]{2}\.\d\d@[a-z]{4}\d\.example\.com", lowercase)
    assert uppercase == lowercase.upper()
    assert re.fullmatch("[а-я]{3}@" + lowercase.split("@")[1], cyrillic)
    assert replaced["email"].text == f"Write to {lowercase}, {uppercase} or {cyrillic}."


def test_secret_surrogates_preserve_charset_and_prefix(replaced):
    pattern = r'token = "[0-9a-f]{24}" and ghp_[A-Z][a-z]{7}\d{8}[A-Z][a-z]{2}'
    assert re.fullmatch(pattern, replaced["secret"].text)
    assert not re.search("04dbebab|Abcdefgh", replaced["secret"].text)


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    pattern = r"(\w+) (\w'\w+) met Dr\. (\w+) (\w+)\. \1 and \4 left, said Mrs\. \2\."
    female_name, female_surname, male_name, male_surname = re.fullmatch(
        pattern, replaced["names"].text
    ).groups()
    assert (
        female_name in GIVEN_NAMES["latin", "female"]
        and male_name in GIVEN_NAMES["latin", "male"]
    )
    assert not {female_name, female_surname, male_name, male_surname} & {
        "Maria",
        "O'Neill",
        "John",
        "Smith",
    }
    assert (shape(female_surname), shape(male_surname)) == ("A'Aaaaa", "Aaaaa")

    pattern = r"(\w+) ([А-Я][а-я]+ов) и (\w+) \2а"
    male_name, surname, female_name = re.fullmatch(
        pattern, replaced["russian"].text
    ).groups()
    assert (
        male_name in GIVEN_NAMES["cyrillic", "male"]
        and female_name in GIVEN_NAMES["cyrillic", "female"]
    )
    assert surname != "Петров"


def test_replaces_every_word_of_full_name(replaced):
    pattern = r"\w+ F\. (\w+), \w+ \w+ \w+, \w+ van der \w+, Dr\. J\.R\. \w+: \1"
    assert re.fullmatch(pattern, replaced["full_names"].text)
    assert not re.search(
        r"\b(Marlowe|Ann|Tolliver|Berg|Le)\b", replaced["full_names"].text
    )

    pattern = r"\w+ (\w+)овна (\w+)ова и \w+ \1ович \2ов"
    patronymic_stem, surname_stem = re.fullmatch(
        pattern, replaced["patronymic"].text
    ).groups()
    assert patronymic_stem != "Иван" and surname_stem != "Смирн"


def test_unlisted_names_preserve_suffix_and_uppercase_names_share_surrogate(replaced):
    pattern = r"Mrs\. (\w+a) (\w+) came\. \1 signed as (\w+)\."
    given_name, surname, upper_surname = re.fullmatch(
        pattern, replaced["unlisted"].text
    ).groups()
    assert (
        given_name != "Zelda"
        and surname != "Quillfeather"
        and upper_surname == surname.upper()
    )

    uppercase, title_case = replaced["capitals"].text.removeprefix("Mr. ").split(" is ")
    assert (
        uppercase == title_case.upper()
        and f"Dr. {title_case}." in replaced["names"].text
    )


def test_custom_name_lists_support_cased_and_caseless_scripts(spark):
    name_lists = {
        ("latin", "female"): ["Zelda", "Ottilie"],
        ("hebrew", "male"): ["אברהם", "יצחק"],
        ("devanagari", "male"): ["राम", "मोहन"],
    }
    texts = ["Zelda Quill met Ottilie.", "שלום אברהם", "राम, रामायण, विराम", "John"]
    docs_df = documents(spark, texts)
    rows = (
        pseudonymize_pii(docs_df, "test key", given_names=name_lists)
        .orderBy("doc_id")
        .collect()
    )
    assert re.fullmatch(r"Ottilie (?!Quill)[A-Z][a-z]{4} met Zelda\.", rows[0].text)
    assert [row.text for row in rows[1:]] == [
        "שלום יצחק",
        "मोहन, रामायण, विराम",
        "John",
    ]


@pytest.mark.parametrize(
    "names", [["Ann"], ["Ann", "Ann"], ["Ann", "A.*"], ["Ann", "eve"]]
)
def test_rejects_name_lists_that_could_leak_names(names):
    with pytest.raises(ValueError, match="given name"):
        flatten_name_lists({("latin", "female"): names})


def test_phone_and_iban_surrogates_preserve_country_code(replaced):
    spaced, compact, french, irish = surrogates(replaced["abroad"])
    assert spaced.replace(" ", "") == compact
    assert [number.split()[0] for number in (spaced, french, irish)] == [
        "+49",
        "+33",
        "+353",
    ]

    first, duplicate, other = (
        iban.replace(" ", "") for iban in surrogates(replaced["bank"])
    )
    assert first == duplicate and (first[:2], other[:2]) == ("DE", "GB")
    for iban in (first, other):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_ipv6_and_mac_surrogates_are_consistent_across_formats(replaced):
    compressed, padded, link_local = surrogates(replaced["ipv6"])
    assert IPv6Address(compressed) == IPv6Address(padded) and padded == padded.upper()
    assert (
        compressed not in PII_TEXTS["ipv6"]
        and link_local != "fe80::1"
        and IPv6Address(link_local).is_link_local
    )
    assert re.sub(r"\w", "x", replaced["ipv6"].text) == re.sub(
        r"\w", "x", PII_TEXTS["ipv6"]
    )

    colon_mac, dash_mac = surrogates(replaced["mac"])
    assert (
        re.fullmatch("[0-9a-f]{2}(-[0-9a-f]{2}){5}", dash_mac)
        and dash_mac not in PII_TEXTS["mac"]
    )
    assert colon_mac == dash_mac.upper().replace("-", ":")


def test_replaces_only_the_pii_mention_in_long_text(replaced):
    (email,) = surrogates(replaced["long"])
    assert replaced["long"].text == PII_TEXTS["long"].replace("a@example.org", email)


def test_surrogates_stay_unique_when_format_space_is_exhausted(spark):
    entities = [("email", f"{n}@a.example.com") for n in range(10)]
    entities += [("email", f"{n}@{vowel}.test") for n in range(10) for vowel in "aeiou"]
    entities += [("ip_address", ".".join(str(n))) for n in range(1000, 2500)]
    entities += [("ipv6_address", f"fe80:0:0:0:0:0:0:{n:x}") for n in range(16)]
    entities += [("given_name", name.lower()) for name in GIVEN_NAMES["greek", "male"]]
    entities_df = create_local_df(spark, entities * 2, "kind string, entity string")
    rows = assign_surrogates(entities_df, "test key").collect()
    assert len(rows) == len({row.surrogate for row in rows} - {None}) == len(entities)
    assert all(row.surrogate != row.entity for row in rows)
    assert not {(r.kind, r.surrogate) for r in rows if r.kind != "given_name"} & set(
        entities
    )


def test_surrogates_depend_on_secret_key_not_on_ids_or_other_columns(spark, replaced):
    text = PII_TEXTS["ip"]
    rows = [(1, text), (1, text), (1, "192.0.2.18"), (None, text), (None, None)]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA), "key", "row", "mentions"
    )
    replacements = {
        text: replaced["ip"].text,
        "192.0.2.18": surrogates(replaced["ip"])[1],
        None: None,
    }
    expected = [
        (n, replacements[original], "mine", "mine", "mine") for n, original in rows
    ]
    assert_same_rows(pseudonymize_pii(docs_df, "test key"), expected)
    assert (
        pseudonymize_pii(documents(spark, [text]), "other key").first().text
        != replacements[text]
    )
    assert pseudonymize_pii(documents(spark, []), "test key").collect() == []


def test_replaces_all_corpus_pii_without_python_udfs(spark, small_data):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|555-\d{4}|\d+(?:\.\d+){3}|\d{16}|[0-9a-fA-F]{40}"
    )
    report_df = queries.pseudonymized_documents(spark, small_data)
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    for doc in records(small_data, "SELECT doc_id, text FROM documents"):
        row, originals = rows_by_id.pop(doc["doc_id"]), pii_pattern.findall(doc["text"])
        assert row.n_replaced == len(originals)
        assert not any(original in row.text for original in originals)
        assert originals or row.text == doc["text"]
    assert not rows_by_id and not re.search("Python|Arrow", get_final_plan(report_df))
