"""Column expressions that generate keyed, format-preserving surrogates for PII."""

import hashlib
import hmac
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstat.llm.documents import evaluate_once
from reelstat.llm.entities import (
    GENDERED_ENDINGS,
    SECRET_PREFIX_PATTERN,
    NameLists,
    flatten_name_lists,
    replace_suffix,
)

# After this many collisions a format is considered exhausted and its surrogates grow by a character.
ATTEMPTS_PER_LENGTH = 16
RESERVED_DOMAIN = "example.com"
# Name suffixes that are preserved because they indicate gender.
PRESERVED_ENDINGS = (*GENDERED_ENDINGS.values(), "a", "o", "а", "я", "α", "η", "ς")


def _letters(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Maps a character pattern to its replacement alphabet. The first matching pattern is used.
ALPHABETS = {
    r"\p{N}": string.digits,
    "[aeiouà-åè-ïò-öù-ü]": "aeiou",
    "[a-z]": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αάεέηήιίοόυύωώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsHebrew}": _letters("א", "ת"),
    r"\p{IsArabic}": _letters("ب", "غ"),
    r"\p{IsDevanagari}": _letters("क", "न"),
    r"\p{IsHiragana}": _letters("か", "も"),
    r"\p{IsKatakana}": _letters("カ", "モ"),
    r"\p{IsHan}": _letters("一", "乙"),
    r"\p{IsHangul}": _letters("가", "갸"),
    r"\p{L}": string.ascii_lowercase,
}
DIGITS = {r"\d": string.digits}
HEX_DIGITS = {"[0-9a-f]": "0123456789abcdef"}


def surrogate(
    kind: Column, entity: Column, attempt: Column, key: str, given_names: NameLists
) -> Column:
    """Generate a candidate surrogate in the entity's format. Each attempt gives a new one, or null.

    Letters keep their script and vowel/consonant class. Card numbers keep their network and pass
    the Luhn check, bank accounts keep their country and have valid check digits, secrets keep their
    prefix, names keep their gendered suffix, and email addresses use a reserved example domain.
    """
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())

    def keyed_hash(*parts: Column) -> Column:
        return F.sha2(
            F.concat(key_digest, F.sha2(F.concat_ws("\n", key_digest, *parts), 256)),
            256,
        )

    seed = keyed_hash(kind, entity, attempt)
    extra_length = F.floor(attempt / ATTEMPTS_PER_LENGTH).cast("int")

    def randomize(text: Column, alphabets: dict[str, str] = ALPHABETS) -> Column:
        pad_char = F.regexp_extract(F.concat(text, F.lit("0")), r"[\p{L}\p{N}]", 0)
        return _randomize_chars(
            F.concat(text, F.repeat(pad_char, extra_length)), seed, alphabets
        )

    local_part = F.substring_index(entity, "@", 1)
    domain = F.substring_index(entity, "@", -1)
    subdomain = _randomize_chars(
        F.substring_index(domain, ".", 1), keyed_hash(domain), ALPHABETS
    )
    card_payload = F.concat(
        F.left(entity, F.lit(1)), randomize(F.substr(entity, F.lit(3)), DIGITS)
    )
    stem, suffix = _extract_two_groups(
        entity, f"^(..+?)({'|'.join(PRESERVED_ENDINGS)}|)$"
    )
    country, account = _extract_two_groups(entity, "^(..)..(.*)$")
    prefix, token = _extract_two_groups(entity, f"^({SECRET_PREFIX_PATTERN}?)(.*)$")
    hex_surrogate = randomize(F.lower(entity), HEX_DIGITS)
    family_name = _null_if_ambiguous(
        F.concat(randomize(stem), suffix), flatten_name_lists(given_names)
    )
    return (
        F.when(
            kind == "email",
            F.format_string(
                f"%s@%s.{RESERVED_DOMAIN}", randomize(local_part), subdomain
            ),
        )
        .when(kind == "card", _with_check_digit(card_payload))
        .when(kind == "ip_address", _ipv4_surrogate(entity, seed, extra_length))
        .when(kind == "ipv6_address", _ipv6_surrogate(entity, seed, extra_length))
        .when(kind == "mac_address", hex_surrogate)
        .when(kind == "bank_account", _build_iban(country, randomize(account)))
        .when(kind == "family_name", family_name)
        .when(kind != "secret", randomize(entity, DIGITS))
        .when(entity.rlike("^[0-9]*+[a-f][0-9a-f]*+$"), hex_surrogate)
        .when(entity.rlike("^[0-9]*+[A-F][0-9A-F]*+$"), F.upper(hex_surrogate))
        .otherwise(F.concat(prefix, randomize(token)))
    )


def given_name_surrogate(entity: Column, key: str, given_names: NameLists) -> Column:
    """Map a given name to another name of the same script and gender.

    Each list is sorted by HMAC and every name maps to the next one, wrapping around. This cyclic
    permutation ensures that no name maps to itself and no two names collide.
    """
    pairs = []
    for names in given_names.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        pairs += [
            f"{old}:{new}".lower()
            for old, new in zip(shuffled, shuffled[1:] + shuffled[:1])
        ]
    return F.try_element_at(F.str_to_map(F.lit(",".join(pairs))), entity)


def format_like_mention(
    mention: Column, kind: Column, entity: Column, replacement: Column
) -> Column:
    """Format an entity's surrogate to match the layout, case and gendered suffix of ``mention``."""

    def replace_char(char: Column, index: Column) -> Column:
        pos = F.length(entity) - F.regexp_count(
            F.substr(mention, index + 2), F.lit(r"\w")
        )
        new_char = F.substr(replacement, pos, F.lit(1))
        return F.when(char.rlike(r"\w") & (pos > 0), new_char).otherwise(char)

    with_layout = F.array_join(F.transform(F.split(mention, ""), replace_char), "")
    extra_chars = F.substr(replacement, F.length(entity) + 1)
    feminine_form = replace_suffix(
        replacement, {new: old for old, new in GENDERED_ENDINGS.items()}
    )
    family_name = F.when(F.lower(mention) != entity, feminine_form).otherwise(
        replacement
    )
    has_layout = kind.isin(
        "phone", "card", "national_id", "bank_account", "mac_address"
    )
    formatted = (
        F.when(has_layout, F.concat(with_layout, extra_chars))
        .when(kind == "ipv6_address", _match_ipv6_format(mention, replacement))
        .when(kind == "given_name", F.initcap(replacement))
        .when(kind == "family_name", _match_case(mention, family_name))
        .otherwise(replacement)
    )
    is_uppercase = (mention == F.upper(mention)) & (mention != F.lower(mention))
    return evaluate_once(
        formatted, lambda text: F.when(is_uppercase, F.upper(text)).otherwise(text)
    )


def _extract_two_groups(text: Column, pattern: str) -> tuple[Column, Column]:
    return F.regexp_extract(text, pattern, 1), F.regexp_extract(text, pattern, 2)


def _randomize_chars(text: Column, seed: Column, alphabets: dict[str, str]) -> Column:
    def sample_char(char: Column, hash_value: Column) -> Column:
        lowered = F.lower(char)
        alphabet = F.coalesce(
            *(
                F.when(lowered.rlike(pattern), chars)
                for pattern, chars in alphabets.items()
            )
        )
        sampled = evaluate_once(
            alphabet,
            lambda a: F.substr(a, F.pmod(hash_value, F.length(a)) + 1, F.lit(1)),
        )
        return F.coalesce(sampled, char)

    def sample_all_chars(seed: Column) -> Column:
        return F.transform(
            F.split(text, ""), lambda c, i: sample_char(c, F.xxhash64(i, seed))
        )

    return _match_case(text, F.array_join(evaluate_once(seed, sample_all_chars), ""))


def _match_case(template: Column, text: Column) -> Column:
    def copy_case(template_char: Column, char: Column) -> Column:
        return F.when(template_char != F.lower(template_char), F.upper(char)).otherwise(
            char
        )

    return F.array_join(
        F.zip_with(F.split(template, ""), F.split(text, ""), copy_case), ""
    )


def _with_check_digit(digits: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (2 - index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    def append_check_digit(digits: Column) -> Column:
        values = F.transform(F.split(F.reverse(digits), ""), luhn_value)
        total = F.aggregate(values, F.lit(0), lambda acc, x: acc + x)
        return F.concat(digits, F.pmod(-total, 10).cast("string"))

    return evaluate_once(digits, append_check_digit)


def _build_iban(country: Column, account: Column) -> Column:
    def accumulate_mod97(acc: Column, char: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    def format_iban(account: Column) -> Column:
        chars = F.split(F.concat(account, country, F.lit("00")), "")
        check_digits = 98 - F.aggregate(chars, F.lit(0), accumulate_mod97)
        return F.format_string("%s%02d%s", country, check_digits, account)

    return evaluate_once(account, format_iban)


def _ipv4_surrogate(address: Column, seed: Column, extra_length: Column) -> Column:
    """Randomize an IPv4 address, preserving the number of digits in each octet.

    Once that format is exhausted, octets may take any value up to 255, and then ever larger values.
    """

    def randomize_octet(octet: Column, index: Column) -> Column:
        hash_value = F.xxhash64(index, seed)
        return (
            F.when(extra_length > 0, F.pmod(hash_value, 256 * extra_length))
            .when(F.length(octet) == 1, F.pmod(hash_value, 9) + 1)
            .when(F.length(octet) == 2, F.pmod(hash_value, 90) + 10)
            .otherwise(F.pmod(hash_value, 155) + 100)
            .cast("string")
        )

    return F.array_join(F.transform(F.split(address, r"\."), randomize_octet), ".")


def _ipv6_surrogate(address: Column, seed: Column, extra_length: Column) -> Column:
    """Randomize an IPv6 address, preserving the first group and inner zero groups.

    This keeps every abbreviation of the original address applicable to the surrogate.
    """
    groups = F.split(address, ":")

    def randomize_group(group: Column, index: Column) -> Column:
        is_last = index == F.size(groups) - 1
        min_value = F.pow(
            16, F.length(group) - 1 + F.when(is_last, extra_length).otherwise(0)
        ).cast("long")
        new_group = F.lower(
            F.hex(min_value + F.pmod(F.xxhash64(index, seed), 15 * min_value))
        )
        return F.when(is_last | ((index > 0) & (group != "0")), new_group).otherwise(
            group
        )

    return F.array_join(F.transform(groups, randomize_group), ":")


def _match_ipv6_format(mention: Column, address: Column) -> Column:
    """Format an IPv6 address with the same zero compression and padding as ``mention``."""
    mention_groups = F.split(mention, ":")

    def format_group(group: Column, index: Column) -> Column:
        pos = F.when(index < F.array_position(mention_groups, ""), index + 1)
        new_group = F.split_part(
            address, F.lit(":"), pos.otherwise(index - F.size(mention_groups))
        )
        padded = F.lpad(
            new_group, F.greatest(F.length(group), F.length(new_group)), "0"
        )
        return F.when(group == "", group).otherwise(padded)

    return F.array_join(F.transform(mention_groups, format_group), ":")


def _null_if_ambiguous(family_name: Column, given_names: list[str]) -> Column:
    """Return null if the candidate matches a given name or another name's feminine form."""
    ambiguous_pattern = (
        f"^(?:{'|'.join(given_names).lower()})$|..(?:{'|'.join(GENDERED_ENDINGS)})$"
    )
    return evaluate_once(
        family_name, lambda name: F.when(~name.rlike(ambiguous_pattern), name)
    )
