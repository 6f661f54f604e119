"""PII detection patterns, mention classification and normalization for entity resolution."""

import unicodedata
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NameLists = Mapping[tuple[str, str], Sequence[str]]

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma Fatima Gabriela"
        " Ingrid Isabel Jennifer Jessica Julia Laura Linda Lucia Margaret Maria Mary Monika"
        " Nathalie Olivia Patricia Sarah Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Ahmed Alejandro Andrew Antoine Carlos Charles Daniel David Diego François George James"
        " Javier John Joseph Jürgen Klaus Matthew Michael Miguel Nicolas Pablo Paul Peter Philippe"
        " Richard Robert Thomas William Wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Sr Sra".split()
# Particles that can precede a family name.
SURNAME_PARTICLES = (
    "al bin da de del della den der di dos du ibn la le van von zu".split()
)
# Maps feminine suffixes of family names and patronymics to their masculine forms.
GENDERED_ENDINGS = {
    "ska": "ski",
    "ова": "ов",
    "ева": "ев",
    "ина": "ин",
    "ская": "ский",
    "овна": "ович",
    "евна": "евич",
    "οπούλου": "όπουλος",
    "άκη": "άκης",
}

SECRET_PREFIX_PATTERN = r"(?:AKIA|ASIA|gh[pousr]_|sk-|xox[abprs]-)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# Java regexes for PII types that start with a digit, a plus sign or a parenthesis.
NUMBER_PATTERNS = {
    "card": r"(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5})",
    "ip_address": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ -]?\d){8,12}"
    ),
}
# International calling codes have one to three digits, and none is a prefix of another.
_CALLING_CODE = (
    r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)
# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "TR",
    27: "FR|GR|IT",
    28: "HU|PL",
}
_IBAN = "|".join(
    rf"(?:{c})\d\d(?: ?[A-Z\d]){{{n - 4}}}" for n, c in IBAN_COUNTRIES.items()
)
_BYTE = r"\p{XDigit}{2}"
_GROUP = r"(?::\p{XDigit}{1,4}+)"
_PUBLIC = r"[23]\p{XDigit}{3}"
_LOCAL = rf"(?i:fe80|f[cd]{_BYTE})"
# Java regexes for alphanumeric PII types. They avoid false positives on dates, and on slices and
# qualified names in source code.
CODE_PATTERNS = {
    "bank_account": _IBAN,
    "ipv6_address": (
        rf"(?:{_PUBLIC}|{_LOCAL}){_GROUP}{{7}}"
        rf"|(?:{_PUBLIC}{_GROUP}|{_LOCAL}){_GROUP}{{0,5}}:{_GROUP}{{1,6}}"
    ),
    "mac_address": (
        rf"(?<!\b{_BYTE}[:-])(?=[\d:-]{{0,16}}+[a-fA-F])(?=[a-fA-F:-]{{0,16}}+\d)"
        rf"{_BYTE}(?:(?::{_BYTE}){{5}}|(?:-{_BYTE}){{5}})(?![:-]{_BYTE}\b)"
    ),
}
EMAIL_PATTERN = (
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,9}\p{L}{2,24}"
)
# A secret contains a digit, and has a known prefix or is assigned to a credential-like name.
SECRET_PATTERN = (
    rf"(?=[A-Za-z_+/-]{{0,99}}+\d)(?:{SECRET_PREFIX_PATTERN}[\w-]{{16,}}+"
    r"""|(?<=(?i:token|secret|password|key)["']? ?[=:] ?["']?)[\w+/-]{8,}+)"""
)

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_TITLE = rf"(?=\p{{Lu}})(?:{'|'.join(TITLES)})\.?"
_FAMILY_NAME = r"(?:\p{Lu}')?\p{Lu}\p{Ll}[\p{L}\p{M}]*+(?:-\p{Lu}\p{Ll}++)?"
_UPPERCASE_NAME = r"(?:\p{Lu}')?\p{Lu}{2,}+(?:-\p{Lu}{2,}+)?"
_NAME = f"(?:{_FAMILY_NAME}|{_UPPERCASE_NAME})"
_PARTICLE = f"(?i:{'|'.join(SURNAME_PARTICLES)})"
_NAME_SEPARATOR = rf" (?:\p{{Lu}}\. ?|{_PARTICLE}[ -]){{0,3}}"
_IDENTIFIER = (
    rf"{EMAIL_PATTERN}|(?=\p{{XDigit}}{{2,4}}+[:-]|[A-Z]{{2}}\d)(?:{'|'.join(CODE_PATTERNS.values())})"
    rf"|(?=[\d+(])(?:{'|'.join(NUMBER_PATTERNS.values())})|{SECRET_PATTERN}"
)


def flatten_name_lists(given_names: NameLists) -> list[str]:
    """Flatten the name lists. Raises ``ValueError`` unless all names are usable as surrogates."""
    names = [name for names in given_names.values() for name in names]
    if min(map(len, given_names.values()), default=0) < 2 or len(set(names)) < len(
        names
    ):
        raise ValueError(
            "Every list needs at least two given names, and no name may come twice."
        )
    for name in names:
        is_word = name[:1].isalpha() and all(
            unicodedata.category(c)[0] in "LM" for c in name
        )
        if not is_word or name != name.capitalize():
            raise ValueError(f"A given name is one capitalized word, unlike {name!r}.")
    return names


def may_contain_mention(text: Column, given_names: NameLists) -> Column:
    """Return whether the regex from ``build_mention_pattern`` may match; false for null text."""
    prefilter, given_name = _given_name_patterns(given_names)
    # Each check starts with a cheap prefilter that rules out most texts or character positions.
    has_identifier = text.rlike(r"[\d@]") & text.rlike(
        f"{_START}(?:{_IDENTIFIER}){_END}"
    )
    has_name = text.rlike(
        f"{prefilter}{_START}(?:{given_name}|{_TITLE}{_NAME_SEPARATOR}{_NAME}){_END}"
    )
    return F.coalesce(has_identifier | has_name, F.lit(False))


def build_mention_pattern(text: Column, given_names: NameLists) -> Column:
    """Build a per-row regex that matches all PII mentions in ``text``.

    Up to three capitalized words after a title or given name, or uppercase words after a title,
    are treated as part of the name. They match anywhere in the same text, including in uppercase.
    Initials and particles between them are not identifying, so they are not matched.
    """
    _, given_name = _given_name_patterns(given_names)
    name_prefix = f"(?:{_TITLE}|{given_name})"

    def surname_pattern(word_pattern: str) -> str:
        return (
            f"(?:{_NAME_SEPARATOR}(?!{name_prefix}{_END}){word_pattern}{_END}){{1,3}}"
        )

    def case_variants(word: Column) -> Column:
        return F.array(word, F.initcap(word), F.upper(word))

    full_name = f"{_START}(?:{_TITLE}{surname_pattern(_NAME)}|{given_name}{surname_pattern(_FAMILY_NAME)})"
    names = F.array_join(
        F.array_distinct(F.regexp_extract_all(text, F.lit(full_name), 0)), ","
    )
    name_word = f"{_START}(?!{_TITLE} |{_PARTICLE} ){_NAME}{_END}"
    words = F.flatten(
        F.transform(F.regexp_extract_all(names, F.lit(name_word), 0), case_variants)
    )
    longest_first = F.sort_array(F.array_distinct(words), asc=False)
    alternation = F.array_join(
        F.array_prepend(longest_first, f"{_IDENTIFIER}|{given_name}"), "|"
    )
    return F.concat(F.lit(f"{_START}(?:"), alternation, F.lit(f"){_END}"))


def classify_mention(mention: Column, given_names: NameLists) -> Column:
    """Return the PII type of a mention. Any name not in ``given_names`` is a ``family_name``."""
    kind = F.when(
        F.initcap(mention).isin(flatten_name_lists(given_names)), "given_name"
    )
    patterns = {
        "email": EMAIL_PATTERN,
        **CODE_PATTERNS,
        **NUMBER_PATTERNS,
        "family_name": r"\p{Lu}\D+",
    }
    for name, pattern in patterns.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), name)
    return kind.otherwise("secret")


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return the entity's canonical form, normalizing case, formatting and gendered suffixes."""
    compact = F.regexp_replace(mention, r"[^\w+]", "")
    return (
        F.when(kind == "phone", F.regexp_replace(compact, _CALLING_CODE, ""))
        .when(kind.isin("card", "national_id", "bank_account"), compact)
        .when(kind == "mac_address", F.lower(compact))
        .when(kind == "ipv6_address", _expand_ipv6(F.lower(mention)))
        .when(kind == "family_name", replace_suffix(F.lower(mention), GENDERED_ENDINGS))
        .when(kind.isin("email", "given_name"), F.lower(mention))
        .otherwise(mention)
    )


def replace_suffix(word: Column, suffix_map: dict[str, str]) -> Column:
    """Replace a suffix that matches a key of ``suffix_map`` with the mapped value."""
    for old, new in suffix_map.items():
        word = F.regexp_replace(word, f"(?<=..){old}$", new)
    return word


def _given_name_patterns(given_names: NameLists) -> tuple[str, str]:
    """Return a cheap first-letter prefilter and the regex that matches the listed names."""
    names = flatten_name_lists(given_names)
    alternation = f"(?:{'|'.join(names)})"
    if all(name[0].isupper() for name in names):
        prefilter = r"(?=\p{Lu})"
        return prefilter, prefilter + alternation
    # Caseless scripts write vowels as combining marks, which are not word boundaries.
    prefilter = r"(?=[\p{Lu}\p{Lo}])(?<!\p{M})"
    return prefilter, prefilter + alternation + r"(?!\p{M})"


def _expand_ipv6(address: Column) -> Column:
    """Expand ``::`` in an IPv6 address to explicit zero groups and strip leading zeros."""
    zeros = F.repeat(F.lit("0:"), 8 - F.regexp_count(address, F.lit(":")))
    expanded = F.replace(address, F.lit("::"), F.concat(F.lit(":"), zeros))
    return F.regexp_replace(expanded, r"(?<=:)0+(?=\w)", "")
