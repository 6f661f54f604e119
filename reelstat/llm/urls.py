"""Extract the host and path of a URL, either as written or in canonical form."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstat.llm.documents import ascii_lower, evaluate_once, null_to_empty

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"

_PERCENT_ESCAPE = r"%\p{XDigit}{2}"
# Percent-encoded unreserved characters (letters, digits, "-", ".", "_", "~"), safe to decode.
_UNRESERVED_ESCAPE = r"%(?i:2[de]|3\d|[46][1-9a-f]|[57][\da]|5f|7e)"


def written_parts(url: Column | str) -> tuple[Column, Column]:
    """Extract the host after the first ``://``, with ASCII letters lowercased, and the path.

    The path excludes the query and fragment. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(null_to_empty(url), URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def canonical_parts(url: Column | str) -> tuple[Column, Column]:
    """Return ``written_parts`` normalized per RFC 3986, so equivalent URLs cannot bypass a rule.

    User info, port and trailing dots are stripped from the host. The path starts with a slash and
    has no empty, ``.`` or ``..`` segments. Unnecessary percent escapes are decoded, and those left
    in the path are uppercased. As in browsers, surrounding spaces are trimmed, tabs and line breaks
    are removed, and backslashes become slashes. Non-ASCII hosts are not converted to Punycode.
    """
    url = F.translate(F.trim(url), "\\\t\r\n", "/")
    authority, path = written_parts(url)
    hostname = F.regexp_replace(F.substring_index(authority, "@", -1), r":\d*+\z", "")
    host = F.rtrim(ascii_lower(_normalize_percent_encoding(hostname)), F.lit("."))
    path = evaluate_once(_normalize_percent_encoding(path), _remove_dot_segments)
    return host, F.when(url.contains("://"), path).otherwise("")


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(chunk: Column) -> Column:
        hex_code = F.substring(chunk, 2, 2)
        rest = F.substr(chunk, F.lit(4))
        decoded = F.concat(F.unhex(hex_code).cast("string"), rest)
        return (
            F.when(chunk.rlike(f"^{_UNRESERVED_ESCAPE}"), decoded)
            .when(
                chunk.rlike(f"^{_PERCENT_ESCAPE}"),
                F.concat(F.lit("%"), F.upper(hex_code), rest),
            )
            .otherwise(chunk)
        )

    return F.array_join(
        F.transform(F.split(text, f"(?={_PERCENT_ESCAPE})"), normalize_escape), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*+\z", ""))
            .when(segment.isin("", "."), acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    trailing_slash = F.when(path.rlike(r"(?:^|/)\.{0,2}\z"), "/").otherwise("")
    resolved = F.concat(
        F.aggregate(F.split(path, "/"), F.lit(""), resolve_segment), trailing_slash
    )
    return F.when(path.rlike(r"/[./]|^\z"), resolved).otherwise(path)
