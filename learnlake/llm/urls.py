"""Column expressions for parsing URLs and extracting canonical links and meta refresh redirects from HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    call_function,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    when,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Comments and scripts are matched but not captured, so tags inside them are skipped.
_LINK_OR_META = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL = (
    r"""(?is)\Alink(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?([^"'\s]+)"""
)
_REFRESH = r"""(?is)\Ameta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s]+)"""


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if absent."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Return the normalized URL, or null if it has no host.

    Removes the scheme, user info, default port, trailing dot of the host and fragment, and resolves ``.`` and ``..``
    segments. An empty path becomes ``/``.
    """
    host = regexp_replace(
        extract_host(url), r"(?s)\A.*@|\.(?=(:\d*)?\z)|:(80|443)?\z", ""
    )
    return when(
        host != "",
        concat(
            lit("://"),
            host,
            _remove_dot_segments(extract_path(url)),
            _extract_url_part(url, 3),
        ),
    )


def parent_domains(host: Column) -> Column:
    """Return an array of the host and all its parent domains."""
    labels = split(host, r"\.")
    return transform(
        labels,
        lambda _, index: call_function("substring_index", host, lit("."), -index - 1),
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL."""
    origin = concat(lit("://"), _extract_url_part(base, 1))
    base_dir = regexp_extract(extract_path(base), r"(?s)\A(.*)/", 1)
    return (
        when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(lit(":"), reference))
        .when(reference.startswith("/"), concat(origin, reference))
        .when(reference.startswith("?"), concat(origin, extract_path(base), reference))
        .when(reference.startswith("#") | (reference == ""), base)
        .otherwise(concat(origin, base_dir, lit("/"), reference))
    )


def extract_alias_references(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        reference = concat(
            regexp_extract(tag, _CANONICAL, 1), regexp_extract(tag, _REFRESH, 1)
        )
        return replace(reference, lit("&amp;"), lit("&"))

    return array_remove(
        transform(regexp_extract_all(html, lit(_LINK_OR_META), 1), extract_target), ""
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_index)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat_ws("/", acc, segment))
        )

    segments = split(
        regexp_replace(substr(path, lit(2)), r"(\A|/)(\.\.?)\z", "$1$2/"), "/"
    )
    return aggregate(segments, lit(""), apply_segment)
