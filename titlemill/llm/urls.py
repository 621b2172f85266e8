"""Column expressions for parsing URLs and extracting canonical links and redirect targets from HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from titlemill.llm.words import ascii_lower

_URL = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Tracking query parameters, which do not affect page content.
_TRACKING = r"(?i)^(utm_\w*|fbclid|gclid|msclkid)(=|$)"

# Captures the contents of link and meta tags. Comments and scripts also match, so tags inside them are skipped.
_HEAD_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
_CANONICAL = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]++)"""
_REFRESH = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]++)"""


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL, group)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to the next ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host, up to ``?`` or ``#``; empty if absent."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that common redirect variants compare equal. Return null if it has no host.

    Strips the scheme, user info, default ports, ``www.`` or ``m.``, trailing slash, tracking parameters and fragment.
    """
    host = regexp_replace(
        extract_host(url), r"^(.*@)?((www|m)\.(?=.+\..))?|\.?(:80|:443)?$", ""
    )
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    host_and_path = concat(host, regexp_replace(extract_path(url), "/$", ""))
    return when(_extract_url_part(url, 1) != "", concat_ws("?", host_and_path, query))


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against the ``base`` URL. Return null for a scheme without a host, such as ``mailto:``."""
    scheme = concat(substring_index(base, "://", 1), lit(":"))
    origin = concat(scheme, lit("//"), _extract_url_part(base, 1))
    base_dir = concat(regexp_extract(extract_path(base), "(?s)^(.*)/", 1), lit("/"))
    path_prefix = when(link.startswith("/"), "").otherwise(base_dir)
    path = _remove_dot_segments(concat(path_prefix, regexp_extract(link, "^[^?#]*", 0)))
    return (
        when(
            link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), when(link.rlike("^[^:]*://"), link)
        )
        .when(link.startswith("//"), concat(scheme, link))
        .when((link == "") | link.startswith("#"), base)
        .when(link.startswith("?"), concat(origin, extract_path(base), link))
        .otherwise(concat(origin, path, regexp_extract(link, "(?s)[?#].*", 0)))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_extract(acc, "(?s)^(.*)/", 1)
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat_ws("/", acc, segment))
        )

    return aggregate(split(substr(path, lit(2)), "/"), lit(""), apply_segment)


def extract_aliases(html: Column) -> Column:
    """Return the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        raw_url = concat(
            regexp_extract(tag, _CANONICAL, 1), regexp_extract(tag, _REFRESH, 1)
        )
        return replace(raw_url, lit("&amp;"), lit("&"))

    return array_remove(
        transform(regexp_extract_all(html, lit(_HEAD_TAG), 1), extract_target), ""
    )
