"""Column expressions to extract the host, path and tokens of a URL and to match manually defined site rules."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring_index,
    transform,
    when,
)

from weirhouse.llm.text import lower_ascii

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class SiteRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Return the ASCII-lowercased host (everything between the first ``://`` and the path), or an empty string."""
    return lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Return the path without the query or fragment, or an empty string if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct words of a URL, prefixed by component: ``host:``, ``tld:``, ``path:`` or ``query:``."""

    def extract_tokens(prefix: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(r"\p{L}++"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    host = _extract_url_part(url, 1)
    tld = substring_index(host, ".", -1)
    host_without_tld = left(host, length(host) - length(tld))
    parts = {
        "host": host_without_tld,
        "tld": tld,
        "path": _extract_url_part(url, 2),
        "query": _extract_url_part(url, 3),
    }
    return array_distinct(
        concat(*(extract_tokens(prefix, part) for prefix, part in parts.items()))
    )


def match_site_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """Return ``struct(rule, verdict)`` for the longest matching rule, or null. Ties go to the first rule listed."""

    def match_rule(rule: SiteRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule:string,verdict:string>"),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))
