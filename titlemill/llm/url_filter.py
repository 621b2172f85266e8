"""URL block and allow rules that follow redirects and canonical links, using only DataFrame operations.

A blocked site can reappear under an alias such as a short link, a mirror or a new domain. URLs linked by
redirects or canonical links are therefore grouped into connected components, and a block on any URL in a
component, crawled or not, propagates to the others. An explicit allow is never overridden.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    explode_outer,
    left,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from titlemill.llm.components import connected_components
from titlemill.llm.rows import annotate
from titlemill.llm.urls import (
    normalize_url,
    extract_aliases,
    extract_host,
    extract_path,
    resolve_url,
)
from titlemill.llm.words import ascii_lower
from titlemill.operators.frames import literal_rows
from titlemill.operators.joins import lookup
from titlemill.sources.scratch import ScratchTable

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and all its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Build a small rules DataFrame for ``classify_urls``. Read a large blocklist with Spark instead."""
    return literal_rows(
        spark,
        [rule._asdict() for rule in rules],
        "verdict: string, host: string, path: string",
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    url_column: str = "url",
    html_column: str | None = "html",
) -> DataFrame:
    """Add each page's ``host``, ``path``, directly matched ``rule``, ``inherited_rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``. The longest matching rule applies, and allow takes precedence
    in a tie. A URL with no matching rule is blocked if one of its aliases is, and ``inherited_rule`` is the
    lexicographically smallest such rule; otherwise it is allowed. Aliases come from the pages' canonical links and
    meta refreshes, from crawler-logged ``redirects`` (``url``, ``target``), and from URL variants that
    ``normalize_url`` maps to the same value.

    A null URL, or one without ``://``, has an empty host and path, no rule and no aliases, and is allowed.
    Null HTML contributes no aliases. Rows with the same URL get the same verdict. A rule without a host is
    ignored, a null path matches every path, and a verdict other than allow or block raises ``ValueError``.
    """
    links = ScratchTable(_links(pages, redirects, url_column, html_column), "aliases")
    urls = links.rows.select(explode(array("url", "target")).alias("url")).distinct()
    rule_matches = ScratchTable(
        _match_rules(urls.filter(extract_host(col("url")) != ""), rules), "ruled"
    )
    edges = links.rows.filter(col("target").isNotNull())
    components = connected_components(
        edges.select(
            *[normalize_url(col(name)).alias(name) for name in ("url", "target")]
        )
    )

    with_components = lookup(
        rule_matches.rows, components, ["node"], "url", "left"
    ).withColumn("leader", coalesce("leader", "node"))
    blocked_components = (
        with_components.filter(col("verdict") == BLOCK)
        .groupBy("leader")
        .agg(F.min("rule").alias("class_rule"))
    )
    with_component_rules = lookup(
        with_components,
        ScratchTable(blocked_components, "blocks"),
        ["leader"],
        "url",
        "left",
    )
    verdicts = with_component_rules.filter(
        coalesce("rule", "class_rule").isNotNull()
    ).select(
        "url",
        "rule",
        when(col("rule").isNull(), col("class_rule")).alias("inherited_rule"),
        coalesce("verdict", lit(BLOCK)).alias("verdict"),
    )
    url = col(url_column)

    def build_columns(finding: Column) -> dict[str, Column]:
        return {
            "host": extract_host(url),
            "path": extract_path(url),
            "rule": finding["rule"],
            "inherited_rule": finding["inherited_rule"],
            "verdict": coalesce(finding["verdict"], lit(ALLOW)),
        }

    return annotate(pages, url, ScratchTable(verdicts, "verdicts"), build_columns)


def _links(
    pages: DataFrame,
    redirects: DataFrame | None,
    url_column: str,
    html_column: str | None,
) -> DataFrame:
    """Return one (``url``, ``target``) row per alias, with a null ``target`` for pages that declare none."""
    html_alias = (
        explode_outer(extract_aliases(col(html_column)))
        if html_column
        else lit(None).cast("string")
    )
    links = pages.select(col(url_column).alias("url"), html_alias.alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    target = col("target")
    return links.withColumn(
        "target", when(target.isNotNull(), resolve_url(col("url"), target))
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``url`` with its normalized form as ``node``, and its best matching ``rule`` and ``verdict`` or null.

    Uses only equi-joins: first look up the rule path lengths for each host suffix, then join on the URL's path
    truncated to those lengths. This avoids comparing a URL with every rule for its host.
    """
    valid_rules = _validate_rules(rules)
    path_lengths_by_host = valid_rules.rows.groupBy("host").agg(
        collect_set(length("path")).alias("lengths")
    )
    depths = sequence(lit(1), lit(valid_rules.measures["labels"] or 1))
    parsed_urls = urls.select(
        "url",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    suffixes = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    with_host_suffixes = parsed_urls.withColumn(
        "host", explode_outer(array_distinct(suffixes))
    )
    with_path_lengths = lookup(
        with_host_suffixes,
        ScratchTable(path_lengths_by_host, "rule-hosts"),
        ["host"],
        "url",
        "left",
    )
    with_path_prefixes = with_path_lengths.withColumn(
        "length", explode_outer("lengths")
    ).withColumn("path", left("path", "length"))
    matches = lookup(
        with_path_prefixes.select("url", "host", "path"),
        valid_rules,
        ["host", "path"],
        "url",
        "left",
    )

    rule = concat("host", "path")
    verdict = col("verdict")
    priority = struct(
        length(rule).alias("length"),
        (verdict == ALLOW).alias("allows"),
        rule.alias("rule"),
        verdict,
    )
    best_matches = matches.groupBy("url").agg(
        F.max(when(verdict.isNotNull(), priority)).alias("best")
    )
    return best_matches.select(
        "url", normalize_url(col("url")).alias("node"), "best.rule", "best.verdict"
    )


def _validate_rules(rules: DataFrame) -> ScratchTable:
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    normalized_rules = rules.select(host.alias("host"), path.alias("path"), "verdict")
    distinct_rules = ScratchTable(
        normalized_rules.filter(col("host") != "").distinct(),
        "rules",
        labels=F.max(size(split("host", r"\."))),
        valid=count_if(col("verdict").isin(ALLOW, BLOCK)),
    )
    if distinct_rules.measures["valid"] != distinct_rules.count:
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    return distinct_rules
