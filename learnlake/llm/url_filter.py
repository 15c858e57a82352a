"""Allow or block pages based on their URL and its aliases.

Redirects and canonical links group URLs into connected components that each represent one resource, so a blocked site
cannot bypass the filter under another URL. Only built-in Spark functions are used, and the HTML is scanned once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_replace,
    transform,
)

from learnlake.llm.components import connected_components
from learnlake.llm.lookup import LookupTable
from learnlake.llm.urls import (
    normalize_url,
    extract_alias_references,
    extract_host,
    parent_domains,
    extract_path,
    resolve_url,
)
from learnlake.operators.frames import alias_columns
from learnlake.runtime.scratch import materialize

ALLOW, BLOCK = "allow", "block"


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return one row per page with ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``inherited_rule``.

    The verdict comes from the ``rule`` matching the page's own URL. If none matches, it is inherited from the URLs in
    the same component, crawled or not, with an explicit allow taking precedence over a block. The default is allow.

    A null URL, or one without ``://``, has an empty host and path, matches no rule and has no aliases. Null HTML has
    no links. Duplicate rows and rows with a null id are evaluated normally, and extra columns are ignored.

    Args:
        pages: ``page_id``, ``url`` and ``html``. Canonical links and meta refresh redirects in the HTML are followed.
        rules: Any number of rows of ``action``, ``host`` and ``path``. A rule matches its host and all subdomains when
            its path is a prefix of the URL's path. The longest match wins, and ties resolve to allow. A null path is
            treated as empty. Rows without a host, or with an action other than allow or block, are ignored.
        redirects: ``url`` and ``location`` of the redirects encountered by the crawler.
    """
    url = col("url")
    targets = transform(
        extract_alias_references(col("html")),
        lambda reference: normalize_url(resolve_url(url, reference)),
    )
    url_columns = alias_columns(
        host=extract_host(url),
        path=extract_path(url),
        node=normalize_url(url),
        targets=targets,
    )
    parsed_pages = materialize(pages.select("page_id", *url_columns), "urls")

    edges = parsed_pages.selectExpr("node AS a", "explode(targets) AS b")
    if redirects is not None:
        edges = edges.union(
            redirects.select(
                normalize_url(url), normalize_url(resolve_url(url, col("location")))
            )
        )
    components = LookupTable(connected_components(edges), "node")
    page_components = components.join(parsed_pages.drop("targets"), ["page_id"], "left")
    page_components = materialize(
        page_components.withColumn("component", coalesce("component", "node")),
        "grouped",
    )

    rule_index = _RuleIndex(rules)
    direct_rules = LookupTable(
        rule_index.best_rules(page_components.select("host", "path")), "host", "path"
    )
    inherited_rules = LookupTable(
        _resolve_inherited_rules(
            page_components.select("node", "component").union(components.table),
            rule_index,
        ),
        "component",
    )
    pages_with_rules = inherited_rules.join(
        direct_rules.join(page_components, ["page_id"], "left"), ["page_id"], "left"
    )
    return pages_with_rules.selectExpr(
        "page_id",
        "host",
        "path",
        "best.rule",
        f"if(coalesce(best.allows, inherited.allows, true), '{ALLOW}', '{BLOCK}') AS verdict",
        "if(best IS NULL, inherited.rule, NULL) AS inherited_rule",
    )


class _RuleIndex:
    """Matches rules with two equi-joins: on domain to get the rule prefix lengths, then on domain and path prefix."""

    def __init__(self, rules: DataFrame) -> None:
        valid_rules = rules.filter(
            col("action").isin(ALLOW, BLOCK) & (col("host") != "")
        )
        domain = extract_host(concat(lit("://"), "host"))
        grouped_rules = valid_rules.groupBy(
            *alias_columns(domain=domain, prefix="coalesce(path, '')")
        )
        self._rules = LookupTable(
            grouped_rules.agg(*alias_columns(allows=f"bool_or(action = '{ALLOW}')")),
            "domain",
            "prefix",
        )
        self._lengths = LookupTable(
            self._rules.table.selectExpr(
                "domain", "length(prefix) AS length"
            ).distinct(),
            "domain",
        )

    def best_rules(self, urls: DataFrame) -> DataFrame:
        """Return distinct rows whose ``host`` and ``path`` match a rule, with ``best.rule`` and ``best.allows``."""
        distribution_columns = ["host", "path"]
        domains = urls.distinct().withColumn(
            "domain", explode(parent_domains(col("host")))
        )
        prefixes = self._lengths.join(domains, distribution_columns).withColumn(
            "prefix", expr("left(path, length)")
        )
        matches = self._rules.join(prefixes, distribution_columns).withColumn(
            "rule", concat("domain", "prefix")
        )
        return matches.groupBy(*urls.columns).agg(
            *alias_columns(best="max(struct(length(rule), allows, rule))")
        )


def _resolve_inherited_rules(nodes: DataFrame, rule_index: _RuleIndex) -> DataFrame:
    hostname = regexp_replace(extract_host(col("node")), r":\d+\z", "")
    urls = nodes.select(
        "component", *alias_columns(host=hostname, path=extract_path(col("node")))
    )
    return (
        rule_index.best_rules(urls)
        .groupBy("component")
        .agg(*alias_columns(inherited="max(struct(best.allows, best.rule))"))
    )
