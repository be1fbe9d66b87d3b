"""URL filtering with allow and block rules, falling back to trust and distrust propagated over the host graph."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.pagerank import personalised_pagerank
from tastemill.llm.rows import let
from tastemill.operators.joins import lookup_join, materialize
from tastemill.sources.storage import checkpoint

SITE_WEIGHT = 0.5

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z))"
_LINK_HOST_PATTERN = r"""(?i)<a(?=\s)(?![^<>]*nofollow)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and `/`, `?` or `#`. Empty if there is no `://`."""
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each page's `page_id`, `host` and `path`, with the best matching `rule` and its `verdict`, or nulls.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix of the page's path.
    The longest rule takes precedence, and block rules win ties. Rules are joined on domain, so this scales to
    millions of rules.
    """
    urls = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    n_labels = F.array_size(F.split("host", r"\."))
    # Skip domain suffixes with more labels than any rule's host, since they cannot match.
    max_labels = F.least(n_labels, F.lit(rules.agg(F.max(n_labels)).first()[0] or 1))
    domains = F.transform(
        F.sequence(F.lit(1), max_labels),
        lambda n: F.call_function("substring_index", "host", F.lit("."), -n),
    )
    prefix = F.coalesce("path", F.lit(""))
    rule_name = F.concat(_lower_ascii(F.col("host")), prefix)
    entry = F.struct(
        F.length(rule_name).alias("length"),
        "verdict",
        rule_name.alias("rule"),
        prefix.alias("prefix"),
    )
    domain_rules = rules.select(
        _lower_ascii(F.col("host")).alias("domain"), entry.alias("entry")
    )
    suffixes = (
        urls.select("host")
        .distinct()
        .select("host", F.explode(domains).alias("domain"))
    )
    host_rules = (
        lookup_join(suffixes, domain_rules, ["domain"])
        .groupBy("host")
        .agg(F.collect_set("entry").alias("entries"))
    )
    best_match = F.array_max(
        F.filter("entries", lambda rule: F.col("path").startswith(rule["prefix"]))
    )
    return (
        lookup_join(urls, host_rules, ["host"], "left")
        .select(*urls.columns, best_match.alias("winner"))
        .select(*urls.columns, "winner.rule", "winner.verdict")
    )


def build_host_edges(pages: DataFrame, site_weight: float = SITE_WEIGHT) -> DataFrame:
    """Build the host graph as weighted edges from `node` to `target`, excluding self-loops.

    Links are deduplicated per page and weighted by the log of the page count, so that site-wide footer links do not
    dominate. Nofollow links and links in comments or scripts are ignored. Hosts of the same site also share
    reputation: a host with four or more labels has edges of weight `site_weight` to and from its parent domain.
    """
    linked_hosts = F.regexp_extract_all(
        F.regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, ""),
        F.lit(_LINK_HOST_PATTERN),
    )
    targets = F.when(
        F.col("html").contains("//"),
        F.array_distinct(F.transform(linked_hosts, _lower_ascii)),
    )
    hosts = pages.select(extract_host(F.col("url")).alias("node"), "html").filter(
        F.col("node") != ""
    )
    links = hosts.select("node", F.explode(targets).alias("target")).filter(
        F.col("node") != F.col("target")
    )
    edges = links.groupBy("node", "target").agg(
        F.log2(1 + F.count("*")).alias("weight")
    )
    parent = F.regexp_extract("node", r"^[^.]+\.([^.]+\.[^.]+\..*[a-z])$", 1)
    edge_pair = let(
        parent,
        lambda domain: F.when(
            domain != "", F.array(F.array("node", domain), F.array(domain, "node"))
        ),
    )
    site_edges = (
        hosts.select("node").distinct().select(F.explode(edge_pair).alias("ends"))
    )
    return edges.union(
        site_edges.select(F.col("ends")[0], F.col("ends")[1], F.lit(site_weight))
    ).filter("weight > 0")


def compute_host_reputation(
    edges: DataFrame, seeds: DataFrame, **settings
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reached from the seeds (`host`, `verdict`, `weight`).

    Trust propagates from allowed seeds along the edges, since good hosts tend to link to good hosts. Distrust
    propagates from blocked seeds along reversed edges, so a host is penalised for outbound links, not inbound ones.
    """
    forward_edges = edges.select(
        F.lit("allow").alias("walk"), "node", "target", "weight"
    )
    reverse_edges = edges.select(F.lit("block"), "target", "node", "weight")
    seed_weights = (
        seeds.select(
            F.col("verdict").alias("walk"), F.col("host").alias("node"), "weight"
        )
        .dropna()
        .filter("weight > 0")
    )
    ranks = personalised_pagerank(
        forward_edges.union(reverse_edges), seed_weights, **settings
    )
    trust, distrust = (
        F.sum(F.when(F.col("walk") == walk, F.col("rank")).otherwise(0.0))
        for walk in ("allow", "block")
    )
    return ranks.groupBy(F.col("node").alias("host")).agg(
        trust.alias("trust"), distrust.alias("distrust")
    )


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    max_ratio: float = 4.0,
    min_distrust: float = 0.1,
    site_weight: float = SITE_WEIGHT,
    **settings,
) -> DataFrame:
    """Classify each row of `page_id`, `url` and `html`, returning the `match_rules` columns, `trust` and `distrust`.

    A host's trust and distrust seed weights are the fractions of its pages that the rules allow and block. A page
    with no matching rule is blocked if its host's distrust exceeds both `max_ratio` times its trust and `min_distrust`
    times the average over all reached hosts. Other unmatched pages are allowed, including those without a valid URL.
    Ids may be null or duplicated, null HTML has no links, extra columns are ignored, and empty input returns no rows.
    If `site_weight` is 0, reputation propagates only over links, never between hosts that just share a parent domain.
    """
    rule_results = match_rules(pages, rules)
    verdict_fractions = (
        F.struct(
            F.lit(verdict).alias("verdict"),
            (F.count_if(F.col("verdict") == verdict) / F.count("*")).alias("weight"),
        )
        for verdict in ("allow", "block")
    )
    seeds = (
        rule_results.filter(F.col("host") != "")
        .groupBy("host")
        .agg(F.array(*verdict_fractions).alias("shares"))
    )
    edges = checkpoint(build_host_edges(pages, site_weight))
    hosts = materialize(
        compute_host_reputation(
            edges, seeds.select("host", F.inline("shares")), **settings
        )
    )
    threshold = F.greatest(
        max_ratio * F.col("trust"), F.lit(min_distrust / max(hosts.count, 1))
    )
    reputation_verdict = F.when(F.col("distrust") > threshold, "block").otherwise(
        "allow"
    )
    scored = lookup_join(rule_results, hosts, ["host"], "left").fillna(
        {"trust": 0.0, "distrust": 0.0}
    )
    return scored.withColumn(
        "verdict", F.coalesce("verdict", reputation_verdict)
    ).select(*rule_results.columns, "trust", "distrust")
