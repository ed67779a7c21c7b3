"""Rule-based URL filtering that propagates each block to the URL's aliases.

Redirects and canonical links indicate that two addresses serve the same page. They are followed transitively
in both directions, so blocked content can't reappear under another URL. A URL that a rule explicitly
allows stays allowed. This module uses only DataFrame operations.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    struct,
    substr,
    substring_index,
    translate,
    trim,
    when,
)

from tagloom.llm.contraction import connected_components_by_contraction
from tagloom.operators.skew import lookup_join
from tagloom.sources.scratch import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Tracking query parameters, which identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"\A(utm_[a-z]+|gclid|fbclid|msclkid)="

# Captures link and meta tags in the HTML head. Comments, scripts and the body match without being captured.
_HEAD_TAGS_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|body\b.*|((?:link|meta)\s[^<>]*)>)"


def _extract_url_part(url: str | Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: str | Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z; empty if absent."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: str | Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def extract_address(url: str | Column) -> Column:
    """Build a page key from host, path and query, ignoring scheme and fragment; null if there is no host."""
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    return concat(nullif(extract_host(url), lit("")), path, _extract_url_part(url, 3))


def _url_columns(url: str) -> list[Column]:
    return [
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        extract_address(url).alias("address"),
    ]


def _extract_attribute(tag: Column, name: str) -> Column:
    pattern = rf"""(?is)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))"""
    return trim(concat(*(regexp_extract(tag, pattern, group) for group in (1, 2, 3))))


def _extract_alias_target(tag: Column) -> Column:
    refresh_url = regexp_extract(
        _extract_attribute(tag, "content"), r"""(?is)\burl\s*=\s*['"]?([^'"\s]*)""", 1
    )
    target = when(
        _extract_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)"),
        _extract_attribute(tag, "href"),
    )
    target = target.when(
        lower(_extract_attribute(tag, "http-equiv")) == "refresh", refresh_url
    )
    return replace(target, lit("&amp;"), lit("&"))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def _resolve_url(link: Column, base: Column) -> Column:
    """Resolve ``link`` against the ``base`` URL to an absolute URL."""
    path, suffix = (
        regexp_extract(link, r"(?s)([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = concat(regexp_replace(extract_path(base), r"/[^/]*\z", ""), lit("/"))
    path = (
        when(path == "", extract_path(base))
        .when(path.startswith("/"), path)
        .otherwise(concat(base_dir, path))
    )
    scheme = concat(substring_index(base, "://", 1), lit(":"))
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("#"), base)
        .when(link.startswith("//"), concat(scheme, link))
        .otherwise(
            concat(
                scheme,
                lit("//"),
                extract_host(base),
                _remove_dot_segments(path),
                suffix,
            )
        )
    )


def declared_aliases(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return a (``url``, ``target``) row for each canonical link and meta refresh in a page's head."""
    tags = explode(regexp_extract_all(html, lit(_HEAD_TAGS_PATTERN), 1))
    return (
        pages.select(col(url).alias("url"), tags.alias("tag"))
        .filter(col("tag").rlike("(?i)canonical|refresh"))
        .select("url", explode(array(_extract_alias_target(col("tag")))).alias("link"))
        .filter("link != ''")
        .select("url", _resolve_url(col("link"), col("url")).alias("target"))
    )


def implied_aliases(pages: DataFrame, url: str = "url") -> DataFrame:
    """Map each non-normalized ``url`` to its normalized ``target``, covering redirects that pages don't declare.

    Normalization strips a ``www.`` or ``m.`` host prefix, a trailing slash or index file, and tracking parameters.
    """
    host = regexp_replace(extract_host(url), r"\A(www|m)\.(?=.*\.)", "")
    path = regexp_replace(extract_path(url), r"/(index\.html?)?\z", "")
    parameters = split(substr(_extract_url_part(url, 3), lit(2)), "&")
    query = array_join(
        F.filter(
            parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAM_PATTERN)
        ),
        "&",
    )
    target = concat_ws("?", concat(lit("https://"), host, path), nullif(query, lit("")))
    aliases = pages.select(
        col(url).alias("url"), explode(array(target)).alias("target")
    )
    return aliases.filter(extract_address("url") != extract_address("target"))


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (``verdict``, ``host``, ``path``) rules. Read long lists from files instead."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict string, host string, path string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def _match_best_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Materialize the best ``rule`` and its ``allows`` flag for each ``host`` and ``path`` that matches a rule."""
    rules = rules.filter("verdict IN ('allow', 'block') AND host != ''").select(
        _ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        expr("verdict = 'allow' AS allows"),
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    rule = concat("domain", "prefix")
    return materialize(
        lookup_join(
            host_paths.select("host", "path", explode(domains).alias("domain")),
            rules,
            "domain",
        )
        .filter(startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.max(struct(length(rule), "allows", rule.alias("rule"))).alias("best"))
        .select("host", "path", "best.rule", "best.allows")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    aliases: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each page.

    A rule has a ``verdict`` (allow or block), a ``host`` and a ``path``. It matches that host and its subdomains
    by path prefix. The longest matching rule takes precedence, and ties resolve to allow. A URL with no matching
    rule is blocked if the (``url``, ``target``) edges in ``aliases`` connect it to a URL that a rule blocks,
    crawled or not. ``blocked_alias`` then holds the smallest such address. All other URLs are allowed.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases. Rules without a host or
    a verdict are ignored, as are extra columns. URLs are never truncated, duplicate rows are preserved,
    and empty input gives empty output.
    """
    page_urls = pages.select(col(page_id).alias("page_id"), *_url_columns(url))
    edges = materialize(
        aliases.select(
            *(struct(*_url_columns(side)).alias(side) for side in ("url", "target"))
        )
    )
    endpoints = edges.selectExpr("inline(array(url, target))")
    matches = _match_best_rules(
        page_urls.select("host", "path").union(endpoints.select("host", "path")), rules
    )

    components = connected_components_by_contraction(
        edges.select("url.address", "target.address")
    ).toDF("address", "component")
    blocked = lookup_join(
        endpoints,
        matches.filter("NOT allows").select("host", "path"),
        ["host", "path"],
        "left_semi",
    )
    block_sources = components.join(
        blocked.select("address").distinct(), "address"
    ).groupBy("component")
    block_sources = materialize(
        block_sources.agg(F.min("address").alias("blocked_alias"))
    )
    alias_blocks = materialize(
        lookup_join(components, block_sources, "component").select(
            "address", "blocked_alias"
        )
    )

    pages_with_rules = lookup_join(page_urls, matches, ["host", "path"], "left")
    return lookup_join(
        pages_with_rules, alias_blocks, "address", "left", keys_like=page_urls
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "if(coalesce(allows, blocked_alias IS NULL), 'allow', 'block') AS verdict",
        "if(rule IS NULL, blocked_alias, NULL) AS blocked_alias",
    )
