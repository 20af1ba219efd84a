"""Allow or block URLs using an arbitrarily large set of host and path rules.

In reverse domain notation, `blog.example.org` becomes `org.example.blog.`, so a host is a prefix of all its
subdomains. One range join finds the rule hosts that match a URL. A second, keyed on the matched host plus
the path, finds that host's longest matching rule.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    translate,
    try_element_at,
)

from driftline.llm.prefix_join import prefix_join
from driftline.sources.scratch import materialize

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    bare_hosts: bool = False,
    n_ranges: int | None = None,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the applied `rule` (or null) and the `verdict` for each `page_id`, `url` row.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest combined host and path takes precedence; ties go to the longer host, then to block.
    A null path matches every path. Rules with no host or an unknown verdict are ignored.

    The host follows the first `://`, with A-Z lowercased. `bare_hosts` also strips the user info, port and trailing
    dot. A URL that is null or has no `://` has an empty host and path, and gets the `default` like any unmatched
    URL. Long URLs are not truncated. Null and duplicate ids are preserved, and other columns are ignored
    regardless of name. Without rules every page gets the `default`, and empty `pages` produces no rows.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    url = coalesce("url", lit(""))
    host = _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    if bare_hosts:
        host = regexp_replace(host, r"(?s)^.*@|\.?(:\d*+)?\z", "")
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    urls = materialize(parsed.groupBy(*parsed.columns).count())
    canonical_rules = materialize(_canonicalize_rules(rules))

    host_matches = prefix_join(
        urls.select(
            _reverse_host(col("host")).alias("key"),
            struct(*urls.columns).alias("point"),
        ),
        canonical_rules.select(
            col("host_key").alias("key"), col("host_key").alias("value")
        ).distinct(),
        n_ranges,
    )
    url_host_pairs = materialize(
        host_matches.select("point", explode_outer("matches").alias("host_key"))
    )
    path_matches = prefix_join(
        url_host_pairs.select(_path_key(col("point.path")), "point"),
        canonical_rules.select(_path_key(col("path")), "value"),
        n_ranges,
    )
    best_matches = path_matches.groupBy("point").agg(
        F.max(try_element_at("matches", lit(-1))).alias("best")
    )
    return best_matches.withColumn(
        "copy", explode(sequence(lit(1), "point.count"))
    ).select(
        "point.page_id",
        "point.host",
        "point.path",
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by `host_key` and `path`, adding a `value` struct that sorts higher for higher precedence."""
    valid_rules = rules.filter(
        (col("host") != "") & col("verdict").isin(*VERDICTS)
    ).select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rule = concat("host", "path")
    value = struct(
        length(rule).alias("length"),
        length("host").alias("depth"),
        "verdict",
        rule.alias("rule"),
    )
    deduplicated = valid_rules.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    return deduplicated.select(
        _reverse_host(col("host")).alias("host_key"), "path", value.alias("value")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(path: Column) -> Column:
    """Build the host and path join key. Hosts never contain the `?` separator, so prefixes cannot match across hosts."""
    return concat(coalesce("host_key", lit("")), lit("?"), path).alias("key")
