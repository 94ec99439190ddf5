"""URL filtering with host and path allowlists and blocklists.

Rules are indexed as a memory-mapped array of sorted digests. Each URL takes two lookups: its host
and parent domains give the path lengths of their rules, and then only the path prefixes of those
lengths are looked up. Pages are not shuffled.
"""

import functools
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    max_by,
    octet_length,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from tabclass.functions.columns import column
from tabclass.llm.batches import apply_per_chunk
from tabclass.llm.digest_index import DigestIndex, build_index
from tabclass.llm.frames import with_struct_fields, lookup_join
from tabclass.operators.joins import lookup
from tabclass.runtime import stored

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_BYTES_PER_ENTRY = 32


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url_column: str = "url",
    max_index_bytes: int = 2**31,
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` and `verdict`.

    The host follows the first `://`, with A-Z lowercased, and the path follows the host up to a
    `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches URLs on its host or any
    subdomain by path prefix. A null rule path is treated as empty, and a rule without a host never
    matches. The longest rule takes precedence, with ties broken by the longer host. A rule listed
    with any verdict other than `allow` blocks the URL. If no rule matches, `rule` is null and the
    verdict is `default`.

    Falls back to joins if the rule index would exceed `max_index_bytes` per executor.
    """
    entries_df = stored(_build_rule_index(rules))
    n_bytes = F.sum(octet_length("key") + _BYTES_PER_ENTRY)
    n_bytes, max_labels = entries_df.agg(n_bytes, F.max("n_labels")).first()
    entries_df = entries_df.drop("n_labels")

    url = coalesce(column(url_column), lit(""))
    host, path = (regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    parsed_df = pages.withColumns({"host": _lowercase_ascii(host), "path": path})
    domains = _get_domain_suffixes(col("host"), max_labels or 1)
    if (n_bytes or 0) <= max_index_bytes:
        lookup_fn = functools.partial(_lookup_rules, build_index(entries_df))
        inputs = col("path").cast("binary"), domains.cast("array<binary>")
        result_df = with_struct_fields(
            parsed_df,
            apply_per_chunk(lookup_fn, "rule string, verdict string", *inputs),
        )
    else:
        result_df = _join_rules(parsed_df, domains, entries_df)
    return result_df.withColumn("verdict", coalesce("verdict", lit(default)))


def drop_blocked_pages(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", **kwargs
) -> DataFrame:
    """Return the pages that `apply_url_rules` allows, unchanged."""
    packed_df = pages.select(struct("*").alias("row"), column(url_column).alias("url"))
    return (
        apply_url_rules(packed_df, rules, **kwargs)
        .filter(col("verdict") == ALLOW)
        .select("row.*")
    )


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _build_rule_index(rules: DataFrame) -> DataFrame:
    """Build entries by `key`, with each rule's `verdict` and each host's rule `path_lengths`."""
    host = _lowercase_ascii(col("host"))
    path = coalesce("path", lit(""))
    verdict = when(col("verdict") == ALLOW, ALLOW).otherwise(BLOCK)
    valid_df = rules.filter(
        host.rlike(r"\A[^/]+\z") & ((path == "") | path.startswith("/"))
    )
    rule_entries_df = valid_df.select(
        concat(host, path).alias("key"), verdict.alias("verdict")
    )
    host_entries_df = valid_df.select(
        host.alias("key"),
        F.length(path).alias("path_length"),
        size(split(host, r"\.")).alias("n_labels"),
    )
    return (
        rule_entries_df.unionByName(host_entries_df, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.max("verdict").alias("verdict"),
            collect_set("path_length").alias("path_lengths"),
            F.max("n_labels").alias("n_labels"),
        )
    )


def _get_domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host and its parent domains, limited to those with at most `max_labels` labels."""
    suffixes = [
        substring_index(host, ".", -n_labels) for n_labels in range(1, max_labels + 1)
    ]
    return array_distinct(array(*suffixes))


def _lookup_rules(index: DigestIndex, paths: pa.Array, domains: pa.Array) -> tuple:
    path_lengths = index.find(domains.flatten().unique().to_pylist(), "path_lengths")
    candidates = []
    for path, hosts in zip(paths.to_pylist(), domains.to_pylist(), strict=True):
        path = path.decode(errors="replace")
        keys_with_priority = [
            (len(host.decode()) + length, -length, host + path[:length].encode())
            for host in hosts
            for length in path_lengths.get(host, ())
            if length <= len(path)
        ]
        candidates.append(
            [key for _, _, key in sorted(keys_with_priority, reverse=True)]
        )
    verdicts = index.find(list({key for keys in candidates for key in keys}), "verdict")
    matched_rules = [
        next(filter(verdicts.__contains__, keys), None) for keys in candidates
    ]
    return matched_rules, [verdicts.get(rule) for rule in matched_rules]


def _join_rules(
    parsed_df: DataFrame, domains: Column, entries_df: DataFrame
) -> DataFrame:
    """Run the domain and path-prefix lookups as joins, once per distinct host and path."""
    join_key = struct("host", "path")
    length = col("length")
    domains_df = (
        parsed_df.select("host", "path").distinct().withColumn("key", explode(domains))
    )
    prefixes_df = (
        lookup(domains_df, entries_df.select("key", "path_lengths"), ["key"])
        .select("host", "path", "key", explode("path_lengths").alias("length"))
        .filter(length <= F.length("path"))
        .withColumn("key", concat("key", left("path", length)))
    )
    rule_match = struct(col("key").alias("rule"), "verdict")
    best_matches_df = stored(
        lookup(stored(prefixes_df), entries_df.select("key", "verdict"), ["key"])
        .filter(col("verdict").isNotNull())
        .groupBy(join_key.alias("address"))
        .agg(max_by(rule_match, struct(F.length("key"), -length)).alias("value"))
        .withColumnRenamed("address", "key")
    )
    return lookup_join(parsed_df, join_key, best_matches_df, lambda value: value)
