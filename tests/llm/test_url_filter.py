from random import Random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from driftline.llm.jobs import URL_RULES, url_verdicts
from driftline.llm.prefix_join import prefix_join
from driftline.llm.url_filter import apply_url_rules
from tests.llm.support import sort_rows, read_table_rows, with_conflicting_columns
from tests.support import frame, collect_sorted_rows

RULES = [(rule["host"], rule["path"], rule["verdict"]) for rule in URL_RULES]
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://example.org?/es/",
    "HTTP://A.Example.ORG/es/x#/y",
    "http://example.org/ES/",
    "http://badexample.org/es/",
    "http://É.example.org/en/10?to=http://example.com/de/",
    "http://example.org.example.net/es/",
    "http://me@example.org.:80/es/",
    "http://.com/de/\n😀",
    f"http://{'a.' * 50_000}com/fr/{'b' * 500_000}",
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(frame(spark, "page_id bigint, url string", rows))


def create_rules_df(spark, rows):
    return with_conflicting_columns(
        frame(spark, "host string, path string, verdict string", rows)
    )


def classify_urls_brute_force(pages, rules):
    results = []
    for page_id, url in pages:
        host, slash, rest = (
            (url or "")
            .partition("://")[2]
            .partition("?")[0]
            .partition("#")[0]
            .partition("/")
        )
        host, path = host.encode().lower().decode(), slash + rest
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        results.append(
            (
                page_id,
                host,
                path,
                *(
                    (best_rule[0] + best_rule[1], best_rule[2])
                    if best_rule
                    else (None, "allow")
                ),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("n_ranges", [1, 13])
def test_deeply_nested_rules_match_brute_force(spark, n_ranges):
    rng = Random(n_ranges)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("a/😀", k=rng.randrange(5)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(250)
    ]
    pages = [
        (i, "http://" + "".join(generate_host_and_path() if i % 3 else rules[0][:2]))
        for i in range(900)
    ]
    result_df = apply_url_rules(
        create_pages_df(spark, pages), create_rules_df(spark, rules), n_ranges=n_ranges
    )
    assert collect_sorted_rows(result_df) == classify_urls_brute_force(pages, rules)


def test_handles_edge_case_urls_ids_and_rules(spark):
    pages = [
        *enumerate(EDGE_CASE_URLS),
        (6, EDGE_CASE_URLS[6]),
        (6, EDGE_CASE_URLS[8]),
        (None, None),
        (None, None),
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("example.org", "/es/x", None),
        ("net", "/", "maybe"),
    ]
    assert collect_sorted_rows(
        apply_url_rules(
            create_pages_df(spark, pages), create_rules_df(spark, RULES + invalid_rules)
        )
    ) == classify_urls_brute_force(pages, RULES)


def test_default_verdict_and_bare_hosts_options(spark):
    pages_df = create_pages_df(
        spark, [(1, "http://me@example.org.:80"), (2, "http://example.net/")]
    )
    result_df = apply_url_rules(
        pages_df,
        create_rules_df(spark, [("Example.org", None, "allow")]),
        default="block",
        bare_hosts=True,
    )
    assert collect_sorted_rows(result_df) == [
        (1, "example.org", "", "example.org", "allow"),
        (2, "example.net", "/", None, "block"),
    ]


def test_handles_empty_pages_or_rules(spark):
    assert (
        collect_sorted_rows(
            apply_url_rules(create_pages_df(spark, []), create_rules_df(spark, RULES))
        )
        == []
    )
    unmatched_df = apply_url_rules(
        create_pages_df(spark, [(1, "a://b/c")]), create_rules_df(spark, [])
    )
    assert collect_sorted_rows(unmatched_df) == [(1, "b", "/c", None, "allow")]


def test_skewed_key_is_spread_across_all_partitions(spark):
    skewed_df = spark.range(8_000).select(
        lit("hot").alias("key"), col("id").alias("point")
    )
    joined_df = prefix_join(
        skewed_df,
        frame(spark, "key string, value int", [("", 0), ("ho", 1), ("hotter", 2)]),
        8,
    )
    partition_sizes = collect_sorted_rows(
        joined_df.groupBy(spark_partition_id(), "matches").count()
    )
    assert len(partition_sizes) == 8 and all(
        matches == [0, 1] and size < 2_000 for _, matches, size in partition_sizes
    )


def test_job_matches_brute_force(spark, sample_dir):
    pages = read_table_rows(sample_dir, "pages", "page_id", "url")
    assert collect_sorted_rows(
        url_verdicts(spark, sample_dir)
    ) == classify_urls_brute_force(pages, RULES)
