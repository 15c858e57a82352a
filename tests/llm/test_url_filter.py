import random
from collections import Counter
from urllib.parse import urldefrag, urljoin

from pyspark.sql.functions import col, lit

from learnlake.llm.queries import build_production_url_rules
from learnlake.llm.url_filter import evaluate_url_rules
from learnlake.llm.urls import normalize_url, extract_alias_references, resolve_url
from learnlake.operators.frames import create_literal_df
from tests.llm.corpora import make_corpus, compute_expected_components, generate_prose
from tests.support.frames import collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "action string, host string, path string"


def make_canonical_link_html(url):
    return f'<html><head><link rel="canonical" href="{url}"></head></html>'


def refresh(url):
    return f"<META content='0; URL={url}' HTTP-EQUIV='Refresh'>"


def test_parses_edge_case_urls_and_matches_rules(spark):
    cases = [
        (
            "https://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (
            "x://example.com/de/://y",
            "example.com",
            "/de/://y",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/", "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://a.net?x=/", "a.net", "", None, "block"),
        ("http://me@a.net.:8080/", "me@a.net.:8080", "/", None, "block"),
        ("http://example.com/en/../de/", "example.com", "/en/../de/", None, "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    html_samples = [None, "", "<!--" * 20_000 + generate_prose(1, 20_000)]
    pages = [
        (page_id, url, html)
        for url, *_ in cases
        for page_id, html in zip([1, 1, None], html_samples)
    ]
    actual = collect_sorted_tuples(
        evaluate_url_rules(
            make_corpus(spark, pages, PAGES_SCHEMA), build_production_url_rules(spark)
        ).drop("inherited_rule")
    )
    assert Counter(actual) == Counter(
        (page_id, *expected) for _, *expected in cases for page_id in [1, 1, None]
    )


def test_block_rules_propagate_to_aliases_unless_explicitly_allowed(spark):
    cases = [
        ("http://short.io/1", refresh("https://mirror.io/1#top"), "block", "net/"),
        (
            "http://mirror.io/1",
            make_canonical_link_html("//never-crawled.net/1"),
            "block",
            "net/",
        ),
        ("http://example.com/de/2", make_canonical_link_html("/2"), "block", None),
        ("http://example.com/2", None, "block", "example.com/de/"),
        ("http://example.com/2?other", None, "allow", None),
        (
            "http://spam.net/3",
            make_canonical_link_html("http://a.org/fr/3"),
            "block",
            None,
        ),
        ("http://a.org/fr/3", None, "allow", None),
        ("http://short.io/3", refresh("http://spam.net/3"), "allow", "org/fr/"),
        (None, make_canonical_link_html("http://spam.net/4"), "allow", None),
    ]
    pages_df = make_corpus(
        spark,
        [(page_id, url, html) for page_id, (url, html, *_) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    actual = collect_sorted_tuples(
        evaluate_url_rules(pages_df, build_production_url_rules(spark)),
        "page_id",
        "verdict",
        "inherited_rule",
    )
    assert actual == [(page_id, *case[2:]) for page_id, case in enumerate(cases)]


def test_random_rules_and_redirects_match_brute_force(spark, either_join):
    rng = random.Random(3)

    def sample_host_and_path(num_labels, num_segments):
        return ".".join(rng.choices("abc", k=num_labels)), "/" + "/".join(
            rng.choices("xy", k=num_segments)
        )

    rules = [
        (
            rng.choice(["allow", "block", "block"]),
            *sample_host_and_path(2 + n % 2, n % 3),
        )
        for n in range(14)
    ]
    rules += [("allow", "a.a.a", "/x/x"), ("block", "a.a.a", "/x/x")]
    urls = sorted({sample_host_and_path(3, 2) for _ in range(90)})
    redirects = [tuple(rng.sample(urls, 2)) for _ in range(25)]

    def get_direct_verdict(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        return min(
            matching_rules,
            key=lambda rule: (-len(rule[1] + rule[2]), rule[0]),
            default=[None],
        )[0]

    components = compute_expected_components(urls, redirects)
    expected = [
        get_direct_verdict(*url)
        or min(
            {get_direct_verdict(*alias) for alias in components[url]} - {None},
            default="allow",
        )
        for url in urls
    ]
    pages_df = make_corpus(
        spark,
        [(page_id, "http://" + "".join(url), None) for page_id, url in enumerate(urls)],
        PAGES_SCHEMA,
    )
    redirect_rows = [
        ["https://" + "".join(url) for url in redirect] for redirect in redirects
    ]
    redirects_df = create_literal_df(
        spark, redirect_rows, "url string, location string"
    )
    rules_df = create_literal_df(
        spark,
        [*rules, (None, "a", "/"), ("block", None, "/"), ("ignore", "b", None)],
        RULES_SCHEMA,
    )
    assert collect_sorted_tuples(
        evaluate_url_rules(pages_df, rules_df, redirects_df), "page_id", "verdict"
    ) == list(enumerate(expected))


def test_relative_url_resolution_matches_urljoin(spark):
    base_url = "http://a.io/b/c/d?q"
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g.io/",
        "?y",
        "#s",
        "",
        ".",
        "..",
        "../g?y#s",
        "../../../g",
        "g/../h",
    ]
    references_df = create_literal_df(spark, zip(references), "reference string")
    actual = dict(
        collect_sorted_tuples(
            references_df.select(
                "reference", normalize_url(resolve_url(lit(base_url), col("reference")))
            )
        )
    )
    assert actual == {
        ref: urldefrag(urljoin(base_url, ref)).url.removeprefix("http")
        for ref in references
    }


def test_extracts_only_valid_canonical_links_and_meta_refreshes(spark):
    html = (
        f"<!-- {make_canonical_link_html('/comment')} --><script>'{make_canonical_link_html('/script')}'</script><link rel=stylesheet href=/style>"
        f"<meta http-equiv=refresh content=30><link\nhref=/a?b&amp;c rel=canonical>{refresh('/d')}"
    )
    assert spark.range(1).select(extract_alias_references(lit(html))).first()[0] == [
        "/a?b&c",
        "/d",
    ]


def test_handles_empty_pages_and_rules(spark):
    assert evaluate_url_rules(
        make_corpus(spark, [], PAGES_SCHEMA), create_literal_df(spark, [], RULES_SCHEMA)
    ).isEmpty()
