import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import collect_multiset, lower, read_rows
from veilspan.llm import queries
from veilspan.llm.url_filter import UrlFilter

RULES_SCHEMA = "host string, path string, verdict string"


def brute_force_verdict(url, rules, default="allow"):
    url_without_scheme = (url or "").partition("://")[2]
    host, path = re.match("([^/?#]*)([^?#]*)", url_without_scheme).groups()
    host = lower(host)
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def test_report_matches_brute_force(spark, corpus_dir):
    expected = Counter(
        (row["page_id"], *brute_force_verdict(row["url"], queries.URL_RULES))
        for row in read_rows(corpus_dir, "pages")
    )
    assert collect_multiset(queries.url_verdicts(spark, corpus_dir)) == expected


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_handles_sharded_rules_and_hash_collisions(frame, tmp_path, digest_bits):
    rng = random.Random(digest_bits)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))

    def random_path():
        return "".join(
            f"/{segment}"
            for segment in rng.choices(["x", "xy", "ü"], k=rng.randrange(3))
        )

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [
        f"http://{rng.choice(['', 'c', 'c.'])}{random_host()}{random_path()}"
        for _ in range(2000)
    ]
    url_filter = UrlFilter.build(
        frame(rules, RULES_SCHEMA),
        str(tmp_path),
        "block",
        shard_bytes=2000,
        digest_bits=digest_bits,
    )
    assert len(url_filter.rules.files) > 2
    verdicts_df = url_filter.judge(frame([(url,) for url in urls], "url string"))
    assert collect_multiset(verdicts_df) == Counter(
        (u, *brute_force_verdict(u, rules, "block")) for u in urls
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        ([], (None, "allow")),
        (
            [(None, "/", "block"), ("", "", "block"), ("a.org", "/", None)],
            (None, "allow"),
        ),
        ([("A.ORG", None, "block")], ("a.org", "block")),
        ([("a.org", "x", "block"), ("a.org", "/x", "allow")], ("a.org/x", "block")),
    ],
)
def test_rule_edge_cases(frame, tmp_path, rules, expected):
    url_filter = UrlFilter.build(frame(rules, RULES_SCHEMA), str(tmp_path))
    assert (
        url_filter.judge(frame([("http://a.org/x",)], "url string")).first()[-2:]
        == expected
    )
