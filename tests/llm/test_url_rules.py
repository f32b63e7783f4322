import pytest

from riskframe.llm.url_rules import (
    find_candidate_rules,
    apply_url_rules,
    create_rules_df,
)
from riskframe.operators import lookups
from riskframe.operators.frames import create_small_df
from tests.helpers import assert_same_rows

RULES = [
    ("allow", "test", "/"),
    ("block", "Shop.test", "/cart"),
    ("allow", "shop.test", "/cart/help"),
    ("block", "*casino*", None),
    ("block", None, "/*/*.exe$"),
    ("allow", "tie.test", "/a"),
    ("block", "tie.test", "/a"),
    ("block", "tie.test", "/a"),
    ("block", "odd.test", "/(a+)[\\E"),
    ("maybe", "test", "/longer-but-ignored"),
    (None, None, None),
]

LONG_PATH = "/cart" + "/x" * 200_000

URL_VERDICT_CASES = [
    (
        "https://WWW.Shop.TEST/carts?q=1",
        "www.shop.test",
        "/carts",
        "shop.test/cart",
        "block",
    ),
    (
        "http://shop.test/cart/help#a",
        "shop.test",
        "/cart/help",
        "shop.test/cart/help",
        "allow",
    ),
    ("http://myshop.test/cart", "myshop.test", "/cart", "test/", "allow"),
    ("http://shop.test/Cart", "shop.test", "/Cart", "test/", "allow"),
    (
        "http://a.test/longer-but-ignored",
        "a.test",
        "/longer-but-ignored",
        "test/",
        "allow",
    ),
    ("http://a.invalid/shop.test/cart", "a.invalid", "/shop.test/cart", None, "allow"),
    ("http://a.test?to=http://b.invalid/", "a.test", "", None, "allow"),
    ("ftp://bestcasinos.invalid", "bestcasinos.invalid", "", "*casino*", "block"),
    ("http://É.invalid/a/b.exe", "É.invalid", "/a/b.exe", "/*/*.exe$", "block"),
    ("http://a.invalid/a/b.exe.txt", "a.invalid", "/a/b.exe.txt", None, "allow"),
    ("http://tie.test/a", "tie.test", "/a", "tie.test/a", "block"),
    (
        "http://odd.test/(a+)[\\E\n",
        "odd.test",
        "/(a+)[\\E\n",
        "odd.test/(a+)[\\E",
        "block",
    ),
    (f"http://shop.test{LONG_PATH}", "shop.test", LONG_PATH, "shop.test/cart", "block"),
    ("shop.test/cart", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize("broadcast_bytes", [lookups.MAX_BROADCAST_BYTES, 1])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pages_df = create_small_df(
        spark, [row[:1] for row in URL_VERDICT_CASES * 2], "url string"
    )
    pages_df = pages_df.selectExpr("url", "1 AS host", "2 AS verdict", "3 AS token")
    verdicts_df = apply_url_rules(pages_df, create_rules_df(spark, RULES)).filter(
        "token = 3"
    )
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"),
        URL_VERDICT_CASES * 2,
    )


def test_candidate_rules_are_looked_up_only_by_rarest_token(spark):
    host_paths = [(f"site{n}.test", "/news/today") for n in range(50)] + [
        ("site1.test", "/ads/")
    ]
    host_paths = create_small_df(spark, host_paths, "host string, path string")
    rules = [("block", f"site{n}.test", "/news/") for n in range(50)] + [
        ("block", "test", "/ads/")
    ]
    candidates_df = find_candidate_rules(host_paths, create_rules_df(spark, rules))
    expected = [(f"site{n}",) for n in [*range(50), 1]] + [("ads",)]
    assert_same_rows(candidates_df.select("token"), expected)


def test_empty_rules_use_default_verdict_and_empty_pages_return_no_rows(spark):
    pages_df = create_small_df(spark, [("http://a.test/",)], "url string")
    assert (
        apply_url_rules(pages_df, create_rules_df(spark, []), default="block")
        .first()
        .verdict
        == "block"
    )
    assert (
        apply_url_rules(pages_df.limit(0), create_rules_df(spark, RULES)).count() == 0
    )
