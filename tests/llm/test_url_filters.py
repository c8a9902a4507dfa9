import duckdb
import pytest

from tarmac.llm.url_filters import HOST_RULE_SQL, HOST_RULES, Rule, judge_urls, page_verdicts


def verdicts(spark, urls, rules, **options):
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, rule string")
    rows = judge_urls(pages, rules, **options).collect()
    assert len(rows) == len(urls)
    return [(row.rule, row.verdict) for row in sorted(rows)]


def test_the_longest_host_rule_decides(spark):
    urls = {
        "http://a.COM/x": ("com/", "allow"),
        "http://com": (None, "allow"),
        "http://example.com/en/1": ("example.com/en/", "block"),
        "http://m.example.com/en/1?q": ("example.com/en/", "block"),
        "http://www.example.com/en/1": ("www.example.com/en/", "allow"),
        "http://notexample.com/en/1": ("com/", "allow"),
        "http://x.net/es/": ("net/es/", "block"),
        "http://x.net/ES/": (None, "allow"),
        "http://x.net/en?/es/": (None, "allow"),
        "x.net/es/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    assert verdicts(spark, [*urls, *urls], HOST_RULES) == [*urls.values()] * 2


def test_rules_with_stars_run_after_host_rules(spark):
    rules = [Rule("block", "*/ads/*"), Rule("block", "*spam*"), Rule("allow", "good.org/")]
    urls = ["http://a.b/ads/1", "http://a.b/loads/1", "http://a.b/xspamx", "http://good.org/ads/1"]
    assert verdicts(spark, urls, rules) == [(None, "block"), (None, "allow"), (None, "block"), ("good.org/", "allow")]


def test_no_pages_or_rules(spark):
    assert verdicts(spark, [], HOST_RULES) == []
    assert verdicts(spark, ["http://a.b/"], [], default="block") == [(None, "block")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_agrees_with_sql(spark, data_dir, folder):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW pages AS SELECT * FROM '{data_dir}/{folder}/pages.parquet'")
    key = lambda row: tuple(str(value) for value in row)
    expected = sorted(con.sql(HOST_RULE_SQL).fetchall(), key=key)
    found = page_verdicts(spark, f"{data_dir}/{folder}").select("page_id", "host", "path", "rule").collect()
    assert sorted(map(tuple, found), key=key) == expected
