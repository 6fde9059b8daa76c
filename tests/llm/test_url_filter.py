import random

from ledgerflow.llm.url_filter import Rule, filter_urls


def test_rules_and_parts(spark):
    urls = [
        "https://a.EXAMPLE.org/es/1?x", "http://example.org/en/12", "http://example.org/en/2#a", "https://badexample.org/es/",
        "http://x.com/fr/?q", "http://x.com/frx", "ftp://com/de/a", "no scheme", None, "", "http://org", "x://y://org/", "http://É.org/a",
    ]
    rows = spark.createDataFrame([(k, url, None) for k, url in enumerate(urls)], "page_id long, url string, score string")
    found = {row.page_id: row for row in filter_urls(rows).collect()}
    assert [found[k].rule for k in range(len(urls))] == [
        "example.org/es/", "example.org/en/1", "org/", "org/", "com/fr/", None, "com/de/", None, None, None, None, None, "org/",
    ]
    assert (found[0].host, found[0].path) == ("a.example.org", "/es/1")
    assert (found[8].host, found[8].path, found[7].host) == ("", "", "")
    assert (found[11].host, found[11].path) == ("y:", "//org/")
    assert {row.verdict for row in found.values()} <= {"allow", "block"}
    assert filter_urls(rows.where("page_id < 0")).collect() == []


def test_models_extend_the_rules(spark):
    """Made-up hosts whose paths look alike are judged like the ruled ones."""
    draw = random.Random(2)
    word = lambda letters: "".join(draw.choices(letters, k=9))
    rows = [(k, f"http://{host}/{word(letters)}") for k in range(300) for host, letters in
            (("good.test", "aeioulm"), ("bad.test", "xzq019-"), ("other.test", "aeioulm"), ("third.test", "xzq019-"))]
    rules = (Rule("allow", "good.test", "/"), Rule("block", "bad.test", "/"))
    found = filter_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule IS NULL").collect()
    right = sum((row.verdict == "allow") == (row.host == "other.test") for row in found)
    assert right >= 0.97 * len(found)
