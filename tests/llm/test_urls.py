from encore.llm.urls import judge_urls, split_names


def pages(spark, urls):
    html = "<p class='x'>the casino and win bad news from good garden flower shop</p>" * 3
    return spark.createDataFrame([(i, u, html) for i, u in enumerate(urls)], "page_id long, url string, html string")


def test_parts_and_rules(spark):
    cases = {
        "HTTP://WWW.Example.ORG/es/A?b#c": ("www.example.org", "/es/A", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://a.com/de/1#/x": ("a.com", "/de/1", "com/de/", "block"),
        "http://a.com?x=://b.org/": ("a.com", "", None, "allow"),
        "http://org": ("org", "", None, "allow"),
        "a.org/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://É.org/\n?": ("É.org", "/\n", "org/", "allow"),
    }
    found = {r.page_id: tuple(r)[1:4] + (r.verdict,) for r in judge_urls(pages(spark, list(cases))).collect()}
    assert {i: v[:3] for i, v in found.items()} == {i: v[:3] for i, v in enumerate(cases.values())}
    assert all(found[i][3] == v[3] for i, v in enumerate(cases.values()) if v[2])


def test_names_are_split_into_known_words(spark):
    names = spark.createDataFrame([("goodgarden",), ("thecasinowin",), ("qqq",), ("",)], "name string")
    counts = spark.createDataFrame([(w, 50) for w in "the casino win good garden go od".split()], "word string, n long")
    found = {r.name: r.words for r in split_names(names, counts).collect()}
    assert found == {"goodgarden": ["good", "garden"], "thecasinowin": ["the", "casino", "win"], "qqq": found["qqq"]}
    assert "".join(found["qqq"]) == "qqq"


def test_classifier_judges_unlisted_hosts_by_their_words(spark):
    urls = [f"http://{a}casino{i}.com/de/{i}" for i, a in enumerate(["win", "bad", "the"] * 10)]
    urls += [f"http://{a}garden{i}.com/fr/{i}" for i, a in enumerate(["good", "flower", "shop"] * 10)]
    urls += ["http://newscasino.net/x", "http://newsgarden.net/x"]
    found = {r.page_id: r.verdict for r in judge_urls(pages(spark, urls)).collect()}
    assert (found[60], found[61]) == ("block", "allow")


def test_empty_table(spark):
    assert judge_urls(pages(spark, ["x"]).limit(0)).collect() == []
