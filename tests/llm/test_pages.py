from pyspark.sql import functions as F

from spantrail.llm.main_text import extract_main_text, page_blocks
from spantrail.llm.url_filter import rule_for, template_verdicts, url_host, url_path


def test_blocks_of_broken_markup():
    html = ('<title>no</title><script>"</p>"</script><p>a &lt;b&gt; <i>x</i>y<li>one<li>two<div class="comments"><p>no</div>'
            '<table><tr><td>c<td>d</table>t < 5 <a href="x>y">l</a><form>no</form> <b')
    assert [t for _, t in page_blocks(html)] == ["a <b> xy", "one", "two", "c", "d", "t < 5 l"]
    page = "<p>out<article><h1>T</h1><nav>n</nav>in<!-- x --></article><footer>f</footer>"
    assert [t for _, t in page_blocks(page)] == ["T", "in"]


def test_a_notice_on_every_page_of_a_host_goes(spark):
    page = "<body><div class='box'>Now with more!</div><div>Story {0} is about {0}.</div></body>"
    rows = [(i, "http://a.org/x", page.format(i)) for i in range(20)] + [(50, "http://b.org/", page.format(50)), (51, None, None)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3 is about 3."
    assert found[50] == "Now with more!\n\nStory 50 is about 50." and found[51] == ""


def test_hosts_paths_and_rules(spark):
    cases = [("HTTP://A.Example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/"), ("x://b.net#top", "b.net", "", None),
             ("x://b.net/?q=://c/", "b.net", "/", "net/"), (None, "", "", None), ("no scheme", "", "", None),
             ("https://example.com/de/9", "example.com", "/de/9", "example.com/de/"), ("https://badexample.com/de/9", "badexample.com", "/de/9", None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "url string").select(url_host(F.col("url")).alias("h"), url_path(F.col("url")).alias("p"))
    found = df.withColumn("r", rule_for(F.col("h"), F.col("p"))["rule"]).collect()
    assert [(r.h, r.p, r.r) for r in found] == [c[1:] for c in cases]


def test_bad_templates_are_rejected(spark):
    rows = [("h", f"/{part}/{i}", 1, int(part != "spam"), int(part == "spam")) for part in ("news", "spam", "blog") for i in range(60)]
    df = spark.createDataFrame([*rows, ("h", "/spam/x", 1, 0, 0), ("new", "", 1, 0, 0)], "host string, path string, pages int, good int, bad int")
    found = {(r.host, r.path): r.rejected for r in template_verdicts(df).collect()}
    assert found["h", "/spam/3"] and not found["h", "/news/3"] and not found["new", ""]
