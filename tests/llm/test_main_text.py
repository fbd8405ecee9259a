import random
import re

from clicksift.llm import main_text as mt

SCHEMA = "text string, page_id long, url string, html string"


def test_markup_is_told_from_text(spark):
    page = ('<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style><script>var t="</p><article>no";</script></head><body>'
            '<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></ul></nav><!-- <p>no</p> --><div class="cookie-notice">We use cookies</div>'
            '<div class="ad">Buy <div>now</div> it</div><article class="post"><header><h1>A  title</h1></header><p><b>Bo</b>ld&nbsp;&eacute; &lt;tag&gt;<br>next'
            '<p class="ad">advert<p>third\n line</p><form>Name<input></form><aside>side</aside><section id="comments"><article>Nice!</article></section></article>'
            '<footer>&copy; site</footer></body></html>')
    rows = [("x", 1, "http://a.example.com/x", page), ("x", 2, None, None), (None, 3, "bad url", ""), ("x", 4, "http://a.example.com/y", "no markup <at all & 3 > 2")]
    found = mt.main_text(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert {r.page_id: r.text for r in found.collect()} == {1: "A title Bold é <tag> next third line", 2: "", 3: "", 4: "no markup 2"}
    assert all(r.n_chars == len(r.text) for r in found.collect())


def test_shared_lines_go_where_no_element_marks_the_text(spark):
    page = lambda *own: "<div>Our menu</div>" + "".join(f"<p>{x}</p>" for x in own) + "<div>All rights reserved</div>"
    rows = [("", i, f"https://a.example.com/news/{i}", page(f"Story {i}", "Same news", f"End {i}") if i % 2 else page(f"Only {i}")) for i in range(1, 9)]
    rows += [("", 50, "https://b.example.com/", page("Alone")), ("", 60, "https://c.example.com/1", page("Copy")), ("", 61, "https://c.example.com/1?again", page("Copy"))]
    found = {r.page_id: r.text for r in mt.main_text(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()}
    assert all(found[i] == (f"Story {i} Same news End {i}" if i % 2 else f"Only {i}") for i in range(1, 9))
    assert found[50] == "Our menu Alone All rights reserved"
    assert found[60] == found[61] == "Our menu Copy All rights reserved"


def test_common_lines_are_a_longest_common_subsequence():
    rnd = random.Random(0)
    for _ in range(300):
        a, b = ([rnd.choice("abcd") for _ in range(rnd.randint(0, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(len(a)):
            for j in range(len(b)):
                best[i + 1][j + 1] = best[i][j] + 1 if a[i] == b[j] else max(best[i][j + 1], best[i + 1][j])
        found = mt.common_lines(a, b)
        rest = iter(b)
        assert len(found) == best[-1][-1] and all(a[i] in rest for i in sorted(found))


def test_every_article_of_a_table_folder_is_whole(spark, small_dir):
    found = {r.page_id: r.text for r in mt.page_texts(spark, small_dir).collect()}
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").collect()
    assert len(found) == len(pages)
    for page in pages:
        article = re.search(r"<article>(.*)</article>", page.html, re.S)[1]
        blocks = re.sub(r"</?(?:p|h1|br)>", "\n", article)
        assert found[page.page_id] == " ".join(mt.unescape(re.sub(r"</?b>", "", blocks)).split())


def test_comparison_alone_keeps_articles_whole_however_pages_are_cut(spark, small_dir, monkeypatch):
    """Each article element is made a plain block, so only the comparison can tell the text."""
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    bare = pages.withColumn("html", mt.F.regexp_replace("html", r"<(/?)article\b", "<$1div"))
    marked, compared = ({tuple(r) for r in mt.main_text(x).collect()} for x in (pages, bare))
    assert len(marked - compared) <= 1  # a host with few pages may lose a line that all of them hold
    monkeypatch.setattr(mt, "PART_CHARS", 20_000)
    assert {tuple(r) for r in mt.main_text(pages).collect()} == marked
    assert {tuple(r) for r in mt.main_text(bare.repartition(7)).collect()} == compared


def test_a_notice_within_articles_goes_and_a_quoted_line_stays(spark):
    page = lambda i: f"<article><h1>Story {i}</h1><p>Join our readers' club today</p>{'<p>As the mayor said</p>' if i % 3 else ''}<p>End {i}</p></article>"
    rows = [("", i, f"https://a.example.com/news/{i}", page(i)) for i in range(10, 40)]
    found = {r.page_id: r.text for r in mt.main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: f"Story {i} As the mayor said End {i}" if i % 3 else f"Story {i} End {i}" for i in range(10, 40)}


def test_empty_table(spark):
    assert mt.main_text(spark.createDataFrame([], SCHEMA)).count() == 0
