from __future__ import annotations

from parcelwise.llm import page_templates

SCHEMA = "page_id long, url string, html string, region string"


def page(i: int, article: str) -> str:
    return f"""<!DOCTYPE html><html><head><title>Page {i}</title><style>p {{ color: red }}</style>
<script>var x = "</p>";</script></head><body><header>The Daily Site</header><nav><ul><li>Home</li></ul></nav>
<div class="wrap"><div class="content">{article}</div><div class="sidebar">Most read</div>
<p>Follow us everywhere</p></div><form><p>Search</p></form><!-- <p>old</p> -->
<div id="comments"><p>First!</p></div><footer>All rights reserved {i}</footer></body></html>"""


def test_articles_without_template(spark):
    rows, expected = [], {}
    for i in range(60):
        words = " ".join(f"word{i}x{j}" for j in range(40))
        rows.append((i, f"https://site{i % 2}.example/p/{i}", page(i, f"<h1>Title {i}</h1><p>{words}\n &amp; <b>bo</b>ld<p>end {i}"), "r"))
        expected[i] = f"Title {i} {words} & bold end {i}"
    found = page_templates.extract_pages(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r["page_id"]: r["text"] for r in found} == expected
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_template_text_goes_and_all_other_text_stays(spark):
    rows, expected = [], {}

    def add(host: str, lead: str, body: str, notice: str = "<p>We use your data</p>", mark: str = "") -> None:
        i = len(rows)
        rows.append((i, f"https://{host}.example/{i}", f"{notice}<article><h1>Title {i}</h1><p>{lead}</p>"
                     f'<div class="body">{body}</div>{mark}</article><p>All rights are ours</p>', None))
        expected[i] = " ".join(x for x in (f"Title {i}", lead, body, mark[3:-4]) if x)

    for i in range(16):  # fewer articles than a large site has; "Exclusive" on most of them is a class too small
        add("some", f"Lead {i}", f"long text {i} " * 50, mark="<p>Exclusive</p>" if i else "")
    add("single", "Lead", "long text " * 50)  # known from the other host only
    expected = {i: " ".join(text.split()) for i, text in expected.items()}
    found = page_templates.extract_pages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["page_id"]: r["text"] for r in found} == expected


def test_class_out_of_order_is_text():
    blocks = page_templates.blocks_of("<p>one two</p><p>three four</p><p>own</p>")
    tokens = page_templates.tokens_of(blocks)
    assert page_templates.main_text("<p>one two</p><p>three four</p><p>own</p>", [tokens[:2]]) == "own"
    assert page_templates.main_text("<p>three four</p><p>one two</p><p>own</p>", [tokens[:2]]) == "three four one two own"


def test_layouts_named_after_what_is_beside_the_text():
    def text(page: str) -> str:
        return " ".join(b.text for b in page_templates.blocks_of(page))

    for name in ("content has-sidebar", "layout with-sidebar", "main-content no-sidebar", "post category-social"):
        assert text(f'<body><div class="{name}"><p>Long story</p></div><div class="sidebar">Ad</div>') == "Long story"
    assert text('<div class="widget"><article>The story</article></div><div class="widget">Most read</div>') == "The story"
    assert text('<article class="social">Story</article>') == "Story"
    assert text('<form><p>A long <b>st</b>ory</p><span class="share">Tell</span> ends</form><p>Short</p>') == (
        "A long story ends Short")
    assert text('<p>A long story <span class="share">Tell <i>all</i></span> ends</p><form>Search</form>') == (
        "A long story ends")


def test_odd_rows(spark):
    long = "many words " * 40_000
    rows = [(1, None, None, None), (2, "", "", None), (3, "https://a.example", "plain text &lt;here&gt;", None),
            (4, "https://a.example", "<p>open <i>tags", None), (5, "nonsense", f"<p>{long}</p>", "r"),
            (5, "nonsense", f"<p>{long}</p>", "r")]
    found = page_templates.extract_pages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["page_id"], r["text"]) for r in found) == [
        (1, ""), (2, ""), (3, "plain text <here>"), (4, "open tags"), (5, long.strip()), (5, long.strip())]
    assert page_templates.extract_pages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_comments_and_adverts_are_no_text():
    """Made-up remarks that are longer than the article above them."""
    remark = "<article>A remark that goes on for longer than the article does.</article>" * 3
    page = (f'<p>Short article.</p><div id="comments" class="comments">{remark}</div>'
            f'<div class="ad">{"Buy this. " * 20}</div><form action=/search/>Find pages</form><p>Its end.</p>')
    assert page_templates.main_text(page, None) == "Short article. Its end."


def test_unclosed_elements_take_linear_time():
    import time
    took = []
    for size in (2000, 32_000):
        began = time.process_time()
        page_templates.main_text("<div>a" * size + "</p>" * size, None)
        took.append(time.process_time() - began)
    assert took[1] < 80 * took[0]
