"""Article texts and address rules of web pages."""

import time

from churnscope.llm import html_text, url_rules

# Invented pages of one template: the article, and all that may surround it.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar">
<header><h1>The site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<div id="c{n}" class="post-{n} content"><header><h1>Title {n}</h1><p>by someone</p></header>
<p>One &amp; <b>two</b>
  lines.<br>And more&nbsp;of it, long enough to count.<p>Second <a href="x">link</a> text {n}.<div class="ad">Buy!</div>
<ul><li>first<li>second</ul><form><p>Send</p></form><section id="comments"><article class="comment"><p>Nice one, really nice.</p></article></section></div>
<aside>Other news</aside><!-- <p>old</p> --><footer>&copy; site</footer></body></html>"""


def expected(n):
    return f"Title {n}\n\nOne & two lines. And more of it, long enough to count.\n\nSecond link text {n}.\n\nfirst\n\nsecond"


def test_article_without_its_surroundings(spark):
    rows = [(n, f"http://a.org/{n}", PAGE.replace("{n}", str(n)), "old") for n in range(20)]
    rows += [(90, None, None, "old"), (91, "http://a.org/", "", "old"), (92, "x", "plain <text", None), (93, "http://b.org", "<p>" + "long " * 50_000, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in html_text.extract_pages(pages).collect()}
    assert {n: got[n] for n in range(20)} == {n: expected(n) for n in range(20)}
    assert got[90] == got[91] == "" and got[92] == "plain <text" and got[93] == " ".join(["long"] * 50_000)
    assert html_text.extract_pages(pages.limit(0)).count() == 0


def test_pages_follow_the_path_their_host_agrees_on():
    page = "<body><div class='b1'><p>" + "short " * 9 + "</div><div class='x'><p>" + "other " * 6 + "</div></body>"
    agreed = [e.path for e in html_text.parse("<body><div class='b7'></div></body>")[0] if e.tag == "div"][0]
    assert html_text.extract(page, agreed) == " ".join(["short"] * 9)
    assert html_text.extract(page, 12345) == html_text.extract(page)


def test_articles_within_doubtful_elements_are_kept():
    # Invented pages whose article stands in what often surrounds one.
    article, menu = "<h1>Title</h1><p>" + "word " * 40 + "</p>", "<nav>Home</nav><div class='related'><article><p>Other news</p></article></div>"
    whole = "Title\n\n" + " ".join(["word"] * 40)
    comments = "<div id='comments'><div class='comment'><p>" + "reply " * 90 + "</p></div></div>"
    for page in (f"<html><head><title>T</title><meta charset=utf-8><body>{menu}<div class='post'>{article}</div>",
                 f"<head><title>T</title><div class='post'>{article}</div>{menu}",
                 f"<body><form action='/'>{menu}<div class='post'>{article}</div>{comments}</form></body>",
                 f"<body><div class='content-sidebar-wrap'><article>{article}</article>{comments}</div>{menu}</body>",
                 f"<body><div class='content-sidebar-wrap'><main><p>Short.</p></main></div><div class='sidebar'><p>{'x ' * 30}</p></div></body>",
                 f"<body>{menu}<article class='post category-social'>{article}</article>{comments}</body>"):
        assert html_text.extract(page) == ("Short." if "Short." in page else whole), page


def test_no_part_of_an_article_is_left_out():
    text, more = "<p>" + "text " * 60 + "</p>", "<p>" + "more " * 40 + "</p>"
    parts = f"<body><div class='post'><div class='text'>{text}</div><div class='more'>{more}</div></div></body>"
    inner = [e.path for e in html_text.parse(parts)[0] if e.tag == "div"][1]
    assert html_text.extract(parts, inner) == " ".join(["text"] * 60) + "\n\n" + " ".join(["more"] * 40)
    for outer in ("post", "x"):  # a title that is a hundredth of the text, beside it
        page = f"<body><div class='{outer}'><h1>Title</h1><div class='text'>{text * 3}</div></div><div><p>Elsewhere, some other words</p></div></body>"
        path = max(html_text.votes(page), key=lambda v: v[1])[0]
        assert html_text.extract(page, path) == "\n\n".join(["Title"] + [" ".join(["text"] * 60)] * 3)


def test_attributes_that_only_look_like_marks():
    # Invented pages; whatever the paragraph's attributes say, its text belongs to the article.
    rest, whole = "<p>" + "more " * 30 + "</p>", " ".join(["more"] * 30)
    for attributes in ('title="the hidden valley"', 'class="share-price"', 'id="related-work"', "title=it's", 'title="5" tall"', "data-x='>' class=a"):
        assert html_text.extract(f"<body><article><p {attributes}>Kept, isn't it?</p>{rest}</article></body>") == f"Kept, isn't it?\n\n{whole}", attributes
    for attributes in ("hidden", 'class="x hidden-xs" style="color:red; display: none"', "aria-hidden=true", "class='related posts'", 'class="social-share"'):
        assert html_text.extract(f"<body><article><div {attributes}>Not kept.</div>{rest}</article></body>") == whole, attributes


def test_a_host_path_never_cuts_an_article():
    text, end = "<p>" + "text " * 94 + "</p>", "<p>" + "ends " * 6 + "</p>"
    page = f"<body><article><div class='text'>{text}</div>{end}</article></body>"
    inner = [e.path for e in html_text.parse(page)[0] if e.tag == "div"][0]
    assert html_text.extract(page, inner).endswith("ends")


def test_time_grows_with_the_length_of_broken_pages():
    for part in ("<div>", "<p ", '<a href="x ', "<b>x", "<li><div>x"):
        start = time.process_time()
        html_text.extract(part * (1_000_000 // len(part)))
        assert time.process_time() - start < 20, part


def test_longest_rule_wins(spark):
    cases = {
        "http://shop.net/": ("shop.net", "/", "net/", "block"),
        "http://shop.net": ("shop.net", "", None, "allow"),
        "HTTPS://WWW.Example.NET/en/1?x": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://myexample.net/en/1": ("myexample.net", "/en/1", "net/", "block"),
        "http://example.com/de/#x": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://a.org/fr/x://y": ("a.org", "/fr/x://y", "org/fr/", "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://?q": ("", "", None, "allow"), "http://Ünet/": ("Ünet", "/", None, "allow"),
    }
    urls = [*cases, *cases]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, host int")
    got = url_rules.judge_urls(pages).orderBy("page_id").select("host", "path", "rule", "verdict").collect()
    assert list(map(tuple, got)) == [cases[u] for u in urls]
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_text_confirms_a_digest(tmp_path, monkeypatch):
    monkeypatch.setattr(url_rules, "xxh64_intdigest", lambda data: 7)  # all digests collide
    name, _ = url_rules.RuleIndex.write(url_rules.SITE_RULES, str(tmp_path))
    index = url_rules.RuleIndex(str(tmp_path), name)
    assert index.judge(["b.net", "b.com", "b.org"], ["/x", "/x", "/fr/"]) == [("net/", "block"), (None, "allow"), ("org/fr/", "allow")]
