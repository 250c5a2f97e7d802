"""Main text of pages that don't mark their article, and address rules of all kinds. All pages are made up for the test."""

from tessera.llm.html_text import main_text
from tessera.llm.url_rules import SiteRule, judge_urls

LONG = "The council said that it will open the new library in the spring, and that all of the old books are to be moved by then, with the help of the schools."


def test_page_without_a_marked_article():
    page = (
        f"<body><div class='site-header'>The Daily News</div><ul class=menu><li><a href=/>Home</a></ul><h1>New library</h1><p>{LONG}</p><p>So it goes.</p>"
        f"<p class='advert'>{LONG}</p><p class=cookie-notice>{LONG}</p><div class='research share-price'>{LONG}</div><ol class='commentlist'><li>{LONG}</ol>"
        "<div id=site-footer>All about us</div></body>"
    )
    assert main_text(page) == f"New library\n{LONG}\nSo it goes.\n{LONG}"


def test_chinese_page_without_a_marked_article():
    text = "市政府昨天宣布，新的图书馆将在明年春天开放，所有的旧书都会在那之前搬到新的地方，学校的学生也会来帮忙。"
    page = f"<nav><a href=/>首页</a></nav><h1>新图书馆</h1><p>{text}</p><p>{text}</p><div class=footer>联系我们</div>"
    assert main_text(page) == f"新图书馆\n{text}\n{text}"


def test_short_page_and_many_unclosed_tags():
    assert main_text("<nav>Menu</nav><h1>Closed</h1><p>Back on Monday.</p><footer>Imprint</footer>") == "Closed\nBack on Monday."
    assert main_text("<article>" + "<div>x</section>" * 50_000).count("x") == 50_000


def test_rules_without_a_path_or_ascii_letters(spark):
    rules = [SiteRule("org", "", "block"), SiteRule("пример.рф", "/", "block"), SiteRule("b.org", "/x", "allow")]
    urls = ["http://a.org", "http://a.org/x", "http://organic.com/", "http://пример.рф/a", "http://b.org/xyz", "http://a.org.com/", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = [(r.rule, r.verdict) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [("org", "block"), ("org", "block"), (None, "allow"), ("пример.рф/", "block"), ("b.org/x", "allow"), (None, "allow"), (None, "allow")]
    assert judge_urls(pages.limit(0), rules).count() == 0
