"""Main text of pages whose markup names no article. All pages are made up for the tests."""

from ledgerwatch.llm.page_text import extract_main_text


def texts(spark, pages):
    rows = [(i, f"http://a.b/{i}", html) for i, html in enumerate(pages)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).orderBy("page_id").collect()]


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><div class=post><p>A story told once.</p></div>"
    assert texts(spark, [page] * 7) == ["A story told once."] * 7


def test_introduction_and_sibling_sections_are_kept(spark):
    page = (
        "<body><div class=menu>Home</div><div class=content><p>Introduction {0}.</p><div class=body><p>The long middle part of story {0}.</p></div>"
        "<div class=sources><p>Sources {0}.</p></div></div>"
    )
    assert texts(spark, [page.format(i) for i in range(6)]) == [f"Introduction {i}.\n\nThe long middle part of story {i}.\n\nSources {i}." for i in range(6)]


def test_containers_around_the_whole_article_are_not_furniture(spark):
    article = "<article><h1>Story</h1><p>A long enough story about rivers and the towns beside them.</p></article>"
    want = "Story\n\nA long enough story about rivers and the towns beside them."
    pages = [
        f"<body><form id=f action=/><nav>Home</nav>{article}<footer>Imprint</footer></form>",
        f"<body><div class='page-with-sidebar'><div class=sidebar>Other things</div>{article}</div>",
        f"<html><head><title>Title</title><style>p {{}}</style><body>{article}",
        f"<body>{article.replace('<p>', '<button>Play<p>')}",
    ]
    assert texts(spark, pages) == [want] * 4
    assert texts(spark, [p.replace("article>", "div>") for p in pages]) == [want] * 4


def test_named_sections_stay_unless_they_are_lists_of_links(spark):
    page = (
        "<article><p>The method is new.</p><section class='related-work'><p>Others did this before.</p></section>"
        "<section class=related><a href=/1>Ten more methods</a> <a href=/2>And another</a></section><div class=comments><p>First!</p></div></article>"
    )
    assert texts(spark, [page]) == ["The method is new.\n\nOthers did this before."]


def test_text_that_different_layouts_share_is_part_of_the_template(spark):
    # No layout alone has enough pages to tell; aligned, they do.
    layouts = ["<body>{}{}", "<body><table><tr><td>{}</table>{}", "<body>{}{}<ol><li>{}</ol>"]
    promise = "<section>We write for you since 1990.</section>"
    pages = [layouts[i % 3].format(f"<div><p>Story number {i}.</p></div>", promise, f"Source {i}") for i in range(6)]
    want = [f"Story number {i}." + (f"\n\nSource {i}" if i % 3 == 2 else "") for i in range(6)]
    assert texts(spark, pages) == want
    assert texts(spark, pages[:3]) == [w.replace(".", ".\n\nWe write for you since 1990.", 1) for w in want[:3]]


def test_hosts_with_many_layouts_get_several_wrappers(spark, monkeypatch):
    monkeypatch.setattr("ledgerwatch.llm.page_text.LAYOUTS", 4)
    pages = [f"<body><nav>Menu</nav><div class=x{i}a><p>Story {i}.</p></div>" for i in range(20)]
    assert texts(spark, pages) == [f"Story {i}." for i in range(20)]
