import pytest
from pyspark.sql import functions as F

from postlens.llm.html_text import extract, main_text

LONG = "This is the first sentence of the story and it is here for the reader to see what was on the page."
ODD = "Zqx vrtl mnop krst. " * 8
RUSSIAN = "Это первое предложение рассказа, и оно стоит здесь, чтобы читатель увидел весь текст страницы."
JAPANESE = "これは物語の最初の文であり、読者がこのページの本文を読めるようにここに置かれています。"


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<p></p>", ""), ("<script>var a='<p>no</p>'</script>", ""),
    (f"<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{LONG}<p>Short.</article><footer>{LONG}</footer>",
     f"Title\n{LONG}\nShort."),
    # an article of blocks that rules on stop words can't decide
    ("<ul><li><a href=x>Menu</a></ul><article><p>One.</p><p>Two.</p></article><footer>c</footer>", "One.\nTwo."),
    (f"<article><p>{ODD}</p></article>", ODD.strip()),
    # without an article, short blocks follow their neighbours
    (f"<div><a href=x>a link of some length</a></div><div>near it</div><p>x</p><p>{LONG}</p><div>after</div>",
     f"x\n{LONG}\nafter"),
    (f"<article><p>{LONG}</p><div class='comments'><p>{LONG}</p></div><aside>{LONG}</aside></article>", LONG),
    (f"<div class='ad'>{LONG}</div><form>{LONG}</form><div id=cookie-notice>{LONG}</div><p>{LONG}</p>", LONG),
    (f"<article><p>a  &amp;\n b&lt;i&gt; <b>c</b>d<br>e</p><style>p</style><!-- {LONG} --></article>", "a & b<i> cd e"),
    (f"<article><p><b>{LONG}<br><p>Next.</article></div></p>", f"{LONG}\nNext."),
    # notices, adverts and hidden text in paragraphs
    (f"<p class=advert>{LONG}<p>{LONG}</p><p class='cookie-notice'>{LONG}</p><p hidden>{LONG}</p>"
     f"<div style='display: none'>{LONG}</div><p class='ad'>{LONG}<div>{LONG}</div>", f"{LONG}\n{LONG}"),
    # names that only hold such a word
    (f"<div class='layout has-sidebar'><div class='post no-comments'><p>{LONG}</p></div><div class=sidebar>{LONG}</div></div>", LONG),
    (f"<div class='promo'><article><p>{LONG}</p></article></div><div class='ad-slot'>{LONG}</div>", LONG),
    (f"<article><p>{LONG}</p></article><div class='comments-area'><article>{LONG}</article></div>", LONG),
    (f"<ul><li><a href=x>Меню</a></ul><div><p>{RUSSIAN}</p><p>Да.</p></div><footer>{RUSSIAN}</footer>", f"{RUSSIAN}\nДа."),
    (f"<nav>{JAPANESE}</nav><div><p>{JAPANESE}</p></div>", JAPANESE),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_very_long_page():
    assert main_text("<article>" + f"<p>{LONG}</p>" * 20_000) == "\n".join([LONG] * 20_000)
    assert main_text("<div><b>" * 5_000 + LONG) == LONG


def test_rows_stay(spark):
    rows = [(1, f"<p>{LONG}</p>", "old"), (1, f"<p>{LONG}</p>", "old"), (2, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert sorted(map(tuple, extract(pages, F.col("html")).select("page_id", "text").collect())) == [
        (1, LONG), (1, LONG), (2, "")]
    assert extract(pages.where("false"), F.col("html")).count() == 0
