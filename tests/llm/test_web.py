from datetime import datetime

from exportlens.llm.html_text import main_text, page_blocks
from exportlens.llm.language import fit, identify, in_learned_languages
from exportlens.llm.url_lists import listed_captures


def lines(html):
    return [text for text, _ in page_blocks(html)]


def test_blocks_of_broken_markup():
    page = """<html><head><title>T</title><body class="has-sidebar"><nav>Menu</nav><article><h1>A &amp; B</h1><p>One <b>two<br>three
    <span class="ad">buy</span>four<p>Five<ul><li>x<li>y</ul><div id="comments"><p>Nice</div><script>"</p>"</script><p>1 < 2 &lt;i&gt;</p></article>
    <aside>More</aside><footer>&copy;</footer> <p class="cut"""
    assert lines(page) == ["A & B", "One two three four", "Five", "x", "y", "1 < 2 <i>"]
    assert lines("") == lines("<p></p><!-- x") == []
    assert lines("no markup at all") == ["no markup at all"]


def test_an_apostrophe_opens_no_value():
    assert lines("<p>One<img alt=it's>two<p>it's<a title = 'x>y' href=\"b>c\">three</a>") == ["One two", "it'sthree"]


def test_teaser_articles_do_not_replace_the_main_text():
    story, cards = "<p>A long story about the old town", "<article><p>Card 1</article><article><p>Card 2</article>"
    assert lines(f"<div>{story}</div><div>{cards}</div>") == ["A long story about the old town", "Card 1", "Card 2"]
    assert lines(f"<p>Date</p><main>{story}</main><div>{cards}</div>") == ["A long story about the old town"]
    assert lines(f"<p>Date</p><article>{story}</article>") == ["A long story about the old town"]


def test_what_a_site_repeats_is_template(spark):
    page = "<div><div class=x9>Read our other stories</div><div><p>The.<p>Story number {} is longer than the rest</div></div>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(12)] + [(50, "http://b.example/", page.format(50)), (51, None, None)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "The.\nStory number 3 is longer than the rest"
    assert found[50].startswith("Read our other stories\n") and found[51] == ""


def test_languages_and_mixtures(spark, table):
    # Made-up sentences in two languages.
    english = "the weather was nice and they walked through the old town with their friends "
    german = "das wetter war schön und sie gingen mit ihren freunden durch die alte stadt "
    model = fit(spark.createDataFrame([(english, "en"), (german, "de"), ("xyz", None), (None, "en")], "text string, lang string"))
    rows = [(1, english), (2, german), (3, english * 3 + german * 3), (4, None), (5, "123 !?"), (6, "Привет, как дела"), (7, "a")]
    found = {r.doc_id: r for r in identify(table(rows), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 4, 5)] == ["en", "de", "und", "und"]
    assert set(found[3].languages) == {"en", "de"} and set(found[1].languages) == {"en"} and found[7].lang_pred in ("en", "de")
    assert sorted(r.doc_id for r in in_learned_languages(table(rows[:6]), model).collect()) == [1, 2, 3]
    assert in_learned_languages(table(rows), model).columns == table(rows).columns


def test_a_quotation_does_not_teach_its_language(spark, table):
    # Made-up sentences; the Italian one is also quoted in one of the English texts.
    english = "the weather was nice and they walked through the old town with their friends "
    italian = "il tempo era bello e camminarono per la vecchia strada prima di tornare a casa "
    labelled = [(english, "en")] * 300 + [(english + italian, "en")]
    model = fit(spark.createDataFrame(labelled, "text string, lang string"))
    rows = [(1, english), (2, italian), (3, "their friends walked through the town"), (4, english * 20 + italian)]
    assert sorted(r.doc_id for r in in_learned_languages(table(rows), model).collect()) == [1, 3, 4]


def test_lists_apply_as_they_stood_at_fetch_time(spark):
    day = lambda n: datetime(2024, 1, n)
    changes = [
        ("spam", "Bad.example", "add", day(5)), ("spam", "bad.example", "add", day(7)), ("spam", "bad.example", "remove", day(10)),
        ("spam", "bad.example", "remove", day(20)), ("spam", "bad.example", "add", day(20)), ("own", "ok.example/private/", "add", day(1)), (None, "x", "add", day(1)),
    ]
    captures = [
        (1, "https://www.bad.example/x?q=1", day(4)), (2, "https://www.bad.example/x", day(5)), (3, "http://BAD.example:80", day(10)), (4, "http://bad.example", day(21)),
        (5, "http://ok.example/private/a.html", day(2)), (6, "http://ok.example/privateer", day(2)), (7, None, day(5)), (8, "http://notbad.example", day(6)), (9, "http://bad.example", None),
    ]
    found = listed_captures(
        spark.createDataFrame(captures, "capture_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "list string, entry string, action string, changed_at timestamp"),
    )
    assert {r.capture_id: r.entries for r in found.collect() if r.blocked} == {2: ["spam:bad.example"], 4: ["spam:bad.example"], 5: ["own:ok.example/private"]}
    assert found.count() == 9
