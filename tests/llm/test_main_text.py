"""Main text on pages that the field was not trained on; all pages are made up for these tests."""

import pytest

from hirelake.llm import main_text

HELD_OUT = """
<page><body><nav><a href=1>Home</a></nav><div id=report data-main><h1>Mill for sale</h1><p>The old mill by the weir is for sale.</p><p>It has no roof.</p></div><div id=comments><p>I would buy it if it had a roof, honestly.</p></div></body></page>
<page><body><section class=zz9 data-main><h1>Night sky in May</h1><p>Look south an hour after dusk, and you will see two planets.</p><p>No telescope is needed.</p></section><footer>Sky club</footer></body></page>
<page><body><article data-main><h1>Mending a puncture</h1><p>Find the hole under water.</p><aside class=newsletter data-other><p>Sign up for our weekly newsletter and get ten tips.</p></aside><form data-other><label>Mail</label><input><button>Join</button></form><p>Roughen the rubber, then glue the patch.</p></article></body></page>
<page><body><div class=header><a href=/>Start</a></div><div><div><div data-main><h2>Rules of the pond</h2><ul><li>No dogs in the water.</li><li>No fires.</li></ul><p>Children swim with an adult.</p></div></div></div><div class="cookie-banner"><p>This page uses cookies to count its visitors.</p></div></body></page>
<page><body><ul class=menu><li><a href=a>Trains</a></li><li><a href=b>Buses</a></li></ul><main data-main><p>The last bus leaves at nine from the square.</p><p>On Sundays there is none.</p></main><div class="sidebar widget"><p>Download our app and never wait again.</p></div></body></page>
"""


@pytest.fixture(scope="module")
def field():
    return main_text.train(main_text.labelled_pages())


def test_most_blocks_of_held_out_pages_are_labelled_right(field):
    pages = main_text.labelled_pages(HELD_OUT)
    right = [got == label for page, labels in pages for got, label in zip(field.decode(page), labels)]
    assert len(right) == 25 and sum(right) >= 0.95 * len(right)


@pytest.mark.parametrize("html, texts", [
    ("<p title=it's>One text.</p><p>It's here.</p>", ["One text.", "It's here."]),
    ("<p title='a > b'>One.</p><p data-x=\"it's\">Two.", ["One.", "Two."]),
    ("<p>Press <label>the</label> <button>big</button> <ruby>red</ruby> <nobr>button</nobr>.", ["Press the big red button."]),
    ("<table><tr><td>a<td>b<tr><td>c</table>d", ["a", "b", "c", "d"]),
    ("<p>One.</p><p class='never closed", ["One."]),
])
def test_markup_is_read_as_browsers_do(html, texts):
    assert [b.text for b in main_text.blocks(html)] == texts


def test_rows_without_html_repeated_rows_and_extra_columns(spark):
    rows = [(1, "u", "<p>It rained all day.</p>", "x")] * 2 + [(None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r.page_id or 0, r.text, r.n_chars) for r in main_text.extract(pages).collect())
    assert got == [(0, "", 0)] + [(1, "It rained all day.", 18)] * 2
