"""HTML rules against Python's own parser, on markup variants that real pages use."""

import html
from html.parser import HTMLParser

from hirelake.functions import html as H
from hirelake.operators import links

PAGE_SCHEMA = "crawl_id bigint, url string, status string, html string, fetched_at timestamp"

# Made-up skill markup: nested, single-quoted, unquoted, with a '>' inside a value, matching inside matching, never closed.
SKILLS = [
    '<span data-qa="skills-element"><span>Power</span> BI</span><span data-qa="skills-element">SQL</span>',
    "<ul><li data-qa='skills-element'>C&plus;&plus;</li><li title=\"a > b\" data-qa=skills-element>R&amp;D</li></ul>",
    '<div data-qa="skills-element">outer <div data-qa="skills-element">inner</div> end</div><b>no</b>',
    '<DIV data-qa="skills-element"><div><div>deep</div></div> er</DIV><p data-qa="skills-elements">no</p>',
    '<a data-qa="skills-element" title="R&D > 5">Team</a> <i title=it\'s data-qa="skills-element">caf&eacute</i><b title="x>y">no</b>',
    "<p>nothing</p>",
]


class SkillText(HTMLParser):
    """Text of every element marked as a skill, in page order."""

    def __init__(self):
        super().__init__()
        self.open, self.found = [], []

    def handle_starttag(self, tag, attrs):
        if dict(attrs).get("data-qa") == "skills-element":
            self.found.append("")
            self.open.append((tag, len(self.found) - 1))
        else:
            self.open.append((tag, None))

    def handle_endtag(self, tag):
        while self.open and self.open.pop()[0] != tag:
            pass

    def handle_data(self, data):
        for _, i in self.open:
            if i is not None:
                self.found[i] += data


def test_character_references_equal_unescape(spark):
    texts = ["caf&eacute; &amp;lt; &lt;b&gt;", "&#1071;&#x44F;&#0;&#xD800;&#9999999;", "&unknown; & &;", "&NotEqualTilde;&nbsp;x", "&amp;amp;", "", "&&quot;",
             "caf&eacute &notit; &ampx &AMP", "&#8364 &#128; &#x99; &#x81; &#1; &#xFDD0; &#00065;", "&#x00000000041; &#99999999999999; &#x1FFFF;"]
    texts += [f"a&{name}z" for name in html.entities.html5 if name.endswith(";")]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", H.decode_entities("t").alias("got"))
    assert {r.t: r.got for r in df.collect()} == {t: html.unescape(t) for t in texts}


def test_result_links_in_any_quoting(spark):
    tags = ['<a title="C > D" data-qa="serp-item__title" href="/1?a=1&amp;region=2">', "<a data-qa='serp-item__title' href='/2'>",
            "<a href=/3 data-qa=serp-item__title>", '<a data-qa="serp-item__title-more" href="/no">']
    df = spark.createDataFrame([(1, "k", 0, "ok", "".join(tags), None)],
                               "crawl_id bigint, keyword string, page_number int, status string, html string, fetched_at timestamp")
    assert [(r.pos, r.href) for r in links.harvest_links(df).orderBy("pos").collect()] == [(0, "/1?a=1&region=2"), (1, "/2"), (2, "/3")]
