"""Pages whose layout once hid part of their article, made up for the test."""

from cohortlab.llm.main_text import main_text

COSTS = {"div": 20.0, "/div": 20.0, "article": 40.0, "/article": 40.0}


def test_wrappers_inside_an_article_cost_nothing():
    page = """<div><div class="wrap"><nav><a href="/">Home</a></nav><article><div><h1>A short title</h1><div><p>First words.</p></div>
    <div class="ad">Buy it</div><div><div><p>More text that goes on for a while, and on.</p></div></div></div><div><p>The end.</p></div></article>
    <div>Imprint</div></div></div>"""
    assert main_text(page, COSTS) == "A short title\nFirst words.\nMore text that goes on for a while, and on.\nThe end."


def test_a_stray_quotation_mark_hides_no_text():
    page = """<article><p>Before.</p><img alt="5" screen"><p>After it, a "quoted" word.</p><img alt="a > b"><p class='x>"y'>Last.</p></article>"""
    assert main_text(page, COSTS) == 'Before.\nAfter it, a "quoted" word.\nLast.'
    assert main_text('<article><p>One</p><p title="never closed>Two</p><p>Three</p></article>', COSTS) == "One\nTwo\nThree"
