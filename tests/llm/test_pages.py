"""Pages written by hand, each built in its own way; the lines marked with > are the article.

The texts are made up.  Layouts follow habits of common site software.
"""

import re

import pytest

from cadenza.llm import extraction

LONG = ("The old harbour was rebuilt in three stages between the wars, and most of the stone came from a quarry on the far side "
        "of the bay. Workers carried it over by boat whenever the weather allowed.")
MORE = ("A second pier followed ten years later. It was shorter than planned, because the money ran out, but it still stands "
        "today and is used by the fishing fleet every morning.")
THIRD = ("Visitors can walk along the wall at low tide. The path is steep in places, so good shoes are a sensible choice, and "
         "the lighthouse at its end opens to the public on most weekends in summer.")

PAGES = {
    "encyclopedia": f"""
<div id="mw-head"><ul><li><a href="/">Main page</a></li><li><a href="/t">Talk</a></li><li><a href="/l">Log in</a></li></ul></div>
<div id="content" class="mw-body"><h1 id="firstHeading">> Old harbour</h1><div id="bodyContent"><div id="mw-content-text">
<p>> {LONG}</p><h2>> History</h2><p>> {MORE}</p></div></div></div>
<div id="mw-navigation"><a href="/r">Random article</a><br><a href="/h">Help</a></div>
<div id="footer"><p>Text is available under a free licence; additional terms may apply.</p></div>""",
    "table layout": f"""
<table width="100%"><tr><td colspan="2"><a href="/">Home</a> <a href="/n">News</a> <a href="/c">Contact</a></td></tr>
<tr><td width="150"><a href="/1">Boats</a><br><a href="/2">Tides</a><br><a href="/3">Maps</a></td>
<td><h1>> The harbour wall</h1><p>> {LONG}</p><p>> {MORE}</p><p>> {THIRD}</p></td></tr>
<tr><td colspan="2">Copyright 2004 Harbour Society. All rights reserved.</td></tr></table>""",
    "no names": f"""
<div><div><a href="/">Home</a></div><div><a href="/about">About</a></div><div><a href="/contact">Contact</a></div></div>
<div><h1>> A walk along the wall</h1><p>> {THIRD}</p><p>> {LONG}</p></div><div><p>© 2019 All rights reserved.</p></div>""",
    "hashed names": f"""
<div class="css-1x9f"><a class="css-0k2" href="/">Home</a></div><div class="css-1x9f"><a class="css-0k2" href="/w">World</a></div>
<div class="css-7ab2"><h1 class="css-zz1">> Harbour reopens</h1><p class="css-p0">> {LONG}</p><p class="css-p0">> {MORE}</p>
<p class="css-p0">> {THIRD}</p></div><div class="css-99x"><p>We use cookies. Accept</p></div>""",
    "blog": f"""
<header class="site-header"><a href="/">My sea blog</a></header><nav class="menu"><ul><li><a href="/a">About</a></li><li><a href="/b">Archive</a></li></ul></nav>
<div class="hentry"><h2 class="entry-title">> Stones and boats</h2><div class="entry-content"><p>> {MORE}</p><p>> {LONG}</p></div></div>
<div id="comments"><h3>2 comments</h3><p>Great read, thanks for posting!</p><p>I agree, we went there last year.</p></div>
<footer class="site-footer"><p>Copyright 2021</p></footer>""",
    "news with advert inside": f"""
<nav><a href="/">News</a></nav><main><article><h1>> Pier saved</h1><p>> {LONG}</p><div class="ad-slot"><p>Advertisement</p></div>
<p>> {MORE}</p></article></main><aside class="related"><h3>Most read</h3><ul><li><a href="/1">Storm warning for the coast</a></li>
<li><a href="/2">Ferry late again</a></li></ul></aside><footer><p>Privacy policy and terms of use</p></footer>""",
    "frames of divs": f"""
<div id="wrap"><div id="topBar"><a href="/login">Log in</a></div><div id="leftNav"><ul><li><a href="/1">Start</a></li><li><a href="/2">Shop</a></li></ul></div>
<div id="mainPane"><h1>> How the pier was built</h1><p>> {MORE}</p><p>> {THIRD}</p></div><div id="bottomBar"><p>All rights reserved.</p></div></div>""",
    "documentation": f"""
<div class="sphinxsidebar"><ul><li><a href="1">Install</a></li><li><a href="2">Usage</a></li><li><a href="3">Reference</a></li></ul></div>
<div class="document"><div class="body"><h1>> Tide tables</h1><p>> {THIRD}</p><h2>> Reading them</h2><p>> {LONG}</p><ul><li>> Find the day in the first column.</li>
<li>> Read the height beside it.</li></ul></div></div><div class="footer"><p>Copyright 2015</p></div>""",
    "only an article": f"<h1>> Low tide</h1><p>> {LONG}</p><p>> {MORE}</p><p>> {THIRD}</p>",
    "german": """
<div class="navigation"><a href="/">Startseite</a> <a href="/k">Kontakt</a></div><div class="inhalt"><h1>> Der alte Hafen</h1>
<p>> Der Hafen wurde zwischen den Kriegen in drei Abschnitten neu gebaut, und der Stein kam aus einem Bruch auf der anderen Seite der Bucht.</p>
<p>> Ein zweiter Pier folgte zehn Jahre später. Er wurde kürzer als geplant, steht aber bis heute und dient der Flotte.</p></div>
<div class="fuss"><p>Impressum und Datenschutz</p></div>""",
}


@pytest.mark.parametrize("name", PAGES)
def test_article_of_a_page(name):
    page = PAGES[name]
    want = " ".join(" ".join(x.split()) for x in re.findall(r">> ([^<]*)<", page))
    html = "<html><head><title>Harbour</title></head><body>" + page.replace(">> ", ">") + "</body></html>"
    assert extraction.main_texts([html], extraction.trained_labeller()) == [want]
