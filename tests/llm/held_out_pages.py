"""Synthetic pages modelled on common site layouts, for evaluating the block labeller.

This is a held-out set: it has not been used to choose the labeller's features or training layouts,
and must never be.
"""

TITLE = "Why the harbour ferry now runs at night"
HEADING = "What changes for commuters"
PARAGRAPHS = [
    "The council voted on Tuesday to keep two boats on the water until three in the morning, after "
    "a summer trial in which the late crossings were fuller than those at noon.",
    "Nurses and bakers made up most of the passengers. Many had been walking round by the bridge, "
    "which takes fifty minutes in good weather and is closed in high wind.",
    "Fares stay as they are. Season tickets will be valid on the night boats from March, and "
    "bicycles travel free as long as there is room on the lower deck.",
    "The operator expects to hire nine more crew, and says that the older boat will be replaced by "
    "an electric one within four years.",
]
ITEMS = [
    "Last boat from the north pier at 2:40",
    "First boat from the south pier at 5:10",
]
ARTICLE = [TITLE, *PARAGRAPHS[:2], HEADING, PARAGRAPHS[2], *ITEMS, PARAGRAPHS[3]]

TEMPLATE_FIELDS = {
    "title": TITLE,
    "lead": f"<p>{PARAGRAPHS[0]}</p><p>{PARAGRAPHS[1]}</p>",
    "rest": f"""<h2>{HEADING}</h2><p>{PARAGRAPHS[2]}</p>
        <ul><li>{ITEMS[0]}</li><li>{ITEMS[1]}</li></ul><p>{PARAGRAPHS[3]}</p>""",
    "menu": "".join(
        f'<li><a href="/{n}">{n}</a></li>' for n in ("News", "Sport", "Weather")
    ),
    "remark": "About time. I have missed the last boat more often than I care to admit.",
    "blurb": "We are a small team writing about the town, its people and its boats since 2009.",
    "legal": "© 2021 Harbour Press. All rights reserved.",
}
PAGE_TEMPLATES = {
    "blog": """<div id="page" class="hfeed site"><header id="masthead" class="site-header">
        <p class="site-description">Notes from the quay</p><nav class="main-navigation"><ul>{menu}
        </ul></nav></header><div id="content" class="site-content"><main id="main">
        <article class="post-812 post type-post status-publish hentry"><header class="entry-header">
        <h1 class="entry-title">{title}</h1></header><div class="entry-content">{lead}{rest}</div>
        <footer class="entry-footer">Posted in <a href="/t">Transport</a></footer></article>
        <div id="comments" class="comments-area"><ol class="comment-list"><li class="comment even">
        <p>{remark}</p></li></ol></div></main><aside id="secondary" class="widget-area">
        <section class="widget widget_text"><p>{blurb}</p></section></aside></div>
        <footer id="colophon"><div class="site-info">{legal}</div></footer></div>""",
    "news": """<div class="c-consent-layer"><p>We and our partners store data on your device.</p>
        </div><div class="c-site-nav"><ul>{menu}</ul></div><div class="l-grid">
        <div class="l-grid__main"><div class="c-story"><h1 class="c-story__headline">{title}</h1>
        <div class="c-story__body">{lead}<div class="c-ad c-ad--inline">Advertisement</div>{rest}
        </div></div></div><div class="l-grid__rail"><h3>Most read</h3><ol>{menu}</ol></div></div>
        <div class="c-site-footer"><p>{legal}</p></div>""",
    "manual": """<div class="wy-grid-for-nav"><nav class="wy-nav-side"><ul>{menu}</ul></nav>
        <section class="wy-nav-content-wrap"><div role="navigation"><a href="/">Docs</a> » Ferry
        </div><div role="main" class="document"><section id="night-ferry"><h1>{title}</h1>{lead}
        <section id="notice-to-commuters">{rest}</section></section></div>
        <footer><p>{legal}</p></footer></section></div>""",
    "wiki": """<div id="mw-panel"><ul>{menu}</ul></div><div id="content" class="mw-body">
        <h1 id="firstHeading">{title}</h1><div id="bodyContent"><div class="mw-parser-output">{lead}
        {rest}</div><div id="catlinks"><a href="/c">Categories</a>: <a href="/f">Ferries</a></div>
        </div></div><div id="mw-footer"><ul><li>This page was last edited on 3 May.</li></ul></div>
        """,
    "utility classes": """<div class="flex px-4 py-2"><ul class="flex gap-2">{menu}</ul></div>
        <div class="mx-auto max-w-2xl"><h1 class="text-3xl">{title}</h1><div class="prose">{lead}
        {rest}</div></div><div class="border-t text-sm"><p>{legal}</p></div>""",
    "grid framework": """<div class="navbar navbar-expand-lg"><ul class="navbar-nav">{menu}</ul>
        </div><div class="container"><div class="row"><div class="col-md-8"><h1>{title}</h1>{lead}
        {rest}</div><div class="col-md-4"><div class="card"><h5 class="card-title">About</h5>
        <p class="card-text">{blurb}</p></div><ul class="list-group">{menu}</ul></div></div></div>
        <div class="text-muted">{legal}</div>""",
    "generated names": """<div class="css-1x9k2"><ul>{menu}</ul></div><main class="css-8hq0">
        <article class="css-77ab"><div class="css-p0"><h1>{title}</h1></div><div class="css-q1">
        {lead}</div><div class="css-q1">{rest}</div></article><div class="CommentThread_root__a81">
        <div class="Comment_body__x2"><p>{remark}</p></div></div></main>
        <div class="Footer_root__9c">{legal}</div>""",
    "old table": """<center><table width="760"><tr><td colspan="2"><b>Harbour Press</b></td></tr>
        <tr><td width="150"><ul>{menu}</ul></td><td><h2>{title}</h2>{lead}{rest}</td></tr>
        <tr><td colspan="2"><font size="1">{legal}</font></td></tr></table></center>""",
}
PAGES = {
    name: f"<html><title>{TITLE} | Harbour Press</title><body>{template.format(**TEMPLATE_FIELDS)}</body></html>"
    for name, template in PAGE_TEMPLATES.items()
}
