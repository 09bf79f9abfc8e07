"""Synthetic web pages in various layouts, each paired with its expected article text."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

from tests.llm.corpora import prose

NOTICE = "We use small files to remember you. By staying here you agree to all of it."
PAGE_LAYOUTS = {
    "semantic": "<header>{menu}</header><main><article><h1>{title}</h1>{body}</article>"
    "<section id=comments>{comments}</section></main><aside>{teasers}</aside><footer>{ad}</footer>",
    "unnamed": "<div>{notice}</div><div>{menu}</div><div><div><h1>{title}</h1>{body}</div>"
    "<div>{teasers}</div></div><div>{comments}</div><div>{ad}</div>",
    "coded": "<div class=q>{ad}</div><div class=w><h1>{title}</h1><div class=e>{body}</div>"
    "<div class=r>{comments}</div></div><div class=t>{teasers}<p>{notice}</p></div>",
    "table": "<table><tr><td colspan=3>{notice}<tr><td>{menu}<td><h1>{title}</h1>{lines}"
    "<td>{ad}<tr><td>{comments}</table>",
    "insets": "<article><h1>{title}</h1>{first}<div><div>Advertisement</div><p>{ad}</div>{rest}"
    "{menu}<div class=z><h3>Your views</h3>{comments}</div></article>",
    "split": "<div><h1>{title}</h1><div class=a>{first}</div><div class=b>{ad}</div>"
    "<div class=a>{rest}</div><div class=c>{comments}</div></div>",
    "divs": "<div class=top>{menu}</div><div class=m><h1>{title}</h1>{divs}</div><p>{notice}",
    "misnamed": "<form><div class=sidebar-layout><div class=post><h1>{title}</h1>{body}</div>"
    "<div class=sidebar>{teasers}</div></div></form>",
    "blog": "<div><h2>Our site</h2><p>{notice}</p></div><main><article><header class=entry-header>"
    "<h1>{title}</h1><div>{ad}</div></header><div class=entry-content>{first}"
    "<div class=ad-leaderboard><p>{ad}</div><div class=market-share>{rest}</div>"
    "<div class=tools><h3>Share this:</h3>{menu}</div></div>"
    "<section id=reader-comments>{comments}</section></article>"
    "<div class=comment-thread>{comments}</div></main>",
    "news": "<article><header><h1>{title}</h1><p>By our staff</p>{first}</header>"
    "<p>Advertisement</p>{rest}<p>Subscribe to our newsletter.</p>"
    "<h3>Related articles</h3>{menu}</article>",
}

# Article templates: all pages of a site share the same structure and some fixed text.
NAV_LINKS_TEMPLATE = "<li><a href=/>{}</a><li><a href=/>{}</a>"
ARTICLE_STRUCTURES = {
    "sections": "<p>{}</p><section id=introduction><h2>Introduction</h2><p>{}</p></section>"
    "<section id=methods><h2>Methods</h2><div><p>{}<p>{}<p>{}<p>{}<p>{}<p>{}</div></section>"
    "<section id=results><h2>Results</h2><section><h3>Overview</h3><p>{}</section></section>",
    "classes": "<section class=need><h2>You need</h2><ul><li>{}<li>Salt</ul></section>"
    "<section class=steps><h2>Steps</h2><p>{}<p>{}<p>{}<p>{}<p>{}<p>{}</section>"
    "<section class=notes><h2><span id=Share_it>Notes</span></h2><p>{}</section>",
    "bold": "<p>{}</p><div class=abstract><b>Abstract</b><p>{}</p></div><p>{}<p>{}<p>{}",
    "headings": "<h2>Abstract</h2><p>{}</p><h2>Funding</h2><p>None.</p><h2>Outlook</h2><p>{}</p>",
    "slugs": "<p>{}</p><section id=related-work><h2>Related work</h2><p>{}</p></section>"
    "<h2 id=social-impact>Social impact</h2><p>{}</p><h2 id=advertising>Selling</h2><p>{}</p>",
    "listing": "<p>{}</p><pre>x = 1 <span class=comment># {}</span></pre><p>{}</p>",
    "table": "<p>{}</p><div><table><tr><th>Name<td>{}<tr><th>Use<td>{}</table></div><p>{}<p>{}",
    "references": f"<p>{{}}</p><section id=refs><h2>References</h2><ul>{NAV_LINKS_TEMPLATE}</ul></section>",
    "sources": f"<p>{{}}</p><p>{{}}:</p><ol>{NAV_LINKS_TEMPLATE}</ol>",
}
PAGE_WRAPPERS = {
    "article": "<nav>Home</nav><article><h1>{title}</h1>{body}</article><div>{ad}</div>",
    "div": "<div><a href=/>Home</a></div><div class=x><h1>{title}</h1>{body}</div><div>{ad}</div>",
}


def make_structured_page(
    wrapper: str, structure: str, seed: int, ad: str = ""
) -> tuple[str, str]:
    """Return the HTML and expected article text for one page."""
    title, *texts = (prose(100 * seed + i, 20 if i else 4) for i in range(12))
    body = ARTICLE_STRUCTURES[structure].format(*texts)
    blocks = filter(None, re.split("<[^>]*>", re.sub("</?span[^>]*>", "", body)))
    html = PAGE_WRAPPERS[wrapper].format(
        title=title, body=body, ad=ad or prose(-seed - 1, 9)
    )
    return html, "\n".join([title, *blocks])


def generate_site_pages(layout: str, num_pages: int) -> Iterator[tuple[str, str]]:
    """Yield each page's HTML and article text. Comments are often longer than the article."""
    rng = random.Random(layout)

    def make_text(min_words: int, max_words: int) -> str:
        return prose(rng.getrandbits(40), rng.randint(min_words, max_words))

    def render_all(template: str, texts: list[str]) -> str:
        return "".join(map(template.format, texts))

    for _ in range(num_pages):
        title = make_text(3, 8)
        body = [make_text(20, 70) for _ in range(rng.randint(2, 7))]
        comment_indices = range(rng.randint(0, 9))
        comments = [
            f"<div>{make_text(1, 2)}</div><p>{make_text(9, 60)}"
            for _ in comment_indices
        ]
        teasers = [
            f"<h4><a href=/>{make_text(3, 5)}</a></h4><p>{make_text(15, 30)}"
            for _ in range(4)
        ]
        html = PAGE_LAYOUTS[layout].format(
            title=title,
            body=render_all("<p>{}</p>", body),
            first=render_all("<p>{}</p>", body[:1]),
            rest=render_all("<p>{}</p>", body[1:]),
            lines=render_all("{}<br><br>", body),
            divs=render_all("<div>{}</div>", body),
            comments=render_all("<div>{}</div>", comments),
            teasers=render_all("<div>{}</div>", teasers),
            menu=f"<ul>{render_all('<li><a href=/>{}</a>', [make_text(1, 4) for _ in range(6)])}</ul>",
            ad=make_text(5, 20),
            notice=NOTICE,
        )
        yield html, "\n".join([title, *body])
