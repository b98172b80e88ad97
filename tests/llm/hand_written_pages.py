"""Hand-written HTML pages that wrap the same article in real-world site layouts. All text is synthetic."""

from tests.llm.corpus import prose

FIRST, SECOND, THIRD, OTHER = (prose(seed, 60) for seed in range(4))
ARTICLE = ["The headline", FIRST, "Yes.", SECOND, THIRD]

LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "Sport", "Contact")
)
BODY = f"<p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>{THIRD}</p>"
STORY = f"<h1>The headline</h1>{BODY}"
TOP = f"<header><a href=/>The Daily</a><nav><ul>{LINKS}</ul></nav></header>"
BOTTOM = "<footer>© The Daily</footer>"
OPENING, REST = SECOND.split(" ", 1)

PAGE_LAYOUTS = {
    "semantic tags": f"""<header><h1><a href=/>The Daily</a></h1><nav><ul>{LINKS}</ul></nav></header>
        <div id=cookieBanner><p>We use cookies.<button>Agree</button></div>
        <main><article>{STORY}<footer>Filed under news</footer></article>
        <section id=comments><h2>Comments</h2><article><p>{OTHER} {OTHER}</article></section></main>
        <aside><p>{OTHER}</aside><footer>&copy; The Daily</footer>""",
    "furniture inside": f"""<article><nav>{LINKS}</nav><h1>The headline</h1><p>{FIRST}<div class="ad-slot">{OTHER}</div>
        <p>Yes.<form><label>Your address</label><input></form><p>{SECOND}<aside>{OTHER}</aside><p>{THIRD}
        <div class="comments"><div class="comment"><div class="content"><p>{OTHER}</div></div></div></article>""",
    "classes": f"""<div class="page has-sidebar"><div class=top-menu><ul>{LINKS}</ul></div>
        <div class="post-content">{STORY}</div><div class=sidebar><p>{OTHER}</div></div><div id=footer>Imprint</div>""",
    "no names": f"""<div class=a1><ul>{LINKS}</ul></div><div class=b2><div class=c3>{STORY}</div>
        <div class=d4><h3>More</h3><ul>{LINKS}</ul></div></div><div class=e5>All rights reserved.</div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}</table><div>All rights reserved.</div>",
    "bare": STORY,
    "page-wide form": f"<form id=form1 method=post>{TOP}<article><h2>The headline</h2>{BODY}</article>{BOTTOM}</form>",
    "page-wide form, no tags": f"""<form name=aspnetForm><div id=menu><ul>{LINKS}</ul></div>
        <div id=content><h2>The headline</h2>{BODY}</div><div id=footer>Imprint</div></form>""",
    "subject classes": f"""{TOP}<main><h1>The headline</h1>
        <article class="post category-social tag-popular">{BODY}</article></main>{BOTTOM}""",
    "subject classes around the headline": f"""{TOP}<article class="post-7 type-post tag-cookies category-ads">
        <header class=entry-header><h1>The headline</h1></header><div class=entry-content>{BODY}</div></article>""",
    "section called discussion": f"""{TOP}<article><h1>The headline</h1><section id=results><p>{FIRST}</section>
        <section id="discussion"><h2>Yes.</h2><p>{SECOND}<p>{THIRD}</section></article>{BOTTOM}""",
    "section without a heading": f"""{TOP}<article><h1>The headline</h1><p>{FIRST}<p>Yes.</p>
        <section id="social-history"><p>{SECOND}</section><p>{THIRD}</article>{BOTTOM}""",
    "heading anchor": f"""{TOP}<article><h1>The headline</h1><p>{FIRST}<h2 id="legal-status">Yes.</h2>
        <p>{SECOND}<p>{THIRD}</article>{BOTTOM}""",
    "encyclopedia": f"""<div id=mw-navigation><ul>{LINKS}</ul></div><div id=content role=main><h1>The headline</h1>
        <div id=bodyContent><p>{FIRST}<h2><span class=mw-headline id=Popular_culture>Yes.</span></h2>
        <p>{SECOND}<p>{THIRD}</div></div><div id=footer role=contentinfo>Last edited today.</div>""",
    "advert between paragraphs": f"""{TOP}<article><h1>The headline</h1><p>{FIRST}</p>
        <ins class="adsbygoogle">Buy paint now</ins><p>Yes.<p>{SECOND}<p>{THIRD}</article>{BOTTOM}""",
    "advert in a sentence": f"""{TOP}<article><h1>The headline</h1><p>{FIRST}<p>Yes.
        <p>{OPENING} <span class="advert">Cheap flights!</span> {REST}<p>{THIRD}</article>{BOTTOM}""",
    "share link after a sentence": f"""{TOP}<article><h1>The headline</h1><p>{FIRST}<a class=share-link>Tweet this</a>
        <p>Yes.<p>{SECOND}<p>{THIRD}</article>{BOTTOM}""",
    "custom elements": f"""<site-header><a href=/>The Daily</a></site-header><main>{STORY}
        <amp-ad width=300>Sponsored message</amp-ad></main><cookie-consent>We use cookies.</cookie-consent>""",
    "code with a comment": f"""{TOP}<article><h1>The headline</h1><p>{FIRST}</p>
        <pre><code><span class="hljs-comment">Yes.</span></code></pre><p>{SECOND}<p>{THIRD}</article>{BOTTOM}""",
    "German": f"""<div id=kopf><ul>{LINKS}</ul></div><div class=inhalt>{STORY}
        <div class="kommentare"><p>{OTHER}<p>{OTHER}</div></div><div class=werbung>Jetzt kaufen</div>""",
    "French": f"""<div id=entete>Le Quotidien</div><div id=contenu>{STORY}</div>
        <div id=commentaires><h3>Réactions</h3><p>{OTHER}</div><div id=pied-de-page>Mentions</div>""",
    "Portuguese": f"""<div class=cabecalho>O Diário</div><div class=conteudo>{STORY}
        <div class=publicidade>Compre já</div></div><div class=barra-lateral><p>{OTHER}</div>
        <div class=rodape>Fim</div>""",
    "script with a slash": f"{TOP}<article>{STORY}<script src=/js/>var leak = 1;</script></article>{BOTTOM}",
    "self-closed frame": f"""{TOP}<iframe src="/video"/><svg><title/></svg><article>{STORY}</article>{BOTTOM}""",
    "roles": f"""<div role=banner>The Daily</div><div role=navigation>{LINKS}</div><div role=main>{STORY}</div>
        <div role=complementary><p>{OTHER}</div><div role=dialog><p>{OTHER}</div><div role=contentinfo>Imprint</div>""",
    "grid framework": f"""<nav class="navbar navbar-expand">{LINKS}</nav><div class=container><div class=row>
        <div class=col-md-8>{STORY}</div><div class=col-md-4>
        <div class="card widget"><p>{OTHER}</div></div></div></div>""",
    "utility classes": f"""<div id=__next><div class="flex h-16"><a href=/>Home</a><a href=/blog>Blog</a></div>
        <div class="mx-auto max-w-3xl"><div class="prose lg:prose-xl">{STORY}</div></div></div>""",
    "block and element names": f"""<div class=site-header__inner>The Daily</div><div class=story>
        <h1 class=story__title>The headline</h1><div class=story__body>{BODY}</div>
        <div class=story__share><a>Mail</a><a>Print</a></div><div class=story__related><ul>{LINKS}</ul></div></div>""",
    "more comments than article": f"""{TOP}<article>{STORY}</article><ol class=commentlist>
        {f"<li><article><footer>Someone says</footer><p>{OTHER}<p>{OTHER}</article>" * 6}</ol>{BOTTOM}""",
    "reader discussion": f"""{TOP}<article>{STORY}</article><section id=discussion><h2>Join in</h2>
        {f"<div><b>Someone</b><p>{OTHER}</div>" * 3}</section>{BOTTOM}""",
    "teasers": f"""{TOP}<main><article>{STORY}</article><section class=recommended>
        {f"<article><h3><a>Another story</a></h3><p>{OTHER}</article>" * 3}</section></main>{BOTTOM}""",
    "sidebar first": f"""{TOP}<div id=sidebar><h3>About me</h3><p>{OTHER}<p>{OTHER}</div><div id=main>{STORY}</div>""",
    "newsletter and paywall": f"""{TOP}<article>{STORY}<div class=newsletter-box><h3>Stay informed</h3><p>{OTHER}
        <form><input></form></div><div class="paywall">Subscribe to read on.</div></article>{BOTTOM}""",
    "quote and list": f"""{TOP}<article><h1>The headline</h1><blockquote><p>{FIRST}</blockquote>
        <ul><li>Yes.<li>{SECOND}</ul><p>{THIRD}</article>{BOTTOM}""",
    "boxes for paragraphs": f"""{TOP}<div class=article-body><h1>The headline</h1><div>{FIRST}</div><div>Yes.</div>
        <div>{SECOND}</div><div>{THIRD}</div></div>{BOTTOM}""",
    "capitals and no end tags": f"""<BODY><CENTER><A HREF=/>Home</A> | <A HREF=/news>News</A></CENTER><HR>
        <H1>The headline</H1><P>{FIRST}<P>Yes.<P>{SECOND}<P><FONT SIZE=2>{THIRD}</FONT>""",
}
