"""Small web pages with their main text marked, from which the content model learns.

They are made up to show how pages are commonly built.  Elements that hold main
text carry the attribute ``main``; all within them is main text but for elements
with the attribute ``other``.
"""

PAGES = [
    """<html><head><title>News</title><style>p{}</style><script>x()</script></head><body>
    <nav><ul><li><a href="/">Home</a></li><li><a href="/world">World</a></li><li><a href="/sport">Sport</a></li></ul></nav>
    <div class="ad">Buy two, get one free today only.</div>
    <article main><h1>River rises after storm</h1><p>The river rose by two metres during the night, officials said on Monday.</p>
    <p>Roads along the bank stay closed until the water has gone down again.</p><p>No one was hurt.</p></article>
    <footer>&copy; The Daily &middot; All rights reserved</footer></body></html>""",
    """<html><body><header class="site-header"><a href="/">Garden notes</a><form><input name="q"><button>Search</button></form></header>
    <div id="content" main><h1>Planting beans</h1><p>Beans like warm soil. Wait until the nights are mild before you sow them.</p>
    <h2>Watering</h2><p>Water deeply once a week, and more often when it is hot and dry outside.</p><ul><li>Sow in May.</li><li>Pick in August.</li></ul></div>
    <div id="sidebar"><h3>Popular</h3><ul><li><a href="/a">Roses</a></li><li><a href="/b">Herbs for small gardens</a></li></ul></div>
    <div class="comments"><h3>Comments</h3><div class="comment"><p>Thank you, my beans did very well this year and we ate them all summer.</p></div>
    <div class="comment"><p>I disagree, you can sow them much earlier than that in the south.</p></div></div>
    <div class="footer"><p>Contact us. Privacy policy. Terms of use.</p></div></body></html>""",
    """<html><body><div class="cookie-notice"><p>We use cookies to improve this site. By going on you accept our policy.</p><button>Accept</button></div>
    <div class="menu"><a href="/1">Start</a> <a href="/2">Recipes</a> <a href="/3">About</a></div>
    <main main><h1>Onion soup</h1><p>Slice six onions and fry them slowly in butter until they are brown and sweet.</p>
    <div class="advert" other><p>Sharp knives at half price, this week only in our shop.</p></div>
    <p>Add stock and simmer for half an hour. Serve with toasted bread and cheese.</p>
    <table><tr><td>Onions</td><td>6</td></tr><tr><td>Butter</td><td>50 g</td></tr></table></main>
    <aside class="related"><p>Read next: how to bake bread that stays fresh for a week.</p></aside>
    <footer><p>Made with care in our small kitchen since 2009.</p></footer></body></html>""",
    """<html><body><div id="header"><h2>Physics weekly</h2></div><ul class="nav"><li><a href="/x">Archive</a></li><li><a href="/y">Authors</a></li></ul>
    <div class="post" main><h1>Why the sky is blue</h1><div class="entry"><p>Air scatters short waves more than long ones, so blue light reaches us from all sides.</p>
    <blockquote>Light of short wavelength is scattered most, as the law of the fourth power says.</blockquote>
    <p>At dusk the path through the air is longer, and mostly red light is left.</p><pre>I ~ 1 / w^4</pre></div>
    <div class="share" other><a href="/s">Share</a> <a href="/t">Print this page</a></div></div>
    <section id="comments"><h2>2 comments</h2><ol><li><p>Great explanation, I will use it in class tomorrow with my pupils.</p></li>
    <li><p>What about violet, should the sky not be violet then?</p></li></ol><form><p>Leave a reply</p><textarea></textarea></form></section>
    <div class="widget"><p>Sign up for our newsletter and never miss an issue again.</p></div></body></html>""",
    """<html><body><div class="banner"><p>Summer sale: everything must go, up to half off all week long.</p></div>
    <div class="wrapper"><div class="breadcrumb"><a href="/">Home</a> &gt; <a href="/l">Local</a></div>
    <article class="story" main><header><h1>New bridge opens</h1><p>By our reporter</p></header>
    <p>After four years of work the new bridge was opened to traffic on Friday morning.</p>
    <figure><img src="b.jpg"><figcaption>The bridge at dawn.</figcaption></figure>
    <p>The mayor thanked the workers. The old bridge will be taken down next spring.</p>
    <aside class="promo" other><p>Subscribe now and read all our stories for one month free.</p></aside></article>
    <div class="sidebar"><div class="ad">Cheap flights to the sea.</div><p>Most read stories of this week in our region.</p></div></div>
    <footer class="bottom"><ul><li><a href="/i">Imprint</a></li></ul></footer></body></html>""",
    """<html><body><p class="notice">This site will be down for maintenance on Sunday night from ten to twelve.</p>
    <div class="text" main><h1>Letters home</h1><p>Dear mother, the crossing was rough but we are all well and in good spirits.</p>
    <p>The town is larger than I had thought, and the people are kind to strangers.</p></div>
    <div id="disqus_thread"><p>These letters made me cry, thank you so much for sharing them with us.</p></div>
    <div id="footer"><p>Scanned and typed by volunteers.</p></div></body></html>""",
    """<html><body><section class="hero" main><h1>Moving to a small town</h1><p>We left the city in spring, with two children and one very old cat.</p></section>
    <section class="body" main><p>The house needed a roof, a floor and most of its windows, so we learned quickly.</p><p>Would we do it again? Yes.</p></section>
    <section class="newsletter"><form><p>Get one letter a month with news from our house and garden.</p><input><button>Join</button></form></section>
    <section class="reviews"><div class="review"><p>I have read this page three times, it is so good and so true.</p></div></section></body></html>""",
    """<html><body><main main><p>A plain page with one short text and nothing else around it at all.</p></main></body></html>""",
    """<html><body><h1 main>Minutes</h1><p main>The meeting began at nine with all members present in the hall.</p>
    <p main>The budget was accepted with two votes against it.</p><hr><div class="nav"><a href="/p">Previous</a> <a href="/n">Next</a></div></body></html>""",
    """<html><body><div class="top-bar masthead"><a href="/">The Walker</a></div><div class="consent cookie-banner"><p>We and our partners use cookies. You can change your choice at any time.</p></div>
    <nav class="navbar main-menu"><a href="/r">Routes</a><a href="/g">Gear</a></nav>
    <div class="container"><div class="article-body" main><h1>Over the pass</h1><p>We set out before dawn, with frost on the grass and a clear sky over the hills.</p>
    <div class="sponsored advert ads" other><p>Boots that last for a thousand miles, now with free delivery.</p></div><p>By noon we stood on the pass and saw the lake.</p><h3>Getting there</h3><table><tr><th>Bus</th><td>6:10</td></tr><tr><th>Train</th><td>7:45</td></tr></table><p>Take the first bus.</p></div>
    <div class="comment-list"><h3>What readers say</h3><div class="comment reply"><p>We walked this last year and it was the best day of the whole trip.</p></div></div></div>
    <div class="social"><p>Follow us for more walks.</p></div></body></html>""",
    """<html><body><header><h1>Town library</h1><p>Open every day from nine to six.</p></header><div class="alert notice"><p>Please note that the library is closed on the first of May.</p></div>
    <article main><header><h2>Books for winter</h2></header><section><p>Long evenings ask for long books. Here are three that we could not put down.</p><ol><li>A tale of two brothers and a ship.</li><li>A history of salt.</li></ol></section></article>
    <aside class="sidebar"><section><h2>Events</h2><p>Reading for children on Saturday morning, no booking needed.</p></section></aside>
    <section class="user-comments comments"><article class="comment"><p>The history of salt is wonderful, I gave it to my father.</p></article></section>
    <form class="login"><p>Log in to reserve books and see your loans.</p><input></form><footer><div><p>Town library, Market Square 1</p></div></footer></body></html>""",
    """<html><body><div class="ad advertisement"><p>New phones from one coin a month, order yours before Friday.</p></div><div role="navigation"><ul><li><a href="/1">One</a></li><li><a href="/2">Two</a></li></ul></div>
    <div role="main" main><div><h1>How glass is made</h1><p>Sand, soda and lime are melted together at a very high heat.</p><p>The melt is then floated on tin, which makes it flat.</p></div></div>
    <div class="related-posts promo"><h4>More like this</h4><p>How paper is made from wood and rags.</p></div><div class="responses comments-area"><ul><li><p>My grandfather worked in a glass factory for forty years.</p></li></ul></div>
    <div role="contentinfo"><p>Text and pictures may not be copied.</p></div></body></html>""",
    """<html><head><title>Ferry</title></head><body><a href="/">Back</a><h1 main>The old ferry</h1><p main>The ferry crossed the river four times a day until the bridge was built.</p>
    <h2 main>The last trip</h2><p main>On its last trip it carried a brass band and two hundred guests.</p><p main>Now it is a cafe.</p><p class="footer"><a href="/m">Write to us</a></p></body></html>""",
]
