"""Small invented web pages whose article text is marked, to learn tag and name weights from.

Comments ``<!--[-->`` and ``<!--]-->`` enclose the article's own text; all other text is clutter.
"""

LABELLED_PAGES = [
    """<body><header id="header"><a href="/">Daily Harbour</a><p>News since 1950</p></header>
    <nav class="menu main-nav"><ul><li><a>Home</a></li><li><a>Sport</a></li><li><a>Contact us</a></li></ul></nav>
    <div class="breadcrumbs"><a>Home</a> <a>Local</a></div><main><article class="post entry">
    <!--[--><h1>Ferry returns to the old pier</h1><p>The first boat came in at <b>nine</b> on a cold morning.</p>
    <p>Crowds had waited since dawn, and <a>the council</a> served tea.</p><blockquote>We missed it.</blockquote><!--]-->
    <aside class="related"><h3>Related stories</h3><a>Pier repairs</a></aside>
    <div class="share social"><a>Share</a> <a>Tweet</a></div></article></main>
    <section id="comments" class="comments"><h2>Comments</h2><div class="comment reply"><p>Lovely news, thank you!</p></div>
    <form class="comment-form respond"><label>Your name</label><button>Send</button></form></section>
    <footer class="footer"><p>Copyright Daily Harbour</p><a>Terms</a></footer></body>""",
    """<body><div class="cookie-notice consent banner"><p>We use cookies on this site.</p><button>Accept</button></div>
    <div class="top-bar toolbar"><a>Log in</a></div><div class="ad advert"><p>Buy new tyres today</p></div>
    <div id="content" class="content"><!--[--><h1>How to prune a pear tree</h1><h2>Tools</h2>
    <ul><li>A sharp saw</li><li>A stable ladder</li></ul><p>Start with the dead wood, then thin the crown.</p>
    <table><tr><td>January</td><td>light frost</td></tr></table><p>Stop when the sap rises.</p><!--]--></div>
    <div class="sidebar widget-area"><div class="widget newsletter subscribe"><p>Get our weekly letter</p><form><input></form>
    </div><div class="widget tags popular"><a>trees</a> <a>fruit</a></div></div>
    <div id="footer" class="site-footer"><p>All rights reserved</p></div></body>""",
    """<body><div id="nav" class="navbar navigation"><a>Index</a><a>Archive</a></div>
    <div class="alert notice message"><p>The library closes early today.</p></div>
    <div class="sponsored promo advertisement ads banner-ad"><p>Sponsored: cheap flights</p></div>
    <div class="article text body story"><!--[--><h2>A short history of maps</h2><p>Early maps were drawn on clay.</p>
    <p>Later ones were printed, coloured and sold.</p><pre>scale 1:500</pre><p>Few have survived.</p><!--]--></div>
    <div class="pagination pager"><a>1</a><a>2</a></div><div class="disqus discussion thread replies">
    <p>First! Great read.</p><p>I disagree with the author.</p></div><div class="popup modal overlay"><p>Sign up now</p></div>
    <div class="login signup search"><form><p>Password</p></form></div></body>""",
    """<body><header class="site-header masthead" role="banner"><h1>Hill Walkers</h1></header>
    <nav role="navigation"><a>Routes</a><a>Join</a></nav><main role="main" class="page">
    <!--[--><h1>The ridge path</h1><p>Leave the village by the mill.</p><dl><dt>Length</dt><dd>nine miles</dd></dl>
    <h3>Return</h3><p>Follow the stream down.</p><ol><li>Cross the bridge</li></ol><!--]-->
    <div class="author-box byline-links"><a>More by this author</a></div></main>
    <aside role="complementary"><p>Weather: rain</p><a>Forecast</a></aside>
    <footer role="contentinfo"><p>Registered charity</p><a>Privacy</a></footer></body>""",
    """<body><div><a>Start</a> <a>Trips</a> <a>Prices</a></div><div>Spend the winter in the south: seven nights with
    breakfast from two hundred, only until Sunday night.</div><article><!--[--><h1>Snow closes the pass</h1><p>Early.</p>
    <p>The road over the pass was shut at noon after half a metre of snow fell within a day.</p><p>Buses turn back at the inn.
    </p><p>More soon.</p><!--]--></article><div>Our readers also liked the story of the lost sledge and the one about the old inn.</div>
    <footer>Printed and published in the valley since the year of the great flood.</footer></body>""",
    """<body><div><div><p>Try our paper for four weeks without paying anything, then decide at your leisure.</p></div></div>
    <div><div><!--[--><h1>Bread without kneading</h1><p>Stir flour, water, salt and very little yeast in a large bowl until no dry
    flour is left, then cover it and let it stand overnight in a cool room.</p><div>In the morning fold the dough four times, let it rest
    for an hour, and bake it in a hot iron pot with the lid on for thirty minutes.</div><!--]--></div></div>
    <div><ul><li><a>Soups</a></li><li><a>Cakes for every day of the week</a></li><li><a>Salads</a></li></ul></div>
    <div><p>You are reading the free edition. Members see all recipes and no notices like this one.</p></div></body>""",
    """<body><ul><li><a>News</a></li><li><a>Letters</a></li></ul><section><p>This site stores small files on your device to count its
    visitors.</p></section><section><!--[--><h2>Choir seeks voices</h2><p>The choir meets on <i>Mondays</i> in the old school.</p>
    <ul><li>Basses</li><li>Tenors, above all</li></ul><p>Ask for <a>Ms Lund</a>.</p><!--]--></section><section><h3>Write to us</h3>
    <p>Tell us what you think about this page and we may print it.</p></section><div><span>Page made in</span> <span>0.2 s</span></div></body>""",
    """<body><header><div>Village news, weather and ferry times</div></header><article><!--[--><header><h1>Lamps out</h1></header>
    <div><p>The street lamps by the harbour stay dark this week.</p><p>A cable broke on Friday.</p><p>Bring a torch.</p><!--]--></div>
    </article><aside><div>Ferries leave at seven, nine and noon.</div></aside><div><div>Rent a boat for the day from the old boathouse.</div></div>
    </body>""",
]
