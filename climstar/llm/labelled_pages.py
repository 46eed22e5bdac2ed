"""Labelled page layouts that the main-text model learns from.

The pages are made up for training. ``data-main`` labels an element and all
below it, up to the next label: 1 is main text, 0 is not. ``{n}`` stands for
n words of running text.
"""

LABELLED_PAGES = [
    """<body data-main=0><nav><ul><li><a>{1}</a></li><li><a>{1}</a></li><li><a>{2}</a></li>
    <li><a>{1}</a></li></ul></nav><div class="ad">{8}</div><article data-main=1><h1>{8}</h1>
    <p>{60}</p><p>{3}</p><p>{90}</p><p>{40}</p></article><footer>{7}</footer></body>""",
    """<body data-main=0><header><div class="logo"><a>{2}</a></div><nav class="menu"><a>{1}</a>
    <a>{1}</a></nav></header><div class="cookie notice">{20}</div><main data-main=1><h1>{6}</h1>
    <p>{80}</p><h2>{3}</h2><p>{50}</p><ul><li>{12}</li><li>{9}</li></ul></main>
    <aside class="sidebar"><h3>{2}</h3><ul><li><a>{5}</a></li><li><a>{6}</a></li></ul></aside>
    <footer><p>{12}</p><a>{1}</a></footer></body>""",
    """<body data-main=0><div id="header"><h2>{3}</h2></div><div id="nav"><ul><li><a>{1}</a></li>
    <li><a>{2}</a></li></ul></div><div id="content" data-main=1><h1>{7}</h1><p>{70}</p><p>{5}</p>
    <blockquote><p>{25}</p></blockquote><p>{45}</p></div><div id="sidebar"><p>{15}</p></div>
    <div id="footer"><p>{10}</p></div></body>""",
    """<body data-main=0><div class="top-banner">{12}</div><article class="post" data-main=1>
    <h1>{9}</h1><p>{40}</p><div class="advert" data-main=0>{14}</div><p>{55}</p><p>{2}</p>
    <form data-main=0><label>{3}</label><button>{1}</button></form></article>
    <section id="comments"><h3>{2}</h3><div class="comment"><p>{30}</p></div>
    <div class="comment"><p>{18}</p></div></section><footer>{9}</footer></body>""",
    """<body data-main=0><header>{4}</header><div class="wrapper"><div class="main-column">
    <div class="entry-content" data-main=1><h1>{6}</h1><p>{100}</p><p>{60}</p><table><tr><td>{2}</td>
    <td>{3}</td></tr><tr><td>{2}</td><td>{4}</td></tr></table></div><div class="related"><a>{7}</a>
    <a>{6}</a></div><div class="comments"><ol><li>{22}</li><li>{35}</li></ol></div></div>
    <div class="widget side"><a>{3}</a><a>{2}</a></div></div><footer><p>{14}</p></footer></body>""",
    """<body data-main=0><nav class="breadcrumb"><a>{1}</a><a>{2}</a></nav><article data-main=1>
    <h1>{5}</h1><p>{1}</p><p>{4}</p><p>{30}</p><p>{2}</p></article><aside><p>{25}</p></aside>
    <form class="newsletter signup"><p>{12}</p><input><button>{1}</button></form>
    <footer>{6}</footer></body>""",
    """<body data-main=0><div class="alert notice"><p>{16}</p></div><header><nav><a>{1}</a></nav>
    </header><div class="article-body" data-main=1><h1>{8}</h1><div>{50}</div><div>{40}</div>
    <pre>{20}</pre><p>{35}</p></div><div class="share social"><a>{1}</a><a>{1}</a></div>
    <div class="promo sponsored"><p>{20}</p></div><footer><small>{11}</small></footer></body>""",
    """<body data-main=0><main><article data-main=1><h1>{7}</h1><p>{65}</p><p>{30}</p>
    <aside data-main=0><p>{18}</p></aside><p>{44}</p></article><section class="comments">
    <article class="comment"><p>{40}</p></article><article class="comment"><p>{12}</p></article>
    </section></main><div class="subscribe popup"><p>{10}</p></div><footer>{8}</footer></body>""",
    """<body data-main=0><div class="search"><form><input><button>{1}</button></form></div>
    <article data-main=1><h1>{1}</h1><p>{1}</p></article><div class="ads">{9}</div>
    <div class="consent cookie"><p>{22}</p></div><footer>{5}</footer></body>""",
    """<body data-main=0><div class="menu"><a>{1}</a></div><article data-main=1><h2>{1}</h2><p>{1}</p>
    <div class="ad advertisement" data-main=0><p>{12}</p></div><p>{2}</p><p>{38}</p>
    <nav class="related" data-main=0><a>{4}</a></nav><footer data-main=0>{6}</footer></article></body>""",
    """<body data-main=0><div class="login"><form><p>{4}</p></form></div><article data-main=1><h1>{4}</h1>
    <p>{25}</p><aside class="promo" data-main=0><p>{30}</p></aside><p>{52}</p>
    <form class="subscribe" data-main=0><p>{9}</p></form><div class="notice" data-main=0>{11}</div>
    <div class="share" data-main=0>{2}</div><section class="comments" data-main=0><p>{28}</p>
    <div class="reply"><p>{14}</p></div></section></article></body>""",
    """<body data-main=0><div class="story" data-main=1><h1>{6}</h1><p>{33}</p><div class="ad" data-main=0>
    {10}</div><p>{1}</p><div class="sponsored banner" data-main=0><p>{17}</p></div><p>{47}</p>
    <div class="sidebar" data-main=0><p>{21}</p></div><ul class="comments" data-main=0><li>{26}</li>
    </ul></div><div class="respond"><form>{3}</form></div></body>""",
    """<body data-main=0><nav><ul><li><a>{1}</a></li><li><a>{2}</a></li></ul></nav><article data-main=1>
    <header><h1>{6}</h1><p>{5}</p></header><section><h2>{2}</h2><p>{55}</p><ul><li>{6}</li><li>{3}</li>
    <li>{11}</li></ul></section><section><h2>{3}</h2><p>{9}</p><ol><li>{14}</li><li>{8}</li></ol></section>
    <section><p>{4}</p></section></article><footer><p>{9}</p></footer></body>""",
    """<body data-main=0><header><a>{1}</a></header><article data-main=1><h1>{7}</h1><div><p>{48}</p></div>
    <div><p>{6}</p></div><div>{5}</div><ul><li><a>{3}</a></li><li><a>{2}</a></li><li>{4} <a>{2}</a></li></ul>
    <div><div><p>{21}</p></div></div><ul class="share" data-main=0><li><a>{1}</a></li><li><a>{1}</a></li></ul>
    </article><aside><ul><li><a>{4}</a></li><li><a>{5}</a></li></ul></aside><footer>{6}</footer></body>""",
    """<body data-main=0><div class="menu"><ul><li><a>{1}</a></li><li><a>{1}</a></li></ul></div>
    <main data-main=1><h1>{4}</h1><p>{37}</p><ol><li><p>{7}</p></li><li><p>{12}</p></li></ol><section>
    <h2>{2}</h2><div><p>{29}</p><ul><li>{2}</li><li>{1}<ul><li>{3}</li><li>{2}</li></ul></li></ul></div>
    </section><ol><li><a>{4}</a></li><li><a>{3}</a></li></ol><div class="related" data-main=0><ul><li>
    <a>{5}</a></li><li><a>{6}</a></li></ul></div></main><footer><ul><li><a>{1}</a></li></ul></footer></body>""",
    """<body data-main=0><header><nav><ul><li><a>{1}</a></li></ul></nav></header><div class="content"
    data-main=1><h1>{5}</h1><div><h2>{3}</h2><p>{42}</p></div><ul><li>{17}</li></ul><section><p>{24}</p>
    <table><tr><td>{1}</td><td>{2}</td></tr></table></section><ul><li>{3}</li><li>{5}</li><li>{2}</li></ul>
    <div>{13}</div><section class="comments" data-main=0><ol><li>{19}</li><li>{8}</li></ol></section></div>
    <div class="sidebar"><ul><li><a>{3}</a></li><li><a>{4}</a></li></ul></div><footer>{8}</footer></body>""",
    """<body data-main=0><nav><a>{1}</a><a>{1}</a></nav><article data-main=1><h1>{6}</h1><p>{31}</p>
    <ul><li><a>{3}</a></li><li><a>{5}</a></li><li><a>{2}</a></li><li><a>{4}</a></li></ul>
    <div class="advert" data-main=0><p>{7}</p></div><section><h2><a>{2}</a></h2><p>{26}</p><ol><li><a>{6}</a>
    </li><li><a>{3}</a></li><li><a>{2}</a></li></ol></section><section class="comments" data-main=0><p>{6}</p>
    </section></article><div class="advert"><p>{5}</p></div><footer>{5}</footer></body>""",
    """<body data-main=0><div class="ad"><p>{6}</p></div><main data-main=1><h1>{5}</h1><div><p>{44}</p><ul>
    <li><a>{2}</a></li><li><a>{3}</a></li><li><a>{1}</a></li></ul></div><div class="ad" data-main=0><p>{4}</p>
    </div><p><a>{4}</a></p><div class="advert" data-main=0>{9}</div><p>{18}</p></main>
    <section class="comments"><p>{5}</p><p>{11}</p></section><footer><p>{7}</p></footer></body>""",
    """<body data-main=0><nav><ul><li><a>{1}</a></li><li><a>{1}</a></li></ul></nav><div class="ad">{11}</div>
    <article data-main=1><h1>{9}</h1><p>{11}</p><p>{9}</p><p>{22}</p><p>{10}</p><p>{14}</p><p>{19}</p>
    <section id="history"><h2>{1}</h2><p>{12}</p><ul class="list"><li>{4}</li><li>{2}</li></ul></section>
    <section id="uses"><h2>{2}</h2><p>{27}</p></section></article><footer>{10}</footer></body>""",
    """<body data-main=0><div class="ad">{9}</div><article data-main=1><h1>{8}</h1><p>{13}</p><p>{1}</p><p>{9}</p>
    <p>{25}</p><div class="row"><div class="column"><p>{15}</p></div><div class="column"><p>{10}</p></div></div>
    <ol class="steps"><li>{8}</li><li>{5}</li></ol><div id="summary"><p>{12}</p></div></article>
    <footer>{13}</footer></body>""",
    """<body data-main=0><nav><ul><li><a>{1}</a></li><li><a>{1}</a></li></ul></nav><div class="ad">{5}</div>
    <article data-main=1><h1>{10}</h1><p>{10}</p><p>{8}</p><p>{12}</p><p>{1}</p><section class="chapter">
    <h2>{3}</h2><p>{16}</p></section><table class="data"><tr><td>{1}</td><td>{1}</td></tr></table></article>
    <footer>{8}</footer></body>""",
    """<body data-main=0><nav><a>{1}</a></nav><div id="main" data-main=1><h1>{6}</h1><p>{34}</p>
    <ul class="ingredients"><li>{3}</li><li>{2}</li><li>{4}</li></ul><div class="block"><p>{21}</p></div>
    <ul class="facts"><li>{7}</li><li>{9}</li></ul><ul id="sources"><li><a>{4}</a></li><li><a>{3}</a></li></ul>
    <div class="text"><p>{40}</p></div><ol class="numbered"><li>{2}</li><li>{5}</li></ol>
    <ol class="comments" data-main=0><li>{12}</li><li>{6}</li></ol></div><ol class="comments"><li>{9}</li></ol>
    <footer>{6}</footer></body>""",
]
