"""Articles split over several containers, and pages that omit tags. The pages are made up for the tests."""

import pytest

from vendalake.llm import pages

BODY = "<p>" + "text " * 100 + "</p>"
TEXT = " ".join(["text"] * 100)


@pytest.mark.parametrize("page, text", [
    (f"<body><article><h1>Title</h1><p>lead</p><div class=content>{BODY}</div></article><div>other</div>", f"Title\n\nlead\n\n{TEXT}"),
    (f"<body><div class=post><h1>A title</h1><div class=content>{BODY}</div></div><div>other</div>", f"A title\n\n{TEXT}"),
    (f"<body><main><section class=intro>{BODY}</section><section class=body>{BODY}</section></main><div>other</div>", f"{TEXT}\n\n{TEXT}"),
    (f"<body><main><h1>A title</h1><p>lead</p><div class=content>{BODY * 20}</div></main><div>other</div>", "\n\n".join(["A title", "lead"] + [TEXT] * 20)),
    (f"<body><div class=post><h1>A title</h1><p>lead</p><div class=content>{BODY * 20}</div></div><div>other</div>",
     "\n\n".join(["A title", "lead"] + [TEXT] * 20)),
    (f"<body><h1>Site</h1><div class=post>{BODY}</div><div>other</div>", TEXT),
    (f'<article><p class="notice">no<p>first<p class="advert">no</p>{BODY}<ul><li>one<li class="share">no<li>two</ul>'
     '<ol class="commentlist"><li>no</ol><p>last</article>', f"first\n\n{TEXT}\n\none\n\ntwo\n\nlast"),
    (f"<html><head><title>no</title><meta charset=utf-8><body><div>{BODY}</div>", TEXT),
    (f"<html><head><title>no</title><link rel=icon><p>first</p>{BODY}", f"first\n\n{TEXT}"),
])
def test_whole_article(spark, page, text):
    rows = [(n, "http://host.example/a", page) for n in range(2)]
    found = pages.extract_pages(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert [row.text for row in found] == [text, text]
