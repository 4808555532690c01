import time

import numpy as np
import pytest

from grantlake.llm.page_blocks import page_blocks
from grantlake.llm.page_examples import example_page
from grantlake.llm.page_text import Labeller, Pages, extract_main_text, main_texts, train_labeller

# Made-up pages in the ways that sites mark up their parts.
PAGES = {
    '<title>T</title><nav><a href="/">Home</a></nav><article><h1>Two  &amp;\n three</h1><p><b>First <i>par</i>t.<br><p>Second &eacute;&nbsp;x.</article><footer>&copy; site</footer>': "Two & three First part. Second é x.",
    '<div class="cookie-banner">We use cookies</div><div class="post-content"><p>Short text.</p><ul><li>one</li><li>two</li></ul><script>var a = "<p>no</p>";</script></div><div class="comments"><p>Great post, thanks a lot for this.</p></div>': "Short text. one two",
    "<header><a href='/'>My site</a></header><main><p>a < b and 3 <4<!-- hidden <p> --> end</p></main><aside class='sidebar'>Related</aside><form><label>Your email</label><button>Subscribe</button></form>": "a < b and 3 <4 end",
    "": "",
    "<nav>Menu</nav>": "",
}


def test_main_text_of_marked_up_pages(spark):
    rows = [(i, html, "kept", 5) for i, html in enumerate([*PAGES, None])]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, url string, n_chars int")).collect()
    assert {r["page_id"]: r["text"] for r in found} == dict(enumerate([*PAGES.values(), ""]))
    assert all(r["url"] == "kept" and r["n_chars"] == len(r["text"]) for r in found)
    empty = extract_main_text(spark.createDataFrame([], "html string"))
    assert empty.count() == 0 and empty.columns == ["text", "n_chars"]


def test_held_out_accuracy():
    examples = [example_page(10**6 + i) for i in range(300)]
    likely = train_labeller().probabilities(Pages([blocks for blocks, _ in examples]))
    assert np.mean((likely > 0.5) == [x for _, labels in examples for x in labels]) > 0.99


def test_gradients_equal_small_differences():
    examples = [example_page(i) for i in range(3)]
    pages, labels = Pages([b for b, _ in examples]), np.array([x for _, own in examples for x in own], float)
    labeller = Labeller({k: v.astype(float) for k, v in Labeller.untrained(1).weights.items()})

    def loss():
        p = labeller.probabilities(pages)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    grads = labeller.gradients(pages, labels)
    for name, weights in labeller.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weights.shape)
        old, loss_at = weights[at], []
        for step in (1e-2, -1e-2):
            weights[at] = old + step
            loss_at.append(loss())
        weights[at] = old
        assert (loss_at[0] - loss_at[1]) / 2e-2 == pytest.approx(grads[name][at], rel=0.02)


@pytest.mark.parametrize("part", ["<", "<!--", "<a ", '<a "', "<script>", "<p>x", "<div>x", "</p>", "&", "<b>x"])
def test_broken_pages_take_time_in_proportion(part):
    start = time.time()
    page_blocks(part * 100_000)
    assert time.time() - start < 10


def test_pages_are_judged_alike_together_and_alone():
    labeller, pages = train_labeller(), list(PAGES)
    assert main_texts(pages, labeller) == [main_texts([p], labeller)[0] for p in pages]
