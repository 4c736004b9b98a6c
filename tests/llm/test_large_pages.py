"""Pages that are large or broken, made up for the tests, cost time and memory in line with their size."""

import time
import tracemalloc

from panelforge.llm.blocks import BlockLabeller, blocks_of


def test_a_page_of_many_blocks_needs_little_memory():
    page = "<div class=text>" + "".join(f"<p>Paragraph {i}." for i in range(100_000))
    tracemalloc.start()
    start = time.process_time()
    small = blocks_of("<p>One.<p>Two.")
    texts = BlockLabeller().main_text([small, blocks_of(page), [], small])
    assert len(texts) == 4 and texts[0] == texts[3] and tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()
    assert time.process_time() - start < 120


def test_markup_that_nothing_closes_is_read_once():
    start = time.process_time()
    for piece in ("<a ", "<a title=\"", "<a title='x\" b=", "<!-", "<div>x", "</b>x<i>", "<script", "<p class='", "< ", "<b x= "):
        blocks_of(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 60


def test_odd_markup():
    texts = lambda page: [b.text for b in blocks_of(page)]
    assert texts("<p>One <img src=x alt='>'> line<p title=it's>two</p>3 < 4 <b") == ["One line", "two", "3 < 4 <b"]
    assert texts("<p a=\"<p>\">a<!-- <p>b --><script>x</p></SCRIPT >c<br>d") == ["ac", "d"]
    assert texts("<a href=x") == ["<a href=x"] and texts("<title>t") == []
