"""Page texts, rendered conversations and packed sequences."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from quire.llm import packing
from quire.llm.conversations import rendered_conversations
from quire.llm.pages import common_lines, with_main_text
from tests.llm.samples import documents, prose


def test_page_texts(spark):
    article = ("<head><title>t</title></head><nav>Home</nav><div class='cookie notice'>Accept</div><article><h1>A &amp; B</h1><p>one\n <b>two</b><br>three<p>four"
               "<aside>more</aside><script>'</p>'</script><!-- x --></article><section id=comments><p>first!</p></section><footer>&copy;</footer>")
    plain = "<body><div>Site name</div><p>{}</p><div>All rights</div></body>"
    pages = [(1, "http://a.org/x", article, "e"), (2, "http://b.org/p/1", plain.format("own text"), "e"), (3, "http://www.b.org/p/2", plain.format("other"), "e"), (4, None, None, "e"), (5, "junk", "", "e")]
    got = {r.page_id: r.text for r in with_main_text(spark.createDataFrame(pages, "page_id int, url string, html string, text string").coalesce(1)).collect()}
    assert got[1] == "A & B\n\none two three\n\nfour" and got[4] == got[5] == ""
    assert "own text" in got[2] and "other" in got[3]


@given(st.lists(st.sampled_from("abc"), max_size=9), st.lists(st.sampled_from("abc"), max_size=9))
def test_common_lines(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    assert len(common_lines(a, b)) == best[-1][-1]


def test_conversations(spark):
    # Made-up turns: 2 continues 1, 3 equals 2, 4 differs in its first turn, and 5 is long and lacks values.
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes"), (3, 0, "user", "hi"), (3, 1, "assistant", "yes"), (3, 1, "assistant", "yes"), (4, 0, "user", "ho")]
    rows += [(5, i, None, None) for i in range(300)] + [(None, None, "user", "alone")]
    got = defaultdict(list)
    for r in rendered_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).orderBy("part").collect():
        got[r.conv_id].append(r.rendered)
    assert set(got) == {2, 4, 5, None} and got[2] == ["<|user|>\nhi<|end|>\n<|assistant|>\nyes<|end|>\n"] and len(got[5]) == 2


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30), max_size=12))
def test_plans_fill_sequences_without_gaps(histogram):
    plan = packing.plan_sequences(histogram, 20).tolist()
    content = defaultdict(list)
    for size, n in histogram.items():
        starts = [row for row in plan if row[0] == size]
        for rank in range(n):
            _, first, sequence, each, offset = max((row for row in starts if row[1] <= rank), key=lambda row: row[1])
            content[sequence + (rank - first) // each].append((offset + (rank - first) % each * size, size))
    for places in content.values():
        end = 0
        for offset, size in sorted(places):
            assert offset == end
            end += size
        assert end <= 20
    assert len(content) <= 1.3 * sum(s * n for s, n in histogram.items()) / 20 + 1 or max(histogram) > 6


def test_pieces_hold_the_tokenizers_ids(spark):
    import zlib

    import numpy as np
    from tokenizers import Tokenizer

    texts = [prose(9, 60) + " Don't STOP, it's 12.5! ÉTÉ İ", None, "", "word " * 50]
    definition = packing.tokenizer_definition()
    own = Tokenizer.from_str(definition)
    got = packing.pack_sequences(packing.tokenized_pieces(documents(spark, texts), definition, capacity=32), capacity=32).collect()
    for i, text in enumerate(texts):
        ids = np.array(own.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[k:k + 32].tobytes()) for k in range(0, len(ids), 32)]
        assert sum(r.length for r in pieces) == len(ids)
