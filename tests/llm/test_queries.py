"""What the corpus queries report, against plain Python over small odd tables, and the pipeline on a made-up corpus."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

import corpus_pipeline
from quire.llm import queries
from quire.llm.lines import without_shared_lines
from quire.session import stage_table
from tests.llm.samples import prose

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANKS = " \t\n\x0b\f\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()}


def test_shared_lines_report(spark, odd_dir, texts):
    key = lambda line: line.strip(BLANKS).translate(LOW)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    want = set()
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        want.add((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert {(r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.shared_lines(spark, odd_dir).collect()} == want


def test_secrets_report(spark, odd_dir, texts):
    assigned = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    want = set()
    for i, text in texts.items():
        found = {"assign": [m.span() for m in assigned.finditer(text) if len(m[1]) >= 6],
                 "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]}
        spans = sorted((start, rank, kind, end) for rank, kind in enumerate(found) for start, end in found[kind])
        want.add((i, *map(len, found.values()), sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans))))
    assert any(sum(r[1:4]) for r in want)
    assert {(r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in queries.found_secrets(spark, odd_dir).collect()} == want


def test_contamination_report(spark, odd_dir, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: word.findall((text or "").translate(LOW))
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect():
        words = split(r.text)
        for i in range(max(len(words) - 12, 1) if words else 0):
            windows[tuple(words[i:i + 13])].add(r.item_id)
    want = set()
    for i, text in texts.items():
        words, hit, items = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                found = windows.get(tuple(words[at:at + size]))
                if found:
                    hit.update(range(at, at + size))
                    items |= found
        want.add((i, len(words), len(hit), len(items), sha(",".join(sorted(map(str, items)))), len(hit) > 0 and 20 * len(hit) >= len(words)))
    assert any(r[-1] for r in want)
    assert {(r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in queries.contaminated_documents(spark, odd_dir).collect()} == want


def test_lines_of_documents_with_text_ids(spark):
    line = "a line that three documents share"
    df = spark.createDataFrame([("a", line), ("b", line), ("c", f"{line}\nown"), (None, line), (None, None)], "doc_id string, text string")
    assert sorted((r.doc_id or "", r.text) for r in without_shared_lines(df).collect()) == [("", ""), ("", ""), ("a", ""), ("b", ""), ("c", f"{line}\nown")]


def test_every_stage_of_the_pipeline_takes_effect(spark, tmp_path):
    # All texts are made up for the test.
    passage, shared = prose(50, 60), "all of these documents carry this line"
    clean = {i: prose(i, 80) for i in range(1, 21)}
    kinds = {30: clean[1], 31: clean[2] + " end", 32: passage, 33: "?!", 34: None, 35: "", 36: "世界人民" * 30, 37: shared, 38: clean[3] + "\n" + shared, 39: prose(60, 80) + "\n" + shared}
    rows = [(i, text, "xx", "web", len(text or "")) for i, text in {**clean, **kinds}.items()]
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = spark.createDataFrame([r[:2] + (None if r[0] in (33, 34, 35, 36) else r[2],) + r[3:] for r in rows], columns)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", passage), ("none", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left.append(stage_table(stage(spark, left[-1], str(tmp_path)), "documents"))
        assert left[-1].columns == docs.columns
    ids = [{r.doc_id for r in df.select("doc_id").collect()} for df in left]
    assert ids[0] - ids[1] == {33, 34, 35, 36}
    assert ids[1] == ids[2] and left[2].where("text like '%carry this line'").count() == 1
    gone = ids[2] - ids[3]
    assert len(gone & {1, 30}) == len(gone & {2, 31}) == len(gone & {3, 38}) == 1 and len(gone) == 3
    assert ids[3] - ids[4] == {32}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == ids[4]
    assert all(r.length <= 4096 for r in packed)


def test_the_pipeline_takes_an_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
