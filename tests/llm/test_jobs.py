"""The jobs over whole tables, digests and joined columns included, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import re

import pytest
import sentencepiece

from glyphkit.llm import jobs
from tests.llm.rows import prose, texts
from tests.llm.test_documents import WORD, ordered, plain_near_duplicates

PASSAGE = prose(50, 25)
# All credentials here are made up for the test.
TEXTS = [*texts(), "token=abcdefgh12 é AKIAABCDEFGHIJKLMN", "password: 'hunter2hunter2' " + "0f" * 16, "before " + re.sub("[a-z]", lambda m: m[0].upper(), PASSAGE) + " after"]
PAGES = [(0, "http://m.example.com/en/1", "<p>one<p>two"), (1, "http://a.net/fr/x", "é" * 600), (2, "http://a.com/", "é" * 600), (3, None, None)]
VECTORS = [(i, [math.sin(i * k + 1) for k in range(1, 9)], i % 3) for i in range(60)]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "documents": ([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(TEXTS)],
                      "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": ([(2, PASSAGE), (10, PASSAGE + " and more"), (3, prose(51, 20))], "item_id long, text string"),
        "labels": ([(i, 1, 0) for i in range(5)], "doc_id long, quality int, toxic int"),
        "pages": (PAGES, "page_id long, url string, html string"),
        "embeddings": (VECTORS, "vec_id long, embedding array<float>, label int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_secrets(spark, root):
    rules = {"assign": (r"(?i:(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))", 8),
             "access": (r"(AKIA[A-Z0-9]+)", 16), "hex": (r"([0-9a-f]+)", 32)}
    for r in jobs.document_secrets(spark, root).collect():
        found = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, least)) in enumerate(rules.items())
                       for m in re.finditer(pattern, TEXTS[r.doc_id] or "", re.ASCII) if len(m[1]) >= least)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(rank == k for _, rank, _ in found) for k in range(3))
        assert r.base_sha256 == sha256(",".join(span for *_, span in found))
        assert [s for s in r.spans.split(",") if s.split(":")[0] in rules] == [span for *_, span in found]


def test_contamination(spark, root):
    found = {r.doc_id: r for r in jobs.document_contamination(spark, root).collect()}
    hit = found.pop(len(TEXTS) - 1)
    assert (hit.n_items, hit.items_sha256, hit.contaminated) == (2, sha256("10,2"), True) and hit.n_hit == hit.n_words - 2
    assert len(found) == len(TEXTS) - 1
    assert all((r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (0, 0, sha256(""), False) for r in found.values())


def test_tokens(spark, root):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    want = [(i, len((t or "").encode()), n, n > 4096) for i, t in enumerate(TEXTS) for n in [len(model.encode(t or ""))]]
    found = jobs.document_tokens(spark, root).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    assert ordered(found) == ordered(want) and any(r.over_limit for r in found)


def test_near_duplicates(spark, root):
    rows = spark.read.parquet(os.path.join(root, "documents.parquet")).collect()
    found = jobs.document_near_duplicates(spark, root).select("doc_id", "n_shingles", "component_id", "kept")
    assert ordered(found.collect()) == ordered(plain_near_duplicates(rows, 3, 85))


def test_fingerprints(spark, root):
    found = {r.doc_id: r for r in jobs.document_fingerprints(spark, root).collect()}
    for i, text in enumerate(t or "" for t in TEXTS):
        after, n = TEXTS[(i + 1) % len(TEXTS)] or "", len(text) // 4
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), sha256(text[:len(text) - n] + after[:n]))
    assert found[0].fingerprint == found[1].fingerprint != found[3].fingerprint


def test_mix(spark, root):
    found = jobs.document_mix(spark, root).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r["size"] for r in found} == sizes and all(r.taken <= 3 * r["size"] for r in found)
    assert sum({r.source_size: r.target for r in found}.values()) == pytest.approx(sum(sizes.values()))


def test_quality_keeps_all_without_bad_examples(spark, root):
    found = jobs.document_quality(spark, root).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(TEXTS))) and all(r.kept for r in found)


def test_pages(spark, root):
    verdicts = jobs.page_verdicts(spark, root).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in verdicts] == [
        ("m.example.com", "/en/1", "example.com/en/", "block"), ("a.net", "/fr/x", "net/fr/", "block"), ("a.com", "/", "com/", "allow"), ("", "", None, "allow")]
    stored = jobs.page_archive(spark, root).orderBy("page_id").collect()
    assert [tuple(r) for r in stored] == [
        (i, len((html or "").encode()), hashlib.sha1((html or "").encode()).hexdigest(), "revisit" if i == 1 else "response", 2 if i == 1 else None)
        for i, _, html in PAGES]
    assert [r.text for r in jobs.page_visible_text(spark, root).orderBy("page_id").collect()] == ["one\n\ntwo", "é" * 600, "é" * 600, ""]


def test_neighbours(spark, root):
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(os.path.join(root, "embeddings.parquet")).collect()}
    found = jobs.vector_neighbours(spark, root).orderBy("query_id", "rank").collect()
    want = []
    for q in (0, 50):
        near = sorted((-sum(a * b for a, b in zip(stored[q], v, strict=True)) / math.hypot(*stored[q]) / math.hypot(*v), i) for i, v in stored.items() if i != q)
        want += [(q, k + 1, i, pytest.approx(-s)) for k, (s, i) in enumerate(near[:5])]
    assert [tuple(r) for r in found] == want
