"""Operators on documents against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from glyphkit.llm import near_duplicates as near
from glyphkit.llm.contamination import contamination
from glyphkit.llm.fingerprints import edited, fingerprint, fingerprint_neighbours, likeness
from glyphkit.llm.graphs import components
from glyphkit.llm.mixing import cycled_weights, mix_sources
from glyphkit.llm.secrets import BASE_RULES, RULES, Rule, find_secrets, mask_secrets, trigram_query
from glyphkit.llm.token_counts import counter, token_counts
from tests.llm.rows import documents, prose

WORD = re.compile("[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


class Groups:
    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            i = self.up[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = sorted((self.root(i), self.root(j)))
        self.up[j] = i


def plain_near_duplicates(rows, words: int, percent: int) -> list[tuple]:
    sets = []
    for r in rows:
        w = WORD.findall(lower(r.text))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    groups = Groups(len(rows))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                groups.join(i, j)
    least = defaultdict(lambda: None)
    for i, r in enumerate(rows):
        if r.doc_id is not None and (least[groups.root(i)] is None or r.doc_id < least[groups.root(i)]):
            least[groups.root(i)] = r.doc_id
    names = [least[groups.root(i)] for i in range(len(rows))]
    return [(r.doc_id, len(s), n, r.doc_id is not None and r.doc_id == n) for r, s, n in zip(rows, sets, names, strict=True)]


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 85, 5000), (5, 80, 2)])
def test_near_duplicates(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(near, "BLOCK", block)
    monkeypatch.setattr(near, "GUIDES", 1)
    docs = documents(spark)
    found = near.near_duplicates(docs, words, percent).select("doc_id", "n_shingles", "component_id", "kept")
    assert ordered(found.collect()) == ordered(plain_near_duplicates(docs.collect(), words, percent))


def test_near_duplicates_among_texts_that_share_half_their_words(spark):
    frame, draw = prose(80, 60), random.Random(8)
    values = [f"{frame} {prose(1000 + k, 60)}" for k in range(150)]
    values += [values[k].replace(" " + values[k].split(" ")[-1 - draw.randrange(40)] + " ", " changed ", 1) for k in range(0, 150, 10)]
    docs = documents(spark, values)
    found = near.near_duplicates(docs, 3, 80).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert ordered(found) == ordered(plain_near_duplicates(docs.collect(), 3, 80)) and not all(r.kept for r in found)


def test_only_alike_texts_are_compared_in_full(spark, monkeypatch):
    """Texts with a common frame share bands, but their sketches keep them out of one group."""
    frame, sizes = prose(80, 100), []
    values = [f"{frame} {prose(1000 + k, 100)}" for k in range(400)]
    connected = near._connected
    monkeypatch.setattr(near, "_connected", lambda placed, *rest: sizes.append(placed.count()) or connected(placed, *rest))
    near.near_duplicates(documents(spark, [*values, values[7] + " end"]), 3, 85)
    assert sizes[0] > 200 and sizes[1] < 10


def test_near_duplicates_of_nothing(spark):
    assert near.near_duplicates(documents(spark, [])).count() == 0
    assert [tuple(r)[:4] for r in near.near_duplicates(documents(spark, [None, ""])).orderBy("doc_id").collect()] == \
        [(0, 0, 0, True), (1, 0, 1, True)]


def test_components_of_long_chains_and_stars(spark):
    draw, n = random.Random(3), 300
    name = draw.sample(range(10_000), n)
    pairs = [(i, i + 1) for i in range(150)] + [(200, i) for i in range(201, 260)] + [(280, 280)]
    groups = Groups(n)
    for a, b in pairs:
        groups.join(a, b)
    members = defaultdict(list)
    for i in {i for pair in pairs for i in pair}:
        members[groups.root(i)].append(name[i])
    want = sorted((node, min(group)) for group in members.values() for node in group)
    edges = spark.createDataFrame([(name[a], name[b]) for a, b in pairs], "a long, b long")
    assert sorted(map(tuple, components(edges).collect())) == want


def test_contamination(spark):
    passage, items = prose(50, 25), [(1, prose(50, 25)), (1, prose(50, 25)), (2, "Short item"), (3, None), (4, "..."), (None, prose(51, 12)),
                                     (10, prose(50, 25) + " and more"), (5, "same same same same same same same same same same same")]
    docs = documents(spark, [None, "", passage.upper(), "a " + " ".join(passage.split()[3:13]), " ".join(passage.split()[3:12]),
                             "a short-item, SHORT item", prose(51, 12), "same " * 60, prose(7, 500) + " " + passage + " " + passage, "É É", "é é"])
    windows = defaultdict(set)
    for item, text in items:
        w = ITEM_WORD.findall(lower(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(item)
    want = []
    for r in docs.collect():
        w, hit, ids = ITEM_WORD.findall(lower(r.text)), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    ids |= {str(o) for o in owners if o is not None}
        want.append((r.doc_id, len(w), len(hit), sorted(ids), bool(hit)))
    table = spark.createDataFrame(items, "item_id long, text string")
    assert ordered(contamination(docs, table).drop("text_code").collect()) == ordered(want)
    assert not any(r.contaminated for r in contamination(docs, table.limit(0)).collect())


def test_secrets(spark):
    # All credentials here are made up for the test.
    values = ["password = 'hunter2hunter2' and Token:short", "API_KEY=\"abcdefgh\"apikey=12345678 passwd:x", "AKIAABCDEFGHIJKL AKIASHORT AKIA",
              "token=secret:abcdefghij", "0123456789abcdef" * 2 + "g" + "f" * 31, "é secret := no secret:  éé secret=" + "a" * 9, None, "",
              "password=" * 40, "-----BEGIN RSA PRIVATE KEY----- " + "ghp_" + "A1" * 18, prose(3, 4000) + " token=abcdefgh123", "ſecret=abcdefghij"]
    docs = documents(spark, values)
    patterns = {"assign": (r"(?i:(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))", 2, 8),
                "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
    want = []
    for r in docs.collect():
        found = [(m.start(), rank, kind, m.end()) for rank, (kind, (p, group, least)) in enumerate(patterns.items())
                 for m in re.finditer(p, r.text or "", re.ASCII) if len(m[group]) >= least]
        want.append((r.doc_id, sorted(found)))
    assert ordered((r.doc_id, [tuple(s) for s in r.spans]) for r in find_secrets(docs, BASE_RULES).collect()) == ordered(want)
    masked = {r.doc_id: r for r in mask_secrets(docs).collect()}
    assert masked[0].text == "[assign]' and Token:short" and masked[0].n_chars == len(masked[0].text)
    assert masked[9].text == "[private_key] [hub_token]" and masked[7].text == "" and masked[6].text is None
    assert {s.kind for r in find_secrets(docs).collect() for s in r.spans} >= {"private_key", "hub_token"}
    assert find_secrets(docs.limit(0)).count() == 0


def test_no_text_of_private_keys_is_left(spark):
    # The keys are made up for the test.
    draw = random.Random(7)
    lines = ["".join(draw.choice("ABCXYZabcxyz0189+/") for _ in range(n)) for n in (*[64] * 200, 21)]
    begin, end, fields = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123\n"
    whole, code = "\n".join([begin, *lines, end]), "\\n".join([begin, *lines])
    cases = {
        f"a {whole} b": "a [private_key] b", f"{whole}\n{whole}\nb": "[private_key]\n[private_key]\nb",
        whole.replace("\n", " ") + " b": "[private_key] b", whole.replace("\n", "\r\n") + "\r\nb": "[private_key]\r\nb",
        f'{{"key": "{code}\\n{end}\\n", "b": 1}}': '{"key": "[private_key]\\n", "b": 1}',
        "-" + whole.replace("\n", "\n-") + "\nb": "-[private_key]\nb",
        "\n".join([begin, fields, *lines, end, "b"]): "[private_key]\nb",
        "\n".join([begin, *lines, "", "Thanks", "b"]): "[private_key]\n\nThanks\nb", "\n".join([begin, fields, *lines]): "[private_key]",
        " ".join([begin, *lines]): "[private_key]", f'"{code}", b': '"[private_key]", b', f"{begin}\n{lines[0][:9]}": "[private_key]",
        "\n".join([begin, *lines[:3], whole, "b"]): "[private_key]\n[private_key]\nb",
        f"a line {begin} starts keys\nb": "a line [private_key] starts keys\nb",
    }
    masked = {r.doc_id: r.text for r in mask_secrets(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).collect()}
    assert [masked[k] for k in range(len(cases))] == list(cases.values())


def test_trigram_queries():
    assert trigram_query("abcd|xyz") == [frozenset({"abc", "bcd"}), frozenset({"xyz"})]
    assert trigram_query("ab?c[0-9]+def") == [frozenset({"def"})]
    assert trigram_query("[0-9a-f]{32,}") == [] and trigram_query("(abc)?x") == []
    assert [bool(trigram_query(rule.pattern)) for rule in RULES[:3]] == [True, True, False]


def test_rules_of_ones_own(spark):
    docs = documents(spark, ["call 555-0199", "nothing"])
    found = find_secrets(docs, (Rule("phone", r"\d{3}-\d{4}"),)).orderBy("doc_id").collect()
    assert [tuple(found[0].spans[0]), found[1].spans] == [(5, 0, "phone", 13), []]


def plain_targets(sizes: dict, weights: dict, passes: int) -> dict:
    """Shares by weight; sources over their limit stop there and the rest is shared anew."""
    full, total = {}, sum(sizes.values())
    while True:
        left, open_ = total - sum(full.values()), [s for s in sizes if s not in full]
        shares = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = {s: passes * sizes[s] for s in open_ if shares[s] > passes * sizes[s]}
        if not over:
            return shares | full
        full |= over


def test_source_mix(spark):
    names = [None if k == 0 else f"s{k}" for k in (0, *[1] * 40, *[2] * 300, *[3] * 4, *[4] * 90)]
    rows = [(i, prose(i, 20 + i % 30) if i % 11 else None, name) for i, name in enumerate(names)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, source string")
    mixed = mix_sources(docs, cycled_weights(docs, (5, 2, 1)))
    found = mixed.join(docs.distinct(), "doc_id").collect()
    sizes = defaultdict(int)
    for r in docs.collect():
        sizes[r.source] += len(WORD.findall(r.text or ""))
    order = [*sorted(s for s in sizes if s is not None), None]
    targets = plain_targets(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, 3)
    taken = defaultdict(int)
    for r in found:
        assert r.size == len(WORD.findall(r.text or "")) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source]) and r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)
    again = mix_sources(docs.repartition(5), cycled_weights(docs, (5, 2, 1)))
    assert ordered(again.collect()) == ordered(mixed.collect())
    assert mix_sources(docs.limit(0), cycled_weights(docs, (1,))).count() == 0
    assert [r.taken for r in mix_sources(docs.where("text is null"), cycled_weights(docs, (1,))).collect()] == [0] * 40


def test_fingerprints(spark):
    docs = documents(spark)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    want = []
    for r, after in zip(rows, rows[1:] + rows[:1], strict=True):
        text = r.text or ""
        new = edited(text, after.text or "")
        assert len(new) == len(text) or len(after.text or "") < len(text) // 4
        want.append((r.doc_id, len(text), hashlib.sha256(new.encode()).hexdigest(), fingerprint(text.encode())))
    found = fingerprint_neighbours(docs).collect()
    assert ordered(r[:4] for r in found) == ordered(want)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert fingerprint_neighbours(docs.limit(0)).count() == 0
    alone = fingerprint_neighbours(documents(spark, ["one text only"])).first()
    assert alone.near_next == 1


def test_fingerprints_tell_edits_from_other_texts():
    kept = [likeness(fingerprint(prose(k, 300).encode()), fingerprint(edited(prose(k, 300), prose(k + 1, 300)).encode())) for k in range(20)]
    other = [likeness(fingerprint(prose(k, 300).encode()), fingerprint(prose(k + 1, 300).encode())) for k in range(20)]
    assert min(kept) > max(other)


@pytest.mark.parametrize("file", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_token_counts(spark, tmp_path, monkeypatch, file):
    path, docs = os.path.join(os.environ["TOKENIZER_DIR"], file), documents(spark)
    with open(path, "rb") as model:
        count = counter(os.path.splitext(file)[1], model.read())
    want = ordered((r.doc_id, len((r.text or "").encode()), count([r.text or ""])[0]) for r in docs.collect())
    cache = str(tmp_path / "cache")
    assert ordered(token_counts(docs.limit(5), path, cache).collect()) != want
    assert ordered(token_counts(docs, path, cache).collect()) == want
    stored = spark.read.parquet(cache)
    assert stored.count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert ordered(token_counts(docs, path, cache).collect()) == want and spark.read.parquet(cache).count() == stored.count()
