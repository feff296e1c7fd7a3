"""The corpus operators against plain versions, over rows with all oddities. All texts are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rewardledger.llm import (
    decontamination, html_text, mixing, near_duplicates, quality, repeated_passages, sharding, token_ids, token_store, url_filters, warc,
)
from rewardledger.sources.store import new_work_folder

SCHEMA = "doc_id long, text string, source string, place string, n_words string, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_texts() -> list[str]:
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("ta", "ré", "mi", "no", "Su") for b in ("lo", "ven", "k.", "ßa", "dor")]
    base = " ".join(draw.choices(words, k=120))
    near = [" ".join(w if draw.random() > share else "new" for w in base.split(" ")) for share in (0.01, 0.03, 0.05, 0.1)]
    other = [" ".join(draw.choices(words, k=n)) for n in (1, 2, 4, 9, 30, 400)]
    return [base, base, *near, *other, base[:200] + "\n" + other[4] + "\n" + other[4], "a  b\n c \t d  ", " " * 60, " ".join(draw.choices(words, k=20_000))]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Nulls in every column, an empty text, repeated rows and ids, ties, a long text."""
    texts = made_texts()
    out = [(k * 3, t, "ab"[k % 2] if k % 5 else None, "x", None, "s") for k, t in enumerate(texts)]
    return [*out, (7, None, "a", None, None, None), (8, "", "b", None, "1", None), (None, texts[0], "c", None, None, None), (None, None, None, None, None, None),
            out[0], out[0], (6, texts[9], "b", "y", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, n: int) -> frozenset:
    words = WORD.findall((text or "").lower())
    return frozenset(tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset()


def test_near_duplicates_match_all_pairs(docs, none, rows):
    sets = sorted({shingles(r[1], 3) for r in rows} - {frozenset()}, key=sorted)
    group = {s: {s} for s in sets}
    for a, b in itertools.combinations(sets, 2):
        if 100 * len(a & b) >= 85 * len(a | b):
            joined = group[a] | group[b]
            group.update(dict.fromkeys(joined, joined))
    least = lambda s: min(r[0] for r in rows if r[0] is not None and shingles(r[1], 3) in group[s])
    want = Counter((r[0], len(s := shingles(r[1], 3)), least(s) if s else r[0]) for r in rows)
    got = near_duplicates.near_duplicates(docs, words=3, similarity=85)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == want
    assert near_duplicates.near_duplicates(none).count() == 0
    left = near_duplicates.deduplicate(docs, words=3, similarity=85)
    assert left.columns == docs.columns
    assert sum(r.text == rows[0][1] for r in left.collect()) == 1


def test_blocks_of_a_family_find_the_same_groups(docs, monkeypatch):
    key = lambda df: Counter((r.doc_id, r.component_id) for r in df.collect())
    whole = key(near_duplicates.near_duplicates(docs, words=3, similarity=85))
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    assert key(near_duplicates.near_duplicates(docs, words=3, similarity=85)) == whole


def test_repeats_match_plain_search(docs, none, rows):
    texts = [(float("inf") if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    first = {}
    for i, t in texts:
        for k in range(len(t) - 49):
            first[t[k : k + 50]] = min(i, first.get(t[k : k + 50], i))
    want = Counter()
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if first[t[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        want[None if i == float("inf") else i, len(t), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, repeated_passages.remove_repeats(docs).collect())) == want
    assert repeated_passages.remove_repeats(none).count() == 0


def test_token_store_gives_back_every_id(spark, docs, none, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, out = Tokenizer.from_file(path), new_work_folder(spark, "tokens")
    token_store.write_token_store(docs, out, path, 2)
    got = token_store.read_token_store(spark, out).orderBy("start").collect()
    ids = lambda t: plain.encode(t or "", add_special_tokens=False).ids + [2]
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4"))) for r in got) == Counter((r[0], tuple(ids(r[1]))) for r in rows)
    assert [r.start for r in got] == list(itertools.accumulate((r.n_tokens for r in got[:-1]), initial=0))
    known = [r.doc_id for r in got if r.doc_id is not None]
    assert known == sorted(known)
    files = spark.read.parquet(f"{out}/files").collect()
    found = [x for f in files if (x := token_store.read_document(out, f.file, f.width, 3)) is not None]
    assert [list(x) for x in found] == [ids(rows[1][1])]
    empty = new_work_folder(spark, "tokens")
    token_store.write_token_store(none, empty, path, 2)
    assert token_store.read_token_store(spark, empty).count() == 0


def test_shards_are_even_and_gapless(docs, none, rows):
    sized = docs.withColumn("size", F.octet_length(F.coalesce("text", F.lit(""))) + 1)
    got = sharding.shard_documents(sized, 3, F.col("size"), ["doc_id", "text"])
    assert got.columns == ["doc_id", "text", "source", "place", "n_words", "size", "slot", "shard"]
    slots = Counter((r.shard, r.slot) for r in got.collect())
    assert len(slots) == len(rows) and all((s, k - 1) in slots for s, k in slots if k)
    assert sharding.shard_documents(none, 3, F.lit(1), ["doc_id"]).count() == 0
    loads = {p: 1 + p % 7 for p in range(4000)}
    before, after = (sharding.fill_ring(loads, n) for n in (8, 9))
    total = [sum(loads[p] for p in loads if before[p] == s) for s in range(8)]
    assert max(total) <= 1.01 * sum(total) / 8
    assert sum(before[p] != after[p] for p in loads) < 0.35 * len(loads)


def test_mix_reaches_its_targets(spark, docs, none):
    many = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 > 0, "mid").alias("source"), (F.col("id") % 50).alias("size"))
    got = mixing.mix_sources(many, F.col("size"), ["id"])
    for r in got.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
                                       F.first("source_size").alias("size"), F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 25 and r.most <= 2 and r.target <= 2 * r["size"]
    assert abs(got.agg(F.sum(F.col("copies") * F.col("size"))).first()[0] - 1.5 * many.agg(F.sum("size")).first()[0]) <= 75
    odd = mixing.mix_sources(docs, F.length(F.coalesce("text", F.lit(""))), ["doc_id"])
    assert odd.count() == docs.count() and odd.where("copies > 2 OR copies < 0 OR copies IS NULL").isEmpty()
    assert mixing.mix_sources(none, F.lit(1), ["doc_id"]).count() == 0


def test_mix_passes_over_documents_that_are_too_long(spark):
    """Each of 24 sources has one document as long as 250 others, and the short ones alone are enough for its target."""
    docs = spark.range(24 * 1001).select("id", (F.col("id") % 24).cast("string").alias("source"), F.when(F.col("id") < 24, 2500).otherwise(10).alias("size"))
    got = mixing.mix_sources(docs, F.col("size"), ["id"], weights=(1,), total=0.5).groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"))
    assert [r for r in got.collect() if abs(r.taken - r.target) > 5] == []


def test_text_statistics_match_plain_counts(docs, none, rows):
    def plain(text: str | None) -> tuple:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        seen = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if seen[tuple(words[k : k + 5])] > 1 for j in range(5)}
        return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)

    got = quality.text_statistics(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, got.collect())) == Counter((r[0], *plain(r[1])) for r in rows)
    assert quality.judge(none, []).count() == 0


def test_learned_rules_tell_held_out_rows(spark):
    texts = [(k, " ".join(f"w{(k * 31 + j * j) % 997}" + ("***" if k % 4 == 0 else "") for j in range(40))) for k in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    rules = quality.fit_rules(docs, labels)
    assert {r.doc_id for r in quality.judge(docs, rules).where("NOT kept").collect()} == set(range(0, 400, 4))
    assert quality.fit_rules(docs, labels.where("quality = 1")) == []


def test_leaks_are_found_and_clean_documents_left(spark, none):
    words = [f"w{k}" for k in range(3000)]
    items = [(k, " ".join(words[k * 40 : k * 40 + 30]) + ".", f"answer{k} is here") for k in range(20)] + [(98, None, None), (99, "", "")]
    tests = spark.createDataFrame(items, "item_id long, q string, a string")
    clean = " ".join(words[1000:1900])
    texts = [(k, f"{clean} {q.upper()} {a}, {clean}") for k, q, a in items[:20]] + [(50, clean), (51, None), (52, ""), (53, items[3][1]), (54, clean)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    how = {"question": F.col("q"), "answer": F.col("a")}
    found = decontamination.find_leaks(docs, tests, **how)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k in range(20)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, tests, **how).collect()} == {50, 51, 52, 53, 54}
    assert decontamination.find_leaks(none, tests, **how).count() == 0
    assert decontamination.find_leaks(docs, tests.limit(0), **how).count() == 0


def test_archives_give_back_every_payload(spark):
    warc.register(spark)
    page = "<p>é" * 50
    rows = [(3, "http://a/ü\r\nx: y", page), (1, None, page), (1, "http://b", page), (None, "u", page), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "x" * 300_000)]
    pages, out = spark.createDataFrame(rows, "page_id long, url string, html string"), new_work_folder(spark, "warc")
    warc.archive_records(pages).write.format("warc").mode("append").save(out)
    got = spark.read.format("warc").load(out)
    kinds = Counter((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.target_uri) for r in got.collect())
    name = lambda i: None if i is None else f"<urn:record:{i}>"
    again = lambda r: r[2] == page and r[0] != 1
    assert kinds == Counter((name(r[0]), "revisit" if again(r) else "response", name(1) if again(r) else None, len((r[2] or "").encode()), r[1]) for r in rows)
    assert got.where("record_type = 'response'").where(F.sha2("payload", 256) != F.substring_index("payload_digest", ":", -1)).isEmpty()
    assert got.where("record_type = 'revisit'").count() == 2
    assert got.where("record_type = 'response' AND record_id = '<urn:record:7>'").first().payload == b"x" * 300_000
    empty = new_work_folder(spark, "warc")
    warc.archive_records(pages.limit(0)).write.format("warc").mode("append").save(empty)
    assert spark.read.format("warc").load(empty).count() == 0


def test_main_text_without_what_surrounds_it(spark):
    draw = random.Random(1)
    words = lambda n: " ".join("".join(draw.choices("abcdeino", k=draw.randint(2, 8))) for _ in range(n))

    def page(k: int) -> tuple:
        body = [words(5), *(words(draw.randint(10, 60)) for _ in range(draw.randint(1, 6)))]
        around = "".join(f"<li><a href='/x'>{words(1)}</a></li>" for _ in range(5))
        return k, (f"<html><head><title>{body[0]}</title><script>if (a < b) '</p>'</script></head><body><nav><ul>{around}</ul></nav><article><h1>{body[0]}</h1>"
                   + "".join(f"<p>{x} &amp;\n <b>x</b>" for x in body[1:]) + f"</article><aside>{words(9)}</aside><footer>{words(4)}</footer>"), "\n".join([body[0], *(f"{x} & x" for x in body[1:])])

    known = [page(k) for k in range(120)]
    pages = spark.createDataFrame([*((k, h, "old") for k, h, _ in known), (900, None, None), (901, "", ""), (902, "<", "")], "page_id long, html string, text string")
    labeller = html_text.train(pages.where("page_id < 60"))
    got = {r.page_id: r.text for r in html_text.extract_text(pages, labeller).collect()}
    right = sum(got[k] == t for k, _, t in known[60:])
    assert right >= 58 and got[900] == got[901] == ""
    assert html_text.extract_text(pages.limit(0), labeller).count() == 0


def test_archives_grow_and_foreign_ones_can_be_read(spark):
    """The foreign archive is made up: a description, a request without a length, and a chunked answer."""
    warc.register(spark)
    out = new_work_folder(spark, "warc")
    for k in (1, 2):
        pages = spark.createDataFrame([(k, "http://a", f"page {k}")], "page_id long, url string, html string")
        warc.archive_records(pages).write.format("warc").mode("append").save(out)
    assert {bytes(r.payload) for r in spark.read.format("warc").load(out).collect()} == {b"page 1", b"page 2"}
    records = [("warcinfo", "application/warc-fields", b"software: x\r\n"), ("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"),
               ("response", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n0\r\n\r\n")]
    folder = tempfile.mkdtemp(prefix="foreign-")
    with open(f"{folder}/crawl.warc.gz", "wb") as f:
        for kind, content, body in records:
            f.write(gzip.compress(f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: {content}\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"))
    got = {r.record_type: bytes(r.payload) for r in spark.read.format("warc").load(folder).collect()}
    assert got == {"warcinfo": b"software: x\r\n", "request": b"", "response": b"3\r\nabc\r\n0\r\n\r\n"}


def test_optional_tags_may_be_missing():
    body = "<body><article><p>One two.</p><p>Three</p></article><footer>end</footer></body>"
    whole = [(t, [x for x in path if x not in ("html", "body")]) for t, path in html_text.blocks(f"<html><head><title>T</title></head>{body}</html>")]
    assert [t for t, _ in whole] == ["One two.", "Three", "end"]
    bare = body.removeprefix("<body>").removesuffix("</body>")
    for page in (f"<head><title>T</title></head>{body}", f"<html><head><title>T</title>{body}", f"<title>T</title>{bare}", bare, f"<html><head><meta charset=x><title>T</title>{bare}"):
        assert [(t, [x for x in path if x not in ("html", "body")]) for t, path in html_text.blocks(page)] == whole, page


def test_comments_below_long_articles_are_left_out(spark):
    """Five layouts with up to 90 blocks before the comments, whose class names vary."""
    draw = random.Random(3)
    words = lambda n: " ".join("".join(draw.choices("abcdeino", k=draw.randint(2, 8))) for _ in range(n))
    layouts = [("<article>", "</article>", "comments"), ("<main>", "</main>", "comment-list"), ("<div class='content'>", "</div>", "user_comments"),
               ("<div class='post'>", "</div>", "comments-area"), ("<div class='article-body'>", "</div>", "comment")]

    def page(k: int) -> tuple:
        start, end, name = layouts[k % 5] if k >= 100 else layouts[0]
        body = [words(draw.randint(10, 30)) for _ in range(draw.choice([3, 20, 90]))]
        comments = "".join(f"<p>{words(draw.randint(5, 20))}</p>" for _ in range(6))
        return k, f"<body><nav><ul><li>{words(1)}</ul></nav>{start}{''.join(f'<p>{x}' for x in body)}{end}<div class='{name}'>{comments}</div><footer>{words(4)}</footer>", "\n".join(body)

    made = [page(k) for k in range(150)]
    pages = spark.createDataFrame([(k, h) for k, h, _ in made], "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.train(pages.where("page_id < 100"))).collect()}
    assert sum(got[k] == t for k, _, t in made[100:]) >= 45


def test_deep_segments_tell_pages_apart(spark):
    path = "/".join("abcdefghi")
    pages = spark.createDataFrame([(f"http://a.org/{path}/{'bad' if k % 2 else 'good'}/p{k}", k % 2 == 0) for k in range(200)], "url string, good boolean")
    got = url_filters.judge_urls(pages, good=F.col("good"), blocked=[], allowed=[]).collect()
    assert all((r.verdict == "block") == ("/bad/" in r.path) for r in got)
    assert {r.template for r in got} == {"/*" * 9 + "/bad/*", "/*" * 9 + "/good/*"}


def test_urls_by_rule_and_by_template(spark):
    rows = [(k, f"https://Site.example.com/{'bad' if k % 2 else 'good'}/{k}?x=1", k % 2 == 0) for k in range(200)]
    rows += [(300, "http://a.example.net/en/1", None), (301, "http://a.b.net/", None), (302, None, None), (303, "no address", None), (304, "http://xnet/", None), (305, "http://b.net", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, good boolean")
    how = {"good": F.col("good"), "blocked": ["net/"], "allowed": ["example.net/en/"]}
    got = {r.page_id: r for r in url_filters.judge_urls(pages, **how).collect()}
    assert all((got[k].verdict == "block") == (k % 2 == 1) for k in range(200)) and got[1].template == "/bad/*" and got[1].host == "site.example.com"
    assert [(got[k].rule, got[k].verdict) for k in range(300, 306)] == [("example.net/en/", "allow"), ("net/", "block"), *[(None, "allow")] * 4]
    assert url_filters.judge_urls(pages.limit(0), **how).count() == 0


def test_small_section_of_bad_pages_has_its_own_template(spark):
    """Among 40 sections of equal size and 300 pages directly below the host, only one section is bad."""
    rows = [(f"http://a.org/s{k % 40}/p{k}", k % 40 != 7) for k in range(2000)] + [(f"http://a.org/page{k}", k % 50 > 0) for k in range(300)]
    pages = spark.createDataFrame(rows, "url string, good boolean")
    got = url_filters.judge_urls(pages, good=F.col("good"), blocked=[], allowed=[]).collect()
    assert {(r.template, r.verdict) for r in got} == {("/s7/*", "block"), ("/*/*", "allow"), ("/*", "allow")}
    assert all((r.verdict == "block") == r.path.startswith("/s7/") for r in got)


def test_word_encoder_matches_the_tokenizer():
    encoder, draw = token_ids.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), random.Random(2)
    parts = [" ", "  ", "\n", "\t", "\xa0", "\x85", "a", "it's", "B2", "!?", ",", ". ", "é", "漢", "½", " ", "\x1c"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(2000)]
    for text, ids in zip(texts, encoder(pa.array(texts)), strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
