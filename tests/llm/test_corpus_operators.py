"""Corpus operators against brute force, exact round trips and held-out accuracy, on small invented rows."""

import os
import re
import tempfile
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from carestar.llm.components import connected_components
from carestar.llm.decontamination import benchmark_overlap
from carestar.llm.html_extraction import best_container, container_text, extract_main_text, page_blocks
from carestar.llm.line_dedup import drop_shared_lines
from carestar.llm.near_dedup import near_duplicates, shingle_hashes, similarity_sketch
from carestar.llm.packing import pack_documents, packing_plan
from carestar.llm.quality import judge_quality, train_label_models, train_quality_model
from carestar.llm.substring_dedup import drop_repeated_passages
from carestar.llm.token_counts import PieceCounter, count_tokens
from carestar.llm.url_filters import judge_urls
from carestar.llm.warc import read_archives, write_archives

SCHEMA = "doc_id bigint, text string, n_words string, node int"  # two columns whose names clash with operators' own


def make_docs(spark):
    """Invented texts: copies, near copies, shared passages and lines, and rows with odd values."""
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "naïve", "X|Y"]
    base = [" ".join(rng.choice(vocabulary, 80)) for _ in range(8)]
    texts = [*base, base[0], base[0].upper()]
    for k in range(30):
        words = base[k % 3].split()
        for at in rng.integers(0, 80, k % 5):
            words[at] = f"new{k}-{at}"
        texts.append(" ".join(words))
    texts += [f"{rng.integers(1e9)} own line\n  Shared Footer of many pages \nlast {i}" for i in range(5)]
    texts += [None, "", " \n\t", "one", "a b " * 60, "Zed " * 30, "\n\n", "w1 " * 3000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return rows, spark.createDataFrame([*rows, (None, base[0], None, None)], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return make_docs(spark)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (102, 102), (None, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_sketches_estimate_similarity():
    a = [b"%d" % i for i in range(1000)]
    x, y = similarity_sketch(shingle_hashes(a, 5)), similarity_sketch(shingle_hashes(a[150:], 5))
    assert abs((x == y).mean() - 0.85) < 0.12
    assert (similarity_sketch(shingle_hashes([b"x"], 5)) != 0).all()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(docs, percent):
    rows, frame = docs
    sets = {}
    for i, text, *_ in rows:
        w = words_of(lowered(text))
        sets[i] = set(zip(*(w[k:] for k in range(5)))) if len(w) > 4 else {tuple(w)} - {()}
    root = {i: i for i in sets}
    for _ in sets:
        for i, x in sets.items():
            for j, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: r for r in near_duplicates(frame, percent=percent).collect()}
    assert got.pop(None).kept
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), root[i], root[i] == i) for i, s in sets.items()
    }


def test_shared_lines_go_except_from_the_last_document(docs):
    rows, frame = docs
    key = lambda line: lowered(line.strip(" \t\n\x0b\x0c\r"))
    held = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    drop = lambda i, line: len(key(line)) >= 20 and len(held[key(line)]) >= 3 and max(held[key(line)]) != i
    want = {i: "\n".join(x for x in (t or "").split("\n") if not drop(i, x)) for i, t, *_ in rows}
    out = drop_shared_lines(frame)
    assert {r.doc_id: r.text for r in out.where("doc_id is not null").collect()} == want
    assert out.agg(F.sum("n_dropped")).first()[0] > 4


def test_repeated_passages_go_except_the_first(docs):
    rows, frame = docs
    seen, want = set(), {}
    for i, text, *_ in rows:
        w = words_of(text)
        gone = set()
        for k in range(len(w) - 19):
            gone |= set(range(k, k + 20)) if tuple(w[k : k + 20]) in seen else set()
            seen.add(tuple(w[k : k + 20]))
        want[i] = " ".join(x for k, x in enumerate(w) if k not in gone)
    got = {r.doc_id: r.text for r in drop_repeated_passages(frame).collect()}
    got.pop(None)
    assert got == want
    twice = drop_repeated_passages(frame.union(frame)).where("doc_id is not null").collect()
    assert sorted((r.doc_id, r.text) for r in twice) == sorted([*want.items()] * 2)


def test_benchmark_overlap_equals_a_plain_scan(spark, docs):
    rows, frame = docs
    items = [("a", " ".join(rows[1][1].split()[5:30])), ("b", "ONE!"), ("c", None), ("d", "?"), ("a", "one")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        for k in range(max(len(w) - 12, min(len(w), 1))):
            windows[tuple(w[k : k + 13])].add(item)
    want = {}
    for i, text, *_ in rows:
        w, hit, found = split(text), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= names
        want[i] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    got = benchmark_overlap(frame, spark.createDataFrame(items, "item_id string, text string")).where("doc_id is not null")
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()} == want
    assert any(x[3] for x in want.values())


def test_urls_follow_rules_then_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://a.bad.org/x?q=1", None),
        (2, "https://Mirror.net/y#z", link.format("http://a.bad.org/x")),
        (3, "http://mirror.net/free", '<meta http-equiv="refresh" content="0; url=/y">'),
        (4, "http://bad.org/ok/1", ""),
        (5, "no scheme", None),
        (6, None, None),
        (7, "http://notbad.org/", None),
        (8, "http://crawl.net/", None),
    ]
    rules = [("bad.org", "/", "block"), ("bad.org", "/ok/", "allow")]
    redirects = spark.createDataFrame([("http://crawl.net/", "http://mirror.net/y")], "source string, target string")
    out = judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), rules, redirects)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out.collect()}
    assert got == {
        1: ("a.bad.org", "/x", "bad.org/", "block"),
        2: ("mirror.net", "/y", None, "block"),
        3: ("mirror.net", "/free", None, "block"),
        4: ("bad.org", "/ok/1", "bad.org/ok/", "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("notbad.org", "/", None, "allow"),
        8: ("crawl.net", "/", None, "block"),
    }


def test_main_text_leaves_the_frame_of_the_page_out(spark):
    page = (
        '<html><body><nav>Menu</nav><header>Site</header><div class="cookie-notice">Cookies</div><div class="post-{0}">'
        "<h1>Title {0}</h1><p>First &amp; <b>bold</b>\n words<br>here, long enough to count.</p><p>Second one.</div>"
        '<aside>More</aside><form>Name</form><div id="comments"><p>Nice, but this comment is long, very long, longer'
        " than the article itself, so length alone would choose it.</p></div><footer>End</footer><script>x<y</script></body>"
    )
    rows = [(i, f"http://h.org/{i}", page.format(i)) for i in range(3)] + [(7, None, None), (8, "http://h.org/", "<p>")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    text = "Title {}\n\nFirst & bold words here, long enough to count.\n\nSecond one."
    assert got == {i: text.format(i) for i in range(3)} | {7: "", 8: ""}


def main_text(page):
    blocks = page_blocks(page)
    return container_text(blocks, best_container(blocks))


def test_main_text_holds_every_part_of_the_article(spark):
    long, short = "Many words of the story. " * 12, "Fewer words of it. " * 10
    pages = {
        f"<article><h1>Title</h1><p>Lead</p><div class=body><p>{long}</div></article><p>Other": ["Title", "Lead", long],
        f"<div id=page><div class=first><p>{long}</div><div class=second><p>{short}</div></div>": [long, short],
        f"<div id=page><h1>Title</h1><div class=text><p>{long * 3}</div></div>": ["Title", long * 3],
    }
    for page, want in pages.items():
        assert main_text(page) == "\n\n".join(x.strip() for x in want)
    # Most pages of the host have one section; the page with two keeps both.
    one, two = f"<div class=first><p>{long}</div>", f"<div class=first><p>{long}</div><div class=second><p>{short}</div>"
    rows = [(i, "http://h.org/", page) for i, page in enumerate([one, one, one, two])]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).where("page_id = 3").first()
    assert got.text == f"{long.strip()}\n\n{short.strip()}"


@pytest.mark.parametrize("wrapper", ["class='site has-sidebar'", "id=page class='no-comments'", "class='sidebar-left'"])
def test_main_text_is_found_in_wrappers_named_after_asides(wrapper):
    text = "Many words of the story. " * 4
    aside = f"<div class=sidebar>Side</div><div id=comments><article class=comment-body>{text * 3}</article></div>"
    for inner in (f"<article><p>{text}</article>", f"<h2>Title</h2><p>{text}", f"<main><p>{text}</main>"):
        got = main_text(f"<body><p>Hello</p><div {wrapper}>{inner}{aside}</div>")
        assert text.strip() in got and "Side" not in got and got.count(text.strip()) == 1, inner
    assert main_text(f"<body><div {wrapper}><p>{text}</div>") == text.strip()


def test_parts_of_an_article_stay_whatever_their_names():
    text = "Many words of the story. " * 9
    assert main_text(f'<article><div class="entry-header"><h1>Title</h1></div><p>{text}</article>').startswith("Title\n\n")
    assert main_text(f'<article class="post"><div class="social-studies"><p>{text}</div></article>') == text.strip()
    assert "1.20 EUR" in main_text(f'<article><p>{text}</p><p class="share-price">1.20 EUR</p></article>')
    assert main_text(f'<article><p>{text}</p><div class="post-comments">Nice</div><div class="social-links">Like</div></article>') == text.strip()


@pytest.mark.parametrize("broken", ["<a " * 300_000, "<div>x" * 60_000, "<script " * 100_000, "</ " * 300_000, "</p><div class=ad>y" * 50_000])
def test_broken_markup_takes_linear_time(broken):
    began = time.process_time()
    page_blocks(broken)
    assert time.process_time() - began < 10


def test_a_page_with_two_texts_keeps_both(spark):
    rows = [(1, "u", "only here"), (1, "u", "shared"), (2, "u", "shared"), (10**15, "u", "far away")]
    folder = os.path.join(tempfile.mkdtemp(prefix="archives-"), "out")
    write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    got = sorted((r.page_id, r.refers_to or 0, bytes(r.payload or b"")) for r in read_archives(spark, folder).collect())
    assert got == [(1, 0, b"only here"), (1, 2, b""), (2, 0, b"shared"), (10**15, 0, b"far away")]


def test_archives_give_back_every_page(spark):
    rows = [(i, f"http://h.org/{i}", "same" if i % 3 == 0 else f"page {i} é\r\n\r\n" * i) for i in range(1, 40)]
    rows += [(50, None, None), (51, "http://h.org/a b", ""), (None, "http://h.org/n", "same")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folders = [os.path.join(tempfile.mkdtemp(prefix="archives-"), "out") for _ in range(2)]
    manifest = write_archives(pages, folders[0], shard_bytes=5000, file_bytes=2000)
    write_archives(pages.repartition(5), folders[1], shard_bytes=5000, file_bytes=2000)
    names = [r.file for r in manifest.collect()]
    assert len(names) > 2
    for name in names:  # the same input gives the same bytes
        assert len({open(os.path.join(f, name), "rb").read() for f in folders}) == 1
    got = {r.page_id: r for r in read_archives(spark, folders[0]).collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        original = None if i is None else {"same": 39, "": 51}.get(html or "", i)
        r = got[i]
        assert r.payload_bytes == len((html or "").encode())
        if original in (i, None):
            assert (r.record_type, r.refers_to, r.payload.decode()) == ("response", None, html or "")
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", original, None)


def test_piece_counts_equal_the_unigram_tokenizer(spark):
    rng = np.random.default_rng(3)
    pieces = sorted({"".join(rng.choice(list("▁abc"), rng.integers(1, 5))) for _ in range(60)} - {"c"})
    vocabulary = [("<unk>", 0.0)] + [(p, -float(rng.integers(1, 6))) for p in pieces]  # many ties
    exact = Tokenizer(models.Unigram(vocabulary, 0, False))
    counter = PieceCounter(vocabulary)
    for _ in range(500):
        word = "▁" + "".join(rng.choice(list("abcé"), rng.integers(1, 15)))
        assert counter.count(word) == len(exact.encode(word).ids), word
    frame = spark.createDataFrame([(1, "ab ab\nc"), (2, None), (None, " ")], "doc_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(frame, vocabulary).collect()}
    assert got == {1: (3, 2 * counter.count("▁ab") + counter.count("▁c")), 2: (0, 0), None: (0, 0)}


def test_packed_pieces_hold_the_tokenizer_s_ids_without_gaps(docs):
    rows, frame = docs
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    marked = [(900, "a <|endoftext|> b<|endoftext|>", None, 0)]
    got = pack_documents(frame.union(frame.sparkSession.createDataFrame(marked, frame.schema)), path, length=256).collect()
    for i, text, *_ in rows + marked:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in mine] == np.cumsum([0] + [r.length for r in mine])[:-1].tolist()
        assert sum(r.length for r in mine) == len(ids) and all(r.length == 256 for r in mine[1:])
        assert [r.ids_crc32 for r in mine] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in mine]
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_plan_places_every_piece_once():
    rng = np.random.default_rng(1)
    for _ in range(30):
        counts = Counter(rng.integers(1, 65, rng.integers(0, 300)).tolist())
        used, room = Counter(), Counter()
        for n, first, pieces, sequence, offset, each in packing_plan(dict(counts), 64):
            assert first == used[n]
            used[n] += pieces
            for k in range(pieces):
                room[sequence + k // each] += n
        assert used == counts and max(room.values(), default=0) <= 64
        assert len(room) <= sum(n * c for n, c in counts.items()) // 64 * 1.1 + 2


def test_quality_model_tells_held_out_documents_apart(spark):
    rng = np.random.default_rng(2)
    syllables = ["ka", "ro", "mi", "tes", "lu", "van"]
    word = lambda: "".join(rng.choice(syllables, 2))
    good = [" ".join(word() for _ in range(60)) for _ in range(150)]
    bad = [" ".join(word() + "%%$" for _ in range(60)) for _ in range(150)]  # invented junk
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id bigint, text string")
    labels = docs.where("doc_id % 3 > 0").select("doc_id", F.expr("int(doc_id < 150)").alias("quality"))
    model = train_quality_model(docs, labels)
    held = judge_quality(docs.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([r.kept == (r.doc_id < 150) for r in held]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, "a b c d e f " * 9), (3, "x\nx\n \n \nx")], "doc_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in judge_quality(odd, None).collect()}
    assert got == {1: (0, 0, 0, True), 2: (54, 0, 54, True), 3: (3, 2, 0, True)}
    assert train_quality_model(docs, labels.where("quality = 1")) is None


def test_toxic_documents_of_good_quality_go(spark):
    rng = np.random.default_rng(4)
    syllables = ["ka", "ro", "mi", "tes", "lu", "van"]
    rows = []
    for i in range(600):
        words = ["".join(rng.choice(syllables, 2)) for _ in range(80)]
        if i % 4 == 0:
            words[10:60:20] = rng.choice(["zorp", "quibz", "fnord"], 3)  # invented insults
        rows.append((i, " ".join(words), int(i % 7 > 0), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int")
    quality, toxicity = train_label_models(docs, docs.where("doc_id % 3 > 0"))
    assert quality is not None
    held = judge_quality(docs.where("doc_id % 3 = 0"), None, toxicity=toxicity).collect()
    assert np.mean([not r.kept for r in held if r.doc_id % 4 == 0]) > 0.9
    assert np.mean([r.kept for r in held if r.doc_id % 4]) > 0.95
    both = judge_quality(docs.where("doc_id % 3 = 0"), quality, threshold=0, toxicity=toxicity).collect()
    assert {r.doc_id: r.kept for r in both} == {r.doc_id: r.kept for r in held}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = os.path.join(tempfile.mkdtemp(prefix="archives-"), "out")
    write_archives(pages, folder)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    for out in (
        near_duplicates(none),
        drop_shared_lines(none),
        drop_repeated_passages(none),
        benchmark_overlap(none, benchmark),
        judge_quality(none, None),
        count_tokens(none, [("a", -1.0)]),
        pack_documents(none, path),
        judge_urls(pages, []),
        extract_main_text(pages),
    ):
        assert out.count() == 0


def test_an_outlying_id_leaves_shards_even(spark):
    rows = [(i, f"http://h.org/{i}", f"page {i}" * 50) for i in range(400)] + [(1 << 60, None, "far"), (None, None, "x"), (None, None, "y")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = os.path.join(tempfile.mkdtemp(prefix="archives-"), "out")
    files = write_archives(pages, folder, shard_bytes=40_000).collect()
    assert len(files) >= 8 and max(r.n_records for r in files) < 60
    assert sum(r.n_records for r in files) == len(rows) == read_archives(spark, folder).count()
