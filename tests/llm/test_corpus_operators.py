"""Corpus operators against brute force, exact round trips and held-out texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import xxhash

from larder.llm import contamination, language, main_text, mixture, near_duplicates, quality, repeated_lines, token_files, warc
from larder.llm.exact_duplicates import exact_duplicates
from larder.llm.near_duplicates import flips, shared_variants

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, mark string, component_id string, ids int"
WORD = re.compile("[^\x20\x09-\x0d]+")


def _text(rng, lines):
    return "\n".join(" ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(rng.randint(3, 9))) for _ in range(lines))


def _documents():
    """Copies, near copies, nulls, white space, repeated rows and one long text."""
    rng = random.Random(3)
    base = [_text(rng, rng.randint(1, 30)) for _ in range(40)]
    texts = [*base, *base[:9], None, "", " \t\n", None, "a", "a b c", "\n\n\n\n", "\n\n\n\n", _text(rng, 3000)]
    texts += [base[0].replace("\n", "  "), base[1] + " x", base[2] + "\n" + base[3], "word " * 20_000, "no" * 50_000]
    docs = [(i * 7 % 101, t) for i, t in enumerate(texts)]
    return [*docs, docs[5], docs[5], (None, base[7]), (None, "only here without an id")]


@pytest.fixture(scope="module")
def documents(spark):
    # The further columns have names that the operators use themselves.
    rows = [(i, t, None, None if (i or 0) % 5 == 0 else f"s{(i or 0) % 5}", None, "r", "m", "c", 1) for i, t in _documents()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def _fingerprint(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_equal_all_pairs(documents, nothing):
    docs = _documents()
    prints = np.array([_fingerprint(t) for _, t in docs], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    root = np.arange(len(docs))
    for _ in docs:
        root = np.array([root[row].min() for row in near])
    smallest = {r: min((d for (d, _), x in zip(docs, root) if x == r and d is not None), default=None) for r in set(root)}
    want = sorted(((d, f"{int(p):016x}", smallest[r]) for (d, _), p, r in zip(docs, prints, root)), key=str)
    assert sorted(map(tuple, near_duplicates.near_duplicates(documents).collect()), key=str) == want
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_shared_variants_are_the_same_in_small_parts():
    rng = np.random.default_rng(1)
    start = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = np.unique(np.concatenate([start, *[start ^ np.uint64(m) for m in rng.choice(flips(64, 2), 6)]]))
    none = np.zeros(len(prints), np.int64)
    for most in (1 << 22, 5000):
        links = {tuple(sorted(p)) for a, b in shared_variants(prints, none, 64, 2, most) for p in zip(a, b)}
        root = near_duplicates.forest(*np.array(sorted(links)).T, len(prints))
        near = np.bitwise_count(prints[:, None] ^ prints) <= 4
        assert all(near[a, b] for a, b in links) and (root[near.nonzero()[0]] == root[near.nonzero()[1]]).all()


def test_exact_duplicates_equal_grouping_by_text(documents, nothing):
    docs = [(d, re.sub("[\x20\x09-\x0d]+", " ", t or "")) for d, t in _documents()]
    groups = {}
    for d, t in docs:
        groups.setdefault(t, []).append(d)
    want, seen = [], set()
    for d, t in docs:
        keep = min((x for x in groups[t] if x is not None), default=None)
        first = d == keep and t not in seen  # one of repeated rows stays
        if first:
            seen.add(t)
        want.append((d, keep, len(groups[t]), first, hashlib.sha256(t.encode()).hexdigest()))
    assert sorted(map(tuple, exact_duplicates(documents).collect()), key=str) == sorted(want, key=str)
    assert exact_duplicates(nothing).count() == 0


def test_archives_round_trip(spark, tmp_path):
    tricky = "<p>WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\né</p>\r\n\r\n"
    pages = [(4, "http://a.example/1", tricky), (2, "http://a.example/ 2\r\nX: y", tricky), (9, None, None), (7, "u", ""), (8, "v", "x" * 100_000)]
    frame = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, digest string")
    warc.write_archives(frame, str(tmp_path / "w"))
    read = warc.read_archives(spark, str(tmp_path / "w"))
    assert {r["page_id"]: r["html"] for r in read.where("record_type = 'response'").collect()} == {"2": tricky, "7": "", "8": "x" * 100_000}
    found = {int(r["page_id"]): r for r in warc.resolve_revisits(read).collect()}
    assert {k: r["refers_to"] for k, r in found.items()} == {2: None, 4: "2", 7: None, 9: "7", 8: None}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert found[page_id]["payload_bytes"] == len(payload)
        assert found[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_one_of_repeated_pages_is_the_response(spark, tmp_path):
    frame = spark.createDataFrame([(1, "u", "same")] * 3 + [(None, "u", "same"), (5, "v", "other")], "page_id long, url string, html string")
    warc.write_archives(frame, str(tmp_path / "w"))
    found = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "w"), payloads=False)).collect()
    kinds = sorted((str(r["page_id"]), r["record_type"], r["refers_to"]) for r in found if r["record_type"] == "response")
    assert kinds == [("1", "response", None), ("5", "response", None)] and [r["refers_to"] for r in found].count("1") == 3
    warc.write_archives(frame.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_archives_of_large_pages_are_small_and_read_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 1 << 20)
    monkeypatch.setattr(warc, "BATCH_BYTES", 1 << 18)
    frame = spark.range(40).selectExpr("id page_id", "'u' url", "repeat(cast(id as string), 100000) html").coalesce(1)
    warc.write_archives(frame, str(tmp_path / "w"))
    assert len(list((tmp_path / "w").glob("part-*"))) >= 5
    read = warc.read_archives(spark, str(tmp_path / "w"))
    assert sorted((int(r[0]), r[1]) for r in read.selectExpr("page_id", "length(html)").collect()) == [(i, 100_000 * len(str(i))) for i in range(40)]


@pytest.mark.parametrize("special_as_text", [False, True])
def test_token_files_equal_whole_text_encoding(spark, documents, nothing, special_as_text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = special_as_text
    odd = ["J̌A J̌ T̈ x", "don't, WON'T 'S s' 12,5 <|endoftext|>", "A<|endoftext|>b <|ENDOFTEXT|>", "<|ENDOFTEXT|>", "\x1ca\x85b c", "ÀÉ… “quoted,” end."]
    extra = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    found = token_files.store_tokens(documents.select("doc_id", "text").unionByName(extra), special_as_text=special_as_text).orderBy("start").collect()
    ids = {(d, t): [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for d, t in [*_documents(), *[(1000 + i, t) for i, t in enumerate(odd)]]}
    crc = {(d, zlib.crc32(np.array(i, "<u4").tobytes())): len(i) for (d, _), i in ids.items()}
    start = 0
    for row in found:
        assert row["start"] == start and crc[row["doc_id"], row["ids_crc32"]] == row["n_tokens"]
        start += row["n_tokens"]
    order = [-1 if r["doc_id"] is None else r["doc_id"] for r in found]
    assert order == sorted(order) and len(order) == len(_documents()) + len(odd)
    assert token_files.store_tokens(nothing).count() == 0


def test_words_are_encoded_as_in_whole_texts():
    import pyarrow as pa

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    # Letters within and beyond Latin-1, a combining mark, marks and white space.
    signs = "abzéßÿE'’sт1 ..,,!\"#()́İ \u0085\x1c\t\nſKÅ<|>"
    rng = random.Random(5)
    texts = ["", " ", *("".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(3000))]
    ids, counts = encoder.encode(pa.array(texts, pa.large_string()), 1)
    want = [[*e.ids, 1] for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [*map(len, want)] and ids.tolist() == sum(want, [])


def test_mixture_meets_its_targets(documents, nothing):
    rows = mixture.mixture_sizes(documents).collect()
    assert sorted((r["doc_id"] or -1, r["size"]) for r in rows) == sorted((d or -1, len(WORD.findall(t or ""))) for d, t in _documents())
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    taken = {}
    for r in rows:
        key = (r["source_size"], r["target"])
        taken[key] = taken.get(key, 0) + r["taken"]
    assert all(abs(n - target) <= 1 for (_, target), n in taken.items())
    assert sum(t for _, t in taken) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    again = mixture.mixture_sizes(documents.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    mixed = mixture.mixed_documents(documents).collect()
    assert sum(len(WORD.findall(r["text"])) for r in mixed) == sum(r["taken"] for r in rows)
    assert mixture.mixture_sizes(nothing).count() == 0 and mixture.mixed_documents(nothing).count() == 0


def test_small_sources_give_their_share(spark):
    rows = [(i, " ".join(["word"] * 20), f"s{i % 3}") for i in range(9)]
    found = mixture.mixture_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = {t: sum(r["taken"] for r in found if r["target"] == t) for t in {r["target"] for r in found}}
    assert taken == {120.0: 120, 100.0: 100, 50.0: 50}


def test_permutation_and_targets():
    for n in (1, 2, 3, 1000, 4097):
        index = np.arange(n)
        assert sorted(mixture.permuted(index, np.full(n, n), np.full(n, -5))) == index.tolist()
    assert mixture.source_targets([100, 100, 0, 1000]) == [200.0, 200.0, 0.0, 1400.0]
    counts = mixture.shard_counts([50, 7, 0], 10, 0)
    assert counts.sum(axis=0).tolist() == [50, 7, 0] and counts.sum(axis=1).tolist() == [10] * 5 + [7]


def _line_pieces(line):
    """A line as (white space before, text) pieces; long lines of the texts above have no sentence ends."""
    found = re.findall(r"(\s*)(\S+)", line)
    if len(found) <= 25:
        return [("", line)]
    runs = ["".join(map("".join, found[i : i + 12])) for i in range(0, len(found), 12)]
    runs[-1] += line[len(line.rstrip()) :]
    return [("", runs[0]), *((r[: len(r) - len(r.lstrip())], r.lstrip()) for r in runs[1:])]


def test_repeated_lines_equal_a_scan_in_order(documents, nothing):
    seen, want = set(), {}
    for d, text in sorted({(200 if d is None else d, t or "") for d, t in _documents()}):
        pieces, covered = [(n, *p) for n, line in enumerate(text.split("\n")) for p in _line_pieces(line)], set()
        for i in range(max(1, len(pieces) - 2)):
            window = tuple(p[2] for p in pieces[i : i + 3])
            if "".join(window).strip():
                covered |= {*range(i, i + len(window))} if window in seen else set()
                seen.add(window)
        lines = {}
        for i, (n, space, piece) in enumerate(pieces):
            if i not in covered:
                lines[n] = lines[n] + space + piece if n in lines else piece
        n_lines = text.count("\n") + 1
        want.setdefault(d, []).append(("\n".join(lines.values()), n_lines, n_lines - len(lines)))
    found = repeated_lines.remove_repeated_lines(documents).collect()
    assert len(found) == len(_documents()) and any(r["removed_lines"] for r in found)
    for r in found:
        if r["doc_id"] is not None:
            assert (r["text"], r["n_lines"], r["removed_lines"]) in want[r["doc_id"]]
    assert repeated_lines.remove_repeated_lines(nothing).count() == 0


def test_short_and_partial_passages_are_removed(spark):
    rng = random.Random(8)
    one, two = (" ".join(_text(rng, 1).capitalize() + "." for _ in range(6)) for _ in range(2))
    plain = " ".join(_text(rng, 12).split())
    texts = [f"{one}\n{two}", f"{one}\n{two}", f"  New start.\n{one}\nnew end", f"First of all. {two} At last it ends.\n\nx", plain, f"a\n{plain}\nb"]
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in repeated_lines.remove_repeated_lines(frame).collect()}
    assert found == {0: texts[0], 1: "", 2: "  New start.\nnew end", 3: "First of all. At last it ends.\n\nx", 4: plain, 5: "a\nb"}


def test_contained_items_equal_all_pairs(spark, documents, nothing):
    rng = random.Random(5)
    items = [(i, _text(rng, n)) for i, n in enumerate((2, 2, 4, 9, 20))] + [(8, None), (9, "too few words"), (10, "..."), (11, "one two three four five six")]
    long = _text(rng, 900).split("\n")
    docs = [(i, "\n".join([*long[:450], items[i][1].upper().replace(" ", ", "), *long[450:]])) for i in range(5)]
    docs += [(7, items[2][1][: len(items[2][1]) // 2]), (8, items[0][1]), (9, None), (10, "So: TOO few, words!"), (11, "too few of these words"), (12, "zero one two three four five six seven")]
    frame = spark.createDataFrame([*docs, docs[0]], "doc_id long, text string").unionByName(documents.select("doc_id", "text"))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.contaminated_documents(frame, table).collect()
    want = set()
    for d, text in [*docs, *_documents()]:
        for i, item in items:
            n = min(5, len(contamination.words(item or "")))
            has, sought = (contamination.shingles(x or "", n) if n else set() for x in (text, item))
            if sought and len(sought & has) >= 0.8 * len(sought):
                want.add((d, i))
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == sorted(want) and len(want) >= 6
    assert contamination.contaminated_documents(nothing, table).count() == 0
    assert contamination.contaminated_documents(frame, table.limit(0)).count() == 0


def test_many_items_make_few_suspects(spark, monkeypatch):
    rng = random.Random(8)
    items = spark.createDataFrame([(i, _text(rng, 3)) for i in range(10_000)], "item_id long, text string")
    copied = items.where("item_id < 3").collect()
    docs = spark.createDataFrame([(i, _text(rng, 150)) for i in range(200)] + [(1000 + r[0], r[1]) for r in copied], "doc_id long, text string")
    found = contamination.suspects(docs, contamination.item_keys(items, 5))
    assert 3 <= found.count() < 20
    # The same pairs come from several scans.
    monkeypatch.setattr(contamination, "FILTER_BITS", range(20, 25))
    pairs = contamination.contaminated_documents(docs, items)
    assert sorted((r["doc_id"], r["item_id"]) for r in pairs.collect()) == [(1000, 0), (1001, 1), (1002, 2)]


def test_language_of_held_out_texts(spark, nothing):
    rng = random.Random(2)
    parts = {"xx": ["ta", "ko", "ri", "mu"], "yy": ["sch", "örn", "elt", "ung"]}
    rows = [(i, " ".join("".join(rng.choices(parts[x], k=3)) for _ in range(60)), x) for i in range(120) for x in [("xx", "yy")[i % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "12 + 3 = ?", None), (902, "takori " * 9000, None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.identify_languages(docs, docs.where("doc_id < 80")).collect()}
    assert all(found[i]["lang_pred"] == x for i, _, x in rows) and found[902]["lang_pred"] == "xx"
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und" and all(0 <= r["score"] <= 1 for r in found.values())
    assert language.identify_languages(nothing, nothing).count() == 0


def test_quality_of_held_out_texts(spark, documents, nothing):
    rng = random.Random(4)
    rows = [(i, _text(rng, 8) if i % 3 else "\n".join(x.upper().replace(" ", "!! ") for x in _text(rng, 8).split("\n")), int(i % 3 > 0)) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = {r["doc_id"]: r for r in quality.score_quality(docs, docs, docs.where("doc_id < 100")).collect()}
    assert all(found[i]["predicted"] == q for i, _, q in rows)
    odd = quality.score_quality(documents, docs, docs).collect()
    assert len(odd) == len(_documents()) and all(0 <= r["score"] <= 1 for r in odd)
    assert quality.score_quality(nothing, nothing, docs.limit(0)).count() == 0


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    field = quality.LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(7, 3))
    good, _ = field.marginals(features, np.array([0, 4, 5, 7]))
    for a, z in ((0, 4), (4, 5), (5, 7)):
        total, ones = 0.0, np.zeros(z - a)
        for labels in np.ndindex(*[2] * (z - a)):
            score = sum(field.weights @ features[a + i] for i, y in enumerate(labels) if y)
            weight = np.exp(score + sum(field.change[x, y] for x, y in zip(labels, labels[1:])))
            total, ones = total + weight, ones + weight * np.array(labels)
        assert good[a:z] == pytest.approx(ones / total)


def test_main_text_without_what_surrounds_it(spark):
    text, other = "The river took the small bridge with it again last night. " * 2, "tell us what you think about this page and others"
    page = f"""<html><head><title>T</title><script>"<p>no</p>"</script></head><body><ul class=menu><li><a href=/>One</a><li><a href=/>Two</a></ul>
        <div id=x><h1>Head &amp; line</h1><p>{text}<aside><p>{other}</p></aside><p>{text} <a href=/>a link</a> a&nbsp;&lt;b&gt;<br>end
        <div class="user-comments"><p>{other}</p></div></div><form>{other}</form><footer>{other}</footer>"""
    want = f"Head & line\n\n{text.strip()}\n\n{text} a link a <b> end".replace("  ", " ")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "<nav>"), (3, "u", "<" * 5000)], "page_id long, url string, html string")
    found = main_text.extract_main_text(pages).collect()
    assert found[0]["text"] == want and found[0]["n_chars"] == len(want)
    assert [r["text"] for r in found[1:]] == ["", "", "<" * 5000]


PARAGRAPH = "The river took the small bridge with it again last night, and nobody saw it go."


@pytest.mark.parametrize(
    "element",
    ['<svg class="icon"/>', "<button>Print", "<select><option>One<option>Two", "<object data=x>", "<p><button><div>Print</div></button></p>", "<svg><path d=x /></svg>"],
)
def test_text_after_silent_elements_stays(element):
    assert main_text.main_text(f"<article><p>{PARAGRAPH}</p>{element}<p>{PARAGRAPH}</p></article>") == f"{PARAGRAPH}\n\n{PARAGRAPH}"


@pytest.mark.parametrize("name", ["ad", "ads", "advertisement", "disclaimer", "newsletter", "related-posts", "share", "nav", "footer"])
def test_unwanted_blocks_in_articles_go(name):
    other = "Order the best spades of the year at half the price today."
    page = f"<header><a href=/>The River News</a></header><article><header><h1>The bridge</h1></header><p>{PARAGRAPH}</p><div class='{name}'><p>{other}</p></div><p>{PARAGRAPH}</p></article>"
    assert main_text.main_text(page) == f"The bridge\n\n{PARAGRAPH}\n\n{PARAGRAPH}"


@pytest.mark.parametrize("name", ["post category-social", "post tag-ads", "post comments-open", "entry sponsored"])
def test_articles_on_any_subject_are_main_text(name):
    assert main_text.main_text(f"<article class='{name}'><p>{PARAGRAPH}</p></article>") == PARAGRAPH


@pytest.mark.parametrize("element", ["<ol class=replies><li>", "<section id=disqus_thread><p>"])
def test_reader_comments_go(element):
    other = "Thank you for this, I have waited for it since the spring."
    for after in ("</article>" + element, element):
        assert main_text.main_text(f"<article><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p>{after}{other}") == f"{PARAGRAPH}\n\n{PARAGRAPH}"


def test_unclosed_tags_take_no_square_time():
    start = time.process_time()
    main_text.main_text("<div><b>word</i>" * 50_000)
    assert time.process_time() - start < 30


def test_text_before_long_unwanted_blocks_stays():
    head, other = "How the small bridge was lost last night", "order now and save " * 10
    for first, name in ((f"<h1>{head}</h1>", "ad"), (f"<p>{head}</p>", "newsletter")):
        page = f"<body class=has-sidebar><div id=content-sidebar-wrap><div>{first}<div class={name}>{other}</div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div></div>"
        assert main_text.main_text(page) == f"{head}\n\n{PARAGRAPH}\n\n{PARAGRAPH}"


def test_best_run_equals_all_runs():
    rng = random.Random(6)
    for _ in range(200):
        scores = [rng.randint(-4, 4) for _ in range(rng.randint(0, 12))]
        start, end = main_text.best_run(scores)
        runs = [sum(scores[a:z]) for a in range(len(scores)) for z in range(a + 1, len(scores) + 1)]
        assert sum(scores[start:end]) == max([0, *runs])
