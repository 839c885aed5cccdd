import hashlib
import math
import os
import random
from array import array
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm import (backoff_lm, bpe, embedding_links, examples, fingerprints, jaccard_join, mixing, page_text,
                           quality, repeats, toxicity)


def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.where("doc_id is not null").collect()}


def test_repeats_match_brute_force(odd_docs):
    seen, expected = set(), {}
    for doc, text in sorted(texts(odd_docs).items()):
        words = text.encode().split()
        covered = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                covered[i:i + 20] = [True] * 20
            seen.add(window)
        kept = [w for w, c in zip(words, covered) if not c]
        expected[doc] = (len(words), sum(covered), b" ".join(kept).decode())
    found = repeats.remove_repeats(odd_docs)
    assert set(found.columns) == {*odd_docs.columns, "n_removed"}
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found.collect() if r.doc_id is not None} == expected
    assert [r.n_removed for r in found.where("doc_id is null").collect()] == [0]
    as_is = {r.doc_id: r.text for r in repeats.remove_repeats(odd_docs, tidy=False).collect()}
    assert as_is[10] == "ONE  two"


@pytest.mark.parametrize("percent,size,limit", [(90, 3, 1500), (80, 5, 6)])
def test_jaccard_groups_match_brute_force(odd_docs, percent, size, limit):
    sets = {}
    for doc, text in texts(odd_docs).items():
        words = text.encode().lower().split()
        pieces = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets[doc] = set(pieces)
    links, group = Counter(), {d: d for d in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for a, b in pairs * len(sets):
        group[a] = group[b] = min(group[a], group[b])
    for a, b in pairs:
        links.update((a, b))
    found = {r.doc_id: r[1:] for r in jaccard_join.jaccard_groups(odd_docs, percent, size, limit).collect() if r.doc_id is not None}
    assert found == {d: (len(s), group[d], links[d]) for d, s in sets.items()}


@pytest.mark.parametrize("chunk", [2048, 7])
def test_embedding_links_match_brute_force(spark, chunk):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(6, 8))
    rows = [(i, (base[i % 6] + rng.normal(size=8) * 0.07).tolist(), i % 2) for i in range(90)]
    rows += [(90, None, 0), (91, [0.0] * 8, 0), (92, [float("nan")] + [1.0] * 7, 0), (93, [1.0] * 8, None), (94, [], 0),
             (95, rows[0][1], 0), (96, [None] + [1.0] * 7, 0), (97, [1e300] * 8, 1), (98, [1e-300] * 8, 1)]
    good = [(i, np.array(v, float) / max(v, key=abs), k) for i, v, k in rows if i < 90 or i in (95, 97, 98)]
    links, group = Counter(), {i: i for i, *_ in rows}
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b) * 1.0
    sign = {i: np.sign(max(v, key=abs)) for i, v, _ in rows if i < 90 or i in (95, 97, 98)}
    pairs = [(i, j) for i, a, k in good for j, b, m in good if i < j and k == m and cosine(a, b) * sign[i] * sign[j] >= 0.98]
    for i, j in pairs * 90:
        group[i] = group[j] = min(group[i], group[j])
    for i, j in pairs:
        links.update((i, j))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r[1:] for r in embedding_links.link_embeddings(vectors, 0.98, chunk).collect()}
    assert pairs and found == {i: (links[i], group[i], group[i] == i) for i in group}


@pytest.mark.parametrize("order", [2, 5])
def test_backoff_scores_match_brute_force(odd_docs, order):
    def grams(words):
        return Counter(tuple(words[i:i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1))

    words = {d: t.encode().split() for d, t in texts(odd_docs).items()}
    corpus = sum((grams(w) for w in words.values()), Counter())
    found = {r.doc_id: r for r in backoff_lm.score_documents(odd_docs.where("doc_id is not null"), order).collect()}
    for doc, w in words.items():
        own, total, rest = grams(w), 0.0, sum(map(len, words.values())) - len(w)
        for i, word in enumerate(w):
            score = max(corpus[word,] - own[word,], 0.5) / rest
            for n in range(2, order + 1):
                gram = tuple(w[i - n + 1:i + 1]) if i >= n - 1 else ()
                known = corpus[gram] - own[gram]
                score = known / (corpus[gram[:-1]] - own[gram[:-1]]) if known else 0.4 * score
            total += math.log(min(score, 1))
        assert math.isclose(found[doc].log_score, total, rel_tol=1e-9, abs_tol=1e-9) and found[doc].n_words == len(w)


def test_known_passages_score_above_stitched_word_pairs(spark):
    known = ["a b c d e f", "b d f a c e", "c f b e a d"]
    rows = [(i, t) for i, t in enumerate(known * 3)] + [(100, "a b c d e f"), (101, "a b d f b e")]
    found = {r.doc_id: r.log_score for r in backoff_lm.score_documents(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    pairs = {p for t in known for p in zip(t.split(), t.split()[1:])}
    assert set(zip("abdfbe", "bdfbe")) <= pairs and found[100] > found[101] + 1


def test_longer_ngrams_are_counted_only_where_their_pairs_are_shared():
    docs = pa.table({"text": ["a b c d e f", "a b x c d e", "q r s t u v", None], "block": [0] * 4})
    words = backoff_lm._split(docs)
    pairs = np.unique(backoff_lm._grams(words, 2)[0], return_counts=True)[1]
    known = pa.table({"part": [1], "totals": [backoff_lm._pack(pairs)]})
    asked = backoff_lm._count_long(1, 5)(docs, known)  # shared pairs: a b, c d, d e
    assert asked["part"].to_pylist() == [2] and backoff_lm._unpack(asked["counts"][0].as_py()).tolist() == [2]


def test_hashes_that_differ_only_in_low_bits_sort_right():
    keys = np.array([7, 3, 1 << 40, 7, 2, 3], np.uint64)
    assert backoff_lm._by_key(keys).tolist() == [4, 1, 5, 0, 3, 2]


def test_tokens_match_the_tokenizers_library(odd_docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    extra = odd_docs.sparkSession.createDataFrame(
        [(900, "ΑΣ İx <|endoftext|>DON'T é ²½"), (901, "'s 'LL\u0085ǅ <|ENDOFTEXT|>")], "doc_id long, text string")
    for r in bpe.decode(bpe.encode(odd_docs.select("doc_id", "text").union(extra), path), path).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert list(array("I", r.ids)) == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_long_words_are_stable_beyond_the_lookahead(monkeypatch):
    import json
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.Encoder(json.load(file))
    rng = random.Random(2)
    for letters in ("ab", "aeinrst", "abcdefghijklmnopqrstuvwxyz"):
        word = "".join(rng.choice(letters) for _ in range(1500)).encode()
        monkeypatch.setattr(bpe, "_BLOCK", 5000)
        whole = list(encoder.encode_word(word))
        monkeypatch.setattr(bpe, "_BLOCK", 8)
        assert list(encoder.encode_word(word)) == whole


def held_out_accuracy(scored, labels, label, limit):
    rows = scored.join(labels.select("doc_id", F.col(label).alias("y")), "doc_id").where(examples.fold() == 0).collect()
    return sum((r.score >= limit) == bool(r.y) for r in rows) / len(rows)


def test_classifiers_hold_out_and_handle_odd_rows(spark, data_dir, odd_docs):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.select("doc_id", "text")
    weights = toxicity.learn_toxicity(docs, labels)
    assert held_out_accuracy(toxicity.score_toxicity(docs, weights), labels, "toxic", 0.5) > 0.95
    network = quality.learn_quality(docs, labels)
    assert held_out_accuracy(quality.score_quality(docs, network), labels, "quality", 0.3) > 0.97
    # Texts joined into ones far longer than any labelled document are judged like their parts.
    parts = docs.join(labels, "doc_id").where(examples.fold() == 0).groupBy("quality").agg(F.array_join(F.collect_list("text"), "\n").alias("text"))
    long = parts.select("quality", F.substring(F.repeat("text", 20), 1, 500_000).alias("text"))
    assert {r.quality: r.score >= 0.3 for r in quality.score_quality(long, network).collect()} == {0: False, 1: True}
    for scored in (toxicity.score_toxicity(odd_docs, weights), quality.score_quality(odd_docs, network),
                   toxicity.score_toxicity(odd_docs, {}), quality.score_quality(odd_docs, {})):
        rows = scored.collect()
        assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.learn_toxicity(docs, labels.limit(0)) == {} == quality.learn_quality(docs, labels.limit(0))


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<div class="cookie-notice"><p>We use cookies to make this site work for you.</p></div><nav><a href=/>Home</a></nav>
<article><h1>Title &amp; more</h1><p>First  <b>part</b><br>goes on<p>Short.<div class="ad">Buy now!</div><p>Caf&eacute; <a>link</a> end</article>
<aside><a>Other</a></aside><form>Email</form><section id="comments"><article><p>Great post, I loved it!</article></section>
<footer>c 2020</footer>"""  # made up for the test


def test_article_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, "u", None), (3, "u", ""), (4, "u", "<nav>x</nav>")],
                                  "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(pages).collect()}
    text = "Title & more\n\nFirst part goes on\n\nShort.\n\nCafé link end"
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


LONG = "The harbour was quiet when the first boats came in that morning, and nobody on the pier had expected them so early. " * 2


@pytest.mark.parametrize("html, kept", [  # made-up pages: names that mislead, no helpful elements, a form around everything
    (f'<article class="post no-sidebar"><h1>Boats</h1><p>{LONG}</p><p>Short end.</p></article>', ["Boats", LONG, "Short end."]),
    (f'<article><h1>Boats</h1><div class="entry-content share-enabled"><p>{LONG}</p><p>{LONG}</p></div></article>', ["Boats", LONG, LONG]),
    (f"<div>Home</div><div>{LONG}</div><div>{LONG}</div><div>Copyright 2020 Company. All rights reserved.</div>", [LONG, LONG]),
    (f'<form><div class="menu"><a href=x>Home</a></div><h1>Boats</h1><p>{LONG}</p><p>{LONG}</p></form>', ["Boats", LONG, LONG]),
    (f'<main><h1>Boats</h1><p>{LONG}</p></main><div id="comments"><h2>Comments</h2><article><p>I was there too, lovely!</p></article></div>',
     ["Boats", LONG]),
    (f'<div><h1>Boats</h1><p>{LONG}</p></div><div class="sidebar"><h3>Related</h3><ul><li><a href=x>Nets are back</a><li><a href=x>All about '
     f'ropes</a></ul></div><div class="cookie-notice">We use cookies to make this site better for you and others.</div>', ["Boats", LONG])])
def test_no_single_sign_decides_what_is_an_article(html, kept):
    tree = page_text.learn_tree(*page_text.example_blocks())
    assert page_text.main_text(html, tree) == "\n\n".join(t.strip() for t in kept)


def test_pages_are_judged_by_lengths_and_links():
    def used(node):
        return {page_text.FEATURES[node.feature]} | used(node.left) | used(node.right) if node.left else set()
    x, y = page_text.example_blocks()
    tree = page_text.learn_tree(x, y)
    assert {"words", "words_before", "words_after", "links_before", "links_after"} <= used(tree)


def test_fingerprints_follow_edits(odd_docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "_BUCKET_ROWS", 9)
    rows = sorted(texts(odd_docs).items(), reverse=True)
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(odd_docs.where("doc_id is not null")).collect()}
    same = defaultdict(set)
    for i, (doc, text) in enumerate(rows):
        half, after = len(text) // 2, rows[(i + 1) % len(rows)][1]
        edited = text[:len(text) - half] + after[:half]
        assert found[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[doc].n_chars == len(text)
        assert 0 <= found[doc].near_edited <= 1 and 0 <= found[doc].near_next <= 1
        same[text].add(found[doc].fingerprint)
    assert all(len(f) == 1 for f in same.values()) and found[2].near_next == 1.0


def test_short_texts_are_contained_in_a_long_one(spark):
    words = [f"w{i}" for i in range(600)]
    rows = [(" ".join(words[i:i + 12]), " ".join(words)) for i in range(0, 588, 6)]
    pairs = spark.createDataFrame(rows, "short string, long string").select(
        fingerprints.sketch(F.col("short")).alias("a"), fingerprints.sketch(F.col("long")).alias("b"))
    found = Counter(r[0] for r in pairs.select(fingerprints.containment(F.col("a"), F.col("b"))).collect())
    assert set(found) == {1.0, None} and found[1.0] > found[None]


def test_mix_meets_its_targets(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    labelled = docs.join(labels, "doc_id").select("doc_id", F.col("lang").alias("domain"))
    targets = {"en": 0.4, "de": 0.3, "fr": 0.2, "es": 0.1}
    rates = mixing.fit_rates(docs, labelled, targets)
    total = rates.agg(F.sum(F.col("n_tokens") * F.col("rate"))).first()[0]
    for r in rates.groupBy("domain").agg(F.sum(F.col("n_tokens") * F.col("rate")).alias("n")).collect():
        assert abs(r.n / total - targets[r.domain]) < 0.01
    assert rates.count() == docs.count() and rates.agg(F.min("rate")).first()[0] >= 0
    mixed = mixing.draw(docs, rates)
    assert mixed.columns == docs.columns and abs(mixed.where("lang = 'de'").count() / docs.where("lang = 'de'").count()
                                                 - rates.where("domain = 'de'").agg(F.avg("rate")).first()[0]) < 0.1


def test_mixing_keeps_every_good_document(spark, tmp_path):
    # Made-up texts: each language has its own word endings, and so has text of low quality.
    rng = random.Random(3)
    endings = {"en": "ng", "de": "en", "it": "io", "low": "zz"}
    text = lambda kind: " ".join(rng.choice("bcdfgh") + endings[kind] for _ in range(30))
    rows = [(i, text(lang), lang, 1) for i, lang in enumerate(["en"] * 60 + ["de"] * 30 + ["it"] * 30)]
    rows += [(200 + i, text("low"), "en", 0) for i in range(60)] + [(300 + i, text("low"), "en", 1) for i in range(5)]
    rows += [(400 + i, text("it"), "it", None) for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    table.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    mixed = corpus_pipeline.mix_domains(spark, table.select("doc_id", "text", "lang"), str(tmp_path))
    kept = {r.doc_id for r in mixed.collect()}
    assert {r[0] for r in rows if r[3] != 0} <= kept and len(kept) < len(rows)


def test_empty_tables(odd_docs):
    none = odd_docs.limit(0)
    for result in (repeats.remove_repeats(none), jaccard_join.jaccard_groups(none), backoff_lm.score_documents(none),
                   fingerprints.compare_with_edits(none), toxicity.score_toxicity(none, {}),
                   mixing.fit_rates(none, none.select("doc_id", F.col("node").alias("domain")), {"s": 1.0})):
        assert result.count() == 0
