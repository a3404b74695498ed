"""Classifiers on held-out rows, encoders by round trips, and page and URL rules on written-out cases."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import decoders

from expframe.llm import html, language, pieces, quality, toxicity, urls


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_longest_url_rule_wins(spark):
    # Addresses made up for the test.
    cases = {"https://WWW.Example.com/en/1?x=/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
             "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
             "http://example.com/end": ("example.com", "/end", "com/", "allow"), "http://notcom/": ("notcom", "/", None, "allow"),
             "http://x.net/es/#a": ("x.net", "/es/", "net/es/", "block"), "http://com": ("com", "", None, "allow"),
             "x.net/es/": ("", "", None, "allow"), "http://x.net?a/es/": ("x.net", "", None, "allow"), None: ("", "", None, "allow")}
    rules = spark.createDataFrame([*urls.RULES, (None, "/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(u, "old") for u in [*cases, *cases]], "url string, path string")
    got = urls.judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(cases)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == cases
    part = spark.createDataFrame([("a.b", "/p/q", "block")], "host string, path string, verdict string")
    assert urls.judge_urls(spark.createDataFrame([("http://z.a.b/p/queue/1",)], "url string"), part).first().verdict == "block"


def test_main_text_of_made_up_pages():
    page = """<html><head><title>T</title></head><body class="menu"><header>Site name</header><nav><a>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><main><article><h1>The  &amp; head</h1><p>One<br>two&nbsp;three
      <p>Tiny.<div class=ad>Buy <b>this</div><form><p>Your mail</form><script>"<p>no</p>"</script>
      <p>a < b <i class="x">and</i> c</article><section id="comments"><p>First!</section></main><footer>(c)</footer>"""
    assert html.main_text(page) == "The & head\n\nOne two three\n\nTiny.\n\na < b and c"
    long = "word " * 40
    plain = f"<div><a>Home</a></div><div><a>News</a></div><div> </div><p>{long}<p>Short.<p>{long}<ul class=menu><li>x</ul>"
    assert html.main_text(plain).endswith(f"{long.strip()}\n\nShort.\n\n{long.strip()}")
    closing = f"<p>{long}{long}<ul class=menu><li>x<li>y<li>z</ul><p>Short closing words."
    assert html.main_text(closing) == f"{long}{long}".strip() + "\n\nShort closing words."
    assert html.main_text(None) == html.main_text("") == html.main_text("<nav>a</nav>") == ""
    assert html.main_text("text only") == "text only"


def test_the_article_is_kept_whatever_wraps_it():
    text = "Words of an article that is long enough to stand out from what is around it. " * 2
    text = text.strip()
    assert html.main_text(f'<div class="layout has-sidebar"><article><p>{text}</p></article></div>') == text
    assert html.main_text(f'<main class="no-comments"><p>{text}</p></main>') == text
    assert html.main_text(f'<div class="menu"><main><p>{text}</p></main></div>') == text
    assert html.main_text(f"<h1>Title</h1><p>by A</p><p>May</p><p>4 min</p><p>{text}</p>").startswith("Title\n\nby A")
    assert text in html.main_text(f"<article>Teaser</article><div><p>{text}</p><p>{text}</p></div>")
    assert html.main_text(f'<main><p>{text}</p></main><div class="user-comments"><article>Hm</article></div>') == text


def test_main_text_of_unmarked_pages_by_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        sizes = [rng.choice([0, 0, 0, 5, 20, 90]) for _ in range(rng.randint(0, 25))]
        page = "".join(f"<p>{i:02}{'x' * (n - 2)}</p>" if n else f"<p><a>{i:02}</a></p>" for i, n in enumerate(sizes))
        highest = max((sum(sizes[i:i + 3]) for i in range(len(sizes))), default=0)
        stretches: list[list[int]] = []
        for i, n in enumerate(sizes):
            if n and (not stretches or i - stretches[-1][-1] > 3):
                stretches.append([])
            if n:
                stretches[-1].append(i)
        kept = [i for lines in stretches for i in range(lines[0], lines[-1] + 1)
                if max(sum(sizes[a:a + 3]) for a in range(lines[0], lines[-1] + 1)) >= min(80, highest / 5)]
        expected = [f"{i:02}{'x' * (sizes[i] - 2)}" for i in kept if highest]
        assert html.main_text(page) == "\n\n".join(expected)


def test_unclosed_tags_are_read_once():
    for piece in ("<a ", '<a ">"', "</", "<!x", "<a<", "<script ", "<nav><main>"):
        found = html.main_text("text" + piece * (1_000_000 // len(piece)))  # hours if each were read to the end
        assert found.rstrip('"') == "text"  # quotes after a closed tag are text


def test_quality_counts_and_held_out_labels(spark, folder):
    assert quality.text_counts(b"a b c\n \na b c\nd a b c") == (10, 1, 9)
    assert quality.text_counts(b"") == (0, 0, 0)
    rng = random.Random(2)
    good = [(" ".join(rng.choices(["river", "stone", "walks", "under"], k=60)), 1) for _ in range(80)]
    bad = [(" ".join(rng.choices(["$$$", "click!!", "###", "win|"], k=60)), 0) for _ in range(40)]
    model = quality.fit_quality(rng.sample(good + bad, 120))
    rows = spark.createDataFrame([(1, "river stone under " * 3 + "walks " + "é| " * 30), (2, None), (3, "win| ### " * 40)],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in quality.judge_quality(rows, model).collect()}
    assert (got[1].n_words, got[1].word_chars, got[1].n_symbols) == (40, 110, 30)
    assert got[2].base_failed and not got[2].kept and got[2].n_words == 0 and not got[3].kept
    judged = quality.document_quality(spark, folder, most_labelled=200)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = judged.where("not base_failed").join(labels, "doc_id").select(
        F.avg((F.col("kept") == (labels.quality == 1)).cast("double"))).first()[0]
    assert right > 0.95


def test_segments_are_the_best_ones():
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.choice([-3, -2, -1, 1, 2, 4]) for _ in range(rng.randint(1, 14))]
        found = toxicity.maximal_segments([(i, i + 1, s) for i, s in enumerate(scores)])
        best = max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=0)
        assert max((s for *_, s in found), default=0) == max(best, 0)
        assert all(sum(scores[a:b]) == s for a, b, s in found)
        assert all(b <= c for (_, b, _), (c, _, _) in zip(found, found[1:], strict=False))


def test_segments_equal_the_recursive_definition():
    def expected(scores, at=0):  # the best run, then the same on both sides of it
        runs = [(sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        total, a, b = max(runs, default=(0, 0, 0))
        if total <= 0:
            return []
        return [*expected(scores[:a], at), (at + a, at + b), *expected(scores[b:], at + b)]
    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.uniform(-3, 3) for _ in range(rng.randint(0, 14))]
        found = toxicity.maximal_segments([(i, i + 1, s) for i, s in enumerate(scores)])
        assert [(a, b) for a, b, _ in found] == expected(scores)
    isolated = [piece for i in range(200_000) for piece in ((0, 0, -5.0), (i, i + 1, 1.0))]
    assert len(toxicity.maximal_segments(isolated)) == 200_000  # hours if each looked back over all others


def test_held_out_toxicity(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in got if r.held_out]) > 0.95
    rows = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    empty = toxicity.ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -1.0)
    assert [(r.n_tokens, r.best) for r in toxicity.toxic_segments(rows, empty).collect()] == [(0, 0.0)] * 2


def test_languages_of_texts_without_help(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source")
    model = language.fit_languages(documents.where("doc_id % 2 = 0"))
    other = documents.where("doc_id % 2 = 1").withColumn("language", F.lit("old"))
    got = language.identify_languages(other, model, F.lit(None).cast("string"), F.lit(None).cast("string"))
    assert got.count() == other.count()
    assert got.select(F.avg((F.col("language") == F.col("lang")).cast("double"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !"), (4, "of the")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify_languages(odd, model, F.lit("h"), F.lit("en-GB")).collect()}
    assert [got[i].language for i in (1, 2, 3)] == [None] * 3 and not got[3].identified and got[4].language == "en"


def test_every_language_is_learned(spark):
    # Made-up languages, each with letters of its own.
    names = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    texts = {x: f"{x}{x[::-1]}q{x} " * 20 for x in names}
    rows = [(texts[x], x) for x in names] + [(texts[x], f"{x.upper()}-GB") for x in names]
    rows = spark.createDataFrame(rows, "text string, lang string")
    model = language.fit_languages(rows)
    assert model.languages == names
    got = language.identify_languages(rows, model, F.lit("h"), F.col("lang")).collect()
    assert len(got) == 2 * len(names) and all(r.identified and texts[r.language] == r.text for r in got)


def test_pieces_match_the_reference_library_and_decode(spark):
    import sentencepiece
    content = pieces.piece_model()
    reference = sentencepiece.SentencePieceProcessor(model_proto=content)
    texts = ["", "  a  b", "aaaa!!!!====    x", "\n\n\t x ", "<s>hi</s> <0x41>", "日本語\U0001f600é", "a b", "=" * 41, " ",
             "word " * 3000, None]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_pieces int")
    got = pieces.decode_pieces(pieces.encode_pieces(rows, content), content).orderBy("doc_id").collect()
    assert [r.piece_ids for r in got] == [reference.encode(t or "") for t in texts]
    assert [r.decoded for r in got] == [t or "" for t in texts] and all(r.parity and r.decodes for r in got)


def test_words_settled_once_give_the_pieces_of_whole_texts(spark):
    content = pieces.piece_model()
    tokenizer, _ = pieces._coders(content)
    texts = ["a b a b", "a  b ", "b ▁ a", "x▁", " a", "a\u3000b a", "", None, "b a\n a"] * 3
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    for most_words in (0, 200_000):  # forgetting words changes nothing
        got = pieces.encode_pieces(rows, content, most_words=most_words).orderBy("doc_id").collect()
        assert [r.piece_ids for r in got] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [r.decodes for r in got] == ["▁" not in (t or "") for t in texts] and all(r.parity for r in got)


def test_decodes_tells_of_the_decoder_in_use(spark, monkeypatch):
    content = pieces.piece_model()
    _, reference = pieces._coders(content)
    broken = pieces.build_tokenizer(pieces.read_model(content))
    broken.decoder = decoders.Fuse()  # leaves the marks for spaces in the text
    monkeypatch.setattr(pieces, "_coders", lambda _: (broken, reference))
    batch = pa.RecordBatch.from_pydict({"text": ["a b"]})
    monkeypatch.setattr(pieces, "map_batches", lambda rows, work, schema: work(batch))
    found = pieces.encode_pieces(spark.createDataFrame([("a b",)], "text string"), content).to_pydict()
    assert found["parity"] == [True] and found["decodes"] == [False]
