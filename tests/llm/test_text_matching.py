"""Operators that compare texts, against brute-force versions on small made-up rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from expframe.llm import decontaminate, lines, passages, simhash, suffixes
from expframe.llm.components import connected_components


def _documents(spark, texts, ids=None):
    rows = list(zip(ids or range(len(texts)), texts, texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string, hash string")  # "hash" clashes with an inner name


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(0)
    for trial in range(60):
        parts = [bytes(rng.integers(97, 97 + rng.integers(1, 4), rng.integers(1, 40)).astype(np.uint8))
                 for _ in range(rng.integers(1, 8))]
        parts += parts[:2] if trial % 3 == 0 else []
        data, sizes = np.frombuffer(b"".join(parts), np.uint8), [len(p) for p in parts]
        ends = np.repeat(np.cumsum(sizes), sizes)
        order = suffixes.suffix_array(data, ends)
        found = [bytes(data[i:ends[i]]) for i in order]
        assert found == sorted(found) and sorted(order) == list(range(len(data)))
        shared = [next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
                  for a, b in zip(found, found[1:], strict=False)]
        assert suffixes.common_prefixes(data, ends, order).tolist() == [0, *shared]


def _without_repeated(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + 200] for b in data for i in range(len(b) - 199))
    for b in data:
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - 199):
            gone[i:i + 200] |= seen[b[i:i + 200]] > 1
        kept = bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])
        yield len(b), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("shard_fragments", [passages.SHARD_FRAGMENTS, 2])
def test_repeated_passages(spark, monkeypatch, shard_fragments):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["al", "be", "ce", "do"], k=rng.randint(0, 250))) for _ in range(20)]
    texts += [texts[0], texts[2] + texts[3], texts[4][50:400] + texts[5][:300], "a" * 1000, "ab" * 150 + "c" + "ab" * 130,
              "x" * 200, "x" * 199, "", None, "é" * 120, texts[3][:250] + "é" + texts[3][250:]]
    runs = passages.repeated_runs
    monkeypatch.setattr(passages, "repeated_runs", lambda t: runs(t, shard_fragments))
    got = passages.remove_repeated(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got] == list(_without_repeated(texts))


def test_no_documents(spark):
    none = _documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert passages.remove_repeated(none).count() == simhash.near_duplicates(none).count() == 0
    assert lines.drop_repeated_lines(none).count() == 0
    assert decontaminate.find_benchmark_items(none, benchmark).count() == 0


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_lines_within_one_word(spark):
    rng = random.Random(3)
    known = [[rng.choice("abc") for _ in range(rng.randint(7, 11))] for _ in range(25)]
    texts = []
    for _ in range(60):
        text = []
        for _ in range(rng.randint(0, 5)):
            words, kind = list(rng.choice(known)), rng.randrange(5)
            if kind == 0:
                words[rng.randrange(len(words))] = rng.choice("abcdX")
            elif kind == 1:
                words.insert(rng.randrange(len(words)), rng.choice("abcd"))
            elif kind == 2:
                words.pop(rng.randrange(len(words)))
            text.append(" ".join(words))
        texts.append("\n".join(text))
    texts.append(None)
    places = [((doc, i), tuple(line.lower().split())) for doc, text in enumerate(texts)
              for i, line in enumerate((text or "").split("\n"))]
    want = {place for k, (place, words) in enumerate(places) if words and any(
        words == w or min(len(words), len(w)) >= 8 and _near(words, w) for _, w in places[:k])}
    documents = _documents(spark, texts)
    assert {(r.doc, r.line) for r in lines.repeated_lines(documents).collect()} == want
    kept = {r.doc_id: r.text for r in lines.drop_repeated_lines(documents).collect()}
    assert kept == {doc: text and "\n".join(x for i, x in enumerate(text.split("\n")) if (doc, i) not in want)
                    for doc, text in enumerate(texts)}


def test_short_lines_repeat_their_copies_only(spark):
    texts = ["All rights reserved.\n\nEnd", "all  rights RESERVED.\n\nAll rights observed.\nend", "End\n"]
    kept = lines.drop_repeated_lines(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in kept] == [texts[0], "\nAll rights observed.", ""]


def test_lines_that_differ_in_two_words_stay(spark):
    # Made-up words that a polynomial hash of 64 bits can't tell apart: swapping their two letters keeps the sum.
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    line = "job {} of the nightly run ended at {} without errors"
    texts = [line.format(one, "noon"), line.format(other, "night"), line.format(other, "nine")]
    assert [(r.doc, r.line) for r in lines.repeated_lines(_documents(spark, texts[:2])).collect()] == []
    assert [(r.doc, r.line) for r in lines.repeated_lines(_documents(spark, texts[1:])).collect()] == [(1, 0)]


def test_close_segments_share_a_codeword():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 3000)
    for _ in range(20):
        changed = words ^ (1 << rng.integers(0, 23, 3000)) ^ (1 << rng.integers(0, 23, 3000))
        one, two = simhash.codeword_keys(words), simhash.codeword_keys(changed)
        assert (one[:, :, None] == two[:, None, :]).any((1, 2)).all()


@pytest.mark.parametrize("paired", [simhash.PAIRED, 1])
@pytest.mark.parametrize("bits", [0, 1, 2])
def test_links_join_all_close_fingerprints(spark, monkeypatch, paired, bits):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    rng = random.Random(bits)
    values = {rng.getrandbits(63) - (rng.getrandbits(1) << 63) for _ in range(30)}
    for _ in range(150):
        flipped = rng.choice(sorted(values)) & ((1 << 64) - 1) ^ 1 << rng.randrange(64)
        values.add(flipped - (flipped >> 63 << 64))
    prints = spark.createDataFrame([(v,) for v in values], "simhash long")
    groups = {r.node: r.component for r in connected_components(simhash.close_fingerprints(prints, bits)).collect()}
    group = {v: v for v in values}  # merged by brute force
    for a in values:
        for b in values:
            if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= bits and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {v: new if g == old else g for v, g in group.items()}
    pairs = {(groups.get(v, v), group[v]) for v in values}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_fingerprints_and_the_first_of_each_group(spark):
    text = "One two  three\tfour FIVE"
    import xxhash
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"one two three", b"two three four", b"three four five")]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    texts = [text, text.lower(), None, "", "other words entirely here", "other words entirely here", "null id"]
    documents = _documents(spark, texts, [3, 2, 7, 6, 9, 9, None])
    got = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    assert got[3].fingerprint == f"{want:016x}" and got[3].component_id == 2
    assert got[7].fingerprint == "0" * 16 and got[7].component_id == 6
    assert sorted(str(r.doc_id) for r in simhash.first_of_groups(documents).collect()) == ["2", "6", "9", "None"]


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    parts = {(r.node >= 1000, r.component) for r in found}
    assert len(found) == 501 and len(parts) == 2


def test_benchmark_items_in_texts(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    item, other = rng.sample(words, 40), rng.sample(words, 25)
    near = [*item[:38], "changed", item[39]]  # all but 2 of 36 shingles
    far = [*item[:20], *rng.sample(words, 20)]
    texts = [" ".join([*rng.sample(words, 50), *item, *rng.sample(words, 9)]), " ".join(near).upper() + "!", " ".join(far),
             " ".join(rng.sample(words, 500)), "", None, "; ".join(other) + " so yes it is"]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, ""), (4, None), (5, "Yes, it is"),
                                       (None, "w1")], "item_id long, text string")
    for block in (4 << 20, 100):
        found = decontaminate.find_benchmark_items(_documents(spark, texts), benchmark, block_bytes=block)
        got = {r.doc_id: {k: round(v, 3) for k, v in r.found.items()} for r in found.collect()}
        assert got == {0: {1: 1.0}, 1: {1: round(34 / 38, 3)}, 2: {}, 3: {}, 4: {}, 5: {}, 6: {2: 1.0, 5: 1.0}}


def test_rows_with_null_or_repeated_ids_keep_their_own_lines(spark):
    texts = ["shared\nonly here one", "own first\nshared\nonly here two", "only here three\nonly here four\nshared",
             "shared\nonly here five", "x\nonly here six"]
    documents = spark.createDataFrame(list(zip([None, None, None, 1, 1], texts, strict=True)), "doc_id long, text string")
    got = {r.text for r in lines.drop_repeated_lines(documents).collect()}
    assert got == {"only here one", "own first\nonly here two", "only here three\nonly here four", texts[3], texts[4]}
