"""Near duplicates, benchmark passages and packing against brute force.  All texts are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from floodline.llm.bin_completion import plan_sequences
from floodline.llm.decontamination import benchmark_passages, drop_benchmark_passages, tile
from floodline.llm.near_duplicates import drop_near_duplicates, near_duplicates
from floodline.llm.packing import pack, tokenize
from floodline.llm.token_ids import TokenIds

DOCS = "doc_id long, text string, component_id string"  # the last is an extra column with a clashing name


def _families(rng):
    """Originals, copies with a few words changed, exact copies, and odd texts."""
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.randint(30, 120))]
        texts.append(" ".join(base))
        for edits in (0, 1, 1, 2, 3, 5, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append("\n".join(copy).upper() if edits == 1 else " ".join(copy))
    return [*texts, "", None, "  \n ", "two words", "Two  Words", "one", "x" * 300_000]


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _copies_without_original(rng):
    """Copies of one text that is not there itself, most of them too far from each other for a link."""
    base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    texts = []
    for _ in range(150):
        copy = list(base)
        for at in rng.sample(range(400), rng.randint(3, 5)):
            copy[at] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    return texts


def _few_links_in_a_large_family(rng):
    """Copies of a missing text that are all too far from each other, but for a few pairs."""
    base = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    texts = []
    for k in range(400):
        copy = list(base)
        for at in rng.sample(range(300), 6):
            copy[at] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
        if k % 50 == 0:
            copy[rng.randrange(300)] = "y"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("made", [_families, _copies_without_original, _few_links_in_a_large_family])
def test_groups_match_all_pairs(spark, monkeypatch, made):
    monkeypatch.setattr("floodline.llm.near_duplicates.CHUNK_TEXTS", 100)
    texts = made(random.Random(4))
    ids = list(range(100, 100 + len(texts)))
    random.Random(5).shuffle(ids)
    sets = [_shingles(t) for t in texts]
    linked = [[b for b in range(len(ids)) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
              for a in range(len(ids))]
    group = list(ids)
    changed = True
    while changed:
        changed = False
        for a, partners in enumerate(linked):
            for b in partners:
                if group[a] < group[b]:
                    group[b], changed = group[a], True
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], DOCS)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, percent=85).collect()}
    assert got == {i: (len(s), g) for i, s, g in zip(ids, sets, group)}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", "x"), (1, "A b c\nd e f", "y"), (2, "other words here", None), (2, "other words here", None),
            (None, "a b c d e f", "z"), (4, None, "w"), (5, None, "w")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 2, 4, 5]
    assert drop_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_texts_that_share_an_id_are_judged_each_by_itself(spark):
    one, other = (" ".join(f"{w}{k}" for k in range(30)) for w in "ab")
    rows = [(1, one, ""), (2, one, ""), (2, other, ""), (2, other, ""), (3, other + " more", "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [(1, one), (2, other)]


def test_tiles_cover_rearranged_parts():
    words = np.arange(1, 40, dtype=np.uint64)
    moved = np.concatenate([words[20:30], [99], words[:20]]).astype(np.uint64)
    assert tile(moved, words) == [(11, 0, 20), (0, 20, 10)]
    assert tile(words[:4], words) == []


def test_benchmark_passages(spark):
    item = "Which of the four rivers named above reaches the sea first? The one in the far north of the land does."
    first, second = item.split("? ")
    docs = spark.createDataFrame([
        (1, f"Before.\n{item.upper()} After", ""), (2, f"{second} And then: {first}", ""),
        (3, "Which of the four rivers named here is longest", ""), (4, None, ""), (5, "", ""), (1, item, "")], DOCS)
    bench = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id int, text string")
    found = benchmark_passages(docs, bench)
    assert sorted((r["doc_id"], r["item_id"], r["tiles"]) for r in found.collect()) == [(1, 7, 1), (1, 7, 1), (2, 7, 2)]
    clean = drop_benchmark_passages(docs, bench)
    assert clean.columns == docs.columns and sorted(r["doc_id"] for r in clean.collect()) == [3, 4, 5]
    assert benchmark_passages(docs, bench.limit(0)).count() == 0


@pytest.mark.parametrize("lengths,best", [
    ({60: 2, 40: 2}, 2), ({51: 3}, 3), ({100: 5}, 5), ({34: 3, 33: 6, 32: 3}, 4), ({}, 0), ({1: 1000}, 10)])
def test_plans_are_complete_and_small(lengths, best):
    plan = plan_sequences(lengths, 100)
    held = {}
    for content, times in plan:
        assert sum(content) <= 100
        for length in content:
            held[length] = held.get(length, 0) + times
    assert held == lengths and sum(n for _, n in plan) == best


def test_packed_tokens_are_the_tokenizers(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = ["One two", None, "", "Été ΣΑΣ don't 12 a\x1cb <|endoftext|>", "word " * 50, "word " * 50, "語 x́ \t\r\n y"]
    with open(path, encoding="utf-8") as f:
        known = TokenIds(f.read())
    for text in texts:
        assert np.frombuffer(known.of(text or ""), "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids
    docs = spark.createDataFrame([(k // 2, t, "") for k, t in enumerate(texts)], DOCS)
    packed = pack(tokenize(docs, path, capacity=16), capacity=16).collect()
    assert sum(r["length"] for r in packed) == sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed)
    for before, now in zip([(-1, 0, 0), *places], places):
        assert now[1] == (before[1] + before[2] if before[0] == now[0] else 0) and now[1] + now[2] <= 16
    assert pack(tokenize(docs.where(F.lit(False)), path)).count() == 0


def test_sequences_can_be_read_from_the_last_stage(spark):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {1: "One two three", 2: "word " * 5000, None: "no id", 3: None}
    got = corpus_pipeline.packed(spark, spark.createDataFrame([(k, t, "") for k, t in texts.items()], DOCS), "").collect()
    ids = {}
    for r in sorted(got, key=lambda r: r["piece"]):
        assert len(r["ids"]) == 4 * r["length"] and r["offset"] + r["length"] <= 4096
        ids.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert ids == {k: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for k, t in texts.items()}
