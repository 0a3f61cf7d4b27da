"""The manifest, the vector search and the spelling variants against plain versions."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from floodline.llm import manifest, nearest_vectors, spelling


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels(nodes):
    """All levels of a tree in which every three nodes in a row become one."""
    found = [nodes]
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
        found.append(nodes)
    return found


def expected_audit(rows):
    """(id, leaf, subroot, root, proof, folded root) for rows of (id, group, leaf, claim)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([r[2] for r in groups[g]]) for g in names]
    top = levels([t[-1][0] for t in trees])
    found = []
    for g, name in enumerate(names):
        for i, (id_, _, leaf, claim) in enumerate(groups[name]):
            path, node = "", claim
            for tree, at in ((trees[g], i), (top, g)):
                for level in tree[:-1]:
                    first = at - at % 3
                    left, right = "".join(level[first:at]), "".join(level[at + 1:first + 3])
                    path += left + right
                    node = node and digest(left + node + right)
                    at //= 3
            found.append((id_, leaf, trees[g][-1][0], top[-1][0], digest(path), node))
    return found


def audited(spark, rows):
    table = spark.createDataFrame(rows, "doc long, source string, leaf string, claim string")
    columns = ["doc", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
    result = manifest.audit(table, "doc", "source").select(*columns, "verified").collect()
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in result)
    return [tuple(r)[:6] for r in result]


def test_manifest_of_odd_groups_matches_plain_tree(spark):
    rows = [(i, g, digest(f"{g}{i}"), digest(f"{g}{i}" if i % 3 else "changed"))
            for g, n in ((None, 2), ("", 1), ("a", 10), ("é", 28), ("z", 3)) for i in range(n)]
    rows += [(None, "a", digest("no id"), digest("no id")), (4, "a", digest("again"), None)] + [(7, "z", digest("same"), None)] * 2
    assert sorted(audited(spark, rows), key=repr) == sorted(expected_audit(rows), key=repr)
    assert audited(spark, []) == []


def test_manifest_of_more_rows_than_a_subtree_holds(spark):
    rows = [(i, "big", digest(str(i)), digest(str(i))) for i in range(2 * manifest.LEAVES + 2)] + [(0, "small", digest("x"), digest("y"))]
    assert sorted(audited(spark, rows)) == sorted(expected_audit(rows))


@pytest.mark.parametrize("height", range(6))
def test_addresses_fill_the_array_and_keep_subtrees_together(height):
    places = [manifest.address(height + 1, d, np.arange(3 ** d)) for d in range(height + 1)]
    assert sorted(np.concatenate(places)) == list(range(manifest.tree_size(height + 1)))
    if height == 3:  # two levels above, two in each subtree below
        assert [int(p[0]) for p in places] == [0, 1, 4, 5] and int(places[2][1]) == 8


def test_row_digest_marks_nulls_and_byte_lengths(spark):
    row = spark.createDataFrame([(12, None, "è\n", "")], "a int, b string, c string, d string")
    assert row.select(manifest.row_digest("a", "b", "c", "d")).first()[0] == digest("2:12-3:è\n0:")


def vectors_table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")


def test_nearest_vectors_finds_most_of_the_exact_neighbours(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(3000, 24)) * random.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    vectors[100:160] = vectors[100]  # copies: ties go to the smaller id
    table = vectors_table(spark, [(i, v.tolist(), 0) for i, v in enumerate(vectors)])
    found = {}
    for r in nearest_vectors.nearest_vectors(table.where("vec_id % 20 = 0"), table, k=20).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    exact = vectors.astype(np.float64)
    for query in range(0, 3000, 20):
        scores = (exact * exact[query]).sum(1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        assert len(found[query]) == 20
        assert [s for _, s in found[query]] == pytest.approx([scores[i] for i, _ in found[query]], abs=1e-12)
        hits += len(set(best) & {i for i, _ in found[query]})
    assert hits >= 0.95 * 20 * 150
    assert [i for i, _ in found[100]] == list(range(101, 121))


def test_nearest_vectors_leaves_out_what_cannot_be_compared(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 5), (2, [2.0, 0.0], 5), (2, [2.0, 0.0], 5), (3, [0.0, 0.0], 5), (4, None, 5), (5, [nan, 1.0], 5),
            (6, [1.0, None], 5), (7, [inf, 1.0], 5), (8, [1.0, 0.0, 0.0], 5), (None, [1.0, 1.0], 5), (9, [-1.0, 0.0], 5), (10, [], 5)]
    table = vectors_table(spark, rows)
    result = nearest_vectors.nearest_vectors(table, table, k=3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in result] == [(1, 1, 2, 2.0), (1, 2, 9, -1.0), (2, 1, 1, 2.0), (2, 2, 9, -2.0),
                                          (9, 1, 1, -1.0), (9, 2, 2, -2.0)]
    assert nearest_vectors.nearest_vectors(table.limit(0), table.limit(0)).collect() == []


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i + 1:] == b[i:] or a[i:] == b[i + 1:]


def expected_groups(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(rows)


@pytest.mark.parametrize("letters,min_length", [("ab", 6), ("abcdeé", 6), ("abc", 2)])
def test_spelling_groups_match_all_pairs(spark, letters, min_length):
    random = np.random.default_rng(len(letters))
    counts = {}
    for _ in range(500):
        word = "".join(random.choice(list(letters), random.integers(min_length, min_length + 4)))
        counts[word] = int(5 ** random.uniform(1, 5))
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    result = spelling.spelling_groups(table, min_length=min_length)
    assert sorted(tuple(r) for r in result.collect()) == expected_groups(counts)


def test_spelling_groups_leave_out_rare_short_and_missing_words(spark):
    rows = [("garden", 4), ("short", 90), (None, 9), ("flower", 5), ("flowers", 25)]
    table = spark.createDataFrame(rows, "word string, n long")
    assert sorted(map(tuple, spelling.spelling_groups(table).collect())) == [
        ("flower", "flowers", "flowers", 5, 1, 25), ("flowers", None, "flowers", 25, 1, None)]
    assert spelling.spelling_groups(table.limit(0)).collect() == []


def test_word_counts_take_whole_runs_of_any_text(spark):
    long = "Überall gärten2gärten " * 120_000 + "x" * (2 * spelling.PART)
    texts = [None, "", "one-two", "GARDEN garden ÀÉÎÕÜß àéîõüß naïveté", long]
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    want = Counter()
    for text in texts:
        words = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        want.update(w for w in (re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words) if len(w) >= 6)
    assert {r["word"]: r["n"] for r in spelling.word_counts(table).collect()} == want
