"""Operators over whole collections: ranked search, spelling variants and mixing, against plain versions."""

import math
import random
import re
from collections import Counter, defaultdict

from landmerge.llm import mixture, ranked_search, spelling

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return (text or "").encode().lower().decode()


def plainly_ranked(docs, items):
    """Every document scored for every item."""
    bags = [(i, Counter(TERMS.findall(lowered(text)))) for i, text in docs]
    bags = [(i, bag, bag.total()) for i, bag in bags if bag]
    total, found = sum(n for _, _, n in bags), []
    df = Counter(term for _, bag, _ in bags for term in bag)
    for item, text in dict.fromkeys(items):
        scored = []
        for i, bag, n in bags:
            m = 25 + 75 * n * len(bags) // total
            score = 0
            for term in TERMS.findall(lowered(text)):
                weight = math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * df[term] + 1)))
                score += weight * (1_000_000_000 * bag[term] // (1000 * bag[term] + 8 * m))
            if score > 0:
                scored.append((-score, i is not None, i or 0, i))
        found += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:10], 1)]
    return sorted(found, key=str)


def texts(seed, count, words):
    draw = random.Random(seed)
    vocabulary = ["the", "of", "É2", "ab-c", "x_y", "Zoo", *("".join(draw.choices("abcde", k=3)) for _ in range(60))]
    return [" ".join(draw.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=draw.randint(0, words))) for _ in range(count)]


def test_search_finds_the_best_of_all_documents(spark, monkeypatch):
    docs = list(enumerate(texts(1, 600, 40)))
    docs += [(None, "the zoo"), (7, docs[7][1]), (7, "of zoo"), (900, None), (901, ""), (902, "zoo " * 20_000), *((i, "the same text") for i in range(950, 970))]
    items = [(i, text) for i, text in enumerate(texts(2, 30, 12))]
    items += [(3, items[3][1]), (40, None), (41, "?!"), (42, "unknownword"), (None, "the zoo of"), (43, "same same text")]
    docs_table = spark.createDataFrame(docs, "doc_id BIGINT, text STRING").selectExpr("*", "1 AS score", "2 AS item")
    items_table = spark.createDataFrame(items, "item_id BIGINT, text STRING").selectExpr("*", "'x' AS rank")
    expected = plainly_ranked(docs, items)
    assert sorted(map(tuple, ranked_search.ranked(docs_table, items_table).collect()), key=str) == expected
    # The same in several passes, groups and shards, with thresholds from few documents.
    for name, value in {"PASS_TERMS": 60, "GROUP_TERMS": 20, "SHARD": 64, "SAMPLE": 100, "BLOCK": 4}.items():
        monkeypatch.setattr(ranked_search, name, value)
    assert sorted(map(tuple, ranked_search.ranked(docs_table, items_table).collect()), key=str) == expected
    assert ranked_search.ranked(docs_table.limit(0), items_table).isEmpty()
    assert ranked_search.ranked(docs_table, items_table.limit(0)).isEmpty()


def test_search_passes_over_blocks():
    draw = random.Random(4)
    groups = [[draw.randint(0, 29) for _ in range(6)] for _ in range(20)]
    values = ranked_search.np.zeros((2000, 30), "int32")
    for row in values:
        for term in draw.choice(groups):
            row[term] = draw.randint(1, 900)
    terms = ranked_search.np.array(sorted(set(groups[0])))
    query = ranked_search.Query(0, terms, ranked_search.np.full(len(terms), 5))
    scores = values[:, terms].astype(int) @ query.weights
    least = int(sorted(scores)[-10])
    docs, found = ranked_search.Shard(values, [terms] * 30).search(query, least)
    assert set(docs) >= set((scores >= least).nonzero()[0]) and (found == scores[docs]).all()
    assert len(docs) < 500


def distance(a, b):
    """Inserted, deleted and replaced letters between two words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_near_words():
    draw = random.Random(6)
    words = {"".join(draw.choices("abné", k=draw.randint(1, 6))) for _ in range(900)}
    trie = spelling.Trie(dict.fromkeys(words, 1))
    for word in sorted(words)[::7]:
        assert trie.near(word) == {other for other in words if distance(word, other) == 1}


def plain_variants(texts):
    n = Counter(word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", lowered(text)))
    n = {word: count for word, count in n.items() if len(word) >= 6 and count >= 5}
    near = {word: [other for other in n if spelling.near(word, other)] for word in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-n[other], other), default=None)
        form[word] = best if best and n[best] >= 5 * n[word] else None
    rows = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return rows


def test_variants_of_words(spark):
    draw = random.Random(8)
    stems = ["Gramatik", "gramatik", "grammatik", "grammatiks", "señores", "señoras", "lettre", "letters", "hammer", "hammers", "hamers", "short"]
    counts = [5, 6, 250, 31, 40, 7, 5, 200, 160, 30, 5, 99]
    words = [word for word, count in zip(stems, counts, strict=True) for _ in range(count)]
    words += ["x" * 3000] * 5 + ["x" * 3001] * 30
    draw.shuffle(words)
    rows = [" 1,".join(words[i : i + 9]) for i in range(0, len(words), 9)]
    table = spark.createDataFrame([(1, t) for t in [*rows, None, "", rows[0], rows[0]]], "n INT, text STRING")
    expected = plain_variants([*rows, rows[0], rows[0]])
    assert any(form for _, form, *_ in expected) and any(root != form for _, form, root, *_ in expected if form)
    # One part, and a trie that is cut up to its leaves.
    for part_words in (50_000, 2):
        assert set(map(tuple, spelling.variants(table, part_words).collect())) == expected
    assert spelling.variants(table.limit(0)).isEmpty()


def test_mixture_meets_its_targets(spark):
    sources = {"a": 300, "B": 40, "é": 500, "z": 30, None: 200}
    draw = random.Random(9)
    rows = [(i, source, "good words of the text " * draw.randint(0, 30)) for source, n in sources.items() for i in range(n)]
    rows += [(None, "a", None), (1, "a", ""), (3, "odd", None), rows[5], rows[5]]
    table = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, text STRING").selectExpr("*", "0 AS size", "'x' AS quality", "1 AS slice")
    found = mixture.mix(table).collect()
    assert sorted(r["size"] for r in found) == sorted(len((text or "").split()) for *_, text in rows)
    sizes, taken = Counter(), defaultdict(int)
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    level, weights = 0.0, dict(zip(order, [5, 2, 1] * 2, strict=False))
    for _ in range(9):
        full = [s for s in order if 2 * sizes[s] <= level * weights[s]]
        level = (1.5 * sizes.total() - sum(2 * sizes[s] for s in full)) / sum(weights[s] for s in order if s not in full)
    expected = {sizes[s]: min(2 * sizes[s], level * weights[s]) for s in order}
    for row in found:
        assert math.isclose(row["target"], expected[row["source_size"]])
        assert row["taken"] in {k * row["size"] for k in range(3)}
        taken[row["source_size"]] += row["taken"]
    assert all(abs(taken[size] - target) <= 75 for size, target in expected.items())
    assert sorted(map(tuple, mixture.mix(table.repartition(7)).collect()), key=str) == sorted(map(tuple, found), key=str)
    assert mixture.mix(table.limit(0)).isEmpty()


def test_better_texts_are_taken_more_often(spark):
    good, bad = "the good words of a text " * 10, "### ### zzz " * 20
    table = spark.createDataFrame([(i, "a", good if i % 2 else bad) for i in range(2000)], "doc_id BIGINT, source STRING, text STRING")
    taken = Counter(row["doc_id"] % 2 for row in mixture.mix(table, share=0.5).collect() if row["taken"])
    assert taken[1] > 1.3 * taken[0] > 0
