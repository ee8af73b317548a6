"""Collocations against counts of all phrases, on invented texts."""

import re
from collections import Counter, defaultdict

import numpy as np

from carestar.llm import phrases


def brute_force(rows, minimum, top):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(size))))
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= minimum}
        inner = lambda q: {q[i:j] for i in range(len(q)) for j in range(i + 2, len(q) + 1)} - {q}
        gone = {p for q, b in often.items() for p in inner(q) if b >= often[p]}
        ranked = []
        for p, a in often.items():
            if p not in gone:
                score, k = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_collocations_equal_counts_of_all_phrases(spark, monkeypatch):
    rng = np.random.default_rng(3)
    words = ["the", "The", "naïve", "x", "x", "of", "a\x01b", "Ünder", "one-two", "."] + [f"w{i}" for i in range(3)]
    texts = [" ".join(rng.choice(words, 200)) for _ in range(40)]
    texts += ["New York City, new york\tcity; " * 30, "a " * 500, "in the hot spot of " * 300, None, "", " .,\n", "odd"]
    rows = [(("en", "de", None)[i % 3], t) for i, t in enumerate(texts)]
    table = spark.createDataFrame([(*r, 1, "y") for r in rows], "lang string, text string, n int, phrase string").repartition(4)
    want = brute_force(rows, 12, 50)
    assert len(want) > 100
    assert sorted(map(tuple, phrases.collocations(table, 12, 50).collect())) == want
    monkeypatch.setattr(phrases, "GROUP_BYTES", 5000)  # phrases that cross many groups
    assert sorted(map(tuple, phrases.collocations(table, 12, 50).collect())) == want
    assert phrases.collocations(table.limit(0)).count() == 0


def test_prefixes_split_by_words():
    words = np.array([[1, 2, 0], [1, 2, 3], [1, 4, 0], [5, 0, 0]])
    found = {(tuple(words[row][:size]), n) for row, size, n in phrases.frequent_prefixes(words, np.array([2, 1, 1, 9]), 2, 0)}
    assert found == {((1,), 4), ((1, 2), 3), ((5,), 9)}
