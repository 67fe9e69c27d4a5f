"""The quality rules and the language model against plain versions on small tables."""

import math
import random
from collections import Counter, defaultdict

import pytest

import cinegrid.llm.perplexity as perplexity

PIECES = ["the ", "a ", "of ", "sea ", "sand ", "tree ", "ing ", "er", "st", "on "]


def texts(n, seed=1, words=60):
    random.seed(seed)
    return ["".join(random.choices(PIECES, range(10, 0, -1), k=words)) for _ in range(n)]


def plain_model(rows, order=5):
    """Log10 chance of every n-gram by the same rules, with dictionaries."""
    levels = {order: Counter()}
    for text in rows:
        marked = "\x02" * (order - 1) + "".join("0" if c.isdigit() else c for c in text.lower()) + "\x03"
        levels[order].update(marked[i : i + order] for i in range(len(marked) - order + 1))
    times = Counter(levels[order])
    for k in range(order - 1, 0, -1):
        total = Counter()
        for g, n in times.items():
            total[g[1:]] += n
        kinds = Counter(g[1:] for g in times)
        times, levels[k] = total, {g: total[g] if g[0] == "\x02" else kinds[g] for g in total}
    chance = {"": 1 / 0x110000}
    for k in range(1, order + 1):
        n = Counter(levels[k].values())
        off = []
        for i in (1, 2, 3):
            d = i - (i + 1) * n[1] / (n[1] + 2 * n[2]) * n[i + 1] / n[i] if n[1] + 2 * n[2] and n[i] else -1
            off.append(d if 0.05 <= d <= i - 0.05 else i / 2)
        whole, passed = Counter(), defaultdict(float)
        for g, a in levels[k].items():
            whole[g[:-1]] += a
            passed[g[:-1]] += off[min(a, 3) - 1]
        chance = {g: (a - off[min(a, 3) - 1] + passed[g[:-1]] * chance[g[1:]]) / whole[g[:-1]] for g, a in levels[k].items()}
    return {g: math.log10(p) for g, p in chance.items()}


def surprise(text, model, order=5):
    marked = "\x02" * (order - 1) + "".join("0" if c.isdigit() else c for c in text.lower()) + "\x03"
    found = [model[marked[i : i + order]] for i in range(len(marked) - order + 1)]
    return -sum(found) / len(found)


def plain_counts(text):
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            inside |= set(range(i, i + 5))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@pytest.mark.parametrize("limit", [8_000_000, 400])  # the whole model at once, and languages cut into pieces
def test_counts_and_perplexities_equal_plain_versions(spark, docs, monkeypatch, limit):
    monkeypatch.setattr(perplexity, "ARRAY_GRAMS", limit)
    rows = list(enumerate(texts(40)))
    rows += [(100, None), (101, ""), (102, " \n\t"), (103, "a b c d e\na b c d e\n\na b c d e f"), (104, "Été | été\x00 #1 日本 語 <b>"), (105, "x " * 3000)]
    table = docs(*rows, rows[3]).repartition(4)
    got = {r["doc_id"]: r for r in perplexity.judge(table).collect()}
    assert len(got) == len(rows)
    model = plain_model([(t or "").replace("\x00", "\x01") for _, t in [*rows, rows[3]]])
    for i, text in rows:
        assert tuple(got[i][c] for c in COUNTS) == plain_counts(text or ""), text
        assert got[i]["surprise"] == pytest.approx(surprise((text or "").replace("\x00", "\x01"), model), abs=1e-5)


def test_noise_and_repetition_are_rejected(spark):
    random.seed(2)
    noise = "".join(random.choices("qxzjkvwpyb#;= ", k=400))
    rows = [(i, t, "en") for i, t in enumerate(texts(60, words=300))] + [(i + 100, t[::-1], "fr") for i, t in enumerate(texts(60, 2, 300))]
    rows += [(200, noise, "en"), (202, texts(1, 3, 300)[0], None), (203, "one two", "en"), (204, "of the " * 80, "en")]
    got = {r["doc_id"]: r["kept"] for r in perplexity.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [i for i, kept in got.items() if not kept and i < 200] == []
    assert [got[i] for i in (200, 202, 203, 204)] == [False, True, False, False]


def test_an_empty_table_has_no_verdicts(docs):
    assert perplexity.judge(docs((1, "x")).filter("doc_id > 1")).count() == 0
