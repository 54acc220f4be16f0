"""Importance resampling against a plain computation over all features."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from freshet.llm import resampling
from freshet.llm.resampling import importance, resample

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text, longest):
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 50 for run in runs]


def plain_weights(texts, target, longest):
    found = [plain_features(text, longest) for text in texts]
    source, aim = Counter(b for _, x in found for b in x), Counter(b for t in target for b in plain_features(t, longest)[1])
    all_source, all_aim = sum(source.values()) + 50, sum(aim.values()) + 50
    gain = [math.floor(1000 * math.log((aim[b] + 1) * all_source / ((source[b] + 1) * all_aim))) for b in range(50)]
    return [(n, len(x), sum(gain[b] for b in x) // max(1, len(x))) for n, x in found]


def made_up_texts():
    rng = random.Random(5)
    names = ["Éa", "ÉA", "b2", "B2", "中文", "the", "The", "x" * 100, "end"]
    odd = [None, "", "  ", "a-b_c", "the " * 20_000, "\x7f\x00!"]
    return odd + [rng.choice([" ", ", ", "\n"]).join(rng.choices(names, k=rng.randrange(40))) for _ in range(200)]


@pytest.mark.parametrize("longest, head", [(1, 20_000), (1, 2), (2, 50_000), (2, 3)])
def test_weights_equal_a_plain_computation_whatever_the_head_holds(docs_of, clashing, monkeypatch, longest, head):
    monkeypatch.setattr(resampling, "HEAD_WORDS", head)
    monkeypatch.setattr(resampling, "HEAD_PAIRS", head)
    monkeypatch.setattr(resampling, "TALLIED", head)
    texts, target = made_up_texts(), ["the end of the", None, "中文 b2"]
    found = importance(clashing(docs_of(texts)), docs_of(target), buckets=50, longest=longest).collect()
    assert [(r.n_words, r.n_features, r.weight) for r in sorted(found, key=lambda r: r.doc_id)] == plain_weights(
        texts, target, longest)


def test_draw_takes_the_highest_scores_and_settles_ties_by_id(spark):
    weighed = [(i, 20 + i % 3 - 1, 5, i * 7 % 300) for i in range(400)]
    found = resample(spark.createDataFrame(weighed, "doc_id long, n_words long, n_features long, weight long"),
                     percent=30, seed="s").collect()
    score = {}
    for i, _, _, weight in weighed:
        digits = int(hashlib.sha256(f"s:{i}".encode()).hexdigest()[:8], 16)
        score[i] = weight + math.floor(-1000 * math.log(-math.log((digits + 0.5) / 2**32)))
    able = sorted((i for i, n, _, _ in weighed if n >= 20), key=lambda i: (-score[i], i))
    drawn = {i: rank for rank, i in enumerate(able[:len(able) * 30 // 100], 1)}
    assert {r.doc_id: (r.score, r["rank"]) for r in found} == {i: (score[i], drawn.get(i)) for i in score}


def test_repeated_rows_and_missing_ids_are_drawn_once_each(spark):
    rows = spark.createDataFrame([(7, 30, 1, 0)] * 10 + [(None, 30, 1, 0)] * 10, "doc_id long, n_words long, n_features long, weight long")
    ranks = [r["rank"] for r in resample(rows, percent=50).collect()]
    assert len(ranks) == 20 and sorted(r for r in ranks if r) == list(range(1, 11))


def test_empty_tables(docs_of):
    assert resample(importance(docs_of([]), docs_of([]))).count() == 0
    found = resample(importance(docs_of(["a b"]), docs_of([]))).collect()
    assert [(r.n_features, r["rank"]) for r in found] == [(2, None)]
