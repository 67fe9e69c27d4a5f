"""Short texts' fingerprints, texts with special tokens, and article parts with telling names."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from cinegrid.llm import improbable, main_text, pivots, token_files


def test_short_texts_resemble_their_edited_versions():
    random.seed(3)
    words = ["".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=random.randint(2, 9))) for _ in range(3000)]
    ranks = np.arange(improbable.ENTROPIES, dtype=np.int32)
    for size in (60, 100, 126, 127, 200, 400, 511, 512, 700):
        texts = [" ".join(random.choices(words, k=size))[:size] for _ in range(101)]
        edited = [t[: size - size // 3] + n[: size // 3] for t, n in zip(texts, texts[1:])]
        own, after = improbable.digests(texts, ranks), improbable.digests(edited, ranks)
        assert sum(improbable.likeness(a, b) > 0 for a, b in zip(own, after)) >= 95, size
        assert sum(improbable.likeness(a, b) > 0.05 for a, b in zip(own, own[1:])) <= 2, size
    assert improbable.likeness(*improbable.digests(["", "x"], ranks)) == 0 == len(improbable.digests([""], ranks)[0])


def test_special_tokens_are_encoded_as_the_tokenizer_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = ["a <|endoftext|> b", "<|endoftext|>", "<|endoftext|> b c", "a b<|endoftext|>c d", "a b c", ""]
    with open(path) as f:
        got = token_files.Encoder(f.read()).encode(texts)
    assert [g.tolist() for g in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_parts_of_an_article_stay_unless_their_name_is_about_other_things():
    page = "<body><article><h1>Title</h1>%s<p>The end of the story, at last.</p></article></body>"
    for name, stays in (("social-impact", True), ("related-work", True), ("search-results-2020", True), ("related-posts", False), ("ad", False), ("commentList", False)):
        text = main_text.main_text(page % f"<section class='{name}'><p>Some words, in a part of their own.</p></section>")
        assert ("Some words" in text) == stays, name


def test_near_copies_share_pivots_among_the_most_pivots():
    rng = np.random.default_rng(1)

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    centres = unit(rng.normal(size=(pivots.MAX_PIVOTS, 64)))
    a = unit(rng.normal(size=(400, 64)))
    away = rng.normal(size=a.shape)
    b = 0.9 * a + np.sqrt(1 - 0.81) * unit(away - (away * a).sum(axis=1, keepdims=True) * a)  # cosine 0.9
    near = [np.argpartition(-(x @ centres.T), pivots.NEAREST, axis=1)[:, : pivots.NEAREST] for x in (a, b)]
    shared = [len(np.intersect1d(p, q)) for p, q in zip(*near)]
    assert np.mean(np.array(shared) >= pivots.SHARED) >= 0.95
