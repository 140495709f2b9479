"""Encoding against an exhaustive search and exact round trips. Texts are made up."""

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest

from furrow.llm import pieces

TEXTS = ["", None, " ", "Hello  world\n x", "a\n\nb", "\n", "  two  ", "▁ mark ▁", "\U0001f600 café 中文\x00\t", "x" * 5000, "The the THE the"]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_round_trip(vocabulary):
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choice("ab \né中.T") for _ in range(rng.randrange(200))) for _ in range(300)]
    ids, at = pieces.encode(pa.array(texts), vocabulary)
    assert pieces.decode(ids, at, vocabulary).to_pylist() == [t or "" for t in texts]


def test_ids_are_those_of_the_library(vocabulary):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(5)
    words = ["information", "the", "don't", "internationalisation", "naïve", "中文", "x_y=3;\r", "aaaaaaa", "12,345.67", "\U0001f600", "Straße", "\x00"]
    texts = [t for t in TEXTS if t and "▁" not in t] + ["".join(rng.choice(words) + rng.choice(["", " ", "  ", "\n", ". "]) for _ in range(rng.randrange(1, 60))) for _ in range(300)]
    texts += ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789ABCDEFé") for _ in range(n)) for n in (255, 256, 257, 3000)]
    ids, at = pieces.encode(pa.array(texts), vocabulary)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == library.encode(texts)


def test_a_megabyte_without_spaces(vocabulary):
    text = "".join(random.Random(3).choices("abcdefghijklmnop", k=1_000_000))
    begun = time.process_time()
    ids, at = pieces.encode(pa.array([text]), vocabulary)
    assert pieces.decode(ids, at, vocabulary).to_pylist() == [text]
    assert time.process_time() - begun < 20


def test_best_total_score(vocabulary):
    """With scores that add up, as unigram vocabularies have."""
    rng = np.random.default_rng(1)
    v = pieces.Vocabulary(vocabulary.text, -rng.random(len(vocabulary.text)) * 10, vocabulary.byte_ids, vocabulary.listed)
    listed = {v.text[i]: v.score[i] for i in np.flatnonzero(v.listed)}
    assert vocabulary.merges and not v.merges

    def best(word):
        top = [0.0] + [-np.inf] * len(word)
        for e in range(1, len(word) + 1):
            for s in range(e):
                score = listed.get(word[s:e], v.byte_score if e - s == 1 else -np.inf)
                top[e] = max(top[e], top[s] + score)
        return top[-1]

    words = ["".join(random.Random(i).choice("theaionsréz") for _ in range(i % 17 + 1)) for i in range(200)]
    ids, at = pieces.encode(pa.array(words), v)
    for i, word in enumerate(words):
        got = [v.score[x] if v.listed[x] else v.byte_score for x in ids[at[i]:at[i + 1]]]
        assert abs(sum(got) - best(b" " + word.encode())) < 1e-6


def test_whole_table(spark):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    rows = pieces.encode_texts(df, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert len(rows) == len(TEXTS) and all(r.exact and r.n_tokens == len(r.token_ids) for r in rows)
    assert pieces.encode_texts(df.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect() == []
