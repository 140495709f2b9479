import hashlib
import os
from collections import Counter, defaultdict

import pytest

from furrow.llm import token_alignment as T

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "a", "Hello world, it's information.", "Hello  world\n\n  next line\t tab \n", "  leading", "trailing  ", "trailing ", "naïve café　中文 字符 テスト",
    "<|endoftext|> <s> </s> <unk>", "a literal ▁ mark", "ends in é", "x  y  z   q", "\n", "\r\n\r\nwin", "😀 emoji👍🏽 run", "don't we'll I'M", "tab\x1c sep", "é é é",
    "9,999.50 $ #tag @me", "word " * 300, "nospace" * 400, "The quick brown fox", "The quick brown fox", "ﬁ ligature", "a\x00b null byte",
]


def encodings(text, pair, first, second):
    """Tokens of the whole text at once, as (id, start, end), or nothing."""
    if not text:
        return None
    whole, out = (" " + text).encode(), []
    for ids, tokens in ((first.encode(" " + text, add_special_tokens=False).ids, pair.a), (second.encode(text), pair.b)):
        at, spans = 0, []
        for i in ids:
            spans.append((i, at, at + int(tokens.size[i])))
            at = spans[-1][2]
        if b"".join(tokens.bytes[tokens.start[i]:tokens.start[i] + tokens.size[i]].tobytes() for i in ids) != whole:
            return None
        out.append(spans)
    return out


def expected(rows, pair):
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    found, count = [], Counter()
    for _, text in rows:
        e = encodings(text, pair, first, second)
        links = [(x[0], y[0]) for x in e[0] for y in e[1] if x[1] < y[2] and y[1] < x[2]] if e else []
        found.append((e, links))
        count.update(set(links))
    top = defaultdict(int)
    for (a, _), n in count.items():
        top[a] = max(top[a], n)
    out = []
    for (key, _), (e, links) in zip(rows, found):
        if not e:
            out.append((key, 0, 0, 0, 0, "", 0, 0))
            continue
        ends = sorted({x[2] for x in e[0]} & {y[2] for y in e[1]})
        groups = [[[str(t[0]) for t in side if lo < t[2] <= hi] for side in e] for lo, hi in zip([0, *ends], ends)]
        text = ";".join("|".join(",".join(side) for side in g) for g in groups)
        out.append((key, len(e[0]), len(e[1]), len(ends), len(links), hashlib.sha256(text.encode()).hexdigest(), sum(count[x] == top[x[0]] for x in links), sum(count[x] for x in links)))
    return out


@pytest.mark.parametrize("at_once", [3_000_000, 40])
def test_equals_whole_texts_compared_token_by_token(spark, monkeypatch, at_once):
    monkeypatch.setattr(T, "PAIRS_AT_ONCE", at_once)
    monkeypatch.setattr(T, "_CHUNK", 300)
    monkeypatch.setattr(T, "_PART", 50)
    pair = T.load(*FILES)
    rows = [*enumerate(TEXTS), (3, "a"), (None, "no id")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_a int").repartition(3)
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted((tuple(r) for r in T.align(df, pair).collect()), key=key) == sorted(expected(rows, pair), key=key)


def test_empty_table(spark):
    assert T.align(spark.createDataFrame([], "doc_id long, text string"), T.load(*FILES)).collect() == []
