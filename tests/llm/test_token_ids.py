"""Token ids against those of the tiktoken library, and back to the same bytes."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
import regex
import tiktoken

from forumlens.llm import jobs
from forumlens.llm.byte_bpe import SPLIT, ByteBpe, pieces, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))


@pytest.fixture(scope="module")
def expected(vocabulary):
    library = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    return lambda text: np.array(library.encode_ordinary(text), dtype="<u4").tobytes()


def test_random_texts(vocabulary, expected):
    rnd = random.Random(5)
    letters = "aab汉é =0-'s\n\t😀x"
    for _ in range(2_000):
        some = rnd.sample(letters, rnd.choice([1, 2, 3, len(letters)]))
        text = "".join(rnd.choices(some, k=rnd.choice([1, 5, 40, 100, 700])))
        assert vocabulary.encode(text) == expected(text), text


def test_every_character_is_split_alike_with_and_without_higher_ones():
    characters = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    for text in ("".join(characters), " ".join(characters), "a".join(characters), "  7".join(characters)):
        assert pieces(text) == regex.findall(SPLIT, text)
        assert pieces(text + "\U00020000") == regex.findall(SPLIT, text + "\U00020000")


def test_ids_without_a_token():
    some = ByteBpe({b"a": 0, b"bc": 2})
    assert some.decode(np.array([2, 0, 2], dtype="<u4")) == b"bcabc"
    assert some.decode(np.array([], dtype="<u4")) == b""
    with pytest.raises(ValueError):
        some.decode(np.array([1], dtype="<u4"))
    with pytest.raises(IndexError):
        some.decode(np.array([3], dtype="<u4"))


@pytest.mark.parametrize("unit", ["a", "=", "é", "汉字", "ab", "\n", "the", "0"])
def test_long_pieces(vocabulary, expected, unit):
    text = unit * 20_011
    assert vocabulary.encode(text) == expected(text)


def test_job(spark, scratch, expected):
    rnd = random.Random(6)
    texts = [None, "", " ", "<|endoftext|>", "it's  2027   　x", "\x1c\x00", "Größe 汉字，テスト", "word " * 900_000]
    texts += ["".join(chr(rnd.choice([*range(32, 127), *range(0xA0, 0x2000)])) for _ in range(300)) for _ in range(30)]
    rows = list(enumerate(texts)) + [(3, texts[3])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = sorted(map(tuple, jobs.token_ids(spark, scratch).collect()))
    digest = lambda b: sha256(b).hexdigest()
    ids = [(i, expected(t or "")) for i, t in rows]
    assert found == sorted((i, len(b) // 4, digest(b), digest((texts[i] or "").encode())) for i, b in ids)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert jobs.token_ids(spark, scratch).collect() == []
