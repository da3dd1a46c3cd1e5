import random

import pyarrow as pa
import regex

from leadhouse.llm import word_cache
from leadhouse.llm.bpe import SPLIT_PATTERN
from tests.llm.corpora import random_text


def test_split_words_preserves_split_pattern_matches():
    rng = random.Random(0)
    parts = [
        "a",
        "é",
        "1",
        ".",
        "'s",
        " ",
        " ",
        "\n",
        "\r",
        "\xa0",
        "\u2003",
        "\x1c",
        "漢",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 10))) for _ in range(5000)]
    word_lists = word_cache.split_words(
        pa.array(["skipped ", *texts], pa.binary()).slice(1)
    )
    for text, words in zip(texts, word_lists.to_pylist(), strict=True):
        matches = [
            match
            for word in words
            for match in regex.findall(SPLIT_PATTERN, word.decode())
        ]
        assert matches == regex.findall(SPLIT_PATTERN, text)


def test_each_word_is_computed_once_until_cache_is_full(monkeypatch):
    computed = []
    cache = word_cache.WordCache(
        lambda words: computed.extend(words) or [word.upper() for word in words],
        pa.binary(),
    )

    def assert_correct_results(seed):
        texts = [b"", random_text(seed, 900).encode()]
        results = cache.results(pa.array(texts)).to_pylist()
        assert [b"".join(words) for words in results] == [
            text.upper() for text in texts
        ]

    for seed in (1, 2, 1):
        assert_correct_results(seed)
    assert len(computed) == len(set(computed))
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 0)
    for seed in (3, 1):
        assert_correct_results(seed)
    assert len(computed) > len(set(computed))
