"""Token encoding, token alignment and spelling variants against plain versions of the same rules."""

from __future__ import annotations

import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from onboardkit.llm import byte_pairs, spelling, token_alignment
from onboardkit.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, ids string, n long, word string, row string, pair string"
# Invented texts: odd white space, marks of other tokenizers, several scripts, one very long word and gap.
TEXTS = [
    None, "", " ", "\n \t", "plain words, and more of them", "don't  stop\r\n\r\n  now ", "漢字かな交じり文 です", "é\xa0ñ　ß\x85x",
    "<|endoftext|> </s> <0x41> <unk>", "a▁b ▁ c", "🎉🎉 ok 1234567 αβγ δε", "x" * 30_000, " " * 30_000 + "end", "gap\n" * 40_000,
    "the same words the same words", "the same words the same words",
]


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "x", 1, "y", "z", "p") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None, None), rows[4]], SCHEMA)


def test_ids_are_those_of_whole_texts_and_decode_to_their_bytes(docs):
    import tiktoken
    ranks = _file("byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks),
                              special_tokens={})
    found = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        text = "no id" if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        assert row["ids"] == plain.encode_ordinary(text) and bytes(row["data"]) == text.encode()
    assert byte_pairs.encode(docs.limit(0), ranks).count() == 0


def test_cut_texts_have_the_ids_of_whole_ones(monkeypatch):
    codec = byte_pairs.BytePairCodec(_file("byte_bpe_50k.tiktoken"))
    random = np.random.default_rng(4)
    parts = ["a", "Be", "é", "漢", "12", " ", "   ", "\n", "\t", "\x85", "　", "'s", "'", "!", "\x1c", "don't", "\r\n"]
    texts = ["".join(random.choice(parts, random.integers(0, 40))) for _ in range(800)]
    wanted = [codec.encode(text).tolist() for text in texts]
    monkeypatch.setattr(byte_pairs, "LONG_GAP", 3)
    monkeypatch.setattr(byte_pairs, "_GAP", byte_pairs.re.compile(f"[{byte_pairs._SPACE}]{{3,}}"))
    monkeypatch.setattr(byte_pairs.cut_long, "__defaults__", (4, byte_pairs._BEFORE_SPACE))
    assert [codec.encode(text).tolist() for text in texts] == wanted


def test_white_space_beyond_what_the_pattern_can_take():
    codec = byte_pairs.BytePairCodec(_file("byte_bpe_50k.tiktoken"))
    text = "a" + "\n" * 1_500_000 + "b"
    assert codec.decode(codec.encode(text).tolist()) == text.encode()


def _plain_alignment(a, b, text):
    """Tokens, groups and links of one text, token by token."""
    ids = [side.encode([f" {text}"])[0] for side in (a, b)] if text else [[], []]
    given = [b"".join(side.spans.join(np.array([i])).tobytes() for i in found) for side, found in zip((a, b), ids, strict=True)]
    if not text or any(data != f" {text}".encode() for data in given):
        return [], [], [], []
    ends = [np.cumsum(side.spans.size[found]).tolist() for side, found in zip((a, b), ids, strict=True)]
    x = y = 0
    links, group, groups = [], ([], []), []
    while x < len(ids[0]):
        links.append((ids[0][x], ids[1][y]))
        step = ends[0][x] - ends[1][y]
        if step <= 0:
            group[0].append(ids[0][x])
            x += 1
        if step >= 0:
            group[1].append(ids[1][y])
            y += 1
        if not step:
            groups.append(group)
            group = ([], [])
    return *ids, groups, links


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 3])
def test_alignment_equals_a_walk_along_both_token_lists(spark, docs, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    files = _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model")
    a, b = token_alignment.ByteLevelTokens(files[0]), token_alignment.PieceTokens(files[1])
    texts = {k: text for k, text in enumerate(TEXTS) if k not in (11, 12, 13)}
    some = docs.where(docs.doc_id.isin(list(texts))).dropDuplicates(["doc_id"])
    scratch = Scratch(spark, "alignment-test")
    aligned = token_alignment.align(some, *files)
    plain = {k: _plain_alignment(a, b, text) for k, text in texts.items()}
    for row in aligned.collect():
        ids_a, ids_b, groups, links = plain[row["doc_id"]]
        assert (row["a_ids"], row["b_ids"]) == (ids_a, ids_b)
        assert list(zip(row["a_links"], row["b_links"], strict=True)) == links
        assert row["a_groups"] == [k for k, group in enumerate(groups) for _ in group[0]]
        assert row["b_groups"] == [k for k, group in enumerate(groups) for _ in group[1]]
    assert sum(bool(p[0]) for p in plain.values()) > 6 and not plain[9][0]
    counts = Counter(link for p in plain.values() for link in set(p[3]))
    most = {i: max(n for (j, _), n in counts.items() if j == i) for i, _ in counts}
    found = token_alignment.score_links(*token_alignment.summarise(some, *files, scratch), scratch)
    for row in found.collect():
        links = plain[row["doc_id"]][3]
        assert (row["n_links"], row["n_groups"]) == (len(links), len(plain[row["doc_id"]][2]))
        assert row["count_sum"] == sum(counts[link] for link in links)
        assert row["n_best"] == sum(counts[link] == most[link[0]] for link in links)
        assert (row["groups_sha256"] == "") == (not links)


def test_alignment_of_odd_tables(spark, docs):
    files = _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model")
    assert token_alignment.align(docs, *files).count() == docs.count()
    for part, pairs in ((docs.limit(0), 0), (docs.where("doc_id < 2"), 0), (docs.where("text = 'no id'"), 2)):
        summary, counts = token_alignment.summarise(part, *files, Scratch(spark, "alignment-test"))
        assert (summary.count(), counts.count()) == (part.count(), pairs)


def test_aligning_a_large_batch_takes_little_memory():
    # Invented texts of 3 KB each.
    texts = pa.array([f"{k} and some more words to read, " * 100 for k in range(1000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), texts], ["doc_id", "text"])
    aligned = token_alignment._aligned(iter([batch]), _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model"))
    next(aligned)
    tracemalloc.start()
    try:
        assert sum(len(part) for part in aligned) > 800
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_spelling_variants_equal_all_pairs(spark, docs):
    random = np.random.default_rng(5)
    base = ["banana", "bandana", "español", "grösser", "words", "sword", "letter", "latter", "später"]
    counts = Counter()
    for word in base:
        counts[word] += int(random.integers(20, 60))
        for _ in range(25):
            k = random.integers(0, len(word))
            letter = str(random.choice(list("abnésl")))
            counts[str(random.choice([word[:k] + word[k + 1:], word[:k] + letter + word[k:], word[:k] + letter + word[k + 1:]]))] += 2
    rows = [(k, f"{word.upper() if word.isascii() else word}. " * n) for k, (word, n) in enumerate(counts.items())]
    table = spark.createDataFrame([*rows, (None, None), (5, ""), (6, "12 - !")], "doc_id long, text string")
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in words if _one_edit(word, other)] for word in words}
    form = {word: min(found, key=lambda other: (-words[other], other)) for word, found in near.items() if found}
    form = {word: other for word, other in form.items() if words[other] >= 2 * words[word]}
    found = {row["word"]: row for row in spelling.spelling_variants(table).collect()}
    assert found.keys() == words.keys() and len(form) > 30
    for word, row in found.items():
        root = word
        while root in form:
            root = form[root]
        assert tuple(row) == (word, form.get(word), root, words[word], len(near[word]), words.get(form.get(word)))
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
    assert spelling.spelling_variants(docs).count() > 0
