"""All stages in a row, on a small corpus with odd rows."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from onboardkit.llm.queries import tokenizer_file

# The credential is made up for this test.
SECRET = "q7Xw93kdLm20ZpRt"


def _text(seed: int, words: int = 60) -> str:
    return " ".join(f"w{k}x" for k in np.random.default_rng(seed).integers(0, 5000, words))


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    # Lengths vary, so that only the marks of the bad ones tell them apart.
    good = {k: _text(k, 40 + 3 * k) for k in range(120)}
    good[7] += f" password={SECRET}"
    good[8] = _text(8, 30_000)
    bad = {200 + k: _text(500 + k) + " ### $$$ |||" * 20 for k in range(60)}
    rows = [(k, text, "en", f"s{k % 5}", len(text), k) for k, text in (good | bad).items()]
    rows += [(300 + k, good[3], "en", "copies", 1, None) for k in range(40)]
    rows += [(400, good[4] + " more", None, None, None, None), (5, good[5], "en", "s0", 1, 5)]
    rows += [(500, None, "en", "s1", None, None), (501, "", None, None, 0, None), (502, "too short", "en", "s1", 9, None),
             (None, _text(900), "en", "s1", 1, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _tokens int") \
        .write.parquet(os.path.join(tmp_path, "documents.parquet"))
    marks = [(k, int(k < 200), 0) for k in [*good, *bad] if k % 4]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(os.path.join(tmp_path, "labels.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("sequence_id", "offset").collect()
    assert {r["doc_id"] for r in pieces} == {None, *good}
    tokens, ids = {}, {}
    for r in sorted(pieces, key=lambda r: r["start"]):
        tokens[r["doc_id"]] = r["doc_tokens"]
        ids.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    # Every document is there once and whole, without its credential.
    assert all(len(ids[k]) == n for k, n in tokens.items())
    read = Tokenizer.from_file(tokenizer_file()).decode(ids[7]).lower().replace("</w>", "").replace(" ", "")
    assert good[7].split()[0] in read and SECRET.lower() not in read
    filled = {}
    for r in pieces:
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 2048
