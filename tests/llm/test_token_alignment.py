"""Token alignment against whole texts tokenized in one piece and compared byte by byte. Odd texts are made up."""

from __future__ import annotations

import collections
import hashlib
import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlens.llm.token_alignment import _byte_level, align_tokens

ODD = [None, "", " ", "  two  spaces ", "a\U0001F600b é 漢漢 \x01\n\n x", "don't stop\tnow   x   y  z", "<|endoftext|> <s> <0x41> </s>",
       "a ▁ b", "good words ▁bad more words", "é ﬁ ½ 　 全角", "\U0001F469‍\U0001F469‍\U0001F467 ok", "x" * 5000, "\r\n", "ab " * 3000, "ÿ\u0085 \u0085a b"]


@pytest.fixture(scope="module")
def files() -> list[bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, f), "rb").read() for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(docs, files):
    a, b = Tokenizer.from_buffer(files[0]), SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    values, aligned, holders = _byte_level(), {}, collections.Counter()
    for doc, text in docs:
        whole = (" " + (text or "")).encode()
        ids = [a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")]
        parts = [[bytes(values[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
        if not text or any(b"".join(p) != whole for p in parts):
            ids, parts = [[], []], [[], []]
        ends = []
        for side in parts:
            ends.append([0])
            for part in side:
                ends[-1].append(ends[-1][-1] + len(part))
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = ["|".join(",".join(str(i) for i, e in zip(side, end[1:]) if x < e <= y) for side, end in zip(ids, ends))
                  for x, y in zip(common, common[1:])] if len(whole) < 3000 else None
        links, j = [], 0
        for i in range(len(ids[0])):
            while ends[1][j + 1] <= ends[0][i]:
                j += 1
            k = j
            while k < len(ids[1]) and ends[1][k] < ends[0][i + 1]:
                links.append((ids[0][i], ids[1][k]))
                k += 1
        holders.update(set(links))
        aligned[doc] = (*map(len, ids), len(common) - 1, links, groups)
    best = collections.Counter()
    for (i, _), n in holders.items():
        best[i] = max(best[i], n)
    return {doc: (n_a, n_b, n_groups, len(links), sum(holders[x] == best[x[0]] for x in links), sum(holders[x] for x in links),
                  None if groups is None else hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for doc, (n_a, n_b, n_groups, links, groups) in aligned.items()}


@pytest.mark.parametrize("known", [1 << 21, 50])
def test_alignment_matches_brute_force(spark, small_dir, files, known, monkeypatch):
    monkeypatch.setattr("cohortlens.llm.token_alignment.KNOWN", known)
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    docs += [(-1 - i, text) for i, text in enumerate(ODD)]
    rows = align_tokens(spark.createDataFrame(docs, "doc_id long, text string"), *files).collect()
    wanted = brute_force(docs, files)
    assert len(rows) == len(docs)
    for row in rows:
        want = wanted[row["doc_id"]]
        assert tuple(row)[1:7] == want[:6], row["doc_id"]
        assert want[6] is None or row["groups_sha256"] == want[6], row["doc_id"]


def test_alignment_of_odd_rows(spark, odd_docs, no_docs, files):
    rows = align_tokens(odd_docs, *files).collect()
    assert len(rows) == odd_docs.count()
    assert len({tuple(r) for r in rows if r["doc_id"] == 2}) == 1
    assert all(r["n_links"] == 0 and r["groups_sha256"] == "" for r in rows if r["doc_id"] in (3, 4))
    assert align_tokens(no_docs, *files).count() == 0
