"""Token counts, token files and packing against the tokenizer library itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightmart.llm import huffman, packing, tokens
from flightmart.session import work_path


@pytest.fixture(scope="module")
def expected(corpus, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    rows = corpus.select("doc_id", "text").collect()
    return {r.doc_id: np.array(library.encode(r.text or "", add_special_tokens=False).ids, dtype="<u4") for r in rows}


def test_counts_equal_the_library(corpus, tokenizer, expected):
    rows = tokens.token_report(corpus, tokenizer, limit=1024).collect()
    texts = {r.doc_id: r.text or "" for r in corpus.collect()}
    assert {r.doc_id: r.n_tokens for r in rows} == {d: len(ids) for d, ids in expected.items()}
    assert all(r.n_bytes == len(texts[r.doc_id].encode()) and r.over_limit == (r.n_tokens > 1024) for r in rows)


def test_counts_by_other_tokenizers(corpus):
    import sentencepiece

    for name in ("word_bpe_49k.json", "piece_bpe_32k.model"):
        path = tokens.default_tokenizer(name)
        if name.endswith("json"):
            library = Tokenizer.from_file(path)
            count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
        else:
            count = lambda t, m=sentencepiece.SentencePieceProcessor(model_file=path): len(m.encode(t))
        some = corpus.where("length(text) < 600")
        counted = some.select("text", tokens.count_tokens(F.col("text"), path).alias("n")).collect()
        assert counted and all(r.n == count(r.text) for r in counted)


def test_ids_of_odd_texts_equal_the_library(tokenizer, monkeypatch):
    """Made-up texts of every kind of neighbour, with a memo that is soon full."""
    monkeypatch.setattr(tokens, "GROUP_CHARS", 3_000)
    r = random.Random(1)
    parts = ["a", "Bc", "thé", "½", "5", "_", ".", "'s", "'", "\n", "\n\n", " ", "  ", "\t", "\r\n", "\xa0", "\x1c", "漢", "%%", "ɏ", "×", "\0", "<|endoftext|>", "\u0301", "٣", "\x85", "A\nB", "x.\nY"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(25))) for _ in range(20_000)] + [None]
    library = Tokenizer.from_file(tokenizer)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert list(tokens.TextEncoder(tokenizer, lengths_only=True, memo_pieces=2_000).encode(pa.array(texts))) == list(map(len, want))
    ids = tokens.TextEncoder(tokenizer, dtype="<u2", memo_pieces=2_000).encode(pa.array(texts))
    assert all(got == np.array(own, "<u2").tobytes() for got, own in zip(ids, want, strict=True))


def test_ids_beside_every_character_equal_the_library(tokenizer):
    """Made-up texts with each character inside a word, before a mark and after a line break."""
    characters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}b {c}. x.\n{c}o  {c}" for c in characters[i : i + 8]) for i in range(0, len(characters), 8)]
    library = Tokenizer.from_file(tokenizer)
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    ids = tokens.TextEncoder(tokenizer).encode(pa.array(texts))
    assert all(got == np.array(own, "<u4").tobytes() for got, own in zip(ids, want, strict=True))


def test_long_pieces_are_not_all_remembered(tokenizer):
    """Made-up texts without spaces, as in scripts that write none."""
    encoder = tokens.TextEncoder(tokenizer, memo_pieces=1_000)
    texts = [f"{i}漢字かな" * 500 for i in range(100)]
    library = Tokenizer.from_file(tokenizer)
    for _ in range(2):
        got = list(encoder.encode(pa.array(texts)))
        assert got == [np.array(library.encode(t).ids, "<u4").tobytes() for t in texts]
        assert encoder._pieces._known.nbytes <= 100 * 1_000


def test_words_are_not_split_by_the_library(tokenizer):
    """Only marks, numbers and the like need its costly splitting."""
    encoder, sent = tokens.TextEncoder(tokenizer), []
    encode = encoder._encode_whole
    encoder._encode_whole = lambda texts: sent.extend(texts) or encode(texts)
    list(encoder.encode(pa.array(["Kalomi senru, karu.\nSenru 12 (karu)!!"])))
    assert "12" in "".join(sent) and "senru" not in "".join(sent).lower()


def test_words_reach_the_library_once(tokenizer):
    """However often a word occurs and whatever marks follow it, only its first occurrence is encoded."""
    encoder, sent = tokens.TextEncoder(tokenizer), []
    for name in ("_encode_whole", "_encode_words"):
        encode = getattr(encoder, name)
        setattr(encoder, name, lambda texts, encode=encode: sent.extend(texts) or encode(texts))
    first = ["".join(p) for p in zip(["Kalomi senru", " karu"] * 50, [",", ".", "!!", ".\nKalomi", ""] * 20)]
    for _ in range(3):
        list(encoder.encode(pa.array([" senru".join(first)])))
    assert "".join(sent).count("karu") == 1


def test_token_files_return_every_document_in_order(spark, corpus, tokenizer, expected, monkeypatch):
    path = work_path(spark, "token-files")
    huffman.write_token_files(corpus, path, tokenizer)
    rows = huffman.read_token_files(spark, path).collect()
    assert len(rows) == len(expected)
    start = 0
    for row in sorted(rows, key=lambda r: r.doc_id):
        ids = np.append(expected[row.doc_id], 0).astype("<u4")
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)


def test_token_files_of_odd_tables(spark, no_documents, tokenizer):
    path = work_path(spark, "token-files")
    huffman.write_token_files(no_documents, path, tokenizer)
    assert huffman.read_token_files(spark, path).collect() == []
    rows = spark.createDataFrame([(None, "a b"), (4, None), (4, None)], "doc_id long, text string")
    path = work_path(spark, "token-files")
    huffman.write_token_files(rows, path, tokenizer)
    assert [(r.doc_id, r.start, r.n_tokens) for r in huffman.read_token_files(spark, path).orderBy("start").collect()] == [
        (None, 0, 3), (4, 3, 1), (4, 4, 1)
    ]


@pytest.mark.parametrize("n, skew", [(1, 1), (2, 1), (40, 2.0), (3000, 1.01), (5000, 1.0)])
def test_code_round_trip_and_optimal_lengths(n, skew):
    random = np.random.default_rng(n)
    counts = np.maximum(1, 1e12 / skew ** np.arange(n)).astype(np.int64)
    random.shuffle(counts)
    lengths = huffman.code_lengths(counts)
    assert lengths.max() <= huffman.MAX_BITS and (2.0 ** -lengths.astype(float)).sum() <= 1
    if n > 1:
        share = counts / counts.sum()
        assert (share * lengths).sum() < -(share * np.log2(share)).sum() + 1.01
    ids = random.integers(0, n, 5000)
    payload, offsets = huffman.encode_block(ids, huffman.canonical_codes(lengths), lengths)
    assert (huffman.decode_block(payload, offsets, len(ids), huffman.decoding_table(lengths)) == ids).all()


def test_packing_places_every_token_once(corpus, tokenizer, expected):
    rows = packing.pack_documents(corpus, tokenizer, capacity=256).collect()
    sequences: dict[int, list] = {}
    documents: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
        documents.setdefault(r.doc_id, []).append(r)
        ids = np.append(expected[r.doc_id], 0).astype("<u4")[r.start : r.start + r.length]
        assert len(ids) == r.length and zlib.crc32(ids.tobytes()) == r.ids_crc32
    for parts in sequences.values():
        end = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256
    for doc_id, ids in expected.items():
        parts = sorted(documents[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(len(parts))) and sum(r.length for r in parts) == len(ids) + 1
        assert all(r.length == 256 for r in parts[1:])
    space: list[int] = []  # first fit, longest first, by trying every sequence
    for length in sorted((r.length for r in rows), reverse=True):
        at = next((i for i, free in enumerate(space) if free >= length), len(space))
        space[at:at + 1] = [(space[at] if at < len(space) else 256) - length]
    assert len(sequences) <= len(space)


def test_packing_an_empty_table(no_documents, tokenizer):
    assert packing.pack_documents(no_documents, tokenizer).collect() == []


def test_best_fit_closes_the_fullest_when_too_many_are_open():
    placed = packing.best_fit([6, 5, 7, 3, 4], 10, open_limit=2)
    # The one with 3 free closes for none; the third opening closes the first (4 free against 5).
    assert placed == [(0, 0), (1, 0), (2, 0), (2, 7), (1, 5)]
