"""Token ids and token counts of whole texts, by a tokenizer file.

A byte-level BPE tokenizer never merges across a space that is followed by a
visible character, so a text may be cut there without changing its ids. Texts
are cut at all these places, and a worker remembers the ids of the pieces. New
ones are cut once more, between a word and the punctuation or single line break
beside it, so that each distinct word is encoded once per worker. Cutting,
looking up and joining are done on Arrow columns. Tokenizers without that
guarantee encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct pieces, and as many words, that a worker remembers: those seen most.
MEMO_PIECES = 500_000
#: Bytes that a remembered piece and its ids may take on average; usually it is about 40.
MEMO_BYTES = 100
#: Words that are handed to the tokenizer library as one text.
RUN_WORDS = 64
#: Texts are handled in groups of about so many bytes.
GROUP_CHARS = 3_000_000
#: Groups that are encoded together.
ENCODED_GROUPS = 3

# White space and more: a space before any of these is no place to cut.
_BLANK = r"\x00-\x20\x{85}\pZ"
# Never joined with a letter before them.
_MARKS = r"""!-/:-@\[-`{-~"""


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _spelling() -> np.ndarray:
    """The character by which a byte-level tokenizer spells each byte: visible ones stand for themselves."""
    own = np.r_[33:127, 161:173, 174:256]
    others = np.setdiff1d(np.arange(256), own)
    spelling = np.arange(256, dtype="<u4")
    spelling[others] = 256 + np.arange(len(others))
    return spelling


_SPELLING = _spelling()


def _spelt(text: str) -> str:
    """A text's UTF-8 bytes as a byte-level tokenizer spells them."""
    return _SPELLING[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-32-le")


def _binary(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Ids as one binary value per end; the first value begins at 0."""
    offsets = pa.array(np.append(0, ends * ids.itemsize), pa.int64()).cast(pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(ids))])


class _Memo:
    """The ids of strings; ``learn`` gives those of new ones.

    The most seen are kept when there are over ``limit``, or fewer but long ones.
    """

    def __init__(self, learn: Callable[[pa.Array], pa.Array], limit: int):
        self._learn, self._limit = learn, limit
        self._known, self._ids, self._seen = pa.array([], pa.string()), pa.array([], pa.binary()), np.zeros(0, dtype=np.int64)

    def joined(self, rows: pa.ListArray) -> pa.Array:
        """The ids of all strings of each row, joined."""
        # Encoded together, known strings keep their numbers and new ones follow.
        coded = pa.chunked_array([self._known, rows.flatten()]).dictionary_encode().chunks[-1]
        known, at = coded.dictionary, coded.indices
        ids = self._ids
        if len(known) > len(self._known):
            ids = pa.concat_arrays([ids, self._learn(known[len(self._known) :])])
        found = ids.take(at)
        seen = np.bincount(at.to_numpy(), minlength=len(known))
        seen[: len(self._seen)] += self._seen
        self._known, self._ids, self._seen = known, ids, seen
        while len(self._seen) > self._limit or self._known.nbytes + self._ids.nbytes > MEMO_BYTES * self._limit:
            self._seen = self._seen >> 1
            kept = self._seen > 0
            self._known, self._ids, self._seen = self._known.filter(pa.array(kept)), self._ids.filter(pa.array(kept)), self._seen[kept]
        _, offsets, data = found.buffers()
        ends = np.frombuffer(offsets, np.int32)[found.offset :][rows.offsets.to_numpy() - rows.offsets[0].as_py()]
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), data])


class TextEncoder:
    """Encodes texts exactly as the tokenizer library does, without added ids.

    Ids are given as bytes of the numpy type ``dtype``, or with ``lengths_only``
    as their number.
    """

    def __init__(self, path: str, lengths_only: bool = False, dtype: str = "<u4", memo_pieces: int = MEMO_PIECES):
        self._lengths_only = lengths_only
        self._dtype = np.dtype(dtype)
        self._words = _Memo(self._learn_words, memo_pieces)
        self._pieces = _Memo(self._learn_pieces, memo_pieces)
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode_whole = lambda texts: model.encode(texts, num_threads=1)
            self._entire = ""
            return
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        library = Tokenizer.from_file(path)
        library.no_truncation()
        library.no_padding()
        self._encode_whole = lambda texts: [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]
        settings = json.loads(library.to_str())
        split = settings["pre_tokenizer"] or {}
        separable = (
            settings["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and not split.get("add_prefix_space")
            and split.get("use_regex", True)
        )
        # Texts in which this is found are encoded whole (all of them, if no place to cut is certain). Added tokens
        # change how the text around them is split; the other characters mark places in texts.
        self._entire = "|".join([r"[\x00\x01]", *(re.escape(t["content"]) for t in settings["added_tokens"])]) if separable else ""
        self._line_break = library.token_to_id("Ċ")
        words = Tokenizer(library.model)
        # Words need no splitting, which costs the library more than the merges: only their bytes as it spells them.
        self._encode_words = lambda texts: [e.ids for e in words.encode_batch_fast(list(map(_spelt, texts)), add_special_tokens=False)]

    def _whole(self, texts: list[str]) -> pa.Array:
        """The ids of texts that the library encodes one by one."""
        encoded = self._encode_whole(texts)
        ids = np.concatenate([np.empty(0, self._dtype), *(np.array(i, self._dtype) for i in encoded)])
        return _binary(ids, np.cumsum([len(i) for i in encoded], dtype=np.int64))

    def _joined(self, texts: list[str], encode: Callable[[list[str]], list[list[int]]]) -> pa.Array:
        """The ids of texts without white space inside, joined by line breaks in short runs, which are encoded fastest."""
        runs = ["\n".join([*texts[i : i + RUN_WORDS], ""]) for i in range(0, len(texts), RUN_WORDS)]
        ids = np.concatenate([np.empty(0, self._dtype), *(np.array(i, self._dtype) for i in encode(runs))])
        breaks = ids == self._line_break
        ends = np.flatnonzero(breaks)
        # A break that was merged with something is missing here.
        return _binary(ids[~breaks], ends - np.arange(len(ends))) if len(ends) == len(texts) else self._whole(texts)

    def _learn_words(self, words: pa.Array) -> pa.Array:
        """The ids of new words, marks and numbers, most with the space before them."""
        letters = pc.match_substring_regex(words, r"^ ?\pL+$")
        plain = pc.and_not(pc.match_substring_regex(words, f"^ ?[^{_BLANK}]+$"), letters)
        odd = pc.invert(pc.or_(letters, plain))
        return _in_order([
            (letters, self._joined(words.filter(letters).to_pylist(), self._encode_words)),
            (plain, self._joined(words.filter(plain).to_pylist(), self._encode_whole)),
            (odd, self._whole(words.filter(odd).to_pylist())),
        ])

    def _learn_pieces(self, pieces: pa.Array) -> pa.Array:
        """The ids of new pieces, which lack the space before them; one that had none begins with a zero character."""
        texts = pc.replace_substring(pc.binary_join_element_wise("", pieces, " "), " \0", "")
        # Cut after a word, and between a single line break and a word.
        texts = pc.replace_substring_regex(texts, rf"(\pL)([{_MARKS}\n])", "\\1\0\\2")
        texts = pc.replace_substring_regex(texts, rf"([{_MARKS}\x00]\n)(\pL)", "\\1\0\\2")
        return self._words.joined(pc.split_pattern(texts, "\0"))

    def encode_groups(self, texts: pa.Array) -> Iterator[pa.Array]:
        """The ids of each text, or their number, as columns for consecutive groups of texts. A null text has none."""
        # Groups of like size, since each one looks through all that is remembered.
        count = -(-texts.nbytes // (ENCODED_GROUPS * GROUP_CHARS))
        for start, end in _groups(texts, texts.nbytes // max(count, 1) + 1):
            group = pc.fill_null(texts.slice(start, end - start).cast(pa.string()), "")
            whole = pc.match_substring_regex(group, self._entire)
            uneven = pc.and_not(pc.match_substring_regex(group, f" (?:[{_BLANK}]|$)"), whole)
            even = pc.invert(pc.or_(whole, uneven))
            parts = []
            if even.true_count:
                parts.append((even, self._pieces.joined(pc.split_pattern(_marked(group.filter(even)), " "))))
            if uneven.true_count:
                cut = pc.replace_substring_regex(_marked(group.filter(uneven)), f" ([^{_BLANK}])", "\1\\1")
                parts.append((uneven, self._pieces.joined(pc.split_pattern(cut, "\1"))))
            if whole.true_count:
                parts.append((whole, self._whole(group.filter(whole).to_pylist())))
            ids = _in_order(parts)
            yield pc.divide(pc.binary_length(ids), self._dtype.itemsize) if self._lengths_only else ids

    def encode(self, texts: pa.Array) -> Iterator[int | bytes]:
        """The number of ids of each text, or the ids, one text after the other."""
        for group in self.encode_groups(texts):
            yield from group.to_pylist()


def _marked(texts: pa.Array) -> pa.Array:
    """Texts with a zero character before them, which tells that no space stands there."""
    return pc.binary_join_element_wise("\0", texts, "")


def _in_order(parts: list[tuple[pa.Array, pa.Array]]) -> pa.Array:
    """One column of values, each part's at the rows that its mask marks."""
    parts = [(mask, values) for mask, values in parts if len(values)]
    if len(parts) == 1:
        return parts[0][1]
    rows = np.concatenate([np.flatnonzero(mask.to_numpy(zero_copy_only=False)) for mask, _ in parts])
    return pa.concat_arrays([values for _, values in parts]).take(pa.array(np.argsort(rows)))


def _groups(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows holding about ``size`` bytes each."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + size)))
        yield start, end
        start = end


@lru_cache(maxsize=2)
def _encoder(path: str, lengths_only: bool, dtype: str, memo_pieces: int) -> TextEncoder:
    return TextEncoder(path, lengths_only, dtype, memo_pieces)


def count_tokens(text: Column, tokenizer: str) -> Column:
    """The number of tokens of each text; a null text has none."""

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        counts = _encoder(tokenizer, True, "<u4", MEMO_PIECES).encode_groups(texts)
        return pa.concat_arrays([pa.array([], pa.int64()), *(n.cast(pa.int64()) for n in counts)])

    return counted.asNondeterministic()(text)


def smallest_id_type(tokenizer: str) -> str:
    """The narrowest little-endian numpy type that holds every id of a tokenizer."""
    if tokenizer.endswith(".model"):
        import sentencepiece

        size = sentencepiece.SentencePieceProcessor(model_file=tokenizer).get_piece_size()
    else:
        from tokenizers import Tokenizer

        size = Tokenizer.from_file(tokenizer).get_vocab_size()
    return "<u2" if size <= 1 << 16 else "<u4"


def encode_tokens(
    text: Column, tokenizer: str, end_id: int | None = None, dtype: str = "<u4", memo_pieces: int = MEMO_PIECES
) -> Column:
    """The token ids of each text as bytes of the numpy type ``dtype``, ``end_id`` appended if given.

    A null text has no ids of its own. Workers remember up to ``memo_pieces`` pieces.
    """
    end = b"" if end_id is None else np.array([end_id], dtype).tobytes()

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        groups = _encoder(tokenizer, False, dtype, memo_pieces).encode_groups(texts)
        return pa.concat_arrays([pa.array([], pa.binary()), *(pc.binary_join_element_wise(ids, end, b"") for ids in groups)])

    return encoded.asNondeterministic()(text)


def text_groups(column: pa.Array) -> Iterator[tuple[list[str], int]]:
    """The texts of an Arrow column in groups of about GROUP_CHARS bytes, null ones empty, with the row that each begins at."""
    for start, end in _groups(column, GROUP_CHARS):
        yield [t or "" for t in column.slice(start, end - start).to_pylist()], start


def token_ids(texts: pa.Array, tokenizer: str, dtype: str = "<u4", memo_pieces: int = MEMO_PIECES) -> Iterator[bytes]:
    """Each text's ids as bytes of the numpy type ``dtype``, one after the other."""
    return _encoder(tokenizer, False, dtype, memo_pieces).encode(texts)


def token_report(documents: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Bytes and tokens of every document, and whether it holds over ``limit`` tokens.

    Rows are kept as they are, repeated ones too; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count_tokens(F.col("text"), tokenizer).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
