"""Encode texts with a byte-level BPE tokenizer and decode them, reusing shared chunks.

Texts are cut where a rolling hash of the last characters has a certain value,
so equal passages fall into equal chunks wherever they stand.  A chunk that
several texts share is encoded once.  Around each cut the words are encoded
again as one piece, which reaches on both sides to a place where the tokenizer
always breaks; from there on the ids of the chunks agree with those of the whole
text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeledger.llm.batches import bound_batches

CHUNK_BITS = 9
LEAST_CHUNK = 64
#: Characters of chunks whose ids a task keeps for reuse.
CACHE_CHARS = 1 << 24
PUNCTUATION = ".,;:!?)]}\"'"


#: How byte-level BPE splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_tokenizer(tokenizer_json: str) -> tiktoken.Encoding:
    """The tokenizer that a byte-level BPE file of the tokenizers library describes.

    The vocabulary writes each byte as a printable character: itself where it
    is one, else the next free character from 256 on.  The file's added tokens
    are found in texts, as that library does.  Files of another kind are
    refused.
    """
    config = json.loads(tokenizer_json)
    model, before = config["model"], config["pre_tokenizer"] or {}
    vocabulary = model["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [vocabulary["".join(pair)] for pair in pairs]
    if (config["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
            or not before.get("use_regex", True) or merged != sorted(merged)):
        raise ValueError("not a plain byte-level BPE tokenizer with ids in the order of its merges")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    added = {t["content"]: t["id"] for t in config["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in added}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def cut_places(text: str) -> list[int]:
    """Where to cut ``text`` into pieces that may be encoded one by one.

    Byte-level BPE of this kind splits texts before it merges, always between
    a letter, digit or mark and a blank or line feed that follows.  Each hash
    cut gives two places: the last such break up to it and the first from it
    on.  A text without breaks is one piece.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if len(codes) <= 2 * LEAST_CHUNK:
        return [0, len(text)]
    rolling = codes * np.uint32(0x9E3779B1)
    for width, factor in ((1, 0x85EBCA6B), (2, 0xC2B2AE35), (4, 0x27D4EB2F), (8, 0x165667B1)):
        rolling = rolling[:-width] * np.uint32(factor) + rolling[width:]
    cuts = np.flatnonzero((rolling * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - CHUNK_BITS) == 0) + 16
    chosen, last = [], 0
    for cut in cuts.tolist():
        if cut - last >= LEAST_CHUNK:
            chosen.append(cut)
            last = cut
    blank = (codes[1:] == 32) | (codes[1:] == 10)
    before = codes[:-1]
    word = ((before >= 97) & (before <= 122)) | ((before >= 65) & (before <= 90)) | ((before >= 48) & (before <= 57))
    for mark in PUNCTUATION:
        word |= before == ord(mark)
    breaks = np.concatenate([[0], np.flatnonzero(blank & word) + 1, [len(codes)]])
    left = breaks[np.searchsorted(breaks, chosen, "right") - 1]
    right = breaks[np.searchsorted(breaks, chosen, "left")]
    return np.unique(np.concatenate([[0], left, right, [len(codes)]])).astype(int).tolist()


@lru_cache(maxsize=2)
def load_plain_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The same tokenizer in the tokenizers library: slower, but it takes runs of blanks of any length."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ChunkEncoder:
    """Encodes texts, keeping the ids of recent chunks.

    The tokenizer's JSON is needed only for texts with about a million blanks in a row.
    """

    def __init__(self, tokenizer: tiktoken.Encoding, tokenizer_json: str | None = None) -> None:
        self.tokenizer, self.tokenizer_json = tokenizer, tokenizer_json
        self.known, self.chars = {}, 0

    def encode_piece(self, piece: str) -> np.ndarray:
        try:
            return self.tokenizer.encode_to_numpy(piece, allowed_special="all").astype("<u4")
        except ValueError:  # its pattern gives up on a million blanks in a row
            if self.tokenizer_json is None:
                raise
            plain = load_plain_tokenizer(self.tokenizer_json)
            return np.array(plain.encode(piece, add_special_tokens=False).ids, "<u4")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.chars > CACHE_CHARS:
            self.known, self.chars = {}, 0
        pieces = [[t[a:b] for a, b in zip(p, p[1:])] for t in texts for p in [cut_places(t)]]
        for piece in {x for p in pieces for x in p if x not in self.known}:
            self.known[piece] = self.encode_piece(piece)
            self.chars += len(piece)
        return [np.concatenate([np.zeros(0, "<u4"), *(self.known[x] for x in p)]) for p in pieces]


def groups(texts: list[str], most_chars: int = 1 << 21) -> Iterator[list[str]]:
    """Runs of texts of about so many characters together, to bound memory."""
    held, chars = [], 0
    for text in texts:
        held.append(text)
        chars += len(text)
        if chars >= most_chars:
            yield held
            held, chars = [], 0
    if held:
        yield held


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The JSON of a tokenizer in ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_json: str, text_col: str = "text",
                     ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """``docs`` without its text, with the ids of the whole text and the text decoded from them.

    Null texts count as empty.  Equally named columns are replaced.
    """
    return _map_encoded(docs, tokenizer_json, text_col, {
        ids_col: ("array<int>", lambda ids, text: ids.astype(np.int32)),
        decoded_col: ("string", lambda ids, text: text)})


def encoding_digests(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with n_tokens and digests of the ids and of the decoded text."""
    return _map_encoded(docs, tokenizer_json, text_col, {
        "n_tokens": ("long", lambda ids, text: len(ids)),
        "ids_sha256": ("string", lambda ids, text: hashlib.sha256(ids.tobytes()).hexdigest()),
        "decoded_sha256": ("string", lambda ids, text: hashlib.sha256(text.encode()).hexdigest())})


def _map_encoded(docs: DataFrame, tokenizer_json: str, text_col: str, columns: dict) -> DataFrame:
    bound_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c != text_col and c not in columns]
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    wanted = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").alias("encoded_text"))
    schema = docs.select(*[F.col(f"`{c}`") for c in kept],
                         *[F.lit(None).cast(kind).alias(c) for c, (kind, _) in columns.items()]).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(load_tokenizer(shared.value), shared.value)
        types = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
        for batch in batches:
            at = 0
            for texts in groups([t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]):
                ids = encoder.encode(texts)
                decoded = [encoder.tokenizer.decode(x.tolist()) for x in ids]
                rows = batch.slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], *(pa.array([f(i, d) for i, d in zip(ids, decoded)], types[kind])
                                           for kind, f in columns.values())], names=[*kept, *columns])

    return wanted.mapInArrow(encode, schema)
