"""Byte-pair encoding and decoding by forced boundaries.

A pair of neighbouring bytes that occurs inside no token of the vocabulary can
never be merged, so a text may be cut there and its fragments encoded on their
own; the ids of a text are those of its fragments, one after the other.  Most
fragments are words that come back all the time, so each worker keeps the ids of
those it has met.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwise.llm.tables import read_table
from bandwise.llm.words import BLOCK, SPACES, text_slices, utf8

TOKENIZER_FILE = "byte_bpe_50k.json"
KEPT_FRAGMENTS = 600_000
# How a byte-level vocabulary splits a text into words before it merges bytes.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                r"|\s+(?!\S)|\s+")
# Last bytes of the white space characters beyond ASCII.
_WIDE_SPACE_ENDS = [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, read where the query is planned, so executors
    need no file.  ``path`` defaults to the byte-level BPE in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write visible bytes as themselves and the others,
    in order, as the characters from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def forced_cuts(tokens: list[bytes]) -> np.ndarray:
    """For each pair of bytes, as 256 * first + second, whether a text may be cut
    between them.  Besides the pairs that occur in a token it spares those whose
    cut would change how the text splits into words: inside a character, between
    white space and what follows it, and before an apostrophe."""
    cut = np.ones((256, 256), bool)
    for token in tokens:
        pair = np.frombuffer(token, np.uint8)
        cut[pair[:-1], pair[1:]] = False
    space = list(SPACES)
    solid = [b for b in range(256) if b not in space]
    cut[:, 0x80:0xC0] = False
    for left in [*space, 0x1C, 0x1D, 0x1E, 0x1F, *_WIDE_SPACE_ENDS]:
        cut[left, solid] = False
    cut[:, ord("'")] = False
    return cut.reshape(-1)


class FragmentEncoder(dict):
    """Maps a fragment's bytes to its ids, as little-endian unsigned 32-bit.

    ``definition`` describes a byte-level BPE whose ids follow the order of its
    merges.  With ``specials`` the strings of its special tokens give their ids,
    otherwise they are ordinary text."""

    def __init__(self, definition: str, specials: bool = True):
        super().__init__()
        parsed = json.loads(definition)
        added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        vocabulary = {t: k for t, k in parsed["model"]["vocab"].items() if t not in added}
        byte_of = _byte_of_char()
        ranks = {bytes(map(byte_of.__getitem__, t)): k for t, k in vocabulary.items()}
        self.tokens = [b""] * (1 + max([*ranks.values(), *added.values()]))
        for token, k in [*ranks.items(), *((t.encode(), k) for t, k in added.items())]:
            self.tokens[k] = token
        self.specials = {t.encode(): array("I", [k]).tobytes() for t, k in added.items()} if specials else {}
        self.cut = forced_cuts(list(ranks))
        self._merge = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary

    def __missing__(self, fragment: bytes) -> bytes:
        ids = array("I", self._merge(fragment.decode())).tobytes()
        if len(self) >= KEPT_FRAGMENTS:
            self.clear()
        if len(fragment) <= 64:
            self[fragment] = ids
        return ids

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Positions in ``data`` before which it may be cut."""
        pair = data[:-1].astype(np.uint16)
        pair <<= 8
        pair |= data[1:]
        return np.flatnonzero(self.cut[pair]) + 1

    def fragments(self, data: np.ndarray) -> tuple[list[int], list[bytes]]:
        """Where each fragment of ``data`` starts, and its ids."""
        at = [0, *self.cuts(data).tolist(), len(data)]
        raw = data.tobytes()
        return at[:-1], [self[raw[a:b]] for a, b in zip(at, at[1:])]

    def encode(self, text: bytes) -> bytes:
        """The ids of one text; the strings of special tokens give their ids."""
        for mark, ids in self.specials.items():
            if mark in text:
                return ids.join(self.encode(part) for part in text.split(mark))
        parts = []
        start = 0
        while start < len(text):
            data = np.frombuffer(text, np.uint8, min(len(text) - start, BLOCK), start)
            if start + len(data) < len(text):  # go on from the last cut, so no fragment is torn
                last = self.cuts(data)[-1:]
                data = data[:last[0]] if len(last) else np.frombuffer(text, np.uint8, -1, start)
            parts += self.fragments(data)[1]
            start += len(data)
        return b"".join(parts)

    def encode_column(self, column: pa.Array) -> Iterator[bytes]:
        """The ids of each text of a string column; null is empty."""
        data, bounds = utf8(column)
        for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
            yield self.encode(data[a:b].tobytes())

    def decode(self, ids: bytes) -> str:
        """The text of ids, those of special tokens included."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(definition: str, specials: bool = True) -> FragmentEncoder:
    """The worker's encoder, made once and kept with the fragments it has met."""
    return FragmentEncoder(definition, specials)


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text; a null or empty text
    has none.  Repeated rows stay, other columns are left out."""
    def encode(batches):
        worker = encoder(definition)
        for batch in text_slices(batches, "text"):
            ids = list(worker.encode_column(batch["text"]))
            ends = np.cumsum([0, *map(len, ids)]) // 4
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["doc_id", "ids"])
    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """The rows of ``encoded`` with the ``text`` of their ``ids`` in their place."""
    fields = [f for f in encoded.schema if f.name not in ("ids", "text")]
    kept = [f.name for f in fields]

    def decode(batches):
        worker = encoder(definition)
        for batch in batches:
            ids = batch["ids"]
            values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            texts = [worker.decode(values[a:b].astype("<u4").tobytes()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.string())],
                                             [*kept, "text"])
    schema = encoded.select(*kept, F.lit("").alias("text")).schema
    return encoded.select(*kept, "ids").mapInArrow(decode, schema)


def run_token_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Per document, the number and digest of its token ids and the digest of the
    text they decode to, to compare tokenized corpora with their sources."""
    definition = tokenizer_json()
    encoded = encode_documents(read_table(spark, path, "documents"), definition)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    counted = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(ids, 256).alias("ids_sha256"), "ids")
    return decode_documents(counted, definition).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
