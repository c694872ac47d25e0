"""Token counts that follow edits without encoding whole texts again.

Each document keeps a segment tree over its text.  A leaf holds a stretch of text that
starts and ends where the vocabulary forces a cut, so its tokens can be counted on their
own, and every inner node the sums of its two children.  An edit encodes only the leaves
it touches, and a neighbour where their border is no longer a forced cut, then corrects
the sums above them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bandwise.llm.bpe import FragmentEncoder, encoder
from bandwise.llm.words import text_slices

LEAF_FRAGMENTS = 64
# A leaf of more stretches than that is split.
SPLIT_STRETCHES = 4
TREE = "chars array<long>, tokens array<long>"


class TokenTree:
    """A text with the characters and tokens of each stretch of it.

    ``chars`` and ``tokens`` are binary trees in arrays: the root is entry 1, the
    children of entry k are 2k and 2k + 1, and the second half are the leaves."""

    def __init__(self, worker: FragmentEncoder, text: str, chars: np.ndarray | None = None,
                 tokens: np.ndarray | None = None):
        self.worker = worker
        self.encoded_chars = 0
        self.reach = max(map(len, worker.specials), default=1) - 1
        if chars is None:
            self._build(text)
            return
        self.chars, self.tokens = chars.copy(), tokens.copy()
        ends = np.cumsum(self.chars[len(chars) // 2:]).tolist()
        self.leaves = [text[a:b] for a, b in zip([0, *ends], ends)]

    def _build(self, text: str) -> None:
        self._arrange(*self._stretches(text))
        self.encoded_chars += len(text)

    def _stretches(self, text: str) -> tuple[list[str], list[int]]:
        """Cuts a text into stretches of ``LEAF_FRAGMENTS`` fragments and counts their tokens.
        Strings of special tokens are fragments of their own."""
        raw, at, ids = text.encode(), [], []

        def add(start: int, stop: int, marks: list[bytes]) -> None:
            if marks:
                for part in raw[start:stop].split(marks[0]):
                    add(start, start + len(part), marks[1:])
                    start += len(part)
                    if start < stop:
                        at.append(start)
                        ids.append(self.worker.specials[marks[0]])
                        start += len(marks[0])
            elif start < stop:
                starts, found = self.worker.fragments(np.frombuffer(raw, np.uint8, stop - start, start))
                at.extend(start + k for k in starts)
                ids.extend(found)

        add(0, len(raw), [m for m in self.worker.specials if m in raw])
        starts = at[::LEAF_FRAGMENTS]
        return ([raw[a:b].decode() for a, b in zip(starts, [*starts[1:], len(raw)])],
                [sum(map(len, ids[k:k + LEAF_FRAGMENTS])) // 4 for k in range(0, len(ids), LEAF_FRAGMENTS)])

    def _arrange(self, leaves: list[str], counts: list[int]) -> None:
        """Builds the sums above the given leaves."""
        half = 1 << max(0, len(leaves) - 1).bit_length()
        self.leaves = leaves + [""] * (half - len(leaves))
        self.chars, self.tokens = np.zeros(2 * half, np.int64), np.zeros(2 * half, np.int64)
        self.chars[half:] = [len(x) for x in self.leaves]
        self.tokens[half:half + len(counts)] = counts
        while half > 1:
            for tree in (self.chars, self.tokens):
                tree[half // 2:half] = tree[half:2 * half:2] + tree[half + 1:2 * half:2]
            half //= 2

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a position, and how far into it that is."""
        node, half = 1, len(self.leaves)
        while node < half:
            node *= 2
            if position >= self.chars[node] and self.chars[node + 1]:
                position -= int(self.chars[node])
                node += 1
        return node - half, position

    def _set(self, leaf: int, text: str) -> None:
        """Gives a leaf another text.  One that has outgrown its size is split, for which the
        tree is arranged anew, but nothing else is encoded."""
        stretches, counts = self._stretches(text)
        self.encoded_chars += len(text)
        half = len(self.leaves)
        if len(stretches) > SPLIT_STRETCHES:
            known = self.tokens[half:].tolist()
            rest = [(t, n) for t, n in zip(self.leaves[leaf + 1:], known[leaf + 1:]) if t]
            before = [(t, n) for t, n in zip(self.leaves[:leaf], known) if t]
            leaves, tokens = zip(*before, *zip(stretches, counts), *rest)
            return self._arrange(list(leaves), list(tokens))
        node = leaf + half
        chars, tokens = len(text) - self.chars[node], sum(counts) - self.tokens[node]
        self.leaves[leaf] = text
        while node:
            self.chars[node] += chars
            self.tokens[node] += tokens
            node //= 2

    def _beside(self, leaf: int, step: int) -> str:
        """The text next to a border, as much as a special token may reach over it."""
        text = ""
        while 0 <= leaf < len(self.leaves) and len(text) < self.reach:
            text = text + self.leaves[leaf] if step > 0 else self.leaves[leaf] + text
            leaf += step
        return text[:self.reach] if step > 0 else text[-self.reach:]

    def _neighbour(self, leaf: int, step: int) -> int | None:
        """The next leaf with text, if its border to ``leaf`` is no forced cut or lies in the
        string of a special token."""
        other = leaf + step
        while 0 <= other < len(self.leaves) and not self.leaves[other]:
            other += step
        if not 0 <= other < len(self.leaves):
            return None
        left, right = sorted((leaf, other))
        border = (self.leaves[left][-1:] + self.leaves[right][:1]).encode()
        cuts = self.worker.cuts(np.frombuffer(border, np.uint8))
        if len(self.leaves[left][-1:].encode()) not in cuts:
            return other
        before, after = self._beside(left, -1), self._beside(right, 1)
        crossed = any(m in before[1 - len(m):] + after[:len(m) - 1] for m in map(bytes.decode, self.worker.specials) if len(m) > 1)
        return other if crossed else None

    def replace(self, start: int, stop: int, new: str) -> None:
        """Puts ``new`` in place of the characters from ``start`` to ``stop``."""
        size = int(self.chars[1])
        start = min(max(start, 0), size)
        stop = min(max(stop, start), size)
        first, before = self._leaf_at(start)
        last, after = self._leaf_at(stop)
        text = self.leaves[first][:before] + new + self.leaves[last][after:]
        for leaf in range(first + 1, last + 1):
            if self.leaves[leaf]:
                self._set(leaf, "")
        self.leaves[first] = text
        for step in (-1, 1):
            while text and (other := self._neighbour(first, step)) is not None:
                text = self.leaves[other] + text if step < 0 else text + self.leaves[other]
                self._set(other, "")
                self.leaves[first] = text
        self._set(first, text)
        if not text:  # what stood on either side of the removed text now touches
            left = next((k for k in range(first - 1, -1, -1) if self.leaves[k]), None)
            other = None if left is None else self._neighbour(left, 1)
            if other is not None:
                end = int(self.chars[len(self.leaves):][:left + 1].sum())
                self.replace(end - 1, end, self.leaves[left][-1])


def _column(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *values])))


def build_trees(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``text`` and the tree of every document, its token count being
    ``tokens[1]``.  A null text counts as empty, with no tokens; repeated rows stay."""
    def build(batches):
        worker = encoder(definition)
        for batch in text_slices(batches, "text"):
            texts = [t or "" for t in batch["text"].to_pylist()]
            trees = [TokenTree(worker, t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()), _column([t.chars for t in trees]),
                 _column([t.tokens for t in trees])], ["doc_id", "text", "chars", "tokens"])
    return docs.select("doc_id", "text").mapInArrow(build, f"doc_id long, text string, {TREE}")


def apply_edits(trees: DataFrame, definition: str) -> DataFrame:
    """The rows of :func:`build_trees` after their ``edits``, an array of (start, stop,
    text) in characters of the text as the edits before left it.  ``encoded_chars``
    says how much text was encoded again.  Null edits change nothing; offsets beyond
    the text mean its end."""
    def edit(batches):
        worker = encoder(definition)
        for batch in text_slices(batches, "text"):
            done = []
            for text, chars, tokens, edits in zip(batch["text"].to_pylist(), batch["chars"], batch["tokens"],
                                                  batch["edits"].to_pylist()):
                tree = TokenTree(worker, text, chars.values.to_numpy(), tokens.values.to_numpy())
                for e in edits or []:
                    tree.replace(e["start"] or 0, e["stop"] or 0, e["text"] or "")
                done.append(tree)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([t.text for t in done], pa.string()), _column([t.chars for t in done]),
                 _column([t.tokens for t in done]), pa.array([t.encoded_chars for t in done], pa.int64())],
                ["doc_id", "text", "chars", "tokens", "encoded_chars"])
    return trees.select("doc_id", "text", "chars", "tokens", "edits").mapInArrow(
        edit, f"doc_id long, text string, {TREE}, encoded_chars long")
