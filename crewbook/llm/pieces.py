"""Subword encoding and decoding with a fixed vocabulary of pieces.

The text is marked (every space becomes ``▁``, and one is put in front) and cut
into the pieces whose log scores have the greatest sum: a Viterbi search over a
double-array trie, run over all new words of a batch at once. A character that
no piece covers becomes the byte pieces of its UTF-8 form. So does ``▁`` where
the text itself holds it, which makes decoding exact for every text.

A vocabulary with merge ranks for scores gets log scores that fall with the rank
as word frequencies do. Vocabularies are read, never trained.

Results: a null text has null pieces, an empty text none; long texts are encoded whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T

MARK = "▁"
_CACHED_WORDS = 200_000
_GROUP_CHARS = 1_000_000
_SEGMENT_CHARS = 100_000


def double_array(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base, check, value`` of a trie over ``keys``: from state s, byte c leads to ``base[s] + c + 1``
    if that cell's ``check`` is s; ``value`` is the index of the key that ends there, or -1."""
    order = sorted(range(len(keys)), key=keys.__getitem__)
    size = 1 << 16
    base, check, value = [0] * size, [-1] * size, [-1] * size
    check[0], free, top = 0, 257, 257
    todo = [(0, 0, len(order), 0)]  # state, range of sorted keys below it, depth
    while todo:
        state, low, high, depth = todo.pop()
        if low < high and len(keys[order[low]]) == depth:
            value[state], low = order[low], low + 1
        children = []
        while low < high:
            byte, start = keys[order[low]][depth], low
            while low < high and keys[order[low]][depth] == byte:
                low += 1
            children.append((byte + 1, start, low))
        if not children:
            continue
        while check[free] != -1:
            free += 1
        # Single children fill the gaps; wider nodes look for room near the end, which keeps building linear.
        at = (free if len(children) == 1 else max(free, top - 64)) - children[0][0]
        while True:
            if at + 258 > size:
                base += [0] * size
                check += [-1] * size
                value += [-1] * size
                size *= 2
            if all(check[at + c] == -1 for c, _, _ in children):
                break
            at += 1
        base[state], top = at, max(top, at + children[-1][0])
        for c, start, end in children:
            check[at + c] = state
            todo.append((at + c, start, end, depth + 1))
    return np.array(base, np.int32), np.array(check, np.int32), np.array(value, np.int32)


@dataclass
class Pieces:
    """A vocabulary ready for encoding; small enough to send to every task."""
    texts: list[bytes]
    """What each piece decodes to, with spaces for marks."""
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: tuple[np.ndarray, np.ndarray, np.ndarray]
    trie_ids: np.ndarray
    words: str
    """Pattern of the strings that no piece reaches across."""
    cache: dict[str, bytes] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"cache": {}}

    def _segment(self, words: list[str]) -> list[bytes]:
        """Piece ids (as bytes of int32) of many marked words."""
        base, check, value = self.trie
        data = np.frombuffer("".join(words).encode(), np.uint8)
        n = len(data)
        is_start = np.r_[(data & 0xC0) != 0x80, True]
        starts = np.flatnonzero(is_start)
        after = np.zeros(n + 1, np.int64)  # end of the character that starts here
        after[starts[:-1]] = starts[1:]
        lengths = np.array([len(w.encode()) for w in words])
        ends = np.cumsum(lengths)
        limit = np.repeat(ends, lengths)

        edges_from, edges_to, edges_piece = [], [], []
        at, state, depth = starts[:-1], np.zeros(len(starts) - 1, np.int64), 0
        while len(at):
            step = base[state] + data[at + depth].astype(np.int64) + 1
            ok = check[step] == state
            at, state, depth = at[ok], step[ok], depth + 1
            hit = value[state] >= 0
            edges_from.append(at[hit])
            edges_to.append(at[hit] + depth)
            edges_piece.append(self.trie_ids[value[state[hit]]])
            inside = at + depth < limit[at]
            at, state = at[inside], state[inside]
        source, target, piece = (np.concatenate(x) for x in (edges_from, edges_to, edges_piece))
        single = np.zeros(n + 1, bool)
        single[source[target == after[source]]] = True
        bare = starts[:-1][~single[starts[:-1]]]  # characters without a piece of their own
        source, target = np.r_[source, bare], np.r_[target, after[bare]]
        score = np.r_[self.scores[piece], np.full(len(bare), self.scores.min() - 10)]
        piece = np.r_[piece, np.full(len(bare), -1)]

        # Words advance together: all edges that start at the same offset are relaxed at once,
        # one piece length at a time, so that no two of them end at the same place.
        offset = source - np.repeat(ends - lengths, lengths)[source]
        key = offset * (int((target - source).max(initial=0)) + 1) + target - source
        order = np.argsort(key.astype(np.uint16) if key.max(initial=0) < 1 << 16 else key, kind="stable")
        source, target, piece, score, offset = (x[order] for x in (source, target, piece, score, offset))
        length = target - source
        cuts = np.flatnonzero((offset[1:] != offset[:-1]) | (length[1:] != length[:-1])) + 1
        best, back = np.full(n + 1, -np.inf), np.full(n + 1, -1)
        best[np.r_[0, ends[:-1]]] = 0
        final = np.full(n + 1, -np.inf)  # scores at word ends, apart from the next word's start
        is_end = np.zeros(n + 1, bool)
        is_end[ends] = True
        for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(source)]):
            to, total = target[a:b], best[source[a:b]] + score[a:b]
            now = np.where(is_end[to], final[to], best[to])
            better = total > now
            to, total = to[better], total[better]
            back[to] = np.arange(a, b)[better]
            stop = is_end[to]
            final[to[stop]] = total[stop]
            best[to[~stop]] = total[~stop]

        # Walk back from all word ends together; the chosen edges are kept by their start, in text order.
        node, begin = ends.copy(), ends - lengths
        chosen = np.full(n, -1)
        while len(node):
            edge = back[node]
            node = source[edge]
            chosen[node] = edge
            more = node > begin
            node, begin = node[more], begin[more]
        path = chosen[chosen >= 0]
        width = np.where(piece[path] < 0, target[path] - source[path], 1)
        edge = np.repeat(path, width)
        nth = np.arange(len(edge)) - np.repeat(np.cumsum(width) - width, width)
        ids = np.where(piece[edge] < 0, self.byte_ids[data[source[edge] + nth]], piece[edge]).astype(np.int32)
        stops = np.searchsorted(source[edge], ends) * 4
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip(np.r_[0, stops[:-1]], stops)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Piece ids of each text."""
        out, group, held = [], [], 0
        for i, text in enumerate(texts):
            parts = None
            if text is not None:
                parts = [re.findall(self.words, p.replace(" ", MARK)) for p in text.split(MARK)]
                if text:
                    parts[0] = re.findall(self.words, MARK + text.split(MARK, 1)[0].replace(" ", MARK))
                held += len(text)
            group.append(parts)
            if held > _GROUP_CHARS or i == len(texts) - 1:
                out += self._encode_group(group)
                group, held = [], 0
        return out

    def _encode_group(self, group: list[list[list[str]] | None]) -> list[np.ndarray | None]:
        if len(self.cache) > _CACHED_WORDS:
            self.cache.clear()
        if new := list({w for parts in group if parts for p in parts for w in p} - self.cache.keys()):
            part = np.cumsum([len(w) for w in new]) // _SEGMENT_CHARS
            cuts = np.flatnonzero(np.diff(part)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(new)]):
                self.cache.update(zip(new[a:b], self._segment(new[a:b])))
        mark = self.byte_ids[list(MARK.encode())].astype(np.int32).tobytes()
        return [None if parts is None else np.frombuffer(
            mark.join(b"".join(map(self.cache.__getitem__, p)) for p in parts), np.int32) for parts in group]

    def decode(self, ids: np.ndarray | None) -> str | None:
        """The text of a sequence of piece ids."""
        if ids is None:
            return None
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def pieces_from(vocabulary: list[tuple[str, float]], byte_ids: list[int]) -> Pieces:
    """A vocabulary from pieces with log scores; ``byte_ids`` are the 256 ids of the byte pieces.

    Pieces with score ``-inf`` (control pieces, unknown) are never used for text.
    """
    of_bytes = {piece: byte for byte, piece in enumerate(byte_ids)}
    usable = [i for i, (piece, score) in enumerate(vocabulary) if i not in of_bytes and score > -np.inf and piece]
    texts = [bytes([of_bytes[i]]) if i in of_bytes else p.replace(MARK, " ").encode() for i, (p, _) in enumerate(vocabulary)]
    scores = np.array([s for _, s in vocabulary])
    scores[~np.isin(np.arange(len(scores)), usable)] = scores[usable].min()
    inner = any(MARK in vocabulary[i][0].lstrip(MARK) for i in usable)
    lines = any("\n" in vocabulary[i][0] for i in usable)
    words = "(?s).+" if inner else f"{MARK}*[^{MARK}]+|{MARK}+" if lines else f"{MARK}*[^{MARK}\n]+|{MARK}+|\n"
    return Pieces(texts, scores, np.array(byte_ids), double_array([vocabulary[i][0].encode() for i in usable]),
                  np.array(usable), words)


def load_pieces(model_file: str) -> Pieces:
    """The vocabulary of a SentencePiece model file with byte pieces.

    Log scores are used as they are; merge ranks (0, -1, -2, ...) become Zipf log frequencies.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = np.full(len(ids), -np.inf)
    scores[plain] = [model.get_score(i) for i in plain]
    if (scores[plain] == np.round(scores[plain])).all():
        weights = 1 / (2.7 - scores[plain])
        scores[plain] = np.log(weights / weights.sum())
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return pieces_from([(model.id_to_piece(i), float(scores[i])) for i in ids], byte_ids)


def encode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``docs`` with ``pieces``, the piece ids of ``text``, and ``decoded``, the text they decode to.

    Rows are encoded and passed on in slices of about a million characters, so a task holds no more than
    one slice's pieces, however long the texts of its batch are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # bounded by the vocabulary
    whole = docs.select(F.struct("*").alias("doc"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0)
            texts = docs.field("text")
            size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(size // _GROUP_CHARS, prepend=0))
            for a, b in zip([0, *cuts], [*cuts, len(texts)]):
                if a == b:
                    continue
                ids = shared.value.encode(texts[a:b].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [docs[a:b], pa.array(ids, pa.list_(pa.int32())), pa.array(map(shared.value.decode, ids), pa.string())],
                    ["doc", "pieces", "decoded"])

    schema = T.StructType([*whole.schema, T.StructField("pieces", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    return whole.mapInArrow(rows, schema).select("doc.*", "pieces", "decoded")
