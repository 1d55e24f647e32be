"""SentencePiece encoding and decoding of whole columns of text.

Texts are cut before runs of spaces, as no piece reaches over one, and every distinct part of a batch is
encoded once. The parts are joined into one buffer whose suffixes are sorted by their first bytes. A binary
search for each piece gives the range of suffixes that start with it, and so all its occurrences: the edges of
a lattice. Sorted by their end, they are relaxed from left to right.

For byte-pair models, a token may follow another if no merge would ever have joined the two across their
border. Exactly one token can end the encoding of any prefix, so the relaxation finds the same tokens as the
merges themselves.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.words import byte_powers, byte_values, mix, slices, text_buffer

SPACE = "▁"
_NEVER = np.iinfo(np.int64).max


def _halves(piece: str, ranks: dict[str, int]) -> list[str]:
    """The two parts that merges, best rank first, make of a piece before they join; more parts if they never do."""
    parts = list(piece)
    while len(parts) > 2:
        best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], _NEVER))
        if ranks.get(parts[best] + parts[best + 1], _NEVER) > ranks[piece]:
            break
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts


@dataclass
class Pieces:
    """A vocabulary: the bytes of every id, and how the pieces are merged from smaller ones."""

    texts: list[bytes]
    byte_ids: np.ndarray
    ids: np.ndarray  # of the pieces that merges can produce
    right: np.ndarray  # [id, depth]: the piece, its right part, that one's right part ...
    left: np.ndarray
    right_until: np.ndarray  # the rank at which each of them is merged into the one before
    left_until: np.ndarray
    pairs: np.ndarray  # left id * size + right id, sorted
    pair_ranks: np.ndarray
    known: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    known_apart: np.ndarray = field(default_factory=lambda: np.zeros(0, bool))

    def __post_init__(self) -> None:
        size = np.array([len(self.texts[i]) for i in self.ids])
        padded = np.zeros((len(self.ids), -(-size.max(initial=1) // 8) * 8), np.uint8)
        for row, i in zip(padded, self.ids, strict=True):
            row[: len(self.texts[i])] = np.frombuffer(self.texts[i], np.uint8)
        self.words = padded.view(">u8").astype(np.uint64)
        self.masks = np.array([[(0xFFFFFFFFFFFFFFFF << (8 * max(0, 8 - max(0, n - 8 * w)))) & 0xFFFFFFFFFFFFFFFF for w in range(self.words.shape[1])] for n in size.tolist()], np.uint64)
        self.sizes = size
        self.lengths = np.array([len(t) for t in self.texts])
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self.bytes = np.frombuffer(b"".join(self.texts), np.uint8)

    def apart(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether two neighbouring tokens stay two; pairs seen before are looked up."""
        keys = before.astype(np.int64) * len(self.texts) + after
        wanted = np.unique(keys)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, wanted), len(self.known) - 1)
            wanted = wanted[self.known[at] != wanted]
        if len(wanted):
            if len(self.known) > 4_000_000:
                self.known, self.known_apart = self.known[:0], self.known_apart[:0]
                wanted = np.unique(keys)
            a, b = np.divmod(wanted, len(self.texts))
            result = np.ones(len(wanted), bool)
            for i in range(self.right.shape[1]):
                for j in range(self.left.shape[1]):
                    on = np.flatnonzero((self.right[a, i] >= 0) & (self.left[b, j] >= 0) & result)
                    if not len(on):
                        continue
                    pair = self.right[a[on], i].astype(np.int64) * len(self.texts) + self.left[b[on], j]
                    at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
                    rank = np.where(self.pairs[at] == pair, self.pair_ranks[at], _NEVER)
                    # Of two equal merges the left one comes first.
                    result[on] = ~((rank < self.right_until[a[on], i]) & (rank <= self.left_until[b[on], j]) & (rank < _NEVER))
            order = np.argsort(np.concatenate([self.known, wanted]), kind="stable")
            self.known = np.concatenate([self.known, wanted])[order]
            self.known_apart = np.concatenate([self.known_apart, result])[order]
        return self.known_apart[np.searchsorted(self.known, keys)]

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece (a row of ``ids``) of every occurrence of every piece."""
        padded = np.concatenate([data, np.zeros(8 * self.words.shape[1], np.uint8)]).astype(np.uint64)
        first = np.zeros(len(padded) - 7, np.uint64)
        for j in range(8):
            first = first << np.uint64(8) | padded[j : len(padded) - 7 + j]
        # Occurrences are many times the bytes, so they are numbered in 32 bits.
        suffixes = np.argsort(first[: len(data)]).astype(np.int32)
        ordered = first[suffixes]
        low = np.searchsorted(ordered, self.words[:, 0], "left")
        count = np.searchsorted(ordered, self.words[:, 0] | ~self.masks[:, 0], "right") - low
        piece = np.repeat(np.arange(len(self.ids), dtype=np.int32), count)
        at = np.repeat((low - np.cumsum(count) + count).astype(np.int32), count)
        at += np.arange(len(at), dtype=np.int32)
        start = suffixes[at]
        for w in range(1, self.words.shape[1]):
            long = np.flatnonzero(self.sizes[piece] > 8 * w)
            same = first[np.minimum(start[long] + 8 * w, len(first) - 1)] & self.masks[piece[long], w] == self.words[piece[long], w]
            keep = np.ones(len(piece), bool)
            keep[long] = same
            piece, start = piece[keep], start[keep]
        return start, piece

    def encode_parts(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the parts ``data[bounds[i]:bounds[i + 1]]`` one after another, and how many each has."""
        start, piece = self._edges(data)
        # For every byte, where its part begins and ends.
        sizes = np.diff(bounds)
        begins, ends = (np.repeat(b.astype(np.int32), sizes) for b in (bounds[:-1], bounds[1:]))
        end = start + self.sizes.astype(np.int32)[piece]
        inside = end <= ends[start]
        start, end, token = start[inside], end[inside], self.ids.astype(np.int32)[piece[inside]]
        # Characters without a piece of their own are spelled in bytes.
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        after = np.append(lead[1:], len(data))
        spelled = np.zeros(len(data) + 1, np.int64)
        single = np.zeros(len(data), bool)
        width = np.zeros(len(data), np.int64)
        width[lead] = after - lead
        single[start[end - start == width[start]]] = True
        missing = ~single[lead]
        np.add.at(spelled, lead[missing], 1)
        np.add.at(spelled, after[missing], -1)
        spare = np.flatnonzero(np.cumsum(spelled)[:-1]).astype(np.int32)
        start, end = np.concatenate([start, spare]), np.concatenate([end, spare + 1])
        token = np.concatenate([token, self.byte_ids.astype(np.int32)[data[spare]]])
        depth = end - begins[start]
        # Numbers of 16 bits, which all but very long words have, are sorted without comparisons.
        order = np.argsort(depth.astype(np.min_scalar_type(int(sizes.max(initial=0)))), kind="stable")
        start, end, token, depth = start[order], end[order], token[order], depth[order]
        steps = np.flatnonzero(np.concatenate([[True], depth[1:] != depth[:-1], [True]])) if len(depth) else np.zeros(1, int)
        first = np.zeros(len(data) + 1, bool)
        first[bounds] = True
        last = np.full(len(data) + 1, -1)
        came = np.zeros(len(data) + 1, np.int64)
        for a, b in zip(steps[:-1], steps[1:], strict=True):
            s, e, t = start[a:b], end[a:b], token[a:b]
            fine = first[s]
            on = np.flatnonzero(~fine & (last[s] >= 0))
            fine[on] = self.apart(last[s[on]], t[on])
            last[e[fine]], came[e[fine]] = t[fine], s[fine]
            # The end of one part is the start of the next, which ``first`` tells apart.
        place, found, of = bounds[1:].copy(), [], []
        live = np.flatnonzero(np.diff(bounds) > 0)
        while len(live):
            found.append(last[place[live]])
            of.append(live)
            place[live] = came[place[live]]
            live = live[place[live] > bounds[live]]
        if not found:
            return np.zeros(0, np.int32), np.zeros(len(bounds) - 1, np.int64)
        tokens, of = np.concatenate(found[::-1]), np.concatenate(of[::-1])
        return tokens[np.argsort(of, kind="stable")].astype(np.int32), np.bincount(of, minlength=len(bounds) - 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after another, and the bounds of each text's; null and empty texts have none."""
        texts = pc.fill_null(texts, "")
        filled = np.asarray(pc.binary_length(texts)) > 0
        data, offsets = text_buffer(pc.binary_join_element_wise(pa.scalar(" "), texts, ""))
        space = data == 32
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[offsets[:-1]] = True
        starts = np.flatnonzero(cut)
        up, down = byte_powers(len(data))
        hashes = mix(np.add.reduceat(byte_values(data) * up, starts) * down[starts])
        stops = np.append(starts[1:], len(data))
        _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        sizes = (stops - starts)[one]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        joined = data[np.arange(bounds[-1]) + np.repeat(starts[one] - bounds[:-1], sizes)]
        tokens, counts = self.encode_parts(joined, bounds)
        begins, each = (np.cumsum(counts) - counts)[which], counts[which]
        rows = np.searchsorted(offsets, starts, "right") - 1
        each = np.where(filled[rows], each, 0)
        ends = np.cumsum(each)
        flat = tokens[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - (ends - each), each)]
        return flat, np.concatenate([[0], ends])[np.searchsorted(starts, offsets)]

    def decode(self, tokens: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of runs of token ids."""
        lengths = self.lengths[tokens]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        data = self.bytes[np.arange(ends[-1]) + np.repeat(self.starts[tokens] - ends[:-1], lengths)].tobytes()
        edges = ends[bounds]
        # The first space is not part of the text.
        return pa.array([data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.string())


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece byte-pair model with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    texts, byte_ids, ranks, ids = [b""] * size, np.zeros(256, np.int64), {}, {}
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            texts[i] = bytes([int(piece[1:-1], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            texts[i] = piece.replace(SPACE, " ").encode()
            ids[piece], ranks[piece] = i, (-1 if len(piece) == 1 else round(-model.get_score(i)))
    halves = {}
    for piece, i in ids.items():
        if len(piece) > 1 and len(parts := _halves(piece, ranks)) == 2:
            halves[i] = (ids[parts[0]], ids[parts[1]]) if parts[0] in ids and parts[1] in ids else None
    made = {i for piece, i in ids.items() if len(piece) == 1 or halves.get(i)}
    rank_of = {i: ranks[piece] for piece, i in ids.items()}

    def spine(side: int) -> tuple[np.ndarray, np.ndarray]:
        chains = []
        for i in range(size):
            chain = [(i, _NEVER)]
            while halves.get(chain[-1][0]):
                chain.append((halves[chain[-1][0]][side], rank_of[chain[-1][0]]))
            chains.append(chain if i in made else [])
        deep = max(map(len, chains))
        filled = [c + [(-1, -1)] * (deep - len(c)) for c in chains]
        return np.array([[x for x, _ in c] for c in filled]), np.array([[r for _, r in c] for c in filled])

    pairs = {ids[p[:k]] * size + ids[p[k:]]: ranks[p] for p in ids for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
    keys = np.array(sorted(pairs), np.int64)
    (right, right_until), (left, left_until) = spine(1), spine(0)
    usable = np.array(sorted((i for i in made), key=lambda i: texts[i]))
    # A literal U+2581 is spelled in bytes, so that it comes back as itself.
    return Pieces(texts, byte_ids, usable, right, left, right_until, left_until, keys, np.array([pairs[k] for k in keys.tolist()], np.int64))


def encode_documents(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """(doc_id, tokens, n_tokens, restored) for every row of ``docs``; ``restored`` tells whether decoding gives the text back.

    Null and empty texts have no tokens, and count as restored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                tokens, bounds = pieces.encode(texts)
                same = pc.equal(pieces.decode(tokens, bounds), pc.fill_null(texts, ""))
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(tokens))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(np.diff(bounds)), same], names=["doc_id", "tokens", "n_tokens", "restored"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, tokens array<int>, n_tokens long, restored boolean")


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), load_pieces(default_model()))
