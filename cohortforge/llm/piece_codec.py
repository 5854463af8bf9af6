"""Encoding texts with a merge-type SentencePiece vocabulary, and decoding them.

Merging pairs by score has one possible outcome: the only cut of a text into pieces in
which every two neighbours stay apart when their own characters are merged anew.  So
the encoder walks forward with the longest matching piece (found by an Aho-Corasick
automaton), checks each new neighbour pair that way, shortens or takes back a piece
where the check fails, and marks positions from which no valid cut goes on.

No piece has a blank after another character, nor most punctuation after a letter, so
words are encoded on their own and recent ones remembered.  Characters outside the vocabulary become byte pieces.

The vocabulary is read from its model file once, where the job starts, and travels to
the tasks with the function: executors need neither the file nor its library.
"""

from __future__ import annotations

import hashlib
import re
import string
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
# Words and neighbour pairs remembered per Python worker; beyond that memory starts afresh.
REMEMBERED = 800_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id; merge order is by falling score."""

    pieces: list[str]
    scores: list[float]
    first_byte: int
    start: int
    end: int
    special: frozenset[int] = field(default_factory=frozenset)


def read_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a model of merge type with byte pieces and no text normalisation."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    first_byte = next((i for i in ids if model.is_byte(i)), None)
    if first_byte is None:
        raise ValueError("the vocabulary has no byte pieces")
    pieces = [model.id_to_piece(i) for i in ids]
    if any(re.search(f"[^{BLANK}]{BLANK}", p) for p in pieces):
        raise ValueError("pieces with a blank inside are not supported")
    return Vocabulary(pieces, [model.get_score(i) for i in ids], first_byte,
                      model.bos_id(), model.eos_id(), special)


class PieceCodec:
    """Encodes and decodes single texts; build one per Python worker."""

    def __init__(self, vocabulary: Vocabulary):
        v = self.vocabulary = vocabulary
        self.first_byte = v.first_byte
        bytes_ = range(v.first_byte, v.first_byte + 256)
        normal = [i for i in range(len(v.pieces)) if i not in v.special and i not in bytes_]
        self.ids = {v.pieces[i]: i for i in normal}
        self.rank = {v.pieces[i]: n for n, i in enumerate(sorted(normal, key=lambda i: (-v.scores[i], i)))}
        # The two parts that each piece is last merged from.  A piece that its own characters
        # do not merge into can never come out.
        self.halves: dict[str, tuple[str, str]] = {}
        self.reachable = {p for p in self.ids if len(p) == 1 or self.merge(p) == [p]}
        if any(self.rank[half] >= self.rank[p] for p, halves in self.halves.items() for half in halves if len(half) > 1):
            raise ValueError("a piece ranks before a part it is merged from")
        self.edges = {p: self._edges(p) for p in self.reachable}
        self.matcher = ahocorasick.Automaton()
        for p in self.reachable:
            self.matcher.add_word(p, len(p))
        self.matcher.make_automaton()
        controls = "" if any(re.search("[\x00-\x1f]", p) for p in self.ids) else "\x00-\x1f"
        marks = self._opening_marks()
        inside = f"[^{BLANK}{controls}{marks}]"
        mark = f"[{marks}]" if marks else "(?!)"
        self.words = re.compile(f"{BLANK}*{mark}*{inside}+|{BLANK}+{mark}*|{mark}+" + (f"|[{controls}]" if controls else ""))
        self.texts = [b"" if i in v.special else bytes([i - v.first_byte]) if i in bytes_
                      else p.replace(BLANK, " ").encode() for i, p in enumerate(v.pieces)]
        self.known: dict[str, bytes] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def _opening_marks(self) -> str:
        """Punctuation, escaped for a character class, that follows nothing else inside a piece."""
        marks = set(string.punctuation)
        before = {(a, b) for p in self.ids for a, b in zip(p, p[1:]) if b in marks}
        while odd := {b for a, b in before if b in marks and a not in marks and a != BLANK}:
            marks -= odd
        return re.escape("".join(sorted(marks)))

    def merge(self, text: str) -> list[str]:
        """Plain merging of neighbours, best score first, then leftmost."""
        parts, rank, none = list(text), self.rank, len(self.rank)
        while len(parts) > 1:
            best, at = min((rank.get(parts[i] + parts[i + 1], none), i) for i in range(len(parts) - 1))
            if best == none:
                break
            if len(parts) == 2:
                self.halves[text] = (parts[0], parts[1])
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edges(self, piece: str) -> tuple[list[tuple[str, int]], list[tuple[str, int]]]:
        """What stands at the left and at the right edge of a piece while it is merged.

        Each part comes with the rank of the merge that takes it up; the whole piece stays.
        """
        left, right = [(piece, len(self.rank))], [(piece, len(self.rank))]
        for edge, side in ((left, 0), (right, 1)):
            part = piece
            while len(part) > 1:
                rank, part = self.rank[part], self.halves[part][side]
                edge.append((part, rank))
        return left, right

    def stay_apart(self, left: str, right: str) -> bool:
        found = self.apart.get((left, right))
        if found is None:
            if len(self.apart) >= REMEMBERED:
                self.apart.clear()
            found = self.apart[left, right] = self._merge_apart(left, right)
        return found

    def _merge_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces anew gives the two pieces again.

        It does unless parts that meet at the border merge before either is taken up by its
        own piece; between equal merges the leftmost comes first.
        """
        for x, x_until in self.edges[left][1]:
            for y, y_until in self.edges[right][0]:
                rank = self.rank.get(x + y)
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
        return True

    def _cut(self, text: str) -> list[str]:
        """The pieces of a text whose characters are all in the vocabulary."""
        longest = [0] * len(text)
        for end, length in self.matcher.iter(text):
            longest[end - length + 1] = length  # ends come in order: the last is the longest
        dead = bytearray(len(text) + 1)
        pieces: list[str] = []
        reachable, apart = self.reachable, self.apart
        at, length = 0, longest[0]
        while at < len(text):
            while length:
                piece = text[at:at + length]
                if piece in reachable and not dead[at + length]:
                    if not pieces:
                        break
                    known = apart.get((pieces[-1], piece))
                    if known or known is None and self.stay_apart(pieces[-1], piece):
                        break
                length -= 1
            if length:
                pieces.append(piece)
                at += length
                length = longest[at] if at < len(text) else 0
            else:
                dead[at] = 1
                length = len(pieces.pop())
                at -= length
        return pieces

    def _encode_word(self, word: str) -> bytes:
        if word in self.reachable:
            return array("I", [self.ids[word]]).tobytes()
        out, known = array("I"), ""
        for c in word:
            if c in self.ids:
                known += c
                continue
            if known:
                out.extend(self.ids[p] for p in self._cut(known))
                known = ""
            out.extend(self.first_byte + b for b in c.encode())
        if known:
            out.extend(self.ids[p] for p in self._cut(known))
        return out.tobytes()

    def encode(self, text: str) -> array:
        """The ids of a text between the begin and end ids."""
        known, parts = self.known, []
        for word in self.words.findall(BLANK + text.replace(" ", BLANK)) if text else []:
            code = known.get(word)
            if code is None:
                code = self._encode_word(word)
                if len(word) <= 40:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = code
            parts.append(code)
        ids = array("I", [self.vocabulary.start])
        ids.frombytes(b"".join(parts))
        ids.append(self.vocabulary.end)
        return ids

    def decode(self, ids: array) -> str:
        """The text of ids; one blank is dropped at its front, bytes that are no text become U+FFFD."""
        data = b"".join(map(self.texts.__getitem__, ids))
        return data.decode("utf-8", "replace").removeprefix(" ")


_CODECS: dict[int, PieceCodec] = {}


def round_trip(docs: DataFrame, vocabulary: Vocabulary, with_ids: bool = False) -> DataFrame:
    """Encode every whole text and decode it again, one output row per input row.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit
    integers), ``decoded_sha256`` (of the decoded text in UTF-8) and, if asked for, ``ids``.
    A null text counts as empty and gives just the begin and end ids.  Other columns of
    ``docs`` play no part.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if with_ids:
        schema += ", ids array<int>"
    key = hash((tuple(vocabulary.pieces), tuple(vocabulary.scores)))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a vocabulary's size is fixed

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _CODECS.get(key)
        if codec is None:
            codec = _CODECS[key] = PieceCodec(shared.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = codec.encode(text.as_py() or "")
                decoded = codec.decode(ids).encode()
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                             hashlib.sha256(decoded).hexdigest(), ids if with_ids else None))
            columns = [batch.column(0), pa.array([r[0] for r in rows], pa.int64()),
                       pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.string())]
            if with_ids:
                columns.append(pa.array([r[3] for r in rows], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(encode, schema)
