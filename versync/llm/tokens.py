"""Exact merge-type encoding by backtracking over longest matches, and its decoding."""

from __future__ import annotations

import hashlib
import os
import re

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.llm.common import map_texts, table

SPACE = "▁"
# Parts of texts, and pairs of neighbouring pieces, that one Python worker remembers.
PARTS, PAIRS = 250_000, 500_000


class PieceEncoder:
    """Encodes text with a SentencePiece BPE model whose normalisation is the identity.

    The text is cut before each word's leading space (no piece spans that border) and at characters
    that no piece holds.  Each part is encoded left to right with the longest piece that is compatible
    with the piece before it; where none fits, the last piece is taken back and a shorter one tried.
    A bitfield remembers the positions from which no encoding goes on.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        if spec.name != "identity" or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError("only models with identity normalisation, kept spaces and a leading space are supported")
        self.pieces = [p.piece for p in proto.pieces]
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == p.NORMAL}
        self.ids = {piece: i for i, piece in enumerate(self.pieces)}
        self.written = {piece: str(self.ids[piece]) for piece in self.scores}
        self.bytes = [self.ids[f"<0x{b:02X}>"] for b in range(256)]
        self.end = self.ids["</s>"]
        self.automaton = ahocorasick.Automaton()
        for piece in self.scores:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.part = self._parts_pattern()
        self.known: dict[str, tuple[str, int, str]] = {}
        self.older: dict[str, tuple[str, int, str]] = {}
        self.compatible: dict[tuple[str, str], bool] = {}
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.longest = max(map(len, self.scores))

    def _parts_pattern(self) -> re.Pattern:
        """Cuts a text where no piece can reach across: before spaces and, if the vocabulary allows, around letters."""
        pairs = {pair for piece in self.scores for pair in zip(piece, piece[1:]) if pair[0] != SPACE}
        if any(b == SPACE for _, b in pairs):
            return re.compile(".+", re.DOTALL)
        if any(a.isalpha() != b.isalpha() for a, b in pairs):
            return re.compile(f"{SPACE}+[^{SPACE}]*")
        letters = re.escape("".join(sorted({c for piece in self.scores for c in piece if c.isalpha()})))
        return re.compile(f"{SPACE}*[{letters}]+|{SPACE}*[^{SPACE}{letters}]+|{SPACE}+")

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two symbols whose merge completes ``piece``, found by merging its characters anew.

        The best-scored neighbours join first, the leftmost of equals.  None if merging ends elsewhere.
        """
        symbols, scores, last = list(piece), self.scores, None
        while len(symbols) > 1:
            best, at = None, 0
            for i in range(len(symbols) - 1):
                score = scores.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return None
            last = symbols[at], symbols[at + 1]
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return last

    def _halves(self, piece: str) -> tuple[str, str] | None:
        if piece not in self.halves:
            self.halves[piece] = self._last_merge(piece)
        return self.halves[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the text of two pieces anew never joins symbols across their border.

        Goes back in time: undoes the later merge of the two pieces, and looks at each moment whether
        the symbols that then met at the border would have joined before that merge.
        """
        scores, limit, ties_join = self.scores, float("-inf"), True
        while True:
            joined = scores.get(left + right)
            if joined is not None and (joined > limit or (ties_join and joined == limit)):
                return False
            of_left = scores[left] if len(left) > 1 else float("inf")
            of_right = scores[right] if len(right) > 1 else float("inf")
            if of_left == of_right == float("inf"):
                return True
            # Of equal merges the leftmost comes first, so the right piece's is the later one.
            if of_left < of_right:
                limit, ties_join, left = of_left, False, self._halves(left)[1]
            else:
                limit, ties_join, right = of_right, True, self._halves(right)[0]

    def _fits(self, last: str, piece: str) -> bool:
        """Whether ``piece``, a piece or a single character, can follow ``last``, or start a part if that is empty."""
        if len(self.compatible) > PAIRS:
            self.compatible.clear()
        whole = len(piece) == 1 or (piece in self.scores and self._halves(piece) is not None)
        fits = self.compatible[last, piece] = whole and (not last or self._stay_apart(last, piece))
        return fits

    def split(self, text: str) -> list[str]:
        """The pieces of one part; a character outside the vocabulary is a piece of its own."""
        failed = bytearray(len(text) + 1)
        path: list[str] = []
        compatible, reach, longest = self.compatible, self.automaton.longest_prefix, self.longest
        at, size = 0, 0
        while at < len(text):
            if not size:
                size = reach(text[at:at + longest]) or 1
            last = path[-1] if path else ""
            while size:
                if not failed[at + size]:
                    piece = text[at:at + size]
                    fits = compatible.get((last, piece))
                    if self._fits(last, piece) if fits is None else fits:
                        break
                size -= 1
            if size:
                path.append(piece)
                at += size
                size = 0
                continue
            # Nothing fits here: give the last piece back and try a shorter one in its place.
            while not size:
                failed[at] = 1
                size = len(path.pop())
                at -= size
                size -= 1
        return path

    def _encode_part(self, part: str) -> tuple[str, int, str]:
        pieces = self.split(part)
        written = [self.written.get(piece) for piece in pieces]
        if None not in written:
            return " ".join(written), len(written), part.replace(SPACE, " ")
        ids: list[int] = []
        for piece in pieces:
            if piece in self.scores:
                ids.append(self.ids[piece])
            else:
                ids += [self.bytes[b] for b in piece.encode("utf-8", "replace")]
        return " ".join(map(str, ids)), len(ids), self.decode(ids)

    def parts(self, text: str) -> list[tuple[str, int, str]]:
        """For each part of the text: its ids as text, their number, what they decode to."""
        if not text:
            return []
        if len(self.known) > PARTS:
            self.known, self.older = {}, self.known
        known, found = self.known, []
        for part in self.part.findall(SPACE + text.replace(" ", SPACE)):
            value = known.get(part)
            if value is None:
                value = self.older.get(part) or self._encode_part(part)
                if len(part) < 64:
                    known[part] = value
            found.append(value)
        return found

    def encode(self, text: str) -> list[int]:
        """The ids of ``text`` with the end id."""
        return [int(i) for ids, _, _ in self.parts(text) for i in ids.split()] + [self.end]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, spaces restored and control ids left out; the leading space stays."""
        pieces = [self.pieces[i] for i in ids]
        text = "".join(pieces)
        if "<" not in text:
            return text.replace(SPACE, " ")
        out, raw = [], bytearray()
        for piece in pieces:
            if len(piece) == 6 and piece.startswith("<0x"):
                raw.append(int(piece[3:5], 16))
                continue
            if raw:
                out.append(raw.decode("utf-8", "replace"))
                raw.clear()
            if piece in self.scores:
                out.append(piece.replace(SPACE, " "))
        return "".join(out) + raw.decode("utf-8", "replace")


def encode(docs: DataFrame, model_file: str, keep: list[str] | None = None, digests: bool = False) -> DataFrame:
    """Adds to each row ``n_tokens`` and ``ids`` (with the end id) and ``decoded``, the text the ids stand for.

    ``model_file`` is a local file of the driver; its bytes are shipped to the workers.  Null is read as empty
    text, whose only id is the end id.  With ``digests``, SHA-256 sums (ids_sha256 of the decimal
    ids joined by a space, decoded_sha256) take the place of ids and decoded.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        encoder = PieceEncoder(shared.value)
        sha = lambda text: hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()

        def one(text: str) -> tuple:
            parts = encoder.parts(text)
            count = sum(part[1] for part in parts) + 1
            ids = " ".join([part[0] for part in parts] + [str(encoder.end)])
            decoded = "".join([part[2] for part in parts])[1:]
            if digests:
                return count, sha(ids), sha(decoded)
            return count, np.array(ids.split(), np.int32), decoded

        return one

    results = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return map_texts(docs, make, "n_tokens long, " + results, keep, as_bytes=False)


def default_model() -> str:
    """The 32k piece model in the folder that $TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Encodes and decodes every document; the model defaults to ``default_model()``.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    docs = table(spark, folder, "documents", "doc_id", "text")
    return encode(docs, model_file or default_model(), ["doc_id"], digests=True)
