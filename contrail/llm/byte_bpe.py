"""Byte-level BPE encoding by a lazily determinised transducer, and streaming decoding.

Byte-pair merges look global, but an encoding can be recognised locally: a
token sequence is the encoding of its bytes exactly when no merge would have
joined any two neighbours across their border. So every prefix of a piece has
one possible last token, and encoding is a transducer over bytes that puts out
this token after each byte; the ids are read back from the end. A state is the
token starts still open (the bytes since each begin some vocabulary token) and
the token before each of them. States and moves are worked out when text first
needs them and kept.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.corpus import table

# The split pattern the rank files were made for: merges never cross its matches.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
ROWS_AT_ONCE = 500
# What a worker remembers at most, in transducer moves: about 500 MB, or 200 MB where it shares its executor with other work.
KEPT_MOVES, FEWER_MOVES = 800_000, 250_000
KEPT_LENGTH = 40
HEAD = 4
MARK = "\x1f"
# White space that may be more than a single space or line break: runs of them, and all other kinds.
UNEVEN_SPACE = ("  ", " \n", "\n ", "\n\n", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"))
NEVER = 1 << 60


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte strings with merge ranks.

    ``kept_moves`` bounds memory and never changes a result: fewer are slower.
    """

    def __init__(self, ranks: dict[bytes, int], kept_moves: int = KEPT_MOVES) -> None:
        self.kept_moves, self.kept_words = kept_moves, kept_moves // 3
        self.ranks = ranks
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.openings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.halves = cache(self._halves)
        self.edge = cache(self._edge)
        self.joined = cache(self._joined)
        # Words met lately and their ids as bytes of int32, which join faster than lists.
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.all_bytes = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.lengths = np.array([len(token) for token in self.bytes_of])
        self.starts = np.cumsum(self.lengths) - self.lengths
        digits = [b"%d " % token for token in range(len(self.bytes_of))]
        self.spelled = np.array(digits, f"S{len(digits[-1])}").view(np.uint8).reshape(len(digits), -1)
        self._forget()

    def _forget(self) -> None:
        """Start the transducer anew, with the state before any byte."""
        self.moves: dict[int, tuple[int, int]] = {}  # state and byte -> next state, last token of the bytes so far
        self.heads: dict[bytes, tuple[int, tuple[int, ...]]] = {}  # first bytes of a piece -> state, last token after each
        # Per state: bytes since its first open start, and each start in them with the token before it.
        self.states: list[tuple[bytes, tuple[tuple[int, int], ...]]] = [(b"", ((0, -1),))]
        self.numbers = {self.states[0]: 0}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; none for a single byte."""
        parts = [self.bytes_of[token][i:i + 1] for i in range(len(self.bytes_of[token]))]
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], NEVER))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int, int]]:
        """Pieces that stand at one edge of ``token`` while it is merged: bytes, rank, and the rank that absorbs them."""
        found, absorbed = [], NEVER
        while True:
            found.append((self.bytes_of[token], token, absorbed))
            halves = self.halves(token)
            if halves is None:
                return found
            token, absorbed = halves[side], token

    def _joined(self, left: int, right: int) -> bool:
        """Whether some merge would join the two tokens across their border.

        It does if two pieces meet there before either is absorbed on its own
        side. Equal ranks merge from the left.
        """
        rank_of, starts = self.ranks.get, self.edge(right, 0)
        for a, a_rank, a_until in self.edge(left, 1):
            for b, b_rank, b_until in starts:
                rank = rank_of(a + b)
                if rank is not None and (when := max(rank, a_rank, b_rank)) < a_until and when <= b_until:
                    return True
        return False

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """The state after one more byte, and the last token of the bytes so far."""
        text, starts = self.states[state]
        text, last, still = text + bytes((byte,)), None, []
        for start, before in starts:
            piece = text[start:]
            if piece in self.openings:
                still.append((start, before))
            if last is None and (token := self.ranks.get(piece)) is not None and (before < 0 or not self.joined(before, token)):
                last = token
        still.append((len(text), last))
        cut = still[0][0]
        key = text[cut:], tuple([(start - cut, before) for start, before in still])
        after = self.numbers.setdefault(key, len(self.states))
        if after == len(self.states):
            self.states.append(key)
        self.moves[state << 8 | byte] = after, last
        return after, last

    def _head(self, start: bytes) -> tuple[int, tuple[int, ...]]:
        """The state after the first bytes of a piece, and the last token after each: one step where many pieces take several."""
        state, lasts = 0, []
        for byte in start:
            state, last = self.moves.get(state << 8 | byte) or self._move(state, byte)
            lasts.append(last)
        self.heads[start] = state, tuple(lasts)
        return self.heads[start]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        moves, start = self.moves, piece[:HEAD]
        state, lasts = self.heads.get(start) or self._head(start)
        lasts = [*lasts]
        for byte in piece[HEAD:]:
            state, last = moves.get(state << 8 | byte) or self._move(state, byte)
            lasts.append(last)
        ids, end = [], len(piece)
        while end:
            ids.append(lasts[end - 1])
            end -= len(self.bytes_of[ids[-1]])
        ids.reverse()
        if len(moves) > self.kept_moves:
            self._forget()
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; no special tokens."""
        return self.ids([text])[0].tolist()

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The same for several texts, as arrays. A word that they repeat is looked up once."""
        split = [*map(self._words, texts)]
        words = pa.array([*chain.from_iterable(split)], pa.string()).dictionary_encode()
        known = [*map(self._word, words.dictionary.to_pylist())]
        lengths = np.array([len(ids) // 4 for ids in known], np.int64)
        ids, ends = _picked(np.frombuffer(b"".join(known), np.int32), np.cumsum(lengths) - lengths, lengths, words.indices.to_numpy())
        borders = np.concatenate([[0], ends])[np.cumsum([0, *map(len, split)])]
        return [ids[start:end] for start, end in pairwise(borders.tolist())]

    def _words(self, text: str) -> list[str]:
        """A text in parts that no match of the split pattern crosses.

        The split pattern always cuts before a space, and around a line break,
        that stands alone between other characters. Texts with no other white
        space are cut only there, so that repeated words are looked up whole.
        """
        if text == text.strip() and not any(map(text.__contains__, UNEVEN_SPACE)):
            return text.replace(" ", MARK + " ").replace("\n", MARK + "\n" + MARK).split(MARK)
        return SPLIT.findall(text)

    def _word(self, word: str) -> bytes:
        """Tokens of a word, from those of its pieces if it was not met lately.

        Notes of words live in two halves; when the newer is full it becomes
        the older, so frequent words are never forgotten and memory stays bounded.
        """
        known = self.recent.get(word)
        if known is not None:
            return known
        known = self.older.get(word)
        if known is None:
            # A run of letters is one match of the split pattern, with or without the space before it.
            letters = word[1:].isalpha() and (word[0] == " " or word[0].isalpha())
            pieces = [word] if letters else SPLIT.findall(word)
            known = (b"".join(map(self._word, pieces)) if len(pieces) != 1
                     else array("i", self.encode_piece(word.encode())).tobytes())
        if len(word) <= KEPT_LENGTH:
            self.recent[word] = known
            if len(self.recent) > self.kept_words:
                self.older, self.recent = self.recent, {}
        return known

    def decode_bytes(self, ids: Iterable[int]) -> bytes:
        return _picked(self.all_bytes, self.starts, self.lengths, np.asarray(ids, np.int64))[0].tobytes()

    def spell(self, ids: np.ndarray) -> bytes:
        """The ids in decimal, with a space between them."""
        digits = self.spelled[ids]
        return digits[digits > 0].tobytes()[:-1]

    def decode(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of chunks of ids as they come; characters cut by a token border wait for their last byte."""
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        for chunk in chunks:
            yield utf8.decode(self.decode_bytes(chunk))
        yield utf8.decode(b"", final=True)


def _picked(joined: np.ndarray, starts: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbered parts of ``joined`` one after the other, and where each ends."""
    sizes = lengths[picks]
    ends = np.cumsum(sizes)
    return joined[np.repeat(starts[picks] + sizes - ends, sizes) + np.arange(sizes.sum())], ends


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; by default the 50k vocabulary in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def codec(ranks_file: bytes, kept_moves: int = KEPT_MOVES) -> ByteBpe:
    """The codec of a rank file's content, one per Python process."""
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}, kept_moves)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in small parts. Python looks for reference cycles between parts only: a codec makes none, and has many objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            gc.disable()
            try:
                yield batch.slice(at, ROWS_AT_ONCE)
            finally:
                gc.enable()


def encode_documents(docs: DataFrame, ranks_path: str | None = None, kept_moves: int = FEWER_MOVES) -> DataFrame:
    """(doc_id, token_ids) per row of ``docs``; null and empty texts have no tokens.

    Only doc_id and text are read; a null doc_id stays null and repeated rows
    stay repeated. The driver reads the rank file (a fixed vocabulary, under
    1 MB) and ships it, so executors need no copy.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks.value, kept_moves)
        for part in _slices(batches):
            ids = bpe.ids(part["text"].to_pylist())
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], tokens], ["doc_id", "token_ids"])

    return _texts(docs).mapInArrow(encoded, "doc_id long, token_ids array<int>")


def decode_documents(tokens: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """(doc_id, text) from (doc_id, token_ids); null ids give an empty text."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks.value)
        for part in _slices(batches):
            texts = ["".join(bpe.decode([ids.as_py() or ()])) for ids in part["token_ids"]]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select(F.col("doc_id").cast("long"), "token_ids").mapInArrow(decoded, "doc_id long, text string")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document: token count and SHA-256 of its ids and of the decoded bytes.

    Both directions run in one pass over the text, so token ids never leave
    the task. ``decoded_sha256`` equals the text's own digest, which makes a
    round trip easy to verify.
    """
    ranks = spark.sparkContext.broadcast(read_ranks())

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks.value)
        for part in _slices(batches):
            counts, ids_hex, text_hex = [], [], []
            for ids in bpe.ids(part["text"].to_pylist()):
                counts.append(len(ids))
                ids_hex.append(hashlib.sha256(bpe.spell(ids)).hexdigest())
                text_hex.append(hashlib.sha256("".join(bpe.decode([ids])).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_hex, pa.string()),
                                              pa.array(text_hex, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(table(spark, tables_dir, "documents")).mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
