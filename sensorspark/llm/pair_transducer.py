"""Byte pair encoding as a streaming transducer with bounded lookahead.

Merges run by rank over a whole piece of text, so what comes later can change
a token that came before, but only so far back. A change at some position
moves left when a rule joins the token that ends there to the one behind it,
and the next such rule must have a higher rank and take, on its right side, a
token that begins with what was just joined. The longest such chain of rules
bounds the lookahead: once that many bytes have followed a token, it is final
and leaves the transducer. The bound is computed from the merge list once.

So a piece of any length is encoded in a window of constant size. Decoding is
the reverse machine: token bytes go in, text comes out as soon as a character
is complete.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.llm import vocabularies
from sensorspark.llm.blocks import slices
from sensorspark.llm.word_numbers import TextEncoder, gather
from sensorspark.sources.tables import table_path

_NEVER = np.iinfo(np.int32).max
#: Characters of a text that are encoded at once.
_CHUNK = 1 << 19


class MergeList:
    """The merges of a byte-level vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        vocab = file["model"]["vocab"]
        symbols = vocabularies.byte_symbols()
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in file["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.bytes_of = [b""] * (1 + max(*vocab.values(), *self.special.values()))
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(map(symbols.__getitem__, token))
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.of_byte = np.zeros(256, np.int32)
        for symbol, byte in symbols.items():
            self.of_byte[byte] = vocab[symbol]
        self.rules = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        pairs = self.rules[:, 0] << 32 | self.rules[:, 1]
        self._rank = np.argsort(pairs, kind="stable")
        self._pairs = pairs[self._rank]
        self.lookahead = self._lookahead()

    def _lookahead(self) -> int:
        """Bytes that have to follow a token before it is final."""
        begins_with: dict[int, int] = {}
        reach: dict[int, int] = {}
        longest = 0
        known = np.zeros(len(self.bytes_of), bool)
        known[self.of_byte] = True
        for left, right, made in self.rules.tolist():
            if not known[left] or not known[right] or known[made]:
                raise ValueError("the merge list has to make each token once, before its use")
            known[made] = True
            back, token = 0, right
            while token is not None:
                back = max(back, reach.get(token, 0))
                token = begins_with.get(token)
            back += len(self.bytes_of[left])
            reach[left] = max(reach.get(left, 0), back)
            longest = max(longest, back)
            begins_with[made] = left
        return longest

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the rule for each pair of tokens; ``_NEVER`` without one."""
        if not len(self._pairs):
            return np.full(len(left), _NEVER)
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._rank[at], _NEVER)

    def merge(self, tokens: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the tokens of many pieces side by side. ``piece`` numbers the
        piece of each token in order. In each step every piece applies its
        lowest rule wherever it fits, from left to right."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full(len(tokens), _NEVER, np.int64)
        inside = np.flatnonzero(piece[1:] == piece[:-1])
        rank[inside] = self.ranks(tokens[inside], tokens[inside + 1])
        while len(tokens):
            first = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            sizes = np.diff(np.append(first, len(tokens)))
            lowest = np.minimum.reduceat(rank, first)
            active = np.repeat(lowest != _NEVER, sizes)
            if not active.all():
                done.append((tokens[~active], piece[~active]))
                tokens, piece, rank, lowest = tokens[active], piece[active], rank[active], np.repeat(lowest, sizes)[active]
            else:
                lowest = np.repeat(lowest, sizes)
            at = np.flatnonzero(rank == lowest)
            if not len(at):
                break
            # in a run such as "aaa", every second position is free to merge
            run = np.flatnonzero(np.concatenate([[True], np.diff(at) != 1]))
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            tokens[at] = self.rules[rank[at], 2]
            keep = np.ones(len(tokens), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            tokens, piece, rank = tokens[keep], piece[keep], rank[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = _NEVER
            changed = changed[changed < len(tokens) - 1]
            changed = changed[piece[changed] == piece[changed + 1]]
            rank[changed] = self.ranks(tokens[changed], tokens[changed + 1])
        tokens, piece = (np.concatenate(c) for c in zip((tokens, piece), *done))
        order = np.argsort(piece, kind="stable")
        return tokens[order], piece[order]


class Transducer:
    """Encodes one piece that arrives in parts. ``feed`` returns the tokens
    that no later byte can change, ``finish`` the rest."""

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.window = 4 * merges.lookahead + 64
        self.held = b""

    def feed(self, data: bytes) -> list[int]:
        out: list[int] = []
        for at in range(0, len(data), self.window):
            self.held += data[at : at + self.window]
            if len(self.held) >= self.window:
                tokens, ends = self._tokens()
                final = int(np.searchsorted(ends, len(self.held) - self.merges.lookahead, side="right"))
                if final:
                    out += tokens[:final].tolist()
                    self.held = self.held[ends[final - 1] :]
        return out

    def finish(self) -> list[int]:
        out = self._tokens()[0].tolist() if self.held else []
        self.held = b""
        return out

    def _tokens(self) -> tuple[np.ndarray, np.ndarray]:
        symbols = self.merges.of_byte[np.frombuffer(self.held, np.uint8)]
        tokens, _ = self.merges.merge(symbols, np.zeros(len(symbols), np.int64))
        return tokens, np.cumsum([len(self.merges.bytes_of[t]) for t in tokens.tolist()])


class Encoder:
    """Ids of whole texts. A text is cut into the pieces that the vocabulary
    treats apart; those that fit into a window are merged side by side, longer
    ones stream through it. A bounded number of words is remembered."""

    def __init__(self, path: str, special: bool = True):
        import regex
        from tokenizers import Tokenizer

        self.merges = MergeList(path)
        self.machine = Transducer(self.merges)
        self.special = self.merges.special if special else {}
        self.marks = regex.compile(f"({'|'.join(map(regex.escape, self.special))})") if self.special else None
        self.plain = regex.compile(vocabularies.SPLIT_PATTERN).findall
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.texts = TextEncoder(self.words)

    def pieces(self, word: str) -> list[str]:
        """Parts of a word that the vocabulary treats apart. Which characters
        are letters is the library's choice; all agree on the plain ones."""
        if word.isascii():
            return self.plain(word)
        return [word[start:stop] for _, (start, stop) in self.split(word)]

    def words(self, words: list[str]) -> list[Sequence[int]]:
        cut = list(map(self.pieces, words))
        owner = np.repeat(np.arange(len(words)), list(map(len, cut)))
        data = [p.encode() for pieces in cut for p in pieces]
        long = {i: p for i, p in enumerate(data) if len(p) > self.machine.window}
        for i in long:
            data[i] = b""
        piece = np.repeat(np.arange(len(data)), np.fromiter(map(len, data), np.int64, len(data)))
        tokens, piece = self.merges.merge(self.merges.of_byte[np.frombuffer(b"".join(data), np.uint8)], piece)
        for i, p in long.items():
            ids = self.machine.feed(p) + self.machine.finish()
            at = int(np.searchsorted(piece, i))
            tokens, piece = np.insert(tokens, at, ids), np.insert(piece, at, np.full(len(ids), i))
        ends = np.searchsorted(owner[piece], np.arange(len(words) + 1)).tolist()
        ids = tokens.tolist()
        return [ids[start:stop] for start, stop in zip(ends, ends[1:])]

    def parts(self, text: str) -> Iterator[str | int]:
        """Chunks of a text, and the ids of special tokens between them."""
        if self.marks:
            for i, part in enumerate(self.marks.split(text)):
                yield from [self.special[part]] if i % 2 else chunks(part)
        else:
            yield from chunks(text)

    def ids(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each text has."""
        owner, waiting, size, marks = [], [], 0, {}
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int32), np.zeros(0, np.int64))]
        for i, text in enumerate(texts):
            for part in self.parts(text):
                if isinstance(part, int):
                    marks[len(owner)], part = part, ""
                owner.append(i)
                waiting.append(part)
                size += len(part)
                if size > _CHUNK:
                    found.append(self.texts.ids(waiting))
                    waiting, size = [], 0
        flat, counts = (np.concatenate(c) for c in zip(*found, self.texts.ids(waiting)))
        if marks:
            at = np.array(list(marks))
            flat = np.insert(flat, np.cumsum(counts)[at], list(marks.values()))
            counts[at] += 1
        return flat, np.bincount(np.array(owner, np.int64), counts, len(texts)).astype(np.int64)


def chunks(text: str, size: int = _CHUNK) -> Iterator[str]:
    """Cuts a text before single spaces between words, where no token spans,
    into chunks of about ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut != -1 and (text[cut - 1].isspace() or text[cut + 1 : cut + 2].isspace() or cut + 1 == len(text)):
            cut = text.find(" ", cut + 1)
        if cut == -1:
            break
        yield text[start:cut]
        start = cut
    if start < len(text):
        yield text[start:]


class TextMachine:
    """Turns token ids into text, part by part. Bytes of an unfinished
    character wait for the next ids; what can't become a character is U+FFFD."""

    def __init__(self, bytes_of: list[bytes]):
        self.pool = np.frombuffer(b"".join(bytes_of), np.uint8)
        self.lengths = np.fromiter(map(len, bytes_of), np.int64, len(bytes_of))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        return self.state.decode(gather(self.pool, self.starts[ids], self.lengths[ids]).tobytes())

    def finish(self) -> str:
        rest = self.state.decode(b"", final=True)
        self.state.reset()
        return rest

    def text(self, ids: np.ndarray, part: int = 1 << 16) -> str:
        return "".join([*(self.feed(ids[i : i + part]) for i in range(0, len(ids), part)), self.finish()])


def encode_texts(documents: DataFrame, vocabulary: str, special: bool = True) -> DataFrame:
    """``doc_id, n_tokens, ids`` of ``documents(doc_id, text)``; ``ids`` are
    little-endian unsigned 32-bit integers. A null text has no ids, repeated
    rows each give a row, and other columns play no part. With ``special``,
    the strings of special tokens in a text become their ids."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, special)
        for part in slices(batches, "text"):
            flat, counts = encoder.ids([t or "" for t in part.column("text").to_pylist()])
            ends = np.concatenate([[0], np.cumsum(counts) * 4]).astype(np.int32)
            values = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(flat.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts), values], ["doc_id", "n_tokens", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``decoded``, the text of ``ids``; special tokens give their strings."""
    names = encoded.columns

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = TextMachine(MergeList(vocabulary).bytes_of)
        for batch in batches:
            for part in slices([batch], "ids"):
                texts = [machine.text(np.frombuffer(v.as_buffer(), "<u4")) for v in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(decode, f"{schema}, decoded string")


def transduced_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every whole text of ``documents`` with the byte-level vocabulary,
    decodes the ids again, and returns the number of tokens and the SHA-256 of
    the ids and of the decoded text per document."""
    vocabulary = vocabularies.tokenizer_file("byte_bpe_50k.json")
    encoded = encode_texts(spark.read.parquet(table_path(data_dir, "documents")), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
