"""Byte pair encoders made from public vocabulary files.

The encoders return what the ``tokenizers`` and ``tiktoken`` libraries return
for a word, without special tokens: their strings in a text are ordinary text.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Sequence

#: The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The split pattern of the lower-case vocabulary with word ends.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"""
#: Up to this character all libraries agree on letters, digits and case.
_PLAIN = "ɏ"

Encode = Callable[[list[str]], list[Sequence[int]]]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_bytes(path: str) -> list[bytes]:
    """The bytes of each token id of a .tiktoken rank file."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    return [ranks[i] for i in range(len(ranks))]


def rank_encoder(path: str) -> Encode:
    """Encoder of a .tiktoken rank file."""
    import tiktoken

    ranks = {token: i for i, token in enumerate(token_bytes(path))}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda words: [encoding.encode_ordinary(w) for w in words]


def byte_symbols() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as its own character and
    the n-th other byte as character 256 + n."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def id_bytes(path: str) -> list[bytes]:
    """The bytes of each token id of a byte-level BPE file."""
    with open(path, encoding="utf-8") as f:
        vocab = json.load(f)["model"]["vocab"]
    symbol = byte_symbols()
    return [bytes(map(symbol.__getitem__, token)) for token, _ in sorted(vocab.items(), key=lambda entry: entry[1])]


def _merged(model: dict) -> list[str]:
    return ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]


def byte_encoder(path: str) -> Encode:
    """Encoder of a byte-level BPE file of the tokenizers library.

    Words of plain Latin text go through tiktoken, which applies the same
    merges several times as fast; all others through the library itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    symbol, vocab = byte_symbols(), model["vocab"]
    order = [*symbol, *_merged(model)]
    ranks = {bytes(map(symbol.__getitem__, token)): i for i, token in enumerate(order)}
    ids = [vocab[token] for token in order]
    fast = tiktoken.Encoding("merges", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True

    def encode(words: list[str]) -> list[Sequence[int]]:
        out = [[ids[i] for i in fast.encode_ordinary(w)] if w.isascii() or max(w) <= _PLAIN else None for w in words]
        return _rest(out, words, whole)

    return encode


def word_end_encoder(path: str) -> Encode:
    """Encoder of a lower-case BPE file with word ends (``</w>``).

    tiktoken knows no word ends, so the end of a word is written as byte 255,
    which UTF-8 never uses, and joins the last byte before any other merge.
    """
    import regex
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    symbol, vocab, end = byte_symbols(), model["vocab"], "</w>"
    raw = lambda token: bytes(map(symbol.__getitem__, token.removesuffix(end))) + b"\xff" * token.endswith(end)
    order = [*(s + end for s in symbol if symbol[s] != 255), *symbol, *_merged(model)]
    ranks = {raw(token): i for i, token in enumerate(order)}
    ids = [vocab.get(token, -1) for token in order]
    fast = tiktoken.Encoding("merges", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    piece, split = fast._core_bpe.encode_single_piece, regex.compile(WORD_PATTERN).findall
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True

    def encode(words: list[str]) -> list[Sequence[int]]:
        out = [[ids[i] for p in split(w.lower()) for i in piece(p.encode() + b"\xff")] if w.isascii() or max(w) <= _PLAIN else None for w in words]
        return _rest(out, words, whole)

    return encode


def _rest(out: list, words: list[str], whole) -> list[Sequence[int]]:
    left = [i for i, ids in enumerate(out) if ids is None]
    for i, e in zip(left, whole.encode_batch([words[i] for i in left], add_special_tokens=False)):
        out[i] = e.ids
    return out
