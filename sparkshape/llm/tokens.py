"""Byte-pair encoding and decoding of whole documents.

A tokenizer file (the JSON format of the ``tokenizers`` library, byte-level BPE
with its usual split of a text into words, numbers, punctuation and white
space) is read once per Python worker. Each word is then encoded by itself:

* a short word keeps its parts side by side, with an array holding the rank of
  every adjacent pair. The lowest rank is found by a scan, the boundary inside
  that pair is deleted and the ranks of the two neighbouring pairs are looked up
  again, until no pair can merge. Words of equal length go through these steps
  together, one row of a matrix each;
* a word beyond ``SHORT_WORD`` bytes would be scanned too often, so its pairs
  wait in a heap instead.

Encoded words are remembered (up to ``KNOWN_WORDS`` of them, and ``KNOWN_LETTERS`` letters
of long ones), so that frequent words cost one dictionary lookup. No shuffle takes place: documents are encoded
where they are read.

Defined results: a NULL text counts as empty; an empty text has no ids; text
equal to a special token becomes that token's id.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkshape.session import send_package
from sparkshape.sources.files import read_table

SHORT_WORD = 48  # bytes; longer words are merged through a heap
KNOWN_WORDS = 400_000  # encoded words a worker remembers before it starts afresh
KNOWN_LETTERS = 4_000_000
CHUNK_CHARS = 1_000_000  # characters encoded together
NO_PAIR = np.int32(2**31 - 1)
OTHER, LETTER, NUMBER, WHITE = range(4)
WHITE_SPACE = "\t\n\v\f\r \x85\xa0  -     　"
CONTRACTIONS = re.compile("'(?:s|t|re|ve|m|ll|d)")


@lru_cache(maxsize=1)
def char_kinds() -> np.ndarray:
    """For every code point: letter, number, white space or other."""
    import regex

    everything = "".join(map(chr, range(0x110000)))
    kinds = np.full(len(everything), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, f"[{WHITE_SPACE}]+")):
        for found in regex.finditer(pattern, everything):
            kinds[found.start() : found.end()] = kind
    return kinds


def split_words(text: str) -> list[str]:
    """Cut a text where byte-level BPE does.

    A word is a run of letters, of numbers or of other characters, with the one
    space before it. Of a run of white space, the last character stands apart
    from the rest unless the text ends there. English contractions after an
    apostrophe that begins a word are words too.
    """
    if not text:
        return []
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = char_kinds()[codes]
    starts = np.ones(len(codes), bool)
    starts[1:] = kinds[1:] != kinds[:-1]
    last_white = (kinds[:-1] == WHITE) & (kinds[1:] != WHITE)
    starts[:-1] |= last_white
    starts[1:] &= ~(last_white & (codes[:-1] == 32))
    for at in np.flatnonzero((codes == 39) & starts):
        if found := CONTRACTIONS.match(text, int(at)):
            starts[at + 1 : found.end()] = False
            if found.end() < len(starts):
                starts[found.end()] = True
    cuts = np.flatnonzero(starts).tolist()
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """The merges and vocabulary of one tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in vocabulary.items():
            self.token_bytes[i] = token.encode() if token in self.special else bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = vocabulary[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys = np.append(keys[order], np.int64(2**62))
        self.pair_ranks = np.append(order, NO_PAIR).astype(np.int32)
        self.merged_ids = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.known: dict[str, bytes] = {}
        self.long_letters = 0
        self.pair_of = dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist()))
        self.split_special = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbouring parts; ``NO_PAIR`` where they don't merge."""
        keys = left << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_PAIR)

    def merge_equal_lengths(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode words of one length, each a row of parts and of ranks between them."""
        done: list[bytes] = [b""] * len(words)
        parts = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)].reshape(len(words), -1)
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        rows = np.arange(len(words))
        while len(rows):
            width = parts.shape[1]
            at = ranks.argmin(axis=1) if width > 1 else np.zeros(len(rows), np.int64)
            lowest = ranks[np.arange(len(rows)), at] if width > 1 else np.full(len(rows), NO_PAIR)
            if (final := lowest == NO_PAIR).any():
                for row, ids in zip(rows[final].tolist(), parts[final].astype("<u4")):
                    done[row] = ids.tobytes()
                go = ~final
                rows, parts, ranks, at, lowest = rows[go], parts[go], ranks[go], at[go], lowest[go]
                if not len(rows):
                    break
            here = np.arange(len(rows))
            parts[here, at] = self.merged_ids[lowest]
            keep = np.ones(parts.shape, bool)
            keep[here, at + 1] = False
            parts = parts[keep].reshape(len(rows), width - 1)
            ranks = ranks[keep[:, 1:]].reshape(len(rows), width - 2)
            before = here[at > 0], at[at > 0]
            ranks[before[0], before[1] - 1] = self.ranks(parts[before[0], before[1] - 1], parts[before])
            after = here[at < width - 2], at[at < width - 2]
            ranks[after] = self.ranks(parts[after], parts[after[0], after[1] + 1])
        return done

    def merge_long(self, word: bytes) -> bytes:
        """Encode one long word: linked parts, and a heap of the pairs that can merge."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)]
        end = len(ids)
        ranks = self.ranks(ids[:-1], ids[1:])
        heap = [(r, i, i + 1) for i, r in enumerate(ranks.tolist()) if r != NO_PAIR]
        heapq.heapify(heap)
        parts, after, before = ids.tolist(), list(range(1, end + 1)), list(range(-1, end - 1))

        def rank(i: int, j: int) -> int:
            return self.pair_of.get(parts[i] << 32 | parts[j], NO_PAIR)

        while heap:
            r, i, j = heapq.heappop(heap)
            if parts[i] < 0 or after[i] != j or rank(i, j) != r:
                continue  # one of the two has merged with another part since
            parts[i], parts[j] = int(self.merged_ids[r]), -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (r := rank(i, k)) != NO_PAIR:
                    heapq.heappush(heap, (r, i, k))
            if (h := before[i]) >= 0 and (r := rank(h, i)) != NO_PAIR:
                heapq.heappush(heap, (r, h, i))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def learn(self, words: Iterable[str]) -> None:
        """Encode words and remember them."""
        by_length: dict[int, tuple[list[str], list[bytes]]] = {}
        for word in words:
            data = word.encode("utf-8", "replace")
            if len(data) > SHORT_WORD:
                self.known[word] = self.merge_long(data)
                self.long_letters += len(word)
            else:
                names, datas = by_length.setdefault(len(data), ([], []))
                names.append(word)
                datas.append(data)
        for names, datas in by_length.values():
            self.known.update(zip(names, self.merge_equal_lengths(datas)))

    def encode_chunk(self, texts: Sequence[str]) -> list[bytes]:
        pieces = [self.split_special.split(t) if self.split_special else [t] for t in texts]
        words = [
            [w for i, piece in enumerate(ps) for w in ([piece] if i % 2 else split_words(piece))] for ps in pieces
        ]
        if len(self.known) > KNOWN_WORDS or self.long_letters > KNOWN_LETTERS:
            self.known, self.long_letters = {}, 0
        new = set().union(*words).difference(self.known)
        for token in new & self.special.keys():
            self.known[token] = np.array([self.special[token]], "<u4").tobytes()
        self.learn(new - self.special.keys())
        return [b"".join(map(self.known.__getitem__, ws)) for ws in words]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        chunk: list[str] = []
        size = 0
        for text in texts:
            chunk.append(text or "")
            size += len(chunk[-1])
            if size >= CHUNK_CHARS:
                yield from self.encode_chunk(chunk)
                chunk, size = [], 0
        yield from self.encode_chunk(chunk)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_pairs(tokenizer_json: str) -> BytePairs:
    """One tokenizer per worker and file."""
    return BytePairs(tokenizer_json)


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Jobs send this text to their tasks, so executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(df: DataFrame, tokenizer_json: str, keep: Sequence[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row, and ``token_ids array<int>``: the ids of its whole text."""
    send_package(df.sparkSession)
    source = df.select(*keep, F.col(text).alias("__text"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs(tokenizer_json)
        for batch in batches:
            ids = [np.frombuffer(x, "<u4").astype(np.int32) for x in pairs.encode(batch.pop("__text"))]
            yield batch.assign(token_ids=pd.Series(ids, index=batch.index, dtype=object))

    return source.mapInPandas(encode, f"{kept_schema(df, keep)}, token_ids array<int>")


def decode_documents(df: DataFrame, tokenizer_json: str, keep: Sequence[str], ids: str = "token_ids") -> DataFrame:
    """Columns ``keep`` of every row, and ``text``: its ids turned back into text (NULL ids: empty)."""
    send_package(df.sparkSession)
    source = df.select(*keep, F.col(ids).alias("__ids"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs(tokenizer_json)
        for batch in batches:
            yield batch.assign(text=[pairs.decode(() if x is None else x.tolist()) for x in batch.pop("__ids")])

    return source.mapInPandas(decode, f"{kept_schema(df, keep)}, text string")


def kept_schema(df: DataFrame, keep: Sequence[str]) -> str:
    """DDL of some columns, for functions that pass them through."""
    return ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep)


def digest_tokens(df: DataFrame, tokenizer_json: str, keep: Sequence[str], text: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: columns ``keep``, and ids and text by their digests.

    ``n_tokens``, ``ids_sha256`` of the decimal ids joined by commas, ``decoded_sha256`` of the
    text that the ids decode to. Ids leave no task, so one worker does it all.
    """
    send_package(df.sparkSession)
    source = df.select(*keep, F.col(text).alias("__text"))
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs(tokenizer_json)
        decimals = [b"%d" % i for i in range(len(pairs.token_bytes))]
        for batch in batches:
            found = []
            for data in pairs.encode(batch.pop("__text")):
                ids = np.frombuffer(data, "<u4").tolist()
                listed, decoded = b",".join(map(decimals.__getitem__, ids)), pairs.decode(ids).encode()
                found.append((len(ids), sha256(listed).hexdigest(), sha256(decoded).hexdigest()))
            yield batch.join(pd.DataFrame(found, columns=names, index=batch.index))

    return source.mapInPandas(digest, f"{kept_schema(df, keep)}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every document, by their number and digests."""
    return digest_tokens(read_table(spark, tables_dir, "documents"), read_tokenizer(), ["doc_id"])
