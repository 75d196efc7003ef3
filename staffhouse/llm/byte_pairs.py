"""Byte-level BPE: texts to token ids and back.

Reads the vocabulary and merges of a tokenizer file in the JSON format of the
``tokenizers`` library.  A word's merges are found with a segment tree over the
ranks of its adjacent pairs: the root holds the lowest rank, the leftmost place
that has it is named there too, and each merge changes three leaves.  The new words of
many texts are merged side by side, one merge of each word at a time, in trees that are
rows of one array.  A worker remembers the words that it has seen, as they come again
and again.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffhouse.llm.batches import bound_batches

# How byte-level tokenizers split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_REMEMBERED_WORDS = 120_000
_ROWS_AT_A_TIME = 128
# Words of up to so many bytes are merged side by side, in trees of the next power of two.
_SIDE_BY_SIDE = 64
# A leaf of the tree holds the rank of a pair above its place, so the least leaf is the
# leftmost pair of the lowest rank.
_PLACE_BITS = 40
_NO_PAIR = 1 << 80


def pair_key(left: int, right: int) -> int:
    """Two token ids as one number."""
    return left << 32 | right


def merge_pairs(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Merge the leftmost pair of the lowest rank until no pair can merge.

    ``ranks`` maps the ``pair_key`` of two ids to their rank, ``merged`` a rank to the new id.
    """
    count = len(symbols) - 1
    if count < 1:
        return symbols
    symbols = [*symbols]
    before, after = list(range(-1, count)), list(range(1, count + 2))
    rank_of = ranks.get

    def leaf(left: int) -> int:
        if (right := after[left]) > count:
            return _NO_PAIR
        rank = rank_of(symbols[left] << 32 | symbols[right])
        return _NO_PAIR if rank is None else rank << _PLACE_BITS | left

    tree = [_NO_PAIR] * count + [leaf(place) for place in range(count)]
    for node in range(count - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(place: int, value: int) -> None:
        node = place + count
        tree[node] = value
        while node > 1:
            if tree[node ^ 1] < value:
                value = tree[node ^ 1]
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    while (least := tree[1]) < _NO_PAIR:
        left = least & ((1 << _PLACE_BITS) - 1)
        gone = after[left]
        symbols[left] = merged[least >> _PLACE_BITS]
        symbols[gone] = -1
        after[left] = after[gone]
        if after[gone] <= count:
            before[after[gone]] = left
        if gone < count:
            update(gone, _NO_PAIR)
        update(left, leaf(left))
        if left:
            update(before[left], leaf(before[left]))
    return [symbol for symbol in symbols if symbol >= 0]


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable ones for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class PairTable:
    """The merges as arrays: the rank of many pairs at once, and the token that each makes."""

    def __init__(self, ranks: dict[int, int], merged: list[int]):
        keys = np.fromiter(ranks, np.int64, len(ranks))
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(np.fromiter(ranks.values(), np.int64, len(ranks))[order], 0)
        self.merged = np.array([*merged, 0], np.int64)

    def leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
        """Rank and place of each pair as one number; pairs that cannot merge are above all others."""
        keys = left << 32 | right
        found = np.searchsorted(self._keys, keys)
        able = (self._keys[found] == keys) & (left >= 0) & (right >= 0)
        return np.where(able, self._ranks[found] * size + place, np.iinfo(np.int64).max)


def merge_side_by_side(symbols: np.ndarray, pairs: PairTable) -> np.ndarray:
    """``merge_pairs`` for many words of similar length.

    Each row of ``symbols`` is a word, filled up with -1 to a power of two.  Returns the
    merged rows, in which -1 is no symbol.
    """
    count, size = symbols.shape
    symbols = np.pad(symbols, ((0, 0), (0, 1)), constant_values=-1)
    places = np.arange(size + 1)
    after, before = np.tile(places + 1, (count, 1)), np.tile(places - 1, (count, 1))
    tree = np.empty((count, 2 * size), np.int64)
    tree[:, size:] = pairs.leaves(symbols[:, :-1], symbols[:, 1:], places[:-1], size)
    for node in range(size - 1, 0, -1):
        np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
    word = np.arange(count)
    while len(word := word[tree[word, 1] < np.iinfo(np.int64).max]):
        rank, left = np.divmod(tree[word, 1], size)
        gone = after[word, left]
        right = after[word, gone]
        symbols[word, left] = pairs.merged[rank]
        symbols[word, gone] = -1
        after[word, left], before[word, right] = right, left
        # The last column stands for both ends of a word: it is no symbol and merges with nothing.
        ahead = before[word, left]
        changed = np.concatenate([gone, left, np.where(ahead < 0, gone, ahead)])
        rows = np.tile(word, 3)
        follower = after[rows, changed]
        tree[rows, size + changed] = pairs.leaves(symbols[rows, changed], symbols[rows, follower], changed, size)
        node = (size + changed) >> 1
        while node[0]:
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            node >>= 1
    return symbols[:, :-1]


class BytePairTokenizer:
    """Encodes to and decodes from token ids packed as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        splitter = spec["pre_tokenizer"] or {}
        if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        vocabulary = spec["model"]["vocab"]
        letters = _byte_letters()
        byte_of = {letter: byte for byte, letter in enumerate(letters)}
        self._byte_ids = [vocabulary[letter] for letter in letters]
        pairs = (merge if isinstance(merge, list) else merge.split(" ") for merge in spec["model"]["merges"])
        pairs = [(left, right) for left, right in pairs]
        self._merged = [vocabulary[left + right] for left, right in pairs]
        self._ranks = {
            pair_key(vocabulary[left], vocabulary[right]): rank for rank, (left, right) in enumerate(pairs)
        }
        self._special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        contents = sorted(self._special, key=len, reverse=True)
        self._cut = regex.compile(f"({'|'.join(map(regex.escape, contents))})") if contents else None
        self._split = regex.compile(SPLIT)
        self._pairs = PairTable(self._ranks, self._merged)
        self._letter_ids = np.array(self._byte_ids)
        spelled = {id_: bytes(byte_of[x] for x in token) for token, id_ in vocabulary.items()}
        spelled |= {id_: token.encode() for token, id_ in self._special.items()}
        spelled = [spelled.get(id_, b"") for id_ in range(max(spelled, default=-1) + 1)]
        self._spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self._lengths = np.array([len(token) for token in spelled], np.int64)
        self._begins = np.cumsum(self._lengths) - self._lengths
        # Packed ids of the words met lately, and of those met before them.
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its packed ids, in any order."""
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            data = word.encode()
            if len(data) > _SIDE_BY_SIDE:
                ids = merge_pairs([self._byte_ids[byte] for byte in data], self._ranks, self._merged)
                yield word, struct.pack(f"<{len(ids)}I", *ids)
            else:
                by_size.setdefault(max(2, 1 << (len(data) - 1).bit_length()), []).append((word, data))
        for size, alike in by_size.items():
            lengths = np.array([len(data) for _, data in alike])
            filled = np.frombuffer(b"".join(data.ljust(size, b"\0") for _, data in alike), np.uint8).reshape(-1, size)
            symbols = np.where(np.arange(size) < lengths[:, None], self._letter_ids[filled], -1)
            merged = merge_side_by_side(symbols, self._pairs)
            packed = merged[merged >= 0].astype("<u4").tobytes()
            ends = np.cumsum((merged >= 0).sum(1)) * 4
            begin = 0
            for (word, _), end in zip(alike, ends.tolist(), strict=True):
                yield word, packed[begin:end]
                begin = end

    def _ids_of(self, words: set[str]) -> dict[str, bytes]:
        """Packed ids of all words, remembering the short ones."""
        known = {}
        new = []
        for word in words:
            ids = self._recent.get(word) or self._older.get(word)
            if ids is None:
                new.append(word)
            else:
                known[word] = ids
        known.update(self._encode_words(new))
        if len(self._recent) > _REMEMBERED_WORDS // 2:
            self._older, self._recent = self._recent, {}
        self._recent.update((word, ids) for word, ids in known.items() if len(word) < 100)
        return known

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """A special token's own text gives that token; a null text gives no ids."""
        special = {content: id_.to_bytes(4, "little") for content, id_ in self._special.items()}
        split = []
        for text in texts:
            parts = self._cut.split(text or "") if self._cut else [text or ""]
            split.append([*chain.from_iterable([part] if part in special else self._split.findall(part) for part in parts)])
        ids = self._ids_of(set().union(*split) - special.keys()) | special
        return [b"".join(map(ids.__getitem__, words)) for words in split]

    def encode(self, text: str | None) -> bytes:
        """The ids of one text."""
        return self.encode_all([text])[0]

    def decode_all(self, packed: list[bytes]) -> list[str]:
        """The texts of packed ids.  Bytes that are no UTF-8 become replacement characters."""
        ids = np.frombuffer(b"".join(packed), "<u4")
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        places = np.arange(int(lengths.sum())) + np.repeat(self._begins[ids] - ends + lengths, lengths)
        data = self._spelled[places].tobytes()
        stops = np.append(0, ends)[np.cumsum([0, *map(len, packed)]) // 4].tolist()
        return [data[start:stop].decode("utf-8", "replace") for start, stop in zip(stops, stops[1:], strict=False)]

    def decode(self, ids: bytes | None) -> str:
        """The text of one list of ids."""
        return self.decode_all([ids or b""])[0]


@cache
def _tokenizer(path: str) -> BytePairTokenizer:
    return BytePairTokenizer(path)


def tokenize_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded``, which replace columns so named.

    ``tokenizer`` is the path of the tokenizer file, which every executor must have.
    Token ids are packed as little-endian unsigned 32-bit integers, and ``decoded`` is
    the text that they stand for.  A null or empty text has no tokens and decodes to an
    empty text.
    """
    bound_batches(documents.sparkSession)
    documents = documents.drop("token_ids", "n_tokens", "decoded")
    place = documents.columns.index("text")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _tokenizer(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_A_TIME):
                part = batch.slice(start, _ROWS_AT_A_TIME)
                ids = coder.encode_all(part.column(place).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns,
                        pa.array(ids, pa.binary()),
                        pa.array([len(packed) // 4 for packed in ids], pa.int64()),
                        pa.array(coder.decode_all(ids), pa.string()),
                    ],
                    names=[*part.schema.names, "token_ids", "n_tokens", "decoded"],
                )

    schema = StructType([*documents.schema.fields]).add("token_ids", "binary").add("n_tokens", "long")
    return documents.mapInArrow(tokenize, schema.add("decoded", "string"))


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return tokenize_documents(documents, default_tokenizer()).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
