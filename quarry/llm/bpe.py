"""Byte-level BPE encoding and decoding of whole texts, exactly as the tokenizers library.

A byte-level vocabulary first splits a text into pieces (words with their
leading space, numbers, punctuation, white space) and then merges bytes inside
each piece. Pieces repeat, so a task finds all pieces of a batch with array
operations, merges each different piece once, and puts the ids together.

Long unsplit text (one piece of thousands of letters, say) is encoded by tree
concatenation: its halves are encoded on their own, in parallel, and joined.
At a join a growing window of tokens from both sides is encoded again until
its first token is the left side's and its last token the right side's. A
sequence of tokens is the BPE result exactly if every two neighbours are, so
the joined sequence equals the encoding of the whole piece.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from quarry.llm.arrays import GOLDEN, mix, portions, span_hashes

LETTER, NUMBER, OTHER, SPACE, END = range(5)
UNKNOWN = 255
BETWEEN_TEXTS = 0x110000
MAX_KNOWN_PIECES = 1 << 18
LONG_PIECE = 4096
VOCABULARY_FILE = "byte_bpe_50k.json"


def default_vocabulary() -> str:
    """Path of the vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_letters() -> list[str]:
    """The character by which byte-level vocabularies write each of the 256 bytes.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    letters = {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class ByteBpe:
    """Encoder of one vocabulary, with the pieces seen so far."""

    def __init__(self, vocabulary: str) -> None:
        """``vocabulary`` is the text of a tokenizers file.

        Ids that follow the order of the merges double as merge ranks, which
        lets the faster tiktoken merge the short pieces.
        """
        parts = json.loads(vocabulary)
        splitter = parts["pre_tokenizer"] or {}
        if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or not splitter.get("use_regex", True) or parts["normalizer"]:
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        self.specials = [t["content"] for t in parts["added_tokens"]]
        vocabulary_ids, merges = parts["model"]["vocab"], parts["model"]["merges"]
        merged = [vocabulary_ids["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in merges]
        if merged != sorted(merged):
            raise ValueError("ids must follow the order of the merges")
        self.to_letters = dict(enumerate(byte_letters()))
        self.kinds = np.full(BETWEEN_TEXTS + 1, UNKNOWN, np.uint8)
        self.kinds[BETWEEN_TEXTS] = END
        self.forget()
        ranks = {r: i for i, r in enumerate(TokenBytes(vocabulary).raw) if self.library.id_to_token(i) not in self.specials}
        self.merge_piece = tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    # Splitting

    def _learn_kinds(self, codes: np.ndarray) -> None:
        """Ask the library's own splitter to which kind each new character belongs."""
        split = self.library.pre_tokenizer.pre_tokenize_str
        for code in np.unique(codes).tolist():
            joined = [k for k, beside in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(split(beside + chr(code))) == 1]
            self.kinds[code] = joined[0] if joined else SPACE

    def split(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every piece in code points that end with BETWEEN_TEXTS."""
        kinds = self.kinds[codes]
        if (new := kinds == UNKNOWN).any():
            self._learn_kinds(codes[new])
            kinds = self.kinds[codes]
        starts = np.ones(len(codes), bool)
        starts[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == END)
        # The last white space before a piece of another kind stands alone; a blank joins that piece.
        after_space = np.flatnonzero(starts[1:] & (kinds[1:] <= OTHER) & (kinds[:-1] == SPACE)) + 1
        starts[after_space - 1] = True
        starts[after_space[codes[after_space - 1] == 32]] = False
        # English contractions: an apostrophe that begins a piece takes its ending along.
        quotes = np.flatnonzero(starts[:-1] & (codes[:-1] == 39) & (kinds[1:] == LETTER))
        if len(quotes):
            one, two = codes[quotes + 1], codes[np.minimum(quotes + 2, len(codes) - 1)]
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = np.zeros(len(quotes), bool)
            for ending in ("re", "ve", "ll"):
                long |= (one == ord(ending[0])) & (two == ord(ending[1]))
            for taken, width in ((short, 1), (long, 2)):
                at = quotes[taken]
                starts[at + 1] = False
                starts[at + 1 + width] = True
        begin = np.flatnonzero(starts)
        end = np.append(begin[1:], len(codes))
        real = kinds[begin] != END
        return begin[real], end[real]

    # Merging

    def forget(self) -> None:
        """Empty the store of known pieces; it only saves time."""
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.first = np.zeros(1 << 16, np.int64)
        self.used = 0

    def _merge(self, letters: str) -> list[int]:
        return [t.id for t in self.library.model.tokenize(letters)]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        """Encode growing windows around the join until both sides agree."""
        width, name = 4, self.library.id_to_token
        while True:
            a, b = left[-width:], right[:width]
            window = self._merge("".join(map(name, a + b)))
            if (len(a) == len(left) or window[0] == a[0]) and (len(b) == len(right) or window[-1] == b[-1]):
                return left[:len(left) - len(a)] + window + right[len(b):]
            width *= 2

    def merge_long(self, letters: str, leaf: int = LONG_PIECE // 4) -> list[int]:
        """Tree concatenation: leaves in parallel, then pairs of neighbours level by level."""
        with ThreadPoolExecutor(2) as pool:
            parts = list(pool.map(self._merge, (letters[i:i + leaf] for i in range(0, len(letters), leaf))))
            while len(parts) > 1:
                joined = list(pool.map(self._join, parts[0::2], parts[1::2]))
                parts = joined + parts[2 * len(joined):]
        return parts[0]

    def _add(self, keys: list[int], pieces: list[str]) -> None:
        ids, sizes = [], []
        for piece in pieces:
            if len(piece) < LONG_PIECE:
                merged = self.merge_piece(piece)
            else:
                merged = self.merge_long(piece.encode().decode("latin-1").translate(self.to_letters))
            ids += merged
            sizes.append(len(merged))
        entry, end = len(self.known), self.used + len(ids)
        self.ids = self._room(self.ids, end)
        self.first = self._room(self.first, entry + len(keys) + 1)
        self.ids[self.used:end] = ids
        self.first[entry + 1:entry + len(keys) + 1] = self.used + np.cumsum(sizes)
        self.used = end
        self.known.update(zip(keys, range(entry, entry + len(keys)), strict=True))

    @staticmethod
    def _room(store: np.ndarray, size: int) -> np.ndarray:
        return store if size <= len(store) else np.concatenate([store, np.zeros(max(len(store), size), store.dtype)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and the offsets of the n texts (n + 1)."""
        special = [i for i, t in enumerate(texts) if any(s in t for s in self.specials)]
        if special:  # the library finds special tokens inside a text before it splits
            rest = [t if i not in set(special) else "" for i, t in enumerate(texts)]
            ids, bounds = self.encode(rest)
            parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            for i in special:
                parts[i] = np.array(self.library.encode(texts[i], add_special_tokens=False).ids, np.uint32)
            return np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))
        joined = "\n".join([*texts, ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).copy()
        text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        codes[text_ends] = BETWEEN_TEXTS
        begin, end = self.split(codes)
        keys, where, which = np.unique(
            span_hashes(mix((codes + np.uint64(1)) * GOLDEN), begin, end), return_index=True, return_inverse=True)
        if len(self.known) > MAX_KNOWN_PIECES:
            self.forget()
        keys = keys.tolist()
        entries = list(map(self.known.get, keys))
        new = [i for i, e in enumerate(entries) if e is None]
        if new:
            spans = zip(begin[where[new]].tolist(), end[where[new]].tolist(), strict=True)
            self._add([keys[i] for i in new], [joined[a:b] for a, b in spans])
            entries = list(map(self.known.get, keys))
        entry = np.array(entries, np.int64)[which]
        first, size = self.first[entry], self.first[entry + 1] - self.first[entry]
        after = np.append(0, np.cumsum(size))
        ids = self.ids[np.repeat(first - after[:-1], size) + np.arange(after[-1])]
        return ids, np.append(0, after[np.searchsorted(begin, text_ends)])


class TokenBytes:
    """The bytes of every token of a vocabulary, for decoding."""

    def __init__(self, vocabulary: str) -> None:
        parts = json.loads(vocabulary)
        back = {letter: byte for byte, letter in enumerate(byte_letters())}
        special = {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
        tokens = {i: bytes(back[c] for c in t) for t, i in parts["model"]["vocab"].items() if i not in special} | special
        self.raw = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(self.raw), np.uint8)
        self.first = np.append(0, np.cumsum([len(r) for r in self.raw]))

    def decode(self, ids: np.ndarray) -> str:
        if not len(ids):
            return ""
        first = self.first[ids]
        size = self.first[ids.astype(np.int64) + 1] - first
        after = np.cumsum(size)
        places = np.repeat(first - (after - size), size) + np.arange(after[-1])
        return self.bytes[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> ByteBpe:
    """The codec of a vocabulary file's text, kept for all tasks of a worker process."""
    return ByteBpe(vocabulary)


@lru_cache(maxsize=2)
def token_bytes(vocabulary: str) -> TokenBytes:
    return TokenBytes(vocabulary)


def read_vocabulary(path: str | None) -> str:
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Token ids of every text: the id column and ``ids`` (binary, little-endian 32-bit).

    ``vocabulary`` is the path of a tokenizers file on the driver, by default
    the one in TOKENIZER_DIR. Null texts count as empty and have no ids;
    repeated rows stay; a null id stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches):
        bpe = codec(shared.value)
        for part in portions(batches):
            ids, bounds = bpe.encode([t or "" for t in part.column(1).to_pylist()])
            data = pa.py_buffer(ids.astype("<u4").tobytes())
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer((bounds * 4).astype(np.int64)), data])
            yield pa.RecordBatch.from_arrays([part.column(0), packed.cast(pa.binary())], ["id", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, ids binary").withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of the binary column ``ids``, to every row. Null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    at = encoded.columns.index("ids")

    def run(batches):
        tokens = token_bytes(shared.value)
        for part in portions(batches, at):
            texts = [None if raw is None else tokens.decode(np.frombuffer(raw, "<u4")) for raw in part.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", StringType())]))


def round_trip_digests(spark, tables_dir: str) -> DataFrame:
    """Encode and decode every document: number of ids and digests of the ids and the decoded text."""
    encoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return decode_ids(encoded).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
