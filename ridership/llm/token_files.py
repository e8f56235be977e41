"""Token ids of a corpus in compressed files that can be read from any place.

Documents are sorted by id across the cluster and their ids written in shards. A shard is
compressed by Re-Pair: the most frequent neighbouring pairs are replaced by new symbols, again
and again, and the rules are stored with the number of ids that each symbol stands for. These
lengths tell where a document or token lies, so a reader expands only the symbols it needs. No
symbol spans two documents.

Every round replaces many pairs at once: a pair wins where it is more frequent than the pairs
that overlap it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from ridership.llm.batches import stored, texts_of
from ridership.llm.bpe import byte_characters, encode_around_specials, packed
from ridership.llm.pieces import PieceEncoder
from ridership.llm.shared_files import create, new_folder, open_file, task_file

END_OF_TEXT = 2
SHARD_TOKENS = 1 << 20
ROUNDS, LEAST_USES = 6, 4
#: Bits of a pair's hash; the tables of that size fit a processor's cache.
PAIR_BITS = 18
MAGIC = b"IDPAIRS1"
HEADER = struct.Struct("<8s5Q")
NO_ID = np.iinfo(np.int64).min


@lru_cache(maxsize=1)
def library_encoder(path: str):
    """Encodes texts with the tokenizers library. Its model gets each piece of text that was not
    seen lately, with bytes written as the characters that stand for them in the vocabulary."""
    tokenizer = Tokenizer.from_file(path)
    special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
    model = tokenizer.model
    characters = {byte: character for character, byte in byte_characters().items()}

    def encode(pieces: list[str]) -> list[bytes]:
        written = b"\xff".join(map(str.encode, pieces)).decode("latin-1").translate(characters)  # no UTF-8 text has that byte
        return [packed([token.id for token in model.tokenize(piece)]) for piece in written.split(characters[0xFF])]

    encoder = PieceEncoder(encode)
    return lambda texts: encode_around_specials(texts, special, encoder)


def compress(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, rules, symbols per document) of a shard. A rule is a pair of symbols; rule i is
    the symbol ``first_rule + i``, where ``first_rule`` is one above the greatest id."""
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(ids), dtype=bool)
    last[np.cumsum(lengths) - 1] = True
    first_rule = int(ids.max()) + 1 if len(ids) else 0
    rules: list[np.ndarray] = []
    number = 0
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        slot = (symbols[:-1] * np.uint32(2654435761) ^ symbols[1:] * np.uint32(2246822519)) >> np.uint32(32 - PAIR_BITS)
        slot = slot.astype(np.intp)
        uses = np.bincount(slot, minlength=1 << PAIR_BITS)[slot]
        uses[last[:-1]] = 0
        take = uses >= LEAST_USES
        take[1:] &= uses[1:] > uses[:-1]
        take[:-1] &= uses[:-1] >= uses[1:]
        at = np.flatnonzero(take)
        slot, pair = slot[at], symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        winner = np.zeros(1 << PAIR_BITS, dtype=np.uint64)
        winner[slot] = pair  # of pairs with equal hashes one is replaced
        wins = winner[slot] == pair
        at, slot = at[wins], slot[wins]
        kept = np.bincount(slot, minlength=1 << PAIR_BITS) >= LEAST_USES
        if not kept.any():
            break
        new = np.cumsum(kept) - 1 + first_rule + number
        use = kept[slot]
        at, slot = at[use], slot[use]
        symbols[at] = new[slot]
        last[at] = last[at + 1]
        stays = np.ones(len(symbols), dtype=bool)
        stays[at + 1] = False
        symbols, last = symbols[stays], last[stays]
        rules.append(np.stack([winner[kept] >> np.uint64(32), winner[kept] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        number += int(kept.sum())
    ends = np.flatnonzero(last) + 1
    return symbols, np.concatenate(rules) if rules else np.zeros((0, 2), dtype=np.uint32), np.diff(ends, prepend=0)


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that symbols stand for."""
    while len(symbols) and int(symbols.max()) >= first_rule:
        pairs = symbols >= first_rule
        size = 1 + pairs.astype(np.int64)
        begin = (np.cumsum(size) - size)[pairs]
        rule = symbols[pairs] - first_rule
        symbols = np.repeat(symbols, size)
        symbols[begin], symbols[begin + 1] = rules[rule, 0], rules[rule, 1]
    return symbols


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of ids behind each rule; a rule uses earlier rules only."""
    out = np.zeros(len(rules), dtype=np.uint32)
    while not out.all():  # a round for each level of nesting
        sides = [np.where(side < first_rule, 1, out[np.maximum(side.astype(np.int64) - first_rule, 0)]) for side in rules.T]
        out = np.where((sides[0] > 0) & (sides[1] > 0), sides[0] + sides[1], 0).astype(np.uint32)
    return out


def to_shard(doc_ids: list[int | None], ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """The file of a shard: header, document ids, ids and symbols per document, rules, their
    lengths, and the symbols in three or four bytes each."""
    symbols, rules, per_document = compress(ids, lengths)
    first_rule = int(ids.max()) + 1 if len(ids) else 0
    width = 3 if first_rule + len(rules) <= 1 << 24 else 4
    names = np.array([NO_ID if i is None else i for i in doc_ids], dtype="<i8")
    parts = [
        HEADER.pack(MAGIC, len(names), len(rules), len(symbols), first_rule, width),
        names.tobytes(),
        lengths.astype("<u8").tobytes(),
        per_document.astype("<u8").tobytes(),
        rules.astype("<u4").tobytes(),
        rule_lengths(rules, first_rule).astype("<u4").tobytes(),
        symbols.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].tobytes(),
    ]
    return b"".join(parts)


class Shard:
    """A shard's index and rules, with its symbols left in the file until asked for."""

    def __init__(self, path: str) -> None:
        self.file = open_file(path)
        magic, documents, rules, self.size, self.first_rule, self.width = HEADER.unpack(self.file.read(HEADER.size))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        self.doc_ids = self._read("<i8", documents)
        self.lengths = self._read("<u8", documents).astype(np.int64)
        self.symbols_per_document = self._read("<u8", documents).astype(np.int64)
        self.rules = self._read("<u4", 2 * rules).reshape(-1, 2)
        self.rule_lengths = self._read("<u4", rules)
        self.begin = self.file.tell()

    def _read(self, kind: str, number: int) -> np.ndarray:
        return np.frombuffer(self.file.read(number * np.dtype(kind).itemsize), dtype=kind)

    def symbols(self, first: int, end: int) -> np.ndarray:
        self.file.seek(self.begin + first * self.width)
        raw = np.frombuffer(self.file.read((end - first) * self.width), dtype=np.uint8).reshape(-1, self.width)
        out = np.zeros((len(raw), 4), dtype=np.uint8)
        out[:, : self.width] = raw
        return out.view("<u4").ravel()

    def documents(self, first: int = 0, end: int | None = None) -> np.ndarray:
        """Ids of consecutive documents. Each rule is expanded once and then copied."""
        bounds = np.append(0, np.cumsum(self.symbols_per_document))
        symbols = self.symbols(bounds[first], bounds[len(self.doc_ids) if end is None else end])
        size = np.append(np.ones(self.first_rule, dtype=np.int64), self.rule_lengths)
        expanded = expand(np.arange(len(size), dtype=np.uint32), self.rules, self.first_rule)
        length = size[symbols]
        stop = np.cumsum(length)
        begin = (np.cumsum(size) - size)[symbols]
        return expanded[np.repeat(begin - (stop - length), length) + np.arange(length.sum())]

    def tokens(self, document: int, first: int, end: int) -> np.ndarray:
        """Ids ``first`` to ``end`` of one document; only the symbols that hold them are expanded."""
        bounds = np.append(0, np.cumsum(self.symbols_per_document))
        symbols = self.symbols(bounds[document], bounds[document + 1])
        size = np.ones(len(symbols), dtype=np.int64)
        pairs = symbols >= self.first_rule
        size[pairs] = self.rule_lengths[symbols[pairs] - self.first_rule]
        stop = np.cumsum(size)
        a, b = np.searchsorted(stop, first, side="right"), np.searchsorted(stop, end) + 1
        before = int(stop[a - 1]) if a else 0
        return expand(symbols[a:b], self.rules, self.first_rule)[first - before : end - before]


def write_token_files(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Writes the ids of all documents, each ended by ``END_OF_TEXT``, in ascending doc_id order
    (null ids first, rows of one id by the hash of their text). Returns the files in that order:
    part, number, path, documents, tokens. Null texts are empty."""
    folder = new_folder(docs.sparkSession, "tokens")
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text")]
    rows = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    end = struct.pack("<I", END_OF_TEXT)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(vocabulary_file)
        done: list[tuple[int, str, int, int]] = []
        names: list[int | None] = []
        held: list[bytes] = []
        size = 0

        def close() -> None:
            path = task_file(folder, len(done), ".pairs")
            lengths = np.array([len(ids) // 4 for ids in held], dtype=np.int64)
            with create(path) as out:
                out.write(to_shard(names, np.frombuffer(b"".join(held), dtype="<u4"), lengths))
            done.append((len(done), path, len(names), int(lengths.sum())))

        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                for doc_id, ids in zip(part.column(0).to_pylist(), encode(texts_of(part)), strict=True):
                    names.append(doc_id)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SHARD_TOKENS:
                        close()
                        names, held, size = [], [], 0
        if names:
            close()
        kinds = (pa.int32(), pa.string(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array([d[i] for d in done], kind) for i, kind in enumerate(kinds)], names=["number", "path", "documents", "tokens"])

    files = rows.mapInArrow(write, "number int, path string, documents long, tokens long")
    return stored(files.withColumn("part", F.spark_partition_id()), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files: doc_id, ``start`` (ids of all documents before it),
    n_tokens and ``token_ids``, packed."""
    parts = files.groupBy("part").agg(F.sum("tokens").alias("all"))
    parts = parts.withColumn("before_part", F.sum("all").over(Window.orderBy("part")) - F.col("all")).drop("all")
    within = F.sum("tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("tokens")
    placed = files.withColumn("before", within).join(parts, "part")
    placed = placed.select("path", (F.col("before") + F.col("before_part")).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shard = Shard(path)
                data = shard.documents().astype("<u4").tobytes()
                stop = np.cumsum(shard.lengths)
                start = stop - shard.lengths
                ids = [data[4 * a : 4 * b] for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
                names = pa.array(shard.doc_ids, mask=shard.doc_ids == NO_ID)
                yield pa.record_batch([names, pa.array(start + before), pa.array(shard.lengths), pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "token_ids"])

    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary")


def token_file_report(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Writes the corpus as token files and reports what they hold for each document."""
    held = read_token_files(write_token_files(docs, vocabulary_file))
    return held.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
