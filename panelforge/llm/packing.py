"""Pack documents into token sequences of equal attention cost."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

#: Text that one task tokenizes and packs.
GROUP_BYTES = 16 << 20
#: Words tokenized, and pieces returned, at a time.
WORDS_AT_ONCE = 50_000
ROWS_AT_ONCE = 1000
#: Punctuation that ends a word; its tokens are its own where the tokenizer splits there.
WORD_END = r"([a-z])([[:punct:]]+)([\s\x0b]|$)"


class WordTokens:
    """Token ids of texts, with those of each different word looked up once.

    Where white space has no tokens of its own, a text's ids are those of its
    words in a row; otherwise each text is encoded as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.ends_word = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        joined = lambda text, words: self.encode([text])[0] == b"".join(self.encode(words))
        self.by_word = joined("one two\n three", ["one", "two", "three"])
        # Fewer different words are left if case and final punctuation make none.
        self.plain = self.by_word and joined("One, TWO.?'", ["one", ",", "two", ".?'"])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian integers of ``kind``."""
        return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word; words of letters only are encoded together and cut where words end."""
        letters = [w for w in words if w.isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, self.kind)
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * self.kind.itemsize
        if len(ends) != len(letters):
            return self.encode(words)
        data, starts = ids.tobytes(), [0, *ends.tolist()]
        cut = (data[a:b] for a, b in zip(starts, starts[1:], strict=False))
        others = iter(self.encode([w for w in words if not w.isalpha()]))
        return [next(cut if w.isalpha() else others) for w in words]

    def __call__(self, texts: pa.StringArray) -> list[bytes]:
        if not self.by_word:
            return [ids for at in range(0, len(texts), ROWS_AT_ONCE) for ids in self.encode(texts[at:at + ROWS_AT_ONCE].to_pylist())]
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), WORD_END, r"\1 \2\3") if self.plain else texts
        split = pc.ascii_split_whitespace(plain)
        words = split.values.dictionary_encode()
        known = [ids for at in range(0, len(words.dictionary), WORDS_AT_ONCE)
                 for ids in self.encode_words(words.dictionary[at:at + WORDS_AT_ONCE].to_pylist())]
        ids = pa.array(known, pa.binary()).take(words.indices)
        found = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), b"").to_pylist()
        # Special tokens written out in a text are found before case and words are.
        for token in self.added:
            for at in pc.indices_nonzero(pc.match_substring(texts, token, ignore_case=True)).to_pylist():
                found[at] = self.encode([texts[at].as_py()])[0]
        return found


def balance(lengths: np.ndarray, capacity: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Place documents of ``lengths`` tokens into sequences of ``capacity``.

    Returns ``(document, start, length, sequence, offset)`` per piece. Whole
    sequences are cut from the front of long documents. The rest, longest
    first, go to the sequence of lowest cost that has room, where a piece of n
    tokens costs ``n + quadratic * n * n``. There are only as many sequences as
    the tokens need, so what fits nowhere in one piece is cut to fill the gaps;
    only one sequence can stay partly empty.
    """
    pieces, sequence = [], 0
    for document in np.flatnonzero(lengths >= capacity).tolist():
        for start in range(0, int(lengths[document]) - capacity + 1, capacity):
            pieces.append((document, start, capacity, sequence, 0))
            sequence += 1
    rest = lengths % capacity
    n = -(-int(rest.sum()) // capacity)
    room, cost, unplaced = np.full(n, capacity), np.zeros(n), []

    def place(document: int, start: int, length: int, at: int) -> None:
        pieces.append((document, start, length, sequence + at, capacity - int(room[at])))
        room[at] -= length
        cost[at] += length + quadratic * length * length

    for document in np.argsort(-rest, kind="stable").tolist():
        length = int(rest[document])
        start = int(lengths[document]) - length
        if not length:
            break
        at = int(np.where(room >= length, cost, np.inf).argmin())
        if room[at] >= length:
            place(document, start, length, at)
        else:
            unplaced.append((document, start, length))
    for document, start, length in unplaced:
        while length:
            at = int(room.argmax())
            part = min(length, int(room[at]))
            place(document, start, part, at)
            start, length = start + part, length - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, hidden_size: int = 2048) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    A document is its text's tokens (file ``tokenizer``, no special tokens) and
    then ``end_id``; a NULL or empty text is ``end_id`` alone. Each token lies in
    exactly one piece: ``ids``, as little-endian 32-bit integers, stands at
    ``offset`` of its sequence and at ``start`` of its document, which has
    ``doc_tokens`` tokens. ``hidden_size`` sets how much attention costs beside
    the work that grows with the tokens: 1 / (6 * hidden_size) per pair.

    Documents are spread by hash over groups of about ``GROUP_BYTES`` of text,
    each packed on its own, which leaves at most one sequence per group partly
    empty. Repeated rows are packed as often as they occur; other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task per core; threads beside it only hold more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = WordTokens(tokenizer)
        end, width = np.array([end_id], tokens.kind).tobytes(), tokens.kind.itemsize
        found = []
        received = list(batches)
        for group in pa.Table.from_batches(received).combine_chunks().to_batches() if received else []:
            found += [(i is None, i, ids + end) for i, ids in zip(group.column(0).to_pylist(), tokens(group.column(1)), strict=True)]
        received = group = None
        pa.default_memory_pool().release_unused()
        # Whatever order rows arrive in, a task that runs again packs them alike.
        found.sort(key=lambda row: (row[0], row[2]) if row[0] else row)
        lengths = np.array([len(ids) // width for *_, ids in found], np.int64)
        pieces = np.array(balance(lengths, capacity, 1 / (6 * hidden_size)), np.int64).reshape(-1, 5)
        for at in range(0, len(pieces), ROWS_AT_ONCE):
            document, start, length, sequence, offset = pieces[at:at + ROWS_AT_ONCE].T
            cut = [np.frombuffer(found[d][2], tokens.kind, n, s * width).astype("<u4").tobytes()
                   for d, s, n in zip(document.tolist(), start.tolist(), length.tolist(), strict=True)]
            yield pa.record_batch({
                "doc_id": pa.array([found[d][1] for d in document.tolist()], id_kind), "start": start, "length": length,
                "ids": pa.array(cut, pa.binary()), "doc_tokens": lengths[document],
                "sequence_id": (np.int64(TaskContext.get().partitionId()) << 32) + sequence, "offset": offset})

    id_kind = to_arrow_type(docs.schema["doc_id"].dataType)
    return rows.repartition(1 + size // GROUP_BYTES, "doc_id", "text").mapInArrow(
        pack, f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
