"""Byte-pair encoding and decoding of whole texts under a vocabulary file.

The symbols of all new words form one doubly linked list, with a wall between
words. Possible merges wait in a priority queue by rank; the places of one rank
are merged together, from left to right where they overlap. An entry whose
symbols have since been merged otherwise is stale and skipped. The work grows
with the letters, however long a word is. Decoding concatenates vocabulary
strings.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vidlake.llm.shipping import ship_by_value, slices
from vidlake.llm.tokens import byte_letters, vocabulary_path
from vidlake.sources.tables import read_table

# White space with what follows it up to the next white space. The rules of a
# vocabulary file never join two such chunks, so each is encoded on its own.
CHUNK = re.compile(r"[ \t\n\r\f\v]*[^ \t\n\r\f\v]+|[ \t\n\r\f\v]+")
KEPT_CHUNKS = 200_000  # beyond so many, chunks that the next texts lack are forgotten
AT_ONCE = 4_000_000  # characters encoded together, unless one text is longer


class PairCoder:
    """Encodes and decodes by the merges of a vocabulary file in ``tokenizers`` format.

    The file's own rules normalise texts and cut them into words. Added tokens
    are recognised in the text as it stands.
    """

    def __init__(self, spec: str) -> None:
        parsed = json.loads(spec)
        model, added = parsed["model"], parsed["added_tokens"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges") or any(
                token[rule] for token in added for rule in ("lstrip", "rstrip", "single_word", "normalized")):
            raise ValueError("the vocabulary file has rules that this encoder does not follow")
        vocabulary: dict[str, int] = model["vocab"]
        self.letters = {letter: number for letter, number in vocabulary.items() if len(letter) == 1}
        suffix = model.get("end_of_word_suffix") or ""
        self.last_letters = {letter: vocabulary[letter + suffix] for letter in self.letters
                             if letter + suffix in vocabulary}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.merges = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]).reshape(-1, 3)
        self.wall = max(vocabulary.values()) + 1
        keys = self.merges[:, 0] * self.wall + self.merges[:, 1]
        self.ranks = np.argsort(keys)
        self.keys = np.append(keys[self.ranks], -1)
        added = {token["content"]: token["id"] for token in added}
        self.added = {name: np.array([number], "<u4").tobytes() for name, number in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self.marks = re.compile(f"({'|'.join(longest_first)})") if longest_first else None
        self.names = {number: name for name, number in (vocabulary | added).items()}
        self.rules = Tokenizer.from_str(spec)
        self.joined_bytes = byte_letters() if (parsed["decoder"] or {}).get("type") == "ByteLevel" else None
        self.known: dict[str, bytes] = {}
        self.plain = self._plain_words()

    def _plain_words(self) -> tuple[str, Callable[[str], str]] | None:
        """How the file's rules write a space and ASCII letters, if they keep such letters together."""
        for fold in (str, str.lower):
            words = self._cut(" " + ascii_letters)
            if len(words) == 1 and words[0].endswith(fold(ascii_letters)):
                return words[0][:-len(ascii_letters)], fold
        return None

    def _cut(self, text: str) -> list[str]:
        """The words of a text after the file's rules have normalised it."""
        normal = self.rules.normalizer.normalize_str(text) if self.rules.normalizer else text
        return [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal)]

    def words(self, words: list[str]) -> list[bytes]:
        """The ids of each word after all merges, as little-endian unsigned 32-bit integers."""
        letters, last, wall = self.letters, self.last_letters, self.wall
        start = [wall]
        for word in words:
            start += [letters[letter] for letter in word[:-1] if letter in letters]
            start += [last[word[-1]], wall] if word[-1] in last else [wall]
        symbols = np.array(start)
        before, after = np.arange(-1, len(symbols) - 1), np.arange(1, len(symbols) + 1)
        waiting: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def offer(lefts: np.ndarray) -> None:
            left, right = symbols[lefts], symbols[after[lefts]]
            wanted = left * wall + right
            found = np.searchsorted(self.keys[:-1], wanted)
            fits = (self.keys[found] == wanted) & (left != wall) & (right != wall)
            lefts, ranks = lefts[fits], self.ranks[found[fits]]
            order = np.argsort(ranks, kind="stable")
            lefts, ranks = lefts[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, at, end in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(ranks)]):
                if rank not in waiting:
                    waiting[rank] = []
                    heapq.heappush(queue, rank)
                waiting[rank].append(lefts[at:end])

        offer(np.arange(len(symbols) - 1))
        while queue:
            rank = heapq.heappop(queue)
            first, second, merged = self.merges[rank].tolist()
            lefts = np.concatenate(waiting.pop(rank))
            lefts = lefts[symbols[lefts] == first]
            lefts = lefts[symbols[after[lefts]] == second]
            if first == second and len(lefts) > 1:
                lefts = np.unique(lefts)
                runs = np.append(True, after[lefts[:-1]] != lefts[1:])
                place = np.arange(len(lefts))
                lefts = lefts[(place - np.maximum.accumulate(np.where(runs, place, 0))) % 2 == 0]
            if len(lefts):
                rights = after[lefts]
                symbols[lefts], symbols[rights] = merged, -1
                after[lefts] = after[rights]
                before[after[lefts]] = lefts
                offer(np.concatenate([lefts, before[lefts]]))
        symbols = symbols[symbols >= 0]
        walls = (4 * np.flatnonzero(symbols == wall)).tolist()
        packed = symbols.astype("<u4").tobytes()
        return [packed[at + 4:end] for at, end in zip(walls[:-1], walls[1:])]

    def learn(self, chunks: list[str]) -> dict[str, bytes]:
        """The ids of each chunk, after the file's rules have normalised it and cut it into words."""
        words, ends = [], [0]
        space, fold = self.plain or ("", str)
        for chunk in chunks:
            letters = chunk[1:]
            if self.plain and chunk[0] == " " and letters.isalpha() and letters.isascii():
                words.append(space + fold(letters))
            else:
                words += self._cut(chunk)
            ends.append(len(words))
        distinct = list(dict.fromkeys(words))
        ids = dict(zip(distinct, self.words(distinct)))
        found = [ids[word] for word in words]
        return {chunk: found[at] if end == at + 1 else b"".join(found[at:end])
                for chunk, at, end in zip(chunks, ends[:-1], ends[1:])}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        chunks = [self._chunks(text or "") for text in texts]
        met = set().union(*chunks)
        if len(self.known) > KEPT_CHUNKS:
            self.known = {chunk: ids for chunk, ids in self.known.items() if chunk in met}
        self.known |= self.added
        self.known |= self.learn([chunk for chunk in met if chunk not in self.known])
        return [b"".join(map(self.known.__getitem__, parts)) for parts in chunks]

    def _chunks(self, text: str) -> list[str]:
        if self.marks is None or not self.marks.search(text):
            return CHUNK.findall(text)
        return [chunk for i, part in enumerate(self.marks.split(text)) for chunk in ([part] if i % 2 else CHUNK.findall(part))]

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, put together as the file says: as bytes, or with spaces between."""
        names = map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist())
        if self.joined_bytes is None:
            return " ".join(names)
        return bytes(map(self.joined_bytes.__getitem__, "".join(names))).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 decode: bool = False) -> DataFrame:
    """``(doc_id, ids)`` for every row: the whole text's ids, little-endian unsigned 32-bit.

    With ``decode`` there is also ``text``, what the ids stand for. A null
    text counts as empty and has no ids. Repeated rows and null ids stay as
    they are. The program that calls reads ``vocabulary``, a file.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def work(coder: PairCoder, texts: pa.Array) -> list[pa.Array]:
        values = texts.to_pylist()
        sizes = [len(text or "") for text in values]
        ids = [found for start, end in slices(sizes, AT_ONCE) for found in coder.encode(values[start:end])]
        return [pa.array(ids, pa.binary()), *([pa.array(map(coder.decode, ids), pa.string())] if decode else [])]

    return _with_coder(rows, vocabulary, work, "ids binary", *(["text string"] if decode else []))


def decode_ids(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``(doc_id, text)``: the text that the ids of each row stand for; null ids give an empty one."""
    rows = encoded.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(ids_col), F.lit(b"")).alias("ids"))
    return _with_coder(rows, vocabulary, lambda coder, ids: [
        pa.array([coder.decode(value.as_py()) for value in ids], pa.string())], "text string")


def _with_coder(rows: DataFrame, vocabulary: str, work: Callable[[PairCoder, pa.Array], list[pa.Array]],
                *columns: str) -> DataFrame:
    """Keep the ids of ``rows`` and make ``columns`` from their second column."""
    with open(vocabulary, encoding="utf-8") as file:
        spec = rows.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", *(column.split()[0] for column in columns)]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PairCoder(spec.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *work(coder, batch.column(1))], names)

    return rows.mapInArrow(apply, ", ".join([f"doc_id {rows.schema['doc_id'].dataType.simpleString()}", *columns]))


def encode_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    vocabulary = vocabulary_path(name="word_bpe_49k.json")
    decoded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary, decode=True)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


ship_by_value(__name__)
