"""Encode and decode texts with a merge-type (BPE) SentencePiece vocabulary.

Instead of merging pairs again and again, each prefix of a word is given the
one token that ends its encoding.  An Aho-Corasick automaton lists the
vocabulary tokens that end at each position; the right one is the token that
can follow the last token of the prefix before it.  Two tokens can stand
side by side if merging their joined text gives back just these two.  The
ids are then read backwards from the last prefix.

Tokens never reach over the start of a word, so words are encoded one by one
and the ids of frequent words are remembered in each Python worker.

Null texts are encoded as empty ones; an empty text has only the end id.
Characters outside the vocabulary become byte tokens.
"""

from __future__ import annotations

import hashlib
import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from snapkeep.llm.word_hashes import text_parts

SPACE = "▁"  # stands for a blank in the vocabulary
REMEMBERED_WORDS = 200_000
REMEMBERED_LENGTH = 40
REMEMBERED_PAIRS = 1_000_000


class PieceTokens:
    """Encoder and decoder for the vocabulary of one SentencePiece model file."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.end_id = model.eos_id()
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        self.pieces = {model.id_to_piece(i): i for i in ids if i not in special}
        self.scores = {piece: model.get_score(i) for piece, i in self.pieces.items()}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.piece_of = {i: piece.replace(SPACE, " ") for piece, i in self.pieces.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("a token of this vocabulary reaches over the start of a word")
        self.text_of = {i: piece for piece, i in self.pieces.items()}
        self.edges = {piece: self.edge_parts(piece) for piece in self.pieces}
        self.fitting: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            if self.edges[piece][0]:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        # A line end without a token of its own always stands alone.
        alone = "" if any("\n" in piece for piece in self.pieces) else "\n"
        self.words = re.compile(f" *[^ {alone}]+| +" + (f"|{alone}" if alone else "")).findall
        self.neighbours = {pair for piece in self.pieces for pair in zip(piece, piece[1:])}
        self.ids_of: dict[str, list[int]] = {}
        self.runs: dict[str, list[int]] = {}
        self.known: dict[str, tuple[int, str, str]] = {}
        self.known_before: dict[str, tuple[int, str, str]] = {}

    def merged(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, leftmost first, until no pair is a token."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            k = min(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def edge_parts(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """The parts at a token's left and right edge while it is merged, each with the score that ends it."""
        parts, left, right = list(piece), [], []
        while len(parts) > 1:
            score, k = min((-self.scores.get(a + b, -math.inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == math.inf:
                return [], []  # no merge leads to this token
            if k == 0:
                left.append((parts[0], -score))
            if k == len(parts) - 2:
                right.append((parts[-1], -score))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return [*left, (piece, -math.inf)], [*right, (piece, -math.inf)]

    def fits(self, left: str, right: str) -> bool:
        """Whether two tokens can follow each other: no merge over their border comes before their own merges."""
        if left[-1] == right[0] == SPACE:  # runs of blanks have equal scores, so their order decides
            return self.merged(left + right) == [left, right]
        scores = self.scores
        for a, a_ends in self.edges[left][1]:
            for b, b_ends in self.edges[right][0]:
                over = scores.get(a + b)
                if over is not None and over > a_ends and over >= b_ends:
                    return False
        return True

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word, with blanks written as in the vocabulary."""
        # No token spans two characters that are neighbours in no token.
        cuts = [n for n, pair in enumerate(zip(word, word[1:]), 1) if pair not in self.neighbours]
        if not cuts:
            return self.run_ids(word)
        ids: list[int] = []
        for start, end in zip([0, *cuts], [*cuts, len(word)]):
            run = word[start:end]
            ids += self.runs.get(run) or self.remembered_run(run)
        return ids

    def remembered_run(self, run: str) -> list[int]:
        ids = self.run_ids(run)
        if len(run) <= REMEMBERED_LENGTH:
            if len(self.runs) >= REMEMBERED_WORDS:
                self.runs.clear()
            self.runs[run] = ids
        return ids

    def run_ids(self, word: str) -> list[int]:
        """Ids of a part of a word that tokens may span."""
        # last[n] is the token that ends the first n characters; 0 at the start and behind characters without a token.
        last = [0] * (len(word) + 1)
        fitting = self.fitting
        for end, (token, length) in self.automaton.iter(word):
            if last[end + 1]:
                continue
            before = last[end + 1 - length]
            if before:
                pair = (before, token)
                fits = fitting.get(pair)
                if fits is None:
                    if len(fitting) >= REMEMBERED_PAIRS:
                        fitting.clear()
                    fits = fitting[pair] = self.fits(self.text_of[before], self.text_of[token])
                if not fits:
                    continue
            last[end + 1] = token
        ids: list[int] = []
        end = len(word)
        while end:
            token = last[end]
            if token:
                ids.append(token)
                end -= len(self.text_of[token])
            else:
                end -= 1
                ids.extend(self.bytes[b] for b in reversed(word[end].encode("utf-8")))
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without the end id."""
        ids: list[int] = []
        for word in self.split(text):
            ids += self.ids_of.get(word) or self.remembered_ids(word)
        return ids

    def id_lists(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text with the end id, in four bytes each."""
        ids, bounds = array("i"), [0]
        for text in texts:
            ids.extend(self.encode(text.as_py() or ""))
            ids.append(self.end_id)
            bounds.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    def remembered_ids(self, word: str) -> list[int]:
        ids = self.word_ids(word.replace(" ", SPACE))
        if len(word) <= REMEMBERED_LENGTH:
            if len(self.ids_of) >= REMEMBERED_WORDS:
                self.ids_of.clear()
            self.ids_of[word] = ids
        return ids

    def split(self, text: str) -> list[str]:
        """Words with the blanks before them; the library reads a written-out blank sign as a blank too."""
        return self.words(" " + text.replace(SPACE, " ")) if text else []

    def decode(self, ids: list[int]) -> str:
        """Text of ids; the blank that encoding adds in front is taken off, control ids are skipped."""
        return self.joined(ids).removeprefix(" ")

    def joined(self, ids: list[int]) -> str:
        parts = bytearray()
        for i in ids:
            if i in self.byte_of:
                parts.append(self.byte_of[i])
            else:
                parts += self.piece_of.get(i, "").encode("utf-8")
        return parts.decode("utf-8", "replace")

    def remembered(self, word: str) -> tuple[int, str, str]:
        """Number of ids, ids as text and decoded text of one word."""
        found = self.known_before.get(word)
        if found is None:
            ids = self.word_ids(word.replace(" ", SPACE))
            found = (len(ids), " ".join(map(str, ids)), self.joined(ids))
        if len(word) <= REMEMBERED_LENGTH:
            if len(self.known) >= REMEMBERED_WORDS:  # words in use move on to the next table, the others are forgotten
                self.known_before = dict(self.known)
                self.known.clear()
            self.known[word] = found
        return found

    def digests(self, text: str | None) -> tuple[int, str, str]:
        """Number of ids with the end id, SHA-256 of the ids and of the decoded text."""
        known = self.known
        words = [known.get(word) or self.remembered(word) for word in self.split(text or "")]
        ids = " ".join([*[w[1] for w in words], str(self.end_id)])
        decoded = "".join([w[2] for w in words]).removeprefix(" ")
        return (
            sum([w[0] for w in words]) + 1,
            hashlib.sha256(ids.encode()).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )


@lru_cache(maxsize=2)
def worker_tokens(file_name: str) -> PieceTokens:
    """The vocabulary that Spark has sent to this worker, loaded once."""
    return PieceTokens(SparkFiles.get(file_name))


def _shipped(df: DataFrame, model_file: str) -> str:
    df.sparkSession.sparkContext.addFile(model_file)
    return model_file.rstrip("/").rsplit("/", 1)[-1]


def token_digests(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) of every text after encoding it and decoding the ids."""
    name = _shipped(docs, model_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_tokens(name)
        for batch in batches:
            rows = [tokens.digests(text.as_py()) for text in batch.column(1)]
            columns = zip(*rows) if rows else ([], [], [])
            types = (pa.int64(), pa.string(), pa.string())
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    picked = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = picked.schema["id"].dataType.simpleString()
    out = picked.mapInArrow(digest, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("id", id_col)


def with_token_ids(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each text, end id included, in ``ids_col``; a column of that name is replaced."""
    from pyspark.sql import functions as F

    name = _shipped(docs, model_file)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = worker_tokens(name)
        for texts in batches:
            for part in text_parts(pa.record_batch([texts], ["text"]), 0):
                yield tokens.id_lists(part.column(0))

    return docs.withColumn(ids_col, ids(docs[text_col]))


def decoded_text(docs: DataFrame, model_file: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of ``ids_col`` in ``text_col``; null ids give an empty text."""
    from pyspark.sql import functions as F

    name = _shipped(docs, model_file)

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        tokens = worker_tokens(name)
        return ids.map(lambda row: tokens.decode([int(i) for i in row]) if row is not None else "")

    return docs.withColumn(text_col, text(docs[ids_col]))
