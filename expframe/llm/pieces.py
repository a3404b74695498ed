"""SentencePiece encoding and decoding on the tokenizers library.

The model file is read field by field, and its normaliser, white-space marker,
piece scores and byte fallback are rebuilt as a tokenizers pipeline, which
encodes whole batches on several threads.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from expframe.llm.common import map_batches, read_table, text_bytes

MARK = "▁"  # stands for a space inside pieces
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]]
    kind: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    squeeze_spaces: bool


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        wire = key & 7
        if wire == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(wire) or number()
        yield key >> 3, message[at:at + size]
        at += size


def read_model(content: bytes) -> PieceModel:
    pieces, trainer, normalizer = [], {}, {}
    for field, value in _fields(content):
        if field == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
        elif field == 2:
            trainer = dict(_fields(value))
        elif field == 3:
            normalizer = dict(_fields(value))
    return PieceModel(pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), normalizer.get(2, b""),
                      bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)))


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Every way to join two pieces into one of the vocabulary, best score first."""
    ids = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED, UNUSED)}
    found = [(-pieces[i][1], ids[piece[:cut]], ids[piece[cut:]], piece[:cut], piece[cut:])
             for piece, i in ids.items() for cut in range(1, len(piece))
             if piece[:cut] in ids and piece[cut:] in ids]
    return [(left, right) for *_, left, right in sorted(found)]


def _spans_words(model: PieceModel) -> bool:
    """Whether some piece reaches over the start of a word."""
    return any(MARK in piece.lstrip(MARK) for piece, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED))


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The same encoder and decoder as a tokenizers pipeline."""
    unknown = next((i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN), None)
    if model.kind == BPE:
        vocabulary = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
        core = models.BPE(vocabulary, _merges(model.pieces), byte_fallback=model.byte_fallback, fuse_unk=True,
                          unk_token=model.pieces[unknown][0] if unknown is not None else None)
    elif model.kind == UNIGRAM:
        core = models.Unigram([(piece, score) for piece, score, _ in model.pieces], unknown, model.byte_fallback)
    else:
        raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    if not _spans_words(model):  # words can be encoded apart, and their pieces cached
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*|[^{MARK}]+"), "isolated")
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
        *([decoders.Strip(" ", 1, 0)] if model.dummy_prefix else [])])
    user = [AddedToken(piece, normalized=False) for piece, _, kind in model.pieces if kind == USER_DEFINED]
    if user:
        tokenizer.add_tokens(user)
    return tokenizer


@lru_cache(maxsize=2)
def _coders(content: bytes) -> tuple[Tokenizer, sentencepiece.SentencePieceProcessor]:
    os.environ["TOKENIZERS_PARALLELISM"] = "true"  # this process has been forked; its thread pool is its own
    return build_tokenizer(read_model(content)), sentencepiece.SentencePieceProcessor(model_proto=content)


@lru_cache(maxsize=2)
def _word_starts(content: bytes) -> np.ndarray | None:
    """By piece id, whether the piece starts a word; None if the pieces of a text aren't those of its words in turn.

    They are if texts are taken as they are, no piece spans the start of a word
    and a word's first piece can always be told from the bytes before it.
    """
    model = read_model(content)
    plain = not (model.charsmap or model.squeeze_spaces or any(kind == USER_DEFINED for *_, kind in model.pieces))
    if not (plain and model.dummy_prefix and model.byte_fallback) or _spans_words(model):
        return None
    starts = np.array([piece.startswith(MARK) for piece, *_ in model.pieces])
    return starts if any(piece == MARK for piece, *_ in model.pieces) else None


def _words(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts with the white space before them, and the number of words before each text.

    Every word starts with the space that parts it from the one before; a text's
    first word is given one. A single space at the end stays with the last word.
    """
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    data, offsets = text_bytes(pc.binary_join_element_wise(space, column.cast(pa.large_string()), nothing))
    start = data == 32
    start[1:] &= data[:-1] != 32
    start[offsets[1:] - 1] = False
    start[offsets[:-1]] = True
    starts = np.flatnonzero(start)
    words = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data))
    return words.dictionary_encode(), np.searchsorted(starts, offsets)


@dataclass
class _KnownWords:
    """Words seen so far: their places in ``pieces`` and ``alike``, their piece ids, and whether all comparisons held."""

    places: dict[str, int] = field(default_factory=dict)
    pieces: pa.Array = field(default_factory=lambda: pa.array([], pa.list_(pa.int32())))
    alike: np.ndarray = field(default_factory=lambda: np.zeros(0, bool))

    def forget(self) -> None:
        self.places, self.pieces, self.alike = {}, self.pieces[:0], self.alike[:0]

    def add(self, words: list[str]) -> None:
        at = len(self.places)
        self.places.update(zip(words, range(at, at + len(words)), strict=True))


def encode_pieces(documents: DataFrame, model: bytes, threads: int = 2, most_words: int = 500_000) -> DataFrame:
    """Every row of ``documents`` with its text's piece ids, and whether they decode to the text.

    Adds ``piece_ids``, ``n_pieces``, ``decodes`` (decoding gives the text back)
    and ``parity``: whether the sentencepiece library encodes the text alike. A
    null text counts as empty and has no pieces. Columns named like an added
    one are replaced. Whole texts are encoded, whatever their length.

    Where the model's pieces never depend on the word before, each distinct word
    is encoded, decoded and compared once, many at a time; a task remembers up to
    ``most_words`` of them. A text with a word that fails either comparison is
    encoded and compared again as a whole.
    """
    added = ["piece_ids", "n_pieces", "decodes", "parity"]
    kept = documents.drop(*added)
    names = kept.columns
    at = names.index("text")
    content = documents.sparkSession.sparkContext.broadcast(model)
    known = _KnownWords()  # each task gets its own

    def compare(texts: list[str]) -> tuple[pa.Array, list[bool], list[bool]]:
        tokenizer, reference = _coders(content.value)
        ids = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        decoded = [tokenizer.decode(x, skip_special_tokens=False) for x in ids]  # less work than threads for short texts
        expected = reference.encode(texts, num_threads=1)
        return (pa.array(ids, pa.list_(pa.int32())), [a == b for a, b in zip(texts, decoded, strict=True)],
                [a == b for a, b in zip(ids, expected, strict=True)])

    def settle(words: list[str]) -> None:
        """Add new words to the known ones: a thousand as one text, and one by one if that text fails."""
        tokenizer, reference = _coders(content.value)
        plain = [word for word in words if word.count(" ") == 1 < len(word) and MARK not in word]
        parts = [plain[i:i + 1000] for i in range(0, len(plain), 1000)]
        texts = ["".join(part)[1:] for part in parts]
        encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        single = [] if len(plain) == len(words) else list(set(words).difference(plain))
        added, passed = [known.pieces], [known.alike]
        for part, text, found in zip(parts, texts, encoded, strict=True):
            ids = found.ids
            flat = np.array(ids, np.int32)
            first = np.flatnonzero(_word_starts(content.value)[flat])
            if (len(first) != len(part) or ids != reference.encode(text)
                    or tokenizer.decode(ids, skip_special_tokens=False) != text):
                single += part
                continue
            known.add(part)
            added.append(pa.ListArray.from_arrays(pa.array(np.append(first, len(flat)), pa.int32()), pa.array(flat)))
            passed.append(np.ones(len(part), bool))
        if single:
            known.add(single)
            ids, decodes, parity = compare([word[1:] for word in single])
            added.append(ids)
            passed.append(np.logical_and(decodes, parity))
        known.pieces, known.alike = pa.concat_arrays(added), np.concatenate(passed)

    def by_word(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        words, before = _words(column)
        distinct = words.dictionary.to_pylist()
        if len(known.places) > most_words:
            known.forget()
        new = [word for word in distinct if word not in known.places]
        if new:
            settle(new)
        which = np.fromiter(map(known.places.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        pieces = known.pieces.take(pa.array(which))
        found = pa.ListArray.from_arrays(pieces.offsets.take(pa.array(before)), pieces.flatten())
        wrong = np.append(0, np.cumsum(~known.alike[which]))[before]
        again = np.flatnonzero(np.diff(wrong))
        decodes, parity = np.ones(len(column), bool), np.ones(len(column), bool)
        if len(again):
            ids, decodes[again], parity[again] = compare(column.take(pa.array(again)).to_pylist())
            place = np.arange(len(column))
            place[again] = len(column) + np.arange(len(again))
            found = pa.concat_arrays([found, ids]).take(pa.array(place))
        return found, decodes, parity

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        column = batch.column(at).fill_null("")
        ids, decodes, parity = (by_word(column) if _word_starts(content.value) is not None
                                else compare(column.to_pylist()))
        return pa.RecordBatch.from_arrays(
            [*batch.columns, ids, pc.list_value_length(ids).cast(pa.int64()), pa.array(decodes, pa.bool_()),
             pa.array(parity, pa.bool_())], [*names, *added])

    schema = "".join(f"`{c}` {kind}, " for c, kind in kept.dtypes)
    return map_batches(kept, work, f"{schema}piece_ids array<int>, n_pieces long, decodes boolean, parity boolean")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Every row of ``encoded`` with the text that its ``piece_ids`` stand for, as ``decoded``; null ids give null."""
    kept = encoded.drop("decoded")
    names = kept.columns
    at = names.index("piece_ids")
    content = encoded.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer, _ = _coders(content.value)
        rows = batch.column(at).to_pylist()
        texts = tokenizer.decode_batch([ids or [] for ids in rows], skip_special_tokens=False)
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([None if ids is None else text for ids, text in zip(rows, texts, strict=True)],
                                      pa.string())], [*names, "decoded"])

    return map_batches(kept, work, ", ".join(f"`{c}` {kind}" for c, kind in kept.dtypes) + ", decoded string")


def piece_model(path: str | None = None) -> bytes:
    """The bytes of a SentencePiece model; by default piece_bpe_32k.model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, ready for training: doc_id, n_pieces, piece_ids, decodes, parity."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_pieces(documents, piece_model(model_path)).select("doc_id", "n_pieces", "piece_ids", "decodes",
                                                                    "parity")
