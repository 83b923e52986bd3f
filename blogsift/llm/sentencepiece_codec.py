"""SentencePiece encoding and decoding with the tokenizers library.

The model file is a protobuf message; its normaliser, white space marker, pieces, scores and byte
fallback are rebuilt as a ``tokenizers`` model.  Unigram models keep their scores; for BPE models
the merges follow from the scores.  No piece of the usual vocabularies reaches over the start of
a word, so texts are cut there, and each distinct word of a batch is encoded once.  The
sentencepiece library encodes the same words, which verifies the rebuilt model on all of the text.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.llm.batches import in_small_batches, list_array, slices

MARK = "▁"  # stands for a space
CHUNK = 1_000_000  # bytes of text encoded at once
BLOCK, NEW = 500, 10_000  # distinct words in one sequence, and encoded at once
KNOWN = 100_000  # words kept from one batch to the next
EXTRA = re.compile("(?<= ) |^ | (?= *$)")  # spaces beyond the one between two words
NORMAL, UNKNOWN, USER, BYTE = 1, 2, 4, 6  # kinds of pieces
UNIGRAM, BPE = 1, 2  # kinds of models


class Codec:
    """Encoder and decoder of one model; ``model`` holds the bytes of the model file."""

    def __init__(self, model: bytes, threads: int = 2):
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as schema
        from tokenizers import Tokenizer, decoders, models, normalizers

        spec = schema.ModelProto()
        spec.ParseFromString(model)
        pieces, rules, trained = spec.pieces, spec.normalizer_spec, spec.trainer_spec
        if trained.treat_whitespace_as_suffix or not rules.escape_whitespaces or any(p.type == USER for p in pieces):
            raise ValueError("models with user-defined pieces or other white space marks are not supported")
        names = [p.piece for p in pieces]
        unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
        fallback = any(p.type == BYTE for p in pieces)
        if trained.model_type == UNIGRAM:
            rebuilt = models.Unigram([(p.piece, p.score) for p in pieces], unknown, fallback)
        elif trained.model_type == BPE:
            rebuilt = models.BPE(vocab={n: i for i, n in enumerate(names)}, merges=merges(pieces), unk_token=names[unknown], fuse_unk=True, byte_fallback=fallback)
        else:
            raise ValueError("only unigram and BPE models are supported")
        self.tokenizer = Tokenizer(rebuilt)
        self.tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
        self.charsmap = normalizers.Precompiled(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.words = self.prefix and not any(MARK in n.lstrip(MARK) for n in names)
        self.original = SentencePieceProcessor(model_proto=model)
        self.forget()

    def normalise(self, text: str) -> str:
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        return re.sub(" +", " ", text).strip(" ") if self.squeeze else text

    def split(self, texts: list[str]) -> pa.ListArray:
        """The words of normalised texts, without the mark that each begins with; further spaces become marks.

        A mark in the text itself is the same symbol as a space, so it separates words likewise.
        """
        if not self.words:
            return pa.array([[t.replace(" ", MARK)] for t in texts], pa.list_(pa.string()))
        texts = [t.replace(MARK, " ") if MARK in t else t for t in texts]
        plain = [EXTRA.sub(MARK, t) if "  " in t or t[:1] == " " or t[-1:] == " " else t for t in texts]
        return pc.split_pattern(pa.array(plain, pa.string()), " ")

    def learn(self, words: list[str]) -> None:
        """Encode words not met before, and check them against the original model and by decoding."""
        keys, words = words, [MARK * bool(self.prefix and w) + w for w in words]
        blocks = [words[i : i + BLOCK] for i in range(0, len(words), BLOCK)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(blocks, is_pretokenized=True, add_special_tokens=False)]
        pool = np.fromiter((i for ids in found for i in ids), np.int32)
        wanted = self.original.encode([w[self.prefix :].replace(MARK, " ") for w in words], num_threads=1)
        if not np.array_equal(np.fromiter((i for ids in wanted for i in ids), np.int32), pool):
            raise ValueError("the rebuilt model does not encode all words as the original does")
        same = np.ones(len(words), bool)
        for i, (block, back) in enumerate(zip(blocks, self.tokenizer.decode_batch(found, skip_special_tokens=False))):
            if back != "".join(block).replace(MARK, " "):
                singly = self.tokenizer.decode_batch(wanted[i * BLOCK : i * BLOCK + len(block)], skip_special_tokens=False)
                same[i * BLOCK : i * BLOCK + len(block)] = [b == w.replace(MARK, " ") for b, w in zip(singly, block)]
        sizes = np.fromiter(map(len, wanted), np.int64, len(wanted))
        self.places.update(zip(keys, range(len(self.sizes), len(self.sizes) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(sizes) - sizes])
        self.sizes, self.same = np.concatenate([self.sizes, sizes]), np.concatenate([self.same, same])
        self.pool = np.concatenate([self.pool, pool])

    def forget(self) -> None:
        """Start with no known words."""
        self.places: dict[str, int] = {}
        self.pool, self.starts, self.sizes, self.same = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, the offset at which each text's ids begin, and whether decoding gives the normalised text back."""
        texts = [self.normalise(t) for t in texts]
        marked = np.fromiter((MARK in t for t in texts), bool, len(texts))
        parts = self.split(texts)
        coded = parts.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.places) > KNOWN:
            self.forget()
        new = [w for w in words if w not in self.places]
        for i in range(0, len(new), NEW):
            self.learn(new[i : i + NEW])
        which = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        lengths = self.sizes[which]
        ends = np.cumsum(lengths)
        out = self.pool[np.repeat(self.starts[which] - (ends - lengths), lengths) + np.arange(lengths.sum())]
        bounds = parts.offsets.to_numpy()
        wrong = np.concatenate([[0], np.cumsum(~self.same[which])])
        return out, np.concatenate([[0], ends])[bounds], (wrong[bounds[1:]] == wrong[bounds[:-1]]) & ~marked

    def decode(self, ids: list[list[int]]) -> list[str]:
        texts = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        return [t[1:] if self.prefix and t.startswith(" ") else t for t in texts]


def merges(pieces) -> list[tuple[str, str]]:
    """The pairs of pieces that join to a third one, the best-scored result first."""
    place = {p.piece: i for i, p in enumerate(pieces) if p.type == NORMAL}
    found = [(-p.score, place[p.piece[:k]], place[p.piece[k:]], p.piece, k) for p in pieces if p.type == NORMAL for k in range(1, len(p.piece)) if p.piece[:k] in place and p.piece[k:] in place]
    return [(piece[:k], piece[k:]) for *_, piece, k in sorted(found)]


@functools.cache
def codec(model: bytes, threads: int) -> Codec:
    return Codec(model, threads)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", keep: tuple[str, ...] = ("doc_id",), *, threads: int = 2) -> DataFrame:
    """``keep``, ``tokens`` (ids), ``n_tokens`` and ``restored`` for every row.

    ``restored`` says whether decoding gives the normalised text back; it is false for texts that
    hold the white space mark itself, which comes back as a space.  Null and empty texts have no
    tokens.  A text that the rebuilt model would encode otherwise than the original ends the job.
    """

    def run(batches):
        own = codec(model, threads)
        try:
            for batch in batches:
                column = batch.column(len(keep))
                for a, b in slices(pc.fill_null(pc.binary_length(column), 0).to_pylist(), CHUNK, batch.num_rows):
                    ids, offsets, same = own.encode([t or "" for t in column.slice(a, b - a).to_pylist()])
                    columns = [c.slice(a, b - a) for c in batch.columns[: len(keep)]]
                    yield pa.RecordBatch.from_arrays([*columns, list_array(ids, offsets), pa.array(np.diff(offsets)), pa.array(same)], names=[*keep, "tokens", "n_tokens", "restored"])
        finally:
            del own
            codec.cache_clear()  # the worker may live on for other tasks, which need the memory
            pa.default_memory_pool().release_unused()

    rows = in_small_batches(docs).select(*keep, F.col(text).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{schema}, tokens array<int>, n_tokens long, restored boolean")


def decode_tokens(rows: DataFrame, model: bytes, tokens: str = "tokens", *, threads: int = 2) -> DataFrame:
    """All columns of ``rows``, and ``decoded``, the text of the token ids; null where they are null."""

    @F.pandas_udf("string")
    def texts(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        out = pd.Series([None] * len(ids), ids.index, dtype=object)
        out[known] = codec(model, threads).decode([list(map(int, x)) for x in ids[known]])
        return out

    return rows.withColumn("decoded", texts(tokens))
