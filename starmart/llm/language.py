"""Identify languages by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability in a language is the sum over all ways to cut it into pieces, which a forward
algorithm adds up; a text's is the product over its words. The pieces' probabilities are
learned by expectation maximisation on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import slices_by_bytes, value_bytes

#: Longest word in bytes, with its space, whose chances are summed as they are; those of
#: longer ones could become too small for a number and are summed by their logarithms.
SHORT = 32
#: Documents per language to learn from, on average.
TRAINING_DOCUMENTS = 400
EM_ROUNDS = 3
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Spreads the polynomial hash of short pieces over the high bits.
SPREAD = np.uint64(0xD6E8FEB86659FD93)
UNKNOWN = "und"


class Pieces:
    """A vocabulary's pieces, found by hash at every place of many words at once.

    All 256 single bytes are pieces too, so that every word has a segmentation.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        texts = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        spelled = {t.replace("▁", " ").encode() for t in texts}
        spelled = sorted(spelled | {bytes([b]) for b in range(256)})
        hashes = np.array([self._hash(s) for s in spelled], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.count = hashes[order], len(spelled)
        self.sizes = np.array([len(s) for s in spelled])[order]
        self.longest = int(self.sizes.max())
        # Hashes are sorted, so their highest bits tell where to look for one.
        places = np.searchsorted(self.hashes, np.arange((1 << 20) + 1, dtype=np.uint64) << np.uint64(44))
        places[-1] = self.count
        self.place, self.depth = places[:-1].astype(np.int32), int(np.diff(places).max())
        self.padded = np.append(self.hashes, np.zeros(self.depth, np.uint64))

    @staticmethod
    def _hash(spelled: bytes) -> int:
        h = 0
        for b in spelled:
            h = (h * int(BASE) + b + 1) % (1 << 64)
        return h * int(SPREAD) % (1 << 64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's piece, or -1."""
        first = self.place[(hashes >> np.uint64(44)).astype(np.int32)]
        found = np.full(hashes.shape, -1, np.int32)
        for step in range(self.depth):
            np.copyto(found, first + np.int32(step), where=self.padded[first + step] == hashes)
        return found

    def matches(self, letters: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """(end, size, rows, pieces) of all pieces in the rows of a byte matrix, by end."""
        width, found = letters.shape[1], []
        codes = letters.astype(np.uint64) + np.uint64(1)
        h = np.zeros_like(codes)
        for size in range(1, min(self.longest, width) + 1):
            h = h[:, : width - size + 1] * BASE + codes[:, size - 1 :]
            pieces = self.find(h * SPREAD)
            for start in range(width - size + 1):
                rows = np.flatnonzero(pieces[:, start] >= 0)
                if len(rows):
                    found.append((start + size, size, rows, pieces[rows, start]))
        return sorted(found, key=lambda m: m[:2])


def bare_words(words: pa.Array) -> pa.Array:
    """Words in lower case without the punctuation around them."""
    return pc.utf8_lower(pc.utf8_trim(words, ".,;:!?\"'()"))


def _by_length(words: pa.Array, most: int = 16_384) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of equally long words, and these words with a space before them as rows of bytes."""
    data, offsets = value_bytes(words)
    sizes = np.diff(offsets)
    order = np.argsort(sizes, kind="stable")
    edges = np.flatnonzero(np.diff(sizes[order], prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        size = int(sizes[order[a]])
        # Long words are taken few at a time, so that memory follows their bytes.
        step = max(1, most * SHORT // max(size, SHORT))
        for i in range(a, b, step):
            part = order[i : min(b, i + step)]
            letters = np.full((len(part), size + 1), ord(" "), np.uint8)
            letters[:, 1:] = data[offsets[part][:, None] + np.arange(size)]
            yield part, letters


class LanguageModel:
    """Probabilities of pieces by language."""

    def __init__(self, pieces: Pieces, languages: list[str], chances: np.ndarray):
        self.pieces, self.languages, self.chances = pieces, languages, chances

    @staticmethod
    def _forward(matches: list, n: int, width: int, chances: np.ndarray) -> np.ndarray:
        """Summed probability of all segmentations up to each place, by language."""
        total = np.zeros((width + 1, n, chances.shape[1]))
        total[0] = 1
        for end, size, rows, ids in matches:
            total[end, rows] += total[end - size, rows] * chances[ids]
        return total

    @staticmethod
    def _forward_logs(matches: list, n: int, width: int, logs: np.ndarray) -> np.ndarray:
        """Like ``_forward``, with logarithms throughout."""
        total = np.full((width + 1, n, logs.shape[1]), -np.inf)
        total[0] = 0
        for end, size, rows, ids in matches:
            total[end, rows] = np.logaddexp(total[end, rows], total[end - size, rows] + logs[ids])
        return total

    def log_chances(self, words: pa.Array) -> np.ndarray:
        """Log-probability of each word in each language."""
        out = np.zeros((len(words), len(self.languages)))
        for part, letters in _by_length(words):
            found, width = self.pieces.matches(letters), letters.shape[1]
            if width <= SHORT:
                out[part] = np.log(self._forward(found, len(part), width, self.chances)[-1])
            else:
                out[part] = self._forward_logs(found, len(part), width, np.log(self.chances))[-1]
        return out

    @staticmethod
    def _add_uses(used: np.ndarray, matches: list, width: int, logs: np.ndarray, own: np.ndarray, counts: np.ndarray) -> None:
        """Add how often long words are expected to use each piece, by logarithms."""
        before, after = np.full((2, len(own), width + 1), -np.inf)
        before[:, 0] = 0
        for end, size, r, ids in matches:
            before[r, end] = np.logaddexp(before[r, end], before[r, end - size] + logs[ids, own[r]])
        after[:, width] = np.log(counts) - before[:, width]
        for end, size, r, ids in reversed(matches):
            share = logs[ids, own[r]] + after[r, end]
            np.add.at(used, (ids, own[r]), np.exp(before[r, end - size] + share))
            after[r, end - size] = np.logaddexp(after[r, end - size], share)

    @classmethod
    def learn(cls, pieces: Pieces, languages: list[str], words: pa.Array, language: np.ndarray, counts: np.ndarray) -> LanguageModel:
        """Expectation maximisation over words with their language and count."""
        # Shorter pieces start out likelier, so that the first round prefers no length.
        start = 0.01 ** pieces.sizes.astype(float)
        chances = np.repeat((start / start.sum())[:, None], len(languages), 1)
        parts = [(part, letters.shape[1], pieces.matches(letters)) for part, letters in _by_length(words)]
        for _ in range(EM_ROUNDS):
            used = np.zeros_like(chances)
            for word, width, found in parts:
                own = language[word]
                if width > SHORT:
                    cls._add_uses(used, found, width, np.log(chances), own, counts[word])
                    continue
                pick = np.zeros((len(word), width + 1))
                pick[:, 0] = 1
                for end, size, r, ids in found:
                    pick[r, end] += pick[r, end - size] * chances[ids, own[r]]
                after = np.zeros((len(word), width + 1))
                after[:, width] = counts[word] / pick[:, width]
                for end, size, r, ids in reversed(found):
                    share = chances[ids, own[r]] * after[r, end]
                    np.add.at(used, (ids, own[r]), pick[r, end - size] * share)
                    after[r, end - size] += share
            # A little of every piece in every language keeps unseen ones possible.
            used += 0.01
            chances = used / used.sum(0)
        return cls(pieces, languages, chances)


def learn_languages(
    labelled: DataFrame, vocabulary: str, text: str = "text", language: str = "lang", documents: int = TRAINING_DOCUMENTS
) -> LanguageModel:
    """Learn a model from labelled texts; rows without a text or language are left out.

    Learns from about ``documents`` texts of each language, chosen by hash. Without any
    labelled text the model knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    pieces = Pieces(vocabulary)
    if not sizes:
        return LanguageModel(pieces, [], np.zeros((pieces.count, 0)))
    part = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    share = F.lit(1.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, documents / n).otherwise(share)
    words = rows.where(part < share).select("lang", F.explode(F.split("text", r"\s+")).alias("word")).where("word != ''")
    table = words.groupBy("lang", "word").count().toArrow()
    table = table.set_column(1, "word", bare_words(table["word"].combine_chunks()))
    languages = sorted(sizes)
    own = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
    return LanguageModel.learn(
        pieces, languages, table["word"].combine_chunks(), own.astype(int), table["count"].to_numpy().astype(float)
    )


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability among the languages known).

    The whole text counts. A NULL text, one without a letter, or a model without
    languages gives ``und`` and 0; ties go to the first language by name. All other
    columns stay, except that earlier ones of these two names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.drop("lang_pred", "score").withColumn("__text", F.col(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices_by_bytes(batches, "__text", 16 << 20):
            texts = pc.fill_null(batch.column("__text").cast(pa.string()), "")
            named = np.full(len(texts), UNKNOWN, object)
            scores = np.zeros(len(texts))
            lists = pc.utf8_split_whitespace(texts)
            words = lists.flatten().dictionary_encode()
            if known.languages and len(words):
                bare = bare_words(words.dictionary).dictionary_encode()
                by_word = known.log_chances(bare.dictionary)[bare.indices.to_numpy()]
                logs = np.vstack([by_word[words.indices.to_numpy()], np.zeros(len(known.languages))])
                starts = lists.offsets.to_numpy()[:-1].astype(np.int64)
                total = np.add.reduceat(logs, starts)
                best = total.argmax(1)
                lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
                named[lettered] = np.array(known.languages, object)[best[lettered]]
                scores[lettered] = (1 / np.exp(total - total.max(1, keepdims=True)).sum(1))[lettered]
            keep = batch.schema.names[:-1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(len(keep))), pa.array(named, pa.string()), pa.array(scores)], [*keep, "lang_pred", "score"]
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return rows.mapInArrow(run, ", ".join([*fields, "lang_pred string", "score double"]))
