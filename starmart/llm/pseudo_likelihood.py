"""Score documents by masked pseudo-likelihood under a small bidirectional network.

Texts are spelled in the pieces of a public byte-level vocabulary, which covers any text.
Every piece is predicted from the two pieces on either side of it, and the logarithms of
the probabilities are summed over the whole text. The network has one hidden layer over
the neighbours' embeddings and predicts in two steps: first a class of pieces that are
about equally frequent, then the piece within its class.

The network starts from the pieces' frequencies. Spark tasks then train it on every piece
of all documents, each task on its own part, and their weights are averaged after every
round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import slices_by_bytes, stored, value_bytes
from starmart.llm.packing import fast_encoder
from starmart.llm.shingles import span_hashes, word_places

HIDDEN = 16
CLASSES = 48
#: Pieces on either side that a piece is predicted from.
REACH = 2
NEIGHBOURS = (-2, -1, 1, 2)
#: Times that the tasks' weights are averaged; each round trains on its share of all texts.
ROUNDS = 3
STEP = 0.1
BATCH_BYTES = 2 << 20
#: A speller remembers no further words beyond these; frequent ones come early.
KNOWN_WORDS = 1 << 18
#: Pieces in a stored row. Spark reads thousands of rows at once, so short ones keep its memory small.
ROW_PIECES = 512
#: Pieces in a training step, and in a step of scoring.
CHUNK = 8192
#: Rows whose chances are worked out together; their logits fit a core's cache.
ROWS = 512
#: Slices of the weights that are averaged apart from each other.
SLICES = 256


class Speller:
    """Spells the words of texts in a vocabulary's pieces; remembers words that it has spelled."""

    def __init__(self, tokenizer: str):
        self.encode = fast_encoder(tokenizer).fast.encode_ordinary
        self.size = fast_encoder(tokenizer).exact.get_vocab_size()
        (self.line_break,) = self.encode("\n")
        self.known = pa.array([], pa.uint64())  # hashes of the words
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _spell_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of pieces of each word with a space before it, and the pieces of all."""
        ids = np.array(self.encode(b"".join(b" %b\n" % w for w in words).decode()), np.int32)
        breaks = np.flatnonzero(ids == self.line_break)
        if len(breaks) == len(words):
            return np.diff(breaks, prepend=-1) - 1, ids[ids != self.line_break]
        # A word ends in white space beyond ASCII, which joins the line break.
        spelled = [self.encode(f" {w.decode()}") for w in words]
        return np.array([len(s) for s in spelled], np.int64), np.array([i for s in spelled for i in s], np.int32)

    def spell(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of all texts, each text's offsets among them, and its number of words."""
        data, begins, ends, offsets = word_places(texts)
        words = pa.array(span_hashes(data, begins, ends)).dictionary_encode()
        which = words.indices.to_numpy()
        place = np.zeros(len(words.dictionary), np.int64)
        place[which] = np.arange(len(which))
        slots = pc.index_in(words.dictionary, value_set=self.known).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(slots < 0)
        slots[new] = len(self.known) + np.arange(len(new))
        raw, at = data.tobytes(), place[new]
        found = self._spell_words([raw[a:b] for a, b in zip(begins[at].tolist(), ends[at].tolist(), strict=True)])
        sizes, ids = (np.concatenate(both) for both in zip((self.sizes, self.ids), found, strict=True))
        if len(self.known) < KNOWN_WORDS:
            self.known = pa.concat_arrays([self.known, words.dictionary.take(pa.array(new))])
            self.sizes, self.ids = sizes, ids
        slots = slots[which]
        starts, n = np.cumsum(sizes) - sizes, sizes[slots]
        edges = np.concatenate(([0], np.cumsum(n)))
        places = np.repeat(starts[slots] - edges[:-1], n) + np.arange(edges[-1])
        return ids[places], edges[offsets], np.diff(offsets)


def class_bounds(counts: np.ndarray) -> np.ndarray:
    """Where classes begin and end among pieces by falling frequency.

    Classes hold equal shares of the counts' square roots, so frequent pieces have small ones.
    """
    share = np.cumsum(np.sqrt(counts + 1.0))
    bounds = np.searchsorted(share, share[-1] * np.arange(1, CLASSES) / CLASSES) + 1
    return np.unique(np.concatenate(([0], np.minimum(bounds, len(counts)), [len(counts)])))


@dataclass
class Network:
    """Weights; pieces are numbered by falling frequency, and the last embedding stands for a text's edge."""

    bounds: np.ndarray  # of the classes among the pieces
    embeddings: np.ndarray  # piece, hidden
    places: np.ndarray  # neighbour's place, hidden
    classes: np.ndarray  # class, hidden
    class_bias: np.ndarray
    output: np.ndarray  # piece, hidden
    bias: np.ndarray

    @classmethod
    def fresh(cls, counts: np.ndarray, seed: int = 0) -> Network:
        """Predicts every piece by its frequency alone; ``counts`` fall."""
        rng, bounds = np.random.default_rng(seed), class_bounds(counts)
        total = np.add.reduceat(counts + 1.0, bounds[:-1])
        return cls(
            bounds,
            rng.normal(0, 0.3, (len(counts) + 1, HIDDEN)).astype(np.float32),
            rng.normal(1, 0.3, (len(NEIGHBOURS), HIDDEN)).astype(np.float32),
            np.zeros((len(total), HIDDEN), np.float32),
            np.log(total / total.sum()).astype(np.float32),
            np.zeros((len(counts), HIDDEN), np.float32),
            np.log((counts + 1.0) / np.repeat(total, np.diff(bounds))).astype(np.float32),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.embeddings, self.places, self.classes, self.class_bias, self.output, self.bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights()])

    def with_flat(self, values: np.ndarray) -> Network:
        """A network of the same shape with other weights."""
        edges = np.cumsum([w.size for w in self.weights()])[:-1]
        parts = np.split(values.astype(np.float32), edges)
        return Network(self.bounds, *(p.reshape(w.shape).copy() for p, w in zip(parts, self.weights(), strict=True)))

    def by_class(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int, int]]]:
        """An order that groups pieces by class, their classes in it, and (begin, end, first piece, last) of the groups."""
        of_piece = np.repeat(np.arange(len(self.bounds) - 1, dtype=np.uint8), np.diff(self.bounds)).take(pieces)
        order = np.argsort(of_piece, kind="stable")
        ends = np.cumsum(np.bincount(of_piece, minlength=len(self.bounds) - 1)).tolist()
        bounds = self.bounds.tolist()
        groups = zip([0, *ends[:-1]], ends, bounds[:-1], bounds[1:], strict=True)
        return order, of_piece.take(order), [g for g in groups if g[0] < g[1] and g[3] - g[2] > 1]

    def hidden(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embeddings of a stream, and the hidden layer of all its pieces but ``REACH`` at either end."""
        near, n = self.embeddings.take(stream, 0), len(stream) - 2 * REACH
        total = np.zeros((n, HIDDEN), np.float32)
        for place, shift in zip(self.places, NEIGHBOURS, strict=True):
            total += near[REACH + shift : REACH + shift + n] * place
        return near, np.tanh(total, out=total)

    def log_chances(self, stream: np.ndarray) -> np.ndarray:
        """Log-probability of each piece of a stream given those around it; 0 at edges.

        The ``REACH`` pieces at either end of the stream only serve as neighbours.
        """
        out = np.zeros(max(0, len(stream) - 2 * REACH))
        for i in range(0, len(out), CHUNK):
            part = stream[i : i + CHUNK + 2 * REACH]
            at = np.flatnonzero(part[REACH:-REACH] < len(self.bias))
            order, classes, groups = self.by_class(part[REACH:-REACH].take(at))
            at = at.take(order)
            pieces, hidden = part[REACH:-REACH].take(at), self.hidden(part)[1].take(at, 0)
            logs = log_choice(hidden, classes, self.classes, self.class_bias)
            for begin, end, first, last in groups:
                logs[begin:end] += log_choice(hidden[begin:end], pieces[begin:end] - first, self.output[first:last], self.bias[first:last])
            out[i + at] = logs
        return out


def log_choice(hidden: np.ndarray, right: np.ndarray, output: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Log-probability of the right one among some choices, for each row of the hidden layer."""
    logs, ones = np.empty(len(hidden), np.float32), np.ones(len(bias), np.float32)
    for a in range(0, len(hidden), ROWS):
        logits = hidden[a : a + ROWS] @ output.T
        logits += bias
        chosen = logits.ravel().take(np.arange(len(logits)) * len(bias) + right[a : a + ROWS])
        # Hidden values are within 1, so logits stay small enough to exponentiate.
        logs[a : a + ROWS] = chosen - np.log(np.exp(logits, out=logits) @ ones)
    return logs


class Trainer:
    """Stochastic gradient steps, each scaled by past gradients' size."""

    def __init__(self, network: Network):
        self.network = network
        self.past = {id(w): np.ones_like(w) for w in network.weights()}

    def _move(self, weights: np.ndarray, slope: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        size = self.past[id(weights)][rows] + slope**2
        self.past[id(weights)][rows] = size
        weights[rows] = np.clip(weights[rows] - STEP * slope / np.sqrt(size), -20 if weights.ndim == 1 else -4, 4)

    def _predict(self, hidden: np.ndarray, right: np.ndarray, output: np.ndarray, bias: np.ndarray, among: slice) -> np.ndarray:
        """Move the weights of the choices ``among`` towards the right ones; returns the hidden layer's slopes."""
        weights, base = output[among], bias[among]
        back, slope, base_slope = np.empty_like(hidden), np.zeros_like(weights), np.zeros_like(base)
        for a in range(0, len(hidden), ROWS):
            part = hidden[a : a + ROWS]
            error = part @ weights.T
            error += base
            np.exp(error, out=error)
            error *= 1 / (error @ np.ones(len(base), np.float32))[:, None]
            error.ravel()[np.arange(len(part)) * len(base) + right[a : a + ROWS]] -= 1
            back[a : a + ROWS] = error @ weights
            slope += error.T @ part
            base_slope += np.ones(len(part), np.float32) @ error
        self._move(output, slope, among)
        self._move(bias, base_slope, among)
        return back

    def step(self, stream: np.ndarray) -> None:
        """Learn to predict all pieces of a stream but ``REACH`` at either end."""
        net, n = self.network, len(stream) - 2 * REACH
        at = np.flatnonzero(stream[REACH:-REACH] < len(net.bias))
        if not len(at):
            return
        order, classes, groups = net.by_class(stream[REACH:-REACH].take(at))
        at = at.take(order)
        near, hidden = net.hidden(stream)
        pieces, hidden = stream[REACH:-REACH].take(at), hidden.take(at, 0)
        back = self._predict(hidden, classes, net.classes, net.class_bias, slice(None))
        for begin, end, first, last in groups:
            back[begin:end] += self._predict(hidden[begin:end], pieces[begin:end] - first, net.output, net.bias, slice(first, last))
        inner = np.zeros((n, HIDDEN), np.float32)
        inner[at] = back * (1 - hidden**2)
        slope, places = np.zeros_like(near), np.empty_like(net.places)
        for k, shift in enumerate(NEIGHBOURS):
            there = slice(REACH + shift, REACH + shift + n)
            slope[there] += inner * net.places[k]
            places[k] = np.einsum("ij,ij->j", inner, near[there])
        order = np.argsort(stream, kind="stable")
        ids = stream.take(order)
        starts = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
        self._move(net.embeddings, np.add.reduceat(slope.take(order, 0), starts, axis=0), ids.take(starts))
        self._move(net.places, places)


def with_edges(ids: np.ndarray, offsets: np.ndarray, edge: int) -> np.ndarray:
    """Texts' ids as one stream with ``REACH`` edges before, between and after them."""
    text = np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    stream = np.full(len(ids) + REACH * len(offsets), edge, ids.dtype)
    stream[np.arange(len(ids)) + REACH * text] = ids
    return stream


def _spell(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(tokenizer)
        for batch in slices_by_bytes(batches, "text", BATCH_BYTES):
            ids, offsets, _ = speller.spell(batch.column("text"))
            stream = with_edges(ids, offsets, speller.size).astype("<u4")
            rows = [stream[i : i + ROW_PIECES + 2 * REACH].tobytes() for i in range(0, len(stream) - 2 * REACH, ROW_PIECES)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["stream"])

    return run


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Streams of stored rows, joined where a row goes on from the one before.

    Every row holds the neighbours of its outer pieces, so rows that were parted lose nothing.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = value_bytes(batch.column("stream"))
        data, offsets, shared = data.view("<u4"), offsets // 4, np.arange(2 * REACH)
        heads = offsets[1:-1, None] + shared
        goes_on = (data[heads] == data[heads - 2 * REACH]).all(axis=1)
        once = np.ones(len(data), bool)
        once[heads[goes_on]] = False
        for part, kept in zip(*(np.split(a, offsets[1:-1][~goes_on]) for a in (data, once)), strict=True):
            yield part[kept]


def _count_pieces(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 1, np.int64)
        for stream in _streams(batches):
            counts += np.bincount(stream[REACH:-REACH], minlength=size + 1)
        seen = np.flatnonzero(counts[:size])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["piece", "n"])

    return run


def _train_part(shared, turn: int):
    """Train on every ``ROUNDS``-th chunk, from the ``turn``-th on; all rounds together take each piece once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, seen, chunk = shared.value, 0, 0
        trainer = Trainer(scorer.network.with_flat(scorer.network.flat()))
        for stream in _streams(batches):
            stream = scorer.numbers[stream]
            for i in range(0, len(stream) - 2 * REACH, CHUNK):
                if chunk % ROUNDS == turn:
                    part = stream[i : i + CHUNK + 2 * REACH]
                    trainer.step(part)
                    seen += len(part) - 2 * REACH
                chunk += 1
        if seen:
            parts = np.array_split(trainer.network.flat(), SLICES)
            blobs = pa.array([p.tobytes() for p in parts], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES)), blobs, pa.array([seen] * SLICES)], ["slice", "weights", "seen"])

    return run


def _average(rows: pa.Table) -> pa.Table:
    total, seen = 0.0, rows["seen"].to_numpy()
    for blob, n in zip(rows["weights"], seen, strict=True):
        total = total + np.frombuffer(blob.as_buffer(), np.float32) * (n / seen.sum())
    return pa.table({"slice": rows["slice"][:1], "weights": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


@dataclass
class LanguageScorer:
    tokenizer: str
    numbers: np.ndarray  # of each piece id by falling frequency, then the edge's
    network: Network


def learn_scorer(documents: DataFrame, tokenizer: str, text: str = "text") -> LanguageScorer:
    """Count the pieces of all documents and train on each of them.

    ``tokenizer`` is a byte-level BPE file that all executors can read. Without any words
    all pieces stay equally likely. What comes to the driver is the pieces' counts and the
    network's weights, whatever the input's size.
    """
    context, size = documents.sparkSession.sparkContext, Speller(tokenizer).size
    source = documents.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    streams = stored(source.mapInArrow(_spell(tokenizer), "stream binary"), "pieces")
    found = streams.mapInArrow(_count_pieces(size), "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found["piece"].to_numpy()] = found["n"].to_numpy()
    order = np.argsort(-counts, kind="stable")
    # The smallest type that holds them: numbers of 16 bits are sorted in linear time.
    numbers = np.empty(size + 1, np.min_scalar_type(size))
    numbers[order], numbers[size] = np.arange(size), size
    scorer = LanguageScorer(tokenizer, numbers, Network.fresh(counts[order]))
    for turn in range(ROUNDS):
        trained = streams.mapInArrow(_train_part(context.broadcast(scorer), turn), "slice long, weights binary, seen long")
        mean = trained.groupBy("slice").applyInArrow(_average, "slice long, weights binary").toArrow().sort_by("slice")
        if mean.num_rows:
            weights = np.frombuffer(b"".join(mean["weights"].to_pylist()), np.float32)
            scorer = LanguageScorer(tokenizer, numbers, scorer.network.with_flat(weights))
    return scorer


def score_documents(documents: DataFrame, scorer: LanguageScorer, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``log_likelihood`` and its mean per word.

    The sum runs over every piece of the whole text. NULL and empty texts have no words, a
    sum of 0 and a NULL mean; repeated rows score alike; an empty table gives no rows.
    """
    source = documents.select(F.col(id_column), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    shared = documents.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        speller = Speller(known.tokenizer)
        for batch in slices_by_bytes(batches, "__text", BATCH_BYTES):
            ids, offsets, n_words = speller.spell(batch.column("__text"))
            logs = known.network.log_chances(known.numbers[with_edges(ids, offsets, speller.size)])
            sums = np.concatenate(([0.0], np.cumsum(logs)))
            edges = offsets + REACH * np.arange(len(offsets))
            total = sums[edges[1:] - REACH] - sums[edges[:-1]]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(total)], [id_column, "n_words", "log_likelihood"])

    id_type = source.schema[0].dataType.simpleString()
    scores = source.mapInArrow(run, f"`{id_column}` {id_type}, n_words long, log_likelihood double")
    return scores.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))
