"""A hidden Markov language model trained and applied over the whole corpus.

Latent states follow each other from word to word, and each state prefers
some words.  The probability of a word in a state is its overall probability
times a factor.  The probability of a text is then that of its words taken
one by one, times the exact sum over all state sequences of the factors met
on the way.

Training finds the states first, with words in classes by their hash, so that
each round's sums have a fixed size.  One more pass over the corpus then adds
up, for every single word, how often each state is expected to have produced
it, and gives the word factors of its own.  Only rare words keep those of
their class.

Counts and factors of words cover all training texts and can exceed any one
machine's memory.  They are joined to texts in chunks: each chunk lists its
distinct words once, gets their counts and factors back, and only then scores
its texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.common import VECTOR_SCHEMA, fold, stored, summed_vector, vector_rows
from vendorlens.llm.text import Texts, slices, words

STATES = 8
CLASSES = 1 << 14
# Words with fewer training tokens have the factors of their class.
RARE = 5
# The class's factors count like this many tokens of the word.
CLASS_TOKENS = 4
# Added to each word's count, and the count of a word never seen.
ADDED = 0.1
CHUNK_BYTES = 8 << 20
# Training runs over pieces of this many tokens; scoring over whole texts.
SEGMENT = 128
# Tokens of each passage that the first model is made from.
PASSAGE = 512
END = np.uint64(0x5EED)


def _token_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every token of the texts, one end for each text included, and tokens per text."""
    found = words(texts)
    sizes = np.diff(found.bounds) + 1
    ends = np.cumsum(sizes)
    hashes = np.full(ends[-1], END)
    inside = np.ones(ends[-1], bool)
    inside[ends - 1] = False
    hashes[inside] = found.hashes()
    return hashes, sizes


def _chunk(rows: pa.RecordBatch, hashes: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    held = rows.column("held_out").to_numpy(zero_copy_only=False)
    distinct, tokens = np.unique(hashes.view(np.int64), return_inverse=True)
    # Frequent words come first, so that most tokens are small numbers.
    order = np.argsort(-np.bincount(tokens), kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    distinct, tokens = distinct[order], place[tokens].astype("<u4")
    counts = np.bincount(tokens[np.repeat(~held, sizes)], minlength=len(distinct))
    ids = rows.column("doc_id")
    key = hash((distinct[:99].tobytes(), tokens[:9999].tobytes(), str(ids[:9]), len(tokens)))
    values = [[key], [distinct], [counts], [ids.to_pylist()], [held], [np.cumsum(sizes)],
              [(tokens & 0xFFFF).astype("<u2").tobytes()], [(tokens >> 16).astype("<u2").tobytes()]]
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()),
             pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)],
                                      names=["chunk", "words", "counts", "doc_ids", "held_out", "ends", "low", "high"])


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in chunks: distinct words with their training counts, and tokens as places among them."""
    for batch in batches:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        first = size = 0
        for texts in slices(batch.column("text")):
            parts.append(_token_hashes(texts))
            size += len(texts.data)
            end = texts.first + len(texts)
            if size >= CHUNK_BYTES or end == len(batch):
                yield _chunk(batch[first:end], *map(np.concatenate, zip(*parts)))
                parts, first, size = [], end, 0


_CHUNK = ("chunk long, words array<long>, counts array<int>, doc_ids array<long>, held_out array<boolean>, "
          "ends array<long>, low binary, high binary")
_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
_SCORED_TYPES = {"doc_id": pa.int64(), "held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(),
                 "base_score": pa.float64(), "score": pa.float64()}


def _classes_of(words: np.ndarray) -> np.ndarray:
    return words % (CLASSES - 1) + 1


def _class(word: Column) -> Column:
    return (F.pmod(word, F.lit(CLASSES - 1)) + 1).cast("int")


def _tokens(low: pa.Scalar, high: pa.Scalar) -> np.ndarray:
    """Every token of a chunk as the place of its word."""
    return (np.frombuffer(low.as_buffer(), "<u2")
            + (np.frombuffer(high.as_buffer(), "<u2").astype(np.int64) << 16))


def _training_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The distinct words of each chunk, and its training texts as places among them."""
    for batch in batches:
        for words_of, held, ends, low, high in zip(*map(batch.column, ("words", "held_out", "ends", "low", "high"))):
            texts = np.split(_tokens(low, high), ends.values.to_numpy()[:-1])
            yield words_of.values.to_numpy(), [t for t, h in zip(texts, held.values.to_pylist()) if not h]


@dataclass
class HiddenStates:
    start: np.ndarray  # (states)
    move: np.ndarray  # (states, states)
    factor: np.ndarray  # (classes or words, states); class 0, of unknown words, is always 1

    def log10_factors(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 of the summed factors of each text, by the scaled forward recursion."""
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        flat = np.concatenate([*texts, np.zeros(0, np.int64)])
        first = (np.cumsum(sizes) - sizes)[order]
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
        total = np.zeros(len(texts))
        state = np.tile(self.start, (len(texts), 1))
        for step, n in enumerate(active.tolist()):
            now = state[:n] if step == 0 else state[:n] @ self.move
            now = now * self.factor.take(flat.take(first[:n] + step), 0)
            scale = now.sum(1)
            state[:n] = now / scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(texts))
        out[order] = total
        return out


def expected_counts(model: HiddenStates, texts: list[np.ndarray]) -> np.ndarray:
    """Baum-Welch counts of starts, moves and (factor row, state) pairs, in one vector.

    Texts are cut into segments, which all run through the recursions at once.
    """
    states = len(model.start)
    segments = np.zeros((sum(-(-len(t) // SEGMENT) for t in texts), SEGMENT), np.int64)
    sizes = np.zeros(len(segments), np.int64)
    at = 0
    for text in texts:
        for i in range(0, len(text), SEGMENT):
            own = text[i:i + SEGMENT]
            segments[at, :len(own)] = own
            sizes[at] = len(own)
            at += 1
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    # The tokens of each step, one after the other.
    tokens = np.ascontiguousarray(segments[order].T)
    active = np.searchsorted(-sizes, -np.arange(SEGMENT), "left")
    factor, move = model.factor.astype(np.float32), model.move.astype(np.float32)
    # A product with ones is the quickest sum over so few states.
    ones = np.ones((states, 1), np.float32)
    forward = np.zeros((SEGMENT, len(sizes), states), np.float32)
    for step, n in enumerate(active):
        now = forward[step - 1, :n] @ move if step else np.tile(model.start.astype(np.float32), (n, 1))
        now *= factor.take(tokens[step, :n], 0)
        np.divide(now, np.maximum(now @ ones, 1e-30), out=forward[step, :n])
    moves = np.zeros((states, states))
    back = np.ones((len(sizes), states), np.float32)
    for step in range(SEGMENT - 1, -1, -1):
        n = active[step]
        if not n:
            continue
        now = forward[step, :n] * back[:n]
        # The place of the forward shares, no longer needed, takes the expected ones.
        np.divide(now, np.maximum(now @ ones, 1e-30), out=forward[step, :n])
        if step:
            ahead = back[:n] * factor.take(tokens[step, :n], 0)
            before = forward[step - 1, :n]
            behind = ahead @ move.T
            weight = 1 / np.maximum((before * behind) @ ones, 1e-30)
            moves += (before * weight).T @ ahead
            np.divide(behind, np.maximum(behind @ ones, 1e-30), out=back[:n])
    starts = forward[0].sum(0)
    seen = np.stack([np.bincount(tokens.ravel(), forward[:, :, s].ravel(), len(factor)) for s in range(states)], 1)
    return np.concatenate([starts, (moves * move).ravel(), seen.ravel()])


def updated(counts: np.ndarray, share: np.ndarray) -> HiddenStates:
    """The model that fits the expected counts best; ``share`` is each class's overall probability.

    Every state also gets some words at their overall probability, so that
    no word is impossible in it.
    """
    states = STATES
    start = counts[:states] + 1
    move = counts[states:states + states ** 2].reshape(states, states) + 1
    seen = counts[states + states ** 2:].reshape(-1, states).copy()
    seen[0] = 0
    known = share / share.sum()
    seen += known[:, None] * (0.001 * seen.sum() / states + CLASSES / 4)
    factor = np.ones_like(seen)
    some = known > 0
    factor[some] = (seen / seen.sum(0))[some] / known[some, None]
    return HiddenStates(start / start.sum(), move / move.sum(1, keepdims=True), factor)


def _first_model(sample: list[np.ndarray], share: np.ndarray) -> HiddenStates:
    """States that begin as the words of single, unlike texts, refined on a small sample."""
    rng = np.random.default_rng(8)
    size = STATES + STATES ** 2
    texts = [t for t in sample if len(t) > 50] or sample
    counts = np.zeros(size + CLASSES * STATES)
    counts[STATES:size] = (np.eye(STATES) * 1e6 + 1e4).ravel()
    if not texts:
        return updated(counts, share)
    seen = np.stack([np.bincount(t, minlength=CLASSES) > 0 for t in texts])
    chosen = [int(rng.integers(len(texts)))]
    nearest = np.zeros(len(texts))
    for _ in range(STATES - 1):
        last = seen[chosen[-1]]
        nearest = np.maximum(nearest, (seen & last).sum(1) / np.maximum(np.minimum(seen.sum(1), last.sum()), 1))
        far = np.where(np.isin(np.arange(len(texts)), chosen), 9, nearest)
        chosen.append(int(far.argmin()))
    words_of = counts[size:].reshape(CLASSES, STATES)
    for state, text in enumerate(chosen):
        own = np.bincount(texts[text], minlength=CLASSES)
        words_of[:, state] = own * 1e6 / max(own.sum(), 1)
    model = updated(counts, share)
    for _ in range(12):
        model = updated(expected_counts(model, sample), share)
    return model


def _passages(level: int):
    """Passages of the training texts, wherever they stand, that a hash of their words puts below ``level`` of 2^32."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words_of, texts in _training_texts(batches):
            classes = _classes_of(words_of).astype("<u2")
            found = [own for text in texts for at in range(0, len(text), PASSAGE)
                     if zlib.crc32(own := classes[text[at:at + PASSAGE]].tobytes()) < level]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["classes"])
    return run


def train(chunks: DataFrame, share: np.ndarray, tokens: int, rounds: int = 4,
          sample: int = 1000) -> tuple[HiddenStates, np.ndarray]:
    """Baum-Welch over all training texts, begun from a model of about ``sample`` passages of them.

    Returns the model, with factors for classes of words, and each state's
    share of all ``tokens``.  The passages are drawn from all places of all
    texts by a hash of their words, so the order of rows doesn't matter;
    copies count once.  Each task sums the counts of its texts; the sums of
    all tasks give the next model, whose size is fixed.
    """
    level = min(1.0, sample * PASSAGE / tokens) * (1 << 32)
    first = chunks.mapInArrow(_passages(int(level)), "classes binary").distinct().collect()
    model = _first_model([np.frombuffer(r["classes"], "<u2") for r in first], share)
    size = STATES + STATES ** 2 + CLASSES * STATES

    def counts_under(model: HiddenStates):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            salt = 0
            for words_of, texts in _training_texts(batches):
                salt += len(words_of)
                classes = _classes_of(words_of)
                for at in range(0, len(texts), 500):
                    total += expected_counts(model, [classes[t] for t in texts[at:at + 500]])
            yield vector_rows(total, CLASSES, salt % 32)
        return run

    for _ in range(rounds):
        counts = summed_vector(chunks.mapInArrow(counts_under(model), VECTOR_SCHEMA), size, CLASSES)
        model = updated(counts, share)
    in_state = counts[STATES + STATES ** 2:].reshape(-1, STATES).sum(0) + 1
    return model, in_state / in_state.sum()


def word_counts(chunks: DataFrame, model: HiddenStates) -> DataFrame:
    """(word, count, chunks, shares) of every word in training texts; ``chunks`` counts those with held-out texts too.

    ``shares`` holds how much of the word's tokens each state is expected to
    have produced, in 127ths and seven bits a state; rare words have -1.
    """
    states = [f"s{i}" for i in range(STATES)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words_of, texts in _training_texts(batches):
            by_word = HiddenStates(model.start, model.move, model.factor[_classes_of(words_of)])
            seen = np.zeros((len(words_of), STATES))
            for at in range(0, len(texts), 500):
                seen += expected_counts(by_word, texts[at:at + 500])[STATES + STATES ** 2:].reshape(-1, STATES)
            count = np.bincount(np.concatenate([*texts, np.zeros(0, np.int64)]), minlength=len(words_of))
            # In 16ths: small whole numbers take little room in a shuffle.
            seen = np.round(seen * 16).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words_of), pa.array(count), *map(pa.array, seen.T)], names=["word", "n", *states])

    sums = (chunks.mapInArrow(run, "word long, n long, " + ", ".join(f"{s} long" for s in states))
            .groupBy("word").agg(F.sum("n").alias("count"), F.count("*").alias("chunks"),
                                 *(F.sum(s).alias(s) for s in states)).where("count > 0"))
    every = F.greatest(sum(map(F.col, states)), F.lit(1))
    shares = reduce(Column.bitwiseOR, (F.shiftleft(F.round(F.col(s) * 127 / every).cast("long"), 7 * i)
                                       for i, s in enumerate(states)))
    return sums.select("word", "count", "chunks", F.when(F.col("count") >= RARE, shares).otherwise(-1).alias("shares"))


@dataclass
class WordFactors:
    by_class: np.ndarray  # (classes, states)
    in_state: np.ndarray  # each state's share of all tokens
    scale: np.ndarray  # (states)

    def of(self, classes: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Factors by word and state; 1 for words without a count."""
        own = (shares[:, None] >> (7 * np.arange(STATES)) & 127).astype(float)
        own /= np.maximum(own.sum(1, keepdims=True), 1) * self.in_state
        weight = np.where(shares >= 0, counts, 0)[:, None]
        factors = (own * weight + self.by_class[classes] * CLASS_TOKENS) / (weight + CLASS_TOKENS) * self.scale
        factors[counts == 0] = 1
        return factors


def fit_word_factors(counts: DataFrame, model: HiddenStates, in_state: np.ndarray) -> WordFactors:
    """Factors scaled so that in every state the probabilities of all words add up to one."""
    plain = WordFactors(model.factor, in_state, np.ones(STATES))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STATES + 1)
        for batch in batches:
            word, count, shares = (batch.column(i).to_numpy() for i in range(3))
            total[:STATES] += (count + ADDED) @ plain.of(_classes_of(word), count, shares)
            total[STATES] += (count + ADDED).sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(STATES + 1)), pa.array(total)], names=["at", "total"])

    sums = counts.select("word", "count", "shares").mapInArrow(run, "at long, total double")
    total = np.array([r[1] for r in sums.groupBy("at").agg(F.sum("total")).orderBy("at").collect()])
    plain.scale = total[STATES] / total[:STATES]
    return plain


def _scores(total: int, distinct: int, model: HiddenStates | None, factors: WordFactors | None):
    """Scores of a chunk's texts by word counts alone and by the model."""
    scale = np.log10(total + ADDED * (distinct + 1))

    def run(_: tuple, chunk: pa.Table, found: pa.Table) -> pa.Table:
        out = [pa.table([pa.array([], t) for t in _SCORED_TYPES.values()], names=list(_SCORED_TYPES))]
        for row in range(len(chunk)):
            # The chunk's own counts, replaced where more is known of a word.
            known = chunk["counts"][row].values.to_numpy().astype(np.int64)
            shares = np.full(len(known), -1)
            known[found["place"].to_numpy()] = found["count"].to_numpy()
            shares[found["place"].to_numpy()] = found["shares"].to_numpy()
            ends = chunk["ends"][row].values.to_numpy()
            starts = np.concatenate([[0], ends[:-1]])
            tokens = _tokens(chunk["low"][row], chunk["high"][row])
            seen = known[tokens]
            base = np.add.reduceat(np.log10(seen + ADDED) - scale, starts)
            more = 0
            if model:
                by_word = factors.of(chunk["classes"][row].values.to_numpy(), known, shares)
                more = HiddenStates(model.start, model.move, by_word).log10_factors(np.split(tokens, starts[1:]))
            out.append(pa.table({
                "doc_id": chunk["doc_ids"][row].values, "held_out": chunk["held_out"][row].values,
                "n_tokens": ends - starts, "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts),
                "base_score": base, "score": base + more}))
        return pa.concat_tables(out)
    return run


def sequence_scores(documents: DataFrame, folds: int = 10) -> DataFrame:
    """log10 probabilities of every document, learnt from those outside fold 0.

    Tokens are the words between white space, A to Z lower-cased, and one
    end.  Columns: doc_id, held_out, n_tokens, n_known (tokens that training
    texts have), train_tokens, base_score (by word counts alone) and score
    (by the model).  Null texts are one end token; repeated rows are scored
    each on their own.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            (fold("doc_id", folds) == 0).alias("held_out"), "text")
    chunks = stored(rows.mapInArrow(_chunks, _CHUNK), "chunks")
    share = np.zeros(CLASSES)
    for row in (chunks.select(F.explode(F.arrays_zip("words", "counts")).alias("w"))
                .groupBy(_class(F.col("w.words")).alias("c")).agg(F.sum("w.counts").alias("n")).collect()):
        share[row["c"]] = row["n"]
    total, distinct, model, factors = int(share.sum()), 0, None, None
    texts = chunks.select("chunk", "doc_ids", "held_out", "ends", "low", "high", "counts", F.transform(
        "words", lambda w: _class(w).cast("short")).alias("classes"))
    found = chunks.sparkSession.createDataFrame([], "of_chunk long, place int, count long, shares long")
    if total:
        learnt = chunks.select("words", "held_out", "ends", "low", "high")
        model, in_state = train(learnt, share, total)
        counts = stored(word_counts(learnt, model), "word-counts")
        distinct = counts.count()
        factors = fit_word_factors(counts, model, in_state)
        # Of a rare word in one chunk, that chunk knows all there is.
        found = (chunks.select("chunk", F.posexplode("words").alias("place", "word"))
                 .join(counts.where(f"chunks > 1 OR count >= {RARE}").select("word", "count", "shares"), "word")
                 .select(F.col("chunk").alias("of_chunk"), "place", "count", "shares"))
    scored = texts.groupBy("chunk").cogroup(found.groupBy("of_chunk")).applyInArrow(
        _scores(total, distinct, model, factors), _SCORED)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
