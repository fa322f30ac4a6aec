"""Log-likelihood of whole documents under a gated recurrent language model.

Frequent words are predicted through a class-factored softmax: first a class,
then the word within its class. All other words fall into classes by spelling;
within such a class a word's share follows its count in the training documents.
Counts and network learn from every training document. The network is trained by
truncated backpropagation on many parts of the corpus at once, whose weights are
averaged between passes. Scoring carries its state from window to window, so a
document of any length is scored as one sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.language_id import fold
from marketmart.session import shared_dir
from marketmart.sources.tables import read_table

# Words with outputs of their own: CLASSES classes of CLASS_WORDS words, by frequency.
CLASSES = 64
CLASS_WORDS = 64
SPELLINGS = 32  # classes of all other words
HIDDEN = 32

# Words whose counts every worker holds; the counts of rarer ones are joined.
HELD_COUNTS = 100_000

# Each learner gets about as many training tokens as stated, so their number grows with the
# corpus; after each pass over its part all go on from their average.
LEARNER_TOKENS = 2_000_000
PASSES = 3
SLICES = 64  # parts of the weights that are averaged separately
STREAMS = 512  # read side by side; fewer if each would have less than STREAM_TOKENS
STREAM_TOKENS = 2000
UNROLLED = 16
RATE = 0.01
PIECES = 32  # of the weights, updated one by one
ROWS_TOGETHER = 2048  # predicted at a time: few enough for the processor's cache
ROWS_MULTIPLIED = 256  # rows taken at a time when long, narrow matrices are multiplied

WINDOW = 64  # steps scored at a time
SCORED_TOGETHER = 512  # documents
ENCODED_TOGETHER = 1000  # documents
END = 0  # code of the end of a text

# Words of up to so many bytes are hashed all at once, by the sum of a random number for each byte and its place.
PLACES = 64
HASHED_TOGETHER = 1 << 12  # words
CODED_TOGETHER = 100  # documents
LETTERS = np.random.default_rng(17).integers(0, 1 << 64, PLACES * 256, np.uint64)


def _hash_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words of ``data`` (bytes) between ``begins`` and ``ends``."""
    found = np.empty(len(begins), np.uint64)
    for low in range(0, len(begins), HASHED_TOGETHER):
        begin = begins[low:low + HASHED_TOGETHER]
        size = np.minimum(ends[low:low + HASHED_TOGETHER] - begin, PLACES)
        first = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(first, size)
        letter = data[place + np.repeat(begin, size)]
        found[low:low + HASHED_TOGETHER] = np.add.reduceat(LETTERS[place << 8 | letter], first)
    for i in np.flatnonzero(ends - begins > PLACES).tolist():
        found[i] = xxhash.xxh3_64_intdigest(data[begins[i]:ends[i]])
    return found


def word_codes(texts: list[str | None]) -> np.ndarray:
    """64-bit codes of the lower-cased words of all texts in a row, with ``END`` after each text.

    A code's last five bits tell the word's spelling class. It comes from the first letter
    beyond ASCII, else from the last character.
    """
    return np.concatenate([_codes_of(texts[low:low + CODED_TOGETHER]) for low in range(0, len(texts), CODED_TOGETHER)])


def _codes_of(texts: list[str | None]) -> np.ndarray:
    # No text has the byte FF, which stands for its end.
    joined = b"".join(part for text in texts for part in (b" ", (text or "").encode("utf-8", "surrogatepass"), b" \xff "))
    data = np.frombuffer(joined.lower(), np.uint8)
    space = (data == 32) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    begins, ends = edges[::2], edges[1::2]
    spelling = 16 + data[ends - 1] % 16
    beyond = np.flatnonzero(data & 0xC0 == 0x80)
    if len(beyond):
        other = beyond[np.minimum(np.searchsorted(beyond, begins), len(beyond) - 1)]
        spelling = np.where((begins < other) & (other < ends), data[other] % 16, spelling)
    codes = (_hash_words(data, begins, ends) >> np.uint64(6) << np.uint64(5) | spelling).astype(np.int64)
    return np.where(data[begins] == 0xFF, END, np.maximum(codes, 1))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for low in range(0, len(batch), 4000):
            codes, counts = np.unique(word_codes(list(batch.text[low:low + 4000])), return_counts=True)
            yield pd.DataFrame({"code": codes, "n": counts})


@dataclass
class Counts:
    """Counts of the most frequent words, and totals of the others by spelling class."""

    codes: np.ndarray  # ascending
    counts: np.ndarray
    symbols: np.ndarray  # output symbol of each code; words without one have their spelling's
    tokens: int
    distinct: int
    rest: np.ndarray  # tokens + distinct words + 1 of every spelling class

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether the count is held here, the count or 0, and the output symbol."""
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        held = self.codes[at] == codes
        other = CLASSES * CLASS_WORDS + (codes & 31)
        return held, np.where(held, self.counts[at], 0), np.where(held, self.symbols[at], other)

    def end(self) -> int:
        """Symbol of the end of a text."""
        return int(self.look_up(np.array([END]))[2][0])

    def encode(self, texts: list[str | None]) -> pd.DataFrame:
        """Each text's ``symbols``, and what the counts alone say about it.

        ``base_score`` and ``share`` (of the words in their spelling class) lack the part
        log10(count + 1) of the words in ``rare``.
        """
        flat = word_codes(texts)
        held, count, symbol = self.look_up(flat)
        starts = np.append(0, np.flatnonzero(flat == END) + 1)
        begins, log_count = starts[:-1], np.log10(count + 1.0)
        other = symbol >= CLASSES * CLASS_WORDS
        share = np.where(other, log_count - np.log10(self.rest)[flat & 31], 0.0)
        base = log_count - np.log10(self.tokens + self.distinct + 1)
        rare, ends = flat[~held], np.cumsum(np.add.reduceat((~held).astype(np.int64), begins))
        return pd.DataFrame({
            "n_tokens": np.diff(starts), "n_known": np.add.reduceat((count > 0).astype(np.int64), begins),
            "base_score": np.add.reduceat(base, begins), "share": np.add.reduceat(share, begins),
            "rare": np.split(rare, ends[:-1]),
            "symbols": [s.tobytes() for s in np.split(symbol.astype("<i2"), starts[1:-1])]})


def _exponentials(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """exp(x - shift), the sum of each row, and ``shift``, which is 0 where no row needs one."""
    ones, shift = np.ones(x.shape[1], x.dtype), np.zeros((1, 1), x.dtype)
    with np.errstate(over="ignore", invalid="ignore"):
        found = np.exp(x)
        sums = found @ ones
    if len(sums) and not (sums.min() > 1e-30 and sums.max() < 1e30):
        shift = x.max(axis=1, keepdims=True)
        found = np.exp(x - shift)
        sums = found @ ones
    return found, sums, shift


def _predict(x: np.ndarray, chosen: np.ndarray, weight: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the ``chosen`` column of each row of ``x``, and ``weight`` times the loss's slope by ``x``."""
    found, sums, shift = _exponentials(x)
    places = np.arange(0, x.size, x.shape[1]) + chosen
    total = x.take(places) - shift[:, 0] - np.log(sums)
    if weight is not None:
        found *= (weight / sums)[:, None]
        found.reshape(-1)[places] -= weight
    return total, found


def _summed_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x.T @ y`` for long, narrow matrices: much faster over some rows at a time."""
    whole = len(x) - len(x) % ROWS_MULTIPLIED
    found = x[whole:].T @ y[whole:]
    if whole:
        x, y = (part[:whole].reshape(-1, ROWS_MULTIPLIED, part.shape[1]) for part in (x, y))
        found += (x.transpose(0, 2, 1) @ y).sum(axis=0)
    return found


SHAPES = {"gates": (3, CLASSES * CLASS_WORDS + SPELLINGS, HIDDEN), "state": (3, HIDDEN, HIDDEN),
          # The last row of each output matrix is added whatever the state.
          "top": (HIDDEN + 1, CLASSES + SPELLINGS), "word": (CLASSES, HIDDEN + 1, CLASS_WORDS)}


def parts_of(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Views of one long vector as the network's matrices."""
    ends = np.cumsum([np.prod(shape) for shape in SHAPES.values()])
    return {k: part.reshape(shape) for (k, shape), part in zip(SHAPES.items(), np.split(weights, ends[:-1]))}


class Network:
    """Gated recurrent network over output symbols, in single precision."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.p = parts_of(weights)

    def __reduce__(self):
        return Network, (self.weights,)

    @classmethod
    def untrained(cls, symbol_counts: np.ndarray) -> Network:
        """A network that predicts words by their frequency."""
        rng, h = np.random.default_rng(7), HIDDEN
        symbols = CLASSES * CLASS_WORDS + SPELLINGS
        words = symbol_counts[:CLASSES * CLASS_WORDS].reshape(CLASSES, CLASS_WORDS) + 1e-2
        top = np.r_[words.sum(axis=1), symbol_counts[CLASSES * CLASS_WORDS:] + 1e-2]
        parts = {
            "gates": rng.normal(0, 0.3, (3, symbols, h)), "state": rng.normal(0, h ** -0.5, (3, h, h)),
            "top": np.vstack([rng.normal(0, 0.05, (h, CLASSES + SPELLINGS)), np.log(top / top.sum())]),
            "word": np.concatenate([rng.normal(0, 0.05, (CLASSES, h, CLASS_WORDS)),
                                    np.log(words / words.sum(axis=1, keepdims=True))[:, None]], axis=1)}
        return cls(np.concatenate([parts[k].ravel() for k in SHAPES]).astype(np.float32))

    def step(self, symbols: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        x, u = self.p["gates"].take(symbols, axis=1, mode="clip"), h @ self.p["state"]
        gates, new = x[:2], x[2]
        # The logistic function, as a hyperbolic tangent.
        gates += u[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        z, r = gates
        new += r * u[2]
        np.tanh(new, out=new)
        after = h - new
        after *= z
        after += new
        return after, z, r, new, u[2]

    def log_likelihood(self, h: np.ndarray, targets: np.ndarray, grads: dict | None = None) -> np.ndarray:
        """Natural log-probability of every target symbol; adds gradients of the mean loss to ``grads``."""
        top = np.where(targets < CLASSES * CLASS_WORDS, targets // CLASS_WORDS, targets - CLASSES * (CLASS_WORDS - 1))
        order = np.argsort(top.astype(np.int16), kind="stable")
        found = np.empty(len(targets))
        if grads is not None:
            grads["h"] = np.empty_like(h)
        for low in range(0, len(order), ROWS_TOGETHER):
            rows = order[low:low + ROWS_TOGETHER]
            found[rows] = self._predict_sorted(h, top[rows], targets[rows], rows, grads)
        return found

    def _predict_sorted(self, h: np.ndarray, top: np.ndarray, targets: np.ndarray, rows: np.ndarray,
                        grads: dict | None) -> np.ndarray:
        """``log_likelihood`` of some ``rows`` of ``h``, in the order of their class ``top``."""
        p, weight = self.p, None if grads is None else 1 / len(h)
        states = np.ones((len(rows), HIDDEN + 1), h.dtype)
        states[:, :HIDDEN] = h.take(rows, axis=0)
        total, d = _predict(states @ p["top"], top, weight)
        if grads is not None:
            grads["top"] += _summed_products(states, d)
            slope = d @ p["top"][:HIDDEN].T
        # The word within its class, for the targets that have one.
        bounds = np.searchsorted(top, np.arange(CLASSES + 1)).tolist()
        parts = [(c, slice(a, b)) for c, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
        known = bounds[-1]
        x = np.empty((known, CLASS_WORDS), h.dtype)
        for c, at in parts:
            np.matmul(states[at], p["word"][c], out=x[at])
        inner, d = _predict(x, targets[:known] % CLASS_WORDS, weight)
        total[:known] += inner
        if grads is not None:
            for c, at in parts:
                grads["word"][c] += states[at].T @ d[at]
                slope[at] += d[at] @ p["word"][c, :HIDDEN].T
            grads["h"][rows] = slope
        return total

    def train(self, stream: np.ndarray, start: int, begin: float = 0.0, end: float = 1.0) -> None:
        """One pass of truncated backpropagation over a stream of symbols; ``start`` ends every text.

        ``begin`` and ``end`` tell which part of the whole training this is: the steps become smaller towards its end.
        """
        streams = min(STREAMS, max(1, len(stream) // STREAM_TOKENS))
        columns = len(stream) // streams
        if columns < 2:
            return
        data = np.ascontiguousarray(stream[:columns * streams].reshape(streams, columns).T)
        first, second, scratch, slope = (np.zeros_like(self.weights) for _ in range(4))
        grads = parts_of(slope)
        # Weights are updated in pieces that stay in the processor's cache.
        pieces = list(zip(*(np.array_split(x, PIECES) for x in (self.weights, first, second, slope, scratch))))
        h, updates = np.zeros((streams, HIDDEN), np.float32), -(-(columns - 1) // UNROLLED)
        for t, low in enumerate(range(0, columns - 1, UNROLLED)):
            inputs, targets = data[low:low + UNROLLED], data[low + 1:low + UNROLLED + 1]
            inputs = inputs[:len(targets)]
            states, kept = [], []
            for x in inputs:
                before = h.copy()
                before[x == start] = 0
                h, *parts = self.step(x, before)
                states.append(h)
                kept.append((before, *parts))
            slope.fill(0)
            self.log_likelihood(np.concatenate(states), targets.ravel(), grads)
            out = grads.pop("h").reshape(len(inputs), streams, HIDDEN)
            # Slopes of what enters the new state from the symbol, both gates, and the new state from the state before
            slopes, later = np.empty((4, *out.shape), np.float32), np.zeros_like(h)
            back = np.ascontiguousarray(self.p["state"].transpose(0, 2, 1))
            for i in range(len(inputs) - 1, -1, -1):
                before, z, r, new, u = kept[i]
                dn, dz, dr, recalled = slopes[:, i]
                later += out[i]
                kept_share = later * z
                later -= kept_share
                np.multiply(new, new, out=dn)
                np.subtract(1, dn, out=dn)
                dn *= later
                np.multiply(dn, r, out=recalled)
                np.subtract(before, new, out=dz)
                dz *= kept_share
                np.multiply(recalled, u, out=dr)
                z -= 1
                r -= 1
                dz *= np.negative(z, out=z)
                dr *= np.negative(r, out=r)
                grads["state"] += before.T @ slopes[1:, i]
                later = kept_share
                for part in slopes[1:, i] @ back:
                    later += part
                later[inputs[i] == start] = 0
            places = (inputs.reshape(-1, 1) * HIDDEN + np.arange(HIDDEN)).ravel()
            for gate, part in enumerate((slopes[1], slopes[2], slopes[0])):
                sums = np.bincount(places, part.ravel(), grads["gates"][gate].size)
                grads["gates"][gate] = sums.reshape(-1, HIDDEN)
            shorter = min(1.0, 1 / max(float(np.sqrt(slope @ slope)), 1e-9))
            done = begin + (end - begin) * t / updates
            rate = RATE * min(1.0, (t + 1) / 50 + begin) * (1 - 0.95 * done)
            # Adam, in place: running sums of the slope and of its square, 10 and 100 times their means.
            scale = (1 - 0.99 ** (t + 1)) ** 0.5
            rate *= scale / (1 - 0.9 ** (t + 1))
            for weights, total, squares, change, root in pieces:
                if shorter < 1:
                    change *= shorter
                total *= 0.9
                total += change
                change *= change
                squares *= 0.99
                squares += change
                np.sqrt(squares, out=root)
                root += 1e-6 * scale
                np.divide(total, root, out=root)
                root *= rate
                weights -= root

    def score(self, texts: list[np.ndarray], start: int) -> np.ndarray:
        """Natural log-likelihood of every text, in windows that pass their state on."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        sizes = np.array([len(texts[i]) for i in order])
        total, h = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN), np.float32)
        last, longest = np.full(len(texts), start), int(sizes[0]) if len(sizes) else 0
        for low in range(0, longest, WINDOW):
            # How many texts go on at each step; their symbols follow those of the step before.
            left = np.searchsorted(-sizes, -np.arange(low, min(low + WINDOW, longest)), side="left")
            window = np.zeros((len(left) + 1, left[0]), np.int64)
            window[0] = last[:left[0]]
            for row in range(left[0]):
                part = texts[order[row]][low:low + WINDOW]
                window[1:len(part) + 1, row] = part
            states, ends = np.empty((left.sum(), HIDDEN), np.float32), np.cumsum(left).tolist()
            for symbols, n, end in zip(window, left.tolist(), ends):
                h = self.step(symbols[:n], h[:n])[0]
                states[end - n:end] = h
            last, there = window[-1], np.arange(left[0]) < left[:, None]
            found = self.log_likelihood(states, window[1:][there])
            total += np.bincount(np.nonzero(there)[1], found, len(texts))
        out = np.empty(len(texts))
        out[order] = total
        return out


@dataclass
class DocumentModel:
    counts: Counts
    network: Network

    def score(self, texts: list[str | None]) -> pd.DataFrame:
        """Scores without the part log10(count + 1) of the words in ``rare``."""
        found = self.counts.encode(texts)
        found["score"] = found.share + score_symbols(self.network, list(found.symbols), self.counts.end())
        return found.drop(columns=["share", "symbols"])


def score_symbols(network: Network, texts: list[bytes], end: int) -> np.ndarray:
    """log10-probability of every text's symbols; texts of similar length are scored together."""
    symbols = [np.frombuffer(t, "<i2").astype(np.int64) for t in texts]
    order, found = np.argsort([len(s) for s in symbols], kind="stable"), np.empty(len(texts))
    for low in range(0, len(order), SCORED_TOGETHER):
        part = order[low:low + SCORED_TOGETHER]
        found[part] = network.score([symbols[i] for i in part], end) / np.log(10)
    return found


def fit_counts(spark: SparkSession, train: DataFrame) -> tuple[Counts, DataFrame]:
    """Word counts of all training texts; the rarer words' counts stay a table (``code``, ``n``)."""
    shared_dir(spark)
    words = (train.select("text").mapInPandas(_count, "code long, n long")
             .groupBy("code").agg(F.sum("n").alias("n")).checkpoint())
    # The least count of which all words can be held; few different counts exist.
    sizes = words.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    fits = sizes.n[sizes["count"].cumsum() <= HELD_COUNTS]
    top = words.where(F.col("n") >= int(fits.min() if len(fits) else 1 << 62)).toPandas()
    top = top.sort_values(["n", "code"], ascending=[False, True])
    if not len(top):
        top = pd.DataFrame({"code": [END], "n": [0]})
    spelling = F.col("code").bitwiseAND(31).alias("spelling")
    totals = words.groupBy(spelling).agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    # The end of a text always has a symbol of its own.
    own = pd.concat([top[top.code == END], top[top.code != END]]).head(CLASSES * CLASS_WORDS)
    if own.code.iloc[0] != END:
        ends = words.where(F.col("code") == END).toPandas()
        top = pd.concat([ends, top[top.code != END]])
        own = top.head(CLASSES * CLASS_WORDS)
    rest = np.ones(32)
    rest[totals.spelling.to_numpy(int)] += totals.n.to_numpy(float) + totals.v.to_numpy(float)
    np.subtract.at(rest, own.code.to_numpy() & 31, own.n.to_numpy(float) + 1)
    symbols = dict(zip(own.sort_values(["n", "code"], ascending=[False, True]).code, range(len(own))))
    top = top.sort_values("code")
    codes = top.code.to_numpy(np.int64)
    counts = Counts(codes, top.n.to_numpy(np.int64),
                    np.array([symbols.get(c, CLASSES * CLASS_WORDS + (c & 31)) for c in codes.tolist()]),
                    int(totals.n.sum()), int(totals.v.sum()), np.maximum(rest, 1))
    held = spark.createDataFrame(top[["code"]])
    return counts, words.join(F.broadcast(held), "code", "left_anti")


def _average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mean of each slice of the weights, by the learners' tokens."""
    sums: dict[int, list] = {}
    for batch in batches:
        for number, tokens, weights in zip(batch.slice, batch.tokens, batch.weights):
            total = sums.setdefault(number, [0, 0.0])
            total[0] += tokens
            total[1] = total[1] + tokens * np.frombuffer(weights, np.float32).astype(np.float64)
    for number, (tokens, weights) in sums.items():
        yield pd.DataFrame({"slice": [number], "tokens": [tokens], "weights": [(weights / tokens).astype(np.float32).tobytes()]})


def fit_network(train: DataFrame, counts: Counts) -> DocumentModel:
    """Train the network on all texts of ``train`` (``doc_id``, ``text``)."""
    return DocumentModel(counts, learn_symbols(encode_documents(train, counts).checkpoint(), counts))


ENCODED = "n_tokens long, n_known long, base_score double, share double, rare array<long>, symbols binary"


def encode_documents(docs: DataFrame, counts: Counts) -> DataFrame:
    """``docs`` with the columns of ``Counts.encode`` in place of ``text``."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), ENCODED_TOGETHER):
                part = batch.iloc[low:low + ENCODED_TOGETHER].reset_index(drop=True)
                yield pd.concat([part.drop(columns="text"), counts.encode(list(part.text))], axis=1)

    kept = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes if name != "text")
    return docs.mapInPandas(encode, f"{kept}, {ENCODED}")


def learn_symbols(texts: DataFrame, counts: Counts) -> Network:
    """A network trained on the ``symbols`` of all ``texts``, each of which is read once and to its end."""
    by_symbol = np.bincount(counts.symbols, counts.counts, CLASSES * CLASS_WORDS + SPELLINGS)
    by_symbol[CLASSES * CLASS_WORDS:] = counts.rest
    end = counts.end()
    network = Network.untrained(by_symbol)
    learners = max(1, round(counts.tokens / LEARNER_TOKENS))
    pass_of = F.pmod(F.xxhash64("doc_id", "symbols", F.lit(4)), F.lit(PASSES))

    def learner(turn: int, weights: np.ndarray):
        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = sorted(s for batch in batches for s in batch.symbols)
            if not found:
                return
            order = np.random.default_rng(turn).permutation(len(found))
            stream = np.concatenate([np.array([end], "<i2"), *(np.frombuffer(found[i], "<i2") for i in order)])
            own = Network(weights.copy())
            own.train(stream.astype(np.int64), end, turn / PASSES, (turn + 1) / PASSES)
            yield pd.DataFrame({"slice": range(SLICES), "tokens": len(stream),
                                "weights": [part.tobytes() for part in np.array_split(own.weights, SLICES)]})
        return learn

    schema = "slice int, tokens long, weights binary"
    for turn in range(PASSES):
        means = (texts.where(pass_of == turn).select("symbols").repartition(learners)
                 .mapInPandas(learner(turn, network.weights), schema)
                 .repartition(SLICES, "slice").mapInPandas(_average, schema).toPandas().sort_values("slice"))
        if len(means):
            network = Network(np.concatenate([np.frombuffer(w, np.float32) for w in means.weights]))
    return network


def _score_rows(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Scores of the rows that are ``scored``, learned from those that are ``learned``; each text is encoded once."""
    counts, rare_counts = fit_counts(spark, rows.where("learned"))
    encoded = encode_documents(rows, counts).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    network = spark.sparkContext.broadcast(learn_symbols(encoded.where("learned").select("doc_id", "symbols"), counts))
    end = counts.end()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["share"] += score_symbols(network.value, list(batch.symbols), end)
            yield batch.drop(columns="symbols")

    encoded = encoded.where("scored")
    columns = ["row", "doc_id", "n_tokens", "n_known", "base_score", "share"]
    scored = encoded.select(*columns, "symbols").mapInPandas(score, encoded.select(*columns).schema)
    rare = (encoded.select("row", F.explode("rare").alias("code")).join(rare_counts, "code").groupBy("row")
            .agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("part")))
    part = F.coalesce("part", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + part).alias("base_score"), (F.col("share") + part).alias("score"))


def score_documents(spark: SparkSession, docs: DataFrame, train: DataFrame) -> DataFrame:
    """Score every text of ``docs``, learning from ``train`` (both ``doc_id``, ``text``).

    Tokens are the lower-cased words and one end. Returns one row per input row:
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10-probability under smoothed word
    frequencies) and ``score`` (log10-probability under the model). A missing
    text is scored as an empty one. Repeated rows are scored each, and an empty
    table gives an empty result. Without training texts every word is unknown.
    """
    def rows(table: DataFrame, learned: bool) -> DataFrame:
        return table.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.lit(not learned).alias("scored"), F.lit(learned).alias("learned"))

    return _score_rows(spark, rows(docs, False).union(rows(train, True)))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of all ``documents``, learned from six sevenths of them."""
    learned = F.coalesce(fold("doc_id", 7) != 2, F.lit(False))
    scored = _score_rows(spark, read_table(spark, root, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(True).alias("scored"), learned.alias("learned")))
    return scored.select("doc_id", F.coalesce(fold("doc_id", 7) == 2, F.lit(False)).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")
