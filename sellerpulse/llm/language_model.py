"""Log-probabilities of texts by a small causal self-attention model, trained here in NumPy.

A text is its lower-cased words and one end. The model reads them as subword ids: every word
with a space before it is encoded with the first SUBWORDS entries of a byte-level vocabulary,
so any text can be scored. Windows of WINDOW ids overlap by half; a window scores only its
second half, so every id is scored once, with at least half a window before it where the text
has as much. Windows are scored in batches, with later ids and those of other texts masked.

The model is first fitted on a sample of training texts of bounded size. From there, every
partition goes on with all its own training texts, and what they learned is averaged, so the
model learns from the whole corpus; which texts share a partition has a small influence on it.

The chances of all ids that can follow add up to one, and different lower-cased texts of words
have different ids that close with an end. So the chances of all texts add up to one at most,
however many words were never seen: `score` is the logarithm of a probability.

The baseline that the model is compared with is each word's frequency in all training texts, with
one added. The commonest words go to every task with their counts; the long tail is joined. Null
texts count as empty and have only the end.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.byte_bpe import tokenizer
from sellerpulse.llm.tables import store, texts
from sellerpulse.llm.units import REMEMBERED, gathered
from sellerpulse.llm.words import Words, slices, split

SUBWORDS, WIDTH, WINDOW = 4095, 32, 32
HALF = WINDOW // 2
#: An id is predicted in two steps: its group of GROUP ids, then its place in there.
GROUP = 64
#: Training texts the model is first fitted on, and words whose frequency every task knows.
SAMPLE, COMMON = 2_000, 1 << 17
#: How fast partitions learn from all training texts afterwards.
RATE = 0.004
BATCH = 256
SCALE = np.float32(WIDTH**-0.5)
LATER = np.triu(np.full((HALF, WINDOW), -1e9, np.float32), HALF + 1)


class SubwordReader:
    """Subword ids of texts; remembers the words it has met."""

    def __init__(self, ranks: bytes):
        self.encoder = tokenizer(b"\n".join(ranks.splitlines()[:SUBWORDS]))
        self.known: dict[int, bytes] = {}

    def read(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with the end (SUBWORDS) closing each text, and where each text begins."""
        distinct, place, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [k for k, h in enumerate(keys) if h not in self.known]
        data, at = words.data.tobytes(), place[new]
        spelled = [" " + data[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
        for k, e in zip(new, self.encoder.encode_batch_fast(spelled, add_special_tokens=False), strict=True):
            self.known[keys[k]] = array("i", e.ids).tobytes()
        own = [self.known[k] for k in keys]
        size = np.fromiter(map(len, own), np.int64, len(own)) // 4
        taken, begins = gathered((np.cumsum(size) - size)[back], size[back])
        ids, begins = np.frombuffer(b"".join(own), np.int32)[taken], begins[words.first]
        return np.insert(ids, begins[1:], SUBWORDS), begins + np.arange(len(begins))


def windows(ids: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids read by each window (-1 outside its text), and those it scores (likewise)."""
    size = np.diff(begins)
    count = -(-size // HALF)
    text = np.repeat(np.arange(len(size)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = (begins[text] + nth * HALF)[:, None] + np.arange(WINDOW) - HALF
    inside = (at >= begins[text][:, None]) & (at < begins[text + 1][:, None])
    target = np.where(inside, ids[np.clip(at, 0, len(ids) - 1)], -1)
    # What is read lies one place before what is predicted; a text is read after an end.
    read = np.where(inside, np.where(at == begins[text][:, None], SUBWORDS, ids[np.clip(at - 1, 0, len(ids) - 1)]), -1)
    return read, target[:, HALF:]


def start(random: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {"embed": (SUBWORDS + 1, WIDTH), "place": (WINDOW, WIDTH), "group": (WIDTH + 1, GROUP), "member": (GROUP, WIDTH + 1, GROUP)}
    shapes |= {"query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "wide": (WIDTH, 4 * WIDTH), "narrow": (4 * WIDTH, WIDTH)}
    return {k: (random.normal(size=s) * (0.3 if k in ("embed", "place") else 0.5 * s[-2] ** -0.5)).astype(np.float32) for k, s in shapes.items()}


def _bounded(x: np.ndarray) -> np.ndarray:
    """Keeps exponentials in range; looking for the greatest first costs less than a change."""
    return np.minimum(x, 60, out=x) if x.max(initial=0) > 60 else x


def forward(model: dict[str, np.ndarray], read: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Natural log-probability of each target, 0 outside a text, and what training needs.

    From the attention on, targets are in the order of their groups, so that each group's are together.
    """
    x = model["embed"].take(read, axis=0)
    x += model["place"]
    late = x[:, HALF:]
    query, both = late @ (model["query"] * SCALE), x @ np.hstack([model["key"], model["value"]])
    key, value = both[:, :, :WIDTH], both[:, :, WIDTH:]
    weight = query @ key.transpose(0, 2, 1)
    weight += LATER
    # Only a text's first window reads places before the text; those after it are later than all it scores.
    weight[read[:, 0] < 0, :, :HALF] = -1e9
    np.exp(_bounded(weight), out=weight)
    weight /= weight @ np.ones((WINDOW, 1), np.float32)
    mixed = weight @ value
    mixed += late
    flat = target.ravel()
    order = np.argsort((np.maximum(flat, 0) // GROUP).astype(np.uint8), kind="stable")
    group, place = np.divmod(np.maximum(flat[order], 0), GROUP)
    bounds = np.searchsorted(group, np.arange(GROUP + 1)).tolist()
    mixed = mixed.reshape(-1, WIDTH).take(order, axis=0)
    inner = mixed @ model["wide"]
    np.maximum(inner, 0, out=inner)
    top = np.ones((len(mixed), WIDTH + 1), np.float32)  # the last column takes the biases
    np.add(mixed, inner @ model["narrow"], out=top[:, :WIDTH])
    chance = np.empty((2, len(flat), GROUP), np.float32)
    np.matmul(top, model["group"], out=chance[0])
    for g, (a, b) in enumerate(zip(bounds, bounds[1:])):
        np.matmul(top[a:b], model["member"][g], out=chance[1, a:b])
    _bounded(chance)
    rows = np.arange(len(flat))
    likely = chance[0, rows, group].astype(float) + chance[1, rows, place]
    np.exp(chance, out=chance)
    total = chance @ np.ones(GROUP, np.float32)
    found = np.empty(len(flat))
    found[order] = likely - np.log(total).sum(0)
    kept = (x, query, key, value, weight, mixed, inner, top, chance, total, order, group, place, bounds)
    return np.where(flat >= 0, found, 0).reshape(target.shape), kept


def slopes(model: dict[str, np.ndarray], read: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean negative log-probability."""
    _, (x, query, key, value, weight, mixed, inner, top, error, total, order, group, place, bounds) = forward(model, read, target)
    inside = target.ravel()[order] >= 0
    share = (inside / max(inside.sum(), 1)).astype(np.float32)
    error *= (share / total)[:, :, None]
    rows = np.arange(len(order))
    error[0, rows, group] -= share
    error[1, rows, place] -= share
    found = {"group": top.T @ error[0], "member": np.empty_like(model["member"])}
    d_top = error[0] @ model["group"][:WIDTH].T
    for g, (a, b) in enumerate(zip(bounds, bounds[1:])):
        np.matmul(top[a:b].T, error[1, a:b], out=found["member"][g])
        d_top[a:b] += error[1, a:b] @ model["member"][g, :WIDTH].T
    d_inner = d_top @ model["narrow"].T
    d_inner *= inner > 0
    found |= {"narrow": inner.T @ d_top, "wide": mixed.T @ d_inner}
    d_top += d_inner @ model["wide"].T
    d_mixed = np.empty_like(d_top)
    d_mixed[order] = d_top
    d_mixed = d_mixed.reshape(-1, HALF, WIDTH)
    d_score = d_mixed @ value.transpose(0, 2, 1)
    d_score -= (d_score * weight) @ np.ones((WINDOW, 1), np.float32)
    d_score *= weight
    d_query, d_both = d_score @ key, np.empty((*read.shape, 2 * WIDTH), np.float32)
    d_query *= SCALE
    d_both[:, :, :WIDTH] = d_score.transpose(0, 2, 1) @ query
    d_both[:, :, WIDTH:] = weight.transpose(0, 2, 1) @ d_mixed
    d_x = d_both @ np.hstack([model["key"], model["value"]]).T
    d_mixed += d_query @ model["query"].T
    d_x[:, HALF:] += d_mixed
    found["query"] = x[:, HALF:].reshape(-1, WIDTH).T @ d_query.reshape(-1, WIDTH)
    found["key"], found["value"] = np.hsplit(x.reshape(-1, WIDTH).T @ d_both.reshape(-1, 2 * WIDTH), 2)
    found["place"] = d_x.sum(0)
    # Places outside a text have no slope, so it does not matter that they count as an end here.
    found["embed"] = np.zeros_like(model["embed"])
    at = (read % len(found["embed"]))[:, :, None] * WIDTH + np.arange(WIDTH)
    np.add.at(found["embed"].reshape(-1), at.ravel(), d_x.ravel())
    return found


class Learner:
    """Improves a copy of a model step by step (Adam)."""

    def __init__(self, model: dict[str, np.ndarray]):
        self.numbers = packed(model)
        self.model = unpacked(self.numbers)  # shares its memory with `numbers`
        self.first, self.second = np.zeros_like(self.numbers), np.zeros_like(self.numbers)
        self.steps = 0

    def step(self, read: np.ndarray, target: np.ndarray, rate: float) -> None:
        self.steps += 1
        found = slopes(self.model, read, target)
        slope = packed({k: found[k] for k in self.model})
        # Both sums lack their factors, 0.1 and 0.01, which are made up for below.
        self.first *= 0.9
        self.first += slope
        self.second *= 0.99
        self.second += np.square(slope, out=slope)
        rate *= 0.1 / (1 - 0.9**self.steps)
        spread = np.sqrt(self.second, out=slope)
        spread *= (0.01 / (1 - 0.99**self.steps)) ** 0.5 / rate
        spread += 1e-8 / rate
        self.numbers -= np.divide(self.first, spread, out=spread)


def fit(read: np.ndarray, target: np.ndarray, steps: int = 1000) -> dict[str, np.ndarray]:
    """Train a new model on random windows, from how often each id occurs in them."""
    random = np.random.default_rng(31)
    model = start(random)
    often = (np.bincount(target[target >= 0], minlength=GROUP * GROUP) + 0.1).reshape(GROUP, GROUP)
    total = often.sum(1, keepdims=True)
    model["group"][-1], model["member"][:, -1] = np.log(total[:, 0] / total.sum()), np.log(often / total)
    learner = Learner(model)
    for step in range(1, steps + 1 if len(read) else 1):
        some = random.integers(len(read), size=BATCH)
        learner.step(read[some], target[some], 0.01 * min(step / 50, 1) * (1 - 0.95 * step / steps))
    return learner.model


def packed(model: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([v.ravel() for v in model.values()])


def unpacked(numbers: np.ndarray) -> dict[str, np.ndarray]:
    shapes = {k: v.shape for k, v in start(np.random.default_rng(31)).items()}
    parts = np.split(numbers.astype(np.float32, copy=False), np.cumsum([np.prod(s) for s in shapes.values()])[:-1])
    return {k: part.reshape(s) for (k, s), part in zip(shapes.items(), parts, strict=True)}


def id_scores(model: dict[str, np.ndarray], ids: np.ndarray, begins: np.ndarray, batch: int = 256) -> np.ndarray:
    """Natural log-probability of each id."""
    read, target = windows(ids, begins)
    found = [forward(model, read[i : i + batch], target[i : i + batch])[0] for i in range(0, len(read), batch)]
    return np.concatenate(found)[target >= 0]


def _keep_memory() -> None:
    """Let the process reuse the memory of each step.

    The C library returns large arrays to the system, which costs more than the work on them,
    until one as large as this has been freed.
    """
    np.empty(31 << 20, np.uint8)


def _fitted(ranks: bytes):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _keep_memory()
        reader = SubwordReader(ranks)
        found = [windows(*reader.read(split(part.column("text")))) for batch in batches for part in slices(batch)]
        if found:
            model = fit(*(np.concatenate(x) for x in zip(*found, strict=True)))
            yield _as_row(1, model)

    return rows


def _refined(ranks: bytes, model: dict[str, np.ndarray]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _keep_memory()
        reader, learner, random, seen = SubwordReader(ranks), Learner(model), np.random.default_rng(41), 0
        for batch in batches:
            for part in slices(batch):
                read, target = windows(*reader.read(split(part.column("text"))))
                order = random.permutation(len(read))
                for i in range(0, len(read), BATCH):
                    learner.step(read[order[i : i + BATCH]], target[order[i : i + BATCH]], RATE)
                seen += len(read)
        if seen:
            yield _as_row(seen, learner.model)

    return rows


def _as_row(seen: int, model: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([packed(model)], pa.list_(pa.float32()))], ["seen", "numbers"])


def train(docs: DataFrame, learn: Column, ranks: bytes, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Fit on the `sample` training documents with the lowest hashed ids, then refine on all."""
    taught, schema = docs.where(learn), "seen long, numbers array<float>"
    ids = taught.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(37)), "doc_id").limit(sample)
    first = texts(docs).join(F.broadcast(ids), "doc_id", "left_semi").repartition(1).sortWithinPartitions("doc_id", "text")
    fitted = first.mapInArrow(_fitted(ranks), schema).collect()
    if not fitted:
        return start(np.random.default_rng(31))
    model = unpacked(np.array(fitted[0].numbers))
    learned = texts(taught).mapInArrow(_refined(ranks, model), schema).select("seen", F.posexplode("numbers").alias("place", "number"))
    mean = F.sum(F.col("seen") * F.col("number")) / F.sum("seen")
    numbers = learned.groupBy("place").agg(mean.alias("mean")).toArrow().sort_by("place").column("mean").to_numpy()
    return unpacked(numbers) if len(numbers) else model


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, size=8 << 20):
            word, times = np.unique(split(part.column("text")).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(times)], ["word", "n"])


def scores(docs: DataFrame, learn: Column, ranks: bytes) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score."""
    taught = docs.where(learn)
    model = train(docs, learn, ranks)
    counts = store(texts(taught).mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    words, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    ends = taught.count()
    total, distinct = total + ends, words + (ends > 0)
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON).toArrow().sort_by("word")
    common_words, common_counts = common.column("word").to_numpy(), common.column("n").to_numpy()
    log = lambda n: np.log10((n + 1) / (total + distinct + 1))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _keep_memory()
        reader = SubwordReader(ranks)
        for batch in batches:
            for part in slices(batch):
                read = split(part.column("text"))
                hashes, size = read.hashes.view(np.int64), np.diff(read.first)
                text = np.repeat(np.arange(part.num_rows), size)
                at = np.searchsorted(common_words, hashes).clip(0, max(len(common_words) - 1, 0))
                known = common_words[at] == hashes if len(common_words) else np.zeros(len(hashes), bool)
                count = np.where(known, common_counts[at], 0) if len(common_words) else np.zeros(len(hashes))
                base = np.bincount(text[known], log(count[known]), minlength=part.num_rows) + log(ends)
                ids, begins = reader.read(read)
                score = np.add.reduceat(id_scores(model, ids, begins), begins[:-1]) / np.log(10)
                rare = np.cumsum([0, *np.bincount(text[~known], minlength=part.num_rows)])
                columns = {
                    "doc_id": part.column("doc_id"),
                    "text_hash": pa.array([xxhash.xxh3_64_intdigest(t.as_buffer()) >> 1 for t in part.column("text")], pa.int64()),
                    "n_tokens": pa.array(size + 1),
                    "n_known": pa.array(np.bincount(text[known], minlength=part.num_rows) + int(ends > 0)),
                    "base_score": pa.array(base),
                    "score": pa.array(score),
                    "rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(hashes[~known])),
                }
                yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    schema = "doc_id long, text_hash long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    scored = store(texts(docs).mapInArrow(rows, schema), "scored")
    key = ["doc_id", "text_hash"]
    tail = scored.dropDuplicates(key).select(*key, F.explode("rare").alias("word"))
    tail = tail.join(counts, "word", "left")
    chance = (F.coalesce("n", F.lit(0)) + 1) / F.lit(float(total + distinct + 1))
    tail = tail.groupBy(*key).agg(
        F.count("n").alias("more"),
        F.sum(F.log10(chance)).alias("rest"),
    )
    return scored.join(tail, key, "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        "score",
    )
