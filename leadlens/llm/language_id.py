"""Language identification by multinomial logistic regression on character n-grams.

Texts become TF-IDF weights of hashed one- to three-character sequences.  The
document frequencies come from every training text; the weights are fitted on
a bounded sample with follow-the-regularised-leader steps and an elastic-net
penalty, which leaves most of them zero.  A temperature fitted on sample rows
kept apart turns the scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.llm.batches import by_text_size

ORDERS = (1, 2, 3)
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
SCALE = 50.0  # brings typical feature values near one
SLICE_CHARS = 1 << 20


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of the text's n-grams, a slice of the text at a time."""
    text = f" {text.lower()} "
    for start in range(0, len(text), SLICE_CHARS):
        part = text[start:start + SLICE_CHARS + max(ORDERS) - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        for order in ORDERS:
            n = min(len(codes) - order + 1, SLICE_CHARS)
            if n > 0:
                mixed = np.full(n, order, np.uint64)
                for i in range(order):
                    mixed = (mixed + codes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
                    mixed ^= mixed >> np.uint64(29)
                yield (mixed >> np.uint64(64 - BUCKET_BITS - 8)).astype(np.int64) & (BUCKETS - 1)


def term_frequencies(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and their shares of all its n-grams."""
    counts = np.zeros(BUCKETS)
    for buckets in ngram_buckets(text):
        counts += np.bincount(buckets, minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found] / counts.sum()


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """For each bucket the number of texts that have it, and the number of texts.

    Each task sends one row per bucket at most, so the driver gets a table of
    fixed size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(BUCKETS, np.int64), 0
        for batch in by_text_size(batches):
            for text in batch.column("text").to_pylist():
                seen = np.zeros(BUCKETS, bool)
                for buckets in ngram_buckets(text):
                    seen[buckets] = True
                found += seen
                n += 1
        yield pa.RecordBatch.from_pydict({"bucket": np.append(np.arange(BUCKETS), -1), "n": np.append(found, n)})

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in rows.collect():
        totals[bucket] = n
    return totals[:-1], int(totals[-1])


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # by bucket and language, with the inverse document frequency multiplied in
    bias: np.ndarray
    temperature: float

    def probabilities(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for buckets in ngram_buckets(text):
            total += self.weights[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        return softmax((total / n + self.bias) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], n_labels: int, epochs: int = 3, alpha: float = 0.5,
             beta: float = 1.0, l1: float = 0.05, l2: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights by bucket and label, and the labels' biases, from (buckets, values, label) rows."""
    lead, squares = np.zeros((BUCKETS + 1, n_labels)), np.zeros((BUCKETS + 1, n_labels))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = lead[at]
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(squares[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            buckets, values, label = rows[k]
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            grown = squares[at] + gradient ** 2
            lead[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / alpha * w
            squares[at] = grown
    fitted = weights(slice(None))
    return fitted[:-1], fitted[-1]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores, from 0.05 to 20, that makes the labels most likely.

    Where every label is found, a smaller divisor is always likelier; the lower
    end keeps the probabilities of such models apart.
    """
    def loss(temperature: float) -> float:
        chosen = softmax(scores / temperature)[np.arange(len(labels)), labels]
        return -np.log(np.maximum(chosen, 1e-300)).mean()

    return min(np.geomspace(0.05, 20, 121).tolist(), key=loss) if len(labels) else 1.0


def fit_language_model(labelled: DataFrame, text_col: str = "text", label_col: str = "lang",
                       max_samples: int = 2000) -> LanguageModel | None:
    """Fit on labelled texts; rows without text or label are left out, and no rows give None.

    Document frequencies cover every text.  The weights and the temperature
    see about ``max_samples`` texts, shared out evenly among the labels so that
    rare ones are learned too, each of them whole.  A hash of the text decides
    which ones and in what order, so the model depends on the rows alone and
    not on how they are partitioned; copies of a text are learned from once.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label")).dropna()
    sizes = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    frequencies, n_texts = document_frequencies(rows.select("text"))
    idf = np.log((1 + n_texts) / (1 + frequencies)) + 1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            found = [term_frequencies(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "label": batch.column("label"), "buckets": pa.array([b.astype("<u2").tobytes() for b, _ in found], pa.binary()),
                "shares": pa.array([s.astype("<f4").tobytes() for _, s in found], pa.binary())})

    share = max_samples / len(languages)
    shares = F.create_map(*(F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, share / n))))
    drawn = F.shiftrightunsigned("key", 11) / F.lit(float(1 << 53)) < F.element_at(shares, F.col("label"))
    sample = (rows.withColumn("key", F.xxhash64("text")).where(drawn).dropDuplicates(["key", "label"])
              .mapInArrow(features, "key long, label string, buckets binary, shares binary"))
    data = []
    for _, label, buckets, shares in sorted(sample.collect()):
        buckets = np.frombuffer(buckets, "<u2").astype(np.int64)
        data.append((buckets, np.frombuffer(shares, "<f4") * idf[buckets] * SCALE, languages.index(label)))
    fitting = [row for k, row in enumerate(data) if k % 5] or data
    weights, bias = fit_ftrl(fitting, len(languages))
    apart = data[::5]
    scores = np.array([values @ weights[buckets] + bias for buckets, values, _ in apart])
    temperature = fit_temperature(scores, np.array([label for *_, label in apart], int))
    return LanguageModel(languages, (weights * idf[:, None] * SCALE).astype(np.float32), bias, temperature)


def identify_language(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                      text_col: str = "text", unknown: str = "und") -> DataFrame:
    """One row per document: ``id``, ``lang`` and ``score``, the probability of that language.

    A text that is null or has no letter is ``unknown`` with score 0, and so is
    every text when there is no model.  Whole texts are read, each row for
    itself; other columns are not.
    """
    rows = docs.select(F.col(id_col).alias("id"),
                       F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            languages, scores = [], []
            for text in batch.column("text").to_pylist():
                chances = None if text is None or model is None else model.probabilities(text)
                best = None if chances is None else int(chances.argmax())
                languages.append(unknown if best is None else model.languages[best])
                scores.append(0.0 if best is None else float(chances[best]))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "lang": pa.array(languages, pa.string()),
                                              "score": pa.array(scores, pa.float64())})

    return rows.mapInArrow(predict, schema)
