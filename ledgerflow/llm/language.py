"""Language identification with a string kernel.

Two texts are similar when they share character sequences: the kernel counts
the byte n-grams (1 to 4) present in both, over the root of how many each has.
Nyström landmarks stand for the training texts, so one-versus-rest kernel ridge
regression comes down to a product of matrices for each batch of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from ledgerflow.llm.textarrays import ALNUM, LOWER, chunks
from ledgerflow.sources.tables import read_table

UNDETERMINED = "und"
LONGEST_GRAM = 4
FEATURE_BITS = 13
LANDMARKS = 128
RIDGE = 1e-2
#: Labelled documents that a classifier is fitted on, over all languages.
TRAINING_DOCUMENTS = 2000
ROWS = 256  # documents that are scored at once
_LETTERS = "_has_letters"


def _presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row for each text, with a 1 for each hashed n-gram that it holds."""
    data = LOWER[data]
    codes = np.where(ALNUM[data] & ((data < 0x30) | (data > 0x39)), data, 0x20).astype(np.uint32)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    found = np.zeros((len(offsets) - 1, 1 << FEATURE_BITS), np.uint8)
    total = np.zeros(len(codes), np.uint32)
    for n in range(1, LONGEST_GRAM + 1):
        size = len(codes) - n + 1
        if size <= 0:
            break
        total = total[:size] * np.uint32(257) + codes[n - 1 :] + np.uint32(n)
        own = texts[:size] == texts[n - 1 :]
        found[texts[:size][own], ((total * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS))[own]] = 1
    return found


def _scaled(found: np.ndarray) -> np.ndarray:
    """Rows of length 1, so that their products are the kernel."""
    return found.astype(np.float32) / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True, dtype=np.float32), 1))


@dataclass
class Classifier:
    """Landmark texts, and the weight that each gives to each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, found: np.ndarray, labels: list[str]) -> Classifier:
        languages = sorted(set(labels))
        rows = _scaled(found)
        chosen = np.random.default_rng(0).permutation(len(rows))[:LANDMARKS]
        landmarks = rows[chosen]
        values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
        whiten = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
        features = (rows @ landmarks.T) @ whiten
        wanted = np.array(labels)[:, None] == np.array(languages)
        gram = features.T @ features + RIDGE * len(rows) / LANDMARKS * np.eye(features.shape[1])
        weights = whiten @ np.linalg.solve(gram, features.T @ wanted)
        return cls(languages, np.ascontiguousarray(landmarks.T), weights.astype(np.float32))

    def scores(self, found: np.ndarray) -> np.ndarray:
        return _scaled(found) @ self.landmarks @ self.weights


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in chunks(batches, most_rows=ROWS):
        packed = [row.tobytes() for row in np.packbits(_presence(data, offsets), axis=1)]
        yield pa.record_batch([rows.column("lang"), pa.array(packed, pa.binary())], ["lang", "found"])


def _classify(shared):
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, data, offsets in chunks(batches, most_rows=ROWS):
            scores = model.scores(_presence(data, offsets))
            letters = rows.column(_LETTERS).to_numpy(zero_copy_only=False)
            best = np.where(letters, scores.argmax(axis=1), -1)
            score = np.where(letters, np.clip(scores.max(axis=1), 0, 1), 0).astype(np.float64)
            names = [*model.languages, UNDETERMINED]
            yield pa.record_batch(
                [*rows.drop_columns([_LETTERS]).columns, pa.array([names[k] for k in best], pa.string()), pa.array(score)],
                [*rows.drop_columns([_LETTERS]).schema.names, "lang_pred", "score"],
            )

    return classify


def fit_classifier(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Classifier | None:
    """Learn from a sample of ``labelled`` (doc_id, text, lang) with about as many
    documents of each language. None if there is no labelled text."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return None
    each = documents / len(counts)
    shares = F.create_map(*[F.lit(x) for lang, n in counts for x in (lang, min(1.0, each / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.where(draw < shares[F.col("lang")]).limit(2 * documents)
    rows = sample.mapInArrow(_features, "lang string, found binary").collect()
    if not rows:
        return None
    found = np.unpackbits(np.frombuffer(b"".join(x.found for x in rows), np.uint8)).reshape(len(rows), -1)
    return Classifier.fit(found, [x.lang for x in rows])


def identify_language(documents: DataFrame, model: Classifier | None) -> DataFrame:
    """``documents`` with lang_pred and score (0 to 1) added.

    Only the text counts. Null texts and those without a letter are ``und`` with
    a score of 0, and so is every text if there is no model.
    """
    documents = documents.drop("lang_pred", "score")
    if model is None:
        return documents.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = StructType(list(documents.schema)).add("lang_pred", StringType()).add("score", DoubleType())
    rows = documents.withColumn(_LETTERS, F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False)))
    return rows.mapInArrow(_classify(shared), schema)


def held_out(doc_id: str) -> Column:
    """One document in five, told by its id, is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labels."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    documents = documents.withColumn("held_out", held_out("doc_id"))
    model = fit_classifier(documents.where("NOT held_out"))
    found = identify_language(documents.drop("lang"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
