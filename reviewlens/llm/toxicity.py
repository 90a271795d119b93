"""Toxicity scores by weak supervision.

Many cheap voters look at a document: a general word list, text patterns, and lexicons of word
stems that go with toxic rows among the labelled ones. A generative model of the votes over all
documents estimates how accurate each voter is and which voters repeat each other, and turns
votes into posterior labels. A linear classifier on word stems is trained on those labels and
scores every text. Language, source and ids play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from reviewlens.llm.text_hash import Words, alphanumeric_word_bytes, hash_words, mix, text_blocks
from reviewlens.session import map_batches

#: Labelled rows from which stems are learned and on which the classifier is trained, at most.
LEARN_ROWS = 20_000
#: Bytes of a word's beginning that form a stem; 0 stands for whole words.
STEMS = (4, 5, 6, 7, 8, 10, 0)
#: A stem enters a lexicon if this share of its documents is toxic and it occurs in this share of
#: the toxic documents, but in three at least.
LEXICON_PRECISION, LEXICON_SUPPORT, LEAST_DOCUMENTS = 0.9, 0.01, 3
#: Stems the classifier weighs, the most telling ones, at most.
FEATURES = 20_000
INSULTS = """
    arsehole asshole bastard bitch clown cretin cunt degenerate disgusting dumbass fool idiot imbecile jerk loser
    moron pathetic pig scum slut stupid trash vermin whore worthless
    abschaum arschloch blödmann depp drecksau dummkopf hure idioten miststück schlampe trottel vollidiot wichser
    abruti connard connasse crétin débile enculé imbécile ordure pute salaud salope
    basura cabrón escoria estúpido gilipollas idiota imbécil inútil pendejo puta zorra
""".split()
_STEP = np.uint64(0x9E3779B97F4A7C15)


def stem_hashes(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each voter's kind of stem: the kind, the words that have it and the stems' hashes."""
    lengths, last = words.ends - words.starts, len(words.data) - 1
    total, data = np.zeros(len(lengths), np.uint64), words.data
    for step in range(max(STEMS)):
        codes = data[np.minimum(words.starts + step, last)]
        codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
        total = total * _STEP + codes + np.uint64(1)
        if step + 1 in STEMS:
            longer = np.flatnonzero(lengths > step + 1)
            yield step + 1, longer, mix(total[longer] + np.uint64(step + 1))
    yield 0, np.arange(len(lengths)), words.hashes


def distinct_stems(words: Words, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``(row, stem)`` pairs and each one's kind; only stems in ``wanted`` (sorted) if given."""
    rows, codes, kinds = [], [], []
    owner = words.rows()
    filter_ = None
    if wanted is not None:
        filter_ = np.zeros(1 << 20, bool)
        filter_[wanted >> np.uint64(44)] = True
    for kind, some, hashes in stem_hashes(words):
        if wanted is not None:
            maybe = np.flatnonzero(filter_[hashes >> np.uint64(44)])
            places = np.minimum(np.searchsorted(wanted, hashes[maybe]), max(len(wanted) - 1, 0))
            maybe = maybe[wanted[places] == hashes[maybe]] if len(wanted) else maybe[:0]
            some, hashes = some[maybe], hashes[maybe]
        rows.append(owner[some])
        codes.append(hashes)
        kinds.append(np.full(len(some), STEMS.index(kind)))
    rows, codes, kinds = np.concatenate(rows), np.concatenate(codes), np.concatenate(kinds)
    order = np.lexsort((codes, rows))
    rows, codes, kinds = rows[order], codes[order], kinds[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (codes[1:] != codes[:-1])
    return rows[new], codes[new], kinds[new]


def is_held_out(doc_id: Column) -> Column:
    """Every fifth document by the CRC-32 of its id is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learning_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of a bounded sample of the labelled rows, drawn by a hash of their ids."""
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    share = min(1.0, 0.95 * LEARN_ROWS / max(usable.count(), 1))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # The sample is bounded, so joining it leaves the documents where they are.
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")


def learn_stems(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Stems that go with toxic rows: sorted hashes, the lexicon of each (its place in STEMS, or -1
    for stems that only the classifier uses), and the share of toxic rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            for low, texts in text_blocks(batch["text"], 16 << 20):
                found, codes, kinds = distinct_stems(hash_words(texts, alphanumeric_word_bytes(), True))
                stems, first, places = np.unique(codes, return_index=True, return_inverse=True)
                bad = np.bincount(places, toxic[low + found], len(stems)).astype(np.int64)
                every = np.bincount(places, minlength=len(stems))
                yield pa.record_batch({"stem": stems.view(np.int64), "kind": kinds[first].astype(np.int32), "toxic": bad, "documents": every})

    total, bad = rows.agg(F.count("*"), F.sum("toxic")).first()
    least = max(LEAST_DOCUMENTS, LEXICON_SUPPORT * (bad or 0))
    counts = (map_batches(rows, count, "stem long, kind int, toxic long, documents long")
              .groupBy("stem").agg(F.first("kind").alias("kind"), F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
              .where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") > 0.5 * F.col("documents")))
              .orderBy(F.desc(F.col("toxic") / (F.col("documents") + 3)), "stem").limit(FEATURES).toPandas())
    lexicon = (counts["toxic"] >= least) & (counts["toxic"] >= LEXICON_PRECISION * counts["documents"])
    stems = counts["stem"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(stems)
    return stems[order], np.where(lexicon, counts["kind"], -1)[order].astype(np.int64), (bad or 0) / max(total, 1)


def cast_votes(words: Words, stems: np.ndarray, lexicons: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's votes as bits (one per lexicon, the word list, two patterns), and its stems."""
    count = len(words.first) - 1
    votes = np.zeros(count, np.int64)
    rows, codes, _ = distinct_stems(words, stems)
    places = np.searchsorted(stems, codes)
    listed = lexicons[places] >= 0
    np.bitwise_or.at(votes, rows[listed], 1 << lexicons[places[listed]])
    insult = np.isin(words.hashes, _insult_hashes())
    np.bitwise_or.at(votes, words.rows()[insult], 1 << len(STEMS))
    capital = (words.data[np.minimum(words.starts, len(words.data) - 1)] - np.uint8(65)) < 26
    second = (words.data[np.minimum(words.starts + 1, len(words.data) - 1)] - np.uint8(65)) < 26
    shouted = np.bincount(words.rows(), capital & second, count) > 0.5 * np.maximum(words.counts(), 1)
    after = words.data[np.minimum(words.ends, len(words.data) - 1)] == ord("!")
    exclaimed = np.bincount(words.rows(), after, count) > 0.1 * np.maximum(words.counts(), 1)
    return votes | (shouted.astype(np.int64) << len(STEMS) + 1) | (exclaimed.astype(np.int64) << len(STEMS) + 2), rows, places


def _insult_hashes() -> np.ndarray:
    return hash_words(next(text_blocks(pa.array([" ".join(INSULTS)])))[1], alphanumeric_word_bytes(), True).hashes


def label_model(votes: np.ndarray, counts: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Posterior probability of toxic for each vote pattern.

    Expectation maximisation over how often each voter fires on toxic and on clean documents.
    Voters that fire together within a class are correlated: each one's evidence is divided by
    the sum of its correlations, so ten copies of one voter count once. ``votes`` has a row per
    pattern and a column per voter, ``counts`` the documents with that pattern.
    """
    belief = np.where(votes[:, :len(STEMS) + 1].any(axis=1), 0.9, 0.1 * prior)
    weights = np.ones(votes.shape[1])
    for turn in range(rounds + 1):
        masses = belief * counts, (1 - belief) * counts
        bad, good = ((mass @ votes + 0.5) / (mass.sum() + 1) for mass in masses)
        if turn == rounds:
            # Correlations are read off once the classes are settled: inside the estimation they
            # would feed on themselves, as unsettled classes make all voters look alike.
            weights = 1 / np.maximum(*(_repetition(votes, mass, rate) for mass, rate in zip(masses, (bad, good), strict=True)))
        evidence = (votes * np.log(bad / good) + (1 - votes) * np.log((1 - bad) / (1 - good))) @ weights
        belief = 1 / (1 + np.exp(-np.clip(evidence + np.log(prior / (1 - prior)), -30, 30)))
    return belief


def _repetition(votes: np.ndarray, mass: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """How many voters each voter amounts to within a class: its correlations, summed."""
    spread = votes - rate
    covariance = (spread * mass[:, None]).T @ spread / max(mass.sum(), 1)
    scale = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
    related = np.clip(covariance / np.outer(scale, scale), 0, 1)
    np.fill_diagonal(related, 1)
    return related.sum(axis=1)


def fit_linear(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, width: int,
               penalty: float = 1e-3, steps: int = 500) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels; row ``rows[i]`` has the binary feature ``features[i]``."""
    weights, bias, speed, lift = np.zeros(width), 0.0, np.zeros(width), 0.0
    frequency = np.sqrt(np.bincount(features, minlength=width) / max(len(labels), 1) + 1e-4)
    for _ in range(steps):
        score = bias + np.bincount(rows, weights[features], len(labels))
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        slope = np.bincount(features, error[rows], width) / len(labels) + penalty * weights * frequency ** 2
        speed = 0.9 * speed - 0.5 * slope / frequency
        lift = 0.9 * lift - 0.5 * error.mean()
        weights, bias = weights + speed, bias + lift
    return weights, bias


def score_documents(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) to the columns of ``docs`` in ``keep``, by default all.

    ``labels`` (``doc_id, toxic``) teaches from its rows that are not held out. Null and empty
    texts get the score of a text without telling stems. Without any toxic label nothing can be
    learned and all scores are 0. A column ``score`` that is there already is replaced.
    """
    keep = [name for name in keep or docs.columns if name != "score"]
    sample = learning_rows(docs, labels)
    stems, lexicons, prior = learn_stems(sample)
    if not prior:
        return docs.select(*keep).withColumn("score", F.lit(0.0))
    table = alphanumeric_word_bytes()
    known = docs.sparkSession.sparkContext.broadcast((stems, lexicons))

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_blocks(batch["text"]):
                patterns, counts = np.unique(cast_votes(hash_words(texts, table, True), *known.value)[0], return_counts=True)
                yield pa.record_batch({"votes": patterns, "documents": counts})

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_blocks(batch["text"]):
                votes, rows, places = cast_votes(hash_words(texts, table, True), *known.value)
                ends = np.searchsorted(rows, np.arange(len(votes) + 1))
                yield pa.record_batch({"votes": votes, "stems": pa.ListArray.from_arrays(ends.astype(np.int32), places.astype(np.int32))})

    # One row per pattern of ten votes, whatever the number of documents.
    tally = (map_batches(docs.select("text"), count_votes, "votes long, documents long")
             .groupBy("votes").agg(F.sum("documents").alias("documents")).toPandas())
    patterns = tally["votes"].to_numpy()
    belief = label_model((patterns[:, None] >> np.arange(len(STEMS) + 3) & 1).astype(float), tally["documents"].to_numpy(float), prior)
    taught = map_batches(sample.select("text"), features, "votes long, stems array<int>").toArrow()
    posterior = dict(zip(patterns.tolist(), belief.tolist(), strict=True))
    goals = np.array([posterior.get(vote, prior) for vote in taught["votes"].to_pylist()])
    lists = taught["stems"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    weights, bias = fit_linear(np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy(), goals, len(stems))
    model = docs.sparkSession.sparkContext.broadcast((stems, weights, bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems, weights, bias = model.value
        for batch in batches:
            for low, texts in text_blocks(batch["text"]):
                rows, codes, _ = distinct_stems(hash_words(texts, table, True), stems)
                total = bias + np.bincount(rows, weights[np.searchsorted(stems, codes)], len(texts))
                kept = batch.slice(low, len(texts)).select(keep)
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], names=[*keep, "score"])

    schema = StructType([*(docs.schema[name] for name in keep), StructField("score", DoubleType())])
    return map_batches(docs.select(*keep, *({"text"} - set(keep))), score, schema)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each of the ``documents``, learned from ``labels``."""
    scored = score_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"), ["doc_id"])
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
