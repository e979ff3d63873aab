"""Toxicity scores from class-conditional Kneser-Ney models.

Toxic and ordinary words each get a model of their letters: a word's chance is
the product, letter by letter, of the letter's chance after the word's beginning
so far.  Counts are discounted, and what the discount frees goes to the letters
by their shared backoff counts: in how many different words of either class they
follow that beginning.  A rare expression thus takes its chances from the family
of words it begins like.

A text's score compares its two log-likelihoods per word and turns the
difference into a probability with a logistic curve, fitted on labelled
documents that the models have not seen.  Words that toxic texts favour only a
little, as chance makes many of them do, count as neutral; else a long text's
everyday words would drown its few telling ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_table

#: Letters of scripts written without spaces: Thai and Lao, Burmese, Khmer, kana and Han.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{UNSPACED}]+|[^\W\d_{UNSPACED}]+")
END = "$"
DISCOUNT = 0.75
#: Letters of a word at most; longer runs of letters are several words. In unspaced scripts a word starts at every letter.
LONGEST, UNSPACED_WORD = 24, 4
#: Toxic texts a beginning must occur in, and the log-likelihood difference from which a word counts.
LEAST_TEXTS, TELLING = 3, 2.0
#: Labelled documents used at most, drawn by hash.
MAX_LABELLED = 1_000_000
#: Of the labelled documents, one in five fits the curve instead of the models.
CURVE_SHARE = 5


def words_of(text: str | None) -> list[str]:
    """A text's words in lower case; between them they hold every letter."""
    out = []
    for word in WORD.findall(text.lower()) if text else ():
        if word[0] >= "\u0e00" and re.match(f"[{UNSPACED}]", word):
            out += [word[i:i + UNSPACED_WORD] for i in range(len(word))]
        elif len(word) > LONGEST:
            out += [word[i:i + LONGEST] for i in range(0, len(word), LONGEST)]
        else:
            out.append(word)
    return out


@dataclass
class ToxicityModel:
    """Beginnings of telling words, and the logistic curve over a text's mean.

    ``values`` maps a beginning to the toxic minus the ordinary log-likelihood of the
    words that have no longer known beginning.  It holds the beginnings of telling
    words and all known ones that continue them; words without any count as neutral.
    """

    values: dict[str, float]
    slope: float = 1.0
    shift: float = 0.0

    def __post_init__(self):
        self.seen: dict[str, float] = {}

    def value(self, word: str) -> float:
        """Toxic minus ordinary log-likelihood of a telling word, 0 for any other."""
        whole, found = word + END, 0.0
        for n in range(1, len(whole) + 1):
            found = self.values.get(whole[:n], found)
        return found if found > TELLING else 0.0

    def difference(self, text: str | None) -> float:
        """Toxic minus ordinary log-likelihood of a text's telling words, per word of the text."""
        words = words_of(text)
        if not words:
            return 0.0
        if len(self.seen) > 500_000:
            self.seen = {}
        self.seen.update((word, self.value(word)) for word in set(words).difference(self.seen))
        return math.fsum(map(self.seen.__getitem__, words)) / len(words)

    def score(self, text: str | None) -> float:
        z = self.slope * self.difference(text) + self.shift
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))


def word_counts(labelled: DataFrame) -> DataFrame:
    """In how many toxic and ordinary texts each word occurs, over all rows of (text, toxic)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[int(toxic)].update(set(words_of(text)))
            for toxic in (0, 1):
                n = pd.Series(counts[toxic], dtype="int64")
                yield pd.DataFrame({"word": n.index.astype(str), "toxic": n * toxic, "ordinary": n * (1 - toxic)})

    return (labelled.select("text", "toxic").mapInPandas(count, "word string, toxic long, ordinary long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def beginnings(words: DataFrame) -> DataFrame:
    """Each word under each of its beginnings (start), the empty one and the whole with its end mark included."""
    whole = F.concat("word", F.lit(END))
    return (words.select(whole.alias("whole"), "toxic", "ordinary")
            .select(F.explode(F.sequence(F.lit(0), F.length("whole"))).alias("n"), "whole", "toxic", "ordinary")
            .select(F.expr("left(whole, n)").alias("start"), F.expr("left(whole, n - 1)").alias("parent"), "n", "toxic",
                    "ordinary"))


def fit_beginnings(words: DataFrame) -> dict[str, float]:
    """The values of a :class:`ToxicityModel` from word counts (word, toxic, ordinary).

    A beginning is known if at least ``LEAST_TEXTS`` toxic texts have words with it, and then so are its
    own beginnings.  Each adds the Kneser-Ney difference of its last letter; where a word goes on in a
    way that toxic texts don't show, what the discount frees is added.  The labelled texts
    are a bounded sample, and so are the known beginnings, which all tasks and the driver get.
    """
    words = reliable_checkpoint(words)
    known = reliable_checkpoint(beginnings(words.where("toxic > 0")).groupBy("start").agg(F.sum("toxic").alias("toxic"))
                                .where(F.col("toxic") >= LEAST_TEXTS).select("start"))
    # What follows known beginnings: few different ones, which each task adds up before they are shuffled.
    counts = reliable_checkpoint(
        beginnings(words).where("n > 0").join(F.broadcast(known.withColumnRenamed("start", "parent")), "parent")
        .groupBy("start", "parent").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"),
                                        F.count("*").alias("words")))
    after = counts.groupBy("parent").agg(
        F.count_if(F.col("toxic") > 0).alias("toxic_kinds"), F.count_if(F.col("ordinary") > 0).alias("ordinary_kinds"),
        F.sum("toxic").alias("toxic_all"), F.sum("ordinary").alias("ordinary_all"), F.sum("words").alias("words_after"))

    def chance(kind: str) -> Column:
        freed = F.when(F.col(f"{kind}_all") > 0, DISCOUNT * F.col(f"{kind}_kinds") / F.col(f"{kind}_all")).otherwise(1)
        own = F.when(F.col(f"{kind}_all") > 0, F.greatest(F.col(kind) - DISCOUNT, F.lit(0)) / F.col(f"{kind}_all"))
        return F.coalesce(own, F.lit(0)) + freed * F.col("words") / F.col("words_after")

    steps = counts.join(F.broadcast(known), "start").join(after, "parent").select(
        "start", (F.log(chance("toxic")) - F.log(chance("ordinary"))).alias("step"))
    off = after.select(F.col("parent").alias("start"), F.log(DISCOUNT * F.col("toxic_kinds") / F.col("toxic_all")).alias("off"))
    rows = {r["start"]: (r["step"], r["off"] or 0.0) for r in steps.join(off, "start", "left").toLocalIterator()}

    sums, values = {"": 0.0}, {}
    for start in sorted(rows, key=len):  # a beginning comes after its own beginnings
        step, off = rows[start]
        sums[start] = sums[start[:-1]] + step
        if sums[start] + off > TELLING or start[:-1] in values:
            values[start] = sums[start] + off
    return values


def fit_curve(bins: list[tuple[float, int, int]], ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and shift of a logistic curve through (difference, toxic, ordinary) counts, by Newton's method."""
    x, toxic, ordinary = (np.array(c, dtype=float) for c in zip(*bins)) if bins else (np.zeros(0),) * 3
    scale = max(float(x.std()), 1e-6) if len(x) else 1.0
    design, theta = np.stack([x / scale, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -500, 500)))
        gradient = design.T @ (toxic - (toxic + ordinary) * p) - ridge * theta
        curvature = (design * ((toxic + ordinary) * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        theta = theta + step * min(1.0, 5 / max(float(np.abs(step).max()), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return float(theta[0] / scale), float(theta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic 0 or 1) marks, to score the texts of ``docs``.

    Rows with a NULL doc_id or label are ignored, and of labels that repeat a
    doc_id the higher one counts.  At most ``MAX_LABELLED`` labels are used, drawn
    by hash; their documents are read where they lie, so no text is shuffled.
    Without labels of both classes every text gets the share of toxic labels.
    """
    labels = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    labels = reliable_checkpoint(labels)
    share = min(1.0, MAX_LABELLED * 0.99 / max(labels.count(), 1))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    for_curve = F.pmod(F.xxhash64(F.lit("curve"), "doc_id"), F.lit(CURVE_SHARE)) == 0
    model = ToxicityModel(fit_beginnings(word_counts(labelled.where(~for_curve))))
    bins = (labelled.where(for_curve).select("toxic", F.round(differences(model)("text"), 4).alias("x"))
            .groupBy("x").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect())
    model.slope, model.shift = fit_curve([(r["x"], r["toxic"], r["n"] - r["toxic"]) for r in bins])
    return model


def differences(model: ToxicityModel):
    """A column function: a text's log-likelihood difference per word."""
    return _column(model, "difference")


def scores(model: ToxicityModel):
    """A column function: a text's chance of being toxic; NULL counts as empty."""
    return _column(model, "score")


def _column(model: ToxicityModel, method: str):
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rate = getattr(shared.value, method)
        for batch in texts:
            yield pd.Series([rate(t) for t in batch], dtype="float64")

    return compute


def document_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score of every document; a quarter of the doc_ids never teaches the models."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), scores(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return docs.where(scores(fit_toxicity(docs, labels))("text") < threshold)
