"""Language identification: the family first, then the languages within it.

Texts become frequencies of hashed letter trigrams.  One linear support
vector machine per pair of families, and per pair of languages of one family,
votes on each text; close relatives are thus told apart by machines that have
seen nothing but the two of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from anchorline.llm.common import text_blocks

# Families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNKNOWN = "und"

BUCKETS = 4096
_LETTERS = np.array([c if c > 127 or chr(c).isalpha() else 32 for c in range(256)], np.uint32)


def trigrams(texts: pa.Array):
    """Per block of texts: its first text, each trigram's bucket and text, and the number of texts."""
    for first, data, bounds in text_blocks(pc.utf8_lower(texts)):
        text = _LETTERS[data]
        codes = (text[:-2] * np.uint32(0x9E3779B1) + text[1:-1] * np.uint32(0x85EBCA6B) + text[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
        # Trigrams around a letter, all within one text.
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        good = (text[1:-1] != 32) & (owner[:-2] == owner[2:]) if len(text) > 2 else np.zeros(0, bool)
        yield first, codes[good] if len(good) else np.zeros(0, np.uint32), owner[:-2][good] if len(good) else np.zeros(0, int), len(bounds) - 1


def _frequencies(texts: pa.Array) -> pa.Array:
    rows = []
    for _, codes, owner, n in trigrams(texts):
        for mine in np.split(codes, np.searchsorted(owner, np.arange(1, n))):
            counts = np.bincount(mine, minlength=BUCKETS)
            rows.append((counts / max(1, counts.sum())).astype(np.float32))
    return pa.array(rows, pa.list_(pa.float32()))


def fit_svm(rows: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept of a linear support vector machine (squared hinge loss, labels -1 and 1).

    Features are scaled to unit deviation and the loss is minimised by
    accelerated gradient steps.
    """
    scale = rows.std(0)
    scale[scale == 0] = np.inf
    x = np.hstack([(rows - rows.mean(0)) / scale, np.ones((len(rows), 1))]).astype(np.float32)
    labels = labels.astype(np.float32)
    share = np.where(labels > 0, 1 / max(1, (labels > 0).sum()), 1 / max(1, (labels < 0).sum())).astype(np.float32) / 2
    direction = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        direction = x.T @ (share * (x @ direction))
        curvature = float(np.linalg.norm(direction))
        direction /= curvature
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        slack = np.maximum(0, 1 - labels * (x @ ahead))
        moved = ahead - (ridge * ahead - 2 * (x.T @ (share * labels * slack))) / (2.2 * curvature + ridge)
        w, ahead = moved, moved + k / (k + 3) * (moved - w)
    weights = w[:-1] / scale
    return weights, float(w[-1] - weights @ rows.mean(0))


@dataclass(frozen=True)
class Duel:
    """A linear classifier between two classes; positive margins speak for ``first``."""

    first: str
    second: str
    weights: np.ndarray
    intercept: float


def _vote(classes: list[str], duels: list[Duel], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winning class of each text and a confidence from 0 to 1; ties go to the larger sum of margins."""
    votes = np.zeros((margins.shape[0], len(classes)))
    worst = np.full((margins.shape[0], len(classes)), np.inf)
    for k, duel in enumerate(duels):
        for name, margin in ((duel.first, margins[:, k]), (duel.second, -margins[:, k])):
            c = classes.index(name)
            votes[:, c] += (margin > 0) + np.tanh(margin) / (4 * len(classes))
            worst[:, c] = np.minimum(worst[:, c], margin)
    best = votes.argmax(1)
    return best, 1 / (1 + np.exp(-2 * np.clip(worst[np.arange(len(best)), best], -20, 20)))


@dataclass(frozen=True)
class LanguageModel:
    families: dict[str, list[str]]
    duels: dict[str | None, list[Duel]]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and confidence of each text; ``und`` and 0 for texts without a letter."""
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if not self.families:
            return names.tolist(), scores
        order = [d for duels in self.duels.values() for d in duels]
        for first, codes, owner, n in trigrams(texts):
            total = np.maximum(1, np.bincount(owner, minlength=n))
            margins = np.zeros((n, len(order)))
            for k, duel in enumerate(order):
                margins[:, k] = np.bincount(owner, duel.weights[codes], n) / total + duel.intercept
            at, part = 0, {}
            for group, duels in self.duels.items():
                classes = list(self.families) if group is None else self.families[group]
                part[group] = _vote(classes, duels, margins[:, at : at + len(duels)])
                at += len(duels)
            family, sure = part[None]
            for f, (name, languages) in enumerate(self.families.items()):
                mine = family == f
                names[first : first + n][mine] = np.array(languages, object)[part[name][0][mine]]
                scores[first : first + n][mine] = (sure * part[name][1])[mine]
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        return np.where(lettered, names, UNKNOWN).tolist(), np.where(lettered, scores, 0.0)


def train(labelled: DataFrame, max_rows: int = 4_000, max_iter: int = 40, seed: int = 5) -> LanguageModel:
    """Fits the machines on at most ``max_rows`` rows of ``labelled`` (``text``, ``lang``), as many of each language.

    Rows without a language or text are skipped.  No usable rows give a model
    that answers ``und``; a single language is always predicted.
    """
    usable = labelled.where("lang is not null and text is not null").select("lang", "text")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / float(1 << 53)
    sizes = {r[0]: r[1:] for r in usable.groupBy("lang").agg(F.count("*"), F.min(draw)).collect()}
    languages = sorted(sizes)
    families: dict[str, list[str]] = {}
    for lang in languages:
        families.setdefault(FAMILY.get(lang.lower(), lang), []).append(lang)
    if not languages:
        return LanguageModel({}, {})
    quota = max(1, max_rows // len(languages))
    # About four times the wanted rows of each language pass, however many it has, and its first text always does.
    odds = F.create_map(*[F.lit(x) for lang, (n, least) in sizes.items() for x in (lang, max(4.0 * quota / n, least))])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    drawn = usable.withColumn("draw", draw).where(F.col("draw") <= F.element_at(odds, F.col("lang")))
    sample = drawn.withColumn("place", place).where(F.col("place") <= quota)
    vectors = F.arrow_udf(_frequencies, ArrayType(FloatType()))("text")
    pairs = [(None, a, b, families[a], families[b]) for a, b in combinations(families, 2)]
    pairs += [(f, a, b, [a], [b]) for f, members in families.items() for a, b in combinations(members, 2)]
    duels: dict[str | None, list[Duel]] = {group: [] for group in (None, *families)}
    if not pairs:
        return LanguageModel(families, duels)
    sides = [
        F.when(F.col("lang").isin(one), F.struct(F.lit(k).alias("duel"), F.lit(1).alias("label"))).when(
            F.col("lang").isin(other), F.struct(F.lit(k).alias("duel"), F.lit(-1).alias("label"))
        )
        for k, (_, _, _, one, other) in enumerate(pairs)
    ]

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        weights, intercept = fit_svm(np.stack(rows["frequencies"]), rows["label"].to_numpy())
        return pd.DataFrame({"duel": rows["duel"].iloc[:1], "weights": [weights], "intercept": [intercept]})

    fitted = (
        sample.select("lang", vectors.alias("frequencies"))
        .select("frequencies", F.inline(F.array_compact(F.array(*sides))))
        .groupBy("duel")
        .applyInPandas(fit, "duel int, weights array<double>, intercept double")
    )
    for r in sorted(fitted.collect()):
        group, one, other, _, _ = pairs[r["duel"]]
        duels[group].append(Duel(one, other, np.array(r["weights"]), r["intercept"]))
    return LanguageModel(families, duels)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` from the column ``text``, replacing columns of these names."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def answer(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    told = F.arrow_udf(answer, "lang string, score double")("text")
    return documents.withColumn("lang_pred", told).withColumns(
        {"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang")}
    )
