"""Language identification by words first, then by ever shorter character n-grams.

The model holds the relative frequency of every word seen in each language, and
of the character n-grams inside all words seen. A known word is scored by its
log frequency per language. An unseen word falls back to its n-grams of the
longest length of which the model knows any, down to single characters. A
text's score per language is the mean over its words, so long texts are judged
as a whole and cost no more memory than their distinct words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storeledger.llm.common import bound_batches, fold_of, release_memory
from storeledger.settings import ensure_checkpoint_dir
from storeledger.sources.raw import read_raw

UNDETERMINED = "und"
# Rows of labelled text the model is fitted on, and what every language has of them at least, if there are as many.
TRAINING_ROWS = 20_000
LANGUAGE_ROWS = 1_000
LONGEST_GRAM = 4
# Log10 frequency given to a word or n-gram that a language never showed.
UNSEEN_LOG = -7.0

_WORD = re.compile(r"[^\W\d_]+")
_CACHED_WORDS = 200_000
_WORDS_PER_CALL = 10_000
# Texts whose new words are scored together: so many, or fewer from so many characters on.
_TEXTS_PER_CALL, _CHARACTERS_PER_CALL = 100, 1_000_000
_SAMPLE_SLOTS = 1 << 30


def _hashes(items: list[str]) -> np.ndarray:
    return np.array([xxh64_intdigest(i.encode("utf-8", "surrogatepass")) for i in items], dtype=np.uint64)


@dataclass
class Frequencies:
    """Log10 relative frequencies of words or n-grams: a row of ``scores`` each, a column per language.

    The items are kept as sorted 64-bit hashes, so that each worker has room
    for all words of the training rows.
    """

    hashes: np.ndarray
    scores: np.ndarray

    def find(self, items: list[str]) -> np.ndarray:
        """Row of each item; -1 for one that is not known."""
        asked = _hashes(items)
        rows = self.hashes.searchsorted(asked)
        return np.where(self.hashes.take(rows, mode="clip") == asked, rows, -1)


@dataclass
class LanguageModel:
    """Log10 relative frequencies per language, by word and by character n-gram."""

    languages: list[str]
    words: Frequencies
    grams: Frequencies

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row of scores per language for each word with a letter."""
        scores = np.full((len(words), len(self.languages)), UNSEEN_LOG, dtype=np.float32)
        rows = self.words.find(words)
        scores[rows >= 0] = self.words.scores[rows[rows >= 0]]
        left = np.flatnonzero(rows < 0)
        for n in range(LONGEST_GRAM, 0, -1):
            if not len(left):
                break
            padded = [f" {words[i]} " for i in left]
            rows = self.grams.find([p[i : i + n] for p in padded for i in range(len(p) - n + 1)])
            word = np.repeat(np.arange(len(left)), [len(p) - n + 1 for p in padded])[rows >= 0]
            rows = rows[rows >= 0]
            found, first, times = np.unique(word, return_index=True, return_counts=True)
            total = np.zeros((len(found), len(self.languages)), dtype=np.float32)
            for k in range(times.max(initial=0)):  # one after the other, so that a word's sum depends on nothing else
                more = np.flatnonzero(times > k)
                total[more] += self.grams.scores[rows[first[more] + k]]
            scores[left[found]] = total / times[:, None]
            left = np.delete(left, found)
        return scores


class WordMemory(dict):
    """Row of ``scores`` for each word met; the last column counts words with a letter."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.scores = np.zeros((_CACHED_WORDS, len(model.languages) + 1), dtype=np.float32)

    def learn(self, words: Iterable[str]) -> None:
        """Score the new ones of ``words`` together; forgets all words before the memory overflows."""
        words = dict.fromkeys(words)
        new = [w for w in words if w not in self]
        if len(self) + len(new) > _CACHED_WORDS:
            self.clear()
            self.scores[:] = 0
            new = list(words)[:_CACHED_WORDS]
        for at in range(0, len(new), _WORDS_PER_CALL):
            some = new[at : at + _WORDS_PER_CALL]
            rows = np.arange(len(self), len(self) + len(some))
            self.update(zip(some, rows.tolist()))
            letters = np.array([w.isalpha() or any(map(str.isalpha, w)) for w in some])
            self.scores[rows[letters], :-1] = self.model.word_scores([w for w, has in zip(some, letters) if has])
            self.scores[rows[letters], -1] = 1

    def total(self, words: list[str]) -> np.ndarray:
        """Summed scores and number of the words."""
        if len(words) > _CACHED_WORDS // 2:
            half = len(words) // 2
            return self.total(words[:half]) + self.total(words[half:])
        rows = np.fromiter(map(self.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        if rows.min(initial=0) < 0:
            self.learn(words)
            rows = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        return self.scores[rows].sum(axis=0, dtype=np.float64)


def training_rows(labelled: DataFrame, key: str) -> DataFrame:
    """About ``TRAINING_ROWS`` rows chosen by a hash of ``key``, and more of languages that would have too few."""
    found = labelled.where("lang IS NOT NULL").groupBy("lang").count().collect()
    total = sum(r["count"] for r in found)
    if total <= TRAINING_ROWS:
        return labelled
    kept = []
    for r in found:
        share = min(1.0, max(TRAINING_ROWS / total, LANGUAGE_ROWS / r["count"]))
        kept += [F.lit(r["lang"]), F.lit(int(_SAMPLE_SLOTS * share))]
    return labelled.where(F.pmod(F.xxhash64(key), F.lit(_SAMPLE_SLOTS)) < F.create_map(*kept)[F.col("lang")])


def _counts(rows: DataFrame, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The items of (item, lang, n), and their counts with a column per language."""
    found = rows.select("item", "lang", "n").toArrow()
    items = pa.chunked_array(found["item"].chunks, pa.string()).combine_chunks().dictionary_encode()
    place = {lang: i for i, lang in enumerate(languages)}
    counts = np.zeros((len(items.dictionary), len(languages)))
    counts[items.indices.to_numpy(), [place[lang] for lang in found["lang"].to_pylist()]] = found["n"].to_numpy()
    return items.dictionary.to_pylist(), counts


def _frequencies(items: list[str], counts: np.ndarray, totals: np.ndarray) -> Frequencies:
    with np.errstate(divide="ignore"):
        scores = np.where(counts > 0, np.log10(counts / np.maximum(totals, 1)), UNSEEN_LOG)
    hashes = _hashes(items)
    order = np.argsort(hashes)
    return Frequencies(hashes[order], scores[order].astype(np.float32))


def fit_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Fit on rows of (text, lang); None when no row has both a word and a language.

    The model knows all words of the rows and their n-grams, so their number
    bounds its size (see ``training_rows``).
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    words = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select(
        "lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}]+)"), F.lit(1))).alias("item")
    )
    words = words.groupBy("item", "lang").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = {r["lang"]: r["n"] for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return None
    languages = sorted(totals)
    known = _counts(words, languages)

    padded = F.concat(F.lit(" "), "item", F.lit(" "))
    cut = F.flatten(F.transform(F.sequence(F.lit(1), F.length(padded)), lambda at: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_GRAM), F.length(padded) - at + 1)), lambda n: F.substring(padded, at, n)
    )))
    grams = words.select("lang", "n", F.explode(cut).alias("item")).groupBy("item", "lang").agg(F.sum("n").alias("n"))
    grams, counts = _counts(grams, languages)
    lengths = np.array([len(g) for g in grams])
    of_length = np.zeros((LONGEST_GRAM + 1, len(languages)))
    np.add.at(of_length, lengths, counts)
    # A blank alone, the edge of every word, tells nothing.
    telling = np.array([g != " " for g in grams])
    by_gram = _frequencies([g for g in grams if g != " "], counts[telling], of_length[lengths[telling]])
    return LanguageModel(languages, _frequencies(*known, np.array([totals[lang] for lang in languages])), by_gram)


def _language(words: list[str], memory: WordMemory) -> tuple[str, float]:
    *total, letters = memory.total(words)
    if not letters:
        return UNDETERMINED, 0.0
    mean = np.array(total) / letters
    best = int(np.argmax(mean))
    return memory.model.languages[best], float(1 / np.sum(10 ** (mean - mean[best])))


def detect(texts: Iterable[str | None], memory: WordMemory) -> Iterator[tuple[str, float]]:
    """(language, score) of each text; the score is the languages' softmax at the mean word score."""
    waiting, size = [], 0
    for text in texts:
        waiting.append(_WORD.findall((text or "").lower()))
        size += len(text or "")
        if len(waiting) == _TEXTS_PER_CALL or size >= _CHARACTERS_PER_CALL:
            memory.learn(chain.from_iterable(waiting))
            yield from (_language(words, memory) for words in waiting)
            waiting, size = [], 0
    memory.learn(chain.from_iterable(waiting))
    yield from (_language(words, memory) for words in waiting)


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, replacing columns of those names.

    A NULL text, or one without a letter, is ``und`` with score 0, as is every
    text when there is no model. Equal texts get equal answers; ties between
    languages go to the first in alphabetical order.
    """

    bound_batches(docs.sparkSession)
    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        release_memory()
        memory = WordMemory(model) if model else None
        for texts in batches:
            found = list(detect(texts, memory)) if memory is not None else [(UNDETERMINED, 0.0)] * len(texts)
            yield pd.DataFrame(found, columns=["lang", "score"])

    found = docs.withColumn("lang_pred", predict(F.col("text")))
    return found.withColumn("lang_score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from a model of three of four folds of the documents."""
    docs = read_raw(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold_of("doc_id", 4) == 2
    labelled = docs.where(~held_out & F.col("lang").isNotNull())
    model = fit_language_model(training_rows(labelled, "doc_id"))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
