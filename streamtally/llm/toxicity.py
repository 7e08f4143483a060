"""Toxicity of whole texts, also where words are disguised.

Writers hide words as ``1d1ot``, ``i d i o t`` or ``idiooot``. This is read as a
noisy channel: every suspicious word becomes a lattice of the letters each of
its characters may stand for, and the Viterbi path under a character language
model restores the likeliest spelling. Where marks or blanks stand between the
letters, the path may also start a new word. A text is then scored by its telling
words, restored ones included: words and beginnings of words that mark toxic
texts among the labelled ones.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.arrow import append_columns, hash_spans, spans, text_bytes
from streamtally.llm.language import CharacterModels, collect_counts, gram_counts, kneser_ney

# What a character of a disguised word may stand for, besides itself.
DISGUISES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
SEPARATORS = ".-_"
FINAL_MARKS = "!*+|.-_"
CHANNEL_COST = 1.0
DROP_COST = 0.7
PREFIXES = (4, 5, 6)
CACHED = 64

_REPEATED = re.compile(r"(.)\1{2,}", re.DOTALL)
_BETWEEN_WORDS = re.compile(rf"[^\w\s{re.escape(SEPARATORS + ''.join(DISGUISES))}]+")


def _table(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_DISGUISE, _SEPARATOR, _BREAK = _table("".join(DISGUISES)), _table(SEPARATORS), _table(" \t\n\x0b\f\r")
_ENDING = _table("".join(set(DISGUISES) - set(FINAL_MARKS)))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _letters(data: np.ndarray) -> np.ndarray:
    return (data >= 97) & (data <= 122) | (data >= 128)


def suspicious_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where lower-cased bytes hold words that may be disguised: starts and ends.

    These are words in which a digit or mark stands next to a letter (marks that
    end sentences only before one), a letter comes three times in a row, or single
    letters alternate with separators; and three or more single letters in a row,
    each a word of its own.
    """
    starts, ends, firsts = spans(~_BREAK[data], bounds)
    if len(data) < 3 or not len(starts):
        return starts[:0], ends[:0]
    letter, padded = _letters(data), np.concatenate([data, np.full(4, 32, np.uint8)])
    is_letter, apart = _letters(padded), _SEPARATOR[padded]
    n = len(data)
    hit = _DISGUISE[data] & is_letter[1:n + 1]
    hit[1:] |= _ENDING[data[1:]] & letter[:-1]
    hit |= letter & (data == padded[1:n + 1]) & (data == padded[2:n + 2])
    hit |= letter & apart[1:n + 1] & is_letter[2:n + 2] & apart[3:n + 3] & is_letter[4:n + 4]
    hits = np.concatenate([[0], np.cumsum(hit)])
    found = np.flatnonzero(hits[ends] > hits[starts])
    single = (ends - starts == 1) & letter[starts]
    joined = np.zeros(len(starts) + 1, bool)
    joined[1:-1] = single[:-1] & single[1:] & (starts[1:] == ends[:-1] + 1)
    joined[firsts] = False
    heads = np.flatnonzero(single & ~joined[:-1])
    breaks = np.flatnonzero(~joined)
    tails = breaks[np.searchsorted(breaks, heads, side="right")] - 1
    long = tails - heads >= 2
    return (np.concatenate([starts[found], starts[heads[long]]]), np.concatenate([ends[found], ends[tails[long]]]))


class Restorer:
    """Finds the likeliest spelling of a disguised word under a three-letter language model."""

    def __init__(self, model: CharacterModels):
        self.model = model
        self.step = lru_cache(1 << 17)(self._step)
        self.word = lru_cache(1 << 16)(self._word)

    def _step(self, context: str, letter: str) -> float:
        key = 0
        for char in context + letter:
            key = (key << 16) | min(ord(char), 0xFFFF)
        return -float(self.model.score(np.array([key], np.uint64)).max())

    def _word(self, raw: str, apart: bool = False) -> str:
        """The likeliest spelling: one word, or with ``apart`` as many as the marks and blanks in ``raw`` allow."""
        chars = "".join(c if c.isalpha() or c in DISGUISES else " " * apart for c in raw.lower())
        chars = _REPEATED.sub(r"\1\1", chars)
        paths = {" ": (0.0, None)}  # last letters -> (cost, spelling as nested pairs)
        for place, char in enumerate(chars):
            reached: dict[str, tuple[float, tuple | None]] = {}
            options = ([(char, 0.0)] if char.isalpha() else []) + [(c, CHANNEL_COST) for c in DISGUISES.get(char, "")]
            if apart and not char.isalnum():
                options.append((" ", 0.0 if char == " " else CHANNEL_COST))
            for context, (cost, text) in paths.items():
                if char == " " or place and char == chars[place - 1]:  # a gap inside a word, or a repetition
                    less = cost + (0.0 if char == " " else DROP_COST)
                    if context not in reached or less < reached[context][0]:
                        reached[context] = (less, text)
                for letter, extra in options:
                    if letter == " " == context[-1]:
                        continue
                    total = cost + extra + self.step(context, letter)
                    after = (context + letter)[-2:]
                    if after not in reached or total < reached[after][0]:
                        reached[after] = (total, (text, letter))
            paths = reached or paths
        text = min(((cost + (context[-1] != " " and self.step(context, " ")), text) for context, (cost, text) in paths.items()),
                   key=lambda path: path[0])[1]
        letters = []
        while text:
            text, letter = text
            letters.append(letter)
        return "".join(reversed(letters))

    def readings(self, raw: str) -> list[str]:
        """Spellings of a suspicious span: as one word, and if it holds marks or blanks, as several."""
        found = [(raw.rstrip(FINAL_MARKS), False)]
        if not raw.isalnum():
            found += [(part.rstrip(FINAL_MARKS), True) for part in _BETWEEN_WORDS.split(raw)]
        return [(self.word if len(part) <= CACHED else self._word)(part, apart) for part, apart in found
                if part and not (apart and part.isalpha() and not _REPEATED.search(part))]  # plain words count anyway

    def restored(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Restored spellings of all suspicious words as text bytes, and where those of each text start and end."""
        starts, ends = suspicious_spans(data, bounds)
        owner = np.searchsorted(bounds, starts, side="right") - 1
        words: list[list[str]] = [[] for _ in bounds[1:]]
        raw = data.tobytes()
        for text, start, end in zip(owner.tolist(), starts.tolist(), ends.tolist()):
            words[text] += self.readings(raw[start:end].decode("utf-8", "ignore"))
        return text_bytes(pa.array([" ".join(dict.fromkeys(own)) for own in words], pa.string()))


def word_keys(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of their first letters, and the text each belongs to (not in order)."""
    starts, ends, firsts = spans(_letters(data), bounds)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
    keys, owners = [hash_spans(data, starts, ends)], [owner]
    for length in PREFIXES:
        long = np.flatnonzero(ends - starts >= length)
        keys.append(hash_spans(data, starts[long], starts[long] + length) + np.uint64(length))
        owners.append(owner[long])
    return np.concatenate(keys), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """Sorted hashes of telling words and beginnings, with the least share of toxic texts each stands for."""

    letters: CharacterModels
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    rates: np.ndarray = field(default_factory=lambda: np.zeros(0))
    _restorer: Restorer | None = None

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the words of all texts, restored ones included, and the text each belongs to."""
        if self._restorer is None:
            self._restorer = Restorer(self.letters)
        data, bounds = text_bytes(texts)
        data = _LOWER[data]
        parts = [word_keys(data, bounds), word_keys(*self._restorer.restored(data, bounds))]
        return tuple(np.concatenate(columns) for columns in zip(*parts))

    def score(self, texts: pa.Array) -> np.ndarray:
        """The highest rate among a text's words; 0 if none is telling."""
        out = np.zeros(len(texts))
        if len(self.keys):
            keys, owners = self.features(texts)
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hits = np.flatnonzero(self.keys[at] == keys)
            np.maximum.at(out, owners[hits], self.rates[at[hits]])
        return out

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_restorer": None}


def restoring_model(rows: DataFrame, column: str = "text") -> CharacterModels:
    """A three-letter language model over all texts, whatever their language."""
    counts = collect_counts(gram_counts(rows.select(column, F.lit("all").alias("_any")), "_any", column, 3), "_any")
    return kneser_ney(counts, 3) if counts else kneser_ney({"all": (np.array([97], np.uint64), np.ones(1))}, 3)


def lower_bound(hits: np.ndarray, total: np.ndarray, deviations: float) -> np.ndarray:
    """The lower confidence bound (Wilson) of a share."""
    total = np.maximum(total, 1)
    share, z = hits / total, deviations ** 2
    return (share + z / (2 * total) - deviations * np.sqrt((share * (1 - share) + z / (4 * total)) / total)) / (1 + z / total)


def telling_keys(keys: np.ndarray, owners: np.ndarray, toxic: np.ndarray, reasons: int = 3,
                 deviations: float = 2.0, least_rate: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Choose keys one by one, each for the toxic texts that fewer than ``reasons`` earlier ones explain.

    So a word that merely stands beside a toxic one is not chosen. Stops when
    no key's share of toxic texts, among those still unexplained, is surely
    over ``least_rate``. Returns keys and their bounds over all texts.
    """
    distinct, where = np.unique(keys, return_inverse=True)
    hits = np.bincount(where, toxic[owners], len(distinct))
    total = np.bincount(where, minlength=len(distinct))
    wanted, chosen = np.where(toxic > 0, reasons, 0), []
    order = np.argsort(where, kind="stable")
    edges = np.concatenate([[0], np.cumsum(total)])
    left, clean = hits.copy(), total - hits
    while len(distinct):
        bound = lower_bound(left, left + clean, deviations)
        best = int(np.argmax(bound))
        if bound[best] <= least_rate:
            break
        chosen.append(best)
        texts = owners[order[edges[best]:edges[best + 1]]]
        clean[best] = total[best] + 1  # not again
        left[best] = 0
        texts = texts[wanted[texts] > 0]
        wanted[texts] -= 1
        gone = np.zeros(len(toxic), bool)
        gone[texts[wanted[texts] == 0]] = True
        left -= np.bincount(where[gone[owners]], minlength=len(distinct))
        left = np.maximum(left, 0)
    chosen = np.array(sorted(chosen), int)
    return distinct[chosen], lower_bound(hits[chosen], total[chosen], deviations)


def fit(documents: DataFrame, labelled: DataFrame, label: str, key: str, column: str = "text",
        most_rows: int = 10_000, least: int = 5) -> ToxicityModel:
    """Learn telling words from about ``most_rows`` of the ``labelled`` rows, chosen by a hash of ``key``.

    The language model that restores words comes from all ``documents``. A word
    must stand in at least ``least`` toxic texts, and counts once per text. Null
    labels and texts are left out. Without toxic texts everything scores 0.
    """
    model = ToxicityModel(restoring_model(documents, column))
    shared = labelled.sparkSession.sparkContext.broadcast(model)
    rows = labelled.where(F.col(label).isNotNull() & F.col(column).isNotNull())
    total = max(rows.count(), 1)
    sample = rows.where(F.pmod(F.xxhash64(F.lit(3), key), F.lit(total)) < most_rows)

    def compute(texts: pa.Array) -> list[pa.Array]:
        keys, owners = shared.value.features(texts)
        order = np.lexsort((keys, owners))
        keys, owners = keys[order], owners[order]
        fresh = np.ones(len(keys), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
        offsets = np.searchsorted(owners[fresh], np.arange(len(texts) + 1))
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[fresh].view(np.int64)))]

    fields = [T.StructField("_keys", T.ArrayType(T.LongType()))]
    keyed = (append_columns(sample, column, fields, compute, [label])
             .select((F.col(label) == 1).alias("_toxic"), F.monotonically_increasing_id().alias("_text"), "_keys").checkpoint())
    listed = keyed.select("_toxic", "_text", F.explode("_keys").alias("_key"))
    common = (listed.groupBy("_key").agg(F.sum(F.col("_toxic").cast("long")).alias("_hits"), F.count("*").alias("_all"))
              .where((F.col("_hits") >= least) & (F.col("_hits") * 3 > F.col("_all"))).select("_key"))
    found = listed.join(common, "_key").toPandas()
    if len(found):
        texts, owners = np.unique(found["_text"].to_numpy(), return_inverse=True)
        toxic = np.zeros(len(texts))
        toxic[owners] = found["_toxic"].to_numpy(float)
        model.keys, model.rates = telling_keys(found["_key"].to_numpy(np.int64).view(np.uint64), owners, toxic)
    return model


def with_toxicity(rows: DataFrame, model: ToxicityModel, column: str = "text", keep: list[str] | None = None,
                  name: str = "score") -> DataFrame:
    """Add the toxicity (0 to 1) of each whole text; null and empty texts get the lowest score."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    return append_columns(rows, column, [T.StructField(name, T.DoubleType())],
                          lambda texts: [pa.array(shared.value.score(texts))], keep)
