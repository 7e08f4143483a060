"""Language identification with character language models.

One interpolated Kneser-Ney model per language, over n-grams of letters. The
models share sorted arrays of n-gram keys with one column of log-probabilities
per language, so a text is scored under all of them by one binary search per
character. The language with the lowest cross-entropy per character wins; a
text that fits it no better than a foreign language's texts would is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.arrow import append_columns, filter_rows, slices

ORDER = 4
SYMBOL_BITS = 16
UNKNOWN = "und"
_SPACE = 32
_MERGE_AT = 1 << 21
_MOST_SLOT_BITS = 22


def _letters() -> np.ndarray:
    """Lower-cased letter of every 16-bit code point, a space for all else."""
    table = np.full(1 << SYMBOL_BITS, _SPACE, np.uint16)
    for code in range(1 << SYMBOL_BITS):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


_table: list[np.ndarray] = []


def gram_keys(texts: pa.Array, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at every symbol of every text, packed into one number.

    Symbols are lower-cased letters; any run of other characters is one space,
    and none stands at the start. Where a text begins, the missing context is
    zeros. Also returns where each text's keys start and end.
    """
    if not _table:
        _table.append(_letters())
    strings = [t or "" for t in texts.to_pylist()]
    codes = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in strings])]).astype(np.int64)
    symbols = _table[0][np.minimum(codes, 0xFFFF)]
    high = np.flatnonzero(codes > 0xFFFF)
    if len(high):
        symbols[high] = [0xFFFF if chr(c).isalpha() else _SPACE for c in codes[high]]
    blank = symbols == _SPACE
    before = np.empty(len(symbols), bool)
    before[1:] = blank[:-1]
    before[bounds[:-1][bounds[:-1] < len(symbols)]] = True
    kept = ~(blank & before)
    places = np.concatenate([[0], np.cumsum(kept)])[bounds]
    symbols = symbols[kept].astype(np.uint64)
    keys = symbols.copy()
    for back in range(1, order):
        shifted = np.zeros_like(symbols)
        shifted[back:] = symbols[:-back] if back < len(symbols) else 0
        for k in range(back):
            at = places[:-1] + k
            shifted[at[at < len(symbols)]] = 0
        keys |= shifted << np.uint64(back * SYMBOL_BITS)
    return keys, places


def gram_counts(rows: DataFrame, label: str, column: str = "text", order: int = ORDER) -> DataFrame:
    """Counts of every n-gram per value of ``label``: (label, gram, n).

    Each task adds up its own rows first, so a label that holds most of the
    rows costs one row per task and n-gram in the shuffle.
    """
    schema = T.StructType([T.StructField(label, T.StringType()), T.StructField("gram", T.LongType()),
                           T.StructField("n", T.LongType())])

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(where, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        for part in slices(batches, column):
            keys, places = gram_keys(part.column(column), order)
            labels = np.array(part.column(label).to_pylist(), object)
            of_key = np.repeat(np.arange(len(labels)), np.diff(places))
            for value in dict.fromkeys(labels):
                own = keys[(labels == value)[of_key]]
                if len(own):
                    found.setdefault(value, []).append(np.unique(own, return_counts=True))
                    if sum(len(k) for k, _ in found[value]) > _MERGE_AT:
                        found[value] = [merged(found[value])]
        for value, parts in found.items():
            keys, n = merged(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([value] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)],
                names=schema.names)

    partial = rows.where(F.col(label).isNotNull() & F.col(column).isNotNull()).select(label, column)
    return partial.mapInArrow(run, schema).groupBy(label, "gram").agg(F.sum("n").alias("n"))


def collect_counts(counts: DataFrame, label: str) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """All n-grams of each label with their counts.

    Rare ones are needed too: discounts and rejection limits come from them. So
    a model grows with the distinct n-grams of its texts, not with their length.
    """
    return {value: (own["gram"].to_numpy(np.int64).view(np.uint64), own["n"].to_numpy(np.float64))
            for value, own in counts.toPandas().groupby(label)}


@dataclass
class CharacterModels:
    """Kneser-Ney models of several labels over shared sorted key arrays (one list item per order, from 1)."""

    labels: list[str]
    keys: list[np.ndarray] = field(default_factory=list)
    logp: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoff: list[np.ndarray] = field(default_factory=list)
    unseen: float = 0.0
    limit: np.ndarray | None = None
    spread: np.ndarray | None = None
    slots: np.ndarray | None = field(default=None, repr=False)

    def _places(self, grams: np.ndarray) -> np.ndarray:
        """The place of each n-gram among those of the highest order; where it is none of them, any place.

        A hash table, made by the first task that needs it, knows nearly all; a binary search finds the rest.
        """
        keys = self.keys[-1]
        if self.slots is None:
            bits = min((8 * len(keys)).bit_length(), _MOST_SLOT_BITS)
            self.slots = np.zeros(1 << bits, np.int32)
            self.slots[_slot(keys, bits)] = np.arange(len(keys), dtype=np.int32)
        at = self.slots[_slot(grams, len(self.slots).bit_length() - 1)]
        others = np.flatnonzero(keys[at] != grams)
        at[others] = np.minimum(np.searchsorted(keys, grams[others]), len(keys) - 1)
        return at

    def score(self, grams: np.ndarray) -> np.ndarray:
        """Natural-log probability of each n-gram's last symbol, one column per label."""
        order = len(self.keys)
        at = self._places(grams)
        out = self.logp[-1][at]
        missing = np.flatnonzero(self.keys[-1][at] != grams)
        carried = np.zeros((len(missing), len(self.labels)), np.float32)
        for n in range(order, 0, -1):
            if not len(missing):
                return out
            own = grams[missing] & _mask(n)
            at = np.minimum(np.searchsorted(self.keys[n - 1], own), len(self.keys[n - 1]) - 1)
            hit = self.keys[n - 1][at] == own
            out[missing[hit]] = carried[hit] + self.logp[n - 1][at[hit]]
            missing, carried, context = missing[~hit], carried[~hit], own[~hit] >> np.uint64(SYMBOL_BITS)
            at = np.minimum(np.searchsorted(self.contexts[n - 1], context), len(self.contexts[n - 1]) - 1)
            carried = carried + np.where((self.contexts[n - 1][at] == context)[:, None], self.backoff[n - 1][at], 0)
        out[missing] = carried + np.float32(self.unseen)
        return out


def _slot(grams: np.ndarray, bits: int) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).view(np.int64)


def _mask(n: int) -> np.uint64:
    return np.uint64((1 << (n * SYMBOL_BITS)) - 1)


def _summed(groups: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The sum of ``values`` by group, for each wanted group (0 where it has none)."""
    if not len(groups):
        return np.zeros(len(wanted))
    keys, where = np.unique(groups, return_inverse=True)
    sums = np.bincount(where, values, len(keys))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, sums[at], 0.0)


def kneser_ney(counts: dict[str, tuple[np.ndarray, np.ndarray]], order: int = ORDER) -> CharacterModels:
    """Interpolated Kneser-Ney models from the highest-order counts of each label.

    Lower orders count in how many different contexts an n-gram occurs.
    """
    labels = sorted(counts)
    tables = [{label: counts[label] for label in labels}]
    for n in range(order - 1, 0, -1):
        tables.insert(0, {label: tuple(np.unique(keys & _mask(n), return_counts=True))
                          for label, (keys, _) in tables[0].items()})
    symbols = len(np.unique(np.concatenate([keys for keys, _ in tables[0].values()])))
    model = CharacterModels(labels, unseen=-np.log(symbols + 1.0))
    for n, table in enumerate(tables, 1):
        keys = np.unique(np.concatenate([k for k, _ in table.values()]))
        contexts = np.unique(keys >> np.uint64(SYMBOL_BITS))
        if n == 1:
            lower = np.full((len(keys), len(labels)), 1.0 / (symbols + 1))
        else:
            lower = np.exp(model.logp[-1][np.searchsorted(model.keys[-1], keys & _mask(n - 1))].astype(np.float64))
        logp = np.empty((len(keys), len(labels)), np.float32)
        backoff = np.zeros((len(contexts), len(labels)), np.float32)
        for column, label in enumerate(labels):
            own, n_own = table[label]
            once, twice = np.count_nonzero(n_own == 1), np.count_nonzero(n_own == 2)
            discount = once / (once + 2 * twice) if once and twice else 0.5
            of = own >> np.uint64(SYMBOL_BITS)
            total, types = _summed(of, n_own, contexts), _summed(of, np.ones(len(of)), contexts)
            left = np.where(total > 0, discount * types / np.maximum(total, 1), 1.0)
            backoff[:, column] = np.log(left)
            at = np.searchsorted(contexts, keys >> np.uint64(SYMBOL_BITS))
            kept = np.maximum(_summed(own, n_own, keys) - discount, 0) / np.maximum(total[at], 1)
            logp[:, column] = np.log(kept + left[at] * lower[:, column])
        model.keys.append(keys)
        model.logp.append(logp)
        model.contexts.append(contexts)
        model.backoff.append(backoff)
    _calibrate(model, tables[-1])
    return model


def _calibrate(model: CharacterModels, table: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
    """Rejection limits from the training counts themselves.

    A label's limit is the cross-entropy that its own texts have under the
    nearest other model; ``spread`` is the deviation of one symbol, by which
    the limit widens for short texts.
    """
    limits, spreads = [], []
    for column, label in enumerate(model.labels):
        keys, n = table[label]
        logp = model.logp[-1][np.searchsorted(model.keys[-1], keys)].astype(np.float64)
        weight = n / n.sum()
        mean = -(weight[:, None] * logp).sum(0)
        others = np.delete(mean, column)
        limits.append(max(mean[column], others.min() if len(others) else 2 * mean[column]))
        spreads.append(np.sqrt(max((weight * logp[:, column] ** 2).sum() - mean[column] ** 2, 0)))
    model.limit, model.spread = np.array(limits), np.array(spreads)


def fit(rows: DataFrame, label: str = "lang", column: str = "text") -> CharacterModels:
    """Fit one model per value of ``label`` on all rows that have one.

    Without any labelled letters the result has no languages and every text is
    ``und``.
    """
    counts = collect_counts(gram_counts(rows, label, column), label)
    return kneser_ney(counts) if counts else CharacterModels([])


FIELDS = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
          T.StructField("rejected", T.BooleanType())]


def judge(texts: pa.Array, models: CharacterModels, certain_at: int = 40,
          deviations: float = 4.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and rejection of each whole text.

    A null text, or one without a letter, is ``und`` with score 0 and is
    rejected. The score is the best language's probability among all, judging
    each text as if it had at most ``certain_at`` symbols. A text is rejected
    if its cross-entropy lies over the language's limit by more than
    ``deviations`` standard errors. Ties go to the language first in order.
    """
    grams, places = gram_keys(texts)
    sizes = np.diff(places)
    size = np.maximum(sizes, 1)
    known = (sizes > 0) & bool(models.labels)
    if not known.any():
        return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), ~known
    entropy = np.zeros((len(texts), len(models.labels)))
    entropy[known] = -np.add.reduceat(models.score(grams), places[:-1][known], axis=0, dtype=np.float64)
    entropy /= size[:, None]
    best = entropy.argmin(1)
    lowest = entropy[np.arange(len(best)), best]
    score = 1 / np.exp(-(entropy - lowest[:, None]) * np.minimum(size, certain_at)[:, None]).sum(1)
    over = lowest > models.limit[best] + deviations * models.spread[best] / np.sqrt(size)
    return (np.where(known, np.array(models.labels, object)[best], UNKNOWN), np.where(known, score, 0.0),
            over | ~known)


def identify(rows: DataFrame, model: CharacterModels, column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` (see ``judge``) to every row."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        names, score, rejected = judge(texts, shared.value)
        return [pa.array(names, pa.string()), pa.array(score), pa.array(rejected)]

    return append_columns(rows, column, FIELDS, compute, keep)


def in_known_language(rows: DataFrame, model: CharacterModels, column: str = "text") -> DataFrame:
    """The rows whose text is not rejected, their columns unchanged."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    return filter_rows(rows, column, lambda texts: ~judge(texts, shared.value)[2])
