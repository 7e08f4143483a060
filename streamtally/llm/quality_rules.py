"""Document quality by weak supervision: rules that vote or abstain, weighed by their estimated accuracy.

No rule decides alone. Expectation-maximisation compares how the rules agree
over all documents, estimates how often each is right about good and about bad
ones, and every document gets its posterior probability of being good.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BREAKS = r"\x20\x09-\x0D"
_TRIM = " \t\n\x0b\f\r"

# Words in three-word windows that occur twice or more. Each window's hash is rounded down to a multiple of the
# number of windows and its position is added, so one sort of plain numbers brings equal windows together and
# still tells where they stood; then each repeated window adds the words that the one before it did not cover.
REPEATED_WORDS = """
CASE WHEN size(_words) < 4 THEN 0L ELSE
transform(array(_words), w -> transform(array(cast(size(w) as bigint)), n ->
  transform(array(sort_array(transform(slice(w, 1, size(w) - 2),
      (x, i) -> (shiftrightunsigned(xxhash64(x, w[i + 1], w[i + 2]), 1) div n) * n + i))), s ->
    aggregate(sort_array(flatten(filter(transform(s,
          (x, k) -> CASE WHEN x div n = get(s, k + 1) div n THEN array(pmod(x, n), pmod(s[k + 1], n)) END), x -> x IS NOT NULL))),
      named_struct('words', 0L, 'last', -3L),
      (a, p) -> named_struct('words', a.words + least(3L, p - a.last), 'last', p),
      a -> a.words))[0])[0])[0] END
"""


def text_statistics(rows: DataFrame, column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Counts over each whole text; a null text has none of anything.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` with a word, ``n_dup_lines`` (equal to an earlier
    one), ``n_repeat_words`` (in three-word windows found twice or more, the
    first included), ``n_upper`` (capital letters), ``n_letters`` (letters of any
    script with their marks, and digits), ``n_other`` (all else in words).
    """
    text = F.coalesce(F.col(column), F.lit(""))
    bare = F.btrim(text, F.lit(_TRIM))
    names = rows.columns if keep is None else keep
    split = rows.select(*(F.col(f"`{c}`") for c in names), text.alias("_text"),
                        F.when(bare == "", F.array().cast("array<string>"))
                        .otherwise(F.split(bare, f"[{_BREAKS}]+")).alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(_TRIM)) != "")
    without = lambda pattern: (F.length("_text") - F.length(F.regexp_replace("_text", pattern, ""))).cast("long")
    counted = split.select(
        *(F.col(f"`{c}`") for c in names), F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        without(r"[#*$%&|<>]+").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("one")))[0].alias("_lines"),
        F.expr(REPEATED_WORDS).alias("n_repeat_words"),
        without(r"\p{Lu}+").alias("n_upper"), without(r"[\p{L}\p{M}\p{N}]+").alias("n_letters"))
    return counted.select(
        *(F.col(f"`{c}`") for c in names), "n_words", "word_chars", "n_symbols",
        F.col("_lines.all").cast("long").alias("n_lines"),
        (F.col("_lines.all") - F.col("_lines.one")).cast("long").alias("n_dup_lines"),
        "n_repeat_words", "n_upper", "n_letters", (F.col("word_chars") - F.col("n_letters")).alias("n_other"))


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good``, bad from ``bad`` on, and abstains between them or without a value."""

    name: str
    top: str
    bottom: str
    good: float
    bad: float

    def vote(self) -> Column:
        value = F.col(self.top) / F.nullif(F.col(self.bottom), F.lit(0))
        return F.when(value <= self.good, 1).when(value >= self.bad, -1).otherwise(0)


RULES = (
    Rule("long_words", "word_chars", "n_words", 9, 14),
    Rule("symbols", "n_symbols", "n_words", 0.02, 0.2),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.4),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.1, 0.35),
    Rule("capitals", "n_upper", "word_chars", 0.1, 0.4),
    Rule("other_characters", "n_other", "word_chars", 0.08, 0.15),
)


@dataclass
class RuleModel:
    """The share of good documents, and for each rule how often its votes say good on good and on bad ones."""

    prior: float
    on_good: list[float]
    on_bad: list[float]

    def posterior(self) -> Column:
        """The probability that a document is good, given its votes."""
        odds = F.lit(self.prior / (1 - self.prior))
        for k, (good, bad) in enumerate(zip(self.on_good, self.on_bad)):
            vote = F.col(f"_vote_{k}")
            odds = odds * F.when(vote == 1, good / bad).when(vote == -1, (1 - good) / (1 - bad)).otherwise(1.0)
        return odds / (1 + odds)


def fit(voted: DataFrame, rules: int, most_rounds: int = 30, settled: float = 1e-3) -> RuleModel:
    """Estimate the rules' accuracies from their votes on all documents.

    The documents are first summed up by pattern of votes, of which there are
    at most ``3 ** rules``. A good document gets a good vote at least as
    often as a bad one, so the two cannot change places. Without documents the start values stay.
    """
    votes = [f"_vote_{k}" for k in range(rules)]
    patterns = voted.groupBy(*votes).count().coalesce(1).checkpoint()
    model = RuleModel(0.8, [0.95] * rules, [0.5] * rules)
    for _ in range(most_rounds):
        weighed = patterns.withColumn("_p", model.posterior())
        good, bad = F.col("count") * F.col("_p"), F.col("count") * (1 - F.col("_p"))
        sums = [F.sum(good), F.sum("count")]
        for vote in votes:
            sums += [F.sum(F.when(F.col(vote) == says, share).otherwise(0.0)) for share in (good, bad) for says in (1, -1)]
        found = weighed.agg(*(s.alias(f"s{k}") for k, s in enumerate(sums))).first()
        if not found[1]:
            return model
        limit = lambda x, low, high: min(max(x, low), high)
        rate = lambda yes, no, start: (yes + 10 * start) / (yes + no + 10)
        on_good = [limit(rate(found[2 + 4 * k], found[3 + 4 * k], 0.95), 0.55, 0.98) for k in range(rules)]
        on_bad = [limit(rate(found[4 + 4 * k], found[5 + 4 * k], 0.5), 0.02, on_good[k]) for k in range(rules)]
        new = RuleModel(limit(found[0] / found[1], 0.5, 0.99), on_good, on_bad)
        change = max(abs(a - b) for a, b in zip([new.prior, *new.on_good, *new.on_bad],
                                                [model.prior, *model.on_good, *model.on_bad]))
        model = new
        if change < settled:
            break
    return model


def judge(statistics: DataFrame, rules: tuple[Rule, ...] = RULES, least: float = 0.5) -> DataFrame:
    """Add ``quality`` (posterior probability), ``base_failed`` and ``kept`` to rows with text statistics.

    ``base_failed``: under 50 words, or over half of the words in repeated
    windows. Such documents are never kept; others if ``quality`` is at
    least ``least``. A document on which all rules abstain has the share of
    good documents as its quality.
    """
    voted = statistics.withColumns({f"_vote_{k}": rule.vote() for k, rule in enumerate(rules)}).checkpoint()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    model = fit(voted.where(~failed), len(rules))
    return (voted.withColumn("quality", model.posterior()).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality") >= least)).drop(*(f"_vote_{k}" for k in range(len(rules)))))
