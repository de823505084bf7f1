"""Quality rules learned as a decision list and applied as one conditional expression.

Statistics of every whole text are computed with Spark functions. Sequential covering
then learns rules from the labelled texts' statistics: it grows a conjunction of
thresholds that holds for many bad texts and few good ones, prunes it on labels that
growing did not see, sets aside the texts it covers, and goes on until no rule is precise
enough. The list of rules becomes an ordered Spark ``CASE`` expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
WINDOW = 5
#: Labelled texts to learn from, on average; chosen by hash when there are more.
TRAINING_DOCUMENTS = 20_000
#: Quantiles of each feature, among good texts and among bad ones, that serve as thresholds.
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
#: Least share of bad texts among those a rule covers, on the labels held back for pruning.
PRECISION = 0.95
#: Fewest labelled texts, growing and pruning together, that a rule must cover.
LEAST_COVERED = 10
MOST_CONDITIONS = 3

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclamations", "n_capitals"]
FEATURES = {
    "mean_word_chars": "try_divide(word_chars, n_words)",
    "symbol_share": "try_divide(n_symbols, word_chars)",
    "exclamation_share": "try_divide(n_exclamations, word_chars)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "repeat_share": "try_divide(n_repeat_words, n_words)",
}


def with_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add statistics of each whole text as long columns, replacing any of their names.

    ``n_words`` and ``word_chars`` (characters in words), ``n_symbols`` (any of
    #*$%&|<>), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in windows of five words that the text holds twice or more,
    told apart by 64-bit hashes), ``n_exclamations`` and ``n_capitals`` (A to Z). A NULL
    or empty text has zeros.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c not in STATISTICS]
    whole = F.coalesce(F.col(text), F.lit(""))
    split = documents.select(
        *others,
        F.array_remove(F.split(whole, f"[{SPACE}]+"), "").alias("__words"),
        F.regexp_replace(whole, "[^#*$%&|<>!A-Z]+", "").alias("__marks"),
        F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias("__lines"),
    )
    # Hashes of one, two and four words in a row, and of all five, each from the ones before.
    hashed = split.withColumn("__one", F.transform("__words", lambda w: F.xxhash64(w)))
    for name, left, right, step in (("__two", "__one", "__one", 1), ("__four", "__two", "__two", 2), ("__windows", "__four", "__one", 4)):
        shorter = F.greatest(F.size(right) - step, F.lit(0))
        hashed = hashed.withColumn(
            name, F.zip_with(F.slice(left, 1, shorter), F.slice(right, step + 1, shorter), lambda x, y: F.xxhash64(x, y))
        )
    # Sorted by hash, equal windows are neighbours. Most texts repeat none and skip this.
    ordered = hashed.withColumn(
        "__ordered",
        F.expr(
            "CASE WHEN size(array_distinct(__windows)) < size(__windows)"
            " THEN array_sort(transform(__windows, (h, i) -> struct(h, i))) END"
        ),
    )
    repeated = ordered.withColumn(
        "__repeated",
        F.expr(
            "array_sort(transform(filter(__ordered, (w, k) -> (k > 0 AND __ordered[greatest(k - 1, 0)].h = w.h)"
            " OR (k < size(__ordered) - 1 AND __ordered[least(k + 1, size(__ordered) - 1)].h = w.h)), w -> w.i))"
        ),
    )
    # Each repeated window covers its words up to the next one's start.
    covered = F.expr(
        f"aggregate(__repeated, named_struct('n', 0L, 'last', -{WINDOW}),"
        f" (a, i) -> named_struct('n', a.n + least({WINDOW}, i - a.last), 'last', i), a -> a.n)"
    )
    letters = F.length(F.translate("__marks", "#*$%&|<>!", ""))
    marks, exclamations = F.length("__marks"), F.length("__marks") - F.length(F.translate("__marks", "!", ""))
    values = [
        F.size("__words"),
        F.length(F.array_join("__words", "")),
        marks - letters - exclamations,
        F.size("__lines") - F.size(F.array_distinct("__lines")),
        F.coalesce(covered, F.lit(0)),
        exclamations,
        letters,
    ]
    return repeated.select(*others, *(v.cast("long").alias(n) for v, n in zip(values, STATISTICS, strict=True)))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, bins: dict[str, int], cuts: dict[str, list[float]]) -> bool:
        return (bins[self.feature] > cuts[self.feature].index(self.threshold)) == self.above

    def column(self) -> Column:
        value = F.coalesce(F.expr(FEATURES[self.feature]), F.lit(0.0))
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


@dataclass(frozen=True)
class RejectRule:
    conditions: tuple[Condition, ...]

    def column(self) -> Column:
        out = F.lit(True)
        for c in self.conditions:
            out = out & c.column()
        return out

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass
class Cell:
    """Labelled texts whose features fall between the same thresholds: [good, bad] counts."""

    bins: dict[str, int]
    grow: list[int]
    prune: list[int]


def _covered(cells: list[Cell], conditions: tuple[Condition, ...], cuts: dict, part: str) -> tuple[int, int]:
    held = [getattr(c, part) for c in cells if all(k.holds(c.bins, cuts) for k in conditions)]
    return sum(h[0] for h in held), sum(h[1] for h in held)


def _grow(cells: list[Cell], cuts: dict[str, list[float]]) -> tuple[Condition, ...]:
    """Add the condition with the most information about bad texts until none is left in."""
    chosen: tuple[Condition, ...] = ()
    options = [Condition(f, above, t) for f, ts in cuts.items() for t in ts for above in (True, False)]
    good, bad = _covered(cells, chosen, cuts, "grow")
    for _ in range(MOST_CONDITIONS):
        if not (good and bad):
            break
        now, best = math.log2(bad / (good + bad)), (0.0, None, 0, 0)
        inside = [c for c in cells if all(k.holds(c.bins, cuts) for k in chosen)]
        for option in options:
            g, b = _covered(inside, (option,), cuts, "grow")
            gain = b * (math.log2(b / (g + b)) - now) if b else 0.0
            if gain > best[0]:
                best = (gain, option, g, b)
        if best[1] is None:
            break
        same = (best[1].feature, best[1].above)
        chosen = (*(c for c in chosen if (c.feature, c.above) != same), best[1])  # the new one is the stricter
        good, bad = best[2], best[3]
    return chosen


def _prune(cells: list[Cell], rule: tuple[Condition, ...], cuts: dict[str, list[float]]) -> tuple[Condition, ...]:
    """The rule's beginning that does best on the labels held back."""

    def worth(r: tuple[Condition, ...]) -> float:
        good, bad = _covered(cells, r, cuts, "prune")
        return (bad - good) / (good + bad) if good + bad else -1.0

    return max((rule[:n] for n in range(1, len(rule) + 1)), key=worth)


def cover(cells: list[Cell], cuts: dict[str, list[float]]) -> list[RejectRule]:
    """Sequential covering: rules in the order in which they were found."""
    rules: list[RejectRule] = []
    while conditions := _grow(cells, cuts):
        conditions = _prune(cells, conditions, cuts)
        good, bad = _covered(cells, conditions, cuts, "prune")
        more_good, more_bad = _covered(cells, conditions, cuts, "grow")
        if good + bad + more_good + more_bad < LEAST_COVERED or bad < PRECISION * (good + bad) or not bad:
            break
        rules.append(RejectRule(conditions))
        cells = [c for c in cells if not all(k.holds(c.bins, cuts) for k in conditions)]
    return rules


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    quality: str = "quality",
    documents_used: int = TRAINING_DOCUMENTS,
) -> list[RejectRule]:
    """Learn when to reject a text from ``labels`` (0 is bad, anything else good).

    Rows without an id or label are left out; of several labels for an id the lowest
    counts. Without both good and bad labelled texts there are no rules, so all texts are
    kept. Only counts by feature range reach the driver, at most one row per labelled
    text learned from.
    """
    judged = labels.select(F.col(id_column).alias("id"), F.col(quality).alias("quality")).dropna().groupBy("id").agg(F.min("quality").alias("quality"))
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)
    used = judged.where(part < documents_used / max(1, labels.count()))
    # Bounded by documents_used, so each executor can hold it.
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(F.broadcast(used), "id")
    values = with_statistics(texts).select(
        (F.col("quality") == 0).alias("bad"),
        (F.pmod(F.hash("id"), F.lit(3)) == 0).alias("held_back"),
        *(F.coalesce(F.expr(e), F.lit(0.0)).alias(f) for f, e in FEATURES.items()),
    ).persist()
    try:
        quantiles = [F.percentile_approx(f, QUANTILES, 1000).alias(f) for f in FEATURES]
        found = values.groupBy("bad").agg(*quantiles).collect()
        if len(found) < 2:
            return []
        cuts = {f: sorted({c for r in found for c in r[f]}) for f in FEATURES}
        bins = [sum((F.col(f) >= c).cast("int") for c in ts).alias(f) for f, ts in cuts.items()]
        counts = values.select("bad", "held_back", *bins).groupBy("bad", "held_back", *cuts).count().collect()
    finally:
        values.unpersist()
    cells: dict[tuple, Cell] = {}
    for r in counts:
        cell = cells.setdefault(tuple(r[f] for f in cuts), Cell({f: r[f] for f in cuts}, [0, 0], [0, 0]))
        (cell.prune if r["held_back"] else cell.grow)[r["bad"]] += r["count"]
    return cover([*cells.values()], cuts)


def rejecting_rule(rules: list[RejectRule]) -> Column:
    """The text of the first rule that a row's statistics meet, NULL if none does."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(rule.column(), str(rule)).otherwise(found)
    return found


def judge_quality(documents: DataFrame, rules: list[RejectRule], text: str = "text") -> DataFrame:
    """Add the statistics of each text and ``rejected_by``: the rule it meets, or NULL.

    Texts are read whole. NULL and empty texts have zero statistics and are judged by
    them; repeated rows are judged alike; all other columns stay.
    """
    return with_statistics(documents.drop("rejected_by"), text).withColumn("rejected_by", rejecting_rule(rules))


def keep_texts(documents: DataFrame, rules: list[RejectRule], basics: Column, text: str = "text") -> DataFrame:
    """The rows that neither ``basics`` (over the statistics) nor a rule rejects, unchanged."""
    judged = judge_quality(documents, rules, text).withColumn("__row", F.monotonically_increasing_id())
    # Filtering on the row number keeps Spark from moving the filter below the statistics,
    # where it would repeat their expressions for every mention.
    kept = judged.where(~basics & F.col("rejected_by").isNull() & (F.col("__row") >= 0))
    return kept.select(*(F.col(f"`{c}`") for c in documents.columns if c in kept.columns))
