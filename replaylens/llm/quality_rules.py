"""Document quality: fixed limits, then a decision list learned from labelled documents.

The list holds ordered rules such as "repeat_share > 0.4 and n_words <= 900:
drop". They are found by sequential covering: a rule grows by the condition
that best separates low from good quality, loses conditions that do not help
on rows kept aside, and takes the rows it covers out before the next rule is
sought. The result is one conditional expression, so applying it needs no
Python on the data and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed limits: fewest words, and the percentage of words in repeated runs.
LEAST_WORDS, MOST_REPEATED = 20, 30
RUN = 8
# Labelled documents the list is learned from at most, taken in hash order of their id.
SAMPLE = 20_000

FEATURES = {
    "n_words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
}
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct")

_BLANK = r"[\\x20\\x09-\\x0D]"


def _run_hashes(size: int) -> str:
    return f"transform(if(size(words) >= {size}, sequence(1, size(words) - {size - 1}), array()), i -> xxhash64(slice(words, i, {size})))"


def _repeated_words(size: int) -> str:
    """Words inside runs that stand twice or more, from ``runs``: equal runs are neighbours once sorted."""
    twice = ("transform(array(sort_array(transform(runs, (r, i) -> named_struct('r', r, 'i', i)))), "
             "s -> filter(s, (x, k) -> x.r = get(s, k - 1).r OR x.r = get(s, k + 1).r))[0]")
    return (f"aggregate(sort_array(transform({twice}, x -> x.i)), named_struct('last', -{size}, 'n', 0), "
            f"(a, x) -> named_struct('last', x, 'n', a.n + least({size}, x - a.last)), a -> a.n)")


def with_statistics(docs: DataFrame, run: int = RUN) -> DataFrame:
    """(row, s): each row of ``docs`` as a struct, and the counts named in ``STATISTICS``.

    Words are runs without ASCII white space. A null text counts as empty.
    """
    text = "coalesce(row.text, '')"
    split = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).select(
        "row", F.expr(f"array_remove(split({text}, '{_BLANK}+'), '')").alias("words"),
        F.expr(f"filter(split({text}, '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')").alias("lines"))
    counted = split.select(
        "row", F.size("words").alias("n_words"), F.array_join("words", "").alias("joined"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size(F.array_distinct("words")).alias("n_distinct"), F.expr(_run_hashes(run)).alias("runs"))
    sql = {name: name for name in STATISTICS} | {
        "word_chars": "length(joined)", "n_symbols": "length(regexp_replace(joined, '[^#*$%&|<>]+', ''))",
        "n_repeat_words": f"if(size(array_distinct(runs)) = size(runs), 0, {_repeated_words(run)})"}
    return counted.select("row", F.struct(*[F.expr(f"bigint({sql[name]})").alias(name) for name in STATISTICS]).alias("s"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    limit: float

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.limit!r}D"


def _covered(values: dict[str, np.ndarray], rule: list[Condition]) -> np.ndarray:
    held = np.ones(len(next(iter(values.values()))), bool)
    for c in rule:
        held &= (values[c.feature] > c.limit) == c.above
    return held


def _grow(values: dict, bad: np.ndarray, good: np.ndarray, limits: dict, longest: int) -> list[Condition]:
    """Add the condition with the highest information gain until no good rows are left or none gains."""
    rule, held = [], np.ones(len(bad), bool)
    while len(rule) < longest and good[held].sum() > 0:
        p, n = bad[held].sum(), good[held].sum()
        best = (1e-9, None)
        for name, cuts in limits.items():
            order = np.searchsorted(cuts, values[name][held], "left")  # values up to cuts[k] have an order of k at most
            low_p = np.cumsum(np.bincount(order, bad[held], len(cuts) + 1))[:-1]
            low_n = np.cumsum(np.bincount(order, good[held], len(cuts) + 1))[:-1]
            for above, a, b in ((False, low_p, low_n), (True, p - low_p, n - low_n)):
                gain = a * (np.log2((a + 1e-9) / (a + b + 1e-9)) - np.log2(p / (p + n)))
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (float(gain[k]), Condition(name, above, float(cuts[k])))
        if best[1] is None:
            break
        rule.append(best[1])
        held = _covered(values, rule)
    return rule


def _prune(values: dict, bad: np.ndarray, good: np.ndarray, rule: list[Condition]) -> tuple[list[Condition], float]:
    """The shortest beginning of the rule that does best on rows it did not grow on, and its precision there."""
    best = ([], -1.0, 0.0)
    for size in range(1, len(rule) + 1):
        held = _covered(values, rule[:size])
        p, n = bad[held].sum(), good[held].sum()
        worth = (p - n) / (p + n + 1)
        if worth > best[1]:
            best = (rule[:size], worth, p / max(p + n, 1))
    return best[0], best[2]


def learn_rules(statistics: list, limits: dict[str, list[float]], precision: float = 0.9, most_rules: int = 16,
                longest: int = 4) -> list[list[Condition]]:
    """Ordered rules for low quality from rows (features..., aside, bad, good) of labelled counts."""
    if not statistics:
        return []
    table = np.array([[float(x) for x in row] for row in statistics])
    values = {name: table[:, k] for k, name in enumerate(FEATURES)}
    aside, bad, good = table[:, -3] > 0, table[:, -2].copy(), table[:, -1].copy()
    cuts = {name: np.unique(np.array(limits[name], float)) for name in FEATURES}
    rules = []
    while len(rules) < most_rules and bad[~aside].sum() > 0:
        part = lambda rows: ({k: v[rows] for k, v in values.items()}, bad[rows], good[rows])
        rule = _grow(*part(~aside), cuts, longest)
        if not rule:
            break
        rule, right = _prune(*part(aside), rule)
        if not rule or right < precision:
            break
        rules.append(rule)
        held = _covered(values, rule)
        bad[held], good[held] = 0, 0
    return rules


def fit_quality_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[list[Condition]]:
    """Learn the decision list from ``labels`` (doc_id, quality 0 or 1) of some documents.

    At most ``sample`` labelled documents take part. Labels that are null or
    belong to no document are left out; without labels of both kinds the list
    is empty and drops nothing.
    """
    chosen = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = with_statistics(known).select("row.doc_id", "row.quality", "s.*").selectExpr(
        "quality", "xxhash64(doc_id, 1) % 3 = 0 as aside", *[f"round({sql}, 4) as {name}" for name, sql in FEATURES.items()])
    # Equal rows count once with their number: the statistics that the rules are learned from.
    counted = rows.groupBy(*FEATURES, F.col("aside").cast("int").alias("aside")).agg(
        F.sum((F.col("quality") == 0).cast("long")).alias("bad"),
        F.sum((F.col("quality") == 1).cast("long")).alias("good")).collect()
    if not sum(r["bad"] for r in counted) or not sum(r["good"] for r in counted):
        return []
    limits = {}
    for name in FEATURES:
        values = [np.array([r[name] for r in counted if r[kind]], float) for kind in ("bad", "good")]
        limits[name] = np.concatenate([np.quantile(v, np.linspace(0, 1, 33), method="lower") for v in values]).tolist()
    return learn_rules([tuple(r) for r in counted], limits)


def quality_verdict(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """(row, s, base_failed, rule, kept) for every row of ``docs``.

    ``rule`` is the number of the first learned rule that drops the document,
    or null. Texts that are null, empty or short fail the fixed limits.
    """
    judged = with_statistics(docs).select("row", "s", "s.*")
    first = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        first = F.when(F.expr(" and ".join(c.sql() for c in rule)), k).otherwise(first)
    failed = F.expr(f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED} * n_words")
    return judged.select("row", "s", failed.alias("base_failed"), first.alias("rule"), (~failed & first.isNull()).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` without documents that fail the fixed limits or a learned rule; columns stay as they are."""
    return quality_verdict(docs, fit_quality_rules(docs, labels, sample)).where("kept").select("row.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, fixed limits and learned verdict for each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rules = fit_quality_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_verdict(docs, rules).select("row.doc_id", *[f"s.{c}" for c in STATISTICS[:5]], "base_failed", "kept", "rule")
