"""Quality rules learned as a decision list and applied as ordered Spark conditional expressions.

Sequential covering: grow a conjunction of thresholds that separates poor
documents from good ones, prune it on examples it was not grown on, keep it if
it is precise enough, set aside what it covers, and go on with the rest.
Every choice rests on counts that Spark aggregates over all labelled examples;
the driver sees one row per feature and threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.words import text_statistics
from wakeline.sinks.writers import stored


def features(s: Column) -> dict[str, Column]:
    """Length-independent measures that rules may bound, from a statistics struct; 0 for a text without words."""
    n, chars = F.greatest(s.n_words, F.lit(1)), F.greatest(s.word_chars, F.lit(1))
    return {
        "symbols_per_character": s.n_symbols / chars,
        "capitals_per_character": s.n_capitals / chars,
        "repeated_word_share": s.n_repeat_words / n,
        "duplicate_lines_per_word": s.n_dup_lines / n,
        "characters_per_word": s.word_chars / n,
    }


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``feature <= threshold`` if not ``above``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _all(rule: Rule, values: dict[str, Column]) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.holds(values)
    return out


def verdict(rules: list[Rule], values: dict[str, Column]) -> Column:
    """The text of the first rule that rejects a document, or NULL if none does."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(_all(rule, values), " and ".join(map(str, rule))).otherwise(out)
    return out


def _thresholds(examples: DataFrame, names: list[str], bins: int) -> dict[str, list[float]]:
    """Candidate thresholds per feature: midway between neighbouring quantiles of the poor and the good examples."""
    steps = F.array(*(F.lit(k / bins) for k in range(bins + 1)))
    wanted = [F.percentile_approx(name, steps, 10_000).alias(name) for name in names]
    found: dict[str, set[float]] = {name: set() for name in names}
    for row in examples.groupBy("poor").agg(*wanted).collect():
        for name in names:
            found[name].update(row[name] or [])
    ordered = {name: sorted(v) for name, v in found.items()}
    return {name: [(a + b) / 2 for a, b in zip(v, v[1:])] for name, v in ordered.items()}


#: How many poor documents kept outweigh one good document lost, when rules are grown.
HARM = 10


def _gains(examples: DataFrame, cuts: dict[str, list[float]]) -> tuple[int, int, list[tuple[float, Condition]]]:
    """Poor and good examples in all, and what each single condition would gain on them."""
    place = [
        F.struct(F.lit(name).alias("feature"), F.size(F.filter(F.array(*map(F.lit, values)), lambda t: F.col(name) > t)).alias("bin"))
        for name, values in cuts.items()
        if values
    ]
    counts = (
        examples.select("poor", F.explode(F.array(*place)).alias("p"))
        .groupBy("p.feature", "p.bin")
        .agg(F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good"))
        .collect()
    )
    by_bin = {(r.feature, r.bin): (r.poor, r.good) for r in counts}
    scored, all_poor, all_good = [], 0, 0
    for name, values in cuts.items():
        bins = [by_bin.get((name, k), (0, 0)) for k in range(len(values) + 1)]
        all_poor, all_good = (sum(x) for x in zip(*bins, strict=True))
        base = math.log2(all_poor / (all_poor + HARM * all_good)) if all_poor else 0.0
        poor = good = 0
        for k, threshold in enumerate(values):
            poor, good = poor + bins[k][0], good + bins[k][1]
            for above, p, n in ((False, poor, good), (True, all_poor - poor, all_good - good)):
                if p:
                    scored.append((p * (math.log2(p / (p + HARM * n)) - base), Condition(name, above, threshold)))
    return all_poor, all_good, scored


def _pruned(rule: Rule, examples: DataFrame, values: dict[str, Column]) -> tuple[Rule, float, int]:
    """The leading conditions worth keeping, with their precision and coverage on held-back examples."""
    counts = examples.agg(
        *(F.count_if(F.col("poor") & _all(rule[: k + 1], values)).alias(f"p{k}") for k in range(len(rule))),
        *(F.count_if(~F.col("poor") & _all(rule[: k + 1], values)).alias(f"n{k}") for k in range(len(rule))),
    ).first()
    score = lambda k: (counts[f"p{k}"] - counts[f"n{k}"]) / max(1, counts[f"p{k}"] + counts[f"n{k}"])
    best = max(range(len(rule)), key=lambda k: (score(k), -k))
    poor, good = counts[f"p{best}"], counts[f"n{best}"]
    return rule[: best + 1], poor / max(1, poor + good), poor


def learn_rules(
    examples: DataFrame, names: list[str], min_precision: float = 0.9, max_rules: int = 12, max_conditions: int = 4, bins: int = 40
) -> list[Rule]:
    """Ordered rules that recognise poor documents, from ``examples(key, poor, <features>)``.

    A third of the examples, chosen by a hash of ``key``, prunes and judges
    rules grown on the rest. A rule that falls below ``min_precision`` there, or
    covers fewer than three poor examples, is given up and the next one starts
    from another feature; learning ends when no feature is left to start from.
    Without poor or without good examples there are no rules.
    """
    values = {name: F.col(name) for name in names}
    examples = stored(examples.select((F.pmod(F.xxhash64("key"), F.lit(3)) == 0).alias("held_back"), "poor", *names).where("poor is not null"))
    cuts = _thresholds(examples, names, bins)
    rules: list[Rule] = []
    failed: set[str] = set()
    while any(cuts.values()) and len(rules) < max_rules:
        rest = examples.where(F.lit(True) if not rules else verdict(rules, values).isNull())
        rule: Rule = ()
        while len(rule) < max_conditions:
            poor, good, scored = _gains(rest.where(~F.col("held_back") & _all(rule, values)), cuts)
            open_to = (x for x in scored if rule or x[1].feature not in failed)
            gain, condition = max(open_to, key=lambda x: x[0], default=(0.0, None))
            if not poor or not good or gain <= 0:
                break
            rule += (condition,)
        if not rule:
            break
        pruned, precision, covered = _pruned(rule, rest.where("held_back"), values)
        if precision < min_precision or covered < 3:
            failed.add(rule[0].feature)
        else:
            rules.append(pruned)
            failed.clear()
    return rules


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, its ``stats`` and ``rejected_by`` (NULL: kept).

    Rules are learned from ``labels(doc_id, quality)``, where quality 0 marks
    a poor document, joined with the statistics of the labelled documents.
    Statistics cover whole texts and are computed once for every row; a null
    or empty text has zeros everywhere. Labels that are null or lack a document
    teach nothing; without usable labels every document is kept. Repeated rows
    are judged alike, and other columns pass through inside ``row`` untouched.
    """
    measured = stored(docs.select(F.struct("*").alias("row"), text_statistics(F.col("text")).alias("stats")))
    values = features(F.col("stats"))
    known = labels.select(F.col("doc_id").alias("key"), (F.col("quality") == 0).alias("poor"))
    examples = measured.select(F.col("row.doc_id").alias("key"), *(v.alias(k) for k, v in values.items())).join(known, "key")
    rules = learn_rules(examples, list(values))
    return measured.withColumn("rejected_by", verdict(rules, values))


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the learned rules do not reject, columns unchanged."""
    return judge(docs, labels).where("rejected_by is null").select("row.*")
