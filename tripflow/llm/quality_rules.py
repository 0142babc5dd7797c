"""Quality rules as a learnt decision list: conjunctions of thresholds on text statistics, as Spark conditions.

Everything here is DataFrame or SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import kept
from tripflow.llm.labelled import training_rows

#: Statistics that rules may name: shares of words or characters, so that length alone decides nothing.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
}
#: Thresholds tried for each statistic: quantiles of the labelled documents.
QUANTILES = [k / 20 for k in range(1, 20)]


def statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """`keep` and word_chars, n_words, n_symbols, n_dup_lines, n_repeat_words and more counts of each text.

    Words are runs of other characters than ASCII white space. Windows of three words are compared by
    64-bit hashes: sorted, equal ones stand side by side, and their places tell how many words they cover.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        *keep,
        F.expr(r"filter(split(coalesce(text, ''), '[\\x20\\x09-\\x0D]+'), w -> w != '')").alias("words"),
        F.expr(r"transform(filter(split(coalesce(text, ''), '\\n'), l -> l rlike '[^\\x20\\x09-\\x0D]'), l -> xxhash64(l))").alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit("[!?]")).cast("long").alias("n_marks"),
    )
    windows = """transform(array(transform(words, w -> xxhash64(w))), h -> if(size(h) < 3, array(),
        transform(sequence(0, size(h) - 3), i -> struct(xxhash64(h[i], h[i + 1], h[i + 2]) AS k, i AS i))))[0]"""
    twice = """if(size(array_distinct(windows.k)) = size(windows), array(), transform(array(array_sort(windows)), s ->
        array_sort(transform(filter(s, (x, j) -> (j > 0 AND s[greatest(j - 1, 0)].k = x.k)
            OR (j < size(s) - 1 AND s[least(j + 1, size(s) - 1)].k = x.k)), x -> x.i)))[0])"""
    covered = "aggregate(twice, struct(0L AS n, -3 AS last), (a, i) -> struct(a.n + least(3, i - a.last) AS n, i AS last), a -> a.n)"
    return (
        split.withColumn("windows", F.expr(windows))
        .withColumn("twice", F.expr(twice))
        .select(
            *keep,
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            "n_symbols",
            F.expr("cast(size(lines) - size(array_distinct(lines)) as long)").alias("n_dup_lines"),
            F.expr(covered).alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            "n_capitals",
            "n_marks",
        )
    )


Condition = tuple[str, str, float]  # feature, `<=` or `>`, threshold


def condition(rule: list[Condition]) -> str:
    """The conjunction as SQL over the features."""
    return " AND ".join(f"{name} {sign} {value!r}D" for name, sign, value in rule)


def learn(rows: DataFrame, precision: float = 0.8, most_rules: int = 8, most_conditions: int = 3) -> list[list[Condition]]:
    """Rules that tell label 0, in order, by sequential covering.

    `rows` has label, fold and the features. A rule grows on folds 1 to 3 by the condition with the largest
    information gain, and loses last conditions as long as it is no less precise on the rest. It joins the
    list if it is right about a share of `precision` there; what it covers is then left out. Every step
    is one aggregation to a count for each feature and threshold.
    """
    names = list(FEATURES)
    cuts = rows.agg(*[F.percentile_approx(n, QUANTILES, 10_000).alias(n) for n in names]).first()
    if cuts[0] is None:
        return []
    cuts = {n: sorted(set(cuts[n])) for n in names}
    bins = [f"size(filter(array({', '.join(f'{c!r}D' for c in cuts[n])}), c -> {n} > c))" for n in names]
    rows = kept(rows.withColumn("bins", F.expr(f"array({', '.join(bins)})")).coalesce(2))

    def best(grown: DataFrame) -> tuple[float, Condition | None]:
        found = grown.select("label", F.posexplode("bins").alias("f", "b")).groupBy("f", "b").agg(F.count("*").alias("n"), F.sum(1 - F.col("label")).alias("bad")).collect()
        gain, chosen = 0.0, None
        for f, name in enumerate(names):
            cells = {r["b"]: (r["n"], r["bad"]) for r in found if r["f"] == f}
            total, bad = (sum(c[k] for c in cells.values()) for k in (0, 1))
            n = k = 0
            for b, cut in enumerate(cuts[name]):  # bin b lies at or under cut b
                n, k = n + cells.get(b, (0, 0))[0], k + cells.get(b, (0, 0))[1]
                for sign, hit, right in (("<=", n, k), (">", total - n, total and bad - k)):
                    if right and (new := right * (math.log2(right / hit) - math.log2(bad / total))) > gain + 1e-9:
                        gain, chosen = new, (name, sign, cut)
        return gain, chosen

    rules: list[list[Condition]] = []
    left = rows
    while len(rules) < most_rules:
        rule: list[Condition] = []
        grown = left.where("fold < 4")
        while len(rule) < most_conditions and (found := best(grown)[1]):
            rule.append(found)
            grown = grown.where(condition([found]))
        if not rule:
            break
        parts = [rule[: k + 1] for k in range(len(rule))]
        counts = left.where("fold = 4").agg(*[F.count_if(F.expr(f"{condition(p)} AND label = {y}")) for p in parts for y in (0, 1)]).first()
        worth = [((counts[2 * k] + 1) / (counts[2 * k] + counts[2 * k + 1] + 2), -k) for k in range(len(parts))]
        value, k = max(worth)
        if value < precision:
            break
        rules.append(parts[-k])
        left = left.where(f"NOT ({condition(parts[-k])})")
    return rules


def first_rule(rules: list[list[Condition]]) -> Column:
    """The first rule that holds, as text; NULL if none does."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        text = " and ".join(f"{name} {sign} {value:.4g}" for name, sign, value in rule)
        found = F.when(F.expr(condition(rule)), text).otherwise(found)
    return found


def judged(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """doc_id, counts, base_failed, rule and kept of every document.

    A text fails the base check with fewer than 50 words or over half of them in repeated windows. Others are
    kept unless a rule learnt from about `most` labelled documents holds. A NULL text has no words.
    """
    with_features = lambda df: df.withColumns({name: F.expr(sql) for name, sql in FEATURES.items()})
    known = with_features(statistics(training_rows(docs, labels, "quality", most), "label", "fold"))
    rules = learn(kept(known.select("label", "fold", *FEATURES)))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return (
        with_features(statistics(docs, "doc_id"))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), first_rule(rules).alias("rule"))
        .withColumn("kept", F.expr("NOT base_failed AND rule IS NULL"))
    )
