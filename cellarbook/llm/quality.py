"""Quality rules: text statistics and robust multivariate outliers, in DataFrame operations only.

Documents of one language and source are compared with each other; where these
are few, with all of their language, or with all there are.  The
minimum-covariance-determinant estimate finds the centre and spread of the
most concentrated part of each group, so junk does not shift the yardstick it
is measured with; documents far from it by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.tables import written

SPACE = " \t\n\x0b\f\r"
GROUP = ("lang", "source")
#: What the documents of a group have in common, from the narrowest to the group of all.
LEVELS = (GROUP, GROUP[:1], ())

#: The transformed statistics, and the least spread that each is taken to have.
VECTOR = {
    "log_word_length": ("ln(word_chars / n_words)", 0.12),
    "log_symbols": ("ln(1 + 100D * n_symbols / word_chars)", 0.5),
    "repeated_lines": ("n_dup_lines / (n_lines + 4D)", 0.1),
}

#: The covariance of the central three quarters of normal data, in three dimensions, is smaller than that of all by this factor.
CONSISTENCY = 1.6

#: Squared distance that one in a thousand ordinary texts exceeds: the 99.9% quantile of the chi-square distribution for three statistics.
FAR = 16.27


def text_statistics(docs: DataFrame, window: int = 5) -> DataFrame:
    """Counts over the whole text: words, their characters, symbols, repeated lines and words in repeated windows."""
    text = docs.select("doc_id", *GROUP, F.coalesce("text", F.lit("")).alias("text"))
    stripped = F.btrim("text", F.lit(SPACE))
    words = text.withColumn("words", F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, r"[ \t-\r]+")))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    counted = words.select(
        "doc_id", *GROUP,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    runs = F.transform(F.sequence(F.lit(0), F.size("hashes") - window), lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(window)]))
    windows = counted.select(
        "doc_id", *GROUP, "n_words", "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("hashes") >= window, runs).alias("runs"),
    )
    # Only texts that repeat a window at all have their windows sorted.
    placed = windows.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))))).drop("runs")
    twice = F.filter("placed", lambda x, i: F.coalesce(x["run"] == F.get("placed", i - 1)["run"], F.lit(False)) | F.coalesce(x["run"] == F.get("placed", i + 1)["run"], F.lit(False)))
    starts = placed.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["at"]))).drop("placed")
    new_words = F.transform("starts", lambda at, i: F.least(F.coalesce(F.get("starts", i + 1) - at, F.lit(window)), F.lit(window)))
    return starts.withColumn("n_repeat_words", F.coalesce(F.aggregate(new_words, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")).drop("starts")


def _distance(means: list[Column], factor: list[list[Column]], values: list[Column]) -> Column:
    """Squared Mahalanobis distance by forward substitution with a Cholesky factor."""
    solved: list[Column] = []
    for k, value in enumerate(values):
        rest = value - means[k]
        for j in range(k):
            rest = rest - factor[k][j] * solved[j]
        solved.append(rest / factor[k][k])
    return sum((z * z for z in solved), F.lit(0.0))


def _group(level: tuple[str, ...]) -> Column:
    """The group of a document at one of the `LEVELS`; null languages and sources are values like others."""
    return F.struct(F.lit(len(level)).alias("level"), *[F.when(F.lit(g in level), F.col(g)).alias(g) for g in GROUP])


def _estimates(vectors: DataFrame, inside: Column, scale: float) -> DataFrame:
    """Per group the mean of the rows `inside` and the Cholesky factor of their covariance, each spread at its least value or above."""
    names = list(VECTOR)
    sums = [F.avg(F.when(inside, F.col(a))).alias(f"m_{a}") for a in names]
    sums += [F.covar_pop(F.when(inside, F.col(a)), F.when(inside, F.col(b))).alias(f"c_{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1]]
    out = vectors.groupBy("group").agg(*sums)
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = F.col(f"c_{a}_{b}") * scale + (F.lit(VECTOR[a][1] ** 2) if i == j else F.lit(0.0))
            for k in names[:j]:
                rest = rest - F.col(f"f_{a}_{k}") * F.col(f"f_{b}_{k}")
            out = out.withColumn(f"f_{a}_{b}", F.sqrt(rest) if i == j else rest / F.col(f"f_{b}_{b}"))
    return out.select("group", *[f"m_{a}" for a in names], *[f"f_{a}_{b}" for i, a in enumerate(names) for b in names[: i + 1]])


def _measured(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """The rows of groups that have estimates, with their squared `distance`."""
    names = list(VECTOR)
    factor = [[F.col(f"f_{a}_{b}") for b in names[: i + 1]] for i, a in enumerate(names)]
    distance = _distance([F.col(f"m_{a}") for a in names], factor, [F.col(a) for a in names])
    return vectors.join(estimates, "group").select(*vectors.columns, distance.alias("distance"))


def robust_outliers(vectors: DataFrame, min_group: int, central: float = 0.75, steps: int = 3) -> DataFrame:
    """Adds the squared robust `distance` of each row from its group: the narrowest of at least `min_group` rows, or all rows.

    Starts at the medians and concentrates: each step re-estimates centre and
    covariance from the share `central` of each group that lies nearest.
    Quantiles are exact over rounded values, of which there are few, so hot
    groups are summed up before the shuffle and reruns agree.
    """
    names = list(VECTOR)
    members = vectors.select(*names, F.explode(F.array(*[_group(level) for level in LEVELS])).alias("group"))
    medians = members.groupBy("group").agg(F.count("*").alias("n_group"), *[F.percentile(F.round(a, 2), F.lit(0.5)).alias(f"m_{a}") for a in names])
    start = [(F.lit(VECTOR[a][1]) if i == j else F.lit(0.0)).alias(f"f_{a}_{b}") for i, a in enumerate(names) for j, b in enumerate(names[: i + 1])]
    estimates = medians.where((F.col("n_group") >= min_group) | (F.col("group.level") == 0)).drop("n_group").select("*", *start).transform(written)
    large = estimates.select("group")
    for _ in range(steps):
        near = _measured(members, estimates).withColumn("near", F.round(F.log1p("distance"), 2))
        cuts = near.groupBy("group").agg(F.percentile("near", F.lit(central)).alias("cut")).transform(written)
        estimates = _estimates(near.join(cuts, "group"), F.col("near") <= F.col("cut"), CONSISTENCY).transform(written)
    judged = vectors
    for level in LEVELS[:-1]:
        found = f"group_{len(level)}"
        judged = judged.join(large.select(F.col("group").alias(found)), _group(level) == F.col(found), "left")
    judged = judged.select(*vectors.columns, F.coalesce(*[f"group_{len(level)}" for level in LEVELS[:-1]], _group(())).alias("group"))
    return _measured(judged, estimates).drop("group")


def quality_rules(docs: DataFrame, min_words: int = 10, max_repeated: int = 20, max_distance: float = FAR, min_group: int = 30) -> DataFrame:
    """Statistics and verdict of every document.

    `base_failed` marks texts of under `min_words` words or with over
    `max_repeated` percent of them in repeated five-word windows.  The others
    are `kept` unless their squared robust distance exceeds `max_distance`.
    It is taken from the texts of their language and source; where under
    `min_group` of these pass, from those of the language, and where these are
    too few as well, from all.  Null languages and sources form groups of their
    own.  A null or empty text has no words and fails; repeated rows are judged
    alike.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    counts = text_statistics(docs).withColumn("base_failed", failed)
    counts = counts.select("*", *[F.when(~F.col("base_failed"), F.expr(x)).alias(a) for a, (x, _) in VECTOR.items()]).transform(written)
    passed = robust_outliers(counts.where(~F.col("base_failed")), min_group)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return passed.select(*columns, (F.col("distance") <= max_distance).alias("kept"), "distance").unionByName(
        counts.where("base_failed").select(*columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    )
