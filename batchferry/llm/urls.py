"""Judging URLs by rules and, where none fits, by two character language models.

Rules name a host and the start of a path.  The URLs that they accept and reject
train one variable-order Markov model each: the chance of a character is mixed
from what followed its last five characters, the last four, and so on, longer
contexts counting the more the better they are known.  A URL without a rule is
accepted if the accepted model finds it likelier, by the difference of the log
likelihoods per character, than a threshold calibrated on URLs kept from training.

The models are a table with a row for every string that occurs in the training
URLs, so they grow with them.  URLs are scored in blocks, each of which is joined
to the counts of its own strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchferry.llm.common import map_batches, settled, stored, table
from batchferry.llm.lines import LOWER, UPPER

#: Characters of context.
CONTEXT = 5
#: What stands before and after a URL; no character has these numbers.
BEFORE, END = 0x110000, 0x110001
#: Characters of the URLs that are scored together, as a power of two.
BLOCK_BITS = 17
#: How many sightings of a context weigh as much as all shorter ones.
SMOOTHING = 4.0
#: Rules as (verdict, host and start of the path).
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column, both empty without a '://'."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits: its host is the URL's or a parent of it, and
    its path starts the URL's.  A struct of verdict and rule, or null."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, _, start = rule.partition("/")
        found.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}"), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found)


def strings(urls: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of 0, 1, ... CONTEXT + 1 characters that end at each character
    of the URLs, and each character's URL.  A string is two numbers, of its last
    three characters and of those before them, 21 bits each.  The end of a URL
    counts as a character; a null URL is an empty one."""
    texts = [(u or "").lower() for u in urls]
    row = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    place = np.arange(len(row)) + CONTEXT * (row + 1)
    chars = np.full(len(row) + CONTEXT * len(texts), BEFORE + 1)
    is_end = np.append(row[1:] != row[:-1], True)[: len(row)]
    chars[place[is_end]] = END + 1
    chars[place[~is_end]] = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
    low, high = np.zeros((2, CONTEXT + 2, len(row)), np.int64)
    for k in range(CONTEXT + 1):
        low[k + 1], high[k + 1] = low[k], high[k]
        (low if k < 3 else high)[k + 1] |= chars[place - k] << 21 * (k % 3)
    return low, high, row


def numbered(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different strings, and which of them each one is."""
    _, a = np.unique(low, return_inverse=True)
    values, b = np.unique(high, return_inverse=True)
    _, first, which = np.unique(a * len(values) + b, return_index=True, return_inverse=True)
    return low[first], high[first], which


def likelihoods(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log likelihood of each character under one model, from the counts of the
    strings that end at it, by length; starts marks the first characters of URLs."""
    # Every URL has one end, so the last count of its kind is that of all beginnings.
    ends = np.flatnonzero(np.append(starts[1:], True)[: len(starts)])
    chance = (counts[1] + 0.5) / (counts[0] + 128)
    for k in range(1, CONTEXT + 1):
        context = np.roll(counts[k], 1)
        context[starts] = counts[1][ends]
        chance = (counts[k + 1] + SMOOTHING * chance) / (context + SMOOTHING)
    return np.log(chance)


def scores(urls: list[str | None], low: np.ndarray, high: np.ndarray, accepted: np.ndarray, rejected: np.ndarray) -> np.ndarray:
    """Accepted less rejected log likelihood per character, the end counted in,
    from how often each string (low, high) occurs in accepted and rejected URLs."""
    own_low, own_high, row = strings(urls)
    different, _, which = numbered(np.append(low, own_low), np.append(high, own_high))
    starts, gain = np.append(True, row[1:] != row[:-1])[: len(row)], np.zeros(len(row))
    for sign, known in ((1, accepted), (-1, rejected)):
        counts = np.zeros(len(different))
        counts[which[: len(low)]] = known
        gain += sign * likelihoods(counts[which[len(low) :]].reshape(own_low.shape), starts)
    return np.bincount(row, gain, minlength=len(urls)) / np.bincount(row, minlength=len(urls))


def is_counted() -> Column:
    """Whether a URL trains the models; the others of those with a verdict set the threshold."""
    return F.col("url").isNotNull() & F.col("accepted").isNotNull() & (F.pmod(F.xxhash64("url"), F.lit(4)) > 0)


def in_blocks(urls: DataFrame) -> DataFrame:
    """urls with columns size and block: neighbours of about one length, at most
    2 ** BLOCK_BITS characters together unless a single URL is longer."""
    size = F.least(F.ceil(F.log2(F.coalesce(F.length("url"), F.lit(0)) + 1)), F.lit(BLOCK_BITS)).cast("int")
    placed = settled(urls.select("*", size.alias("size"), F.monotonically_increasing_id().alias("at")))
    return placed.withColumn("block", F.expr(f"shiftright(at, {BLOCK_BITS} - size)")).drop("at")


def scored(urls: DataFrame) -> DataFrame:
    """Different urls (url, accepted boolean or null) with their score under
    models of three quarters of those that were accepted or rejected."""
    blocks = in_blocks(urls)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        low, high, row = strings(batch.column("url").to_pylist())
        accepted = np.tile(np.array(batch.column("accepted").to_pylist(), bool)[row], len(low))
        low, high, which = numbered(low.ravel(), high.ravel())
        n = [np.bincount(which, kind, minlength=len(low)).astype(np.int64) for kind in (accepted, ~accepted)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (low, high, *n)], ["low", "high", "accepted", "rejected"])

    def list_strings(own: pa.Table) -> pa.Table:
        low, high, _ = strings(own.column("url").to_pylist())
        low, high, _ = numbered(low.ravel(), high.ravel())
        size, block = (np.full(len(low), own.column(c)[0].as_py()) for c in ("size", "block"))
        return pa.table({"size": pa.array(size, pa.int32()), "block": block, "low": low, "high": high})

    def score(own: pa.Table, known: pa.Table) -> pa.Table:
        found = scores(own.column("url").to_pylist(), *(known.column(c).to_numpy() for c in ("low", "high", "accepted", "rejected")))
        return own.select(["url", "accepted"]).append_column("score", pa.array(found))

    counts = map_batches(blocks.where(is_counted()).select("url", "accepted"), count, "low long, high long, accepted long, rejected long")
    counts = counts.groupBy("low", "high").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    wanted = blocks.groupBy("size", "block").applyInArrow(list_strings, "size int, block long, low long, high long")
    known = wanted.join(counts, ["low", "high"])
    return blocks.groupBy("size", "block").cogroup(known.groupBy("size", "block")).applyInArrow(score, "url string, accepted boolean, score double")


def best_threshold(judged: DataFrame) -> float:
    """Of the scored urls (url, accepted, score) that were kept from training:
    where the mean of the two error rates is least.  If accepted or rejected ones
    are missing in training, everything is accepted."""
    trained = judged.where(is_counted()).agg(F.count_if("accepted"), F.count_if(~F.col("accepted"))).first()
    if not all(trained):
        return -np.inf
    kept = judged.where(F.col("url").isNotNull() & F.col("accepted").isNotNull() & ~is_counted()).select("accepted", F.round("score", 2).alias("score"))
    steps = kept.groupBy("score").agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")).orderBy("score").toPandas()
    good, bad = steps["good"].sum(), steps["bad"].sum()
    if not good or not bad:
        return 0.0
    lost = steps["good"].cumsum() / good + 1 - steps["bad"].cumsum() / bad
    # Thresholds lie midway between two scores; of the best, the nearest to even odds.
    values = steps["score"].to_numpy()
    between = np.concatenate(([values[0] - 0.01], (values[:-1] + values[1:]) / 2, [values[-1] + 0.01]))
    errors = np.concatenate(([1.0], lost))
    best = between[errors <= errors.min() + 1e-12]
    return float(best[np.abs(best).argmin()])


def judged_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """pages (url) with host, path, rule, score and verdict for every row, with
    models trained on the URLs that the rules decide.  Columns of those names
    are replaced; a null URL is judged as an empty one."""
    host, path = parts("url")
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "score", "verdict")]
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    different = pages.select("url").distinct().select("url", host.alias("host"), path.alias("path"))
    judged = stored(scored(different.select("url", (rule.verdict == "allow").alias("accepted"))), "url-scores")
    found = judged.select(F.col("url").alias("scored_url"), "score")
    ruled = pages.select(*kept, host.alias("host"), path.alias("path")).withColumn("rule", rule)
    verdict = F.coalesce("rule.verdict", F.when(F.col("score") >= best_threshold(judged), "allow").otherwise("block"))
    joined = ruled.join(found, F.col("url").eqNullSafe(F.col("scored_url")), "left").drop("scored_url")
    return joined.withColumn("verdict", verdict).withColumn("rule", F.col("rule.rule"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    judged = judged_urls(table(spark, data_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
