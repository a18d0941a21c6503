"""Finding credentials in texts, with Spark functions only.

Three patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings.  Two first-order character models, one of random strings and
one of ordinary identifiers and words, judge every other long token by its
log-likelihood ratio and add those that look random.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")

# Tokens that the character models judge, and what they learn from.
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
WORD = "[A-Za-z0-9+/_=-]{6,}"
TRAINING_TEXTS = 20_000
# A token is random if its mean log-likelihood ratio for each character pair exceeds this.
# In documents kept from training, one in a thousand names joined from words scored above 0.25, and random keys of 20 to 40
# characters above 1.1, or above 0.5 if they hold capitals and digits alone.
LEAST_RATIO = 0.7
_CHARACTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_BLOCK = 256


class CharacterModels(NamedTuple):
    """Log-likelihood ratio, random against ordinary, of every pair of characters."""

    ratios: list[float]


def _running_totals(numbers: Column) -> Column:
    """Sums before each element.  Totals of blocks come first, so long lists take no quadratic time."""
    def before(values: Column, start: Column) -> Column:
        made = F.aggregate(values, F.struct(F.expr("cast(array() as array<int>)").alias("out"), start.cast("int").alias("sum")),
                           lambda s, x: F.struct(F.concat(s["out"], F.array(s["sum"])).alias("out"), (s["sum"] + x).alias("sum")))
        return made["out"]

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _BLOCK).cast("int")),
                         lambda b: F.slice(numbers, b * _BLOCK + 1, F.lit(_BLOCK)))
    totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, x: a + x))
    return F.flatten(F.zip_with(blocks, before(totals, F.lit(0)), before))


def _matches(text: Column, pattern: str, kind: str, group: int = 0) -> Column:
    """Every match as (start, end, rank of the kind, value), in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    between = F.split(text, pattern, -1)
    sizes = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda a, b: F.length(a) + F.length(b))
    starts = F.zip_with(_running_totals(sizes), between, lambda total, a: total + F.length(a))
    spans = F.zip_with(F.slice(starts, F.lit(1), F.size(found)), F.arrays_zip(found.alias("m"), values.alias("v")), lambda start, x: F.struct(
        start.alias("start"), (start + F.length(x["m"])).alias("end"), F.lit(KINDS.index(kind)).alias("kind"), x["v"].alias("value")))
    none = F.expr("cast(array() as array<struct<start: int, end: int, kind: int, value: string>>)")
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _base(text: Column) -> dict[str, Column]:
    return {"assign": F.filter(_matches(text, ASSIGNED, "assign", 2), lambda x: F.length(x["value"]) >= ASSIGNED_CHARS),
            "access": _matches(text, ACCESS_KEY, "access"), "hex": _matches(text, HEX, "hex")}


def _pairs(token: Column) -> Column:
    """Positions of a token's neighbouring characters in the table of pairs."""
    at = lambda i: F.instr(F.lit(_CHARACTERS), F.substring(token, i, F.lit(1))) - 1
    return F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda i: at(i) * len(_CHARACTERS) + at(i + 1))


def train_character_models(df: DataFrame, text_col: str = "text", texts: int = TRAINING_TEXTS) -> CharacterModels:
    """Models from about ``texts`` texts, chosen by hash and read whole.

    Random samples are digests of the texts, written in Base64, so they owe nothing to what
    the patterns know.  Tokens of the texts are labelled ordinary, but for those patterns find.
    What reaches the driver is at most one row for each pair of characters.
    """
    total = df.count()
    share = min(1.0, texts / max(total, 1))
    text = F.col(f"`{text_col}`").cast("string")
    sample = df.select(text.alias("text")).where((F.pmod(F.xxhash64("text"), F.lit(1 << 30)) <= int(share * (1 << 30))) & F.col("text").isNotNull())
    found = F.concat(*_base(F.col("text")).values())
    rows = sample.select(F.base64(F.unhex(F.sha2("text", 512))).alias("digest"), F.transform(found, lambda x: x["value"]).alias("found"), F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    named = rows.select(F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("random"), F.rtrim("digest", F.lit("=")).alias("token"))),
        F.transform(F.array_except("words", "found"), lambda v: F.struct(F.lit(False).alias("random"), v.alias("token"))))).alias("x"))
    # Tokens that hold a found value, such as the whole assignment, are no ordinary words.
    ordinary = named.select("x.*").where("length(token) > 1").where(F.col("random") | ~F.col("token").rlike(f"{ACCESS_KEY}|{HEX}|(?i:password|passwd|secret|token|key)[=]"))
    counts = {(r.random, r.pair): r.n for r in ordinary.select("random", F.explode(_pairs(F.col("token"))).alias("pair")).groupBy("random", "pair").agg(F.count(F.lit(1)).alias("n")).collect()}
    return CharacterModels(_ratios(counts))


def _ratios(counts: dict[tuple[bool, int], int]) -> list[float]:
    """Conditional log-likelihood ratios with one added to every count."""
    from math import log

    n = len(_CHARACTERS)
    log_share = {}
    for label in (True, False):
        for a in range(n):
            row = [counts.get((label, a * n + b), 0) + 1 for b in range(n)]
            for b in range(n):
                log_share[label, a * n + b] = log(row[b] / sum(row))
    return [log_share[True, pair] - log_share[False, pair] for pair in range(n * n)]


def with_secrets(df: DataFrame, models: CharacterModels, text_col: str = "text") -> DataFrame:
    """``df`` with ``secrets``: all spans as (start, end, kind, value) by start and then kind.

    ``kind`` is an index into ``KINDS``; positions are code points, the end not
    included.  Tokens that overlap a pattern's match or have no letter are not judged
    by the models.  A null text has no secrets.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = df.withColumn("_secrets_base", F.concat(*_base(text).values())).withColumn("_secrets_tokens", F.when(text.rlike(TOKEN), F.filter(
        _matches(text, TOKEN, "random"), lambda x: x["value"].rlike("[A-Za-z]"))))
    table = F.array(*[F.lit(float(r)) for r in models.ratios])

    def score(token: Column) -> Column:
        return F.aggregate(_pairs(token), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / (F.length(token) - 1)

    free = lambda x: ~F.exists("_secrets_base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    random = F.when(F.size("_secrets_tokens") > 0, F.filter("_secrets_tokens", lambda x: free(x) & (score(x["value"]) > LEAST_RATIO)))
    every = F.concat("_secrets_base", F.coalesce(random, F.slice("_secrets_base", F.lit(1), F.lit(0))))
    order = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])
    return rows.withColumn("secrets", F.array_sort(every, order)).drop("_secrets_base", "_secrets_tokens")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
