"""Mixing of sources to target weights by temperature."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.storage import stored
from lakekit.sources.tables import read_table

HASH_STEPS = 1024


def _exponent(spark: SparkSession, totals: DataFrame, repetition_limit: float, entropy: float | None) -> float:
    """Bisect the exponent in [0, 1]; each step is one aggregate over the table of sources.

    The exponent is the least one whose flattest-to-largest repetition stays within the
    limit or, when ``entropy`` is given, the greatest one whose weights reach that share
    of the greatest possible entropy.
    """
    share = F.col("tokens") / F.col("all_tokens")
    low, high = 0.0, 1.0
    for _ in range(24):
        a = (low + high) / 2
        power = F.pow(share, F.lit(a))
        if entropy is None:
            most = totals.agg(F.max(F.pow(share, F.lit(a - 1))) / F.min(F.pow(share, F.lit(a - 1)))).first()[0]
            enough = most is None or most <= repetition_limit
            low, high = (low, a) if enough else (a, high)
        else:
            z, moment, n = totals.agg(F.sum(power), F.sum(power * F.log(share)), F.count(F.lit(1))).first()
            even = n < 2 or (math.log(z) - a * moment / z) >= entropy * math.log(n)
            low, high = (a, high) if even else (low, a)
    return high if entropy is None else low


def training_order(seed: int = 7) -> list[Column]:
    """What the rows of ``mixed_order`` are sorted by: their block, and a hash of each use within it."""
    return [F.col("mix_block"), F.xxhash64("doc_id", "mix_pass", F.lit(seed))]


def estimated_tokens() -> Column:
    """About how many tokens a tokenizer cuts ``text`` into, in any script; at least 1.

    A Han, kana or Hangul character counts one, and so does each run of other letters, of up to three digits, or of other characters.
    """
    single = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}"
    pieces = rf"[{single}]|[\p{{L}}\p{{M}}&&[^{single}]]+|\p{{N}}{{1,3}}|[^\s\p{{L}}\p{{M}}\p{{N}}]+"
    return F.greatest(F.lit(1), F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(pieces))).cast("long")


def mixed_order(docs: DataFrame, repetition_limit: float = 2.0, entropy: float | None = None,
                budget: int | None = None, block_tokens: int = 4_000_000, seed: int = 7, tokens: Column | None = None) -> DataFrame:
    """Repeat documents so that sources take tempered shares of the tokens, in blocks that each hold the mixture.

    A source with share p of the tokens gets a weight in proportion to p**a.  The exponent a
    is bisected until no source is repeated more than ``repetition_limit`` times as often as
    another or, with ``entropy`` (a fraction of the entropy of equal weights), until the weights reach it.
    ``budget`` is the number of tokens to give out; by default the fewest that use every
    document at least once, so nothing is lost.  With a smaller budget a source may be
    used in part.  ``tokens`` is the number of tokens of each row, such as ``token_counts`` gives; by default
    it is estimated from the text.

    Each pass over a source is a permutation by hash; the last, partial pass takes the
    documents below a hash value at which the source's budget is met (interpolated within
    1/1024 of the source).  Places are even over the whole output, so each block has the mixture.

    Returns the input columns and ``mix_pass`` (0 for the first use), ``mix_block`` (which
    replace input columns of those names), range-partitioned and sorted by block.  A null
    source is a source of its own; rows that repeat an id are used alike.
    """
    spark, columns = docs.sparkSession, docs.columns
    tokens = estimated_tokens() if tokens is None else F.greatest(F.lit(1), tokens).cast("long")
    place = lambda nth: (F.pmod(F.xxhash64("doc_id", F.lit(seed), nth), F.lit(1 << 40)) / float(1 << 40))
    # The step of the last pass depends on its number, so steps are counted for the hash that every pass shares.
    common = place(F.lit(0).cast("long"))
    steps = stored(docs.select("source", tokens.alias("tokens"), F.floor(common * HASH_STEPS).alias("step"))
                   .groupBy("source", "step").agg(F.sum("tokens").alias("tokens")), "mix-steps")
    all_tokens = steps.agg(F.sum("tokens")).first()[0] or 0
    totals = stored(steps.groupBy("source").agg(F.sum("tokens").alias("tokens"))
                    .withColumn("all_tokens", F.lit(all_tokens)), "mix-sources")
    a = _exponent(spark, totals, repetition_limit, entropy)

    share = F.col("tokens") / F.col("all_tokens")
    least, z = totals.agg(F.min(F.pow(share, F.lit(a - 1))), F.sum(F.pow(share, F.lit(a)))).first()
    scale = 1.0 if not all_tokens else (1 / least if budget is None else budget / all_tokens / z)
    passes = totals.select("source", "tokens", (F.lit(scale) * F.pow(share, F.lit(a - 1))).alias("uses"))
    # Guard against a use count such as 0.9999999 for the source that is passed once.
    passes = passes.withColumn("uses", F.when(F.abs(F.col("uses") - F.round("uses")) < 1e-6, F.round("uses"))
                               .otherwise(F.col("uses")))

    spread = (steps.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("step", F.col("tokens").alias("n")))).alias("steps")))
    reach = F.aggregate(
        "steps", F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("cut")),
        lambda acc, s: F.when(acc["sum"] >= F.col("goal"), acc).otherwise(F.struct(
            (acc["sum"] + s["n"]).alias("sum"),
            ((s["step"] + F.least(F.lit(1.0), (F.col("goal") - acc["sum"]) / s["n"])) / HASH_STEPS).alias("cut"))))
    recipe = (passes.join(spread, passes["source"].eqNullSafe(spread["source"])).drop(spread["source"])
              .withColumn("goal", (F.col("uses") - F.floor("uses")) * F.col("tokens"))
              .select(F.col("source").alias("mix_source"), F.col("uses").alias("mix_uses"), reach["cut"].alias("mix_cut")))
    recipe = stored(recipe, "mix-recipe")

    blocks = max(1, math.ceil((recipe.join(totals, recipe["mix_source"].eqNullSafe(totals["source"]))
                               .agg(F.sum(F.col("mix_uses") * F.col("tokens"))).first()[0] or 0) / block_tokens))
    whole = F.floor("mix_uses").cast("int")
    times = whole + F.when(common < F.col("mix_cut"), 1).otherwise(0)
    # The input row travels as one value, so its column names cannot clash with those made here.
    rows = docs.select("doc_id", "source", F.struct(*[docs[c] for c in columns]).alias("row"))
    out = (rows.join(recipe, rows["source"].eqNullSafe(recipe["mix_source"])).withColumn("mix_times", times)
           .where(F.col("mix_times") > 0)
           .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.col("mix_times") - 1))))
    # The last pass orders its documents by the shared hash, squeezed into the part of the pass that is used.
    turn = F.when(F.col("mix_pass") == whole, common).otherwise(place(F.col("mix_pass").cast("long") + 1))
    when = (F.col("mix_pass") + turn) / F.greatest(F.col("mix_uses"), whole + F.col("mix_cut"))
    out = out.withColumn("mix_block", F.least(F.lit(blocks - 1), F.floor(when * blocks)).cast("long"))
    return (out.withColumn("mix_order", training_order(seed)[1]).repartitionByRange("mix_block", "mix_order")
            .sortWithinPartitions("mix_block", "mix_order")
            .select(*[F.col("row")[c].alias(c) for c in columns if c not in ("mix_pass", "mix_block")], "mix_pass", "mix_block"))


def mixed_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training order of ``documents``: each use of a document, its pass and its block."""
    docs = read_table(spark, tables_dir, "documents")
    return mixed_order(docs).select("doc_id", "source", "mix_pass", "mix_block")


def mix(docs: DataFrame) -> DataFrame:
    """The documents in training order, repeated by their source's weight, with no columns added."""
    return mixed_order(docs).select(*docs.columns)
