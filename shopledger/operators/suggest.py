"""Category suggestions for debits that no rule classifies, learned from stored categories.

A naive Bayes model over description words and over traits every debit has: its
account, the size of its amount and its day of the month.

* training: stored categories joined to their bank rows; words and traits are
  counted per category in one pass (a marker token per debit counts the debits);
* scoring: ``log P(c) + sum over words of log((n(w, c) + 1) / (N(c) + V))``, and
  for each trait ``log((n(t, c) + 1) / (debits(c) + values of the trait))``.
  Words and traits that no stored debit has say nothing and are left out.
  Candidates are the categories that share a word with the debit, or all
  categories when none does, as with cheques and blank descriptions.

Counts of words and accounts are joined by key; a very common one is a skewed key
that adaptive execution splits. What is known of each category has a bounded size
and travels with the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.text import fold
from shopledger.sources.tables import materialize


# Marker token added once to every description, so word counts also count documents.
_DOC = ""
# Traits by the column they are read from. Their tokens hold a colon, which words never do.
_TRAITS = {
    "account_id": lambda account: account,
    "amount": lambda amount: F.floor(2 * F.log2(F.abs(amount).cast("double"))),
    "transaction_date": F.dayofmonth,
}


def _trait_tokens(df: DataFrame) -> dict[str, Column]:
    """One token for each trait whose column the table has; a missing value is a value of its own."""
    return {
        name: F.concat(F.lit(f"{name}:"), F.coalesce(trait(F.col(name)).cast("string"), F.lit("")))
        for name, trait in _TRAITS.items()
        if name in df.columns
    }


def description_words(description: Column) -> Column:
    """Distinct folded words of three or more letters; digits and punctuation separate words."""
    words = F.filter(F.split(F.regexp_replace(fold(description), r"[^a-z]+", " "), " "), lambda w: F.length(w) >= 3)
    return F.array_distinct(words)


def train_word_model(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Word and account counts per category, and what is known of each category, from stored categories.

    Returns ``(counts[word, category, n], categories[category, log_prior, log_denominator, traits, trait_denominators])``;
    ``traits`` maps amount and day tokens to ``log(n + 1)``. One pass over the labelled
    rows: each contributes its words and traits plus one marker token, whose count per
    category is the number of labelled debits.
    """
    labelled = classified.filter(F.col("category").isNotNull())
    others = F.array(F.lit(_DOC), *_trait_tokens(labelled).values())
    tokens = labelled.select(
        "category", F.explode(F.concat(F.coalesce(description_words(F.col("description")), F.array()), others)).alias("word")
    )
    counts = materialize(tokens.groupBy("word", "category").agg(F.count(F.lit(1)).alias("n")))
    kind = F.substring_index("word", ":", 1)
    is_trait = F.col("word").contains(":")
    words = counts.filter(~is_trait & (F.col("word") != _DOC))
    docs = counts.filter(F.col("word") == _DOC).select("category", F.col("n").alias("docs"))
    vocab = words.select(F.countDistinct("word")).scalar()
    all_docs = docs.select(F.sum("docs")).scalar()
    totals = words.groupBy("category").agg(F.sum("n").alias("total"))
    small = counts.filter(is_trait & (kind != "account_id"))
    traits = small.groupBy("category").agg(
        F.map_from_entries(F.collect_list(F.struct("word", F.log(F.col("n") + 1)))).alias("traits")
    )
    values = counts.filter(is_trait).groupBy(kind.alias("kind")).agg(F.countDistinct("word").alias("values"))
    sizes = values.agg(F.collect_list(F.struct("kind", "values"))).scalar()
    cats = (
        docs.join(totals, "category", "left")
        .join(traits, "category", "left")
        .withColumn("sizes", sizes)
        .select(
            "category",
            F.log(F.col("docs") / all_docs).alias("log_prior"),
            F.log(F.coalesce(F.col("total"), F.lit(0)) + vocab).alias("log_denominator"),
            "traits",
            F.map_from_entries(
                F.transform("sizes", lambda s: F.struct(s["kind"], F.log(F.col("docs") + s["values"])))
            ).alias("trait_denominators"),
        )
    )
    return counts.filter((F.col("word") != _DOC) & (~is_trait | (kind == "account_id"))), cats


def suggest_categories(unclassified: DataFrame, word_counts: DataFrame, categories: DataFrame) -> DataFrame:
    """Best suggested category per debit with its probability among the candidate categories.

    Every debit of a table with accounts, amounts or dates gets a suggestion. Where
    there are only descriptions, those without a known word get none. The debit's own
    columns travel through the scoring aggregation, so the result needs no join back
    to the debits.
    """
    keep = [c for c in unclassified.columns if c != "id"]
    traits = _trait_tokens(unclassified)
    account = [traits["account_id"]] if "account_id" in traits else []
    words = F.coalesce(description_words(F.col("description")), F.array().cast("array<string>"))
    tokens = unclassified.select(
        "id", *keep, F.explode_outer(F.concat(words, F.array(*account).cast("array<string>"))).alias("word")
    )
    known = word_counts.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("category", F.log(F.col("n") + 1)))).alias("known")
    )
    is_word = ~F.col("word").contains(":")
    debits = (
        tokens.join(known, "word", "left")
        .groupBy("id")
        .agg(
            F.collect_list(F.when(is_word, F.col("known"))).alias("_words"),
            F.collect_list(F.when(~is_word, F.col("known"))).alias("_account"),
            *[F.first(c).alias(c) for c in keep],
        )
    )
    if not traits:
        debits = debits.filter(F.size("_words") > 0)

    def total(maps: str, category: Column) -> Column:
        return F.aggregate(maps, F.lit(0.0), lambda sum_, m: sum_ + F.coalesce(m[category], F.lit(0.0)))

    def score(c: Column) -> Column:
        parts = c["log_prior"] + total("_words", c["category"]) - F.size("_words") * c["log_denominator"]
        parts += total("_account", c["category"])
        for name in traits:
            token = F.col(f"_{name}")
            likely = F.coalesce(c["traits"][token], F.lit(0.0)) - c["trait_denominators"][F.lit(name)]
            parts += F.when(token.isNotNull(), likely).otherwise(0.0)
        return parts

    model = categories.agg(F.collect_list(F.struct(*categories.columns))).scalar()
    candidates = F.filter(
        F.col("_model"), lambda c: (F.size("_words") == 0) | F.exists("_words", lambda m: F.map_contains_key(m, c["category"]))
    )
    # The smallest of these is the highest score; equal scores go to the first category.
    scored = debits.withColumn("_model", model)
    for name, token in traits.items():
        in_model = F.exists("_model", lambda c: F.coalesce(F.map_contains_key(c["traits"], token), F.lit(False)))
        scored = scored.withColumn(f"_{name}", F.when(F.size("_account") > 0 if name == "account_id" else in_model, token))
    scored = scored.withColumn(
        "_scores", F.transform(candidates, lambda c: F.struct((-score(c)).alias("cost"), c["category"].alias("category")))
    )
    best = scored.withColumn("_best", F.array_min("_scores")).filter(F.col("_best").isNotNull())
    mass = F.aggregate("_scores", F.lit(0.0), lambda sum_, s: sum_ + F.exp(F.col("_best.cost") - s["cost"]))
    return best.select("id", *keep, F.col("_best.category").alias("suggested_category"), (1.0 / mass).alias("confidence"))


def unclassified_words(unclassified: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent description words among debits no rule classifies, per account.

    Counts each word once per debit, with the absolute amount of those debits;
    ties go to the larger amount, then the word. Candidates for new rules.
    """
    words = unclassified.select("account_id", "amount", F.explode(description_words(F.col("description"))).alias("word"))
    agg = words.groupBy("account_id", "word").agg(
        F.count(F.lit(1)).alias("debits"), F.sum(F.abs("amount")).cast("decimal(22,2)").alias("total")
    )
    w = Window.partitionBy("account_id").orderBy(F.col("debits").desc(), F.col("total").desc(), F.col("word"))
    return agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "account_id", "rank", "word", "debits", "total"
    )
