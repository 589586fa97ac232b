"""Holders under different ids with almost the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.text import clean_name, digits_only
from lastro.operators.stored import stored

MAX_EDITS = 2


def name_forms(holders: DataFrame) -> DataFrame:
    """Distinct (holder id, name form): forms are composed (NFC), trimmed,
    single-spaced and in lower case."""
    return (
        holders.select(digits_only(F.col("cnpj")).alias("cnpj"), "nome")
        .where((F.col("cnpj") != "") & F.col("nome").isNotNull())
        .distinct()
        .select("cnpj", F.lower(clean_name(F.col("nome"))).alias("form"))
        .where("form != ''")
        .distinct()
    )


def _shortened(form: F.Column) -> F.Column:
    """Hashes of ``form`` and of all that is left of it without one or two characters."""

    def without(text: F.Column, i: F.Column) -> F.Column:
        """``text`` without its character at place ``i``; place 0 takes nothing away."""
        return F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))

    def with_earlier(i: F.Column) -> F.Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(i - 1, F.lit(0))), lambda j: F.xxhash64(without(without(form, i), j)))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), F.length(form)), with_earlier)))


def similar_names(forms: DataFrame) -> DataFrame:
    """All pairs of different forms at most ``MAX_EDITS`` edits apart, with their distance.

    Two such texts become equal when at most two characters are taken from each,
    so they share the hash of a shortened text.  Shortened texts are nearly whole
    names: common words such as a legal form bring no names together.  Every
    candidate's distance is then computed.

    A name has about half the square of its length in keys, so names are first
    spread over all tasks.
    """
    tasks = int(forms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forms = forms.repartition(tasks, "form")
    keys = stored(forms.select("form", F.explode(_shortened(F.col("form"))).alias("key")), "name-keys")
    a = keys.select("key", F.col("form").alias("name_a"))
    b = keys.select("key", F.col("form").alias("name_b"))
    near = a.join(b, (a["key"] == b["key"]) & (F.col("name_a") < F.col("name_b"))).select(
        "name_a", "name_b", F.levenshtein("name_a", "name_b", MAX_EDITS).alias("distance")
    )
    return near.where(F.col("distance") >= 0).distinct()


def similar_holder_names(holders: DataFrame) -> DataFrame:
    """Pairs of almost equal names that are recorded under at least two ids together.

    ``n_ids`` counts the ids recorded under either name: those of both names,
    less those that have both.
    """
    recorded = stored(name_forms(holders), "name-forms")
    counts = stored(recorded.groupBy("form").agg(F.count(F.lit(1)).alias("n")), "name-counts")
    pairs = stored(similar_names(counts.select("form")), "name-pairs")
    first, second = recorded.withColumnRenamed("form", "name_a"), recorded.withColumnRenamed("form", "name_b")
    shared = pairs.join(first, "name_a").join(second, ["name_b", "cnpj"]).groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("n_shared"))
    of_a, of_b = counts.select(F.col("form").alias("name_a"), F.col("n").alias("n_a")), counts.select(F.col("form").alias("name_b"), F.col("n").alias("n_b"))
    n_ids = F.col("n_a") + F.col("n_b") - F.coalesce("n_shared", F.lit(0))
    counted = pairs.join(of_a, "name_a").join(of_b, "name_b").join(shared, ["name_a", "name_b"], "left")
    return counted.select("name_a", "name_b", "distance", n_ids.alias("n_ids")).where("n_ids >= 2")


# Plain-SQL statement (DuckDB dialect) that compares every two names.
SIMILAR_HOLDER_NAMES_SQL = r"""
WITH f AS (
  SELECT DISTINCT regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj, lower(trim(regexp_replace(nfc_normalize(nome), '\s+', ' ', 'g'))) AS form
  FROM account_holders WHERE cnpj IS NOT NULL AND nome IS NOT NULL),
-- levenshtein counts bytes here: capitals, which no form has, stand for accented letters
n AS (SELECT form, list(cnpj) AS ids, translate(form, 'áàâãçéêíóôõúü', 'ABCDEFGHIJKLM') AS letters FROM f WHERE cnpj <> '' AND form <> '' GROUP BY form)
SELECT a.form AS name_a, b.form AS name_b, levenshtein(a.letters, b.letters) AS distance, len(list_distinct(a.ids || b.ids)) AS n_ids
FROM n a JOIN n b ON a.form < b.form AND levenshtein(a.letters, b.letters) <= 2
WHERE len(list_distinct(a.ids || b.ids)) >= 2
"""
