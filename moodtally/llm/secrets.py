"""Finding credentials in texts, with a random forest that removes false alarms.

Any long run of letters and digits could be a secret; most are names, card
numbers or checksums.  A forest trained on labelled findings tells them apart
by length, changes between kinds of characters, how much of the value is made
of ordinary words, where the text comes from and the words around it.

Scanning and scoring are DataFrame expressions and Spark ML, all inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that a candidate has at least, and labelled findings that a fit reads at most.
SHORTEST = 16
FIT_FINDINGS = 20_000

_VALUE = rf"([A-Za-z0-9+/_-]{{{SHORTEST},}}=*)"
_CUES = "(?i)(pass(word|wd)?|pwd|secret|token|api|auth|credential|private|key)"
_OTHER_CUES = "(?i)(sha|md5|hash|checksum|digest|commit|uuid|card|iban|isbn|order|invoice|version)"
_TRIAL_PATH = "(?i)(test|example|sample|fixture|demo|mock|doc)"
FEATURES = ("length", "runs", "digits", "capitals", "symbols", "hex", "word_share", "cue", "other_cue", "trial_path")


def candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id, path, word_number, value, prefix, before, after`` for each possible secret.

    A candidate is a run of at least ``SHORTEST`` letters, digits and ``+/_-``
    with a digit in it; a word can have several.  ``prefix`` is what stands
    before it in the same word, from the last candidate on, and ``before`` and ``after`` are two words on either side.  Without a column
    ``path`` the path is null.  Null and empty texts have no candidates.
    """
    where = F.col(f"`{path}`").cast("string") if path in documents.columns else F.lit(None).cast("string")
    words = documents.select("doc_id", where.alias("path"), F.split("text", "[ \n\t\r]+").alias("words"))
    numbers = F.filter(
        F.transform("words", lambda w, i: F.when((F.length(w) >= SHORTEST) & w.rlike("[0-9]") & w.rlike(_VALUE), i)),
        lambda i: i.isNotNull(),
    )
    word = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    found = words.withColumn("numbers", numbers).select(
        "doc_id",
        "path",
        F.explode(
            F.transform(
                "numbers",
                lambda i: F.struct(
                    i.alias("word_number"),
                    word(i).alias("word"),
                    F.concat_ws(" ", word(i - 2), word(i - 1)).alias("before"),
                    F.concat_ws(" ", word(i + 1), word(i + 2)).alias("after"),
                ),
            )
        ).alias("c"),
    )
    # A word such as minified JSON or a URL can hold many runs: each with the run before it and what lies between them.
    runs = F.regexp_extract_all("c.word", F.lit(_VALUE), F.lit(1))
    zipped = F.arrays_zip(
        runs.alias("value"), F.concat(F.array(F.lit("")), runs).alias("last"), F.split("c.word", _VALUE).alias("between")
    )
    return (
        found.select("doc_id", "path", "c.word_number", "c.before", "c.after", F.explode(zipped).alias("run"))
        .select("*", F.col("run.value").alias("value"))
        .filter(F.col("value").rlike("[0-9]"))
        .withColumn("prefix", F.concat(F.when(F.col("run.last").rlike("[0-9]"), F.lit("")).otherwise(F.col("run.last")), "run.between"))
        .select("doc_id", "path", "word_number", "before", "after", "value", "prefix")
    )


def _share(pattern: str) -> Column:
    return F.regexp_count("value", F.lit(pattern)) / F.length("value")


def with_features(found: DataFrame) -> DataFrame:
    """``found`` with the columns of ``FEATURES`` as a vector ``features``."""
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    # Ordinary words have vowels between consonants and one case; random letters seldom do so for long.
    words = F.regexp_extract_all("value", F.lit("(?:[A-Z]?[a-z]*[aeiouy][a-z]{2,}|[A-Z]{5,})"), F.lit(0))
    near = F.concat_ws(" ", "before", "prefix")
    columns = {
        "length": F.length("value"),
        "runs": F.length(kinds) / F.length("value"),
        "digits": _share("[0-9]"),
        "capitals": _share("[A-Z]"),
        "symbols": _share("[+/_=-]"),
        "hex": F.col("value").rlike("^[0-9a-f]+$"),
        "word_share": F.length(F.array_join(words, "")) / F.length("value"),
        "cue": near.rlike(_CUES),
        "other_cue": near.rlike(_OTHER_CUES) | F.col("after").rlike(_OTHER_CUES),
        "trial_path": F.coalesce(F.col("path").rlike(_TRIAL_PATH), F.lit(False)),
    }
    values = found.select("*", F.struct(*[c.cast("double").alias(n) for n, c in columns.items()]).alias("f"))
    return VectorAssembler(inputCols=[f"f.{n}" for n in FEATURES], outputCol="features").transform(values).drop("f")


def label_by_form(found: DataFrame) -> DataFrame:
    """``found`` with ``is_secret`` where its form gives it away, else null.

    Keys with a known beginning and what is assigned to a password or token are
    secrets; plain numbers are false alarms.  A start for a corpus without
    findings that people have judged.
    """
    assigned = F.concat_ws(" ", "before", "prefix").rlike("(?i)(password|token)\"? ?[=:] ?\"?$")
    secret = F.col("value").rlike("^AKIA[A-Z0-9]{16}$") | assigned
    return found.withColumn("is_secret", F.when(secret, True).when(F.col("value").rlike("^[0-9]+$"), False))


def fit(findings: DataFrame, most: int = FIT_FINDINGS, trees: int = 30, seed: int = 1) -> RandomForestClassificationModel | None:
    """A forest from ``findings``: the columns of ``candidates`` and ``is_secret``.

    At most ``most`` labelled findings are used, those with the smallest hash.
    Returns None unless both kinds occur.
    """
    rows = findings.filter("is_secret is not null").withColumn("label", F.col("is_secret").cast("double"))
    rows = rows.orderBy(F.xxhash64("value", "doc_id", "word_number")).limit(most)
    rows = with_features(rows).select("features", "label").cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed).fit(rows)
    finally:
        rows.unpersist()


def score(found: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """``found`` with ``probability`` of being a secret; one half for all without a model."""
    if model is None:
        return found.withColumn("probability", F.lit(0.5))
    scored = model.transform(with_features(found))
    return scored.select(*found.columns, vector_to_array("probability")[1].alias("probability"))
