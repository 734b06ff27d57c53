"""Credentials in texts: a wide candidate pattern and a random forest that drops false positives.

Every long run of token characters is a candidate. Its length, character
transitions, dictionary coverage, the words before it and the path of its
document are the features of a random forest that is trained on labelled
findings. The fitted trees become one column expression, so whole texts are
scanned, judged and redacted where they are stored, without a shuffle and
without Python on the executors.

Defined results: null and empty texts hold no findings; a token that stands
several times in a text is judged at each place by the words before it, and
redacted everywhere if one place makes it a secret; repeated rows are treated
alike; labels of one class only are taken as they are.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.storage import saved
from basketflow.sources.tables import read_table

CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"
CREDENTIAL_WORDS = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|credential|bearer|auth)"
ASSIGNMENT = CREDENTIAL_WORDS + r"""[\w.-]*["']?\s*[=:]\s*["']?$"""
# Formats that issuers give their keys.
KNOWN_FORMATS = r"^(AKIA[0-9A-Z]{16}|ASIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abprs]-[0-9A-Za-z-]{10,}|sk_live_[0-9A-Za-z]{24,}|AIza[0-9A-Za-z_-]{35})$"
# Frequent parts of English, German, French and Spanish words.
WORD_PARTS = (
    "the|and|ing|ion|tion|ent|ment|for|ter|ers|est|all|her|his|ver|con|com|pro|pre|able|ough|ight|ous|ive|ate|ein|ich|sch|der|die|und|den|"
    "gen|ung|keit|heit|lich|auf|ber|que|les|des|eur|eux|aux|elle|tre|oire|par|est|ado|aci|ciones|cion|para|por|los|las|mente|idad|con|dad"
)
CONTEXT = 40
# Places whose positions are summed together.
BLOCK = 256
FEATURES = ("length", "digits", "capitals", "transitions", "dictionary", "distinct", "credential_word", "assigned", "sample_path")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _places(text: Column) -> Column:
    """Each candidate token of the text, with the text between it and the token before."""
    return F.filter(
        F.arrays_zip(F.split(text, CANDIDATE, -1).alias("between"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("token")),
        lambda pair: pair["token"].isNotNull(),
    )


def _running_total(sizes: Column) -> Column:
    """For each element of an array of numbers, the sum of those before it.

    Appending to an array copies it, so the sums are built in blocks.
    """
    none = F.lit([]).cast("array<int>")

    def totals(values: Column, start: Column) -> Column:
        begin = F.struct(start.alias("next"), none.alias("sums"))
        add = lambda seen, size: F.struct((seen["next"] + size).alias("next"), F.array_append(seen["sums"], seen["next"]).alias("sums"))
        return F.aggregate(values, begin, add, lambda seen: seen["sums"])

    def cut(sizes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(sizes) - 1, F.lit(0)), F.lit(BLOCK))
        return F.transform(starts, lambda at: F.slice(sizes, at + 1, BLOCK))

    def total(blocks: Column) -> Column:
        own = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b))
        return F.flatten(F.zip_with(blocks, totals(own, F.lit(0)), totals))

    return _let(_let(sizes, cut), total)


def _candidates(text: Column, path: Column) -> Column:
    """Array of the candidate tokens, each place with its position, the text before it and its features."""
    def in_context(places: Column, starts: Column) -> Column:
        def place(pair: Column, i: Column) -> Column:
            # A token has 16 characters at least, so three of them and the text between cover the context.
            nearby = F.transform(F.slice(places, F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3))), lambda p: F.concat(p["between"], p["token"]))
            return F.struct(
                pair["token"].alias("token"),
                (F.get(starts, i) + F.length(pair["between"]) + 1).alias("position"),
                F.substring(F.concat(F.array_join(nearby, ""), pair["between"]), -CONTEXT, CONTEXT).alias("before"),
            )

        return F.transform(places, place)

    def features(c: Column) -> Column:
        token, size = c["token"], F.length(c["token"]).cast("double")
        matching = lambda pattern: F.regexp_count(token, F.lit(pattern)) / size
        return F.array(
            size,
            matching("[0-9]"),
            matching("[A-Z]"),
            matching("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"),
            1 - F.length(F.regexp_replace(token, f"(?i)({WORD_PARTS})", "")) / size,
            F.size(F.array_distinct(F.split(token, ""))) / size,
            c["before"].rlike(CREDENTIAL_WORDS).cast("double"),
            c["before"].rlike(r"""[=:]\s*["']?$""").cast("double"),
            F.coalesce(path.rlike(r"(?i)(^|[/_.-])(tests?|examples?|samples?|docs?|fixtures?)([/_.-]|$)"), F.lit(False)).cast("double"),
        )

    length = lambda pair: F.length(pair["between"]) + F.length(pair["token"])
    found = _let(_places(text), lambda places: _let(_running_total(F.transform(places, length)), lambda starts: in_context(places, starts)))
    return F.transform(
        found,
        lambda c: F.struct(c["token"].alias("token"), c["position"].alias("position"), c["before"].alias("before"), features(c).alias("features")),
    )


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row for each place of a candidate token: ``doc_id``, ``token``, ``position``, ``before``, ``features``."""
    place = F.col(path).cast("string") if path in docs.columns else F.lit(None).cast("string")
    return docs.select("doc_id", F.inline(_candidates(F.col("text"), place)))


def label_by_format(candidates: DataFrame) -> DataFrame:
    """Label candidates: 1 for issuers' formats and for values assigned to a credential's name."""
    known = F.col("token").rlike(KNOWN_FORMATS) | (F.col("before").rlike(ASSIGNMENT) & F.col("token").rlike("[0-9]"))
    return candidates.withColumn("label", known.cast("double"))


def train_forest(findings: DataFrame, trees: int = 20, depth: int = 5) -> RandomForestClassificationModel | float:
    """Fit a forest on labelled findings (``features`` and ``label``).

    If all labels are the same, that label is returned in place of a model.
    """
    seen = findings.agg(F.min("label").alias("low"), F.max("label").alias("high")).first()
    if seen["low"] == seen["high"]:
        return seen["low"] or 0.0
    return RandomForestClassifier(
        featuresCol="vector", labelCol="label", numTrees=trees, maxDepth=depth, seed=5, featureSubsetStrategy="sqrt"
    ).fit(findings.select(array_to_vector("features").alias("vector"), "label"))


def forest_share(model: RandomForestClassificationModel | float, features: Column) -> Column:
    """Share of the forest's trees that call the features a secret, as a column expression."""
    if isinstance(model, float):
        return F.lit(model)

    def tree(lines: list[str]) -> Column:
        line = lines.pop(0)
        if "Predict" in line:
            return F.lit(float(line.split(":")[1]))
        feature, cut = re.search(r"feature (\d+) <= (\S+?)\)", line).groups()
        low = tree(lines)
        lines.pop(0)  # the matching Else
        return F.when(features[int(feature)] <= float(cut), low).otherwise(tree(lines))

    return sum((tree(t.toDebugString.splitlines()[1:]) for t in model.trees), F.lit(0.0)) / len(model.trees)


def _secrets(model: RandomForestClassificationModel | float, docs: DataFrame, path: str = "source") -> Column:
    """Candidates of each text that at least half of the trees call secrets, with that share."""
    place = F.col(path).cast("string") if path in docs.columns else F.lit(None).cast("string")
    judged = F.transform(
        _candidates(F.col("text"), place),
        lambda c: F.struct(c["token"].alias("token"), c["position"].alias("position"), forest_share(model, c["features"]).alias("score")),
    )
    return F.filter(judged, lambda c: c["score"] >= 0.5)


def train_on_documents(docs: DataFrame, sample: int = 20_000) -> RandomForestClassificationModel | float:
    """Fit the forest on the labelled findings of all documents, at most about ``sample`` of each label.

    Each label is drawn on its own, so the forest also sees secrets that are rare. The draw is a hash of the finding.
    """
    drawn = F.pmod(F.xxhash64("doc_id", "token", "position"), F.lit(1 << 30)) / float(1 << 30)
    findings = saved(label_by_format(find_candidates(docs)).select("features", "label", drawn.alias("draw")), "labelled-findings")
    share = F.lit(1.0)
    for row in findings.groupBy("label").count().collect():
        share = F.when(F.col("label") == row["label"], sample / row["count"]).otherwise(share)
    return train_forest(findings.where(F.col("draw") < share).persist())


def redact_secrets(docs: DataFrame, model: RandomForestClassificationModel | float) -> DataFrame:
    """``docs`` with every secret replaced by ``<secret>``; ``n_chars``, if there, follows the text."""
    found = F.array_distinct(F.transform(_secrets(model, docs), lambda c: c["token"]))

    def redacted(secrets: Column) -> Column:
        # The text is put together once, from what lies between the tokens and the tokens or their mark.
        shown = lambda p: F.concat(p["between"], F.when(F.array_contains(secrets, p["token"]), "<secret>").otherwise(p["token"]))
        rest = F.element_at(F.split("text", CANDIDATE, -1), -1)
        whole = F.concat(F.array_join(F.transform(_places(F.col("text")), shown), ""), rest)
        return F.when(F.size(secrets) > 0, whole).otherwise(F.col("text"))

    text = F.when(F.col("text").isNotNull(), _let(found, redacted))
    out = docs.withColumn("text", text)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret found in the documents: where it starts, how long it is and a masked form."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", F.inline(_secrets(train_on_documents(docs), docs)))
    return found.select(
        "doc_id", (F.col("position") - 1).alias("start"), F.length("token").alias("length"),
        F.concat(F.substring("token", 1, 4), F.lit("...")).alias("masked"), F.sha2("token", 256).alias("token_sha256"), "score",
    )
