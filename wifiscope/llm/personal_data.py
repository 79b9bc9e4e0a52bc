"""Personal data in texts: proven spans, and further candidates that boosted trees accept.

Generators propose spans.  Strict ones find e-mail and IP addresses, card and
phone numbers; what passes its test (number range, check digit, digit count) is
proven and always reported.  Two loose generators also propose spelled-out
addresses and numbers without a plus sign.  Gradient-boosted trees learn from
the candidates of the corpus, counted per combination of format and context
features, what sets personal data apart.

Right are proven spans and loose candidates that overlap a proven span of their
kind, such as the national part of an international number.  Wrong are strict
matches that fail their test and candidates within proven data of another kind.
Nothing is known of the other loose candidates: they count as wrong only where
hardly any candidate of the same form is right, and are left out of the training
otherwise, however many there are.  The threshold is calibrated on texts held out
from training, so that accepted candidates are right at the wanted precision;
unproven candidates above it are reported too.

Patterns run inside Spark SQL.  A match is wrapped in a mark character and the
text split at the marks, so positions follow from the lengths of the pieces and
no text leaves its row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wifiscope.sources.tables import stage_table

KINDS = ("email", "ip", "card", "phone")
MARK, STAND_IN, JOINT = "\x01", "\x02", "\x03"
#: Possessive forms; the look-behinds keep a long run of one character class from being tried at each of its places.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": rf"[0-9][0-9{JOINT}]+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]{1,63}){1,8}",
    "phone": r"(?<![0-9+])\(?[0-9][\x20().0-9/-]{7,24}[0-9](?![0-9])",
}
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reply)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|from)\b",
    "card": r"(?i)\b(?:card|visa|credit|payment|debit|account)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|fax|cell|contact)\b",
}
CONTEXT = 32
FEATURES = ("kind", "length", "digits", "groups", "spaces", "cue", "joined")
#: Candidates of which nothing is known count as wrong where less than this share of their form is right.
LIKELY_SHARE = 0.1
PRECISION = 0.99


def _digits(match: str) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    value = lambda i: F.substring(F.reverse(digits), i, 1).cast("int")
    doubled = lambda i: 2 * value(i) - F.when(value(i) > 4, 9).otherwise(0)
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + F.when(i % 2 == 0, doubled(i)).otherwise(value(i)))
    return total % 10 == 0


def _proven() -> Column:
    """Whether a strict match passes the test of its kind."""
    count = F.length(_digits("match"))
    parts = F.transform(F.split("match", r"\."), lambda p: F.ltrim(p, F.lit("0")))
    return (
        F.when(~F.col("strict"), False)
        .when(F.col("kind") == "ip", F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255"))))
        .when(F.col("kind") == "card", F.when(count.between(13, 19), passes_luhn(_digits("match"))).otherwise(False))
        .when(F.col("kind") == "phone", count.between(9, 15))
        .otherwise(True)
    )


def _matches(pieces: str, kind: str, strict: bool) -> Column:
    """Spans at the even pieces of a text that was split around its matches; null if there are none."""
    piece = lambda at: F.element_at(pieces, at)
    span = lambda at: F.struct(
        F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), at.alias("at"), F.length(piece(at - 1)).alias("gap"), piece(at).alias("match"),
        F.right(piece(at - 1), F.lit(CONTEXT)).alias("before"), F.left(piece(at + 1), F.lit(CONTEXT)).alias("after"),
    )
    last = F.greatest(F.size(pieces) - 1, F.lit(2))
    return F.when(F.size(pieces) > 2, F.transform(F.sequence(F.lit(2), last, F.lit(2)), span))


def candidate_spans(texts: DataFrame) -> DataFrame:
    """Every generator's matches in texts (doc_id, text).

    Returns doc_id, kind, strict, start, end (in characters, end exclusive),
    match, before and after (neighbouring characters) and proven.
    """
    plain = F.translate("text", MARK, STAND_IN)
    joined = F.regexp_replace(F.translate("text", MARK + JOINT, STAND_IN * 2), r"(?<=[0-9])[\x20-](?=[0-9])", JOINT)
    generators = [(kind, True, joined if kind == "card" else plain, pattern) for kind, pattern in STRICT.items()]
    generators += [(kind, False, plain, pattern) for kind, pattern in LOOSE.items()]
    pieces = [F.split(F.regexp_replace(source, pattern, f"{MARK}$0{MARK}"), MARK).alias(f"p{i}") for i, (_, _, source, pattern) in enumerate(generators)]
    rows = texts.where("doc_id is not null and text is not null").select("doc_id", *pieces)
    found = [_matches(f"p{i}", kind, strict) for i, (kind, strict, _, _) in enumerate(generators)]
    spans = rows.select("doc_id", F.explode(F.flatten(F.array_compact(F.array(*found)))).alias("span")).select("doc_id", "span.*")
    ended = F.sum(F.col("gap") + F.length("match")).over(Window.partitionBy("doc_id", "kind", "strict").orderBy("at"))
    spans = spans.withColumn("end", ended).withColumn("start", F.col("end") - F.length("match"))
    spans = spans.withColumn("match", F.translate("match", JOINT, " ")).drop("at", "gap")
    return spans.withColumn("proven", _proven())


def _overlaps_proven(*keys: str) -> Column:
    """Whether a span overlaps another, proven one with the same keys."""
    # The furthest end so far and the next start find it without comparing pairs.
    place = Window.partitionBy(*keys).orderBy("start", "end", "kind", "strict")
    ended = F.max(F.when(F.col("proven"), F.col("end"))).over(place.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.min(F.when(F.col("proven"), F.col("start"))).over(place.rowsBetween(1, Window.unboundedFollowing))
    return F.coalesce(ended > F.col("start"), F.lit(False)) | F.coalesce(begins < F.col("end"), F.lit(False))


def _features() -> list[Column]:
    """Format and context of a span, as small numbers that many spans have in common.

    Spelled-out addresses are measured as if written with signs, and national
    numbers without their leading zero, so both compare with proven spans.
    """
    cue = reduce(lambda rest, kind: F.when(F.col("kind") == kind, F.col("before").rlike(CUES[kind])).otherwise(rest), KINDS, F.lit(False))
    address = F.regexp_replace(F.regexp_replace("match", r"\x20?[(\[]at[)\]]\x20?", "@"), r"\x20?[(\[]dot[)\]]\x20?", ".")
    form = F.when(F.col("kind") == "email", address).when(F.col("kind") == "phone", F.regexp_replace("match", r"^(\(?)0", "$1")).otherwise(F.col("match"))
    # Digits say nothing about an address.
    number = F.when(F.col("kind") == "email", "").otherwise(form)
    return [
        reduce(lambda rest, i: F.when(F.col("kind") == KINDS[i], i).otherwise(rest), range(len(KINDS)), F.lit(-1)).alias("kind"),
        F.least(F.length(form), F.lit(40)).alias("length"),
        F.least(F.regexp_count(number, F.lit("[0-9]")), F.lit(24)).alias("digits"),
        F.least(F.regexp_count(number, F.lit("[0-9]+")), F.lit(9)).alias("groups"),
        F.least(F.regexp_count(form, F.lit(r"\x20")), F.lit(9)).alias("spaces"),
        cue.cast("int").alias("cue"),
        (F.col("before").rlike(r"[\p{L}\d]$").cast("int") + F.col("after").rlike(r"^[\p{L}\d]").cast("int")).alias("joined"),
    ]


def accepted_features(spans: DataFrame, precision: float = PRECISION) -> DataFrame:
    """Feature combinations that boosted trees accept: columns FEATURES and score.

    ``spans`` has the columns of ``candidate_spans``, and ``partial`` and
    ``taken``: whether a span overlaps a proven one of its kind, or of any.
    Trees learn from the spans of four fifths of the documents, the threshold
    from the last fifth: it is the lowest score from which on at least
    ``precision`` of the spans are right.  If no span is wrong, all forms of right
    ones are accepted; if none is right, nothing is.
    """
    spark = spans.sparkSession
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    right = F.col("proven") | (~F.col("strict") & F.col("partial"))
    unknown = ~right & ~F.col("strict") & ~F.col("taken")
    counted = spans.select(held.alias("held"), right.cast("double").alias("label"), unknown.alias("unknown"), *_features())
    counted = counted.groupBy("held", "label", "unknown", *FEATURES).agg(F.count("*").cast("double").alias("weight"))
    form = Window.partitionBy(*(f for f in FEATURES if f != "length"))
    share = F.sum(F.col("weight") * F.col("label")).over(form) / F.sum("weight").over(form)
    counted = counted.withColumn("share", share).where(~F.col("unknown") | (F.col("share") < LIKELY_SHARE)).drop("unknown", "share")
    counted, _ = stage_table(spark, counted, "span-features")
    known = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(counted)
    training = known.where("not held")
    if training.select("label").distinct().count() < 2:
        return counted.where("label = 1").select(*FEATURES, F.lit(1.0).alias("score")).distinct()
    model = GBTClassifier(weightCol="weight", maxIter=12, maxDepth=4, seed=1).fit(training)
    scored = model.transform(known).withColumn("score", F.round(vector_to_array("probability")[1], 3))
    scored, _ = stage_table(spark, scored.select("held", "label", "weight", "score", *FEATURES), "span-scores")
    levels = scored.where("held").groupBy("score").agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("right"))
    above = Window.partitionBy(F.lit(0)).orderBy(F.desc("score"))
    levels = levels.select("score", (F.sum("right").over(above) / F.sum("n").over(above)).alias("precision"))
    threshold = levels.where(F.col("precision") >= precision).agg(F.min("score")).first()[0]
    chosen = scored.where(F.col("score") >= threshold) if threshold is not None else scored.limit(0)
    return chosen.select(*FEATURES, "score").distinct()


def personal_spans(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", precision: float = PRECISION) -> DataFrame:
    """(doc_id, kind, start, end, proven, score) of all personal data, positions in characters.

    Proven spans have score 1.  An accepted candidate that overlaps a proven
    span of any kind is left out.  Null and empty texts have no spans; rows with
    a null id are left out.  Ids must be unique; other columns are ignored.
    """
    texts = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    spans = candidate_spans(texts).withColumn("partial", _overlaps_proven("doc_id", "kind")).withColumn("taken", _overlaps_proven("doc_id"))
    spans, _ = stage_table(documents.sparkSession, spans, "personal-spans")
    accepted = accepted_features(spans, precision)
    keyed = spans.where("not proven and not taken").select("doc_id", "start", "end", F.col("kind").alias("name"), *(c.alias(f) for c, f in zip(_features(), FEATURES)))
    more = keyed.join(accepted, list(FEATURES)).select("doc_id", F.col("name").alias("kind"), "start", "end", F.lit(False).alias("proven"), "score")
    sure = spans.where("proven").select("doc_id", "kind", "start", "end", "proven", F.lit(1.0).alias("score"))
    return sure.union(more.distinct())
