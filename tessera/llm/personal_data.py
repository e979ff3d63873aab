"""Personal data: pattern spans, and terms that give a protected entity away.

Addresses, numbers and the like are found by pattern; each is a protected
entity.  A term may reveal an entity even after the entity is gone, such as a
name whose documents all hold one phone number.  How much it reveals is
estimated from the corpus: the pointwise mutual information of term and entity,
as a share of the entity's own information.  It is 1 for a term that occurs in no
document without the entity.  Terms above a disclosure threshold are spans too.

Everything is DataFrame expressions.  A text is split at its matches; positions
are the running sums of the lengths.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_table

#: Patterns by kind, in order of rank: mail and IPv4 addresses, card numbers (from 12 digits) and phone numbers.
#: A run of characters is tried once, from its start or the last match's end, which keeps long runs linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9](?:[\x20-]?[0-9]){11})[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
#: What every match of a kind holds; texts without it need no search.
MARKS = {"email": "@", "phone": "+"}
TERM = r"\p{L}{3,}"
#: Characters on either side of an entity that tell its surroundings apart.
REACH = 60
#: A term is a span when it shares documents with an entity in so many different surroundings and discloses so much of it.
SURROUNDINGS, DISCLOSURE = 3, 0.9
#: Numbers of texts that are sent to all tasks at most (8 bytes each); more are joined by shuffling.
MOST_SENT = 1_000_000


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether doubling every second digit from the right gives a multiple of ten."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.floor(d.cast("int") * 2 / 10).cast("int") + d.cast("int") * 2 % 10))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def _holds(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike(
            "^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        digits = _digits(match)
        return F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _with_parts(rows: DataFrame, kind: str) -> DataFrame:
    """Add the matches of a kind's pattern (``match``) and the stretches around them (``gap``, one more)."""
    text, pattern = F.coalesce("text", F.lit("")), PATTERNS[kind]
    match, gap = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    if kind in MARKS:
        there = F.contains(text, F.lit(MARKS[kind]))
        match, gap = F.when(there, match).otherwise(F.array().cast("array<string>")), F.when(there, gap).otherwise(F.array(text))
    return rows.withColumns({"match": match, "gap": gap})


def find_entities(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows under a row number, and the protected entities in them.

    The rows are (row, doc_id, text_hash).  The entities are (row, kind, start,
    end, entity, around): where each stands, what it is, and a hash of its surroundings.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text",
                       F.xxhash64("text").alias("text_hash"), F.array().cast(
                           "array<struct<kind:string,n:int,gap:int,match:string,before:string,after:string>>")
                       .alias("found"))
    for kind in PATTERNS:
        each = F.arrays_zip("match", "gap", F.slice("gap", 2, F.size("match")).alias("next"))
        taken = F.transform(F.slice(each, 1, F.size("match")), lambda x, n: F.struct(
            F.lit(kind).alias("kind"), n.alias("n"), F.length(x["gap"]).alias("gap"), x["match"].alias("match"),
            F.right(x["gap"], F.lit(REACH)).alias("before"), F.left(x["next"], F.lit(REACH)).alias("after")))
        rows = (_with_parts(rows, kind)
                .withColumn("found", F.when(F.size("match") > 0, F.concat("found", taken)).otherwise(F.col("found")))
                .drop("match", "gap"))
    rows = reliable_checkpoint(rows.drop("text"))
    upto = Window.partitionBy("row", "kind").orderBy("n")
    placed = (rows.where(F.size("found") > 0).select("row", F.explode("found").alias("x")).select("row", "x.*")
              .withColumn("end", F.sum(F.col("gap") + F.length("match")).over(upto))
              .withColumn("start", F.col("end") - F.length("match")))
    holds = reduce(lambda a, kind: a.when(F.col("kind") == kind, _holds(kind, F.col("match"))), PATTERNS, F)
    entities = placed.where(holds).select("row", "kind", "start", "end", F.concat_ws(":", "kind", F.lower("match")).alias("entity"),
                                          F.xxhash64("before", "after").alias("around"))
    return rows.select("row", "doc_id", "text_hash"), reliable_checkpoint(entities)


def find_revealing_terms(docs: DataFrame, rows: DataFrame, entities: DataFrame) -> DataFrame:
    """Terms that disclose an entity of the document they stand in, as (text_hash, term), each once.

    Disclosure is ln(N n(e,t) / n(e) n(t)) / ln(N / n(e)), where N counts the documents
    and n those with an entity, a term or both.  They must also share documents in which
    the entity has ``SURROUNDINGS`` different surroundings, so that copies of one text don't make its words
    revealing.  Hence only entities with so many surroundings matter; and as n(e,t) is n(e) at most, only
    terms with ln n(t) up to (1 - d) ln N + d ln n(e), for a disclosure of d.
    """
    seen = reliable_checkpoint(entities.join(rows, "row").groupBy("entity", "text_hash").agg(
        F.count_distinct("row").alias("n"), F.collect_set("around").alias("around")))
    counted = reliable_checkpoint(seen.select("entity", "n", F.explode("around").alias("around")).groupBy("entity").agg(
        F.count_distinct("around").alias("surroundings")).where(F.col("surroundings") >= SURROUNDINGS)
        .join(seen.groupBy("entity").agg(F.sum("n").alias("n_entity")), "entity").drop("surroundings"))
    if counted.isEmpty():
        return rows.select("text_hash", F.lit("").alias("term")).limit(0)
    total, most = rows.count(), counted.agg(F.max("n_entity")).first()[0]
    seen = reliable_checkpoint(seen.join(counted, "entity"))
    rare = lambda n_entity: F.log("n_term") <= (1 - DISCLOSURE) * F.log(F.lit(total)) + DISCLOSURE * F.log(n_entity) + 1e-9

    # A mail address's own parts are no terms beside it.
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.regexp_replace("text", PATTERNS["email"], " ")), F.lit(TERM), F.lit(0)))
    frequency = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n_term")).where(rare(F.lit(most)))
    texts = reliable_checkpoint(seen.select("text_hash").distinct())
    if texts.count() <= MOST_SENT:
        texts = F.broadcast(texts)
    beside = (docs.select("text", F.xxhash64("text").alias("text_hash")).join(texts, "text_hash", "left_semi")
              .select("text_hash", F.explode(words).alias("term")).distinct())
    beside = reliable_checkpoint(beside.join(frequency, "term"))
    pairs = beside.join(seen, "text_hash").where(rare(F.col("n_entity")))
    both = pairs.groupBy("entity", "term", "n_entity", "n_term").agg(F.sum("n").alias("n_both"))
    disclosed = (F.log(total * F.col("n_both") / (F.col("n_entity") * F.col("n_term"))) / F.log(total / F.col("n_entity")))
    likely = both.where((F.col("n_entity") < total) & (disclosed >= DISCLOSURE - 1e-9)).select("entity", "term")
    telling = (pairs.join(likely, ["entity", "term"]).select("entity", "term", F.explode("around").alias("around"))
               .groupBy("entity", "term").agg(F.count_distinct("around").alias("surroundings"))
               .where(F.col("surroundings") >= SURROUNDINGS).select("entity", "term"))
    return reliable_checkpoint(pairs.join(telling, ["entity", "term"]).select("text_hash", "term").distinct())


def _any_of(terms: Column) -> Column:
    """A pattern for any of the terms as a whole word, in any case."""
    return F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.sort_array(terms), "|"), F.lit(r")(?!\p{L})"))


def _places(docs: DataFrame, rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place of the revealing terms outside mail addresses, as (row, kind, start, end)."""
    pattern = F.concat(F.lit(PATTERNS["email"] + "|"), _any_of(F.collect_set("term")))
    texts = (docs.select("text", F.xxhash64("text").alias("text_hash"))
             .join(terms.groupBy("text_hash").agg(pattern.alias("pattern")), "text_hash").dropDuplicates(["text_hash"]))
    each = F.arrays_zip(F.regexp_extract_all("text", F.col("pattern"), F.lit(0)).alias("match"),
                        F.split("text", F.col("pattern"), -1).alias("gap"))
    upto = Window.partitionBy("text_hash").orderBy("n")
    found = (texts.select("text_hash", F.posexplode(each).alias("n", "x")).where("x.match is not null")
             .withColumn("end", F.sum(F.length("x.gap") + F.length("x.match")).over(upto))
             .where(~F.contains("x.match", F.lit("@"))))
    return found.join(rows, "text_hash").select("row", F.lit("term").alias("kind"),
                                                (F.col("end") - F.length("x.match")).alias("start"), "end")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every document.

    Returns (doc_id, spans): spans is an array of (start, rank, end, kind) by
    start and then rank, in characters, end exclusive.  A NULL or empty text has
    none.  Repeated rows are kept; other columns of ``docs`` are ignored.
    """
    rows, entities = find_entities(docs)
    terms = _places(docs, rows, find_revealing_terms(docs, rows, entities))
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int")
    spans = (entities.select("row", "kind", "start", "end").unionByName(terms)
             .select("row", F.struct("start", rank.alias("rank"), "end", "kind").alias("span"))
             .groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("spans")))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return rows.join(spans, "row", "left").select("doc_id", F.coalesce(F.col("spans").cast(
        "array<struct<start:int,rank:int,end:int,kind:string>>"), none).alias("spans"))


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced by its kind, such as [EMAIL], and revealing terms by [TERM].

    All columns stay; n_chars, where there is one, counts the new text.  A term
    that reveals an entity of a document goes wherever it stands in it.  NULL and empty texts stay as they are.
    """
    terms = find_revealing_terms(docs, *find_entities(docs)).groupBy("text_hash").agg(
        _any_of(F.collect_set("term")).alias("pattern"))
    out = (docs.select(F.struct(*docs.columns).alias("doc"), "text", F.xxhash64("text").alias("text_hash"))
           .join(terms, "text_hash", "left").select("doc", "text", "pattern"))
    for kind in ("email", "ip", "phone", "card"):
        parts = F.arrays_zip(F.split("text", PATTERNS[kind], -1).alias("gap"),
                             F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0)).alias("match"))
        clean = F.array_join(F.transform(parts, lambda x: F.concat(
            x["gap"], F.when(x["match"].isNull(), "").when(_holds(kind, x["match"]), f"[{kind.upper()}]")
            .otherwise(x["match"]))), "")
        out = out.withColumn("text", F.when(F.contains("text", F.lit(MARKS[kind])) if kind in MARKS else F.lit(True), clean)
                             .otherwise(F.col("text")))
    # Terms go last: an address that holds one is found whole.  The marks put in for entities stay as they are.
    spared = F.concat(F.lit(r"(?!(?<=\[)(?:EMAIL|PHONE|CARD)\])"), "pattern")
    out = out.withColumn("text", F.when(F.col("pattern").isNull(), F.col("text")).otherwise(
        F.regexp_replace("text", spared, F.lit("[TERM]"))))
    new = {"text": F.col("text")} | ({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {})
    return out.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the number and places of the personal data in them."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in PATTERNS]
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
