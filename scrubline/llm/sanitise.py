"""Personal data in texts: spans by pattern, and terms that reveal what the patterns protect.

Email addresses, IP addresses, card and phone numbers are found by pattern.
Removing them is not enough when the words around one give it away, so the
corpus is asked how much it tells: a term reveals a protected value when
seeing the term makes the value much likelier than it is on its own. This is
their pointwise mutual information, as a share of the value's own information
content. Both are counted over whole texts, wherever in them term and value
stand. Terms beyond the threshold are generalised in every document that holds
the value.

Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.llm.storage import free_name, written

#: Patterns by kind. Possessive repeats and look-behinds keep them linear on any text; they match what
#: the plain patterns without them match, leftmost and without overlaps.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
IP_PARTS = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"

#: Terms are words of at least four letters.
TERM = r"\p{L}{4,}"

#: A term must occur with a value in so many different texts (copies of one text count once), and tell at least
#: this share of the value's information.
TEXTS = 5
DISCLOSURE = 0.5


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""

    def add(total: Column, place: Column) -> Column:
        digit = digits.substr(F.length(digits) - place + 1, F.lit(1)).cast("int")
        double = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """Whether what a pattern matched is personal data of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _parts(text: Column, pattern: Column) -> Column:
    """The text as (``gap``, ``value``): what lies before each match, and the match; the last has no value."""
    return F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value")
    )


def _placed(parts: DataFrame) -> DataFrame:
    """``parts`` (row, kind, place, gap, value) with the code points where each value starts and ends."""
    so_far = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("size") + F.coalesce(F.length("value"), F.lit(0))).over(so_far)
    return parts.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))


def _pattern_spans(source: DataFrame) -> DataFrame:
    """Personal data by pattern, one row per value, and one row without value per text and kind."""
    kinds = [F.struct(F.lit(i).alias("kind"), _parts(F.col("text"), F.lit(p)).alias("parts")) for i, p in enumerate(PATTERNS.values())]
    parts = (
        source.withColumn("row", F.monotonically_increasing_id())
        .select("row", "id", "mark", "copy", F.explode(F.array(*kinds)).alias("found"))
        .select("row", "id", "mark", "copy", "found.kind", F.posexplode("found.parts").alias("place", "part"))
        .select("row", "id", "mark", "copy", "kind", "place", "part.value", F.length("part.gap").alias("size"))
    )
    valid = F.lit(False)
    for i, kind in enumerate(PATTERNS):
        valid = F.when(F.col("kind") == i, _valid(kind, F.col("value"))).otherwise(valid)
    return _placed(parts).where(F.col("value").isNull() | valid).select("row", "id", "mark", "copy", "kind", "value", "start", "end")


def _terms(texts: DataFrame, *carry: Column) -> DataFrame:
    """``copy``, ``carry`` and ``term`` for the different terms of each text; those within an email address are part of the value."""
    plain = F.lower(F.regexp_replace("text", PATTERNS["email"], " "))
    return texts.select("copy", *carry, F.explode(F.array_distinct(F.regexp_extract_all(plain, F.lit(TERM), F.lit(0)))).alias("term"))


def _revealing_terms(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """``copy`` of each text with a value that terms reveal, with a ``pattern`` that matches these terms."""
    mentions = spans.where("value is not null").select("copy", F.xxhash64("kind", F.lower("value")).alias("entity")).distinct()
    recurring = mentions.groupBy("entity").agg(F.count("*").alias("held")).where(F.col("held") >= TEXTS)
    holders = written(mentions.join(recurring, "entity"), "holders")
    words = _terms(texts.join(holders.select("copy").distinct(), "copy", "left_semi")).distinct()
    words = written(words, "words")
    often = written(words.groupBy("term").count().where(F.col("count") >= TEXTS).select("term"), "often")
    # Each of n copies counts as one nth, so terms are added up where the texts lie.
    copies = written(texts.groupBy("copy").agg(F.count("*").alias("copies")).where("copies > 1"), "copies")
    total = F.lit(texts.select("copy").distinct().count()).cast("double")
    shares = _terms(texts.join(copies, "copy", "left"), (1 / F.coalesce("copies", F.lit(1))).alias("share"))
    spread = shares.groupBy("term").agg(F.round(F.sum("share")).alias("texts")).join(often, "term", "left_semi")
    spread = written(spread, "spread")
    # A term in more texts than this cannot tell enough, even if it stood in every text that holds the value.
    most = total * F.pow(F.col("held") / total, F.lit(DISCLOSURE)) * (1 + 1e-9)
    told = F.log2(F.col("both") / F.col("held") * total / F.col("texts"))
    revealing = (
        words.join(spread, "term")
        .join(holders, "copy")
        .where(F.col("texts") <= most)
        .groupBy("entity", "held", "term", "texts")
        .agg(F.count("*").alias("both"))
        .where((F.col("both") >= TEXTS) & (told > 0) & (told >= DISCLOSURE * F.log2(total / F.col("held"))))
        .groupBy("entity")
        .agg(F.collect_set("term").alias("terms"))
    )
    return (
        holders.join(revealing, "entity")
        .groupBy("copy")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("terms")))).alias("terms"))
        .select("copy", F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})")).alias("pattern"))
    )


def _source(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    ids = F.col(id_col).cast("long")
    return docs.select(ids.alias("id"), F.xxhash64(ids, text).alias("mark"), F.xxhash64(text).alias("copy"), text.alias("text"))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data and of revealing terms in every text.

    Returns one row per row of ``docs``: the id, ``mark`` (hash of id and
    text) and ``spans``, an array of (``kind``, ``start``, ``end``) in order;
    ``kind`` is a position in ``KINDS``, and offsets are code points, the end
    exclusive. A null or empty text has no spans. Repeated rows and rows
    without an id are searched like all others.
    """
    source = _source(docs, id_col, text_col)
    spans = written(_pattern_spans(source), "spans")
    revealing = written(_revealing_terms(spans, source), "revealing")
    terms = (
        source.join(revealing, "copy")
        .select("mark", F.monotonically_increasing_id().alias("row"), _parts(F.col("text"), F.col("pattern")).alias("parts"))
        .select("row", "mark", F.lit(KINDS.index("term")).alias("kind"), F.posexplode("parts").alias("place", "part"))
        .select("row", "mark", "kind", "place", "part.value", F.length("part.gap").alias("size"))
    )
    found = F.struct("kind", "start", "end")
    by_text = _placed(terms).where("value is not null").groupBy("mark").agg(F.collect_set(found).alias("terms"))
    by_row = spans.groupBy("row", "id", "mark").agg(F.collect_list(F.when(F.col("value").isNotNull(), found)).alias("spans"))
    none = F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")
    return by_row.join(by_text, "mark", "left").select(
        F.col("id").alias(id_col), "mark", F.array_sort(F.concat("spans", F.coalesce("terms", none))).alias("spans")
    )


def _generalised(kind: str):
    """Column function of a part: its gap, then the value, or the kind's name in place of personal data."""

    def cleaned(part: Column) -> Column:
        value = part["value"]
        return F.concat(part["gap"], F.when(value.isNull(), "").when(_valid(kind, value), f"<{kind}>").otherwise(value))

    return cleaned


def sanitised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every personal value replaced by its kind, as in ``<email>``, and revealing terms by ``<term>``.

    All columns and rows stay; a null text stays null.
    """
    source = _source(docs, id_col, text_col)
    revealing = written(_revealing_terms(written(_pattern_spans(source), "spans"), source), "revealing")
    columns = docs.columns
    own, pattern_col, parts = (free_name(docs, name) for name in ("_copy", "_pattern", "_parts"))
    copy = F.xxhash64(F.coalesce(docs[text_col].cast("string"), F.lit("")))
    out = docs.join(revealing.toDF(own, pattern_col), copy == F.col(own), "left")
    for kind, pattern in PATTERNS.items():
        out = out.withColumn(parts, _parts(F.col(text_col), F.lit(pattern))).withColumn(
            text_col, F.when(F.col(text_col).isNotNull(), F.array_join(F.transform(parts, _generalised(kind)), ""))
        )
    # Terms go last and only between the values: a term within an address would hide the address from its pattern.
    without_terms = F.transform(
        _parts(F.col(text_col), F.lit(f"<(?:{'|'.join(PATTERNS)})>")),
        lambda part: F.concat(F.regexp_replace(part["gap"], F.col(pattern_col), "<term>"), F.coalesce(part["value"], F.lit(""))),
    )
    out = out.withColumn(text_col, F.when(F.col(pattern_col).isNull(), F.col(text_col)).otherwise(F.array_join(without_terms, "")))
    return out.select(*columns)
