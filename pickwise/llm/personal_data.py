"""Personal data in texts: what patterns find, and terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Then the corpus
tells which words disclose such a value: a word near a value, in varied surroundings, that
hardly occurs without it. Seeing the word leaves few bits of doubt about the value, so it
is sanitised too: generalised to its initial where some doubt remains, removed where
none does. Copies of one passage don't count as varied surroundings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.common import materialise, maybe_broadcast

# Each starts at the beginning of a run of its characters (or where the last match ended)
# and gives none of them back, so that long runs cost no more than their length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

SPANS = "array<struct<start: int, kind: int, end: int, value: string>>"

# Words this far from a value, in code points, are its surroundings.
NEAR = 60

# A term discloses a value if at most this many bits of doubt remain, in at least so
# many documents and between neighbouring words of at least this variety: the bits that
# number its different surroundings.
MOST_DOUBT, LEAST_DOCUMENTS, LEAST_VARIETY = 1.0, 3, 1.5

TERM = len(KINDS)

# Matches are collected in parts of this many pieces of text, so that time grows with their number.
CHUNK = 256


def _bound(value: Column, of: Callable[[Column], Column]) -> Column:
    """``of`` a value that is worked out once, however often ``of`` uses it inside further lambdas."""
    return F.get(F.transform(F.array(value), of), 0)


def _chunks(array: Column) -> Column:
    """``array`` cut into arrays of CHUNK elements, so that what grows with each element stays small."""
    count = F.ceil(F.size(array) / CHUNK).cast("int")
    return F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda k: F.slice(array, (k - 1) * CHUNK + 1, CHUNK))


def _matches(text: Column, pattern: Column | str, kind: int) -> Column:
    """All matches of a pattern with their places in code points."""
    marked = F.regexp_replace(text, F.lit(pattern) if isinstance(pattern, str) else pattern, F.lit("\x01$0\x02"))

    def step(state: Column, piece: Column) -> Column:
        # Pieces inside marks have odd places.
        found = F.struct(state["at"].alias("start"), F.lit(kind).alias("kind"),
                         (state["at"] + F.length(piece)).alias("end"), piece.alias("value"))
        return F.struct((state["at"] + F.length(piece)).alias("at"), (~state["inside"]).alias("inside"),
                        F.when(state["inside"], F.concat(state["found"], F.array(found))).otherwise(state["found"]).alias("found"))

    def chunk(state: Column, pieces: Column) -> Column:
        none = F.array().cast(SPANS)
        more = F.aggregate(pieces, F.struct(state["at"].alias("at"), state["inside"].alias("inside"), none.alias("found")), step)
        return _bound(more, lambda x: F.struct(x["at"].alias("at"), x["inside"].alias("inside"),
                                               F.concat(state["found"], F.array(x["found"])).alias("found")))

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.array().cast(f"array<{SPANS}>").alias("found"))
    all_chunks = _bound(F.split(marked, "[\x01\x02]", -1), _chunks)
    return F.aggregate(all_chunks, start, chunk, lambda state: F.flatten(state["found"]))


def base_spans(text: Column) -> Column:
    """What the patterns find in a text without the characters \\x01 and \\x02, by start and kind."""
    def digits(span: Column) -> Column:
        return F.regexp_replace(span["value"], "[^0-9]", "")

    valid = {
        "ip": lambda span: span["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": lambda span: F.call_function("luhn_check", digits(span)),
        "phone": lambda span: F.length(digits(span)).between(9, 15),
    }
    found = [_matches(text, PATTERNS[kind], k) for k, kind in enumerate(KINDS)]
    kept = [F.filter(spans, valid[kind]) if kind in valid else spans for kind, spans in zip(KINDS, found, strict=True)]
    return F.array_sort(F.concat(*kept))


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}]+")


def _entities(value: Column) -> Column:
    """What a value stands for: itself, and for an address also its two sides, which other addresses may share."""
    sides = F.filter(F.split(value, "@"), lambda side: F.length(side) > 0)
    return F.when(F.contains(value, F.lit("@")), F.concat(F.array(value), sides)).otherwise(F.array(value))


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """Where terms disclose a value: said, terms (array of words), sure (those that leave no doubt).

    ``docs`` has said (a hash of the text), text and spans. Counts are over all its different
    texts: copies neither reveal nor hide a term.
    """
    # With a space at both ends, whole words at the edges of a text end like all others.
    near = docs.filter(F.size("spans") > 0).select("said", F.concat(F.lit(" "), "text", F.lit(" ")).alias("text"), "spans")
    near = near.select("said", "text", F.explode("spans").alias("span"))
    # One character more than is near tells whether the outermost word is cut; what is left of a cut word is dropped.
    before = _words(F.expr(f"substring(text, greatest(span.start - {NEAR}, 0) + 1, least(span.start, {NEAR}) + 1)"))
    after = _words(F.expr(f"substring(text, span.end + 2, {NEAR} + 1)"))
    words = F.concat(F.slice(before, 2, NEAR + 1), F.slice(after, 1, F.size(after) - 1))
    near = near.select("said", "span.value", F.array_remove(words, "").alias("words"))
    near = near.select("said", "value", "words", F.posexplode("words").alias("at", "term")).filter(F.length("term") > 2)
    beside = F.struct(F.get("words", F.col("at") - 1), F.get("words", F.col("at") + 1))
    near = near.select(F.explode(_entities(F.col("value"))).alias("entity"), "term", beside.alias("beside"), "said")
    # Each surrounding counts once, however many copies it has.
    likely = materialise(near.groupBy("entity", "term").agg(
        F.log2(F.count_distinct("beside")).alias("variety"), F.count_distinct("said").alias("both")).filter(
        (F.col("variety") >= LEAST_VARIETY) & (F.col("both") >= LEAST_DOCUMENTS)))

    # All copies of a text together weigh as much as one text.
    copies = materialise(docs.groupBy(F.col("said").alias("_said")).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1"))
    weighed = docs.select("said", "text").join(maybe_broadcast(copies, copies.count()), F.col("said") == F.col("_said"), "left")
    # Totals come first: common words stand near values too, and would pair with most documents only to be ruled out.
    anywhere = weighed.select((1 / F.coalesce("copies", F.lit(1))).alias("weight"), F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
    total = anywhere.groupBy("term").agg(F.round(F.sum("weight")).alias("total"))
    doubt = F.log2(F.greatest(F.col("total") / F.col("both"), F.lit(1.0)))
    told = total.join(maybe_broadcast(likely, likely.count()), "term").groupBy("term").agg(F.min(doubt).alias("doubt"))
    told = materialise(told.filter(F.col("doubt") <= MOST_DOUBT))
    # A frequent term may be in a third of all documents: where the terms fit, they go to the documents.
    held = docs.select("said", F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
    return held.join(maybe_broadcast(told, told.count()), "term").groupBy("said").agg(
        F.sort_array(F.collect_set("term")).alias("terms"),
        F.collect_set(F.when(F.col("doubt") == 0, F.col("term"))).alias("sure"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any others) with ``spans`` and ``sure`` added, or replaced if there.

    Spans have start and end in code points (end exclusive), kind (a place in KINDS, or TERM)
    and value, by start and kind. Null texts are empty. Document ids play no part, so null and
    repeated ones change nothing.
    """
    marks = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), "[\x01\x02]", "\x03")
    found = docs.drop("spans", "sure").withColumn("_clean", marks).withColumn("spans", base_spans(F.col("_clean")))
    said = F.xxhash64("_clean")
    terms = materialise(disclosing_terms(found.select(said.alias("said"), F.col("_clean").alias("text"), "spans")))
    terms = maybe_broadcast(terms.select(F.col("said").alias("_said"), F.col("terms").alias("_terms"), "sure"), terms.count())
    found = found.join(terms, said == F.col("_said"), "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_terms", "|"), F.lit(r")(?!\p{L})"))
    more = F.when(F.col("_terms").isNotNull(), F.array_sort(F.concat("spans", _matches(F.col("_clean"), pattern, TERM))))
    return found.withColumn("spans", F.coalesce(more, "spans")).drop("_clean", "_said", "_terms")


def sanitised(text: Column, spans: Column, sure: Column) -> Column:
    """``text`` with each span replaced: values by their kind, terms by their initial, or by nothing if ``sure``.

    Of overlapping spans the first counts. Null text becomes empty.
    """
    text = F.coalesce(text, F.lit(""))

    def instead(span: Column) -> Column:
        gone = F.array_contains(F.coalesce(sure, F.array().cast("array<string>")), F.lower(span["value"]))
        names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))
        return F.when(span["kind"] < TERM, F.get(names, span["kind"])).when(gone, "").otherwise(
            F.concat(F.substring(span["value"], 1, 1), F.lit(".")))

    def chunk(state: Column, some: Column) -> Column:
        # Finding a place takes time by its distance, so it is looked for in the part of the text that these spans need.
        base, ends = state["at"], F.transform(some, lambda span: span["end"])
        part = text.substr(base + 1, F.greatest(F.coalesce(F.array_max(ends), base) - base, F.lit(0)))

        def replaced(part: Column) -> Column:
            def step(state: Column, span: Column) -> Column:
                more = F.concat(state["out"], part.substr(state["at"] - base + 1, span["start"] - state["at"]), instead(span))
                return F.when(span["start"] >= state["at"], F.struct(span["end"].alias("at"), more.alias("out"))).otherwise(state)

            return F.aggregate(some, F.struct(base.alias("at"), F.lit("").alias("out")), step)

        return _bound(_bound(part, replaced), lambda x: F.struct(
            x["at"].alias("at"), F.concat(state["out"], F.array(x["out"])).alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    done = F.aggregate(_bound(spans, _chunks), start, chunk, lambda state: F.concat(
        F.array_join(state["out"], ""), text.substr(state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*(F.lit(kind) for kind in (*KINDS, "term")))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(names, span["kind"]), span["start"], span["end"])), ",")
