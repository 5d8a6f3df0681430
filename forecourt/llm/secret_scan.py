"""Find secrets in text: known forms by pattern, others by their randomness.

Three known forms are found by pattern: values assigned to names such as
``password`` or ``api_key``, access key ids, and long hexadecimal numbers.

Other keys only look random.  Two Markov models over character pairs tell
them from ordinary words: one is trained on the values of the known forms,
the other on words of the same texts outside them.  A token is reported
when the log-likelihood ratio of the two models is at least ``min_ratio``
nats a pair.  Only tokens that mix letters and digits are weighed, as long
ordinary words and numbers carry no secret.

Both models are counted from a bounded sample of texts that contain a known
form; their size is fixed by the alphabet.  Everything runs as DataFrame
operations.

Defined results: null text counts as empty and has no spans; positions are
code points, end exclusive; spans of one kind never overlap, and random
tokens never overlap a known form; repeated rows get the same spans;
without a known form in the sample no random tokens are reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.text import SPACE_RUN, whole_text

# Kind, pattern, the group whose length counts, and its least length.
KNOWN = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
# A run of hexadecimal digits is matched whole; asking for the length in the
# pattern skips the many short ones.
FAST = {"hex": r"[0-9a-f]{32,}"}
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
FIRST, SYMBOLS = 32, 96  # printable ASCII


def _sums_from(first: Column, values: Column) -> Column:
    """``first`` and the running sums of ``values`` on top of it."""
    return F.aggregate(values, F.array(first), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))


def running_sums(values: Column) -> Column:
    """Running sums of an array of whole numbers.

    An array is copied for each element put on its end.  So the values are
    summed in about as many parts as a part has values, which keeps the copies
    short for very many values.
    """
    size = F.greatest(F.ceil(F.sqrt(F.size(values))).cast("int"), F.lit(1))
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), size)
    parts = F.transform(starts, lambda at: F.slice(values, at, size))
    before = _sums_from(F.lit(0), F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)))
    return F.flatten(F.zip_with(parts, F.slice(before, 1, F.size(parts)), lambda part, first: F.slice(
        _sums_from(first, part), 2, F.size(part))))


def _counts(marks: Column, asked: Column, with_equal: bool) -> Column:
    """For each of the ascending positions ``asked``, how many ``marks`` lie before it, or at it too."""
    first = F.lit(0 if with_equal else 2)
    events = F.sort_array(F.concat(
        F.transform(marks, lambda p: F.struct(p.alias("at"), first.alias("order"), F.lit(1).alias("n"))),
        F.transform(asked, lambda p: F.struct(p.alias("at"), F.lit(1).alias("order"), F.lit(0).alias("n")))))

    def answers(events: Column) -> Column:
        counted = F.arrays_zip(events["n"].alias("n"), running_sums(events["n"]).alias("sum"))
        return F.transform(F.filter(counted, lambda e: e["n"] == 0), lambda e: e["sum"])
    return F.get(F.transform(F.array(events), answers), 0)


def clear_of(tokens: Column, known: Column) -> Column:
    """The tokens that overlap no known span: as many of those end before a token as begin before its end."""
    def clear(both: Column) -> Column:
        tokens, known = both["tokens"], both["known"]
        begun = _counts(known["start"], tokens["end"], with_equal=False)
        ended = _counts(known["end"], tokens["start"], with_equal=True)
        return F.transform(F.filter(F.arrays_zip(tokens.alias("token"), begun.alias("begun"), ended.alias("ended")),
                                    lambda t: t["begun"] == t["ended"]), lambda t: t["token"])

    both = F.array(F.struct(tokens.alias("tokens"), known.alias("known")))
    return F.get(F.transform(both, lambda b: F.when(F.size(b["tokens"]) == 0, b["tokens"]).otherwise(clear(b))), 0)


def spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """Array of (start, end, value) for the matches whose group is long enough.

    Splitting at the pattern gives the text between matches, so a match
    starts after all earlier pieces and matches.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(matches)), matches,
                       lambda between, whole: F.char_length(between) + F.char_length(whole))

    # As a lambda's argument, matches are found once however often they are used.
    def listed(found: Column) -> Column:
        places = F.arrays_zip(running_sums(found["steps"]).alias("end"), found["whole"].alias("whole"),
                              found["values"].alias("value"))
        return F.transform(F.filter(places, lambda p: F.char_length(p["value"]) >= least), lambda p: F.struct(
            (p["end"] - F.char_length(p["whole"])).alias("start"), p["end"].alias("end"), p["value"].alias("value")))

    found = F.array(F.struct(steps.alias("steps"), matches.alias("whole"), values.alias("values")))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), F.get(F.transform(found, listed), 0)).otherwise(empty)


def with_known_forms(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Rows (doc_id, text, assign, access, hex), the last three arrays of spans."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    return rows.select("*", *[spans(F.col("text"), FAST.get(kind, pattern), group, least).alias(kind)
                              for kind, pattern, group, least in KNOWN])


def pair_numbers(token: Column) -> Column:
    """A number for each pair of neighbouring characters of a printable token."""
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c) - FIRST)
    size = F.size(codes)
    return F.zip_with(F.slice(codes, 1, size - 1), F.slice(codes, 2, size - 1),
                      lambda a, b: a * SYMBOLS + b)


def learn(known: DataFrame, sample_texts: int = 4000) -> list[float] | None:
    """Log-likelihood ratio of each character pair, random against ordinary.

    ``known`` comes from ``with_known_forms``.  None without any example.
    """
    values = F.concat(*[F.transform(kind, lambda s: s["value"]) for kind, *_ in KNOWN])
    found = known.withColumn("values", values).where(F.size("values") > 0)
    # The lowest hashes mark the sample; only they are gathered, not the texts.
    mark = F.xxhash64("text")
    last = found.select(mark.alias("mark")).distinct().orderBy("mark").limit(sample_texts).agg(F.max("mark")).first()[0]
    if last is None:
        return None
    # Copies of a text would outweigh all other examples.
    sample = found.where(mark <= last).dropDuplicates(["text"])
    printable = r"^[\x21-\x7E]{2,}$"
    # Ordinary: words, and names joined of words and short numbers, that are part of no value.
    words = F.filter(F.split("text", SPACE_RUN), lambda w: w.rlike(r"^(?:[A-Za-z]+|[0-9]{1,4})(?:[_-](?:[A-Za-z]+|[0-9]{1,4}))*$")
                     & (F.char_length(w) >= 4))
    examples = (sample.select(F.explode("values").alias("token"), F.lit(1).alias("label"))
                .unionByName(sample.select(F.explode(words).alias("token"), F.lit(0).alias("label")))
                .where(F.col("token").rlike(printable)))
    # At most one row per pair of printable characters and label.
    counts = (examples.select("label", F.explode(pair_numbers(F.col("token"))).alias("pair"))
              .groupBy("label", "pair").count().collect())
    if not any(row["label"] for row in counts):
        return None
    models = []
    for label in (1, 0):
        table = [0.5] * SYMBOLS ** 2
        for row in counts:
            if row["label"] == label:
                table[row["pair"]] += row["count"]
        totals = [sum(table[a * SYMBOLS:(a + 1) * SYMBOLS]) for a in range(SYMBOLS)]
        models.append([n / totals[i // SYMBOLS] for i, n in enumerate(table)])
    return [math.log(a / b) for a, b in zip(*models)]


def scan(documents: DataFrame, *, min_ratio: float = 0.5, sample_texts: int = 4000,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, spans): arrays of (start, place, end, kind), in order.

    ``place`` is the kind's place in the list of kinds, for ties.
    """
    known = with_known_forms(documents, doc_id, text)
    ratios = learn(known, sample_texts)

    def listed(column: Column, place: int, kind: str) -> Column:
        return F.transform(column, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"),
                                                      s["end"].alias("end"), F.lit(kind).alias("kind")))

    base = F.concat(*[listed(F.col(kind), i, kind) for i, (kind, *_) in enumerate(KNOWN)])
    found = known.select("doc_id", "text", base.alias("base"))
    if ratios is None:
        return found.select("doc_id", F.array_sort("base").alias("spans"))
    table = F.from_json(F.lit(str([round(r, 4) for r in ratios])), "array<double>")

    def looks_random(token: Column) -> Column:
        total = F.aggregate(pair_numbers(token), F.lit(0.0), lambda sum_, pair: sum_ + F.get(table, pair))
        return (token.rlike("[0-9]") & token.rlike("[A-Za-z]")
                & (total / (F.char_length(token) - 1) >= min_ratio))

    tokens = F.filter(spans(F.col("text"), TOKEN, 0, 20), lambda s: looks_random(s["value"]))
    apart = clear_of(tokens, F.col("base"))
    return found.select("doc_id", F.array_sort(F.concat("base", listed(apart, len(KNOWN), RANDOM)))
                        .alias("spans"))


def as_text(spans_column: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans_column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans_column: Column, kind: str) -> Column:
    return F.size(F.filter(spans_column, lambda s: s["kind"] == kind)).cast("long")
