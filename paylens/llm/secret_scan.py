"""Secrets in texts: known credential forms, and random-looking strings by sliding entropy.

Everything is built from SQL functions, so texts never leave the JVM, and every text is
scanned in its own row without a shuffle.

* Known forms: assignments to a password-like name, access key ids and long hex strings.
* Random strings: a window slides over every long run of key characters. Its Shannon entropy
  follows from the counts of the one character that enters and the one that leaves. The
  threshold depends on the character class of the run, since 16 symbols can't be as mixed
  as 64. Runs on the allow list (numbers, UUIDs, alphabets, placeholders) are suppressed, and
  so are runs of letters that read like words: most of their letter pairs are common ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import free_name

# kind, pattern, group that holds the value, least characters of the value
KNOWN_FORMS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 1, 16),
    ("hex", r"[0-9a-f]+", 1, 32),
)
# Cheap tests that decide whether a text is searched for a kind at all.
HINTS = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
    "access": r"AKIA[A-Z0-9]{12}",
    "hex": r"[0-9a-f]{32}",
    "entropy": r"[A-Za-z0-9+/_=-]{20}",
    "placeholder": r"(?i:example|sample|placeholder|dummy|xxxx)",
}
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Character classes with the least entropy (bits per character) of a random window; about one
# random window in 200 has less.
CLASSES = (
    (r"^[0-9a-fA-F]+$", 3.0),
    (r"^([a-z+/_=-]+|[A-Z+/_=-]+)$", 3.14),
    (r"^[A-Za-z+/_=-]+$", 3.52),
    (r"^([0-9a-z]+|[0-9A-Z]+)$", 3.28),
    (r"^[0-9A-Za-z]+$", 3.6),
    (r"^[0-9A-Za-z+/_=-]+$", 3.7),
)
# Runs of one case with separators can be keys with a prefix, or titles in a URL. Those that
# don't read like words have the limit of their letters.
PREFIXED, PREFIXED_BITS = r"^([0-9a-z+/_=-]+|[0-9A-Z+/_=-]+)$", 3.28
LETTERS = r"^[A-Za-z+/_=-]+$"
ALLOWED = (
    r"^[0-9+/_=-]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[A-Za-z]*(?i:abcdefghijklm)[A-Za-z]*$",
)
# A part between separators that holds one of these words stands for a value; what is beside it may not.
PLACEHOLDER = r"[A-Za-z0-9]{0,60}(?i:example|sample|placeholder|dummy|xxxx)[A-Za-z0-9]{0,60}"
# Letter pairs that are common in languages of Latin script, as first letter and followers.
PAIRS = (
    "aabcdghilmnoprstu", "baejlru", "caehiklot", "daeiou", "eacdefhilmnprstuxz", "fafiortu", "gaelnrsu",
    "haeiloru", "icdegjlmnorst", "jaeu", "kaeiot", "laefilostuy", "maemop", "nacdeginostu", "obcdilmnoprstuw",
    "paefloprt", "qu", "raefgikmnorstuy", "sceiopstu", "taehiorstuyz", "ubcefghilmnprst", "vaei", "waeio",
    "xct", "yp", "zaiu",
)
# A place where two characters meet that are neither such a pair nor two digits.
ODD_PAIR = r"(?=[a-z0-9]{2})(?![0-9]{2}|" + "|".join(f"{p[0]}[{p[1:]}]" for p in PAIRS) + ")"
# Odd pairs in a window of random letters: 14 of 19 on average. Words have about 3.
ODD_PAIRS = 9
SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def _found(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches with their places, as an array of SPAN.

    SQL has no positions of all matches, so every match is extracted together with the text
    before it; the running length gives the places. ``\\G`` ties each match to the end of the
    last one, which keeps the search linear.
    """
    scan = F.lit(r"\G(?s:.*?)(" + pattern + ")")
    parts = F.arrays_zip(
        F.transform(F.regexp_extract_all(text, scan, F.lit(0)), F.length).alias("step"),
        F.transform(F.regexp_extract_all(text, scan, F.lit(1)), F.length).alias("size"),
        F.regexp_extract_all(text, scan, F.lit(group)).alias("value"),
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))

    def add(state, part):
        end = state["at"] + part["step"]
        span = F.struct((end - part["size"]).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), part["value"].alias("value"))
        keep = F.length(part["value"]) >= least
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

    return F.when(text.rlike(HINTS[kind]), F.aggregate(parts, empty, add)["out"]).otherwise(F.array().cast(f"array<{SPAN}>"))


def _weight(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)))).otherwise(0.0)


def random_part(value: Column, least: Column, window: int = WINDOW) -> Column:
    """First start and last end of the windows whose entropy reaches ``least`` (struct of from
    and to; from is -1 if there are none)."""
    chars = F.filter(F.split(value, ""), lambda c: c != "")

    def count(part: Column, char: Column) -> Column:
        return F.size(F.filter(part, lambda c: c == char))

    first = F.slice(chars, 1, window)
    start = F.aggregate(F.array_distinct(first), F.lit(0.0), lambda s, c: s + _weight(count(first, c)))
    limit = (F.lit(math.log2(window)) - least) * window  # entropy = log2(window) - total / window
    state = F.struct(start.alias("total"), F.when(start <= limit, 0).otherwise(-1).alias("from"),
                     F.when(start <= limit, window).otherwise(-1).alias("to"))

    def slide(s, i):
        before, left, entered = F.slice(chars, i, window), F.element_at(chars, i), F.element_at(chars, i + window)
        n_left = count(before, left)
        n_entered = count(before, entered) - F.when(left == entered, 1).otherwise(0)
        total = s["total"] - _weight(n_left) + _weight(n_left - 1) - _weight(n_entered) + _weight(n_entered + 1)
        hit = total <= limit + 1e-9
        return F.struct(total.alias("total"), F.when(hit & (s["from"] < 0), i).otherwise(s["from"]).alias("from"),
                        F.when(hit, i + window).otherwise(s["to"]).alias("to"))

    steps = F.size(chars) - window
    return F.aggregate(F.when(steps > 0, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>")), state, slide)


def reads_like_words(value: Column, window: int = WINDOW) -> Column:
    """Whether every window of ``value`` has fewer odd pairs than random letters have."""
    lower = F.lower(value)

    def odd(part: Column) -> Column:
        return F.regexp_count(part, F.lit(ODD_PAIR)) >= ODD_PAIRS

    places = F.sequence(F.lit(1), F.greatest(F.length(value) - window + 1, F.lit(1)))
    return ~(odd(lower) & F.exists(places, lambda i: odd(F.substring(lower, i, F.lit(window)))))


def _uncovered(run: Column, known: Column) -> Column:
    """The parts of a run that no known form covers, as an array of SPAN."""
    def part(start: Column, end: Column) -> Column:
        value = F.substring(run["value"], start - run["start"] + 1, end - start)
        span = F.struct(start.alias("start"), run["rank"].alias("rank"), end.alias("end"), run["kind"].alias("kind"), value.alias("value"))
        return F.when(end - start >= WINDOW, F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))

    def cut(state, span):
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.concat(state["out"], part(state["at"], span["start"])).alias("out"))

    inside = F.filter(known, lambda k: (k["start"] < run["end"]) & (run["start"] < k["end"]))
    whole = F.struct(run["start"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))
    return F.aggregate(inside, whole, cut, lambda s: F.concat(s["out"], part(s["at"], run["end"])))


def _without_placeholders(run: Column) -> Column:
    """The parts of a run beside its placeholders, as an array of SPAN."""
    def placed(s: Column) -> Column:
        return F.struct((s["start"] + run["start"]).alias("start"), s["rank"].alias("rank"), (s["end"] + run["start"]).alias("end"),
                        s["kind"].alias("kind"), s["value"].alias("value"))

    spans = F.transform(_found(run["value"], "placeholder", 0, PLACEHOLDER, 1, 1), placed)
    return F.when(run["value"].rlike(HINTS["placeholder"]), _uncovered(run, spans)).otherwise(F.array(run))


def _random_strings(text: Column, known: Column) -> Column:
    """Spans of random-looking strings outside the known forms, which are sorted by place."""
    runs = F.flatten(F.transform(_found(text, "entropy", len(KNOWN_FORMS), CANDIDATE, 1, WINDOW), lambda r: _uncovered(r, known)))
    runs = F.flatten(F.transform(runs, _without_placeholders))
    suspect = F.filter(runs, lambda r: ~F.exists(F.array(*map(F.lit, ALLOWED)), lambda p: F.regexp(r["value"], p))
                       & ~(r["value"].rlike(LETTERS) & reads_like_words(r["value"])))

    def judged(run):
        least = F.lit(None).cast("double")
        for pattern, bits in reversed(CLASSES):
            least = F.when(run["value"].rlike(pattern), bits).otherwise(least)
        least = F.when(run["value"].rlike(PREFIXED) & ~reads_like_words(run["value"]),
                       F.least(least, F.lit(PREFIXED_BITS))).otherwise(least)
        part = random_part(run["value"], least)
        return F.struct(F.when(part["from"] >= 0, run["start"] + part["from"]).alias("start"), run["rank"].alias("rank"),
                        (run["start"] + part["to"]).alias("end"), run["kind"].alias("kind"), run["value"].alias("value"))

    return F.filter(F.transform(suspect, judged), lambda s: s["start"].isNotNull())


def find_secrets(docs: DataFrame, text_col: str = "text", known_col: str = "known_secrets",
                 random_col: str = "random_secrets") -> DataFrame:
    """``docs`` with two arrays of spans (start, rank, end, kind, value), in code points with an
    exclusive end: known forms and random strings. Null and empty texts have none."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    forms = [_found(text, kind, rank, pattern, group, least)
             for rank, (kind, pattern, group, least) in enumerate(KNOWN_FORMS)]
    return (docs.withColumn(known_col, F.array_sort(F.concat(*forms)))
            .withColumn(random_col, _random_strings(text, F.col(known_col))))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mark: str = "[SECRET]", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; texts without one stay as they are, and null
    texts null. Repeated rows are masked alike."""
    known, random = free_name(docs, "known secrets"), free_name(docs, "random secrets")
    found = find_secrets(docs, text_col, known, random)
    spans = F.array_sort(F.concat(known, random))
    text = F.col(text_col)

    def cut(state, span):
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = F.when(span["start"] >= state["at"], F.concat(before, F.lit(mark))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], fresh).alias("out"))

    whole = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return found.withColumn(text_col, F.when(F.size(spans) > 0, whole).otherwise(text)).drop(known, random)
