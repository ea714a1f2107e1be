"""Personal data in texts: strict patterns, and a classifier trained by weak supervision.

E-mail addresses, IP addresses, card and phone numbers that pass strict patterns always count.
Candidates are other long numbers and hexadecimal strings, strings that mix letters and digits, values
after words such as "password:", street addresses, and names that begin with a known given name.
Labelers of three sorts vote on them: patterns, gazetteers (number and key prefixes, countries of
bank accounts, given names, kinds of streets) and the words before the candidate.
Expectation maximisation estimates how reliable each labeler is, without any true label, and the
resulting probabilities train a logistic regression that decides about each candidate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modwarden.llm.columns import let, running

# Quantifiers are possessive wherever nothing after them could need what they took: the matches
# are the same, and long runs cost neither stack nor repeated scans.
LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

GIVEN_NAMES = ("(?:James|John|Robert|Michael|William|David|Richard|Joseph|Thomas|Daniel|Paul|Mark|George|Peter|Mary|Patricia|"
               "Jennifer|Linda|Elizabeth|Barbara|Susan|Jessica|Sarah|Karen|Anna|Ann|Emma|Laura|Maria|Julia|Hans|Klaus|"
               "Jürgen|Wolfgang|Stefan|Sabine|Ursula|Petra|Pierre|Jean|Michel|Marie|Sophie|José|Juan|Carlos|Carmen|Ana|Lucía)")
STREETS = "(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Dr|Boulevard|Blvd|Square|Court|Way)"
ACCOUNT_COUNTRIES = "(?:AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|HU|IE|IT|LU|NL|NO|PL|PT|RO|SE|TR)"
KEY_PREFIXES = "(?:sk|pk|ghp|gho|xox[abp])[_-]"

NUMBER = r"[0-9A-Fa-f]{20,}+|\(?[0-9](?:[\x20().-]{0,2}[0-9]){8,}+"
ACCOUNT = rf"{ACCOUNT_COUNTRIES}[0-9]{{2}}(?:\x20?[0-9A-Z]{{4}}){{2,7}}(?:\x20?[0-9A-Z]{{1,3}})?"
MIXED = r"(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[0-9A-Za-z]{8,}+"
STREET = rf"[0-9]{{1,5}}\x20(?:[A-Z][a-z]++\x20){{1,3}}{STREETS}"
NAME = rf"{GIVEN_NAMES}(?:\x20[A-Z]\.)?\x20\p{{Lu}}\p{{Ll}}++"
VALUE = (r"(?<=[\x20=:\"'])(?<=(?i:\b(?:password|passwd|secret|token|key|passport|iban|login|pin)[\"']?\x20?[=:]\x20?[\"']?))"
         r"[^\s\"',;<>]{4,}+")
CANDIDATE = (rf"(?<![0-9A-Za-z])(?:(?:{NUMBER}|{ACCOUNT}|{KEY_PREFIXES}[0-9A-Za-z_-]{{10,}}+|{STREET}|{NAME})(?![0-9A-Za-z])"
             rf"|{VALUE}|{MIXED})")
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
KINDS = ("email", "ip", "card", "phone")
ADDED = "id"

# Leading digits of card issuers and of toll-free numbers.
KNOWN_PREFIXES = r"^(?:4|5[1-5]|3[47]|6011|65|35|800|888|877|866)"
# Beginnings of keys and bank accounts, whole addresses and names.
KNOWN_FORMS = rf"^(?:AKIA|ASIA|AIza|{KEY_PREFIXES}|{ACCOUNT_COUNTRIES}[0-9]{{2}}\x20?[0-9A-Z]{{4}}|{STREET}$|{NAME}$)"
WORDS_FOR = (r"(?i)\b(?:token|key|secret|password|passwd|login|pin|card|account|iban|phone|tel|mobile|call|ssn|passport|name|address)"
             r"\b[^\n]{0,12}$")
WORDS_AGAINST = r"(?i)\b(?:isbn|issn|doi|page|version|build|total|price|order|serial|commit|sha)\b[^\n]{0,12}$"

SPAN = "struct<start:int,end:int,value:string,before:string>"


def _matches(text: Column, pattern: str) -> Column:
    """``array<struct<start, end, value, before>>``: leftmost matches that don't overlap, in code points."""
    def placed(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(values))
        pairs = F.zip_with(values, gaps, lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
        return F.when(F.size(values) == 0, F.array().cast(f"array<{SPAN}>")).otherwise(let(pairs, spans))

    def spans(pairs: Column) -> Column:
        ends = running(F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["value"])), lambda end, n: end + n)
        return F.zip_with(pairs, ends, lambda p, end: F.struct(
            (end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value"),
            F.right(p["gap"], F.lit(32)).alias("before")))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits, read from the right with every second one doubled, sum to a multiple of ten."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, digit).otherwise(doubled)

    return F.when(digits == "", False).otherwise(
        F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0)


def strict_spans(text: Column) -> Column:
    """``struct<email, ip, card, phone>`` of span arrays; a match that fails its check is dropped, not retried."""
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")
    card = lambda s: let(_digits(s["value"]), lambda d: F.when(F.length(d).between(13, 19), _luhn(d)).otherwise(False))
    phone = lambda s: F.length(_digits(s["value"])).between(9, 15)
    return F.struct(
        F.when(F.contains(text, F.lit("@")), _matches(text, EMAIL)).otherwise(none).alias("email"),
        F.filter(_matches(text, IP), lambda s: s["value"].rlike(IP_PARTS)).alias("ip"),
        F.filter(_matches(text, CARD), card).alias("card"),
        F.when(F.contains(text, F.lit("+")), F.filter(_matches(text, PHONE), phone)).otherwise(none).alias("phone"))


def candidates(text: Column, strict: Column) -> Column:
    """What may be personal data and touches no strict span."""
    taken = F.flatten(F.array(*[strict[k] for k in KINDS]))

    def free(found: Column) -> Column:
        # Both sorts of spans by start, strict ones (place -1) first: a candidate touches one if an
        # earlier one ends after its start, or if the very next span is one that starts before its end.
        marks = F.array_sort(F.concat(
            F.transform(taken, lambda s: F.struct(s["start"].alias("start"), F.lit(-1).alias("place"), s["end"].alias("end"))),
            F.transform(found, lambda c, i: F.struct(c["start"].alias("start"), i.alias("place"), c["end"].alias("end")))))
        return F.when((F.size(found) == 0) | (F.size(taken) == 0), found).otherwise(let(marks, lambda m: let(
            running(F.transform(m, lambda s: F.when(s["place"] < 0, s["end"]).otherwise(0)), F.greatest), lambda reached: F.transform(
                F.filter(m, lambda s, i: (s["place"] >= 0) & (F.get(reached, i) <= s["start"]) & ~F.coalesce(
                    (F.get(m, i + 1)["place"] < 0) & (F.get(m, i + 1)["start"] < s["end"]), F.lit(False))),
                lambda s: F.get(found, s["place"])))))

    return let(_matches(F.coalesce(text, F.lit("")), CANDIDATE), free)


def votes(c: Column) -> list[Column]:
    """What each labeler says about a candidate: 1 personal, -1 not, 0 nothing."""
    digits, size = _digits(c["value"]), F.length(c["value"])
    vote = lambda yes, no=F.lit(False): F.when(yes, 1).when(no, -1).otherwise(0)
    numeric = F.length(digits).between(13, 19) & c["value"].rlike(r"^[0-9\x20-]+$")
    return [
        vote(c["value"].rlike(r"^[0-9A-Fa-f]{32,}$") & c["value"].rlike("[A-Fa-f]"), numeric & ~_luhn(digits)),
        vote(c["value"].rlike(r"^\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}$"), size > 64),
        vote(digits.rlike(KNOWN_PREFIXES) & (F.length(digits) >= 10) & _luhn(digits), digits.rlike("^(.)\\1*$")),
        vote(c["value"].rlike(KNOWN_FORMS), c["value"].rlike("^[A-Za-z]?[a-z]+[0-9]{1,4}$")),
        vote(c["before"].rlike(WORDS_FOR), c["before"].rlike(WORDS_AGAINST)),
        vote(c["before"].rlike("[=:#]\\s*[\"']?$"), c["before"].rlike(r"[0-9,.$€%]\s*$")),
    ]


def features(c: Column) -> list[Column]:
    """What the final classifier sees of a candidate: its form and surroundings, as 0 and 1."""
    digits = F.length(_digits(c["value"]))
    flags = [c["value"].rlike(KNOWN_FORMS), c["value"].rlike("[G-Zg-z]"), c["value"].rlike("[A-Fa-f]"), c["value"].rlike(r"[\x20().-]"), digits >= 13, digits >= 20,
             _luhn(_digits(c["value"])), c["before"].rlike(WORDS_FOR), c["before"].rlike(WORDS_AGAINST), c["before"].rlike("[=:#]\\s*[\"']?$")]
    return [F.coalesce(f.cast("int"), F.lit(0)) for f in flags]


def _reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate with given votes is personal, by expectation maximisation.

    Labelers are taken as independent given the truth; the first guess is the majority of votes.
    """
    belief = {v: 0.5 + 0.4 * ((sum(v) > 0) - (sum(v) < 0)) for v, _ in patterns}
    total = sum(n for _, n in patterns)
    for _ in range(rounds):
        mass = [1 + sum(n * (1 - belief[v]) for v, n in patterns), 1 + sum(n * belief[v] for v, n in patterns)]
        says = [{(i, x): (0.5 + sum(n * abs(1 - truth - belief[v]) for v, n in patterns if v[i] == x)) / (mass[truth] + 0.5)
                 for v, _ in patterns for i, x in enumerate(v)} for truth in (0, 1)]
        for v, _ in patterns:
            odds = [mass[truth] / (total + 2) for truth in (0, 1)]
            for i, x in enumerate(v):
                odds = [odds[truth] * says[truth][i, x] for truth in (0, 1)]
            belief[v] = odds[1] / (odds[0] + odds[1])
    return belief


@dataclass
class SpanClassifier:
    """A logistic regression over :func:`features`."""

    weights: list[float]
    intercept: float

    def accepts(self, c: Column) -> Column:
        margin = F.lit(self.intercept)
        for weight, flag in zip(self.weights, features(c)):
            margin = margin + F.lit(weight) * flag
        return margin > 0


def train(found: DataFrame, column: str = "candidates") -> SpanClassifier:
    """Fit the classifier on every candidate of the table ``found``.

    Candidates are counted by votes and features first; both take few values, so what the fit
    reads does not grow with the table.  Without candidates nothing is accepted.
    """
    c = F.col("c")
    counted = (found.select(F.explode(column).alias("c"))
               .groupBy(F.array(*votes(c)).alias("votes"), F.array(*features(c)).alias("features")).count().collect())
    if not counted:
        return SpanClassifier([], -1.0)
    totals: dict[tuple[int, ...], int] = {}
    for row in counted:
        totals[tuple(row.votes)] = totals.get(tuple(row.votes), 0) + row["count"]
    belief = _reliabilities(list(totals.items()))
    rows = [(row.features, float(truth), row["count"] * abs(1 - truth - belief[tuple(row.votes)]))
            for row in counted for truth in (0, 1)]
    examples = found.sparkSession.createDataFrame(rows, "f array<int>, label double, weight double").coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=25).fit(
        examples.select(array_to_vector(F.col("f").cast("array<double>")).alias("features"), "label", "weight"))
    return SpanClassifier([float(w) for w in model.coefficients], float(model.intercept))


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, strict, candidates`` for every whole text; a null text is an empty one."""
    strict = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn(
        "strict", strict_spans(F.col("text")))
    return strict.select("doc_id", "strict", candidates(F.col("text"), F.col("strict")).alias("candidates"))


def redact(text: Column, strict: Column, added: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    def marked(found: Column, kind: str) -> Column:
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("mark")))

    def replaced(spans: Column, reached: Column) -> Column:
        """The text in parts: cutting a short part out of a long text takes as long as reading up to it."""
        before = lambda i: F.coalesce(F.get(reached, i - 1), F.lit(0))

        def part(at: Column, size: Column) -> Column:
            last = F.least(at + size, F.size(spans)) - 1
            base = before(at)
            return let(F.substring(text, base + 1, F.get(reached, last) - base), lambda near: F.array_join(F.transform(
                F.sequence(at, last), lambda i: F.when(F.get(spans, i)["start"] < before(i), "").otherwise(F.concat(
                    F.substring(near, before(i) - base + 1, F.get(spans, i)["start"] - before(i)), F.get(spans, i)["mark"]))), ""))

        parts = let(F.ceil(F.sqrt(F.size(spans))).cast("int"), lambda size: F.transform(
            F.sequence(F.lit(0), F.size(spans) - 1, size), lambda at: part(at, size)))
        return F.concat(F.array_join(parts, ""), F.substring(text, F.element_at(reached, -1) + 1, F.length(text)))

    found = F.array_sort(F.concat(*[marked(strict[k], k) for k in KINDS], marked(added, ADDED)))
    return let(found, lambda spans: F.when(F.size(spans) == 0, text).otherwise(let(
        running(F.transform(spans, lambda s: s["end"]), F.greatest), lambda reached: replaced(spans, reached))))
