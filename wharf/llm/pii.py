"""Personal data: strict formats always count, and boosted trees judge looser candidates.

Generators with high recall propose spans that may overlap.  Spans in a strict
format (e-mail, IP address, payment card, international phone number) are taken
as they are.  All others are looser forms, such as local phone numbers; boosted
trees score them by format and context, and those above a threshold calibrated
for their kind are added.  Numbers side by side can form one run of digits that
fits no strict format; its parts are judged like looser forms.  The trees become one column expression, so scoring
needs no shuffle.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.llm.tables import free_name
from wharf.llm.text import let

BASE_KINDS = ("email", "ip", "card", "phone")
JOINED_KINDS = ("joined_card", "joined_phone")
LOOSE_KINDS = ("hidden_email", "national_id", "local_phone", "account", *JOINED_KINDS)
KINDS = BASE_KINDS + LOOSE_KINDS

LOCAL_PART = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A start inside a run of digits fails whenever the run's own start does.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOOSE = {
    "hidden_email": re.compile(r"\b[A-Za-z0-9._-]{1,64} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z]{2,20}){1,3}"),
    "local_phone": re.compile(r"(?<![0-9+.-])\(?[0-9]{2,5}\)?[ ./-][0-9]{2,4}(?:[ .-][0-9]{2,4}){1,3}(?![0-9])|(?<![0-9+.-])[0-9]{10,11}(?![0-9])"),
    "national_id": re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"),
}
#: Bank accounts come in groups of four; the last group may be shorter.
ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}\b(?: ?[A-Z0-9]{1,3}\b)?|\b[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}\b")
DATE = re.compile(
    r"(?<![0-9])(?:(?:19|20)[0-9]{2}([-./ ])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-./ ])[0-3]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])"
)
GROUP = re.compile("[0-9]+")
#: Cards are printed in at most so many groups of digits.
CARD_GROUPS = 5
CONTACT = re.compile(r"(?i)\b(call|phone|tel|mobile|cell|fax|reach|contact|dial|ring|write|mail|iban|account|pay|transfer|ssn|social security)")
REFERENCE = re.compile(r"(?i)\b(order|invoice|version|release|dated?|isbn|part|serial|ticket|section|page|ref|build|no)\b")
CONTEXT_CHARS = 40
#: What the trees see of a span, in this order.
FEATURES = (
    "digits", "letters", "groups", "longest_group", "first_group", "last_group",
    "brackets", "dots", "dashes", "contact_word", "reference_word", "joined", "date", "valid_account",
)
SPAN_FIELDS = {
    "rank": T.IntegerType(), "start": T.IntegerType(), "end": T.IntegerType(),
    "kind": T.StringType(), "features": T.ArrayType(T.DoubleType()),
}


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_card(run: str) -> bool:
    digits = run.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and _luhn(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards, so that long runs without one cost nothing."""
    done = 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def strict_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans in a strict format, by kind and then by position."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m.group().split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if _is_card(m.group()):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            yield "phone", *m.span()


def _joined_cards(text: str) -> Iterator[tuple[int, int]]:
    """Groups in a row that make a card number, in runs of digits that are none as a whole."""
    for m in CARD.finditer(text):
        if m.end() - m.start() <= 13 or _is_card(m.group()):
            continue
        groups = [g.span() for g in GROUP.finditer(text, *m.span())]
        for i, (start, _) in enumerate(groups):
            for _, end in groups[i : i + CARD_GROUPS]:
                if end - start >= 13 and (start, end) != m.span() and _is_card(text[start:end]):
                    yield start, end


def _joined_phones(text: str) -> Iterator[tuple[int, int]]:
    """Beginnings, up to a space, of international numbers that run on into other digits."""
    for m in PHONE.finditer(text):
        if sum(map(str.isdigit, m.group())) <= 15:
            continue
        digits = 0
        for g in GROUP.finditer(text, *m.span()):
            digits += g.end() - g.start()
            if digits > 15:
                break
            if digits >= 9 and text[g.end()] == " ":
                yield m.start(), g.end()


def _remainder(account: str) -> int:
    """The check sum of a bank account number: 1 if it is valid."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, each without its last group as well if a short word or number may follow."""
    for m in ACCOUNT.finditer(text):
        yield m.span()
        whole, space, last = m.group().rpartition(" ")
        if space and len(last) < 4 and len(whole) >= 12:
            yield m.start(), m.start() + len(whole)


def _loose_spans(text: str) -> Iterator[tuple[str, Iterator[tuple[int, int]]]]:
    """For each loose kind its spans by start."""
    for kind, pattern in LOOSE.items():
        yield kind, (m.span() for m in pattern.finditer(text))
    yield "account", _accounts(text)
    yield "joined_card", _joined_cards(text)
    yield "joined_phone", _joined_phones(text)


def _features(text: str, start: int, end: int, kind: str) -> list[float]:
    span, before = text[start:end], text[max(0, start - CONTEXT_CHARS) : start]
    groups = [len(g) for g in re.findall("[0-9]+", span)] or [0]
    counts = (
        sum(groups), sum(map(str.isalpha, span)), len(groups), max(groups), groups[0], groups[-1],
        span.count("(") + span.count("["), span.count("."), span.count("-"),
        bool(CONTACT.search(before)), bool(REFERENCE.search(before)), kind in JOINED_KINDS,
        bool(DATE.search(span)), kind == "account" and _remainder(span) == 1,
    )
    return [float(x) for x in counts]


def _candidates(text: str | None) -> list[tuple]:
    """Strict spans without features, then loose ones that touch none of them."""
    if not text:
        return []
    found = [(KINDS.index(kind), start, end, kind, None) for kind, start, end in strict_spans(text)]
    taken = sorted((start, end) for _, start, end, _, _ in found)
    for kind, spans in _loose_spans(text):
        touching = 0
        for start, end in spans:
            while touching < len(taken) and taken[touching][1] <= start:
                touching += 1
            if touching == len(taken) or taken[touching][0] >= end:
                found.append((KINDS.index(kind), start, end, kind, _features(text, start, end, kind)))
    return found


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField(name, of) for name, of in SPAN_FIELDS.items()])))
def candidate_spans(texts: pd.Series) -> pd.Series:
    """All proposed spans of each text; ``features`` is NULL for strict formats."""
    return texts.map(lambda text: [dict(zip(SPAN_FIELDS, span)) for span in _candidates(text)])


def _filled(shape: str, rng: random.Random) -> str:
    """The shape with a random digit for every 9."""
    return "".join(str(rng.randint(0, 9)) if c == "9" else c for c in shape)


def labelled_examples(seed: int = 1, each: int = 150) -> list[tuple[str, bool]]:
    """Made-up sentences that each hold one loose candidate, and whether it is personal.

    Contact words mostly introduce personal spans and reference words mostly
    others; a part of the sentences has neither, and there the format decides.
    """
    rng = random.Random(seed)

    def digits(shape: str) -> str:
        filled = _filled(shape, rng)
        # Real account numbers have valid check digits.
        return f"{filled[:2]}{98 - _remainder(filled[:2] + '00' + filled[4:]):02}{filled[4:]}" if shape in personal["account"] else filled

    personal = {
        "phone": ["(999) 555-0999", "999-555-0999", "099 555 0199", "(099) 5555 0199"],
        "mail": ["ann.b99 (at) example.com", "li99 [at] mail.example [dot] org"],
        "account": ["GB99 TEST 9999 9999 9999 99", "DE99 9999 9999 9999 9999", "DE99 9999 9999 9999 9999 99", "DE99999999999999999999", "FR99 9999 9999 9999"],
        "digits": ["4199559999", "02099559999"],
        "identity": ["123-99-1999", "499-19-9999", "299-49-9199"],
    }
    other = {
        "date": ["99-99-9999", "99.99.2099", "2009-09-19", "09/19 2009", "2019-09-09 12 99", "09.09.2019 12.99", "19-09-2009"],
        "number": ["9999999999", "19999999999"],
        "version": ["99.99.99", "99.999.99.9999"],
        "order": ["99-999-9999-99", "999-99-99", "9999 9999 9999"],
        "part": ["AB99 PART 9999 9999 XY99", "ZX99 9999 9999 9999"],
    }
    leads = {
        "phone": ["call me on ", "tel. ", "my phone: ", "and "],
        "mail": ["write to ", "contact ", "by mail ", "and "],
        "account": ["pay to account ", "iban ", "transfer to "],
        "digits": ["call me on ", "tel. ", "phone ", "mobile: "],
        "identity": ["ssn ", "social security number ", "my ssn is ", "and "],
        "date": ["dated ", "on the day ", "release of ", "and ", "call on "],
        "number": ["order ", "total ", "and ", "id "],
        "version": ["version ", "build ", "section "],
        "order": ["order ", "invoice ", "ticket no "],
        "part": ["part ", "serial ", "ref "],
    }
    rows = []
    for group, is_personal in ((personal, True), (other, False)):
        for kind, shapes in group.items():
            rows += [
                (f"{rng.choice(leads[kind])}{digits(rng.choice(shapes))} today", is_personal) for _ in range(each)
            ]
    return rows


def joined_examples(seed: int = 1, each: int = 150) -> list[tuple[str, bool]]:
    """Made-up runs of digits: cards and phone numbers beside other numbers, or columns of figures."""
    rng = random.Random(seed)

    def card(shape: str) -> str:
        start = _filled(shape[:-1], rng)
        return next(start + str(d) for d in range(10) if _is_card(start + str(d)))

    def figures(n: int) -> str:
        return " ".join(_filled("9" * rng.randint(1, 6), rng) for _ in range(n))

    cards = ["9" * 16, "9999 9999 9999 9999", "9999-9999-9999-9999", "3999 999999 99999"]
    phones = ["+1 (999) 555-0999", "+49 (99) 5555-0199", "+44 99 5555 0199", "+1 999 555 0199"]
    beside = ["9" * 16, "9999 9999 9999 9999", "99 99 999", "19.99.99.99"]
    columns = ["99999 99999 9 ", "20990999 20990999 ", "999999 9999999 ", "999 9999 99 "]
    changes = ["9.99 9.99 9.99 ", "9 9 9 9 9 9 ", "99.9 9.9 99.9 "]
    rows = []
    for _ in range(each):
        for lead in ("pay with ", "and ", "", "order "):
            rows.append((f"{lead}{card(rng.choice(cards))} {_filled(rng.choice(beside), rng)} today", True))
        for lead in ("call me on ", "and ", ""):
            rows.append((f"{lead}{_filled(rng.choice(phones), rng)} {_filled('19.99.99.99', rng)} today", True))
        for lead in ("table ", "and ", ""):
            rows.append((f"{lead}{_filled(rng.choice(columns) * 6, rng)}today", False))
            rows.append((f"{lead}{figures(20)} today", False))
            rows.append((f"{lead}+{_filled(rng.choice(changes) * 4, rng)}today", False))
    return rows


@dataclass(frozen=True)
class PiiModel:
    """Trees as nested (feature, threshold, left, right) with leaf values, and a threshold for each loose kind."""

    trees: tuple
    weights: tuple[float, ...]
    thresholds: dict[str, float]

    def score(self, features: Column) -> Column:
        """Margin of the boosted trees; above 0 means rather personal than not."""

        def branch(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(F.get(features, F.lit(feature)) <= threshold, branch(left)).otherwise(branch(right))

        return sum((branch(tree) * w for tree, w in zip(self.trees, self.weights)), F.lit(0.0))


def train_pii_model(
    spark: SparkSession, examples: list[tuple[str, bool]] | None = None, min_precision: float = 0.95
) -> PiiModel:
    """Boost trees on two thirds of the examples and calibrate thresholds on the last third.

    A kind's threshold is the lowest score from which on at least
    ``min_precision`` of its held-out spans are personal; a kind that never gets
    there adds nothing.  ``examples`` is a small labelled list, by default
    :func:`labelled_examples`.  Parts of joined numbers have examples and trees
    of their own.
    """
    rows = []
    for joined, texts in ((False, examples or labelled_examples()), (True, joined_examples())):
        for i, (text, personal) in enumerate(texts):
            rows += [
                (kind, feats, float(personal), i % 3 == 0)
                for _, _, _, kind, feats in _candidates(text)
                if feats and joined == (kind in JOINED_KINDS)
            ]
    table = spark.createDataFrame(rows, "kind string, features array<double>, label double, held_out boolean").coalesce(1)
    boosting = GBTClassifier(featuresCol="vector", maxIter=10, maxDepth=3, stepSize=0.3, seed=1)
    known = table.where("not held_out").withColumn("vector", array_to_vector("features"))
    apart, joined = (boosting.fit(known.where(F.col("kind").isin(*JOINED_KINDS) == x)) for x in (False, True))

    def nested(node):
        if node.numDescendants() == 0:
            return float(node.prediction())
        split = node.split()
        return split.featureIndex(), float(split.threshold()), nested(node.leftChild()), nested(node.rightChild())

    trees = tuple(
        (FEATURES.index("joined"), 0.5, *(nested(tree._java_obj.rootNode()) for tree in pair))
        for pair in zip(apart.trees, joined.trees)
    )
    model = PiiModel(trees, tuple(apart.treeWeights), {})
    held_out = table.where("held_out").select("kind", "label", model.score(F.col("features")).alias("score")).collect()
    for kind in LOOSE_KINDS:
        scored = sorted(((r["score"], r["label"]) for r in held_out if r["kind"] == kind), reverse=True)
        right, lowest = 0.0, float("inf")
        for n, (score, label) in enumerate(scored, 1):
            right += label
            if right >= min_precision * n and (n == len(scored) or scored[n][0] < score):
                lowest = score
        model.thresholds[kind] = lowest
    return model


def find_pii(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Add ``pii``: the personal spans of every text as (rank, start, end, kind).

    Positions count code points, with the end exclusive.  Spans are ordered by
    kind and then by start; strict ones never overlap loose ones.  NULL and
    empty texts have none.  An input column ``pii`` is replaced; repeated rows
    are treated alike.
    """
    threshold = F.create_map(*(x for kind, t in model.thresholds.items() for x in (F.lit(kind), F.lit(t))))

    def wanted(x: Column) -> Column:
        return x["features"].isNull() | (
            let(x["features"], model.score) >= F.coalesce(F.try_element_at(threshold, x["kind"]), F.lit(float("inf")))
        )

    candidates = free_name(docs, "candidates")
    return docs.drop("pii").withColumn(candidates, candidate_spans(F.col(text))).withColumn(
        "pii",
        F.transform(
            F.array_sort(F.filter(candidates, wanted)),
            lambda x: F.struct(x["rank"], x["start"], x["end"], x["kind"]),
        ),
    ).drop(candidates)


@F.pandas_udf(T.StringType())
def redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts with every span replaced by its kind in brackets; spans that overlap become one."""

    def one(text: str | None, found) -> str | None:
        out, done = [], 0
        for s in sorted(found, key=lambda s: (s["start"], s["end"])):
            if s["start"] >= done:
                out += [text[done : s["start"]], f"[{s['kind'].removeprefix('joined_').upper()}]"]
            done = max(done, s["end"])
        return text if not out else "".join(out) + text[done:]

    return pd.Series([one(t, s) for t, s in zip(texts, spans)], dtype=object)
