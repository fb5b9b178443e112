"""Find and mask personal data: fixed patterns first, then what their surroundings lead to.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern. They are the seeds: the labels written before them ("phone:", "card =")
and the one to three words before and after them ("call me at") become lexical
patterns, all called labels below. Spark scores the graph of labels and values in
turns: a label is worth the share of its values that are known, a value as much
as its labels. Identifiers of another form beside a label of high confidence are
then found too. Beside plain words, only what has the shape of the kind counts.
"""

from __future__ import annotations

import ipaddress
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import light_slices
from .membership import bitmap, may_hold
from .storage import free_name, stored

KINDS = ("email", "ip", "card", "phone")
#: Different seeds that a label needs, its lowest score, and the turns of scoring.
SEEDS, CONFIDENCE, TURNS = 3, 0.6, 3

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A label with its mark, and the value behind it: up to the next blank, and further words with a digit.
_LABEL = re.compile(r"([^\W\d_]{2,30})[ \t]?[:=][ \t]?(?=\S)")
_VALUE = re.compile(r"""[^\s,;"'<>]+(?: [(]?[0-9][^\s,;"'<>]*)*""")
_EDGE = frozenset(" \t\n\r\f\v,;\"'<>")
_HINT, _WORD = re.compile("[0-9@]"), re.compile(r"\w+")
#: Words beside a value that make a label, at most.
WORDS = 3
#: Characters of an e-mail address at most, the longest identifier.
LONGEST = 320
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            yield start, match.end()
            free = match.end()


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_patterns(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, then kind in the order of ``KINDS``; a match that fails its check is dropped."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match.group().split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in match.group()) <= 15:
                found.append(("phone", *match.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _name(text: str, start: int, end: int) -> str:
    """The value at this place; of a long one both ends and the length, as many labels can stand within it."""
    if end - start <= LONGEST:
        return text[start:end]
    return text[start : start + 80] + (f" {end - start} {text[end - 80 : end]}" if _HINT.search(text, start, end) else "")


def find_labels(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, str, str | None, int, int]]:
    """(label, value, kind or null, start, end) for each label; the value is a span that starts there, or what stands there."""
    by_start = {start: (kind, end) for kind, start, end in reversed(spans)}
    covered = sorted((start, end) for _, start, end in spans)
    starts, ends = [start for start, _ in covered], [*accumulate((end for _, end in covered), max)]
    out, reach = [], 0  # values that start within another one end where it ends
    for match in _LABEL.finditer(text):
        start = match.end()
        if start in by_start:
            kind, end = by_start[start]
        else:
            if start >= reach:
                value = _VALUE.match(text, start)
                reach = value.end() if value else start
            following = bisect_right(starts, start)
            if following and ends[following - 1] > start:
                continue
            kind, end = None, min([reach, *starts[following : following + 1]])
            while end > start and text[end - 1] in " .:!?)":
                end -= 1
        if end > start:
            out.append((match.group(1).lower(), _name(text, start, end), kind, start, end))
    return out


def shapes(value: str) -> str:
    """The kinds that a value may be by its looks, with a blank between them; wrong check digits and addresses are none."""
    if "@" in value:
        return "email" if re.search(r"[^@\s]@[^@\s]", value) else ""
    if value.count(":") > 1:
        try:
            ipaddress.IPv6Address(value.strip("[]"))
        except ValueError:
            return ""
        return "ip"
    digits = "".join(c for c in value if c.isdecimal())
    if not 6 <= len(digits) <= 19 or ":" in value or any(c.isalpha() for c in value):
        return ""
    if len(digits) >= 12 and luhn(digits):
        return "card phone" if len(digits) <= 15 else "card"
    return "phone" if len(digits) <= 15 and not _IP.fullmatch(value) else ""


def find_contexts(text: str, spans: list[tuple[str, int, int]], labelled: list[tuple[int, int]]) -> list[tuple[str, str, str | None, int, int, str]]:
    """(words beside it, value, kind or null, start, end, shapes) for each span and each value that looks like one.

    ``labelled`` are the places of values that stand behind a label; they keep their bounds.
    """
    places = [(start, end, kind, kind) for kind, start, end in spans]
    places += [(start, end, None, fits) for start, end in labelled if end - start <= LONGEST and (fits := shapes(text[start:end]))]
    taken = sorted([(start, end) for _, start, end in spans] + labelled)
    starts, ends = [start for start, _ in taken], [*accumulate((end for _, end in taken), max)]
    free = 0
    while hint := _HINT.search(text, free):
        start = hint.start()
        while start > free and text[start - 1] not in _EDGE:
            start -= 1
        following = bisect_right(starts, hint.start())
        if following and ends[following - 1] > start:
            free = max(ends[following - 1], start + 1)
            continue
        value = _VALUE.match(text, start, starts[following] if following < len(starts) else len(text))
        free = value.end()
        found = value.group().rstrip(" .:!?)(")
        if len(found) > 2 and (fits := shapes(found)):
            places.append((start, start + len(found), None, fits))
    if not places:
        return []
    at, words = [], []
    for match in _WORD.finditer(text):
        at.append(match.start())
        words.append(match.group())
    out = []
    for start, end, kind, fits in places:
        first, last = bisect_left(at, start), bisect_left(at, end)
        before, after = ([w.lower() if w.isalpha() else "#" for w in own] for own in (words[max(0, first - WORDS) : first], words[last : last + WORDS]))
        for n in range(1, WORDS + 1):
            for own, label in ((before[-n:], "{} _"), (after[:n], "_ {}")):
                if len(own) == n and {*own} != {"#"}:
                    out.append((label.format(" ".join(own)), text[start:end], kind, start, end, fits))
    return out


def _score_labels(seen: DataFrame) -> DataFrame:
    """(label, kind, worth) for the labels whose values of a kind's shape are mostly known identifiers of it."""
    known = seen.where("kind is not null").groupBy("label", "value").agg(F.max("kind").alias("kind"))
    kinds = known.groupBy("label", F.col("kind").alias("leads_to")).agg(F.count("*").alias("seeds")).where(F.col("seeds") >= SEEDS)
    edges = seen.join(kinds.drop("seeds"), "label").where(F.col("fits").contains(F.col("leads_to")))
    edges = stored(edges.groupBy("label", "leads_to", "value").agg(F.count("*").alias("n"), F.max("kind").alias("kind")), "label-values")
    scored = edges.withColumn("score", F.when(F.col("kind") == F.col("leads_to"), 1.0).otherwise(0.0))
    for turn in range(TURNS):
        labels = scored.groupBy("label", "leads_to").agg((F.sum(F.col("n") * F.col("score")) / F.sum("n")).alias("worth"))
        if turn == TURNS - 1:
            return labels.where(F.col("worth") >= CONFIDENCE).select("label", F.col("leads_to").alias("kind"), "worth")
        values = edges.join(labels, ["label", "leads_to"]).groupBy("value", "leads_to").agg(F.avg("worth").alias("worth"))
        known = F.when(F.col("kind") == F.col("leads_to"), 1.0)
        scored = edges.join(values, ["value", "leads_to"]).withColumn("score", F.coalesce(known, F.when(F.col("value").rlike("[0-9@]"), F.col("worth")), F.lit(0.0)))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, row_key, base, added): spans by fixed pattern, and those that labels add, for every row.

    Spans are structs of kind, start and end in code points, the end exclusive.
    Null and empty texts have none. ``row_key`` is a hash of id and text; equal
    rows have equal spans.
    """
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("row_key"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        label = pa.list_(pa.struct([("label", pa.string()), ("value", pa.string()), ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("fits", pa.string())]))
        for batch in light_slices(batches):
            texts = [t or "" for t in batch.column(2).to_pylist()]
            spans = [find_patterns(t) for t in texts]
            labels = []
            for text, own in zip(texts, spans, strict=True):
                behind = find_labels(text, own)
                beside = find_contexts(text, own, [x[3:] for x in behind if x[2] is None and _HINT.search(x[1])])
                labels.append([(*x, " ".join(KINDS)) for x in behind] + beside)
            columns = [
                pa.array([[dict(zip(("kind", "start", "end"), s)) for s in own] for own in spans], span),
                pa.array([[dict(zip(("label", "value", "kind", "start", "end", "fits"), x)) for x in own] for own in labels], label),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["id", "row_key", "base", "labels"])

    labels = "array<struct<label:string,value:string,kind:string,start:int,end:int,fits:string>>"
    found = stored(rows.mapInArrow(find, f"id {kind}, row_key long, base {_SPANS}, labels {labels}"), "personal-data")
    seen = found.select("row_key", F.explode("labels").alias("seen")).select("row_key", "seen.*")
    trusted = _score_labels(seen.select("label", "value", "kind", "fits"))
    unseen = seen.where("kind is null").where(F.col("value").rlike("[0-9@]")).drop("kind").join(trusted, "label")
    unseen = unseen.where(F.col("fits").contains(F.col("kind")))
    unseen = unseen.groupBy("row_key", "start", "end").agg(F.max(F.struct("worth", "kind")).alias("best")).select("row_key", "start", "end", "best.kind")
    added = unseen.groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct("start", "end", "kind"))).alias("added"))
    added = added.select("row_key", F.transform("added", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("added"))
    none = F.array().cast(_SPANS)
    return found.select("id", "row_key", "base").join(added, "row_key", "left").select(
        F.col("id").alias(id_col), "row_key", "base", F.coalesce("added", none).alias("added")
    )


def mask_text(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each span, or run of overlapping spans, replaced by the name of its first kind."""
    if not text or not spans:
        return text
    out, free = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= free:
            out += [text[free:start], f"<{kind.upper()}>"]
        free = max(free, end)
    return "".join([*out, text[free:]])


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text_col`` masked; all rows and columns stay.

    Only rows with spans that labels added are joined with them; the fixed
    patterns are found again where the text is read.
    """
    found = find_personal_data(docs, id_col, text_col).where(F.size("added") > 0)
    added = stored(found.select("row_key", "added").dropDuplicates(["row_key"]), "added-spans")
    key = F.xxhash64(F.col(id_col), F.col(text_col).cast("string"))
    has_more = may_hold(bitmap(added.select("row_key")), key)
    row_key, spans = free_name(docs, "row_key"), free_name(docs, "added")
    more = docs.where(has_more).withColumn(row_key, key).join(added.toDF(row_key, spans), row_key, "left").drop(row_key)
    rows = docs.where(~has_more).withColumn(spans, F.lit(None).cast(_SPANS)).unionByName(more)
    names, at = docs.columns, docs.columns.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in light_slices(batches):
            texts, extra = batch.column(at).to_pylist(), batch.column(len(names)).to_pylist()
            texts = [mask_text(t, find_patterns(t or "") + [(s["kind"], s["start"], s["end"]) for s in e or []]) for t, e in zip(texts, extra, strict=True)]
            columns = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1 : -1]]
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(mask, docs.schema)
