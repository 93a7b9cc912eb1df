"""Personal data in texts, plain or disguised, as spans of the original characters.

Plain identifiers are found as written. Then small transducers rewrite disguises:
look-alike letters and digits become ASCII, spelled digits become digits,
and spelled or bracketed "at" and "dot" become signs. Each rewritten character
keeps the source characters it came from, so an identifier found in the rewritten
text is reported where it stands in the source. Such a span is added unless a plain
one of its kind covers it; plain spans always stay, also as parts of longer ones.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from vecloom.llm.workers import map_arrow

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,plain:boolean>>"

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_LONE = re.compile(r"(?<=[0-9])[ ().-]+[0-9]$")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters and digits that look like ASCII ones: Cyrillic, Greek and full-width forms.
LOOKALIKES = {
    **dict(zip("аеорсухіјѕԁһАВЕКМНОРСТУХІЈЅ", "aeopcyxijsdhABEKMHOPCTYXIJS")),
    **dict(zip("οναρικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ovapikABEZHIKMNOPTYX")),
    **{chr(0xFF01 + i): chr(0x21 + i) for i in range(94)},
}
DIGIT_WORDS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789")) | {"oh": "0"}

_ALIKE = re.compile(f"[{re.escape(''.join(LOOKALIKES))}]")
_FOLD = str.maketrans(LOOKALIKES)
_WORD = "|".join(DIGIT_WORDS)
_SPELLED = re.compile(rf"\b(?:{_WORD})(?:[ ,-]+(?:{_WORD}|[0-9]))*\b", re.I)
_DIGIT_WORD = re.compile(rf"(?:{_WORD})[ ,-]*|[0-9][ ,-]*", re.I)
_AT = r" ?[\[({<] ?(?:at|@) ?[\])}>] ?| at "
_DOT = r" ?[\[({<] ?(?:dot|punkt|point|\.) ?[\])}>] ?| dot "
#: The sign between mailbox and domain, the domain after it, and what may join the words of a mailbox before it.
_AT_SIGN = re.compile(rf"{_AT}|@", re.I)
_SPELLED_DOMAIN = re.compile(rf"[A-Za-z0-9-]+(?:(?:{_DOT}|\.)[A-Za-z0-9-]+)+", re.I)
_JOINT = re.compile(rf"(?:{_DOT}|\.)$", re.I)
_LONGEST_JOINT = 12
#: What announces an address, and words that stand before "at" in sentences.
_CUE = re.compile(r"(?:[:=(<\[]|\b(?:e-?mail|address|mailbox) is|\b(?:write|mail|e-?mail|wrote|mailto)(?: to)?)\s*$", re.I)
_SENTENCE = set("""about again all also and anything are available back be both browse buy check contact do docs download everything find found free get go good hello help
    her here him hosted in info is it join just learn listed live located look looking me meet met more not now off on one online open or order out
    page people posted published read register see shop site sold something start stay support team that the them there this up us visit was
    watch website were you""".split())
_DOT_NUMBERS = re.compile(rf"(?<![0-9.])[0-9]{{1,3}}(?:(?:{_DOT}|\.)[0-9]{{1,3}}){{3}}(?![0-9])", re.I)
_DOT_SIGN = re.compile(_DOT, re.I)
_SIGNS = re.compile(f"({_AT})|({_DOT})", re.I)
#: Without one of these there is no address or number to put signs into.
_HINT = re.compile(rf"@|{_AT}|{_DOT}", re.I)
#: Country codes that end a domain.
COUNTRIES = set("""ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bv bw by bz
    ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr
    ga gb gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp
    ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz
    na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw
    sa sb sc sd se sg sh si sj sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz
    ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw""".split())


def _is_address(mailbox: str, domain: str, before: str) -> bool:
    """Whether a mailbox and a domain around a spelled "at" read as an address, not as a sentence.

    The last label is a country code or a longer word. A capital after a small label
    starts a sentence ("at noon.Then"). Around a domain in plain writing a mailbox must also
    look like one, with a digit or a joint in it, or be announced, as places on the web are
    named after "at" as well ("see the map at example.com").
    """
    *_, label, last = _DOT_SIGN.sub(".", domain).split(".")
    if not (last.lower() in COUNTRIES or len(last) > 2 and last.replace("-", "").isalnum() and not last.isdigit()) or label[-1:].islower() and last[0].isupper():
        return False
    if _DOT_SIGN.search(domain) or any(c in "._%+" or c.isdigit() for c in mailbox) or _DOT_SIGN.search(mailbox):
        return True
    return mailbox.lower() not in _SENTENCE and _CUE.search(before) is not None


def _mails(text: str) -> Iterator[tuple[int, int]]:
    """Where a mailbox and a domain stand around a sign, of which one at least may be disguised.

    Each sign is met once, and a mailbox reaches back no further than the address before it.
    """
    last, sign = 0, _AT_SIGN.search(text)
    while sign:
        domain, start, at = _SPELLED_DOMAIN.match(text, sign.end()), sign.start(), sign.start()
        while domain:
            word = at
            while word > last and text[word - 1] != "." and _LOCAL.match(text[word - 1]):
                word -= 1
            if word == at:  # a joint without a word before it is no part of the mailbox
                break
            start, near = word, max(last, word - _LONGEST_JOINT)
            joint = _JOINT.search(text[near:word])
            if not joint:
                break
            at = near + joint.start()
        if domain and start < sign.start():
            mailbox, between = text[start: sign.start()], text[sign.start(): sign.end()]
            if between.lower() != " at " or _is_address(mailbox, domain[0], text[max(0, start - 40): start]):
                yield start, domain.end()
            last = domain.end()
            sign = _AT_SIGN.search(text, last)
        else:
            sign = _AT_SIGN.search(text, sign.start() + 1)


def luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """A mailbox runs back from its @ as far as its characters reach, but not into the match before."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and _LOCAL.match(text[start - 1]):
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        last = match.end() if match else at + 1
        at = text.find("@", last)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers as written, leftmost and without overlap in each kind, by start and then kind."""
    found = [("email", *s) for s in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


class Rewritten:
    """A text after rewriting, which knows the source span of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        #: Of each rewriting: starts and ends of the new pieces, and starts and ends of what they replaced.
        self.steps: list[tuple[list[int], ...]] = []

    def replace(self, pieces: list[tuple[int, int, str]]) -> None:
        """Replace each (start, end, new) of the present text, in order and without overlap."""
        text, at, size, step = [], 0, 0, ([], [], [], [])
        for start, end, new in pieces:
            text += [self.text[at:start], new]
            size += start - at
            for values, value in zip(step, (size, size + len(new), start, end)):
                values.append(value)
            size, at = size + len(new), end
        self.text = "".join([*text, self.text[at:]])
        self.steps.append(step)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Where the characters from ``start`` to ``end`` stand in the source."""
        last = end - 1
        for starts, ends, old_starts, old_ends in reversed(self.steps):
            i, j = bisect_right(starts, start) - 1, bisect_right(starts, last) - 1
            if i >= 0:
                start = old_starts[i] if start < ends[i] else start - ends[i] + old_ends[i]
            if j >= 0:
                last = old_ends[j] - 1 if last < ends[j] else last - ends[j] + old_ends[j]
        return start, last + 1


def rewrite(text: str) -> Rewritten | None:
    """The text without disguises, or None if it has none."""
    folded = text.translate(_FOLD) if not text.isascii() and _ALIKE.search(text) else text
    out = Rewritten(folded)
    spelled = [(m.start() + d.start(), m.start() + d.end(), _digit(d[0])) for m in _SPELLED.finditer(folded) for d in _DIGIT_WORD.finditer(m[0])]
    if spelled:
        out.replace(spelled)
    signs = []
    if _HINT.search(out.text):
        for start, end in (*_mails(out.text), *(m.span() for m in _DOT_NUMBERS.finditer(out.text))):
            signs += [(start + s.start(), start + s.end(), "@" if s[1] else ".") for s in _SIGNS.finditer(out.text[start:end])]
    if signs:
        ordered = []
        for s in sorted(signs):
            if not ordered or s[0] >= ordered[-1][1]:
                ordered.append(s)
        out.replace(ordered)
    return out if folded is not text or spelled or signs else None


def _digit(word: str) -> str:
    word = word.rstrip(" ,-").lower()
    return DIGIT_WORDS.get(word, word)


def spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, plain) of all identifiers, in code points, by start and then kind."""
    found = [(*s, True) for s in plain_spans(text)]
    hidden = rewrite(text)
    if hidden:
        written = {kind: [s[1:3] for s in found if s[0] == kind] for kind in KINDS}
        for kind, start, end in plain_spans(hidden.text):
            # A single spelled digit after a whole number belongs to the sentence ("call +1 415 555 0100 one day").
            tail = _LONE.search(hidden.text, start, end) if kind == "phone" else None
            if tail and sum(c.isdigit() for c in hidden.text[start:tail.start()]) >= 10 and hidden.text[end - 1] != text[hidden.source(end - 1, end)[0]]:
                end = tail.start()
            start, end = hidden.source(start, end)
            at = bisect_right(written[kind], start, key=lambda s: s[0]) - 1
            if at < 0 or end > written[kind][at][1]:
                found.append((kind, start, end, False))
        found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return found


def find(docs: DataFrame) -> DataFrame:
    """``docs`` with ``pii``: the spans of every text (null and empty: none), plain or disguised.

    Other columns pass through, except one named ``pii``, which is replaced.
    Repeated rows are searched each.
    """
    keep = [c for c in docs.columns if c != "pii"]
    text = keep.index("text")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))

    def run(batches):
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "plain"), s)) for s in spans(t.as_py() or "")] for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*keep, "pii"])

    kept = docs.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return map_arrow(kept, run, f"{schema}, pii {SPANS}")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind in brackets, overlapping ones as one; null texts stay null."""
    from pyspark.sql import functions as F

    found = find(docs)
    masked = F.expr("""aggregate(pii, struct('' AS done, 0 AS at),
        (a, s) -> if(s.start < a.at, struct(a.done AS done, greatest(a.at, s.end) AS at), struct(concat(a.done, substring(text, a.at + 1, s.start - a.at), '[', s.kind, ']') AS done, s.end AS at)),
        a -> concat(a.done, substring(text, a.at + 1)))""")
    return found.withColumn("text", F.when(F.size("pii") > 0, masked).otherwise(F.col("text"))).select(*docs.columns)
