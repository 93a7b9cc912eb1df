"""Personal data: plain patterns against their definition, and disguises against ordinary sentences. All data are made up for the test."""

from __future__ import annotations

import random
import re
import time

from vecloom.llm import pii

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

SENTENCES = """The report is available at nytimes.com for free.|Visit us at example.com today.|Have a look at index.html first.|See the map at example.org.
We met at bahnhof.de and left.|Read more at blog.example.com.|Tickets are sold at shop.example.net.|Find them at example.co.uk.|Contact us at example.com.
Email us at example.com.|The talk was streamed at live.example.tv.|Prices start at example.com.|Download it at example.com/files.|He works at example.com now.
She looked at main.py for an hour.|The error is at line.c in the log.|Note: available at example.com.|(see the shop at example.com)|More info at example.org.
Sign up at example.com.|They arrived at noon.Then it rained.|Our office at example.com is closed.|Meet the team at example.io.|Docs: online at example.dev.
The file at readme.txt explains it.|Questions are answered at help.example.com.|Jobs at example.com are rare.|Look at a.b and c.d.|Try the demo at demo.example.com.
The tool at example.com dots the page.|Stay up to date at example.com.|Join us at example.com, at last.|Write to us at example.com.""".replace("\n", "|").split("|")


def test_sentences_hold_no_address():
    assert len(SENTENCES) > 30
    assert {s: pii.spans(s) for s in SENTENCES if pii.spans(s)} == {}


def test_disguised_addresses_are_found():
    for hidden in ("ann.lee at example.com", "ann_7 at example.com", "ann at example dot com", "ann dot lee at example.com", "ann (at) example.com", "ann [at] example [dot] com", "ann@example dot com", "ann dot lee [at] mail.example.com"):
        text = f"Please ask {hidden}, or not."
        assert [text[s:e] for _, s, e, _ in pii.spans(text)] == [hidden], hidden
    for cue in ("email: ann at example.com", "Write to ann at example.com", "My address is ann at example.com"):
        assert [cue[s:e] for _, s, e, _ in pii.spans(cue)] == ["ann at example.com"]


def plain(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".") if kind == "ip"), "phone": 10 <= len(digits) <= 15,
                    "card": 14 <= len(digits) <= 19 and sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0}[kind]
            if good:
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def test_plain_spans_match_their_patterns():
    rng = random.Random(6)
    for letters in ("a@.-b", "1.2 -", "+01 (9).-", "4 1-0", "a1@. +-é"):
        for _ in range(4000):
            text = "".join(rng.choice(letters) for _ in range(rng.randint(1, 40)))
            assert pii.plain_spans(text) == plain(text), text


def test_long_texts_take_linear_time():
    for part in ("a dot ", "a at ", "a@", "one dot ", "a at b dot ", "x [at] "):
        start = time.process_time()
        pii.spans(part * (1_000_000 // len(part)))
        assert time.process_time() - start < 15, part
