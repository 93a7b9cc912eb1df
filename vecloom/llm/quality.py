"""Quality rules as a short-circuit cascade of built-in Spark SQL expressions.

Every measure is one SQL expression over a text, and every rule a predicate over
measures that rejects a document. A document is kept when no rule rejects it, so
the order of the rules changes the cost of a run and never its result: rules are
timed and their rejections counted on a sample, and the rule that rejects most
per second goes first. Later rules are evaluated only for documents that all
earlier ones let pass.

White space is the space and the characters from tab to carriage return.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

_SPACE = r"' \t\n\u000B\u000C\r'"
_WORDS = rf"filter(split({{text}}, '[ \\t-\\r]+'), w -> w != '')"
_LINES = rf"filter(split({{text}}, '\n'), l -> btrim(l, {_SPACE}) != '')"

#: Words covered by a window of five words that occurs twice or more in the text.
#: Windows are hashed; only texts with a repeated hash sort (hash, position) pairs,
#: and a hit covers the words up to the next hit, five at most. Each array is bound
#: to a lambda variable so that it is computed once.
_REPEATED = f"""transform(array({_WORDS}), words ->
  if(size(words) < 6, 0L,
    transform(array(transform(sequence(1, size(words) - 4), i -> xxhash64(slice(words, i, 5)))), hashes ->
      if(size(array_distinct(hashes)) = size(hashes), 0L,
        transform(array(sort_array(transform(hashes, (h, i) -> struct(h AS h, i AS i)))), runs ->
          transform(array(sort_array(transform(
              filter(transform(runs, (r, j) -> struct(r.i AS i,
                  (j > 0 AND runs[greatest(j - 1, 0)].h = r.h)
                  OR (j < size(runs) - 1 AND runs[least(j + 1, size(runs) - 1)].h = r.h) AS twice)), r -> r.twice),
              r -> r.i))), hits ->
            aggregate(hits, struct(-5 AS last, 0L AS total),
              (a, i) -> struct(i AS last, a.total + least(5, i - a.last) AS total), a -> a.total))[0])[0]))[0]))[0]"""

#: SQL of each measure; {text} is a text that is not null.
MEASURES = {
    "n_words": f"CAST(size({_WORDS}) AS BIGINT)",
    "word_chars": f"CAST(char_length(translate({{text}}, {_SPACE}, '')) AS BIGINT)",
    "n_symbols": "CAST(char_length({text}) - char_length(translate({text}, '#*$%&|<>', '')) AS BIGINT)",
    "n_lines": f"CAST(size({_LINES}) AS BIGINT)",
    "n_dup_lines": f"transform(array({_LINES}), lines -> CAST(size(lines) - size(array_distinct(lines)) AS BIGINT))[0]",
    "n_repeat_words": _REPEATED,
}


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a SQL predicate over {measure} names."""

    name: str
    rejects: str

    def sql(self, measured: bool) -> str:
        """The predicate over measure columns, or over the text itself."""
        return self.rejects.format(**{m: m if measured else s.format(text="coalesce(text, '')") for m, s in MEASURES.items()})


BASE_RULES = [
    Rule("few_words", "{n_words} < 10"),
    Rule("repeated_words", "100 * {n_repeat_words} > 20 * {n_words}"),
]
RULES = [
    *BASE_RULES,
    Rule("symbols", "10 * {n_symbols} > {n_words}"),
    Rule("word_length", "{word_chars} < 2 * {n_words} OR {word_chars} > 25 * {n_words}"),
    Rule("repeated_lines", "2 * {n_dup_lines} > {n_lines}"),
]


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with a column for each measure of ``text``; a null text counts as empty."""
    return docs.withColumns({m: F.expr(s.format(text="coalesce(text, '')")) for m, s in MEASURES.items()})


def order_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = 1000, measured: bool = False) -> list[Rule]:
    """Rules by rejections per second on the first ``sample_rows`` rows, most first.

    The sample only decides the order of evaluation, not which rows are kept.
    """
    # Collected, as a cached limit would read that many rows of every partition.
    sample = docs.sparkSession.createDataFrame(docs.limit(sample_rows).collect(), docs.schema).persist()
    try:
        sample.count()
        gain = {}
        for rule in rules:
            start = time.perf_counter()
            rejected = sample.where(rule.sql(measured)).count()
            gain[rule.name] = rejected / (time.perf_counter() - start)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda r: -gain[r.name])


def cascade(docs: DataFrame, rules: list[Rule] = RULES, sample_rows: int = 1000) -> DataFrame:
    """``docs`` with ``rejected_by``: the first rule of the cascade that rejects the text, null if it is kept.

    Reads measure columns where ``docs`` has them all (see ``measure``), else the
    column ``text``. Empty and null texts have no words, which ``few_words`` rejects.
    """
    measured = set(MEASURES) <= set(docs.columns)
    ordered = order_rules(docs.select(*MEASURES) if measured else docs.select("text"), rules, sample_rows, measured)
    verdict = " ".join(f"WHEN {r.sql(measured)} THEN '{r.name}'" for r in ordered)
    return docs.withColumn("rejected_by", F.expr(f"CASE {verdict} END"))
