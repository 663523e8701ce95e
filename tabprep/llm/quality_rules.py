"""Quality rules: one table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.frames import table

#: Very common words of English, French, German and Spanish.
STOP_WORDS = """
a and are as at be by for from in is it of on or that the this to was with
au aux avec ce ces dans de des du elle en est et il la le les ou par pas pour qui que sur un une
auf das dem den der die ein eine für im ist mit nicht sich sie und von werden zu
al como con del el es las lo los más no para por se su una y
""".split()
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A document fails where ``measure``, an SQL expression over the counted columns, leaves these bounds."""

    name: str
    measure: str
    least: float = 0.0
    most: float = 1e9


RULES = (
    Rule("mean_word_length", "word_chars / greatest(n_words, 1)", 2.0, 12.0),
    Rule("symbols_per_word", "n_symbols / greatest(n_words, 1)", most=0.2),
    Rule("stop_word_share", "n_stop_words / greatest(n_words, 1)", least=0.03),
    Rule("repeated_line_share", "n_dup_lines / greatest(n_lines, 1)", most=0.4),
)


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is evaluated once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _with_equal_neighbour(items: str, key: str) -> str:
    """SQL for the items of a sorted array whose key the item before or after has too."""
    here, before, after = (key.format(x) for x in ("x", f"{items}[k - 1]", f"{items}[k + 1]"))
    return f"filter({items}, (x, k) -> (k > 0 and {here} = {before}) or (k < size({items}) - 1 and {here} = {after}))"


def _repeated_words(words: str, n: int) -> str:
    """SQL that counts the words inside runs of ``n`` words which the text has twice or more.

    Runs are sorted by a hash that makes room for their position, so the cost is n log n for any length; those
    next to an equal hash are then compared in full.
    """
    run = ", ".join(f"{words}[i + {k}]" for k in range(n))
    hashed = f"sort_array(transform(sequence(0, size({words}) - {n}), i -> shiftleft(xxhash64({run}), bits) + i))"
    near = f"transform({_with_equal_neighbour('runs', 'shiftright({}, bits)')}, x -> cast(x - shiftleft(shiftright(x, bits), bits) as int))"
    full = f"array_sort(transform({near}, i -> struct(array({run}) as run, i as at)))"
    covered = f"size(array_distinct(flatten(transform({_with_equal_neighbour('places', '{}.run')}, x -> sequence(x.at, x.at + {n - 1})))))"
    counted = _let("bits", f"cast(ceil(log2(size({words}) + 2)) as int)", _let("runs", hashed, _let("places", full, covered)))
    return f"if(size({words}) < {n}, 0, {counted})"


def apply_quality_rules(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds the counts, ``base_failed`` and ``kept`` to every row.

    ``base_failed``: under 50 words, or over half of them in runs of three words that the text repeats. ``kept``:
    that is not so and every rule holds. A null or empty text has no words and fails. Rows are judged one by one,
    so ties, repeated rows and null ids don't matter. Columns that have the name of a new one are replaced.
    """
    text = f"coalesce(`{text_col}`, '')"
    stop = ", ".join(f"'{w}'" for w in STOP_WORDS)
    words = f"filter(split({text}, r'{SPACE}'), w -> w <> '')"
    lines = f"filter(split({text}, '\\n'), x -> x rlike r'[^\\x20\\x09-\\x0D]')"
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count({text}, r'{SYMBOLS}')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_stop_words": f"size(filter(words, w -> w in ({stop})))",
        "n_repeat_words": _repeated_words("words", 3),
    }
    # Words and lines are bound inside the expression: as columns, a pushed-down filter could repeat the split for every word.
    every = ", ".join(f"cast({v} as long) as {k}" for k, v in counts.items())
    counted = docs.withColumn("_counts", F.expr(_let("words", words, _let("lines", lines, f"struct({every})")))).withColumns({k: F.col(f"_counts.{k}") for k in counts}).drop("_counts")
    judged = counted.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    return judged.withColumn("kept", F.expr(" and ".join(["not base_failed", *(f"{r.measure} between {r.least} and {r.most}" for r in rules)])))


def quality_rule_report(spark, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = apply_quality_rules(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_stop_words", "n_lines")
