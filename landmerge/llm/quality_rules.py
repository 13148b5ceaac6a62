"""Quality rules for texts: a table of thresholds compiled into Spark column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landmerge.functions.plan import fence

MIN_WORDS = 50
#: Largest share of words, in percent, that may stand in repeated three-word runs.
MAX_REPEATED = 50

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
a an and are as at be by for from in is it of on or that the this to was with
auf das dem den der des die ein eine für ist mit nicht sich und von zu
au aux avec dans de des du elle en est et la le les par pas pour que qui sur un une
al con del el las lo los no para por se su una y
""".split()


@dataclass(frozen=True)
class Rule:
    """A measure, named by its column, that must lie between two bounds."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = [
    Rule("mean_word_chars", least=2.0, most=15.0),
    Rule("symbol_ratio", most=0.2),
    Rule("stop_word_ratio", least=0.04),
    Rule("duplicate_line_ratio", most=0.5),
]


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_words() -> str:
    """SQL for the number of words inside three-word runs that occur twice or more in ``w``.

    Runs are compared by 64-bit hashes.  Only where some are equal are they
    sorted, and those next to an equal one kept.
    """
    hashes = "if(size(w) < 3, array(), transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2])))"
    equal = "filter(r, (x, k) -> x.h = get(r, k - 1).h OR x.h = get(r, k + 1).h)"
    covered = "size(array_union(p, array_union(transform(p, i -> i + 1), transform(p, i -> i + 2))))"
    repeated = _let("r", "sort_array(transform(h, (x, i) -> struct(x AS h, i AS i)))", _let("p", f"transform({equal}, x -> x.i)", covered))
    return _let("h", hashes, f"if(size(array_distinct(h)) = size(h), 0, {repeated})")


def measures(text: str = "text") -> Column:
    """All counts that rules refer to, as one struct of numbers, for the column named ``text``.

    Words are runs of anything but ASCII white space, lines end at line feeds
    and count if they hold a word.  A null text counts as empty.
    """
    text = f"coalesce(`{text}`, '')"
    listed = ", ".join(f"'{w}'" for w in dict.fromkeys(STOP_WORDS))
    words = _let(
        "w",
        rf"filter(split({text}, '[\\x20\\x09-\\x0D]+'), x -> x <> '')",
        f"""named_struct(
            'n_words', size(w),
            'word_chars', length(array_join(w, '')),
            'n_stop_words', size(filter(w, x -> lower(x) IN ({listed}))),
            'n_repeat_words', {_repeated_words()})""",
    )
    lines = _let(
        "l",
        rf"filter(split({text}, '\\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')",
        "named_struct('n_lines', size(l), 'n_dup_lines', size(l) - size(array_distinct(l)))",
    )
    symbols = f"length({text}) - length(regexp_replace({text}, '[#*$%&|<>]', ''))"
    return F.expr(f"named_struct('words', {words}, 'lines', {lines}, 'n_symbols', {symbols})")


#: Ratios that rules may name, each from two counts; 0 where the second is 0.
RATIOS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
}


def broken(rules: list[Rule]) -> Column:
    """The measures of ``rules`` whose bounds a row does not keep, in the order of the table."""
    checks = []
    for rule in rules:
        value = F.coalesce(F.try_divide(*RATIOS[rule.measure]), F.lit(0.0)) if rule.measure in RATIOS else F.col(rule.measure)
        outside = F.lit(False)
        if rule.least is not None:
            outside = outside | (value < rule.least)
        if rule.most is not None:
            outside = outside | (value > rule.most)
        checks.append(F.when(outside, F.lit(rule.measure)))
    return F.array_compact(F.array(*checks))


def _counted(docs: DataFrame, *columns: Column) -> DataFrame:
    return docs.select(*columns, measures().alias("m")).select("*", "m.words.*", "m.lines.*", "m.n_symbols").drop("m")


def base_failed() -> Column:
    """Whether a text is short or most of its words repeat."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def judged(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Every row of ``docs`` by id, with its counts, ``base_failed``, ``kept`` and the rules it breaks.

    A text is kept if it passes the base rule and every rule of the table.  A
    null or empty text has no words and fails.  Other columns of ``docs`` are
    not looked at.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    faults = broken(rules or RULES)
    return _counted(docs, F.col("doc_id")).select(
        "doc_id",
        *(F.col(c).cast("bigint").alias(c) for c in counts),
        base_failed().alias("base_failed"),
        (~base_failed() & (F.size(faults) == 0)).alias("kept"),
        faults.alias("broken_rules"),
    )


def passing(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The rows of ``docs`` that are kept, all columns as they were."""
    rows = fence(_counted(docs, F.struct(*(docs[c] for c in docs.columns)).alias("row")))
    return rows.filter(~base_failed() & (F.size(broken(rules or RULES)) == 0)).select("row.*")
