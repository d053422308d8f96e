"""Document quality rules, applied as a short-circuit cascade of native Spark expressions.

Each rule's cost and rejection rate are profiled on a sample. Rules then run in descending order
of rejections per cost, and evaluation stops at the first one that rejects a document. The order
affects runtime and the reported reason, but never whether a document is kept.

Rows are evaluated independently, so duplicates and null ids need no special handling, and empty
input produces empty output. Null text is treated as empty and rejected as too short. No metric
is quadratic in text length.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    left,
    length,
    lit,
    ln,
    lower,
    pmod,
    reflect,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from stakescope.llm.frames import bind_once, bounded_sample, document_id, text_or_empty
from stakescope.scratch import materialize_to_parquet

Metrics = Mapping[str, Column]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Common English insults.
ABUSIVE_TERMS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron pathetic"
    " scum scumbag stupid trash worthless"
).split()

# Thresholds for learning a term as abusive: the ratio of its rates in toxic and non-toxic
# documents, and the log-likelihood ratio against chance (about one chance in 20,000).
MIN_RATE_RATIO = 20
MIN_EVIDENCE = 10


def _count_repeated_words(words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by repeated n-grams. Sorting by hash makes duplicates adjacent."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = xxhash64(*[words[start + offset] for offset in range(ngram_size)])
        return struct(ngram_hash.alias("hash"), start.alias("start"))

    def count_covered(ngrams: Column, hashes: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["hash"] == get(hashes, i - 1)) | (
                ngram["hash"] == get(hashes, i + 1)
            )

        starts = F.filter(ngrams, is_duplicate)["start"]
        positions = transform(
            starts, lambda start: sequence(start, start + ngram_size - 1)
        )
        return size(array_distinct(flatten(positions)))

    sorted_ngrams = sort_array(
        transform(sequence(lit(0), size(words) - ngram_size), hash_ngram)
    )
    count = bind_once(
        sorted_ngrams,
        lambda ngrams: bind_once(
            ngrams["hash"], lambda hashes: count_covered(ngrams, hashes)
        ),
    )
    return when(size(words) > ngram_size, count).otherwise(0)


def compute_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Return the counts used by the rules. Blank lines are ignored; lengths are in code points."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def count_lines(predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(lines, lambda line: predicate(trim(line))))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_non_letters": count_matches(r"[^\p{L}\p{M}\s]"),
        "n_lines": size(lines),
        "n_dup_lines": bind_once(
            lines, lambda arr: size(arr) - size(array_distinct(arr))
        ),
        "n_bullet_lines": count_lines(lambda line: left(line, lit(1)).isin(*"-*•‣◦")),
        "n_ellipsis_lines": count_lines(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return {name: count.cast("long") for name, count in counts.items()}


@dataclass(frozen=True)
class Rule:
    """A named rejection rule. ``rejects`` receives the ``compute_metrics`` columns plus ``text``."""

    name: str
    rejects: Callable[[Metrics], Column]


def _exceeds_percent(
    numerator: str, percent: int, denominator: str
) -> Callable[[Metrics], Column]:
    return lambda m: 100 * m[numerator] > percent * m[denominator]


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def exceeds_term_frequency(terms: Iterable[str]) -> Callable[[Metrics], Column]:
    """Build a predicate for texts with the terms or their plurals more than once and in over 0.5% of words.

    A term is a single case-insensitive run of letters or digits. The cost does not grow with the
    number of terms.
    """
    blocklist = sorted(
        {term.lower() + suffix for term in terms for suffix in ("", "s")}
    )

    def rejects(m: Metrics) -> Column:
        matches = F.filter(_extract_terms(m["text"]), lambda term: term.isin(blocklist))
        return size(matches) > greatest(m["n_words"] / 200, lit(1))

    return rejects


def abuse_rule(extra_terms: Iterable[str] = ()) -> Rule:
    return Rule("abusive", exceeds_term_frequency([*ABUSIVE_TERMS, *extra_terms]))


def _sample_labelled_terms(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Return the distinct ``terms`` and the ``toxic`` flag of at most ``sample_rows`` documents.

    Texts are deduplicated by the MinHash of their term trigrams. Otherwise near-duplicates of one
    toxic text would make all of its rare words look abusive.
    """

    def compute_minhash(terms: Column) -> Column:
        return array_min(
            transform(terms, lambda _, i: xxhash64(F.slice(terms, i + 1, 3)))
        )

    doc_labels = (
        labels.select(document_id(), col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(bool_or("toxic").alias("toxic"))
    )
    bucket = pmod(xxhash64("doc_id"), max(doc_labels.count(), 1))
    sampled_labels = (
        doc_labels.filter(bucket < sample_rows)
        .orderBy(bucket, "doc_id")
        .limit(sample_rows)
    )
    return (
        docs.select(document_id(), text_or_empty())
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .select("toxic", explode(array(_extract_terms(col("text")))).alias("terms"))
        .groupBy(compute_minhash(col("terms")).alias("window"))
        .agg(
            F.max(struct("toxic", array_distinct("terms").alias("terms"))).alias(
                "example"
            )
        )
        .select("example.*")
    )


def learn_abusive_terms(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    most_terms: int = 1_000,
) -> list[str]:
    """Return up to ``most_terms`` terms, in any language, associated with the ``toxic`` label.

    At most ``sample_rows`` labelled ids are sampled by hash, each contributing one full text.
    Null ids and labels are dropped, and an id is toxic if any of its labels is true. Terms are
    sorted by descending log-likelihood ratio, then alphabetically. The result is empty unless the
    sample contains both toxic and non-toxic documents.
    """
    examples = materialize_to_parquet(_sample_labelled_terms(docs, labels, sample_rows))
    class_counts = expr("count_if(toxic) AS bad"), expr("count_if(NOT toxic) AS good")
    n_toxic, n_non_toxic = examples.agg(*class_counts).first()
    if not (n_toxic and n_non_toxic):
        return []

    def llr_component(count_col: str, class_total: int) -> Column:
        expected = expr("bad + good") * (class_total / (n_toxic + n_non_toxic))
        return when(
            col(count_col) > 0, col(count_col) * ln(col(count_col) / expected)
        ).otherwise(0)

    log_likelihood_ratio = llr_component("bad", n_toxic) + llr_component(
        "good", n_non_toxic
    )
    ranked_terms = (
        examples.select("toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(*class_counts)
        .filter(col("bad") / n_toxic >= MIN_RATE_RATIO * col("good") / n_non_toxic)
        .filter(log_likelihood_ratio >= MIN_EVIDENCE)
        .orderBy(log_likelihood_ratio.desc(), "term")
    )
    return [row.term for row in ranked_terms.limit(most_terms).collect()]


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", _exceeds_percent("n_repeat_words", 50, "n_words")),
)
FORM_RULES = (
    *BASE_RULES,
    Rule(
        "odd_word_length",
        lambda m: ~try_divide(m["word_chars"], m["n_words"]).between(3, 10),
    ),
    Rule("symbols", _exceeds_percent("n_symbols", 10, "n_words")),
    Rule("shouting", _exceeds_percent("n_capitals", 50, "word_chars")),
    Rule("few_letters", _exceeds_percent("n_non_letters", 50, "word_chars")),
    Rule("repeated_lines", _exceeds_percent("n_dup_lines", 50, "n_lines")),
    Rule("bullet_list", _exceeds_percent("n_bullet_lines", 90, "n_lines")),
    Rule("teasers", _exceeds_percent("n_ellipsis_lines", 30, "n_lines")),
)
RULES = (*FORM_RULES, abuse_rule())


@dataclass(frozen=True)
class RuleProfile:
    """A rule's mean evaluation time per document and its rejection rate."""

    rule: Rule
    nanoseconds: float
    rejected_share: float

    @property
    def rejections_per_cost(self) -> float:
        return self.rejected_share / max(self.nanoseconds, 1.0)


def _with_words(docs: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Split each text into words once, and return the DataFrame and its metric expressions.

    Producing the words with a generator stops Spark from inlining the split into every rule.
    """
    words = explode(array(regexp_extract_all("text", lit(WORD_PATTERN), 0))).alias(
        "words"
    )
    words_df = docs.select(struct("*").alias("row"), text_or_empty()).select(
        "row", "text", words
    )
    return words_df, {"text": col("text"), **compute_metrics(col("text"), col("words"))}


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2_000
) -> list[RuleProfile]:
    """Profile each rule on at most ``sample_rows`` documents and rank by rejections per cost.

    Ties are broken by lower cost, then by input order. Each evaluation is timed on the executor,
    so scheduling overhead is excluded.
    """
    words_df, metrics = _with_words(bounded_sample(docs.select("text"), sample_rows))
    nano_time = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def time_rule(rule: Rule) -> Column:
        rejects = rule.rejects(metrics).alias("rejects")
        return struct(nano_time.alias("began"), rejects, nano_time.alias("ended"))

    timings = [when(col("rule") == i, time_rule(rule)) for i, rule in enumerate(rules)]
    stats_rows = (
        words_df.withColumn("rule", explode(lit(list(range(len(rules))))))
        .select("rule", inline(array(coalesce(*timings))))
        .groupBy("rule")
        .agg(expr("avg(ended - began)"), expr("count_if(rejects) / count(*)"))
        .collect()
    )
    stats_by_rule = {
        i: (cost, rejection_rate) for i, cost, rejection_rate in stats_rows
    }
    profiles = [
        RuleProfile(rule, *stats_by_rule.get(i, (0.0, 0.0)))
        for i, rule in enumerate(rules)
    ]
    return sorted(
        profiles,
        key=lambda profile: (-profile.rejections_per_cost, profile.nanoseconds),
    )


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Add ``rejected_by``: the name of the first rule that rejects the row, or null if none does.

    Metrics listed in ``report`` are added for every row; the rest are computed only when a rule
    that needs them is evaluated. Added columns replace existing columns of the same name.
    """
    words_df, metrics = _with_words(docs.drop(*report, "rejected_by"))
    words_df = words_df.withColumns({name: metrics[name] for name in report})
    metrics |= {name: col(name) for name in report}
    rejected_by = coalesce(*[when(rule.rejects(metrics), rule.name) for rule in rules])
    return words_df.withColumn("rejected_by", rejected_by).select(
        "row.*", *report, "rejected_by"
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
) -> DataFrame:
    """Run ``apply_cascade`` with the rules in the order returned by ``profile_rules``."""
    ordered_rules = [
        profile.rule for profile in profile_rules(docs, rules, sample_rows)
    ]
    return apply_cascade(docs, ordered_rules, report)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2_000
) -> DataFrame:
    """Return the rows that pass every rule, with their columns unchanged."""
    packed_df = docs.select(struct("*").alias("document"), "text")
    evaluated_df = evaluate_quality(packed_df, rules, sample_rows=sample_rows)
    return evaluated_df.filter(isnull("rejected_by")).select("document.*")
